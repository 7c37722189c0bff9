"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridburn.llm.jobs import secret_report
from gridburn.llm.secret_scan import (
    ALLOW_LIST,
    find_secrets,
    redact_secrets,
    scan_text,
    window_entropies,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    data_folder,
    create_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zk2XbW9mT4vRc8LpY3nHd6"


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_chars) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secrets(text, **kwargs):
    return [
        (span.kind, text[span.start : span.end]) for span in scan_text(text, **kwargs)
    ]


@given(st.text("abcd01", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_per_window_calculation(value, window):
    window_counts = (
        Counter(value[start : start + window]).values()
        for start in range(len(value) - window + 1)
    )
    expected = [
        -sum(count / window * math.log2(count / window) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(value, window)) == pytest.approx(expected, abs=1e-9)


def test_known_secret_formats_match_reference_regexes():
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        "passwd",
        *"==:'\" é\n",
        "AKIA",
        "EXAMPLE7",
        "0123456789ab",
        "c",
        "x.y",
    ]
    rng, seen_kinds = random.Random(0), set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        assert [
            span[:3] for span in scan_text(text) if span.kind in REFERENCE_RULES
        ] == reference_spans(text)
        seen_kinds.update(kind for kind, *_ in reference_spans(text))
    assert seen_kinds == REFERENCE_RULES.keys()


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_in_each_alphabet(alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(1000)]
    assert (
        sum(
            [value for _, value in scan_secrets(f"see {key}.")] == [key] for key in keys
        )
        >= 980
    )


def test_sliding_window_detects_key_in_low_entropy_padding():
    padded = "A" * 200 + RANDOM_KEY + "A" * 200
    assert scan_secrets(padded) == [("entropy_base64", padded)]


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean2",
        "org/apache/spark/sql/Dataset_v4",
        "3f2b8c1e-9d47-4a06-b5e3-7c90d1f6a824",
        f"sha384-{RANDOM_KEY}",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "31415926535897932384626",
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert scan_secrets(harmless) == []


def test_allow_list_suppresses_only_entropy_findings():
    text = f"{RANDOM_KEY} token={RANDOM_KEY}"
    allow_list = (*ALLOW_LIST, "^q7Zk")
    assert scan_secrets(text) == [
        ("entropy_base64", RANDOM_KEY),
        ("assign", f"token={RANDOM_KEY}"),
    ]
    assert scan_secrets(text, allow_list=allow_list) == [
        ("assign", f"token={RANDOM_KEY}")
    ]


@pytest.mark.parametrize(
    "before", ["/v1/", "/samples/", "3f2b8c1e-9d47-4a06-b5e3-7c90d1f6a824/", "example_"]
)
def test_allow_listed_prefix_does_not_suppress_adjacent_key(before):
    ((_, value),) = scan_secrets(f"GET {before}{RANDOM_KEY}")
    assert value.endswith(RANDOM_KEY)


def test_handles_edge_case_rows(spark):
    long_text = "Ab9" * 50_000 + f" {RANDOM_KEY}"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        *[(None, "😀 secret: '" + "0a" * 12 + "'")] * 2,
    ]
    docs = with_clashing_columns(create_df(spark, rows), "secrets")
    result = find_secrets(docs).collect()
    assert_clashing_columns_kept(result)
    expected = [(1, []), (2, []), (3, [("entropy_base64", 150_001, len(long_text))])]
    expected += [(None, [("assign", 2, 35), ("hex", 11, 35)])] * 2
    assert_same_rows(
        [(row.doc_id, [span[:3] for span in row.secrets]) for row in result], expected
    )
    assert redact_secrets(docs.where("doc_id IS NULL")).first().text == "😀 [ASSIGN]'"
    assert find_secrets(create_df(spark, [])).collect() == []


def test_job_matches_reference_regexes(spark):
    data_dir, expected = data_folder("sf0.01"), []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, REFERENCE_RULES),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(secret_report(spark, data_dir), expected)
