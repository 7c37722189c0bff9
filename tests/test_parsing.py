"""Fuzz the parsers and their fast paths with synthetic input, comparing against brute-force references."""

import random

from gridburn.operators import features
from tests.model import text
from tests.model.geometry import Shape, parse
from tests.odd_rows import TAG_TEXTS, VALID_WKT
from tests.support import collect_rows

SHORT_WKT = [wkt for wkt in VALID_WKT if len(wkt) < 500]


def mutate_inputs(seed_inputs, alphabet, count):
    """Return `count` distinct rows, each a seed input with up to three characters inserted, replaced or removed."""
    rng, variants = random.Random(8), set()
    while len(variants) < count:
        variant = rng.choice(seed_inputs)
        for _ in range(rng.randrange(4)):
            offset = rng.randrange(len(variant) + 1)
            variant = (
                variant[:offset]
                + rng.choice(["", *alphabet])
                + variant[offset + rng.randrange(2) :]
            )
        variants.add(variant)
    return [(variant,) for variant in sorted(variants)]


def test_split_lines_matches_reference_scanner_on_fuzzed_input(spark):
    tag_texts = [*TAG_TEXTS, "a=1,b=2,a=3", "a=1,ab=2,ba=3", "a=b"]
    seed_inputs = [
        f"{wkt} {tags}"
        for wkt in ("POINT(1 2)", "MULTIPOLYGON((((1))),((2)))")
        for tags in tag_texts
    ]
    lines_df = spark.createDataFrame(
        mutate_inputs(seed_inputs, 'ab=,=, "().;@%é²\t\u00a0\U0001d400', 20_000),
        "line string",
    )
    for legacy in (False, True):
        for line, wkt, tags in collect_rows(
            features.split_lines(lines_df, legacy).select("line", "wkt", "tags")
        ):
            if end := text.starts_with_type(line) and text.find_wkt_end(line, legacy):
                assert (wkt, sorted(tags)) == (
                    line[:end],
                    sorted(dict(text.find_pairs(line[end:])).items()),
                ), line
            else:
                assert (wkt, tags) == (None, None), line


def test_decode_wkt_matches_reference_parser_on_fuzzed_input(spark):
    def to_shape(parts):
        members = [[], [], []]
        for part in parts:
            paths = tuple(
                tuple(zip(path["lons"], path["lats"], strict=True))
                for path in part["paths"]
            )
            members[part["dim"]] += (sum(paths, ()), paths, [paths])[part["dim"]]
        return Shape(*map(tuple, members))

    syntax_mutations = mutate_inputs(SHORT_WKT, "  ,().-+e1", 20_000)
    padding_mutations = mutate_inputs(SHORT_WKT, "   0", 10_000)
    decoded = collect_rows(
        features.decode_wkt(
            spark.createDataFrame(syntax_mutations + padding_mutations, "wkt string")
        )
    )
    assert 2000 < sum(parts is not None for _, parts in decoded) < 18_000
    for wkt, parts in decoded:
        assert (parts and to_shape(parts)) == parse(wkt), wkt
