"""Secret detection using known patterns and an entropy threshold per character class.

Each text is scanned independently in linear time, with no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridburn.llm.spans import Span, redacted_column, spans_column


class SecretPattern(NamedTuple):
    """A regex rule that flags matches whose `value` group is at least `min_chars` long."""

    kind: str
    pattern: re.Pattern
    min_chars: int


class CharacterClass(NamedTuple):
    """An entropy rule that flags a `run` match if any sliding `window` has at least `min_bits` per character."""

    kind: str
    run: re.Pattern
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    SecretPattern("access", re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    SecretPattern("hex", re.compile(r"(?P<value>[0-9a-f][0-9a-f]{23,})"), 24),
)

# Smallest alphabet first. About 95% of random window-length strings reach each threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", re.compile(r"[0-9A-Fa-f]+"), 20, 2.95),
    CharacterClass("entropy_base32", re.compile(r"[A-Z0-9]+=*|[a-z0-9]+=*"), 20, 3.45),
    CharacterClass("entropy_base64", re.compile(r"[A-Za-z0-9+/_-]+=*"), 20, 3.75),
)

# Known high-entropy false positives. A match is skipped along with any adjacent letters and digits.
ALLOW_LIST = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUID
    r"^sha(?:1|256|384|512)-.*",  # Subresource Integrity hash
    r"(?i:example|sample|dummy|placeholder|changeme|xxxxxx)",  # placeholder value
    r"(?i:abcdefgh|01234567|qwertyui)",  # sequential characters
    r"^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)=*$",  # single long word or number
    r"^(?:[A-Za-z][a-z]{2,}+|[A-Z]{1,5}(?=[A-Z][a-z]{2}|$)|[A-Z][a-z](?=[A-Z][a-z]{2}))++[0-9]*=*$",  # camel case
    r"^(?:(?:[A-Z]?[a-z]*+(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)[0-9]*+(?:[/_+-]|=*$))++$",  # path or identifier
)

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+=*")
_PART = re.compile(r"[A-Za-z0-9]+")


def window_entropies(value: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of `window` characters.

    Entropy is log2(window) - sum(c * log2(c)) / window over the character counts c, so each step only
    updates the terms for the incoming and outgoing characters.
    """
    terms = [0.0] + [count * math.log2(count) for count in range(1, window + 1)]
    counts = Counter(value[: window - 1])
    total = sum(terms[count] for count in counts.values())
    for outgoing, incoming in zip(value, value[window - 1 :]):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield (terms[window] - total) / window
        counts[outgoing] -= 1
        total -= terms[counts[outgoing] + 1] - terms[counts[outgoing]]


def peak_entropy(value: str, window: int = 20) -> float:
    """Return the maximum sliding-window entropy, or the whole value's entropy if it is shorter than `window`."""
    return round(max(window_entropies(value, min(window, len(value)))), 6)


def scan_text(
    text: str,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> list[Span]:
    """Return secret spans scored by peak entropy, sorted by start offset with pattern matches first on ties."""
    spans = [
        Span(rule.kind, *match.span(), peak_entropy(match["value"]))
        for rule in SECRET_PATTERNS
        for match in rule.pattern.finditer(text)
        if len(match["value"]) >= rule.min_chars
    ]
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for candidate in _CANDIDATE.finditer(text):
        entropy_spans = _find_high_entropy_spans(candidate, classes, allow_list)
        for span in sorted(entropy_spans, key=lambda span: span.start - span.end):
            if not all(covered[span.start : span.end]):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
    return sorted(spans, key=lambda span: span.start)


def _find_high_entropy_spans(
    candidate: re.Match, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Iterator[Span]:
    def is_allowed(value: str) -> bool:
        return any(re.search(pattern, value) for pattern in allow_list)

    masked = _mask_allow_listed(candidate[0], allow_list)
    offset = candidate.start()
    for kind, pattern, window, min_bits in classes:
        for run in pattern.finditer(masked):
            if (
                len(run[0]) >= window
                and not is_allowed(run[0])
                and (bits := peak_entropy(run[0], window)) >= min_bits
            ):
                yield Span(kind, offset + run.start(), offset + run.end(), bits)


def _mask_allow_listed(candidate: str, allow_list: Sequence[str]) -> str:
    """Mask with spaces each alphanumeric part of a candidate that overlaps an allow-list match."""
    allowed = bytearray(len(candidate))
    for match in (
        match for pattern in allow_list for match in re.finditer(pattern, candidate)
    ):
        allowed[match.start() : match.end()] = b"\1" * len(match[0])
    return _PART.sub(
        lambda part: (
            " " * len(part[0]) if any(allowed[slice(*part.span())]) else part[0]
        ),
        candidate,
    )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` column with the (kind, start, end, score) of each likely credential in `text`.

    Matches of `SECRET_PATTERNS` are always reported, and an assignment's span includes the variable
    name. Strings of 20 or more token characters are also checked for entropy: a run within one is
    reported in full if any window reaches the threshold for its character class, unless the
    `allow_list` or another span covers it.

    Each input row, including duplicates, produces one output row. Null or empty text has no spans.
    Other columns pass through, including nulls, and an existing `secrets` column is overwritten. Empty
    input produces empty output.
    """
    return docs.withColumn(
        "secrets", spans_column(lambda text: scan_text(text, classes, allow_list))
    )


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with placeholders such as `[HEX]`. Null text becomes empty."""
    return docs.withColumn(
        "text", redacted_column(lambda text: scan_text(text, classes, allow_list))
    )
