"""Text spans detected by scanners, and helpers to report or redact them."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column

from gridburn.llm.batches import map_values
from gridburn.llm.corpus import text_or_empty


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def spans_column(scan_fn: Callable[[str], list[Span]]) -> Column:
    """Return a column of the spans that `scan_fn` detects in `text`."""
    return map_values(
        scan_fn,
        "array<struct<kind:string,start:bigint,end:bigint,score:double>>",
        text_or_empty(),
    )


def redacted_column(scan_fn: Callable[[str], list[Span]]) -> Column:
    """Return the `text` column with each span from `scan_fn` replaced by a placeholder such as `[EMAIL]`."""
    return map_values(
        lambda text: redact(text, scan_fn(text)), "string", text_or_empty()
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder for its kind. Overlapping spans merge and use the first one's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
