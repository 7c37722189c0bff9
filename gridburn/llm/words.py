"""Word-level text helpers that run inside tasks. Words are delimited by ASCII whitespace."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def tokenize_with_terminators(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the text boundary offsets. An empty word terminates each text."""
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    word_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(texts, empty, space)
    )
    words = word_lists.flatten()
    terminator_indices = np.cumsum(word_lists.value_lengths().to_numpy()) - 1
    keep_mask = pc.binary_length(words).to_numpy() > 0
    keep_mask[terminator_indices] = True
    return words.filter(keep_mask), np.append(
        0, np.cumsum(keep_mask)[terminator_indices]
    )


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sort ranges and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def remove_word_ranges(
    text: str, ranges: Iterable[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text without the given word ranges, and the character spans that were removed."""
    chars = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = (chars == 0x20) | (chars - 0x09 < 5)
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    spans = []
    for start, end in merge_ranges(ranges):
        left = int(starts[start])
        right = int(ends[end - 1])
        next_start = int(starts[end]) if end < len(starts) else len(text)
        # Also remove the whitespace on one side of the range, preferring to keep a trailing line break.
        strip_leading_space = start > 0 and (
            end == len(starts) or "\n" in text[right:next_start]
        )
        spans.append(
            (int(ends[start - 1]), right) if strip_leading_space else (left, next_start)
        )
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[a:b] for a, b in zip(offsets[::2], offsets[1::2])), spans
