"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing", JACM 2006) tracks the
number of open windows (bins) at each fill level and places each document to minimise the sum of the
squared counts. This keeps gaps of every size available, so most windows are eventually filled
exactly. Each input partition is packed as a single stream, without a shuffle.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.llm.batches import map_partition_rows
from gridburn.llm.corpus import DOCUMENT_KEY, doc_id_from_order, select_keyed_texts
from gridburn.llm.tokenizing import TOKEN_TYPE, Encoder, read_tokenizer

_SEQUENCES_SCHEMA = (
    "token_ids binary, n_tokens bigint, "
    "pieces array<struct<doc_id:bigint,start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>>"
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token `ids`, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class OpenWindows:
    """The partially filled windows of a stream, indexed by fill level (token count)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.level_counts = np.zeros(capacity + 1, np.int64)
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level (0 for a new window) where adding `size` tokens costs least; ties go to the fullest."""
        max_level = self.capacity - size
        source_counts = self.level_counts[: max_level + 1]
        target_counts = self.level_counts[size:]
        removal_costs = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        insertion_costs = 1 + 2 * target_counts
        # Empty and full windows are excluded from the sum of squares.
        removal_costs[0] = insertion_costs[-1] = 0
        return max_level - int(np.argmin((removal_costs + insertion_costs)[::-1]))

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a piece to the best window, and yield that window if it becomes full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._at_level[level].pop()
            self.level_counts[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._at_level[level].append(window)
            self.level_counts[level] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Flush open windows, filling the fullest with pieces split from the emptiest so only the last needs padding."""
        windows = deque(
            window
            for level in sorted(self._at_level)
            for window in self._at_level[level]
        )
        while windows:
            window = windows.pop()
            free_space = self.capacity - sum(len(piece.ids) for piece in window)
            while free_space and windows:
                head, remainder = windows[0].pop().cut(free_space)
                window.append(head)
                free_space -= len(head.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            yield window


def pack_stream(
    documents: Iterable[tuple[int | None, np.ndarray]], capacity: int
) -> Iterator[list[Piece]]:
    """Pack a stream of (doc_id, token_ids) into windows, yielding full chunks directly and bin-packing remainders."""
    windows = OpenWindows(capacity)
    for doc_id, token_ids in documents:
        remainder = Piece(doc_id, len(token_ids), 0, token_ids)
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        if len(remainder.ids):
            # Copy the slice: a view would keep the whole document in memory while its window is open.
            yield from windows.place(remainder._replace(ids=remainder.ids.copy()))
    yield from windows.close()


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: `sequence_id`, `token_ids`, `n_tokens` and `pieces`.

    Each document is encoded as its token IDs followed by `eos_id`, and every token belongs to exactly one
    piece. `token_ids` holds little-endian uint32 IDs, padded to `capacity` unless `n_tokens` is a power
    of two. Each input partition produces at most one partial sequence. Sequence IDs are unique but not
    consecutive. Output is deterministic across reruns and task retries for a given partitioning.

    Null or empty text is encoded as just `eos_id`, and long texts span multiple sequences. Every row is
    packed, including duplicates, and null `doc_id` values are preserved. Other columns are ignored. Empty
    input produces no sequences. The tokenizer file is only required on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoded = Encoder(tokenizer_broadcast.value).encode_all(rows)
        eos_suffix = np.array([eos_id], TOKEN_TYPE)
        documents = (
            (doc_id, np.concatenate([token_ids, eos_suffix]))
            for doc_id, token_ids in encoded
        )
        return (
            _build_sequence_row(window, capacity, pad_id)
            for window in pack_stream(documents, capacity)
        )

    sorted_docs = (
        select_keyed_texts(docs)
        .sortWithinPartitions(*DOCUMENT_KEY)
        .select(doc_id_from_order("doc_order").alias("doc_id"), "text")
    )
    return map_partition_rows(sorted_docs, pack_partition, _SEQUENCES_SCHEMA).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def _build_sequence_row(window: list[Piece], capacity: int, pad_id: int) -> tuple:
    token_ids = np.full(capacity, pad_id, TOKEN_TYPE)
    pieces = []
    n_tokens = 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        token_ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        n_tokens += len(piece.ids)
    return (
        token_ids[: n_tokens if n_tokens.bit_count() == 1 else capacity].tobytes(),
        n_tokens,
        pieces,
    )
