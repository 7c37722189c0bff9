"""Assign node ids in a distributed trie without building it on a single machine.

In sorted order, a word shares the nodes of its common prefix with the previous word, and all its
other nodes are new. Sampled boundary words range-partition the sorted list. Only a prefix of a boundary
can occur on both sides of it, so those few nodes get their ids up front, and each range assigns the
rest from its own block of ids. Prefixes are never hashed, so the ids cannot collide.
"""

import bisect
import itertools
from collections.abc import Iterator
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridburn.llm.batches import map_partition_rows, map_values
from gridburn.runtime import repartition_by_hash, estimate_task_count

_ROOT = 0
_RANGES_PER_TASK = 16
_BOUNDARY_PREFIX_CHARS = 64
_RANGE_ID_SHIFT = 40


def with_trie_nodes(df: DataFrame, word_col: Column, output_col: str) -> DataFrame:
    """Add the struct `output_col` with each row's path in the trie of all distinct `word_col` values.

    Its `nodes` field holds the node ids of the word's prefixes, from the empty prefix to the whole word.
    Its `place` field is a numeric sort key with the same order as the words. The work is linear in a
    word's length. `df` must be materialized.
    """
    fraction = min(_RANGES_PER_TASK * estimate_task_count(df) / max(df.count(), 1), 1.0)
    boundaries = sorted(
        {
            row[0]
            for row in df.select(F.left(word_col, F.lit(_BOUNDARY_PREFIX_CHARS)))
            .sample(fraction, 0)
            .collect()
        }
    )
    range_id = map_values(
        lambda word: bisect.bisect_right(boundaries, word),
        "int",
        F.left(word_col, F.lit(_BOUNDARY_PREFIX_CHARS)),
    )
    with_range_ids = df.select(
        range_id.alias("section"), word_col.alias("spelling"), "*"
    )
    return map_partition_rows(
        repartition_by_hash(with_range_ids, "section").sortWithinPartitions(
            "section", "spelling"
        ),
        lambda rows: _assign_node_ids(rows, boundaries),
        f"{df.schema.toDDL()}, {output_col} struct<place:bigint,nodes:array<bigint>>",
    )


def _assign_node_ids(rows: Iterator[tuple], boundaries: list[str]) -> Iterator[tuple]:
    prefixes = dict.fromkeys(
        boundary[:depth]
        for boundary in boundaries
        for depth in range(1, len(boundary) + 1)
    )
    boundary_node_ids = {
        prefix: node_id for node_id, prefix in enumerate(prefixes, _ROOT + 1)
    }
    for range_id, range_rows in itertools.groupby(rows, itemgetter(0)):
        id_counter = itertools.count((range_id + 1) << _RANGE_ID_SHIFT)
        previous_word = ""
        path = [_ROOT]
        for _, word, *columns in range_rows:
            path = path[: len(commonprefix([previous_word, word])) + 1]
            while len(path) <= len(word) and (
                node_id := boundary_node_ids.get(word[: len(path)])
            ):
                path.append(node_id)
            path.extend(itertools.islice(id_counter, len(word) + 1 - len(path)))
            previous_word = word
            yield *columns, (next(id_counter), path)
