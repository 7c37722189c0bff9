"""Distributed suffix array and longest common prefix (LCP) construction, using only DataFrame operations.

Prefix doubling (Manber and Myers, 1993) ranks suffixes by their first symbols, then sorts pairs of
such ranks to rank prefixes twice as long. On a cluster the sorts dominate the cost, so each one sorts
tuples of ranks and does several doublings at once (Dementiev et al., "Better external memory suffix
array construction", 2008). Only distinct tuples are sorted, so frequent symbols do not cause skew.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize

DOUBLINGS_PER_SORT = 3

_END_SENTINEL = -1
# A rank is a monotonically increasing id; the bits from this one up hold its sort partition id.
_PARTITION_BIT = 33


class SuffixArray(NamedTuple):
    """A suffix array and its LCP table.

    `suffixes` holds the input rows, each with the `rank` of the suffix that starts there. Ranks increase
    in lexicographic order, with gaps, and equal suffixes share a rank. `neighbours` holds each `rank`,
    its `previous_rank`, and the length `lcp` of their longest common prefix.
    """

    suffixes: DataFrame
    neighbours: DataFrame


class _Level(NamedTuple):
    """The `rank` of each distinct tuple of `parts`, which are ranks of prefixes of length `part_length`."""

    part_length: int
    ranks: DataFrame


def build_suffix_array(
    symbols: DataFrame,
    sequence_keys: Sequence[str],
    doublings: int = DOUBLINGS_PER_SORT,
) -> SuffixArray:
    """Sort all suffixes of the sequences in a materialized DataFrame.

    Each row has the `sequence_keys` columns, a `position` and a non-negative bigint `symbol`. A task
    holds one sequence at a time, and the number of sorts is logarithmic in the maximum sequence length.
    """
    max_length = (
        symbols.groupBy(*sequence_keys).count().agg(F.max("count")).first()[0] or 0
    )
    window = Window.partitionBy(*sequence_keys).orderBy("position")
    suffixes, levels, prefix_length = symbols.withColumnRenamed("symbol", "rank"), [], 1
    while prefix_length < max_length or not levels:
        parts = F.array(
            *(
                F.lead("rank", n * prefix_length, _END_SENTINEL).over(window)
                for n in range(2**doublings)
            )
        )
        tuples = materialize(suffixes.withColumn("parts", parts).drop("rank"))
        ranks = (
            tuples.select("parts")
            .distinct()
            .orderBy("parts")
            .withColumn("rank", F.monotonically_increasing_id())
        )
        levels.append(_Level(prefix_length, materialize(ranks)))
        suffixes = salted_join(
            tuples, levels[-1].ranks, ["parts"], [*sequence_keys, "position"]
        ).drop("parts")
        prefix_length <<= doublings
    return SuffixArray(materialize(suffixes), _compute_lcp(levels))


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_keys: Sequence[str] = (),
    few_groups: bool = True,
) -> DataFrame:
    """Add the maximum `value` over rows of lower `rank` in the same group. `df` must be materialized.

    Each sort partition is scanned by its own task and carries one row per group over to later
    partitions. Those rows are broadcast only if `few_groups` is set.
    """
    partitioned = df.withColumn("sort_partition", F.shiftright("rank", _PARTITION_BIT))
    partition_keys = [*group_keys, "sort_partition"]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    partition_max = partitioned.groupBy(*partition_keys).agg(
        F.max(value).alias("handed_on")
    )
    carried_max = partition_max.withColumn(
        "handed_on",
        F.max("handed_on").over(
            preceding.partitionBy(*group_keys).orderBy("sort_partition")
        ),
    )
    return (
        partitioned.join(
            F.broadcast(carried_max) if few_groups else carried_max, partition_keys
        )
        .withColumn(
            output_col,
            F.greatest(
                F.max(value).over(
                    preceding.partitionBy(*partition_keys).orderBy("rank")
                ),
                "handed_on",
            ),
        )
        .drop("sort_partition", "handed_on")
    )


def _compute_lcp(levels: list[_Level]) -> DataFrame:
    """Compute the LCP of adjacent suffixes, expanding their first mismatching parts one level at a time."""
    *lower_levels, top_level = levels
    pairs = with_preceding_max(
        top_level.ranks, "previous", F.struct("rank", "parts")
    ).selectExpr(
        "rank",
        "previous.rank AS previous_rank",
        "0L AS lcp",
        "previous.parts AS one",
        "parts AS other",
    )
    pairs = _skip_equal_parts(pairs, top_level.part_length)
    for part_length, ranks in reversed(lower_levels):
        exploded = materialize(pairs).withColumn(
            "part", F.explode(F.array("one", "other"))
        )
        expanded = salted_join(
            exploded,
            ranks.withColumnRenamed("rank", "part"),
            ["part"],
            ["rank"],
            "left",
        )
        grouped = expanded.groupBy("rank", "previous_rank", "lcp").agg(
            F.collect_list("parts").alias("sides")
        )
        pairs = _skip_equal_parts(
            grouped.selectExpr("*", "get(sides, 0) AS one", "get(sides, 1) AS other"),
            part_length,
        )
    return materialize(pairs.select("rank", "previous_rank", "lcp"))


def _skip_equal_parts(pairs: DataFrame, part_length: int) -> DataFrame:
    """Add the length of the equal leading parts of `one` and `other` to `lcp`, and keep the first mismatch."""
    equal_count_sql = "int(coalesce(array_position(zip_with(one, other, (a, b) -> a = b), false) - 1, 0))"
    return pairs.withColumn("equal", F.expr(equal_count_sql)).selectExpr(
        "rank",
        "previous_rank",
        f"lcp + equal * {part_length}L AS lcp",
        "get(one, equal) AS one",
        "get(other, equal) AS other",
    )
