"""Join helpers that choose a strategy based on data size and skew."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridburn.runtime import literal_rows, estimate_task_count

BROADCAST_ROWS = 200_000
INLINE_ROWS = 1_000
BLOOM_WORDS = 1 << 22

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 50
# Salts are hash-partitioned, so many small salt buckets are needed to balance the tasks.
_SALTS_PER_SLOT = 16
# Four bits per key and eight keys per 64-bit word give a false positive rate of about 3%.
_BITS_PER_KEY, _KEYS_PER_WORD = 4, 8
_ID_SHIFTS = (0, 3, 6, 9)

# Arguments: the DataFrame, its id columns, the array column to test, and the flag column name.
RowFlagger = Callable[[DataFrame, Sequence[str], Column, str], DataFrame]


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most `max_rows` rows.

    Larger tables are returned unchanged, leaving Spark to use a shuffle join.
    """
    if _is_auto_broadcastable(lookup) or not lookup.select().offset(max_rows).isEmpty():
        return lookup
    return F.broadcast(lookup)


def _is_auto_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark will broadcast a table automatically, using plan statistics rather than a job."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def make_contains_any_flagger(
    lookup: DataFrame, max_rows: int = INLINE_ROWS
) -> RowFlagger:
    """Return a function that flags rows whose string array contains any value of the single-column `lookup`.

    A small lookup is inlined into the query plan to avoid a shuffle. A larger one is joined.
    """
    lookup_values = [row[0] for row in lookup.take(max_rows + 1)]

    def flag_with_isin(
        df: DataFrame, id_cols: Sequence[str], values: Column, flag_col: str
    ) -> DataFrame:
        return df.withColumn(
            flag_col,
            F.exists(
                values, lambda value: value.isin(sorted(set(lookup_values)))
            ).eqNullSafe(True),
        )

    def flag_with_join(
        df: DataFrame, id_cols: Sequence[str], values: Column, flag_col: str
    ) -> DataFrame:
        exploded = df.select(*id_cols, F.explode(values).alias("value"))
        matched_ids = (
            exploded.join(lookup.toDF("value"), "value", "left_semi")
            .select(*id_cols)
            .distinct()
        )
        return df.join(
            matched_ids.withColumn(flag_col, F.lit(True)), list(id_cols), "left"
        ).fillna({flag_col: False})

    return flag_with_isin if len(lookup_values) <= max_rows else flag_with_join


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup`, salting skewed keys to distribute them across tasks.

    Rows with a hot key are salted by their `spread_by` columns, and the matching lookup rows are
    replicated once per salt. Hot keys are detected by sampling, which affects balance but never the
    result. `df` is read twice, so it should be cheap to compute. `how` is an inner or left join type.
    """
    if _is_auto_broadcastable(lookup):
        return df.join(lookup, list(join_keys), how)
    key_hash = F.xxhash64(*join_keys).alias("key_hash")
    salt_counts = _compute_salt_counts(df.select(key_hash))
    # Spark underestimates the size of exploded rows and might broadcast them without the merge hint.
    if not salt_counts:
        return df.join(lookup.hint("merge"), list(join_keys), how)
    hot_keys = F.broadcast(
        literal_rows(df.sparkSession, salt_counts, "key_hash bigint, salts int")
    )

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = (
            side.select("*", key_hash)
            .join(hot_keys, "key_hash", "left")
            .fillna({"salts": 1})
        )
        return with_salt_counts.withColumn("salt", F.expr(salt_sql)).drop(
            "key_hash", "salts"
        )

    left = add_salt(df, f"pmod(hash({', '.join(spread_by)}), salts)")
    right = add_salt(lookup, "explode(sequence(0, salts - 1))")
    return left.join(right.hint("merge"), [*join_keys, "salt"], how).drop("salt")


def bloom_prefilter(
    df: DataFrame,
    lookup: DataFrame,
    scope: Sequence[str],
    id_col: str,
    max_words: int = BLOOM_WORDS,
) -> DataFrame:
    """Keep rows whose `scope` and integer id occur in `lookup`, plus a few false positives.

    To avoid shuffling `df`, the lookup keys go into a blocked Bloom filter: a broadcast table of at
    most `max_words` 64-bit words, with all bits of a key in one word. If there are too many keys, the
    filter stores short id ranges instead. `df` is returned unfiltered if even those do not fit, or if
    Spark would broadcast it. `lookup` is read twice, so it should be cheap to compute.
    """
    if _is_auto_broadcastable(df):
        return df
    key_hashes = [
        F.xxhash64(*scope, F.shiftright(id_col, shift)) for shift in _ID_SHIFTS
    ]
    word_counts = (
        1 + count // _KEYS_PER_WORD
        for count in lookup.agg(*map(F.approx_count_distinct, key_hashes)).first()
    )
    for key_hash, num_words in zip(key_hashes, word_counts):
        if num_words <= max_words:
            word_idx = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
            bit_positions = (
                F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
                for i in range(_BITS_PER_KEY)
            )
            bitmask = reduce(
                Column.bitwiseOR,
                (
                    F.call_function("shiftleft", F.expr("1L"), pos)
                    for pos in bit_positions
                ),
            )
            bloom_filter = lookup.groupBy(word_idx.alias("bloom_word")).agg(
                F.bit_or(bitmask).alias("bloom_bits")
            )
            might_contain = (F.col("bloom_word") == word_idx) & (
                F.bitwise_not("bloom_bits").bitwiseAND(bitmask) == 0
            )
            return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    return df


def _compute_salt_counts(key_hashes: DataFrame) -> list[tuple[int, int]]:
    """Return (key hash, salt count) for keys with over half a task's share of rows (at most two per task)."""
    num_slots = 2 * estimate_task_count(key_hashes)
    counts = key_hashes.sample(_SAMPLE_FRACTION, seed=1).rollup("key_hash").count()
    top_counts = dict(counts.orderBy(F.desc("count")).limit(num_slots + 1).collect())
    rows_per_slot = max(top_counts.pop(None, 0) / num_slots, _MIN_SAMPLED_ROWS)
    return [
        (key, math.ceil(_SALTS_PER_SLOT * count / rows_per_slot))
        for key, count in top_counts.items()
        if count > rows_per_slot
    ]
