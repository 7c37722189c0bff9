"""Deduplicate repeated runs of lines using only DataFrame operations.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeat, so it
simply terminates a sequence. In the suffix array of these sequences, all occurrences of a run of lines
form one interval whose common prefix is that run. The earliest occurrence in each interval is kept and
the rest are deleted; deletions at adjacent positions combine to cover the maximal repeated runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridburn.llm.corpus import (
    DOCUMENT_KEY,
    doc_id_from_order,
    select_keyed_texts,
    text_or_empty,
    unwrap_documents,
    join_findings,
)
from gridburn.llm.suffix_array import (
    DOUBLINGS_PER_SORT,
    build_suffix_array,
    with_preceding_max,
)
from gridburn.operators.joins import salted_join
from gridburn.runtime import materialize, materialized, with_column_once

MIN_CHARS = 1

_BREAK_BEFORE_TEXT = r"\n(?=[^\S\n]*+\S)"
_WHITE_SPACE = " \t\n\x0b\f\r"
_LINE_HASH_KEY = ("line_hash", "second_hash")
_POSITION_KEY = (*DOCUMENT_KEY, "position")
_SEQUENCE_KEY = (*DOCUMENT_KEY, "sequence")


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, doublings: int = DOUBLINGS_PER_SORT
) -> DataFrame:
    """Delete repeated runs of lines from `text`, and add `removed_lines` and `longest_repeat`.

    A run of one or more whole lines is deleted if it has at least `min_chars` characters and also
    starts at an earlier position, in the same document or an earlier one. The default deletes every
    later duplicate, however short; with a higher `min_chars`, a line such as a closing brace is only
    deleted as part of a longer run. The first occurrence of every line is kept.
    Comparison ignores trailing whitespace, and blank lines are attached to the preceding line.
    `longest_repeat` is the line count of the longest run that also occurs elsewhere, deleted or not.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. There is no limit on
    run or line length. Rows with the same id and text count as one document, not as duplicates of each
    other; null ids sort last. Other columns pass through, and any that share a name with an output
    column are overwritten. Empty input produces empty output.
    """
    if min_chars < 1 or doublings < 1:
        raise ValueError("min_chars and doublings must be at least 1")
    lines = F.when(F.size("deleted") > 0, _split_lines(text_or_empty("document.text")))
    annotated_docs = with_column_once(
        join_findings(docs, _find_repeats(docs, min_chars, doublings)), "lines", lines
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), deleted), position -> lines[position])"
    )
    return unwrap_documents(
        annotated_docs,
        text=F.when(F.col("lines").isNull(), F.col("document.text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        removed_lines=F.coalesce(F.array_size("deleted"), F.lit(0)).cast("bigint"),
        longest_repeat=F.coalesce("longest_repeat", F.lit(0)),
    )


@materialized
def repeated_runs(docs: DataFrame, doublings: int = DOUBLINGS_PER_SORT) -> DataFrame:
    """Return `doc_id`, `start`, `length`, `copies`, `first_doc_id` and `first_start` for each maximal repeated run.

    A run of lines is repeated if it also starts at another position, and maximal if extending it by a
    line in either direction would make it unique. Runs may overlap. `copies` counts all occurrences,
    and the first occurrence may be the run itself. Lines are zero-indexed, and are split and compared
    as in `remove_repeated_lines`, so the result shows the source of the lines that function deletes.

    Null and empty texts have no runs, and there is no limit on run length. Rows with the same id and text
    count as one document; null ids sort last. Other columns are ignored. Empty input produces empty output.
    """
    if doublings < 1:
        raise ValueError("doublings must be at least 1")
    lines = _build_line_sequences(docs, MIN_CHARS).select(
        *_SEQUENCE_KEY, "position", "symbol", "lines_left"
    )
    suffixes, neighbours = build_suffix_array(
        lines.withColumn("line", F.col("symbol")), _SEQUENCE_KEY, doublings
    )
    entries = materialize(
        suffixes.groupBy("rank", "line", "lines_left")
        .agg(
            F.min(F.struct(*_POSITION_KEY)).alias("earliest"),
            F.count("*").alias("places"),
        )
        .join(neighbours, "rank")
        .join(
            neighbours.selectExpr("previous_rank AS rank", "lcp AS next_lcp"),
            "rank",
            "left",
        )
        .withColumn(
            "length", F.expr("greatest(lcp, next_lcp, if(places > 1, lines_left, 0))")
        )
    )
    end = F.col("position") + F.col("length")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("position")
    runs = materialize(
        salted_join(
            suffixes.select(*_POSITION_KEY, "rank"),
            entries.select("rank", "line", "length"),
            ["rank"],
            _POSITION_KEY,
        )
        .withColumn("is_maximal", end > F.lag(end, default=0).over(doc_window))
        .where("is_maximal")
    )
    return salted_join(
        runs, _find_run_intervals(entries, runs), ["rank"], _POSITION_KEY
    ).select(
        doc_id_from_order("doc_order").alias("doc_id"),
        F.col("position").cast("bigint").alias("start"),
        "length",
        "copies",
        doc_id_from_order("first.doc_order").alias("first_doc_id"),
        F.col("first.position").cast("bigint").alias("first_start"),
    )


@materialized
def _find_run_intervals(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run's `rank`, return the `first` position and number of `copies` in its LCP interval at depth `length`.

    A suffix is exploded only to the lengths of runs that start with its first line, not to every shared depth.
    """
    depths = materialize(
        runs.groupBy("line").agg(F.collect_set("length").alias("depths"))
    )
    members = materialize(
        salted_join(entries, depths, ["line"], ["rank"]).selectExpr(
            "rank",
            "lcp",
            "length",
            "earliest",
            "places",
            "explode(filter(depths, depth -> depth <= length)) AS depth",
        )
    )
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("rank"))
    interval_key = ["depth", "opened_at"]
    with_previous_start = with_preceding_max(
        members, "opened_at", interval_start, ["depth"], few_groups=False
    )
    members = materialize(
        with_previous_start.withColumn(
            "opened_at", F.coalesce(interval_start, "opened_at")
        )
    )
    interval_stats = members.groupBy(interval_key).agg(
        F.min("earliest").alias("first"), F.sum("places").alias("copies")
    )
    run_intervals = salted_join(
        members.where("depth = length"),
        materialize(interval_stats),
        interval_key,
        ["rank"],
    )
    return run_intervals.select("rank", "first", "copies")


def _split_lines(text: Column | str) -> Column:
    return F.split(text, _BREAK_BEFORE_TEXT)


@materialized
def _find_repeats(docs: DataFrame, min_chars: int, doublings: int) -> DataFrame:
    """Return the `deleted` line positions and `longest_repeat` for each document that has a repeated line."""
    suffixes, neighbours = build_suffix_array(
        _build_line_sequences(docs, min_chars), _SEQUENCE_KEY, doublings
    )
    entries = materialize(
        suffixes.groupBy("rank")
        .agg(
            F.min(F.struct(*_POSITION_KEY)).alias("earliest"),
            F.min("shortest").alias("shortest"),
            F.min("longest").alias("longest"),
            F.expr("if(count(*) > 1, min(lines_left), 0) AS repeat"),
        )
        .join(neighbours, "rank")
    )
    repeats = entries.selectExpr(
        "stack(2, rank, greatest(lcp, repeat), previous_rank, lcp) AS (rank, repeat)"
    )
    rank_stats = (
        repeats.unionByName(
            _earliest_position_per_interval(entries), allowMissingColumns=True
        )
        .groupBy("rank")
        .agg(
            F.max("repeat").alias("repeat"),
            F.min("earliest").alias("earliest"),
            F.min("depth").alias("new_from"),
        )
    )

    is_earliest = F.struct(*_POSITION_KEY) == F.col("earliest")
    duplicate_positions = F.expr(
        "if(seen_before >= shortest, sequence(position, position + seen_before - 1), null)"
    )
    deleted = F.array_distinct(F.flatten(F.collect_list(duplicate_positions)))
    return (
        salted_join(suffixes, rank_stats, ["rank"], _POSITION_KEY)
        .withColumn(
            "seen_before",
            F.when(is_earliest, F.col("new_from") - 1).otherwise(F.col("longest")),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(deleted.alias("deleted"), F.max("repeat").alias("longest_repeat"))
    )


def _earliest_position_per_interval(entries: DataFrame) -> DataFrame:
    """Return the `earliest` position and its `rank` for each interval of suffixes with a common prefix of `depth` lines."""
    members = entries.withColumn("depth", F.explode(F.sequence("shortest", "longest")))
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("rank"))
    return (
        with_preceding_max(members, "opened_before", interval_start, ["depth"])
        .groupBy("depth", F.coalesce(interval_start, "opened_before"))
        .agg(F.min(F.struct("earliest", "rank")).alias("first"))
        .select("depth", "first.*")
    )


@materialized
def _build_line_sequences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Group consecutive non-unique lines into sequences, with each line's id as `symbol`.

    Only runs of `shortest` to `longest` lines starting at each line need to be checked. Shorter runs
    have fewer than `min_chars` characters, and longer ones reach `min_chars` even without this line.
    `shortest` is null if the sequence ends before reaching `min_chars`.
    """
    raw_lines = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, F.posexplode(_split_lines("text")).alias("position", "line")
    )
    lines = materialize(
        raw_lines.withColumn("line", F.rtrim("line", F.lit(_WHITE_SPACE))).selectExpr(
            *_POSITION_KEY,
            "length(line) AS chars",
            "xxhash64(line) AS line_hash",
            "xxhash64(1, line) AS second_hash"
        )
    ).where("chars > 0")
    repeated_hashes = lines.groupBy(*_LINE_HASH_KEY).count().where("count > 1")
    line_ids = materialize(
        repeated_hashes.select(
            *_LINE_HASH_KEY, F.monotonically_increasing_id().alias("symbol")
        )
    )

    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("position")
    sequence_window = Window.partitionBy(*_SEQUENCE_KEY)
    n_starts_in_range, n_ends_in_range = (
        F.count("*")
        .over(sequence_window.orderBy(offset_col).rangeBetween(0, min_chars - 1))
        .cast("int")
        for offset_col in ("start", "end")
    )
    return (
        salted_join(lines, line_ids, _LINE_HASH_KEY, _POSITION_KEY)
        .select(*_POSITION_KEY, "chars", "symbol")
        .distinct()
        .withColumn("sequence", F.col("position") - F.row_number().over(doc_window))
        .withColumn("end", F.sum("chars").over(doc_window))
        .withColumn("start", F.col("end") - F.col("chars"))
        .withColumn(
            "shortest",
            F.when(
                F.max("end").over(sequence_window) - F.col("start") >= min_chars,
                n_starts_in_range,
            ),
        )
        .withColumn("longest", F.greatest("shortest", n_ends_in_range))
        .withColumn(
            "lines_left",
            F.max("position").over(sequence_window) - F.col("position") + 1,
        )
        .drop("chars", "start", "end")
    )
