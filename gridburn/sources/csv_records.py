"""Splittable CSV record reader that supports line breaks in quoted fields.

A task cannot tell whether its split starts inside quotes. However, each line has a known effect on
the quote state: it preserves it, toggles it, or resets it to a fixed value. The running parity of
the toggles since the last reset gives the state before any line. This prefix scan runs first within
each split and then across the splits of a file, which needs only one summary row per split.

Spark's built-in CSV reader would read such a multiline file in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridburn.runtime import materialize
from gridburn.sources.text_lines import read_lines

_SPLIT_KEYS = ("file_path", "split")

# A quote is special only at the start of a field. Inside a quoted field it is escaped by doubling.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'


def read_records(listed: DataFrame) -> DataFrame:
    """Read the files in a materialized listing as `file_path` and `record` rows, skipping empty lines.

    Records end in LF or CRLF. An initial scan finds the files that have a line with an unclosed
    quote. In all other files each line is one record, so no shuffle is needed.
    """
    lines = read_lines(listed)
    multiline_files = materialize(
        lines.where(F.col("line").rlike(_UNCLOSED_QUOTE_PATTERN))
        .select("file_path")
        .distinct()
    )
    if not multiline_files.isEmpty():
        single_line_records = read_lines(
            listed.join(multiline_files, "file_path", "left_anti")
        )
        lines = single_line_records.select("file_path", "line").union(
            _merge_multiline_records(read_lines(multiline_files))
        )
    record_expr = (
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record"
    )
    return lines.where(r"line NOT IN ('', '\r')").selectExpr("file_path", record_expr)


def field(record_col: str, index: int) -> Column:
    """Extract and unquote the field at zero-based `index`. A missing field yields an empty string.

    Most records have quotes only around the first field, if at all, and take a regex-free fast path.
    """
    prefix_pattern = rf"\A(?:{_FIELD_PATTERN},){{{index}}}+"
    quoted, unquoted = (
        F.regexp_extract(
            record_col,
            f'{prefix_pattern}(?:"({_QUOTED_CONTENT_PATTERN})"?+)?+([^,]*+)',
            group,
        )
        for group in (1, 2)
    )
    head = F.substring_index(record_col, '"', 2)
    tail = F.substring_index(record_col, '"', -1)
    tail_field = F.split_part(tail, F.lit(","), F.lit(index + 1))
    has_two_quotes = F.octet_length(head) + 1 + F.octet_length(tail) == F.octet_length(
        record_col
    )
    fast_path_field = (
        tail_field if index else F.concat(F.substring_index(head, '"', -1), tail_field)
    )
    return (
        F.when(F.col(record_col).startswith('"') & has_two_quotes, fast_path_field)
        .when(~F.col(record_col).contains('"'), tail_field)
        .otherwise(F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), unquoted))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Return one `line` per record. Only the lines of multiline records are shuffled again."""
    transitions = lines.withColumns(
        {
            "from_outside": F.col("line").rlike(_UNCLOSED_QUOTE_PATTERN),
            "from_inside": F.concat(F.lit('"'), "line").rlike(_UNCLOSED_QUOTE_PATTERN),
        }
    )
    line_states = materialize(_with_quote_states(transitions, _SPLIT_KEYS, "line_no"))

    record_start = F.when(~F.col("is_inside"), F.struct("split", "line_no"))
    last_record_start = F.max(record_start).over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")
    )
    flagged_lines = (
        line_states.join(_compute_split_start_states(line_states), list(_SPLIT_KEYS))
        .withColumn("is_inside", F.expr("states[entry]"))
        .withColumn("is_record", F.expr("NOT is_inside AND NOT from_outside"))
    )
    multiline_records = (
        flagged_lines.where("NOT is_record")
        .withColumn("record_start", F.coalesce(last_record_start, "open_record"))
        .groupBy("file_path", "record_start")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(split, line_no, line))).line, '\n') AS line"
            )
        )
    )
    return (
        flagged_lines.where("is_record")
        .select("file_path", "line")
        .union(multiline_records.drop("record_start"))
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's `entry` state (1 if inside quotes) and the start position of the last record before it."""

    def get_exit_state(entry_state: int) -> Column:
        return F.expr(
            f"max_by(IF(states[{entry_state}], from_inside, from_outside), line_no)"
        )

    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        get_exit_state(0).alias("from_outside"),
        get_exit_state(1).alias("from_inside"),
        F.array(
            *(
                F.expr(f"max(line_no) FILTER (WHERE NOT states[{entry_state}])")
                for entry_state in (0, 1)
            )
        ).alias("last_starts"),
    )
    last_start = F.expr(
        "IF(last_starts[entry] IS NULL, NULL, struct(split, last_starts[entry] AS line_no))"
    )
    return (
        _with_quote_states(splits, ["file_path"], "split")
        .withColumn("entry", F.expr("int(states[0])"))
        .select(
            *_SPLIT_KEYS,
            "entry",
            F.max(last_start)
            .over(_preceding_rows_window(["file_path"], "split"))
            .alias("open_record"),
        )
    )


def _with_quote_states(
    rows: DataFrame, partition_cols: Sequence[str], order: str
) -> DataFrame:
    """Add `states`: whether each row starts inside quotes if its partition starts outside (index 0) or inside (1).

    The input columns `from_outside` and `from_inside` indicate whether a row ends inside quotes
    when it starts outside or inside them, respectively.
    """
    window = _preceding_rows_window(partition_cols, order)
    with_flips = rows.withColumn(
        "flips", F.count_if(F.expr("from_outside AND NOT from_inside")).over(window)
    )
    last_reset = F.last(
        F.expr("IF(from_outside = from_inside, int(from_inside) + flips, NULL)"), True
    ).over(window)
    states = F.array(
        *(
            (F.coalesce(last_reset, F.lit(entry_state)) + F.col("flips")) % 2 == 1
            for entry_state in (0, 1)
        )
    )
    return with_flips.withColumn("states", states).drop("flips")


def _preceding_rows_window(partition_cols: Sequence[str], order: str) -> Window:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
