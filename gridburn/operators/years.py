"""Year filters that use literal predicates to enable predicate pushdown and partition pruning."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_distinct_years(df: DataFrame) -> list[int]:
    """Return the distinct snapshot years in ascending order."""
    return sorted(
        row.snapshot_year for row in df.select("snapshot_year").distinct().collect()
    )


def filter_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return the rows for the given years."""
    return df.where(F.col("snapshot_year").isin(list(years)))


def filter_latest_year(df: DataFrame) -> DataFrame:
    """Return the rows for the latest year in `df`."""
    return filter_years(df, get_distinct_years(df)[-1:])
