"""Select the map snapshot for each year and verify its downloaded files."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Mirror(NamedTuple):
    """A snapshot source and the maximum age of its snapshots, measured from the end of the year."""

    name: str
    max_age_days: int
    first_year: int | None = None


# In order of preference.
MIRRORS = (
    Mirror("pbf", max_age_days=6, first_year=2020),
    Mirror("archive", max_age_days=60),
)

IS_COMPLETE = "(length(content) > 0 AND (coalesce(expected_bytes, 0) <= 0 OR length(content) = expected_bytes))"


def get_requested_years(requests: DataFrame) -> DataFrame:
    """Return the distinct requested years, including those from invalid requests."""
    return requests.select("snapshot_year").dropna().distinct()


def select_snapshots(
    years: DataFrame, listing: DataFrame, mirrors: Sequence[Mirror] = MIRRORS
) -> DataFrame:
    """Select the snapshot for each year as of 31 December.

    Mirror priority takes precedence over recency. A listing entry can only match year ends within
    its mirror's `max_age_days`, so this as-of join can run as an equi-join on the year.
    """
    mirror_rules = F.create_map(
        *(
            column
            for rank, mirror in enumerate(mirrors)
            for column in (
                F.lit(mirror.name),
                F.struct(
                    F.lit(rank).alias("rank"),
                    F.lit(mirror.max_age_days).alias("max_age_days"),
                    F.lit(mirror.first_year).cast("int").alias("first_year"),
                ),
            )
        )
    )
    candidates = listing.withColumn(
        "rule", F.try_element_at(mirror_rules, "mirror")
    ).selectExpr(
        "mirror",
        "snapshot_date",
        "rule",
        "CASE WHEN status = 200 THEN url WHEN status = 302 AND redirect_status = 200 THEN redirect_url END AS url",
        "explode(sequence(year(snapshot_date), year(date_add(snapshot_date, rule.max_age_days)))) AS snapshot_year",
    )
    selected = (
        candidates.selectExpr(
            "*", "datediff(make_date(snapshot_year, 12, 31), snapshot_date) AS age_days"
        )
        .where("url IS NOT NULL AND age_days <= rule.max_age_days")
        .where("rule.first_year IS NULL OR snapshot_year >= rule.first_year")
        .groupBy("snapshot_year")
        .agg(
            F.expr(
                "min(struct(rule.rank, age_days, url, mirror, snapshot_date)) AS pick"
            )
        )
    )
    return years.join(selected, "snapshot_year", "left").selectExpr(
        "snapshot_year",
        "pick IS NOT NULL AS found",
        "pick.mirror",
        "pick.snapshot_date",
        "pick.age_days",
        "pick.url",
    )


def get_latest_downloads(snapshot_files: DataFrame) -> DataFrame:
    """Return the latest complete download per `url` and `piece_no`, with nulls if there is none."""
    download_sql = "struct(file_id, length(content) AS bytes, fetched_at, resumed_from)"
    pieces = snapshot_files.selectExpr(
        "url", "piece_no", f"IF({IS_COMPLETE}, {download_sql}, NULL) AS download"
    )
    latest = pieces.groupBy("url", "piece_no").agg(F.expr("max(download) AS download"))
    return latest.select("url", "piece_no", "download.*")


def find_download_retries(snapshot_files: DataFrame) -> DataFrame:
    """Return the retry action for each piece that has no complete download.

    If the latest attempt is shorter than a known expected size, it resumes from its last byte.
    Otherwise the download restarts.
    """
    attempt_sql = "struct(file_id, bigint(coalesce(length(content), 0)) AS bytes, nullif(expected_bytes, 0) AS expected)"
    attempts = snapshot_files.selectExpr(
        "url", "piece_no", f"{attempt_sql} AS attempt", f"{IS_COMPLETE} AS is_complete"
    )
    pieces = attempts.groupBy("url", "piece_no").agg(
        F.expr("count(*) AS attempt_count"),
        F.expr("count_if(is_complete) AS done"),
        F.expr("max(attempt) AS latest"),
    )
    resume_from_sql = "IF(latest.bytes < latest.expected, latest.bytes, 0)"
    return pieces.where("done = 0").selectExpr(
        "url",
        "piece_no",
        "attempt_count",
        f"IF({resume_from_sql} > 0, 'resume', 'restart') AS action",
        f"{resume_from_sql} AS resume_from",
        f"latest.expected - {resume_from_sql} AS bytes_left",
    )


def verify_downloads(
    selected_snapshots: DataFrame, latest_downloads: DataFrame
) -> DataFrame:
    """Return the `status` of each selected snapshot, with provenance columns for those that are ready.

    `latest_downloads` is the output of `get_latest_downloads`.
    """
    download_stats = latest_downloads.groupBy("url").agg(
        F.expr("count(*) AS piece_count"),
        F.expr("count(file_id) AS complete_count"),
        F.expr("bround(sum(bytes) / 1048576, 2) AS size_mb"),
        F.expr("date(max(fetched_at)) AS download_date"),
        F.expr("count_if(resumed_from > 0) > 0 AS resumed"),
    )
    with_status = selected_snapshots.join(download_stats, "url", "left").selectExpr(
        "*",
        "endswith(url, '.bz2') AS compressed",
        """CASE WHEN url IS NULL THEN 'not_found'
                WHEN NOT (endswith(url, '.pbf') OR endswith(url, '.bz2')) THEN 'unsupported'
                WHEN piece_count IS NULL THEN 'missing'
                WHEN complete_count < piece_count THEN 'incomplete'
                ELSE 'ready' END AS status""",
    )
    provenance_columns = (
        "piece_count",
        "size_mb",
        "download_date",
        "resumed",
        "compressed",
    )
    return with_status.selectExpr(
        "snapshot_year",
        "status",
        "url",
        "snapshot_date",
        *(
            f"IF(status = 'ready', {name}, NULL) AS {name}"
            for name in provenance_columns
        ),
    )


def provenance(verified: DataFrame) -> DataFrame:
    """Return one provenance record per ready snapshot. `source_id` is stable across repeated downloads."""
    source_id_sql = "left(sha2(to_json(struct(url, snapshot_date, piece_count, size_mb)), 256), 16) AS source_id"
    ready = verified.where("status = 'ready'")
    return ready.selectExpr(
        "snapshot_year AS year_requested", "* EXCEPT (status)", source_id_sql
    )
