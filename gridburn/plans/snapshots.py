"""Jobs that select, verify and read map snapshots."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.functions import tags
from gridburn.operators import features, snapshots
from gridburn.operators.years import get_distinct_years
from gridburn.plans.common import load_selected_snapshots, verify_snapshots
from gridburn.runtime import resolve_output_folder
from gridburn.sources import snapshots as scans
from gridburn.sources.osm_pbf_source import read_pbf
from gridburn.sources.store import YearTable, write_report
from gridburn.sources.tables import load
from gridburn.sources.weights import read_weights

log = logging.getLogger(__name__)


def select_snapshots(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Select a snapshot from the mirrors for each requested year, searching backward from year end.

    Years with no snapshot are logged as errors; with `strict` they raise LookupError.
    """
    selected = load_selected_snapshots(spark, data_dir)
    if missing_years := sorted(
        row.snapshot_year for row in selected.where("NOT found").collect()
    ):
        message = f"no mirror has a snapshot near the end of {missing_years}"
        if strict:
            raise LookupError(message)
        log.error(message)
    return selected


def acquire_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each requested year's snapshot, verify its file sizes, and record its provenance."""
    verified, _ = verify_snapshots(spark, data_dir)
    provenance = snapshots.provenance(verified)
    provenance_table = YearTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/provenance",
        file_format="json",
        ignoreNullFields=False,
    )
    provenance_table.replace(provenance, get_distinct_years(provenance))
    return verified


def plan_download_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshot parts that still need downloading, with the byte offset to resume each from."""
    return snapshots.find_download_retries(load(spark, data_dir, "snapshot_files"))


def read_pbf_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read nodes, ways and relations from the PBF files in `snapshot_files` or `folder`.

    Incomplete or undecodable files produce no rows and are quarantined with their error.
    """
    return _read_entities(spark, data_dir, out_dir, folder, "pbf")


def read_xml_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read nodes, ways and relations from the bzip2 XML files in `snapshot_files` or `folder`.

    Incomplete or undecodable files produce no rows and are quarantined with their error.
    """
    return _read_entities(spark, data_dir, out_dir, folder, "bz2")


def count_ways_in_files(
    spark: SparkSession, snapshot_dir: str, weights_file: str
) -> DataFrame:
    """Count ways and their node references per weighted tag in PBF files, to estimate the size of a run.

    Nodes (the bulk of a snapshot) and relations are not decoded. If an error is still detected
    in a file, the whole file is excluded from the counts.
    """
    ways, _ = scans.separate_problems(
        read_pbf(spark, snapshot_dir, where="kind IN ('way', 'problem')"), "file_path"
    )
    weighted_ways = features.match_weights(
        ways, read_weights(spark, weights_file), cut_values=True
    )
    return weighted_ways.groupBy("tag", "weight").agg(
        F.expr("count(*) AS way_count"), F.expr("sum(size(refs)) AS ref_count")
    )


def _read_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    folder: str | None,
    suffix: str,
) -> DataFrame:
    if folder:
        key_col = "file_path"
        scanned = scans.scan_folder(spark, folder, (f".{suffix}",))
    else:
        downloads = load(spark, data_dir, "snapshot_files").where(
            f"endswith(url, '.{suffix}')"
        )
        key_col = "file_id"
        scanned = scans.scan_downloads(downloads)
    entities, problems = scans.separate_problems(scanned, key_col)
    write_report(
        problems, f"{resolve_output_folder(spark, out_dir)}/quarantined_{suffix}_files"
    )
    return entities.withColumn("tags", tags.sorted_tags("tags")).selectExpr(
        key_col,
        "kind",
        "entity_id",
        "lon",
        "lat",
        "coalesce(refs, array()) AS refs",
        "coalesce(transform(members, m -> concat_ws(':', m.kind, string(m.ref), m.role)), array()) AS members",
        "tags",
    )
