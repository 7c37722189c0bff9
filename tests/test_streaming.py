"""Test that streaming jobs match batch results for any micro-batch split and recover from interruptions."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from gridburn.operators import layers
from gridburn.plans import history
from gridburn.runtime import get_shared_folder
from gridburn.sources.store import UnitTable
from gridburn.streaming import jobs, sinks
from tests import odd_rows
from tests.model import text
from tests.support import assert_same_rows, stat_files, stop_before_commit, write_tables

STREAMING_CASES = [
    (jobs.stream_infrastructure_index, "feature_lines", text.infrastructure_index),
    (jobs.stream_hourly_intake, "feature_lines", text.stream_hourly_intake),
    (jobs.stream_split_to_shards, "feature_lines", text.stream_split_to_shards),
    (
        jobs.stream_mosaic_layers,
        "tile_pixels",
        lambda tables: tables.sql_rows("stream_mosaic_layers"),
    ),
]


@pytest.mark.parametrize(("job", "table", "expected"), STREAMING_CASES)
def test_result_is_independent_of_batching_and_restarts(
    spark, built, tmp_path, job, table, expected
):
    rows = getattr(odd_rows, table)()
    write_tables(tmp_path, tag_weights=odd_rows.WEIGHT_ROWS, **{table: rows[0::3]})
    write_tables(tmp_path, **{table: rows[1::3]})
    job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1)
    write_tables(tmp_path, **{table: rows[2::3]})
    assert_same_rows(
        job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1),
        expected(built),
    )


def test_batch_interrupted_before_commit_is_counted_exactly_once(
    spark, built, tmp_path
):
    rows = odd_rows.feature_lines()
    write_tables(tmp_path, tag_weights=odd_rows.WEIGHT_ROWS, feature_lines=rows[::2])
    jobs.stream_hourly_intake(spark, str(tmp_path), str(tmp_path / "out"))
    write_tables(tmp_path, feature_lines=rows[1::2])
    with stop_before_commit("hourly_intake"):
        jobs.stream_hourly_intake(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        jobs.stream_hourly_intake(spark, str(tmp_path), str(tmp_path / "out")),
        text.stream_hourly_intake(built),
    )


def test_upsert_batch_is_idempotent_on_replay(spark, tmp_path):
    def merge_counts(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    batch_df = spark.createDataFrame([("a", 1)], "key string, count bigint")
    for batch_id in (0, 0, 1, 1):
        sinks.upsert_batch(
            UnitTable(spark, str(tmp_path), ["key"]), batch_df, merge_counts, batch_id
        )
    assert_same_rows(UnitTable(spark, str(tmp_path), ["key"]).read(), [("a", 2)])


def test_totals_are_aggregated_once_per_batch(spark, tmp_path, monkeypatch):
    sum_strips_spy = Mock(wraps=layers.sum_strips)
    monkeypatch.setattr(layers, "sum_strips", sum_strips_spy)
    write_tables(tmp_path, tag_weights=odd_rows.WEIGHT_ROWS)
    for tags in ("road=street", "road=street,rail=main"):
        write_tables(
            tmp_path, feature_lines=[(0, 2024, "a", f"POINT(1 2) {tags}", None)]
        )
    index_df = jobs.stream_infrastructure_index(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )
    assert_same_rows(index_df.select("total", "layer_count"), [(17, 2)])
    assert sum_strips_spy.call_count == 2


def test_streamed_shards_have_header_and_respect_shard_size(spark, tmp_path):
    lines = [(n, 2024, "a", "LINESTRING(1 2,3 4) road=street", None) for n in range(7)]
    write_tables(tmp_path, tag_weights=odd_rows.WEIGHT_ROWS, feature_lines=lines)
    jobs.stream_split_to_shards(
        spark, str(tmp_path), str(tmp_path / "out"), shard_size=3
    )
    shards = [
        path.read_text().splitlines() for path in (tmp_path / "out").rglob("part-*.csv")
    ]
    assert all(shard[0] == "WKT,BURN" and len(shard) <= 4 for shard in shards)
    assert [record for shard in shards for record in shard[1:]] == [
        '"LINESTRING(1 2,3 4)",5'
    ] * 7


def test_batch_accesses_only_affected_partition_and_cleans_up_scratch(spark, tmp_path):
    def ingest_lines(*lines):
        write_tables(
            tmp_path, feature_lines=[(0, 2024, "a", line, None) for line in lines]
        )
        return jobs.stream_infrastructure_index(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    def list_data_files():
        return set((tmp_path / "out/live_index/data").rglob("*.parquet"))

    write_tables(tmp_path, tag_weights=odd_rows.WEIGHT_ROWS)
    scratch_before = stat_files(get_shared_folder(spark).removeprefix("file:"))
    ingest_lines("POINT(-179 87) road=street", "POINT(100 0) road=street")
    files_before = list_data_files()
    other_region_files = {
        path: path.read_bytes() for path in files_before if "region=1" not in path.parts
    }
    # Corrupt the other region's files so that the next batch fails if it reads them.
    for path in other_region_files:
        path.write_bytes(b"damaged")
    ingest_lines("POINT(-179 87) rail=main")
    assert other_region_files and {
        path.parent.name for path in list_data_files() - files_before
    } == {"region=1"}
    assert stat_files(get_shared_folder(spark).removeprefix("file:")) == scratch_before
    for path, content in other_region_files.items():
        path.write_bytes(content)
    assert_same_rows(ingest_lines().select("total", "layer_count"), [(17, 2), (5, 1)])


@pytest.mark.parametrize(
    "job",
    [*(case[0] for case in STREAMING_CASES[:3]), history.update_index_incrementally],
)
def test_rerun_with_changed_weights_is_rejected(spark, tmp_path, job):
    write_tables(
        tmp_path,
        tag_weights=[("a=b", 1, None)],
        feature_lines=[(1, 2024, "a", "POINT(1 2) a=b", None)],
    )
    job(spark, str(tmp_path), str(tmp_path / "out"))
    changed_tables = write_tables(
        tmp_path / "changed", tag_weights=[("a=b", 2, None)], feature_lines=[]
    )
    with pytest.raises(ValueError, match="other weights"):
        job(spark, changed_tables.folder, str(tmp_path / "out"))
