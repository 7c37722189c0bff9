"""Tests for persisted job outputs and for job behavior on interruption, rerun and input changes."""

import json
import logging

import pytest
from pyspark.errors import SparkRuntimeException

from gridburn.grid import Grid
from gridburn.plans import drawing, entities, history, rasters, snapshots, text
from gridburn.sources.store import Table, YearTable
from tests import odd_rows
from tests.model import rasters as raster_model
from tests.model import text as text_model
from tests.support import (
    assert_same_rows,
    stat_files,
    read_report_rows,
    collect_rows,
    stop_before_commit,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (text.split_text_to_shards, "shards"),
        (drawing.rasterize_shards, "pixels"),
        (drawing.resume_stopped_run, "resumed_rasters"),
        (rasters.mosaic_layers, "mosaics"),
        (entities.export_feature_text, "lines"),
        (history.update_index_incrementally, "current_index"),
    ],
)
def test_rerun_recomputes_only_uncommitted_output(spark, built, tmp_path, job, table):
    def stat_table_files():
        return {
            path: stats
            for path, stats in stat_files(tmp_path).items()
            if table in path.parts
        }

    with stop_before_commit(f"/{table}/"):
        job(spark, built.folder, str(tmp_path))
    first_run_rows = collect_rows(job(spark, built.folder, str(tmp_path)))
    stats_before = stat_table_files()
    assert (
        first_run_rows
        and stats_before
        and len(set(first_run_rows)) == len(first_run_rows)
    )
    assert_same_rows(job(spark, built.folder, str(tmp_path)), first_run_rows)
    assert stat_table_files() == stats_before


def test_runs_incrementally_by_tile(spark, built, tmp_path):
    expected = raster_model.rasterize_shards(built)
    partial_df = drawing.rasterize_shards(
        spark, built.folder, str(tmp_path), tiles=[9, 10]
    )
    assert_same_rows(partial_df, [row for row in expected if row[2] in (9, 10)])
    assert_same_rows(
        drawing.rasterize_shards(spark, built.folder, str(tmp_path)), expected
    )
    assert len(list(tmp_path.rglob("snapshot_year=2023/tile_no=10"))) == 1

    (report,) = tmp_path.rglob("unusable_rows")
    invalid_ids = {row.row_id for row in built.shard_rows} - {
        row.row_id for row, _ in raster_model.parse_valid_shard_rows(built)
    }
    assert {
        row.row_id for row in Table(spark, str(report)).read().collect()
    } == invalid_ids


def test_runs_incrementally_by_layer(spark, built, tmp_path):
    rasters.mosaic_layers(spark, built.folder, str(tmp_path), tags=["road=street"])
    assert_same_rows(
        rasters.mosaic_layers(spark, built.folder, str(tmp_path)),
        built.sql_rows("mosaic_layers"),
    )
    assert len(list(tmp_path.rglob("snapshot_year=2024/layer=road_street*"))) == 1


def test_runs_incrementally_by_year(spark, built, tmp_path):
    text.split_text_to_shards(spark, built.folder, str(tmp_path), years=[2023])
    assert_same_rows(
        text.split_text_to_shards(spark, built.folder, str(tmp_path)),
        text_model.split_text_to_shards(built),
    )
    assert len(list(tmp_path.rglob("2023/road_street_001.csv"))) == 1

    partial_df = history.update_index_incrementally(
        spark, built.folder, str(tmp_path), until=2023
    )
    assert {row[:2]: row[2] for row in collect_rows(partial_df)} == {
        cell[1:]: total
        for cell, total in text_model.index(built).items()
        if cell[0] == 2023
    }
    final_df = history.update_index_incrementally(spark, built.folder, str(tmp_path))
    assert_same_rows(final_df, text_model.update_index_incrementally(built))


def test_input_or_grid_change_invalidates_stored_results(spark, tmp_path):
    def count_cells(**options):
        return drawing.rasterize_shards(
            spark, str(tmp_path), str(tmp_path / "out"), **options
        ).count()

    write_tables(tmp_path, shard_rows=[(1, 2024, "a_001.csv", "POINT(1.1 1.1)", 5)])
    assert count_cells() == 1
    write_tables(tmp_path, shard_rows=[(2, 2024, "a_001.csv", "POINT(1.2 1.2)", 5)])
    assert count_cells() == 2
    assert count_cells(grid=Grid.covering(res=1.0)) == 1


def test_empty_rebuild_drops_only_its_year_partition(spark, tmp_path):
    pixels = [("road=street", year, 1, 1, 0, 0, 5, None) for year in (2023, 2024)]
    write_tables(
        tmp_path,
        tile_pixels=pixels,
        feature_lines=[(1, 2024, "a", None, None)],
        tag_weights=odd_rows.WEIGHT_ROWS,
    )
    for _ in range(2):
        summary = history.rebuild_year_in_store(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_same_rows(summary, [(2023, 1, "kept", 1, 5, 5)])
    assert YearTable(spark, str(tmp_path / "out" / "yearly_totals")).read().count() == 1
    assert len(list(tmp_path.rglob("snapshot_year=2023"))) == 1


def test_malformed_lines_are_quarantined(spark, built, tmp_path):
    counts = collect_rows(text.feature_line_audit(spark, built.folder, str(tmp_path)))
    quarantined = Table(spark, str(tmp_path / "quarantined_lines")).read()
    malformed = [
        row[:4]
        for row in counts
        if row[2] in ("no_geometry", "unclosed", "no_tags", "invalid_wkt")
    ]
    assert_same_rows(
        quarantined.groupBy("snapshot_year", "extract_name", "outcome").count(),
        malformed,
    )


def test_writes_provenance_record_for_each_ready_year(spark, built, tmp_path):
    snapshots.acquire_snapshots(spark, built.folder, str(tmp_path))
    assert sorted(row["year_requested"] for row in read_report_rows(tmp_path)) == [
        2022,
        2023,
        2024,
    ]
    (path,) = tmp_path.rglob("snapshot_year=2024/part-*.json")
    expected = {
        "url": "m/2024.pbf",
        "download_date": "2025-03-12",
        "resumed": True,
        "compressed": False,
    }
    assert expected.items() <= json.loads(path.read_text()).items()


def test_missing_snapshot_logs_error_or_raises_in_strict_mode(spark, built, caplog):
    with caplog.at_level(logging.ERROR):
        snapshots.select_snapshots(spark, built.folder)
    assert "[2018]" in caplog.text
    with pytest.raises(LookupError, match="2018"):
        snapshots.select_snapshots(spark, built.folder, strict=True)


def test_strict_narrowing_fails_on_overflow(spark, built):
    with pytest.raises(SparkRuntimeException, match="does not fit into a byte"):
        rasters.narrow_total_to_byte(spark, built.folder, strict=True).count()
