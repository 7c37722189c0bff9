"""Tests for asset publishing and the end-to-end yearly pipeline."""

import itertools
import json
from pathlib import Path

import pytest

from gridburn.__main__ import build_parser, main
from gridburn.grid import Grid
from gridburn.jobs import JOBS
from gridburn.plans import publishing, yearly
from gridburn.sources.asset_store import AssetStore
from tests import encoders, odd_rows
from tests.model import formats, maps, rasters
from tests.model.geometry import GridSpec
from tests.support import (
    assert_same_rows,
    stat_files,
    collect_rows,
    stop_before_commit,
    write_tables,
)

TOTAL_2024_PATH = "catalog/infra/2024/infra_2024_300m"


def test_publish_is_idempotent_and_isolates_asset_failures(spark, built, tmp_path):
    def publish(**options):
        manifest = publishing.publish_rasters(
            spark, built.folder, str(tmp_path), **options
        )
        return {row.asset_id: row.status for row in manifest.collect()}

    expected_ids = {row[0] for row in rasters.publish_rasters(built)}
    total_statuses = publish(merged_only=True)
    assert total_statuses == dict.fromkeys(
        [TOTAL_2024_PATH, "catalog/infra/2021/infra_2021_300m"], "imported"
    )
    metadata = json.loads(
        (tmp_path / "store" / TOTAL_2024_PATH / "asset.json").read_text()
    )
    assert metadata["properties"] == {"year": 2024, "resolution_m": 300}
    tiles = [
        formats.read_tiff(Path(tile["uri"].removeprefix("file:")).read_bytes())
        for tile in metadata["tiles"]
    ]
    expected_totals = [
        total
        for cell, total in rasters.compute_cell_totals(built).items()
        if cell[0] == 2024
    ]
    assert sorted(value for tile in tiles for value in tile.pixels.values()) == sorted(
        expected_totals
    )

    # Make one asset fail by creating a file at its directory path.
    failing_id = "catalog/infra/2024/tags_2024_300m/rail_main_global_2024_300m"
    (tmp_path / "store" / failing_id).parent.mkdir()
    (tmp_path / "store" / failing_id).touch()
    stats_before = stat_files(tmp_path / "store")
    layer_statuses = publish()
    assert layer_statuses.pop(failing_id).startswith("failed - ")
    assert layer_statuses == dict.fromkeys(
        expected_ids - total_statuses.keys() - {failing_id}, "imported"
    )
    assert stats_before.items() <= stat_files(tmp_path / "store").items()

    (tmp_path / "store" / failing_id).unlink()
    assert publish() == {failing_id: "imported"}
    assert publish() == {}
    manifest = AssetStore(spark, str(tmp_path / "store")).manifest()
    assert_same_rows(
        manifest.drop("source_id", "uri", "run"), rasters.publish_rasters(built)
    )


def test_interrupted_yearly_run_resumes_from_last_committed_stage(
    spark, built, tmp_path
):
    with stop_before_commit("/tiles/"):
        yearly.yearly_run(spark, built.folder, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            yearly.yearly_run(spark, built.folder, str(tmp_path)),
            maps.yearly_run(built),
        )

    attempts = {
        stage: len(list(tmp_path.rglob(f"{stage}/data/*")))
        for stage in ("entities", "shapes", "layers", "tiles")
    }
    assert attempts == {"entities": 1, "shapes": 1, "layers": 1, "tiles": 2}
    imported_ids = sorted(
        row[2] for row in maps.yearly_run(built) if row[3] == "imported"
    )
    assert (
        sorted(
            row.asset_id
            for row in AssetStore(spark, str(tmp_path / "store")).manifest().collect()
        )
        == imported_ids
    )
    unbuilt_years = json.loads(
        max((tmp_path / "unbuilt_years").glob("2*.json")).read_text()
    )["years"]
    reasons = {
        entry["year"]: entry["reason"].partition(":")[0] for entry in unbuilt_years
    }
    assert reasons == {
        2018: "not_found",
        2019: "missing",
        2020: "incomplete",
        2021: "unsupported",
        2022: "undecodable",
    }


def test_backfill_records_lineage_and_removes_intermediates(spark, built, tmp_path):
    lineage = yearly.backfill_years_with_lineage(spark, built.folder, str(tmp_path))
    provenance = {
        year: (url, date, *rest)
        for year, _, url, date, _, *rest in built.sql_rows("acquire_snapshots")
    }
    expected = {
        asset_id: (
            asset_id,
            year,
            maps.build_asset_names(year, tag)[1],
            1,
            status,
            *provenance[year],
            cell_count,
        )
        for year, tag, asset_id, status, cell_count, *_ in sorted(
            maps.yearly_run(built), key=str, reverse=True
        )
        if status == "imported"
    }
    assert {row[1] for row in expected.values()} == {2023, 2024}
    assert_same_rows(lineage.drop("uri"), expected.values())
    for year, record_dir in itertools.product(
        ("2023", "2024"), ("manifest", "provenance")
    ):
        assert (
            len(list((tmp_path / "store/catalog/infra" / year / record_dir).iterdir()))
            == 1
        )
    # Intermediate outputs remain only for the year that failed to decode.
    assert {path.name for path in (tmp_path / "stages").rglob("snapshot_year=*")} == {
        "snapshot_year=2022"
    }
    assert all("store" in path.parts for path in tmp_path.rglob("*.tif"))


def test_large_weight_is_not_truncated_and_grid_mismatch_fails_import(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        **odd_rows.build_all_tables()
        | {"tag_weights": [("ground=open_mine", 300, None)]},
    )
    out_dir = str(tmp_path / "out")
    bounds = (9, 19, 11, 21)
    regional_df = yearly.yearly_run(
        spark, tables.folder, out_dir, 2024, bounds=bounds, levels=1
    )
    assert (
        collect_rows(regional_df.select("status", "max_value"))
        == [("imported", 300)] * 2
    )
    store = AssetStore(spark, f"{out_dir}/store")
    cell_counts = (
        store.read_cells(regional_df).groupBy("asset_id", "cell_value").count()
    )
    assert_same_rows(
        cell_counts, regional_df.select("asset_id", "max_value", "cell_count")
    )
    overview_sums = (
        store.read_overviews(regional_df).groupBy("asset_id").sum("mean_value")
    )
    assert_same_rows(overview_sums, regional_df.selectExpr("asset_id", "value_sum / 4"))

    stats_before = stat_files(tmp_path / "out/store")
    statuses = [
        row.status
        for row in yearly.yearly_run(
            spark, tables.folder, out_dir, 2024, levels=1
        ).collect()
    ]
    assert len(statuses) == 2 and all(
        status.startswith("failed - the store holds") for status in statuses
    )
    assert stats_before.items() <= stat_files(tmp_path / "out/store").items()
    assert [row.status for row in store.manifest().collect()] == ["imported"] * 2


def test_pyramid_publish_is_idempotent_and_reads_prune_to_one_asset_level(
    spark, built, tmp_path
):
    first_run_rows = collect_rows(
        publishing.publish_asset_pyramids(spark, built.folder, str(tmp_path), levels=3)
    )
    stats_before = stat_files(tmp_path)
    assert_same_rows(
        publishing.publish_asset_pyramids(spark, built.folder, str(tmp_path), levels=3),
        first_run_rows,
    )
    assert stat_files(tmp_path) == stats_before

    levels = json.loads(
        (tmp_path / "store" / TOTAL_2024_PATH / "asset.json").read_text()
    )["levels"]
    sizes = [
        (level["level"], *(level["grid"][key] for key in ("width", "height", "res_m")))
        for level in levels
    ]
    assert sizes == [
        (1, 66_792, 32_654, 600),
        (2, 33_396, 16_327, 1200),
        (3, 16_698, 8164, 2400),
    ]
    # Deliberately corrupt every other Parquet file to verify that none of them is read.
    for path in tmp_path.rglob("*.parquet"):
        if f"file:{path}" not in levels[1]["uris"]:
            path.write_bytes(b"")
    level_df = AssetStore(spark, str(tmp_path / "store")).read_overviews(
        spark.sql(f"SELECT '{TOTAL_2024_PATH}' AS asset_id"), 2
    )
    assert_same_rows(
        level_df, [row for row in first_run_rows if row[:2] == (TOTAL_2024_PATH, 2)]
    )


def test_cli_runs_single_year_with_custom_options(spark, built, tmp_path):
    options = "--year 2024 --resolution 0.001 --bounds -1 19 10.05 30 --tile-deg 1 --shard-size 2 --merged-only"
    output_args = ["--out-dir", str(tmp_path), "--result", str(tmp_path / "result")]
    main(["yearly_run", built.folder, *output_args, *options.split(), "--cleanup"])

    grid = Grid.covering((-1, 19, 10.05, 30), 0.001)
    rows = maps.yearly_run(
        built,
        GridSpec(grid.west, grid.north, grid.res, grid.width, grid.height),
        metres=110,
    )
    expected = [
        (*row[:3], "withheld" if row[1] else "imported", *row[4:])
        for row in rows
        if row[0] == 2024
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)
    published = [
        formats.read_tiff(path.read_bytes())
        for path in (tmp_path / "store").rglob("*.tif")
    ]
    assert [sum(len(raster.pixels) for raster in published)] == [
        row[4] for row in expected if row[1] is None
    ]


def test_yearly_run_supports_legacy_mode(spark, built):
    expected = [row for row in maps.yearly_run(built, legacy=True) if row[0] == 2024]
    assert_same_rows(
        yearly.yearly_run(spark, built.folder, year=2024, legacy=True), expected
    )


def test_builds_year_from_raw_files(spark, built, tmp_path):
    def build():
        return yearly.build_from_files(
            spark, str(tmp_path / "map"), str(tmp_path / "weights.json"), 2024
        )

    weights = {tag: weight for tag, weight, _ in odd_rows.WEIGHT_ROWS}
    (tmp_path / "weights.json").write_text(
        json.dumps({"osm_categories": {"weights": weights}})
    )
    (tmp_path / "map").mkdir()
    with pytest.raises(ValueError, match="missing"):
        build()
    (tmp_path / "map" / "nodes.osm.pbf").write_bytes(
        encoders.encode_pbf(odd_rows.NODES)
    )
    (tmp_path / "map" / "rest.osm.bz2").write_bytes(
        encoders.encode_xml_bz2([], odd_rows.WAYS, odd_rows.RELATIONS)
    )
    assert_same_rows(
        build(),
        [
            (*row[:3], "imported", *row[4:])
            for row in maps.yearly_run(built)
            if row[0] == 2024
        ],
    )


def test_cli_help_lists_all_jobs():
    assert set(JOBS) <= set(build_parser().format_help().split())
