"""Tests for incremental refresh of stored tiles and year folders based on input changes."""

import json
from dataclasses import replace

from gridburn.grid import Grid
from gridburn.operators import features
from gridburn.plans.folders import FolderRun, finish_folders
from gridburn.sources.tile_store import TileStore
from tests import encoders
from tests.support import (
    assert_same_rows,
    stat_files,
    collect_rows,
    stop_before_commit,
    write_files,
)

# One row of three tiles, each 4x4 cells.
GRID = Grid(west=0.0, north=4.0, res=1.0, width=12, height=4, tile_side=4)
EXPORT_ROWS = [
    ("LINESTRING(2.5 3.5,5.5 3.5)", "road=a", 4),
    ("POINT(4.5 3.5)", "rail=b", 10),
    ("POINT(9.5 0.5)", "rail=b", 10),
    ("POINT(99 99)", "rail=b", 10),
    ("POINT(", "rail=b", 10),
]


def refresh(spark, folder, export_rows, grid=GRID):
    """Refresh the tile store and return statuses by (tile, tag), excluding `kept` units."""
    records = spark.createDataFrame(export_rows, "wkt string, tag string, weight int")
    statuses = TileStore(spark, str(folder)).refresh(records, grid)
    return {row[:2]: row[2] for row in collect_rows(statuses) if row[2] != "kept"}


def read_cell_totals(spark, folder):
    return (
        TileStore(spark, str(folder))
        .cells()
        .where("tag IS NULL")
        .select("cell_row", "cell_col", "value")
    )


def test_refresh_skips_unchanged_input_and_recomputes_only_changed_units(
    spark, tmp_path, monkeypatch
):
    refresh(spark, tmp_path, EXPORT_ROWS)
    parsed_wkts = set()
    original_decode = features.decode_wkt
    stats_before = stat_files(tmp_path)

    def spy_decode_wkt(df):
        parsed_wkts.update(row.wkt for row in df.collect())
        return original_decode(df)

    monkeypatch.setattr(features, "decode_wkt", spy_decode_wkt)
    assert refresh(spark, tmp_path, EXPORT_ROWS[::-1] * 2) == {}
    assert stat_files(tmp_path) == stats_before and not parsed_wkts

    edited_rows = [EXPORT_ROWS[0], ("POINT(5.5 3.5)", "rail=b", 10), *EXPORT_ROWS[3:]]
    expected_changes = {
        (2, "rail=b"): "redrawn",
        (2, None): "redrawn",
        (3, "rail=b"): "removed",
        (3, None): "removed",
    }
    assert refresh(spark, tmp_path, edited_rows) == expected_changes
    assert (
        parsed_wkts == {"POINT(5.5 3.5)"}
        and stats_before.items() <= stat_files(tmp_path).items()
    )
    assert_same_rows(
        read_cell_totals(spark, tmp_path), [(0, 2, 4), (0, 3, 4), (0, 4, 4), (0, 5, 14)]
    )


def test_refresh_is_atomic_and_weight_or_grid_change_invalidates_units(spark, tmp_path):
    refresh(spark, tmp_path, EXPORT_ROWS)
    with stop_before_commit("/units/"):
        refresh(spark, tmp_path, [])
    reweighted_rows = [(EXPORT_ROWS[0][0], "road=a", 300), *EXPORT_ROWS[1:]]
    assert refresh(spark, tmp_path, reweighted_rows).keys() == {
        (1, "road=a"),
        (1, None),
        (2, "road=a"),
        (2, None),
    }
    refresh(spark, tmp_path, reweighted_rows, replace(GRID, res=2.0, width=6, height=2))
    assert_same_rows(
        read_cell_totals(spark, tmp_path), [(0, 1, 300), (0, 2, 310), (1, 4, 10)]
    )


def write_yearly_inputs(folder):
    snapshot = [(1, 0.5, 3.5, {"road": "a"})]
    # The undecodable 2020 file is synthetic test data.
    contents = {
        "weights.json": '{"osm_categories": {"weights": {"road=a": 4, "rail=b": 10}}}',
        "years/2019/provenance.json": "{}",
        "years/2020/a.osm.pbf": encoders.encode_pbf(snapshot),
        "years/2020/b.osm.pbf": b"an error page",
        "years/2021/planet.osm.bz2": encoders.encode_xml_bz2(snapshot),
        "years/2021/empty.txt": "",
        "years/2022/planet.osm.pbf": encoders.encode_pbf(snapshot),
        "years/2022/_export.osm.pbf.txt": "POINT(1.5 3.5) road=a,rail=b\n",
        "years/2022/notes.csv": "who,when\n",
        "years/2023/export.txt": "POINT(1.5 3.5) road=a\n",
        "years/2023/csvs/a_001.csv": "WKT,BURN\nPOINT(2.5 3.5),7\n",
    }
    write_files(folder, contents)
    return [*(str(folder / name) for name in ("years", "weights.json", "out")), GRID]


EXPECTED_YEAR_SUMMARIES = [
    (2021, 0, 0, 4, 1, "snapshot"),
    (2022, 0, 1, 14, 2, "text"),
    (2023, 0, 2, 7, 1, "csv"),
]


def test_resumed_run_cleans_up_only_its_own_intermediates_for_completed_years(
    spark, tmp_path
):
    run_args = write_yearly_inputs(tmp_path)
    input_stats = stat_files(tmp_path / "years")
    run = FolderRun(spark, *run_args)
    run.draw()
    assert list((tmp_path / "out").rglob("*.csv"))
    assert_same_rows(run.finish(cleanup=True), EXPECTED_YEAR_SUMMARIES)

    assert len(list((tmp_path / "out/work/strips/data").iterdir())) == 1
    assert stat_files(tmp_path / "years") == input_stats and not list(
        (tmp_path / "out").rglob("*.csv")
    )
    assert {path.name for path in (tmp_path / "out/work").rglob("snapshot_year=*")} == {
        "snapshot_year=2020"
    }
    (report,) = (tmp_path / "out/unbuilt_years").glob("*.json")
    assert [entry["year"] for entry in json.loads(report.read_text())["years"]] == [
        2019,
        2020,
    ]

    # Cleanup deleted the shards, so a run on a different grid must shard the text again.
    fine_grid_df = finish_folders(spark, *run_args[:-1], replace(GRID, res=0.5))
    assert_same_rows(
        fine_grid_df,
        [
            (year, 1, 2 * col + 1, *rest)
            for year, _, col, *rest in EXPECTED_YEAR_SUMMARIES
        ],
    )


def test_rerun_reprocesses_only_changed_year_and_preserves_existing_files(
    spark, tmp_path
):
    run_args = write_yearly_inputs(tmp_path)
    with stop_before_commit("/total_"):
        finish_folders(spark, *run_args, cleanup=True)
    stats_before = stat_files(tmp_path / "out")
    write_files(tmp_path, {"years/2022/.more.txt": "POINT(3.5 3.5) rail=b\n"})

    assert_same_rows(
        finish_folders(spark, *run_args, cleanup=True),
        [*EXPECTED_YEAR_SUMMARIES, (2022, 0, 3, 10, 1, "text")],
    )
    assert stats_before.items() <= stat_files(tmp_path / "out").items()
    latest_write_dir = max((tmp_path / "out").glob("layers_*/data/*"))
    assert [path.name for path in latest_write_dir.glob("snapshot_year=*")] == [
        "snapshot_year=2022"
    ]
