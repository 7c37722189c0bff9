"""Tests for pipeline stages that exchange data through files, using non-default grids."""

import json

import pytest

from gridburn.grid import RES_100M, Grid
from gridburn.jobs import JOBS
from gridburn.plans import stages
from gridburn.sources.store import Table
from tests.support import assert_same_rows, collect_rows, write_tables

BOUNDS = (9.99, 19.9, 10.035, 20.2)
REGIONAL_GRID = Grid.covering(BOUNDS, RES_100M, tile_deg=0.02)


def test_tile_pixel_jobs_use_custom_grid(spark, tmp_path):
    grid = Grid(west=5.0, north=9.0, res=0.5, width=7, height=7, tile_side=4)
    tables = write_tables(
        tmp_path, tile_pixels=[("a=b", 2024, 4, 1, 2, 1, 6, None)], asset_catalog=[]
    )

    def collect_single_row(job_name, **job_options):
        (row,) = collect_rows(
            JOBS[job_name](spark, tables.folder, grid=grid, **job_options)
        )
        return row

    assert collect_single_row("mosaic_layers") == (2024, "a=b", 6, 5, 6)
    assert collect_single_row("sum_layers") == (2024, 6, 5, 6, 1)
    assert collect_single_row("mean_overviews", levels=1) == (2024, 1, 3, 2, 6, 2, 3.0)
    assert collect_single_row("write_geotiff_tiles")[:-1] == (
        2024,
        4,
        3,
        3,
        7.0,
        7.0,
        1,
        6,
        12,
        6,
    )
    assert (
        collect_single_row("publish_rasters", merged_only=True)[0]
        == "catalog/infra/2024/infra_2024_55660m"
    )


def test_index_from_folder_selects_input_format_per_year(spark, tmp_path):
    input_files = {
        "weights.json": '{"osm_categories": {"weights": {"road=street": 4, "rail=main": 10}}}',
        "years/2022/export.txt": "POINT(0.5 0.5) road=street\nPOINT(0.6 0.6) road=street,rail=main\nnot a feature\n",
        "years/2023/export.txt": "POINT(1.5 0.5) road=street\n",
        "years/2023/a_001.csv": "WKT,BURN\nPOINT(0.5 0.5),3\nPOINT(0.5 0.5),300\nPOINT(,3\n",
        "years/2023/a_380_002.csv": "WKT,BURN\nPOINT(0.5 0.5),7\n",
        "years/2023/a_b_001.csv": "WKT,BURN\nPOINT(0.5 0.5),1\n",
        "years/2024/export.txt": "POINT(1.5 0.5) road=street\n",
        "years/2024/unnumbered.csv": "WKT,BURN\nPOINT(0.5 0.5),3\n",
    }
    for name, content in input_files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    paths = (str(tmp_path / name) for name in ("years", "weights.json", "out"))
    result_df = stages.index_from_folder(spark, *paths, Grid(0.0, 1.0, 1.0, 2, 1, 2))
    assert_same_rows(
        result_df, [(2022, 0, 0, 14, 2, "text"), (2023, 0, 0, 8, 2, "csv")]
    )
    rejected_df = (
        Table(spark, str(tmp_path / "out/unusable_records"))
        .read()
        .select("snapshot_year", "problem")
    )
    assert_same_rows(
        rejected_df, [(2023, "bad_burn"), (2023, "invalid_wkt"), (2024, "bad_name")]
    )
