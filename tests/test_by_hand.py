"""Test the relational jobs on a small dataset against manually computed results.

In 2024 the first three cells of the grid total 255, 256 and 945. In 2023 the first totals 7, and
one cell of tile 8 totals 3. The only relation is a triangle of two untagged ways.
"""

import math
from datetime import date, datetime

import pytest

from gridburn.grid import RES_300M
from gridburn.jobs import JOBS
from gridburn.plans import sql
from tests.support import assert_same_rows, write_tables

FAR_CELL_INDEX = 22_265
TOTAL_CELL_COUNT = 8_724_103_872
WEST, EAST = -180.000823371, -179.000823371
TOTAL_ID = "catalog/infra/2023/infra_2023_111320m"
TAGS_ID = "catalog/infra/2023/tags_2023_111320m"

LAYERS = [
    (2023, "a=x", 0, 0, 7),
    (2023, "a=x", FAR_CELL_INDEX, FAR_CELL_INDEX, 3),
    *((2024, "a=x", 0, col, 255) for col in range(3)),
    (2024, "a=y", 0, 2, 255),
    (2024, "b=x", 0, 1, 1),
    (2024, "b=x", 0, 2, 255),
    (2024, "c=x", 0, 2, 180),
]
TABLES = {
    "tile_pixels": [
        ("a=x", 2023, 2, 1, 0, -22_264, 7, None),
        ("a=x", 2023, 8, 1, 1, 1, 3, None),
        *(
            (tag, year, 1, 1, row, col, value, None)
            for year, tag, row, col, value in LAYERS[2:]
        ),
        ("a=x", 2024, 1, 2, 0, 0, 9, None),
        ("b=x", 2024, 19, 1, 0, 0, 5, None),
    ],
    "tag_weights": [("a=x", 1, 10), ("b=x", 2, None)],
    "shard_rows": [
        (1, 2023, "a_x_001.csv", None, None),
        (2, 2023, "unnumbered.csv", None, None),
    ],
    "run_requests": [
        (1, 2023, 1.0, -180.0, 87.999, -179.995, 88.0, 1, False),
        (2, 2024, -1.0, None, None, None, None, None, None),
    ],
    "asset_catalog": [(TOTAL_ID, "image", None)],
    "map_nodes": [
        (1, -179.997, 87.999, {"name": "hut"}),
        (2, 5.0, 6.0, None),
        (3, 7.0, 8.0, None),
    ],
    "map_ways": [
        (1, [2, 1], {"a": "other"}),
        (2, [3, 99], {"name": "cut"}),
        (3, [1, 2, 3], None),
        (4, [1, 3], None),
    ],
    "map_relations": [
        (1, [("way", 4, "outer"), ("way", 3, "outer")], {"type": "multipolygon"})
    ],
    "snapshot_listing": [
        ("old.pbf", "pbf", date(2023, 12, 25), 200, None, None),
        ("new.bz2", "archive", date(2023, 12, 31), 200, None, None),
        ("stale.pbf", "pbf", date(2024, 12, 24), 200, None, None),
    ],
    "snapshot_files": [
        (1, "old.pbf", 0, datetime(2024, 1, 2), 2**19, 9, bytes(2**19)),
        (2, "old.pbf", 0, datetime(2024, 1, 3), 2**19, 0, b"cut"),
    ],
}
SETTINGS = {
    "approx_score_quantiles": {"percentiles": (50,)},
    "distance_to_infrastructure": {"buffer": 1},
    "mean_overviews": {"levels": 1},
    "neighbourhood_pressure": {"radius": 1},
}


def area_km2(*rows):
    latitudes = (88.000761862916562 - (row + 0.5) * RES_300M for row in rows)
    return sum(
        (RES_300M * 111.32) ** 2 * math.cos(math.radians(latitude))
        for latitude in latitudes
    )


def pyramid_pixel(year, tile_no, level, row, col, value_sum):
    side = (22_264, 11_132, 5566, 2783, 1392, 696, 348, 174, 87)[level]
    return year, tile_no, level, row, col, side, side, value_sum / 4**level


# Excluded from the comparison because the output directory changes on every run.
UNCHECKED_COLUMNS = {"export_geotiff_pyramids": ["file_path"]}
EXPECTED = {
    "acquire_snapshots": [
        (
            2023,
            "ready",
            "old.pbf",
            date(2023, 12, 25),
            1,
            0.5,
            date(2024, 1, 2),
            True,
            False,
        ),
        (2024, "not_found", *[None] * 7),
    ],
    "approx_score_quantiles": [
        (2023, 1, 50, 1, 7),
        (2023, 8, 50, 1, 3),
        (2023, None, 50, 2, 3),
        (2024, 1, 50, 3, 256),
        (2024, None, 50, 3, 256),
    ],
    "assemble_ways": [
        ("node", 1, [-179.997], [87.999], False),
        ("way", 1, [5.0, -179.997], [6.0, 87.999], False),
    ],
    "distance_to_infrastructure": [(0, 0, 0, 3), (0, 0, 1, 5)],
    "dominant_layer": [
        (2023, 0, 0, "a=x", 7, 1.0),
        (2023, FAR_CELL_INDEX, FAR_CELL_INDEX, "a=x", 3, 1.0),
        (2024, 0, 0, "a=x", 255, 1.0),
        (2024, 0, 1, "a=x", 255, 255 / 256),
        (2024, 0, 2, "a=x", 255, 255 / 945),
    ],
    "export_geotiff_pyramids": [
        *(pyramid_pixel(2023, 1, level, 0, 0, 7) for level in range(9)),
        pyramid_pixel(2023, 8, 0, 1, 1, 3),
        *(pyramid_pixel(2023, 8, level, 0, 0, 3) for level in range(1, 9)),
        *(
            pyramid_pixel(2024, 1, 0, 0, col, total)
            for col, total in enumerate([255, 256, 945])
        ),
        *(
            pyramid_pixel(2024, 1, 1, 0, col, total)
            for col, total in enumerate([511, 945])
        ),
        *(pyramid_pixel(2024, 1, level, 0, 0, 1456) for level in range(2, 9)),
    ],
    "filter_entities_by_keys": [
        ("way", 1, "matched"),
        ("node", 1, "needed"),
        ("node", 2, "needed"),
    ],
    "key_subtotals": [
        (2023, "a", 0, 0, 7, 1),
        (2023, "a", FAR_CELL_INDEX, FAR_CELL_INDEX, 3, 1),
        (2024, "a", 0, 0, 255, 1),
        (2024, "a", 0, 1, 255, 1),
        (2024, "a", 0, 2, 510, 2),
        (2024, "b", 0, 1, 1, 1),
        (2024, "b", 0, 2, 255, 1),
        (2024, "c", 0, 2, 180, 1),
    ],
    "layer_coverage": [
        (2023, "a=x", 2, 2, area_km2(0, FAR_CELL_INDEX), 10, 1.0),
        (2024, "a=x", 3, 1, area_km2(0, 0, 0), 765, 765 / 1456),
        (2024, "a=y", 1, 0, area_km2(0), 255, 255 / 1456),
        (2024, "b=x", 2, 0, area_km2(0, 0), 256, 256 / 1456),
        (2024, "c=x", 1, 0, area_km2(0), 180, 180 / 1456),
    ],
    "layer_gain_and_loss": [
        (2024, "a=x", 1, 2, 1, 0.5),
        (2024, "a=y", 0, 1, 0, None),
        (2024, "b=x", 0, 2, 0, None),
        (2024, "c=x", 0, 1, 0, None),
    ],
    "layer_overlap": [
        (2024, "a=x", "a=y", 1, 3, 1, 1 / 3),
        (2024, "a=x", "b=x", 2, 3, 2, 2 / 3),
        (2024, "a=x", "c=x", 1, 3, 1, 1 / 3),
        (2024, "a=y", "b=x", 1, 1, 2, 0.5),
        (2024, "a=y", "c=x", 1, 1, 1, 1.0),
        (2024, "b=x", "c=x", 1, 2, 1, 0.5),
    ],
    "list_layers": [
        (2023, "a=x", "a_x", [1], [2, 8], 2, 2, 2),
        (2024, "a=x", "a_x", [1, 2], [1], 2, 4, 4),
        (2024, "a=y", "a_y", [1], [1], 1, 1, 1),
        (2024, "b=x", "b_x", [1], [1, 19], 2, 3, 2),
        (2024, "c=x", "c_x", [1], [1], 1, 1, 1),
    ],
    "make_request_tiles": [
        (1, 1, 0, 0, 1, 1, WEST, 87.999238137, EAST, 88.999238137),
        (1, 2, 1, 0, 1, 1, WEST, 86.999238137, EAST, 87.999238137),
    ],
    "mean_overviews": [
        (2023, 1, 0, 0, 7, 4, 1.75),
        (2023, 1, 11_132, 11_132, 3, 4, 0.75),
        (2024, 1, 0, 0, 511, 4, 127.75),
        (2024, 1, 0, 1, 945, 4, 236.25),
    ],
    "mosaic_layers": LAYERS,
    "name_request_assets": [
        (1, 1, None, 111_320, "infra_2023_111320m.tif", None, TOTAL_ID),
        (
            1,
            2,
            "a=x",
            111_320,
            "a_x_global_2023_111320m.tif",
            TAGS_ID,
            f"{TAGS_ID}/a_x_global_2023_111320m",
        ),
    ],
    "narrow_total_to_byte": [
        (2023, 0, 0, 7, 7, 7, False),
        (2023, FAR_CELL_INDEX, FAR_CELL_INDEX, 3, 3, 3, False),
        (2024, 0, 0, 255, 255, 255, False),
        (2024, 0, 1, 256, 255, 0, True),
        (2024, 0, 2, 945, 255, 177, True),
    ],
    "neighbourhood_pressure": [
        (0, 0, 255, 511, 511 / 4),
        (0, 1, 256, 1456, 1456 / 6),
        (0, 2, 945, 1201, 1201 / 6),
        (0, 3, 0, 945, 945 / 6),
        (1, 0, 0, 511, 511 / 6),
        (1, 1, 0, 1456, 1456 / 9),
        (1, 2, 0, 1201, 1201 / 9),
        (1, 3, 0, 945, 945 / 9),
    ],
    "nest_relation_rings": [(1, 3, 2, 3, False, 3, -179.997, 6.0, 7.0, 87.999)],
    "pending_tile_shards": [
        (2023, "a_x_001.csv", tile, "a_x", 1, 1)
        for tile in range(1, 19)
        if tile not in (2, 8)
    ],
    "place_tile_pixels": [
        (2023, "a=x", 1, 2, 0, 0, 7, True),
        (2023, "a=x", 1, 8, FAR_CELL_INDEX, FAR_CELL_INDEX, 3, False),
        (2024, "a=x", 2, 1, 0, 0, 9, False),
        *(
            (year, tag, 1, 1, row, col, value, False)
            for year, tag, row, col, value in LAYERS[2:]
        ),
    ],
    "request_area_stats": [(1, 2, 1, 7, 7, 3.5)],
    "reweight_index": [
        (2023, 0, 0, 7, 10, 3),
        (2023, FAR_CELL_INDEX, FAR_CELL_INDEX, 3, 10, 7),
        (2024, 0, 0, 255, 10, -245),
        (2024, 0, 1, 256, 10, -246),
        (2024, 0, 2, 945, 10, -935),
    ],
    "score_at_nodes": [(1, 0, 1, 256, ["a=x", "b=x"])],
    "score_histogram": [
        (2023, 0, TOTAL_CELL_COUNT - 2, TOTAL_CELL_COUNT),
        (2023, 3, 1, 2),
        (2023, 7, 1, 1),
        (2024, 0, TOTAL_CELL_COUNT - 3, TOTAL_CELL_COUNT),
        (2024, 255, 1, 3),
        (2024, 256, 1, 2),
        (2024, 945, 1, 1),
    ],
    "select_snapshots": [
        (2023, True, "pbf", date(2023, 12, 25), 6, "old.pbf"),
        (2024, False, *[None] * 4),
    ],
    "snap_request_bounds": [
        (1, True, WEST, 86.999238137, EAST, 88.999238137, 1, 2, 111_320),
        (2, False, *[None] * 7),
    ],
    "stitch_relation_rings": [(1, 3, [3, 4], [1, 2, 3, 1])],
    "stream_mosaic_layers": [(*layer, None) for layer in LAYERS],
    "sum_layers": [
        (2023, 0, 0, 7, 1),
        (2023, FAR_CELL_INDEX, FAR_CELL_INDEX, 3, 1),
        (2024, 0, 0, 255, 1),
        (2024, 0, 1, 256, 2),
        (2024, 0, 2, 945, 4),
    ],
    "top_blocks": [
        (2023, 1, 0, 0, 7, 1, 7, 0, 0),
        (2023, 2, 86, 86, 3, 1, 3, FAR_CELL_INDEX, FAR_CELL_INDEX),
        (2024, 1, 0, 0, 1456, 3, 945, 0, 2),
    ],
    "unpublished_assets": [(f"{TAGS_ID}/a_x_global_2023_111320m", 2023, False, 1, 1)],
}


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("few"), **TABLES)


@pytest.mark.parametrize("name", sql.list_job_names())
def test_job_matches_manually_computed_results(spark, few_rows, name):
    result = JOBS[name](spark, few_rows.folder, **SETTINGS.get(name, {}))
    assert_same_rows(result.drop(*UNCHECKED_COLUMNS.get(name, [])), EXPECTED[name])
