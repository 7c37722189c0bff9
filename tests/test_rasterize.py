"""Rasterizer tests on a one-degree grid, where geometries can fall exactly on cell edges and corners."""

import random

import pytest

from gridburn.grid import STANDARD_GRID, Grid
from gridburn.operators import features, layers, legacy, rasterize, strips
from tests.model.geometry import GridSpec, parse, touched
from tests.model.text import group_by_key
from tests.support import collect_rows

UNIT_GRID = Grid(west=0.0, north=8.0, res=1.0, width=8, height=8, tile_side=3)


def rasterize_wkts(spark, wkts, grid=UNIT_GRID, frame=rasterize.on_grid):
    shapes = features.decode_wkt(
        spark.createDataFrame(list(enumerate(wkts)), "n int, wkt string")
    )
    cells = strips.explode_strips(rasterize.burn(frame(shapes, grid), ["n"])).select(
        "n", "cell_row", "cell_col"
    )
    cells_by_shape = group_by_key((row[0], row[1:]) for row in collect_rows(cells))
    return [sorted(cells_by_shape[n]) for n in range(len(wkts))]


def render_ascii_grid(totals):
    values = {
        row[:2]: row[2]
        for row in collect_rows(totals.select("cell_row", "cell_col", "total"))
    }
    return [
        " ".join(f"{values.get((row, col), '.'):>2}" for col in range(8))
        for row in range(8)
    ]


def test_cell_bounds_include_west_and_north_edges(spark):
    cases = {
        "POINT(2 6)": [(2, 2)],
        "POINT(0 8)": [(0, 0)],
        "POINT(8 0)": [],
        "LINESTRING(0.5 7.5,2.5 5.5)": [(0, 0), (1, 1), (2, 2)],
        "LINESTRING(0.5 5.5,2.5 7.5)": [(0, 2), (1, 1), (1, 2), (2, 0), (2, 1)],
        "LINESTRING(1 7,3 7)": [(1, 1), (1, 2), (1, 3)],
        "POLYGON((1.25 1.25,1.75 1.25,1.25 1.375,1.25 1.25))": [(6, 1)],
    }
    assert rasterize_wkts(spark, list(cases)) == list(cases.values())


def test_clipping_extreme_coordinates_preserves_in_bounds_cells(spark):
    cases = {
        "LINESTRING(1e308 0.5,6.5 0.5)": [(7, 6), (7, 7)],
        "LINESTRING(-1e200 1e200,1.25 6.5)": [(0, 0), (1, 0), (1, 1)],
        "POLYGON((-1e150 -1e150,1e150 -1e150,0 1e150,-1e150 -1e150))": [
            divmod(n, 8) for n in range(64)
        ],
    }
    assert rasterize_wkts(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("frame", [rasterize.on_grid, rasterize.on_tiles])
def test_random_geometry_matches_exact_arithmetic(spark, frame):
    rng = random.Random(5)

    def random_path(num_vertices, closed=False):
        vertices = [
            f"{rng.randint(-6, 38) / 4} {rng.randint(-6, 38) / 4}"
            for _ in range(num_vertices)
        ]
        return f"({','.join(vertices + vertices[:closed])})"

    wkts = [f"LINESTRING{random_path(2)}" for _ in range(2000)]
    wkts += [f"POLYGON({random_path(rng.randint(3, 6), True)})" for _ in range(300)]
    wkts += [
        f"MULTIPOLYGON(({random_path(4, True)},{random_path(3, True)}),({random_path(3, True)}))"
        for _ in range(100)
    ]
    assert rasterize_wkts(spark, wkts, frame=frame) == [
        sorted(touched(parse(wkt), GridSpec(0, 8, 1, 8, 8))) for wkt in wkts
    ]


def test_polygon_fill_spans_bands_and_strips(spark):
    wkt = "POLYGON((-20 -30,150.5 10,190 720.25,3 500,-20 -30),(60 100,130 300.5,70 460,60 100))"
    grid = Grid(west=0.0, north=700.0, res=1.0, width=180, height=700, tile_side=700)
    assert rasterize_wkts(spark, [wkt], grid) == [
        sorted(touched(parse(wkt), GridSpec(0, 700, 1, 180, 700)))
    ]


def test_bands_between_distant_rings_stay_empty(spark):
    wkt = "POLYGON((1 1,9 1,5 9,1 1),(1 690,9 690,5 698,1 690))"
    grid = Grid(west=0.0, north=700.0, res=1.0, width=10, height=700, tile_side=700)
    assert rasterize_wkts(spark, [wkt], grid) == [
        sorted(touched(parse(wkt), GridSpec(0, 700, 1, 10, 700)))
    ]


def test_large_polygon_stays_bit_packed_in_strips(spark):
    shapes = features.decode_wkt(
        spark.createDataFrame([("POLYGON((1 1,11 1,11 11,1 11,1 1))",)], "wkt string")
    )
    strips_df = rasterize.burn(rasterize.on_grid(shapes, STANDARD_GRID), [])
    row_count, cell_count = strips_df.selectExpr(
        "count(*)", "sum(bit_count(mask))"
    ).first()
    assert cell_count == 3711**2 and row_count < cell_count / 60


def test_legacy_layer_includes_prefix_matches_only_in_years_with_its_tag(spark):
    ramp = "POINT(0.5 7.5) road=main_ramp"
    lines = [
        (2022, ramp),
        (2023, ramp),
        (2023, "POINT(99 99) road=main"),
        (2024, ramp),
        (2024, "POLYGON((1) road=main"),
    ]
    lines = spark.createDataFrame(lines, "snapshot_year int, line string")
    weights = spark.createDataFrame(
        [("road=main", 9), ("road=main_ramp", 4)], "tag string, weight int"
    )
    assert sorted(
        collect_rows(legacy.build_legacy_index(lines, weights, UNIT_GRID))
    ) == [(2022, 0, 0, 4, 1), (2023, 0, 0, 8, 2), (2024, 0, 0, 8, 2)]
    assert sorted(
        collect_rows(legacy.compute_quirk_effects(lines, weights, UNIT_GRID))
    ) == [(year, 0, 0, 4, 8, 0, 4) for year in (2023, 2024)]


def test_cell_total_sums_weights_of_distinct_tags(spark):
    lines = [
        "LINESTRING(0.5 6.5,3.5 6.5) road=main",
        "LINESTRING(2.5 6.25,5.5 6.25) road=main,name=B",
        "LINESTRING(2.5 7.5,2.5 4.5) rail=main",
        "POINT(6.5 6.5) ground=pit,structure=tower",
        "LINESTRING(5.5 6.5,5.5 5.5) road=main_ramp",
        "MULTIPOLYGON(((4.5 0.5,6.5 0.5,6.5 2.5,4.5 2.5,4.5 0.5))) ground=pit",
        "LINESTRING(4.5 0.5,6.5 0.5,6.5 2.5,4.5 2.5,4.5 0.5) ground=pit",
        "LINESTRING(7.5 4.5,9.5 4.5) rail=main",
        "POINT(1.5 3.5) shop=bakery",
    ]
    weights = {
        "road=main": 9,
        "road=main_ramp": 9,
        "rail=main": 10,
        "ground=pit": 15,
        "structure=tower": 5,
    }
    lines = spark.createDataFrame(
        [(2024, line) for line in lines], "snapshot_year int, line string"
    )
    weights = spark.createDataFrame(list(weights.items()), "tag string, weight int")
    expected = [
        " .  . 10  .  .  .  .  .",
        " 9  9 19  9  9 18 20  .",
        " .  . 10  .  .  9  .  .",
        " .  . 10  .  .  .  . 10",
        " .  .  .  .  .  .  .  .",
        " .  .  .  . 15 15 15  .",
        " .  .  .  . 15 15 15  .",
        " .  .  .  . 15 15 15  .",
    ]
    assert (
        render_ascii_grid(
            layers.sum_strips(
                layers.rasterize_layers(
                    features.build_weighted_shapes(lines, weights), UNIT_GRID
                )
            )
        )
        == expected
    )

    # Legacy releases double-counted the ramp and rasterized only the outline of the pit.
    expected[2] = " .  . 10  .  . 18  .  ."
    expected[6] = " .  .  .  . 15  . 15  ."
    assert (
        render_ascii_grid(legacy.build_legacy_index(lines, weights, UNIT_GRID))
        == expected
    )
