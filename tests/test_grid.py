import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridburn.grid import FINE_GRID, ORIGIN_LON, SMALL_TILE_GRID, STANDARD_GRID, Grid


def test_published_grids_have_expected_dimensions():
    sizes = [
        (g.width, g.height, g.tile_side, g.tile_count, g.res_m)
        for g in (STANDARD_GRID, SMALL_TILE_GRID, FINE_GRID)
    ]
    assert sizes == [
        (133_584, 65_308, 22_264, 18, 300),
        (133_584, 65_308, 371, 63_897, 300),
        (400_752, 195_924, 33_396, 72, 100),
    ]
    assert {(g.west, g.north) for g in (STANDARD_GRID, FINE_GRID)} == {
        (-180.000823370733258, 88.000761862916562)
    }


@given(
    st.floats(-180, 170), st.floats(-88, 80), st.floats(0.001, 10), st.floats(0.0005, 1)
)
def test_bounds_snap_outward_by_at_most_one_cell(xmin, ymin, size, res):
    grid = Grid.covering((xmin, ymin, xmin + size, ymin + size), res)
    east = grid.west + grid.width * res
    south = grid.north - grid.height * res
    for margin in (
        xmin - grid.west,
        east - xmin - size,
        ymin - south,
        grid.north - ymin - size,
    ):
        assert -1e-9 <= margin <= res + 1e-9
    assert math.remainder(grid.west - ORIGIN_LON, res) == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize(
    "settings",
    [{"bounds": (-10, -56, -35, 5)}, {"res": 0}, {"res": math.nan}, {"tile_deg": 0}],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Grid.covering(**settings)
