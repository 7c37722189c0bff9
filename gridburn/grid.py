"""Pixel grids in EPSG:4326 and their tiles."""

import math
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

# The south-west corner that all grids are aligned to, and the published pixel sizes, in degrees.
ORIGIN_LON = -180.000823370733258
ORIGIN_LAT = -88.000761862916562
RES_300M = 0.0026949458523585646
RES_100M = 0.0008983152841195215

WORLD = (ORIGIN_LON, ORIGIN_LAT, -ORIGIN_LON, -ORIGIN_LAT)
DEFAULT_TILE_DEG = 60
METRES_PER_DEGREE = 111_320
EPSG = 4326
BLOCK_SIZE = 256

# A bounding box as (west, south, east, north), in degrees.
Bounds = tuple[float, float, float, float]

CELL_KEY = ("cell_row", "cell_col")
BLOCK_KEY = ("block_row", "block_col")


@dataclass(frozen=True)
class Grid:
    """A grid of square cells indexed from the north-west corner. Cells include their west and north edges.

    Tiles are `tile_side` cells square, numbered from 1 in row-major order, and clipped at the east
    and south edges.
    """

    west: float
    north: float
    res: float
    width: int
    height: int
    tile_side: int

    @classmethod
    def covering(
        cls,
        bounds: Bounds = WORLD,
        res: float = RES_300M,
        tile_deg: float = DEFAULT_TILE_DEG,
    ) -> "Grid":
        """Return the smallest origin-aligned grid that covers (xmin, ymin, xmax, ymax)."""
        xmin, ymin, xmax, ymax = bounds
        if not all(map(math.isfinite, (*bounds, res))) or res <= 0:
            raise ValueError(
                f"bounds {bounds} and res {res} must be finite, and res positive"
            )
        if xmin >= xmax or ymin >= ymax:
            raise ValueError(
                f"bounds {bounds} must be ordered xmin < xmax and ymin < ymax"
            )
        if round(tile_deg / res) < 1:
            raise ValueError(
                f"a tile of {tile_deg} degrees holds no cell of {res} degrees"
            )
        left = math.floor((xmin - ORIGIN_LON) / res)
        right = math.ceil((xmax - ORIGIN_LON) / res)
        bottom = math.floor((ymin - ORIGIN_LAT) / res)
        top = math.ceil((ymax - ORIGIN_LAT) / res)
        return cls(
            west=ORIGIN_LON + left * res,
            north=ORIGIN_LAT + top * res,
            res=res,
            width=right - left,
            height=top - bottom,
            tile_side=round(tile_deg / res),
        )

    @property
    def res_m(self) -> int:
        """The cell size at the equator to the nearest ten metres, as used in names."""
        return 10 * round(self.res * METRES_PER_DEGREE / 10)

    @property
    def tiles_across(self) -> int:
        return math.ceil(self.width / self.tile_side)

    @property
    def tile_count(self) -> int:
        return self.tiles_across * math.ceil(self.height / self.tile_side)

    @property
    def placement(self) -> tuple:
        """A key for comparing cell layouts, ignoring tiling and floating-point error in the corner."""
        return (
            round(self.west, 9),
            round(self.north, 9),
            self.res,
            self.width,
            self.height,
        )

    def coarsened(self, factor: int) -> "Grid":
        """Return this grid downsampled by `factor` along both axes, with the same north-west corner."""
        dimensions = {
            name: math.ceil(getattr(self, name) / factor)
            for name in ("width", "height", "tile_side")
        }
        return replace(self, res=self.res * factor, **dimensions)

    def definition(self) -> dict:
        """Return the metadata needed to georeference stored cells."""
        return {**asdict(self), "res_m": self.res_m, "crs": f"EPSG:{EPSG}"}

    def cell_at(self, lon: str = "lon", lat: str = "lat") -> dict[str, Column]:
        """Return the `cell_row` and `cell_col` of a position. They may be out of bounds."""
        return {
            "cell_row": F.expr(f"floor(({self.north!r}D - {lat}) / {self.res!r}D)"),
            "cell_col": F.expr(f"floor(({lon} - ({self.west!r}D)) / {self.res!r}D)"),
        }

    def holds_cell(self) -> Column:
        """Check whether `cell_row` and `cell_col` are within the grid bounds."""
        return F.expr(
            f"cell_row >= 0 AND cell_row < {self.height} "
            f"AND cell_col >= 0 AND cell_col < {self.width}"
        )

    def tile_of_cell(self) -> Column:
        """Return the number of the tile that contains the cell at `cell_row` and `cell_col`."""
        side = self.tile_side
        return F.expr(
            f"(cell_row div {side}) * {self.tiles_across} + cell_col div {side} + 1"
        )

    def tile_extent(self) -> dict[str, Column]:
        """Return the first and last row and column of tile `tile_no`."""
        first_row = (
            f"((bigint(tile_no) - 1) div {self.tiles_across}) * {self.tile_side}"
        )
        first_col = f"((bigint(tile_no) - 1) % {self.tiles_across}) * {self.tile_side}"
        return {
            "first_row": F.expr(first_row),
            "last_row": F.expr(
                f"least({first_row} + {self.tile_side}, {self.height}) - 1"
            ),
            "first_col": F.expr(first_col),
            "last_col": F.expr(
                f"least({first_col} + {self.tile_side}, {self.width}) - 1"
            ),
        }


def cell_block_columns() -> dict[str, Column]:
    """Return the `block_row` and `block_col` of the 256x256 block that contains a cell."""
    return {
        "block_row": F.expr(f"cell_row div {BLOCK_SIZE}"),
        "block_col": F.expr(f"cell_col div {BLOCK_SIZE}"),
    }


# The published grids specify an exact north edge; the snapped value can differ in the last digit.
STANDARD_GRID = replace(Grid.covering(), north=-ORIGIN_LAT)
SMALL_TILE_GRID = replace(Grid.covering(tile_deg=1), north=-ORIGIN_LAT)
FINE_GRID = replace(Grid.covering(res=RES_100M, tile_deg=30), north=-ORIGIN_LAT)
