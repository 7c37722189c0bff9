"""Storage for tag layers and their total, refreshed incrementally using content digests.

A unit is one (tile, tag) pair. Alongside its cells, the store keeps a digest of its inputs: the
distinct geometries that touch the tile, the tag's weight, and the grid. A refresh compares digests,
rasterizes the changed units, and recomputes the totals of their tiles. Line numbers, line order and
file timestamps are ignored. The store also caches which tiles each geometry touches, so a known
geometry is only parsed if one of its units needs to be rasterized.

Cells and digests are committed atomically, so an interrupted refresh leaves the store unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridburn.grid import CELL_KEY, Grid
from gridburn.operators import features, layers, rasterize
from gridburn.operators.joins import salted_join
from gridburn.operators.strips import STRIP_KEY, cells_to_strips, explode_strips
from gridburn.runtime import (
    literal_rows,
    materialize,
    materialized,
    repartition_by_hash,
)
from gridburn.sources import files
from gridburn.sources.store import Table, UnitTable

_UNIT_KEYS = ("tile_no", "tag")
# Sentinel tag for a tile's total. Configured tags are never empty, so it cannot collide.
_TOTAL_TAG = ""


class TileStore:
    """Per-tile storage for the layers and total of one export."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._units = UnitTable(spark, f"{folder}/units", _UNIT_KEYS, ["part"])
        self._footprints = Table(spark, f"{folder}/footprints")

    @property
    def exists(self) -> bool:
        """Whether any export has been stored, even an empty one."""
        return self._units.version > 0

    def cells(self) -> DataFrame:
        """Return each stored cell's `value`, `tile_no` and `tag`. The tag is null for totals."""
        cells = explode_strips(self._units.read().where("part <> 'digests'"))
        return cells.selectExpr(
            "tile_no",
            f"nullif(tag, '{_TOTAL_TAG}') AS tag",
            *CELL_KEY,
            "weight AS value",
        )

    def refresh(self, records: DataFrame, grid: Grid) -> DataFrame:
        """Sync the store with the given `wkt`, `tag` and `weight` records and return each unit's `status`.

        The status is `added`, `removed`, `kept` or `redrawn`. A tile's total has a null tag. It takes
        the status of the tile's units if they all agree, and `redrawn` otherwise.
        """
        return materialized(self._refresh)(records, grid)

    def _refresh(self, records: DataFrame, grid: Grid) -> DataFrame:
        geometries = materialize(
            records.groupBy("wkt")
            .agg(F.expr("collect_set(struct(tag, weight)) AS tags"))
            .withColumn("geometry", F.expr("unhex(md5(wkt))"))
        )
        geometry_tiles = geometries.drop("wkt").join(
            self._tiles_touched(geometries, grid).dropna(), "geometry"
        )
        unit_inputs = materialize(
            geometry_tiles.selectExpr("geometry", "tile_no", "inline(tags)")
        )
        units = materialize(self._compared(unit_inputs, grid))
        stale_units = units.where("status <> 'kept'")
        if not self.exists or not stale_units.isEmpty():
            stale_inputs = salted_join(
                unit_inputs,
                stale_units.select(*_UNIT_KEYS),
                _UNIT_KEYS,
                spread_by=["geometry"],
            )
            self._replace(
                stale_units, materialize(_draw(stale_inputs, geometries, grid)), grid
            )
        status = F.expr(
            "IF(min(status) = max(status), min(status), 'redrawn') AS status"
        )
        return units.groupingSets([_UNIT_KEYS, ["tile_no"]], *_UNIT_KEYS).agg(status)

    def _tiles_touched(self, geometries: DataFrame, grid: Grid) -> DataFrame:
        """Map each `geometry` to every `tile_no` it touches, or null if none. Only cache misses are computed."""
        is_cache_valid = self._footprints.properties.get("grid") == grid.definition()
        cached = (
            self._footprints.read()
            if is_cache_valid
            else literal_rows(self.spark, [], "geometry binary, tile_no int")
        )
        uncached = materialize(
            _decoded(geometries.drop("tags").join(cached, "geometry", "left_anti"))
        )
        if is_cache_valid and uncached.isEmpty():
            return cached
        new_footprints = uncached.select("geometry").join(
            rasterize.find_touched_tiles(uncached, grid, ["geometry"]),
            "geometry",
            "left",
        )
        footprints = cached.join(geometries, "geometry", "left_semi").union(
            new_footprints
        )
        return self._footprints.write(footprints, grid=grid.definition()).read()

    def _compared(self, unit_inputs: DataFrame, grid: Grid) -> DataFrame:
        """Return the new `digest` and the `status` of each unit present in the store or the export."""
        checksums = ", ".join(
            f"bit_xor(xxhash64({seed}, geometry, weight))" for seed in (1, 2)
        )
        digest = F.expr(
            f"concat_ws(':', '{files.digest(grid)}', count(*), {checksums}) AS digest"
        )
        if self.exists:
            stored_digests = (
                self._units.read()
                .where("part = 'digests'")
                .selectExpr(*_UNIT_KEYS, "digest AS stored")
            )
        else:
            stored_digests = literal_rows(
                self.spark, [], "tile_no int, tag string, stored string"
            )
        return (
            unit_inputs.groupBy(*_UNIT_KEYS)
            .agg(digest)
            .join(stored_digests, list(_UNIT_KEYS), "full")
            .selectExpr(
                *_UNIT_KEYS,
                "digest",
                """CASE WHEN stored IS NULL THEN 'added' WHEN digest IS NULL THEN 'removed'
                    WHEN digest = stored THEN 'kept' ELSE 'redrawn' END AS status""",
            )
        )

    def _replace(
        self, stale_units: DataFrame, new_strips: DataFrame, grid: Grid
    ) -> None:
        """Commit the rasterized units and their tile totals, reading back unchanged layers to recompute the totals."""
        tiles = materialize(
            stale_units.select("tile_no")
            .distinct()
            .withColumn("tag", F.lit(_TOTAL_TAG))
        )
        tile_strips = new_strips
        if self.exists:
            stored_strips = (
                self._units.read()
                .where("part = 'layers'")
                .join(tiles, "tile_no", "left_semi")
            )
            tile_strips = new_strips.union(
                stored_strips.join(stale_units, list(_UNIT_KEYS), "left_anti").select(
                    new_strips.columns
                )
            )
        totals = cells_to_strips(layers.sum_strips(tile_strips, ["tile_no"]))
        updates = (
            new_strips.selectExpr(
                *_UNIT_KEYS,
                "bigint(weight) AS weight",
                *STRIP_KEY,
                "mask",
                "'layers' AS part",
            )
            .union(
                totals.selectExpr(
                    "tile_no",
                    f"'{_TOTAL_TAG}'",
                    "total",
                    *STRIP_KEY,
                    "mask",
                    "'totals'",
                )
            )
            .unionByName(
                stale_units.dropna().selectExpr(
                    *_UNIT_KEYS, "digest", "'digests' AS part"
                ),
                allowMissingColumns=True,
            )
        )
        self._units.replace(
            updates,
            stale_units.select(*_UNIT_KEYS).union(tiles),
            grid=grid.definition(),
        )


def _draw(unit_inputs: DataFrame, geometries: DataFrame, grid: Grid) -> DataFrame:
    """Rasterize the given units into strips. Each geometry is parsed once and clipped to those units' tiles."""
    units_by_geometry = unit_inputs.groupBy("geometry").agg(
        F.expr("collect_list(struct(tile_no, tag, weight)) AS uses")
    )
    shapes = _decoded(
        geometries.drop("tags").join(units_by_geometry, "geometry")
    ).selectExpr("parts", "inline(uses)")
    return rasterize.burn(
        rasterize.on_grid(shapes, grid).withColumns(grid.tile_extent()),
        [*_UNIT_KEYS, "weight"],
    )


def _decoded(geometries: DataFrame) -> DataFrame:
    return features.decode_wkt(repartition_by_hash(geometries, "geometry")).drop("wkt")
