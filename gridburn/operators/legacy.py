"""Reproduce two quirks of earlier releases so that new years can be compared with published ones.

1. WKT was truncated at its first closing parenthesis, which drops every geometry with nested parentheses.
2. A layer matched its rasters by name prefix, so `road_express` also included `road_express_ramp`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.functions import names
from gridburn.functions.geometry import POINT
from gridburn.grid import CELL_KEY, Grid
from gridburn.operators.features import (
    parse_weight_table,
    match_weights,
    parse_features,
    build_weighted_shapes,
)
from gridburn.operators.joins import broadcast_if_small
from gridburn.operators.layers import LAYER_KEY, YEAR_KEY, rasterize_layers, sum_strips
from gridburn.operators.strips import colocate_strips, keep_max_per_cell, sum_per_cell
from gridburn.runtime import materialize


def build_legacy_index(lines: DataFrame, weights: DataFrame, grid: Grid) -> DataFrame:
    """Compute `total` and `layer_count` per year and cell from feature lines, applying both quirks.

    Each record also rasterizes the grid's corner with a null weight. This produces one marker strip
    for every existing layer, even one without cells, so the text is parsed only once.
    """
    corner = f"struct(array({grid.west!r}D) AS lons, array({grid.north!r}D) AS lats)"
    marker = f"struct(array(named_struct('dim', {POINT}, 'paths', array({corner}))) AS parts, int(NULL) AS weight)"
    shapes = build_weighted_shapes(lines, weights, legacy=True)
    strips = materialize(
        rasterize_layers(
            shapes.selectExpr(
                *LAYER_KEY, f"inline(array(struct(parts, weight), {marker}))"
            ),
            grid,
        )
    )
    return sum_strips(
        merge_name_matched_layers(
            strips.where("weight IS NOT NULL"), strips.where("weight IS NULL"), weights
        )
    )


def merge_name_matched_layers(
    strips: DataFrame,
    records: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = YEAR_KEY,
) -> DataFrame:
    """Merge each layer's stored strips with those it matches by name prefix, keeping the maximum weight per cell."""
    matched_strips = strips.join(
        _match_layers_by_name(strips, records, weights, keys), [*keys, "tag"]
    )
    layers = colocate_strips(
        matched_strips.drop("tag").withColumnRenamed("layer_tag", "tag"), keys
    )
    return keep_max_per_cell(layers, [*keys, "tag"], "weight")


def compute_quirk_effects(
    lines: DataFrame, weights: DataFrame, grid: Grid
) -> DataFrame:
    """Return the cells where a quirk changes the total, with their `cut_effect` and `absorb_effect`.

    Geometry is rasterized only once, because truncation preserves exactly the WKT without nested parentheses.
    """
    shapes = build_weighted_shapes(lines, weights).selectExpr(
        "*", "instr(wkt, ')') = length(wkt) AS survives"
    )
    strips = materialize(rasterize_layers(shapes, grid, [*YEAR_KEY, "survives"]))
    records = match_weights(parse_features(lines, legacy=True), weights)
    matched_strips = strips.join(
        _match_layers_by_name(strips.where("survives"), records, weights, YEAR_KEY),
        list(LAYER_KEY),
        "left",
    )
    # Replicate each strip once for each of the three totals that it contributes to.
    is_own_layer = "coalesce(layer_tag, tag) = tag"
    target_conditions = {
        "total": is_own_layer,
        "cut_total": f"{is_own_layer} AND survives",
        "legacy_total": "survives",
    }
    targets = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in target_conditions.items()
    )
    replicated = (
        colocate_strips(matched_strips, YEAR_KEY)
        .selectExpr("*", f"explode(array({targets})) AS target")
        .where("target IS NOT NULL")
    )
    layers = keep_max_per_cell(
        replicated.withColumn("tag", F.coalesce("layer_tag", "tag")),
        [*LAYER_KEY, "target"],
        "weight",
    )
    totals = sum_per_cell(
        layers,
        YEAR_KEY,
        **{name: f"IF(target = '{name}', weight, 0)" for name in target_conditions},
    )
    return totals.selectExpr(
        *YEAR_KEY,
        *CELL_KEY,
        "total",
        "legacy_total",
        "cut_total - total AS cut_effect",
        "legacy_total - cut_total AS absorb_effect",
    ).where("cut_effect <> 0 OR absorb_effect <> 0")


def _match_layers_by_name(
    strips: DataFrame, records: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Map each key and rasterized `tag` to every `layer_tag` that matches it by name prefix, including itself.

    A layer exists if any of the weighted `records` has its tag, even a record that produced no cells.
    The records are only rescanned if a candidate layer has no cells of its own.
    """
    rasterized_tags = (
        strips.select(*keys, "tag")
        .distinct()
        .withColumn("words", F.split(names.layer_name("tag"), "_"))
    )
    prefixes = rasterized_tags.selectExpr(
        *keys,
        "tag",
        "explode(transform(words, (word, i) -> array_join(slice(words, 1, i + 1), '_'))) AS name",
    )
    layer_names = parse_weight_table(weights).select(
        F.col("tag").alias("layer_tag"), names.layer_name("tag").alias("name")
    )
    matches = materialize(prefixes.join(layer_names, "name").drop("name"))
    join_keys = [*keys, "layer_tag"]
    if not matches.join(
        matches.selectExpr(*keys, "tag AS layer_tag"), join_keys, "left_anti"
    ).isEmpty():
        matches = materialize(
            matches.join(
                records.selectExpr(*keys, "tag AS layer_tag").distinct(), join_keys
            )
        )
    return broadcast_if_small(matches)
