"""Audit reports on raw feature text, for the people who run the export and maintain the weights."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridburn.functions import geometry, tags
from gridburn.grid import CELL_KEY, Grid
from gridburn.operators.features import (
    TAG_PAIR_COLUMNS,
    decode_wkt,
    explode_tags,
    parse_weight_table,
    mark_listed,
    split_lines,
)
from gridburn.operators.joins import broadcast_if_small, salted_join
from gridburn.operators.layers import BYTE_MAX, LAYER_KEY, YEAR_KEY, sum_strips
from gridburn.operators.rasterize import burn, on_grid
from gridburn.operators.strips import (
    STRIP_KEY,
    cells_to_strips,
    explode_strips,
    merge_strips,
)
from gridburn.runtime import materialize

EXTRACT_KEY = ("snapshot_year", "extract_name")
MALFORMED = ("no_geometry", "unclosed", "no_tags", "invalid_wkt")

# The error of a frequent-items sketch is at most 3.5 x items seen / items tracked.
_SKETCH_ITEMS = 49_152
_SKETCH_ERROR = 3.5 / _SKETCH_ITEMS
_SKETCH_RESULTS = 4_000


def audit_lines(
    lines: DataFrame, weights: DataFrame, grid: Grid
) -> tuple[DataFrame, DataFrame]:
    """Count the lines of each extract by `outcome`; also return the malformed lines themselves.

    Both results come from one scan. A valid feature that starts on the grid counts as used without being
    rasterized, so only malformed lines and the rare ones that start off the grid are kept individually.
    """
    parsed = mark_listed(split_lines(lines), weights, "line_no")
    decoded = decode_wkt(
        parsed.selectExpr(
            "* EXCEPT (wkt)",
            "wkt IS NOT NULL AS is_closed",
            "IF(is_listed, wkt, NULL) AS wkt",
        )
    )
    with_start_cell = decoded.withColumns(
        grid.cell_at("parts[0].paths[0].lons[0]", "parts[0].paths[0].lats[0]")
    )
    outcome = (
        F.when(F.expr("coalesce(line, '') = ''"), "empty")
        .when(~F.col("line").rlike(geometry.WKT_PREFIX_PATTERN), "no_geometry")
        .when(F.expr("NOT is_closed"), "unclosed")
        .when(F.expr("size(tags) = 0"), "no_tags")
        .when(F.expr("NOT is_listed"), "unlisted")
        .when(F.isnull("parts"), "invalid_wkt")
        .when(grid.holds_cell(), "used")
        .otherwise("off_grid")
    )
    flagged_line = F.when(
        F.col("outcome").isin(*MALFORMED, "off_grid"), F.struct("line_no", "line")
    )
    outcome_groups = materialize(
        with_start_cell.withColumn("outcome", outcome)
        .select(*EXTRACT_KEY, "outcome", "line_no", flagged_line.alias("kept"))
        .groupBy(
            *EXTRACT_KEY, "outcome", F.expr("kept.line_no AS kept_no"), "kept.line"
        )
        .agg(F.expr("count(*) AS line_count"), F.expr("min(line_no) AS line_no"))
    )
    off_grid_candidates = decode_wkt(
        split_lines(outcome_groups.where("outcome = 'off_grid'"))
    )
    intersecting = (
        burn(on_grid(off_grid_candidates, grid), ["line_no"])
        .selectExpr("line_no", "'used' AS verdict")
        .distinct()
    )
    counts = (
        outcome_groups.join(intersecting, "line_no", "left")
        .groupBy(*EXTRACT_KEY, F.expr("coalesce(verdict, outcome) AS outcome"))
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("min(line_no) AS first_line_no"),
        )
    )
    malformed = outcome_groups.where(F.col("outcome").isin(*MALFORMED)).select(
        "line_no", *EXTRACT_KEY, "outcome", "line"
    )
    return counts, malformed


def find_unweighted_tags(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the tags whose key is in the weight table but whose value has no weight, with their frequencies."""
    weighted_keys = weights.select(tags.tag_key("tag").alias("tag_key"))
    tag_pairs = explode_tags(features).join(
        broadcast_if_small(weighted_keys), "tag_key", "left_semi"
    )
    counts = materialize(
        tag_pairs.groupBy(*YEAR_KEY, *TAG_PAIR_COLUMNS).agg(
            F.expr("count(*) AS feature_count")
        )
    )
    key_counts = counts.groupBy(*YEAR_KEY, "tag_key").agg(
        F.expr("sum(feature_count) AS key_count")
    )
    case_insensitive_lookup = weights.groupBy(_fold_case("tag")).agg(
        F.expr("min(tag) AS case_twin")
    )
    return (
        counts.join(parse_weight_table(weights), TAG_PAIR_COLUMNS, "left_anti")
        .join(broadcast_if_small(key_counts), [*YEAR_KEY, "tag_key"])
        .select("*", _fold_case("concat(tag_key, '=', tag_value)"))
        .join(case_insensitive_lookup, "folded", "left")
        .selectExpr(
            *counts.columns, "feature_count / key_count AS key_share", "case_twin"
        )
    )


def _fold_case(sql_expr: str) -> Column:
    return F.translate(
        F.expr(sql_expr), string.ascii_uppercase, string.ascii_lowercase
    ).alias("folded")


def find_frequent_tags(features: DataFrame, support: float, error: float) -> DataFrame:
    """Return the tags on at least roughly a `support` fraction of a year's features, counted to within `error`.

    Each task shuffles a fixed-size sketch rather than every high-cardinality value, such as names and
    dates. The sketch's error bound depends on the number of tags per feature; years where it is too
    loose fall back to exact counts.
    """
    feature_tags = features.selectExpr(
        *YEAR_KEY, "posexplode(tags) AS (place, tag_key, tag_value)"
    ).selectExpr(*YEAR_KEY, "place", "concat(tag_key, '=', tag_value) AS tag")
    cutoff = f"{support - error / 2!r}D * feature_count"
    sketches = materialize(
        feature_tags.groupBy(*YEAR_KEY)
        .agg(
            F.expr("count_if(place = 0) AS feature_count"),
            F.expr("count(*) AS seen"),
            F.expr(f"approx_top_k(tag, {_SKETCH_RESULTS}, {_SKETCH_ITEMS}) AS top"),
        )
        .selectExpr(
            "*",
            f"""seen * {_SKETCH_ERROR!r}D <= {error / 2!r}D * feature_count
                AND seen <= {_SKETCH_RESULTS} * {cutoff} AS is_certain""",
        )
    )
    counts = sketches.where("is_certain").selectExpr(
        *YEAR_KEY, "inline(top) AS (tag, approx_count)", "feature_count"
    )
    fallback_years = sketches.where("NOT is_certain").select(*YEAR_KEY, "feature_count")
    if not fallback_years.isEmpty():
        exact_counts = feature_tags.groupBy(*LAYER_KEY).agg(
            F.expr("count(*) AS approx_count")
        )
        counts = counts.unionByName(
            exact_counts.join(broadcast_if_small(fallback_years), list(YEAR_KEY))
        )
    return counts.where(f"approx_count >= {cutoff}")


def sum_line_lengths(shapes: DataFrame) -> DataFrame:
    """Return the count and total length of distinct line geometries per extract and tag.

    Lengths are computed before the shuffle, so it carries a digest instead of the full WKT.
    """
    lines = shapes.withColumn(
        "lines", F.flatten(geometry.filter_parts_by_dim("parts", geometry.LINE).paths)
    )
    line_lengths = lines.where("size(lines) > 0").selectExpr(
        *EXTRACT_KEY,
        "tag",
        "unhex(sha2(wkt, 256)) AS object",
        "size(flatten(lines.lons)) - size(lines) AS segments",
        f"aggregate(lines, 0D, (sum, line) -> sum + {geometry.path_length_km_sql('line')}) AS km",
    )
    return (
        line_lengths.dropDuplicates([*EXTRACT_KEY, "tag", "object"])
        .groupBy(*EXTRACT_KEY, "tag")
        .agg(
            F.expr("count(*) AS feature_count"),
            F.expr("sum(segments) AS segment_count"),
            F.expr("sum(km) AS length_km"),
        )
    )


def compute_cell_lineage(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Return each layer's cells with the number of features that touch them and the first one's line number."""
    return _count_features_per_cell(_rasterize_per_feature(shapes, grid))


def compute_overflow_lineage(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Return the rows of `compute_cell_lineage` for cells whose `total` overflows a byte.

    Those cells are found from the merged layers first, so a feature's other cells are never exploded into rows.
    """
    strips = materialize(_rasterize_per_feature(shapes, grid))
    overflow_cells = sum_strips(merge_strips(strips, [*LAYER_KEY, "weight"])).where(
        f"total > {BYTE_MAX}"
    )
    overflow_strips = materialize(
        merge_strips(cells_to_strips(overflow_cells), YEAR_KEY).withColumnRenamed(
            "mask", "overflow"
        )
    )
    matched_strips = salted_join(
        strips, overflow_strips, [*YEAR_KEY, *STRIP_KEY], spread_by=["line_no"]
    )
    lineage = _count_features_per_cell(
        matched_strips.withColumn("mask", F.expr("mask & overflow"))
    )
    return lineage.selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY snapshot_year, cell_row, cell_col) AS total",
    )


def _rasterize_per_feature(shapes: DataFrame, grid: Grid) -> DataFrame:
    return burn(on_grid(shapes, grid), [*LAYER_KEY, "weight", "line_no"])


def _count_features_per_cell(strips: DataFrame) -> DataFrame:
    return (
        explode_strips(strips)
        .groupBy(*LAYER_KEY, "weight", *CELL_KEY)
        .agg(
            F.expr("count(*) AS feature_count"), F.expr("min(line_no) AS first_line_no")
        )
    )


def compute_unique_contributions(records: DataFrame, grid: Grid) -> DataFrame:
    """Return each object's `touched_cells`, the `sole_cells` only it covers, and the `score_loss` if it were removed.

    An object is a year's records with the same WKT, identified by their smallest `line_no`. It is rasterized
    once, then counted in the layer of each of its tags and in a combined layer of all objects.
    """
    objects = records.groupBy(*YEAR_KEY, F.expr("unhex(sha2(wkt, 256))")).agg(
        F.expr("min(line_no) AS line_no"),
        F.expr("first(wkt) AS wkt"),
        F.expr("collect_set((tag, weight)) AS layers"),
    )
    objects = materialize(objects.select("line_no", *YEAR_KEY, "wkt", "layers"))
    strips = materialize(
        burn(on_grid(decode_wkt(objects), grid), ["line_no", *YEAR_KEY])
    )
    layer_strips = salted_join(
        strips, objects.select("line_no", "layers"), ["line_no"], spread_by=["cell_row"]
    ).selectExpr(
        "* EXCEPT (layers)",
        "inline(array_append(layers, named_struct('tag', string(NULL), 'weight', 0)))",
    )
    objects_per_cell = (
        explode_strips(layer_strips)
        .groupBy(*LAYER_KEY, "weight", *CELL_KEY)
        .agg(F.expr("count(*) AS holders"), F.expr("min(line_no) AS line_no"))
    )
    exclusive_cells = objects_per_cell.where("holders = 1").selectExpr(
        "line_no", *YEAR_KEY, "0 AS cells", "int(tag IS NULL) AS sole", "weight"
    )
    return (
        exclusive_cells.union(
            strips.selectExpr("line_no", *YEAR_KEY, "bit_count(mask)", "0", "0")
        )
        .groupBy("line_no", *YEAR_KEY)
        .agg(
            F.expr("sum(cells) AS touched_cells"),
            F.expr("sum(sole) AS sole_cells"),
            F.expr("sum(weight) AS score_loss"),
        )
    )
