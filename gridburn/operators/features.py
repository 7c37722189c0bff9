"""Parse lines of feature text into weighted geometries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridburn.functions import geometry, tags
from gridburn.operators.joins import make_contains_any_flagger, broadcast_if_small
from gridburn.runtime import with_column_once

TAG_PAIR_COLUMNS = ["tag_key", "tag_value"]


def split_lines(lines: DataFrame, legacy: bool = False) -> DataFrame:
    """Split each `line` into `wkt`, the trailing `tag_text`, and a `tags` map parsed from that text.

    No rows are dropped; all three columns are null unless the line starts with a type name and a
    closed parenthesis. In legacy mode the WKT ends at the first closing parenthesis, balanced or not.
    """
    split_fn = (
        geometry.split_at_first_parenthesis if legacy else geometry.split_after_wkt
    )
    tokenized = lines.withColumn(
        "halves",
        F.when(F.col("line").rlike(geometry.WKT_PREFIX_PATTERN), split_fn("line")),
    )
    parsed = tokenized.selectExpr(
        *lines.columns,
        "IF(size(halves) = 2, concat(halves[0], ')'), NULL) AS wkt",
        "get(halves, 1) AS tag_text",
    )
    return with_column_once(parsed, "tags", tags.parse_tags("tag_text"))


def parse_features(lines: DataFrame, legacy: bool = False) -> DataFrame:
    """Parse lines into features, keeping those with WKT (valid or not) and at least one tag."""
    return split_lines(lines, legacy).where("size(tags) > 0").drop("line")


def explode_tags(features: DataFrame) -> DataFrame:
    """Return one row per feature and tag, with `tag_key` and `tag_value`."""
    return features.selectExpr("*", "explode(tags) AS (tag_key, tag_value)").drop(
        "tags"
    )


def parse_weight_table(weights: DataFrame) -> DataFrame:
    """Return the weight table's key=value entries as `tag`, `tag_key`, `tag_value` and `weight`."""
    return weights.where("contains(tag, '=')").select(
        "tag",
        tags.tag_key("tag").alias("tag_key"),
        tags.tag_value("tag").alias("tag_value"),
        "weight",
    )


def match_weights(
    features: DataFrame, weights: DataFrame, cut_values: bool = False
) -> DataFrame:
    """Join features to the weight table, returning one row per feature and matching `tag`, with its `weight`.

    `cut_values` truncates tag values first, so tags from other sources match as they would in feature text.
    """
    tag_pairs = explode_tags(features)
    if cut_values:
        tag_pairs = with_column_once(
            tag_pairs, "tag_value", tags.truncate_tag_value("tag_value")
        )
    return tag_pairs.join(
        broadcast_if_small(parse_weight_table(weights)), TAG_PAIR_COLUMNS
    ).drop(*TAG_PAIR_COLUMNS)


def match_exported_lines(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row of `wkt`, `tag` and `weight` per exported `line` and weighted tag of its entity.

    Our export format escapes separators, so it can be split on them instead of searched for pairs.
    This yields exactly the same matches as the source entities.
    """
    entries = parse_weight_table(weights).withColumn(
        "entry", F.create_map(*TAG_PAIR_COLUMNS)
    )
    weight_lookup = entries.select(
        "tag", "weight", tags.format_tags("entry").alias("pair")
    )
    parsed = lines.selectExpr(
        "*", "substring_index(line, ' ', -1) AS tag_text"
    ).selectExpr(
        "* EXCEPT (line)", "left(line, length(line) - length(tag_text) - 1) AS wkt"
    )
    raw_pairs = parsed.withColumn("pair", F.explode(F.split("tag_text", ",")))
    tag_pairs = raw_pairs.withColumn("pair", tags.truncate_exported_pair("pair"))
    return tag_pairs.join(broadcast_if_small(weight_lookup), "pair").drop(
        "pair", "tag_text"
    )


def weights_digest(weights: DataFrame) -> str:
    """Return a short, order-independent hash of the weight table's key=value tags and their weights."""
    return (
        parse_weight_table(weights)
        .agg(F.expr("lower(hex(coalesce(bit_xor(xxhash64(tag, weight)), 0)))"))
        .first()[0]
    )


def mark_listed(rows: DataFrame, weights: DataFrame, *id_cols: str) -> DataFrame:
    """Add `is_listed`, which is true if any of a row's `tags` is in the weight table."""
    tag_strings = F.expr(
        "transform(map_entries(tags), t -> concat(t.key, '=', t.value))"
    )
    return make_contains_any_flagger(weights.select("tag"))(
        rows, id_cols, tag_strings, "is_listed"
    )


def decode_wkt(rows: DataFrame) -> DataFrame:
    """Parse each row's `wkt` into a `parts` column, which is null for invalid WKT."""
    return with_column_once(rows, "parts", geometry.parse_wkt("wkt"))


def build_weighted_shapes(
    lines: DataFrame, weights: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return one row per line and weighted tag, ready to rasterize. Unmatched features are never decoded."""
    return decode_wkt(match_weights(parse_features(lines, legacy), weights))


def describe_geometry(rows: DataFrame) -> DataFrame:
    """Add the validity, type, member counts and bounding box of each row's `wkt`."""

    def paths_sql(dim: int) -> str:
        return f"flatten(filter(parts, part -> part.dim = {dim}).paths)"

    is_valid = F.expr("parts IS NOT NULL")
    return decode_wkt(rows).withColumns(
        {
            "is_valid": is_valid,
            "geom_type": F.when(is_valid, geometry.geometry_type_name("wkt")),
            "point_count": F.expr(
                f"array_size(flatten({paths_sql(geometry.POINT)}.lons))"
            ),
            "line_count": F.expr(f"array_size({paths_sql(geometry.LINE)})"),
            "polygon_count": F.array_size(
                geometry.filter_parts_by_dim("parts", geometry.POLYGON)
            ),
            "ring_count": F.expr(f"array_size({paths_sql(geometry.POLYGON)})"),
            "position_count": F.expr("array_size(flatten(flatten(parts.paths).lons))"),
            **geometry.bounding_box("flatten(parts.paths)"),
        }
    )
