"""Column expressions that parse, measure and serialize geometry. Inputs are passed as column names.

A parsed geometry is an array of parts, each a struct of `dim` and `paths`. A path is a struct of
`lons` and `lats`. A part of dimension 0 contains points, one of dimension 1 contains a line per path,
and one of dimension 2 is a single polygon whose paths together form closed rings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT, LINE, POLYGON = 0, 1, 2
EARTH_RADIUS_KM = 6371.0088

# All quantifiers below are possessive. Java matches these iteratively, whereas a backtracking
# group uses a stack frame per position and overflows the stack on long lines.
_TYPE_NAME = "(?:(?:MULTI)?(?:POINT|LINESTRING|POLYGON)|GEOMETRYCOLLECTION)"
_NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_POSITION = f"{_NUMBER} ++{_NUMBER}"


def _list_pattern(item: str, min_items: int = 1) -> str:
    return rf" *+\( *+{item}(?: *+, *+{item}){{{min_items - 1},}}+ *+\)"


def _balanced_parens_pattern(depth: int) -> str:
    return (
        r"\([^()]*+\)"
        if depth == 1
        else rf"\((?:[^()]++|{_balanced_parens_pattern(depth - 1)})*+\)"
    )


_LINE = _list_pattern(_POSITION, 2)
_POLYGON = _list_pattern(_list_pattern(_POSITION, 4))
_SINGLE_POINT = rf" *+\( *+{_POSITION} *+\)"
_GEOMETRY = (
    f"(?:LINESTRING{_LINE}|POINT{_SINGLE_POINT}|POLYGON{_POLYGON}"
    f"|MULTIPOLYGON{_list_pattern(_POLYGON)}|MULTILINESTRING{_list_pattern(_LINE)}"
    f"|MULTIPOINT{_list_pattern(f'(?:{_POSITION}|{_SINGLE_POINT})')})"
)
_WELL_FORMED_WKT = (
    rf"\A(?:{_GEOMETRY}|GEOMETRYCOLLECTION{_list_pattern(_GEOMETRY)}) *+\z"
)

# In well-formed WKT, points and lines extend to the next type name, and anything else in
# double parentheses is a polygon.
_PATH_PATTERN = r"\([^()]++\)"
_PART_PATTERN = (
    rf"(?:POINT|LINESTRING)[^PLM]*+|\( *+{_PATH_PATTERN}(?: *+, *+{_PATH_PATTERN})*+"
)

WKT_PREFIX_PATTERN = rf"\A{_TYPE_NAME}\("


def split_at_first_parenthesis(line: str) -> Column:
    """Split a line in two at its first closing parenthesis, dropping that parenthesis."""
    return F.expr(rf"split({line}, r'\)', 2)")


def split_after_wkt(line: str) -> Column:
    """Split a line in two at the parenthesis that matches its first opening parenthesis.

    If there is no match, the result has a single element or is null. Most geometries are not nested
    and use a plain split. A regex handles the nesting depths possible in WKT, and anything deeper
    falls back to counting parentheses.
    """
    fallback_end_sql = f"""
        aggregate(
            regexp_extract_all({line}, r'\\G[^)]*+\\)', 0),
            named_struct('depth', 0, 'chars', 0),
            (seen, piece) -> IF(seen.depth = 0 AND seen.chars > 0, seen, named_struct(
                'depth', seen.depth + regexp_count(piece, '[(]') - 1,
                'chars', seen.chars + length(piece))),
            seen -> IF(seen.depth = 0 AND seen.chars > 0, seen.chars, NULL))"""
    regex_end_sql = rf"length(get(regexp_extract_all({line}, r'\A[A-Z]++{_balanced_parens_pattern(4)}', 0), 0))"
    split_sql = f"""transform(array(coalesce({regex_end_sql}, {fallback_end_sql})),
                        at -> array(left({line}, at - 1), substr({line}, at + 1)))[0]"""
    is_flat = F.expr(f"contains(substring_index({line}, '(', 2), ')')")
    return F.when(is_flat, split_at_first_parenthesis(line)).otherwise(
        F.expr(split_sql)
    )


def parse_wkt(wkt: str) -> Column:
    """Parse WKT into an array of parts, or return null if it is invalid.

    After the syntax is validated, the text is tokenized by splitting on single characters,
    which is several times faster than regex matching.
    """
    parts = f"""IF(startswith({wkt}, 'MULTIPOLYGON') OR startswith({wkt}, 'GEOMETRYCOLLECTION'),
                   regexp_extract_all({wkt}, r'{_PART_PATTERN}', 0), array({wkt}))"""
    is_points = "startswith(part, 'POINT') OR startswith(part, 'MULTIPOINT')"
    is_lines = "startswith(part, 'LINE') OR startswith(part, 'MULTILINE')"
    dim = f"CASE WHEN {is_lines} THEN {LINE} WHEN {is_points} THEN {POINT} ELSE {POLYGON} END"
    # Parentheses around individual points are optional, so all points are parsed as a single path.
    path_texts = rf"""IF({is_points},
                         array(replace(replace(substring_index(part, 'POINT', -1), '(', ' '), ')', ' ')),
                         filter(split(part, r'\('), text -> contains(text, ')')))"""
    coords = "CAST(array_remove(split(replace(substring_index(text, ')', 1), ' ', ','), ','), '') AS array<double>)"
    paths = f"""transform(transform({path_texts}, text -> {coords}), xy -> named_struct(
                    'lons', filter(xy, (number, i) -> i % 2 = 0), 'lats', filter(xy, (number, i) -> i % 2 = 1)))"""
    parsed = f"transform({parts}, part -> named_struct('dim', {dim}, 'paths', {paths}))"
    validated = (
        f"get(filter(array({parsed}), parsed -> {_is_valid_geometry_sql('parsed')}), 0)"
    )
    return F.expr(f"IF({wkt} RLIKE r'{_WELL_FORMED_WKT}', {validated}, NULL)")


def _is_valid_geometry_sql(parts: str) -> str:
    """Build SQL for the checks that syntax validation cannot cover: finite coordinates and closed rings."""
    return f"""
        forall({parts}, part -> forall(part.paths, p ->
            greatest(array_max(p.lons), -array_min(p.lons), array_max(p.lats), -array_min(p.lats))
                < double('inf')
            AND (part.dim <> {POLYGON}
                 OR p.lons[0] = element_at(p.lons, -1) AND p.lats[0] = element_at(p.lats, -1))))"""


def geometry_type_name(wkt: str) -> Column:
    """Extract the top-level geometry type from WKT."""
    return F.regexp_extract(wkt, r"\A[A-Z]+", 0)


def filter_parts_by_dim(parts: str, dim: int) -> Column:
    """Filter a parsed geometry to the parts of one dimension: points, lines or polygons."""
    return F.expr(f"filter({parts}, part -> part.dim = {dim})")


def bounding_box(paths: str) -> dict[str, Column]:
    """Return the `xmin`, `ymin`, `xmax` and `ymax` of an array of paths."""
    return {
        "xmin": F.expr(f"array_min(flatten({paths}.lons))"),
        "ymin": F.expr(f"array_min(flatten({paths}.lats))"),
        "xmax": F.expr(f"array_max(flatten({paths}.lons))"),
        "ymax": F.expr(f"array_max(flatten({paths}.lats))"),
    }


def path_length_km_sql(path: str) -> str:
    """Build SQL for the great-circle length of a path in kilometres, using the haversine formula."""
    lon0, lat0, lon1, lat1 = (
        f"{path}.{axis}[{i}]" for i in ("i - 1", "i") for axis in ("lons", "lats")
    )
    haversine = (
        f"pow(sin(radians({lat1} - {lat0}) / 2), 2) + cos(radians({lat0})) * cos(radians({lat1}))"
        f" * pow(sin(radians({lon1} - {lon0}) / 2), 2)"
    )
    segment_km = (
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least(greatest({haversine}, 0D), 1D)))"
    )
    return f"aggregate(sequence(1, size({path}.lons) - 1), 0D, (km, i) -> km + {segment_km})"


def position_wkt_sql(lon: str, lat: str) -> str:
    """Build SQL that formats a position as a WKT coordinate pair."""
    return f"concat(string({lon}), ' ', string({lat}))"


def _path_wkt_sql(path: str, min_positions: int = 1) -> str:
    positions = (
        f"zip_with({path}.lons, {path}.lats, (x, y) -> {position_wkt_sql('x', 'y')})"
    )
    last_position = f"',' || {position_wkt_sql(f'element_at({path}.lons, -1)', f'element_at({path}.lats, -1)')}"
    padding = f"IF(size({path}.lons) < {min_positions}, repeat({last_position}, {min_positions} - size({path}.lons)), '')"
    return f"concat('(', array_join({positions}, ','), {padding}, ')')"


def path_to_wkt(geom_type: str, path: str) -> Column:
    """Serialize a path as POINT or LINESTRING WKT. Coordinates round-trip to the same doubles."""
    return F.expr(f"concat('{geom_type}', {_path_wkt_sql(path)})")


def multipolygon_to_wkt(polygons: str) -> Column:
    """Serialize an array of polygons, each an array of rings with the shell first, as WKT.

    Rings with fewer than four positions would be invalid, so they are padded with their last position.
    """
    polygon = f"concat('(', array_join(transform(polygon, ring -> {_path_wkt_sql('ring', 4)}), ','), ')')"
    return F.expr(
        f"concat('MULTIPOLYGON(', array_join(transform({polygons}, polygon -> {polygon}), ','), ')')"
    )
