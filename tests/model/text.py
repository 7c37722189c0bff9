"""Reference implementations of the jobs that read feature text."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from tests.model.geometry import (
    FINE_GRID,
    STANDARD_GRID,
    TYPES,
    GridSpec,
    parse,
    touched,
)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def layer_name(tag):
    return "".join("_" if char in "=:/@" else char for char in tag)


def find_token_end(text, pos, extra_chars):
    while pos < len(text) and (text[pos].isalnum() or text[pos] in extra_chars):
        pos += 1
    return pos


def find_pairs(text):
    def skip_while(pos, predicate, once=False):
        while pos < len(text) and predicate(text[pos]):
            pos += 1
            if once:
                break
        return pos

    pairs, pos = [], 0
    while pos < len(text):
        key_end = find_token_end(text, pos, "_:-")
        equals_pos = skip_while(skip_while(key_end, '"'.__eq__, once=True), str.isspace)
        value_start = skip_while(
            skip_while(equals_pos + 1, str.isspace), '"'.__eq__, once=True
        )
        value_end = find_token_end(text, value_start, "_:-./%")
        if (
            key_end > pos
            and text[equals_pos : equals_pos + 1] == "="
            and value_end > value_start
        ):
            pairs.append((text[pos:key_end], text[value_start:value_end]))
            pos = value_end
        else:
            pos = max(key_end, pos + 1)
    return pairs


def starts_with_type(line):
    return (line or "").startswith(tuple(name + "(" for name in TYPES))


def find_wkt_end(line, legacy=False):
    depth = 0
    for paren in re.finditer("[()]", line):
        depth += 1 if paren[0] == "(" else -1
        if paren[0] == ")" and (legacy or depth == 0):
            return paren.end()
    return None


def get_tag_weights(tables):
    return {row.tag: row.weight for row in tables.tag_weights if "=" in row.tag}


@cache
def features(tables, legacy=False):
    parsed_features = []
    weights = get_tag_weights(tables)
    for row in tables.feature_lines:
        if (
            starts_with_type(row.line)
            and (end := find_wkt_end(row.line, legacy))
            and (pairs := find_pairs(row.line[end:]))
        ):
            tags = {f"{key}={value}" for key, value in dict(pairs).items()}
            weighted_tags = {tag: weights[tag] for tag in tags & weights.keys()}
            parsed_features.append(
                SimpleNamespace(
                    **vars(row),
                    wkt=row.line[:end],
                    pairs=pairs,
                    tags=tags,
                    listed=weighted_tags,
                )
            )
    return sorted(parsed_features, key=lambda feature: feature.line_no)


@cache
def tags_by_cell(tables, frame=STANDARD_GRID, legacy=False, year=None):
    """Map each (year, row, column) to the tag weights of the features that touch that cell."""
    cells = defaultdict(dict)
    for f in features(tables, legacy):
        if f.listed and year in (None, f.snapshot_year):
            for cell in touched(parse(f.wkt), frame):
                cells[f.snapshot_year, *cell].update(f.listed)
    return cells


def index(tables, **kwargs):
    return {
        cell: sum(tags.values())
        for cell, tags in tags_by_cell(tables, **kwargs).items()
    }


def years_with_previous_year(tables):
    years = {row.snapshot_year for row in tables.feature_lines}
    return [year for year in years if year - 1 in years]


def infrastructure_index(tables):
    return [
        (*cell, sum(tags.values()), len(tags))
        for cell, tags in tags_by_cell(tables).items()
    ]


stream_infrastructure_index = infrastructure_index


def infrastructure_index_100m(tables):
    return [
        (y, r, c, r // 33_396 * 12 + c // 33_396 + 1, total)
        for (y, r, c), total in index(tables, frame=FINE_GRID).items()
    ]


@cache
def _layer_matches_tag(layer, tag):
    return (layer_name(tag) + "_").startswith(layer_name(layer) + "_")


def layer_values_by_prefix(tags, layers):
    """Return each layer's maximum weight among a cell's tags, matching tags to layers by name prefix."""
    weights_by_layer = group_by_key(
        (layer, weight)
        for layer in layers
        for tag, weight in tags.items()
        if _layer_matches_tag(layer, tag)
    )
    return {layer: max(weights) for layer, weights in weights_by_layer.items()}


@cache
def infrastructure_index_legacy(tables):
    layers_by_year = group_by_key(
        {(f.snapshot_year, tag) for f in features(tables, True) for tag in f.listed}
    )
    cells = {
        cell: layer_values_by_prefix(tags, layers_by_year[cell[0]])
        for cell, tags in tags_by_cell(tables, legacy=True).items()
    }
    return [
        (*cell, sum(values.values()), len(values)) for cell, values in cells.items()
    ]


def legacy_index_difference(tables):
    variants = (
        index(tables),
        index(tables, legacy=True),
        {row[:3]: row[3] for row in infrastructure_index_legacy(tables)},
    )
    rows = []
    for cell in set().union(*variants):
        total, truncated_total, legacy_total = (
            totals.get(cell, 0) for totals in variants
        )
        if not total == truncated_total == legacy_total:
            rows.append(
                (
                    *cell,
                    total,
                    legacy_total,
                    truncated_total - total,
                    legacy_total - truncated_total,
                )
            )
    return rows


def valid_request_grids(tables):
    """Yield (request, grid, tile size in cells) for each valid request."""
    for request in tables.run_requests:
        raw_settings = (
            request.res,
            request.xmin,
            request.ymin,
            request.xmax,
            request.ymax,
            request.tile_deg,
        )
        x0, y0 = STANDARD_GRID.west, -STANDARD_GRID.north
        settings = [
            default if value is None else value
            for value, default in zip(
                raw_settings, (STANDARD_GRID.res, x0, y0, -x0, -y0, 60)
            )
        ]
        res, xmin, ymin, xmax, ymax, tile_deg = settings
        is_valid = request.snapshot_year is not None and all(
            map(math.isfinite, settings)
        )
        if not (
            is_valid
            and res > 0
            and xmin < xmax
            and ymin < ymax
            and (tile_size := round(tile_deg / res)) >= 1
        ):
            continue
        i0 = math.floor((xmin - x0) / res)
        i1 = math.ceil((xmax - x0) / res)
        j0 = math.floor((ymin - y0) / res)
        j1 = math.ceil((ymax - y0) / res)
        yield request, GridSpec(
            x0 + i0 * res, y0 + j1 * res, res, i1 - i0, j1 - j0
        ), tile_size


def index_for_requests(tables):
    return [
        (
            request.request_id,
            r,
            c,
            r // tile_size * math.ceil(grid.width / tile_size) + c // tile_size + 1,
            total,
        )
        for request, grid, tile_size in valid_request_grids(tables)
        for (_, r, c), total in index(
            tables, frame=grid, year=request.snapshot_year
        ).items()
    ]


def _lines_by_layer_cell(tables):
    return group_by_key(
        ((f.snapshot_year, tag, *cell, weight), f.line_no)
        for f in features(tables)
        for tag, weight in f.listed.items()
        for cell in touched(parse(f.wkt))
    )


def burn_layers(tables):
    return [
        (*key, len(line_numbers))
        for key, line_numbers in _lines_by_layer_cell(tables).items()
    ]


def explain_overflow_cells(tables):
    totals = index(tables)
    return [
        (
            year,
            r,
            c,
            tag,
            weight,
            totals[year, r, c],
            len(line_numbers),
            min(line_numbers),
        )
        for (year, tag, r, c, weight), line_numbers in _lines_by_layer_cell(
            tables
        ).items()
        if totals[year, r, c] > 255
    ]


def index_change_by_year(tables):
    totals, rows = index(tables), []
    for year in years_with_previous_year(tables):
        for cell in {cell[1:] for cell in totals}:
            old = totals.get((year - 1, *cell), 0)
            new = totals.get((year, *cell), 0)
            change = (
                "appeared"
                if not old
                else (
                    "vanished" if not new else "increased" if new > old else "decreased"
                )
            )
            if old != new:
                rows.append((year, *cell, old, new, new - old, change))
    return rows


def update_index_incrementally(tables):
    totals, table = index(tables), {}
    for year in sorted({row.snapshot_year for row in tables.feature_lines}):
        previous_table, table = table, {}
        for cell, total in (
            (cell[1:], total) for cell, total in totals.items() if cell[0] == year
        ):
            old_total, inserted_year, updated_year = previous_table.get(
                cell, (None, year, year)
            )
            table[cell] = (
                total,
                inserted_year,
                updated_year if old_total == total else year,
            )
    return [(*cell, *state) for cell, state in table.items()]


def reserve_zonal_stats(tables):
    totals, rows = index(tables), []
    for f in features(tables):
        if "zone=reserve" in f.tags and (zone_cells := touched(parse(f.wkt))):
            scores = [
                totals[f.snapshot_year, *cell]
                for cell in zone_cells
                if (f.snapshot_year, *cell) in totals
            ]
            stats = (
                len(scores),
                sum(scores),
                max(scores, default=0),
                sum(scores) / len(zone_cells),
            )
            rows.append((f.line_no, f.snapshot_year, len(zone_cells), *stats))
    return rows


def parse_feature_tags(tables):
    return [
        (f.line_no, key, values[-1], len(values))
        for f in features(tables)
        for key, values in group_by_key(f.pairs).items()
    ]


def match_weights(tables):
    return [
        (f.line_no, tag, f.snapshot_year, weight, f.wkt)
        for f in features(tables)
        for tag, weight in f.listed.items()
    ]


def _records(tables):
    return group_by_key(
        ((f.snapshot_year, tag, weight), f)
        for f in features(tables)
        for tag, weight in f.listed.items()
    )


def assign_shards(tables, size=100):
    return [
        (f.line_no, tag, year, n // size + 1, n % size + 1)
        for (year, tag, _), records in _records(tables).items()
        for n, f in enumerate(records)
    ]


def split_text_to_shards(tables, size=1_000_000):
    rows = []
    for (year, tag, weight), records in _records(tables).items():
        for shard_no, start in enumerate(range(0, len(records), size), 1):
            shard = records[start : start + size]
            stats = (
                len(shard),
                sum(len(f.wkt) for f in shard),
                shard[0].line_no,
                shard[-1].line_no,
            )
            rows.append(
                (
                    year,
                    tag,
                    shard_no,
                    f"{layer_name(tag)}_{shard_no:03}.csv",
                    weight,
                    *stats,
                )
            )
    return rows


def stream_split_to_shards(tables):
    return [
        (*key, len(records), sum(len(f.wkt) for f in records))
        for key, records in _records(tables).items()
    ]


def stream_hourly_intake(tables):
    features_by_line = {f.line_no: f for f in features(tables)}
    hourly_groups = group_by_key(
        (
            (
                row.extract_name,
                row.exported_at.replace(minute=0, second=0, microsecond=0),
            ),
            features_by_line.get(row.line_no),
        )
        for row in tables.feature_lines
        if row.exported_at
    )
    return [
        (
            *key,
            len(group),
            sum(map(bool, group)),
            sum(bool(f and f.listed) for f in group),
        )
        for key, group in hourly_groups.items()
    ]


def feature_line_audit(tables):
    features_by_line = {f.line_no: f for f in features(tables)}

    def classify_line(row):
        feature = features_by_line.get(row.line_no)
        if not starts_with_type(row.line):
            return "no_geometry" if row.line else "empty"
        if not feature:
            return "no_tags" if find_wkt_end(row.line) else "unclosed"
        if not feature.listed:
            return "unlisted"
        if parse(feature.wkt) is None:
            return "invalid_wkt"
        return "used" if touched(parse(feature.wkt)) else "off_grid"

    groups = group_by_key(
        ((row.snapshot_year, row.extract_name, classify_line(row)), row.line_no)
        for row in tables.feature_lines
    )
    return [
        (*key, len(line_numbers), min(line_numbers))
        for key, line_numbers in groups.items()
    ]


def unweighted_tag_report(tables):
    known_tags = [row.tag for row in tables.tag_weights]
    tag_counts = Counter(
        (f.snapshot_year, *pair)
        for f in features(tables)
        for pair in dict(f.pairs).items()
    )
    key_counts = Counter(
        (f.snapshot_year, key) for f in features(tables) for key in dict(f.pairs)
    )
    known_keys = {tag.partition("=")[0] for tag in known_tags}
    rows = []
    for (year, key, value), count in tag_counts.items():
        if key in known_keys and f"{key}={value}" not in known_tags:
            case_variants = [
                tag
                for tag in known_tags
                if tag.encode().lower() == f"{key}={value}".encode().lower()
            ]
            rows.append(
                (
                    year,
                    key,
                    value,
                    count,
                    count / key_counts[year, key],
                    min(case_variants, default=None),
                )
            )
    return rows


def feature_changes_by_year(tables):
    features_by_geometry = group_by_key(
        ((f.snapshot_year, f.wkt), f) for f in features(tables) if f.listed
    )
    rows = []
    for year in years_with_previous_year(tables):
        for wkt in {wkt for _, wkt in features_by_geometry}:
            previous, current = features_by_geometry.get(
                (year - 1, wkt), []
            ), features_by_geometry.get((year, wkt), [])
            old_tags, new_tags = (
                sorted({tag for f in group for tag in f.listed})
                for group in (previous, current)
            )
            if old_tags != new_tags:
                change = (
                    "retagged"
                    if old_tags and new_tags
                    else "removed" if old_tags else "added"
                )
                rows.append(
                    (year, (current or previous)[0].line_no, change, old_tags, new_tags)
                )
    return rows


def line_length_by_tag(tables):
    def to_unit_vector(position):
        lon, lat = map(math.radians, position)
        return np.array(
            [
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ]
        )

    def great_circle_km(start, end):
        a, b = to_unit_vector(start), to_unit_vector(end)
        return 2 * 6371.0088 * math.atan2(math.hypot(*(a - b)), math.hypot(*(a + b)))

    wkt_groups = group_by_key(
        ((f.snapshot_year, f.extract_name, tag), f.wkt)
        for f in features(tables)
        for tag in f.listed
        if parse(f.wkt) and parse(f.wkt).lines
    )
    rows = []
    for key, wkts in wkt_groups.items():
        lengths = [
            great_circle_km(*segment)
            for wkt in set(wkts)
            for line in parse(wkt).lines
            for segment in pairwise(line)
        ]
        rows.append((*key, len(set(wkts)), len(lengths), sum(lengths)))
    return rows


def feature_score_impact(tables):
    deduplicated = [
        (
            duplicates[0].line_no,
            year,
            {tag for f in duplicates for tag in f.listed},
            touched(parse(wkt)),
        )
        for (year, wkt), duplicates in group_by_key(
            ((f.snapshot_year, f.wkt), f) for f in features(tables) if f.listed
        ).items()
    ]
    feature_counts = Counter(
        (year, tag, cell)
        for _, year, tags, cells in deduplicated
        for tag in (*tags, None)
        for cell in cells
    )
    rows, weights = [], get_tag_weights(tables)
    for line_no, year, tags, cells in deduplicated:
        exclusive_counts = {
            tag: sum(feature_counts[year, tag, cell] == 1 for cell in cells)
            for tag in (*tags, None)
        }
        if cells:
            rows.append(
                (
                    line_no,
                    year,
                    len(cells),
                    exclusive_counts[None],
                    sum(weights[tag] * exclusive_counts[tag] for tag in tags),
                )
            )
    return rows


def features_in_zone(tables, wkt):
    """Yield overlap statistics for each weighted feature whose bounding box intersects the zone's."""
    zone = parse(wkt)
    (left, bottom, right, top), zone_cells = zone.box, set(touched(zone))
    for f, shape, (xmin, ymin, xmax, ymax) in _listed_shapes(tables):
        if xmin <= right and left <= xmax and ymin <= top and bottom <= ymax:
            is_inside = (
                left <= xmin and xmax <= right and bottom <= ymin and ymax <= top
            )
            yield f.line_no, f.snapshot_year, is_inside, sum(f.listed.values()), len(
                zone_cells & touched(shape)
            )


@cache
def _listed_shapes(tables):
    return [
        (f, shape, shape.box)
        for f in features(tables)
        if f.listed and (shape := parse(f.wkt))
    ]


def match_features_to_zones(tables):
    return [
        (zone.line_no, *row)
        for zone in features(tables)
        if "zone" in dict(zone.pairs) and parse(zone.wkt)
        for row in features_in_zone(tables, zone.wkt)
        if row[0] != zone.line_no and row[1] == zone.snapshot_year
    ]


def redraw_changed_tiles(tables):
    def get_tile_no(row, col):
        return row // 371 * 361 + col // 371 + 1

    *_, old_year, new_year = (
        None,
        None,
        *sorted({row.snapshot_year for row in tables.feature_lines}),
    )
    old_wkts, new_wkts = snapshots = defaultdict(set), defaultdict(set)
    for f in features(tables):
        if f.listed and f.snapshot_year in (old_year, new_year):
            for tile_layer in {
                (get_tile_no(*cell), tag)
                for cell in touched(parse(f.wkt))
                for tag in f.listed
            }:
                snapshots[f.snapshot_year == new_year][tile_layer].add(f.wkt)
    statuses = {
        tile_layer: (
            "added"
            if not old_wkts[tile_layer]
            else (
                "removed"
                if not new_wkts[tile_layer]
                else ("redrawn", "kept")[old_wkts[tile_layer] == new_wkts[tile_layer]]
            )
        )
        for tile_layer in old_wkts.keys() | new_wkts.keys()
    }
    for tile, layer_statuses in group_by_key(
        (tile, status) for (tile, _), status in statuses.items()
    ).items():
        statuses[tile, None] = (
            layer_statuses[0] if len(set(layer_statuses)) == 1 else "redrawn"
        )
    values = group_by_key(
        ((get_tile_no(*cell), tag), value)
        for (year, *cell), tags in tags_by_cell(tables).items()
        if year == new_year
        for tag, value in [*tags.items(), (None, sum(tags.values()))]
    )
    return [
        (*tile_layer, status, len(values[tile_layer]), sum(values[tile_layer]))
        for tile_layer, status in statuses.items()
    ]
