"""Reference implementations of the jobs that read shard rows, tile pixels and raster files."""

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import product

from tests.model import text
from tests.model.formats import read_tiff
from tests.model.geometry import (
    STANDARD_GRID,
    Shape,
    parse,
    path_cells,
    standard_tile,
    touched,
)
from tests.model.maps import build_asset_names, connected_components
from tests.model.text import group_by_key, layer_name


def parse_shard_name(name, suffix=".csv"):
    """Parse a shard file name into (layer, shard number), or return None if it is invalid."""
    parts = name.removesuffix(suffix).split("_")
    numbers = []
    while len(parts) > 1 and re.fullmatch("[0-9]{3}", parts[-1]):
        numbers.append(int(parts.pop()))
    is_valid = (
        name.endswith(suffix)
        and "/" not in name
        and numbers
        and len(name) > len("_000" + suffix)
    )
    return ("_".join(parts), numbers[0]) if is_valid else None


def parse_valid_shard_rows(tables):
    rows = (
        row
        for row in tables.shard_rows
        if parse_shard_name(row.shard_file) and 1 <= (row.burn or 0) <= 255
    )
    return [(row, parse(row.wkt)) for row in rows if parse(row.wkt)]


def decode_geometry(tables):
    def summarize_geometry(wkt):
        if not (shape := parse(wkt)):
            return False, *[None] * 10
        return (
            True,
            re.match("[A-Z]+", wkt)[0],
            *map(len, (*shape, shape.rings, shape.positions)),
            *shape.box,
        )

    return [(row.row_id, *summarize_geometry(row.wkt)) for row in tables.shard_rows]


def assign_tiles(tables):
    assignments = []
    for row, shape in parse_valid_shard_rows(tables):
        xmin, ymin, xmax, ymax = shape.box
        (top, left), (bottom, right) = STANDARD_GRID.cell(
            (xmin, ymax)
        ), STANDARD_GRID.cell((xmax, ymin))
        row_counts = Counter(
            r // 371 for r in range(max(top, 0), min(bottom + 1, STANDARD_GRID.height))
        )
        col_counts = Counter(
            c // 371 for c in range(max(left, 0), min(right + 1, STANDARD_GRID.width))
        )
        assignments += [
            (row.row_id, r * 361 + c + 1, row_counts[r] * col_counts[c])
            for r in row_counts
            for c in col_counts
        ]
    return assignments


def burn_points(tables):
    return [
        (row.row_id, *cell, row.burn, count)
        for row, shape in parse_valid_shard_rows(tables)
        for cell, count in Counter(
            filter(STANDARD_GRID.holds, map(STANDARD_GRID.cell, shape.points))
        ).items()
    ]


def burn_lines(tables):
    return [
        (row.row_id, *cell, row.burn)
        for row, shape in parse_valid_shard_rows(tables)
        for cell in path_cells(shape.lines, STANDARD_GRID)
    ]


def burn_polygons(tables):
    rows = []
    for row, shape in parse_valid_shard_rows(tables):
        boundary = path_cells(shape.rings, STANDARD_GRID)
        rows += [
            (row.row_id, *cell, row.burn, cell in boundary)
            for cell in touched(Shape(polygons=shape.polygons))
        ]
    return rows


def rasterize_shards(tables):
    burn_values = group_by_key(
        ((r.snapshot_year, r.shard_file, cell), r.burn)
        for r, shape in parse_valid_shard_rows(tables)
        for cell in touched(shape)
    )
    return [
        (
            year,
            name,
            standard_tile(cell),
            cell[0] % 22_264,
            cell[1] % 22_264,
            parse_shard_name(name)[0],
            max(values),
        )
        for (year, name, cell), values in burn_values.items()
    ]


def map_pixels_to_cells(tables):
    for row in tables.tile_pixels:
        cell = (
            (row.tile_no - 1) // 6 * 22_264 + row.px_row,
            (row.tile_no - 1) % 6 * 22_264 + row.px_col,
        )
        if (
            1 <= row.tile_no <= 18
            and STANDARD_GRID.holds(cell)
            and (row.pixel or 0) > 0
        ):
            yield (row.snapshot_year, *cell), row.tag, row.pixel


def max_by_cell_and_layer(contributions):
    """Return the maximum value per layer for each cell."""
    cells = defaultdict(dict)
    for cell, layer, value in contributions:
        cells[cell][layer] = max(value, cells[cell].get(layer, 0))
    return cells


def compute_cell_totals(tables):
    return {
        cell: sum(layers.values())
        for cell, layers in max_by_cell_and_layer(map_pixels_to_cells(tables)).items()
    }


def resume_stopped_run(tables):
    years = {row.snapshot_year for row in tables.shard_rows}
    completed = {
        (row.snapshot_year, row.tile_no, layer_name(row.tag), row.shard)
        for row in tables.tile_pixels
    }
    existing_pixels = [
        (cell, layer_name(tag), pixel)
        for cell, tag, pixel in map_pixels_to_cells(tables)
        if cell[0] in years
    ]
    new_pixels = [
        ((row.snapshot_year, *cell), parse_shard_name(row.shard_file)[0], row.burn)
        for row, shape in parse_valid_shard_rows(tables)
        for cell in touched(shape)
        if (row.snapshot_year, standard_tile(cell), *parse_shard_name(row.shard_file))
        not in completed
    ]
    updated_cells = max_by_cell_and_layer(new_pixels)
    return [
        (*cell, sum(layers.values()), len(layers), cell in updated_cells)
        for cell, layers in max_by_cell_and_layer(existing_pixels + new_pixels).items()
    ]


def rebuild_year_in_store(tables):
    latest_year = max((row.snapshot_year for row in tables.feature_lines), default=None)
    store = [
        (cell, total)
        for cell, total in compute_cell_totals(tables).items()
        if cell[0] != latest_year
    ]
    store += [
        (cell, total)
        for cell, total in text.index(tables).items()
        if cell[0] == latest_year
    ]
    totals_by_tile = group_by_key(
        ((cell[0], standard_tile(cell[1:])), total) for cell, total in store
    )
    return [
        (*key, "rebuilt" if key[0] == latest_year else "kept", len(v), sum(v), max(v))
        for key, v in totals_by_tile.items()
    ]


def publish_rasters(tables):
    """Return the expected rows without the last column, `uri`, whose value is unspecified."""
    catalog = {row.asset_id for row in tables.asset_catalog}
    rows = []
    values_by_asset = group_by_key(
        ((cell[0], tag), value)
        for cell, layers in max_by_cell_and_layer(map_pixels_to_cells(tables)).items()
        for tag, value in [*layers.items(), (None, sum(layers.values()))]
    )
    for (year, tag), cell_values in sorted(
        values_by_asset.items(), key=lambda item: item[0][1] or ""
    ):
        asset_id, file_name = build_asset_names(year, tag)
        if asset_id not in catalog:
            catalog.add(asset_id)
            rows.append(
                (
                    asset_id,
                    year,
                    tag,
                    file_name,
                    1,
                    "imported",
                    len(cell_values),
                    sum(cell_values),
                )
            )
    return rows


def write_geotiff_tiles(tables):
    """Return the expected rows without the last column, `file_path`, whose value is unspecified."""
    tile_size, rows = 22_264, []
    pixels_by_tile = group_by_key(
        (
            (y, r // tile_size, c // tile_size),
            (r % tile_size, c % tile_size, min(t, 255)),
        )
        for (y, r, c), t in compute_cell_totals(tables).items()
    )
    for (year, tile_row, tile_col), pixels in pixels_by_tile.items():
        size = (tile_size, min(tile_size, STANDARD_GRID.height - tile_row * tile_size))
        origin = (
            STANDARD_GRID.west + tile_col * tile_size * STANDARD_GRID.res,
            STANDARD_GRID.north - tile_row * tile_size * STANDARD_GRID.res,
        )
        checksums = (
            sum(v for _, _, v in pixels),
            sum(r * v for r, _, v in pixels),
            sum(c * v for _, c, v in pixels),
        )
        rows.append(
            (
                year,
                tile_row * 6 + tile_col + 1,
                *size,
                *(round(x, 9) for x in origin),
                len(pixels),
                *checksums,
            )
        )
    return rows


def infrastructure_patches(tables):
    totals, rows = compute_cell_totals(tables), []
    for patch in connected_components(
        totals,
        lambda c: (
            (c[0], c[1] + d_row, c[2] + d_col)
            for d_row, d_col in product((-1, 0, 1), repeat=2)
        ),
    ):
        values = [totals[cell] for cell in patch]
        cols = [cell[2] for cell in patch]
        rows.append(
            (
                *min(patch),
                len(patch),
                sum(values),
                max(values),
                max(patch)[1],
                min(cols),
                max(cols),
            )
        )
    return rows


def enclosed_empty_patches(tables):
    latest_year = max((row.snapshot_year for row in tables.tile_pixels), default=None)
    return find_enclosed_cells(
        {cell[1:] for cell in compute_cell_totals(tables) if cell[0] == latest_year}
    )


def find_enclosed_cells(scored_cells):
    """Flood-fill next to each scored cell to find enclosed patches, aborting at any cell with a straight path to the border."""
    row_spans = {
        row: (min(cols), max(cols)) for row, cols in group_by_key(scored_cells).items()
    }
    col_spans = {
        col: (min(rows), max(rows))
        for col, rows in group_by_key(cell[::-1] for cell in scored_cells).items()
    }

    def has_straight_path_to_border(row, col):
        (left, right), (top, bottom) = row_spans.get(row, (0, 0)), col_spans.get(
            col, (0, 0)
        )
        return not (left < col < right and top < row < bottom)

    enclosed_patches = []
    interior = set()
    exterior = set()
    for seed in {(row, col + 1) for row, col in scored_cells} - scored_cells:
        if seed in interior:
            continue
        patch, visited = [seed], {seed}
        for row, col in patch:
            if (row, col) in exterior or has_straight_path_to_border(row, col):
                exterior |= visited
                break
            neighbors = (
                {(row - 1, col), (row + 1, col), (row, col - 1), (row, col + 1)}
                - scored_cells
                - visited
            )
            visited |= neighbors
            patch.extend(neighbors)
        else:
            interior |= visited
            cols = [col for _, col in patch]
            enclosed_patches.append(
                (*min(patch), len(patch), max(patch)[0], min(cols), max(cols))
            )
    return enclosed_patches


@cache
def _read_rasters(tables):
    return {row.file_path: read_tiff(row.content) for row in tables.raster_files}


def read_geotiff_headers(tables):
    fields = ("width", "height", "bands", "epsg", "res", "west", "north", "nodata")
    return [
        (path, bool(tiff), *(getattr(tiff, field, None) for field in fields))
        for path, tiff in _read_rasters(tables).items()
    ]


def read_geotiff_cells(tables):
    return [
        (
            path,
            row,
            col,
            value,
            round(tiff.west + (col + 0.5) * tiff.res, 9),
            round(tiff.north - (row + 0.5) * tiff.res_y, 9),
        )
        for path, tiff in _read_rasters(tables).items()
        if tiff
        for (row, col), value in tiff.pixels.items()
    ]


def _parse_tile_path(path):
    """Parse a tile path into (year, row offset, column offset, layer), or return None if it is invalid."""
    match = re.fullmatch("([0-9]{4})/rasters/tile_([0-9]+)/(.*)", path, re.DOTALL)
    if (
        match
        and match[2] == f"{int(match[2]):03}"
        and 1 <= int(match[2]) <= 63_897
        and parse_shard_name(match[3], ".tif")
    ):
        tile_row, tile_col = divmod(int(match[2]) - 1, 361)
        return (
            int(match[1]),
            tile_row * 371,
            tile_col * 371,
            parse_shard_name(match[3], ".tif")[0],
        )
    return None


def _find_tile_problems(path, tiff):
    if not _parse_tile_path(path) or not tiff:
        return ["unreadable" if _parse_tile_path(path) else "bad_path"]
    _, top, left, _ = _parse_tile_path(path)
    x, y = STANDARD_GRID.units((tiff.west, tiff.north))
    checks = {
        "crs_mismatch": tiff.epsg != 4326,
        "res_mismatch": any(
            abs(res / STANDARD_GRID.res - 1) > 1e-9 for res in (tiff.res, tiff.res_y)
        ),
        "corner_mismatch": max(abs(x - left), abs(y - top)) > 0.001,
        "size_mismatch": (tiff.width, tiff.height)
        != (min(371, STANDARD_GRID.width - left), min(371, STANDARD_GRID.height - top)),
    }
    return [problem for problem, failed in checks.items() if failed]


def check_raster_files(tables):
    return [
        (path, problem)
        for path, tiff in _read_rasters(tables).items()
        for problem in _find_tile_problems(path, tiff)
    ]


def merge_raster_files(tables):
    contributions = []
    for path, tiff in _read_rasters(tables).items():
        if not _find_tile_problems(path, tiff):
            year, top, left, layer = _parse_tile_path(path)
            contributions += [
                ((year, top + row, left + col), layer, value)
                for (row, col), value in tiff.pixels.items()
            ]
    return [
        (*cell, sum(v.values()), len(v), min(sum(v.values()), 255))
        for cell, v in max_by_cell_and_layer(contributions).items()
    ]


def publish_asset_pyramids(tables):
    asset_ids = {
        (year, tag): asset_id for asset_id, year, tag, *_ in publish_rasters(tables)
    }
    sums = defaultdict(int)
    for (year, row, col), layers in max_by_cell_and_layer(
        map_pixels_to_cells(tables)
    ).items():
        for tag, value in [*layers.items(), (None, sum(layers.values()))]:
            for level in range(11 if (year, tag) in asset_ids else 0):
                sums[
                    asset_ids[year, tag], level, row // 2**level, col // 2**level
                ] += value

    def count_base_cells(level, row, col):
        return min(2**level, STANDARD_GRID.height - row * 2**level) * min(
            2**level, STANDARD_GRID.width - col * 2**level
        )

    return [(*key, total / count_base_cells(*key[1:])) for key, total in sums.items()]
