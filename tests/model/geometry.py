"""Reference WKT parser and all-touched rasterizer, using exact rational arithmetic for line segments."""

import math
import re
from fractions import Fraction
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

TYPES = (
    "POINT",
    "MULTIPOINT",
    "LINESTRING",
    "MULTILINESTRING",
    "POLYGON",
    "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
)


class GridSpec(NamedTuple):
    west: float
    north: float
    res: float
    width: int
    height: int

    def units(self, position):
        return (position[0] - self.west) / self.res, (
            self.north - position[1]
        ) / self.res

    def cell(self, position):
        x, y = self.units(position)
        return math.floor(y), math.floor(x)

    def holds(self, cell):
        return 0 <= cell[0] < self.height and 0 <= cell[1] < self.width


STANDARD_GRID = GridSpec(
    -180.000823370733258, 88.000761862916562, 0.0026949458523585646, 133_584, 65_308
)
FINE_GRID = STANDARD_GRID._replace(
    res=0.0008983152841195215, width=400_752, height=195_924
)


class Shape(NamedTuple):
    points: tuple = ()
    lines: tuple = ()
    polygons: tuple = ()

    @property
    def rings(self):
        return tuple(ring for polygon in self.polygons for ring in polygon)

    @property
    def positions(self):
        return [
            *self.points,
            *(position for path in self.lines + self.rings for position in path),
        ]

    @property
    def box(self):
        lons, lats = zip(*self.positions)
        return min(lons), min(lats), max(lons), max(lats)


def standard_tile(cell):
    return cell[0] // 22_264 * 6 + cell[1] // 22_264 + 1


def _require(condition):
    if not condition:
        raise ValueError("not valid WKT")


def _split_items(text):
    """Split a parenthesized list on its top-level commas."""
    text = text.strip(" ")
    _require(text.startswith("(") and text.endswith(")"))
    items, depth = [""], 0
    for token in re.split("([(),])", text[1:-1]):
        depth += (token == "(") - (token == ")")
        _require(depth >= 0)
        if token == "," and depth == 0:
            items.append("")
        else:
            items[-1] += token
    _require(depth == 0)
    return [item.strip(" ") for item in items]


def _parse_position(text):
    _require(re.fullmatch("[-+.0-9eE ]+", text))
    lon, lat = map(float, text.split())
    _require(math.isfinite(lon) and math.isfinite(lat))
    return lon, lat


def _parse_point(text):
    (item,) = _split_items(text)
    return _parse_position(item)


def _parse_line(text):
    line = tuple(map(_parse_position, _split_items(text)))
    _require(len(line) >= 2)
    return line


def _parse_polygon(text):
    rings = tuple(map(_parse_line, _split_items(text)))
    _require(all(len(ring) >= 4 and ring[0] == ring[-1] for ring in rings))
    return rings


def _parse_shape(text, allowed_types):
    geom_type = re.match("[A-Z]*", text)[0]
    _require(geom_type in allowed_types)
    body = text[len(geom_type) :]
    if geom_type == "GEOMETRYCOLLECTION":
        members = [_parse_shape(item, TYPES[:-1]) for item in _split_items(body)]
        return Shape(*(sum(parts, ()) for parts in zip(*members)))
    items = _split_items(body) if geom_type.startswith("MULTI") else [body]
    if geom_type == "POINT":
        return Shape(points=(_parse_point(body),))
    if geom_type == "MULTIPOINT":
        return Shape(
            points=tuple(
                _parse_point(item) if "(" in item else _parse_position(item)
                for item in items
            )
        )
    if geom_type.endswith("LINESTRING"):
        return Shape(lines=tuple(map(_parse_line, items)))
    return Shape(polygons=tuple(map(_parse_polygon, items)))


@cache
def parse(wkt):
    """Parse WKT into a Shape, or return None if it is invalid."""
    try:
        return _parse_shape(wkt or "", TYPES)
    except ValueError:
        return None


def segment_cells(start, end, frame):
    """Return the cells a segment touches by sampling its endpoints, grid-line crossings and the midpoints between."""
    if frame.cell(start) == frame.cell(end):
        return {frame.cell(start)} if frame.holds(frame.cell(start)) else set()
    (x0, y0), (x1, y1) = (
        map(Fraction, frame.units(position)) for position in (start, end)
    )
    t_values = {Fraction(0), Fraction(1)}
    for a, b, size in ((x0, x1, frame.width), (y0, y1, frame.height)):
        if a != b:
            grid_lines = range(
                max(math.ceil(min(a, b)), 0), min(math.floor(max(a, b)), size) + 1
            )
            t_values |= {(line - a) / (b - a) for line in grid_lines}
    t_values |= {(s + t) / 2 for s, t in pairwise(sorted(t_values))}
    return set(
        filter(
            frame.holds,
            (
                (math.floor(y0 + t * (y1 - y0)), math.floor(x0 + t * (x1 - x0)))
                for t in t_values
            ),
        )
    )


def path_cells(paths, frame):
    return {
        cell
        for path in paths
        for start, end in pairwise(path)
        for cell in segment_cells(start, end, frame)
    }


def interior_cells(rings, frame):
    """Return the cells whose centre is inside the polygon, casting a ray west from each cell in its bounding box."""
    x0, y0, x1, y1 = np.array(
        [frame.units(a) + frame.units(b) for ring in rings for a, b in pairwise(ring)]
    ).T
    xs, ys = np.append(x0, x1), np.append(y0, y1)
    cells = set()
    for row in range(
        max(math.floor(ys.min()), 0), min(math.ceil(ys.max()), frame.height)
    ):
        hit = (y0 <= row + 0.5) != (y1 <= row + 0.5)
        crossings = x0[hit] + (row + 0.5 - y0[hit]) / (y1[hit] - y0[hit]) * (
            x1[hit] - x0[hit]
        )
        cols = range(
            max(math.floor(xs.min()), 0), min(math.ceil(xs.max()), frame.width)
        )
        cells |= {(row, col) for col in cols if (crossings < col + 0.5).sum() % 2}
    return cells


@cache
def touched(shape, frame=STANDARD_GRID):
    if shape is None:
        return frozenset()
    point_cells = filter(frame.holds, map(frame.cell, shape.points))
    interiors = (interior_cells(polygon, frame) for polygon in shape.polygons)
    return frozenset(point_cells).union(
        path_cells(shape.lines + shape.rings, frame), *interiors
    )
