"""Reference implementations of the jobs that read nodes, ways and relations."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

from tests.model.formats import read_snapshot
from tests.model.geometry import FINE_GRID, STANDARD_GRID, GridSpec, Shape, touched
from tests.model.text import (
    layer_values_by_prefix,
    group_by_key,
    layer_name,
    find_token_end,
    get_tag_weights,
)


class Snapshot:
    """The nodes, ways and relations of one snapshot, indexed by id."""

    def __init__(self, nodes, ways, relations):
        self.nodes = nodes
        self.ways = ways
        self.relations = relations
        self.places = {
            node_id: (node.lon, node.lat)
            for node_id, node in nodes.items()
            if all(
                coord is not None and math.isfinite(coord)
                for coord in (node.lon, node.lat)
            )
        }
        self.areas = [
            key
            for key, r in relations.items()
            if (r.tags or {}).get("type") in ("multipolygon", "boundary")
        ]

    def members(self, relation_id, kind="way"):
        return {
            m["ref"]
            for m in self.relations[relation_id].members or []
            if m and m["kind"] == kind
        }

    def way_problem(self, way_id):
        refs = self.ways[way_id].refs or []
        invalid_refs = set(refs) - self.places.keys()
        return (
            ("too_short", 0)
            if len(refs) < 2
            else ("bad_nodes", len(invalid_refs)) if invalid_refs else None
        )

    def area_problem(self, relation_id):
        ways = self.members(relation_id)
        if not ways:
            return "no_ways", 0
        if missing := [way for way in ways if way not in self.ways]:
            return "missing_ways", len(missing)
        if broken := list(filter(self.way_problem, ways)):
            return "broken_ways", len(broken)
        endpoint_counts = Counter(
            self.ways[way].refs[end] for way in ways for end in (0, -1)
        )
        num_unpaired = sum(count != 2 for count in endpoint_counts.values())
        return ("open_ring", num_unpaired) if num_unpaired else None

    def rings(self, relation_id):
        remaining = sorted(self.members(relation_id))
        while remaining:
            ways = [remaining.pop(0)]
            nodes = list(self.ways[ways[0]].refs)
            while nodes[-1] != nodes[0]:
                ways.append(
                    next(
                        way
                        for way in remaining
                        if nodes[-1]
                        in (self.ways[way].refs[0], self.ways[way].refs[-1])
                    )
                )
                remaining.remove(ways[-1])
                refs = self.ways[ways[-1]].refs
                nodes += (refs if refs[0] == nodes[-1] else refs[::-1])[1:]
            yield ways, nodes

    def path(self, refs):
        return tuple(self.places[ref] for ref in refs)

    def features(self):
        """Yield (kind, id, tags, shape) for every point, line and polygon feature."""
        for node_id, position in self.places.items():
            if tags := self.nodes[node_id].tags:
                yield "node", node_id, tags, Shape(points=(position,))
        for way_id, way in self.ways.items():
            if way.tags and not self.way_problem(way_id):
                is_closed = len(way.refs) >= 4 and way.refs[0] == way.refs[-1]
                if not (is_closed and way.tags.get("area") == "yes"):
                    yield "way", way_id, way.tags, Shape(lines=(self.path(way.refs),))
                if is_closed and way.tags.get("area") != "no":
                    yield "way", way_id, way.tags, Shape(
                        polygons=((self.path(way.refs),),)
                    )
        for area in self.areas:
            if not self.area_problem(area):
                rings = tuple(self.path(nodes) for _, nodes in self.rings(area))
                yield "relation", area, self.relations[area].tags, Shape(
                    polygons=(rings,)
                )

    def tags_by_cell(self, weights, frame=STANDARD_GRID, legacy=False):
        tag_lookup = {tuple(tag.split("=", 1)): tag for tag in weights}
        cells = defaultdict(dict)
        layers = set()
        for _, _, tags, shape in self.features():
            for key, value in tags.items():
                if (
                    value
                    and (value := value[: find_token_end(value, 0, "_:-./%")])
                    and (tag := tag_lookup.get((key, value)))
                ):
                    layers.add(tag)
                    for cell in touched(
                        shape._replace(polygons=()) if legacy else shape, frame
                    ):
                        cells[cell][tag] = weights[tag]
        return (
            {cell: layer_values_by_prefix(tags, layers) for cell, tags in cells.items()}
            if legacy
            else cells
        )


@cache
def world_of(tables):
    return Snapshot(
        {row.node_id: row for row in tables.map_nodes},
        {row.way_id: row for row in tables.map_ways},
        {row.relation_id: row for row in tables.map_relations},
    )


def index_from_entities(tables, legacy=False):
    cells = world_of(tables).tags_by_cell(get_tag_weights(tables), legacy=legacy)
    return [(*cell, sum(tags.values()), len(tags)) for cell, tags in cells.items()]


def index_from_entities_legacy(tables):
    return index_from_entities(tables, legacy=True)


def stitch_relation_rings(tables):
    snapshot = world_of(tables)
    valid_areas = [area for area in snapshot.areas if not snapshot.area_problem(area)]
    return [
        (area, ways[0], ways, nodes)
        for area in valid_areas
        for ways, nodes in snapshot.rings(area)
    ]


def broken_entity_audit(tables):
    snapshot = world_of(tables)
    return [
        *(
            ("node", node, "no_position", 0)
            for node in snapshot.nodes.keys() - snapshot.places.keys()
        ),
        *(
            ("way", way, *problem)
            for way in snapshot.ways
            if (problem := snapshot.way_problem(way))
        ),
        *(
            ("relation", area, *problem)
            for area in snapshot.areas
            if (problem := snapshot.area_problem(area))
        ),
    ]


def expand_nested_relations(tables):
    snapshot, depths = world_of(tables), {}
    for root in snapshot.relations:
        frontier, visited, depth = {root}, {root}, 1
        while frontier:
            for way in (
                way
                for relation in frontier
                for way in snapshot.members(relation)
                if way in snapshot.ways
            ):
                depths.setdefault((root, way), depth)
            frontier = {
                child
                for r in frontier
                for child in snapshot.members(r, "relation")
                if child in snapshot.relations
            } - visited
            visited, depth = visited | frontier, depth + 1
    return [(*pair, depth) for pair, depth in depths.items()]


def connected_components(vertices, get_neighbours):
    """Yield each connected component as a list of vertices, using breadth-first search."""
    unvisited = set(vertices)
    while unvisited:
        component = [unvisited.pop()]
        for vertex in component:
            reached = unvisited.intersection(get_neighbours(vertex))
            unvisited -= reached
            component.extend(reached)
        yield component


def road_network_components(tables):
    weights = get_tag_weights(tables)
    roads = {
        way.way_id: set(way.refs or []) - {None}
        for way in tables.map_ways
        if (way.tags or {}).get("road") is not None
        and f"road={way.tags['road']}" in weights
    }
    ways_by_node = group_by_key(
        (node, way) for way, nodes in roads.items() for node in nodes
    )
    rows = []
    for network in connected_components(
        roads,
        lambda way: (other for node in roads[way] for other in ways_by_node[node]),
    ):
        summary = (
            min(network),
            len(network),
            len(set().union(*map(roads.get, network))),
        )
        rows += [(way, *summary) for way in network]
    return rows


def is_complete(file):
    return bool(file.content) and (
        (file.expected_bytes or 0) <= 0 or file.expected_bytes == len(file.content)
    )


def plan_download_retries(tables):
    rows = []
    for piece_key, attempts in group_by_key(
        ((file.url, file.piece_no), file) for file in tables.snapshot_files
    ).items():
        if not any(map(is_complete, attempts)):
            latest = max(attempts, key=lambda file: file.file_id)
            received = len(latest.content or b"")
            expected = latest.expected_bytes or None
            plan = (
                ("resume", received, expected - received)
                if expected and 0 < received < expected
                else ("restart", 0, expected)
            )
            rows.append((*piece_key, len(attempts), *plan))
    return rows


def _read_snapshots(tables, suffix):
    rows = []
    for file in tables.snapshot_files:
        if file.url.endswith(suffix) and is_complete(file):
            for e in read_snapshot(file.url, file.content) or []:
                members = [
                    "{kind}:{ref}:{role}".format(**member) for member in e.members
                ]
                tags = sorted(f"{key}={value}" for key, value in e.tags.items())
                rows.append(
                    (file.file_id, e.kind, e.id, e.lon, e.lat, e.refs, members, tags)
                )
    return rows


def read_pbf_snapshots(tables):
    return _read_snapshots(tables, ".pbf")


def read_xml_snapshots(tables):
    return _read_snapshots(tables, ".bz2")


def build_asset_names(year, tag, metres=300):
    """Return the asset id and file name of a tag's layer, or of the combined index if `tag` is None."""
    stem = (
        f"infra_{year}_{metres}m"
        if tag is None
        else f"{layer_name(tag)}_global_{year}_{metres}m"
    )
    collection = "" if tag is None else f"tags_{year}_{metres}m/"
    return (
        f"catalog/infra/{year}/{collection}{re.sub('[^-0-9A-Z_a-z]', '_', stem)}",
        stem + ".tif",
    )


def count_ways_by_tag(entities, weights):
    tag_ref_counts = (
        ((key, value[: find_token_end(value, 0, "_:-./%")]), len(entity.refs))
        for entity in entities
        for key, value in entity.tags.items()
        if entity.kind == "way"
    )
    tag_lookup = {
        tuple(tag.split("=", 1)): (tag, weight) for tag, weight in weights.items()
    }
    return [
        (*tag_lookup[pair], len(counts), sum(counts))
        for pair, counts in group_by_key(tag_ref_counts).items()
        if pair in tag_lookup
    ]


def load_ready_snapshots(tables):
    """Yield (year, Snapshot) for each year whose snapshot is complete and decodes successfully."""
    for year, status, url, *_ in tables.sql_rows("acquire_snapshots"):
        downloads = sorted(tables.snapshot_files, key=lambda file: file.file_id)
        latest_by_piece = {
            file.piece_no: file
            for file in downloads
            if file.url == url and is_complete(file)
        }
        pieces = [read_snapshot(url, file.content) for file in latest_by_piece.values()]
        if status != "ready" or None in pieces:
            continue
        yield year, Snapshot(
            *(
                {e.id: e for piece in pieces for e in piece if e.kind == kind}
                for kind in ("node", "way", "relation")
            )
        )


def yearly_run(tables, frame=STANDARD_GRID, metres=300, legacy=False):
    existing_asset_ids = {row.asset_id for row in tables.asset_catalog}
    rows = []
    for year, snapshot in load_ready_snapshots(tables):
        cells = snapshot.tags_by_cell(get_tag_weights(tables), frame, legacy).values()
        for tag, values in group_by_key(
            pair
            for tags in cells
            for pair in [*tags.items(), (None, sum(tags.values()))]
        ).items():
            asset_id, _ = build_asset_names(year, tag, metres)
            status = "skipped" if asset_id in existing_asset_ids else "imported"
            rows.append(
                (year, tag, asset_id, status, len(values), sum(values), max(values))
            )
    return rows


def regional_run_by_stages(tables):
    res = FINE_GRID.res
    west = FINE_GRID.west + (-96.9 - FINE_GRID.west) // res * res
    north = FINE_GRID.north - (FINE_GRID.north - 28) // res * res
    weights = {
        tag: weight
        for tag, weight in get_tag_weights(tables).items()
        if 1 <= weight <= 255
    }
    cells = world_of(tables).tags_by_cell(
        weights, GridSpec(west, north, res, 274_849, 93_509)
    )
    rasterized_tags = sorted(
        {tag for tags in cells.values() for tag in tags}, reverse=True
    )
    tag_by_asset_id = {
        build_asset_names(2024, tag, 100)[0]: tag for tag in (*rasterized_tags, None)
    }
    asset_id_by_tag = {tag: asset_id for asset_id, tag in tag_by_asset_id.items()}
    return [
        (
            asset_id_by_tag[tag],
            row,
            col,
            value,
            west + (col + 0.5) * res,
            north - (row + 0.5) * res,
        )
        for (row, col), tags in cells.items()
        for tag, value in [*tags.items(), (None, sum(tags.values()))]
        if tag in asset_id_by_tag
    ]
