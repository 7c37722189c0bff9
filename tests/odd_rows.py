"""Small input tables covering edge cases. All data is synthetic, including the malformed text and corrupt files."""

import math
import random
from datetime import date, datetime, timedelta

from tests import encoders
from tests.model.geometry import STANDARD_GRID

RES = STANDARD_GRID.res
NOON = datetime(2025, 3, 9, 12)

WEIGHT_ROWS = [
    ("road=street", 5, 6),
    ("road=express", 17, 17),
    ("road=express_ramp", 19, None),
    ("road=unknown", 6, 6),
    ("rail=main", 12, 14),
    ("rail=main_spur", 3, 3),
    ("ground=open_mine", 24, 21),
    ("defence=blast_site", 250, 1),
    ("defence:former=camp", 4, 6),
    ("defence=former_camp", 7, 7),
    ("lodging=refúgio", 2, 2),
    ("lift=in/out", 2, None),
    ("structure=size=large", 7, 7),
    ("channel=*", 9, 9),
    ("building", 9, 9),
]

VALID_WKT = [
    "POINT(10.001 20.001)",
    "POINT( 1.0001e1  +2.0001E+1 )",
    "POINT(.5 -5.)",
    "POINT(0 0)",
    "POINT(-180.0008 88.0007)",
    "POINT(180.0008 -88.0007)",
    "POINT(181 0)",
    "POINT(1e300 -1e300)",
    "MULTIPOINT(10.001 20.001,10.001 20.001,200 0)",
    "MULTIPOINT((200 0), (10.01 20.01))",
    "LINESTRING(10.001 20.001,10.001 20.001)",
    "LINESTRING(10 20,10.03 20.011,10.03 19.99,9.7 19.99)",
    "LINESTRING(-0.01 29.32,0.012 29.345)",
    "LINESTRING(0 1,0 1.02)",
    "LINESTRING(180.02 5,179.99 5.01)",
    "LINESTRING(179.99 88.005,180.005 87.99)",
    "LINESTRING(179.99 88.05,180.05 87.99)",
    "MULTILINESTRING((10 20,10.01 20.01) , (10.02 20,10.01 20.01))",
    "POLYGON((10.0011 20.0011,10.0012 20.0011,10.0011 20.0012,10.00110 2.00011e1))",
    "POLYGON((9.97 19.97,10.04 19.97,10.04 20.04,9.97 20.04,9.97 19.97),"
    "(9.99 19.99,10.02 19.99,10.01 20.02,9.99 19.99))",
    "POLYGON((11 21,11.05 21.051,11.052 21,11 21.05,11 21))",
    "POLYGON((179.97 87.97,180.1 87.97,180.1 88.1,179.97 88.1,179.97 87.97))",
    "MULTIPOLYGON(((12 22,12.04 22,12.04 22.041,12 22)),((12.01 22,12.05 22,12.05 22.041,12.01 22)))",
    "GEOMETRYCOLLECTION(MULTIPOINT((13 23)),MULTILINESTRING((13 23,13.01 23)),POINT (13.1 23),"
    "MULTIPOLYGON (((13 23,13.03 23,13 23.031,13 23))),POLYGON((-0.02 29.31,0.02 29.31,0.001 29.36,-0.02 29.31)))",
    "LINESTRING("
    + ",".join(f"{14 + i / 1e5:.7f} {24 + math.sin(i) / 1e3:.7f}" for i in range(5000))
    + ")",
]

INVALID_WKT = [
    "POINT()",
    "POINT(1)",
    "POINT(1 2 3)",
    "POINT(1 nan)",
    "POINT(1 1e999)",
    "POINT(1 2,3 4)",
    "POINT(1d 2)",
    "POINT(1e 2)",
    "POINT(1.2.3 4)",
    "POINT(- .)",
    "POINT((((((1 2))))))",
    "LINESTRING(1 2)",
    "LINESTRING(1 2,3)",
    "LINESTRING(1 2 3,4)",
    "LINESTRING(1 2,,3 4)",
    "LINESTRING(1 2,3 4,)",
    "POLYGON((1 1,2 1,2 2,1 2))",
    "POLYGON((1 1,2 1,1 1))",
    "POLYGON(1 1,2 1,2 2,1 1)",
    "MULTIPOINT((1 2,3 4))",
    "MULTIPOLYGON(((1 1,2 1,2 2,1 1)",
    "MULTILINESTRING((1 2,1.001 2),(1 2))",
    "MULTILINESTRING((1 2,1.001 2)(1 2,1 3))",
    "GEOMETRYCOLLECTION(POINT(1 2),POINT EMPTY)",
    "GEOMETRYCOLLECTION(GEOMETRYCOLLECTION(POINT(1 2)))",
    "POINT EMPTY",
    "POINT(1 2",
    "point(1 2)",
    "",
]

TAG_TEXTS = [
    "road=street",
    "road=express,rail=main,name=Mill%20%(old)",
    "road=express_ramp",
    '"rail" = "main_spur"',
    "@id=7,@ground=open_mine",
    "road=street,road=express",
    "road=express road=lane",
    "was.road=street;other",
    "road=,defence=blast_site rail =\tmain",
    "defence:former=camp,defence=former_camp",
    "lodging=refúgio,lift=in/out",
    "road=Street,rail=main²,lodging=REFÚGIO",
    "structure=size=large,channel=*,building=yes",
    "zone=reserve",
    "zone=reserve,road=street",
    "not surveyed",
]


def feature_lines():
    rng = random.Random(1)
    lines = [
        (2020, "POINT(10.001 20.001) road=street"),
        (2025, None),
        (2022, ""),
        (2022, " POINT(1 2) road=street"),
    ]
    lines += [
        (2023, "POINT (1 2) road=street"),
        (2023, "POINT(10.001 20.001)road=street," + "x" * 100_000),
    ]
    lines += [(2024, f"POINT(10.001 20.001) {tags}") for tags in TAG_TEXTS]
    for year in (2022, 2023, 2024, 2026):
        for wkt in VALID_WKT + INVALID_WKT:
            lines += [(year, f"{wkt} {tags}") for tags in rng.choices(TAG_TEXTS, k=3)]
    rng.shuffle(lines)
    timestamps = [
        None,
        *(NOON - timedelta(minutes=minutes) for minutes in (0, 1, 59, 570, 10**6)),
    ]
    return [
        (n * n - 50, year, rng.choice("ab"), line, rng.choice(timestamps))
        for n, (year, line) in enumerate(lines)
    ]


def shard_rows():
    rng = random.Random(2)
    file_names = [
        "road_street_001.csv",
        "road_street_002.csv",
        "energy_380_001.csv",
        "lodging_refúgio_001.csv",
        "a+b %_001.csv",
    ]
    rows = [
        (2023, "rail_main_001.csv", wkt, 12)
        for wkt in [*VALID_WKT, *INVALID_WKT, None, "POINT (3 4) "]
    ]
    rows += [
        (rng.choice((2023, 2024)), rng.choice(file_names), wkt, rng.choice((1, 5, 255)))
        for wkt in VALID_WKT * 3
    ]
    rows += [(2024, file_names[0], VALID_WKT[0], burn) for burn in (None, 0, -1, 256)]
    rows += [
        (2021, name, VALID_WKT[0], 5)
        for name in (
            "x/road_001.csv",
            "road_01.csv",
            "road_1000.csv",
            "road_001.csv\n",
            "",
        )
    ]
    return [(n, *row) for n, row in enumerate(rows)]


def tile_pixels():
    rng = random.Random(3)
    tags = [tag for tag, _, _ in WEIGHT_ROWS] + [
        "",
        "unlisted=tag",
        "long=" + "x" * 150,
    ]
    cells = [
        (22_250 + rng.randrange(30), 66_780 + rng.randrange(30)) for _ in range(1500)
    ]
    cells += [
        (0, 0),
        (0, 2),
        (1, 1),
        (65_307, 133_583),
        (65_306, 133_582),
        (255, 255),
        (256, 256),
    ]
    rows = []
    for row, col in cells:
        location = (
            row // 22_264 * 6 + col // 22_264 + 1,
            rng.choice((1, 2)),
            row % 22_264,
            col % 22_264,
        )
        year = rng.choice((2021, 2023, 2024, 2024))
        pixel = rng.choice((None, 0, 3, 5, 5, 12, 200, 255))
        rows.append(
            (
                rng.choice(tags),
                year,
                *location,
                pixel,
                rng.choice((None, NOON, NOON + timedelta(days=1))),
            )
        )
    rows += [("road=street", 2024, 1, 1, row, col, 5, NOON) for row, col in cells[-7:]]
    out_of_bounds = [
        (0, 5, 5),
        (19, 5, 5),
        (1, -1, 0),
        (8, -1, -1),
        (18, 20_780, 0),
        (6, 0, 22_264),
        (8, 2**63 - 1, 0),
    ]
    rows += [
        ("rail=main", 2023, tile, 1, row, col, 9, None)
        for tile, row, col in out_of_bounds
    ]
    return rows + rows[:20] + [("road=street", 2020, 1, 1, 0, 0, None, None)]


def _square_nodes(first_id, lon, lat, side):
    corners = [(0, 0), (side, 0), (side, side), (0, side)]
    return [
        (first_id + i, round(float(lon + x), 7), round(float(lat + y), 7), {})
        for i, (x, y) in enumerate(corners)
    ]


def _ways(*way_ids):
    return [("way", way_id, "") for way_id in way_ids]


MINE_TAGS = {"type": "multipolygon", "ground": "open_mine"}
NODES = [
    *_square_nodes(1, 10, 20, 0.08),
    *_square_nodes(5, 10.01, 20.01, 0.06),
    *_square_nodes(9, 10.03, 20.03, 0.02),
    *_square_nodes(13, -0.01, 29.32, 0.02),
    (
        20,
        0.0001,
        29.3335,
        {"defence": "blast_site", "name": "A, b=c @ 100%\nnext & <more>"},
    ),
    (21, 190.0, 0.0, {"road": "street"}),
    (-22, 10.001, 20.001, {"road": "street;other", "lodging": "refúgio", "note": ""}),
    (23, -0.02, 29.33, {"structure": "size=large", "building": "yes"}),
    (24, 0.02, 29.33, {"cover": "tree"}),
]
WAYS = [
    (1, [1, 2, 3], {}),
    (2, [1, 4, 3], {}),
    (3, [5, 6, 7, 8, 5], {}),
    (4, [9, 10, 11, 12, 9], {"rail": "main", "area": "no"}),
    (5, [13, 14, 15, 16, 13], {"ground": "open_mine", "area": "yes"}),
    (6, [13, 14, 15, 16, 13], {"road": "express"}),
    (7, [3, 3, 7], {"road": "street"}),
    (8, [7, 999], {"road": "street"}),
    (9, [999, 11], {"road": "unknown"}),
    (10, [2], {"road": "street"}),
    (11, [], {"road": "street"}),
    (12, [1, 3], {"road": "street;other"}),
    (-13, [1, 2, 1], {"cover": "hedge"}),
]
RELATIONS = [
    (1, [*_ways(4, 2, 3, 1, 2), ("node", 5, "label")], MINE_TAGS),
    (2, _ways(1), MINE_TAGS),
    (3, _ways(1, 2, 777), MINE_TAGS),
    (4, _ways(3, 8, 10), {"type": "boundary", "road": "street"}),
    (5, _ways(1, 2, 12), MINE_TAGS),
    (6, [("node", 1, "")], MINE_TAGS),
    (
        7,
        [("relation", 8, "leg"), ("relation", 7, "leg"), ("relation", 555, "")],
        {"type": "network"},
    ),
    (
        8,
        [("relation", 7, ""), ("relation", 1, ""), *_ways(7, 1)],
        {"type": "route", "rail": "other"},
    ),
    (9, _ways(5), {"type": "boundary"}),
]


def map_nodes():
    invalid_coord_nodes = [
        (30, None, 1.0, {"road": "street"}),
        (31, math.nan, 1.0, None),
        (32, 1.0, -math.inf, {}),
    ]
    return [
        *NODES,
        *invalid_coord_nodes,
        (33, 1e300, 1.0, {"road": "street"}),
        (34, 0.01, 29.34, {"road": None}),
    ]


def map_ways():
    street_tags = {"road": "street"}
    return [
        *WAYS,
        (20, None, street_tags),
        (21, [1, None, 30, None], street_tags),
        (22, [None, 1, 2, None], None),
        (23, [1, 2], {"road": None}),
    ]


def map_relations():
    nested_relations = [
        (100 + n, [("relation", 101 + n, ""), *_ways(n)], None) for n in range(11)
    ]
    return [
        *RELATIONS,
        *nested_relations,
        (20, None, MINE_TAGS),
        (21, [None, ("way", None, None), (None, 1, ""), *_ways(3)], MINE_TAGS),
    ]


def snapshot_listing():
    def make_row(
        mirror, iso_date, url, status=200, redirect=None, redirect_status=None
    ):
        return (
            url,
            mirror,
            date.fromisoformat(iso_date),
            status,
            redirect,
            redirect_status,
        )

    return [
        make_row("pbf", "2024-12-25", "m/2024.pbf"),
        make_row("pbf", "2024-12-25", "m/2024.pbf", 404),
        make_row("pbf", "2024-12-25", "n/2024.pbf"),
        make_row("pbf", "2024-12-31", "m/timeout.pbf", None),
        make_row("archive", "2024-12-30", "m/2024.bz2"),
        make_row("pbf", "2023-12-24", "m/2023.pbf"),
        make_row("archive", "2023-11-01", "m/2023.bz2"),
        make_row("pbf", "2022-12-26", "m/2022.pbf", 302, "cache/2022.pbf", 200),
        make_row("pbf", "2022-12-27", "m/dead.pbf", 302, "cache/dead.pbf", 404),
        make_row("pbf", "2022-12-28", "m/nowhere.pbf", 302, None, 200),
        make_row("archive", "2021-12-31", "m/2021.zip"),
        make_row("pbf", "2020-12-31", "m/2020.pbf"),
        make_row("pbf", "2019-12-30", "m/2019.pbf"),
        make_row("archive", "2019-12-23", "m/2019.bz2"),
        make_row("archive", "2018-10-31", "m/early.bz2"),
        make_row("archive", "2019-01-01", "m/late.bz2"),
        make_row("other", "2018-12-31", "m/other.bz2"),
    ]


def snapshot_files():
    pbf = encoders.encode_pbf(NODES, WAYS, RELATIONS)
    xml = encoders.encode_xml_bz2(NODES, WAYS[:5], stream_bytes=100)
    downloads = [
        ("m/2024.pbf", 1, len(pbf), 0, pbf[:50]),
        (
            "m/2024.pbf",
            1,
            None,
            50,
            encoders.encode_pbf(NODES[:8], dense=False, raw=True),
        ),
        ("m/2024.pbf", 4, 0, None, b"<html>busy</html>"),
        (
            "m/2024.pbf",
            4,
            0,
            0,
            encoders.encode_pbf(
                NODES[8:], WAYS, RELATIONS, granularity=10, offset=-(10**9)
            ),
        ),
        ("m/2024.pbf", 4, 5, 0, None),
        ("m/2023.bz2", 0, len(xml), None, xml),
        ("m/2023.bz2", 0, len(xml), 0, xml),
        ("m/2023.bz2", 1, None, 0, xml[:-10]),
        (
            "m/2023.bz2",
            1,
            None,
            0,
            encoders.encode_xml_bz2(ways=WAYS[6:], relations=RELATIONS),
        ),
        ("cache/2022.pbf", 0, None, 0, pbf),
        ("cache/2022.pbf", 1, None, 0, pbf + pbf[:-1]),
        ("m/2020.pbf", 0, None, 0, pbf),
        ("m/2020.pbf", 1, None, 0, b""),
        ("m/2024.bz2", 0, len(xml), 0, xml[:20]),
        ("m/2024.bz2", 0, len(xml), 20, xml[:50]),
        ("m/2024.bz2", 1, 5, 0, xml),
    ]
    return [
        (n, url, part_no, NOON + timedelta(days=n), *rest)
        for n, (url, part_no, *rest) in enumerate(downloads)
    ]


def run_requests():
    bbox = (9.9, 19.9, 10.015, 20.1)
    requests = [
        *(
            (year, None, None, None, None, None, None, year != 2024)
            for year in range(2018, 2025)
        ),
        (2024, 0.001, *bbox, 1, None),
        (2024, 0.001, *bbox, 30, True),
        (2023, 0.01, 179.9, 87.9, 181.0, 89.0, 1, False),
        (2024, None, -0.02, 29.3, 0.02, 29.34, 1, False),
        (2024, None, 0.0001, 29.3, 0.0002, 29.34, 1, False),
        (2024, 2.0, *bbox, 1, False),
        (2024, 2.0, *bbox, 3, True),
        (None, None, *bbox, 1, False),
        (2024, 0.0, *bbox, 1, False),
        (2024, -1.0, *bbox, -5, False),
        (2024, math.nan, *bbox, 1, False),
        (2024, None, 1.0, 1.0, math.inf, 2.0, 1, False),
        (2024, None, 1.0, 1.0, math.nan, 2.0, 1, False),
        (2024, None, -10.0, -56.0, -35.0, 5.0, None, False),
    ]
    return [(n, *request) for n, request in enumerate(requests)]


def asset_catalog():
    asset_ids = [
        "catalog/infra/2023/infra_2023_300m",
        "catalog/infra/2023/infra_2023_300m",
        "catalog/infra/2024/INFRA_2024_300M",
        "catalog/infra/2024/tags_2024_300m/road_street_global_2024_300m",
        "catalog/infra/2024/tags_2024_300m/rail_main_global_2024_300m_old",
    ]
    return [(asset_id, "folder", None) for asset_id in asset_ids]


def raster_files():
    def encode_tile(tile_no, pixels, size=(371, 371), shift=0.0, res=RES, **options):
        tile_row, tile_col = divmod(tile_no - 1, 361)
        origin = (
            STANDARD_GRID.west + (tile_col * 371 + shift) * RES,
            STANDARD_GRID.north - tile_row * 371 * RES,
        )
        return encoders.encode_tiff(pixels, size, origin, res, **options)

    sample_pixels = {(0, 0): 200, (370, 370): 255, (256, 3): 7}
    valid_tiff = encode_tile(2, sample_pixels)
    contents = {
        "2024/rasters/tile_002/road_street_001.tif": valid_tiff,
        "2024/rasters/tile_002/road_street_002.tif": encode_tile(
            2, {(0, 0): 9, (1, 1): 9}, bands=2, shift=0.0005
        ),
        "2024/rasters/tile_002/energy_380_001.tif": encode_tile(
            2, sample_pixels, nodata=255
        ),
        "2023/rasters/tile_63897/lodging_refúgio_001.tif": encode_tile(
            63_897, {(11, 23): 2}, size=(24, 12)
        ),
        "2023/rasters/tile_002/blank_001.tif": encode_tile(2, {}),
        "2023/rasters/tile_002/other_001.tif": encode_tile(
            2, sample_pixels, (380, 371), 0.01, RES * 1.001, epsg=4269
        ),
        "2023/rasters/tile_003/misplaced_001.tif": valid_tiff,
        "2023/rasters/tile_002/cut_001.tif": valid_tiff[:-1],
        "2023/rasters/tile_002/damaged_001.tif": valid_tiff[:-30] + bytes(30),
        "2023/rasters/tile_002/empty_001.tif": b"",
        "2023/rasters/tile_002/null_001.tif": None,
        "2023/rasters/tile_0002/padded_001.tif": valid_tiff,
        "2023/rasters/tile_000/zero_001.tif": valid_tiff,
        "2023/rasters/tile_63898/beyond_001.tif": None,
        "2023/rasters/tile_002/unnumbered.tif": valid_tiff,
    }
    return [(path, NOON, content) for path, content in contents.items()]


def build_all_tables():
    builders = [
        feature_lines,
        shard_rows,
        tile_pixels,
        raster_files,
        map_nodes,
        map_ways,
        map_relations,
        snapshot_files,
        snapshot_listing,
        run_requests,
        asset_catalog,
    ]
    return {"tag_weights": WEIGHT_ROWS} | {
        builder.__name__: builder() for builder in builders
    }
