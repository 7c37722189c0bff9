"""Test file readers and writers against independent encoders and decoders."""

import bz2
import csv
import io
import json
import random
from contextlib import suppress
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from gridburn.grid import Grid
from gridburn.operators.strips import explode_strips
from gridburn.plans import raster_files, snapshots
from gridburn.plans import text as text_jobs
from gridburn.sources import (
    feature_text,
    geotiff,
    osm_pbf,
    osm_xml,
    shard_csv,
    tiff,
    weights,
)
from gridburn.sources import snapshots as scans
from gridburn.sources.osm_xml_splits import scan_splits
from tests import encoders
from tests.model import formats, rasters, text
from tests.model.geometry import touched
from tests.odd_rows import NODES, RELATIONS, WAYS
from tests.support import (
    assert_same_rows,
    read_report_rows,
    collect_rows,
    session_settings,
)

ENTITIES = [
    *(("node", n, lon, lat, None, None, tags) for n, lon, lat, tags in NODES),
    *(("way", n, None, None, refs, None, tags) for n, refs, tags in WAYS),
    *(
        ("relation", n, None, None, None, members, tags)
        for n, members, tags in RELATIONS
    ),
]


def as_entities(rows):
    return [
        (
            *(row[name] for name in ("kind", "entity_id", "lon", "lat", "refs")),
            members,
            dict(row["tags"]),
        )
        for row in rows
        for members in [
            row["members"] and [tuple(member.values()) for member in row["members"]]
        ]
    ]


def decode_in_ranges(codec, content, split_bytes):
    ranges = pairwise([*range(0, len(content), split_bytes), len(content)])
    return as_entities(
        row
        for r in ranges
        for batch in codec.decode(io.BytesIO(content), *r)
        for row in batch.to_pylist()
    )


@pytest.mark.parametrize(
    "layout",
    [{}, {"dense": False}, {"raw": True}, {"granularity": 1, "offset": -(10**12)}],
)
def test_pbf_round_trip(layout):
    assert (
        decode_in_ranges(
            osm_pbf, encoders.encode_pbf(NODES, WAYS, RELATIONS, **layout), 1
        )
        == ENTITIES
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**61), 2**61),
            st.dictionaries(st.text(min_size=1), st.text()),
        ),
        max_size=6,
    )
)
def test_dense_nodes_preserve_arbitrary_ids_and_tags(nodes):
    content = encoders.encode_pbf([(n, 1.5, -2.5, tags) for n, tags in nodes])
    assert decode_in_ranges(osm_pbf, content, 1) == [
        ("node", n, 1.5, -2.5, None, None, tags) for n, tags in nodes
    ]


def test_fake_blob_header_never_yields_incorrect_entities():
    # The synthetic tag value mimics a blob header.
    content = encoders.encode_pbf(
        [(1, 1.5, 2.5, {"note": "\0\0\0\r\n\aOSMData"})], raw=True
    )
    assert len(decode_in_ranges(osm_pbf, content, len(content))) == 1
    with pytest.raises(ValueError, match="cut short"):
        decode_in_ranges(osm_pbf, content, 10)


def test_pbf_with_unsupported_required_features_is_rejected():
    with pytest.raises(ValueError, match="unsupported"):
        decode_in_ranges(
            osm_pbf, encoders.encode_pbf_header(b"HistoricalInformation"), 1
        )


def decode_xml(content):
    return as_entities(
        row
        for batch in osm_xml.decode(io.BytesIO(content))
        for row in batch.to_pylist()
    )


@settings(deadline=None, max_examples=50)
@given(stream_bytes=st.integers(3, 5000))
def test_xml_yields_each_entity_once_regardless_of_stream_boundaries(stream_bytes):
    assert (
        decode_xml(encoders.encode_xml_bz2(NODES, WAYS, RELATIONS, stream_bytes))
        == ENTITIES
    )


@settings(deadline=None, max_examples=200)
@given(place=st.floats(0, 1), size=st.integers(1, 600))
def test_zeroed_bzip2_bytes_never_cause_silent_data_loss(place, size):
    content = encoders.encode_xml_bz2(NODES, WAYS, RELATIONS, 400)
    offset = int(place * (len(content) - size))
    with suppress(*osm_xml.DECODE_ERRORS):
        assert (
            decode_xml(content[:offset] + bytes(size) + content[offset + size :])
            == ENTITIES
        )


MANY_NODES = [
    ("node", n, n / 7e3, n / 9e3, None, None, {"name": f"é{n}"}) for n in range(6000)
]
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "20000",
    "spark.sql.files.openCostInBytes": "1",
}


def make_multistream_osm_bz2(
    encoding="UTF-8", after=lambda n: "\n", doctype="", accent="é", stream_bytes=10**9
):
    nodes = (
        f'<node id="{n}" lon="{lon}" lat="{lat}"><tag k="name" v="{accent}{n}"/></node>{after(n)}'
        for _, n, lon, lat, *_ in MANY_NODES
    )
    xml = f'<?xml version="1.0" encoding="{encoding}"?>{doctype}<osm>{"".join(nodes)}</osm>'.encode(
        encoding
    )
    return b"".join(
        bz2.compress(xml[offset : offset + stream_bytes], 1)
        for offset in range(0, len(xml), stream_bytes)
    )


def test_xml_split_and_whole_file_scans_return_same_rows(spark, tmp_path):
    fake_nodes = "".join(
        f'<node id="-{n}" lon="{n / 7}" lat="{n / 11}"/>' for n in range(12_000)
    )
    splittable = {
        "plain.bz2": make_multistream_osm_bz2(),
        "latin 1.bz2": make_multistream_osm_bz2("ISO-8859-1"),
        "one_line.bz2": make_multistream_osm_bz2(after=lambda n: ""),
        "streams.bz2": make_multistream_osm_bz2(stream_bytes=33_333),
        "doctype.bz2": make_multistream_osm_bz2(
            doctype='<!DOCTYPE osm [<!ENTITY e "é">]>', accent="&e;"
        ),
    }
    unsplittable = {
        "comments.bz2": make_multistream_osm_bz2(
            after=lambda n: '<!-- <node id="-1"/> <way id="-1"/> -->'
        ),
        "long_comment.bz2": make_multistream_osm_bz2(
            after=lambda n: f"<!-- {fake_nodes} -->" * (n == 9)
        ),
        "cdata.bz2": make_multistream_osm_bz2(
            after=lambda n: f"<![CDATA[{fake_nodes}]]>" * (n == 3000)
        ),
        "wide.bz2": make_multistream_osm_bz2("UTF-16"),
        "_hidden.bz2": make_multistream_osm_bz2(),
    }
    # Include a deliberately truncated file to simulate corruption.
    for name, content in {
        **splittable,
        **unsplittable,
        "cut.bz2": make_multistream_osm_bz2()[:-3],
    }.items():
        (tmp_path / name).write_bytes(content)

    with session_settings(spark, SMALL_SPLITS_CONF):
        entities_df, completed_paths = scan_splits(
            spark, [f"file:{path}" for path in tmp_path.iterdir()]
        )
        assert sorted(path.rpartition("/")[2] for path in completed_paths) == sorted(
            splittable
        )
        assert_same_rows(
            as_entities(entities_df.toArrow().to_pylist()), MANY_NODES * len(splittable)
        )
        assert len(entities_df.inputFiles()) > 3 * len(splittable)
        valid_df, _ = scans.separate_problems(
            scans.scan_folder(spark, str(tmp_path), split_bytes=1), "file_path"
        )
    by_file = text.group_by_key(
        (row["file_path"].rpartition("/")[2], row)
        for row in valid_df.toArrow().to_pylist()
    )
    assert by_file.keys() == splittable.keys() | unsplittable.keys()
    assert all(
        sorted(as_entities(rows), key=lambda row: row[1]) == MANY_NODES
        for rows in by_file.values()
    )


def test_split_folder_scan_excludes_corrupt_files(spark, tmp_path):
    blocks = [
        *(encoders.encode_pbf_block([node]) for node in NODES),
        encoders.encode_pbf_block([], WAYS, RELATIONS),
    ]
    pbf = encoders.encode_pbf_header() + b"".join(blocks)
    xml = encoders.encode_xml_bz2(NODES, WAYS, RELATIONS, 300)
    # Simulate corruption with truncated, partially zeroed and empty files.
    corrupt_files = {
        "cut.pbf": pbf[:-5],
        "cut.bz2": xml[:-5],
        "holed.bz2": xml[:900] + bytes(9) + xml[909:],
        "empty.pbf": b"",
    }
    for name, content in {
        "a planet.pbf": pbf,
        "plänet.bz2": xml,
        "notes.txt": b"x",
        **corrupt_files,
    }.items():
        (tmp_path / name).write_bytes(content)

    valid_df, problems_df = scans.separate_problems(
        scans.scan_folder(spark, str(tmp_path), split_bytes=400), "file_path"
    )
    by_file = text.group_by_key(
        (row["file_path"].rpartition("/")[2], row)
        for row in valid_df.toArrow().to_pylist()
    )
    assert by_file.keys() == {"a planet.pbf", "plänet.bz2"}
    for rows in by_file.values():
        assert_same_rows(as_entities(rows), ENTITIES)
    assert sorted(
        row.file_path.rpartition("/")[2] for row in problems_df.collect()
    ) == sorted(corrupt_files)
    assert snapshots.read_pbf_snapshots(spark, "", folder=str(tmp_path)).count() == len(
        ENTITIES
    )


def test_large_download_scan_handles_encoding_and_xml_comments(spark):
    content = make_multistream_osm_bz2(
        "ISO-8859-1",
        lambda n: f'<!-- <node id="-1"/> {random.Random(n).randbytes(200).hex()} -->',
    )
    assert len(content) > scans.SPLIT_BYTES
    schema = "file_id int, url string, expected_bytes int, content binary"
    downloads_df = spark.createDataFrame([(1, "a.bz2", 0, content)], schema)
    assert (
        as_entities(scans.scan_downloads(downloads_df).toArrow().to_pylist())
        == MANY_NODES
    )


def test_bad_downloads_are_quarantined(spark, built, tmp_path):
    snapshots.read_pbf_snapshots(spark, built.folder, str(tmp_path))
    problems = {
        row["file_id"]: row["problem"].partition(":")[0]
        for row in read_report_rows(tmp_path)
    }
    assert problems == {
        0: "incomplete",
        2: "undecodable",
        4: "incomplete",
        10: "undecodable",
        12: "incomplete",
    }


@pytest.mark.parametrize(
    "layout",
    [{"big": False}, {"order": ">"}, {"big": False, "order": ">"}, {"predictor": 2}],
)
def test_tiff_reader_supports_alternative_layouts(layout):
    pixels = {(0, 0): 1, (5, 299): 255, (259, 7): 30}
    content = encoders.encode_tiff(
        {**pixels, (1, 1): 9}, (300, 260), (-3.5, 7.0), 0.5, bands=3, nodata=9, **layout
    )
    reader = tiff.Reader(io.BytesIO(content))
    assert reader.header == tiff.Header(
        300, 260, 0.5, 0.5, -3.5, 7.0, bands=3, epsg=4326, nodata=9
    )
    assert {
        (r, c): value for block in reader.pixels() for r, c, value in zip(*block)
    } == pixels


def test_written_tiles_match_input_cells(spark, tmp_path):
    grid = Grid(
        west=-10.0, north=50.0, res=0.25, width=1300, height=1150, tile_side=1100
    )
    cells_df = spark.range(grid.width * grid.height).selectExpr(
        "id div 1300 AS cell_row", "id % 1300 AS cell_col", "id % 301 AS value"
    )
    path = geotiff.tile_path(F.lit(str(tmp_path)), F.lit("a.tif"))
    written = geotiff.write_tiles(cells_df.where("value > 0"), grid, [], path).collect()

    actual = {}
    for row in written:
        raster = formats.read_tiff(
            (tmp_path / f"a_tile_{row.tile_no:03}.tif").read_bytes()
        )
        assert (raster.bands, raster.epsg, raster.nodata, raster.res) == (
            1,
            4326,
            None,
            0.25,
        )
        assert [raster.tags[tag] for tag in (258, 259, 322, 323)] == [
            (8,),
            (8,),
            (256,),
            (256,),
        ]
        top, left = round((50 - raster.north) * 4), round((raster.west + 10) * 4)
        actual |= {
            (top + r) * 1300 + left + c: value
            for (r, c), value in raster.pixels.items()
        }
    assert len(written) == len(list(tmp_path.iterdir())) == 4
    assert actual == {n: min(n % 301, 255) for n in range(1300 * 1150) if n % 301}
    for split_bytes in (geotiff.SPLIT_BYTES, 2000):
        pixels_df = geotiff.pixels(
            geotiff.scan_folder(spark, str(tmp_path), split_bytes=split_bytes)
        )
        assert tuple(pixels_df.selectExpr("count(*)", "sum(pixel)").first()) == (
            len(actual),
            sum(actual.values()),
        )


@pytest.mark.parametrize("tile_side", [20, 300])
def test_strips_and_exploded_cells_produce_identical_tiles(spark, tmp_path, tile_side):
    grid = Grid(west=0.0, north=0.0, res=1.0, width=704, height=3, tile_side=tile_side)
    strips_df = spark.range(33).selectExpr(
        "id div 11 AS cell_row",
        "id % 11 AS strip",
        "xxhash64(id) AS mask",
        "id + 1 AS value",
    )
    written = {}
    for name, df in {
        "strips": strips_df,
        "cells": explode_strips(strips_df).drop("mask"),
    }.items():
        summary = geotiff.write_tiles(
            df, grid, [], geotiff.tile_path(F.lit(str(tmp_path / name)), F.lit("a.tif"))
        )
        summary = sorted(summary.drop("file_path").collect())
        written[name] = summary, {
            path.name: path.read_bytes() for path in (tmp_path / name).iterdir()
        }
    assert written["strips"] == written["cells"]


def test_corrupt_split_invalidates_entire_file(spark, tmp_path):
    content = encoders.encode_tiff({(0, 0): 1, (600, 600): 2}, (700, 700), (0, 0), 1)
    (tmp_path / "sound.tif").write_bytes(content)
    (tmp_path / "cut.tif").write_bytes(content[:-200])
    scanned = geotiff.scan_folder(spark, str(tmp_path), split_bytes=500)
    assert_same_rows(
        geotiff.select_headers(scanned).select("file_path", "readable"),
        [("sound.tif", True), ("cut.tif", False)],
    )
    assert_same_rows(
        geotiff.pixels(scanned).select("file_path", "pixel"),
        [("sound.tif", 1), ("sound.tif", 2)],
    )


@pytest.mark.parametrize(
    ("profile", "value"),
    [
        (geotiff.Profile(), 255),
        (geotiff.Profile("wrap", nodata=0), 112),
        (geotiff.Profile(wide="true"), 70_000),
    ],
)
def test_profile_controls_overflow_handling(spark, tmp_path, profile, value):
    cells_df = spark.sql("SELECT 1L AS cell_row, 2L AS cell_col, 70000 AS value")
    geotiff.write_tiles(
        cells_df,
        Grid(0.0, 0.0, 1.0, 9, 9, 9),
        [],
        F.lit(str(tmp_path / "a.tif")),
        profile,
    ).collect()
    raster = formats.read_tiff((tmp_path / "a.tif").read_bytes())
    assert (raster.pixels, raster.nodata) == ({(1, 2): value}, profile.nodata)
    assert_same_rows(
        geotiff.pixels(geotiff.scan_folder(spark, str(tmp_path))).select("pixel"),
        [(value,)],
    )


def test_merged_shard_rasters_match_reference_rasterization(spark, built):
    (folder,) = (
        raster_files.write_shard_rasters(spark, built.folder).select("folder").first()
    )
    expected_cells = rasters.max_by_cell_and_layer(
        (
            (row.snapshot_year, *cell),
            rasters.parse_shard_name(row.shard_file)[0],
            row.burn,
        )
        for row, shape in rasters.parse_valid_shard_rows(built)
        for cell in touched(shape)
    )
    merged_df = raster_files.merge_raster_files(spark, "", folder=folder).drop(
        "byte_value"
    )
    assert_same_rows(
        merged_df,
        [
            (*cell, sum(values.values()), len(values))
            for cell, values in expected_cells.items()
        ],
    )


def test_raster_merge_from_folder_matches_merge_from_table(spark, built, tmp_path):
    for row in built.raster_files:
        path = tmp_path / "in put" / row.file_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row.content or b"")
    merged_df = raster_files.merge_raster_files(
        spark, "", str(tmp_path / "out"), folder=str(tmp_path / "in put")
    )
    assert_same_rows(merged_df, rasters.merge_raster_files(built))
    quarantined = [
        (r["file_path"], p)
        for r in read_report_rows(tmp_path / "out" / "quarantined_rasters")
        for p in r["problems"]
    ]
    assert_same_rows(quarantined, rasters.check_raster_files(built))
    written = [
        formats.read_tiff(path.read_bytes())
        for path in (tmp_path / "out").rglob("*.tif")
    ]
    assert sorted(
        value for raster in written for value in raster.pixels.values()
    ) == sorted(row[-1] for row in collect_rows(merged_df))


def test_shards_preserve_record_order_and_round_trip(spark, built, tmp_path):
    shards_df = text_jobs.split_text_to_shards(
        spark, built.folder, str(tmp_path), shard_size=4
    )
    assert_same_rows(shards_df, text.split_text_to_shards(built, size=4))
    wkt_by_line = {f.line_no: f.wkt for f in text.features(built)}
    expected = text.group_by_key(
        ((year, tag, shard), (wkt_by_line[line_no], text.get_tag_weights(built)[tag]))
        for line_no, tag, year, shard, _ in text.assign_shards(built, size=4)
    )

    def to_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows([("WKT", "BURN"), *records])
        return buffer.getvalue()

    file_names = {key: f"{text.layer_name(key[1])}_{key[2]:03}.csv" for key in expected}
    written = [(path.name, path.read_text("utf-8")) for path in tmp_path.rglob("*.csv")]
    assert sorted(written) == sorted(
        (file_names[key], to_csv(records)) for key, records in expected.items()
    )
    (folder,) = tmp_path.glob("shards/*/csv/*")
    reloaded_df = shard_csv.read_shards(spark, str(folder)).select(
        "snapshot_year", "shard_file", "shard", "wkt", "burn"
    )
    assert_same_rows(
        reloaded_df,
        [
            (k[0], file_names[k], k[2], *record)
            for k, records in expected.items()
            for record in records
        ],
    )


def test_read_shards_handles_special_file_names_and_line_breaks(spark, tmp_path):
    file_names = ["_x_y_001.csv", ".z_001.csv", "a:b_001.csv", "[a*] 50%+é_001.csv"]
    long_wkt = f"LINESTRING({','.join(['1 2'] * 1_500_000)})"
    (tmp_path / "2024").mkdir()
    for name in file_names:
        (tmp_path / "2024" / name).write_bytes(
            b'WKT,BURN\r\n"POINT(1\r\n""2"")",7\r\n,\r\n x ,high\r\n'
        )
    (tmp_path / "2024" / "long_002.csv").write_text(f'WKT,BURN\n"{long_wkt}",1\nshort')
    records = [('POINT(1\r\n"2")', 7), (None, None), (" x ", None)]
    expected = [(2024, name, *record) for name in file_names for record in records]
    assert_same_rows(
        shard_csv.read_shards(spark, str(tmp_path)).select(
            "snapshot_year", "shard_file", "wkt", "burn"
        ),
        [
            *expected,
            (2024, "long_002.csv", long_wkt, 1),
            (2024, "long_002.csv", "short", None),
        ],
    )


def test_read_features_infers_year_from_folder_name(spark, tmp_path):
    (tmp_path / "2019").mkdir()
    (tmp_path / "2019" / "a.txt").write_text(
        "POINT(1 2) a=é,b=(c)\n POINT(1 2) a=b\nPOLYGON((1 2)) a=b a=c\n", "utf-8"
    )
    expected = [
        (2019, "POINT", "POINT(1 2)", [("a", "é")]),
        (2019, "POLYGON", "POLYGON((1 2))", [("a", "c")]),
    ]
    assert_same_rows(feature_text.read_features(spark, str(tmp_path)), expected)


def test_read_weights_parses_json_and_rejects_malformed_files(spark, tmp_path):
    def write_and_read(name, content):
        (tmp_path / name).write_text(content, "utf-8")
        return [
            tuple(row)
            for row in weights.read_weights(spark, str(tmp_path / name)).collect()
        ]

    config = {
        "note": 1,
        "osm_categories": {"weights": {"a=b=c": 1, "plain": 2, "é:x=*": 3}},
    }
    expected = [("a=b=c", "a", "b=c", 1, "a_b_c"), ("é:x=*", "é:x", "*", 3, "é_x_*")]
    assert (
        write_and_read("a.json", json.dumps(config, indent=2, ensure_ascii=False))
        == expected
    )
    assert write_and_read("b.json", '{"other": {}}') == []
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        write_and_read("c.json", '{"osm_categories": ')
