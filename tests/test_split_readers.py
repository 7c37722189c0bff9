"""Tests for the PBF data source and the splittable CSV and text readers."""

import bz2
import csv
import io
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridburn.plans import common
from gridburn.plans.snapshots import count_ways_in_files
from gridburn.sources import (
    csv_records,
    feature_text,
    osm_pbf,
    protobuf,
    shard_csv,
    text_lines,
)
from gridburn.sources.listing import (
    list_files,
    list_files_with_mtime,
    listing_fingerprint,
)
from gridburn.sources.osm_pbf_source import read_pbf
from tests import encoders
from tests.model import formats, maps
from tests.odd_rows import NODES, RELATIONS, WAYS, WEIGHT_ROWS
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    capture_plan,
    session_settings,
    write_files,
)

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
}
IDS = st.integers(-(2**61), 2**61)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            IDS, st.lists(IDS), st.dictionaries(st.text("\n\x1a\x02é"), st.text())
        ),
        max_size=9,
    )
)
def test_pbf_round_trip_preserves_way_ids_refs_and_tags(ways):
    content = encoders.encode_pbf([], ways)
    rows = [
        row
        for batch in osm_pbf.decode(io.BytesIO(content), 0, len(content))
        for row in batch.to_pylist()
    ]
    assert [(row["entity_id"], row["refs"], dict(row["tags"])) for row in rows] == ways


def test_way_block_decoding_is_vectorized(monkeypatch):
    varint_calls = []
    original_varint = protobuf._varint
    monkeypatch.setattr(
        protobuf,
        "_varint",
        lambda *args: varint_calls.append(1) or original_varint(*args),
    )
    content = encoders.encode_pbf(
        [], [(n, [n, n + 1], {"name": str(n)}) for n in range(8000)]
    )
    (batch,) = osm_pbf.decode(io.BytesIO(content), 0, len(content))
    assert batch.num_rows == 8000 and len(varint_calls) < 100


def test_filter_pushdown_skips_decoding_excluded_kinds_and_files(spark, tmp_path):
    # Synthetic corruption: the node block references a string that is not valid UTF-8.
    corrupt_nodes = encoders.encode_pbf_block(
        [(1, 1.0, 2.0, {"name": "????"})], raw=True
    ).replace(b"????", b"\xff" * 4)
    write_files(
        tmp_path,
        {
            "_a.pbf": encoders.encode_pbf([], WAYS, RELATIONS) + corrupt_nodes,
            "x/b.pbf": b"not a snapshot",
        },
    )

    def count_by_kind(predicate):
        return dict(
            read_pbf(spark, str(tmp_path), where=predicate)
            .groupBy("kind")
            .count()
            .collect()
        )

    assert count_by_kind("true") == {
        "way": len(WAYS),
        "relation": len(RELATIONS),
        "problem": 2,
    }
    assert count_by_kind("kind IN ('way', 'problem')") == {
        "way": len(WAYS),
        "problem": 1,
    }
    assert count_by_kind("kind <> 'node' AND endswith(file_path, 'a.pbf')") == {
        "way": len(WAYS),
        "relation": len(RELATIONS),
    }


def test_pbf_scan_is_parallel_and_reusable_with_different_filters(spark, tmp_path):
    blocks = [encoders.encode_pbf_block(NODES, WAYS) for _ in range(16)]
    write_files(
        tmp_path, {"planet.pbf": encoders.encode_pbf_header() + b"".join(blocks)}
    )
    scan_df = read_pbf(spark, str(tmp_path), split_bytes=2 * len(blocks[0]))
    union_df = scan_df.where("kind = 'node'").union(scan_df.where("kind = 'way'"))
    assert union_df.count() == scan_df.count() == 16 * len(NODES + WAYS)
    assert max_partition_fraction(scan_df) < 0.2


def test_ways_are_counted_by_tag(spark, tmp_path):
    weights = {tag: weight for tag, weight, _ in WEIGHT_ROWS}
    content = encoders.encode_pbf(NODES, WAYS, RELATIONS)
    write_files(
        tmp_path,
        {
            "a.pbf": content,
            "weights.json": json.dumps({"osm_categories": {"weights": weights}}),
        },
    )
    expected = maps.count_ways_by_tag(formats.read_snapshot(".pbf", content), weights)
    assert expected
    assert_same_rows(
        count_ways_in_files(spark, str(tmp_path), str(tmp_path / "weights.json")),
        expected,
    )


def test_csv_records_match_serial_reader_regardless_of_split_boundaries(
    spark, tmp_path
):
    # The stray and unclosed quotes are synthetic test data.
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "é", "text", " "]
    fuzzed_csvs = ["".join(rng.choices(tokens, k=5000)) for _ in range(2)]
    contents = {
        "a.csv": fuzzed_csvs[0],
        "_b.csv": fuzzed_csvs[1],
        "over many {splits}.csv": 'x,1\n"'
        + "a long field\n" * 600
        + '",2\ny,3\n"never\nclosed',
        "plain.csv": '"a,b",1\r\n\r\n5" pipe,2\n' * 300,
    }
    write_files(tmp_path, {name: f"{content}." for name, content in contents.items()})
    expected = [
        (name, *(fields + ["", ""])[:3])
        for name, content in contents.items()
        for fields in csv.reader(io.StringIO(f"{content}.", newline=""))
        if fields
    ]
    with session_settings(spark, SMALL_SPLIT_CONF):
        records = csv_records.read_records(list_files(spark, str(tmp_path)))
        fields = (csv_records.field("record", index) for index in range(3))
        assert_same_rows(
            records.select(F.substring_index("file_path", "/", -1), *fields), expected
        )


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_large_shard_is_read_in_parallel_without_python_udfs(
    spark, tmp_path, capsys, monkeypatch, gap
):
    records = [(f"LINESTRING({n} 0,{gap}{n} 1)", n) for n in range(1500)]
    write_files(
        tmp_path,
        {
            "2024/a_001.csv": "WKT,BURN\n"
            + "".join(f'"{wkt}",{burn}\n' for wkt, burn in records)
        },
    )
    plans = []
    original_materialize = csv_records.materialize
    monkeypatch.setattr(
        csv_records,
        "materialize",
        lambda df: plans.append(capture_plan(df, capsys)) or original_materialize(df),
    )
    with session_settings(
        spark, SMALL_SPLIT_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        shards_df = shard_csv.read_shards(spark, str(tmp_path))
        assert_same_rows(shards_df.select("wkt", "burn"), records)
        assert max_partition_fraction(shards_df) < 0.2
        plan = capture_plan(shards_df, capsys)
    assert not any(
        operator in "".join([plan, *plans]) for operator in ("Python", "Arrow")
    )
    assert ("Exchange hash" in plan) == (gap == "\n")


def test_decoding_is_balanced_across_tasks_with_skewed_shard_sizes(spark, tmp_path):
    record = f'"POINT(1 2){" " * 1000}",3\n'
    shard_sizes = [3000] * 8 + [1] * 120
    write_files(
        tmp_path / "in",
        {
            f"2024/a_{n:03}.csv": "WKT,BURN\n" + record * size
            for n, size in enumerate(shard_sizes)
        },
    )
    shapes = common.decode_and_quarantine(
        shard_csv.read_shards(spark, f"{tmp_path}/in"), F.lit(True), f"{tmp_path}/out"
    )
    rows_per_task = [
        row["count"] for row in shapes.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == sum(shard_sizes) and max(rows_per_task) < 0.4 * sum(
        shard_sizes
    )


def test_large_hidden_text_file_is_read_in_splits(spark, tmp_path):
    write_files(tmp_path, {"_a.txt": ("x" * 999 + "\n") * 20_000})
    split_counts = (
        text_lines.read_lines(list_files(spark, str(tmp_path)))
        .groupBy("split")
        .count()
        .collect()
    )
    assert len(split_counts) > 1 and sum(row["count"] for row in split_counts) == 20_000


def test_reads_all_text_exports_and_ignores_other_files(spark, tmp_path):
    lines = [f"POINT({n} 1) a=é" for n in range(300)]
    content = "\r\n".join(lines).encode()
    exports = {
        "a.txt": content,
        "_b.txt": content,
        "c:d/e.txt": content,
        ".f.txt.bz2": bz2.compress(content),
    }
    ignored_files = {
        "osm_2020.osm.pbf": content,
        "provenance.json": content,
        "_empty.txt": b"",
    }
    write_files(
        tmp_path / "2020",
        exports | ignored_files | {"g.txt.bz2": bz2.compress(content)},
    )
    with session_settings(spark, SMALL_SPLIT_CONF):
        assert_same_rows(
            feature_text.read_feature_lines(spark, str(tmp_path)),
            [(2020, line) for line in lines] * 5,
        )


def test_adding_any_file_changes_listing_fingerprint(spark, tmp_path):
    fingerprints = set()
    for name in ("a.osm.pbf", "_b.osm.pbf", ".c.osm.pbf"):
        write_files(tmp_path, {name: b""})
        fingerprints.add(
            list_files_with_mtime(spark, str(tmp_path))
            .agg(listing_fingerprint())
            .first()[0]
        )
    assert len(fingerprints) == 3
