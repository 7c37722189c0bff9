"""Tests for code paths used only on large or skewed data, triggered here by lowering thresholds."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gridburn.grid import STANDARD_GRID, Grid
from gridburn.jobs import JOBS
from gridburn.operators import (
    components,
    entities,
    features,
    joins,
    layers,
    learning,
    networks,
    patches,
    rasterize,
    shards,
    strips,
)
from gridburn.plans import common
from gridburn.runtime import estimate_task_count
from gridburn.sources.listing import list_files
from gridburn.sources.tables import SCHEMAS
from tests.model import maps, rasters
from tests.model.text import group_by_key
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    max_partition_fraction,
    capture_plan,
    collect_rows,
    session_settings,
    write_tables,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_reduces_skew_and_matches_plain_join(spark, how):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        plain_df = skewed_df.join(lookup_df, ["key"], how)
        salted_df = joins.salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
        assert_same_rows(salted_df, plain_df)
        assert (
            max_partition_fraction(plain_df) > 0.33
            and max_partition_fraction(salted_df) < 0.25
        )


def test_broadcasts_only_tables_within_row_limit(spark, capsys):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        for row_count, is_broadcast in [(10, True), (11, False)]:
            joined_df = spark.range(99).join(
                joins.broadcast_if_small(spark.range(row_count), max_rows=10), "id"
            )
            assert ("Broadcast" in capture_plan(joined_df, capsys)) == is_broadcast


@pytest.mark.parametrize("max_rows", [1, 2])
def test_contains_any_join_fallback_gives_same_result(spark, max_rows):
    df = spark.createDataFrame(
        [(1, ["a", "b"]), (2, ["c", None]), (3, []), (4, None)],
        "id int, names array<string>",
    )
    flag_matches = joins.make_contains_any_flagger(
        spark.createDataFrame([("a",), ("b",)], "name string"), max_rows
    )
    assert_same_rows(
        flag_matches(df, ["id"], F.col("names"), "hit").select("id", "hit"),
        [(n, n == 1) for n in range(1, 5)],
    )


@pytest.mark.parametrize(
    ("max_words", "most_kept"), [(joins.BLOOM_WORDS, 0.14), (1000, 0.14), (1, 1)]
)
def test_bloom_prefilter_has_few_false_positives_and_no_false_negatives(
    spark, capsys, max_words, most_kept
):
    nodes = spark.range(-100_000, 100_000).selectExpr(
        "id AS node_id", "explode(array(2023, 2024)) AS year"
    )
    required_nodes = nodes.where("year = 2024 AND pmod(node_id, 160) < 32")
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        candidates = joins.bloom_prefilter(
            nodes, required_nodes.union(required_nodes), ["year"], "node_id", max_words
        )
        assert ("BroadcastHashJoin" in capture_plan(candidates, capsys)) == (
            most_kept < 1
        )
        assert (
            required_nodes.subtract(candidates).isEmpty()
            and candidates.count() <= most_kept * nodes.count()
        )


def test_bloom_prefiltering_nodes_does_not_change_assembled_ways(spark, built, capsys):
    map_data = common.load_map(spark, built.folder)
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        assert "bloom_bits" in capture_plan(
            entities.resolve_way_coordinates(map_data.ways, map_data.nodes), capsys
        )
        assert_same_rows(
            JOBS["assemble_ways"](spark, built.folder), built.sql_rows("assemble_ways")
        )


def test_task_count_is_reduced_for_small_tables_but_not_file_listings(spark, built):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert (
            estimate_task_count(common.load_pixels(spark, built.folder))
            == spark.sparkContext.defaultParallelism
        )
        assert (
            estimate_task_count(list_files(spark, built.folder, (".parquet",))) == 5000
        )


def test_shard_assignment_distributes_skewed_tag_across_partitions(spark):
    records = spark.range(30_000).selectExpr(
        "id * id AS line_no", "2024 AS snapshot_year", "'a=b' AS tag"
    )
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        sharded_df = shards.assign_shards(
            records, shards.fit_line_bucketizer(records), 7
        )
        assert_same_rows(
            sharded_df,
            [(n * n, 2024, "a=b", n // 7 + 1, n % 7 + 1) for n in range(30_000)],
        )
        assert max_partition_fraction(sharded_df) < 0.3


def make_circle_vertices(num_vertices):
    return [
        (
            math.cos(2 * math.pi * n / num_vertices),
            math.sin(2 * math.pi * n / num_vertices),
        )
        for n in range(num_vertices)
    ]


def assert_disc_filled_across_tasks(strips_df):
    cell_counts = [
        row[1]
        for row in strips_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.bit_count("mask")))
        .collect()
    ]
    radius = 1 / STANDARD_GRID.res
    # A convex shape touches about area + width + height + 1 cells, measured in cell units.
    assert sum(cell_counts) == pytest.approx(
        math.pi * radius**2 + 4 * radius + 1, abs=150
    )
    assert max(cell_counts) / sum(cell_counts) < 0.2


def test_polygon_with_many_vertices_is_filled_in_parallel(spark):
    ring = ",".join(f"{x} {y}" for x, y in [*make_circle_vertices(100_000), (1.0, 0.0)])
    shapes = features.decode_wkt(
        spark.createDataFrame([(f"POLYGON(({ring}))",)] * 2, "wkt string")
    )
    assert_disc_filled_across_tasks(
        rasterize.burn(rasterize.on_grid(shapes, STANDARD_GRID), [])
    )


def test_relation_is_rasterized_without_aggregating_coordinates_into_one_row(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        map_nodes=[
            (n, *coords, None) for n, coords in enumerate(make_circle_vertices(100_000))
        ],
        map_ways=[
            (n, [(500 * n + k) % 100_000 for k in range(501)][:: (-1) ** n], None)
            for n in range(200)
        ],
        map_relations=[
            (
                1,
                [("way", n, "") for n in range(200)],
                {"type": "boundary", "zone": "park"},
            )
        ],
    )
    assembly = entities.assemble_geometries(
        entities.mark_wanted(common.load_map(spark, tables.folder), relations="true")
    )
    shapes = entities.build_entity_shapes(
        assembly, spark.sql("SELECT 'zone=park' AS tag, 3 AS weight")
    )
    assert "double" not in assembly.areas.schema.simpleString()
    assert (
        shapes.selectExpr("max(size(flatten(flatten(parts.paths).lons)))").first()[0]
        == 501
    )
    assert_disc_filled_across_tasks(layers.rasterize_layers(shapes, STANDARD_GRID, []))


def test_dense_strips_are_exploded_in_parallel(spark):
    skewed_strips = spark.range(20_000).selectExpr(
        "id AS cell_row", "0L AS strip", "IF(id < 18000, 5L, -1L) AS mask"
    )
    cells = strips.explode_strips(
        strips.repartition_by_cell_count(skewed_strips, "cell_row")
    )
    assert (
        cells.select("cell_row", "cell_col").distinct().count()
        == cells.count()
        == 18_000 * 2 + 2000 * 64
    )
    assert max_partition_fraction(cells) < 0.2


def test_index_plan_stays_in_jvm_and_shuffles_only_strips(spark, built, capsys):
    totals = layers.sum_strips(
        layers.rasterize_layers(common.load_shapes(spark, built.folder), STANDARD_GRID)
    )
    plan = capture_plan(totals, capsys)
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop", "SortMergeJoin")
    )
    assert "ReadSchema: struct<line_no:bigint,snapshot_year:int,line:string>" in plan
    shuffles = [
        line
        for line in plan.splitlines()
        if "Exchange hash" in line and "line_no" not in line
    ]
    assert len(shuffles) == 3 and all(
        "cell_row" in line and "cell_col" not in line for line in shuffles
    )


def test_selected_snapshot_filter_is_pushed_down_to_scan(
    spark, built, capsys, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        common, "materialize", lambda df: plans.append(capture_plan(df, capsys)) or df
    )
    common.verify_snapshots(spark, built.folder, 2024)
    assert "PushedFilters: [IsNotNull(url), EqualTo(url,m/2024.pbf)]" in plans[0]


def test_directory_tree_is_listed_in_parallel(spark, tmp_path):
    paths = [
        tmp_path / f"{n % 3}" / f"_tile:{n}" / name
        for n in range(60)
        for name in ("a.tif", ".b.tif", "c.txt")
    ]
    for size, path in enumerate(paths):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(size))
    files_df = list_files(spark, str(tmp_path), (".tif",))
    assert_same_rows(
        files_df,
        [
            (f"file:{path}", size)
            for size, path in enumerate(paths)
            if path.suffix == ".tif"
        ],
    )
    assert max_partition_fraction(files_df) < 0.7


@pytest.mark.parametrize(
    "name",
    ["road_network_components", "infrastructure_patches", "enclosed_empty_patches"],
)
def test_component_jobs_match_reference_over_multiple_passes(
    spark, tmp_path, monkeypatch, name
):
    rows = range(1500)
    pass_seeds = []
    original_components = components.connected_components

    def components_with_small_tasks(edges, edges_per_task=None, seed=0):
        pass_seeds.append(seed)
        return original_components(edges, 8, seed)

    for module in (components, networks, patches):
        monkeypatch.setattr(module, "connected_components", components_with_small_tasks)
    lattice_cells = [
        (row, col)
        for row in rows
        for col in range(13)
        if col % 2 == 0 or row % 700 == 0
    ]
    tables = write_tables(
        tmp_path,
        tile_pixels=[
            ("a=b", 2024, 1, 1, row + 1, col + 1, 2, None) for row, col in lattice_cells
        ],
        map_ways=[
            (n, [n * 7 % 40, n * 7 % 40 + (n % 13 > 0)], {"road": "street"})
            for n in range(40)
        ],
        tag_weights=[("road=street", 1, None)],
    )
    assert_same_rows(
        JOBS[name](spark, tables.folder),
        getattr(maps if "road" in name else rasters, name)(tables),
    )
    assert len(pass_seeds) > 1


def test_clusters_blocks_with_unique_tag_keys_outside_initial_sample(spark):
    cells = spark.range(5000).selectExpr(
        "id div 100 * 256 AS cell_row",
        "id % 100 * 256 AS cell_col",
        "stack(2, concat('kind', id % 4, '=x'), 9, concat('own', id, '=x'), 1) AS (tag, layer_value)",
    )
    blocks, _ = learning.cluster_blocks(cells, clusters=4, seed=1)
    cluster_stats = blocks.groupBy("cluster", F.col("block_col") % 4).agg(
        F.count("*"), F.min("distance"), F.max("distance")
    )
    expected_distance = pytest.approx(0.1 * math.sqrt(1249 / 1250))
    assert [row[2:] for row in cluster_stats.collect()] == [
        (1250, expected_distance, expected_distance)
    ] * 4


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path = rng.sample(range(10**6), 600)
    edges = [*zip(path, path[1:]), *((-1, -n) for n in range(2, 400)), (5, 5)]
    edges += [
        (10**7 + rng.randrange(500), 10**7 + rng.randrange(500)) for _ in range(300)
    ]
    adjacency = group_by_key(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task=60
    )
    members = group_by_key(
        (component, node) for node, component in collect_rows(components_df)
    )
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, maps.connected_components(adjacency, adjacency.get))
    )
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("band_rows", [1, 7])
def test_patches_are_independent_of_band_size(spark, band_rows):
    rng = random.Random(7)
    grid = Grid(west=0.0, north=0.0, res=1.0, width=50, height=60, tile_side=50)
    scored_cells = {
        (r, c)
        for r in range(60)
        for c in range(50)
        if not 20 <= r < 37 and rng.random() < 0.42
    }
    totals = spark.createDataFrame(
        [(*cell, 2) for cell in scored_cells],
        "cell_row bigint, cell_col bigint, total bigint",
    )
    assert_same_rows(
        patches.find_enclosed_patches(totals, grid, band_rows * 50),
        rasters.find_enclosed_cells(scored_cells),
    )

    groups = maps.connected_components(
        scored_cells,
        lambda cell: (
            (cell[0] + r, cell[1] + c) for r in (-1, 0, 1) for c in (-1, 0, 1)
        ),
    )
    expected = [
        (
            *min(g),
            len(g),
            2 * len(g),
            2,
            max(g)[0],
            min(c for _, c in g),
            max(c for _, c in g),
        )
        for g in groups
    ]
    assert_same_rows(
        patches.find_scored_patches(totals, grid, [], band_rows * 50), expected
    )


def test_deep_relation_cycle_is_fully_resolved(spark):
    member_lists = [
        [("relation", (n + 1) % 70, ""), *[("way", 1, "")] * (n == 69)]
        for n in range(70)
    ]
    relations = spark.createDataFrame(
        [(n, members, None) for n, members in enumerate(member_lists)],
        SCHEMAS["map_relations"],
    )
    resolved_df = networks.resolve_nested_ways(relations, spark.range(2).toDF("way_id"))
    assert_same_rows(resolved_df, [(n, 1, 70 - n) for n in range(70)])


def test_relation_chains_and_hubs_do_not_materialize_transitive_closure(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = networks.materialize

    def spy_materialize(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(networks, "materialize", spy_materialize)
    chain = {n: [("relation", n + 1)] for n in range(1999)} | {1999: [("way", 1)]}
    hub = {0: [("relation", n) for n in range(1, 1000)]}
    hub |= {n: [("way", 1) if n < 1000 else ("relation", 0)] for n in range(1, 2000)}
    for graph, depths in [
        (chain, range(2000, 0, -1)),
        (hub, [2] + [1] * 999 + [3] * 1000),
    ]:
        rows = [
            (n, [(*member, "") for member in members], None)
            for n, members in graph.items()
        ]
        relations = spark.createDataFrame(rows, SCHEMAS["map_relations"])
        resolved_df = networks.resolve_nested_ways(
            relations, spark.range(2).toDF("way_id")
        )
        assert_same_rows(resolved_df, [(n, 1, depth) for n, depth in enumerate(depths)])
    assert max(row_counts) <= 2000
