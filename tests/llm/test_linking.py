"""Tests for hot keys and for large clusters of sets that collide on the same join key."""

import random
from fractions import Fraction

import pytest

from gridburn.llm import linking
from gridburn.llm.shared_keys import filter_duplicate_keys
from gridburn.runtime import materialize
from tests.llm.support import connected_components, create_df
from tests.model.text import group_by_key
from tests.support import assert_same_rows, max_partition_fraction

BASE_TOKENS = range(100)


def linked_groups(spark, sets):
    rows = [(item, list(tokens), [0], [0]) for item, tokens in enumerate(sets)]
    items = create_df(
        spark,
        rows,
        "item bigint, tokens array<bigint>, probes array<bigint>, postings array<bigint>",
    )
    result = linking.link_similar(
        materialize(items), Fraction(3, 4), block_items=8
    ).collect()
    return sorted(
        map(sorted, group_by_key((row.component, row.item) for row in result).values())
    )


def make_variant(rng, edits, pool=10**9):
    return set(rng.sample(BASE_TOKENS, len(BASE_TOKENS) - edits)) | set(
        rng.sample(range(-pool, 0), edits)
    )


def test_finds_duplicate_keys_without_partition_skew(spark):
    df = spark.range(60_000).selectExpr(
        "int(id) AS row", "xxhash64(IF(id % 3 = 0, -1, id % 55001)) AS key"
    )
    duplicates_df = filter_duplicate_keys(df, "key", 60_000, rows_at_once=1000)
    expected = df.join(df.groupBy("key").count().where("count > 1"), "key").select(
        "row", "key"
    )
    assert_same_rows(duplicates_df, expected)
    assert max_partition_fraction(duplicates_df) < 0.5


def test_linking_near_threshold_matches_brute_force(spark):
    rng = random.Random(0)
    sets = [make_variant(rng, rng.randint(7, 24), pool=80) for _ in range(250)]
    sets += [
        set(rng.sample(sorted(tokens), rng.randint(73, 77))) for tokens in sets[:60]
    ]
    groups = group_by_key(
        (root, item) for item, root in enumerate(connected_components(sets))
    ).values()
    expected = sorted(group for group in groups if len(group) > 1)
    assert len(expected) > 10 and max(map(len, expected)) > 10
    assert linked_groups(spark, sets) == expected


@pytest.mark.parametrize(("edits", "linked"), [(3, 1001), (12, 1001), (20, 0)])
def test_variants_of_one_text_avoid_all_pairs_tiling(spark, monkeypatch, edits, linked):
    """Cover variants that are mutually similar, linked only through the original, or too dissimilar to link."""
    shuffled_row_counts = []
    original_link_tiles = linking._link_tiles
    rng = random.Random(edits)

    def spy_link_tiles(tile_assignments, *args):
        shuffled_row_counts.append(
            tile_assignments.selectExpr(
                "coalesce(sum(if(probing, columns, rows)), 0)"
            ).first()[0]
        )
        return original_link_tiles(tile_assignments, *args)

    monkeypatch.setattr(linking, "_link_tiles", spy_link_tiles)
    sets = [*(make_variant(rng, edits) for _ in range(1000)), BASE_TOKENS]
    assert sum(map(len, linked_groups(spark, sets))) == linked
    assert sum(shuffled_row_counts) < 2 * len(sets)
