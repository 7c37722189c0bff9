"""Test concurrent publishers whose only shared state is the asset store."""

import json
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridburn.grid import Grid
from gridburn.plans.publishing import publish_competing_runs
from gridburn.runtime import run_concurrently
from gridburn.sources import files
from gridburn.sources.asset_store import AssetStore
from tests.model import maps, text
from tests.support import Stopped, assert_same_rows, collect_rows

ASSET_ID = "catalog/infra/2024/total"


def publish(spark, folder, value):
    asset_df = spark.sql(
        f"SELECT '{ASSET_ID}' AS asset_id, 2024 AS snapshot_year, string(NULL) AS tag, 'a.tif' AS file_name, "
        f"'{value}' AS source_id, explode(array(0L, 5L)) AS cell_row, 1L AS cell_col, {value} AS value"
    )
    status_df = AssetStore(spark, str(folder)).publish(
        asset_df.limit(1), asset_df, Grid(0.0, 9.0, 1.0, 9, 9, 4), "test"
    )
    return status_df.first().status


def list_uploads(folder):
    return [path for path in (folder / ASSET_ID).iterdir() if path.name != "asset.json"]


def test_create_once_succeeds_for_exactly_one_concurrent_writer(spark, tmp_path):
    with ThreadPoolExecutor(16) as pool:
        for path in (tmp_path / str(i) for i in range(50)):
            created = list(
                pool.map(
                    files.create_once,
                    [spark] * 16,
                    [f"file:{path}"] * 16,
                    map(bytes, range(16)),
                )
            )
            assert created.count(True) == 1 and path.stat().st_size == created.index(
                True
            )
    assert len(list(tmp_path.iterdir())) == 50


@pytest.mark.parametrize(
    ("values", "lost"),
    [((3, 4, 5), "failed - the store holds"), ((3, 3, 3), "skipped")],
)
def test_concurrent_commits_to_same_asset_id_import_exactly_once(
    spark, tmp_path, monkeypatch, values, lost
):
    upload_barrier = threading.Barrier(len(values), timeout=120)
    original_commit = AssetStore._commit

    def commit_after_barrier(store, upload):
        upload_barrier.wait()
        return original_commit(store, upload)

    monkeypatch.setattr(AssetStore, "_commit", commit_after_barrier)
    statuses = run_concurrently(
        spark, lambda value: publish(spark, tmp_path, value), values, len(values)
    )
    assert (
        statuses.count("imported") == 1
        and sum(status.startswith(lost) for status in statuses) == 2
    )
    stored_df = AssetStore(spark, str(tmp_path)).read_cells(
        spark.sql(f"SELECT '{ASSET_ID}' AS asset_id")
    )
    assert (
        collect_rows(stored_df.select("cell_value"))
        == [(values[statuses.index("imported")],)] * 2
    )
    assert len(list_uploads(tmp_path)) == 1


def test_failed_run_cleans_up_upload_and_does_not_block_later_runs(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*args):
        assert len(list_uploads(tmp_path)) == 1
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(AssetStore, "_commit", fail_commit)
        publish(spark, tmp_path, 3)
    assert list_uploads(tmp_path) == []
    assert publish(spark, tmp_path, 4) == "imported"


def candidate_assets(tables):
    for request, grid, _ in text.valid_request_grids(tables):
        cells = text.tags_by_cell(
            tables, frame=grid, year=request.snapshot_year
        ).values()
        rasters = (
            {}
            if request.merged_only
            else text.group_by_key(pair for tags in cells for pair in tags.items())
        )
        by_tag = [
            *sorted(rasters.items(), reverse=True),
            (None, [sum(tags.values()) for tags in cells]),
        ]
        res_m = 10 * round(grid.res * 111_320 / 10)
        by_id = {
            maps.build_asset_names(request.snapshot_year, tag, res_m)[0]: values
            for tag, values in by_tag
            if values
        }
        yield from (
            (request.request_id, asset_id, len(values), sum(values))
            for asset_id, values in by_id.items()
        )


def test_each_requested_asset_is_published_by_a_single_run(spark, tables, tmp_path):
    rows = publish_competing_runs(spark, tables.folder, str(tmp_path)).collect()
    assert_same_rows([row[:4] for row in rows], candidate_assets(tables))
    catalog_ids = {row.asset_id for row in tables.asset_catalog}
    for asset_id, candidates in text.group_by_key(
        (row.asset_id, row) for row in rows
    ).items():
        imported_stats = [
            (row.cell_count, row.value_sum)
            for row in candidates
            if row.status == "imported"
        ]
        assert len(imported_stats) == (asset_id not in catalog_ids)
        for row in candidates:
            assert (
                row.offer_count == len(candidates)
                and row[-2:] == (*imported_stats, (None, None))[0]
            )
            if row[2:4] not in imported_stats:
                assert row.status == ("failed" if imported_stats else "skipped")

    manifests = [
        list(map(json.loads, path.read_text().splitlines()))
        for path in tmp_path.rglob("manifest/*.json")
    ]
    attempts = text.group_by_key(
        (row.request_id, row.asset_id)
        for row in rows
        if row.asset_id not in catalog_ids
    )
    manifest_asset_ids = [
        sorted(entry["asset_id"] for entry in manifest) for manifest in manifests
    ]
    assert sorted(manifest_asset_ids) == sorted(map(sorted, attempts.values()))
