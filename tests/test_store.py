import pytest

from gridburn import runtime
from gridburn.sources import files
from gridburn.sources.store import Table, UnitTable, YearTable
from tests.support import (
    assert_same_rows,
    stat_files,
    session_settings,
    stop_before_commit,
)


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "numbers")
    Table(spark, path).write(spark.range(2), note="first")
    with stop_before_commit("numbers"):
        Table(spark, path).write(spark.range(5))
    table = Table(spark, path)
    assert (table.read().count(), table.properties) == (2, {"note": "first"})
    assert spark.read.parquet(table.write(spark.range(3)).folder).count() == 3


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        first_writer.read()
    first_writer.write(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.write(spark.range(2))
    assert Table(spark, str(tmp_path)).read().count() == 1


def test_replacing_year_with_empty_dataframe_preserves_existing_files(spark, tmp_path):
    df = spark.createDataFrame([(2023, 1), (2024, 2)], "snapshot_year int, value int")
    YearTable(spark, str(tmp_path)).replace(df, [2023, 2024])
    stats_before = stat_files(tmp_path)
    YearTable(spark, str(tmp_path)).replace(df.limit(0), [2024])
    assert stats_before.items() <= stat_files(tmp_path).items()
    assert_same_rows(
        YearTable(spark, str(tmp_path)).complete([2023, 2024], pytest.fail), [(2023, 1)]
    )


def test_unit_table_replaces_units_independently(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "unit string, value int")

    table = UnitTable(spark, str(tmp_path), ["unit"])
    table.replace(make_df(("a", 1), ("b", 2), ("b", 3), ("c", 4)))
    table.replace(make_df(("b", 5)), units=make_df(("b", 0), ("c", 0)))
    table = UnitTable(spark, str(tmp_path), ["unit"])
    assert_same_rows(table.read(), [("a", 1), ("b", 5)])
    assert_same_rows(table.read(make_df(("a", 0), ("z", 0))), [("a", 1)])
    assert_same_rows(table.pending(make_df(("c", 0), ("d", 0))), [("d", 0)])

    assert table.superseded_folders() == []
    table.replace(table.read(), units=make_df(("a", 0), ("b", 0), ("c", 0)))
    assert len(table.superseded_folders()) == 2
    assert_same_rows(table.read(), [("a", 1), ("b", 5)])
    assert table.is_finished(make_df(("c", 0)))


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError), files.create_in_task(
        f"file:{tmp_path}/a.tif"
    ) as stream:
        stream.write(b"half")
        raise ZeroDivisionError
    assert not stat_files(tmp_path)


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "someone else's").write_text("kept")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        spark.conf.set("spark.checkpoint.dir", runtime.get_shared_folder(spark))
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = runtime.materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    runtime.cleanup_scratch(spark)
    assert [path.name for path in stat_files(tmp_path)] == ["someone else's"]


def test_materialized_operator_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    @runtime.materialized
    def double_ids(df):
        materialized_df = runtime.materialize(df)
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.selectExpr("id * 2 AS id")

    assert_same_rows(double_ids(spark.range(2)), [(0,), (2,)])
    assert intermediate_files and not any(map(files.exists_in_task, intermediate_files))


def test_work_folder_is_deleted_only_by_its_owner(spark, tmp_path):
    owner, non_owner = (
        runtime.WorkFolder(spark, str(tmp_path), "inputs") for _ in range(2)
    )
    non_owner.discard()
    assert len(list(tmp_path.iterdir())) == 1
    owner.discard()
    assert not list(tmp_path.iterdir())


def test_background_write_failure_propagates_to_job(spark):
    with pytest.raises(ZeroDivisionError), runtime.meanwhile(spark, lambda: 1 / 0):
        spark.range(1).count()
