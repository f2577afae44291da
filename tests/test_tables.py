from pathlib import Path
from urllib.parse import urlparse
from unittest import mock

import pytest

from rightsledger.errors import BackupError, ConcurrentWriteError
from rightsledger.runtime import (
    materialize,
    run_scope,
    run_concurrently,
    scratch,
    get_shared_folder,
)
from rightsledger.sinks.best_rows import TopRankedTable
from rightsledger.sinks.tables import SnapshotTable, Table
from tests.support import to_multiset, day, collect_tuples, values, list_visible_files


@pytest.fixture
def table(spark, out):
    return Table(spark, out, "id bigint")


def test_missing_table_reads_as_empty_only_with_schema(spark, table, out):
    assert (table.read().columns, table.read().count()) == (["id"], 0)
    with pytest.raises(FileNotFoundError):
        Table(spark, out).read()


def test_time_travel_reads_every_version(spark, table, out):
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(table.read().filter("id > 0"))
    table.append(spark.range(9, 10))
    reopened = Table(spark, out)
    ids_by_version = [
        values(reopened.read(as_of=version), "id") for version in (1, 2, 3, None)
    ]
    assert ids_by_version == [[0, 1], [0, 1, 2], [1, 2], [1, 2, 9]]


def test_appends_match_columns_by_name(spark, table):
    table.append(spark.createDataFrame([(1, "a")], "id bigint, name string"))
    table.append(spark.createDataFrame([(True, 2)], "flag boolean, id bigint"))
    assert to_multiset(table.read()) == to_multiset([(1, "a", None), (2, None, True)])


def test_empty_and_duplicate_tag_appends_are_noops(spark, table, out):
    first_version = table.append(spark.range(2), tag="batch 0")
    files_before = sorted(Path(out).rglob("*"))
    assert table.append(spark.range(0)) is None
    assert table.append(spark.range(5), tag="batch 0") == first_version
    assert sorted(Path(out).rglob("*")) == files_before
    assert table.read_before("batch 0").count() == 0


def test_failed_write_preserves_current_version(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).filter("assert_true(id < 90, 'halfway') IS NULL")
        )
    assert values(table.read(), "id") == [0, 1, 2]


def test_ignores_uncommitted_version_directory(spark, table, out):
    table.append(spark.range(1))
    spark.range(5, 9).write.parquet(f"{out}/table_version=2")
    table.append(spark.range(1, 2))
    table.check_backup()
    assert values(Table(spark, out).read(), "id") == [0, 1]


def test_detects_concurrent_write(spark, table, out):
    def simulate_concurrent_write(_written):
        Table(spark, out).append(spark.range(1))
        return False

    with mock.patch.object(table, "_is_empty", simulate_concurrent_write):
        with pytest.raises(ConcurrentWriteError):
            table.append(spark.range(5, 9))
    assert values(table.read(), "id") == [0]


def test_detects_corrupt_backup(spark, table, out):
    table.append(spark.range(3))
    table.check_backup()
    Path(out, list_visible_files(out)[0]).write_bytes(b"PAR1")
    with pytest.raises(BackupError):
        table.check_backup()


def test_snapshot_store_overwrites_only_matching_date(spark, out):
    snapshots = SnapshotTable(spark, out)
    schema = "snapshot_date date, id bigint"
    snapshots.store(
        spark.createDataFrame([(day(1), 1), (day(2), 2), (day(2), 3)], schema)
    )
    snapshots.store(spark.createDataFrame([(day(2), 4)], schema))
    assert to_multiset(snapshots.read()) == to_multiset([(day(1), 1), (day(2), 4)])
    assert collect_tuples(snapshots.read_latest()) == [(day(2), 4)]
    assert snapshots.read(as_of=1).count() == 3


def test_preserves_top_ranked_rows_across_compaction_and_late_batches(spark, out):
    schema = "material_id bigint, score bigint, seen bigint"
    top_ranked = TopRankedTable(
        Table(spark, out, schema), ["score"], "seen", compact_every=2
    )
    for batch_id, score in enumerate([5, 9, 1, 7]):
        top_ranked.merge(
            spark.createDataFrame([(100, score, 1), (batch_id, score, 1)], schema),
            str(batch_id),
        )
    assert len(top_ranked.table.in_force()) == 2
    assert to_multiset(top_ranked.read()) == to_multiset(
        [(100, 9, 4), (0, 5, 1), (1, 9, 1), (2, 1, 1), (3, 7, 1)]
    )


def test_run_scope_cleans_up_only_its_own_tables_even_on_failure(spark):
    def write_temp_table():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_path = write_temp_table()
    with pytest.raises(ZeroDivisionError), run_scope(spark):
        with run_scope(spark):
            inner_path = write_temp_table()
        [thread_path] = run_concurrently(spark, write_temp_table)
        assert thread_path.exists() and not inner_path.exists()
        raise ZeroDivisionError
    assert existing_path.exists() and not thread_path.exists()
    assert write_temp_table().parents[1] == existing_path.parents[1]


def test_intermediate_tables_use_shared_folder_and_scratch_is_cleaned_up(spark):
    with scratch(spark) as materialize_scratch:
        scratch_df = materialize_scratch(spark.range(3))
        materialized_df = materialize(scratch_df)
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (scratch_df, materialized_df)
    ]
    assert all(
        file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        for file in files
    )
    assert [file.exists() for file in files] == [False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark = mock.Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
