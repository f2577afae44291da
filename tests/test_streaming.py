"""Check that streaming output is independent of restarts, batch boundaries and arrival order."""

import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rightsledger.catalog import jobs
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset
from rightsledger.streaming import exports, reviews
from rightsledger.streaming.change_feed import stream_change_feed
from tests.support import (
    to_multiset,
    day,
    noon,
    measure_rows_read,
    run_sql,
    stop_before_commit,
    collect_tuples,
    values,
    list_visible_files,
    build_weekly_exports,
)


def assert_matches_sql(df, data_dir, job_name):
    expected = run_sql(data_dir, jobs()[job_name].sql)
    assert to_multiset(df.select(*expected.columns)) == to_multiset(expected.fetchall())


def write_input_file(data_dir, table, rows, file_stem):
    staging_path = Path(data_dir, f"{table}.parquet", f".{file_stem}")
    pq.write_table(rows, staging_path)
    staging_path.rename(staging_path.with_name(f"{file_stem}.parquet"))


def copy_with_empty_tables(source_dir, tables, target_dir):
    """Copy a dataset, replacing each of ``tables`` with an empty directory."""
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=lambda *_: [f"{table}.parquet" for table in tables],
    )
    for table in tables:
        Path(target_dir, f"{table}.parquet").mkdir()
    return str(target_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_ingest", "item_history"),
        ("stream_new_items", "new_items"),
        ("stream_distribute_changes", "deliveries"),
        ("stream_change_feed", "change_events"),
        ("stream_change_feed", "last_applied"),
        ("stream_review_answers", "quarantine/streamed_sheet_rows"),
        ("stream_review_progress", "weekly_progress"),
        ("stream_import_confirmations", "confirmations"),
    ],
)
def test_output_is_exactly_once_after_mid_batch_failure(
    spark, awkward, out, name, table
):
    with stop_before_commit(table, after_commits=1):
        jobs()[name].run(spark, awkward, out)
    assert_matches_sql(jobs()[name].run(spark, awkward, out), awkward, name)


@pytest.mark.parametrize(
    ("name", "job_class", "result", "any_order"),
    [
        ("stream_ingest", exports.ArchiveSink, lambda job: job.archive.current, True),
        ("stream_review_answers", reviews.ReviewAnswersJob, lambda job: job.best, True),
        (
            "stream_review_progress",
            reviews.ReviewProgressJob,
            lambda job: job.weekly,
            True,
        ),
        (
            "stream_import_confirmations",
            reviews.ImportConfirmationsJob,
            lambda job: job.confirmed,
            True,
        ),
        ("stream_new_items", exports.NewItemsSink, lambda job: job.emitted, False),
        (
            "stream_distribute_changes",
            exports.ChangeDistributor,
            lambda job: job.delivered,
            False,
        ),
    ],
)
def test_handles_files_split_across_batches(
    spark, awkward, out, name, job_class, result, any_order
):
    data_dir = copy_with_empty_tables(awkward, job_class.inputs, f"{out}-source")
    job = job_class(Dataset(spark, data_dir), Workspace(spark, out))
    for batch_id in range(3):
        for table in job.inputs:
            rows = pq.read_table(f"{awkward}/{table}.parquet")
            if any_order:
                rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
            else:
                rows = rows.sort_by(
                    [("export_id", "ascending"), ("row_id", "ascending")]
                )
            batch_size = len(rows) // 3 + 1
            write_input_file(
                data_dir, table, rows.slice(batch_id * batch_size, batch_size), batch_id
            )
        job.catch_up()
    assert_matches_sql(result(job).read(), awkward, name)


def test_archive_batch_replay_is_idempotent(spark, awkward, out):
    data = Dataset(spark, awkward)
    job = exports.ArchiveSink(data, Workspace(spark, out))
    snapshots = []
    for _ in range(2):
        job.process(data.dated_rows())
        tables = job.archive.tables.values()
        snapshots.append(
            [
                to_multiset(t.read().drop("first_sighting", "last_sighting"))
                for t in tables
            ]
        )
    assert snapshots[0] == snapshots[1]


def test_large_export_batch_is_scanned_only_twice(spark, dataset, settings, out):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    tables = build_weekly_exports(*[[{"material_id": key} for key in range(200)]] * 30)
    data = Dataset(spark, dataset(**tables))
    data._tables["export_files"] = data["export_files"].hint("broadcast")
    job = exports.ArchiveSink(data, Workspace(spark, out))
    job.process(data.dated_rows().filter("export_id = 1"))
    assert measure_rows_read(spark, lambda: job.process(data.dated_rows())) < 3 * len(
        tables["export_rows"]
    )
    assert values(job.archive.history.read()) == list(range(200))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_quarantines_rejected_rows_from_unchanged_exports(
    spark, dataset, settings, out, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    latest_row = {"material_id": 1, "status": "A"}
    stale_row = {"material_id": 1, "status": "B"}
    duplicates = [{"material_id": 2, "row_id": 99}] * 2
    weekly_rows = (
        [latest_row, {"material_id": 2}],
        [stale_row, stale_row, stale_row, latest_row, *duplicates],
        [{"status": "C"}],
    )
    stored_rows = [latest_row | {"retrieved_on": day(1)}] * 2
    data = Dataset(
        spark, dataset(**build_weekly_exports(*weekly_rows), stored_current=stored_rows)
    )
    job = exports.ArchiveSink(data, Workspace(spark, out))
    job.process(data.dated_rows())
    rejected_df = job.workspace.table("quarantine/export_rows").read()
    assert to_multiset(
        rejected_df.select("row_id", "status", "quarantine_reason")
    ) == to_multiset(
        [
            *((row_id, "B", "superseded_repeat") for row_id in (2, 3, 4)),
            (8, "C", "null_key"),
        ]
    )
    history_df = job.archive.history.read().select("material_id", "export_id", "status")
    assert to_multiset(history_df) == to_multiset(
        [(1, 1, "A")] * len(stored_rows) + [(2, 1, None)]
    )


def test_change_feed_quarantines_late_updates_but_accepts_late_inserts(
    spark, dataset, out
):
    tables = build_weekly_exports(
        [{"material_id": 1, "status": "A"}],
        [{"material_id": 1, "status": "late"}, {"material_id": 2, "status": "A"}],
        [{"material_id": 1, "status": None}, {"material_id": 2, "status": "B"}],
    )
    tables["export_files"][1]["created_at"] = noon(1).replace(hour=0)
    events_df = stream_change_feed(spark, dataset(**tables), out)
    assert to_multiset(events_df) == to_multiset(
        [(1, 3, "status", "A", None), (2, 3, "status", "A", "B")]
    )
    late_df = Workspace(spark, out).table("late_rows").read()
    assert collect_tuples(late_df.select("material_id", "export_id", "status")) == [
        (1, 2, "late")
    ]


def test_review_progress_counts_rows_once_sheet_metadata_arrives(
    spark, dataset, tmp_path, out
):
    rows = [{"row_id": n, "sheet_id": 1, "workflow_status": "Done"} for n in range(2)]
    sheet_file = {
        "sheet_id": 1,
        "tree": "faculties",
        "faculty": "SCI",
        "modified_at": noon(9),
    }
    full_data_dir = dataset(sheet_rows=rows, sheet_files=[sheet_file])
    data_dir = copy_with_empty_tables(dataset(), ["sheet_rows"], tmp_path / "source")
    for row_index in range(2):
        job = reviews.ReviewProgressJob(Dataset(spark, data_dir), Workspace(spark, out))
        row = pq.read_table(f"{full_data_dir}/sheet_rows.parquet").take([row_index])
        write_input_file(data_dir, "sheet_rows", row, row_index)
        job.catch_up()
        shutil.copy(f"{full_data_dir}/sheet_files.parquet", data_dir)
    assert collect_tuples(job.weekly.read()) == [("SCI", day(7), 0, 0, 2, 0)]


def test_running_query_processes_exports_registered_after_start(
    spark, dataset, tmp_path, out
):
    weekly_rows = [[{"material_id": 1}], [{"material_id": 1}, {"material_id": 2}]]
    data_dir = copy_with_empty_tables(dataset(), ["export_rows"], tmp_path / "source")
    job = exports.NewItemsSink(Dataset(spark, data_dir), Workspace(spark, out))
    query = job.start("100 milliseconds")
    try:
        for week in (1, 2):
            cumulative_dir = dataset(**build_weekly_exports(*weekly_rows[:week]))
            shutil.copy(f"{cumulative_dir}/export_files.parquet", data_dir)
            week_filter = [("export_id", "=", week)]
            rows = pq.read_table(
                f"{cumulative_dir}/export_rows.parquet", filters=week_filter
            )
            write_input_file(data_dir, "export_rows", rows, week)
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.emitted.read(), "export_id") == [1, 2]


def test_streams_share_output_dir_and_process_overwritten_inputs(
    spark, awkward, tmp_path, out
):
    streams = {name: job for name, job in jobs().items() if name.startswith("stream_")}
    data_dir = shutil.copytree(awkward, tmp_path / "source")
    file_id_columns = {
        "export_rows": "export_id",
        "sheet_rows": "sheet_id",
        "drop_files": "file_id",
    }
    for table, id_column in file_id_columns.items():
        initial_rows = pq.read_table(
            f"{awkward}/{table}.parquet", filters=[(id_column, "<", 4)]
        )
        pq.write_table(initial_rows, data_dir / f"{table}.parquet")

    with ThreadPoolExecutor(4) as pool:
        # Deliveries depend on the sheets known at processing time, so start that stream later.
        initial_jobs = [
            job for name, job in streams.items() if name != "stream_distribute_changes"
        ]
        list(pool.map(lambda job: job.run(spark, data_dir, out), initial_jobs))
        shutil.copytree(awkward, data_dir, dirs_exist_ok=True)
        results = list(
            pool.map(lambda job: job.run(spark, data_dir, out), streams.values())
        )
    for name, result_df in zip(streams, results):
        if streams[name].sql:
            assert_matches_sql(result_df, awkward, name)
        else:
            assert to_multiset(result_df) == to_multiset(
                streams[name].run(spark, awkward)
            )

    files_before = list_visible_files(out)
    for job in streams.values():
        job.run(spark, data_dir, out)
    assert list_visible_files(out) == files_before


def test_review_progress_counts_only_latest_sheet_version(spark, dataset, out):
    for modified_day, status in ((9, "ToDo"), (16, "Done")):
        sheet_file = {
            "sheet_id": 1,
            "tree": "faculties",
            "faculty": "SCI",
            "modified_at": noon(modified_day),
        }
        row = {"row_id": 1, "sheet_id": 1, "workflow_status": status}
        weekly_df = reviews.stream_review_progress(
            spark, dataset(sheet_rows=[row], sheet_files=[sheet_file]), out
        )
    assert collect_tuples(weekly_df) == [("SCI", day(14), 0, 0, 1, 0)]
