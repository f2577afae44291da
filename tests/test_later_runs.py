"""Tests for incremental runs into the same ``output_dir`` after manual or upstream changes."""

from datetime import date

import pytest

from rightsledger.plans import archiving, living_sheets
from rightsledger.plans.audits import archive_consistency_audit
from rightsledger.plans.backfill import weekly_cycle_backfill
from rightsledger.runtime import get_default_run_date
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.folders import RawFileDataset
from rightsledger.streaming.exports import stream_ingest
from tests.support import (
    to_multiset,
    day,
    noon,
    stop_before_commit,
    collect_tuples,
    values,
    build_weekly_exports,
)


def item(key, status, **fields):
    return {"material_id": key, "status": status} | fields


def make_item_version(version, status, on):
    return item(1, status, version_id=version, retrieved_on=day(on))


def read_item_states(spark, out, table):
    df = Workspace(spark, out).table(table).read()
    return sorted(collect_tuples(df.select("material_id", "status", "retrieved_on")))


def test_manual_edits_between_runs_are_applied(spark, dataset, out):
    exports = build_weekly_exports([item(1, "A"), item(2, "A")])
    living_sheets.refresh_central_sheet(spark, dataset(**exports), out)
    edited_row = item(1, "A", row_id=1, sheet_name="all", faculty="LAW", remarks="mine")
    edited_folder = dataset(**exports, living_rows=[edited_row])

    added_df = living_sheets.sync_faculty_sheets(spark, edited_folder, out)
    columns = ("sheet_name", "material_id", "remarks")
    faculty_rows = [("LAW", 1, "mine"), ("Unmapped", 2, None)]
    assert to_multiset(added_df.select(*columns)) == to_multiset(faculty_rows)

    versions = Workspace(spark, out).table("living_sheets").versions()
    refreshed_df = living_sheets.refresh_living_sheets(spark, edited_folder, out)
    central_rows = [("all", 1, "mine"), ("all", 2, None)]
    assert to_multiset(refreshed_df.select(*columns)) == to_multiset(
        central_rows + faculty_rows
    )
    assert Workspace(spark, out).table("living_sheets").versions() == versions


def test_archive_uses_earliest_rows_from_existing_history(spark, dataset, out):
    folder = dataset(
        **build_weekly_exports([item(1, "A"), item(2, "A")], [item(1, "B")])
    )
    archiving.append_history(spark, folder, out)
    archiving.ingest_export(spark, folder, out)
    assert read_item_states(spark, out, "archive") == [
        (1, "A", day(1)),
        (2, "A", day(1)),
    ]


def test_archive_excludes_rows_missing_from_history(spark, dataset, out):
    history = [make_item_version(1, "A", on=5), make_item_version(2, "B", on=6)]
    folder = dataset(**build_weekly_exports([item(1, "B")]), stored_history=history)
    archiving.ingest_export(spark, folder, out)
    assert read_item_states(spark, out, "archive") == [(1, "A", day(5))]


@pytest.mark.parametrize("table", ["archive", "item_history"])
def test_recovers_from_failure_between_same_day_exports(spark, dataset, out, table):
    tables = build_weekly_exports([item(1, "A")], [item(1, "B")])
    tables["export_files"][1]["created_at"] = noon(1).replace(hour=15)
    with stop_before_commit(table, after_commits=1):
        living_sheets.archive_and_publish(spark, dataset(**tables), out)
    living_sheets.archive_and_publish(spark, dataset(**tables), out)
    assert read_item_states(spark, out, "archive") == [(1, "A", day(1))]
    assert read_item_states(spark, out, "item_history") == [
        (1, "A", day(1)),
        (1, "B", day(1)),
    ]


def test_late_arriving_export_is_merged_by_event_time_in_all_tables(
    spark, dataset, out
):
    tables = build_weekly_exports(
        [item(1, "B"), item(2, "A")], [item(1, "A"), item(2, "A")]
    )
    tables["export_files"][0]["created_at"] = noon(9)
    stream_ingest(spark, dataset(**tables), out)
    assert read_item_states(spark, out, "current") == [
        (1, "B", day(2)),
        (2, "A", day(2)),
    ]
    assert read_item_states(spark, out, "archive") == [
        (1, "A", day(2)),
        (2, "A", day(2)),
    ]
    all_states = [(1, "A", day(2)), (1, "B", day(9)), (2, "A", day(2))]
    assert read_item_states(spark, out, "item_history") == all_states

    history_df = (
        Workspace(spark, out).table("item_history").read().filter("material_id = 1")
    )
    older, newer = history_df.orderBy("retrieved_on").collect()
    assert (older.previous_version, newer.previous_version) == (None, older.version_id)
    assert (
        collect_tuples(
            archive_consistency_audit(spark, RawFileDataset(spark, state_dir=out))
        )
        == []
    )


def test_older_export_does_not_revert_upsert(spark, dataset, out):
    weekly_rows = [[item(1, "A")], [item(1, "B")]]
    archiving.upsert_current(spark, dataset(**build_weekly_exports(*weekly_rows)), out)
    assert "merge_action" not in Workspace(spark, out).table("current").read().columns
    archiving.ingest_export(spark, dataset(**build_weekly_exports(weekly_rows[0])), out)
    assert read_item_states(spark, out, "current") == [(1, "B", day(1))]


def test_late_arriving_answer_is_sent_once_unless_superseded(spark, dataset, out):
    completed_review = {
        "workflow_status": "Done",
        "manual_classification": "open access",
    }
    files = [
        {"sheet_id": n, "tree": "faculties", "modified_at": noon(3 - n)} for n in (1, 2)
    ]
    rows = [
        completed_review | {"row_id": row_id, "sheet_id": sheet_id, "material_id": key}
        for row_id, (sheet_id, key) in enumerate([(1, 7), (2, 7), (2, 8)])
    ]
    for sheet_count in (1, 2, 2):
        folder = dataset(
            **build_weekly_exports([], []),
            sheet_files=files[:sheet_count],
            sheet_rows=rows
        )
        summary_df = weekly_cycle_backfill(spark, folder, out)
    sent_df = Workspace(spark, out).table("sent_answers").read()
    assert to_multiset(sent_df.select("material_id", "sheet_id")) == to_multiset(
        [(7, 1), (8, 2)]
    )
    assert values(summary_df, "answers_sent") == [0, 2]


def test_run_date_defaults_to_today_without_env_override(monkeypatch):
    assert get_default_run_date() == date(2025, 1, 16)
    monkeypatch.delenv("RIGHTSLEDGER_RUN_DATE")
    assert date.today() <= get_default_run_date() <= date.today()
