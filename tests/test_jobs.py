"""Tests for batch job outputs, failure recovery and idempotency."""

from pathlib import Path

import pytest

from rightsledger.errors import BackupError, NoExportError, OutputExistsError
from rightsledger.plans import (
    archiving,
    distribution,
    faculties,
    living_sheets,
    snapshots,
)
from rightsledger.plans.backfill import WEEKLY_CYCLE_BACKFILL_SQL, weekly_cycle_backfill
from rightsledger.plans.sheet_checks import validate_rows
from rightsledger.plans.versions import resolve_old_versions, version_chain
from rightsledger.plans.weekly import review_round_trip
from rightsledger.schema import ITEM_COLUMNS
from rightsledger.sinks.archive import Archive
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.folders import RawFileDataset
from tests.raw_files import map_rows_by_header, read_workbook
from tests.support import (
    to_multiset,
    day,
    run_sql,
    stop_before_commit,
    read_table_rows,
    collect_tuples,
    values,
    list_visible_files,
    build_weekly_exports,
)

MAPPING = [
    {"department": "Physics", "faculty": "SCI"},
    {"department": "Guests", "faculty": ""},
]

# Each item's classification across three exports: "_" means null, "-" means the item is absent.
ITEM_HISTORIES = {1: "AAA", 2: "ABA", 3: "_AA", 4: "___", 5: "A__", 6: "A--", 7: "-AB"}


def build_exports_from_histories(weeks: int = 3) -> dict[str, list[dict]]:
    def build_rows(week):
        codes = {
            key: history[week]
            for key, history in ITEM_HISTORIES.items()
            if history[week] != "-"
        }
        return [
            {
                "material_id": key,
                "classification": code.strip("_") or None,
                "title": f"week {week}",
            }
            for key, code in codes.items()
        ]

    return build_weekly_exports(*map(build_rows, range(weeks)))


def stored(spark, out, name):
    return Workspace(spark, out).table(name).read()


def read_sheet_rows(path, name):
    return [
        cells
        for _, cells in map_rows_by_header(
            read_workbook(Path(path).read_bytes())[name]
        )[1]
    ]


def read_archive_contents(spark, out):
    tables = Archive(Workspace(spark, out)).tables
    return {
        name: to_multiset(table.read().select(*ITEM_COLUMNS))
        for name, table in tables.items()
    }


@pytest.fixture
def one_export(dataset):
    records = [(1, "Physics", "draft"), (1, "Physics", "final")]
    records += [(2, "Guests", "b"), (None, None, "c")]
    rows = [
        dict(zip(("material_id", "department", "title"), record)) for record in records
    ]
    return lambda **tables: dataset(
        department_map=MAPPING, **build_weekly_exports(rows), **tables
    )


@pytest.mark.parametrize(
    "job",
    [
        distribution.distribute_export,
        distribution.distribute_export_full,
        review_round_trip,
        snapshots.archive_snapshot,
        snapshots.archive_faculty_snapshot,
    ],
)
def test_missing_export_raises_without_writing_output(spark, dataset, out, job):
    with pytest.raises(NoExportError):
        job(spark, dataset(), out)
    assert not Path(out).exists()


def test_distribution_rerun_uses_new_file_names_and_quarantines_once(
    spark, one_export, out
):
    folder = one_export()
    for _ in range(2):
        distribution.distribute_export(spark, folder, out)
    assert list_visible_files(f"{out}/faculties") == [
        f"{bucket}/{bucket}_2024-10-01{suffix}.xlsx"
        for bucket in ("SCI", "no_faculty_found")
        for suffix in ("", "_1")
    ]
    assert read_sheet_rows(
        f"{out}/faculties/SCI/SCI_2024-10-01.xlsx", "Data entry"
    ) == [
        {
            "workflow_status": "ToDo",
            "material_id": 1,
            "title": "final",
            "department": "Physics",
        }
    ]
    all_rows = read_sheet_rows(
        f"{out}/all_items/all_items_2024-10-01_1.xlsx", "Complete data"
    )
    assert [row["title"] for row in all_rows] == ["final", "b"]
    quarantined_df = stored(spark, out, "quarantine/export_rows")
    assert to_multiset(
        quarantined_df.select("title", "quarantine_reason")
    ) == to_multiset([("draft", "superseded_repeat"), ("c", "null_key")])


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_full_distribution_report_matches_written_workbooks(
    spark, samples, awkward, out, data
):
    folder = awkward if data == "awkward" else str(samples / "sf0.01")
    files = read_table_rows(folder, "export_files")
    latest_export = max(files, key=lambda file: (file["created_at"], file["export_id"]))
    mapping = {
        row["department"]: row["faculty"]
        for row in read_table_rows(folder, "department_map")
    }
    ids_by_output = {}
    for row in read_table_rows(folder, "export_rows"):
        if row["export_id"] == latest_export["export_id"]:
            bucket = mapping.get(row["department"], "Unmapped") or "no_faculty_found"
            for output in (("faculties", bucket), ("all_items", "all_items")):
                ids_by_output.setdefault(output, []).append(row["material_id"])

    report_df = distribution.distribute_export_full(spark, folder, out)
    assert to_multiset(report_df.drop("file_count")) == to_multiset(
        (
            tree,
            f"{prefix}_{latest_export['created_at'].date()}",
            len(ids),
            len(set(ids) - {None}),
        )
        for (tree, prefix), ids in ids_by_output.items()
    )
    workbook_paths = list(Path(out).rglob("*.xlsx"))
    assert len(workbook_paths) == sum(values(report_df, "file_count"))
    row_count = sum(
        len(read_sheet_rows(path, "Complete data")) for path in workbook_paths
    )
    assert row_count == sum(values(report_df, "row_count"))


def test_output_names_avoid_collisions_across_faculties(spark, dataset):
    files = [("SCI", "SCI_2024-10-01.xlsx"), ("ART", "SCI_2024-10-01_1.xlsx")]
    folder = dataset(
        sheet_files=[
            {"folder": "a", "faculty": faculty, "file_name": name}
            for faculty, name in files
        ]
    )
    assert collect_tuples(distribution.output_names(spark, folder)) == [
        ("a", "SCI_2024-10-01", 1, "SCI_2024-10-01_2.xlsx")
    ]


@pytest.mark.parametrize(
    ("mode", "direction", "folder"),
    [("read", "review", "faculties"), ("export", "import", "imports")],
)
def test_one_way_modes(spark, awkward, out, mode, direction, folder):
    result_df = review_round_trip(spark, awkward, out, mode=mode)
    assert set(values(result_df, "direction")) == {direction}
    assert [name for name in ("faculties", "imports") if Path(out, name).exists()] == [
        folder
    ]


def test_replay_tracks_item_history_incrementally(spark, dataset, out):
    archiving.replay_exports(
        spark, dataset(**build_exports_from_histories(weeks=2)), out
    )
    items_df = archiving.replay_exports(
        spark, dataset(**build_exports_from_histories()), out
    ).orderBy("material_id")
    assert collect_tuples(
        items_df.select("classification", "first_classification", "history_rows")
    ) == [
        *[("A", "A", 1), ("A", "A", 2), ("A", None, 2), (None, None, 1)],
        *[(None, "A", 2), ("A", "A", 1), ("B", "A", 2)],
    ]
    assert values(items_df, "title") == ["week 0"] * 6 + ["week 1"]
    applied_df = Workspace(spark, out).table("applied_exports").read(with_version=True)
    assert dict(collect_tuples(applied_df.select("export_id", "table_version"))) == {
        1: 1,
        2: 1,
        3: 2,
    }
    chains_df = resolve_old_versions(spark, RawFileDataset(spark, state_dir=out))
    assert to_multiset(chains_df.select("depth", "ending")) == {
        (0, "complete"): 7,
        (1, "complete"): 4,
    }


@pytest.fixture(scope="module")
def replayed_at_once(spark, awkward, tmp_path_factory):
    out = tmp_path_factory.mktemp("replayed")
    archiving.replay_exports(spark, awkward, out)
    return read_archive_contents(spark, out)


def test_single_pass_replay_matches_incremental_replay(
    spark, awkward, replayed_at_once, out
):
    archiving.replay_exports(spark, awkward, out, exports_per_step=1)
    assert read_archive_contents(spark, out) == replayed_at_once
    assert (
        max(
            to_multiset(
                stored(spark, out, "item_history").select("version_id")
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize(
    "table", ["current", "item_history", "archive", "applied_exports"]
)
def test_replay_recovers_from_failure_between_commits(
    spark, awkward, replayed_at_once, out, table
):
    with stop_before_commit(table):
        archiving.replay_exports(spark, awkward, out, exports_per_step=6)
    archiving.replay_exports(spark, awkward, out)
    assert read_archive_contents(spark, out) == replayed_at_once
    assert (
        max(
            to_multiset(
                stored(spark, out, "quarantine/export_rows").select("row_id")
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize(
    ("job", "is_change"),
    [
        (archiving.append_history, "true"),
        (archiving.archive_from_history, "true"),
        (archiving.archive_insert_new, "inserted"),
        (archiving.upsert_current, "action IN ('inserted', 'updated')"),
        (faculties.remap_faculties, "true"),
        (living_sheets.archive_and_publish, "true"),
    ],
)
def test_jobs_are_idempotent(spark, awkward, out, job, is_change):
    assert job(spark, awkward, out).filter(is_change).count() > 0
    assert job(spark, awkward, out).filter(is_change).count() == 0


def test_refresh_writes_only_sheets_with_new_rows(spark, one_export, out):
    edited_row = {"row_id": 1, "sheet_name": "SCI", "material_id": 1, "remarks": "mine"}
    folder = one_export(living_rows=[edited_row])
    refreshed_df = living_sheets.refresh_living_sheets(spark, folder, out)
    assert collect_tuples(
        refreshed_df.filter("sheet_name = 'SCI'").select("remarks")
    ) == [("mine",)]
    files = list_visible_files(f"{out}/living_sheets")
    assert [str(Path(file).parent) for file in files] == [
        "table_version=1/sheet_name=SCI",
        "table_version=2/sheet_name=all",
        "table_version=3/sheet_name=no_faculty_found",
    ]
    Path(out, "living_sheets", files[0]).write_bytes(b"")
    with pytest.raises(BackupError):
        living_sheets.refresh_living_sheets(spark, folder, out)


def test_sheet_supports_time_travel_after_append(spark, dataset, out):
    versions_df = living_sheets.write_with_backup(
        spark, dataset(**build_exports_from_histories()), out
    )
    assert to_multiset(versions_df) == to_multiset(
        [(1, 1, day(1), 6, 6), (2, 2, day(2), 1, 7)]
    )
    sheet_table = Workspace(spark, out).table("sheet")
    assert values(sheet_table.read(as_of=1), "title") == ["week 0"] * 6


def test_snapshot_overwrite_requires_replace_and_never_overwrites_list(
    spark, one_export, out
):
    folder = one_export()
    snapshots.archive_snapshot(spark, folder, out, run_date=day(2))
    with pytest.raises(OutputExistsError, match="snapshot"):
        snapshots.archive_snapshot(spark, folder, out, run_date=day(3))
    with pytest.raises(OutputExistsError, match="list"):
        snapshots.archive_snapshot(spark, folder, out, run_date=day(2), replace=True)
    assert (
        snapshots.archive_snapshot(spark, folder, out, day(3), replace=True).count()
        == 4
    )
    assert len(list_visible_files(f"{out}/central_copies")) == 2


def test_backfill_writes_only_missing_date_partitions(spark, dataset, out):
    snapshots.backfill_snapshots(
        spark, dataset(**build_exports_from_histories(weeks=2)), out
    )
    summary_df = snapshots.backfill_snapshots(
        spark, dataset(**build_exports_from_histories()), out
    )
    assert values(summary_df, "export_id") == [1, 2, 3]
    (new_file,) = list_visible_files(f"{out}/snapshots/table_version=2")
    assert new_file.startswith("snapshot_date=2024-10-03/")


def test_faculty_snapshots_are_written_once_per_date(spark, one_export, out):
    folder = one_export()
    snapshots.archive_faculty_snapshot(spark, folder, out)
    with pytest.raises(OutputExistsError):
        snapshots.archive_faculty_snapshot(spark, folder, out)
    assert list_visible_files(f"{out}/faculty_copies") == [
        f"{bucket}/2024-10-01/{bucket}_2024-10-01.xlsx"
        for bucket in ("SCI", "Unmapped", "all_items", "no_faculty_found")
    ]


def test_new_export_preserves_existing_version_links(spark, dataset, out):
    before = to_multiset(
        version_chain(
            spark, dataset(**build_exports_from_histories(weeks=2)), out
        ).drop("superseded_on")
    )
    after = to_multiset(
        version_chain(spark, dataset(**build_exports_from_histories()), out).drop(
            "superseded_on"
        )
    )
    assert before < after
    assert values(stored(spark, out, "latest_versions")) == sorted(ITEM_HISTORIES)
    assert values(stored(spark, out, "old_versions")) == [2, 2, 3, 5, 7]


def test_valid_and_rejected_rows_are_written_to_separate_tables(spark, awkward, out):
    validate_rows(spark, awkward, out)
    assert set(values(stored(spark, out, "valid_rows"), "errors")) == {""}
    assert set(values(stored(spark, out, "rejected_rows"), "valid")) == {False}


def test_weekly_cycle_resumes_after_failure_at_any_stage(spark, awkward, out):
    failure_points = [
        ("living_sheets", 2),
        ("manifests/faculties", 0),
        ("item_history", 0),
    ]
    for table, commits in [*failure_points, ("journal/finished", 0)]:
        with stop_before_commit(table, commits):
            weekly_cycle_backfill(spark, awkward, out, exports_per_step=3)
    summary_df = weekly_cycle_backfill(spark, awkward, out)
    assert to_multiset(summary_df) == to_multiset(
        run_sql(awkward, WEEKLY_CYCLE_BACKFILL_SQL).fetchall()
    )
    for folder, sheet, metric in [
        ("faculties", "Data entry", "items_handed_out"),
        ("all_items", "Complete data", "items_handed_out"),
        ("imports", "Import", "answers_sent"),
    ]:
        row_count = sum(
            len(read_sheet_rows(path, sheet))
            for path in Path(out, folder).rglob("*.xlsx")
        )
        assert row_count == sum(values(summary_df, metric)) > 0
