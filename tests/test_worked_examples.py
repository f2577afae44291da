"""Tests for reports and auxiliary job tables, using small inputs with hand-computed results."""

from pathlib import Path

import pytest

from rightsledger.errors import ColumnError, OutputExistsError
from rightsledger.plans import (
    deltas,
    faculties,
    presence,
    sheet_checks,
    snapshots,
    versions,
)
from rightsledger.plans.drop_archive import archive_drop_folders
from rightsledger.plans.living_workbooks import scan_living_workbooks
from rightsledger.sinks.workspace import Workspace
from tests.raw_files import map_rows_by_header, read_workbook, workbook
from tests.support import (
    to_multiset,
    day,
    noon,
    values,
    list_visible_files,
    build_weekly_exports,
)

ANSWER = {"workflow_status": "Done", "manual_classification": "open access"}
SHEET = {"sheet_id": 1, "tree": "faculties", "faculty": "SCI", "created_at": noon(1)}


def item(key, **fields):
    return {"material_id": key} | fields


def numbered(*rows, **defaults):
    return [{"row_id": row_id} | defaults | row for row_id, row in enumerate(rows, 1)]


def stored(spark, output_dir, table_name):
    return Workspace(spark, output_dir).table(table_name).read()


def test_diff_cells_compares_against_latest_export(spark, dataset):
    exports = build_weekly_exports(
        [item(1, title="older")], [item(1, title="new", count_pages=3)]
    )
    living_rows = numbered(
        item(1, title="old", remarks=""), item(2, title="gone"), sheet_name="all"
    )
    assert to_multiset(
        sheet_checks.diff_cells(spark, dataset(**exports, living_rows=living_rows))
    ) == to_multiset([(1, "title", 1, "old", "new"), (1, "count_pages", 1, "", "3")])


def test_diff_living_sheets_compares_against_central_sheet_and_archive(spark, dataset):
    living_rows = numbered(
        item(1, sheet_name="all", title="b"),
        item(1, sheet_name="SCI", title="c", scope=""),
    )
    data_dir = dataset(
        living_rows=living_rows, stored_archive=[item(1, title="b"), item(1, title="a")]
    )
    assert to_multiset(sheet_checks.diff_living_sheets(spark, data_dir)) == to_multiset(
        [
            (2, "central", "title", "SCI", 1, "c", "b"),
            (2, "archive", "title", "SCI", 1, "c", "a"),
            (2, "archive", "scope", "SCI", 1, "", None),
        ]
    )


def test_deleted_items_requires_older_version_in_faculty_sheet(spark, dataset):
    deleted = [item(key, status="Deleted", last_change=day(2)) for key in (1, 2)]
    exports = build_weekly_exports(
        [*deleted, item(3, status="Published", last_change=day(2))]
    )
    sheet_rows = numbered(
        item(1), item(3), sheet_id=1, last_change=day(1), status="Published"
    )
    data_dir = dataset(**exports, sheet_files=[SHEET], sheet_rows=sheet_rows)
    assert values(deltas.deleted_items(spark, data_dir)) == [1]


def test_export_churn_compares_consecutive_exports(spark, dataset):
    deleted = item(1, status="Deleted", last_change=day(2))
    exports = build_weekly_exports(
        [item(1), item(2)], [deleted, item(3)], [deleted, item(2)]
    )
    assert to_multiset(presence.export_churn(spark, dataset(**exports))) == to_multiset(
        [
            (1, day(1), 2, 2, 0, 0, 0, 0, 0),
            (2, day(2), 2, 1, 0, 1, 0, 1, 1),
            (3, day(3), 2, 0, 1, 0, 1, 0, 1),
        ]
    )


def test_state_at_review_uses_latest_export_as_of_save_time(spark, dataset):
    exports = build_weekly_exports(
        *([item(1, status=str(n), last_change=day(n))] for n in (1, 2, 3))
    )
    rows = numbered(
        item(1, last_change=day(1)), item(1, last_change=day(2)), item(5), sheet_id=1
    )
    data_dir = dataset(
        **exports,
        sheet_files=[SHEET | {"modified_at": noon(2)}],
        sheet_rows=[row | ANSWER for row in rows],
    )
    assert to_multiset(presence.state_at_review(spark, data_dir)) == to_multiset(
        [
            (1, 1, 2, None, "2", day(2), True),
            (2, 1, 2, None, "2", day(2), False),
            (3, 5, None, None, None, None, None),
        ]
    )


def test_null_unsafe_comparison_misses_changes_to_and_from_null(spark, dataset):
    statuses_by_id = {1: [None, "A", "A"], 2: ["A", None, None], 3: ["A", "B", "C"]}
    weekly_rows = (
        [item(key, status=statuses[week]) for key, statuses in statuses_by_id.items()]
        for week in range(3)
    )
    current_df = versions.replay_current_strict_nulls(
        spark, dataset(**build_weekly_exports(*weekly_rows))
    )
    assert to_multiset(
        current_df.select("material_id", "status", "updates", "stale")
    ) == to_multiset([(1, None, 0, True), (2, "A", 0, True), (3, "C", 2, False)])


def test_invalid_mapping_revisions_are_reported(spark, dataset, out):
    # The truncated JSON is synthetic test data.
    bodies = enumerate(['{"Physics": "SCI"}', '{"Physics": '])
    revisions = [
        {"revision_id": n, "saved_at": noon(1), "body": body} for n, body in bodies
    ]
    faculties.load_mapping(spark, dataset(mapping_revisions=revisions), out)
    assert values(stored(spark, out, "reports/invalid_revisions"), "revision_id") == [1]


def test_checked_list_is_split_by_manually_entered_faculty(spark, dataset, out):
    living_rows = numbered(
        item(1, faculty="LAW", **ANSWER), item(2, faculty=""), sheet_name="all"
    )
    data_dir = dataset(**build_weekly_exports([]), living_rows=living_rows)
    snapshots.split_checked_list(spark, data_dir, out)
    law_path, *other_paths = list_visible_files(f"{out}/checked_copies")
    assert [path.split("/")[0] for path in other_paths] == [
        "all_items",
        "no_faculty_found",
    ]
    sheets = read_workbook(Path(out, "checked_copies", law_path).read_bytes())
    [(_, cells)] = map_rows_by_header(sheets["Complete data"])[1]
    assert [cells[name] for name in ANSWER] == ["not checked", "open access"]
    with pytest.raises(OutputExistsError):
        snapshots.split_checked_list(spark, data_dir, out)


def test_exports_without_rows_are_reported(spark, dataset, out):
    snapshots.backfill_snapshots(
        spark, dataset(**build_weekly_exports([item(1)], [])), out
    )
    assert values(stored(spark, out, "reports/skipped_exports"), "export_id") == [2]


def test_archive_drop_folders_handles_custom_keys_and_out_of_order_files(
    spark, dataset, out
):
    csv_bodies = [
        "1,draft,x\n1,A,first\n-,A,x",
        "1,B,second",
        "1,A,third\n2,,new",
        "ragged",
    ]
    files = [
        {
            "file_id": n,
            "file_path": f"u/{n}.csv",
            "created_at": noon(n),
            "modified_at": noon(n),
        }
        | {"content": f"Material ID,Status,Title\n{text}".encode()}
        for n, text in enumerate(csv_bodies, 1)
    ]
    for available_files in (files[1:3], files):
        data_dir = dataset(drop_files=available_files)
        tables_df = archive_drop_folders(
            spark, data_dir, out, ["material_id"], ["status"]
        )
    assert to_multiset(
        tables_df.select("table_name", "material_id", "file_id", "status")
    ) == to_multiset(
        [
            *((name, 1, 1, "A") for name in ("current", "item_history", "archive")),
            *((name, 2, 3, None) for name in ("current", "item_history", "archive")),
            ("item_history", 1, 2, "B"),
        ]
    )
    assert values(stored(spark, out, "drop_archive/current"), "title") == [
        "first",
        "new",
    ]
    reasons = values(
        stored(spark, out, "quarantine/archived_drop_rows"), "quarantine_reason"
    )
    assert reasons == ["null_key", "superseded_repeat"]
    assert values(stored(spark, out, "reports/skipped_files"), "file_id") == [4]
    with pytest.raises(ColumnError, match="colour"):
        archive_drop_folders(spark, data_dir, out, tracked=["colour"])


def test_scan_living_workbooks_reads_valid_files_and_reports_skipped_files(
    spark, dataset, out
):
    xlsx_bytes = workbook({"Tab": [["title", "material_id"], ["T", 1]]})
    contents = {
        "_a.xlsx": xlsx_bytes,
        "a_backup_x.xlsx": xlsx_bytes,
        "a_backup_2024-10-01.xlsx": xlsx_bytes,
    }
    # The truncated file is synthetic test data.
    contents |= {"~$a.xlsx": b"", "cut.xlsx": xlsx_bytes[:50]}
    files = [
        {
            "file_id": n,
            "sheet_name": "SCI",
            "file_path": f"living/SCI/{name}",
            "content": content,
        }
        for n, (name, content) in enumerate(contents.items())
    ]
    rows_df = scan_living_workbooks(spark, dataset(living_workbooks=files), out)
    assert to_multiset(
        rows_df.select("file_id", "row_no", "material_id")
    ) == to_multiset([(0, 2, 1), (1, 2, 1)])
    assert values(stored(spark, out, "reports/skipped_living_files"), "file_id") == [
        2,
        3,
    ]
    assert values(stored(spark, out, "reports/skipped_files"), "file_id") == [4]
