"""Compare the file-parsing jobs with a per-file reference implementation in plain Python."""

from collections import Counter, defaultdict

import pytest

from rightsledger.plans import drop_folders, returned_workbooks
from rightsledger.schema import (
    EDITABLE_COLUMNS,
    ENTRY_COLUMNS,
    EXPORT_TYPES,
    ITEM_TYPES,
    REVIEW_CLASSES,
)
from rightsledger.sinks.workspace import Workspace
from rightsledger.streaming.drop_folder import stream_drop_folder
from tests.raw_files import (
    map_rows_by_header,
    read_csv,
    read_workbook,
    parse_strict_id,
    cast_value,
)
from tests.support import to_multiset, stop_before_commit, read_table_rows, values


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, samples, awkward):
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


@pytest.fixture(scope="module")
def dropped(folder):
    """Return each drop folder file with its parse ``outcome``, raw ``headers`` and data ``rows``."""
    files = read_table_rows(folder, "drop_files")
    for file in files:
        file.update(is_csv=file["file_path"].endswith(".csv"), headers={}, rows=[])
        if file["is_csv"]:
            raw_rows = read_csv(file["content"])
        elif file["file_path"].endswith(".xlsx"):
            raw_rows = next(iter((read_workbook(file["content"]) or {}).values()), None)
        else:
            file["outcome"] = "unsupported"
            continue
        if not raw_rows:
            file["outcome"] = "unreadable"
            continue
        columns, rows = map_rows_by_header(raw_rows, normalised)
        file["headers"] = raw_rows[0][1]
        if "material_id" not in columns or len(set(columns)) < len(columns):
            file["outcome"] = "bad_header"
        else:
            file.update(outcome="loaded" if rows else "empty", rows=rows)
    return files


@pytest.fixture(scope="module")
def returned(folder):
    files = read_table_rows(folder, "review_workbooks")
    return [file | {"sheets": read_workbook(file["content"])} for file in files]


def normalised(header):
    return "".join(
        {" ": "_", "#": "count_", "*": "x"}.get(c, c) for c in header
    ).lower()


def read_entry_rows(file, sheet_name):
    columns, rows = map_rows_by_header((file["sheets"] or {}).get(sheet_name, []))
    has_valid_header = all(columns.count(name) == 1 for name in ENTRY_COLUMNS)
    return [
        (row_no, cells)
        for row_no, cells in rows
        if has_valid_header and parse_strict_id(cells) is not None
    ]


def texts(cells, *columns, from_csv=False):
    return [cast_value(cells.get(name), "string", from_csv) for name in columns]


@pytest.mark.parametrize("is_csv", [True, False], ids=["scan_csv", "scan_workbooks"])
def test_scans_parse_rows_and_report_skipped_files(spark, folder, dropped, out, is_csv):
    files = [
        f for f in dropped if f["is_csv"] == is_csv and f["outcome"] != "unsupported"
    ]
    expected = [
        (
            f["file_id"],
            row_no,
            *(cast_value(cells.get(n), t, is_csv) for n, t in EXPORT_TYPES.items()),
        )
        for f in files
        for row_no, cells in f["rows"]
    ]
    scan = drop_folders.scan_csv if is_csv else drop_folders.scan_workbooks
    assert to_multiset(scan(spark, folder, out)) == to_multiset(expected)
    skipped_df = Workspace(spark, out).table("reports/skipped_files").read()
    assert to_multiset(skipped_df.select("file_id", "outcome")) == to_multiset(
        (f["file_id"], f["outcome"]) for f in files if f["outcome"] != "loaded"
    )


def test_normalize_columns(spark, folder, dropped):
    expected = []
    for file in dropped:
        counts = Counter(map(normalised, file["headers"].values()))
        for index, header in file["headers"].items():
            if name := normalised(header):
                schema_status = "known" if name in EXPORT_TYPES else "unknown"
                finding = "collision" if counts[name] > 1 else schema_status
                expected.append((file["file_id"], index + 1, header, name, finding))
    assert to_multiset(drop_folders.normalize_columns(spark, folder)) == to_multiset(
        expected
    )


def test_ingest_drop_folder_loads_rows_exactly_once_after_restart(
    spark, folder, dropped, out
):
    mapped_departments = {
        entry["department"] for entry in read_table_rows(folder, "department_map")
    }
    expected = []
    for file in dropped:
        valid_rows = [
            cells for _, cells in file["rows"] if parse_strict_id(cells) is not None
        ]
        departments = [
            cast_value(c.get("department"), "string", file["is_csv"])
            for c in valid_rows
        ]
        expected.append(
            (
                file["file_id"],
                file["outcome"],
                file["created_at"].date(),
                len(valid_rows),
            )
            + (
                len(file["rows"]) - len(valid_rows),
                sum(d not in mapped_departments for d in departments),
            )
        )
    with stop_before_commit("quarantine/dropped_files"):
        drop_folders.ingest_drop_folder(spark, folder, out)
    assert to_multiset(
        drop_folders.ingest_drop_folder(spark, folder, out)
    ) == to_multiset(expected)

    workspace = Workspace(spark, out)
    items_df = workspace.table("dropped_items").read()
    assert items_df.count() == sum(row[3] for row in expected)
    assert items_df.filter("other_columns['vol._no'] IS NOT NULL").count() > 0
    assert values(items_df.select("workflow_status").distinct(), "workflow_status") == [
        "ToDo"
    ]
    assert workspace.table("quarantine/dropped_rows").read().count() == sum(
        r[4] for r in expected
    )
    assert values(
        workspace.table("quarantine/dropped_files").read(), "file_id"
    ) == sorted(row[0] for row in expected if row[1] != "loaded")


def test_stream_drop_folder_keeps_latest_rows_after_restart(
    spark, folder, dropped, out
):
    latest_by_key = {}
    file_ids_by_key = defaultdict(set)
    for file in sorted(dropped, key=lambda file: (file["created_at"], file["file_id"])):
        for _, cells in file["rows"]:
            if (key := parse_strict_id(cells)) is not None:
                fields = texts(
                    cells, "title", "classification", "status", from_csv=file["is_csv"]
                )
                latest_by_key[key] = (
                    key,
                    file["file_id"],
                    file["created_at"].date(),
                    *fields,
                )
                file_ids_by_key[key].add(file["file_id"])
    with stop_before_commit("quarantine/streamed_files", after_commits=1):
        stream_drop_folder(spark, folder, out)
    assert to_multiset(stream_drop_folder(spark, folder, out)) == to_multiset(
        (*row, len(file_ids_by_key[key])) for key, row in latest_by_key.items()
    )


def test_scan_sheet_tree(spark, folder, returned):
    expected = set()
    for file in returned:
        columns, rows = map_rows_by_header(
            (file["sheets"] or {}).get("Complete data", [])
        )
        if len(set(columns)) == len(columns):
            expected |= {
                tuple(cast_value(c.get(n), t) for n, t in ITEM_TYPES.items())
                for _, c in rows
            }
    assert to_multiset(
        returned_workbooks.scan_sheet_tree(spark, folder)
    ) == to_multiset(expected)


def test_validate_workbooks(spark, folder, returned):
    def validate_sheets(sheets):
        if sheets is None or "Data entry" not in sheets:
            return "unreadable" if sheets is None else "missing_sheet", None, None
        columns, rows = map_rows_by_header(sheets["Data entry"])
        bad_columns = ",".join(
            name for name in ENTRY_COLUMNS if columns.count(name) != 1
        )
        return (
            "bad_columns" if bad_columns else "ok" if rows else "empty",
            bad_columns,
            len(rows),
        )

    assert to_multiset(
        returned_workbooks.validate_workbooks(spark, folder)
    ) == to_multiset(
        (file["file_id"], file["file_path"], *validate_sheets(file["sheets"]))
        for file in returned
    )


def test_workbook_edits(spark, folder, returned):
    expected = []
    for file in returned:
        first_row_by_key = {
            parse_strict_id(c): c
            for _, c in reversed(read_entry_rows(file, "Complete data"))
        }
        for row_no, cells in read_entry_rows(file, "Data entry"):
            key = parse_strict_id(cells)
            for name in EDITABLE_COLUMNS if key in first_row_by_key else ():
                old, new = texts(first_row_by_key[key], name) + texts(cells, name)
                if old != new:
                    expected.append((file["file_id"], row_no, name, key, old, new))
    assert expected
    assert to_multiset(returned_workbooks.workbook_edits(spark, folder)) == to_multiset(
        expected
    )
