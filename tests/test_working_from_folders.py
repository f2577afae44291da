"""End-to-end CLI tests that run weekly workflows against directories of raw files.

All files, including the corrupt ones, are synthetic test data.
"""

import json
import os
from datetime import UTC
from itertools import count

import pytest

from rightsledger.catalog import jobs
from rightsledger.cli import build_parser, main
from rightsledger.sinks.workspace import Workspace
from tests.raw_files import map_rows_by_header, read_workbook, workbook
from tests.support import (
    to_multiset,
    day,
    noon,
    stop_before_commit,
    values,
    list_visible_files,
)

HEADERS = [
    "Material ID",
    "Department",
    "Title",
    "Last change",
    "Manual classification",
    "Vol. No",
]


class FolderWorkflow:
    """Test harness that simulates user edits and scheduled job runs in the shared folders."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.runs = count()
        (root / "exports").mkdir()
        (root / "mapping.json").write_text(json.dumps({"Physics": "SCI", "Law": "LAW"}))

    def export(self, filename, content, taken):
        path = self.root / "exports" / filename
        path.write_bytes(content)
        os.utime(path, (noon(taken).replace(tzinfo=UTC).timestamp(),) * 2)

    def run(self, job, *options):
        result_path = self.root / f"result {next(self.runs)}"
        dir_names = ["exports", "faculties", "all-items", "living"]
        arguments = [
            f"--{dir_name}-dir={self.root / dir_name}" for dir_name in dir_names
        ]
        arguments += [
            f"--mapping-file={self.root / 'mapping.json'}",
            f"--save={result_path}",
        ]
        exit_code = main([job, *arguments, *options])
        return self.spark.read.parquet(str(result_path)) if exit_code == 0 else None

    def sheet(self, path, sheet_name):
        rows = read_workbook((self.root / path).read_bytes())[sheet_name]
        return [cells for _, cells in map_rows_by_header(rows)[1]]

    def edit(self, path, sheet, key, **updates):
        sheets = {}
        for name, raw_rows in read_workbook((self.root / path).read_bytes()).items():
            headers, rows = map_rows_by_header(raw_rows)
            for _, cells in rows:
                cells.update(
                    updates if name == sheet and cells["material_id"] == key else {}
                )
            sheets[name] = [
                headers,
                *([cells.get(h) for h in headers] for _, cells in rows),
            ]
        (self.root / path).write_bytes(workbook(sheets))


@pytest.fixture
def office(spark, tmp_path):
    workflow = FolderWorkflow(spark, tmp_path)
    rows = [[key, "Physics", f"Book {key}", day(1), None, "iv"] for key in (1, 2, 3)]
    workflow.export("first.xlsx", workbook({"Sheet1": [HEADERS, *rows]}), taken=7)
    return workflow


def add_second_export(workflow):
    lines = ["1,Physics,Book 1,2024-10-01,-,iv", "2,Physics,Draft,2024-10-01,-,iv"]
    lines += ["2,Physics,Book 2,2024-10-09,-,v", "4,Law,Book 4,NA,-,"]
    workflow.export(
        "second.csv", "\n".join([",".join(HEADERS), *lines]).encode(), taken=14
    )


def test_review_round_trip_distributes_items_and_imports_answers_over_two_weeks(office):
    assert values(office.run("review_round_trip", "--mode=read")) == [1, 2, 3]
    first_workbook_path = "faculties/SCI/SCI_2024-10-07.xlsx"
    assert office.sheet(first_workbook_path, "Complete data")[0]["vol._no"] == "iv"

    completed_review = {
        "workflow_status": "Done",
        "manual_classification": "open access",
    }
    office.edit(first_workbook_path, "Data entry", 1, **completed_review)
    office.edit(
        "all-items/all_items_2024-10-07.xlsx", "Complete data", 3, **completed_review
    )
    (office.root / "faculties/SCI/~$SCI_2024-10-07.xlsx").write_bytes(b"lock")
    add_second_export(office)

    options = [f"--imports-dir={office.root / 'imports'}", "--run-date=2024-10-15"]
    result_df = office.run("review_round_trip", *options)
    assert to_multiset(
        result_df.select("direction", "material_id", "source", "bucket", "title")
    ) == to_multiset(
        [
            ("import", 1, "faculties", None, "Book 1"),
            ("import", 3, "all_items", None, "Book 3"),
            ("review", 2, "export", "SCI", "Book 2"),
            ("review", 4, "export", "LAW", "Book 4"),
        ]
    )
    import_rows = office.sheet("imports/import_2024-10-15.xlsx", "Import")
    answers = {row["Material ID"]: row["Manual classification"] for row in import_rows}
    assert answers == {1: "open access", 3: "open access"}
    assert office.run("distribute_export").count() == 0
    assert office.run("distribute_export", "--no-only-changes").count() == 4
    assert values(office.run("workbook_edits"), "new_value") == ["Done", "open access"]


def test_imports_answers_from_single_sheet_with_nonstandard_name(office):
    headers = ["material_id", "workflow_status", "manual_classification"]
    rows = [headers, [9, "Done", "open access"]]
    (office.root / "all-items").mkdir()
    (office.root / "all-items/older.xlsx").write_bytes(workbook({"Sheet1": rows}))
    assert values(office.run("review_round_trip").filter("direction = 'import'")) == [9]


def test_interrupted_distribution_resumes_without_duplicates(office):
    output_option = f"--output-dir={office.root / 'state'}"
    with stop_before_commit("manifests/all_items"):
        office.run("distribute_export", output_option)
    assert office.run("distribute_export", output_option).count() == 0
    assert list_visible_files(office.root / "faculties") == ["SCI/SCI_2024-10-07.xlsx"]
    assert (
        len(office.sheet("all-items/all_items_2024-10-07.xlsx", "Complete data")) == 3
    )


def test_refresh_living_workbooks_adds_rows_and_preserves_edits(office):
    office.run("refresh_living_workbooks", "--run-date=2024-10-08")
    edited_path = "living/SCI/SCI_2024-10-08.xlsx"
    office.edit(edited_path, "Complete data", 2, workflow_status="Done")
    content = (office.root / edited_path).read_bytes()
    add_second_export(office)

    row_counts_df = office.run("refresh_living_workbooks", "--run-date=2024-10-15")
    assert to_multiset(row_counts_df) == to_multiset([("all", 1), ("LAW", 1)])
    assert office.run("refresh_living_workbooks").count() == 0
    assert len(list_visible_files(office.root / "living")) == 4
    assert (office.root / edited_path).read_bytes() == content
    progress_df = office.run("progress_overview").filter("grain = 'status'")
    assert to_multiset(
        progress_df.select("sheet_name", "workflow_status", "items")
    ) == to_multiset([("SCI", "ToDo", 2), ("SCI", "Done", 1), ("LAW", "ToDo", 1)])


def test_archive_built_from_raw_exports_is_searchable(office):
    add_second_export(office)
    state_dir = office.root / "state"
    assert office.run("archive_and_publish", f"--output-dir={state_dir}").count() == 8
    query = json.dumps(["item_history", {"material_id": 2}])
    matches_df = office.run(
        "search_archive", f"--state-dir={state_dir}", "--searches", query
    )
    assert values(matches_df, "retrieved_on") == [day(7), day(14)]
    row_counts_df = office.run(
        "refresh_living_workbooks", f"--state-dir={state_dir}", "--from-archive"
    )
    assert to_multiset(row_counts_df) == to_multiset(
        [("all", 4), ("SCI", 3), ("LAW", 1)]
    )


def test_faculty_correction_in_central_workbook_propagates_full_row(office):
    headers = ["material_id", "faculty", "vol._no"]
    central_workbook = workbook(
        {"Sheet1": [headers, [1, "LAW", "ix"], [2, "SCI"], [3, "R/D"]]}
    )
    (office.root / "living").mkdir()
    (office.root / "living/all.xlsx").write_bytes(central_workbook)
    (office.root / "living/all_backup_2024-10-01.xlsx").write_bytes(b"never opened")
    row_counts_df = office.run("refresh_living_workbooks", "--run-date=2024-10-08")
    assert to_multiset(row_counts_df) == to_multiset(
        [("LAW", 1), ("SCI", 1), ("R/D", 1)]
    )
    assert office.run("refresh_living_workbooks").count() == 0
    assert (
        office.sheet("living/LAW/LAW_2024-10-08.xlsx", "Complete data")[0]["vol._no"]
        == "ix"
    )


def test_overwritten_export_file_is_ingested_as_new_export(office, settings):
    output_option = f"--output-dir={office.root / 'state'}"
    office.run("ingest_export", output_option)
    office.export("first.xlsx", workbook({"Sheet1": [HEADERS, [4]]}), taken=14)
    office.export("too large to open.xlsx", b"x" * 20_000, taken=1)
    settings({"spark.sql.sources.binaryFile.maxLength": "10000"})
    tables_df = office.run("ingest_export", output_option)
    assert values(tables_df.filter("table_name = 'current'")) == [1, 2, 3, 4]


def test_corrupt_export_fails_job_only_when_required(office, capsys):
    office.export("old.xlsx", b"not a workbook", taken=1)
    assert office.run("latest_export").count() == 3
    office.export("new.xlsx", b"not a workbook", taken=20)
    assert office.run("distribute_export") is None
    assert "new.xlsx: unreadable" in capsys.readouterr().err
    assert not (office.root / "faculties").exists()


@pytest.mark.parametrize("name", ["new.xlsx", "new.csv"])
def test_zero_byte_latest_export_fails_job(office, capsys, name):
    office.export(name, b"", taken=20)
    assert office.run("latest_export") is None
    assert f"{name}: unreadable" in capsys.readouterr().err


def test_raw_exports_stream_in_order_with_stable_ids(office):
    state_dir = office.root / "state"
    for week in range(1, 6):
        text = (
            f"{','.join(HEADERS)}\n1,Physics,Book 1,2024-10-0{week + 1},-,iv\nNA,,,,,\n"
        )
        office.export(f"{9 - week}.csv", text.encode(), taken=7 + week)
        if week in (3, 5):
            events_df = office.run("stream_change_feed", f"--output-dir={state_dir}")
    assert values(events_df, "new_value") == [
        str(day(number)) for number in range(2, 7)
    ]
    assert not (state_dir / "late_rows/table_version=1").exists()

    def collect_row_keys(job):
        return set(
            to_multiset(office.run(job).select("export_id", "row_id", "material_id"))
        )

    assert collect_row_keys("latest_export") < collect_row_keys("prepare_export")


def test_truncated_cell_is_reported_again_when_propagated(office):
    state_dir = office.root / "state"
    office.export("long.csv", f"Material ID,Title\n1,{'x' * 40_000}".encode(), taken=8)
    office.run(
        "refresh_living_workbooks", "--run-date=2024-10-08", f"--output-dir={state_dir}"
    )
    office.edit("living/all/all_2024-10-08.xlsx", "Complete data", 1, faculty="LAW")
    assert to_multiset(
        office.run("refresh_living_workbooks", f"--output-dir={state_dir}")
    ) == to_multiset([("LAW", 1)])
    report_df = (
        Workspace(office.spark, state_dir).table("reports/cut_cells/living").read()
    )
    assert values(report_df, "length") == [40_000]


def test_every_job_has_cli_subcommand():
    parser = build_parser()
    for name, job in jobs().items():
        assert parser.parse_args([name]).run is job.run
    args = parser.parse_args(
        ["state_as_of", "--audit-dates", "2024-10-01", "2024-10-02"]
    )
    assert args.audit_dates == [day(1), day(2)]
