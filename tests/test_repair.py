"""Test that repairs fix unambiguous errors and reject the rest. All invalid data is synthetic."""

import random

from rightsledger.operators.repair import (
    DESCRIPTION_COLUMNS,
    build_item_lookup,
    repair_ids,
)
from rightsledger.operators.reviews import check_rows
from rightsledger.plans.repairs import import_repaired_answers, repair_damaged_sheets
from rightsledger.schema import ENTRY_COLUMNS
from rightsledger.sinks.workspace import Workspace
from tests.raw_files import workbook
from tests.support import (
    to_multiset,
    noon,
    measure_shuffle_bytes,
    read_table_rows,
    collect_tuples,
    values,
    list_visible_files,
    build_weekly_exports,
)

ITEMS = [
    {"material_id": key, "url": url, "title": title, "owner": "o", "course_name": "c"}
    for key, url, title in [
        (10, "u10", "A"),
        (11, "u11", "B"),
        (12, "u", "C"),
        (13, "u", "C"),
    ]
]
VALID_ROW = ITEMS[0] | {
    "workflow_status": "Done",
    "manual_classification": "open access",
}

# Overrides applied to a valid row, and the expected finding: (column, new value, method).
REPAIR_CASES = [
    ({}, None),
    ({"workflow_status": "DONE\xa0"}, ("workflow_status", "Done", "spelling")),
    ({"workflow_status": "Klaar"}, ("workflow_status", "Done", "spelling")),
    ({"workflow_status": "in progres"}, ("workflow_status", "InProgress", "spelling")),
    ({"workflow_status": "None"}, ("workflow_status", None, "unknown_status")),
    ({"workflow_status": "Done?"}, ("workflow_status", None, "unknown_status")),
    ({"workflow_status": None}, ("workflow_status", None, "unknown_status")),
    (
        {"workflow_status": "", "manual_classification": None},
        ("workflow_status", "ToDo", "default"),
    ),
    (
        {"manual_classification": "Lange overnam"},
        ("manual_classification", "lange overname", "spelling"),
    ),
    (
        {"manual_classification": "eigen materiaal"},
        ("manual_classification", None, "unknown_class"),
    ),
    (
        {"manual_classification": "open access?"},
        ("manual_classification", None, "unknown_class"),
    ),
    (
        {"manual_classification": "no open access"},
        ("manual_classification", None, "unknown_class"),
    ),
    ({"manual_classification": " "}, ("manual_classification", None, "missing_class")),
    ({"material_id": None}, ("material_id", "10", "url")),
    ({"material_id": 99}, ("material_id", "10", "url")),
    ({"material_id": 11}, ("material_id", "10", "url")),
    ({"material_id": 11, "title": "B"}, None),
    (
        {"material_id": 99, "url": "of a vanished item"},
        ("material_id", "10", "description"),
    ),
    ({"material_id": None, "url": None}, ("material_id", "10", "description")),
    (
        {"material_id": None, "url": "u", "title": "C"},
        ("material_id", None, "no_matching_item"),
    ),
    ({"material_id": 999, "url": None}, ("material_id", "10", "description")),
    (
        {"material_id": 999, "url": None, "title": "?"},
        ("material_id", None, "no_matching_item"),
    ),
]


def test_repairs_only_unambiguous_values(spark, dataset, out):
    data_dir = dataset(
        **build_weekly_exports(ITEMS),
        sheet_files=[{"sheet_id": 1, "tree": "faculties"}],
        sheet_rows=[
            VALID_ROW | overrides | {"sheet_id": 1, "row_id": n}
            for n, (overrides, _) in enumerate(REPAIR_CASES)
        ],
    )
    findings_df = repair_damaged_sheets(spark, data_dir, out)
    assert to_multiset(
        findings_df.select("row_no", "column_name", "new_value", "method")
    ) == to_multiset(
        (row_no, *finding)
        for row_no, (_, finding) in enumerate(REPAIR_CASES)
        if finding
    )
    unrepaired_df = Workspace(spark, out).table("unrepaired_rows").read()
    rejected_df = findings_df.filter("outcome = 'rejected'")
    assert to_multiset(unrepaired_df.select("row_no")) == to_multiset(
        rejected_df.select("row_no")
    )


def test_rows_with_matching_url_and_id_are_shuffled_once(spark, dataset, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    # Use random remarks so that compression doesn't hide the shuffle size.
    remarks = [random.Random(n).randbytes(4_000).hex() for n in range(100)]
    rows = [VALID_ROW | {"remarks": text} for text in remarks] + [
        VALID_ROW | {"material_id": 99}
    ]
    data_dir = dataset(**build_weekly_exports(ITEMS), sheet_rows=rows)
    df = spark.read.parquet(f"{data_dir}/sheet_rows.parquet").selectExpr(
        "*", "'' AS id_text"
    )
    item_lookup = build_item_lookup(
        spark.read.parquet(f"{data_dir}/export_rows.parquet")
    )
    ids = []

    def collect_repaired_ids():
        ids.extend(row.material_id for row in repair_ids(df, item_lookup).collect())

    assert measure_shuffle_bytes(spark, collect_repaired_ids) < 2 * sum(
        map(len, remarks)
    )
    assert ids == [10] * len(rows)


def test_id_repair_handles_nulls_duplicates_and_shared_urls(spark, dataset, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    items = [
        *ITEMS,
        *ITEMS,
        ITEMS[2] | {"title": "D"},
        {"material_id": 14},
        {"url": "u10"},
    ]
    null_row = dict.fromkeys(["material_id", "url", *DESCRIPTION_COLUMNS])
    cases = [
        *[(ITEMS[0], 10), (ITEMS[0] | {"material_id": None}, 10)] * 2,
        (ITEMS[0] | {"title": None}, 10),
        (ITEMS[3], 13),
        (ITEMS[3] | {"title": "D"}, 12),
        (null_row | {"material_id": 14}, 14),
        (null_row | {"url": ""}, None),
        (null_row, None),
    ]
    rows = [row | {"row_id": n} for n, (row, _) in enumerate(cases)]
    data_dir = dataset(**build_weekly_exports(items), sheet_rows=rows)
    df = spark.read.parquet(f"{data_dir}/sheet_rows.parquet").selectExpr(
        "*", "'' AS id_text"
    )
    item_lookup = build_item_lookup(
        spark.read.parquet(f"{data_dir}/export_rows.parquet")
    )
    repaired_df = repair_ids(df, item_lookup)
    assert repaired_df.columns == [*df.columns, "id_finding"]
    assert to_multiset(repaired_df.select("row_id", "material_id")) == to_multiset(
        (n, expected_id) for n, (_, expected_id) in enumerate(cases)
    )
    assert repair_ids(df.limit(0), item_lookup).isEmpty()


def test_renamed_headers_are_matched_by_spelling_or_position(spark, dataset, out):
    def make_entry_xlsx(columns=ENTRY_COLUMNS, **renamed):
        rows = [
            [renamed.get(name, name) for name in columns],
            [VALID_ROW.get(name) for name in columns],
        ]
        return workbook({"Data entry": rows})

    reversed_columns = ENTRY_COLUMNS[::-1]
    contents = [
        make_entry_xlsx(
            reversed_columns,
            material_id="Material ID",
            manual_classification="manual clasification",
        ),
        make_entry_xlsx(workflow_status="progress"),
        make_entry_xlsx(reversed_columns, workflow_status="progress"),
        make_entry_xlsx((*ENTRY_COLUMNS, "scope")),
        make_entry_xlsx()[:-30],
    ]
    files = [
        {
            "file_id": file_id,
            "file_path": "a.xlsx",
            "modified_at": noon(1),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]
    data_dir = dataset(**build_weekly_exports(ITEMS), review_workbooks=files)
    findings_df = repair_damaged_sheets(spark, data_dir, out)
    assert to_multiset(
        findings_df.select("file_id", "old_value", "method")
    ) == to_multiset(
        [
            (0, "Material ID", "header_spelling"),
            (0, "manual clasification", "header_spelling"),
            (1, "progress", "header_position"),
            (2, None, "missing_header"),
            (3, None, "repeated_header"),
            (4, None, "unreadable"),
        ]
    )
    repaired_df = Workspace(spark, out).table("repaired_rows").read()
    assert (
        collect_tuples(repaired_df.select(*VALID_ROW))
        == [tuple(VALID_ROW.values())] * 2
    )


def test_recovers_correct_ids_and_preserves_row_count(spark, samples, out):
    # Sample URLs end with the item ID. The repair doesn't use this, so it serves as ground truth.
    data_dir = samples / "sf0.1"
    findings_df = repair_damaged_sheets(spark, data_dir, out)
    outcome_counts = dict(
        collect_tuples(
            findings_df.filter("column_name = 'material_id'").groupBy("outcome").count()
        )
    )
    assert outcome_counts["repaired"] > 20 * outcome_counts.get("rejected", 1)
    workspace = Workspace(spark, out)
    repaired_df, unrepaired_df = (
        workspace.table(n).read() for n in ("repaired_rows", "unrepaired_rows")
    )
    recovered_df = repaired_df.filter(
        "array_contains(findings.column_name, 'material_id')"
    )
    assert (
        recovered_df.filter("NOT endswith(url, concat('/', material_id))").count() == 0
    )
    sheet_rows_df = repaired_df.union(unrepaired_df).filter("source = 'sheet'")
    assert sheet_rows_df.count() == len(read_table_rows(data_dir, "sheet_rows"))


def test_repaired_answers_are_written_to_import_file(spark, dataset, out):
    headers = [
        name.capitalize() if name == "remarks" else name for name in ENTRY_COLUMNS
    ]
    xlsx_bytes = workbook(
        {
            "Data entry": [
                headers,
                [(VALID_ROW | ITEMS[1]).get(n) for n in ENTRY_COLUMNS],
            ]
        }
    )
    overrides = [{"material_id": 999, "workflow_status": "Klaar", "scope": ""}]
    overrides += [{"workflow_status": "?"}, ITEMS[2]]
    overrides += [ITEMS[1] | {"manual_classification": "lange overname"}]
    data_dir = dataset(
        **build_weekly_exports(ITEMS[:2]),
        stored_current=ITEMS[2:],
        sheet_files=[{"sheet_id": 1, "tree": "faculties", "modified_at": noon(1)}],
        sheet_rows=[
            VALID_ROW | row | {"sheet_id": 1, "row_id": n}
            for n, row in enumerate(overrides)
        ],
        review_workbooks=[
            {
                "file_id": 5,
                "file_path": "a.xlsx",
                "modified_at": noon(2),
                "content": xlsx_bytes,
            }
        ],
    )
    assert to_multiset(import_repaired_answers(spark, data_dir, out)) == to_multiset(
        [
            (10, "open access", None, None, "A", "sheet_rows", 1, 0, True),
            (11, "open access", None, None, "B", "review_workbooks", 5, 2, True),
            (12, "open access", None, None, "C", "sheet_rows", 1, 2, False),
        ]
    )
    assert list_visible_files(f"{out}/imports") == ["import_2025-01-16.xlsx"]


def test_repaired_edge_case_rows_are_valid_except_for_duplicate_keys(
    spark, awkward, out
):
    repair_damaged_sheets(spark, awkward, out)
    repaired_df = Workspace(spark, out).table("repaired_rows").read()
    validated_df = check_rows(repaired_df.withColumnRenamed("file_id", "sheet_id"))
    assert set(values(validated_df, "errors")) == {"", "duplicate_key"}
