"""Scan, validate and diff the raw workbooks returned by reviewers.

The source is a ``review_workbooks`` table or a directory tree of any depth:
``Folders(spark, faculties_dir=...)``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rightsledger.operators.changes import cell_differences
from rightsledger.operators.keyed import first_per_key
from rightsledger.plans.drop_folders import scan_files
from rightsledger.runtime import materialize
from rightsledger.schema import COMPLETE_SHEET, EDITABLE_COLUMNS, ITEM_COLUMNS, KEY
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Source, open_dataset
from rightsledger.sources.decode import (
    STRICT_ENTRY_LAYOUT,
    COMPLETE_SHEET_LAYOUT,
    decode,
    decode_sheets,
    get_file_outcomes,
    identified_rows,
)


def scan_sheet_tree(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the distinct rows issued for review, and report skipped files."""
    files = open_dataset(spark, source)["review_workbooks"]
    rows = scan_files(files, COMPLETE_SHEET_LAYOUT, Workspace(spark, output_dir))
    return rows.selectExpr(*ITEM_COLUMNS).distinct()


def validate_workbooks(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the structure of each workbook's entry sheet."""
    files = open_dataset(spark, source)["review_workbooks"]
    return get_file_outcomes(decode(files, STRICT_ENTRY_LAYOUT.only())).selectExpr(
        "file_id",
        "file_path",
        """CASE outcome WHEN 'bad_header' THEN 'bad_columns' WHEN 'loaded' THEN 'ok' ELSE outcome
           END AS verdict""",
        "if(data_rows IS NULL, NULL, detail) AS bad_columns",
        "data_rows",
    )


def workbook_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the edited cells by comparing each entry row with its item's original row."""
    files = open_dataset(spark, source)["review_workbooks"]
    layout = STRICT_ENTRY_LAYOUT.only(KEY, *EDITABLE_COLUMNS)
    join_keys = ("file_id", KEY)
    sheets = decode_sheets(
        files, [layout, replace(layout, sheet=COMPLETE_SHEET)], materialize
    )
    entry_rows, issued_rows = map(identified_rows, sheets)
    originals = first_per_key(issued_rows, join_keys, "row_no")
    # Entry rows can have duplicate keys, so they are passed first. This swaps old and new values.
    diffs = cell_differences(
        entry_rows, originals, EDITABLE_COLUMNS, join_keys, carry=["row_no"]
    )
    return diffs.selectExpr(
        "file_id",
        "row_no",
        "column_name",
        KEY,
        "new_value AS old_value",
        "old_value AS new_value",
    )
