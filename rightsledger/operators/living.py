"""Operators for living sheets: user-edited sheets to which jobs only append missing items.

All sheets share one table with a ``sheet_name`` column, so a single join covers every faculty.
Missing items are determined per sheet, so an item that changes faculty appears on both sheets.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    xxhash64,
)

from rightsledger.functions.text import to_struct
from rightsledger.functions.workflow import faculty_bucket
from rightsledger.operators.changes import new_items
from rightsledger.operators.columns import (
    init_workflow,
    union_by_name,
    add_date_columns,
    add_missing_columns,
)
from rightsledger.operators.exports import ROW_ORDER, drop_null_keys
from rightsledger.operators.keyed import anti_join, first_per_key, last_per_key, lookup
from rightsledger.schema import (
    CENTRAL_SHEET,
    EDITABLE_COLUMNS,
    KEY,
    NO_REMARKS,
    NOT_CHECKED,
)

SHEET_KEY = ("sheet_name", KEY)
ENTERED_COLUMNS = (*EDITABLE_COLUMNS, "workflow_remarks", "sheet_name", "row_id")


def filter_central_rows(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.filter(col("sheet_name") == CENTRAL_SHEET)


def filter_faculty_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.filter(col("sheet_name") != CENTRAL_SHEET)


def fan_out_to_sheets(items: DataFrame) -> DataFrame:
    """Explode each item into one row per target ``sheet_name``: central and the item's faculty."""
    sheet_names = array_distinct(array(lit(CENTRAL_SHEET), faculty_bucket("faculty")))
    return items.withColumn("sheet_name", explode(sheet_names))


def central_additions(
    sheet_rows: DataFrame, items: DataFrame, run_date: date | Column
) -> DataFrame:
    """Return the rows to append to the central sheet from an export's items."""
    new_rows = new_items(items.drop(*ROW_ORDER), filter_central_rows(sheet_rows))
    new_rows = init_workflow(new_rows, NOT_CHECKED).withColumn(
        "sheet_name", lit(CENTRAL_SHEET)
    )
    return add_date_columns(new_rows, added_to_sheet_on=run_date)


def faculty_additions(sheet_rows: DataFrame, run_date: date | Column) -> DataFrame:
    """Return the rows to append to the faculty sheets from the central sheet.

    Rows are routed by the central sheet's ``faculty``, so that corrections made there take effect.
    """
    latest = last_per_key(
        drop_null_keys(filter_central_rows(sheet_rows)), [KEY], "row_id"
    ).drop("row_id")
    # An item is on only a few sheets. Joining on the item key alone reuses the partitioning.
    sheets_by_item = sheet_rows.groupBy(KEY).agg(
        collect_set("sheet_name").alias("_sheets")
    )
    new_rows = (
        latest.withColumn("sheet_name", faculty_bucket("faculty"))
        .join(sheets_by_item, KEY)
        .filter("NOT array_contains(_sheets, sheet_name)")
        .drop("_sheets")
    )
    return add_date_columns(
        init_workflow(new_rows, NOT_CHECKED, NO_REMARKS), added_to_sheet_on=run_date
    )


def archive_additions(
    sheet_rows: DataFrame, archive: DataFrame, run_date: date
) -> DataFrame:
    """Return the earliest row in the first-seen archive for each item missing from a sheet."""
    archive = archive.drop("export_id")
    new_rows = anti_join(
        fan_out_to_sheets(drop_null_keys(archive)), sheet_rows, SHEET_KEY
    )
    stable_tie_break = xxhash64(to_struct(archive.columns))
    earliest = first_per_key(new_rows, SHEET_KEY, "retrieved_on", stable_tie_break)
    return add_date_columns(earliest, added_to_sheet_on=run_date)


def count_updates(sheet_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Count the existing rows, incoming items and new items for each sheet."""
    tagged = union_by_name(
        sheet_rows.selectExpr(*SHEET_KEY, "1 AS existing", "0 AS incoming"),
        fan_out_to_sheets(items).selectExpr(
            *SHEET_KEY, "0 AS existing", "1 AS incoming"
        ),
    )
    item_counts = tagged.groupBy(*SHEET_KEY).agg(
        F.sum("existing").alias("existing"), F.sum("incoming").alias("incoming")
    )
    return item_counts.groupBy("sheet_name").agg(
        F.sum("existing").alias("existing_rows"),
        F.sum("incoming").alias("incoming_items"),
        count_if(col("existing") == 0).alias("new_items"),
    )


def get_latest_entries(sheet_rows: DataFrame) -> DataFrame:
    """Return each item's last faculty sheet row, falling back to its last central sheet row."""
    return last_per_key(
        drop_null_keys(sheet_rows), [KEY], col("sheet_name") != CENTRAL_SHEET, "row_id"
    )


def overlay_entries(archive: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Overwrite archive values with each item's latest sheet entry verbatim, including nulls."""
    entries = get_latest_entries(sheet_rows).select(
        KEY, to_struct(ENTERED_COLUMNS).alias("_entry")
    )
    archive = add_missing_columns(archive, sheet_rows.select(*ENTERED_COLUMNS))
    overrides = {
        name: expr(f"if(_entry IS NULL, {name}, _entry.{name})")
        for name in ENTERED_COLUMNS
    }
    return lookup(archive, entries, [KEY]).withColumns(overrides).drop("_entry")
