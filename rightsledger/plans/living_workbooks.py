"""Read and write the living sheets as user-editable workbooks.

Each sheet is a folder of workbooks. New rows are written to a new workbook and existing files
are never rewritten, so no edits are lost, even if a file is open during the update.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    left,
    lit,
    map_from_entries,
    md5,
    struct,
)

from rightsledger.functions.text import quoted
from rightsledger.operators.columns import sheet_columns, union_by_name
from rightsledger.operators.keyed import first_per_key, lookup
from rightsledger.operators.living import (
    archive_additions,
    central_additions,
    faculty_additions,
)
from rightsledger.operators.routing import map_faculty
from rightsledger.plans.drop_folders import scan_files
from rightsledger.plans.living_sheets import REFRESH_LIVING_SHEETS_SQL
from rightsledger.runtime import get_default_run_date
from rightsledger.schema import KEY, LIVING_TYPES
from rightsledger.sinks.tables import Table
from rightsledger.sinks.workbooks import Destination, build_plain_sheets
from rightsledger.sinks.workspace import Workspace
from rightsledger.sinks.xlsx import MAX_CELL_CHARACTERS
from rightsledger.sources.dataset import Source, open_dataset
from rightsledger.sources.folders import (
    LIVING_WORKBOOK_LAYOUT,
    is_living_data_file,
    list_living_files,
    read_living_workbooks,
)


def refresh_living_workbooks(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    living_dir: str | None = None,
    run_date: date | None = None,
    from_archive: bool = False,
) -> DataFrame:
    """Write the latest export's new items to ``living_dir`` and count the rows written per sheet.

    With ``from_archive``, new items come from the archive instead. If no workbooks exist yet, the
    source's living sheets are written too. Backups and other skipped files are reported.
    """
    run_date = run_date or get_default_run_date()
    dataset = open_dataset(spark, source)
    workspace = Workspace(spark, output_dir, living=living_dir)
    folder = workspace.path("living")
    files = list_living_files(spark, folder)
    workspace.report("skipped_living_files", files.filter(~is_living_data_file()))
    if files.filter(is_living_data_file()).isEmpty():
        living_rows = seed_rows = dataset["living_rows"]
    else:
        living_rows = _restore_truncated_cells(
            read_living_workbooks(files), workspace.table("reports/cut_cells/living")
        )
        seed_rows = living_rows.limit(0)

    if from_archive:
        new_rows = archive_additions(living_rows, dataset.stored("archive"), run_date)
    else:
        workspace.quarantine_rejects(dataset.newest_rows())
        items = map_faculty(dataset.newest_items(), dataset["department_map"])
        new_central_rows = central_additions(living_rows, items, run_date)
        new_rows = union_by_name(
            new_central_rows,
            faculty_additions(union_by_name(living_rows, new_central_rows), run_date),
        )

    rows = workspace.store("living_additions", union_by_name(seed_rows, new_rows))
    sheet_name = col("sheet_name")
    destination = Destination(folder, sheet_name, lit(run_date), [sheet_name])
    sheets = build_plain_sheets(sheet_columns(rows.drop("sheet_name")))
    written_files = workspace.deliver("living", rows, sheets, destination)
    return written_files.groupBy(col("owner").alias("sheet_name")).agg(
        F.sum("row_count").alias("rows_written")
    )


def scan_living_workbooks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Read all living workbooks into one typed table and report files that yield no rows."""
    files = open_dataset(spark, source)["living_workbooks"]
    workspace = Workspace(spark, output_dir)
    workspace.report(
        "skipped_living_files", files.filter(~is_living_data_file()).drop("content")
    )
    rows = scan_files(
        files.filter(is_living_data_file()),
        LIVING_WORKBOOK_LAYOUT.only(*LIVING_TYPES),
        workspace,
    )
    return rows.select("sheet_name", "file_id", "row_no", *LIVING_TYPES)


def _restore_truncated_cells(
    living_rows: DataFrame, truncation_report: Table
) -> DataFrame:
    """Restore the full text of cells that were truncated by an earlier run and not edited since.

    If a restored row is copied to another sheet, the cell is truncated and reported again.
    """
    if not truncation_report.exists():
        return living_rows

    def build_cell_key(column_name: Column, text: Column) -> Column:
        return concat(column_name, md5(left(text, lit(MAX_CELL_CHARACTERS))))

    cells = union_by_name(
        *map(truncation_report.written_by, truncation_report.versions())
    )
    cells = cells.withColumn("cell", build_cell_key(col("column_name"), col("text")))
    full_text_lookup = (
        first_per_key(cells, [KEY, "cell"], "text")
        .groupBy(KEY)
        .agg(map_from_entries(collect_list(struct("cell", "text"))).alias("_whole"))
    )
    restored_columns = {}
    for column_name, dtype in living_rows.dtypes:
        if dtype == "string":
            text = col(quoted(column_name))
            full_text = col("_whole")[build_cell_key(lit(column_name), text)]
            restored_columns[column_name] = coalesce(full_text, text)
    return (
        lookup(living_rows, full_text_lookup, [KEY])
        .withColumns(restored_columns)
        .drop("_whole")
    )


REFRESH_LIVING_WORKBOOKS_SQL = f"""
SELECT sheet_name, count(*) AS rows_written FROM ({REFRESH_LIVING_SHEETS_SQL}) GROUP BY sheet_name
"""
