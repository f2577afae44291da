"""Repair recoverable errors in malformed review sheets before their rows are rejected."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from rightsledger.functions.text import null_if_empty
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.keyed import last_per_key, lookup
from rightsledger.operators.repair import (
    FINDING_FIELDS,
    validate_headers,
    build_item_lookup,
    repair_rows,
    restore_columns,
)
from rightsledger.operators.reviews import filter_answers
from rightsledger.plans.imports import send_upstream
from rightsledger.runtime import run_concurrently, scratch, get_default_run_date
from rightsledger.schema import ALL_ITEMS_TREE, ENTRY_COLUMNS, FACULTY_TREE, KEY
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset
from rightsledger.sources.decode import (
    PERMISSIVE_ENTRY_LAYOUT,
    decode,
    get_file_outcomes,
)


def repair_damaged_sheets(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Repair renamed headers and mistyped statuses, classifications and IDs.

    Checks the raw workbooks and the loaded sheets, and returns one row per finding with its
    origin in the ``source`` column. A finding is ``repaired`` or ``rejected``, and its ``row_no``
    is null if it applies to a header or a whole file. Rows that are usable after repair are
    written to the ``repaired_rows`` table, and the rest to ``unrepaired_rows``.
    """
    return _repair_sheets(open_dataset(spark, source), Workspace(spark, output_dir))


def import_repaired_answers(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    imports_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Repair all returned sheets and workbooks, and send each item's top-ranked answer upstream.

    Faculty sheets and workbooks take precedence over the all-items sheet. Ties are broken by the
    latest save time, then by preferring loaded sheets to raw workbooks. The ``repaired`` column
    indicates whether a cell or header had to be fixed.
    """
    dataset = open_dataset(spark, source)
    workspace = Workspace(spark, output_dir, imports=imports_dir)
    findings = _repair_sheets(dataset, workspace)
    file_key = ["source", "file_id"]
    repaired_files = (
        findings.filter("row_no IS NULL")
        .selectExpr(*file_key, "true AS is_mended")
        .distinct()
    )
    rows = workspace.table("repaired_rows").read()
    answers = filter_answers(
        rows.filter(col("tree").isin(FACULTY_TREE, ALL_ITEMS_TREE))
    )
    is_loaded = col("source") == "sheet"
    precedence = [col("tree") == FACULTY_TREE, "modified_at", is_loaded]
    top_answers = last_per_key(
        answers, [KEY], *precedence, when(~is_loaded, col("file_id")), "row_no"
    )
    top_answers = lookup(top_answers, repaired_files, file_key).withColumns(
        {
            "repaired": expr("size(findings) > 0 OR is_mended IS TRUE"),
            "source": when(is_loaded, "sheet_rows").otherwise("review_workbooks"),
            "line": col("row_no"),
        }
    )
    top_answers = top_answers.select(
        *ENTRY_COLUMNS, *file_key, "line", "modified_at", "repaired"
    )
    sent_answers = send_upstream(
        top_answers, dataset, workspace, lit(run_date or get_default_run_date())
    )
    text_columns = [
        null_if_empty(name).alias(name) for name in ("scope", "remarks", "title")
    ]
    return sent_answers.select(
        KEY,
        "manual_classification",
        *text_columns,
        *file_key,
        col("line").alias("row_no"),
        "repaired",
    )


def _repair_sheets(dataset: Dataset, workspace: Workspace) -> DataFrame:
    """Write usable and unusable rows separately, report skipped files, and return all findings."""
    spark = dataset.spark
    row_key = ("source", "file_id", "row_no")
    with scratch(spark) as materialize:
        decoded, item_lookup = run_concurrently(
            spark,
            lambda: materialize(
                decode(dataset["review_workbooks"], PERMISSIVE_ENTRY_LAYOUT)
            ),
            lambda: materialize(
                build_item_lookup(dataset["export_rows"], dataset.stored("current"))
            ),
        )
        files = get_file_outcomes(decoded)
        headers = materialize(validate_headers(files.filter("headers IS NOT NULL")))
        unreadable_files = files.filter("headers IS NULL").selectExpr(
            "file_id", "'rejected' AS outcome", "outcome AS method"
        )
        workbook_rows = restore_columns(
            decoded.filter("outcome IS NULL"), headers
        ).selectExpr(
            "'workbook' AS source",
            "file_id",
            "row_no",
            "modified_at",
            f"'{FACULTY_TREE}' AS tree",
            "id_text",
            *ENTRY_COLUMNS,
        )
        sheet_rows = dataset.saved_rows().selectExpr(
            "'sheet' AS source",
            "sheet_id AS file_id",
            "row_id AS row_no",
            "modified_at",
            "tree",
            f"string({KEY}) AS id_text",
            *ENTRY_COLUMNS,
        )
        rows = repair_rows(
            union_by_name(sheet_rows, workbook_rows), item_lookup, materialize
        )
        rows = workspace.store_split(
            rows, col("is_usable"), "repaired_rows", "unrepaired_rows"
        )
        findings = union_by_name(
            rows.selectExpr(*row_key, "inline(findings)"),
            union_by_name(headers, unreadable_files).selectExpr(
                "'workbook' AS source", "*"
            ),
        )
        rejections = union_by_name(headers, unreadable_files).filter(
            "outcome = 'rejected'"
        )
        rejections = rejections.selectExpr("file_id", "method AS reason", "column_name")
        paths = files.select("file_id", "file_path")
        workspace.report("skipped_files", paths.join(rejections, "file_id"))
        return workspace.report("repairs", findings.select(*row_key, *FINDING_FIELDS))
