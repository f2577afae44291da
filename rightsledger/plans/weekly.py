"""The weekly job: send completed reviews upstream and distribute new work to the faculties."""

from datetime import date
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from rightsledger.operators.columns import union_by_name
from rightsledger.plans import common_sql as sql
from rightsledger.plans.distribution import resume_pending_distribution, hand_out
from rightsledger.plans.imports import read_back
from rightsledger.runtime import run_concurrently, get_default_run_date
from rightsledger.schema import ALL_ITEMS_TREE, FACULTY_TREE, KEY
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Source, open_dataset

Mode = Literal["read", "export", "both"]


def review_round_trip(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    faculties_dir: str | None = None,
    all_items_dir: str | None = None,
    imports_dir: str | None = None,
    mode: Mode = "both",
    only_changes: bool = True,
    run_date: date | None = None,
) -> DataFrame:
    """Collect completed reviews, distribute new work and return the rows labelled by direction.

    Mode ``read`` only reads and distributes the latest export. Mode ``export`` only exports the
    faculties' reviews for upstream. Mode ``both`` runs both steps and also collects reviews from
    the all-items sheets.
    """
    run_date = run_date or get_default_run_date()
    if mode not in get_args(Mode):
        raise ValueError(
            f"Unknown mode {mode!r}; choose from {', '.join(get_args(Mode))}."
        )
    dataset = open_dataset(spark, source)
    workspace = Workspace(
        spark,
        output_dir,
        faculties=faculties_dir,
        all_items=all_items_dir,
        imports=imports_dir,
    )
    detail_columns = ("manual_classification", "title", "last_change")

    def export_reviews() -> DataFrame:
        trees = (FACULTY_TREE, ALL_ITEMS_TREE) if mode == "both" else (FACULTY_TREE,)
        return read_back(dataset, workspace, run_date, *trees).selectExpr(
            "'import' AS direction",
            KEY,
            "tree AS source",
            "string(NULL) AS bucket",
            *detail_columns,
        )

    def distribute_items() -> DataFrame:
        distributed_df, _ = hand_out(dataset, workspace, only_changes)
        return distributed_df.selectExpr(
            "'review' AS direction",
            KEY,
            "'export' AS source",
            "bucket",
            *detail_columns,
        )

    if mode == "export":
        return export_reviews()
    dataset.newest_export()  # Fail before writing anything if there is no export.
    resume_pending_distribution(workspace)
    if mode == "read":
        return distribute_items()
    # Resolve the input file list now, so workbooks written by this run aren't read back.
    dataset.saved_rows()
    return union_by_name(*run_concurrently(spark, export_reviews, distribute_items))


REVIEW_ROUND_TRIP_SQL = f"""
WITH {sql.DELTA_CTES}
SELECT 'import' AS direction, material_id, tree AS source, NULL AS bucket, manual_classification,
       title, last_change
FROM best_answers
UNION ALL
SELECT 'review', material_id, 'export', bucket, manual_classification, title, last_change FROM delta
"""
