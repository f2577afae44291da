"""Validate review sheet rows and select the authoritative answer for each item.

An *answer* is a row marked ``Done`` that has an item id and a valid review class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    trim,
    when,
)

from rightsledger.functions.text import matching_labels, trim_to_null
from rightsledger.functions.workflow import is_answer, is_done, standard_status
from rightsledger.operators.columns import require_columns
from rightsledger.operators.exports import drop_null_keys
from rightsledger.operators.keyed import last_per_key, lookup
from rightsledger.schema import (
    ENTRY_COLUMNS,
    FACULTY_TREE,
    KEY,
    REVIEW_CLASSES,
    STATUSES,
)

SHEET_ROW_IDENTITY = ("sheet_id", "modified_at", "row_id")


def with_sheet_file(
    rows: DataFrame, files: DataFrame, trees: Sequence[str] = ()
) -> DataFrame:
    """Inner-join rows to their file's metadata, limited to sheets in ``trees`` (default: all)."""
    if trees:
        files = files.filter(col("tree").isin(*trees))
    file_metadata = files.select(
        "sheet_id", "tree", "faculty", "created_at", "modified_at"
    )
    return rows.join(file_metadata, "sheet_id")


def filter_answers(rows: DataFrame) -> DataFrame:
    """Return the rows that are valid answers, with their class trimmed."""
    return rows.filter(is_answer()).withColumn(
        "manual_classification", trim("manual_classification")
    )


def answer_sort_order() -> list[Column]:
    """Return the sort keys that define answer precedence.

    Faculty sheets take precedence over the all-items sheet. Ties are broken by the latest save,
    then the highest ``row_id``.
    """
    from_faculty = (col("tree") == FACULTY_TREE).alias("from_faculty")
    return [from_faculty, col("modified_at"), col("row_id")]


def latest_answers(saved_rows: DataFrame) -> DataFrame:
    """Return each item's highest-precedence answer, ignoring non-answer rows even if newer."""
    return last_per_key(filter_answers(saved_rows), [KEY], *answer_sort_order())


def _value_errors() -> dict[str, Column]:
    classification = trim_to_null("manual_classification")
    return {
        "bad_status": ~standard_status().isin(*STATUSES).eqNullSafe(True),
        "bad_classification": ~classification.isin(*REVIEW_CLASSES),
        "missing_classification": is_done() & classification.isNull(),
    }


def find_invalid_answers(rows: DataFrame) -> DataFrame:
    """Return the rows marked ``Done`` that aren't valid answers, with a ``quarantine_reason``."""
    errors = matching_labels({"null_key": isnull(KEY)} | _value_errors())
    invalid_rows = rows.filter(is_done() & ~is_answer())
    return invalid_rows.withColumn("quarantine_reason", array_join(errors, ","))


def check_rows(rows: DataFrame) -> DataFrame:
    """Normalize each row's status and class, and add the ``errors`` and ``valid`` columns."""
    require_columns(rows, ENTRY_COLUMNS)
    key_counts = (
        drop_null_keys(rows).groupBy("sheet_id", KEY).agg(count("*").alias("_lines"))
    )
    duplicate_keys = key_counts.filter("_lines > 1")
    key_errors = {"null_key": isnull(KEY), "duplicate_key": isnotnull("_lines")}
    validated = lookup(rows, duplicate_keys, ["sheet_id", KEY]).withColumns(
        {
            "errors": array_join(matching_labels(key_errors | _value_errors()), ","),
            "workflow_status": standard_status(),
            "manual_classification": trim_to_null("manual_classification"),
        }
    )
    return validated.withColumn("valid", col("errors") == "").drop("_lines")


def review_tasks(faculty_rows: DataFrame) -> DataFrame:
    """Return one row per faculty and assigned item, with ``issued_at`` and ``finished_at``.

    Reissuing an item doesn't reset its task. ``finished_at`` is clamped so that it never precedes
    ``issued_at``.
    """
    tasks = (
        drop_null_keys(faculty_rows)
        .groupBy("faculty", KEY)
        .agg(
            F.min("created_at").alias("issued_at"),
            F.min(when(is_done(), col("modified_at"))).alias("finished_at"),
        )
    )
    return tasks.withColumn(
        "finished_at", expr("if(finished_at < issued_at, issued_at, finished_at)")
    )


def with_row_counts(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``row_count`` to each sheet file, using 0 for empty sheets."""
    counts = rows.groupBy("sheet_id").agg(count("*").alias("row_count"))
    return files.join(counts, "sheet_id", "left").fillna({"row_count": 0})
