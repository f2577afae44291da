"""Collision-free file names: ``<stem>.xlsx``, then ``<stem>_1.xlsx`` and so on."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_extract,
    row_number,
    when,
)

from rightsledger.functions.filenames import numbered_name
from rightsledger.operators.columns import union_by_name

NAME_GROUP_KEY = ("folder", "stem")
DATED_SHEET_NAME = r"(?s)^(.*_[0-9]{4}-[0-9]{2}-[0-9]{2})(?:_([1-9][0-9]*))?\.xlsx\z"


def get_used_suffixes(files: DataFrame) -> DataFrame:
    """Return the dated sheets in ``files`` with their ``stem`` and suffix ``number`` (0 if none).

    A suffix too large to ever be assigned becomes null.
    """
    digits = regexp_extract("file_name", DATED_SHEET_NAME, 2)
    return files.filter(col("file_name").rlike(DATED_SHEET_NAME)).withColumns(
        {
            "stem": regexp_extract("file_name", DATED_SHEET_NAME, 1),
            "number": when(
                length(digits) < 19, concat(lit("0"), digits).cast("bigint")
            ),
        }
    )


def next_free_names(existing_files: DataFrame, is_own: Column) -> DataFrame:
    """Return the count of ``is_own`` files and the first unused name per folder and stem.

    Groups without such files are omitted. Gaps in the numbering are filled, and files that don't
    match ``is_own`` still occupy their names. The first unused suffix is either 0 or a used suffix
    plus one, so no group has to be sorted.
    """
    candidates = existing_files.withColumn("is_own", is_own).selectExpr(
        *NAME_GROUP_KEY,
        "stack(3, number, is_own, number + 1, NULL, 0L, NULL) AS (number, is_own)"
    )
    suffix_counts = candidates.groupBy(*NAME_GROUP_KEY, "number").agg(
        count("is_own").alias("files"), count_if("is_own").alias("own_files")
    )
    next_name = numbered_name("stem", expr("min(number) FILTER (WHERE files = 0)"))
    return (
        suffix_counts.groupBy(*NAME_GROUP_KEY)
        .agg(F.sum("own_files").alias("files_taken"), next_name.alias("next_name"))
        .filter("files_taken > 0")
    )


def assign_free_names(
    new_files: DataFrame, existing_files: DataFrame, order_by: Column | str
) -> DataFrame:
    """Assign each new file a ``file_name`` with the lowest unused suffix for its folder and stem.

    The k-th unused suffix is k plus the count of used suffixes with at most k unused ones below
    them. Both inputs list files, so the windows hold one row per workbook, not per item.
    """
    used_suffixes = existing_files.select(*NAME_GROUP_KEY, "number").filter(
        "number IS NOT NULL"
    )
    group_window = Window.partitionBy(*NAME_GROUP_KEY)
    new_first_window = group_window.orderBy("number", order_by)
    free_below = coalesce(
        col("number") - count("number").over(new_first_window) + 1,
        row_number().over(new_first_window) - 1,
    )
    suffix = col("free_below") + count("number").over(
        group_window.orderBy("free_below")
    )
    return (
        union_by_name(new_files, used_suffixes)
        .withColumn("free_below", free_below)
        .withColumn("file_name", numbered_name("stem", suffix))
        .filter("number IS NULL")
        .drop("number", "free_below")
    )
