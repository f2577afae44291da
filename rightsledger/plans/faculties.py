"""Validate the department-to-faculty mapping and apply it to the stored tables."""

from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lower,
    pandas_udf,
    trim,
)

from rightsledger.operators.columns import union_by_name
from rightsledger.operators.keyed import first_per_key
from rightsledger.operators.routing import map_faculty
from rightsledger.runtime import run_concurrently
from rightsledger.schema import KEY
from rightsledger.sinks.archive import Archive
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset
from rightsledger.sources.mapping import (
    is_valid_mapping,
    get_latest_valid_revision,
    parse_mapping_entries,
)


def load_mapping(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse valid mapping revisions into lookup rows, flag the latest, and report invalid ones."""
    dataset = open_dataset(spark, source)
    latest_revision_id = _validate_revisions(dataset, Workspace(spark, output_dir))
    entries = parse_mapping_entries(dataset["mapping_revisions"])
    return entries.withColumn(
        "is_latest", col("revision_id").eqNullSafe(latest_revision_id)
    )


def remap_faculties(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid mapping to all stored rows and return those whose faculty changed."""
    dataset = open_dataset(spark, source)
    workspace = Workspace(spark, output_dir)
    latest_revision_id = _validate_revisions(dataset, workspace)
    revision = dataset["mapping_revisions"].where(
        col("revision_id").eqNullSafe(latest_revision_id)
    )
    mapping = workspace.report("applied_mapping", parse_mapping_entries(revision))

    write_tasks, old_assignments = [], []
    for table_name, table in Archive(workspace).tables.items():
        rows = table.read() if table.exists() else dataset.stored(table_name)
        write_tasks.append(partial(table.replace, map_faculty(rows, mapping)))
        old_assignments.append(
            rows.selectExpr(
                f"'{table_name}' AS table_name",
                KEY,
                "retrieved_on",
                "department",
                "faculty AS old_faculty",
            )
        )
    remapped_rows = map_faculty(union_by_name(*old_assignments), mapping, "new_faculty")
    if latest_revision_id is None:
        return remapped_rows.limit(0)
    run_concurrently(spark, *write_tasks)
    return remapped_rows.where("old_faculty IS DISTINCT FROM new_faculty")


def unmapped_departments(spark: SparkSession, source: Source) -> DataFrame:
    """List unmapped departments with row, item and course counts and a suggested mapping entry.

    An entry is suggested if its name differs only in surrounding spaces, Unicode form or case.
    """
    dataset = open_dataset(spark, source)
    mapping = dataset["department_map"]
    valid_entries = mapping.where("faculty != ''")
    match_candidates = first_per_key(
        valid_entries.withColumn("folded", _normalize_name("department")),
        ["folded"],
        "department",
    ).selectExpr(
        "folded", "department AS similar_department", "faculty AS similar_faculty"
    )
    return (
        dataset["export_rows"]
        .join(
            mapping.selectExpr("department", "faculty", "true AS listed"),
            "department",
            "left",
        )
        .where("nullif(faculty, '') IS NULL")
        .groupBy("department", expr("if(listed, 'no_faculty', 'unlisted') AS reason"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(KEY).alias("item_count"),
            count_distinct("course_code").alias("course_count"),
        )
        .withColumn("own_folded", _normalize_name("department"))
        .join(match_candidates, expr("own_folded = folded"), "left")
        .drop("own_folded", "folded")
    )


def _validate_revisions(dataset: Dataset, workspace: Workspace) -> int | None:
    """Report invalid revisions and return the ID of the latest valid one."""
    revisions = dataset["mapping_revisions"]
    latest_revision_id, _ = run_concurrently(
        dataset.spark,
        lambda: get_latest_valid_revision(revisions),
        lambda: workspace.report(
            "invalid_revisions", revisions.where(~is_valid_mapping())
        ),
    )
    return latest_revision_id


def _normalize_name(column_name: str) -> Column:
    """Trim, NFC-normalise and lowercase a name column.

    Spark lacks Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names only.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFC")

    return lower(normalize_nfc(trim(column_name)))


# DuckDB's JSON parser accepts trailing commas, so check for them after blanking string literals.
_REVISION_CTES = r"""
valid AS (
    SELECT *, row_number() OVER (ORDER BY saved_at DESC, revision_id DESC) = 1 AS is_latest
    FROM (SELECT *, if(json_valid(body), body, '[]') AS document FROM mapping_revisions)
    WHERE json_type(document) = 'OBJECT'
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*}')
      AND NOT EXISTS (FROM json_each(document) WHERE type NOT IN ('VARCHAR', 'NULL'))),
entries AS (
    SELECT revision_id, member.key AS department, member.value ->> '$' AS faculty, is_latest
    FROM valid, json_each(document) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY revision_id, member.key))
"""

LOAD_MAPPING_SQL = f"WITH {_REVISION_CTES} SELECT * FROM entries"

REMAP_FACULTIES_SQL = f"""
WITH {_REVISION_CTES},
stored AS (
    SELECT 'current' AS table_name, * FROM stored_current
    UNION ALL BY NAME SELECT 'item_history' AS table_name, * FROM stored_history
    UNION ALL BY NAME SELECT 'archive' AS table_name, * FROM stored_archive)
SELECT table_name, material_id, retrieved_on, s.department, s.faculty AS old_faculty,
       if(e.department IS NULL, 'Unmapped', e.faculty) AS new_faculty
FROM stored s LEFT JOIN entries e ON e.is_latest AND s.department = e.department
WHERE old_faculty IS DISTINCT FROM new_faculty AND EXISTS (FROM valid)
"""

UNMAPPED_DEPARTMENTS_SQL = """
WITH stranded AS (
    SELECT r.department, if(m.department IS NULL, 'unlisted', 'no_faculty') AS reason,
           count(*) AS row_count, count(DISTINCT material_id) AS item_count,
           count(DISTINCT course_code) AS course_count
    FROM export_rows r LEFT JOIN department_map m ON r.department = m.department
    WHERE coalesce(m.faculty, '') = '' GROUP BY ALL)
SELECT s.*, m.department AS similar_department, m.faculty AS similar_faculty
FROM stranded s LEFT JOIN department_map m ON m.faculty != ''
 AND lower(nfc_normalize(trim(s.department, ' '))) = lower(nfc_normalize(trim(m.department, ' ')))
QUALIFY row_number() OVER (PARTITION BY s.department ORDER BY m.department) = 1
"""
