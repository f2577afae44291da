"""Map departments to faculties and convert raw export rows to items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rightsledger.functions.workflow import faculty_bucket
from rightsledger.operators.columns import init_workflow
from rightsledger.schema import TODO, UNMAPPED


def map_faculty(
    rows: DataFrame, mapping: DataFrame, output_col: str = "faculty"
) -> DataFrame:
    """Set ``output_col`` to the faculty by exact match on department, or ``Unmapped`` if no match.

    ``mapping`` must have one row per ``department``. Its empty and null faculties are preserved.
    """
    faculty_lookup = mapping.selectExpr(
        "department AS _department", "faculty AS _faculty"
    )
    faculty = expr(f"if(_department IS NULL, '{UNMAPPED}', _faculty)")
    return (
        rows.join(faculty_lookup, expr("department = _department"), "left")
        .withColumn(output_col, faculty)
        .drop("_department", "_faculty")
    )


def with_bucket(items: DataFrame) -> DataFrame:
    """Add each item's output ``bucket``, leaving ``faculty`` unchanged."""
    return items.withColumn("bucket", faculty_bucket("faculty"))


def route(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add both ``faculty`` and ``bucket``."""
    return with_bucket(map_faculty(rows, mapping))


def prepare_items(
    dated_rows: DataFrame, mapping: DataFrame, status: str = TODO
) -> DataFrame:
    """Convert dated export rows to items by adding an initial workflow status and the faculty."""
    return map_faculty(init_workflow(dated_rows, status), mapping)
