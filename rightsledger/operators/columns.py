"""Operators that rename, validate, add and cast columns. None of them triggers a shuffle."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rightsledger.errors import ColumnError
from rightsledger.functions.headers import column_name
from rightsledger.functions.text import to_text_sql, quoted
from rightsledger.schema import ENTRY_COLUMNS, ITEM_COLUMNS, TODO

# Internal columns that jobs use to order and route rows. They are not shown in sheets.
METADATA_COLUMNS = ("row_id", "export_id", "created_at", "bucket")


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or fail fast with ``ColumnError`` if a column is missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ColumnError(f"Missing columns: {', '.join(missing)}")
    return df


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename raw headers to standard column names, raising ``ColumnError`` on a collision."""
    names = [column_name(header) for header in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ColumnError(f"Several headers stand for: {', '.join(duplicates)}")
    return df.toDF(*names)


def raw_headers_for(
    columns: Iterable[str], raw_headers: Sequence[str | None]
) -> dict[str, str]:
    """Map each normalized column name to its raw header, falling back to the name itself."""
    header_by_column = {column_name(header): header for header in raw_headers if header}
    return {name: header_by_column.get(name, name) for name in columns}


def add_date_columns(df: DataFrame, **dates: date | Column) -> DataFrame:
    """Add date columns, such as ``export_date`` or ``added_to_sheet_on``."""
    return df.withColumns({name: lit(value) for name, value in dates.items()})


def init_workflow(
    df: DataFrame, status: str = TODO, remarks: str | None = None
) -> DataFrame:
    """Set the initial ``workflow_status``, and ``workflow_remarks`` if given."""
    df = df.withColumn("workflow_status", lit(status))
    return df if remarks is None else df.withColumn("workflow_remarks", lit(remarks))


def fill_nulls_as_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast every column not in ``keep`` to string, replacing nulls with the empty string."""
    return df.selectExpr(
        *[
            (
                quoted(name)
                if name in keep
                else f"{to_text_sql(quoted(name))} AS {quoted(name)}"
            )
            for name in df.columns
        ]
    )


def entry_view(items: DataFrame) -> DataFrame:
    """Select the columns needed to review an item, with the editable ones first."""
    return require_columns(items, ENTRY_COLUMNS).selectExpr(*ENTRY_COLUMNS)


def sheet_columns(items: DataFrame) -> list[str]:
    """Return the columns to show in a sheet: standard columns in schema order, then any extras."""
    extra_cols = [
        name for name in items.columns if name not in ITEM_COLUMNS + METADATA_COLUMNS
    ]
    return [name for name in ITEM_COLUMNS if name in items.columns] + extra_cols


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_missing_columns(df: DataFrame, other: DataFrame) -> DataFrame:
    """Add a typed null column to ``df`` for each column that exists only in ``other``."""
    missing_fields = [field for field in other.schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
