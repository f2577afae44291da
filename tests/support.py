"""Test helpers for building small datasets and comparing results."""

from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rightsledger.runtime import get_default_run_date
from rightsledger.schema import EXPORT_ROWS_SCHEMA
from rightsledger.sinks.tables import Table
from rightsledger.sources.dataset import FIRST_RUN_SCHEMAS, FIXED_SCHEMAS

SCHEMAS = FIXED_SCHEMAS | FIRST_RUN_SCHEMAS | {"export_rows": EXPORT_ROWS_SCHEMA}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(day_of_month: int) -> date:
    return date(2024, 10, day_of_month)


def noon(day_of_month: int) -> datetime:
    return datetime(2024, 10, day_of_month, 12)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def build_weekly_exports(*exports: list[dict]) -> dict[str, list[dict]]:
    """Build ``export_files`` and ``export_rows``. IDs start at 1; export n is dated ``day(n)``."""
    files, rows = [], []
    for export_id, records in enumerate(exports, 1):
        timestamps = {"created_at": noon(export_id), "modified_at": noon(export_id)}
        files.append(
            {"export_id": export_id, "file_name": f"{export_id}.xlsx"} | timestamps
        )
        rows += [
            {"row_id": n, "export_id": export_id} | row
            for n, row in enumerate(records, len(rows))
        ]
    return {"export_files": files, "export_rows": rows}


def read_table_rows(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str | Path, statement: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection.sql(
        statement.replace("current_date", f"DATE '{get_default_run_date()}'")
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def values(df: DataFrame, column: str = "material_id") -> list:
    column_values = df.select(column).toArrow()[0].to_pylist()
    return sorted(column_values, key=lambda value: (value is None, value))


def list_visible_files(folder: str | Path) -> list[str]:
    """List relative file paths, skipping hidden files and directories (``.`` or ``_`` prefix)."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    return sorted(str(p) for p in paths if not any(part[0] in "._" for part in p.parts))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes that tasks write while ``action`` runs."""
    return _measure_counter_delta(spark, "shuffleBytesWritten", action)


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows that tasks read from files while ``action`` runs."""
    return _measure_counter_delta(spark, "recordsRead", action)


def _measure_counter_delta(
    spark: SparkSession, name: str, action: Callable[[], object]
) -> int:
    context = spark.sparkContext._jsc.sc()
    metrics = (
        context.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    counter = metrics.counter(name)
    initial_count = counter.getCount()
    action()
    return counter.getCount() - initial_count


@contextmanager
def stop_before_commit(table_name: str, after_commits: int = 0):
    """Inject a failure just before a commit to ``table_name`` and assert that the block raises.

    The first ``after_commits`` commits to that table are allowed to proceed.
    """
    original_commit, attempts = Table._commit, []

    def failing_commit(table, *args):
        if table.path.endswith(f"/{table_name}"):
            attempts.append(table)
            if len(attempts) > after_commits:
                raise RuntimeError("simulated stop")
        return original_commit(table, *args)

    with mock.patch.object(Table, "_commit", failing_commit):
        with pytest.raises(Exception, match="simulated stop"):
            yield
