"""Export ordering and deduplication of items within an export.

Each export is a full snapshot of the items that exist when it is created. If it contains duplicate
keys, the last row is kept. Rows with a null key are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    isnull,
    lag,
    row_number,
    sort_array,
    when,
)

from rightsledger.functions.filenames import export_date
from rightsledger.functions.text import to_struct, quoted
from rightsledger.operators.keyed import (
    first_per_key,
    last_per_key,
    lookup,
    bloom_prefilter,
)
from rightsledger.runtime import Materializer, materialize
from rightsledger.schema import KEY

# Exports are ordered by creation time, not arrival time.
EXPORT_ORDER = ("created_at", "export_id")
ROW_ORDER = (*EXPORT_ORDER, "row_id")
ROW_IDENTITY = ("export_id", "row_id")


@dataclass(frozen=True)
class Export:
    """An entry in the export catalog."""

    export_id: int
    created_at: datetime
    snapshot_date: date

    @property
    def retrieved_on(self) -> date:
        return self.created_at.date()


def list_exports(
    catalog: DataFrame,
    last: int | None = None,
    order: Sequence[Column | str] = EXPORT_ORDER,
) -> list[Export]:
    """Collect the catalog in ascending ``order``, optionally limited to the ``last`` entries.

    Jobs use this small result to build literal filters, which enable Parquet predicate pushdown.
    """
    dated = catalog.withColumn("snapshot_date", export_date("file_name", "created_at"))
    ordered = dated.orderBy(*map(desc, order))
    selected = ordered if last is None else ordered.limit(last)
    entries = selected.select("export_id", "created_at", "snapshot_date").collect()
    return [Export(*entry) for entry in reversed(entries)]


def with_export_position(catalog: DataFrame) -> DataFrame:
    """Return each export with its ``position`` and ``next_export_id`` (null for the last one)."""
    sorted_exports = catalog.agg(
        sort_array(collect_list(to_struct(EXPORT_ORDER))).alias("exports")
    )
    return sorted_exports.selectExpr(
        "exports", "posexplode(exports) AS (position, export)"
    ).selectExpr(
        "export.export_id",
        "to_date(export.created_at) AS retrieved_on",
        "position",
        "get(exports, position + 1).export_id AS next_export_id",
    )


def with_export_time(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner-join the catalog to add each export's ``created_at`` and ``retrieved_on``."""
    export_times = catalog.selectExpr(
        "export_id", "created_at", "to_date(created_at) AS retrieved_on"
    )
    return df.join(export_times, "export_id")


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null item key."""
    return df.filter(f"{KEY} IS NOT NULL")


def deduplicate_export_items(df: DataFrame, with_runner_up: bool = False) -> DataFrame:
    """Keep the last row for each export and item.

    ``with_runner_up`` also keeps the second-to-last row, flagged as ``is_runner_up``. This detects
    duplicates in the same pass, and a hot key still shuffles only two rows per input partition.
    """
    if not with_runner_up:
        return last_per_key(drop_null_keys(df), [KEY, "export_id"], "row_id")
    row_num = row_number().over(
        Window.partitionBy(KEY, "export_id").orderBy(desc("row_id"))
    )
    ranked = drop_null_keys(df).withColumn("_place", row_num).filter("_place <= 2")
    return ranked.withColumn("is_runner_up", col("_place") == 2).drop("_place")


def get_first_seen_items(df: DataFrame) -> DataFrame:
    """Return each item's last row in the earliest export that contains it."""
    return first_per_key(drop_null_keys(df), [KEY], *EXPORT_ORDER, desc("row_id"))


def join_full_rows(df: DataFrame, selected: DataFrame) -> DataFrame:
    """Join the narrow ``selected`` rows back to ``df``, keeping any columns only ``selected`` has.

    A Bloom filter drops most other rows at scan time. ``selected`` is read twice, so materialize it.
    """
    extra_cols = [quoted(name) for name in selected.columns if name not in df.columns]
    candidates = bloom_prefilter(df, selected, ROW_IDENTITY)
    return candidates.join(
        selected.select(*ROW_IDENTITY, *extra_cols), list(ROW_IDENTITY)
    )


def item_history_window() -> WindowSpec:
    """Return a window over each item's rows in export order.

    After :func:`deduplicate_export_items`, an item has at most one row per export.
    """
    return Window.partitionBy(KEY).orderBy(*EXPORT_ORDER)


def detect_state_changes(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each item's first row and every row whose ``columns`` differ from the previous row.

    The ``before`` struct holds the previous values, and is null for an item's first row.
    """
    state = to_struct(columns)
    lagged = items.withColumn("before", lag(state).over(item_history_window()))
    return lagged.filter(~state.eqNullSafe(col("before")))


def find_duplicate_items(df: DataFrame) -> DataFrame:
    """Return the keys duplicated within an export, with their last row's id as ``kept_row_id``."""
    key_counts = (
        drop_null_keys(df)
        .groupBy("export_id", KEY)
        .agg(count("*").alias("lines"), F.max("row_id").alias("kept_row_id"))
    )
    return key_counts.filter("lines > 1").drop("lines")


def with_kept_row_id(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``kept_row_id`` from :func:`find_duplicate_items`. It is null for non-duplicate rows."""
    return lookup(df, duplicates, ["export_id", KEY])


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that :func:`deduplicate_export_items` drops, with a ``quarantine_reason``.

    This may shuffle all of ``df``. For wide rows, use :func:`get_full_rejected_rows`.
    """
    annotated = with_kept_row_id(df, find_duplicate_items(df))
    rejected = annotated.filter(f"{KEY} IS NULL OR row_id < kept_row_id")
    return rejected.drop("kept_row_id").withColumn(
        "quarantine_reason", rejection_reason()
    )


def get_full_rejected_rows(
    df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return :func:`rejected_rows`, detected on key columns only to avoid shuffling full valid rows."""
    rejected_keys = rejected_rows(df.select(KEY, *ROW_IDENTITY)).distinct()
    return join_full_rows(df, materializer(rejected_keys)).select(
        *map(quoted, df.columns), "quarantine_reason"
    )


def rejection_reason() -> Column:
    return when(isnull(KEY), "null_key").otherwise("superseded_repeat")
