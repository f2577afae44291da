"""Merge operators for the three archive tables, with configurable key and tracked columns.

Every row has a ``sighting`` struct that defines a total order across all batches. Each table takes
the minimum or maximum by it, so merges are idempotent and independent of arrival order or batching.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rightsledger.operators.columns import union_by_name
from rightsledger.operators.keyed import first_per_key, last_per_key


def first_rows(existing: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merge ``df`` into ``existing``, keeping the earliest row per combination of ``columns``."""
    return first_per_key(union_by_name(existing, df), columns, "sighting")


def current_rows(
    existing: DataFrame, df: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``df`` into ``existing``, returning one row per key.

    ``tracked_cols`` and ``last_sighting`` come from the latest row, all others from the earliest.
    """
    update_cols = [
        name
        for name in dict.fromkeys([*tracked_cols, "last_sighting"])
        if name not in keys
    ]
    df = union_by_name(existing, df.withColumn("last_sighting", col("sighting")))
    latest = last_per_key(df.select(*keys, *update_cols), keys, "last_sighting")
    return first_per_key(df.drop(*update_cols), keys, "sighting").join(
        latest, list(keys)
    )
