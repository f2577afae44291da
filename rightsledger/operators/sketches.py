"""Distinct-count sketches for a few large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

# Sketches have 2**14 slots, for a standard error of about 0.8%.
SIZE_LOG2 = 14

# Every input partition yields a sketch per group. These are pre-aggregated into this many buckets
# so that no single task has to merge all of a group's sketches.
NUM_MERGE_BUCKETS = 256


def sketch_groups(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, str], family: str
) -> DataFrame:
    """Compute each group's ``row_count`` and a sketch of the non-null values of each column.

    ``columns`` maps each sketch name to its input column. ``family`` is ``hll``, which is more
    compact, or ``theta``, which also supports intersection. Values are hashed first because the
    sketches would otherwise ignore empty strings.
    """
    hash_exprs = {
        name: f"nvl2({column}, xxhash64({column}), NULL)"
        for name, column in columns.items()
    }
    sketch_aggs = [
        expr(f"{family}_sketch_agg({hash_exprs[n]}, {SIZE_LOG2}) AS {n}")
        for n in columns
    ]
    bucketed = rows.selectExpr(
        "*", f"spark_partition_id() % {NUM_MERGE_BUCKETS} AS lane"
    )
    partials = bucketed.groupBy(*keys, "lane").agg(
        count("*").alias("row_count"), *sketch_aggs
    )
    size_arg = f", {SIZE_LOG2}" if family == "theta" else ""
    union_aggs = [
        expr(f"{family}_union_agg({name}{size_arg}) AS {name}") for name in columns
    ]
    return partials.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *union_aggs
    )
