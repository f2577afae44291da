"""Change detection between incoming items and existing records.

``items`` has one row per item, while ``existing`` may contain any number of rows per item.

An item *version* is identified by its id and ``last_change``. With ``null_safe=False``, the
operators use standard SQL comparison, which does not detect changes to or from null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    expr,
    inline,
    isnotnull,
    isnull,
    row_number,
    when,
    xxhash64,
)

from rightsledger.functions.text import to_struct, diff_field_values, quoted
from rightsledger.functions.workflow import is_deleted
from rightsledger.operators.columns import fill_nulls_as_text
from rightsledger.operators.exports import drop_null_keys
from rightsledger.operators.keyed import anti_join, first_per_key, lookup
from rightsledger.schema import KEY

VERSION_KEY = (KEY, "last_change")


def new_items(items: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the items with a non-null key that is not in ``existing``."""
    return drop_null_keys(items).join(existing.select(KEY).distinct(), KEY, "left_anti")


def filter_known_items(items: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the items whose key is in ``existing``."""
    return items.join(existing.select(KEY).distinct(), KEY, "left_semi")


def changed_items(
    items: DataFrame, existing: DataFrame, null_safe: bool = True
) -> DataFrame:
    """Return the items whose key is in ``existing`` but whose version, newer or older, is not."""
    changes = snapshot_delta(items, existing, null_safe=null_safe)
    return changes.filter("change_type = 'changed'").drop("change_type")


def snapshot_delta(
    items: DataFrame,
    existing: DataFrame,
    null_safe: bool = True,
    deleted_only: bool = False,
) -> DataFrame:
    """Return the new and changed items, labeled with ``change_type``.

    With ``deleted_only``, changed items are included only if they were deleted upstream.
    """
    delta = _unknown_versions(drop_null_keys(items), existing)
    is_new = isnull("known_versions")
    if not null_safe:
        has_dated_version = expr(
            "exists(known_versions, known -> known.last_change IS NOT NULL)"
        )
        delta = delta.filter(is_new | (has_dated_version & isnotnull("last_change")))
    if deleted_only:
        delta = delta.filter(is_new | is_deleted())
    return _with_change_type(delta, is_new)


def compute_incremental_deltas(
    incoming: DataFrame, existing: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Compute, in one pass, the deltas from processing ``incoming`` row by row in ``order``.

    Returns the first row of each unseen version. Only an unseen item's first row is labeled new.
    """
    versions = _unknown_versions(
        first_per_key(drop_null_keys(incoming), VERSION_KEY, *order), existing
    )
    is_first_row = row_number().over(Window.partitionBy(KEY).orderBy(*order)) == 1
    return _with_change_type(versions, isnull("known_versions") & is_first_row)


def _unknown_versions(versions: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the versions that are not in ``existing``, with each item's ``known_versions``.

    An item has at most one version per calendar day, so its versions fit in a small array. This
    allows joining on the item key alone, by which the other side is usually already partitioned.
    """
    versions_by_item = existing.groupBy(KEY).agg(
        expr("collect_set(struct(last_change)) AS known_versions")
    )
    is_unknown = "array_contains(known_versions, struct(last_change)) IS NOT TRUE"
    return versions.join(versions_by_item, KEY, "left").filter(is_unknown)


def _with_change_type(delta: DataFrame, is_new: Column) -> DataFrame:
    change_type = when(is_new, "new").otherwise("changed")
    return delta.withColumn("change_type", change_type).drop("known_versions")


def cell_differences(
    old_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (KEY,),
    carry: Sequence[str] = (),
    blank_is_null: bool = False,
) -> DataFrame:
    """Return one row per cell that differs between ``old_df`` and ``new_df``, joined on ``keys``.

    ``new_df`` must have one row per key. The result has the ``carry`` columns from ``old_df``, the
    keys, ``column_name``, ``old_value`` and ``new_value``. With ``blank_is_null``, values are
    compared as strings, with null treated as the empty string.
    """

    def pack_values(
        df: DataFrame, alias: str, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        if blank_is_null:
            df = fill_nulls_as_text(df, keep=passthrough_cols)
        return df.select(*passthrough_cols, to_struct(columns).alias(alias))

    pairs = lookup(
        pack_values(old_df, "old", [*carry, *keys]),
        pack_values(new_df, "new", keys),
        keys,
        "inner",
    )
    cell_diffs = inline(diff_field_values("old", "new", columns))
    return pairs.filter("old != new").select(*carry, *keys, cell_diffs)


def unmatched_cells(
    df: DataFrame,
    reference_df: DataFrame,
    columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """For items in both inputs, return the cells of ``df`` with no equal value in ``reference_df``.

    An item can have many rows on both sides, so a many-to-many join is too expensive. Each row is
    first compared with one reference row, which resolves most cells. Only the remaining cells are
    anti-joined against the distinct cells of items with multiple reference rows.
    """
    reference_df = drop_null_keys(reference_df).select(KEY, *map(quoted, columns))
    samples = first_per_key(reference_df, [KEY], xxhash64(to_struct(columns)))
    candidates = cell_differences(df, samples, columns, carry=carry).drop("new_value")

    duplicate_keys = reference_df.groupBy(KEY).count().filter("count > 1")
    string_casts = [f"string({quoted(name)}) AS {quoted(name)}" for name in columns]
    duplicate_rows = lookup(
        reference_df, duplicate_keys, [KEY], "left_semi"
    ).selectExpr(KEY, *string_casts)
    reference_cells = duplicate_rows.unpivot(KEY, None, "column_name", "old_value")
    return anti_join(
        candidates, reference_cells, reference_cells.columns, null_safe=["old_value"]
    )
