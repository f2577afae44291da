"""Skew-tolerant deduplication and join helpers.

None of them forces an input table to be broadcast. Spark broadcasts a side whose size is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc, expr, row_number

from rightsledger.functions.text import quoted

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 20


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep the first row for each key in the given order.

    Spark plans this as a window group limit that also runs before the shuffle, so a hot key
    shuffles one row per input partition instead of all its rows.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_num).filter("_place = 1").drop("_place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep the row with the greatest ``order`` values for each key. Nulls rank lowest."""
    return first_per_key(rows, keys, *map(desc, order))


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: Sequence[str] = (),
    condition: str = "true",
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup_df`` with one row per key.

    Join keys listed in ``null_safe`` use null-safe equality; nulls in other keys never match. If
    ``lookup_df`` has a few rows per key, the SQL ``condition`` selects among them.

    Adaptive query execution splits a skewed join partition only when both inputs come directly from
    a shuffle. A table that was just grouped by the key doesn't, because a plain join would reuse
    its partitioning. Joining with ``<=>`` hashes the keys differently, which forces a separate
    shuffle of that (small) side and so keeps the skewed partition of ``rows`` splittable.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    if non_null_keys := [key for key in keys if key not in null_safe]:
        lookup_df = lookup_df.filter(
            " AND ".join(f"{quoted(key)} IS NOT NULL" for key in non_null_keys)
        )
    keys_match = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases),
        expr(f"{keys_match} AND ({condition})"),
        how,
    )
    return joined.drop(*key_aliases.values())


def anti_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose key is not in ``other``.

    Unlike with ``NOT IN``, a null key in ``other`` does not make the result empty.
    """
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti", null_safe)


def semi_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose key is in ``other``. Duplicate keys in ``other`` don't multiply rows."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi", null_safe)


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``other``, plus false positives, without shuffling ``rows``.

    Prefilters wide rows before an exact join, using a Bloom filter of bounded size. The false
    positive rate is about 7% at ten million keys. Returns all rows if broadcast joins are disabled
    in the session. The keys must have the same types on both sides.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return rows
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = other.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = expr(f"_word = {word_index} AND (({bitmask}) & ~_bits) = 0")
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")
