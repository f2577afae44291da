"""Content-defined chunking of an array of strings, in built-in functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    get,
    lit,
    struct,
    transform,
)


def with_chunks(
    rows: DataFrame, parts: str, glue: str, window: int, radius: int
) -> DataFrame:
    """Add ``chunks``: the array column ``parts`` cut into (``start``, ``end``, ``content``).

    A cyclic polynomial hash rolls over the hashes of the last ``window`` parts. A chunk ends where
    it is the first minimum among the ``radius`` parts to either side. Since a boundary depends on
    nearby parts only, a passage is cut alike wherever it stands. Chunks have ``2 * radius + 1``
    parts on average, and more than ``radius`` unless the whole array is shorter.
    """
    if radius < 1 or not 1 <= window <= 64:
        raise ValueError("The radius must be positive, and the window from 1 to 64.")
    earlier = "coalesce(get(hashes, i - {0}), 0)"
    rotated = (
        f"(shiftleft({earlier}, {{0}}) | shiftrightunsigned({earlier}, 64 - {{0}}))"
    )
    rolling = " ^ ".join(["own", *map(rotated.format, range(1, window))])
    is_end = f"""
        i + 1 = size(rolling) OR (
            i >= {radius} AND i + {radius} + 1 < size(rolling)
            AND own < array_min(slice(rolling, i + 1 - {radius}, {radius}))
            AND own <= array_min(slice(rolling, i + 2, {radius})))"""

    def chunk(end, number):
        start = coalesce(get("ends", number - 1), lit(0))
        content = array_join(F.slice(parts, start + 1, end - start), glue)
        return struct(start.alias("start"), end.alias("end"), content.alias("content"))

    ends = f"array_remove(transform(rolling, (own, i) -> if({is_end}, i + 1, 0)), 0)"
    return (
        rows.withColumn("hashes", expr(f"transform({parts}, part -> xxhash64(part))"))
        .withColumn("rolling", expr(f"transform(hashes, (own, i) -> {rolling})"))
        .withColumn("ends", expr(ends))
        .withColumn("chunks", transform("ends", chunk))
        .drop("hashes", "rolling", "ends")
    )
