"""A table of the top-ranked row per item, optimised for merging small batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from rightsledger.functions.text import to_struct
from rightsledger.schema import KEY
from rightsledger.sinks.tables import Table


class TopRankedTable:
    """Track each item's row with the highest ``rank`` and the sum of ``counter`` over all its rows.

    Parquet can't be updated in place, and rewriting a large table for every small batch is
    expensive, so this table uses merge-on-read. Each merge appends the batch's top-ranked rows,
    reads combine the versions, and the versions are compacted every ``compact_every`` merges. The
    result is independent of batch order and size.
    """

    def __init__(
        self,
        table: Table,
        rank: Sequence[Column | str],
        counter: str,
        compact_every: int = 16,
    ):
        self.table = table
        self.rank = rank
        self.counter = counter
        self.compact_every = compact_every

    def merge(self, batch_df: DataFrame, tag: str | None = None) -> None:
        if len(self.table.in_force()) < self.compact_every:
            self.table.append(self._combine(batch_df), tag)
        else:
            self.table.replace(
                self._combine(self.table.read().unionByName(batch_df)), tag
            )

    def read(self) -> DataFrame:
        return self._combine(self.table.read())

    def _combine(self, df: DataFrame) -> DataFrame:
        payload = to_struct(
            name for name in df.columns if name not in (KEY, self.counter)
        )
        aggregated_df = df.groupBy(KEY).agg(
            max_by(payload, struct(*self.rank)).alias("best"),
            F.sum(self.counter).alias(self.counter),
        )
        return aggregated_df.select(KEY, "best.*", self.counter)
