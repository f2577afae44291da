"""Temporary bucketed tables for repeated joins on the same key."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rightsledger.runtime import get_shared_folder
from rightsledger.storage import Storage


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary bucketed table, so joins on ``key`` don't shuffle it.

    There is one bucket per shuffle partition. Repartition ``rows`` by ``key`` first, or every task
    writes a file to every bucket. Spark reads bucketing metadata only from the session catalog, so
    the table is registered there until the context exits.
    """
    spark = rows.sparkSession
    name = f"rightsledger_{uuid.uuid4().hex}"
    storage = Storage(spark)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with storage.temporary_folder(
        f"{get_shared_folder(spark)}/rightsledger"
    ) as temp_dir:
        path = storage.qualified(f"{temp_dir}/{name}")
        try:
            rows.write.bucketBy(n_buckets, key).sortBy(key).saveAsTable(
                name, "parquet", path=path
            )
            yield spark.table(name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
