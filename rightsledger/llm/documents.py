"""Document schema and conventions shared by all operators.

A document table has an integer ``doc_id`` and a string ``text``.

- Null text is treated as empty, and text is never truncated.
- A null id is a valid id and sorts last.
- A document is identified by its id and text. Rows with the same id but different text are distinct
  documents, ordered by text hash. Rows with the same id and text are duplicates of one document.
- Extra columns may have any name. Operators that return them pass them through unchanged, unless a
  result column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, to_json, xxhash64

from rightsledger.operators.keyed import first_per_key
from rightsledger.runtime import Materializer, scratch

KEY = ["id", "variant"]
NO_ID = 2**63 - 1

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def key_columns() -> list[Column]:
    """Return ``id`` and ``variant``, a text hash that distinguishes documents sharing an id."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NO_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("variant"),
    ]


def restore_doc_id(id_column: Column | str) -> Column:
    return nullif(id_column, lit(NO_ID))


def texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and text of every row."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def join_texts(docs: DataFrame, keyed_rows: DataFrame) -> DataFrame:
    """Join document text onto ``keyed_rows``, reducing duplicate documents before the shuffle."""
    return first_per_key(texts(docs), KEY, "id").join(keyed_rows, KEY)


def metadata_hash(docs: DataFrame) -> Column:
    """Hash all columns except ``text``."""
    metadata = struct("*", lit(0)).dropFields("text")
    return xxhash64(to_json(metadata)) if len(docs.columns) > 1 else lit(0)


def nest_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"), *columns)


def unnest_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, overwriting columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {name: result.alias(name) for name, result in results.items()}
    return rows.select(*columns.values())


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row per distinct key in ``keys``, breaking ties by metadata hash."""
    rows = nest_rows(docs, metadata_hash(docs).alias("tie_break"))
    return unnest_rows(
        first_per_key(rows, KEY, "tie_break").join(keys, KEY, "left_semi")
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results in the shared scratch directory.

    Results last until the context exits. A materialized result no longer needs its shuffle files,
    so they are cleaned up as soon as it is written.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch(spark) as keep:
            yield keep
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
