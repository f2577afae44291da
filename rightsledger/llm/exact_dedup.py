"""Exact deduplication of documents, keyed on the ordered identifiers of their chunks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rightsledger.llm.chunking import with_chunks
from rightsledger.llm.documents import (
    KEY,
    WHITESPACE_CHARS,
    restore_doc_id,
    select_rows_by_key,
    texts,
    working_tables,
)
from rightsledger.operators.keyed import first_per_key, lookup
from rightsledger.runtime import Materializer, materialize

# Any run of whitespace other than a single space.
_UNUSUAL_SPACE = rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))"
# One sentence, split every 256 characters if longer. The matches cover the entire text.
_SENTENCE = r"(?s)[^.!?]{0,255}."


def group_exact_copies(docs: DataFrame, radius: int = 6) -> DataFrame:
    """Group rows whose text is identical after collapsing whitespace runs to a single space.

    Each text is split into content-defined chunks of about ``2 * radius + 1`` sentences. Chunk
    contents are shuffled once to check for hash collisions. After that, a document of any length
    is represented only by its list of chunk identifiers.

    Returns each row's ``doc_id``, the smallest id in its group as ``keep_id``, the ``group_size``,
    a ``kept`` flag, and the ``text_sha256`` of the normalised text. Null and empty texts are equal.
    Exactly one row per group is kept, even among identical rows. See :mod:`documents` for the
    handling of null ids, extra columns and empty tables.
    """
    return _mark_duplicates(docs, radius).select(
        restore_doc_id("id").alias("doc_id"),
        restore_doc_id("keep_id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, radius: int = 6) -> DataFrame:
    """Return the rows kept by :func:`group_exact_copies`, with all columns unchanged."""
    return select_rows_by_key(
        docs, _mark_duplicates(docs, radius).filter("kept").select(*KEY)
    )


def chunk_hash(content: Column) -> Column:
    return xxhash64(content)


def _mark_duplicates(docs: DataFrame, radius: int) -> DataFrame:
    sentences = (
        texts(docs)
        .withColumn("text", regexp_replace("text", _UNUSUAL_SPACE, " "))
        .withColumn("text_sha256", sha2("text", 256))
        .withColumn("sentences", regexp_extract_all("text", lit(_SENTENCE), 0))
    )
    chunked_docs = (
        with_chunks(sentences, "sentences", "", window=2, radius=radius)
        .select(*KEY, "text_sha256", col("chunks.content").alias("contents"))
        .withColumn("hashes", transform("contents", chunk_hash))
        .withColumn("row_no", monotonically_increasing_id())
    )
    with working_tables(docs.sparkSession) as keep:
        rows = _with_content_keys(keep(chunked_docs), keep)
        groups = rows.groupBy("recipe").agg(
            F.min(struct(*KEY, "row_no")).alias("first"), count("*").alias("group_size")
        )
        return materialize(
            lookup(rows, groups, ["recipe"], "inner").selectExpr(
                *KEY,
                "first.id AS keep_id",
                "group_size",
                "row_no = first.row_no AS kept",
                "text_sha256",
            )
        )


def _with_content_keys(chunked_docs: DataFrame, keep: Materializer) -> DataFrame:
    """Add a content key, ``recipe``, that two rows share if and only if their texts are equal.

    A chunk is identified by its hash and its rank among the distinct contents with that hash.
    Collisions are rare, so the key stores all hashes but only the nonzero ranks.
    """
    chunks = chunked_docs.select(
        "row_no", posexplode("contents").alias("place", "content")
    )
    chunks = chunks.withColumn("hash", chunk_hash(col("content")))
    distinct_chunks = first_per_key(
        chunks.select("hash", "content"), ["hash", "content"], "hash"
    )
    collisions = keep(
        distinct_chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    rows = chunked_docs.drop("contents")
    if collisions.isEmpty():
        return rows.withColumnRenamed("hashes", "recipe")

    rank = row_number().over(Window.partitionBy("hash").orderBy("content")) - 1
    ranked = lookup(distinct_chunks, collisions, ["hash"], "left_semi").withColumn(
        "rank", rank
    )
    nonzero_ranks = (
        lookup(chunks, keep(ranked.filter("rank > 0")), ["hash", "content"], "inner")
        .groupBy("row_no")
        .agg(sort_array(collect_list(struct("place", "rank"))).alias("ranks"))
    )
    rows = rows.join(keep(nonzero_ranks), "row_no", "left")
    return rows.withColumn("recipe", struct("hashes", "ranks"))
