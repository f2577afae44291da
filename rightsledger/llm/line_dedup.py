"""Corpus-wide deduplication of multi-line passages using content-defined chunking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline_outer,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from rightsledger.llm.chunking import with_chunks
from rightsledger.llm.documents import (
    KEY,
    WHITESPACE_CHARS,
    nest_rows,
    texts,
    unnest_rows,
    working_tables,
)
from rightsledger.operators.keyed import first_per_key, lookup
from rightsledger.runtime import materialize


def remove_repeated_lines(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove duplicate multi-line chunks from ``text``, keeping the first occurrence of each.

    Text is split on ``\\n`` and chunked with a rolling hash over ``window`` line hashes; see
    :func:`chunking.with_chunks` for ``radius``. Only chunks with at least two non-blank lines are
    considered. Candidates are found by hash and confirmed by comparing content. Occurrences are
    ordered by ``doc_id``, then line number, so duplicates within a document are also removed.

    Returns every row, adding ``removed_chunks`` and ``removed_lines``. Text without duplicates,
    including null or empty text, is unchanged; text with all its lines removed becomes empty. Rows
    with the same id and text count as one document and get the same result. See :mod:`documents`
    for the handling of null ids, extra columns and empty tables.
    """
    lines = texts(docs).select(*KEY, split("text", "\n").alias("lines"))
    chunks = (
        with_chunks(lines, "lines", "\n", window, radius)
        .select(*KEY, inline_outer("chunks"))
        .filter(
            col("content").rlike(
                rf"^[{WHITESPACE_CHARS}]*+[^\n]++\n[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]"
            )
        )
        .withColumn("hash", chunk_hash(col("content")))
    )
    with working_tables(docs.sparkSession) as keep:
        duplicate_hashes = (
            chunks.groupBy("hash").count().filter("count > 1").select("hash")
        )
        # Duplicate hashes and removal ranges grow with the corpus, so never broadcast them.
        candidates = keep(
            lookup(chunks, keep(duplicate_hashes).hint("merge"), ["hash"], "left_semi")
        )
        first_occurrences = first_per_key(
            candidates, ["hash", "content"], *KEY, "start"
        )
        removal_ranges = materialize(
            lookup(
                candidates,
                first_occurrences.select(*KEY, "start"),
                [*KEY, "start"],
                "left_anti",
            )
            .groupBy(*KEY)
            .agg(sort_array(collect_set(struct("start", "end"))).alias("cuts"))
        )

    rows = lookup(nest_rows(docs), removal_ranges.hint("merge"), KEY).withColumn(
        "lines", when(col("cuts").isNotNull(), split("row.text", "\n"))
    )
    retained_segments = expr(
        """zip_with(concat(array(0), cuts.end), concat(cuts.start, array(size(lines))),
                    (start, end) -> slice(lines, start + 1, end - start))"""
    )
    return unnest_rows(
        rows,
        text=coalesce(array_join(flatten(retained_segments), "\n"), "row.text"),
        removed_chunks=expr("coalesce(array_size(cuts), 0L)"),
        removed_lines=expr(
            "coalesce(aggregate(cuts, 0L, (n, c) -> n + c.end - c.start), 0L)"
        ),
    )


def chunk_hash(content: Column) -> Column:
    return xxhash64(content)
