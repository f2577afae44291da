"""Queries that run each operator with its production settings on a folder of Parquet tables.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``). The quality rules
also require ``labels`` (``doc_id``, ``quality``), and chat formatting reads ``conversations``
(``conv_id``, ``turn``, ``role``, ``text``).
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from rightsledger.llm.chat import format_conversations
from rightsledger.llm.exact_dedup import group_exact_copies
from rightsledger.llm.jaccard_join import link_near_copies
from rightsledger.llm.line_dedup import remove_repeated_lines
from rightsledger.llm.mixing import ANY, MixConfig, mix
from rightsledger.llm.packing import assemble_sequences, split_into_pieces, pack
from rightsledger.llm.quality import assess_quality
from rightsledger.llm.secret_scan import BASE_RULES, scan_secrets
from rightsledger.llm.substring_dedup import remove_repeated_passages
from rightsledger.llm.token_counts import count_tokens

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
CHAT_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Sources by domain. Unlisted sources default to "web".
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
    "papers": ("src10", "src11", "src12"),
}
TRAINING_MIX = MixConfig(
    weights={
        ("web",): 45,
        ("books",): 25,
        ("news",): 15,
        ("papers",): 15,
        (ANY, "en"): 50,
        (ANY, "de"): 18,
        (ANY, "fr"): 18,
        (ANY, "es"): 14,
    },
    max_epochs=3,
)
# The same weights, with each document sampled at most once.
SINGLE_EPOCH_MIX = replace(TRAINING_MIX, corpus_share=0.7, max_epochs=1)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixing_levels() -> list[Column]:
    """Return the domain, language and source columns that define the mixing hierarchy."""
    cases = [
        when(col("source").isin(*sources), name) for name, sources in DOMAINS.items()
    ]
    return [coalesce(*cases, lit("web")).alias("domain"), col("lang"), col("source")]


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of token ids."""
    pieces = split_into_pieces(
        docs, PACKING_TOKENIZER, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return each document piece with its sequence, offset, token ``ids`` and their checksum."""
    pieces = split_into_pieces(
        docs, PACKING_TOKENIZER, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pack(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's rendered text, token ids and loss mask."""
    return format_conversations(
        read_table(spark, folder, "conversations"), CHAT_TOKENIZER
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, folder).select("doc_id", "text"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    scored = assess_quality(
        read_table(spark, folder), read_table(spark, folder, "labels")
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly_score")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return packing_plan(read_table(spark, folder))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packed sequences with their token ids and document start offsets."""
    docs = read_table(spark, folder)
    pieces = split_into_pieces(
        docs, PACKING_TOKENIZER, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return assemble_sequences(pack(pieces, SEQUENCE_LENGTH))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training mix, with one row per sampled document and epoch."""
    sampled = mix(read_table(spark, folder), TRAINING_MIX, mixing_levels())
    return sampled.select("doc_id", "epoch", *mixing_levels(), "n_tokens")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return group_exact_copies(read_table(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    docs = read_table(spark, folder).select("doc_id", "text")
    return count_tokens(docs, COUNTING_TOKENIZER, SEQUENCE_LENGTH).drop("text")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long passages that appear in an earlier document, and report their spans."""
    return remove_repeated_passages(read_table(spark, folder).select("doc_id", "text"))


def secret_scan(
    spark: SparkSession, folder: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, plus a summary for the base rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        read_table(spark, folder).select("doc_id", "text"), ledger_dir
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_findings(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates."""
    return link_near_copies(read_table(spark, folder))


EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""

JACCARD_JOIN_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(1, 1 + greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingles
    FROM worded
), held AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY 1) USING (doc_id)
"""
