"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output
and ``sf_dir`` is the input table directory. All but the last only filter the rows of ``docs``.
See ``rightsledger.llm.documents`` and each stage's operator for how nulls, duplicate rows, extra
columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from rightsledger.llm.documents import unnest_rows, working_tables
from rightsledger.llm.exact_dedup import drop_exact_copies
from rightsledger.llm.jaccard_join import drop_near_copies
from rightsledger.llm.mixing import mix
from rightsledger.llm.quality import drop_low_quality
from rightsledger.llm.queries import (
    SINGLE_EPOCH_MIX,
    mixing_levels,
    packed_pieces,
    read_table,
)
from rightsledger.runtime import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive, or unlike the rows labelled as good."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each cluster of near-duplicates."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mix without replacement. A null language or source is its own stratum."""
    nested_df = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("row")
    )
    return unnest_rows(mix(nested_df, SINGLE_EPOCH_MIX, mixing_levels()))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their token ``ids``, into sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir)
    with working_tables(spark) as write_temp_table:
        for _, stage in STAGES[:-1]:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
