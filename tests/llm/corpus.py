"""Small synthetic test corpora and reference implementations of shared logic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "no break spaces\x1cor\x85controls\x00here",
    "Émile ÉMILE İstanbul ΟΔΥΣΣΕΥΣ straße ª µ é ́ ﬁn",
    "😀 日本語のテキスト。 😀😀\nit's 3.14, isn't it?.. a.'s",
    "a▁b ▁ c▁ d <s> </s> <unk> <0x41> <|endoftext|> <|ENDOFTEXT|>x<|startoftext|>.",
    "x" * 3000,
    "line\n\nline\r\nline\n",
]

# Column names that collide with operators' internal or output columns, or that need quoting.
CLASHING_NAMES = (
    "id variant row hash count kept keep_id group size tokens n_tokens n_words path turn start end "
    "length offset lines cuts cut blob holder found findings passages epoch Shard _place a.b `c"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    letters = "aeioubdklmnprst"
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random text with twelve words per sentence and three sentences per line."""
    words = random_words(seed, num_words)
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def create_df(spark: SparkSession, rows: list[tuple], **types: str) -> DataFrame:
    schema = pa.schema(types.items())
    table = pa.Table.from_pylist([dict(zip(types, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, doc_id="int64", text="string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = [
        lit("extra").alias(name) for name in CLASHING_NAMES if name not in rows.columns
    ]
    return rows.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("meta"))


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
