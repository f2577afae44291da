"""Bag-of-tokens classifier.

Uses multinomial naive Bayes on hashed tokens, so no token is ever dropped. Training takes a few
counting passes regardless of data volume, the model size is bounded, and scoring requires no
shuffle.
"""

import uuid
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit

from rightsledger.storage import Storage

NUM_HASH_BUCKETS = 1 << 20
SMOOTHING = 0.5

# Only non-empty hash buckets become features: smoothing the empty ones would penalize rare classes.
_HASHING_SQL = f"""
SELECT *, transform(tokens, token -> string(pmod(xxhash64(token), {NUM_HASH_BUCKETS}))) AS slots
FROM __THIS__
"""


def word_tokens_sql(column: str) -> str:
    """Build SQL that extracts a column's distinct lowercase words, prefixed with the column name."""
    words = rf"regexp_extract_all(lower(coalesce({column}, '')), r'\p{{L}}+', 0)"
    return f"transform(array_distinct({words}), word -> concat('{column}:', word))"


def value_tokens_sql(**expressions: str) -> str:
    """Build SQL for one ``name=value`` token per expression. Nulls produce an empty value."""
    tokens = (
        f"concat('{name}=', coalesce(string({sql}), ''))"
        for name, sql in expressions.items()
    )
    return f"array({', '.join(tokens)})"


def train(train_df: DataFrame, label_col: str) -> PipelineModel | None:
    """Fit a model on the ``tokens`` array column, or return ``None`` if ``train_df`` is empty."""
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol=label_col, outputCol="label_index", stringOrderType="alphabetAsc"
        ),
        SQLTransformer(statement=_HASHING_SQL),
        CountVectorizer(
            inputCol="slots", outputCol="features", vocabSize=NUM_HASH_BUCKETS
        ),
        NaiveBayes(labelCol="label_index", smoothing=SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(train_df)


def suggest(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the most probable label as ``suggested``, and its probability as ``confidence``.

    Naive Bayes is overconfident, so use this uncalibrated probability only to rank suggestions.
    """
    if model is None:
        return df.selectExpr(
            "*", "string(NULL) AS suggested", "double(NULL) AS confidence"
        )
    indexer, hasher, vectorizer, naive_bayes = model.stages
    predictions = naive_bayes.transform(vectorizer.transform(hasher.transform(df)))
    return predictions.select(
        *df.columns,
        lit(indexer.labels)[col("prediction").cast("int")].alias("suggested"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a new model version in ``model_dir``, publishing it only once it is fully written."""
    storage = Storage(spark)
    name = f"model-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    with storage.temporary_folder(model_dir) as staging_dir:
        model.save(staging_dir)
        storage.publish(staging_dir, f"{model_dir}/{name}")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the most recently saved model from ``model_dir``."""
    names = [
        name for name in Storage(spark).children(model_dir) if name.startswith("model-")
    ]
    if not names:
        raise FileNotFoundError(f"There is no model in {model_dir}.")
    return PipelineModel.load(f"{model_dir}/{names[-1]}")
