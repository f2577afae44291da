"""Class suggestions for unreviewed items and faculty suggestions for unmapped items.

Both jobs train only on data from before a cutoff date. They return the remaining items with their
true label where available, so the output also serves as a holdout test set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rightsledger.models import classifier
from rightsledger.models.classifier import value_tokens_sql, word_tokens_sql
from rightsledger.operators.reviews import latest_answers
from rightsledger.runtime import materialize
from rightsledger.schema import KEY
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Source, open_dataset

TRAIN_BEFORE = date(2024, 12, 1)
CLASS_MODEL_DIR = "models/classification"
FACULTY_MODEL_DIR = "models/faculty"

# Document features available before review. Size features are bucketed on a log scale.
METADATA_TOKENS = value_tokens_sql(
    prediction="ml_prediction",
    sure_prediction="concat(ml_prediction, ml_confidence DIV 20)",
    kind="material_kind",
    file_type="lower(file_type)",
    in_collection="in_collection",
    identifiers="concat(nullif(isbn, '') IS NULL, nullif(doi, '') IS NULL)",
    own_work="author = owner",
    published="publisher IS NOT NULL",
    pages="floor(log2(count_pages))",
    words_per_page="floor(log2(try_divide(count_words, count_pages)))",
    pictures_per_page="floor(log2(try_divide(count_pictures, count_pages)))",
)
CLASS_TOKENS = f"concat({METADATA_TOKENS}, {word_tokens_sql('title')}, {word_tokens_sql('publisher')})"

# The constant token keeps the vocabulary from being empty when no item has any text.
FACULTY_TOKENS = f"concat(array('item'), {word_tokens_sql('course_name')}, {word_tokens_sql('title')})"


def predict_manual_classification(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on reviews saved before ``train_before`` and predict a class for the remaining items.

    The model is saved so that :func:`score_items` can apply it to later exports.
    """
    dataset = open_dataset(spark, source)
    labels = latest_answers(dataset.faculty_rows()).selectExpr(
        KEY, "manual_classification AS label", "modified_at"
    )
    items = (
        dataset.newest_items()
        .join(labels, KEY, "left")
        .selectExpr(
            KEY,
            "label",
            "ml_prediction",
            f"{CLASS_TOKENS} AS tokens",
            f"date(modified_at) < DATE '{train_before}' AS is_example",
        )
    )
    return _train_and_predict(
        items, "label", Workspace(spark, output_dir).path(CLASS_MODEL_DIR)
    )


def suggest_faculty(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on the course names and titles of mapped items and predict a faculty for the rest."""
    dataset = open_dataset(spark, source)
    department_map = dataset["department_map"].selectExpr(
        "department", "nullif(faculty, '') AS known_faculty"
    )
    items = (
        dataset.newest_items()
        .join(department_map, "department", "left")
        .selectExpr(
            KEY,
            "department",
            "known_faculty",
            f"{FACULTY_TOKENS} AS tokens",
            f"known_faculty IS NOT NULL AND uploaded_on < DATE '{train_before}' AS is_example",
        )
    )
    model_dir = Workspace(spark, output_dir).path(FACULTY_MODEL_DIR)
    return _train_and_predict(items, "known_faculty", model_dir)


def score_items(items: DataFrame, output_dir: str) -> DataFrame:
    """Predict a class for each item using the latest model saved in ``output_dir``."""
    spark = items.sparkSession
    model = classifier.load_model(
        spark, Workspace(spark, output_dir).path(CLASS_MODEL_DIR)
    )
    tokenized = items.selectExpr("*", f"{CLASS_TOKENS} AS tokens")
    return classifier.suggest(model, tokenized).drop("tokens")


def _train_and_predict(items: DataFrame, label_col: str, model_dir: str) -> DataFrame:
    items = materialize(items)
    model = classifier.train(items.filter("is_example"), label_col)
    if model:
        classifier.save_model(items.sparkSession, model, model_dir)
    holdout_df = items.filter("is_example IS NOT TRUE")
    return classifier.suggest(model, holdout_df).drop("tokens", "is_example")
