"""Quality reports comparing completed reviews with each other, upstream and model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
)

from rightsledger.functions.text import trim_to_null
from rightsledger.operators.reviews import filter_answers, latest_answers
from rightsledger.plans import common_sql as sql
from rightsledger.schema import DELETED, KEY
from rightsledger.sources.dataset import Source, open_dataset


def conflicting_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return the items whose completed reviews have conflicting classes."""
    return (
        filter_answers(open_dataset(spark, source).saved_rows())
        .groupBy(KEY)
        .agg(
            count("*").alias("answers"),
            count_distinct("sheet_id").alias("sheet_count"),
            expr("sort_array(collect_set(manual_classification)) AS classes"),
            expr(
                "max_by(manual_classification, struct(modified_at, row_id)) AS latest_class"
            ),
            expr("(min(faculty) != max(faculty)) IS TRUE AS across_faculties"),
        )
        .filter("size(classes) > 1")
        .withColumn("classes", array_join("classes", "|"))
    )


def import_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether upstream has applied each item's latest answer or changed the item since."""
    dataset = open_dataset(spark, source)
    answers = latest_answers(dataset.faculty_rows()).selectExpr(
        KEY,
        "faculty",
        "manual_classification AS answer",
        "last_change AS reviewed_version",
    )
    upstream = dataset.newest_items().selectExpr(
        KEY,
        "row_id",
        "status",
        "last_change",
        "manual_classification AS upstream_value",
    )
    return answers.join(upstream, KEY, "left").selectExpr(
        KEY,
        "faculty",
        "answer",
        "upstream_value",
        f"""CASE WHEN row_id IS NULL THEN 'gone'
                 WHEN status = '{DELETED}' THEN 'deleted'
                 WHEN coalesce(upstream_value, '') = '' THEN 'pending'
                 WHEN upstream_value = answer THEN 'applied'
                 ELSE 'different' END AS outcome""",
        "if(row_id IS NULL, NULL, last_change IS DISTINCT FROM reviewed_version) AS changed_since",
    )


def prediction_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a per-faculty confusion matrix of upstream predictions against the latest answers."""
    return (
        latest_answers(open_dataset(spark, source).faculty_rows())
        .groupBy(
            "faculty",
            coalesce(trim_to_null("ml_prediction"), lit("none")).alias("predicted"),
            col("manual_classification").alias("answer"),
        )
        .agg(count("*").alias("items"))
        .selectExpr(
            "*",
            "predicted = answer AS agrees",
            "items / sum(items) OVER (PARTITION BY faculty, predicted) AS share_of_predicted",
            "items / sum(items) OVER (PARTITION BY faculty, answer) AS share_of_answer",
        )
    )


CONFLICTING_REVIEWS_SQL = f"""
WITH {sql.SHEET_CTES}
SELECT material_id, count(*) AS answers, count(DISTINCT sheet_id) AS sheet_count,
       string_agg(DISTINCT manual_classification, '|' ORDER BY manual_classification) AS classes,
       last(manual_classification ORDER BY modified_at, row_id) AS latest_class,
       count(DISTINCT faculty) > 1 AS across_faculties
FROM answers GROUP BY material_id HAVING count(DISTINCT manual_classification) > 1
"""

IMPORT_RECONCILIATION_SQL = f"""
WITH {sql.EXPORT_CTES}, {sql.SHEET_CTES}
SELECT a.material_id, a.faculty, a.manual_classification AS answer,
       i.manual_classification AS upstream_value,
       CASE WHEN i.material_id IS NULL THEN 'gone' WHEN i.status = 'Deleted' THEN 'deleted'
            WHEN upstream_value IS NULL OR upstream_value = '' THEN 'pending'
            WHEN upstream_value = answer THEN 'applied' ELSE 'different' END AS outcome,
       if(i.material_id IS NULL, NULL, i.last_change IS DISTINCT FROM a.last_change)
           AS changed_since
FROM latest_answers a LEFT JOIN newest_items i ON a.material_id = i.material_id
"""

PREDICTION_AGREEMENT_SQL = f"""
WITH {sql.SHEET_CTES}
SELECT faculty, predicted, answer, count(*) AS items, predicted = answer AS agrees,
       count(*) / sum(count(*)) OVER (PARTITION BY faculty, predicted) AS share_of_predicted,
       count(*) / sum(count(*)) OVER (PARTITION BY faculty, answer) AS share_of_answer
FROM (SELECT faculty, coalesce(nullif(trim(ml_prediction, ' '), ''), 'none') AS predicted,
             manual_classification AS answer
      FROM latest_answers)
GROUP BY faculty, predicted, answer
"""
