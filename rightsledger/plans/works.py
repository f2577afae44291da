"""Identify items that are copies of the same work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lower

from rightsledger.functions.text import null_if_empty, trim_to_null
from rightsledger.operators.graphs import connected_components, relabel
from rightsledger.operators.keyed import lookup
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import materialize
from rightsledger.schema import KEY
from rightsledger.sources.dataset import Source, open_dataset


def same_work_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group items transitively linked by ISBN or DOI, so each work needs only one review.

    To avoid pairwise matching, each identifier is represented by its minimum item id. Only items
    with both an ISBN and a DOI add an edge, between the two representatives. Even a skewed value,
    such as a placeholder shared by a third of all items, is therefore a single node.
    """
    items_df = (
        open_dataset(spark, source)
        .newest_items()
        .select(
            KEY,
            null_if_empty("manual_classification").alias("verdict"),
            lower(trim_to_null("isbn")).alias("isbn"),
            lower(trim_to_null("doi")).alias("doi"),
        )
    )
    items_df = linked_df = materialize(items_df)
    for identifier, endpoint in (("isbn", "a"), ("doi", "b")):
        representatives_df = items_df.groupBy(identifier).agg(
            F.min(KEY).alias(endpoint)
        )
        linked_df = lookup(linked_df, representatives_df, [identifier])
    initial_labels_df = linked_df.selectExpr(
        KEY, "verdict", f"coalesce(a, b, {KEY}) AS work"
    )
    members_df = relabel(
        initial_labels_df, "work", connected_components(linked_df.select("a", "b"))
    )
    members_df = materialize(members_df)
    groups_df = members_df.groupBy("work").agg(
        F.min(KEY).alias("group_id"),
        count("*").alias("group_size"),
        count("verdict").alias("classified_items"),
        count_distinct("verdict").alias("class_count"),
    )
    return lookup(members_df, groups_df, ["work"]).drop("work", "verdict")


SAME_WORK_GROUPS_SQL = f"""
WITH RECURSIVE {sql.EXPORT_CTES},
marks AS (
    SELECT material_id, unnest(['isbn ' || lower(nullif(trim(isbn, ' '), '')),
                                'doi ' || lower(nullif(trim(doi, ' '), ''))]) AS mark
    FROM newest_items),
links AS (SELECT DISTINCT a.mark, b.mark AS other FROM marks a JOIN marks b USING (material_id)),
reached AS (
    SELECT mark, min(material_id) AS member FROM marks WHERE mark IS NOT NULL GROUP BY mark
    UNION
    SELECT other, member FROM reached JOIN links USING (mark)),
members AS (
    SELECT material_id, least(material_id, min(member)) AS group_id
    FROM marks LEFT JOIN reached USING (mark) GROUP BY material_id)
SELECT material_id, group_id, count(*) OVER work AS group_size,
       count(nullif(manual_classification, '')) OVER work AS classified_items,
       count(DISTINCT nullif(manual_classification, '')) OVER work AS class_count
FROM members JOIN newest_items USING (material_id) WINDOW work AS (PARTITION BY group_id)
"""
