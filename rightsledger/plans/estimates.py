"""Summary statistics that scan the input once and shuffle only small partial aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    datediff,
    explode,
    expr,
    lit,
    to_date,
)

from rightsledger.functions.workflow import is_done
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.exports import drop_null_keys
from rightsledger.operators.routing import route
from rightsledger.operators.sketches import SIZE_LOG2, sketch_groups
from rightsledger.runtime import materialize
from rightsledger.schema import KEY, LONG_EXCERPT
from rightsledger.sources.dataset import Source, open_dataset

DELAY_PERCENTILES = (50, 75, 90, 99)


def approx_distinct_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct items, courses and owners by faculty and export, by faculty, and overall.

    Rollups are computed by merging the per-export HyperLogLog sketches.
    """
    dataset = open_dataset(spark, source)
    sketch_columns = {"items": KEY, "courses": "course_code", "owners": "owner"}
    rows = route(dataset["export_rows"], dataset["department_map"])
    sketches = materialize(
        sketch_groups(rows, ["bucket", "export_id"], sketch_columns, "hll")
    )
    measures = [
        expr("coalesce(sum(row_count), 0) AS row_count"),
        *[
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in sketch_columns
        ],
    ]
    grains = {"export": ["bucket", "export_id"], "bucket": ["bucket"], "total": []}
    return union_by_name(
        *[
            sketches.groupBy(*keys)
            .agg(*measures)
            .selectExpr(f"'{grain}' AS grain", "*")
            for grain, keys in grains.items()
        ]
    )


def approx_export_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate item overlap per pair of exports, as a cheap check for truncated or wrong exports.

    Each export is aggregated into one theta sketch, which avoids an item-level self-join.
    """
    rows = drop_null_keys(open_dataset(spark, source)["export_rows"])
    sketches = materialize(sketch_groups(rows, ["export_id"], {"items": KEY}, "theta"))
    export_ids = sketches.agg(collect_list("export_id")).scalar()
    pairs = sketches.withColumn("ids", export_ids).selectExpr(
        "export_id AS export_a",
        "explode(filter(ids, id -> id > export_id)) AS export_b",
    )
    for side in "ab":
        side_sketches = sketches.selectExpr(
            f"export_id AS export_{side}",
            f"items AS {side}",
            f"theta_sketch_estimate(items) AS items_{side}",
        )
        pairs = pairs.join(side_sketches, f"export_{side}")
    return pairs.selectExpr(
        "export_a",
        "export_b",
        "items_a",
        "items_b",
        f"theta_sketch_estimate(theta_union(a, b, {SIZE_LOG2})) AS items_either",
        "least(theta_sketch_estimate(theta_intersection(a, b)), items_a, items_b) AS items_both",
    )


def approx_review_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-faculty percentiles of days from an item's last change to review completion.

    Delays are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    reviews = open_dataset(spark, source).faculty_rows().filter(is_done())
    delay = datediff(to_date("modified_at"), "last_change").alias("delay_days")
    histogram = (
        reviews.filter("last_change IS NOT NULL").groupBy("faculty", delay).count()
    )
    return (
        histogram.selectExpr(
            "faculty",
            "delay_days",
            "sum(count) OVER (PARTITION BY faculty) AS reviews",
            "sum(count) OVER (PARTITION BY faculty ORDER BY delay_days) AS reviews_so_far",
        )
        .withColumn("percent", explode(lit(list(DELAY_PERCENTILES))))
        .filter("reviews_so_far * 100 >= reviews * percent")
        .groupBy("faculty", "percent", "reviews")
        .agg(F.min("delay_days").alias("delay_days"))
    )


def frequent_owners(
    spark: SparkSession, source: Source, inverse_support: int = 200
) -> DataFrame:
    """Return owners that account for at least ``1 / inverse_support`` of exported long excerpts.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    counts = (
        open_dataset(spark, source)["export_rows"]
        .filter(f"classification = '{LONG_EXCERPT}' AND owner != ''")
        .groupBy("owner")
        .agg(count("*").alias("estimated_rows"))
    )
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.withColumn("total_rows", total).filter(
        f"estimated_rows * {inverse_support} >= total_rows"
    )


FREQUENT_OWNERS_SQL = """
SELECT owner, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM export_rows WHERE classification = 'lange overname' AND owner != ''
GROUP BY owner QUALIFY estimated_rows >= 0.005 * total_rows
"""
