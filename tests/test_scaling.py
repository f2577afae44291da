"""Query plan checks for scalability on large, skewed data."""

import re

import pytest

from rightsledger.catalog import jobs
from rightsledger.operators.keyed import anti_join, last_per_key, lookup
from tests.support import get_executed_plan, collect_tuples

REPORTS = {
    name: job.run
    for name, job in jobs().items()
    if "output_dir" not in job.run.__annotations__
}
FILE_DECODING_JOBS = {"validate_workbooks"}
UNICODE_NORMALISING_JOBS = {"unmapped_departments"}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on one key, and make Spark treat it as large."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8)
    key_expr = "if(id % 3 = 0, -1, nullif(id, 1))"
    return df.selectExpr("id", f"{key_expr} AS key", "sha(string(id)) AS text")


def test_skew_join_applies_when_joining_aggregated_table(skewed):
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed.join(counts_df, "key", "left"))
    assert "skew=true" in get_executed_plan(lookup(skewed, counts_df, ["key"]))
    assert "skew=true" in get_executed_plan(
        anti_join(skewed, skewed.filter("key > 9"), ["key"])
    )


def test_last_per_key_applies_partial_limit_before_shuffle(skewed):
    latest_df = last_per_key(skewed, ["key"], "id")
    pre_shuffle_plan = get_physical_plan(latest_df).split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert collect_tuples(latest_df.filter("key = -1").select("id")) == [(29_997,)]


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_avoid_plan_nodes_that_do_not_scale(spark, awkward, settings, name):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(REPORTS[name](spark, awkward))
    assert not re.search("Broadcast|Cartesian", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert bool(re.search("Python|InArrow", plan)) == (
        name in FILE_DECODING_JOBS | UNICODE_NORMALISING_JOBS
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("snapshot_delta", "EqualTo(export_id,8)"),
        ("filter_period_range", "In(period"),
        ("review_scope", "EqualTo(classification,lange overname)"),
        ("search_archive", "EqualTo(status,Deleted)"),
    ],
)
def test_reports_use_predicate_pushdown_and_column_pruning(
    spark, awkward, settings, name, pushed
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_physical_plan(REPORTS[name](spark, awkward))
    assert pushed in plan
    assert "remarks" not in plan


def test_prepare_export_does_not_shuffle(spark, awkward):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        REPORTS["prepare_export"](spark, awkward)
    )
