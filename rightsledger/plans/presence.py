"""Reports on item presence across exports and point-in-time item state."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lag,
    lead,
    row_number,
)

from rightsledger.functions.workflow import is_deleted, is_done
from rightsledger.operators.columns import union_by_name
from rightsledger.operators.exports import (
    ROW_ORDER,
    item_history_window,
    deduplicate_export_items,
    drop_null_keys,
    with_export_position,
)
from rightsledger.operators.keyed import last_per_key, lookup, semi_join
from rightsledger.plans import common_sql as sql
from rightsledger.schema import KEY, TRACKED
from rightsledger.sources.dataset import Source, open_dataset

AUDIT_DATES = (date(2024, 8, 31), date(2024, 11, 18), date(2024, 12, 31))


def first_seen_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's first and last seen dates across the stored history and all exports."""
    dataset = open_dataset(spark, source)
    observations = union_by_name(
        dataset.dated_rows().select(KEY, "retrieved_on", "export_id"),
        dataset.stored("item_history").select(KEY, "retrieved_on"),
    )
    # collect_set needs one fewer shuffle than two distinct counts. The set sizes are bounded by
    # the number of dates and exports.
    return (
        drop_null_keys(observations)
        .groupBy(KEY)
        .agg(
            F.min("retrieved_on").alias("first_seen"),
            F.max("retrieved_on").alias("last_seen"),
            expr("bigint(size(collect_set(retrieved_on))) AS days_seen"),
            expr("bigint(size(collect_set(export_id))) AS export_count"),
        )
    )


def export_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, returning, changed and missing items in each export versus the previous one."""
    dataset = open_dataset(spark, source)
    exports = with_export_position(dataset["export_files"])
    item_window = Window.partitionBy(KEY).orderBy("position")
    items = (
        deduplicate_export_items(dataset["export_rows"])
        .join(exports, "export_id")
        .withColumns(
            {
                "gap": col("position") - lag("position").over(item_window),
                "is_same": lag("last_change")
                .over(item_window)
                .eqNullSafe(col("last_change")),
                "is_deleted": is_deleted(),
                "next_seen_in": lead("export_id").over(item_window),
            }
        )
    )
    metrics = {
        "items": "true",
        "new_items": "gap IS NULL",
        "returned_items": "gap > 1",
        "changed_items": "gap = 1 AND NOT is_same",
        "unchanged_items": "gap = 1 AND is_same",
        "deleted_items": "gap = 1 AND NOT is_same AND is_deleted",
    }
    # Count each item in its own export, and as vanished in the next export if it is absent there.
    missing_from = "nullif(next_export_id, next_seen_in)"
    counts = (
        items.selectExpr(
            "*", f"stack(2, export_id, true, {missing_from}, false) AS (at, is_there)"
        )
        .filter("at IS NOT NULL")
        .groupBy(col("at").alias("export_id"))
        .agg(
            *[
                expr(f"count_if(is_there AND {cond}) AS {name}")
                for name, cond in metrics.items()
            ],
            expr("count_if(NOT is_there) AS vanished_items"),
        )
    )
    return (
        exports.select("export_id", "retrieved_on")
        .join(counts, "export_id", "left")
        .fillna(0)
    )


def item_presence_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the spans of consecutive exports containing each item (gaps and islands).

    The spans help distinguish actual removals from incomplete exports.
    """
    dataset = open_dataset(spark, source)
    rows = dataset["export_rows"]
    exports = with_export_position(
        semi_join(dataset["export_files"], rows, ["export_id"])
    )
    presence = (
        drop_null_keys(rows)
        .select(KEY, "export_id")
        .distinct()
        .join(exports, "export_id")
    )
    cumulative_missed = col("position") - row_number().over(
        Window.partitionBy(KEY).orderBy("position")
    )
    spans = (
        presence.withColumn("missed", cumulative_missed.cast("bigint"))
        .groupBy(KEY, "missed")
        .agg(
            F.min("retrieved_on").alias("first_seen"),
            F.max("retrieved_on").alias("last_seen"),
            count("*").alias("export_count"),
            bool_or(isnull("next_export_id")).alias("ongoing"),
        )
    )
    span_window = Window.partitionBy(KEY).orderBy("missed")
    return spans.select(
        KEY,
        row_number().over(span_window).alias("span_no"),
        "first_seen",
        "last_seen",
        "export_count",
        (col("missed") - lag("missed").over(span_window)).alias("missed_before"),
        "ongoing",
    )


def vanished_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return items missing from the latest export, with a count of living sheets listing each."""
    dataset = open_dataset(spark, source)
    latest_export_ids = [export.export_id for export in dataset.exports(last=1)]
    observations = union_by_name(
        drop_null_keys(dataset.dated_rows()).select(
            KEY, "title", "status", "retrieved_on", *ROW_ORDER
        ),
        dataset.stored("current").select(KEY, "title", "status"),
    )
    in_latest_export = col("export_id").isin(latest_export_ids).eqNullSafe(True)
    sheet_counts = (
        dataset["living_rows"]
        .groupBy(KEY)
        .agg(count_distinct("sheet_name").alias("sheets"))
    )
    return (
        last_per_key(observations, [KEY], *ROW_ORDER)
        .filter(~in_latest_export)
        .join(sheet_counts, KEY, "left")
        .withColumn("announced", is_deleted())
        .selectExpr(
            KEY,
            "retrieved_on AS last_seen",
            "title",
            "status",
            "announced",
            "coalesce(sheets, 0) AS living_sheets",
        )
    )


def state_as_of(
    spark: SparkSession, source: Source, audit_dates: Sequence[date] = AUDIT_DATES
) -> DataFrame:
    """Return each item's state as of each audit date, using the stored history and the exports.

    Each observation is assigned to the first audit date on or after it. The latest one per item
    and audit date is then forward-filled, so the observations are shuffled only once regardless
    of the number of dates.
    """
    if not audit_dates:
        raise ValueError("Name at least one audit date.")
    dataset = open_dataset(spark, source)
    cutoffs = [f"DATE '{day}'" for day in sorted(set(audit_dates))]
    state_columns = (KEY, "retrieved_on AS seen_on", "title", *TRACKED)
    observations = union_by_name(
        dataset.dated_rows().selectExpr(
            *state_columns, "'export' AS source", *ROW_ORDER
        ),
        dataset.stored("item_history").selectExpr(
            *state_columns, "'history' AS source", "version_id"
        ),
    )
    audit_cases = " ".join(
        f"WHEN seen_on <= {day} THEN {i}" for i, day in enumerate(cutoffs, 1)
    )
    eligible_rows = drop_null_keys(observations).filter(f"seen_on <= {cutoffs[-1]}")
    latest_states = last_per_key(
        eligible_rows.selectExpr("*", f"CASE {audit_cases} END AS audit"),
        [KEY, "audit"],
        "seen_on",
        *ROW_ORDER,
        "version_id",
    )
    superseded_at = lead("audit", 1, len(cutoffs) + 1).over(
        Window.partitionBy(KEY).orderBy("audit")
    )
    return latest_states.withColumn("outdone_at", superseded_at).selectExpr(
        f"explode(slice(array({', '.join(cutoffs)}), audit, outdone_at - audit)) AS as_of",
        KEY,
        "seen_on",
        "source",
        "title",
        *TRACKED,
    )


def state_at_review(spark: SparkSession, source: Source) -> DataFrame:
    """Join each completed review to its item's upstream state as of the sheet's save time.

    Each state is valid until the item's next export, so at most one can match a review.
    """
    dataset = open_dataset(spark, source)
    states = (
        deduplicate_export_items(dataset.dated_rows())
        .withColumn("valid_until", lead("created_at").over(item_history_window()))
        .selectExpr(
            KEY,
            "export_id",
            "classification",
            "status",
            "last_change",
            "created_at AS valid_from",
            "valid_until",
        )
    )
    reviews = dataset.saved_rows().filter(is_done())
    reviews = reviews.selectExpr(
        "row_id", KEY, "modified_at", "last_change AS reviewed_version"
    )
    as_of_condition = "valid_from <= modified_at AND (modified_at < valid_until OR valid_until IS NULL)"
    return lookup(reviews, states, [KEY], condition=as_of_condition).selectExpr(
        "row_id",
        KEY,
        "export_id",
        "classification",
        "status",
        "last_change",
        "if(export_id IS NULL, NULL, last_change IS DISTINCT FROM reviewed_version) AS outdated",
    )


FIRST_SEEN_DATE_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT material_id, min(retrieved_on) AS first_seen, max(retrieved_on) AS last_seen,
       count(DISTINCT retrieved_on) AS days_seen, count(DISTINCT export_id) AS export_count
FROM (SELECT material_id, retrieved_on, export_id FROM dated
      UNION ALL SELECT material_id, retrieved_on, NULL FROM stored_history)
WHERE material_id IS NOT NULL GROUP BY ALL
"""

EXPORT_CHURN_SQL = f"""
WITH {sql.EXPORT_CTES},
moves AS (
    SELECT coalesce(later.position, earlier.position + 1) AS position, later.status,
           CASE WHEN later.material_id IS NULL THEN 'vanished'
                WHEN later.row_id IN (SELECT row_id FROM first_items) THEN 'new'
                WHEN earlier.material_id IS NULL THEN 'returned'
                WHEN earlier.last_change IS DISTINCT FROM later.last_change THEN 'changed'
                ELSE 'unchanged' END AS move
    FROM items later FULL JOIN items earlier
      ON later.material_id = earlier.material_id AND later.position = earlier.position + 1)
SELECT export_id, retrieved_on, count(*) FILTER (move != 'vanished') AS items,
       count(*) FILTER (move = 'new') AS new_items,
       count(*) FILTER (move = 'returned') AS returned_items,
       count(*) FILTER (move = 'changed') AS changed_items,
       count(*) FILTER (move = 'unchanged') AS unchanged_items,
       count(*) FILTER (move = 'changed' AND status = 'Deleted') AS deleted_items,
       count(*) FILTER (move = 'vanished') AS vanished_items
FROM exports LEFT JOIN moves USING (position) GROUP BY ALL
"""

ITEM_PRESENCE_SPANS_SQL = f"""
WITH {sql.EXPORT_CTES},
sequence AS (
    SELECT export_id, row_number() OVER (ORDER BY position) AS place, count(*) OVER () AS places
    FROM exports SEMI JOIN export_rows USING (export_id)),
gaps AS (
    SELECT *, place - lag(place) OVER (PARTITION BY material_id ORDER BY place) - 1 AS missed
    FROM items JOIN sequence USING (export_id)),
spans AS (
    SELECT *, count(*) FILTER (missed IS DISTINCT FROM 0)
                  OVER (PARTITION BY material_id ORDER BY place) AS span_no
    FROM gaps)
SELECT material_id, span_no::INT AS span_no, min(retrieved_on) AS first_seen,
       max(retrieved_on) AS last_seen, count(*) AS export_count,
       nullif(max(missed), 0) AS missed_before, bool_or(place = places) AS ongoing
FROM spans GROUP BY ALL
"""

VANISHED_ITEMS_SQL = f"""
WITH {sql.EXPORT_CTES},
known AS (
    SELECT material_id, retrieved_on AS last_seen, title, status FROM last_items
    UNION ALL
    SELECT material_id, NULL, title, status FROM stored_current ANTI JOIN items USING (material_id))
SELECT *, status IS NOT DISTINCT FROM 'Deleted' AS announced,
       (SELECT count(DISTINCT sheet_name) FROM living_rows l
        WHERE l.material_id = known.material_id) AS living_sheets
FROM known ANTI JOIN newest_items USING (material_id)
"""

STATE_AS_OF_SQL = f"""
WITH {sql.EXPORT_CTES},
sightings AS (
    SELECT *, unnest([{sql.format_columns(map(str, AUDIT_DATES), "DATE '{}'")}]) AS as_of
    FROM (SELECT *, 'export' AS source FROM dated
          UNION ALL BY NAME SELECT *, 'history' AS source FROM stored_history))
SELECT as_of, material_id, retrieved_on AS seen_on, source, title, {sql.TRACKED_COLUMNS}
FROM sightings WHERE material_id IS NOT NULL AND retrieved_on <= as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, material_id
    ORDER BY retrieved_on DESC, source, position DESC, row_id DESC, version_id DESC) = 1
"""

STATE_AT_REVIEW_SQL = f"""
WITH {sql.EXPORT_CTES}, {sql.SHEET_CTES}
SELECT s.row_id, s.material_id, d.export_id, d.classification, d.status, d.last_change,
       if(d.row_id IS NULL, NULL, d.last_change IS DISTINCT FROM s.last_change) AS outdated
FROM saved s LEFT JOIN dated d ON s.material_id = d.material_id AND d.created_at <= s.modified_at
WHERE done
QUALIFY row_number() OVER (PARTITION BY s.row_id ORDER BY d.position DESC, d.row_id DESC) = 1
"""
