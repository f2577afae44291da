"""Item version history and change tracking.

Windows are partitioned by item after deduplicating within each export, so a window partition has
at most one row per export, regardless of how often an id occurs in the input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    expr,
    first,
    isnull,
    lag,
    last,
    lead,
    row_number,
    sort_array,
    struct,
)

from rightsledger.functions.text import to_struct, diff_field_names
from rightsledger.operators.exports import (
    EXPORT_ORDER,
    item_history_window,
    deduplicate_export_items,
    drop_null_keys,
    find_duplicate_items,
    detect_state_changes,
    with_kept_row_id,
)
from rightsledger.operators.graphs import follow_links
from rightsledger.operators.routing import route
from rightsledger.plans import common_sql as sql
from rightsledger.runtime import materialize
from rightsledger.schema import DESCRIPTIVE_COLUMNS, KEY, TRACKED
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Source, open_dataset


def version_chain(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Record every state of each item as a linked version, including changes later reverted.

    Writes the tables ``latest_versions`` and ``old_versions``. Versions are numbered from an item's
    first export onward, so existing numbers and links stay stable when later exports arrive.
    """
    workspace = Workspace(spark, output_dir)
    df = open_dataset(spark, source).dated_rows()
    links_df = (
        detect_state_changes(deduplicate_export_items(df), TRACKED)
        .withColumns(
            {
                "version_no": row_number().over(item_history_window()),
                "superseded_on": lead("retrieved_on").over(item_history_window()),
            }
        )
        .selectExpr(
            "row_id",
            "version_no",
            "nullif(version_no - 1, 0) AS previous_version",
            "array_join(slice(sequence(1, version_no), 1, version_no - 1), ',') AS old_versions",
            "retrieved_on AS last_modified",
            "superseded_on",
        )
    )
    # The windows only process the tracked columns, so join back to get the full rows.
    versions_df = df.join(links_df, "row_id")
    is_latest = isnull("superseded_on")
    return workspace.store_split(
        versions_df, is_latest, "latest_versions", "old_versions"
    ).select(
        KEY,
        "version_no",
        "previous_version",
        "old_versions",
        "export_id",
        "last_modified",
        "superseded_on",
        "title",
        *TRACKED,
    )


def resolve_old_versions(spark: SparkSession, source: Source) -> DataFrame:
    """List the predecessors of each stored version and flag broken or cyclic chains."""
    history_df = open_dataset(spark, source).stored("item_history")
    links_df = history_df.select("version_id", KEY, "previous_version")
    return follow_links(links_df, "version_id", "previous_version").selectExpr(
        "version_id",
        KEY,
        "size(path) AS depth",
        "coalesce(try_element_at(path, -1), version_id) AS oldest_version",
        "array_join(path, ',') AS old_versions",
        "ending",
    )


def reverted_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find reversions to an earlier state, which a history of distinct states doesn't record."""
    prior_same_state_window = (
        Window.partitionBy(KEY, *TRACKED)
        .orderBy(*EXPORT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicate_export_items(open_dataset(spark, source).dated_rows())
        .withColumn("preceding_export_id", lag("export_id").over(item_history_window()))
        .withColumns(
            {
                "first_export_id": first("export_id").over(prior_same_state_window),
                "last_export_id": last("export_id").over(prior_same_state_window),
            }
        )
        .filter("last_export_id != preceding_export_id")
        .select(KEY, "export_id", "first_export_id", "last_export_id", *TRACKED)
    )


def silent_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find changes that the weekly distribution misses because ``last_change`` wasn't updated."""
    df = drop_null_keys(open_dataset(spark, source).dated_rows())
    # The comparison needs full rows, so deduplicate with a lookup to avoid a shuffle.
    marked_df = with_kept_row_id(df, materialize(find_duplicate_items(df)))
    deduplicated_df = marked_df.filter("kept_row_id IS NULL OR row_id = kept_row_id")
    return (
        deduplicated_df.select(
            KEY, *EXPORT_ORDER, to_struct(DESCRIPTIVE_COLUMNS).alias("new")
        )
        .withColumns(
            {
                "old": lag("new").over(item_history_window()),
                "previous_export_id": lag("export_id").over(item_history_window()),
            }
        )
        .filter("old.last_change <=> new.last_change AND old != new")
        .withColumn("changed", diff_field_names("old", "new", DESCRIPTIVE_COLUMNS))
        .selectExpr(
            KEY,
            "export_id",
            "previous_export_id",
            "array_join(changed, ',') AS changed_columns",
            f"arrays_overlap(changed, array{TRACKED}) AS tracked_changed",
        )
    )


def classification_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count classification transitions per faculty, and how many resulted from a review."""
    dataset = open_dataset(spark, source)
    transitions_df = detect_state_changes(
        deduplicate_export_items(dataset.dated_rows()), ["classification"]
    )
    return (
        route(transitions_df.filter("before IS NOT NULL"), dataset["department_map"])
        .groupBy(
            "bucket",
            expr("before.classification AS old_classification"),
            expr("classification AS new_classification"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct(KEY).alias("items"),
            expr("count_if(manual_classification = classification) AS by_review"),
        )
    )


def replay_current_strict_nulls(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild ``current`` without null-safe comparison and flag the items left stale.

    A change to or from null doesn't trigger an update. Whether a row is applied depends on earlier
    updates, so each item's rows are folded in order instead of merged as a set. Consecutive
    duplicate states can't trigger an update and are dropped before the fold.
    """
    change_condition = " OR ".join(
        f"stored.state.{name} != next.state.{name}" for name in TRACKED
    )
    replay_expr = f"""aggregate(
        timeline,
        named_struct('state', timeline[0].state, 'updates', 0L),
        (stored, next) -> if({change_condition},
            named_struct('state', next.state, 'updates', stored.updates + 1), stored))"""
    timeline_entry = struct(*EXPORT_ORDER, to_struct(TRACKED).alias("state"))
    return (
        detect_state_changes(
            deduplicate_export_items(open_dataset(spark, source).dated_rows()), TRACKED
        )
        .groupBy(KEY)
        .agg(sort_array(collect_list(timeline_entry)).alias("timeline"))
        .selectExpr(
            KEY,
            f"{replay_expr} AS final",
            "element_at(timeline, -1).state AS last_seen",
        )
        .selectExpr(
            KEY, "final.state.*", "final.updates", "final.state != last_seen AS stale"
        )
    )


_TIMELINE_WINDOW_SQL = "timeline AS (PARTITION BY material_id ORDER BY position)"

VERSION_CHAIN_SQL = f"""
WITH {sql.EXPORT_CTES},
starts AS (
    SELECT * FROM items WINDOW {_TIMELINE_WINDOW_SQL}
    QUALIFY lag(({sql.TRACKED_COLUMNS})) OVER timeline IS DISTINCT FROM ({sql.TRACKED_COLUMNS}))
SELECT material_id, (row_number() OVER timeline)::INT AS version_no,
       nullif(version_no - 1, 0) AS previous_version,
       array_to_string(range(1, version_no), ',') AS old_versions,
       export_id, retrieved_on AS last_modified, lead(retrieved_on) OVER timeline AS superseded_on,
       title, {sql.TRACKED_COLUMNS}
FROM starts WINDOW {_TIMELINE_WINDOW_SQL}
"""

RESOLVE_OLD_VERSIONS_SQL = """
WITH RECURSIVE walks AS (
    SELECT version_id, material_id, [version_id] AS visited, previous_version AS link
    FROM stored_history
    UNION ALL
    SELECT w.version_id, w.material_id, list_append(visited, link), h.previous_version
    FROM walks w JOIN stored_history h ON h.version_id = link
    WHERE NOT list_contains(visited, link))
SELECT version_id, material_id, (len(visited) - 1)::INT AS depth, visited[-1] AS oldest_version,
       array_to_string(visited[2:], ',') AS old_versions,
       CASE WHEN link IS NULL THEN 'complete' WHEN list_contains(visited, link) THEN 'cycle'
            ELSE 'broken' END AS ending
FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY version_id)
"""

REVERTED_CHANGES_SQL = f"""
WITH {sql.EXPORT_CTES},
changes AS (
    SELECT * FROM items WINDOW {_TIMELINE_WINDOW_SQL}
    QUALIFY lag(({sql.TRACKED_COLUMNS})) OVER timeline IS DISTINCT FROM ({sql.TRACKED_COLUMNS}))
SELECT c.material_id, c.export_id, arg_min(e.export_id, e.position) AS first_export_id,
       arg_max(e.export_id, e.position) AS last_export_id, {sql.format_columns(TRACKED, "c.{}")}
FROM changes c JOIN items e
  ON c.material_id = e.material_id AND e.position < c.position AND {sql.tracked_columns_equal("c", "e")}
GROUP BY ALL
"""

_CONSECUTIVE_ROWS_JOIN = f"""
(SELECT *, lag(row_id) OVER timeline AS earlier_row FROM items WINDOW {_TIMELINE_WINDOW_SQL}) later
JOIN items earlier ON earlier.row_id = later.earlier_row
"""
_CHANGED_COLUMN_TEMPLATE = "if(earlier.{} IS DISTINCT FROM later.{}, '{}', NULL)"

SILENT_CHANGES_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT later.material_id, later.export_id, earlier.export_id AS previous_export_id,
       concat_ws(',', {sql.format_columns(DESCRIPTIVE_COLUMNS, _CHANGED_COLUMN_TEMPLATE)}) AS changed_columns,
       NOT ({sql.tracked_columns_equal("earlier", "later")}) AS tracked_changed
FROM {_CONSECUTIVE_ROWS_JOIN}
WHERE earlier.last_change IS NOT DISTINCT FROM later.last_change AND changed_columns != ''
"""

CLASSIFICATION_TRANSITIONS_SQL = f"""
WITH {sql.EXPORT_CTES}
SELECT later.bucket, earlier.classification AS old_classification,
       later.classification AS new_classification, count(*) AS transitions,
       count(DISTINCT later.material_id) AS items,
       count(*) FILTER (later.manual_classification = later.classification) AS by_review
FROM {_CONSECUTIVE_ROWS_JOIN}
WHERE earlier.classification IS DISTINCT FROM later.classification
GROUP BY ALL
"""

REPLAY_CURRENT_STRICT_NULLS_SQL = f"""
WITH RECURSIVE {sql.EXPORT_CTES},
steps AS (
    SELECT material_id, row_number() OVER timeline AS step, struct_pack({sql.TRACKED_COLUMNS}) AS seen
    FROM items WINDOW {_TIMELINE_WINDOW_SQL}),
replay AS (
    SELECT material_id, step, seen, seen AS kept, 0::BIGINT AS updates FROM steps WHERE step = 1
    UNION ALL
    SELECT material_id, step, seen, if(differs, seen, kept), updates + if(differs, 1, 0)
    FROM (SELECT s.*, kept, updates,
                 {sql.format_columns(TRACKED, "kept.{} != s.seen.{}", " OR ")} AS differs
          FROM replay r JOIN steps s ON s.material_id = r.material_id AND s.step = r.step + 1))
SELECT material_id, kept.*, updates, kept IS DISTINCT FROM seen AS stale
FROM replay QUALIFY step = max(step) OVER (PARTITION BY material_id)
"""
