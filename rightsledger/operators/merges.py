"""Operators that merge exports into the three archive tables.

``current``
    One row per item. Tracked columns follow the latest export; others keep their first-seen values.
``item_history``
    One row per distinct *state*: an item together with its tracked values.
``archive``
    Every item as it was first seen.

Multiple exports are merged in a single pass, with the same result as merging them sequentially.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    last,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from rightsledger.functions.text import to_struct, quoted
from rightsledger.operators.columns import (
    require_columns,
    union_by_name,
    add_missing_columns,
)
from rightsledger.operators.exports import (
    EXPORT_ORDER,
    ROW_IDENTITY,
    ROW_ORDER,
    deduplicate_export_items,
    drop_null_keys,
    rejected_rows,
    join_full_rows,
)
from rightsledger.operators.keyed import (
    anti_join,
    first_per_key,
    last_per_key,
    lookup,
    bloom_prefilter,
    semi_join,
)
from rightsledger.runtime import Materializer, materialize
from rightsledger.schema import KEY, TRACKED

STATE_KEY = (KEY, *TRACKED)
MERGE_STATUS_COLUMNS = ("is_unlogged", "is_unarchived", "latest_state")
LINK_COLUMNS = ("version_id", "previous_version")
NUM_ID_BUCKETS = 100_000

# Sort key for an item's first-seen row: the earliest export, then the last row within that export.
FIRST_SEEN_ORDER = "struct(created_at, export_id, ~row_id AS reversed_row_id)"


def prepare_merge_inputs(
    dated_rows: DataFrame,
    current: DataFrame,
    history: DataFrame,
    archive: DataFrame,
    materializer: Materializer = materialize,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reduce export rows to those needed for the merge; most duplicate the previous week's export.

    Keeps the first row of each item and of each state flagged ``is_unlogged``. An item's first row
    also carries ``is_unarchived`` and ``latest_state``, which holds the position and tracked values
    of its latest occurrence.

    Rows are classified using only the key and the tracked columns. Returns three DataFrames:

    1. The rows to be written to at least one table, with all columns.
    2. The remaining rows, with only the narrow set of columns.
    3. The candidates for :func:`find_quarantine_rows`, whose id is null or duplicated.

    The first and third come from the same join. Materialize them together so that they share its
    scan and shuffle.
    """
    narrow = require_columns(dated_rows, STATE_KEY).select(
        *STATE_KEY, *ROW_ORDER, "retrieved_on"
    )
    classified = materializer(
        _classify_rows(
            deduplicate_export_items(narrow, with_runner_up=True),
            current,
            history,
            archive,
        )
    )
    full_rows = _join_source_rows(
        dated_rows, classified.filter("_is_stored IS NOT TRUE")
    )
    columns = [*ROW_IDENTITY, *map(quoted, dated_rows.drop(*ROW_IDENTITY).columns)]
    return (
        full_rows.filter("NOT is_runner_up").select(*columns, *MERGE_STATUS_COLUMNS),
        classified.filter("_is_stored").drop("_is_stored", "is_runner_up"),
        full_rows.filter(f"is_runner_up OR {KEY} IS NULL").select(*columns),
    )


def _join_source_rows(dated_rows: DataFrame, classified: DataFrame) -> DataFrame:
    """Join classified rows back to their full source rows.

    A row flagged ``is_runner_up`` matches all of the item's rows in that export. Rows with a null
    id are also kept. Most other rows are filtered out during the scan.
    """
    # Rows with a null id share the hash 0, which always passes the Bloom filter.
    key_hash = expr(f"if({KEY} IS NULL, 0L, xxhash64(export_id, {KEY})) AS _code")
    hashes = classified.select(key_hash).union(
        classified.sparkSession.range(1, numPartitions=1)
    )
    candidates = bloom_prefilter(
        dated_rows.select("*", key_hash), hashes, ["_code"]
    ).drop("_code")
    join_keys = ["export_id", KEY]
    classified = classified.selectExpr(
        *join_keys, "row_id AS _line", "is_runner_up", *MERGE_STATUS_COLUMNS
    )
    return lookup(
        candidates, classified, join_keys, condition="is_runner_up OR row_id = _line"
    )


def _classify_rows(
    items: DataFrame, current: DataFrame, history: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the rows relevant to the merge, with their merge status columns.

    ``_is_stored`` is true when no table needs the full row.
    """
    # Runner-up duplicates only pass through. They sort last, so they affect no other row's status.
    item_window = Window.partitionBy(KEY).orderBy("is_runner_up", *EXPORT_ORDER)
    state_window = Window.partitionBy(*STATE_KEY).orderBy("is_runner_up", *EXPORT_ORDER)
    full_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = struct(to_struct(ROW_ORDER).alias("last_sighting"), *TRACKED)
    is_primary = ~col("is_runner_up")
    rows = items.withColumns(
        {
            "is_first": row_number().over(item_window) == 1,
            "last_seen": last(when(is_primary, state), ignorenulls=True).over(
                full_window
            ),
            "is_echo": row_number().over(state_window) > 1,
        }
    ).filter("NOT is_echo OR is_runner_up")
    rows = rows.withColumn("first_sighting", expr(FIRST_SEEN_ORDER))
    current_keys = add_missing_columns(
        current, rows.select("first_sighting")
    ).selectExpr(
        f"{KEY} AS current_id", "true AS in_current", "first_sighting AS current_since"
    )
    archive_keys = _get_stored_since_dates(archive, [KEY], "archived_since")
    rows = rows.join(current_keys, is_primary & expr(f"{KEY} = current_id"), "left")
    rows = rows.join(archive_keys, KEY, "left")
    is_unlogged = "(logged_since <= retrieved_on) IS NOT TRUE"
    is_unarchived = (
        f"archived_since IS NULL OR (retrieved_on < archived_since AND {is_unlogged})"
    )
    is_current = "in_current AND (first_sighting < current_since) IS NOT TRUE"
    return (
        lookup(
            rows,
            _get_stored_since_dates(history, STATE_KEY, "logged_since"),
            STATE_KEY,
            null_safe=TRACKED,
        )
        .filter(f"is_first OR {is_unlogged} OR is_runner_up")
        .selectExpr(
            *items.columns,
            f"{is_unlogged} AS is_unlogged",
            f"is_first AND ({is_unarchived}) AS is_unarchived",
            "if(is_first, last_seen, NULL) AS latest_state",
            f"{is_current} AND NOT (is_unlogged OR is_unarchived) AS _is_stored",
        )
    )


def _get_stored_since_dates(
    table: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return, per key, the date on or after which an occurrence adds nothing to the table.

    A merged row (one with an ``export_id``) is superseded if a late-arriving export contains an
    earlier occurrence. Rows from the table's initial load are never superseded.
    """
    is_merged = "export_id IS NOT NULL" if "export_id" in table.columns else "false"
    stored_since = expr(f"min(if({is_merged}, retrieved_on, DATE '0001-01-01'))")
    return table.groupBy(*keys).agg(stored_since.alias(output_col))


def find_quarantine_rows(
    dated_rows: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the rejected rows with their ``quarantine_reason``, checking only the key."""
    reasons = rejected_rows(dated_rows.select(KEY, *ROW_IDENTITY)).drop(KEY)
    return join_full_rows(dated_rows, materializer(reasons))


def states_to_log(states: DataFrame) -> DataFrame:
    return states.filter("is_unlogged").drop(*MERGE_STATUS_COLUMNS)


def items_to_archive(
    states: DataFrame,
    backlog: DataFrame | None = None,
    first_export_id: int | None = None,
) -> DataFrame:
    """Return the rows to archive: unarchived items, plus the ``backlog`` found only in the history.

    The backlog is archived along with the first export. For an item that appears in both, the
    earliest rows of the resulting history are kept.
    """
    items = states.filter("is_unarchived")
    if backlog is not None:
        is_candidate = col("is_unlogged")
        if first_export_id is not None:
            is_candidate &= col("export_id") == first_export_id
        candidates = union_by_name(
            backlog, semi_join(items.filter(is_candidate), backlog, [KEY])
        )
        earliest_rows = get_earliest_rows(candidates, get_earliest_dates(candidates))
        items = union_by_name(anti_join(items, backlog, [KEY]), earliest_rows)
    return items.drop(*MERGE_STATUS_COLUMNS, *LINK_COLUMNS, "created_at", "row_id")


def compute_net_changes(states: DataFrame) -> DataFrame:
    """Return each item's first row, updated with its latest tracked values."""
    latest_values = {
        name: expr(f"latest_state.{name}") for name in ("last_sighting", *TRACKED)
    }
    return (
        states.filter("latest_state IS NOT NULL")
        .withColumns({"first_sighting": expr(FIRST_SEEN_ORDER)} | latest_values)
        .drop(*MERGE_STATUS_COLUMNS, *ROW_ORDER)
    )


def upsert(current: DataFrame, items: DataFrame, null_safe: bool = True) -> DataFrame:
    """Upsert ``items`` into ``current`` and add ``merge_action``. Both must have one row per item.

    An update overwrites all tracked columns, even with nulls, and no other columns. If
    ``null_safe`` is false, a change to or from null doesn't trigger an update.

    Items from :func:`compute_net_changes` carry ``first_sighting`` and ``last_sighting``, which are
    stored in the table. This makes the merge order-independent: a late-arriving export never
    overwrites newer tracked values, but does supply the first-seen columns if it is the item's
    earliest export.
    """
    current = current.drop("merge_action")
    old = add_missing_columns(current, items)
    new = add_missing_columns(items, current)
    is_late = is_earliest = "false"
    if "last_sighting" in items.columns:
        is_late = "(new.last_sighting < old.last_sighting) IS TRUE"
        is_earliest = "(new.first_sighting < old.first_sighting) IS TRUE"
    not_equal_op = "IS DISTINCT FROM" if null_safe else "!="
    has_changed = " OR ".join(
        f"old.{name} {not_equal_op} new.{name}" for name in TRACKED
    )
    is_insert = f"old.{KEY} IS NULL"
    is_newer = f"new.{KEY} IS NOT NULL AND NOT ({is_late})"

    def build_merge_expr(name: str) -> str:
        if name in TRACKED:
            should_update = f"{is_newer} AND ({has_changed})"
        else:
            should_update = is_newer if name == "last_sighting" else is_earliest
        column = quoted(name)
        return f"if({is_insert} OR ({should_update}), new.{column}, old.{column}) AS {column}"

    action = f"""CASE WHEN {is_insert} THEN 'inserted'
                      WHEN new.{KEY} IS NULL THEN 'absent'
                      WHEN {is_newer} AND ({has_changed}) THEN 'updated'
                      ELSE 'unchanged' END AS merge_action"""
    joined = old.alias("old").join(
        new.alias("new"), expr(f"old.{KEY} = new.{KEY}"), "full"
    )
    return joined.selectExpr(*map(build_merge_expr, old.columns), action)


def get_first_unlogged_rows(
    dated_rows: DataFrame, history: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the first row of each state missing from the history, found on a narrow projection."""
    narrow = deduplicate_export_items(
        dated_rows.select(*STATE_KEY, *ROW_ORDER, "retrieved_on")
    )
    logged = _get_stored_since_dates(history, STATE_KEY, "logged_since")
    first_rows = first_per_key(narrow, STATE_KEY, *EXPORT_ORDER)
    unlogged = lookup(
        first_rows,
        logged,
        STATE_KEY,
        "left_anti",
        TRACKED,
        "logged_since <= retrieved_on",
    )
    return join_full_rows(
        dated_rows, materializer(unlogged.select(*ROW_IDENTITY).distinct())
    )


def unlogged_states(
    states: DataFrame, history: DataFrame, null_safe: bool = True
) -> DataFrame:
    """Return the states missing from the history.

    If ``null_safe`` is false, any state that contains a null counts as missing.
    """
    return anti_join(states, history, STATE_KEY, null_safe=TRACKED if null_safe else ())


def link_versions(new_states: DataFrame, history: DataFrame) -> DataFrame:
    """Assign each new state an unused ``version_id`` and the ``previous_version`` it supersedes.

    A global sequence would run in a single task. Instead, items are hashed into buckets that
    generate interleaved ids, starting after the maximum id in the history.
    """
    max_id = history.agg(coalesce(F.max("version_id"), lit(0))).scalar()
    latest_versions = last_per_key(
        drop_null_keys(history), [KEY], "retrieved_on", "version_id"
    )
    row_num = row_number().over(Window.partitionBy("_lane").orderBy(KEY, *EXPORT_ORDER))
    item_window = Window.partitionBy("_lane", KEY).orderBy(*EXPORT_ORDER)
    return (
        new_states.join(
            latest_versions.selectExpr(KEY, "version_id AS _head"), KEY, "left"
        )
        .withColumn("_lane", pmod(xxhash64(KEY), lit(NUM_ID_BUCKETS)))
        .withColumn(
            "version_id",
            max_id + row_num.cast("bigint") * NUM_ID_BUCKETS - col("_lane"),
        )
        .withColumn(
            "previous_version", coalesce(lag("version_id").over(item_window), "_head")
        )
        .drop("_head", "_lane")
    )


def find_late_arriving_items(linked_states: DataFrame, history: DataFrame) -> DataFrame:
    """Return the keys of items with a row in ``linked_states`` older than one already merged."""
    merged_by_key = history.filter("export_id IS NOT NULL").groupBy(KEY)
    latest_dates = merged_by_key.agg(F.max("retrieved_on").alias("_newest"))
    return (
        get_earliest_dates(linked_states)
        .join(latest_dates, KEY)
        .filter("retrieved_on < _newest")
        .select(KEY)
    )


def relink_history(history: DataFrame, items: DataFrame) -> DataFrame:
    """Return the history with the merged states of ``items`` deduplicated and relinked by date.

    The earliest occurrence of each state is kept.
    """
    rows = lookup(history, items.withColumn("_is_affected", lit(True)), [KEY])
    needs_relink = "_is_affected AND export_id IS NOT NULL"
    order_by = ("retrieved_on", "version_id")
    base_versions = last_per_key(
        rows.filter("_is_affected AND export_id IS NULL"), [KEY], *order_by
    )
    previous_id = lag("version_id").over(Window.partitionBy(KEY).orderBy(*order_by))
    relinked = (
        first_per_key(rows.filter(needs_relink), STATE_KEY, *order_by)
        .join(base_versions.selectExpr(KEY, "version_id AS _head"), KEY, "left")
        .withColumn("previous_version", coalesce(previous_id, "_head"))
    )
    return union_by_name(rows.filter(f"({needs_relink}) IS NOT TRUE"), relinked).drop(
        "_is_affected", "_head"
    )


def get_earliest_dates(history: DataFrame) -> DataFrame:
    """Return the earliest ``retrieved_on`` for each item."""
    return (
        drop_null_keys(history)
        .groupBy(KEY)
        .agg(F.min("retrieved_on").alias("retrieved_on"))
    )


def get_earliest_rows(history: DataFrame, earliest_dates: DataFrame) -> DataFrame:
    """Return the history rows that match ``earliest_dates`` on item and date, including ties.

    Joining on the minimum date avoids a ranking window, which would send all of an item's tied
    rows to one task.
    """
    return lookup(
        drop_null_keys(history), earliest_dates, [KEY, "retrieved_on"], "left_semi"
    )
