"""Backfill the weekly cycle for all unprocessed exports."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from rightsledger.operators.changes import (
    VERSION_KEY,
    new_items,
    compute_incremental_deltas,
)
from rightsledger.operators.columns import union_by_name, add_missing_columns
from rightsledger.operators.exports import (
    EXPORT_ORDER,
    ROW_IDENTITY,
    ROW_ORDER,
    Export,
    get_first_seen_items,
    deduplicate_export_items,
    list_exports,
    join_full_rows,
)
from rightsledger.operators.keyed import anti_join, last_per_key, lookup, semi_join
from rightsledger.operators.living import (
    central_additions,
    filter_central_rows,
    faculty_additions,
)
from rightsledger.operators.reviews import (
    SHEET_ROW_IDENTITY,
    filter_answers,
    find_invalid_answers,
)
from rightsledger.operators.routing import map_faculty, prepare_items, with_bucket
from rightsledger.plans import common_sql as sql
from rightsledger.plans.distribution import publish_workbooks
from rightsledger.plans.imports import send_upstream
from rightsledger.runtime import run_concurrently, scratch
from rightsledger.schema import FACULTY_TREE, KEY
from rightsledger.sinks.archive import Archive
from rightsledger.sinks.living import LivingSheets
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset, Source, open_dataset

CATALOG_SCHEMA = "export_id bigint, file_name string, created_at timestamp_ntz"


def weekly_cycle_backfill(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    faculties_dir: str | None = None,
    all_items_dir: str | None = None,
    imports_dir: str | None = None,
    exports_per_step: int | None = None,
) -> DataFrame:
    """Run the full weekly cycle for every unprocessed export and return row counts per export.

    For each export, the cycle merges it into the archive, distributes its new and changed items,
    appends missing items to the living sheets, and sends upstream the answers saved since the
    previous export. A sheet that arrives after its export was processed is assigned to the next
    export, or to the latest one if none remain.

    Each stage processes a batch of exports in one pass, with the same result as running week by
    week. ``exports_per_step`` (default: all) limits how much work an interrupted run can lose.
    """
    workspace = Workspace(
        spark,
        output_dir,
        faculties=faculties_dir,
        all_items=all_items_dir,
        imports=imports_dir,
    )
    cycle = WeeklyCycle(open_dataset(spark, source), workspace)
    while batch := cycle.next_step(exports_per_step):
        cycle.run(batch)
    cycle.send_answers(cycle.finished.read().orderBy(*map(desc, EXPORT_ORDER)).limit(1))
    return cycle.summary()


@dataclass(frozen=True)
class ExportBatch:
    """A batch of exports processed together in one pass of the cycle."""

    tag: str
    exports: list[Export]
    catalog: DataFrame


class WeeklyCycle:
    """Run the stages of the weekly cycle, using a journal to make them resumable.

    Each batch is recorded before it starts, and every write carries the batch's tag. An interrupted
    batch therefore resumes with the same exports and performs only the missing writes.
    """

    def __init__(self, data: Dataset, workspace: Workspace):
        self.data = data
        self.workspace = workspace
        self.archive = Archive(workspace)
        self.living = LivingSheets(workspace)
        self.started = workspace.table("journal/started", CATALOG_SCHEMA)
        self.finished = workspace.table("journal/finished", CATALOG_SCHEMA)
        self.sheets_read = workspace.table(
            "journal/sheets_read", "sheet_id bigint, modified_at timestamp_ntz"
        )
        self._sent = None
        self.handed_out = workspace.table(
            "handed_out", f"export_id bigint, {KEY} bigint, last_change date"
        )

    def next_step(self, batch_size: int | None) -> ExportBatch | None:
        """Return the interrupted batch, else a batch of the oldest pending exports, else None."""
        processed_exports = self.finished.read()
        tag = f"step {len(self.finished.versions()) + 1}"
        pending_exports = self.data["export_files"].join(
            processed_exports, "export_id", "left_anti"
        )
        if batch_size is not None:
            pending_exports = pending_exports.orderBy(*EXPORT_ORDER).limit(batch_size)
        version = self.started.append(
            pending_exports.select(*processed_exports.columns), tag
        )
        if version is None:
            return None
        catalog = self.started.written_by(version)
        return ExportBatch(tag, list_exports(catalog), catalog)

    def run(self, batch: ExportBatch) -> None:
        stages = (
            self.ingest,
            self.hand_out,
            self.refresh_living_sheets,
            self.read_back,
        )
        run_concurrently(self.data.spark, *[partial(stage, batch) for stage in stages])
        self.finished.append(batch.catalog, batch.tag)

    def ingest(self, batch: ExportBatch) -> None:
        self.archive.ingest(self.data, batch.exports, adopt=True)

    def hand_out(self, batch: ExportBatch) -> None:
        """Distribute item versions, skipping any a faculty already has, even on a later sheet."""
        known_versions = union_by_name(
            self.data.faculty_rows().select(*VERSION_KEY),
            self.handed_out.read().select(*VERSION_KEY),
        )
        rows = self.data.dated_rows(batch.exports)
        item_versions = deduplicate_export_items(rows.select(*VERSION_KEY, *ROW_ORDER))
        with scratch(self.data.spark) as materialize:
            delta = _select_deduplicated_rows(
                rows,
                materialize(
                    compute_incremental_deltas(
                        item_versions, known_versions, EXPORT_ORDER
                    )
                ),
            )
            work_items = with_bucket(prepare_items(delta, self.data["department_map"]))
            version = self.handed_out.append(work_items, batch.tag)
        if version:
            publish_workbooks(
                self.handed_out.written_by(version), self.workspace, batch.tag
            )

    def refresh_living_sheets(self, batch: ExportBatch) -> None:
        """Append missing items to the central and faculty living sheets.

        New rows use their source export's date. Backlog rows use the batch's first export date.
        """
        living = self.living.adopt(self.data)
        first_export = batch.exports[0]
        rows = self.data.dated_rows(batch.exports)
        first_seen_items = get_first_seen_items(rows.select(KEY, *ROW_ORDER))
        with scratch(self.data.spark) as materialize:
            new_rows = _select_deduplicated_rows(
                rows,
                materialize(
                    new_items(first_seen_items, filter_central_rows(living.read()))
                ),
            )
            items = map_faculty(new_rows, self.data["department_map"]).selectExpr(
                "*", "export_id AS added_by_export"
            )
            new_central_rows = central_additions(
                living.read(), items, col("retrieved_on")
            )
            living.top_up(new_central_rows, f"{batch.tag}, central")

        is_backlog = isnull("added_by_export")
        added_on = when(is_backlog, first_export.retrieved_on).otherwise(
            col("added_to_sheet_on")
        )
        new_faculty_rows = faculty_additions(
            add_missing_columns(living.read(), new_central_rows), added_on
        ).withColumn(
            "added_by_export", coalesce("added_by_export", lit(first_export.export_id))
        )
        living.top_up(new_faculty_rows, f"{batch.tag}, faculties")

    def read_back(self, batch: ExportBatch) -> None:
        self.send_answers(batch.catalog)

    def send_answers(self, catalog: DataFrame) -> None:
        """Send answers upstream, processing each saved version of a sheet once.

        Each version is assigned to the first export in ``catalog`` created at or after its save
        time. Versions are journaled before they are read, so those left by an interrupted run are
        completed first.
        """
        self._send_last_recorded()
        sheet_version_key = ["sheet_id", "modified_at"]
        sheets = self.data["sheet_files"].filter(col("tree") == FACULTY_TREE)
        sorted_exports = sort_array(collect_list(struct(*EXPORT_ORDER)))
        pending_sheets = (
            anti_join(sheets, self.sheets_read.read(), sheet_version_key)
            .withColumn("runs", catalog.agg(sorted_exports).scalar())
            .withColumn(
                "run",
                expr("get(filter(runs, run -> run.created_at >= modified_at), 0)"),
            )
            .selectExpr(
                *sheet_version_key, "run.export_id", "date(run.created_at) AS sent_on"
            )
            .filter("export_id IS NOT NULL")
        )
        if self.sheets_read.append(
            semi_join(pending_sheets, self.data["sheet_rows"], ["sheet_id"])
        ):
            self._send_last_recorded()

    def _send_last_recorded(self) -> None:
        """Send the answers from the most recently journaled sheets.

        A late-arriving answer is skipped if a newer one for the same item was already sent.
        """
        versions = self.sheets_read.versions()
        if not versions or versions[-1] == self._sent:
            return
        tag = f"sheets {versions[-1].number}"
        sheets = self.sheets_read.written_by(versions[-1])
        sheet_rows = self.data.faculty_rows().join(sheets, ["sheet_id", "modified_at"])
        sent_answers = self.workspace.table(
            "sent_answers", sheet_rows.schema
        ).read_before(tag)
        latest_sent = (
            add_missing_columns(sent_answers, sheet_rows)
            .groupBy(KEY)
            .agg(F.max("modified_at").alias("_newest"))
        )
        answers = last_per_key(
            filter_answers(sheet_rows), [KEY, "export_id"], "modified_at", "row_id"
        )
        answers = lookup(
            answers, latest_sent, [KEY], "left_anti", condition="modified_at < _newest"
        )
        self.workspace.quarantine(
            "sheet_rows", find_invalid_answers(sheet_rows), SHEET_ROW_IDENTITY
        )
        send_upstream(answers, self.data, self.workspace, col("sent_on"), tag)
        self._sent = versions[-1]

    def summary(self) -> DataFrame:
        """Count the rows that each processed export added to each of the cycle's tables."""
        export_id_schema = "export_id bigint"
        metric_sources = {
            "rows_quarantined": self.workspace.table(
                "quarantine/export_rows", export_id_schema
            ).read(),
            "states_logged": self.archive.history.read(),
            "items_handed_out": self.handed_out.read(),
            "sheet_rows_added": self.living.read().withColumnRenamed(
                "added_by_export", "export_id"
            ),
            "answers_sent": self.workspace.table(
                "sent_answers", export_id_schema
            ).read(),
        }
        labeled_dfs = [
            rows.selectExpr("export_id", f"'{metric}' AS measure")
            for metric, rows in metric_sources.items()
            if "export_id" in rows.columns
        ]
        exports = self.finished.read().selectExpr(
            "export_id", "date(created_at) AS retrieved_on"
        )
        count_exprs = [
            expr(f"count_if(measure = '{metric}') AS {metric}")
            for metric in metric_sources
        ]
        return (
            union_by_name(exports, *labeled_dfs)
            .groupBy("export_id")
            .agg(F.max("retrieved_on").alias("retrieved_on"), *count_exprs)
            .filter("retrieved_on IS NOT NULL")
        )


def _select_deduplicated_rows(rows: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row per selected row key, even if that row was loaded twice."""
    return last_per_key(join_full_rows(rows, selected_keys), ROW_IDENTITY, KEY)


WEEKLY_CYCLE_BACKFILL_SQL = f"""
WITH {sql.EXPORT_CTES}, {sql.SHEET_CTES},
logged AS (
    SELECT min(position) AS position FROM items i
    WHERE NOT EXISTS (FROM stored_history h
                      WHERE h.material_id = i.material_id AND {sql.tracked_columns_equal("h", "i")})
    GROUP BY material_id, {sql.TRACKED_COLUMNS}),
handed_out AS (
    SELECT min(position) AS position FROM items i
    WHERE NOT EXISTS (FROM faculty_rows f WHERE f.material_id = i.material_id
                      AND f.last_change IS NOT DISTINCT FROM i.last_change)
    GROUP BY material_id, last_change),
old_central AS (
    SELECT material_id, {sql.bucket()} AS sheet_name, 1 AS position
    FROM living_rows l WHERE l.sheet_name = 'all' AND material_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY material_id)),
new_central AS (
    SELECT material_id, bucket AS sheet_name, position
    FROM first_items ANTI JOIN old_central USING (material_id)),
added AS (
    SELECT position FROM new_central
    UNION ALL
    SELECT position FROM (FROM old_central UNION ALL FROM new_central)
    ANTI JOIN living_rows USING (material_id, sheet_name)),
sent AS (
    SELECT DISTINCT material_id,
           (SELECT min(position) FROM exports e WHERE e.created_at >= a.modified_at) AS position
    FROM answers a WHERE tree = 'faculties')
SELECT export_id, retrieved_on,
       (SELECT count(*) FROM dated t WHERE t.position = e.position)
           - (SELECT count(*) FROM items t WHERE t.position = e.position) AS rows_quarantined,
       (SELECT count(*) FROM logged t WHERE t.position = e.position) AS states_logged,
       (SELECT count(*) FROM handed_out t WHERE t.position = e.position) AS items_handed_out,
       (SELECT count(*) FROM added t WHERE t.position = e.position) AS sheet_rows_added,
       (SELECT count(*) FROM sent t WHERE t.position = e.position) AS answers_sent
FROM exports e
"""
