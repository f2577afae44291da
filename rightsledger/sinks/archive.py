"""Maintain the three archive tables and track which exports have been merged into them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from rightsledger.functions.text import quoted
from rightsledger.operators import merges
from rightsledger.operators.columns import (
    require_columns,
    union_by_name,
    add_missing_columns,
)
from rightsledger.operators.exports import ROW_IDENTITY, Export, list_exports
from rightsledger.operators.keyed import anti_join, semi_join
from rightsledger.operators.routing import prepare_items
from rightsledger.runtime import Materializer, materialize, run_concurrently, scratch
from rightsledger.schema import KEY, NOT_CHECKED
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import FIRST_RUN_SCHEMAS, STORED_TABLES, Dataset


class Archive:
    """A workspace's ``current``, ``item_history`` and first-seen ``archive`` tables.

    Writes are not atomic across the three tables. Instead, every merge is idempotent, so retrying
    an interrupted run gives the same result as an uninterrupted run.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.tables = {
            name: workspace.table(name, FIRST_RUN_SCHEMAS[stored_name])
            for name, stored_name in STORED_TABLES.items()
        }
        self.current = self.tables["current"]
        self.history = self.tables["item_history"]
        self.first_seen = self.tables["archive"]
        self.applied = workspace.table("applied_exports", "export_id bigint")
        self._may_have_backlog = True

    def adopt(
        self, dataset: Dataset, table_names: Sequence[str] = tuple(STORED_TABLES)
    ) -> "Archive":
        """Bootstrap any tables that don't exist yet by copying them from ``dataset``."""
        copy_actions = [partial(self._adopt, dataset, name) for name in table_names]
        run_concurrently(self.workspace.spark, *copy_actions)
        return self

    def _adopt(self, dataset: Dataset, name: str) -> None:
        self.tables[name].create_if_missing(dataset.stored(name))

    def pending(self, export_files_df: DataFrame) -> list[Export]:
        """Return the exports in the catalog that haven't been merged, oldest first."""
        return list_exports(
            export_files_df.join(self.applied.read(), "export_id", "left_anti")
        )

    def ingest(
        self, dataset: Dataset, exports: Sequence[Export], adopt: bool = False
    ) -> None:
        """Merge any of ``exports`` that are still pending, then record them as applied.

        If ``adopt`` is set, :meth:`adopt` runs concurrently with the scan of the exports.
        """
        files_df = dataset["export_files"]
        selected_df = files_df.filter(
            col("export_id").isin([export.export_id for export in exports])
        )
        if self.applied.exists():
            exports = self.pending(selected_df)
            selected_df = selected_df.join(
                self.applied.read(), "export_id", "left_anti"
            )
        if exports:
            dated_df = dataset.dated_rows(exports)
            mapping_df = dataset["department_map"]
            self.merge(
                dated_df, mapping_df, exports[0].export_id, dataset if adopt else None
            )
            self.applied.append(
                selected_df.select("export_id", "file_name", "created_at")
            )
        elif adopt:
            self.adopt(dataset)

    def merge(
        self,
        dated_df: DataFrame,
        mapping_df: DataFrame,
        first_export_id: int | None = None,
        seed_dataset: Dataset | None = None,
    ) -> None:
        """Merge the rows of any number of exports into all three tables.

        A late-arriving export never overwrites newer values, but its rows replace first-seen
        records merged from later dates. The archive is committed before the history it is derived
        from, so a retry makes the same decisions as the interrupted merge.
        """
        spark = self.workspace.spark

        def read_existing(name: str) -> DataFrame:
            table = self.tables[name]
            return (
                seed_dataset.stored(name)
                if seed_dataset and not table.exists()
                else table.read()
            )

        def prepare_inputs() -> tuple[DataFrame, DataFrame, DataFrame]:
            full_rows_df, other_states_df, suspect_df = merges.prepare_merge_inputs(
                dated_df, current_df, history_df, archive_df, materializer
            )
            combined_df = materializer(
                union_by_name(
                    prepare_items(full_rows_df, mapping_df, NOT_CHECKED), suspect_df
                )
            )
            is_state_row = isnotnull("is_unlogged")
            suspect_df = combined_df.filter(~is_state_row).select(
                *map(quoted, suspect_df.columns)
            )
            return combined_df.filter(is_state_row), other_states_df, suspect_df

        def find_backlog() -> DataFrame | None:
            """Find history items missing from the archive. Only needed on a run's first merge."""
            return (
                materializer(_get_unarchived_rows(history_df, archive_df, materializer))
                if self._may_have_backlog
                else None
            )

        def quarantine_rejected_rows() -> None:
            rejected_df = merges.find_quarantine_rows(suspect_df, materializer)
            self.workspace.quarantine("export_rows", rejected_df, ROW_IDENTITY)

        def update_archive_and_history() -> None:
            has_late_rows = is_late(states_df, history_df, archive_df)
            items_df = merges.items_to_archive(states_df, backlog_df, first_export_id)
            self.log(
                merges.states_to_log(states_df),
                has_late_rows,
                after=lambda: self._archive(items_df, has_late_rows),
            )

        require_columns(dated_df, merges.STATE_KEY)
        for append_table in (self.history, self.first_seen, self.applied):
            append_table.compact()
        current_df, history_df, archive_df = run_concurrently(
            spark, *[partial(read_existing, name) for name in self.tables]
        )
        with scratch(spark) as materializer:
            (states_df, other_states_df, suspect_df), backlog_df, _ = run_concurrently(
                spark,
                prepare_inputs,
                find_backlog,
                lambda: seed_dataset and self.adopt(seed_dataset),
            )
            run_concurrently(
                spark,
                update_archive_and_history,
                lambda: self._update_current(union_by_name(states_df, other_states_df)),
                quarantine_rejected_rows,
            )
        self._may_have_backlog = False

    def log(
        self, states_df: DataFrame, has_late_rows: bool, after: Callable = lambda: None
    ) -> DataFrame:
        """Commit new states to the history once ``after`` has run, and return the written rows.

        States are appended, unless late-arriving rows change existing version links, in which case
        the history is relinked and rewritten.
        """
        history_df = self.history.read()
        versions_df = merges.link_versions(states_df, history_df).drop(
            "created_at", "row_id"
        )
        if has_late_rows:
            versions_df = materialize(versions_df)
            history_df = add_missing_columns(history_df, versions_df)
            affected_df = materialize(
                merges.find_late_arriving_items(versions_df, history_df)
            )
            if not affected_df.isEmpty():
                after()
                self.history.replace(
                    merges.relink_history(
                        union_by_name(history_df, versions_df), affected_df
                    )
                )
                return semi_join(self.history.read(), versions_df, ["version_id"])
        table_version = self.history.append(versions_df, after=after)
        return (
            self.history.written_by(table_version)
            if table_version
            else versions_df.limit(0)
        )

    def repair(self) -> DataFrame:
        """Backfill the archive with items found only in the history, and return those rows."""
        missing_df = _get_unarchived_rows(
            self.history.read(), self.first_seen.read(), materialize
        )
        self.first_seen.append(missing_df.drop(*merges.LINK_COLUMNS))
        return missing_df

    def _update_current(self, states_df: DataFrame) -> None:
        merged_df = merges.upsert(
            self.current.read(), merges.compute_net_changes(states_df)
        )
        self.current.replace(merged_df.drop("merge_action"))

    def _archive(self, items_df: DataFrame, has_late_rows: bool) -> None:
        """Append ``items_df``, or upsert it if it replaces rows merged from a later export."""
        archive_df = self.first_seen.read()
        if has_late_rows and not semi_join(archive_df, items_df, [KEY]).isEmpty():
            self.first_seen.replace(
                union_by_name(anti_join(archive_df, items_df, [KEY]), items_df)
            )
        else:
            self.first_seen.append(items_df)


def is_late(dated_df: DataFrame, *target_dfs: DataFrame) -> bool:
    """Return whether any row in ``dated_df`` predates rows already merged into ``target_dfs``."""
    if not (target_dfs := [df for df in target_dfs if "export_id" in df.columns]):
        return False
    merged_df = union_by_name(*target_dfs).filter("export_id IS NOT NULL")
    earliest_date = dated_df.agg(F.min("retrieved_on")).first()[0]
    return not merged_df.filter(col("retrieved_on") > lit(earliest_date)).isEmpty()


def _get_unarchived_rows(
    history_df: DataFrame, archive_df: DataFrame, materializer: Materializer
) -> DataFrame:
    # Materialize so the planner knows the id set is small and can avoid shuffling full history rows.
    earliest_dates_df = materializer(
        anti_join(merges.get_earliest_dates(history_df), archive_df, [KEY])
    )
    return merges.get_earliest_rows(history_df, earliest_dates_df)
