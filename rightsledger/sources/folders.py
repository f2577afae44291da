"""Read the ledger's input tables directly from users' working folders."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    substr,
    substring_index,
    when,
    xxhash64,
)

from rightsledger.errors import UnreadableInputError
from rightsledger.functions.filenames import (
    file_name,
    folder_name,
    from_path_safe,
    is_csv,
    is_workbook,
)
from rightsledger.functions.headers import column_name
from rightsledger.operators.columns import (
    METADATA_COLUMNS,
    empty_frame,
    require_columns,
    union_by_name,
)
from rightsledger.operators.keyed import anti_join, first_per_key, lookup
from rightsledger.operators.repair import validate_headers, restore_columns
from rightsledger.runtime import materialize, scratch
from rightsledger.schema import (
    ADDED_TYPES,
    ALL_ITEMS_TREE,
    ENTRY_COLUMNS,
    EXPORT_ROWS_SCHEMA,
    FACULTY_TREE,
    KEY,
    LIVING_TYPES,
)
from rightsledger.sinks.archive import Archive
from rightsledger.sinks.living import LivingSheets
from rightsledger.sinks.tables import Table
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import STORED_TABLES, Dataset
from rightsledger.sources.decode import (
    PERMISSIVE_ENTRY_LAYOUT,
    COMPLETE_SHEET_LAYOUT,
    RAW_EXPORT_LAYOUT,
    Layout,
    data_rows,
    decode,
    decode_sheets,
    get_file_outcomes,
)
from rightsledger.sources.files import (
    FILE_VERSION_COLUMNS,
    read_csv_headers,
    read_csv_export,
    read_folder,
)
from rightsledger.sources.mapping import (
    get_latest_valid_revision,
    parse_mapping_entries,
    read_mapping_files,
)
from rightsledger.storage import Storage

STATUS_COLUMN = "workflow_status"
VERSION_COLUMNS = ("last_change", "status")
COMPLETE_OR_FIRST_SHEET_LAYOUT = replace(
    COMPLETE_SHEET_LAYOUT, or_first_sheet=True
).only(*ENTRY_COLUMNS, *VERSION_COLUMNS)
LIVING_WORKBOOK_LAYOUT = Layout(LIVING_TYPES, required=(KEY,), keep_other_columns=True)

# Spreadsheet applications create a lock file with this prefix next to each open workbook.
LOCK_FILE_PREFIX = "~$"
BACKUP_NAME_PATTERN = "_backup_[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The remaining bits of a bigint can hold epoch milliseconds until the year 2109.
TIEBREAKER_BITS = 21


class RawFileDataset(Dataset):
    """A dataset backed by raw files. Specify only the locations that the job needs.

    ``exports_dir``
        The upstream tool's CSV and workbook exports, decoded on demand.
    ``mapping_file``
        A department-to-faculty JSON file, or a folder of them; the latest valid one is used.
    ``faculties_dir``, ``all_items_dir``
        The dated review workbooks. ``faculties_dir`` has a subfolder per faculty.
    ``living_dir``
        The living sheets as workbooks; see :func:`list_living_files`.
    ``drop_dir``
        The folder tree where external units drop their exports.
    ``state_dir``
        The ``output_dir`` of earlier runs, for reports on their archive tables and living sheets.
    ``tables_dir``
        Fallback Parquet tables for inputs that the other locations don't supply.
    ``multiline_csv``
        Disable if no field of a CSV export contains a line break, so that Spark can split the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        exports_dir: str | None = None,
        mapping_file: str | None = None,
        faculties_dir: str | None = None,
        all_items_dir: str | None = None,
        living_dir: str | None = None,
        drop_dir: str | None = None,
        state_dir: str | None = None,
        tables_dir: str | None = None,
        multiline_csv: bool = True,
    ):
        super().__init__(spark, tables_dir)
        self._exports_dir = exports_dir
        self._multiline_csv = multiline_csv
        trees = {FACULTY_TREE: faculties_dir, ALL_ITEMS_TREE: all_items_dir}
        self._trees = {tree: folder for tree, folder in trees.items() if folder}
        self._readers = readers = {}
        if state_dir:
            workspace = Workspace(spark, state_dir)
            for name, table in Archive(workspace).tables.items():
                readers[STORED_TABLES[name]] = table.read
            readers["living_rows"] = LivingSheets(workspace).read
        if exports_dir:
            readers["raw_exports"] = lambda: _list_export_candidates(spark, exports_dir)
            readers["export_files"] = self._export_files
            readers["export_rows"] = lambda: read_exports(
                self["raw_exports"], multiline_csv
            )
        if mapping_file:
            readers["mapping_revisions"] = lambda: read_mapping_files(
                spark, mapping_file
            )
            readers["department_map"] = self._mapping_in_force
        if faculties_dir:
            readers["review_workbooks"] = lambda: _filter_usable_workbooks(
                read_folder(spark, faculties_dir)
            )
        if self._trees:
            readers["raw_sheets"] = self._raw_sheets
            readers["sheet_files"] = self._sheet_files
            readers["read_sheets"] = lambda: read_review_sheets(
                _filter_usable_workbooks(self["raw_sheets"])
            )
            readers["sheet_rows"] = lambda: _get_valid_rows(self["read_sheets"])
        if living_dir:
            readers["living_workbooks"] = lambda: list_living_files(spark, living_dir)
            readers["living_rows"] = lambda: read_living_workbooks(
                self["living_workbooks"]
            )
        if drop_dir:
            readers["drop_files"] = lambda: read_folder(spark, drop_dir)

    def _open(self, name: str) -> DataFrame:
        return self._readers[name]() if name in self._readers else super()._open(name)

    def parquet_path(self, name: str, landing_dir: str) -> str:
        """Load new or modified raw files into a landing table shared by all streams; return its path."""
        if name not in self._readers:
            return super().parquet_path(name, landing_dir)
        landing_table = Table(self.spark, f"{landing_dir}/{name}")

        def filter_new_files(files_df: DataFrame, *join_keys: str) -> DataFrame:
            return (
                anti_join(files_df, landing_table.read(), join_keys)
                if landing_table.exists()
                else files_df
            )

        if name == "export_rows":
            landing_table.append(
                read_exports(
                    filter_new_files(self["raw_exports"], "export_id"),
                    self._multiline_csv,
                )
            )
        elif name == "sheet_rows":
            sheets_df = read_review_sheets(
                filter_new_files(
                    _filter_usable_workbooks(self["raw_sheets"]), "sheet_id"
                )
            )
            Table(self.spark, f"{landing_dir}/skipped_sheets").append(
                _get_sheet_errors(sheets_df)
            )
            landing_table.append(_get_valid_rows(sheets_df))
        else:
            landing_table.append(filter_new_files(self[name], *FILE_VERSION_COLUMNS))
        return landing_table.path

    def read_parquet(self, name: str, path: str) -> DataFrame:
        is_landing_table = name in self._readers
        return (
            Table(self.spark, path).read()
            if is_landing_table
            else super().read_parquet(name, path)
        )

    def skipped_sheets(self) -> DataFrame | None:
        if not self._trees:
            return None
        non_workbooks_df = self["raw_sheets"].filter(~_is_usable_workbook())
        non_workbooks_df = non_workbooks_df.selectExpr(
            "sheet_id", "file_path", "'not_a_workbook' AS problem"
        )
        return union_by_name(_get_sheet_errors(self["read_sheets"]), non_workbooks_df)

    def raw_headers(self) -> list[str | None]:
        if not self._exports_dir:
            return super().raw_headers() if self.folder else []
        latest_export_df = self._raw_exports(
            [export.export_id for export in self._newest]
        )
        if (
            file := latest_export_df.filter(is_csv("file_path"))
            .select("file_path")
            .first()
        ):
            return read_csv_headers(self.spark, file.file_path)
        summaries = get_file_outcomes(
            decode(latest_export_df, RAW_EXPORT_LAYOUT.only())
        ).collect()
        return [header for summary in summaries for header in summary.headers or []]

    def _rows_of(self, export_ids: list[int]) -> DataFrame:
        if not self._exports_dir:
            return super()._rows_of(export_ids)
        name = f"rows of exports {export_ids}"
        files_df = self._raw_exports(export_ids)
        self._readers[name] = lambda: read_exports(files_df, self._multiline_csv)
        return self[name]

    def _raw_exports(self, export_ids: list[int]) -> DataFrame:
        return self["raw_exports"].filter(col("export_id").isin(export_ids))

    def _export_files(self) -> DataFrame:
        return self["raw_exports"].drop("file_id")

    def _mapping_in_force(self) -> DataFrame:
        revisions_df = self["mapping_revisions"]
        latest_revision_id = get_latest_valid_revision(revisions_df)
        if latest_revision_id is None:
            raise UnreadableInputError("No mapping file is a JSON object of strings.")
        entries_df = parse_mapping_entries(
            revisions_df.filter(col("revision_id") == latest_revision_id)
        )
        return materialize(entries_df.drop("revision_id"))

    def _raw_sheets(self) -> DataFrame:
        listing_dfs = []
        for tree, root in self._trees.items():
            faculty = (
                _top_level_name(self.spark, root)
                if tree == FACULTY_TREE
                else expr("string(NULL)")
            )
            source_columns = {"tree": lit(tree), "faculty": faculty}
            listing_dfs.append(
                read_folder(self.spark, root).withColumns(source_columns)
            )
        return union_by_name(*listing_dfs).withColumn(
            "sheet_id", xxhash64(*FILE_VERSION_COLUMNS)
        )

    def _sheet_files(self) -> DataFrame:
        return _filter_usable_workbooks(self["raw_sheets"]).select(
            "sheet_id",
            "tree",
            "faculty",
            folder_name("file_path").alias("folder"),
            file_name("file_path").alias("file_name"),
            "created_at",
            "modified_at",
        )


def read_exports(files_df: DataFrame, multiline_csv: bool = True) -> DataFrame:
    """Read raw exports as ``export_rows``, keeping unknown columns. A corrupt file raises an error.

    CSV files are streamed by Spark's native reader, so they can be of any size.
    """
    spark = files_df.sparkSession
    reserved_columns = (*ADDED_TYPES, *METADATA_COLUMNS)
    workbooks_df = files_df.filter(is_workbook("file_path"))
    export_dfs = [
        empty_frame(spark, EXPORT_ROWS_SCHEMA),
        _read_all_columns(
            workbooks_df, RAW_EXPORT_LAYOUT, carry=["export_id", "row_no"]
        ).drop(*ADDED_TYPES),
    ]
    for file in files_df.filter(is_csv("file_path")).collect():
        if not file.size_bytes:
            raise UnreadableInputError(f"{file.file_path}: unreadable (no header row)")
        csv_df = read_csv_export(
            spark, file.file_path, multiline_csv, numbered=True
        ).drop(*reserved_columns)
        export_dfs.append(
            require_columns(csv_df, [KEY]).withColumn("export_id", lit(file.export_id))
        )
    return materialize(
        union_by_name(*export_dfs)
        .withColumn("row_id", _row_id("export_id"))
        .drop("row_no")
    )


def read_review_sheets(files_df: DataFrame) -> DataFrame:
    """Read review workbooks as ``sheet_rows``, plus one ``problem`` row per invalid workbook.

    Rows come from the entry sheet, with headers repaired where safe, and are joined to the item
    version issued for review. Edits are read from the complete sheet only if there is no entry
    sheet. If the entry sheet cannot be repaired, the complete sheet still records what was issued,
    but its rows get a null workflow status so that they aren't mistaken for reviewer responses.
    """
    with scratch(files_df.sparkSession) as materializer:
        files_df = files_df.selectExpr("sheet_id AS file_id", "file_path")
        entry_df, complete_df = decode_sheets(
            files_df,
            [PERMISSIVE_ENTRY_LAYOUT, COMPLETE_OR_FIRST_SHEET_LAYOUT],
            materializer,
        )
        outcomes_df = get_file_outcomes(entry_df)
        headers_df = materializer(
            validate_headers(outcomes_df.filter("headers IS NOT NULL"))
        )
        header_errors_df = (
            headers_df.filter("outcome = 'rejected'")
            .groupBy("file_id")
            .agg(
                concat_ws(
                    " ", lit("bad_header:"), sort_array(collect_set("column_name"))
                )
            )
        )
        has_review_columns = array_contains("headers", KEY) & array_contains(
            "headers", STATUS_COLUMN
        )
        review_lists_df = (
            get_file_outcomes(complete_df)
            .filter("outcome != 'bad_header'")
            .filter(has_review_columns)
        )
        validation_df = materializer(
            outcomes_df.join(
                header_errors_df.toDF("file_id", "lost"), "file_id", "left"
            )
            .join(
                review_lists_df.selectExpr("file_id", "true AS is_list"),
                "file_id",
                "left",
            )
            .selectExpr(
                "file_id",
                "file_path",
                "headers IS NOT NULL AND lost IS NULL AS has_entries",
                """CASE WHEN outcome = 'missing_sheet' AND is_list THEN NULL
                        WHEN headers IS NULL THEN concat(outcome, ': ', detail)
                        ELSE lost END AS problem""",
            )
        )
        complete_df, join_keys = data_rows(complete_df), ("file_id", KEY)
        versions_df = first_per_key(complete_df, join_keys, "row_no").select(
            *join_keys, *VERSION_COLUMNS
        )
        fallback_files_df = validation_df.filter("NOT has_entries").select(
            "file_id", "problem"
        )
        combined_df = union_by_name(
            lookup(
                restore_columns(entry_df.filter("outcome IS NULL"), headers_df),
                versions_df,
                join_keys,
            ),
            lookup(complete_df, fallback_files_df, ["file_id"], "inner").withColumn(
                STATUS_COLUMN, when(isnull("problem"), col(STATUS_COLUMN))
            ),
        )
        rows_df = combined_df.select(
            _row_id("file_id"), "file_id", *ENTRY_COLUMNS, *VERSION_COLUMNS
        )
        errors_df = validation_df.filter("problem IS NOT NULL").drop("has_entries")
        return materialize(
            union_by_name(rows_df, errors_df).withColumnRenamed("file_id", "sheet_id")
        )


def list_living_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the living sheet files in ``folder``: ``<sheet_name>.xlsx`` and ``<sheet_name>/*``."""
    return read_folder(spark, folder).withColumn(
        "sheet_name", _top_level_name(spark, folder)
    )


def is_living_data_file() -> Column:
    """Return a predicate for living sheet data files, excluding lock files and dated backups."""
    return _is_usable_workbook() & ~file_name("file_path").rlike(BACKUP_NAME_PATTERN)


def read_living_workbooks(files_df: DataFrame) -> DataFrame:
    """Read the first worksheet of each living data file as ``living_rows``, keeping all columns."""
    passthrough_columns = ["file_id", "row_no", "sheet_name"]
    rows_df = _read_all_columns(
        files_df.filter(is_living_data_file()),
        LIVING_WORKBOOK_LAYOUT,
        passthrough_columns,
    )
    return rows_df.withColumn("row_id", _row_id("file_id")).drop("file_id", "row_no")


def _get_valid_rows(sheets_df: DataFrame) -> DataFrame:
    return sheets_df.filter("problem IS NULL").drop("file_path", "problem")


def _get_sheet_errors(sheets_df: DataFrame) -> DataFrame:
    return sheets_df.filter("problem IS NOT NULL").select(
        "sheet_id", "file_path", "problem"
    )


def _list_export_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """List export files, deriving ``export_id`` from the modification time and a tiebreaker hash.

    Ids therefore increase in arrival order, are stable across runs, and change when an export is
    overwritten.
    """
    modified_millis = (
        "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', modified_at)"
    )
    files_df = read_folder(spark, folder, recursive=False).filter(
        is_csv("file_path") | _is_usable_workbook()
    )
    files_df = files_df.withColumn("file_name", file_name("file_path"))
    tiebreaker = pmod(xxhash64("file_name", "size_bytes"), lit(1 << TIEBREAKER_BITS))
    files_df = files_df.withColumn(
        "export_id", shiftleft(expr(modified_millis), TIEBREAKER_BITS) + tiebreaker
    )
    return files_df.filter(~col("file_name").startswith(LOCK_FILE_PREFIX))


def _is_usable_workbook() -> Column:
    return is_workbook("file_path") & ~file_name("file_path").startswith(
        LOCK_FILE_PREFIX
    )


def _filter_usable_workbooks(files_df: DataFrame) -> DataFrame:
    return files_df.filter(_is_usable_workbook())


def _top_level_name(spark: SparkSession, root: str) -> Column:
    """Return a file's top-level subfolder under ``root``, or its stem if directly in ``root``."""
    relative_path = substr("file_path", lit(len(Storage(spark).qualified(root)) + 2))
    return from_path_safe(
        regexp_replace(substring_index(relative_path, "/", 1), r"\.xlsx\z", "")
    )


def _row_id(file_id_column: str) -> Column:
    """Return a deterministic row id that increases with ``row_no`` within each file."""
    return (shiftrightunsigned(xxhash64(file_id_column), 2) + col("row_no")).alias(
        "row_id"
    )


def _read_all_columns(
    files_df: DataFrame, layout: Layout, carry: Sequence[str]
) -> DataFrame:
    """Read the files' rows with a column for every header, including those not in the layout.

    An invalid file raises an error, since skipping it would make its items appear deleted or new.
    """
    decoded_df = materialize(decode(files_df, layout))
    outcomes_df = get_file_outcomes(decoded_df)
    if invalid_file := outcomes_df.filter("outcome NOT IN ('loaded', 'empty')").first():
        raise UnreadableInputError(
            f"{invalid_file.file_path}: {invalid_file.outcome} ({invalid_file.detail})"
        )
    headers = outcomes_df.select(explode("headers")).distinct().collect()
    names = {column_name(header) for (header,) in headers if header}
    extra_names = sorted(names - {*layout.types, *carry, *METADATA_COLUMNS})
    extra_columns = [col("other_columns")[name].alias(name) for name in extra_names]
    return data_rows(decoded_df).select(*carry, *layout.types, *extra_columns)
