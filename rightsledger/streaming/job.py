"""Base classes for streaming jobs: file sources, batching and idempotent writes."""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rightsledger.operators.columns import empty_frame, add_missing_columns
from rightsledger.operators.exports import with_export_time
from rightsledger.operators.keyed import anti_join
from rightsledger.sinks.tables import Version
from rightsledger.sinks.workspace import Workspace
from rightsledger.sources.dataset import Dataset
from rightsledger.storage import Storage, escape_glob

# Target minimum number of batches per trigger, so an interruption doesn't lose all progress.
MIN_BATCHES = 3


class StreamingJob(ABC):
    """A streaming query over the source tables' Parquet files, with its own checkpoint.

    ``inputs`` declares the schema of each table. Producers register an export or sheet in its
    catalog, then add files to the table's directory. A single-file or relocated table is reread
    whenever it changes. Jobs detect processed data by content, so neither rereading a table nor
    replaying a batch after a restart affects the result.

    No job sets a watermark, since rows can be months late and none may be dropped.
    """

    name: str
    inputs: Mapping[str, str]

    def __init__(self, data: Dataset, workspace: Workspace):
        self.data = data
        self.workspace = workspace
        self.spark = workspace.spark
        self.paths: dict[str, str] = {}

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the input streaming DataFrame."""

    @abstractmethod
    def batches(self, micro_batch_df: DataFrame) -> Iterator[DataFrame]:
        """Split a micro-batch into smaller batches, as Spark never splits a file across triggers."""

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Apply one batch to the job's tables."""

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that refreshes the lookup tables on each trigger."""

        def refresh_and_process(micro_batch_df: DataFrame, batch_id: int) -> None:
            self.data.refresh()
            self._work_off(micro_batch_df, batch_id)

        writer = self._writer().foreachBatch(refresh_and_process)
        return writer.trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        writer = self._writer().foreachBatch(self._work_off)
        writer.trigger(availableNow=True).start().awaitTermination()

    def arrivals(self, table: str, **options: int) -> DataFrame:
        """Read a table's files as a stream, regardless of file age."""
        path = self.paths[table]
        parent_dir, _, name = escape_glob(path).rpartition("/")
        # Spark needs a glob pattern to watch a single file or a directory that doesn't exist yet.
        pattern = name if Storage(self.spark).is_folder(path) else f"{{{name}}}"
        reader = self.spark.readStream.schema(self.inputs[table])
        stream_df = reader.options(maxFileAge="36500d", **options).parquet(
            f"{parent_dir}/{pattern}"
        )
        return stream_df.select(*empty_frame(self.spark, self.inputs[table]).columns)

    def _writer(self) -> DataStreamWriter:
        landing_dir = self.workspace.path("landed")
        self.paths = {
            table: self.data.parquet_path(table, landing_dir) for table in self.inputs
        }
        input_fingerprints = "\n".join(
            map(Storage(self.spark).stamp, self.paths.values())
        )
        input_hash = hashlib.sha256(input_fingerprints.encode()).hexdigest()[:16]
        checkpoint_dir = self.workspace.path(f"checkpoints/{self.name}/{input_hash}")
        return self.stream().writeStream.option("checkpointLocation", checkpoint_dir)

    def _work_off(self, micro_batch_df: DataFrame, batch_id: int) -> None:
        for batch_df in self.batches(micro_batch_df):
            self.process(batch_df)


class ExportBatchJob(StreamingJob):
    """Processes whole cataloged exports by ascending ID, at most ``exports_per_batch`` at a time.

    An export's rows can be spread across files in any order, so the stream only identifies which
    exports have new rows. Each batch reads those exports from the table and joins their dates from
    the catalog.
    """

    exports_per_batch = 16

    def stream(self) -> DataFrame:
        return self.arrivals("export_rows").select("export_id")

    def batches(self, micro_batch_df: DataFrame) -> Iterator[DataFrame]:
        export_ids = sorted(
            export_id for (export_id,) in micro_batch_df.dropna().distinct().collect()
        )
        if not export_ids:
            return
        schema_df = empty_frame(self.spark, self.inputs["export_rows"])
        exports_df = add_missing_columns(
            self.data.read_parquet("export_rows", self.paths["export_rows"]), schema_df
        )
        for batch_export_ids in batched(
            export_ids, min(self.exports_per_batch, ceil(len(export_ids) / MIN_BATCHES))
        ):
            batch_df = exports_df.filter(col("export_id").isin(*batch_export_ids))
            yield with_export_time(batch_df, self.data["export_files"])


class HashBatchJob(StreamingJob):
    """Reads about ``bytes_per_trigger`` at a time, batched by a hash of the ``unit`` columns."""

    unit: Sequence[str]
    bytes_per_trigger = 64 << 30

    def arrivals(self, table: str, **options: int) -> DataFrame:
        return super().arrivals(
            table, maxBytesPerTrigger=self.bytes_per_trigger, **options
        )

    def batches(self, micro_batch_df: DataFrame) -> Iterator[DataFrame]:
        for hash_bucket in range(MIN_BATCHES):
            yield micro_batch_df.filter(
                pmod(xxhash64(*self.unit), lit(MIN_BATCHES)) == hash_bucket
            )


class DeduplicatingJob(StreamingJob):
    """Base class for jobs that must not ingest a row twice, such as those that maintain counts.

    Rows with a new ``identity`` key are first appended to the job's write-ahead log. Each log
    version is then applied with its version number as an idempotency tag, and tables skip tags they
    have already committed. The log is compacted only after it has been fully applied.
    """

    identity: Sequence[str]

    def __init__(self, data: Dataset, workspace: Workspace):
        super().__init__(data, workspace)
        self.log = workspace.table(f"taken_in/{self.name}")
        self._may_have_stopped = True

    @abstractmethod
    def take_in(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to log for a batch, deduplicated against the log with :meth:`unseen`."""

    @abstractmethod
    def apply(self, df: DataFrame, tag: str) -> None:
        """Apply the rows of the latest log version to the job's tables."""

    def unseen(self, df: DataFrame) -> DataFrame:
        if not self.log.exists():
            return df
        return anti_join(df, self.log.read(), self.identity, null_safe=self.identity)

    def process(self, batch_df: DataFrame) -> None:
        active_versions = self.log.in_force()
        if (
            self._may_have_stopped
            and active_versions
            and not active_versions[-1].replaces
        ):
            self._apply_version(active_versions[-1])
        self.log.compact()
        self._may_have_stopped = True
        if version := self.log.append(self.take_in(batch_df)):
            self._apply_version(version)
        self._may_have_stopped = False

    def _apply_version(self, version: Version) -> None:
        self.apply(self.log.written_by(version), f"{self.name} {version.number}")
