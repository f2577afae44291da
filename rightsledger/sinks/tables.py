"""Versioned Parquet tables in which every write creates a new version directory.

::

    <path>/table_version=1/part-*.parquet
    <path>/table_version=2/...

Spark writes to a hidden staging directory, which is renamed only once the write completes. An
interrupted write therefore leaves the previous version active, earlier versions stay readable as
backups, and an append writes only the new rows. Concurrent writers are not supported.

This module never deletes versions. Those before the last overwrite serve only as backups and can be
expired by the storage retention policy.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rightsledger.errors import BackupError, ConcurrentWriteError
from rightsledger.operators.columns import empty_frame
from rightsledger.runtime import run_concurrently
from rightsledger.storage import Storage

VERSION_COLUMN = "table_version"

# A version is committed once its metadata file has this name. This rename is the last step of a
# write, because directory renames are not atomic on object stores.
VERSION_METADATA_FILE = "_version.json"
PENDING_FILE = "_pending.json"

COMPACT_AT_SETTING = "spark.rightsledger.table.compactAtVersions"
COMPACT_AT = 64


@dataclass(frozen=True)
class Version:
    """Metadata for one committed write. ``tag`` is its optional idempotency key."""

    number: int
    replaces: bool
    tag: str | None
    data_bytes: int
    schema: dict


class Table:
    """A versioned table. Until its first write it reads as empty, with the given ``schema``.

    A write whose ``tag`` is already committed is skipped, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self._initial_schema = schema
        self._storage = Storage(spark)
        self._records: dict[int, Version] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return list(self._newest_first())[::-1]

    def exists(self) -> bool:
        return any(self._newest_first())

    def tagged(self, tag: str | None) -> Version | None:
        """Return the version committed with ``tag``, if any."""
        if tag is None:
            return None
        return next(
            (version for version in self._newest_first() if version.tag == tag), None
        )

    def in_force(self, as_of: int | None = None) -> list[Version]:
        """Return the active versions: the last overwrite and all subsequent appends."""
        versions = []
        for version in self._newest_first(as_of):
            versions.append(version)
            if version.replaces:
                break
        return versions[::-1]

    def read(self, as_of: int | None = None, with_version: bool = False) -> DataFrame:
        """Read the table at its latest version, or at version ``as_of``.

        Later writes don't affect the returned DataFrame. ``with_version`` adds a column with the
        version that wrote each row.
        """
        versions = self.in_force(as_of)
        df = self._scan(
            [self._folder(version.number) for version in versions], versions
        )
        return df if with_version else df.drop(VERSION_COLUMN)

    def read_before(self, tag: str) -> DataFrame:
        """Read the table as it was before the write with ``tag``, so retries see the same data."""
        version = self.tagged(tag)
        return self.read(as_of=version.number - 1 if version else None)

    def written_by(self, version: Version | None) -> DataFrame:
        """Return the rows written by ``version``, or an empty DataFrame if it is ``None``."""
        if version is None:
            return self.read().limit(0)
        return self._scan([self._folder(version.number)], [version]).drop(
            VERSION_COLUMN
        )

    def append(
        self,
        df: DataFrame,
        tag: str | None = None,
        after: Callable[[], object] | None = None,
    ) -> Version | None:
        """Append rows, matching columns by name. An empty DataFrame creates no version.

        ``after`` runs concurrently with the write and must succeed before the write is committed.
        """
        return self._write(df, replaces=False, tag=tag, after=after)

    def replace(
        self,
        df: DataFrame,
        tag: str | None = None,
        after: Callable[[], object] | None = None,
    ) -> Version:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, replaces=True, tag=tag, after=after)

    def compact(self) -> None:
        """Compact the active versions into one once they reach the threshold, to keep reads cheap.

        The data doesn't change, and the compacted versions can still be read by number or tag.
        """
        threshold = int(self.spark.conf.get(COMPACT_AT_SETTING, str(COMPACT_AT)))
        if len(self.in_force()) >= max(threshold, 2):
            self.check_backup()
            self.replace(self.read())

    def create_if_missing(self, df: DataFrame) -> None:
        if not self.exists():
            self.replace(df)

    def append_in_steps(
        self, df: DataFrame, step_column: str, steps: Sequence[int]
    ) -> None:
        """Append each step's rows as a version tagged with the step, using a single Spark job.

        Table integrity is verified before each commit. Steps without rows create no version.
        """
        schema = df.drop(step_column).schema
        with self._storage.temporary_folder(self.path) as staging_dir:
            df.write.partitionBy(step_column, *self.partition_by).parquet(staging_dir)
            partitions = self._storage.children(staging_dir)
            for step in steps:
                if f"{step_column}={step}" in partitions:
                    self.check_backup()
                    partition_dir = f"{staging_dir}/{step_column}={step}"
                    self._commit(
                        partition_dir, self._next_number(), False, str(step), schema
                    )

    def replace_split(self, df: DataFrame, condition: Column, other: "Table") -> None:
        """Overwrite this table with the matching rows and ``other`` with the rest, in one job."""
        next_numbers = {table: table._next_number() for table in (self, other)}
        flagged_df = df.withColumn("_passes", condition.eqNullSafe(True))
        with self._storage.temporary_folder(self.path) as staging_dir:
            flagged_df.write.partitionBy("_passes", *self.partition_by).parquet(
                staging_dir
            )
            for table, partition_value in ((self, "true"), (other, "false")):
                partition_dir = f"{staging_dir}/_passes={partition_value}"
                self._storage.make_folder(partition_dir)
                table._commit(partition_dir, next_numbers[table], True, None, df.schema)

    def check_backup(self) -> None:
        """Raise ``BackupError`` unless the active versions are intact and usable for rollback."""
        versions = self.in_force()
        if not versions:
            return
        first = versions[0].number if versions[0].replaces else 1
        if missing := set(range(first, versions[-1].number)) - set(self._numbers()):
            raise BackupError(f"Version {min(missing)} of {self.path} is gone.")
        for version in versions:
            folder = self._folder(version.number)
            actual_bytes = self._storage.size(folder) - self._storage.size(
                f"{folder}/{VERSION_METADATA_FILE}"
            )
            if actual_bytes != version.data_bytes:
                raise BackupError(
                    f"{folder} holds {actual_bytes} bytes instead of {version.data_bytes}."
                )

    def _folder(self, number: int) -> str:
        return f"{self.path}/{VERSION_COLUMN}={number}"

    def _numbers(self) -> list[int]:
        matches = (
            re.fullmatch(rf"{VERSION_COLUMN}=(\d+)", n)
            for n in self._storage.children(self.path)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _newest_first(self, as_of: int | None = None) -> Iterator[Version]:
        """Yield the committed versions, newest first. Metadata is loaded lazily and cached."""
        for number in reversed(self._numbers()):
            if as_of is not None and number > as_of:
                continue
            metadata_path = f"{self._folder(number)}/{VERSION_METADATA_FILE}"
            if number not in self._records and self._storage.exists(metadata_path):
                self._records[number] = Version(
                    **json.loads(self._storage.read_text(metadata_path))
                )
            if number in self._records:
                yield self._records[number]

    def _next_number(self) -> int:
        return max(self._numbers(), default=0) + 1

    def _scan(self, folders: list[str], versions: list[Version]) -> DataFrame:
        fields = {}
        for version in versions:
            for field in StructType.fromJson(version.schema):
                fields.setdefault(field.name, field)
        schema = StructType(list(fields.values())) if fields else self._initial_schema
        if schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        if not folders:
            return empty_frame(self.spark, schema).withColumn(VERSION_COLUMN, lit(0))
        reader = self.spark.read.schema(schema.add(VERSION_COLUMN, "integer"))
        df = reader.option("basePath", self.path).parquet(*folders)
        return df.to(schema.toNullable()) if self.partition_by else df

    def _write(
        self,
        df: DataFrame,
        replaces: bool,
        tag: str | None,
        after: Callable | None = None,
    ) -> Version | None:
        if existing_version := self.tagged(tag):
            return existing_version
        number = self._next_number()
        with self._storage.temporary_folder(self.path) as staging_dir:
            write = partial(
                df.write.partitionBy(*self.partition_by).parquet, staging_dir
            )
            if after:
                run_concurrently(self.spark, write, after)
            else:
                write()
            if not replaces and self._is_empty(staging_dir):
                return None
            return self._commit(staging_dir, number, replaces, tag, df.schema)

    def _is_empty(self, staging_dir: str) -> bool:
        """Check for an empty write, which produces no partition directory and at most one file."""
        entries = [
            name for name in self._storage.children(staging_dir) if name[0] not in "._"
        ]
        if len(entries) == 1 and not self.partition_by:
            empty_schema_reader = self.spark.read.schema(StructType())
            return empty_schema_reader.parquet(f"{staging_dir}/{entries[0]}").isEmpty()
        return not entries

    def _commit(
        self,
        staging_dir: str,
        number: int,
        replaces: bool,
        tag: str | None,
        schema: StructType,
    ) -> Version:
        version = Version(
            number, replaces, tag, self._storage.size(staging_dir), schema.jsonValue()
        )
        folder = self._folder(number)
        self._storage.create_text(
            f"{staging_dir}/{PENDING_FILE}", json.dumps(asdict(version))
        )
        published = self._storage.publish(
            staging_dir, folder
        ) and self._storage.publish(
            f"{folder}/{PENDING_FILE}", f"{folder}/{VERSION_METADATA_FILE}"
        )
        if not published:
            raise ConcurrentWriteError(
                f"Version {number} of {self.path} was written meanwhile."
            )
        self._records[number] = version
        return version


class SnapshotTable(Table):
    """A table partitioned by snapshot date. Reads return only the latest write for each date."""

    DATE = "snapshot_date"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, path, schema, partition_by=[self.DATE])

    def dates(self) -> list[date]:
        """Return the snapshot dates in ascending order, using only partition directory names."""
        return sorted(self._date_folders(self.in_force()))

    def store(self, df: DataFrame) -> Version | None:
        """Atomically overwrite the date partitions in ``df``, leaving the others unchanged."""
        return self.append(df)

    def read(self, as_of: int | None = None, with_version: bool = False) -> DataFrame:
        versions = self.in_force(as_of)
        df = self._scan(list(self._date_folders(versions).values()), versions)
        return df if with_version else df.drop(VERSION_COLUMN)

    def read_date(self, snapshot_date: date | None) -> DataFrame:
        return self.read().filter(col(self.DATE) == lit(snapshot_date))

    def read_latest(self) -> DataFrame:
        """Read the snapshot with the latest date. All other partitions are pruned."""
        return self.read_date(max(self.dates(), default=None))

    def _date_folders(self, versions: list[Version]) -> dict[date, str]:
        folders = {}
        for version in versions:
            for name in self._storage.children(self._folder(version.number)):
                column, _, value = name.partition("=")
                if column == self.DATE:
                    folders[date.fromisoformat(value)] = (
                        f"{self._folder(version.number)}/{name}"
                    )
        return folders
