"""Spark session setup, shared storage and helpers for running actions."""

import os
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rightsledger.storage import Storage

Materializer = Callable[[DataFrame], DataFrame]

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run many similar queries on wide rows. Cache generated code, including across successive
    # streaming sessions, and skip call site capture for column expressions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stored in the session config so it is visible to other threads and streaming sessions.
_RUN_SCOPE = "spark.rightsledger.internal.runScope"


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("rightsledger")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def get_default_run_date() -> date:
    """Return the date in ``RIGHTSLEDGER_RUN_DATE`` if set, otherwise today's date."""
    override = os.environ.get("RIGHTSLEDGER_RUN_DATE")
    return date.fromisoformat(override) if override else date.today()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rightsledger-"))
    return sc.getCheckpointDir()


def generate_run_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/rightsledger/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, avoids recomputation across
    actions, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or spark.conf.get(_RUN_SCOPE, None)
    path = f"{folder}/{uuid.uuid4().hex}" if folder else generate_run_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` wrapper whose tables are deleted on exit."""
    with Storage(spark).temporary_folder(
        f"{get_shared_folder(spark)}/rightsledger"
    ) as folder:
        yield lambda df: materialize(df, folder)


@contextmanager
def run_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this block on exit, even after a failure.

    A job's result may depend on these tables, so save it within the block. Job outputs are kept.
    The scope is session-wide, so concurrent runs need separate sessions.
    """
    previous_scope = spark.conf.get(_RUN_SCOPE, "")
    with Storage(spark).temporary_folder(
        f"{get_shared_folder(spark)}/rightsledger"
    ) as folder:
        spark.conf.set(_RUN_SCOPE, folder)
        try:
            yield
        finally:
            spark.conf.set(_RUN_SCOPE, previous_scope)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's task functions by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
