"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys are valid JSON and must not make a whole feed page fail to parse. The last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

CLUSTER_DEFAULTS = {
    # Feed pages are about 70 KB each, and a task holds a whole batch of them in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Streaming state grows with the catalog, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Both features add overhead to every query plan, and these jobs use neither.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the tracker's jobs. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("shelfpulse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    apply_defaults(
        spark, _local_defaults(spark) if is_local(spark) else CLUSTER_DEFAULTS
    )
    return spark


def _local_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Files on a local disk are cheap to open and to list.
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str] = DEFAULTS) -> None:
    """Apply defaults to unset config keys without overriding explicitly set values."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="shelfpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{shared_folder(spark)}/shelfpulse/{purpose}-{uuid.uuid4().hex}"
    _scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_work(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the work directories that this thread created inside the block."""
    created_paths = []
    token = _scratch_folders.set(created_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, so the result is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
