"""Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spendmill.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STREAM_CONFIG = {
    # Use RocksDB because state that never expires would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark would otherwise launch one task per file in a batch just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression would double the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load generates more classes than the default cache holds, so the next would get no hits.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)
_shared_root_cache: dict[tuple[str, str], str] = {}


def build_session(config: dict[str, str] | None = None) -> SparkSession:
    """Build a session with project defaults. Resources and master are left to ``spark-submit``."""
    options = SESSION_CONFIG | (config or {})
    return SparkSession.builder.appName("spendmill").config(map=options).getOrCreate()


@contextmanager
def default_config(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``config`` entries that are not already set on the session."""
    missing = {
        name: value
        for name, value in config.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def get_parallelism(spark: SparkSession) -> int:
    """Return the core count, or on a cluster the shuffle partition count if that is higher."""
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cores if _is_local_mode(spark) else max(cores, shuffle_partitions)


def repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that Spark would run in too few tasks."""
    return df.repartition(get_parallelism(df.sparkSession), *partition_cols)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is shared by all executors and survives executor loss."""
    return f"{_temporary_root.get() or _get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place new scratch paths under a temporary folder that is deleted when the context exits."""
    with Folder(spark, _get_shared_root(spark)).temporary_subfolder() as root:
        token = _temporary_root.set(root)
        try:
            yield
        finally:
            _temporary_root.reset(token)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, split_by: str | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and read it back, using the ``spark`` session if given.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics, so the result is broadcast only when it is small. The output is
    partitioned by ``split_by``, if given, which enables partition pruning on that column.
    """
    spark = spark or df.sparkSession
    scratch_path = new_scratch_path(spark, "rows")
    df.write.parquet(scratch_path, partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(scratch_path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    # Wrap each action separately to copy the job properties, which threads must not share.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_root(spark: SparkSession) -> str:
    """Return the application's scratch root under ``spark.checkpoint.dir``, deleted on exit.

    The checkpoint directory is optional only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not _is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder shared by the cluster."
        )
    cache_key = (
        sc.applicationId,
        checkpoint_dir or Path(tempfile.gettempdir()).as_uri(),
    )
    if cache_key not in _shared_root_cache:
        _shared_root_cache.setdefault(
            cache_key, Folder(spark, cache_key[1]).subfolder_until_exit("spendmill")
        )
    return _shared_root_cache[cache_key]
