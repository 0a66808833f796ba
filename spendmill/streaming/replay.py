"""Replay stored uploads or updates through a streaming job, for testing or backfills.

All rows are delivered unchanged as files, randomly split into three waves, so that the job sees
late and duplicate rows across batches. It processes the first two waves in separate batches and
stops, then restarts from its checkpoint to process the third.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, floor, rand
from pyspark.sql.streaming import StreamingQuery

from spendmill.session import (
    STREAM_CONFIG,
    run_concurrently,
    default_config,
    new_scratch_path,
)
from spendmill.sources.folders import Folder
from spendmill.sources.uploads import store_uploads, stream_uploads
from spendmill.streaming.runner import stream_updates
from spendmill.tables import Feed

_WAVES_PER_RUN = [["wave=0", "wave=1"], ["wave=2"]]
# Spark's file source ignores directories whose names start with an underscore.
_STAGING_DIR = "_waiting"


def replay_uploads(
    files: DataFrame, job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay ``report_files`` rows through a job that consumes a stream of uploads."""
    spark = files.sparkSession
    source_dir = new_scratch_path(spark, "uploads")
    store_uploads(
        files, f"{source_dir}/{_STAGING_DIR}", expr("'wave=' || pmod(hash(file_id), 3)")
    )
    _replay_waves(
        spark,
        [source_dir],
        lambda batch_size: job(stream_uploads(spark, source_dir, batch_size)),
    )


def replay_updates(
    updates: Mapping[Feed, DataFrame],
    job: Callable[[dict[Feed, DataFrame]], StreamingQuery],
) -> None:
    """Replay feed updates through a job that consumes one stream per feed."""
    spark = next(iter(updates.values())).sparkSession
    source_dirs = {feed: new_scratch_path(spark, feed.updates.name) for feed in updates}

    def stage_updates(feed: Feed) -> None:
        waves_df = updates[feed].withColumn("wave", floor(rand(seed=0) * 3))
        waves_df.write.partitionBy("wave").parquet(
            f"{source_dirs[feed]}/{_STAGING_DIR}"
        )

    def start_query(batch_size: int) -> StreamingQuery:
        return job(
            {
                f: stream_updates(spark, path, f, batch_size)
                for f, path in source_dirs.items()
            }
        )

    run_concurrently(spark, *(partial(stage_updates, feed) for feed in updates))
    _replay_waves(spark, source_dirs.values(), start_query)


def _replay_waves(
    spark: SparkSession,
    source_dirs: Iterable[str],
    start_query: Callable[[int], StreamingQuery],
) -> None:
    folders = [Folder(spark, path) for path in source_dirs]
    for waves in _WAVES_PER_RUN:
        max_files = max(
            sum(_release_wave(folder, wave) for wave in waves) for folder in folders
        )
        if max_files:
            with default_config(spark, STREAM_CONFIG):
                start_query(math.ceil(max_files / len(waves))).awaitTermination()


def _release_wave(source_dir: Folder, wave: str) -> int:
    """Move a wave from staging into the source directory and return its file count."""
    if not source_dir.has(f"{_STAGING_DIR}/{wave}"):
        return 0
    source_dir.rename(f"{_STAGING_DIR}/{wave}", wave)
    return source_dir.file_count(wave)
