"""Read updates as streams and commit each micro-batch to a warehouse as one load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from spendmill.session import (
    STREAM_CONFIG,
    default_config,
    materialize,
    repartition_for_parallelism,
    get_parallelism,
    temporary_scratch,
)
from spendmill.sources.warehouse import Load, Warehouse
from spendmill.tables import Feed


def stream_updates(
    spark: SparkSession, path: str, feed: Feed, files_per_batch: int
) -> DataFrame:
    """Stream a feed's Parquet update files recursively from ``path``, reading each file once."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(feed.updates.schema).parquet(path)


def union_feeds(updates: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union several feeds into one stream, with a ``feed`` column identifying the source."""
    feed_dfs = (df.withColumn("feed", lit(feed.name)) for feed, df in updates.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs)


def start_loads(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Load, DataFrame], object],
    interval: str | None = None,
    spread_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch`` and commits its writes.

    The query triggers every ``interval``; if omitted, it processes all available data and stops.
    The checkpoint is stored in the warehouse under ``name``. Spark replays the last batch after a
    failure, so ``process_batch`` must be idempotent. Use ``spread_by`` to repartition rows that
    are expensive to process evenly by those columns.
    """

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if spread_by:
            batch_df = repartition_for_parallelism(
                batch_df.coalesce(get_parallelism(warehouse.spark)), *spread_by
            )
        with temporary_scratch(warehouse.spark), warehouse.begin() as load:
            process_batch(load, materialize(batch_df, warehouse.spark))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(apply_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    # The number of state partitions is set on the first run and cannot be changed afterwards.
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(get_parallelism(stream_df.sparkSession))
    }
    with default_config(stream_df.sparkSession, STREAM_CONFIG | shuffle_config):
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
