"""Streaming Parquet file sources and helpers for running the jobs that read them."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobloom.session import overridden
from jobloom.sources.files import FileStore, join_path
from jobloom.sources.schemas import TABLE_SCHEMAS
from jobloom.sources.tables import read_for_parsing

FILES_PER_BATCH = 1_000
REPLAY_BATCHES = 3

# Per-key state grows with the history, so store it on disk in RocksDB and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the named table's schema."""
    # By default Spark skips files over a week older than the newest one, which could drop copied or late files.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(**options)
        .parquet(folder)
    )


def batch_stamp() -> Column:
    """Return the micro-batch timestamp, which is shared by all its rows, unique to the batch and stable on replay.

    In an aggregation, it identifies whether a key, or the row selected for it, is new in the current batch.
    """
    return current_timestamp()


def replay_as_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stage a stored table and replay it in micro-batches to backfill a streaming job.

    Rows are partitioned by hash rather than by time, so batches are evenly sized and rows arrive out of order.
    """
    source_df = read_for_parsing(spark, source, table_name)
    batched_df = source_df.withColumn(
        "batch", pmod(xxhash64(*source_df.columns), lit(num_batches))
    )
    batched_df.write.partitionBy("batch").parquet(staging_dir)
    store = FileStore(spark, staging_dir)
    num_files = sum(
        len(store.names(join_path(staging_dir, f"batch={batch}")))
        for batch in range(num_batches)
    )
    return read_feed(
        spark, staging_dir, table_name, max(1, math.ceil(num_files / num_batches))
    )


@dataclass(frozen=True)
class StreamingJob:
    """A configured streaming query. It checkpoints under ``output``, so a restart resumes where it stopped."""

    spark: SparkSession
    writer: DataStreamWriter
    output: str

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given.

        The number of state partitions is fixed by the first run and defaults to one per core.
        """
        num_partitions = state_partitions or self.spark.sparkContext.defaultParallelism
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer.option(
            "checkpointLocation", join_path(self.output, "_checkpoint")
        ).trigger(**trigger)
        with overridden(
            self.spark,
            {
                **STATE_STORE_SETTINGS,
                "spark.sql.shuffle.partitions": str(num_partitions),
            },
        ):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available files, blocking until the query terminates."""
        self.start().awaitTermination()
