"""Streaming jobs that monitor a running crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_micros

from jobloom.functions.dates import utc_hour_start
from jobloom.operators.joins import prefilter_by_batch
from jobloom.plans.crawl.links import (
    HTTP_NOT_FOUND,
    extract_link_path,
    extract_posting_links,
    is_successful_fetch,
)
from jobloom.plans.crawl.pages import parse_pages
from jobloom.sources.files import join_path
from jobloom.sources.scratch import Scratch
from jobloom.streaming.feeds import StreamingJob, batch_stamp
from jobloom.streaming.keyed_tables import KeyedTable
from jobloom.vocabulary import BOARD_BASE_URL


def health_job(detail_pages: DataFrame, output: str) -> StreamingJob:
    """Build a job that counts fetches per UTC hour by outcome: with a posting, without one, or failed.

    Fetches are deduplicated with an aggregation, which, unlike streaming ``dropDuplicates``, also combines
    duplicates before the shuffle.
    """
    is_not_found = col("http_status").eqNullSafe(HTTP_NOT_FOUND)
    has_posting = col("posting_block").isNotNull()
    count_conditions = {
        "fetches": lit(True),
        "with_posting": has_posting,
        "without_posting": is_successful_fetch() & ~has_posting,
        "not_found": is_not_found,
        "other_failures": ~is_successful_fetch() & ~is_not_found,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_hour = batch_df.groupBy(utc_hour_start("fetched_at").alias("hour_start"))
        with Scratch(batch_df.sparkSession) as scratch:
            deltas = scratch.keep(
                by_hour.agg(
                    *[
                        count_if(condition).alias(name)
                        for name, condition in count_conditions.items()
                    ]
                )
            )
            _hours_table(output).add(deltas, batch_id)

    deduplicated_fetches = (
        parse_pages(detail_pages)
        .withColumn("stamp", batch_stamp())
        .groupBy("fetch_id", "fetched_at", "http_status", "posting_block")
        .agg((F.min("stamp") == F.max("stamp")).alias("is_new"))
        .filter("is_new")
    )
    writer = deduplicated_fetches.writeStream.outputMode("update").foreachBatch(
        process_batch
    )
    return StreamingJob(detail_pages.sparkSession, writer, output)


def read_health(spark: SparkSession, output: str) -> DataFrame:
    return _hours_table(output).read(spark)


def backlog_job(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    ledger: DataFrame,
    output: str,
    board: str = BOARD_BASE_URL,
) -> StreamingJob:
    """Build a job that tracks when each link not in the ledger was first seen and first fetched.

    The two streams are unioned and aggregated by link instead of joined. This limits state to one row per link,
    however often it is seen, and allows a fetch to arrive before the search page that lists its link.
    """
    discovered_links = extract_posting_links(search_pages).select(
        "link", col("fetched_at").alias("seen_at")
    )
    fetches = detail_pages.filter(is_successful_fetch()).select(
        extract_link_path(col("url"), board).alias("link"), "fetched_at"
    )
    links = (
        discovered_links.unionByName(
            fetches.filter(col("link").isNotNull()), allowMissingColumns=True
        )
        .groupBy("link")
        .agg(
            F.min("seen_at").alias("first_seen_at"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            updates = scratch.keep(batch_df)
            _links_table(output).upsert(
                updates.join(
                    prefilter_by_batch(ledger, updates, "link"), "link", "left_anti"
                ),
                batch_id,
            )

    writer = links.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamingJob(search_pages.sparkSession, writer, output)


def read_backlog(spark: SparkSession, output: str) -> DataFrame:
    """Return each discovered link with a ``pending`` flag and its discovery-to-fetch lag in seconds."""
    lag_seconds = floor(
        (unix_micros("first_fetched_at") - unix_micros("first_seen_at")) / 1_000_000
    )
    discovered_links = (
        _links_table(output).read(spark).filter(col("first_seen_at").isNotNull())
    )
    return discovered_links.withColumns(
        {"lag_seconds": lag_seconds, "pending": col("first_fetched_at").isNull()}
    )


def _hours_table(output: str) -> KeyedTable:
    count_columns = (
        "fetches",
        "with_posting",
        "without_posting",
        "not_found",
        "other_failures",
    )
    schema_ddl = ", ".join(
        ["hour_start timestamp", *[f"{name} bigint" for name in count_columns]]
    )
    return KeyedTable(join_path(output, "hours"), "hour_start", schema_ddl)


def _links_table(output: str) -> KeyedTable:
    schema_ddl = "link string, first_seen_at timestamp, first_fetched_at timestamp"
    return KeyedTable(join_path(output, "links"), "link", schema_ddl)
