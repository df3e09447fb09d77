"""Streaming ingestion that parses, cleans and loads pages as they arrive.

The job has three outputs. ``warehouse`` is a regular warehouse, to which each batch adds an increment.
``origins`` records the source fetch of each job, so that an earlier fetch that arrives late can replace it.
``skipped`` lists the rejected fetches with their rejection reason.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, when

from jobloom.functions.dates import format_iso_timestamp
from jobloom.operators.joins import prefilter_by_batch
from jobloom.operators.ranking import first_per_key
from jobloom.plans.cleaning.postings import clean_records
from jobloom.plans.crawl.pages import SCRAPED, parse_pages, with_posting_fields
from jobloom.plans.warehouse.load import load
from jobloom.plans.warehouse.merge import rejection_reason
from jobloom.plans.warehouse.store import open_initial_state
from jobloom.session import run_concurrently
from jobloom.sources.files import join_path
from jobloom.sources.schemas import POSTING_RECORD_SCHEMA
from jobloom.sources.scratch import Scratch
from jobloom.streaming.feeds import StreamingJob
from jobloom.streaming.keyed_tables import KeyedTable, has_batch
from jobloom.vocabulary import BOARD_BASE_URL, PAY_COLUMN


def warehouse_job(
    detail_pages: DataFrame,
    ledger: DataFrame,
    keywords: DataFrame,
    rates: DataFrame,
    output: str,
    board: str = BOARD_BASE_URL,
) -> StreamingJob:
    """Build a job that loads the earliest valid fetch of each URL not in the ledger."""
    ledger_urls = ledger.select(concat(lit(board), "link").alias("job_url"))
    derived_columns = {
        "reason": when(col("outcome") != SCRAPED, col("outcome")).otherwise(
            rejection_reason()
        ),
        "arrival": struct("scraped_at", "fetch_id"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            fetches = scratch.keep(batch_df)
            skipped_fetches = (
                fetches.filter(col("reason").isNotNull())
                .select("fetch_id", "job_url", "reason")
                .distinct()
            )
            valid_fetches = fetches.filter(col("reason").isNull())
            actions = {
                "skipped": partial(
                    _skipped_table(output).upsert, skipped_fetches, batch_id
                ),
                "usable": partial(
                    _load_earliest_records,
                    valid_fetches,
                    ledger_urls,
                    output,
                    batch_id,
                    scratch,
                ),
            }
            run_concurrently(batch_df.sparkSession, actions)

    parsed = with_posting_fields(parse_pages(detail_pages), keywords).withColumn(
        "scraped_at", format_iso_timestamp("scraped_at")
    )
    cleaned = clean_records(
        parsed.select("fetch_id", "outcome", *POSTING_RECORD_SCHEMA.names), rates
    ).withColumns(derived_columns)
    return StreamingJob(
        detail_pages.sparkSession,
        cleaned.writeStream.foreachBatch(process_batch),
        output,
    )


def read_jobs(spark: SparkSession, output: str) -> DataFrame:
    """Return the loaded jobs with their company, country and skill names."""
    jobs = open_initial_state(spark, join_path(output, "warehouse")).named_jobs()
    columns = (
        "job_url",
        "job_title",
        "company_name",
        "primary_country",
        "experience_level",
        "work_setup",
    )
    return jobs.select(
        *columns, PAY_COLUMN, "posting_date", "scraped_at", "skills", "countries"
    )


def read_skipped(spark: SparkSession, output: str) -> DataFrame:
    return _skipped_table(output).read(spark)


def _load_earliest_records(
    usable: DataFrame, finished: DataFrame, output: str, batch_id: int, scratch: Scratch
) -> None:
    spark = usable.sparkSession
    origins = _origins_table(output)
    warehouse_path = join_path(output, "warehouse")
    existing_origins = prefilter_by_batch(origins.read(spark), usable, "job_url").toDF(
        "known_url", "known_arrival"
    )
    is_superseded = (col("job_url") == col("known_url")) & (
        col("known_arrival") <= col("arrival")
    )
    records_to_load = scratch.keep(
        first_per_key(usable, "job_url", ["arrival"])
        .join(prefilter_by_batch(finished, usable, "job_url"), "job_url", "left_anti")
        .join(existing_origins, is_superseded, "left_anti")
    )
    # Write the warehouse first: once this batch is committed to origins, a replay finds no records to load.
    if not has_batch(spark, warehouse_path, batch_id):
        load(spark, records_to_load, warehouse_path, incremental=True, batch=batch_id)
    origins.upsert(records_to_load.select("job_url", "arrival"), batch_id)


def _origins_table(output: str) -> KeyedTable:
    schema_ddl = (
        "job_url string, arrival struct<scraped_at: timestamp, fetch_id: bigint>"
    )
    return KeyedTable(join_path(output, "origins"), "job_url", schema_ddl)


def _skipped_table(output: str) -> KeyedTable:
    return KeyedTable(
        join_path(output, "skipped"),
        "fetch_id",
        "fetch_id bigint, job_url string, reason string",
    )
