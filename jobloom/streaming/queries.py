"""Streaming queries over a folder of tables: each replays whole tables through its job and reads the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans.cleaning.rates import get_latest_rates
from jobloom.plans.crawl.scrape import read_ledger
from jobloom.sources.keywords import read_keywords
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import read_table
from jobloom.streaming import crawl, dumps, ingest
from jobloom.streaming.feeds import replay_as_stream


def stream_pages_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fetched pages into an empty warehouse and return the loaded jobs."""
    output = Scratch(spark).folder
    pages = _replay_table(spark, folder, "detail_pages")
    keywords = read_keywords(spark, folder)
    ingest.warehouse_job(
        pages,
        read_ledger(spark, folder),
        keywords,
        _read_latest_rates(spark, folder),
        output,
    ).catch_up()
    return ingest.read_jobs(spark, output)


def stream_crawl_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discovered links with their pending status and fetch lag."""
    output = Scratch(spark).folder
    search_pages = _replay_table(spark, folder, "search_pages")
    detail_pages = _replay_table(spark, folder, "detail_pages")
    crawl.backlog_job(
        search_pages, detail_pages, read_ledger(spark, folder), output
    ).catch_up()
    return crawl.read_backlog(spark, output)


def stream_crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of successful, empty and failed fetches."""
    output = Scratch(spark).folder
    crawl.health_job(_replay_table(spark, folder, "detail_pages"), output).catch_up()
    return crawl.read_health(spark, output)


def stream_first_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record per URL, computed incrementally without rereading earlier dumps."""
    output = Scratch(spark).folder
    dumps.first_postings_job(
        _replay_table(spark, folder, "raw_postings"), output
    ).catch_up()
    return dumps.read_first_postings(spark, output)


def stream_monthly_skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly demand per skill, counting each posting once."""
    output = Scratch(spark).folder
    dumps.skill_demand_job(
        _replay_table(spark, folder, "raw_postings"), output
    ).catch_up()
    return dumps.read_skill_demand(spark, output)


def stream_pay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review queue of records with implausible pay."""
    output = Scratch(spark).folder
    dumps.pay_alerts_job(
        _replay_table(spark, folder, "raw_postings"),
        _read_latest_rates(spark, folder),
        output,
    ).catch_up()
    return dumps.read_pay_alerts(spark, output)


def _replay_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return replay_as_stream(spark, folder, table, Scratch(spark).folder)


def _read_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    return Scratch(spark).keep(get_latest_rates(read_table(spark, folder, "fx_rates")))
