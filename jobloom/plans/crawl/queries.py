"""Crawl queries over a folder of tables. Jobs that write output use a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans.crawl import ledger, links, pages, scrape
from jobloom.sources.keywords import read_keywords
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import read_for_parsing, read_table, table_location


def scrape_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Run one crawl and report each new link's outcome and whether it was written to the dump and the ledger."""
    return scrape.build_run_report(
        spark, scrape.scrape(spark, folder, Scratch(spark).folder)
    )


def reconcile_crawl_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ledger and return the pipeline stage and reconciliation action for every known link."""
    version = ledger.reconcile_ledger(spark, folder, Scratch(spark).folder)
    return spark.read.parquet(table_location(version.folder, "actions"))


def discover_posting_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posting links from all search result pages, flagging the new ones."""
    return links.summarize_discovered_links(
        read_for_parsing(spark, folder, "search_pages"),
        scrape.read_ledger(spark, folder),
    )


def crawl_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the planned, fetched and missing result pages for each crawl."""
    return links.compute_page_coverage(read_table(spark, folder, "search_pages"))


def classify_page_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of every posting page fetch, also writing skipped fetches to a separate table."""
    return pages.audit_fetches(_read_detail_pages(spark, folder), Scratch(spark).folder)


def extract_posting_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return a flattened posting record for every successfully parsed page."""
    return pages.posting_records(
        _read_detail_pages(spark, folder), read_keywords(spark, folder)
    )


def description_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each posting's description with markup stripped."""
    return pages.extract_plain_descriptions(_read_detail_pages(spark, folder))


def detect_required_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skill keywords found in each posting."""
    return pages.required_skills(
        _read_detail_pages(spark, folder), read_keywords(spark, folder)
    )


def classify_level_and_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each posting's experience level and work setup."""
    return pages.classify_levels_and_setups(_read_detail_pages(spark, folder))


def posting_field_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON types of each posting field to detect schema drift in the job board's data."""
    return pages.profile_field_types(_read_detail_pages(spark, folder))


def _read_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_for_parsing(spark, folder, "detail_pages")
