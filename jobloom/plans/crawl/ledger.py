"""Reconcile the ledger of processed links against the fetched pages, the dumps and the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from jobloom.operators.frames import count_by, union_with_label
from jobloom.plans.cleaning.jobs import read_raw
from jobloom.plans.crawl.links import extract_link_path
from jobloom.plans.crawl.pages import NO_POSTING, SCRAPED
from jobloom.plans.crawl.scrape import select_final_fetches, read_ledger
from jobloom.plans.warehouse.store import open_initial_state
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import read_for_parsing, read_tables, write_table
from jobloom.sources.versions import Version, VersionedFolder
from jobloom.vocabulary import BOARD_BASE_URL

STORED = "stored"
DUMPED = "dumped"
LEDGER_ONLY = "ledger_only"


def reconcile_ledger(
    spark: SparkSession, source: str, output: str, board: str = BOARD_BASE_URL
) -> Version:
    """Publish the reconciled ledger and its ``actions`` audit table as the next version of ``output``.

    ``output`` may be the crawl's output folder, in which case the next crawl starts from the reconciled ledger. The
    ledger is read from the latest version in ``output``, falling back to ``source``. Records that earlier crawls
    wrote to ``output`` also count as dumped.
    """
    runs = VersionedFolder(spark, output)
    with Scratch(spark) as scratch, runs.publish() as version:
        previous_folders = [run.folder for run in runs.history()]
        ledger = read_ledger(spark, previous_folders[0] if previous_folders else source)
        raw = read_raw(spark, source, scratch).unionByName(
            read_tables(spark, previous_folders, "raw_postings")
        )
        pages = read_for_parsing(spark, source, "detail_pages")
        jobs = open_initial_state(spark, source).jobs
        actions = write_table(
            version.folder,
            "actions",
            plan_ledger_actions(ledger, pages, raw, jobs, scratch, board),
        )
        belongs_in_ledger = col("in_ledger") == (col("action") == "none")
        write_table(
            version.folder,
            "seen_urls",
            actions.filter(belongs_in_ledger).select("link"),
        )
        version.facts["actions"] = dict(count_by(actions, "action").collect())
    return version


def plan_ledger_actions(
    ledger: DataFrame,
    pages: DataFrame,
    raw: DataFrame,
    jobs: DataFrame,
    scratch: Scratch,
    board: str = BOARD_BASE_URL,
) -> DataFrame:
    """Return ``link, in_ledger, stage, action`` for every known link; ``stage`` is its furthest pipeline stage.

    Processed links missing from the ledger are marked ``add``. Ledger links whose page has a posting that was never
    dumped are marked ``reopen``. Pages are parsed only for links that are neither stored nor dumped.
    """

    def extract_link(url_column: str) -> Column:
        return when(
            col(url_column).startswith(f"{board}/"),
            extract_link_path(col(url_column), board),
        ).alias("link")

    links_by_source = {
        STORED: jobs.select(extract_link("job_url")),
        DUMPED: raw.select(extract_link("job_url")),
        "fetched": pages.select(extract_link("url")),
        "listed": ledger.select("link"),
    }
    in_source = {source: bool_or(col("place") == source) for source in links_by_source}
    ingestion_stage = (
        when(in_source[STORED], STORED)
        .when(in_source[DUMPED], DUMPED)
        .alias("collected")
    )
    by_link = (
        union_with_label(links_by_source, "place")
        .filter(col("link").isNotNull())
        .groupBy("link")
    )
    links = scratch.keep(
        by_link.agg(in_source["listed"].alias("in_ledger"), ingestion_stage)
    )
    outcomes = select_final_fetches(
        pages, links.filter(col("collected").isNull()), board
    ).select("link", "outcome")

    stage = coalesce("collected", "outcome", lit(LEDGER_ONLY))
    in_ledger = col("in_ledger")
    action = (
        when(~in_ledger & stage.isin(STORED, DUMPED, NO_POSTING), "add")
        .when(in_ledger & (stage == SCRAPED), "reopen")
        .otherwise("none")
    )
    return links.join(outcomes, "link", "left").select(
        "link", in_ledger, stage.alias("stage"), action.alias("action")
    )
