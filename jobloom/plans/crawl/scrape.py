"""Run a resumable crawl over stored fetches.

Each run publishes its dump and updated ledger atomically as one version. An interrupted run publishes neither, so
the next run reprocesses the same links and no record is lost or duplicated. Dumps are always written as numbered part
files, with the same records landed alongside in the ``raw_postings`` table so downstream jobs need not parse them.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    parse_json,
    row_number,
    unix_micros,
    when,
)

from jobloom.functions.dates import format_iso_timestamp
from jobloom.operators.joins import lookup_join
from jobloom.operators.ranking import first_per_key
from jobloom.plans.crawl.links import extract_link_path, extract_posting_links
from jobloom.plans.crawl.pages import (
    NO_POSTING,
    SCRAPED,
    count_outcomes,
    parse_pages,
    with_posting_fields,
)
from jobloom.session import run_concurrently
from jobloom.sources.dumps import DUMP_PATTERN, write_dumps
from jobloom.sources.files import FileStore, join_path
from jobloom.sources.json_arrays import read_elements, require_well_formed
from jobloom.sources.json_files import (
    first_part_name,
    part_name,
    read_written_arrays,
    write_empty_array,
)
from jobloom.sources.keywords import read_keywords
from jobloom.sources.schemas import POSTING_RECORD_SCHEMA, TABLE_SCHEMAS
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import (
    has_table,
    read_for_parsing,
    read_tables,
    table_location,
    write_table,
    write_tables,
)
from jobloom.sources.versions import Version, VersionedFolder
from jobloom.vocabulary import BOARD_BASE_URL

NOT_FETCHED = "not_fetched"
FINAL_OUTCOMES = (SCRAPED, NO_POSTING)
JSON_LEDGER = "seen_urls.json"


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the links processed by earlier crawls from a table or a JSON array; empty if neither exists."""
    if has_table(spark, folder, "seen_urls") or not FileStore(spark, folder).exists(
        join_path(folder, JSON_LEDGER)
    ):
        return read_tables(spark, [folder], "seen_urls")
    links = require_well_formed(
        read_elements(spark, [folder], [JSON_LEDGER], Scratch(spark), objects=False)
    )
    return links.select(parse_json("json").cast("string").alias("link"))


def select_final_fetches(
    detail_pages: DataFrame, links: DataFrame, board: str, *columns: str
) -> DataFrame:
    """Select one parsed fetch per link, returning ``link, fetch_id, outcome`` and any extra ``columns``.

    Picks the earliest fetch with a final outcome, or the latest fetch if all of them failed. Pages whose link is not
    in ``links`` are filtered out before parsing.
    """
    pages_with_link = detail_pages.withColumn(
        "link", extract_link_path(col("url"), board)
    )
    parsed_pages = parse_pages(
        lookup_join(pages_with_link, links.select("link"), "link", "left_semi")
    )
    is_final = col("outcome").isin(*FINAL_OUTCOMES)
    fetch_order = [unix_micros("fetched_at"), col("fetch_id")]
    sort_keys = [
        ~is_final,
        *[when(is_final, key).otherwise(bitwise_not(key)) for key in fetch_order],
    ]
    return first_per_key(
        parsed_pages.select("link", "fetch_id", "outcome", "fetched_at", *columns),
        "link",
        sort_keys,
    )


def scrape(
    spark: SparkSession,
    source: str,
    output: str,
    board: str = BOARD_BASE_URL,
    **facts: Any,
) -> Version:
    """Dump the postings for all new links in ``source`` and update the ledger.

    The ledger is read from the last run in ``output``, or from ``source`` on the first run. Links whose pages
    failed or were never fetched are not added to it, so a later run retries them.
    """
    runs = VersionedFolder(spark, output)
    with Scratch(spark) as scratch, runs.publish(**facts) as version:
        last_run = runs.current()
        ledger = read_ledger(spark, last_run.folder if last_run else source)
        discovered_links = (
            extract_posting_links(read_for_parsing(spark, source, "search_pages"))
            .select("link")
            .distinct()
        )
        new_links = scratch.keep(discovered_links.join(ledger, "link", "left_anti"))
        fetches = select_final_fetches(
            read_for_parsing(spark, source, "detail_pages"),
            new_links,
            board,
            "url",
            "posting",
        )
        outcomes = scratch.keep(
            new_links.join(fetches, "link", "left").fillna({"outcome": NOT_FETCHED})
        )
        counts = version.facts["outcomes"] = count_outcomes(outcomes)
        tables = {
            "seen_urls": ledger.unionByName(
                outcomes.filter(col("outcome").isin(*FINAL_OUTCOMES)).select("link")
            ),
            "outcomes": outcomes.select("link", "outcome", "fetch_id"),
        }
        records = with_posting_fields(
            outcomes.filter(col("outcome") == SCRAPED), read_keywords(spark, source)
        )
        run_concurrently(
            spark,
            {
                "dump": partial(
                    _write_dump, records, counts.get(SCRAPED, 0), version.folder
                ),
                "tables": partial(write_tables, spark, version.folder, tables),
            },
        )
    return version


def build_run_report(
    spark: SparkSession, run: Version, board: str = BOARD_BASE_URL
) -> DataFrame:
    """Report each link's outcome and whether it is present in the dump and ledger files written by the run."""
    records = read_written_arrays(
        spark, run.folder, [DUMP_PATTERN], POSTING_RECORD_SCHEMA
    )
    dumped_links = records.select(
        extract_link_path(col("element.job_url"), board).alias("link")
    )
    return (
        spark.read.parquet(table_location(run.folder, "outcomes"))
        .join(dumped_links.withColumn("in_dump", lit(True)), "link", "left")
        .join(
            read_ledger(spark, run.folder).withColumn("in_ledger", lit(True)),
            "link",
            "left",
        )
        .fillna(False)
    )


def _write_dump(records: DataFrame, count: int, folder: str) -> None:
    prefix = datetime.now(timezone.utc).strftime("jobs_%Y%m%d_%H%M%S_")
    dump_pos = (
        row_number()
        .over(Window.partitionBy("dump_file").orderBy("fetch_id"))
        .cast("long")
        - 1
    )
    with_dump_file = records.withColumns(
        {
            "scraped_at": format_iso_timestamp("scraped_at"),
            "dump_file": part_name(prefix, "link", count),
        }
    )
    raw_postings = with_dump_file.withColumn("dump_pos", dump_pos).select(
        *TABLE_SCHEMAS["raw_postings"].names
    )
    write_dumps(write_table(folder, "raw_postings", raw_postings), folder)
    if not count:
        write_empty_array(
            records.sparkSession, join_path(folder, first_part_name(prefix))
        )
