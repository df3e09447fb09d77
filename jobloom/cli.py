"""The command line: one command per job. Locations are paths or URIs that Spark can reach."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobloom.catalog import QUERIES
from jobloom.plans.analytics.slicers import Selection
from jobloom.plans.cleaning.jobs import clean, land_dumps
from jobloom.plans.cleaning.rates import resolve_rates, read_published_rates
from jobloom.plans.cleaning.screening import screen_dumps
from jobloom.plans.crawl.ledger import reconcile_ledger
from jobloom.plans.crawl.pages import audit_fetches
from jobloom.plans.crawl.scrape import read_ledger, scrape
from jobloom.plans.matching.curation import curate
from jobloom.plans.publishing.dashboard import export_dashboard
from jobloom.plans.publishing.refresh import Refresh, refresh
from jobloom.plans.publishing.report import write_report
from jobloom.plans.publishing.serving import release
from jobloom.plans.publishing.star import export_star
from jobloom.plans.publishing.views import create_views
from jobloom.plans.warehouse.load import load
from jobloom.plans.warehouse.retag import retag
from jobloom.plans.warehouse.store import open_warehouse
from jobloom.session import build_session
from jobloom.sources.files import join_path
from jobloom.sources.keywords import read_keywords
from jobloom.sources.tables import read_for_parsing, read_table
from jobloom.sources.versions import Version, VersionedFolder, publish_table
from jobloom.streaming import crawl, dumps, ingest
from jobloom.streaming.feeds import FILES_PER_BATCH, StreamingJob, read_feed
from jobloom.vocabulary import BOARD_BASE_URL

CommandResult = Version | Refresh | DataFrame | None

STREAMS = (
    "pages-to-warehouse",
    "crawl-backlog",
    "crawl-health",
    "first-postings",
    "skill-demand",
    "pay-alerts",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Each published version is reported as a line of JSON, a table is shown."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobloom").setLevel(logging.INFO)
    outcome = arguments.run(build_session(arguments.master), arguments)
    if isinstance(outcome, DataFrame):
        outcome.show(arguments.rows, truncate=False)
        return
    for version in filter(
        None, vars(outcome).values() if isinstance(outcome, Refresh) else [outcome]
    ):
        print(json.dumps({"folder": version.folder, **version.facts}, default=str))


def _scrape(spark: SparkSession, given: Namespace) -> CommandResult:
    """Dump the postings behind all unseen links and extend the ledger."""
    return scrape(spark, given.source, given.output, given.board)


def _audit_fetches(spark: SparkSession, given: Namespace) -> CommandResult:
    """Account for every fetched posting page and set the skipped ones aside."""
    audit_fetches(read_for_parsing(spark, given.source, "detail_pages"), given.output)
    return VersionedFolder(spark, given.output).current()


def _reconcile_ledger(spark: SparkSession, given: Namespace) -> CommandResult:
    """Repair the ledger of finished links; a crawl into the same output starts from the repair."""
    return reconcile_ledger(spark, given.source, given.output, given.board)


def _screen(spark: SparkSession, given: Namespace) -> CommandResult:
    """Land the complete files among some dumps and list the damaged files and unreadable amounts."""
    return screen_dumps(spark, given.dumps, given.output)


def _land(spark: SparkSession, given: Namespace) -> CommandResult:
    """Turn a folder of jobs_*.json dumps into the table raw_postings."""
    land_dumps(spark, given.dumps, given.output)
    return VersionedFolder(spark, given.output).current()


def _clean(spark: SparkSession, given: Namespace) -> CommandResult:
    """Clean a raw table or a folder of dumps into three CSV tables."""
    return clean(
        spark,
        given.raw,
        given.output,
        read_table(spark, given.rates, "fx_rates") if given.rates else None,
    )


def _load(spark: SparkSession, given: Namespace) -> CommandResult:
    """Upsert the cleaned CSV tables into a warehouse, creating it if need be."""
    return load(spark, given.cleaned, given.warehouse, given.seed, given.incremental)


def _retag(spark: SparkSession, given: Namespace) -> CommandResult:
    """Detect the source's skill keywords again in all stored jobs."""
    return retag(
        spark, given.warehouse, read_table(spark, given.source, "skill_keywords")
    )


def _curate(spark: SparkSession, given: Namespace) -> CommandResult:
    """Write a copy of the warehouse without reposts, employer aliases, implausible pay and dangling references."""
    return curate(open_warehouse(spark, given.warehouse), given.output)


def _release(spark: SparkSession, given: Namespace) -> CommandResult:
    """Publish the script of the views, the star tables and the dashboard documents under fixed names."""
    return release(spark, given.warehouse, given.output)


def _export_star(spark: SparkSession, given: Namespace) -> CommandResult:
    """Export the warehouse as the CSV tables of a star schema."""
    return export_star(open_warehouse(spark, given.warehouse), given.output)


def _export_dashboard(spark: SparkSession, given: Namespace) -> CommandResult:
    """Export the dashboard's JSON documents."""
    return export_dashboard(open_warehouse(spark, given.warehouse), given.output)


def _report(spark: SparkSession, given: Namespace) -> CommandResult:
    """Write the data of every visual of the BI report under one slicer selection."""
    return write_report(
        open_warehouse(spark, given.warehouse), _build_selection(given), given.output
    )


def _refresh(spark: SparkSession, given: Namespace) -> CommandResult:
    """Run or resume scrape, clean, load, views and both exports."""
    return refresh(spark, given.source, given.output, given.board)


def _sql(spark: SparkSession, given: Namespace) -> CommandResult:
    """Run a SQL statement over the six tables and the eleven views, optionally under slicers."""
    warehouse = _build_selection(given).apply(open_warehouse(spark, given.warehouse))
    create_views(warehouse)
    for name, table in warehouse.tables().items():
        table.createOrReplaceTempView(name)
    return _write_result(spark.sql(given.statement), "result", given)


def _query(spark: SparkSession, given: Namespace) -> CommandResult:
    """Run a named query over a folder of tables."""
    return _write_result(QUERIES[given.name](spark, given.source), given.name, given)


def _stream(spark: SparkSession, given: Namespace) -> CommandResult:
    """Keep an output current from Parquet files that arrive in FEEDS/<table name>/."""

    def feed(table: str) -> DataFrame:
        return read_feed(
            spark, join_path(given.feeds, table), table, given.files_per_batch
        )

    output = given.output
    ledger = read_ledger(spark, given.source)
    rates = resolve_rates(spark, read_published_rates(spark, given.source))
    jobs: dict[str, Callable[[], StreamingJob]] = {
        "pages-to-warehouse": lambda: ingest.warehouse_job(
            feed("detail_pages"),
            ledger,
            read_keywords(spark, given.source),
            rates,
            output,
            given.board,
        ),
        "crawl-backlog": lambda: crawl.backlog_job(
            feed("search_pages"), feed("detail_pages"), ledger, output, given.board
        ),
        "crawl-health": lambda: crawl.health_job(feed("detail_pages"), output),
        "first-postings": lambda: dumps.first_postings_job(
            feed("raw_postings"), output
        ),
        "skill-demand": lambda: dumps.skill_demand_job(feed("raw_postings"), output),
        "pay-alerts": lambda: dumps.pay_alerts_job(feed("raw_postings"), rates, output),
    }
    jobs[given.job]().start(given.every, given.state_partitions).awaitTermination()
    return None


def _build_selection(given: Namespace) -> Selection:
    return Selection(
        **{slicer.name: getattr(given, slicer.name) for slicer in fields(Selection)}
    )


def _write_result(result: DataFrame, name: str, given: Namespace) -> CommandResult:
    if not given.output:
        return result
    publish_table(given.output, name, result)
    return VersionedFolder(result.sparkSession, given.output).current()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="jobloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[..., CommandResult],
        *locations: str,
        options: Sequence[ArgumentParser] = (),
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        purpose = inspect.getdoc(run)
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=options
        )
        added.set_defaults(run=run)
        for location in locations:
            added.add_argument(location)
        return added

    board = ArgumentParser(add_help=False)
    board.add_argument(
        "--board",
        default=BOARD_BASE_URL,
        help="address that precedes a link in a page's URL",
    )
    result = ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="publish the whole result here instead of showing it"
    )
    result.add_argument("--rows", type=int, default=50, help="rows to show")
    slicers = ArgumentParser(add_help=False)
    for slicer in ("countries", "companies", "skills", "levels", "setups"):
        slicers.add_argument(f"--{slicer}", nargs="+", default=())
    for bound in ("--posted-from", "--posted-to"):
        slicers.add_argument(bound, type=date.fromisoformat, metavar="YYYY-MM-DD")

    command(_scrape, "source", "output", options=[board])
    command(_audit_fetches, "source", "output")
    command(_reconcile_ledger, "source", "output", options=[board])
    command(_screen, "dumps", "output")
    command(_land, "dumps", "output")
    command(_clean, "raw", "output").add_argument(
        "--rates", help="folder of fx_rates; without it, fixed rates apply"
    )
    loading = command(_load, "cleaned", "warehouse")
    loading.add_argument(
        "--seed", help="warehouse to start from if this one does not exist yet"
    )
    loading.add_argument(
        "--incremental", action="store_true", help="write only the changes"
    )
    command(_retag, "source", "warehouse")
    command(_curate, "warehouse", "output")
    command(_release, "warehouse", "output")
    command(_export_star, "warehouse", "output")
    command(_export_dashboard, "warehouse", "output")
    command(_report, "warehouse", "output", options=[slicers])
    command(_refresh, "source", "output", options=[board])
    command(_sql, "warehouse", "statement", options=[slicers, result])

    querying = command(_query, options=[result])
    querying.add_argument("name", choices=QUERIES, metavar="name")
    querying.add_argument("source")
    querying.formatter_class = RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )

    streaming = command(_stream, options=[board])
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument("feeds")
    streaming.add_argument(
        "source", help="folder of the ledger, the keywords and the rates"
    )
    streaming.add_argument("output")
    streaming.add_argument(
        "--every",
        help="interval such as '1 minute'; without it, stop after the files present",
    )
    streaming.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    streaming.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; one per core by default",
    )
    return parser
