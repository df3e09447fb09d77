"""Scheduled refresh pipeline: scrape, clean, load, create views and write both exports under one output location.

Each stage publishes atomically and tags its version with the refresh number. An interrupted refresh resumes under
the same number, so completed stages are skipped and the rest run once. Later refreshes are incremental: they parse
only new pages and dumps, and load only postings whose cleaned records are new or changed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    to_json,
    unix_micros,
)

from jobloom.plans.cleaning.jobs import clean, read_cleaned
from jobloom.plans.cleaning.rates import read_published_rates
from jobloom.plans.crawl.scrape import scrape
from jobloom.plans.publishing.dashboard import export_dashboard
from jobloom.plans.publishing.star import export_star
from jobloom.plans.publishing.views import create_views
from jobloom.plans.warehouse.load import load
from jobloom.plans.warehouse.store import has_warehouse, open_initial_state
from jobloom.sources.dumps import list_dump_names, read_dumps
from jobloom.sources.files import join_path
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import has_table, read_tables, write_table
from jobloom.sources.versions import Version, VersionedFolder
from jobloom.vocabulary import BOARD_BASE_URL


@dataclass(frozen=True)
class Refresh:
    """The version published by each stage. ``cleaned`` and ``warehouse`` are None if there were no records to load."""

    crawl: Version
    cleaned: Version | None
    warehouse: Version | None
    star: Version
    dashboard: Version


def refresh(
    spark: SparkSession, source: str, output: str, board: str = BOARD_BASE_URL
) -> Refresh:
    """Run or resume a refresh. ``source`` contains the fetched pages and any existing tables."""
    completed_refreshes = VersionedFolder(spark, join_path(output, "refreshes"))
    last_refresh = completed_refreshes.current()
    refresh_number = last_refresh.facts["refresh"] + 1 if last_refresh else 1

    def run_stage(name: str, stage_fn: Callable[..., Version | None]) -> Version | None:
        versions = VersionedFolder(spark, join_path(output, name))
        published = versions.current()
        if published is None or published.facts.get("refresh") != refresh_number:
            return stage_fn(versions.root, refresh=refresh_number)
        # The previous attempt may have been interrupted after publishing the version but before announcing it.
        versions.announce(published)
        return published

    seed = source if has_warehouse(spark, source) else None
    crawl = run_stage("crawl", partial(scrape, spark, source, board=board))
    cleaned = run_stage("cleaned", partial(_clean_all_records, spark, source, output))
    already_loaded = last_refresh.facts.get("cleaned") if last_refresh else None
    loaded = cleaned and run_stage(
        "warehouse", partial(_load_changes, spark, cleaned.folder, already_loaded, seed)
    )
    warehouse = open_initial_state(spark, join_path(output, "warehouse"), seed=seed)
    create_views(warehouse)
    star = run_stage("star", partial(export_star, warehouse))
    dashboard = run_stage("dashboard", partial(export_dashboard, warehouse))
    with completed_refreshes.publish(
        refresh=refresh_number, cleaned=cleaned and cleaned.folder
    ):
        return Refresh(crawl, cleaned, loaded, star, dashboard)


def _clean_all_records(
    spark: SparkSession, source: str, root: str, output: str, refresh: int
) -> Version | None:
    """Clean the source's raw records followed by each crawl's, ordered by crawl version to be immune to clock skew."""
    crawl_folders = [
        version.folder
        for version in VersionedFolder(spark, join_path(root, "crawl")).history()
    ]
    run_number = regexp_extract(
        "_metadata.file_path", r"/v(\d+)/raw_postings\.parquet/[^/]+\z", 1
    )
    crawl_records = read_tables(spark, crawl_folders, "raw_postings").withColumn(
        "run", run_number
    )
    landed_folders = _ensure_landed(spark, source, join_path(root, "landed"))
    source_records = read_tables(spark, landed_folders, "raw_postings").withColumn(
        "run", lit("")
    )
    records = source_records.unionByName(crawl_records).withColumn(
        "dump_file", concat(lpad("run", 12, "0"), "dump_file")
    )
    return clean(
        spark,
        records.drop("run"),
        output,
        read_published_rates(spark, source),
        refresh=refresh,
    )


def _ensure_landed(spark: SparkSession, source: str, output: str) -> list[str]:
    """Return the folders containing the source's ``raw_postings`` table, first ingesting any new dumps if needed."""
    if has_table(
        spark, folder := VersionedFolder(spark, source).current_folder(), "raw_postings"
    ):
        return [folder]
    landing_zone = VersionedFolder(spark, output)
    landed_dumps = {
        name for version in landing_zone.history() for name in version.facts["dumps"]
    }
    if new_dumps := [
        name for name in list_dump_names(spark, source) if name not in landed_dumps
    ]:
        with Scratch(spark) as scratch, landing_zone.publish(
            dumps=new_dumps
        ) as version:
            write_table(
                version.folder,
                "raw_postings",
                read_dumps(spark, [source], scratch, new_dumps),
            )
    return [version.folder for version in landing_zone.history()]


def _load_changes(
    spark: SparkSession,
    cleaned: str,
    already_loaded: str | None,
    seed: str | None,
    warehouse: str,
    refresh: int,
) -> Version:
    if not already_loaded:
        return load(spark, cleaned, warehouse, seed, refresh=refresh)

    def with_digest(postings: DataFrame) -> DataFrame:
        normalized = postings.withColumns(
            {column: sort_array(column) for column in ("skills", "countries")}
        )
        hash_input = normalized.withColumn("microseconds", unix_micros("scraped_at"))
        digest = sha2(to_json(struct(*hash_input.drop("arrival").columns)), 256)
        return hash_input.withColumn("digest", digest).drop("microseconds")

    with Scratch(spark) as scratch:
        loaded_digests = scratch.keep(
            with_digest(read_cleaned(spark, already_loaded)).select("job_url", "digest")
        )
        changed = with_digest(read_cleaned(spark, cleaned)).join(
            loaded_digests, ["job_url", "digest"], "left_anti"
        )
        return load(
            spark,
            scratch.keep(changed.drop("digest")),
            warehouse,
            seed,
            incremental=True,
            refresh=refresh,
        )
