"""Spark jobs that ingest dumps and write the three cleaned tables, plus readers for those tables."""

from __future__ import annotations

import logging
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, monotonically_increasing_id, struct

from jobloom.functions.text import distinct_names
from jobloom.plans.cleaning.postings import (
    RECORD_ORDER,
    clean_records,
    explode_countries,
    deduplicate_by_url,
    compute_quality_metrics,
    explode_skills,
)
from jobloom.plans.cleaning.rates import resolve_rates
from jobloom.session import run_concurrently
from jobloom.sources.csv_tables import read_csv, write_csv_tables
from jobloom.sources.dumps import read_dumps
from jobloom.sources.schemas import CLEANED_SCHEMAS
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import (
    has_table,
    read_table,
    read_tables,
    table_location,
    write_table,
)
from jobloom.sources.versions import Version, VersionedFolder, publish_table

log = logging.getLogger(__name__)

# Sidecar table that stores each job's position in the dumps, since the CSV tables are unordered.
ARRIVALS = "arrivals"


def read_raw(spark: SparkSession, source: str, scratch: Scratch) -> DataFrame:
    """Read raw records from all crawl runs in ``source``, falling back to its ``raw_postings`` table, then its dumps."""
    versions = VersionedFolder(spark, source)
    folder = versions.current_folder()
    if folder != versions.root and has_table(spark, folder, "seen_urls"):
        return read_tables(
            spark, [run.folder for run in versions.history()], "raw_postings"
        )
    if has_table(spark, folder, "raw_postings"):
        return read_table(spark, folder, "raw_postings")
    return read_dumps(spark, [source], scratch)


def land_dumps(spark: SparkSession, dumps_path: str, output: str) -> DataFrame:
    """Publish a folder of dumps as the table ``raw_postings`` and return it."""
    with Scratch(spark) as scratch:
        return publish_table(
            output, "raw_postings", read_raw(spark, dumps_path, scratch)
        )


def clean(
    spark: SparkSession,
    raw: DataFrame | str,
    output: str,
    fx_rates: DataFrame | None = None,
    **metadata: Any,
) -> Version | None:
    """Publish ``jobs_clean``, ``job_countries`` and ``job_skills`` as CSV, with the run's metrics in the manifest.

    ``raw`` is a DataFrame of raw records or a path for :func:`read_raw`. ``fx_rates`` defaults to the fixed exchange
    rates. If the input is empty, nothing is written and None is returned.
    """
    rates = resolve_rates(spark, fx_rates)
    with Scratch(spark) as scratch:
        records = raw if isinstance(raw, DataFrame) else read_raw(spark, raw, scratch)
        if records.isEmpty():
            log.warning("there is no raw record, so nothing is written to %s", output)
            return None
        cleaned = scratch.keep(clean_records(deduplicate_by_url(records), rates))
        tables = {
            "jobs_clean": cleaned,
            "job_countries": explode_countries(cleaned),
            "job_skills": explode_skills(cleaned),
        }
        output_tables = {
            name: table.select(*CLEANED_SCHEMAS[name].names)
            for name, table in tables.items()
        }
        with VersionedFolder(spark, output).publish(**metadata) as version:
            actions = {
                "tables": partial(
                    write_csv_tables, spark, version.folder, output_tables
                ),
                ARRIVALS: partial(
                    write_table,
                    version.folder,
                    ARRIVALS,
                    cleaned.select("job_url", *RECORD_ORDER),
                ),
                "counters": compute_quality_metrics(records, cleaned).first,
            }
            version.facts["counters"] = run_concurrently(spark, actions)[
                "counters"
            ].asDict()
        return version


def read_cleaned_table(spark: SparkSession, cleaned_path: str, name: str) -> DataFrame:
    """Read one of the three cleaned tables from the output of :func:`clean` or a plain folder of CSV files."""
    return read_csv(
        spark,
        VersionedFolder(spark, cleaned_path).current_folder(),
        name,
        CLEANED_SCHEMAS[name],
        keep_empty=True,
    )


def read_cleaned(spark: SparkSession, cleaned_path: str) -> DataFrame:
    """Join the three cleaned tables into one row per job with ``countries``, ``skills`` and an ``arrival`` sort key.

    The load uses ``arrival`` to find a new company's first job. CSV files from other tools fall back to row order.
    """
    folder = VersionedFolder(spark, cleaned_path).current_folder()
    jobs = read_cleaned_table(spark, folder, "jobs_clean")
    if has_table(spark, folder, ARRIVALS):
        arrivals = spark.read.parquet(table_location(folder, ARRIVALS))
        jobs = jobs.join(
            arrivals.select("job_url", struct(*RECORD_ORDER).alias("arrival")),
            "job_url",
            "left",
        )
    else:
        jobs = jobs.withColumn(
            "arrival",
            struct("_metadata.file_name", monotonically_increasing_id().alias("row")),
        )
    for table_name, value_column, array_column in (
        ("job_countries", "country", "countries"),
        ("job_skills", "skill", "skills"),
    ):
        values_by_url = (
            read_cleaned_table(spark, folder, table_name)
            .groupBy("job_url")
            .agg(collect_set(value_column).alias(array_column))
        )
        jobs = jobs.join(values_by_url, "job_url", "left").withColumn(
            array_column, distinct_names(array_column)
        )
    return jobs
