"""Cleaning queries over a folder of tables. Jobs that write output use a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from jobloom.plans.cleaning import audits, jobs, postings, rates
from jobloom.sources.dumps import write_dumps
from jobloom.sources.schemas import CLEANED_SCHEMAS, POSTING_RECORD_SCHEMA
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import empty_table, read_table
from jobloom.sources.versions import publish_table


def clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return its output, one cleaned row per posting."""
    output = Scratch(spark).folder
    if (
        jobs.clean(
            spark,
            _read_raw_postings(spark, folder),
            output,
            read_table(spark, folder, "fx_rates"),
        )
        is None
    ):
        return empty_table(spark, CLEANED_SCHEMAS["jobs_clean"])
    return jobs.read_cleaned_table(spark, output, "jobs_clean")


def land_raw_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw table as its original dump files, then re-ingest them as a typed table."""
    scratch = Scratch(spark)
    write_dumps(_read_raw_postings(spark, folder), scratch.location("dumps"))
    landed = jobs.land_dumps(
        spark, scratch.location("dumps"), scratch.location("landed")
    )
    return landed.select(
        "dump_file", col("dump_pos").alias("record_no"), *POSTING_RECORD_SCHEMA.names
    )


def validate_raw_postings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write invalid raw records to a review table and return one row per validation error."""
    invalid_records = audits.find_invalid_records(
        _read_raw_postings(spark, folder), _read_latest_rates(spark, folder)
    )
    review_table = publish_table(
        output or Scratch(spark).folder, "offending_records", invalid_records
    )
    return review_table.select(
        "dump_file", "dump_pos", explode("problems").alias("problem"), "job_url"
    )


def repeated_posting_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which record is retained for each duplicate URL and whether later edits are lost."""
    return audits.audit_duplicate_urls(_read_raw_postings(spark, folder))


def exchange_rates_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exchange rate applied to each currency found in the postings."""
    return audits.get_applied_rates(
        _read_raw_postings(spark, folder), _read_latest_rates(spark, folder)
    )


def salary_with_fallback_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert posted salaries to annual USD using the fallback rates."""
    return audits.audit_salary_conversions(
        _read_raw_postings(spark, folder), rates.get_fallback_rates(spark)
    )


def posting_countries_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per posting and eligible country."""
    return postings.explode_countries(
        postings.deduplicate_by_url(_read_raw_postings(spark, folder), "country")
    )


def posting_skills_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per posting and skill."""
    return postings.explode_skills(
        postings.deduplicate_by_url(
            _read_raw_postings(spark, folder), "required_skills"
        )
    )


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the data quality metrics that a cleaning run would report."""
    raw = _read_raw_postings(spark, folder)
    deduplicated = postings.deduplicate_by_url(
        raw, *postings.SALARY_FIELDS, "country", "required_skills"
    )
    return postings.compute_quality_metrics(
        raw, rates.with_usd_pay(deduplicated, _read_latest_rates(spark, folder))
    )


def revalue_foreign_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Revalue stored non-USD pay at the latest rate and at the rate as of the posting date."""
    return rates.revalue_pay(
        read_table(spark, folder, "jobs"), read_table(spark, folder, "fx_rates")
    )


def _read_raw_postings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_postings")


def _read_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    return rates.get_latest_rates(read_table(spark, folder, "fx_rates"))
