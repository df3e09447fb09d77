"""Cleaning rules that deduplicate postings by URL, normalise their fields and build the long-format tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
)

from jobloom.functions.dates import iso_date, parse_iso_timestamp
from jobloom.functions.text import (
    LIST_SEPARATOR,
    collapse_spaces,
    distinct_names,
    empty_if_null,
    first_piece,
    list_pieces,
    empty_array_if_null,
    piece_count,
)
from jobloom.operators.frames import scalar_aggregate, row_count, zero_if_null
from jobloom.operators.ranking import first_per_key
from jobloom.plans.cleaning.rates import with_usd_pay

RECORD_ORDER = ("dump_file", "dump_pos")
SALARY_FIELDS = ("salary_min", "salary_max", "salary_currency", "salary_period")


def deduplicate_by_url(raw: DataFrame, *fields: str, **aggregates: Column) -> DataFrame:
    """Keep the first record per URL in dump order. Pass ``fields`` to prune other columns before the shuffle."""
    projected = raw.select("job_url", *RECORD_ORDER, *fields) if fields else raw
    return first_per_key(projected, "job_url", RECORD_ORDER, **aggregates)


def parse_country_names() -> Column:
    """Return a raw record's distinct country names as an array."""
    return distinct_names(list_pieces("country"))


def parse_skill_names() -> Column:
    """Return a raw record's distinct skill names as an array."""
    return distinct_names("required_skills")


def with_clean_names(records: DataFrame) -> DataFrame:
    """Add the normalised title and company, the primary country, and arrays of distinct countries and skills."""
    return records.withColumns(
        {
            "job_title_clean": collapse_spaces("job_title"),
            "company_clean": collapse_spaces("company"),
            "primary_country": first_piece("country"),
            "countries": parse_country_names(),
            "skills": parse_skill_names(),
        }
    )


def clean_records(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Add all cleaned columns to each raw record, overwriting the date and description columns."""
    return with_usd_pay(with_clean_names(records), rates).withColumns(
        {
            "country_count": piece_count("country"),
            "skills_list": concat_ws(LIST_SEPARATOR, "required_skills"),
            "skill_count": array_size(
                array_compact(empty_array_if_null("required_skills"))
            ),
            "job_description": empty_if_null("job_description"),
            "posting_date": iso_date("posting_date"),
            "valid_through": iso_date("valid_through"),
            "scraped_at": parse_iso_timestamp("scraped_at"),
        }
    )


def explode_countries(records: DataFrame) -> DataFrame:
    """Return one row per record and country, flagging the first entry of the raw list as primary."""
    job_countries = records.select(
        "job_url",
        first_piece("country").alias("first"),
        explode(parse_country_names()).alias("country"),
    )
    return job_countries.select(
        "job_url",
        "country",
        col("country").eqNullSafe(col("first")).alias("is_primary"),
    )


def explode_skills(records: DataFrame) -> DataFrame:
    """Return one row per record and skill, with the 1-based position of its first occurrence in the record's list."""
    job_skills = records.withColumn("skill", explode(parse_skill_names()))
    position = array_position("required_skills", col("skill")).cast("int")
    return job_skills.select("job_url", "skill", position.alias("list_no"))


def compute_quality_metrics(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return one row of metrics for a cleaning run. ``cleaned`` holds the deduplicated records with pay in USD."""
    metrics = cleaned.agg(
        count("*").alias("kept_records"),
        count("salary_min_usd_annual").alias("usable_salary"),
        count_if(col("country").contains(";")).alias("multi_country"),
        zero_if_null(F.sum(array_size(parse_country_names()))).alias("country_rows"),
        zero_if_null(F.sum(array_size(parse_skill_names()))).alias("skill_rows"),
    )
    dump_file_count = scalar_aggregate(raw, count_distinct("dump_file"))
    return metrics.select(
        row_count(raw).alias("raw_records"), dump_file_count.alias("dump_files"), "*"
    )
