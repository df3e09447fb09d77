"""Dashboard queries for summary metrics, the job table, search and filter options."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    rint,
    struct,
    try_divide,
)

from jobloom.functions.dates import year_month
from jobloom.functions.text import empty_if_null
from jobloom.operators.frames import (
    count_by,
    union_with_label,
    scalar_aggregate,
    row_count,
    zero_if_null,
)
from jobloom.operators.quantiles import global_quantiles
from jobloom.plans.analytics.demand import top_name_by_postings, count_postings_by
from jobloom.plans.analytics.slicers import Selection
from jobloom.plans.warehouse.model import (
    COMPANY,
    DIMENSIONS,
    LOCATION,
    SKILL,
    Dimension,
    Warehouse,
)
from jobloom.vocabulary import HYBRID, PAY_COLUMN, REMOTE

_CATEGORIES = ("employment_type", "work_setup", "experience_level")
_USD_AMOUNTS = ("salary_min_usd_annual", "salary_max_usd_annual", PAY_COLUMN)

# Lets Spark join two tables without another shuffle if both are partitioned by one of the join keys.
COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def summary(warehouse: Warehouse) -> DataFrame:
    """Return one row of summary metrics. Amounts and percentages use half-even rounding."""
    dimension_stats = {
        dimension: scalar_aggregate(
            count_postings_by(warehouse, dimension),
            struct(
                count("*").alias("names"),
                top_name_by_postings(dimension.name).alias("top"),
            ),
        )
        for dimension in DIMENSIONS
    }
    return warehouse.jobs.agg(
        count("*").alias("total_jobs"),
        dimension_stats[COMPANY]["names"].alias("total_companies"),
        dimension_stats[LOCATION]["names"].alias("total_countries"),
        dimension_stats[SKILL]["names"].alias("total_skills_tracked"),
        rint(avg(PAY_COLUMN)).alias("avg_salary_usd"),
        rint(
            global_quantiles(warehouse.jobs, PAY_COLUMN, {"median": 0.5})["median"]
        ).alias("median_salary_usd"),
        _percent_of_rows(col(PAY_COLUMN).isNotNull()).alias("salary_coverage_pct"),
        _percent_of_rows(col("work_setup") == REMOTE).alias("remote_pct"),
        count_if(col("work_setup") == HYBRID).alias("hybrid_count"),
        F.min("posting_date").alias("date_range_start"),
        F.max("posting_date").alias("date_range_end"),
        dimension_stats[SKILL]["top"].alias("top_skill"),
        dimension_stats[COMPANY]["top"].alias("top_company"),
        dimension_stats[LOCATION]["top"].alias("top_country"),
    )


def enriched_jobs(warehouse: Warehouse) -> DataFrame:
    """Return one denormalized row per job with its company, primary country and posting month."""
    return warehouse.with_primary_country(
        warehouse.with_company_name(warehouse.jobs)
    ).select(
        "job_id",
        "job_title",
        "company_name",
        "primary_country",
        "city",
        *_CATEGORIES,
        *_USD_AMOUNTS,
        "salary_currency",
        "posting_date",
        "valid_through",
        year_month("posting_date").alias("posting_month"),
        "job_url",
    )


def build_browser_rows(
    warehouse: Warehouse, num_preview_skills: int = 3, part: Column | None = None
) -> DataFrame:
    """Return one row per job for the job table, with its full skill list and a short preview of it.

    If ``part``, an expression over ``job_id``, is given, the result includes that column and is partitioned by it.
    """
    if part is None:
        enriched_df = warehouse.with_name_lists(
            warehouse.with_company_name(warehouse.jobs), SKILL
        )
    else:
        enriched_df = _join_names_copartitioned(warehouse, part)
    return warehouse.with_primary_country(enriched_df).select(
        *([] if part is None else ["part"]),
        "job_url",
        "job_title",
        "company_name",
        "primary_country",
        *_CATEGORIES,
        *[F.round(amount_col, 2).alias(amount_col) for amount_col in _USD_AMOUNTS],
        "posting_date",
        col("skills").alias("skills_list"),
        F.slice("skills", 1, num_preview_skills).alias("first_skills"),
    )


def search_jobs(
    warehouse: Warehouse, query: str, selection: Selection, page_size: int = 300
) -> DataFrame:
    """Search the selected jobs by title and company, ignoring case, and return the first page with total counts."""
    search_text = lower(concat_ws(" ", "job_title", empty_if_null("company_name")))
    hits_df = warehouse.with_company_name(selection.jobs(warehouse)).filter(
        search_text.contains(lower(lit(query)))
    )
    page_df = (
        hits_df.select("job_id", "job_title", "company_name", PAY_COLUMN, "job_url")
        .orderBy("job_id")
        .limit(page_size)
    )
    return page_df.withColumns(
        {"total_hits": row_count(hits_df), "total_jobs": row_count(warehouse.jobs)}
    )


def get_filter_options(warehouse: Warehouse) -> DataFrame:
    """Return each filter value with the number of jobs it matches on its own, ignoring orphaned bridge rows."""
    without_orphans = warehouse.restricted_to(warehouse.jobs)
    options = {
        "experience": count_by(
            warehouse.jobs.filter(col("experience_level") != ""), "experience_level"
        ),
        "setup": count_by(warehouse.jobs.filter(col("work_setup") != ""), "work_setup"),
        "company": _count_postings_per_name(without_orphans, COMPANY),
        "country": _count_postings_per_name(without_orphans, LOCATION),
        "skill": _count_postings_per_name(without_orphans, SKILL),
    }
    return union_with_label(
        {name: df.toDF("value", "postings") for name, df in options.items()},
        "filter_name",
    )


def _join_names_copartitioned(warehouse: Warehouse, part: Column) -> DataFrame:
    """Join company names and skills co-partitioned by ``part``; jobs shuffle once under ``COPARTITION_JOIN_SETTINGS``."""

    def copartition(df: DataFrame) -> DataFrame:
        return df.withColumn("part", part).repartition("part")

    employers_df = warehouse.with_company_name(
        warehouse.jobs.select("job_id", "company_id").distinct()
    )
    skill_sets = warehouse.name_sets(SKILL)
    return (
        copartition(warehouse.jobs)
        .join(
            copartition(employers_df).hint("merge"),
            ["part", "job_id", "company_id"],
            "left",
        )
        .join(copartition(skill_sets.rows).hint("merge"), ["part", "job_id"], "left")
        .withColumn("skills", skill_sets.names)
    )


def _count_postings_per_name(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    counts_df = count_by(warehouse.table(dimension.bridge or "jobs"), dimension.id)
    joined_df = warehouse.names(dimension).join(counts_df, dimension.id, "left")
    return joined_df.select(dimension.name, zero_if_null("postings"))


def _percent_of_rows(condition: Column) -> Column:
    return bround(try_divide(count_if(condition) * 100, count("*")), 1)
