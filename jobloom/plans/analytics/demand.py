"""Breakdowns of postings by skill, country, title and category."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    try_divide,
)

from jobloom.operators.frames import count_by, scalar_aggregate, row_count, zero_if_null
from jobloom.operators.ranking import top_k
from jobloom.plans.warehouse.model import LOCATION, SKILL, Dimension, Warehouse
from jobloom.vocabulary import EMPLOYMENT_TYPES, HYBRID, ON_SITE, PAY_COLUMN, REMOTE

CATEGORIES = ("experience_level", "work_setup", "employment_type")


def count_postings_by(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Count ``postings`` for each referenced name in a dimension, including bridge rows whose job is missing."""
    counts_df = count_by(warehouse.table(dimension.bridge or "jobs"), dimension.id)
    return counts_df.join(warehouse.names(dimension), dimension.id).select(
        dimension.name, "postings"
    )


def aggregate_pay_by(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Like :func:`count_postings_by`, plus ``n_salaried`` and unrounded ``mean_pay``, ``min_pay`` and ``max_pay``."""
    postings_df = warehouse.jobs
    if dimension.bridge:
        postings_df = warehouse.table(dimension.bridge).join(
            warehouse.salaried_jobs, "job_id", "left"
        )
    metrics_df = postings_df.groupBy(dimension.id).agg(
        count("*").alias("postings"), *pay_aggregates()
    )
    return metrics_df.join(warehouse.names(dimension), dimension.id)


def pay_aggregates() -> list[Column]:
    return [
        count(PAY_COLUMN).alias("n_salaried"),
        avg(PAY_COLUMN).alias("mean_pay"),
        F.min(PAY_COLUMN).alias("min_pay"),
        F.max(PAY_COLUMN).alias("max_pay"),
    ]


def share_of_jobs(warehouse: Warehouse, count_col: Column | str = "postings") -> Column:
    """Return ``count_col`` divided by the total job count, or null if there are no jobs."""
    return try_divide(count_col, row_count(warehouse.jobs))


def postings_sort_order(*name_cols: str) -> list[Column | str]:
    """Return the standard ranking order: postings descending, then name."""
    return [desc("postings"), *name_cols]


def top_name_by_postings(name_col: str) -> Column:
    """Return an aggregate expression for the name with the most postings."""
    return min_by(name_col, struct(-col("postings"), name_col))


def sum_top_k_postings(counts_df: DataFrame, k: int) -> Column:
    """Return the sum of the ``k`` largest posting counts."""
    return scalar_aggregate(
        counts_df.orderBy(desc("postings")).limit(k), zero_if_null(F.sum("postings"))
    )


def skill_demand(warehouse: Warehouse) -> DataFrame:
    """Return each skill's posting count and its percentage of all jobs."""
    percent = share_of_jobs(warehouse, col("postings") * 100)
    return count_postings_by(warehouse, SKILL).withColumn(
        "pct_of_postings", F.round(percent, 1)
    )


def country_demand(warehouse: Warehouse) -> DataFrame:
    """Return the posting count and mean pay per country. A posting counts in every country it is open to."""
    total_mentions = scalar_aggregate(
        count_postings_by(warehouse, LOCATION), F.sum("postings")
    )
    return aggregate_pay_by(warehouse, LOCATION).select(
        "country_name",
        "postings",
        share_of_jobs(warehouse).alias("share_of_postings"),
        (col("postings") / total_mentions).alias("share_of_mentions"),
        "n_salaried",
        col("mean_pay").alias("avg_salary_usd"),
    )


def geographic_concentration(warehouse: Warehouse) -> DataFrame:
    """Return one row with the top country's and the top five countries' share of all country mentions."""
    counts_df = count_postings_by(warehouse, LOCATION)
    return counts_df.agg(
        zero_if_null(F.sum("postings")).alias("mentions"),
        count("*").alias("countries"),
        count_if(col("postings") == 1).alias("single_posting_countries"),
        row_count(warehouse.locations).alias("countries_covered"),
        top_name_by_postings("country_name").alias("top_country"),
        (F.max("postings") / F.sum("postings")).alias("top_share"),
        (sum_top_k_postings(counts_df, 5) / F.sum("postings")).alias("top5_share"),
    )


def category_distributions(warehouse: Warehouse) -> DataFrame:
    """Count jobs per value of each category, including null, in a single pass."""
    unpivoted_df = count_by(warehouse.jobs, *CATEGORIES).unpivot(
        "postings", list(CATEGORIES), "attribute", "value"
    )
    counts_df = unpivoted_df.groupBy("attribute", "value").agg(
        F.sum("postings").alias("postings")
    )
    return counts_df.withColumn("share", share_of_jobs(warehouse))


def level_mix(warehouse: Warehouse) -> DataFrame:
    """Return job counts per experience level, pivoted by work setup and by employment type."""
    return warehouse.jobs.groupBy("experience_level").agg(
        count("*").alias("total"),
        *_pivot_counts("work_setup", (REMOTE, HYBRID, ON_SITE), "other_setup"),
        *_pivot_counts("employment_type", EMPLOYMENT_TYPES, "other_type"),
    )


def top_titles(warehouse: Warehouse, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent job titles, grouped by exact match."""
    return top_k(
        count_by(warehouse.jobs, "job_title"), k, postings_sort_order("job_title")
    )


def _pivot_counts(
    pivot_col: str, values: Iterable[str], other_alias: str
) -> list[Column]:
    value_counts = [
        count_if(col(pivot_col) == value).alias(value.lower().replace("-", "_"))
        for value in values
    ]
    return [
        *value_counts,
        (count("*") - count_if(col(pivot_col).isin(*values))).alias(other_alias),
    ]
