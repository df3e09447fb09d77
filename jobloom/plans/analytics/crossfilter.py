"""Precomputed dashboard metrics for every combination of the experience level, work setup and country filters.

A null in a filter column means that the filter is not set. Counts and sums are pre-aggregated at the finest grain,
and only those aggregates are rolled up into broader filter combinations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    nvl2,
    sort_array,
    struct,
    try_divide,
)

from jobloom.operators.frames import count_by
from jobloom.operators.joins import null_safe_join
from jobloom.operators.quantiles import exact_quantiles
from jobloom.operators.ranking import top_k_per_group
from jobloom.plans.analytics.demand import postings_sort_order
from jobloom.plans.warehouse.model import LOCATION, SKILL, Warehouse
from jobloom.sources.scratch import keep
from jobloom.vocabulary import PAY_COLUMN, REMOTE

FILTERS = ["experience_level", "work_setup", "country"]


def headline_metrics(warehouse: Warehouse) -> DataFrame:
    """Return job and employer counts, pay metrics and remote share for each filter combination that matches a job."""
    jobs_df = keep(
        _expand_by_country(warehouse, warehouse.jobs).select(
            *FILTERS, "company_id", PAY_COLUMN
        )
    )
    preaggregated_df = jobs_df.groupBy(*FILTERS).agg(
        count("*").alias("jobs"),
        count(PAY_COLUMN).alias("salaried"),
        F.sum(PAY_COLUMN).alias("total_pay"),
        count_if(col("work_setup") == REMOTE).alias("remote"),
    )
    totals_df = (
        _expand_filter_combinations(preaggregated_df)
        .groupBy(*FILTERS)
        .agg(
            F.sum("jobs").alias("total_jobs"),
            try_divide(F.sum("total_pay"), F.sum("salaried")).alias("avg_salary_usd"),
            (F.sum("salaried") / F.sum("jobs")).alias("salary_coverage"),
            (F.sum("remote") / F.sum("jobs")).alias("remote_share"),
        )
    )
    medians_df = exact_quantiles(
        _expand_filter_combinations(jobs_df),
        FILTERS,
        PAY_COLUMN,
        {"median_salary_usd": 0.5},
    )
    metric_cols = (
        "total_jobs",
        "total_companies",
        "avg_salary_usd",
        "median_salary_usd",
        "salary_coverage",
    )
    joined_df = null_safe_join(
        null_safe_join(totals_df, _count_distinct_employers(jobs_df), FILTERS),
        medians_df,
        FILTERS,
        "left",
    )
    return joined_df.select(*FILTERS, *metric_cols, "remote_share")


def top_skills(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` skills for each filter combination, with their share of the matching jobs."""
    # Append a null sentinel skill to each job, so one pass counts both the skills and the matching jobs.
    jobs_df = _expand_by_country(
        warehouse, warehouse.with_name_lists(warehouse.jobs, SKILL)
    )
    mentions_df = jobs_df.withColumn(
        "skill", explode(array_append("skills", lit(None).cast("string")))
    )
    partial_counts_df = _expand_filter_combinations(
        count_by(mentions_df, *FILTERS, "skill")
    )
    skill_demand_df = (
        partial_counts_df.groupBy(*FILTERS, "skill")
        .agg(F.sum("postings").alias("postings"))
        .withColumn(
            "share",
            col("postings") / F.max("postings").over(Window.partitionBy(*FILTERS)),
        )
        .filter(col("skill").isNotNull())
    )
    ranked_df = top_k_per_group(
        skill_demand_df, FILTERS, k, postings_sort_order("skill")
    )
    return ranked_df.select(*FILTERS, "rank", "skill", "postings", "share")


def _expand_by_country(warehouse: Warehouse, jobs_df: DataFrame) -> DataFrame:
    """Return each job once with a null ``country`` and once for each country it is open to."""
    countries_df = warehouse.links(LOCATION).select(
        "job_id", col("country_name").alias("country")
    )
    country_filters_df = countries_df.unionByName(
        warehouse.jobs.select("job_id"), allowMissingColumns=True
    )
    return country_filters_df.repartition("job_id").distinct().join(jobs_df, "job_id")


def _expand_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into every level and setup filter combination it matches. Nulls match only an unset filter."""
    for col_name in ("experience_level", "work_setup"):
        df = df.withColumn(
            col_name,
            explode(nvl2(col_name, array(col_name, lit(None)), array(col_name))),
        )
    return df


def _count_distinct_employers(jobs_df: DataFrame) -> DataFrame:
    """Count distinct employers for each filter combination.

    In each country an employer has a hiring pattern: its set of (level, setup) pairs. Patterns have low cardinality,
    so employers are counted per pattern, and only the patterns are rolled up.
    """
    pattern = sort_array(collect_set(struct("experience_level", "work_setup"))).alias(
        "pattern"
    )
    patterns_df = (
        jobs_df.groupBy("country", "company_id")
        .agg(pattern)
        .groupBy("country", "pattern")
        .agg(count("company_id").alias("employers"))
    )
    expanded_df = _expand_filter_combinations(
        patterns_df.select("*", inline("pattern"))
    ).distinct()
    return expanded_df.groupBy(*FILTERS).agg(
        F.sum("employers").alias("total_companies")
    )
