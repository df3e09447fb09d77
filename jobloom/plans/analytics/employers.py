"""Hiring volume and pay by employer. Jobs with a null or unmatched company are not attributed to any employer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    rint,
    try_divide,
    when,
)

from jobloom.operators.frames import count_by, row_count, zero_if_null
from jobloom.operators.ranking import add_row_number, top_k, top_k_per_group
from jobloom.plans.analytics.demand import (
    postings_sort_order,
    top_name_by_postings,
    aggregate_pay_by,
    count_postings_by,
    sum_top_k_postings,
)
from jobloom.plans.analytics.slicers import Selection
from jobloom.plans.warehouse.model import COMPANY, LOCATION, SKILL, Warehouse
from jobloom.vocabulary import PAY_COLUMN

# Minimum number of salaried jobs a company needs to be ranked by pay.
MIN_SALARIED_JOBS = 2


def get_largest_companies_with_pay(
    warehouse: Warehouse, k: int = 30, max_pay_rank: int = 15
) -> DataFrame:
    """Return the top ``k`` companies by job count; ``pay_rank`` ranks the highest payers within that set only."""
    largest_df = top_k(
        aggregate_pay_by(warehouse, COMPANY),
        k,
        postings_sort_order("company_name"),
        "volume_rank",
    ).select(
        col("company_name").alias("company"),
        "volume_rank",
        "postings",
        rint("mean_pay").alias("avg_salary"),
        nullif("n_salaried", lit(0)).alias("n_salaried"),
    )
    eligible_pay = when(col("n_salaried") >= MIN_SALARIED_JOBS, col("avg_salary"))
    ranked_df = add_row_number(
        largest_df, [eligible_pay.desc_nulls_last(), "volume_rank"], "pay_rank"
    )
    is_top_payer = eligible_pay.isNotNull() & (col("pay_rank") <= max_pay_rank)
    return ranked_df.withColumn("pay_rank", when(is_top_payer, col("pay_rank")))


def get_top_paying_companies(
    warehouse: Warehouse, k: int = 15, min_salaried_jobs: int = MIN_SALARIED_JOBS
) -> DataFrame:
    """Return the top ``k`` companies by mean pay among all those with at least ``min_salaried_jobs`` salaried jobs."""
    pay_df = aggregate_pay_by(
        warehouse.replacing(jobs=warehouse.salaried_jobs), COMPANY
    ).select(
        col("company_name").alias("company"),
        rint("mean_pay").alias("avg_salary_usd"),
        col("n_salaried").alias("n_postings"),
    )
    ranked_df = top_k(
        pay_df.filter(col("n_postings") >= min_salaried_jobs),
        k,
        [desc("avg_salary_usd"), "company"],
    )
    return ranked_df.select("rank", *pay_df.columns)


def get_top_companies_by_level(warehouse: Warehouse, k: int = 15) -> DataFrame:
    """Return the top ``k`` companies by job count per experience level, with their totals across all levels."""
    company_window = Window.partitionBy("company_id")
    counts_df = (
        count_by(warehouse.jobs, "company_id", "experience_level")
        .withColumn("company_postings", F.sum("postings").over(company_window))
        .filter(col("experience_level").isNotNull())
        .join(warehouse.names(COMPANY), "company_id")
    )
    ranked_df = top_k_per_group(
        counts_df, ["experience_level"], k, postings_sort_order("company_name")
    )
    return ranked_df.select(
        "experience_level", "rank", "company_name", "postings", "company_postings"
    )


def scorecards(warehouse: Warehouse) -> DataFrame:
    """Return each hiring company's job count, mean pay, country count and top skill."""
    job_companies_df = warehouse.jobs.select("job_id", "company_id")
    country_counts_df = (
        warehouse.links(LOCATION)
        .join(job_companies_df, "job_id")
        .groupBy("company_id")
        .agg(count_distinct("location_id").alias("countries"))
    )
    top_skills_df = (
        count_by(
            warehouse.job_skills.join(job_companies_df, "job_id"),
            "company_id",
            "skill_id",
        )
        .join(warehouse.skills, "skill_id")
        .groupBy("company_id")
        .agg(top_name_by_postings("skill_name").alias("top_skill"))
    )
    return (
        aggregate_pay_by(warehouse, COMPANY)
        .join(country_counts_df, "company_id", "left")
        .join(top_skills_df, "company_id", "left")
        .select(
            "company_name",
            "postings",
            col("mean_pay").alias("avg_salary_usd"),
            zero_if_null("countries").alias("countries"),
            "top_skill",
        )
    )


def get_company_postings(warehouse: Warehouse, company_name: str) -> DataFrame:
    """Return all jobs whose company exactly matches ``company_name``, with their countries and skills."""
    company_warehouse = warehouse.restricted_to(
        Selection(companies=[company_name]).jobs(warehouse)
    )
    return company_warehouse.with_name_lists(
        company_warehouse.jobs, LOCATION, SKILL
    ).select(
        "job_id",
        "job_title",
        PAY_COLUMN,
        "countries",
        "skills",
        "posting_date",
        "job_url",
    )


def compute_concentration(warehouse: Warehouse) -> DataFrame:
    """Return one row of employer concentration metrics, including postings per employer and the top ten's share."""
    counts_df = count_postings_by(warehouse, COMPANY)
    totals_df = counts_df.agg(
        row_count(warehouse.jobs).alias("total_postings"),
        count("*").alias("employers"),
        count_if(col("postings") == 1).alias("single_posting_employers"),
    )
    return totals_df.withColumns(
        {
            "postings_per_employer": try_divide("total_postings", "employers"),
            "top10_postings": sum_top_k_postings(counts_df, 10),
        }
    ).withColumn("top10_share", try_divide("top10_postings", "total_postings"))
