"""Entry points for analytic queries against the warehouse stored in a folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans.analytics import (
    browsing,
    caveats,
    crossfilter,
    demand,
    employers,
    pay,
    skills,
    trends,
)
from jobloom.plans.cleaning.rates import get_latest_rates
from jobloom.plans.warehouse.store import open_warehouse
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import read_table
from jobloom.sources.versions import publish_table
from jobloom.vocabulary import HYBRID, REMOTE

# Defaults for the parameterised queries, matching the report's saved views.
FEATURED_COMPANY = "Brightquill Staffing"
REPORT_SELECTIONS = {}


def jobs_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalised row per job for BI tools."""
    return browsing.enriched_jobs(open_warehouse(spark, folder))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's summary KPIs."""
    return browsing.summary(open_warehouse(spark, folder))


def job_browser_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the dashboard's job table, with nested skills."""
    return browsing.build_browser_rows(open_warehouse(spark, folder))


def filter_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filter's options with their matching job counts."""
    return browsing.get_filter_options(open_warehouse(spark, folder))


def skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return posting counts per skill."""
    return demand.skill_demand(open_warehouse(spark, folder))


def country_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return posting counts and mean pay per eligible country."""
    return demand.country_demand(open_warehouse(spark, folder))


def category_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of jobs by experience level, work setup and employment type."""
    return demand.category_distributions(open_warehouse(spark, folder))


def level_mix_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate experience level against work setup and employment type."""
    return demand.level_mix(open_warehouse(spark, folder))


def geographic_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the concentration of demand across countries."""
    return demand.geographic_concentration(open_warehouse(spark, folder))


def top_job_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most frequent job titles with exact counts."""
    return demand.top_titles(open_warehouse(spark, folder))


def salary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for disclosed pay."""
    return pay.compute_salary_statistics(open_warehouse(spark, folder))


def salary_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean pay and pay disclosure counts per experience level."""
    return pay.salary_by_experience(open_warehouse(spark, folder))


def level_pay_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean and median pay by seniority rank."""
    return pay.compute_pay_progression(open_warehouse(spark, folder))


def salary_box_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot statistics for pay per experience level."""
    return pay.compute_box_plots_by_level(open_warehouse(spark, folder))


def outlier_effect_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each level's mean and median pay with and without implausible amounts."""
    return pay.compute_outlier_effect(open_warehouse(spark, folder))


def experience_pay_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Pearson correlation between seniority and pay."""
    return pay.compute_seniority_correlation(open_warehouse(spark, folder))


def salary_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return all disclosed salaries in whole dollars, for charts that do their own binning."""
    return pay.get_rounded_salaries(open_warehouse(spark, folder))


def salary_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return equal-width pay histograms with 20 and 30 bins."""
    return pay.compute_histograms(open_warehouse(spark, folder))


def salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count jobs per $20,000 pay band."""
    return pay.bands(open_warehouse(spark, folder))


def salary_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Return pay statistics for each skill with at least three salaried jobs."""
    return skills.salary_by_skill(open_warehouse(spark, folder))


def skill_pay_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each skill's mean pay with the overall mean."""
    return skills.compute_pay_premiums(open_warehouse(spark, folder))


def skill_demand_vs_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each skill's demand, mean pay and demand/pay quadrant."""
    return skills.demand_versus_pay(open_warehouse(spark, folder))


def skill_stack_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pay uplift of each additional skill among jobs requiring SQL and a reporting tool."""
    return skills.compute_stack_uplift(open_warehouse(spark, folder))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-occurrence counts per skill pair."""
    return skills.cooccurrence(open_warehouse(spark, folder))


def top_skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent skill pairs."""
    return skills.get_top_pairs(open_warehouse(spark, folder))


def skill_cooccurrence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the skill co-occurrence matrix for the heat map, with both orderings of each pair."""
    return skills.build_cooccurrence_matrix(open_warehouse(spark, folder))


def frequent_skill_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sets of two or more skills required by at least 1% of jobs."""
    return skills.find_frequent_skill_sets(open_warehouse(spark, folder))


def skill_learning_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten skills in learning order, selected greedily by job coverage."""
    return skills.compute_learning_order(open_warehouse(spark, folder))


def top_companies_with_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 largest employers and identify the highest paying among them."""
    return employers.get_largest_companies_with_pay(open_warehouse(spark, folder))


def top_paying_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 highest-paying employers with at least two salaried jobs."""
    return employers.get_top_paying_companies(open_warehouse(spark, folder))


def top_companies_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 largest employers at each experience level."""
    return employers.get_top_companies_by_level(open_warehouse(spark, folder))


def company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each employer's jobs, mean pay, countries and top skill."""
    return employers.scorecards(open_warehouse(spark, folder))


def employer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the concentration of hiring across employers."""
    return employers.compute_concentration(open_warehouse(spark, folder))


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return a contiguous date dimension covering the posting date range."""
    return trends.build_calendar(open_warehouse(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count jobs per month, omitting months with no postings."""
    return trends.monthly_postings(open_warehouse(spark, folder))


def postings_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count jobs per calendar month, with the month-over-month change and running total."""
    return trends.month_over_month(open_warehouse(spark, folder))


def monthly_postings_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Count jobs per month and experience level."""
    return trends.count_monthly_postings_by_level(open_warehouse(spark, folder))


def open_postings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count open postings per day."""
    return trends.count_open_postings_by_day(open_warehouse(spark, folder))


def snapshot_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of posting ages for each scrape date."""
    return trends.compute_snapshot_ages(open_warehouse(spark, folder))


def cross_filter_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return KPIs for every combination of the level, setup and country filters."""
    return crossfilter.headline_metrics(open_warehouse(spark, folder))


def cross_filter_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten skills by demand for every combination of the level, setup and country filters."""
    return crossfilter.top_skills(open_warehouse(spark, folder))


def company_drill_through(
    spark: SparkSession, folder: str, company: str = FEATURED_COMPANY
) -> DataFrame:
    """Return all of a company's jobs with their pay, countries and skills."""
    return employers.get_company_postings(open_warehouse(spark, folder), company)


def implausible_pay_review(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the jobs with implausible pay to a review table and return it."""
    flagged_jobs = pay.find_implausible_pay_jobs(open_warehouse(spark, folder))
    return publish_table(
        output or Scratch(spark).folder, "implausible_pay", flagged_jobs
    )


def suspected_currency_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return jobs whose implausible pay looks like a local amount labelled with the wrong currency."""
    rates = get_latest_rates(read_table(spark, folder, "fx_rates"))
    return caveats.suspected_currency_errors(open_warehouse(spark, folder), rates)


def corrected_headline_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the effect of reposts and implausible pay on the job count and on mean and median pay."""
    return caveats.corrected_metrics(open_warehouse(spark, folder))


def monthly_trend_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which months of the trend were scraped soon enough to have reliable counts."""
    return caveats.trend_coverage(open_warehouse(spark, folder))
