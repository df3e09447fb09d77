"""Measure how known data quality issues bias the metrics: wrong currencies, reposts and gaps in scrape coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, desc, when

from jobloom.functions.dates import utc_date
from jobloom.functions.pay import convert_to_usd, is_plausible, midpoint, annualize
from jobloom.operators.frames import count_by, union_with_label, zero_if_null
from jobloom.operators.joins import lookup_join
from jobloom.operators.quantiles import exact_quantiles
from jobloom.operators.ranking import first_per_key
from jobloom.plans.analytics.trends import build_calendar, monthly_postings
from jobloom.plans.matching.reposts import repost_clusters
from jobloom.plans.warehouse.model import Warehouse
from jobloom.sources.scratch import keep
from jobloom.vocabulary import PAY_COLUMN

# Most postings stay live for this many days. A later scrape misses those that have expired.
FRESH_DAYS = 28

# A currency counts as common in a country if at least this share of its jobs with plausible pay use it.
MIN_CURRENCY_SHARE = 0.2


def suspected_currency_errors(warehouse: Warehouse, rates_df: DataFrame) -> DataFrame:
    """Return jobs whose implausible pay becomes plausible when read in a currency common in their primary country.

    If several currencies qualify, the most common one is suggested.
    """
    plausible_df = warehouse.jobs.filter(is_plausible(col(PAY_COLUMN)))
    country_total = F.sum("postings").over(Window.partitionBy("primary_location_id"))
    common_currencies_df = keep(
        count_by(
            plausible_df,
            "primary_location_id",
            col("salary_currency").alias("currency"),
        )
        .withColumn("share_in_country", col("postings") / country_total)
        .filter(col("share_in_country") >= MIN_CURRENCY_SHARE)
        .join(rates_df, "currency")
    )
    candidate_pay = convert_to_usd(
        annualize(midpoint(col("salary_min"), col("salary_max")), "salary_period"),
        "units_per_usd",
    )
    candidates_df = (
        lookup_join(
            warehouse.jobs.filter(~is_plausible(col(PAY_COLUMN))),
            common_currencies_df,
            "primary_location_id",
        )
        .filter(
            (col("currency") != col("salary_currency")) & is_plausible(candidate_pay)
        )
        .select(
            "job_id",
            "salary_currency",
            PAY_COLUMN,
            col("currency").alias("suggested_currency"),
            candidate_pay.alias("suggested_pay"),
            "share_in_country",
        )
    )
    return first_per_key(
        candidates_df, "job_id", [-col("share_in_country"), "suggested_currency"]
    )


def corrected_metrics(warehouse: Warehouse) -> DataFrame:
    """Return job counts and pay metrics as stored, without reposts, without implausible pay, and without both."""
    jobs_df = keep(
        warehouse.jobs.join(repost_clusters(warehouse), "job_id").select(
            "keep", PAY_COLUMN
        )
    )
    cleaned_pay_df = jobs_df.withColumn(
        PAY_COLUMN, when(is_plausible(col(PAY_COLUMN)), col(PAY_COLUMN))
    )
    variants = {
        "as_stored": jobs_df,
        "without_reposts": jobs_df.filter("keep"),
        "without_implausible_pay": cleaned_pay_df,
        "without_both": cleaned_pay_df.filter("keep"),
    }
    combined_df = union_with_label(variants, "basis")
    totals_df = combined_df.groupBy("basis").agg(
        count("*").alias("total_jobs"),
        count(PAY_COLUMN).alias("n_salaried"),
        avg(PAY_COLUMN).alias("avg_salary_usd"),
    )
    return totals_df.join(
        exact_quantiles(combined_df, ["basis"], PAY_COLUMN, {"median_salary_usd": 0.5}),
        "basis",
        "left",
    )


def trend_coverage(warehouse: Warehouse, max_lag_days: int = FRESH_DAYS) -> DataFrame:
    """Return each month's job count and the share of its days followed by a scrape within ``max_lag_days``.

    A month with low ``coverage`` is undercounted, so an increase after it is not evidence of more hiring.
    """
    scrapes_df = (
        warehouse.jobs.select(utc_date("scraped_at").alias("date")).dropna().distinct()
    )
    days_df = build_calendar(warehouse).unionByName(
        scrapes_df.withColumn("scrape", col("date")), allowMissingColumns=True
    )
    days_to_next_scrape = datediff(
        F.min("scrape").over(Window.orderBy(desc("date"))), "date"
    )
    return (
        days_df.withColumn("wait", days_to_next_scrape)
        .filter(col("year_month").isNotNull())
        .groupBy(col("year_month").alias("posting_month"))
        .agg((count_if(col("wait") <= max_lag_days) / count("*")).alias("coverage"))
        .join(monthly_postings(warehouse), "posting_month", "left")
        .select("posting_month", zero_if_null("postings").alias("postings"), "coverage")
    )
