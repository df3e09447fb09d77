"""Posting trends over time. Jobs are aggregated by day or month before running totals are computed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    date_format,
    datediff,
    floor,
    lag,
    last_day,
    lit,
    month,
    quarter,
    trunc,
    try_divide,
    weekofyear,
    year,
)

from jobloom.functions.dates import date_key, utc_date, year_month
from jobloom.operators.frames import count_by, scalar_aggregate
from jobloom.operators.spines import calendar_spine
from jobloom.plans.warehouse.model import Warehouse


def build_calendar(warehouse: Warehouse) -> DataFrame:
    """Build a date dimension covering the full months spanned by the posting dates. ``week`` is the ISO week."""
    start_date = trunc(F.min("posting_date"), "month")
    end_date = last_day(F.max("posting_date"))
    return calendar_spine(warehouse.jobs, start_date, end_date, "date").select(
        date_key("date").alias("date_key"),
        "date",
        year("date").alias("year"),
        concat(lit("Q"), quarter("date")).alias("quarter"),
        month("date").alias("month_num"),
        date_format("date", "MMMM").alias("month_name"),
        year_month("date").alias("year_month"),
        weekofyear("date").alias("week"),
        date_format("date", "EEEE").alias("day_of_week"),
    )


def monthly_postings(warehouse: Warehouse, *split_by: str) -> DataFrame:
    """Count jobs per ``posting_month``, excluding empty months and jobs with no posting date."""
    return _count_by_month(warehouse, *split_by).select(
        year_month("month").alias("posting_month"), *split_by, "postings"
    )


def count_monthly_postings_by_level(warehouse: Warehouse) -> DataFrame:
    """Count jobs per month and experience level, with each level's share of the monthly total."""
    monthly_total = F.sum("postings").over(Window.partitionBy("posting_month"))
    return monthly_postings(warehouse, "experience_level").withColumn(
        "share_of_month", col("postings") / monthly_total
    )


def month_over_month(
    warehouse: Warehouse, at_any_date: Warehouse | None = None
) -> DataFrame:
    """Return monthly posting counts with the month-over-month change and running total, including empty months.

    If ``warehouse`` is filtered by date, pass the same warehouse without the date filter as ``at_any_date``. It
    supplies the full previous-month counts, so the first selected month also has a value to compare against.
    """

    def build_monthly_series(source: Warehouse) -> DataFrame:
        counts = _count_by_month(source)
        month_spine = calendar_spine(
            counts, F.min("month"), F.max("month"), "month", unit="month"
        )
        return month_spine.join(counts, "month", "left").fillna(0)

    month_window = Window.orderBy("month")
    previous_postings = col("previous_postings")
    monthly_counts = build_monthly_series(at_any_date or warehouse).withColumn(
        "previous_postings", lag("postings").over(month_window)
    )
    if at_any_date:
        monthly_counts = build_monthly_series(warehouse).join(
            monthly_counts.drop("postings"), "month"
        )
    return monthly_counts.select(
        year_month("month").alias("posting_month"),
        "postings",
        previous_postings,
        try_divide(col("postings") - previous_postings, previous_postings).alias(
            "mom_change"
        ),
        F.sum("postings").over(month_window).alias("cumulative_postings"),
    )


def count_open_postings_by_day(warehouse: Warehouse) -> DataFrame:
    """Count open postings per day: those opened on or before that day minus those that expired before it.

    Postings are not exploded into one row per day, so a far-future expiry date such as 2099 adds no cost.
    """
    start_date = col("posting_date")
    end_date = col("valid_through")
    intervals = count_by(
        warehouse.jobs.filter(start_date <= coalesce(end_date, start_date)),
        start_date,
        end_date,
    )
    opened_counts = intervals.groupBy(start_date.alias("day")).agg(
        F.sum("postings").alias("opened")
    )
    expiring_counts = intervals.groupBy(end_date.alias("day")).agg(
        F.sum("postings").alias("last_day")
    )
    open_at_day_end = F.sum(col("opened") - col("last_day")).over(Window.orderBy("day"))
    return (
        calendar_spine(intervals, F.min(start_date), F.max(start_date), "day")
        .join(opened_counts, "day", "left")
        .join(expiring_counts, "day", "left")
        .fillna(0)
        .withColumn("open_postings", open_at_day_end + col("last_day"))
    )


def compute_snapshot_ages(warehouse: Warehouse) -> DataFrame:
    """Compute the distribution of posting ages, in whole weeks, for each scrape date.

    A scrape captures only open postings, so older ones are undercounted. This shows the extent of that survivorship bias.
    """
    snapshot_date = utc_date("scraped_at")
    age_weeks = floor(datediff(snapshot_date, "posting_date") / 7).cast("int")
    scraped_jobs = warehouse.jobs.filter(col("scraped_at").isNotNull())
    counts = count_by(
        scraped_jobs, snapshot_date.alias("snapshot_date"), age_weeks.alias("age_weeks")
    )
    return counts.withColumns(
        {
            "share_of_snapshot": col("postings")
            / F.sum("postings").over(Window.partitionBy("snapshot_date")),
            "snapshot_days": scalar_aggregate(counts, count_distinct("snapshot_date")),
        }
    )


def _count_by_month(warehouse: Warehouse, *split_by: str) -> DataFrame:
    dated_jobs = warehouse.jobs.filter(col("posting_date").isNotNull())
    return count_by(
        dated_jobs, trunc("posting_date", "month").alias("month"), *split_by
    )
