"""Salary distribution metrics, overall and by experience level. Medians and quartiles are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    least,
    lit,
    rint,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from jobloom.functions.classification import level_ordinal
from jobloom.functions.pay import implausibility, is_plausible
from jobloom.operators.frames import count_by, scalar_aggregate, union_all
from jobloom.operators.joins import null_safe_join, lookup_join
from jobloom.operators.quantiles import exact_quantiles, global_quantiles
from jobloom.plans.analytics.demand import pay_aggregates
from jobloom.plans.warehouse.model import Warehouse
from jobloom.sources.scratch import keep
from jobloom.vocabulary import LEVELS, PAY_COLUMN, SENIORITY_LEVELS

LEVEL_COLUMN = "experience_level"
BAND_WIDTH = 20_000
WHISKER_IQR_MULTIPLIER = 1.5


def compute_salary_statistics(warehouse: Warehouse) -> DataFrame:
    """Return one row with job counts and the mean, standard deviation, min, max and quartiles of pay in whole dollars."""
    probabilities = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    stats = warehouse.jobs.agg(
        count("*").alias("total_jobs"),
        stddev_samp(PAY_COLUMN).alias("std_pay"),
        global_quantiles(warehouse.jobs, PAY_COLUMN, probabilities).alias("quartiles"),
        *pay_aggregates(),
    ).select("*", "quartiles.*")
    pay_columns = ("mean_pay", "std_pay", "min_pay", *probabilities, "max_pay")
    return stats.select(
        "total_jobs", "n_salaried", *[rint(name).alias(name) for name in pay_columns]
    )


def salary_by_experience(warehouse: Warehouse) -> DataFrame:
    """Return mean pay and salaried and total job counts per experience level, including the null level."""
    return warehouse.jobs.groupBy(LEVEL_COLUMN).agg(
        F.round(avg(PAY_COLUMN)).alias("avg_salary_usd"),
        count(PAY_COLUMN).alias("n_salaried_postings"),
        count("*").alias("n_total_postings"),
    )


def compute_pay_progression(warehouse: Warehouse) -> DataFrame:
    """Return seniority rank, pay statistics and the ratio to entry-level mean pay for the five known levels."""
    level_stats = summarize_pay_by_known_level(warehouse)
    entry_mean = scalar_aggregate(
        warehouse.jobs.filter(col(LEVEL_COLUMN) == LEVELS[0]), avg(PAY_COLUMN)
    )
    return level_stats.join(
        exact_quantiles(warehouse.jobs, [LEVEL_COLUMN], PAY_COLUMN, {"median": 0.5}),
        LEVEL_COLUMN,
    ).select(
        LEVEL_COLUMN,
        "level_no",
        "n_salaried",
        "avg_salary",
        rint("median").alias("median_salary"),
        "min_salary",
        "max_salary",
        try_divide("mean_pay", entry_mean).alias("ratio_to_entry"),
    )


def summarize_pay_by_known_level(warehouse: Warehouse) -> DataFrame:
    """Return the count, mean, min and max of pay for each of the five known levels that has salaried jobs."""
    level_stats = (
        warehouse.salaried_jobs.filter(col(LEVEL_COLUMN).isin(*LEVELS))
        .groupBy(LEVEL_COLUMN)
        .agg(*pay_aggregates())
    )
    return level_stats.withColumns(
        {
            "level_no": level_ordinal(col(LEVEL_COLUMN)),
            "avg_salary": rint("mean_pay"),
            "min_salary": rint("min_pay"),
            "max_salary": rint("max_pay"),
        }
    )


def compute_box_plots_by_level(warehouse: Warehouse) -> DataFrame:
    """Compute box plot statistics per level. Whiskers extend to the most extreme pay within 1.5 IQR of the quartiles."""
    jobs = warehouse.salaried_jobs.filter(col(LEVEL_COLUMN).isNotNull())
    quartiles = keep(
        exact_quantiles(
            jobs, [LEVEL_COLUMN], PAY_COLUMN, {"q1": 0.25, "median": 0.5, "q3": 0.75}
        )
    )
    max_whisker_length = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    is_inlier = col(PAY_COLUMN).between(
        col("q1") - max_whisker_length, col("q3") + max_whisker_length
    )
    stats = (
        lookup_join(jobs, quartiles, LEVEL_COLUMN)
        .groupBy(*quartiles.columns)
        .agg(
            count("*").alias("n_salaried"),
            F.min(when(is_inlier, col(PAY_COLUMN))).alias("whisker_low"),
            F.max(when(is_inlier, col(PAY_COLUMN))).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )
    return stats.select(
        LEVEL_COLUMN,
        "n_salaried",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def compute_outlier_effect(warehouse: Warehouse) -> DataFrame:
    """Compute mean and median pay per level, with and without implausible amounts."""
    jobs = warehouse.salaried_jobs
    has_plausible_pay = is_plausible(col(PAY_COLUMN))
    means = jobs.groupBy(LEVEL_COLUMN).agg(
        count("*").alias("n_salaried"),
        count_if(~has_plausible_pay).alias("n_flagged"),
        avg(PAY_COLUMN).alias("mean_all"),
        avg(when(has_plausible_pay, col(PAY_COLUMN))).alias("mean_plausible"),
    )
    scopes = ["median_all", "median_plausible"]
    scoped_jobs = jobs.withColumn(
        "scope",
        explode(when(has_plausible_pay, lit(scopes)).otherwise(lit(scopes[:1]))),
    )
    medians = exact_quantiles(
        scoped_jobs, [LEVEL_COLUMN, "scope"], PAY_COLUMN, {"median": 0.5}
    )
    return null_safe_join(
        means,
        medians.groupBy(LEVEL_COLUMN).pivot("scope", scopes).max("median"),
        [LEVEL_COLUMN],
    ).select(
        LEVEL_COLUMN,
        "n_salaried",
        "n_flagged",
        "mean_all",
        "median_all",
        "mean_plausible",
        "median_plausible",
    )


def compute_seniority_correlation(warehouse: Warehouse) -> DataFrame:
    """Return one row with the Pearson correlation of seniority rank and pay, which is null if either is constant."""
    ranked_jobs = warehouse.salaried_jobs.filter(
        col(LEVEL_COLUMN).isin(*SENIORITY_LEVELS)
    ).select(level_ordinal(col(LEVEL_COLUMN)).alias("rank"), PAY_COLUMN)
    both_vary = (F.min("rank") < F.max("rank")) & (
        F.min(PAY_COLUMN) < F.max(PAY_COLUMN)
    )
    pearson_r = try_divide(
        covar_pop("rank", PAY_COLUMN), stddev_pop("rank") * stddev_pop(PAY_COLUMN)
    )
    return ranked_jobs.agg(
        count("*").alias("n_jobs"), when(both_vary, pearson_r).alias("pearson_r")
    )


def get_rounded_salaries(warehouse: Warehouse) -> DataFrame:
    """Return each salaried job's pay as ``salary``, rounded half to even to whole dollars."""
    return warehouse.salaried_jobs.select(
        "job_id", rint(PAY_COLUMN).try_cast("long").alias("salary")
    )


def compute_histograms(
    warehouse: Warehouse, bin_counts: Sequence[int] = (20, 30)
) -> DataFrame:
    """Compute equal-width histograms of whole-dollar pay, including empty bins. The last bin includes the maximum."""
    amounts = warehouse.salaried_jobs.select(rint(PAY_COLUMN).alias("amount"))
    bounds = scalar_aggregate(
        amounts,
        struct(F.min("amount").alias("least"), F.max("amount").alias("greatest")),
    )
    min_pay = bounds["least"]
    pay_range = bounds["greatest"] - bounds["least"]
    n_bins = col("n_bins")
    bin_width = when(pay_range > 0, pay_range / n_bins).otherwise(1.0)

    exploded_bin_counts = explode(lit(list(bin_counts))).alias("n_bins")
    bin_index = least(floor((col("amount") - min_pay) / bin_width), n_bins - 1).cast(
        "int"
    )
    binned_amounts = amounts.select("amount", exploded_bin_counts).select(
        "n_bins", bin_index.alias("bin"), lit(1).alias("hit")
    )
    bin_spine = (
        warehouse.spark.range(0, 1, 1, 1)
        .filter(min_pay.isNotNull())
        .select(exploded_bin_counts)
        .select(
            "n_bins",
            explode(sequence(lit(0), n_bins - 1)).alias("bin"),
            lit(0).alias("hit"),
        )
    )
    counts = (
        union_all([binned_amounts, bin_spine])
        .groupBy("n_bins", "bin")
        .agg(F.sum("hit").alias("postings"))
    )
    return counts.select(
        "n_bins",
        "bin",
        (min_pay + col("bin") * bin_width).alias("lower_bound"),
        "postings",
    )


def bands(warehouse: Warehouse, width: int = BAND_WIDTH) -> DataFrame:
    """Count jobs per pay band. Upper bounds are exclusive."""
    counts = count_by(
        warehouse.salaried_jobs,
        (floor(col(PAY_COLUMN) / width) * width).alias("band_start"),
    )
    return counts.select(
        "band_start", (col("band_start") + width).alias("band_end"), "postings"
    )


def find_implausible_pay_jobs(warehouse: Warehouse) -> DataFrame:
    """Return jobs with implausibly low or high pay, along with their original salary fields."""
    return warehouse.with_company_name(
        warehouse.jobs.filter(~is_plausible(col(PAY_COLUMN)))
    ).select(
        "job_id",
        "job_url",
        "job_title",
        "company_name",
        "salary_min",
        "salary_max",
        "salary_currency",
        "salary_period",
        PAY_COLUMN,
        implausibility(col(PAY_COLUMN)).alias("reason"),
    )
