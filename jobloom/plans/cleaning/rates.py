"""Exchange rate lookups and salary conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    sequence,
    try_divide,
    unix_date,
    when,
)

from jobloom.functions.pay import convert_to_usd, midpoint, annualize
from jobloom.operators.frames import create_literal_df
from jobloom.operators.joins import lookup_join
from jobloom.operators.ranking import first_per_key
from jobloom.sources.tables import has_table, read_table
from jobloom.vocabulary import PAY_COLUMN

USD = "USD"

# Currency units per USD, used when no published rates are available.
FALLBACK_RATES = {
    USD: 1.0,
    "EUR": 0.88,
    "GBP": 0.75,
    "CAD": 1.42,
    "ZAR": 16.2,
    "PLN": 3.76,
    "PHP": 61.5,
    "MXN": 17.5,
}


def get_latest_rates(fx_rates: DataFrame) -> DataFrame:
    """Return each currency's latest positive rate as ``(currency, units_per_usd, rate_date)``, with USD fixed at 1."""
    latest_rates = first_per_key(
        _filter_valid_rates(fx_rates), "currency", [-unix_date("rate_date")]
    )
    return _build_undated_rates(fx_rates.sparkSession, {USD: 1.0}).unionByName(
        latest_rates
    )


def get_fallback_rates(spark: SparkSession) -> DataFrame:
    """Return the fallback rates with the same schema as :func:`get_latest_rates`."""
    return _build_undated_rates(spark, FALLBACK_RATES)


def read_published_rates(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the folder's ``fx_rates`` table, or return ``None`` if it does not exist."""
    return (
        read_table(spark, folder, "fx_rates")
        if has_table(spark, folder, "fx_rates")
        else None
    )


def resolve_rates(spark: SparkSession, fx_rates: DataFrame | None) -> DataFrame:
    """Return the latest published rates. Fallback rates apply only if there is no table, never to fill gaps in it."""
    return get_fallback_rates(spark) if fx_rates is None else get_latest_rates(fx_rates)


def forward_fill_daily_rates(fx_rates: DataFrame) -> DataFrame:
    """Forward-fill each currency's rate for every ``day`` from its first rate date to its last.

    The result is bounded by currencies times days, and it turns an as-of lookup into an equi-join.
    """
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    intervals = _filter_valid_rates(fx_rates).withColumn(
        "last_day", coalesce(date_sub(next_rate_date, 1), "rate_date")
    )
    return intervals.withColumn("day", explode(sequence("rate_date", "last_day"))).drop(
        "last_day"
    )


def has_salary() -> Column:
    """Return true where at least one salary bound is non-null."""
    return col("salary_min").isNotNull() | col("salary_max").isNotNull()


def with_rate(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``units_per_usd`` by exact match on ``salary_currency``; null if the currency has no rate."""
    rate_lookup = rates.select(
        col("currency").alias("salary_currency"), "units_per_usd"
    )
    return lookup_join(postings, rate_lookup, "salary_currency", "left")


def with_usd_pay(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add both salary bounds in annual USD, and their midpoint as the pay column."""
    usd_bounds = {
        f"{bound}_usd_annual": convert_to_usd(
            annualize(col(bound), "salary_period"), "units_per_usd"
        )
        for bound in ("salary_min", "salary_max")
    }
    converted = with_rate(postings, rates).withColumns(usd_bounds).drop("units_per_usd")
    return converted.withColumn(PAY_COLUMN, midpoint(*map(col, usd_bounds)))


def revalue_pay(jobs: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Revalue non-USD pay at the latest and posting-date rates; ``drift`` is the ratio of latest to stored pay."""
    latest_rates = get_latest_rates(fx_rates).toDF(
        "salary_currency", "latest_rate", "latest_date"
    )
    daily_rates = forward_fill_daily_rates(fx_rates).withColumnRenamed(
        "currency", "salary_currency"
    )
    annual_pay = annualize(
        midpoint(col("salary_min"), col("salary_max")), "salary_period"
    )
    non_usd_jobs = lookup_join(
        jobs.filter((col("salary_currency") != USD) & has_salary()),
        latest_rates,
        "salary_currency",
        "left",
    )
    dated_jobs = non_usd_jobs.withColumn(
        "day",
        when(col("posting_date").isNotNull(), least("posting_date", "latest_date")),
    )
    return lookup_join(
        dated_jobs, daily_rates, ["salary_currency", "day"], "left"
    ).select(
        "job_id",
        "salary_currency",
        (annual_pay / col("latest_rate")).alias("usd_latest"),
        (annual_pay / col("units_per_usd")).alias("usd_at_posting"),
        "rate_date",
        try_divide(annual_pay / col("latest_rate"), PAY_COLUMN).alias("drift"),
    )


def _filter_valid_rates(fx_rates: DataFrame) -> DataFrame:
    return fx_rates.filter((col("units_per_usd") > 0) & (col("currency") != USD))


def _build_undated_rates(spark: SparkSession, rates: dict[str, float]) -> DataFrame:
    rows = [
        {"currency": currency, "units_per_usd": units}
        for currency, units in rates.items()
    ]
    return create_literal_df(
        spark, rows, "currency: string, units_per_usd: double, rate_date: date"
    )
