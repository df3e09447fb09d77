"""Normalize posted salaries to annual USD and check that they fall within a plausible range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    try_divide,
    try_element_at,
    upper,
    when,
)

from jobloom.vocabulary import MAX_PLAUSIBLE_PAY, MIN_PLAUSIBLE_PAY

# Pay periods in a working year.
PERIODS_PER_YEAR = {"YEAR": 1, "MONTH": 12, "WEEK": 52, "DAY": 260, "HOUR": 2080}


def periods_per_year(period: Column | str) -> Column:
    """Return the annualization factor for a pay period (case-insensitive), or null if the period is unknown."""
    factors = create_map(
        *[lit(item) for pair in PERIODS_PER_YEAR.items() for item in pair]
    )
    return try_element_at(factors, upper(period))


def annualize(amount: Column, period: Column | str) -> Column:
    """Convert a per-period amount to an annual amount. An unknown or missing period defaults to a year."""
    return amount * coalesce(periods_per_year(period), lit(1))


def convert_to_usd(amount: Column, units_per_usd: Column | str) -> Column:
    """Convert an amount to USD, rounded to two decimals. Return null if the exchange rate is missing."""
    return F.round(try_divide(amount, units_per_usd), 2)


def midpoint(low: Column, high: Column) -> Column:
    """Return the midpoint of two bounds, or the non-null bound if only one is present."""
    return coalesce((low + high) / 2, low, high)


def is_plausible(pay: Column) -> Column:
    return pay.between(MIN_PLAUSIBLE_PAY, MAX_PLAUSIBLE_PAY)


def implausibility(pay: Column) -> Column:
    """Label out-of-range pay as ``too_low`` or ``too_high``. Return null for plausible or missing pay."""
    return when(pay < MIN_PLAUSIBLE_PAY, "too_low").when(
        pay > MAX_PLAUSIBLE_PAY, "too_high"
    )
