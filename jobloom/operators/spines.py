"""Date spines of consecutive days or months. Their size depends on the date range, not on the data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, sequence


def calendar_spine(
    df: DataFrame, start: Column, end: Column, output_col: str, unit: str = "day"
) -> DataFrame:
    """Return one row per day or month between two date aggregates of ``df``, or no rows if either is null."""
    dates_df = df.agg(sequence(start, end, expr(f"interval 1 {unit}")).alias("dates"))
    return dates_df.select(explode("dates").alias(output_col))
