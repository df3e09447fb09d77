"""Deduplication and top-k ranking. Each task reduces its own rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key according to ``order_by``, plus any ``aggregates`` over all rows of the key.

    Null keys form one group. This uses an aggregation rather than a window, so a hot key shuffles only one row
    per task, and streaming DataFrames are supported.
    """
    payload = struct(*[name for name in df.columns if name != key])
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    first_rows = df.groupBy(key).agg(
        min_by(payload, struct(*order_by)).alias("_first"), *agg_exprs
    )
    return first_rows.select(key, "_first.*", *aggregates)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows according to ``order_by``, numbered from 1."""
    return add_row_number(df.orderBy(*order_by).limit(k), order_by, rank_col)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= k)


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number. Use only on results bounded by a limit, a vocabulary or a date range."""
    return df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
