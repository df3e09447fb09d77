"""Exact quantiles without collecting a whole group into one task.

Spark's built-in ``percentile`` and ``median`` merge all values of a group in one task's memory. Here the first
pass builds a histogram with narrow buckets to find those that contain a target rank. The second pass keeps only
the rows in those buckets, counts each distinct value and sorts them. The number of buckets is bounded by the range
of a double, so each pass shuffles only a small fraction of the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    log1p,
    signum,
    struct,
    when,
)

from jobloom.operators.joins import lookup_join
from jobloom.sources.scratch import keep

# Histogram buckets (bands) per factor of e, giving a relative bucket width of about 0.8%.
BANDS_PER_LOG_UNIT = 128


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group that has a non-null ``value_col``, with a column for each entry in ``quantiles``.

    Quantile ``p`` is linearly interpolated at position ``(n - 1) * p`` of the sorted values. Null keys form their
    own groups. If ``group_cols`` is empty, the result always has one row.
    """
    bucket = floor(
        signum(value_col) * log1p(F.abs(value_col)) * BANDS_PER_LOG_UNIT
    ).alias("_band")
    num_rows = count("*").alias("_rows")
    positions = {
        name: (col("_total") - 1) * quantile for name, quantile in quantiles.items()
    }
    contains_target_rank = reduce(
        or_,
        [
            _contains_rank(floor(pos)) | _contains_rank(ceil(pos))
            for pos in positions.values()
        ],
    )
    # Struct equality treats null fields as equal, so a struct works as a null-safe join key.
    join_key = struct(*group_cols, "_band").alias("_place")

    values = df.filter(col(value_col).isNotNull()).select("*", bucket)
    group_window = Window.partitionBy(*group_cols)
    target_buckets = (
        values.groupBy(*group_cols, "_band")
        .agg(num_rows)
        .withColumns(
            {
                "_total": F.sum("_rows").over(group_window),
                "_end": F.sum("_rows").over(group_window.orderBy("_band")),
            }
        )
        .filter(contains_target_rank)
        .select(join_key, "_total", (col("_end") - col("_rows")).alias("_before_band"))
    )
    if group_cols:
        candidates = lookup_join(
            values.select("*", join_key),
            keep(target_buckets),
            "_place",
            spread_by=value_col,
        )
    else:
        # Safe to broadcast: a single group needs at most two buckets per quantile.
        candidates = values.select("*", join_key).join(
            broadcast(target_buckets), "_place"
        )
    bucket_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    ranked = (
        candidates.groupBy(*group_cols, "_band", "_total", "_before_band", value_col)
        .agg(num_rows)
        .withColumn("_end", col("_before_band") + F.sum("_rows").over(bucket_window))
    )
    return ranked.groupBy(*group_cols).agg(
        *[_interpolate(value_col, pos).alias(name) for name, pos in positions.items()]
    )


def global_quantiles(
    df: DataFrame, value_col: str, quantiles: Mapping[str, float]
) -> Column:
    """Return exact quantiles over all of ``df`` as a scalar subquery: a struct with one field per quantile."""
    return (
        exact_quantiles(df, [], value_col, quantiles)
        .select(struct(*quantiles))
        .scalar()
    )


def _contains_rank(rank: Column) -> Column:
    return (col("_end") - col("_rows") <= rank) & (rank < col("_end"))


def _interpolate(value_col: str, position: Column) -> Column:
    lower = F.max(when(_contains_rank(floor(position)), col(value_col)))
    upper = F.max(when(_contains_rank(ceil(position)), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))
