"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from jobloom.operators.frames import count_by, scalar_aggregate

# Tables up to this size are broadcast even when automatic broadcast joins are disabled.
ALWAYS_BROADCAST_BYTES = 128 * 1024

# A key with fewer rows than this cannot cause a straggler task, regardless of its share of the data.
MIN_HOT_KEY_ROWS = 10_000
MIN_SALTS = 256


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key; ``how`` is inner, left or left_semi.

    A small enough lookup table is broadcast to avoid shuffling ``rows``. Otherwise a shuffle join is used, and
    Spark's adaptive skew join splits oversized partitions. If ``spread_by`` names a column that varies within a key,
    hot keys are salted instead. Salting costs an extra pass over ``rows``, so it is best for materialised input.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    if spread_by is None or rows.isStreaming:
        return rows.join(lookup, join_keys, how)
    return salted_join(rows, lookup, join_keys, how, spread_by)


def prefilter_by_batch(table: DataFrame, batch: DataFrame, join_key: str) -> DataFrame:
    """Filter a large ``table`` to the join keys in a small ``batch``; for other sizes, return it unchanged.

    An outer or anti join from the batch would shuffle the whole table. Prefiltering reduces that to a scan.
    """
    batch_keys = batch.select(join_key)
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(broadcast(batch_keys), join_key, "left_semi")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate (file size for a stored table) is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes <= max(threshold, ALWAYS_BROADCAST_BYTES)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    spread_by: str,
    fewest_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Run a shuffle join that salts hot keys, including null, to distribute their rows across all partitions.

    A key is hot if it has more rows than an average partition, so there are fewer hot keys than partitions. They
    are found eagerly in one pass over the key columns. Only their ``lookup`` rows are replicated per salt.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*join_keys)
    key_counts = count_by(rows, key_hash.alias("key_hash"), name="rows")
    is_hot = (col("rows") >= fewest_hot_rows) & (
        col("rows") * num_partitions > scalar_aggregate(key_counts, F.sum("rows"))
    )
    hot_keys = [row.key_hash for row in key_counts.filter(is_hot).collect()]
    if not hot_keys:
        return rows.join(lookup, join_keys, how)
    num_salts = when(key_hash.isin(hot_keys), max(MIN_SALTS, num_partitions)).otherwise(
        1
    )
    salted_rows = rows.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    all_salts = explode(sequence(lit(0), col("_copies") - 1))
    replicated_lookup = lookup.withColumn("_copies", num_salts).withColumn(
        "_salt", all_salts
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt", "_copies"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so that null keys match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
