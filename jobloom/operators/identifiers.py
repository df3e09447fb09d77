"""Surrogate key generation without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit, pmod, xxhash64

LANES = 16_384


def fill_ids(
    df: DataFrame, id_col: str, natural_key: str, max_existing_id: Column
) -> DataFrame:
    """Assign a unique id greater than ``max_existing_id`` to every row whose ``id_col`` is null.

    The unique natural keys are hashed into buckets that are numbered in parallel, each with its own offset and a
    stride of ``LANES``. Ids depend only on the keys, so they are deterministic across task retries and
    repartitioning. They are nearly contiguous for large loads.
    """
    row_number = F.row_number().over(
        Window.partitionBy("_lane").orderBy(asc_nulls_first(id_col), natural_key)
    )
    new_id = max_existing_id + 1 + col("_lane") + (row_number.cast("long") - 1) * LANES
    bucketed = df.withColumn("_lane", pmod(xxhash64(natural_key), lit(LANES)))
    return bucketed.withColumn(id_col, coalesce(id_col, new_id)).drop("_lane")
