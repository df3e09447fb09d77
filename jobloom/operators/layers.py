"""Merge-on-read upserts: apply layers of changes to a base table at read time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from jobloom.operators.frames import union_all


def merge_layers(
    layers: Sequence[DataFrame], key: str, replaced_keys: Sequence[DataFrame] = ()
) -> DataFrame:
    """Merge ``layers``, given oldest first, dropping rows superseded by a later layer. Key matching is null-safe.

    By default a layer replaces the keys it contains. ``replaced_keys`` overrides this for each layer after the
    first, so that a reloaded job's old links are deleted even when it has no new ones.
    """
    if len(layers) == 1:
        return layers[0]
    older_rows = union_all(
        layer.withColumn("_layer", lit(index))
        for index, layer in enumerate(layers[:-1])
    )
    replacements = union_all(
        keys.select(col(key).alias("_replaced_key"), lit(index).alias("_replaced_by"))
        for index, keys in enumerate(replaced_keys or layers[1:], start=1)
    )
    is_superseded = col(key).eqNullSafe(col("_replaced_key")) & (
        col("_layer") < col("_replaced_by")
    )
    return (
        older_rows.join(replacements, is_superseded, "left_anti")
        .drop("_layer")
        .unionByName(layers[-1])
    )
