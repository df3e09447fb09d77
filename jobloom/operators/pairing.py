"""Many-to-many joins whose output can be much larger than their input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from jobloom.operators.frames import union_with_label
from jobloom.operators.joins import lookup_join
from jobloom.sources.scratch import Scratch

BLOCK_ROWS = 256


def block_join(
    left: DataFrame, right: DataFrame, join_key: str, scratch: Scratch
) -> DataFrame:
    """Run an inner join that splits each hot key's rows into blocks and distributes the block pairs across all tasks.

    Spark's skew join does not help here because it detects skew from input bytes, not output rows.
    Both sides are read twice; the first pass runs eagerly to count their keys.
    """
    sides = {"left": left, "right": right}
    keys = union_with_label(
        {side: df.select(join_key) for side, df in sides.items()}, "side"
    )
    block_counts = [
        ceil(count_if(col("side") == side) / BLOCK_ROWS).alias(f"_{side}_blocks")
        for side in sides
    ]
    hot_keys = scratch.keep(
        keys.groupBy(join_key)
        .agg(*block_counts)
        .filter("_left_blocks * _right_blocks > 1")
    )
    if hot_keys.isEmpty():
        # Size estimates ignore rows added by generators, so force a sort-merge join to prevent a broadcast.
        return left.hint("merge").join(right, join_key)

    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_keys = [join_key, "_left", "_right"]

    def replicate_blocks(side: str, other_side: str) -> DataFrame:
        with_counts = lookup_join(sides[side], hot_keys, join_key, "left").fillna(
            1, ["_left_blocks", "_right_blocks"]
        )
        block_id = pmod(xxhash64(*sides[side].columns), col(f"_{side}_blocks")) + 1
        other_block_ids = explode(sequence(lit(1), col(f"_{other_side}_blocks")))
        replicated = with_counts.select(
            *sides[side].columns,
            block_id.alias(f"_{side}"),
            other_block_ids.alias(f"_{other_side}"),
        )
        return replicated.repartition(num_partitions, *block_keys)

    return (
        replicate_blocks("left", "right")
        .hint("merge")
        .join(replicate_blocks("right", "left"), block_keys)
        .drop("_left", "_right")
    )
