"""Algorithms over baskets: rows with ``items``, a sorted array drawn from a small vocabulary, and a ``weight``.

Basket size is bounded by the vocabulary size, and identical baskets are pre-aggregated into one weighted row, so
these algorithms are not affected by key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_size,
    col,
    desc,
    explode,
    posexplode,
    when,
)

from jobloom.operators.frames import with_columns_once, nested_literal, union_all
from jobloom.operators.joins import lookup_join
from jobloom.sources.scratch import Scratch


def frequent_itemsets(
    baskets: DataFrame, min_support: int, sum_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return each ``itemset`` with a total ``weight`` of at least ``min_support``, along with its ``sum_cols`` totals.

    Itemsets grow by one item per pass. Each basket extends only the subsets found frequent in the previous pass,
    and candidates are partially aggregated within each task, so only partial sums are shuffled.
    """
    measures = ["weight", *sum_cols]
    frontier = baskets.select(
        F.slice("items", 1, 0).alias("itemset"), col("items").alias("later"), *measures
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = frontier.select(
            "*", posexplode("later").alias("place", "item")
        ).select(
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("later", col("place") + 2, array_size("later")).alias("later"),
            *measures,
        )
        totals = candidates.groupBy("itemset").agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        levels.append(scratch.keep(totals.filter(col("weight") >= min_support)))
        frontier = lookup_join(
            candidates,
            levels[-1].select("itemset"),
            "itemset",
            "left_semi",
            spread_by="later",
        )
    return union_all(levels)


@dataclass(frozen=True)
class CoverStep:
    """An item selected by :func:`greedy_cover` and its marginal gain: the weight of the baskets it completes."""

    item: str
    gain: int


def greedy_cover(baskets: DataFrame, max_steps: int) -> list[CoverStep]:
    """Greedily select up to ``max_steps`` item names, maximising the weight of fully covered baskets at each step.

    Ties are broken by highest total item weight, then by name. Each step runs one aggregation and collects only
    the top row.
    """
    selected: list[CoverStep] = []
    for _ in range(max_steps):
        selected_items = nested_literal(
            [step.item for step in selected], "array<string>"
        )
        gain = when(array_size("lacking") == 1, col("weight")).otherwise(0)
        best = (
            with_columns_once(baskets, lacking=array_except("items", selected_items))
            .select(explode("lacking").alias("item"), "weight", gain.alias("gain"))
            .groupBy("item")
            .agg(F.sum("gain").alias("gain"), F.sum("weight").alias("popularity"))
            .orderBy(desc("gain"), desc("popularity"), "item")
            .first()
        )
        if best is None:
            break
        selected.append(CoverStep(best.item, best.gain))
    return selected
