"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) using aggregations and joins.

Each byte is decomposed into eight binary decisions. Each *decision* is identified by the bits before it and has its
own tree of contexts: the preceding bytes, most recent first. A node's Krichevsky-Trofimov (KT) estimate is mixed with
its children's prediction, weighted by the likelihood each assigns to the training text. The estimate depends only on
counts, so the whole tree can be derived from byte n-gram counts. A node has at most 256 children, which avoids join
skew.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log10,
    log1p,
    shiftright,
    shiftrightunsigned,
    when,
)

from jobloom.llm.batches import concat_ranges, text_bytes
from jobloom.llm.shards import count_keys
from jobloom.llm.steps import StepScratch

# This byte never occurs in UTF-8. It terminates each text and pads the context of its first bytes.
BOUNDARY_BYTE = 0xFF
MAX_DEPTH = 7
STIRLING_SHIFT = 8


class ContextTree:
    """A language model trained on the ASCII-lowercased texts of ``docs``, mixing contexts of up to ``depth`` bytes.

    Each key holds the predicted byte in its low bits and the context bytes above it, most recent first.
    """

    def __init__(self, docs: DataFrame, depth: int = 3):
        if not 0 <= depth <= MAX_DEPTH:
            raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")
        self._depth = depth
        self.keys_of = partial(_extract_context_keys, depth=depth)
        self.counts = StepScratch(docs.sparkSession).keep(
            count_keys(docs, self.keys_of)
        )

    def values(self, query_keys: DataFrame) -> DataFrame:
        """Return ``key, score``, the log10 probability of each byte given its context, without updating the model."""
        zero_counts = query_keys.select("key", lit(0).alias("count"))
        with StepScratch(query_keys.sparkSession) as steps:
            counts = steps.keep(
                self.counts.unionByName(zero_counts)
                .groupBy("key")
                .agg(F.sum("count").alias("count"))
            )
            decisions = _explode_bit_decisions(counts)
            leaves = _compute_leaf_predictions(self._levels(decisions, steps))
            probability = when(col("bit") == 1, col("one")).otherwise(col("zero"))
            scores = (
                decisions.join(leaves, ["context", "decision"])
                .groupBy("key")
                .agg(F.sum(log10(probability)))
            )
            return StepScratch(query_keys.sparkSession).keep(
                scores.toDF("key", "score")
            )

    def _levels(self, decisions: DataFrame, steps: StepScratch) -> list[DataFrame]:
        """Return one DataFrame per tree level, roots first.

        Each has ``context, decision, zeros, ones, weighted`` and the mixture weights of the node (``own``) and its
        children (``passed``).
        """
        zeros = col("zeros")
        ones = col("ones")
        estimate = col("estimate")
        children_log_prob = col("below")
        bit_counts = [
            F.sum(col("count") * (col("bit") == bit).cast("int")) for bit in (0, 1)
        ]
        leaves = decisions.groupBy("context", "decision").agg(
            bit_counts[0].alias("zeros"), bit_counts[1].alias("ones")
        )
        leaf_cols = {
            "weighted": log_kt_probability(zeros, ones),
            "own": lit(1.0),
            "passed": lit(0.0),
        }
        levels = [steps.keep(leaves.withColumns(leaf_cols))]
        mixture_cols = {
            "weighted": greatest(estimate, children_log_prob)
            + log1p(exp(-F.abs(estimate - children_log_prob)))
            - math.log(2),
            "own": 1 / (1 + exp(children_log_prob - estimate)),
            "passed": 1 / (1 + exp(estimate - children_log_prob)),
        }
        for depth in reversed(range(self._depth)):
            parents = levels[0].groupBy(
                _truncate_context(depth).alias("context"), "decision"
            )
            totals = parents.agg(
                F.sum(zeros).alias("zeros"),
                F.sum(ones).alias("ones"),
                F.sum("weighted").alias("below"),
            )
            weighted_nodes = totals.withColumn(
                "estimate", log_kt_probability(zeros, ones)
            ).withColumns(mixture_cols)
            levels.insert(0, steps.keep(weighted_nodes.drop("estimate", "below")))
        return levels


def log_kt_probability(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the KT probability of a sequence with the given bit counts."""
    log_prob = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    return when(zeros + ones == 0, 0.0).otherwise(log_prob)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series, shifting ``x`` up for 12-digit accuracy and correcting after."""
    z = x + STIRLING_SHIFT
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod(
        (x + step for step in range(1, STIRLING_SHIFT)), start=x
    )
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _truncate_context(depth: int) -> Column:
    return col("context").bitwiseAND((1 << 8 * depth) - 1)


def _explode_bit_decisions(counts: DataFrame) -> DataFrame:
    """Explode each key into eight rows, one per bit. A decision's id is a 1 bit followed by the preceding bits."""
    prefixed_byte = col("key").bitwiseAND(0xFF).cast("int") + 0x100
    paths = counts.withColumn(
        "path",
        explode(array(*[shiftright(prefixed_byte, shift) for shift in range(8)])),
    )
    return paths.select(
        "key",
        "count",
        shiftrightunsigned("key", 8).alias("context"),
        shiftright("path", 1).alias("decision"),
        col("path").bitwiseAND(1).alias("bit"),
    )


def _compute_leaf_predictions(levels: list[DataFrame]) -> DataFrame:
    """Return ``context, decision, zero, one`` per leaf by summing weighted estimates along the path from the root."""
    smoothed_total = col("zeros") + col("ones") + 1
    path_weight = col("arrived")
    nodes = levels[0].withColumns(
        {"zero": lit(0.0), "one": lit(0.0), "arrived": lit(1.0)}
    )
    for depth, children in enumerate([*levels[1:], None]):
        nodes = nodes.select(
            "context",
            "decision",
            (
                col("zero")
                + path_weight * col("own") * (col("zeros") + 0.5) / smoothed_total
            ).alias("zero"),
            (
                col("one")
                + path_weight * col("own") * (col("ones") + 0.5) / smoothed_total
            ).alias("one"),
            (path_weight * col("passed")).alias("arrived"),
        )
        if children is not None:
            parents = nodes.withColumnRenamed("context", "parent")
            nodes = children.withColumn("parent", _truncate_context(depth)).join(
                parents, ["parent", "decision"]
            )
    return nodes.drop("arrived")


def _extract_context_keys(
    texts: pa.ChunkedArray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts, lower=True)
    lengths = np.diff(offsets)
    text_indices = np.arange(len(offsets))
    starts = offsets + (text_indices + 1) * (MAX_DEPTH + 1)
    padded = np.full(starts[-1], BOUNDARY_BYTE, np.uint8)
    padded[concat_ranges(starts[:-1], lengths)] = data
    windows = np.ndarray(len(padded) - MAX_DEPTH, ">u8", padded, strides=(1,))
    keys = windows.astype(np.uint64) & np.uint64((1 << 8 * depth + 8) - 1)
    return (
        keys[concat_ranges(starts[:-1] - MAX_DEPTH, lengths + 1)].view(np.int64),
        offsets + text_indices,
    )
