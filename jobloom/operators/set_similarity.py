"""Exact Jaccard self-join with a multi-token prefix filter (Wang, Li and Feng, SIGMOD 2012).

Each set's tokens are sorted by ascending frequency. Two sets that share ``o`` tokens share ``l`` of them among the
first ``size - o + l`` tokens of each. Sets are therefore joined only on combinations of their rarest tokens, so a
token found in a third of all sets generates no candidate pairs. A bitmap sketch (Sandes, Teodoro and Melo, 2020)
prunes most candidates before they are shuffled; the rest are verified against the full sets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from jobloom.operators.frames import count_by, union_all
from jobloom.operators.joins import lookup_join
from jobloom.operators.pairing import block_join
from jobloom.sources.scratch import Scratch

TOKENS_PER_KEY = 3

# Larger sets would generate too many token combinations, so they are joined on single rare tokens.
MAX_COMBINATION_SET_SIZE = 64

SKETCH_WORDS = 2


def find_similar_sets(sets: DataFrame, threshold: float, scratch: Scratch) -> DataFrame:
    """Return ``(set_a, set_b, similarity)`` for all pairs at or above ``threshold``, with the lower id first.

    ``sets`` must have a unique ``set_id`` and a non-empty, duplicate-free ``tokens`` array. No two sets may be equal.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, not {threshold}"
        )
    min_similarity = Fraction(str(threshold))
    sorted_sets = scratch.keep(_sort_tokens_by_frequency(sets, scratch))
    size_a, size_b = col("size_a"), col("size_b")

    smaller_side = _explode_join_keys(sorted_sets, min_similarity, "a", as_larger=False)
    larger_side = _explode_join_keys(sorted_sets, min_similarity, "b", as_larger=True)
    is_canonical_pair = (size_a < size_b) | (
        (size_a == size_b) & (col("set_a") < col("set_b"))
    )
    hamming_distance = sum(
        bit_count(col(f"sketch{word}_a").bitwiseXOR(col(f"sketch{word}_b")))
        for word in range(SKETCH_WORDS)
    )
    max_distance = (
        size_a
        + size_b
        - 2 * _ceil_share(size_a + size_b, min_similarity / (1 + min_similarity))
    )
    candidates = (
        block_join(smaller_side, larger_side, "key", scratch)
        .filter(is_canonical_pair & (hamming_distance <= max_distance))
        .select("set_a", "set_b")
        .distinct()
    )

    tokens = sorted_sets.select("set_id", "tokens")
    overlap = array_size(array_intersect("tokens_a", "tokens_b"))
    similarity = overlap / (array_size("tokens_a") + array_size("tokens_b") - overlap)
    return (
        candidates.join(tokens.toDF("set_a", "tokens_a"), "set_a")
        .join(tokens.toDF("set_b", "tokens_b"), "set_b")
        .select(
            least("set_a", "set_b").alias("set_a"),
            greatest("set_a", "set_b").alias("set_b"),
            similarity.alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _sort_tokens_by_frequency(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Sort each set's tokens by ascending global frequency and add a bitmap sketch with one bit per token."""
    set_tokens = sets.select("set_id", explode("tokens").alias("token"))
    bit = pmod(F.hash("token"), lit(64 * SKETCH_WORDS))
    mask = call_function("shiftleft", lit(1).cast("long"), bit % 64)
    sketch_cols = [
        bit_or(when(floor(bit / 64) == word, mask).otherwise(0)).alias(f"sketch{word}")
        for word in range(SKETCH_WORDS)
    ]
    return (
        lookup_join(
            set_tokens,
            scratch.keep(count_by(set_tokens, "token", name="frequency")),
            "token",
            spread_by="set_id",
        )
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("frequency", "token")))["token"].alias(
                "tokens"
            ),
            *sketch_cols,
        )
    )


def _explode_join_keys(
    sorted_sets: DataFrame, min_similarity: Fraction, side: str, as_larger: bool
) -> DataFrame:
    """Return one row per set and join key, treating the set as the larger (``as_larger``) or smaller of a pair."""
    size = array_size("tokens")
    min_overlap = _ceil_share(
        size, min_similarity if as_larger else 2 * min_similarity / (1 + min_similarity)
    )
    min_set_size = min_overlap if as_larger else size
    # Distinct sets can reach the threshold only if they share at least this many tokens.
    overlap_lower_bound = (
        math.ceil(min_similarity / (1 - min_similarity))
        if min_similarity < 1
        else TOKENS_PER_KEY
    )
    keyed_sets = union_all(
        [
            _generate_prefix_keys(
                sorted_sets.filter(min_set_size <= MAX_COMBINATION_SET_SIZE),
                min_overlap,
                min(TOKENS_PER_KEY, overlap_lower_bound),
            ),
            _generate_prefix_keys(
                sorted_sets.filter(size > MAX_COMBINATION_SET_SIZE), min_overlap, 1
            ),
        ]
    )
    sketch_cols = [
        col(f"sketch{word}").alias(f"sketch{word}_{side}")
        for word in range(SKETCH_WORDS)
    ]
    return keyed_sets.select(
        "key",
        col("set_id").alias(f"set_{side}"),
        size.alias(f"size_{side}"),
        *sketch_cols,
    )


def _generate_prefix_keys(
    sorted_sets: DataFrame, min_overlap: Column, key_size: int
) -> DataFrame:
    """Generate a ``key`` per combination of ``key_size`` tokens among the first ``size - min_overlap + key_size``."""
    size = array_size("tokens")
    combinations = sorted_sets.filter(size >= key_size).withColumns(
        {"key": lit(key_size).cast("long"), "place": lit(0)}
    )
    for step in range(1, key_size + 1):
        max_position = size - greatest(min_overlap, lit(key_size)) + step
        combinations = combinations.withColumn(
            "place", explode(sequence(col("place") + 1, max_position))
        )
        combinations = combinations.withColumn(
            "key", xxhash64("key", element_at("tokens", col("place")))
        )
    return combinations


def _ceil_share(count: Column, fraction: Fraction) -> Column:
    return ceil(count.cast("long") * fraction.numerator / fraction.denominator).cast(
        "int"
    )
