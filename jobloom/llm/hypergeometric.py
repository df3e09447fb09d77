"""A splitting tree that deals exact quotas out to shards, with built-in functions only.

The root holds every source's quota. A node gives its left half of the shards exactly their part of the total, and
decides how much of that comes from each source by one multivariate hypergeometric draw. The leaves are thus
distributed as if all blocks had been shuffled globally and cut into equal shards, although no block is touched.
Draws are hashes of the node, so a recomputed task repeats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    ceil,
    col,
    concat,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobloom.llm.columns import let, prefix_sums

# Further from the mode than this, the probabilities are below the precision of a double.
REACH_DEVIATIONS, REACH_STEPS = 9, 30
LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, total: int, shards: int, seed: int) -> DataFrame:
    """``shard, source_no, first, count``: a shard takes ``count`` of a source's slots from ``first`` on.

    ``quotas`` is one row whose array ``counts`` adds up to ``total``. The shards' totals differ by one at most.
    """
    counts = col("counts")
    nodes = quotas.select(
        lit(0).cast("long").alias("low"),
        lit(shards).cast("long").alias("high"),
        transform(counts, lambda count: count * 0).alias("firsts"),
        counts,
    )
    low = col("low")
    high = col("high")
    firsts = col("firsts")
    left = col("left")
    middle = shiftright(low + high, 1)

    def slots_before(shard: Column) -> Column:
        return shard * (total // shards) + least(shard, lit(total % shards))

    def node(*fields: Column) -> Column:
        return struct(
            *[field.alias(name) for name, field in zip(nodes.columns, fields)]
        )

    drawn = multivariate_hypergeometric(
        counts, slots_before(middle) - slots_before(low), xxhash64(lit(seed), low, high)
    )
    right = node(
        middle,
        high,
        zip_with(firsts, left, lambda a, b: a + b),
        zip_with(counts, left, lambda a, b: a - b),
    )
    children = inline(array(node(low, middle, firsts, left), right))
    for level in range((shards - 1).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, quotas.sparkSession.sparkContext.defaultParallelism),
                "low",
            )
        nodes = nodes.withColumn("left", drawn).select(children).filter(low < high)
    leaves = nodes.select(
        low.alias("shard"),
        posexplode(arrays_zip(firsts, counts)).alias("source_no", "slots"),
    )
    return leaves.select(
        "shard",
        "source_no",
        col("slots.firsts").alias("first"),
        col("slots.counts").alias("count"),
    )


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """How many of each kind are among ``draws`` taken without replacement: kind by kind, against all later ones."""

    def state(taken: Column, population: Column, wanted: Column) -> Column:
        return struct(
            taken.alias("taken"), population.alias("population"), wanted.alias("wanted")
        )

    def next_kind(before: Column, count: Column) -> Column:
        taken = before["taken"]
        population = before["population"]
        wanted = before["wanted"]
        uniform = shiftrightunsigned(xxhash64(key, size(taken)), 11) / 2.0**53
        drawn = hypergeometric(population, count, wanted, uniform)
        return let(
            drawn,
            lambda own: state(
                concat(taken, array(own)), population - count, wanted - own
            ),
        )

    whole = aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
    return aggregate(
        counts, state(array().cast("array<long>"), whole, draws.cast("long")), next_kind
    )["taken"]


def hypergeometric(
    population: Column, marked: Column, draws: Column, uniform: Column
) -> Column:
    """The marked items among ``draws``, by inverting the distribution function at ``uniform``."""
    unmarked = population - marked
    mode = floor((draws + 1.0) * (marked + 1.0) / (population + 2.0))
    reach = ceil(REACH_DEVIATIONS * sqrt(mode)) + REACH_STEPS
    outcomes = sequence(
        greatest(lit(0), draws - unmarked, mode - reach),
        least(draws, marked, mode + reach),
    )

    def log_ratio_to_previous(k: Column, at: Column) -> Column:
        return when(at == 0, 0.0).otherwise(
            log((marked - k + 1) / k * (draws - k + 1) / (unmarked - draws + k))
        )

    def scaled(logs: Column) -> Column:
        return let(
            array_max(logs),
            lambda peak: transform(logs, lambda value: exp(value - peak)),
        )

    def passed(sums: Column) -> Column:
        return let(
            uniform * array_max(sums),
            lambda point: size(F.filter(sums, lambda below: below < point)),
        )

    weights = let(prefix_sums(transform(outcomes, log_ratio_to_previous)), scaled)
    return outcomes[let(prefix_sums(weights), passed)]
