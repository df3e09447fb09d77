"""Mixing sources to target weights, with built-in functions only.

A source's documents lie end to end in a seeded random order, repeated if need be, up to its target, and that line is
cut into blocks of equal length. The splitting tree deals the exact block quotas out to the shards, each shard draws
its disjoint slots through a permutation of the source's blocks, and shuffles its documents locally. Planning moves
only ids and sizes, and no step gathers a source in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from jobloom.llm.columns import WORD, pack_rows, text_or_empty, unpack_rows
from jobloom.llm.hypergeometric import split_quotas
from jobloom.llm.steps import StepScratch
from jobloom.operators.frames import count_by, zero_if_null
from jobloom.operators.joins import null_safe_join

# A source's running total is formed in this many lanes side by side.
LANES = 4096
# A prime above any quota, so that multiplying by it permutes the remainders of every quota.
STRIDE = 2**61 - 1

_DOCUMENT_KEY = ["doc_id", "fingerprint"]


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``share`` times the corpus's words and takes no source more than ``most_epochs`` times."""

    share: float = 1.0
    most_epochs: int = 1
    block_words: int = 8192
    shard_blocks: int = 512
    seed: int = 0


class MixPlan:
    """A plan of which documents go how often into which shard; the same on every run.

    ``weights`` has the columns ``source`` and ``weight``; a source that it lacks, or weighs zero, is left out. Null
    is a source like any other. Documents stay whole, so a source's words miss its target by at most half of one.
    A text without words, null included, is never drawn. Repeated rows all count and are drawn together.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
    ):
        self._docs, self._recipe = docs, recipe
        steps = StepScratch(docs.sparkSession)
        size = regexp_count(text_or_empty(), lit(WORD)).cast("long")
        self._sizes = steps.keep(
            docs.select("doc_id", _fingerprint(), "source", size.alias("size"))
        )
        self.sources = steps.keep(_compute_source_targets(self._sizes, weights, recipe))
        self._draws = steps.keep(
            self._blocks().join(self._drawn_blocks(), ["source_no", "block"])
        )

    def report(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken, source`` for every row; ``taken`` counts words with repeats."""
        drawn = null_safe_join(
            self._sizes,
            count_by(self._draws, *_DOCUMENT_KEY, name="times"),
            _DOCUMENT_KEY,
            "left",
        )
        taken = (col("size") * zero_if_null("times")).alias("taken")
        described = null_safe_join(drawn, self.sources, ["source"])
        return described.select(
            "doc_id", "size", "source_size", "target", taken, "source"
        )

    def documents(self) -> DataFrame:
        """The drawn rows with ``shard`` and ``epoch``, which replace columns of those names, in shuffled order."""
        rows = pack_rows(self._docs, "doc_id", _fingerprint())
        drawn = null_safe_join(
            rows, self._draws.select(*_DOCUMENT_KEY, "shard", "epoch"), _DOCUMENT_KEY
        )
        turn = xxhash64(lit(self._recipe.seed), "epoch", "fingerprint")
        shuffled = drawn.repartition("shard").sortWithinPartitions("shard", turn)
        return unpack_rows(shuffled, shard=col("shard"), epoch=col("epoch"))

    def _blocks(self) -> DataFrame:
        """A document is in the mix, and in a block, once for every epoch in which its middle is."""
        recipe, words = self._recipe, col("words")
        units = (
            self._sizes.filter(col("size") > 0)
            .groupBy("source", *_DOCUMENT_KEY)
            .agg(F.sum("size").alias("words"))
        )
        turn = xxhash64(lit(recipe.seed), "fingerprint")
        units = units.withColumn("lane", pmod(turn, lit(LANES)))
        lanes = units.groupBy("source", "lane").agg(F.sum(words).alias("words"))
        lane_start = (
            F.sum(words).over(Window.partitionBy("source").orderBy("lane")) - words
        )
        lanes = null_safe_join(
            lanes.select("source", "lane", lane_start.alias("lane_start")),
            self.sources,
            ["source"],
        )

        in_lane = Window.partitionBy("source", "lane").orderBy(turn, *_DOCUMENT_KEY)
        placed = null_safe_join(
            units.withColumn("end", F.sum(words).over(in_lane)),
            lanes,
            ["source", "lane"],
        )
        repeated = placed.withColumn(
            "epoch", explode(sequence(lit(0), lit(recipe.most_epochs - 1)))
        )
        middle = (
            col("epoch") * col("source_size")
            + col("lane_start")
            + col("end")
            - words / 2
        )
        block = floor(middle / recipe.block_words).alias("block")
        return repeated.filter(middle < col("target")).select(
            *_DOCUMENT_KEY, "epoch", "source_no", block
        )

    def _drawn_blocks(self) -> DataFrame:
        """``source_no, block, shard`` for every block of every quota."""
        total = self.sources.agg(F.sum("quota")).first()[0] or 0
        by_number = sort_array(collect_list(struct("source_no", "quota")))
        shards = max(1, math.ceil(total / self._recipe.shard_blocks))
        dealt = split_quotas(
            self.sources.agg(by_number["quota"].alias("counts")),
            total,
            shards,
            self._recipe.seed,
        )
        slot = explode(sequence("first", col("first") + col("count") - 1))
        slots = (
            dealt.filter(col("count") > 0)
            .join(self.sources, "source_no")
            .withColumn("slot", slot)
        )
        shifted = col("slot").cast("decimal(18, 0)") * STRIDE + F.hash(
            lit(self._recipe.seed), "source_no"
        )
        return slots.select(
            "source_no",
            pmod(shifted, col("quota")).cast("long").alias("block"),
            "shard",
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source, weight``: the sources by code point, null last, take the weights of ``cycle`` in turn."""
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(cycle))[place % len(cycle)])
    )


def _fingerprint() -> Column:
    """Tells apart rows that share an id or have none."""
    return xxhash64("doc_id", isnull("source"), "source", text_or_empty()).alias(
        "fingerprint"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """One row per source, with its ``target`` in words and its ``quota`` of blocks.

    Resharing the excess of capped sources until none is left ends at one level of words per unit of weight. Each
    guess of how many sources are capped, in the order in which they fill up, gives a level; the highest is right.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(
        totals, weights.select("source", "weight"), ["source"], "left"
    )
    weight = zero_if_null("weight").cast("double")
    cap = col("source_size") * float(recipe.most_epochs)
    filling = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = recipe.share * F.sum("source_size").over(everything) - (
        F.sum(cap).over(filling) - cap
    )
    weight_left = F.sum(weight).over(everything) - F.sum(weight).over(filling) + weight
    guessed = sources.withColumn("level", when(weight > 0, words_left / weight_left))
    target = least(cap, zero_if_null(F.max("level").over(everything)) * weight)
    return guessed.select(
        "source",
        (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1).alias(
            "source_no"
        ),
        "source_size",
        target.alias("target"),
        ceil(target / recipe.block_words).alias("quota"),
    )
