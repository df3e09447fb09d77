"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

Documents with identical shingle sets are deduplicated first. The rest are bucketed by signature band, and candidate
pairs are verified first on their signatures and then on their full shingle sets. Buckets are neither expanded into
all their pairs nor capped:

1. Every member of a bucket is compared with the member with the lowest id, which links nearly all true duplicates.
2. Documents that still share a bucket with another component are resolved exactly, using a prefix filter on the
   shingles that occur in multiple components. Only cross-component pairs are generated, against a number of pivots
   that grows with each iteration, so components merge long before all their pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from jobloom.llm.batches import (
    Words,
    changes,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    mix_hash64,
    window_hashes,
    slice_batches,
)
from jobloom.llm.columns import pack_rows, text_or_empty, unpack_rows
from jobloom.llm.stars import star_components
from jobloom.llm.steps import StepScratch
from jobloom.operators.frames import with_columns_once, count_by
from jobloom.operators.joins import lookup_join

# Maximum probability that the signature check rejects a pair at the similarity threshold.
SIGNATURE_MISS_PROBABILITY = 1e-9
FIRST_PIVOTS, PIVOT_GROWTH = 8, 32


@dataclass(frozen=True)
class MinHash:
    """Matches sets of lowercased ``shingle_words``-word shingles with Jaccard similarity of at least ``percent``.

    With the default bands, the LSH false negative rate is 1 in 20,000 at 80% similarity and 1 in 2 million at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 25
    rows: int = 5
    seed: int = 0

    def fewest_agreeing(self) -> int:
        """Return the number of matching signature values that a pair at the threshold almost certainly reaches."""
        n, p = self.bands * self.rows, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= SIGNATURE_MISS_PROBABILITY for probability in cdf)

    def sketch(self, texts: DataFrame, with_sets: bool) -> DataFrame:
        """Return ``doc_id, size, set_key, signature``, plus the sorted 64-bit ``shingles`` hashes if ``with_sets``."""

        def sketch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingles, bounds = self._shingle_sets(Words(batch["text"], lower=True))
                signatures = self._minima(shingles, bounds)
                columns = {
                    "doc_id": batch["doc_id"].combine_chunks(),
                    "size": np.diff(bounds),
                    "set_key": [
                        xxh3_128_digest(shingles[start:stop].tobytes())
                        for start, stop in zip(bounds, bounds[1:])
                    ],
                    "signature": to_list_array(
                        np.arange(len(bounds)) * signatures.shape[1],
                        signatures.ravel().view(np.int32),
                    ),
                }
                yield pa.record_batch(
                    columns
                    | (
                        {"shingles": to_list_array(bounds, shingles)}
                        if with_sets
                        else {}
                    )
                )

        schema = "doc_id long, size long, set_key binary, signature array<int>"
        return texts.mapInArrow(
            sketch_batches, f"{schema}, shingles array<long>" if with_sets else schema
        )

    def _shingle_sets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their offsets.

        Texts are zero-padded, so a text shorter than a shingle yields one shingle containing all its words.
        """
        starts = words.bounds + np.arange(len(words.bounds)) * self.shingle_words
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        shingles = window_hashes(padded, self.shingle_words)[
            concat_ranges(starts[:-1], counts)
        ].view(np.int64)
        bounds = counts_to_offsets(counts)
        for start, stop in zip(bounds, bounds[1:]):
            shingles[start:stop].sort()
        is_distinct = changes(shingles)
        is_distinct[bounds[:-1][counts > 0]] = True
        return shingles[is_distinct], counts_to_offsets(is_distinct)[bounds]

    def _minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature. Odd multipliers make the multiply-add hashes permutations."""
        n = self.bands * self.rows
        coefficients = mix_hash64(
            np.arange(1, 2 * n + 1, dtype=np.uint64) + np.uint64(self.seed << 32)
        ).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(bounds))
        values = shingles.astype(np.uint32)
        starts = bounds[non_empty]
        hashed = np.empty_like(values)
        signatures = np.zeros((len(bounds) - 1, n), np.uint32)
        for column, (multiplier, addend) in enumerate(coefficients.reshape(n, 2)):
            np.multiply(values, multiplier | 1, out=hashed)
            hashed += addend
            signatures[non_empty, column] = np.minimum.reduceat(hashed, starts)
        return signatures


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the lowest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.
    Null texts and texts without words have no shingles and are never matched. Rows with a null id are never matched
    and always kept. Rows that share an id count as one document, compared by its lexicographically smallest text.
    Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    with StepScratch(docs.sparkSession) as steps:
        sketches = steps.keep(minhash.sketch(texts, with_sets=False))
        is_linkable = col("doc_id").isNotNull() & (col("size") > 0)
        sets = steps.keep(_deduplicate_sets(sketches.filter(is_linkable), minhash))
        members = steps.keep(_find_shared_buckets(sets, steps))
        candidate_texts = texts.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        candidates = candidate_texts.groupBy("doc_id").agg(F.min("text").alias("text"))
        components = _CandidateComponents(
            steps.keep(minhash.sketch(candidates, with_sets=True)), minhash, steps
        )

        non_pivots = members.filter(col("doc_id") != col("pivot"))
        components.link(non_pivots.select("pivot", "doc_id"))
        components.settle(
            _filter_mixed_buckets(components.label(non_pivots), steps)
            .select("doc_id", "component")
            .distinct()
        )

        set_labels = components.label(sets).select("set_key", "component")
        linked = sketches.filter(is_linkable).join(set_labels, "set_key")
        labelled = linked.unionByName(
            sketches.filter(~is_linkable).withColumn("component", col("doc_id"))
        )
        result = labelled.select(
            "doc_id", "size", "component", col("doc_id").eqNullSafe(col("component"))
        )
        return StepScratch(docs.sparkSession).keep(
            result.toDF("doc_id", "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, plus every row with a null id."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, minhash).filter(~col("kept")).select("doc_id")
    )
    docs_with_id = pack_rows(docs, col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    deduplicated = (
        docs_with_id.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("copy", row_number)
        .filter(col("copy") == 1)
    )
    return unpack_rows(deduplicated).union(docs.filter(col("doc_id").isNull()))


def _deduplicate_sets(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``set_key, doc_id, buckets`` for each distinct shingle set, keeping its lowest doc id."""
    bands = [
        F.slice("signature", band * minhash.rows + 1, minhash.rows)
        for band in range(minhash.bands)
    ]
    buckets = array(
        *[xxhash64(lit(band_index), band) for band_index, band in enumerate(bands)]
    )
    banded = sketches.select("set_key", "doc_id", buckets.alias("buckets"))
    return banded.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    )


def _find_shared_buckets(sets: DataFrame, steps: StepScratch) -> DataFrame:
    """Return ``bucket, doc_id, pivot`` for buckets with multiple members. The pivot is the bucket's lowest doc id."""
    entries = sets.select("doc_id", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("members")
    )
    return entries.join(steps.keep(buckets.filter(col("members") > 1)), "bucket").drop(
        "members"
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _filter_mixed_buckets(members: DataFrame, steps: StepScratch) -> DataFrame:
    bucket_flags = members.groupBy("bucket").agg(_has_multiple_components())
    return members.join(steps.keep(bucket_flags.filter("mixed")), "bucket", "left_semi")


class _CandidateComponents:
    """Tracks the connected components of ``candidates`` formed by the matches verified so far."""

    def __init__(self, candidates: DataFrame, minhash: MinHash, steps: StepScratch):
        self._candidates = candidates
        self._method = minhash
        self._steps = steps
        self._labels = candidates.select(
            "doc_id", col("doc_id").alias("component")
        ).limit(0)

    def label(self, rows: DataFrame) -> DataFrame:
        labelled = rows.drop("component").join(self._labels, "doc_id", "left")
        return labelled.withColumn("component", coalesce("component", "doc_id"))

    def link(self, pairs: DataFrame) -> None:
        """Merge the components of pairs that pass the signature check and then the exact Jaccard check."""
        with_signatures = self._with_both(pairs.toDF("a", "b").distinct(), "signature")
        matching_values = F.filter(
            "signature_a", lambda value, i: value == col("signature_b")[i]
        )
        likely_pairs = with_columns_once(
            with_signatures, agreeing=F.size(matching_values)
        ).filter(col("agreeing") >= self._method.fewest_agreeing())
        with_shingles = self._with_both(likely_pairs.select("a", "b"), "shingles")
        with_overlap = with_columns_once(
            with_shingles,
            common=F.size(array_intersect("shingles_a", "shingles_b")).cast("long"),
            both=F.size("shingles_a").cast("long") + F.size("shingles_b"),
        )
        is_similar = 100 * col("common") >= self._method.percent * (
            col("both") - col("common")
        )
        edges = self._steps.keep(with_overlap.filter(is_similar).select("a", "b"))
        if not edges.isEmpty():
            self._labels = star_components(edges.union(self._labels), self._steps).toDF(
                "doc_id", "component"
            )

    def settle(self, unresolved: DataFrame) -> None:
        """Find all remaining cross-component matches among ``unresolved`` and merge their components."""
        members = self._steps.keep(self._prefixes(self._steps.keep(unresolved)))
        target_pivots = FIRST_PIVOTS
        sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
        while True:
            bucket_stats = members.groupBy("bucket").agg(
                _has_multiple_components(),
                count_if("host").alias("hosts"),
                min_by("component", sample_key).alias("main"),
            )
            buckets = self._steps.keep(
                bucket_stats.filter(col("mixed") & (col("hosts") > 0))
            )
            max_eligible = buckets.agg(F.max("hosts")).first()[0]
            if max_eligible is None:
                return
            is_pivot = (
                col("host") & (sample_key * col("hosts") < target_pivots)
            ).alias("pivot")
            members = self._steps.keep(
                lookup_join(members, buckets, "bucket").select(
                    *members.columns, "main", is_pivot
                )
            )
            self.link(self._across_groups(members))
            if max_eligible <= target_pivots:
                return
            members = self.label(
                members.withColumn("host", col("host") & ~col("pivot")).drop(
                    "main", "pivot"
                )
            )
            target_pivots *= PIVOT_GROWTH

    def _with_both(self, pairs: DataFrame, column: str) -> DataFrame:
        for side in ("b", "a"):
            pairs = pairs.join(
                self._candidates.select("doc_id", column).toDF(
                    side, f"{column}_{side}"
                ),
                side,
            )
        return pairs

    def _prefixes(self, unresolved: DataFrame) -> DataFrame:
        """Build the prefix-filter index for cross-component pairs: ``bucket, doc_id, component, size, room, host``.

        A bucket represents all shingles that occur in the same set of documents. With buckets ordered rarest first,
        ``room`` counts a document's shingles from this bucket onward, an upper bound on its overlap with any document
        it first collides with here. ``host`` marks rows with enough ``room`` to be eligible as a pivot, which the
        smaller set of a similar pair always has.
        """
        sketches = self._candidates.join(unresolved, "doc_id")
        postings = self._steps.keep(
            sketches.select(
                "doc_id", "component", "size", explode("shingles").alias("shingle")
            )
        )
        shingle_stats = postings.groupBy("shingle").agg(
            _has_multiple_components(),
            count("*").alias("holders"),
            bit_xor(xxhash64("doc_id")).alias("bucket"),
        )
        shared_postings = postings.join(
            self._steps.keep(shingle_stats.filter("mixed")), "shingle"
        )
        bucket_counts = count_by(
            shared_postings,
            "doc_id",
            "component",
            "size",
            "holders",
            "bucket",
            name="shingles",
        )
        most_frequent_first = Window.partitionBy("doc_id").orderBy(
            desc("holders"), "bucket"
        )
        percent = self._method.percent
        size = col("size")
        max_overlap = col("room")
        with_max_overlap = bucket_counts.withColumn(
            "room", F.sum("shingles").over(most_frequent_first)
        )
        prefixes = with_max_overlap.filter(100 * max_overlap >= percent * size)
        is_pivot_eligible = (100 + percent) * max_overlap >= 2 * percent * size
        return prefixes.select(
            "bucket",
            "doc_id",
            "component",
            size,
            max_overlap,
            is_pivot_eligible.alias("host"),
        )

    def _across_groups(self, members: DataFrame) -> DataFrame:
        """Pair pivots with bucket members from other components. The join key excludes pairs within a bucket's
        ``main`` component, which is most likely its largest.
        """
        in_main = col("component") == col("main")
        pivots = members.filter("pivot").withColumn("side", in_main)
        probes = members.withColumn(
            "side", explode(when(in_main, lit([False])).otherwise(lit([False, True])))
        )
        doc_info = struct("doc_id", "component", "size", "room")
        pairs = pivots.select("bucket", "side", doc_info.alias("a")).join(
            probes.select("bucket", "side", doc_info.alias("b")), ["bucket", "side"]
        )
        percent = self._method.percent
        can_match = (100 + percent) * least("a.room", "b.room") >= percent * (
            col("a.size") + col("b.size")
        )
        pivot_is_smaller = struct("a.size", "a.doc_id") < struct("b.size", "b.doc_id")
        is_cross_component = col("a.component") != col("b.component")
        return pairs.filter(is_cross_component & can_match & pivot_is_smaller).select(
            "a.doc_id", "b.doc_id"
        )
