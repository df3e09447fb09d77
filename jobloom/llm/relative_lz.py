"""Substring deduplication by relative Lempel-Ziv parsing against all earlier documents.

The corpus is too large to use as a single reference, so it is partitioned into reference blocks such that identical
word windows always land in the same block. A window's *anchor* is its minimizer, the minimum hash of its shorter
n-grams, and consecutive windows with the same anchor form a *segment*.

1. Count anchors per shard. A segment with a globally unique anchor cannot match anything and is not shuffled.
2. Shuffle the remaining segments, as text, to their anchor's block, and factorize each greedily against the indexed
   segments of earlier documents.
3. Shuffle the factors back to their shards and merge them into the spans to remove.

Hashes are only used for partitioning and indexing; factors are verified by comparing words. Each shard deduplicates
its segments before the shuffle and factorizes the duplicates against the first occurrence. A skewed anchor, one with
very many distinct segments, is split into individual windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, explode

from jobloom.llm.batches import (
    Words,
    to_binary_array,
    changes,
    first_occurrence_indices,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    mix_hash64,
    window_hashes,
    slice_batches,
)
from jobloom.llm.shards import Shards, sort_shard
from jobloom.llm.steps import StepScratch

SHARD_BYTES = 2 << 20
MAX_SEGMENT_LENGTH = 32

_FACTOR_COLUMNS = ["doc_id", "start", "length", "source_id", "source_start"]
_FACTOR_SCHEMA = ", ".join(f"{name} long" for name in _FACTOR_COLUMNS)
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, skew_threshold: int = 10_000
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, the remaining ``text`` with its formatting preserved, the original
    ``n_words``, ``n_removed`` and the removed ``spans`` as word positions, end exclusive. Windows are matched against
    the original input. Null text becomes an empty string. Rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Other columns are ignored. Anchors with more than
    ``skew_threshold`` segments are split, which does not affect the result.
    """
    shards = Shards(docs, SHARD_BYTES)
    factors = _compute_factors(shards, docs, window, skew_threshold)
    sharded_factors = factors.select(
        "doc_id", "start", "length", shards.shard_of(col("doc_id")).alias("shard")
    )
    return shards.apply_with(sharded_factors, _remove_spans, _RESULT_SCHEMA)


def find_factors(
    docs: DataFrame, window: int = 50, skew_threshold: int = 10_000
) -> DataFrame:
    """Return factors that cover exactly the duplicated words and may overlap.

    The output columns are ``doc_id, start, length, source_id, source_start``.
    """
    return _compute_factors(Shards(docs, SHARD_BYTES), docs, window, skew_threshold)


def _compute_factors(
    shards: Shards, docs: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    def count_anchors(shard: pa.Table) -> pa.Table:
        anchors, counts = np.unique(
            _Segments(shard, window).anchors, return_counts=True
        )
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(anchors)),
                "anchor": anchors,
                "count": counts,
            }
        )

    def emit_segments(shard: pa.Table, shared: pa.Table) -> pa.Table:
        return _Segments(shard, window).to_send(shared)

    with StepScratch(docs.sparkSession) as scratch:
        counts = shards.apply(count_anchors, "shard long, anchor long, count long")
        totals = counts.withColumn(
            "count", F.sum("count").over(Window.partitionBy("anchor"))
        ).filter("count > 1")
        shared = scratch.keep(
            totals.select(
                "shard", "anchor", (col("count") > skew_threshold).alias("crowded")
            )
        )
        schema_with_repeats = f"{_FACTOR_SCHEMA}, repeats array<int>"
        segments = shards.apply_with(
            shared, emit_segments, f"block long, text binary, {schema_with_repeats}"
        )
        blocks = segments.repartition("block").sortWithinPartitions(
            "block", "doc_id", "start"
        )
        factors = blocks.mapInArrow(
            partial(_parse_blocks, window=window), schema_with_repeats
        )
        exploded = factors.withColumn("shift", explode(array_prepend("repeats", 0)))
        shifted = exploded.withColumn("start", col("start") + col("shift"))
        return StepScratch(docs.sparkSession).keep(shifted.select(*_FACTOR_COLUMNS))


class _ShardWords:
    """A shard tokenized into words. Word positions continue across rows with the same id."""

    def __init__(self, shard: pa.Table):
        self.rows = sort_shard(shard)
        self.words = Words(self.rows["text"])
        self.ids = self.rows["doc_id"].drop_null().to_numpy()

    def first_word(self, doc_ids: np.ndarray) -> np.ndarray:
        return self.words.bounds[np.searchsorted(self.ids, doc_ids)]


class _Segments(_ShardWords):
    """The segments of a shard, each with a starting word index, a window count and an anchor."""

    def __init__(self, shard: pa.Table, window: int):
        super().__init__(shard)
        self._window, self._hashes = window, self.words.hashes()
        ngram_size = (window + 1) // 2
        min_hashes = window_hashes(self._hashes, ngram_size).view(np.int64)
        for _ in range(window - ngram_size):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        window_counts = np.maximum(self.words.counts[: len(self.ids)] - window + 1, 0)
        windows = concat_ranges(self.words.bounds[: len(self.ids)], window_counts)
        runs = np.flatnonzero(
            changes(
                min_hashes[windows],
                np.repeat(np.arange(len(window_counts)), window_counts),
            )
        )
        first_idx = np.flatnonzero(
            concat_ranges(0, np.diff(runs, append=len(windows))) % MAX_SEGMENT_LENGTH
            == 0
        )
        self._starts = windows[first_idx]
        self._windows = np.diff(first_idx, append=len(windows))
        self.anchors = min_hashes[self._starts]

    def to_send(self, shared: pa.Table) -> pa.Table:
        """Return the segments with shared anchors, deduplicated by text.

        The first occurrence lists the relative word offsets of duplicates within its document in ``repeats``.
        Duplicates in later documents are emitted as resolved factors.
        """
        is_shared = pc.is_in(self.anchors, shared["anchor"]).to_numpy(
            zero_copy_only=False
        )
        is_skewed = np.isin(
            self.anchors, shared["anchor"].filter(shared["crowded"]).to_numpy()
        )
        is_unsplit = is_shared & ~is_skewed
        splits = concat_ranges(self._starts[is_skewed], self._windows[is_skewed])
        split_blocks = (
            window_hashes(self._hashes, self._window).view(np.int64)[splits]
            if len(splits)
            else splits
        )
        starts = np.concatenate([self._starts[is_unsplit], splits])
        lengths = (
            np.concatenate([self._windows[is_unsplit], np.ones_like(splits)])
            + self._window
            - 1
        )
        blocks = np.concatenate([self.anchors[is_unsplit], split_blocks])

        texts = self.words.passages(starts, lengths)
        doc_ids = self.ids[np.searchsorted(self.words.bounds, starts, "right") - 1]
        positions = starts - self.first_word(doc_ids)
        first_idx = first_occurrence_indices(texts)
        is_unresolved = doc_ids[first_idx] == doc_ids
        uniform_blocks = mix_hash64(
            mix_hash64(doc_ids.view(np.uint64)) + positions.view(np.uint64)
        ).view(np.int64)
        is_repeat = is_unresolved & (positions != positions[first_idx])
        repeats = np.flatnonzero(is_repeat)[np.argsort(first_idx[is_repeat])]
        repeat_bounds = counts_to_offsets(
            np.bincount(first_idx[repeats], minlength=len(starts))
        )
        return pa.table(
            {
                "block": np.where(is_unresolved, blocks, uniform_blocks),
                "text": pc.if_else(is_unresolved, texts, b""),
                "doc_id": doc_ids,
                "start": positions,
                "length": lengths,
                "source_id": pa.array(doc_ids[first_idx], mask=is_unresolved),
                "source_start": pa.array(positions[first_idx], mask=is_unresolved),
                "repeats": to_list_array(
                    repeat_bounds,
                    (positions - positions[first_idx])[repeats].astype(np.int32),
                ),
            }
        ).filter(~is_repeat)


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Factorize segments sorted by block and document id.

    A block can span slices, so the distinct segments of each slice's last block are carried over to the next.
    """
    carryover: list[pa.Table] = []
    for chunk in slice_batches(batches):
        is_resolved = chunk["source_id"].is_valid()
        yield from chunk.filter(is_resolved).select(
            [*_FACTOR_COLUMNS, "repeats"]
        ).to_batches()
        segments = pa.concat_tables([*carryover, chunk.filter(pc.invert(is_resolved))])
        yield from _factorize_greedily(
            segments, sum(map(len, carryover)), window
        ).to_batches()
        last_block = segments.filter(pc.equal(segments["block"], chunk["block"][-1]))
        carryover = [
            last_block.take(
                np.unique(first_occurrence_indices(last_block["text"].combine_chunks()))
            )
        ]


def _factorize_greedily(segments: pa.Table, n_skipped: int, window: int) -> pa.Table:
    """Factorize all but the first ``n_skipped`` segments from left to right, vectorized across segments.

    The index gives the first occurrence of the window at each cursor, and the match is extended word by word. Parsing
    resumes at the first window that crosses the factor's end, so duplicates that span two factors are also found.
    """
    words = Words(segments["text"])
    codes = words.codes()
    ids = segments["doc_id"].to_numpy()
    starts = segments["start"].to_numpy()
    row_idx = np.repeat(np.arange(len(ids)), words.counts)
    ends = words.bounds[row_idx + 1]
    windows = concat_ranges(words.bounds[:-1], words.counts - window + 1)
    first_occurrence = np.zeros(len(codes), np.int64)
    first_occurrence[windows] = windows[
        first_occurrence_indices(
            pa.array(
                window_hashes(mix_hash64(codes.astype(np.uint64)), window)[windows]
            )
        )
    ]

    cursors = words.bounds[n_skipped:-1]
    matches = [np.zeros((3, 0), np.int64)]
    while len(cursors):
        sources = first_occurrence[cursors]
        max_lengths = np.minimum(ends[cursors] - cursors, ends[sources] - sources)
        lengths = np.zeros(len(cursors), np.int64)
        active = np.flatnonzero(ids[row_idx[sources]] < ids[row_idx[cursors]])
        while len(active):
            active = active[
                codes[cursors[active] + lengths[active]]
                == codes[sources[active] + lengths[active]]
            ]
            lengths[active] += 1
            active = active[lengths[active] < max_lengths[active]]
        matches.append(np.stack([cursors, sources, lengths])[:, lengths >= window])
        next_cursors = cursors + np.maximum(lengths - window + 1, 1)
        cursors = next_cursors[next_cursors + window <= ends[cursors]]

    pos, src, length = np.concatenate(matches, axis=1)
    shift = starts - words.bounds[:-1]
    columns = (
        ids[row_idx[pos]],
        pos + shift[row_idx[pos]],
        length,
        ids[row_idx[src]],
        src + shift[row_idx[src]],
    )
    return pa.table(list(columns), _FACTOR_COLUMNS).append_column(
        "repeats", segments["repeats"].take(row_idx[pos])
    )


def _remove_spans(shard: pa.Table, factors: pa.Table) -> pa.Table:
    """Merge a shard's factors into spans and remove each span along with its trailing whitespace."""
    shard_words = _ShardWords(shard)
    words, n_rows = shard_words.words, shard.num_rows
    starts = (
        shard_words.first_word(factors["doc_id"].to_numpy())
        + factors["start"].to_numpy()
    )
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate(
        (starts + factors["length"].to_numpy())[order]
    )
    row_idx = np.searchsorted(words.bounds, starts, "right") - 1
    is_span_start = changes(row_idx) | (starts > np.roll(max_ends, 1))
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    row_idx = row_idx[is_span_start]
    span_bounds = np.searchsorted(row_idx, np.arange(n_rows + 1))

    offsets = words.starts[starts]
    n_bytes = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.text_offsets[row_idx + 1],
        )
        - offsets
    )
    remaining = np.delete(words.data, concat_ranges(offsets, n_bytes))
    row_starts = words.bounds[row_idx]
    return pa.table(
        {
            "doc_id": shard_words.rows["doc_id"],
            "text": to_binary_array(
                words.text_offsets - counts_to_offsets(n_bytes)[span_bounds], remaining
            ).view(pa.string()),
            "n_words": words.counts,
            "n_removed": np.diff(counts_to_offsets(ends - starts)[span_bounds]),
            "spans": to_list_array(
                span_bounds,
                pa.StructArray.from_arrays(
                    [starts - row_starts, ends - row_starts], ["start", "end"]
                ),
            ),
        }
    )
