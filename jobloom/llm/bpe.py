"""Byte-level byte-pair encoding (BPE) and decoding with Spark's higher-order functions.

``aggregate`` applies the merges to a word's bytes in rank order, looking ranks up in a constant map. Each task
deduplicates the words in a batch of texts before encoding them. The words found in the most batches, up to a fixed
limit, are encoded once for the whole corpus and broadcast; the rest are encoded per batch. Each document's token ids
are then assembled from the encoded words. Texts are never shuffled, so there is no shuffle skew and a failed task
can simply be retried.

Merging is quadratic in word length. Rare words of hundreds of bytes, such as gene sequences, are therefore
pre-split at boundaries that no merge crosses, which does not affect the token ids.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    map_from_entries,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    when,
)

from jobloom.llm.batches import to_list_array, slice_batches, text_bytes
from jobloom.llm.columns import text_or_empty
from jobloom.llm.fragments import SPLIT_PATTERN, Fragments
from jobloom.llm.steps import StepScratch
from jobloom.operators.frames import nested_literal, count_by, scalar_aggregate

# Each batch is packed into one row. Token ids take about 10x the size of their text in Spark, so they are
# assembled in slices.
BATCH_BYTES = 10 << 20
SLICES_PER_BATCH = 16
BATCHES_PER_COUNT = 2
FRAGMENT_BATCH_SIZE = 1 << 15
MAX_WHOLE_WORD_LENGTH = 256
# The broadcast words and their ids take at most 90 MB, and about 15 MB for prose.
MOST_SHARED_WORDS = 1 << 19
LONGEST_SHARED_WORD = 32
RANKS_PER_BUCKET = 3

# A *packed pair* stores two adjacent tokens in one long. From high to low bits: merge rank, left id, right id.
ID_BITS = 20
NO_ID = (1 << ID_BITS) - 1
NO_MERGE = NO_ID << 2 * ID_BITS

# Sentinel for positions beyond either end of a word; one greater than the largest signed byte.
WORD_END = 128

# Fast path: most fragments match this, and the split pattern would leave them intact.
PLAIN_WORD = r"\A ?([A-Za-z]+|[0-9]+)\z"

_BATCH_SCHEMA = "words array<array<byte>>, shared array<array<int>>, docs array<struct<doc_id: long, words: array<int>>>"
_RANK_MAP = pa.list_(pa.map_(pa.int64(), pa.int64()))


class BytePairEncoding:
    """A BPE tokenizer in which a token's id is its merge rank; the lowest-ranked adjacent pair merges first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= NO_ID
        ):
            raise ValueError(
                f"a byte-level vocabulary needs a token for each of the 256 bytes, and ids below {NO_ID}"
            )
        self._ranks = dict(ranks)
        # A token is always formed from the same two pieces, so merging its own bytes recovers its merge rule.
        self._merges, self._only_whole = {}, {}
        for token, rank in ranks.items():
            pieces = _merge_pieces(token, ranks, fewest=2)
            if len(pieces) == 2:
                self._merges[ranks[pieces[0]] << ID_BITS | ranks[pieces[1]]] = rank
            elif len(pieces) > 2:
                self._only_whole[token] = rank
        self._n_buckets = len(self._merges) // RANKS_PER_BUCKET | 1

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoding:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = [
            line.split() for line in Path(path).read_bytes().splitlines() if line
        ]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(
        self,
        docs: DataFrame,
        max_shared_words: int = MOST_SHARED_WORDS,
        slab_bytes: int = BATCH_BYTES,
    ) -> DataFrame:
        """Return ``doc_id, ids`` for every row, including duplicates and null doc ids. Other columns are ignored.

        Null or empty text produces no tokens, and there are no special tokens. Lowering ``max_shared_words`` or the
        batch size ``slab_bytes`` saves memory at the cost of time; neither affects the output.
        """
        texts = docs.select(col("doc_id").cast("long"), text_or_empty())
        tables = self._tables_outside_the_plan(docs.sparkSession)
        shared = docs.sparkSession.sparkContext.broadcast(
            self._shared_words(texts, tables, max_shared_words, slab_bytes)
        )
        batches = texts.mapInArrow(
            partial(_pack_batches, ranks=self._ranks, shared=shared, size=slab_bytes),
            _BATCH_SCHEMA,
        )
        local_ids = transform(
            "words",
            lambda word: self._ids_of(word, col("first_cells"), col("rank_map")),
        )
        encoded = batches.withColumns(tables).select(
            concat(local_ids, "shared").alias("encoded"), "docs"
        )

        def assemble_doc(doc: Column) -> Column:
            ids = flatten(
                transform(doc["words"], lambda word_index: col("encoded")[word_index])
            )
            return struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

        slice_size = ceil(F.size("docs") / SLICES_PER_BATCH).cast("int")
        slices = transform(
            sequence(lit(1), F.size("docs"), slice_size),
            lambda i: F.slice("docs", i, slice_size),
        )
        sliced = encoded.select("encoded", explode(slices).alias("portion"))
        return sliced.select(inline(transform("portion", assemble_doc)))

    def encode_word(self, word: Column) -> Column:
        """Encode one word, given as an array of bytes. A word in the vocabulary encodes to that single token.

        Unlike :meth:`encode`, this embeds the vocabulary as literals, which adds megabytes to the query plan.
        """
        byte_pairs, buckets = self._tables()
        rank_map = nested_literal(buckets, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )
        return self._ids_of(word, nested_literal(byte_pairs, "array<long>"), rank_map)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null input returns null, and out-of-vocabulary ids are skipped."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return _concat_pieces(
            ids,
            [
                tokens_by_id.get(token_id, b"")
                for token_id in range(max(tokens_by_id) + 1)
            ],
        )

    def packed(self, ids: Column | str) -> Column:
        """Serialize token ids as little-endian unsigned 32-bit integers."""
        return _concat_pieces(
            ids,
            [
                token_id.to_bytes(4, "little")
                for token_id in range(max(self._ranks.values()) + 1)
            ],
        )

    def _tables(self) -> tuple[list[int], list[dict[int, int]]]:
        """Build the packed-pair lookups: a table of all signed byte pairs and a rank map of mergeable id pairs."""
        byte_ids = [self._ranks[bytes([byte])] for byte in range(256)]
        by_signed_byte = [*byte_ids[128:], *byte_ids[:128], NO_ID]
        pairs = (
            left << ID_BITS | right
            for left in by_signed_byte
            for right in by_signed_byte
        )
        # Spark map lookups are linear scans, so bucket the rank map into an array of small maps.
        buckets = [{} for _ in range(self._n_buckets)]
        for pair, rank in self._merges.items():
            buckets[pair % self._n_buckets][pair] = rank << 2 * ID_BITS | pair
        return [
            self._merges.get(pair, NO_ID) << 2 * ID_BITS | pair for pair in pairs
        ], buckets

    def _tables_outside_the_plan(self, spark: SparkSession) -> dict[str, Column]:
        """Return the lookup tables as scalar subqueries, which higher-order functions accept only as named columns.

        This avoids literals, which Spark prints in full in every plan description that the session then retains.
        """
        byte_pairs, buckets = self._tables()
        rows = {
            "first_cells": pa.array([byte_pairs]),
            "rank_map": pa.array([buckets], _RANK_MAP),
        }
        return {
            name: spark.createDataFrame(pa.table({name: row})).scalar()
            for name, row in rows.items()
        }

    def _ids_of(self, word: Column, byte_pairs: Column, rank_map: Column) -> Column:
        """Encode a word. Each table is referenced once, so Spark reads it in place instead of copying it per row."""
        merged_ids = _bind_once(
            rank_map,
            lambda ranks: _apply_merges(
                word, byte_pairs, lambda pair: ranks[pair % self._n_buckets][pair]
            ),
        )
        if not self._only_whole:
            return merged_ids
        entries = [
            {"bytes": np.frombuffer(token, np.int8).tolist(), "ids": [rank]}
            for token, rank in self._only_whole.items()
        ]
        whole_word_ids = map_from_entries(
            nested_literal(
                entries, "array<struct<bytes: array<byte>, ids: array<int>>>"
            )
        )
        return coalesce(whole_word_ids[word], merged_ids)

    def _shared_words(
        self,
        texts: DataFrame,
        tables: dict[str, Column],
        max_words: int,
        slab_bytes: int,
    ) -> pa.Table:
        """Return ``word, ids`` for up to ``max_words`` words that occur in the most batches."""

        def extract_distinct_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, BATCHES_PER_COUNT * slab_bytes):
                yield pa.record_batch({"word": Fragments(batch).distinct})

        short_words = texts.mapInArrow(extract_distinct_words, "word binary").filter(
            length("word") <= LONGEST_SHARED_WORD
        )
        with StepScratch(texts.sparkSession) as steps:
            counts = steps.keep(
                count_by(short_words, "word", name="slabs").filter(col("slabs") > 1)
            )
            cumulative_words = F.sum("words").over(Window.orderBy(desc("slabs")))
            histogram = count_by(counts, "slabs", name="words").withColumn(
                "as_frequent", cumulative_words
            )
            top_words = counts.filter(
                col("slabs")
                >= scalar_aggregate(
                    histogram.filter(col("as_frequent") <= max_words), F.min("slabs")
                )
            )
            chars = split(F.decode("word", "ISO-8859-1"), "")
            signed_bytes = transform(
                chars, lambda char: (F.ascii(char).bitwiseXOR(128) - 128).cast("byte")
            )
            repartitioned = steps.keep(
                top_words.repartition(
                    texts.sparkSession.sparkContext.defaultParallelism
                )
            )
            ids = self._ids_of(signed_bytes, col("first_cells"), col("rank_map"))
            return (
                repartitioned.withColumns(tables)
                .select("word", ids.alias("ids"))
                .toArrow()
                .combine_chunks()
            )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Like ``let``, but aggregates over an empty array to avoid wrapping the value or copying the result."""
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: body(bound))


def _apply_merges(
    word: Column, byte_pairs: Column, lookup_merge: Callable[[Column], Column]
) -> Column:
    """Return the token ids after all merges. ``lookup_merge`` returns a packed pair, or null if the ids do not merge.

    The accumulator holds a packed pair for every two adjacent tokens and for both word boundaries. Each step removes
    the lowest-ranked pair (leftmost on ties) and writes the merged id into the pairs on either side.
    """

    def add_rank(pair: Column) -> Column:
        return coalesce(lookup_merge(pair), pair.bitwiseOR(NO_MERGE))

    def merge_at(pairs: Column, best_pair: Column, index: Column) -> Column:
        merged_id = shiftright(best_pair, 2 * ID_BITS)
        left_pair = pairs[index - 1].bitwiseAND(NO_ID << ID_BITS).bitwiseOR(merged_id)
        right_pair = shiftleft(merged_id, ID_BITS).bitwiseOR(
            pairs[index + 1].bitwiseAND(NO_ID)
        )
        updated = array(
            _bind_once(left_pair, add_rank), _bind_once(right_pair, add_rank)
        )
        return flatten(
            array(
                F.slice(pairs, 1, index - 1),
                updated,
                F.slice(pairs, index + 3, F.size(pairs)),
            )
        )

    def merge_step(pairs: Column, _: Column) -> Column:
        def try_merge(best_pair: Column) -> Column:
            index = (array_position(pairs, best_pair) - 1).cast("int")
            return when(
                best_pair < NO_MERGE,
                _bind_once(index, partial(merge_at, pairs, best_pair)),
            ).otherwise(pairs)

        return _bind_once(array_min(pairs), try_merge)

    def extract_ids(pairs: Column) -> Column:
        return transform(
            F.slice(pairs, 1, F.size(pairs) - 1),
            lambda pair: pair.bitwiseAND(NO_ID).cast("int"),
        )

    def encode_bytes(word_bytes: Column) -> Column:
        def get_initial_pair(i: Column) -> Column:
            left, right = (
                coalesce(get(word_bytes, pos).cast("int"), lit(WORD_END))
                for pos in (i - 1, i)
            )
            return byte_pairs[(left + 128) * 257 + right + 128]

        return aggregate(
            word_bytes,
            transform(sequence(lit(0), F.size(word_bytes)), get_initial_pair),
            merge_step,
            extract_ids,
        )

    return _bind_once(word, encode_bytes)


def _concat_pieces(ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Look up each id in ``pieces`` and concatenate the bytes.

    Casts between binary and string preserve the bytes, so ``array_join`` can concatenate them in one pass.
    The lookup uses binary because ``transform`` would copy every string.
    """
    table = nested_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    return array_join(
        transform(ids, lambda token_id: get(table, token_id)).cast("array<string>"), ""
    ).cast("binary")


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    ranks: Mapping[bytes, int],
    shared: Broadcast,
    size: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch: distinct local words, token ids of broadcast words, and docs as indices into both."""
    find_words = regex.compile(SPLIT_PATTERN).findall

    def pretokenize(text: str) -> list[str] | list[bytes]:
        if len(text) <= MAX_WHOLE_WORD_LENGTH:
            return find_words(text)
        words = map(str.encode, find_words(text))
        return [
            piece
            for word in words
            for piece in ([word] if word in ranks else _merge_pieces(word, ranks))
        ]

    for batch in slice_batches(batches, size):
        fragments = Fragments(batch)
        distinct = fragments.distinct.cast(pa.string())
        is_plain = pc.match_substring_regex(distinct, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = fragments.distinct.filter(is_plain)
        texts = distinct.filter(~is_plain)
        matches = [to_list_array(np.arange(len(plain) + 1), plain)]
        for start in range(0, len(texts) + 1, FRAGMENT_BATCH_SIZE):
            chunk = texts.slice(start, FRAGMENT_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            )
            matches.append(
                pa.array([pretokenize(text) for text in chunk], pa.list_(pa.binary()))
            )
        original_order = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        fragment_words = pa.concat_arrays(matches).take(original_order)
        words = fragment_words.values.dictionary_encode()
        shared_matches = pc.index_in(shared.value["word"], words.dictionary)
        shared_indices = shared_matches.drop_null().to_numpy()
        local_indices = np.delete(np.arange(len(words.dictionary)), shared_indices)
        index_map = np.argsort(np.concatenate([local_indices, shared_indices])).astype(
            np.int32
        )
        doc_slices = fragments.spell(
            to_list_array(fragment_words.offsets.to_numpy(), index_map[words.indices])
        )
        docs = [
            pa.StructArray.from_arrays(arrays, ["doc_id", "words"])
            for arrays in doc_slices
        ]
        data, offsets = text_bytes(
            pa.chunked_array([words.dictionary.take(local_indices)])
        )
        columns = {
            "words": to_list_array(offsets, data.view(np.int8)),
            "shared": shared.value["ids"]
            .filter(shared_matches.is_valid())
            .combine_chunks(),
            "docs": pa.concat_arrays(docs),
        }
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {name: _to_single_row_list(column) for name, column in columns.items()}
        )


def _merge_pieces(
    word: bytes, ranks: Mapping[bytes, int], fewest: int = 1
) -> list[bytes]:
    """Apply BPE merges with a heap in O(n log n) until none applies or ``fewest`` pieces remain."""
    next_start = {pos: pos + 1 for pos in range(len(word))}
    prev_start = list(range(-1, len(word)))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if (stop := next_start.get(next_start.get(start))) and word[
            start:stop
        ] in ranks:
            heapq.heappush(heap, (ranks[word[start:stop]], start, stop))

    for pos in range(len(word)):
        push_candidate(pos)
    while heap and len(next_start) > fewest:
        _, start, stop = heapq.heappop(heap)
        if next_start.get(next_start.get(start)) == stop:
            next_start[start], prev_start[stop] = (
                next_start.pop(next_start[start]),
                start,
            )
            push_candidate(prev_start[start])
            push_candidate(start)
    return [word[start:stop] for start, stop in next_start.items()]


def _to_single_row_list(values: pa.Array) -> pa.ListArray:
    return to_list_array(np.array([0, len(values)]), values)
