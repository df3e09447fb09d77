"""Storage of a tokenized corpus as wavelet-matrix shards that support reading, counting and searching.

A shard is a single-row, Zstandard-compressed Parquet file holding the ``planes`` of its wavelet matrix and the ids and
lengths of its documents. Spark writes the files, so any storage backend works and task retries leave no orphan files.
Shard ids increase in document order, with the writing task's partition id in the high bits.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from tokenizers import Tokenizer

from jobloom.llm.batches import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    slice_batches,
)
from jobloom.llm.columns import text_or_empty
from jobloom.llm.fragments import Fragments
from jobloom.llm.shards import estimate_num_partitions
from jobloom.llm.wavelet import WaveletMatrix
from jobloom.operators.joins import lookup_join

SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, planes binary"
)
TASK_SHIFT = 32

# Each distinct fragment is encoded once per batch of this size.
BATCH_BYTES = 48 << 20
FRAGMENTS_PER_CALL = 256


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_shard: int = 1 << 21,
) -> TokenShards:
    """Tokenize ``text``, append ``end_id`` to each document and write shards to a new ``folder`` in ``doc_id`` order.

    Null or empty text is encoded as just ``end_id``, and special token strings are treated as ordinary text. Every
    row is written, with null ids first and duplicate ids ordered by text. Other columns are ignored. A shard holds
    whole documents and is flushed once it reaches ``tokens_per_shard`` tokens. Empty input produces no shards.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json.value)
        shard_id, buffer = TaskContext.get().partitionId() << TASK_SHIFT, []
        for table in slice_batches(batches, BATCH_BYTES):
            for encoded in encoder.encode(table):
                buffer.append(encoded)
                if (
                    sum(len(tokens) + len(tokens.values) for _, tokens in buffer)
                    >= tokens_per_shard
                ):
                    yield _build_shard(shard_id, buffer, end_id)
                    shard_id, buffer = shard_id + 1, []
        if buffer:
            yield _build_shard(shard_id, buffer, end_id)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    n_partitions = estimate_num_partitions(texts, BATCH_BYTES * 3 // 4)
    sorted_docs = texts.repartitionByRange(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_docs.mapInArrow(encode_partition, SHARD_SCHEMA).write.option(
        "maxRecordsPerFile", 1
    ).parquet(folder, compression="zstd")
    return TokenShards(spark, folder)


class TokenShards:
    """Reader for a folder of token shards. Each method is a single scan in which a task holds one shard at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id, shard, offset, n_tokens, ids``, with ``ids`` packed as little-endian uint32 values."""

        def unpack(
            shard_id: int, matrix: WaveletMatrix, doc_ids: pa.Array, offsets: np.ndarray
        ) -> dict:
            return {
                "doc_id": doc_ids,
                "shard": np.full(len(doc_ids), shard_id),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(4 * offsets, matrix.unpack().astype("<u4")),
            }

        return self._scan(
            unpack, "doc_id long, shard long, offset long, n_tokens long, ids binary"
        )

    def count(self, token: int) -> int:
        """Count the occurrences of ``token`` using two rank queries per bit plane."""
        counts = self._scan(
            lambda _, matrix, *__: {"found": [matrix.count(token)]}, "found long"
        )
        return counts.agg(F.sum("found")).first()[0] or 0

    def occurrences(self, phrase: Sequence[int]) -> DataFrame:
        """Return ``doc_id, position, shard, offset`` for each exact match of ``phrase`` within a document.

        Each shard looks up the positions of the phrase's rarest token and accesses only the surrounding tokens.
        """
        if not phrase:
            raise ValueError("a phrase needs at least one token")

        def search(
            shard_id: int, matrix: WaveletMatrix, doc_ids: pa.Array, offsets: np.ndarray
        ) -> dict:
            rarest_idx = int(np.argmin([matrix.count(token) for token in phrase]))
            positions = matrix.places(phrase[rarest_idx])
            doc_idx = np.searchsorted(offsets, positions, "right") - 1
            starts = positions - rarest_idx
            matches = np.flatnonzero(
                (starts >= offsets[doc_idx])
                & (starts + len(phrase) <= offsets[doc_idx + 1])
            )
            for i, token in enumerate(phrase):
                matches = matches[matrix.access(starts[matches] + i) == token]
            return {
                "doc_id": doc_ids.take(doc_idx[matches]),
                "position": starts[matches] - offsets[doc_idx[matches]],
                "shard": np.full(len(matches), shard_id),
                "offset": starts[matches],
            }

        return self._scan(search, "doc_id long, position long, shard long, offset long")

    def with_start(self, rows: DataFrame) -> DataFrame:
        """Add ``start``, the global token offset, to rows that have a ``shard`` and a shard-relative ``offset``."""
        sizes = self._shards.select(
            "shard", "n_tokens", shiftright("shard", TASK_SHIFT).alias("task")
        )
        base = F.sum("n_tokens").over(Window.orderBy("task")) - col("n_tokens")
        tasks = (
            sizes.groupBy("task")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .select("task", base.alias("before"))
        )
        offset_in_task = F.sum("n_tokens").over(
            Window.partitionBy("task").orderBy("shard")
        ) - col("n_tokens")
        starts = sizes.join(tasks, "task").select(
            "shard", (col("before") + offset_in_task).alias("start")
        )
        return lookup_join(rows.drop("start"), starts, "shard").withColumn(
            "start", col("start") + col("offset")
        )

    def _scan(
        self,
        func: Callable[[int, WaveletMatrix, pa.Array, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard_id, n_tokens, doc_ids, lengths, planes in zip(*batch.columns):
                    matrix = WaveletMatrix(planes.as_py(), n_tokens.as_py())
                    offsets = counts_to_offsets(lengths.values.to_numpy())
                    yield pa.record_batch(
                        func(shard_id.as_py(), matrix, doc_ids.values, offsets)
                    )

        return self._shards.mapInArrow(scan_partition, schema)


class _Encoder:
    """Tokenizer wrapper that encodes deduplicated fragments for plain byte-level BPE, and whole texts otherwise."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _byte_level_lengths(json.loads(tokenizer_json))

    def encode(self, docs: pa.Table) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield document ids and their token ids, one slice at a time."""
        if self._token_bytes is not None:
            fragments = Fragments(docs)
            yield from fragments.spell(
                self._encode_fragments(fragments.distinct.cast(pa.string()))
            )
            return
        for chunk in slice_batches(docs.to_batches()):
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in chunk["text"].to_pylist()
            ]
            yield chunk["doc_id"].combine_chunks(), pa.array(
                encoded, pa.list_(pa.int32())
            )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments in batches, recovering the fragment boundaries from token byte lengths."""
        id_arrays = [np.zeros(0, np.int32)]
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            batch = (
                fragments.slice(start, FRAGMENTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoded,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_arrays.append(np.array(encoded.ids, np.int32))
        ids = np.concatenate(id_arrays)
        fragment_offsets = counts_to_offsets(pc.binary_length(fragments).to_numpy())
        return to_list_array(
            np.searchsorted(
                counts_to_offsets(self._token_bytes[ids]), fragment_offsets
            ),
            ids,
        )


def _byte_level_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length, or None unless the tokenizer is plain byte-level BPE with the default regex."""
    pre_tok = config["pre_tokenizer"] or {}
    model = config["model"]
    uses_byte_level_regex = pre_tok.get("type") == "ByteLevel" and pre_tok.get(
        "use_regex", True
    )
    affixes = (
        pre_tok.get("add_prefix_space"),
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    )
    added_words = [token for token in config["added_tokens"] if not token["special"]]
    if not uses_byte_level_regex or any(affixes) or added_words or config["normalizer"]:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return lengths


def _build_shard(
    shard_id: int, encoded: list[tuple[pa.Array, pa.ListArray]], end_id: int
) -> pa.RecordBatch:
    doc_ids, tokens = (pa.concat_arrays(column) for column in zip(*encoded))
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    matrix = WaveletMatrix.of(np.insert(tokens.values.to_numpy(), offsets[1:], end_id))
    row_offsets = np.array([0, len(doc_ids)])
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            "doc_ids": to_list_array(row_offsets, doc_ids),
            "lengths": to_list_array(row_offsets, np.diff(offsets) + 1),
            "planes": [matrix.planes],
        }
    )
