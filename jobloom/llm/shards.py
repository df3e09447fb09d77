"""Hash partitioning of documents into shards of a few megabytes, regardless of corpus size.

Each shard looks up its distinct keys once through a join, so a word or passage that occurs in every document costs
one row per shard, and lookup tables never need to be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from jobloom.llm.batches import ROW_OVERHEAD_BYTES, slice_batches
from jobloom.llm.columns import text_or_empty

# Maps texts to 64-bit keys (at least one per text) and the offsets that delimit each text's keys.
KeyExtractor = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]

COUNT_BATCH_BYTES = 16 << 20


def estimate_num_partitions(docs: DataFrame, target_bytes: int) -> int:
    """Return the number of partitions needed for about ``target_bytes`` of text each, with at least one per core."""
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    return max(
        math.ceil(total_bytes / target_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


class Shards:
    """``doc_id`` and ``text`` grouped by ``shard``. All uses within a query plan reuse one shuffle of the texts."""

    def __init__(self, docs: DataFrame, shard_bytes: int):
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._count = max(
            estimate_num_partitions(docs, shard_bytes), shuffle_partitions
        )
        texts = docs.select(col("doc_id").cast("long"), text_or_empty())
        self._texts = texts.withColumn(
            "shard", self.shard_of(coalesce("doc_id", xxhash64("text")))
        )

    def shard_of(self, doc_id: Column) -> Column:
        return pmod(xxhash64(doc_id), lit(self._count))

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self._texts.groupBy("shard").applyInArrow(func, schema)

    def apply_with(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``other`` on ``shard`` and apply ``func`` to each pair of groups."""
        return (
            self._texts.groupBy("shard")
            .cogroup(other.groupBy("shard"))
            .applyInArrow(func, schema)
        )

    def distinct_keys(self, key_fn: KeyExtractor) -> DataFrame:
        """Return the distinct ``shard, key`` pairs to look up."""

        def extract_keys(shard: pa.Table) -> pa.Table:
            chunk_keys = [
                pc.unique(pa.array(key_fn(chunk["text"])[0]))
                for chunk in slice_batches(shard.to_batches())
            ]
            keys = pc.unique(pa.chunked_array(chunk_keys))
            return pa.table(
                {"shard": pa.repeat(shard["shard"][0], len(keys)), "key": keys}
            )

        return self.apply(extract_keys, "shard long, key long")

    def sum_by_document(self, key_fn: KeyExtractor, key_values: DataFrame) -> DataFrame:
        """Return ``doc_id, n_keys`` and each value column of ``key_values`` summed over the document's keys.

        ``key_values`` must have a row for each pair from ``distinct_keys``. ``shard`` and ``place`` uniquely identify
        an output row, even when ids are duplicated or null.
        """
        value_cols = [
            name for name in key_values.columns if name not in ("shard", "key")
        ]

        def sum_values(shard: pa.Table, lookup: pa.Table) -> pa.Table:
            key_set = lookup["key"].combine_chunks()
            columns = {name: lookup[name].to_numpy() for name in value_cols}
            sums = []
            for chunk in slice_batches(sort_shard(shard).to_batches()):
                keys, offsets = key_fn(chunk["text"])
                indices = pc.index_in(pa.array(keys), key_set).to_numpy()
                totals = {
                    name: np.add.reduceat(column[indices], offsets[:-1])
                    for name, column in columns.items()
                }
                sums.append(
                    pa.table(
                        {
                            "doc_id": chunk["doc_id"],
                            "n_keys": np.diff(offsets),
                            **totals,
                        }
                    )
                )
            result = pa.concat_tables(sums).append_column("shard", shard["shard"])
            return result.append_column("place", pa.array(np.arange(shard.num_rows)))

        value_ddl = "".join(
            f"{name} {dtype}, "
            for name, dtype in key_values.dtypes
            if name in value_cols
        )
        return self.apply_with(
            key_values,
            sum_values,
            f"doc_id long, n_keys long, {value_ddl}shard long, place long",
        )


def sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard by ``doc_id`` and ``text`` so that its row order is deterministic."""
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def count_keys(docs: DataFrame, key_fn: KeyExtractor) -> DataFrame:
    """Return ``key, count`` over all documents, pre-aggregating within each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slice_batches(batches, COUNT_BATCH_BYTES):
            counts = [
                pc.value_counts(pa.array(key_fn(chunk["text"])[0]))
                for chunk in slice_batches(table.to_batches())
            ]
            by_key = pa.Table.from_struct_array(pa.chunked_array(counts)).group_by(
                "values", use_threads=False
            )
            totals = by_key.aggregate([("counts", "sum")])
            yield from pa.table(
                {"key": totals["values"], "count": totals["counts_sum"]}
            ).to_batches()

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
