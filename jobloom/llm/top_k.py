"""Exact top-k search by inner product.

Queries and corpus are each packed into blocks of bounded size. A tile is the matrix product of one query block and
one corpus block, and emits only the top k hits per query. These partial results are merged by tree aggregation.
Neither side is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from jobloom.llm.batches import to_list_array, counts_to_offsets, concat_ranges

MAX_SCORES_PER_BATCH = 1 << 21
_LONG = np.iinfo(np.int64)


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own_id: bool = False,
    query_block: int = 4096,
    corpus_block: int = 4096,
    fan_in: int = 64,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products.

    Ties are broken by the smaller ``vec_id``. Both inputs need ``vec_id`` and ``embedding``; other columns are ignored.
    If both have integer embeddings, scores are exact longs that saturate on overflow; otherwise they are doubles.
    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    Duplicate corpus rows are separate candidates, while queries are deduplicated by id, keeping the lexicographically
    smallest vector. Queries without candidates produce no rows.
    """
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    dtype = "long" if is_integral else "double"
    unique_queries = (
        _filter_valid_vectors(queries, dtype)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    query_blocks, n_rows = _pack_blocks(unique_queries, query_block)
    corpus_blocks, n_cols = _pack_blocks(
        _filter_valid_vectors(corpus, dtype), corpus_block
    )

    row = explode(sequence(lit(0), lit(n_rows - 1)))
    col = explode(sequence(lit(0), lit(n_cols - 1)))
    left = query_blocks.toDF("row", "queries").withColumn("column", col)
    right = corpus_blocks.toDF("column", "corpus").withColumn("row", row)
    tiles = left.join(right.hint("merge"), ["row", "column"])
    tile_fn = partial(_select_top_k_per_tile, k=k, skip_own_id=skip_own_id)
    top_k = tiles.mapInArrow(
        tile_fn,
        f"query_id long, branch long, hits array<struct<behind: {dtype}, vec_id: long>>",
    )

    while n_cols > 1:
        merged = F.slice(sort_array(flatten(collect_list("hits"))), 1, k)
        top_k = top_k.groupBy(
            "query_id", floor(F.col("branch") / fan_in).alias("branch")
        ).agg(merged.alias("hits"))
        n_cols = math.ceil(n_cols / fan_in)
    hits = top_k.select(
        "query_id", posexplode(sort_array("hits")).alias("place", "hit")
    )
    score = bitwise_not("hit.behind") if is_integral else -F.col("hit.behind")
    return hits.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        score.alias("score"),
    )


def _filter_valid_vectors(vectors: DataFrame, dtype: str) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast(f"array<{dtype}>").alias("vector"),
    )
    return typed_df.filter(
        F.col("id").isNotNull()
        & forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _pack_blocks(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return one row per block of about ``block_size`` vectors sorted by id, along with the number of blocks."""
    n_blocks = max(1, math.ceil(vectors.count() / block_size))
    block_id = pmod(xxhash64("id", "vector"), lit(n_blocks)).cast("int")
    return (
        vectors.groupBy(block_id).agg(sort_array(collect_list(struct("id", "vector")))),
        n_blocks,
    )


def _select_top_k_per_tile(
    batches: Iterator[pa.RecordBatch], k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits per tile. ``behind`` is the inverted score, so the best hits sort first."""
    for batch in batches:
        for block_id, queries, corpus in zip(
            batch["column"].to_pylist(), batch["queries"], batch["corpus"]
        ):
            (query_ids, query_mat), (vec_ids, corpus_mat) = _unpack_block(
                queries.values
            ), _unpack_block(corpus.values)
            dim = min(query_mat.shape[1], corpus_mat.shape[1])
            step = max(1, MAX_SCORES_PER_BATCH // len(vec_ids))
            for start in range(0, len(query_ids), step):
                qids = query_ids[start : start + step]
                scores = _compute_inner_products(
                    query_mat[start : start + step, :dim], corpus_mat[:, :dim]
                )
                is_candidate = (
                    qids[:, None] != vec_ids
                    if skip_own_id
                    else np.ones(scores.shape, bool)
                )
                rows, cols = _top_k_indices(scores, is_candidate, k)
                sort_keys = (
                    ~scores[rows, cols]
                    if scores.dtype == np.int64
                    else -scores[rows, cols]
                )
                hits = pa.StructArray.from_arrays(
                    [sort_keys, vec_ids[cols]], ["behind", "vec_id"]
                )
                query_hits = to_list_array(
                    counts_to_offsets(np.bincount(rows, minlength=len(qids))), hits
                )
                yield pa.record_batch(
                    {
                        "query_id": qids,
                        "branch": np.full(len(qids), block_id),
                        "hits": query_hits,
                    }
                )


def _unpack_block(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    vectors = block.field("vector")
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), components.dtype)
    matrix.ravel()[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = components
    return block.field("id").to_numpy(), matrix


def _compute_inner_products(queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Compute the inner product of every query with every corpus vector.

    Integer inputs use doubles when every partial sum is exactly representable, and arbitrary precision otherwise.
    """
    left = queries.astype(np.float64, copy=False)
    right = corpus.astype(np.float64, copy=False)
    if queries.dtype == np.float64:
        return left @ right.T
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ corpus.astype(object).T, _LONG.min, _LONG.max
    ).astype(np.int64)


def _top_k_indices(
    scores: np.ndarray, is_candidate: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` highest candidate scores, without sorting.

    Ties are broken by the smaller column index.
    """
    scores[~is_candidate] = scores.min()
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    is_above = scores > threshold
    is_tied = (scores == threshold) & is_candidate
    max_ties = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= max_ties)
    )
