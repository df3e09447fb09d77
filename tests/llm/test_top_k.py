"""Check tiled top-k search against a brute-force ranking of all inner products."""

from __future__ import annotations

import math
import random

import pyarrow as pa

from jobloom.llm import queries
from jobloom.llm.top_k import search_top_k
from tests.llm.corpus import write_table_folder, make_dataframe, with_clashing_columns
from tests.support import assert_same_rows, read_rows


def embedding_schema(element_type: pa.DataType) -> pa.Schema:
    return pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})


def make_vector_rows(pairs: list[tuple]) -> list[dict]:
    return [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]


def brute_force_top_k(
    query_vectors: list[tuple], corpus: list[tuple], k: int, skip_own_id: bool
) -> list[dict]:
    results = []
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus
            if not (skip_own_id and vec_id == query_id)
        ]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -negated_score,
            }
            for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def test_exact_top_k_matches_brute_force_and_excludes_invalid_vectors(
    spark, sample_folder, tmp_path
):
    valid_vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(sample_folder, "embeddings")
    ]
    valid_vectors += [(-50, valid_vectors[0][1]), (9000, [0.0] * 64), (9001, [])]
    invalid_vectors = [
        (9050, None),
        (9100, [1.0, None]),
        (9150, [math.nan, 9.0]),
        (9151, [math.inf]),
        (9152, [-math.inf]),
    ]
    folder = write_table_folder(
        tmp_path,
        make_vector_rows(valid_vectors + invalid_vectors),
        "embeddings",
        embedding_schema(pa.float32()),
    )
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in valid_vectors
    ]
    expected = brute_force_top_k(
        [pair for pair in quantized if pair[0] % 50 == 0],
        quantized,
        5,
        skip_own_id=True,
    )
    assert_same_rows(queries.exact_top_k(spark, folder), expected)


def test_handles_ties_and_duplicate_rows_across_tiles_and_merge_levels(spark):
    rng = random.Random(1)
    corpus = [
        (vec_id, [float(rng.randint(-1, 1)) for _ in range(3)])
        for vec_id in rng.sample(range(999), 200)
    ]
    corpus += corpus[:30]
    input_dfs = [
        make_dataframe(
            spark,
            make_vector_rows([*vectors, (None, [1.0])]),
            embedding_schema(pa.float64()),
        )
        for vectors in (corpus[:40] * 2, corpus)
    ]
    actual_df = search_top_k(
        *map(with_clashing_columns, input_dfs),
        k=7,
        query_block=16,
        corpus_block=20,
        fan_in=3,
    )
    assert_same_rows(
        actual_df, brute_force_top_k(corpus[:40], corpus, 7, skip_own_id=False)
    )


def test_keeps_large_integer_scores_exact_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    corpus = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [-(2**30), 3])]
    vectors_df = make_dataframe(
        spark, make_vector_rows(corpus), embedding_schema(pa.int64())
    )
    assert_same_rows(
        search_top_k(vectors_df, vectors_df, k=5, skip_own_id=True),
        brute_force_top_k(corpus, corpus, 5, True),
    )
    single_vector_df = vectors_df.filter("vec_id = 1")
    assert search_top_k(
        single_vector_df, single_vector_df, k=5, skip_own_id=True
    ).isEmpty()
