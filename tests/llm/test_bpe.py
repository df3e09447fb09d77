"""Test that byte-pair encoding matches tiktoken and that decoding round-trips exactly."""

from __future__ import annotations

import base64
import random
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col

from jobloom.llm import bpe, queries
from jobloom.llm.bpe import BytePairEncoding
from jobloom.llm.fragments import SPLIT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_table_folder,
    make_dataframe,
    generate_prose,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks: dict[bytes, int] | None = None) -> tiktoken.Encoding:
    if ranks is None:
        lines = (
            Path(queries.vocabulary_path(queries.RANK_FILE)).read_bytes().splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, sample_folder, tmp_path):
    rng = random.Random(3)
    long_words = [
        "".join(rng.choices("acgt", k=30_000)),
        "=" * 20_001,
        " " * 9_000 + "x",
        "語日本" * 3_000,
    ]
    sample = [row["text"] for row in read_rows(sample_folder, "documents")[:300]]
    rows = documents(
        [*EDGE_CASE_TEXTS, *long_words, generate_prose(1, 200_000), *sample]
    )
    reference = build_tiktoken_encoding()
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := reference.encode_ordinary(row["text"] or "")),
            "ids_sha256": sha256(np.array(ids, "<u4").tobytes()),
            "decoded_sha256": sha256(row["text"] or ""),
        }
        for row in rows
    ]
    assert_same_rows(
        queries.byte_pair_round_trip(spark, write_table_folder(tmp_path, rows)),
        expected,
    )


@pytest.mark.parametrize("most_shared", [0, 200])
def test_token_ids_are_independent_of_chunking_and_shared_word_limit(
    spark, most_shared
):
    rows = documents(
        [*EDGE_CASE_TEXTS, *(generate_prose(seed, 150) for seed in range(30))]
    )
    reference = build_tiktoken_encoding()
    expected = [
        {"doc_id": row["doc_id"], "ids": reference.encode_ordinary(row["text"] or "")}
        for row in rows
    ]
    encoding = BytePairEncoding.from_file(queries.vocabulary_path(queries.RANK_FILE))
    assert_same_rows(
        encoding.encode(make_dataframe(spark, rows), most_shared, slab_bytes=500),
        expected,
    )


def test_ties_merge_leftmost_and_whole_word_matches_take_precedence(spark):
    ranks = SINGLE_BYTE_RANKS | {
        b"aaa": 256,
        b"aa": 257,
        b"ab": 258,
        b"bab": 259,
        b"xyz": 260,
        b"aaab": 300,
    }
    rng = random.Random(5)
    texts = [
        "xyz",
        "xyzz",
        "aa",
        "aa",
        *("".join(rng.choices("aab", k=length)) for length in range(0, 400, 7)),
    ]
    rows = documents(texts, [None, 1, 1, 1, *range(2, len(texts))])
    expected = [
        {
            "doc_id": row["doc_id"],
            "ids": build_tiktoken_encoding(ranks).encode_ordinary(row["text"]),
        }
        for row in rows
    ]
    assert_same_rows(
        BytePairEncoding(ranks).encode(
            with_clashing_columns(make_dataframe(spark, rows))
        ),
        expected,
    )


def test_retained_query_plans_do_not_contain_vocabulary(spark):
    def get_recent_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 20, 0), 20
        )
        return {executions.apply(i).executionId() for i in range(executions.size())}

    status_store = spark._jsparkSession.sharedState().statusStore()
    previous_ids = get_recent_execution_ids()
    docs_df = make_dataframe(
        spark, documents([generate_prose(seed, 150) for seed in range(5)])
    )
    BytePairEncoding.from_file(queries.vocabulary_path(queries.RANK_FILE)).encode(
        docs_df, slab_bytes=500
    ).collect()
    plans = [
        status_store.planGraph(execution_id).allNodes()
        for execution_id in get_recent_execution_ids() - previous_ids
    ]
    nodes = [plan.apply(i).desc() for plan in plans for i in range(plan.size())]
    assert 0 < sum(map(len, nodes)) < 100_000
    assert not any(regex.search(r"AS (first_cells|rank_map)#", node) for node in nodes)


def test_encode_word_matches_tiktoken(spark):
    words = [" the", " unheardof", "語日本", "x"]
    reference = build_tiktoken_encoding()
    words_df = spark.createDataFrame(
        [(np.frombuffer(w.encode(), np.int8).tolist(),) for w in words],
        "word array<byte>",
    )
    encoding = BytePairEncoding.from_file(queries.vocabulary_path(queries.RANK_FILE))
    encoded = words_df.select(encoding.encode_word(col("word"))).collect()
    assert [row[0] for row in encoded] == [
        reference.encode_ordinary(word) for word in words
    ]


def test_simple_words_bypass_split_regex(monkeypatch):
    regex_inputs = []
    find_words = regex.compile(SPLIT_PATTERN).findall
    pattern_spy = SimpleNamespace(
        findall=lambda text: regex_inputs.append(text) or find_words(text)
    )
    monkeypatch.setattr(regex, "compile", lambda _: pattern_spy)
    empty_lookup = pa.table(
        {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.list_(pa.int32()))}
    )
    text = "Plain words and 42 don't need b2b splitting"
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    (chunk,) = next(
        bpe._pack_batches(
            [batch], SINGLE_BYTE_RANKS, SimpleNamespace(value=empty_lookup), 1_000
        )
    ).to_pylist()
    assert [
        bytes(chunk["words"][i]).decode() for i in chunk["docs"][0]["words"]
    ] == find_words(text)
    assert regex_inputs == ["'t", " b2b"]


def test_decoding_skips_unknown_ids_and_keeps_partial_characters(spark):
    ids_df = spark.createDataFrame(
        [([104, 999, -1, 0xC3],), ([],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(
        BytePairEncoding(SINGLE_BYTE_RANKS).decode(col("ids"))
    ).collect()
    assert [row[0] for row in decoded] == [b"h\xc3", b"", None]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairEncoding({b"a": 0})
