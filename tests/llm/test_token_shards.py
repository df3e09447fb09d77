"""Check wavelet matrices against NumPy arrays and token shards against tokenizer output."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobloom.llm import queries
from jobloom.llm.token_shards import write_token_shards
from jobloom.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_table_folder,
    make_dataframe,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows


def encode_all(
    rows: list[dict], end_id: int, tokenizer_file: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encoded = tokenizer.encode_batch(
        [row["text"] or "" for row in rows], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encoded]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(0, 1), (1, 1), (64, 2), (129, 300), (1000, 70_000)]
)
def test_wavelet_matrix_queries_match_source_array(length, alphabet):
    ids = np.random.default_rng(length).integers(alphabet, size=length)
    matrix = WaveletMatrix(WaveletMatrix.of(ids).planes, length)
    assert (
        matrix.unpack().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*ids[:20].tolist(), 0, alphabet, 1 << 40, -1]:
        assert matrix.places(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == np.count_nonzero(ids == token)


def test_shards_match_tokenizer_output(spark, sample_folder, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200_000),
        *(row["text"] for row in read_rows(sample_folder, "documents")),
    ]
    rows = documents(texts)
    encoded = encode_all(rows, end_id=0)
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(np.array(ids, "<u4")),
        }
        for doc_id, (ids, start) in enumerate(
            zip(encoded, accumulate(map(len, encoded), initial=0))
        )
    ]
    assert_same_rows(
        queries.wavelet_token_shards(spark, write_table_folder(tmp_path, rows[::-1])),
        expected,
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_shards_are_searchable_without_unpacking(spark, tmp_path, name):
    rows = documents(
        ["b", "a", "same", "same", *(generate_prose(seed, 300) for seed in range(8))],
        [None, 1, 1, 1, *range(2, 10)],
    )
    docs_df = with_clashing_columns(make_dataframe(spark, rows))
    shards = write_token_shards(
        docs_df, str(tmp_path / "out"), queries.vocabulary_path(name), end_id=7
    )
    encoded = encode_all(rows, 7, name)
    stored_rows = shards.with_start(shards.documents()).orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == encoded
    assert (
        len(list(tmp_path.glob("out/*.zstd.parquet")))
        == len({row.shard for row in stored_rows})
        > 1
    )

    phrase = encoded[5][10:12]
    expected = [
        {"doc_id": row["doc_id"], "position": position}
        for row, ids in zip(rows, encoded)
        for position in range(len(ids))
        if ids[position : position + 2] == phrase
    ]
    assert_same_rows(shards.occurrences(phrase).select("doc_id", "position"), expected)
    assert shards.occurrences([7, encoded[5][0]]).isEmpty()
    assert shards.count(phrase[0]) == sum(ids.count(phrase[0]) for ids in encoded)
