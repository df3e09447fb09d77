"""Test the vectorised helpers against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm.batches import (
    Words,
    first_occurrence_indices,
    to_list_array,
    slice_batches,
)
from jobloom.llm.fragments import SPLIT_PATTERN, Fragments
from tests.llm.corpus import tokenize_words

TEXTS = st.lists(st.text("aAsé1'.- \n\t\x1c  \u0085…日", max_size=40), max_size=6)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(TEXTS)
def test_words_match_reference_and_hash_consistently(texts):
    words = Words(pa.chunked_array([texts], pa.string()), lower=True)
    expected = [word for text in texts for word in tokenize_words(text, lower=True)]
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    unigrams = words.passages(np.arange(len(expected)), np.ones(len(expected), int))
    assert [word.decode() for word in unigrams.to_pylist()] == expected
    for word_keys in (words.hashes(), words.codes()):
        assert first_occurrence_indices(pa.array(word_keys)).tolist() == [
            expected.index(word) for word in expected
        ]


@hypothesis_settings
@given(TEXTS)
def test_splitting_fragments_matches_splitting_full_text(texts):
    fragments = Fragments(
        pa.table(
            {"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())}
        )
    )
    identity_mapping = to_list_array(
        np.arange(len(fragments.distinct) + 1), fragments.distinct.cast(pa.string())
    )
    doc_fragments = [
        parts
        for _, batch in fragments.spell(identity_mapping)
        for parts in batch.to_pylist()
    ]
    split = regex.compile(SPLIT_PATTERN).findall
    assert [
        [word for part in parts for word in split(part)] for parts in doc_fragments
    ] == [split(text) for text in texts]


def test_slices_preserve_row_order_and_stay_near_target_size():
    texts = [str(length) * length for length in range(100)] + ["long" * 5000, ""]
    parts = list(slice_batches(pa.table({"text": texts}).to_batches(7), size=1000))
    assert pa.concat_tables(parts)["text"].to_pylist() == texts
    assert all(sum(map(len, part["text"].to_pylist()[:-1])) < 1000 for part in parts)
