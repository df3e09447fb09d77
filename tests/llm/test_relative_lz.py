"""Check substring deduplication against a brute-force n-gram index."""

from __future__ import annotations

import random

import pytest

from jobloom.llm import queries
from jobloom.llm.relative_lz import find_factors, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_table_folder,
    make_dataframe,
    generate_prose,
    sha256,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, read_rows, collect_rows


def find_repeated_positions(rows: list[dict], window: int) -> list[set[int]]:
    def extract_ngrams(row: dict) -> list[tuple[str, ...]]:
        words = tokenize_words(row["text"]) if row["doc_id"] is not None else []
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for row in rows:
        for ngram in extract_ngrams(row):
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, row["doc_id"]), row["doc_id"]
            )
    return [
        {
            i + offset
            for i, ngram in enumerate(extract_ngrams(row))
            if min_doc_ids[ngram] < row["doc_id"]
            for offset in range(window)
        }
        for row in rows
    ]


def test_substring_dedup_removes_exactly_the_repeated_ngrams(
    spark, sample_folder, tmp_path
):
    long_text = generate_prose(1, 120_000)
    overlapping_texts = [
        long_text,
        "start " + long_text[400_000:],
        "ha " * 3000,
        "ha " * 13,
        "ha " * 12,
        *EDGE_CASE_TEXTS,
    ]
    rows = documents(
        [
            *EDGE_CASE_TEXTS,
            *overlapping_texts,
            *(row["text"] for row in read_rows(sample_folder, "documents")),
        ]
    )
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_words": len(words := tokenize_words(row["text"])),
            "n_removed": len(removed_positions),
            "kept_sha256": sha256(
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_positions
                )
            ),
        }
        for row, removed_positions in zip(rows, find_repeated_positions(rows, 13))
    ]
    assert_same_rows(
        queries.substring_dedup(spark, write_table_folder(tmp_path, rows)), expected
    )


@pytest.mark.parametrize(("window", "crowded"), [(1, 10_000), (12, 10_000), (12, 40)])
def test_factors_match_source_and_cover_ngrams_across_boundaries(
    spark, window, crowded
):
    rng = random.Random(window)
    rows = documents(
        " ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(150)
    )
    words = [tokenize_words(row["text"]) for row in rows]
    covered_positions = [set() for _ in rows]
    for doc_id, start, length, source_id, source_start in find_factors(
        make_dataframe(spark, rows), window, crowded
    ).collect():
        assert source_id < doc_id and length >= window
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start : source_start + length]
        )
        covered_positions[doc_id].update(range(start, start + length))
    assert covered_positions == find_repeated_positions(rows, window)


def test_preserves_whitespace_and_handles_negative_duplicate_and_null_ids(spark):
    texts = [
        "a b c d",
        "x\ny a\tb  c d\nz  a b c",
        "p q r",
        "p q r",
        "n a b c",
        "a b c",
        "p q r s",
        None,
    ]
    docs_df = with_clashing_columns(
        make_dataframe(spark, documents(texts, [-5, 2, 3, 3, 3, None, 4, 5]))
    )
    cleaned = collect_rows(remove_repeated_passages(docs_df, window=3))
    actual = [
        (
            str(row["doc_id"]),
            row["text"],
            [tuple(span.values()) for span in row["spans"]],
        )
        for row in cleaned
    ]
    assert sorted(actual) == [
        ("-5", "a b c d", []),
        ("2", "x\ny z  ", [(2, 6), (7, 10)]),
        ("3", "n ", [(1, 4)]),
        ("3", "p q r", []),
        ("3", "p q r", []),
        ("4", "s", [(0, 3)]),
        ("5", "", []),
        ("None", "a b c", []),
    ]
