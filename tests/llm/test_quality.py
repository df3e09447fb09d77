"""Check quality metrics against a pure Python implementation and filter decisions against held-out labels."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from jobloom.llm import queries
from jobloom.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    fit_reference_profiles,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_table_folder,
    make_dataframe,
    generate_prose,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, select_columns, read_rows, collect_rows


def compute_base_metrics(row: dict) -> dict:
    text = row["text"] or ""
    words = tokenize_words(text)
    lines = [line for line in text.split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_are_exact_and_filter_agrees_with_labels(
    spark, sample_folder, tmp_path
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na \na\r\n\n",
        "ha " * 30_000,
        generate_prose(1, 100_000),
        "| " * 60,
    ]
    rows = read_rows(sample_folder, "documents") + documents(
        edge_cases, range(10**6, 2 * 10**6)
    )
    results = collect_rows(
        queries.quality_divergence(spark, write_table_folder(tmp_path, rows))
    )
    expected = [compute_base_metrics(row) for row in rows]
    assert_same_rows(select_columns(results, *expected[0]), expected)
    assert not any(row["kept"] for row in results if row["base_failed"])

    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_folder, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in results
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, True] > 200
        and confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    )
    assert (
        confusion_matrix[0, False] > 10
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_each_histogram_rejects_independently_and_unknown_language_uses_base_rules(
    spark,
):
    good_texts = [generate_prose(seed, 60 + 20 * seed) for seed in range(30)]
    uppercase_text = " ".join(
        word if len(word) < 5 else word.upper() for word in good_texts[20].split()
    )
    keyword_text = " ".join(word for word in good_texts[29].split() if len(word) > 4)
    rows = documents(
        [*good_texts, good_texts[0], uppercase_text, keyword_text, uppercase_text],
        [*range(30), 0, 31, 32, None],
        lang=[None] * 33 + ["xx"],
    )
    docs_df = with_clashing_columns(make_dataframe(spark, rows))
    results = collect_rows(evaluate_quality(docs_df, fit_reference_profiles(docs_df)))
    assert sorted(row["doc_id"] for row in results if not row["kept"]) == [31, 32]
    by_id = {row["doc_id"]: row for row in results}
    assert by_id[31]["character_distance"] > 0.3 > by_id[31]["word_distance"]
    assert by_id[32]["word_distance"] > 0.3 > by_id[32]["character_distance"]
    assert by_id[None]["character_distance"] is None
    assert len(results) == 34 and {(row["words"], row["row"]) for row in results} == {
        ("extra", "extra")
    }


def test_duplicate_documents_do_not_dominate_reference_profile(spark):
    docs_df = make_dataframe(
        spark,
        documents(
            [
                *(generate_prose(seed, 400) for seed in range(20)),
                *["BUY NOW " * 40] * 30,
            ]
        ),
    )
    accepted_df = evaluate_quality(docs_df, fit_reference_profiles(docs_df)).filter(
        "kept"
    )
    assert sorted(row.doc_id for row in accepted_df.collect()) == list(range(20))


@pytest.mark.parametrize(
    ("other", "distance"),
    [([1.0, 0.0], 0.0), ([0.0, 1.0], 1.0), ([0.5, 0.5], 0.5579230452841438)],
)
def test_jensen_shannon_distance_matches_known_values(spark, other, distance):
    actual = (
        spark.range(1)
        .select(jensen_shannon_distance(lit([1.0, 0.0]), lit(other)))
        .first()[0]
    )
    assert actual == pytest.approx(distance)
