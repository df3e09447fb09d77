"""Check document scores against the recursive definition of context-tree weighting and on held-out text."""

from __future__ import annotations

import math
import statistics
import zlib
from collections import Counter, defaultdict

import pytest

from jobloom.llm import queries
from jobloom.llm.context_tree import ContextTree
from jobloom.llm.scoring import score_documents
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

Event = tuple[bytes, int]


def extract_bit_events(text: str | None, depth: int) -> list[tuple[str, Event]]:
    """Return ``(prefix within the byte, (context, bit))`` for each bit, with the most recent context byte first."""
    padded = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    byte_events = [
        (padded[i - depth : i][::-1], f"{padded[i]:08b}")
        for i in range(depth, len(padded))
    ]
    return [
        (bits[:bit_index], (context, int(bits[bit_index])))
        for context, bits in byte_events
        for bit_index in range(8)
    ]


def log_weighted(events: list[Event]) -> float:
    """Return the log of the weighted probability of all bits observed at a context-tree node."""
    log_estimate, bit_counts = 0.0, [0, 0]
    for _, bit in events:
        log_estimate += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return log_estimate
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    log_children = sum(map(log_weighted, children.values()))
    return max(log_estimate, log_children) + math.log(
        (1 + math.exp(-abs(log_estimate - log_children))) / 2
    )


@pytest.mark.parametrize("depth", [0, 3])
def test_scores_match_recursive_context_tree_weighting(spark, depth):
    training_texts = [generate_prose(1, 30), "abab ABAB abab", "", None]
    trees = defaultdict(list)
    for prefix, event in (
        pair for text in training_texts for pair in extract_bit_events(text, depth)
    ):
        trees[prefix].append(event)

    def compute_expected_score(text: str | None) -> float:
        log_probs = (
            log_weighted([*trees[prefix], event]) - log_weighted(trees[prefix])
            for prefix, event in extract_bit_events(text, depth)
        )
        return sum(log_probs) / math.log(10)

    rows = documents(
        ["abab", "abab", "The kalo", "😀 zz", "", None], [1, 1, 1, None, None, 2]
    )
    model = ContextTree(
        with_clashing_columns(make_dataframe(spark, documents(training_texts))), depth
    )
    scored_df = score_documents(
        with_clashing_columns(make_dataframe(spark, rows)), {"tree": model}
    )
    expected = [
        {"doc_id": row["doc_id"], "score": compute_expected_score(row["text"])}
        for row in rows
    ]
    assert_same_rows(scored_df.select("doc_id", "tree.score"), expected)


def test_unigram_scores_are_exact_and_held_out_prose_compresses_better_than_noise(
    spark, sample_folder, tmp_path
):
    rows = read_rows(sample_folder, "documents") + documents(
        [*EDGE_CASE_TEXTS, generate_prose(1, 50_000)], range(10**6, 2 * 10**6)
    )
    held_out = {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows
    }
    noise_id = next(
        row["doc_id"]
        for row in rows
        if held_out[row["doc_id"]] and len(row["text"]) > 1000
    )
    rows = [
        row | {"text": row["text"][::-1]} if row["doc_id"] == noise_id else row
        for row in rows
    ]
    tokens_by_doc = {
        row["doc_id"]: [*tokenize_words(row["text"], lower=True), None] for row in rows
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not held_out[doc_id]
        for token in tokens
    )
    total = counts.total()
    expected = [
        {
            "doc_id": doc_id,
            "held_out": held_out[doc_id],
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        }
        for doc_id, tokens in tokens_by_doc.items()
    ]
    scored_rows = collect_rows(
        queries.context_tree_scores(spark, write_table_folder(tmp_path, rows))
    )
    assert_same_rows(select_columns(scored_rows, *expected[0]), expected)
    bits_per_byte = {
        row["doc_id"]: row["bits_per_byte"] for row in scored_rows if row["held_out"]
    }
    assert statistics.median(bits_per_byte.values()) < 3 and bits_per_byte[noise_id] > 5


def test_model_trained_on_empty_input_is_uniform(spark):
    docs_df = make_dataframe(spark, documents(["abc"]))
    scored_df = score_documents(
        docs_df, {"tree": ContextTree(docs_df.limit(0), depth=1)}
    )
    assert scored_df.first().tree.score == pytest.approx(-4 * 8 * math.log10(2))
