"""Test near-duplicate grouping against an all-pairs comparison, and star contraction against union-find."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

from jobloom.llm import queries
from jobloom.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from jobloom.llm.stars import star_components
from jobloom.llm.steps import StepScratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_table_folder,
    make_dataframe,
    generate_prose,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, read_rows


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def brute_force_duplicate_groups(
    rows: list[dict], shingle_size: int, threshold_pct: int
) -> list[dict]:
    shingles = {}
    for row in rows:
        words = tokenize_words(row["text"], lower=True)
        shingles[row["doc_id"]] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(a: set, b: set) -> bool:
        if not a or 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)):
            return False
        return (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))

    components = reference_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": components[doc_id],
            "kept": components[doc_id] == doc_id,
        }
        for doc_id in shingles
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_near_duplicate_groups_match_brute_force(spark, sample_folder, tmp_path):
    rng = random.Random(1)
    long_text = generate_prose(1, 100_000)
    injected_texts = [
        long_text,
        apply_random_edits(long_text, rng, 500),
        "TWO  Words",
        "Two words more",
        "École",
        "école",
        *EDGE_CASE_TEXTS,
    ]
    rows = documents(
        [
            *EDGE_CASE_TEXTS,
            *injected_texts,
            *(row["text"] for row in read_rows(sample_folder, "documents")),
        ]
    )
    assert_same_rows(
        queries.minhash_near_dedup(spark, write_table_folder(tmp_path, rows)),
        brute_force_duplicate_groups(rows, 3, 85),
    )


def test_finds_duplicate_pairs_that_match_no_pivot(spark):
    """Hundreds of texts share LSH buckets, but only a few pairs and one chain meet the similarity threshold."""
    rng = random.Random(2)
    template = generate_prose(2, 120)
    non_duplicates = [apply_random_edits(template, rng, 4) for _ in range(300)]
    chain = [generate_prose(3, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts = [
        *non_duplicates,
        *(apply_random_edits(text, rng, 1) for text in non_duplicates[100:120]),
        *chain,
    ]
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(documents(texts), 5, 80)
    assert sum(row["kept"] for row in expected) == len(non_duplicates) + 1
    assert_same_rows(
        find_near_duplicate_groups(make_dataframe(spark, documents(texts))), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first = generate_prose(1, 60)
    second = generate_prose(2, 60)
    rows = documents(
        [first, first.upper().replace("É", "é"), second, second, first, None, ""],
        [4, 2, 7, 7, None, 8, 9],
    )
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_dataframe(spark, rows))
    )
    assert_same_rows(
        deduplicated_df,
        with_clashing_columns(
            make_dataframe(spark, [rows[i] for i in (1, 2, 4, 5, 6)])
        ),
    )


def test_star_contraction_labels_chains_and_hubs_with_min_node_id(spark):
    rng = random.Random(4)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 600)),
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with StepScratch(spark) as scratch:
        actual_df = star_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        )
        assert_same_rows(
            actual_df,
            [
                {"node": node, "component": root}
                for node, root in components.items()
                if node != root
            ],
        )


def test_signature_filter_leaves_a_wide_margin_below_the_threshold():
    assert (
        60
        < MinHash(percent=80).fewest_agreeing()
        < MinHash(percent=85).fewest_agreeing()
        < 85
    )
    assert MinHash(percent=100).fewest_agreeing() == 125
