"""Tests comparing the generic operators with brute-force results, above and below each size threshold."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from jobloom.operators import regression
from jobloom.operators.baskets import frequent_itemsets
from jobloom.operators.components import connected_components
from jobloom.operators.identifiers import fill_ids
from jobloom.operators.joins import lookup_join, prefilter_by_batch, salted_join
from jobloom.operators.keywords import tag_keywords
from jobloom.operators.layers import merge_layers
from jobloom.operators.name_sets import name_sets
from jobloom.operators.near_names import find_similar_name_pairs
from jobloom.operators.quantiles import exact_quantiles
from jobloom.operators.set_similarity import find_similar_sets
from jobloom.session import overridden
from jobloom.sources.scratch import Scratch
from tests.awkward_tables import KEYWORDS
from tests.expectations import solve_ridge
from tests.page_model import find_keywords
from tests.support import assert_same_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as folder:
        yield folder


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_regular_join(spark, how):
    df = spark.range(600).select(
        "id", expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").alias("key")
    )
    lookup_df = spark.createDataFrame(
        [(7, "hot"), (7, "twice"), (10, "cold"), (None, "null")],
        "key bigint, name string",
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how, "id", fewest_hot_rows=50),
        df.join(lookup_df, "key", how),
    )


def test_lookup_join_salts_hot_key_when_table_is_too_large_to_broadcast(spark):
    df = spark.range(90_000).select(
        "id", expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").alias("key")
    )
    lookup_df = spark.range(90_000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    with overridden(spark, SHUFFLE_JOIN_CONF):
        joined = lookup_join(df, lookup_df, "key", "left", spread_by="id")
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 1.5 * 90_000 / 8


def test_unsalted_lookup_join_scans_input_once(spark):
    with overridden(spark, SHUFFLE_JOIN_CONF):
        joined = lookup_join(spark.range(77_777), spark.range(90_000), "id", "left")
        assert (
            joined._jdf.queryExecution().executedPlan().toString().count("77777") == 1
        )


def test_large_table_is_prefiltered_only_for_small_batches(spark):
    df = spark.range(100_000)
    with overridden(spark, SHUFFLE_JOIN_CONF):
        assert sorted(
            row.id for row in prefilter_by_batch(df, spark.range(-2, 3), "id").collect()
        ) == [0, 1, 2]
        assert prefilter_by_batch(df, spark.range(50_000), "id") is df


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        None: [rng.lognormvariate(11, 1) for _ in range(2_000)],
        "ties": [rng.choice([-5.0, 0.0, 1e5, 1e5 + 0.005]) for _ in range(999)],
        "far apart": [-1e300, 1e-300, 1e300, 3.0],
        "alone": [42.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [("blank", None)]
    probabilities = {"low": 0.0, "p10": 0.1, "median": 0.5, "p75": 0.75, "high": 1.0}
    expected = [
        {"group": group}
        | {name: float(np.quantile(values, p)) for name, p in probabilities.items()}
        for group, values in groups.items()
    ]
    df = spark.createDataFrame(rows, "group string, value double")
    assert_same_rows(exact_quantiles(df, ["group"], "value", probabilities), expected)


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    keys = spark.range(50_000).select(
        col("id").cast("string").alias("key"),
        expr("IF(id < 100, id, NULL)").alias("id"),
    )
    first, second = (
        dict(fill_ids(keys.repartition(n), "id", "key", lit(500)).collect())
        for n in (3, 7)
    )
    assert first == second and len(set(first.values())) == 50_000
    assert all(
        id_ == int(key) if int(key) < 100 else id_ > 500 for key, id_ in first.items()
    )


@pytest.mark.parametrize("size", [0, 64, 65], ids=["no names", "packed", "arrays"])
def test_name_sets_are_sorted_deduplicated_and_exclude_unknown_ids(spark, size):
    rng = random.Random(10)
    vocabulary = {1_000 - 7 * i: f"{rng.choice('aZé🙂')}{i}" for i in range(size)}
    links = [(0, id_) for id_ in vocabulary] + [
        (rng.randint(1, 30), rng.choice([*vocabulary, 5])) for _ in range(300)
    ]
    sets = name_sets(
        spark.createDataFrame(links, "id bigint, tag_id bigint"),
        spark.createDataFrame(list(vocabulary.items()), "tag_id bigint, tag string"),
        "id",
    )
    expected = {
        job: sorted({vocabulary[id_] for key, id_ in links if key == job and id_ != 5})
        for job in range(32)
    }
    assert (
        dict(
            spark.range(32)
            .join(sets.rows, "id", "left")
            .select("id", sets.names)
            .collect()
        )
        == expected
    )


def test_merge_layers_keeps_latest_row_per_key(spark):
    layers = [
        [("a", 0), ("b", 0), (None, 0), ("c", 0)],
        [("a", 1), (None, 1)],
        [("a", 2), ("b", 2)],
    ]
    merged = merge_layers(
        [spark.createDataFrame(rows, "key string, layer int") for rows in layers], "key"
    )
    assert Counter(map(tuple, merged.collect())) == Counter(
        [("a", 2), ("b", 2), (None, 1), ("c", 0)]
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark, scratch):
    chain = [(node, node + 1) for node in range(999)]
    star = [(3_000, node) for node in range(2_000, 3_000)]
    edges = (
        chain
        + star
        + [
            (5_000, 5_001),
            (5_001, 5_002),
            (5_002, 5_000),
            (5_001, 5_000),
            (9_000, 9_000),
        ]
    )
    expected = dict.fromkeys(range(1_000), 0) | dict.fromkeys(
        range(2_000, 3_001), 2_000
    )
    components = connected_components(
        spark.createDataFrame(edges, "x bigint, y bigint"), scratch
    )
    assert dict(components.collect()) == expected | dict.fromkeys(
        range(5_000, 5_003), 5_000
    )


@pytest.mark.parametrize("most_inline", [100, 0], ids=["compiled", "joined"])
def test_keywords_match_whole_words(spark, most_inline):
    rng = random.Random(3)
    fragments = [
        *KEYWORDS,
        " ",
        " ",
        "/",
        "_",
        "2",
        "É",
        "bi",
        "+",
        "\N{MATHEMATICAL BOLD CAPITAL A}",
        "🙂",
        "\\E",
    ]
    texts = [None, *{"".join(rng.choices(fragments, k=6)) for _ in range(500)}]
    keywords = spark.createDataFrame(
        list(enumerate([*KEYWORDS, "\\E"])), "keyword_no bigint, keyword string"
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    tagged = tag_keywords(df, col("text"), keywords, "tags", most_inline)
    assert dict(tagged.collect()) == {
        text: find_keywords(text or "", [*KEYWORDS, "\\E"]) for text in texts
    }


@pytest.mark.parametrize(
    "small_group", [1_000, 40, 1], ids=["compared", "by_length", "keyed"]
)
def test_finds_all_similar_name_pairs(spark, scratch, small_group):
    rng = random.Random(4)
    long_name = "".join(rng.choices("abcdé", k=60))

    def add_typo(name: str) -> str:
        position = rng.randrange(len(name))
        return (
            name[:position]
            + rng.choice(["", "x", "🙂"])
            + name[position + rng.randint(0, 1) :]
        )

    names = {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(120)}
    names |= {
        long_name,
        long_name[:20],
        *[add_typo(add_typo(long_name)) for _ in range(20)],
    }
    names |= {add_typo(long_name) for _ in range(20)}
    rows = [
        (group, name, node)
        for node, (group, name) in enumerate(product("gh", sorted(names)))
        if node % 7
    ]
    expected = [
        {"node_a": node_a, "node_b": node_b, "distance": distance}
        for (group_a, a, node_a), (group_b, b, node_b) in combinations(rows, 2)
        if group_a == group_b
        and (
            (distance := edit_distance(a, b)) <= 2 or a.startswith(b) or b.startswith(a)
        )
    ]
    df = spark.createDataFrame(rows, "offer string, stem string, id bigint")
    assert_same_rows(
        find_similar_name_pairs(df, "offer", "stem", "id", scratch, small_group),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, scratch, threshold):
    rng = random.Random(5)
    small_sets = {
        frozenset(rng.sample(range(12), rng.randint(1, 10))) for _ in range(150)
    }
    large_sets = {
        frozenset(rng.sample(range(100), rng.randint(55, 100))) for _ in range(60)
    }
    sets = list(
        enumerate(
            small_sets
            | large_sets
            | {frozenset(range(size)) for size in range(40, 100, 3)}
        )
    )
    expected = [
        {"set_a": id_a, "set_b": id_b, "similarity": len(a & b) / len(a | b)}
        for (id_a, a), (id_b, b) in combinations(sets, 2)
        if len(a & b) / len(a | b) >= threshold
    ]
    df = spark.createDataFrame(
        [(id_, list(tokens)) for id_, tokens in sets],
        "set_id bigint, tokens array<int>",
    )
    assert_same_rows(find_similar_sets(df, threshold, scratch), expected)


def test_frequent_itemsets_have_no_size_limit(spark, scratch):
    baskets = [
        (list(range(7)), 2, 1.5),
        ([0, 1, 9], 1, 4.0),
        ([9], 1, None),
        ([8], 1, 2.0),
    ]
    totals = defaultdict(lambda: [0, 0.0])
    for items, weight, pay in baskets:
        for subset in (
            subset for size in range(1, 8) for subset in combinations(items, size)
        ):
            totals[subset] = [
                totals[subset][0] + weight,
                totals[subset][1] + (pay or 0.0),
            ]
    expected = [
        {"itemset": list(s), "weight": weight, "pay": pay}
        for s, (weight, pay) in totals.items()
        if weight >= 2
    ]
    df = spark.createDataFrame(
        baskets, "items array<bigint>, weight bigint, pay double"
    )
    assert_same_rows(frequent_itemsets(scratch.keep(df), 2, ["pay"], scratch), expected)


@pytest.mark.parametrize(
    "solved_directly", [100, 0], ids=["normal equations", "iterative"]
)
def test_ridge_solvers_match_exact_solution(
    spark, scratch, monkeypatch, solved_directly
):
    monkeypatch.setattr(regression, "MOST_FEATURES_SOLVED_DIRECTLY", solved_directly)
    rng = random.Random(6)
    features = [{"always", *rng.sample("abcdef", rng.randint(0, 4))} for _ in range(40)]
    labels = [
        len(row_features & {"a", "b"}) + rng.random() for row_features in features
    ]
    train_df = spark.createDataFrame(
        list(zip(map(list, features), labels)), "features array<string>, label double"
    )
    model = regression.fit_ridge(scratch.keep(train_df), penalty=1.0)
    assert model.weights() == pytest.approx(solve_ridge(features, labels), abs=1e-5)
