"""Test source targets against iterative reallocation, and quota splitting against hypergeometric moments."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from jobloom.llm import queries
from jobloom.llm.hypergeometric import hypergeometric, split_quotas
from jobloom.llm.mixing import MixPlan, MixConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_table_folder,
    make_dataframe,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_rows


def reference_capped_allocation(
    sizes: dict, weights: dict, total: float, epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (total - sum(capped.values())) * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: epochs * sizes[source]
            for source in shares
            if shares[source] > epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_mix_is_deterministic_and_within_half_a_document_of_source_targets(
    spark, tmp_path
):
    rng = random.Random(1)
    names = ["", "B", "a", "empty", "hot", "é", "￮", "😀", None]
    sources = (
        rng.choices(names, [3, 1, 6, 0, 20, 2, 5, 5, 4], k=1500)
        + ["empty"] * 3
        + ["a"] * 7
    )
    rows = documents(
        [*("w " * rng.randrange(300) for _ in range(1500)), *EDGE_CASE_TEXTS],
        source=sources,
    )
    folder = write_table_folder(tmp_path, rows)
    mixed = collect_rows(queries.mix_sources(spark, folder))
    assert {row["doc_id"]: row["size"] for row in mixed} == {
        row["doc_id"]: len(tokenize_words(row["text"])) for row in rows
    }
    sizes = {
        name: sum(row["size"] for row in mixed if row["source"] == name)
        for name in names
    }
    targets = reference_capped_allocation(
        sizes, dict(zip(names, [3, 1, 2] * 3)), 1.5 * sum(sizes.values()), epochs=2
    )
    for row in mixed:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    for name in names:
        assert (
            abs(
                sum(row["taken"] for row in mixed if row["source"] == name)
                - targets[name]
            )
            <= 150
        )
    assert_same_rows(
        queries.mix_sources(spark, write_table_folder(tmp_path, rows[::-1])), mixed
    )


def test_shards_are_balanced_mix_sources_and_contain_each_sampled_copy_once(spark):
    rows = documents(
        [f"w {n}" for n in range(900)],
        source=["a"] * 300 + ["b"] * 500 + ["unweighted"] * 100,
    )
    rows += documents(
        ["x y", "x y", "p q", "r s"], [5000, 5000, None, None], source=["c"] * 4
    )
    weights_df = spark.createDataFrame(
        [("a", 5.0), ("b", 1.0), ("c", 9.0)], "source string, weight double"
    )
    config = MixConfig(share=1.0, most_epochs=2, block_words=4, shard_blocks=40)
    sampled = collect_rows(
        MixPlan(
            with_clashing_columns(make_dataframe(spark, rows)), weights_df, config
        ).documents()
    )
    assert Counter(row["source"] for row in sampled) == {"a": 600, "b": 296, "c": 8}
    assert (
        len({(row["doc_id"], row["epoch"]) for row in sampled if row["source"] != "c"})
        == 896
    )
    assert {row["size"] for row in sampled} == {"extra"}
    shard_sizes = Counter(row["shard"] for row in sampled)
    assert (
        len(shard_sizes) == 12
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 4
    )
    assert all(
        {"a", "b"} <= {row["source"] for row in sampled if row["shard"] == shard}
        for shard in shard_sizes
    )


def test_split_quotas_assigns_each_slot_once_with_hypergeometric_variance(spark):
    counts, n_shards = [20_000, 0, 9_997, 3], 300
    quotas_df = spark.range(1).select(lit(counts).cast("array<long>").alias("counts"))
    allocations = (
        split_quotas(quotas_df, sum(counts), n_shards, seed=1)
        .orderBy("shard")
        .collect()
    )
    for source_no, quota in enumerate(counts):
        source_rows = [row for row in allocations if row.source_no == source_no]
        assert [
            slot
            for row in source_rows
            for slot in range(row.first, row.first + row["count"])
        ] == list(range(quota))
    assert {
        sum(row["count"] for row in allocations if row.shard == shard)
        for shard in range(n_shards)
    } == {100}
    variance = statistics.pvariance(
        row["count"] for row in allocations if row.source_no == 0
    )
    assert variance == pytest.approx(100 * 2 / 3 * 1 / 3, rel=0.25)


def test_hypergeometric_sampler_inverts_the_exact_cdf(spark):
    population, successes, draws = (lit(value).cast("long") for value in (20, 15, 9))
    samples = (
        spark.range(2000)
        .select(hypergeometric(population, successes, draws, (col("id") + 0.5) / 2000))
        .collect()
    )
    frequencies = Counter(row[0] for row in samples)
    for k in range(10):
        assert (
            abs(
                frequencies[k]
                - 2000 * math.comb(15, k) * math.comb(5, 9 - k) / math.comb(20, 9)
            )
            <= 1
        )
