"""Tests for repost matching on skewed data, where one offer has too many companies for pairwise comparison."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql.functions import spark_partition_id

from jobloom.catalog import QUERIES
from jobloom.operators.near_names import SMALL_GROUP_THRESHOLD
from tests.support import assert_same_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def hot_offer_folder(tmp_path_factory):
    rng = random.Random(11)
    stems = sorted(
        {
            "".join(rng.choices("abcé", k=rng.randint(5, 12)))
            for _ in range(SMALL_GROUP_THRESHOLD + 30)
        }
    )
    assert len(stems) > SMALL_GROUP_THRESHOLD
    variants = [f"{stem.upper()}!" for stem in stems[:5]] + [
        f"{stem} Holdings" for stem in stems[:20]
    ]
    names = [*stems, *variants, "?", "!"]
    company_ids = [*range(len(names)), *[0] * 20, len(names) - 1]
    offer = {"job_title": "Analyst", "primary_location_id": 1, "salary_min": 50_000.0}
    return write_tables(
        tmp_path_factory.mktemp("hot_offer"),
        companies=[
            {"company_id": id_, "company_name": name} for id_, name in enumerate(names)
        ],
        jobs=[
            offer | {"job_id": id_, "company_id": company_id}
            for id_, company_id in enumerate(reversed(company_ids))
        ],
    )


@pytest.mark.parametrize(
    "name", ["repost_pairs", "repost_clusters", "employer_alias_groups"]
)
def test_finds_all_matches_for_skewed_offer(spark, hot_offer_folder, name):
    assert_same_rows(
        QUERIES[name](spark, hot_offer_folder), run_sql(hot_offer_folder, name)
    )


@pytest.mark.parametrize("direction", [1, -1], ids=["start", "end"])
def test_names_with_long_common_prefix_or_suffix_match_only_their_variants(
    spark, tmp_path, direction
):
    rng = random.Random(12)
    prefix = "".join(rng.choices(string.ascii_lowercase, k=48))
    names = [
        prefix + "".join(rng.choices(string.ascii_lowercase, k=10))
        for _ in range(5_000)
    ]
    names += [
        "12" + names[0],
        names[1][:20] + names[1][21:-1] + "3",
        names[2] + "holdings",
    ]
    offer = {"job_title": "Analyst", "primary_location_id": 1, "salary_min": 50_000.0}
    folder = write_tables(
        tmp_path,
        companies=[
            {"company_id": id_, "company_name": name[::direction]}
            for id_, name in enumerate(names)
        ],
        jobs=[offer | {"job_id": id_, "company_id": id_} for id_ in range(len(names))],
    )
    pairs = {
        (row.job_id_a, row.job_id_b)
        for row in QUERIES["repost_pairs"](spark, folder).collect()
    }
    assert pairs == {(0, 5_000), (1, 5_001)} | (
        {(2, 5_002)} if direction == 1 else set()
    )


def test_pairs_with_identical_stems_are_distributed_across_partitions(spark, tmp_path):
    companies = [
        {"company_id": id_, "company_name": "Acme Data" + "!" * id_}
        for id_ in range(1_500)
    ]
    pairs = QUERIES["similar_employer_names"](
        spark, write_tables(tmp_path, companies=companies)
    )
    partition_sizes = [
        size for _, size in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == pairs.distinct().count() == 1_500 * 1_499 // 2
    assert len(partition_sizes) >= 6 and max(partition_sizes) < sum(partition_sizes) / 3
