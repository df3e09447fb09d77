"""Detect reposted jobs, which often use a different spelling of the company name.

Jobs share an *offer* key if title (case-insensitive), primary country, currency and both salary bounds are equal.
A *variant* is an offer combined with a normalized company name (``stem``). Only variants are compared and linked,
so any number of duplicate postings collapse into a single graph node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    min_by,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from jobloom.functions.text import normalize_name
from jobloom.operators.components import connected_components
from jobloom.operators.frames import count_by, zero_if_null
from jobloom.operators.joins import lookup_join
from jobloom.operators.near_names import find_similar_name_pairs
from jobloom.operators.pairing import block_join
from jobloom.plans.cleaning.rates import has_salary
from jobloom.plans.warehouse.model import COMPANY, Warehouse
from jobloom.sources.scratch import Scratch


@dataclass(frozen=True)
class _OfferMatches:
    """Intermediate results: jobs with an offer and a company, companies per variant, and similar-name variant pairs."""

    listings: DataFrame
    posters: DataFrame
    near: DataFrame
    scratch: Scratch


def repost_pairs(warehouse: Warehouse) -> DataFrame:
    """Return pairs of jobs with the same offer from different companies with similar names.

    Companies are paired before jobs are joined, so the job joins only produce rows that belong in the result. The
    company with more jobs is joined second, so its jobs stay distributed across tasks and the smaller side is moved.
    """
    matches = _match_offers(warehouse)
    multi_company_variants = count_by(
        matches.posters, "variant", name="companies"
    ).filter(col("companies") > 1)
    variant_pairs = matches.near.union(
        multi_company_variants.select("variant", "variant", lit(0))
    )
    posters = matches.posters.select(
        "variant", struct("postings", "variant", "company_id").alias("poster")
    )
    pairs, posters = matches.scratch.keep_all(
        {"pairs": variant_pairs, "posters": posters}
    ).values()
    for side in "ab":
        pairs = block_join(
            pairs, posters.toDF(f"node_{side}", side), f"node_{side}", matches.scratch
        )
    unique_pairs = pairs.filter(
        (col("node_a") != col("node_b")) | (col("a") < col("b"))
    )
    pairs = matches.scratch.keep(
        unique_pairs.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b"), "distance"
        )
    )
    join_keys = ["variant", "company_id"]
    for side in "ab":
        jobs = matches.listings.select(
            *join_keys, struct("job_id", "company_name").alias(f"job_{side}")
        )
        keyed_pairs = pairs.withColumns({name: col(side)[name] for name in join_keys})
        pairs = lookup_join(jobs, keyed_pairs, join_keys, spread_by=f"job_{side}")
    lower_job = least("job_a", "job_b")
    higher_job = greatest("job_a", "job_b")
    return pairs.select(
        lower_job["job_id"].alias("job_id_a"),
        higher_job["job_id"].alias("job_id_b"),
        lower_job["company_name"].alias("company_a"),
        higher_job["company_name"].alias("company_b"),
        col("distance").alias("name_distance"),
    )


def repost_clusters(warehouse: Warehouse) -> DataFrame:
    """Assign each job to a repost cluster by transitive name matches. ``keep`` flags the lowest job id per cluster."""
    matches = _match_offers(warehouse)
    components = connected_components(
        matches.near.select("node_a", "node_b"), matches.scratch
    ).toDF("variant", "chain")
    job_components = matches.scratch.keep(
        lookup_join(
            matches.listings, matches.scratch.keep(components), "variant", "left"
        ).select("job_id", coalesce("chain", "variant").alias("chain"))
    )
    clusters = job_components.groupBy("chain").agg(
        F.min("job_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    reposts = lookup_join(
        job_components, clusters.filter(col("cluster_size") > 1), "chain"
    )
    cluster_id = coalesce("cluster_id", "job_id")
    return warehouse.jobs.join(reposts, "job_id", "left").select(
        "job_id",
        cluster_id.alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
        (cluster_id == col("job_id")).alias("keep"),
    )


def employer_groups(warehouse: Warehouse) -> DataFrame:
    """Resolve each company to an employer group based on reposts. A group is named after its lowest-id company."""
    matches = _match_offers(warehouse)
    # Link each company to its variant's lowest company id, so the edge count stays linear in the number of posters.
    hubs = matches.posters.groupBy("variant").agg(F.min("company_id").alias("hub"))
    intra_edges = lookup_join(
        matches.posters, hubs, "variant", spread_by="company_id"
    ).select("company_id", "hub")
    inter_edges = matches.near.join(hubs.toDF("node_a", "hub_a"), "node_a").join(
        hubs.toDF("node_b", "hub_b"), "node_b"
    )
    components = connected_components(
        intra_edges.union(inter_edges.select("hub_a", "hub_b")), matches.scratch
    )

    members = matches.scratch.keep(
        warehouse.names(COMPANY)
        .join(components.toDF("company_id", "employer_id"), "company_id", "left")
        .join(count_by(warehouse.jobs, "company_id"), "company_id", "left")
        .withColumn("employer_id", coalesce("employer_id", "company_id"))
    )
    employers = members.groupBy("employer_id").agg(
        min_by("company_name", "company_id").alias("employer_name"),
        count("*").alias("group_size"),
        zero_if_null(F.sum("postings")).alias("group_postings"),
    )
    return lookup_join(
        members, employers, "employer_id", spread_by="company_id"
    ).select("company_id", *employers.columns)


def _match_offers(warehouse: Warehouse) -> _OfferMatches:
    scratch = Scratch(warehouse.spark)
    # Adding zero normalizes -0.0 to 0.0 so both hash to the same key.
    offer_fields = {
        "title": lower("job_title"),
        "location": col("primary_location_id"),
        "currency": col("salary_currency"),
        "low": col("salary_min") + 0.0,
        "high": col("salary_max") + 0.0,
    }
    stem = col("stem")
    # A name with no letters or digits must not match any other, so that company gets its own variant.
    variant_key = _hash_key(
        **offer_fields, stem=stem, company=when(stem == "", col("company_id"))
    )
    jobs_with_offer = warehouse.jobs.filter(
        col("primary_location_id").isNotNull() & has_salary()
    )
    listings = scratch.keep(
        lookup_join(jobs_with_offer, warehouse.names(COMPANY), "company_id")
        .withColumn("stem", normalize_name("company_name"))
        .select(
            "job_id",
            "company_id",
            "company_name",
            stem,
            _hash_key(**offer_fields).alias("offer"),
            variant_key.alias("variant"),
        )
    )
    candidates = listings.filter(stem != "")
    similar_pairs = find_similar_name_pairs(
        candidates.select("offer", "stem", "variant").distinct(),
        "offer",
        "stem",
        "variant",
        scratch,
    )
    return _OfferMatches(
        listings, count_by(candidates, "variant", "company_id"), similar_pairs, scratch
    )


def _hash_key(**columns: Column) -> Column:
    """Return a null-safe 128-bit hash key of the given columns."""
    serialized = to_json(
        struct(*[column.alias(name) for name, column in columns.items()])
    )
    return unhex(substring(sha2(serialized, 256), 1, 32))
