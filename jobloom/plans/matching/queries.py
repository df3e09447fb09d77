"""Duplicate detection queries over the warehouse in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans.matching import curation, names, reposts
from jobloom.plans.warehouse.store import open_warehouse
from jobloom.sources.scratch import Scratch


def repost_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of postings for the same job under two variants of an employer's name."""
    return reposts.repost_pairs(open_warehouse(spark, folder))


def repost_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each job to a repost cluster and flag the canonical posting in each cluster."""
    return reposts.repost_clusters(open_warehouse(spark, folder))


def employer_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group companies linked by reposts into employers and recompute each employer's job count."""
    return reposts.employer_groups(open_warehouse(spark, folder))


def similar_employer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find company pairs whose names are similar enough that they may be the same employer."""
    return names.find_similar_companies(
        open_warehouse(spark, folder, for_parsing="companies").companies
    )


def curate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the warehouse with reposts and aliases merged and implausible pay nulled out, and return its jobs."""
    return curation.read_curated_jobs(
        spark, curation.curate(open_warehouse(spark, folder), Scratch(spark).folder)
    )
