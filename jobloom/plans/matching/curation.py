"""Build a curated warehouse for reporting: merge reposts and employer aliases, and null out implausible pay."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from jobloom.functions.pay import is_plausible
from jobloom.operators.frames import count_by, zero_if_null
from jobloom.operators.joins import lookup_join
from jobloom.plans.matching.reposts import employer_groups, repost_clusters
from jobloom.plans.warehouse.model import BRIDGED_DIMENSIONS, Dimension, Warehouse
from jobloom.plans.warehouse.store import open_warehouse, write_warehouse
from jobloom.session import run_concurrently
from jobloom.sources.schemas import WAREHOUSE_SCHEMAS
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import table_location
from jobloom.sources.versions import Version, VersionedFolder
from jobloom.vocabulary import PAY_COLUMN

USD_AMOUNT_COLUMNS = ("salary_min_usd_annual", "salary_max_usd_annual", PAY_COLUMN)


def curate(warehouse: Warehouse, output: str) -> Version:
    """Publish the six curated tables, with no orphaned foreign keys or duplicate bridge rows.

    Each repost cluster keeps the job with the lowest ID, which inherits all of the cluster's skills and countries.
    The audit tables ``merged_jobs`` and ``merged_companies`` map each removed row to its canonical row, and
    ``withheld_pay`` stores the nulled-out amounts for review.
    """
    spark = warehouse.spark
    with Scratch(spark) as scratch, VersionedFolder(spark, output).publish() as version:
        matching_tasks = {
            "clusters": partial(repost_clusters, warehouse),
            "employers": partial(employer_groups, warehouse),
        }
        clusters, employers = scratch.keep_all(
            run_concurrently(spark, matching_tasks)
        ).values()
        canonical_jobs = warehouse.jobs.join(
            clusters.filter("keep"), "job_id", "left_semi"
        )
        aliases = employers.filter(col("company_id") != col("employer_id"))

        def merge_bridge_rows(dimension: Dimension) -> DataFrame:
            clustered_rows = warehouse.links(dimension).join(clusters, "job_id")
            return clustered_rows.select(
                col("cluster_id").alias("job_id"), dimension.id
            ).distinct()

        curated = warehouse.replacing(
            jobs=_apply_corrections(canonical_jobs, employers, warehouse.locations),
            companies=warehouse.companies.join(aliases, "company_id", "left_anti"),
            **{
                dimension.bridge: merge_bridge_rows(dimension)
                for dimension in BRIDGED_DIMENSIONS
            },
        )
        write_warehouse(
            version,
            curated,
            merged_jobs=clusters.filter(~col("keep")).select(
                "job_id", col("cluster_id").alias("kept_job_id")
            ),
            merged_companies=aliases.select("company_id", "employer_id"),
            withheld_pay=canonical_jobs.filter(~is_plausible(col(PAY_COLUMN))).select(
                "job_id", "job_url", *USD_AMOUNT_COLUMNS
            ),
        )
    return version


def read_curated_jobs(spark: SparkSession, version: Version) -> DataFrame:
    """Return each curated job with its dimension names, merged posting count and whether its pay was withheld."""
    merged_jobs = spark.read.parquet(table_location(version.folder, "merged_jobs"))
    withheld_pay = spark.read.parquet(table_location(version.folder, "withheld_pay"))
    jobs = (
        open_warehouse(spark, version.folder)
        .named_jobs()
        .join(
            count_by(merged_jobs, col("kept_job_id").alias("job_id"), name="reposts"),
            "job_id",
            "left",
        )
        .join(
            withheld_pay.select("job_id", col(PAY_COLUMN).alias("withheld")),
            "job_id",
            "left",
        )
    )
    return jobs.select(
        "job_id",
        "job_url",
        (zero_if_null("reposts") + 1).alias("merged_postings"),
        "company_id",
        "company_name",
        "primary_country",
        PAY_COLUMN,
        col("withheld").isNotNull().alias("pay_withheld"),
        "skills",
        "countries",
    )


def _apply_corrections(
    jobs: DataFrame, employers: DataFrame, locations: DataFrame
) -> DataFrame:
    location_lookup = locations.select(
        col("location_id").alias("primary_location_id"), "location_id"
    )
    with_employer = lookup_join(
        jobs, employers.select("company_id", "employer_id"), "company_id", "left"
    )
    is_valid_pay = col(PAY_COLUMN).isNull() | is_plausible(col(PAY_COLUMN))
    corrections = {
        "company_id": col("employer_id"),
        "primary_location_id": col("location_id"),
        **{column: when(is_valid_pay, col(column)) for column in USD_AMOUNT_COLUMNS},
    }
    with_location = lookup_join(
        with_employer, location_lookup, "primary_location_id", "left"
    )
    return with_location.withColumns(corrections).select(
        *WAREHOUSE_SCHEMAS["jobs"].names
    )
