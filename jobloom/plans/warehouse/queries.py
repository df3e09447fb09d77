"""Warehouse queries over a folder of tables. Loads start from the folder's warehouse and write to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from jobloom.operators.frames import union_with_label, union_all
from jobloom.plans.cleaning.postings import (
    RECORD_ORDER,
    deduplicate_by_url,
    with_clean_names,
)
from jobloom.plans.warehouse import audits, suggestions
from jobloom.plans.warehouse.load import load_raw
from jobloom.plans.warehouse.merge import (
    MergePlan,
    filter_accepted,
    build_new_dimension_rows,
)
from jobloom.plans.warehouse.model import (
    BRIDGED_DIMENSIONS,
    COMPANY,
    DIMENSIONS,
    Dimension,
    Warehouse,
)
from jobloom.plans.warehouse.retag import plan_retagging
from jobloom.plans.warehouse.store import open_warehouse
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import has_table, read_table, table_location
from jobloom.sources.versions import VersionedFolder, publish_tables
from jobloom.vocabulary import PAY_COLUMN


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and load the raw postings, then return every job labeled ``inserted``, ``updated`` or ``kept``."""
    output = Scratch(spark).folder
    version = load_raw(spark, folder, output, seed=folder)
    loaded_jobs = spark.read.parquet(table_location(version.folder, "loaded_jobs"))
    jobs = (
        open_warehouse(spark, output)
        .named_jobs()
        .join(loaded_jobs, "job_id", "left")
        .fillna({"change": "kept"})
    )
    return jobs.select(
        "job_url",
        "job_id",
        "change",
        "job_title",
        "company_name",
        "primary_country",
        PAY_COLUMN,
        "posting_date",
        "skills",
        "countries",
    )


def merge_dimensions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge new names from the raw postings into the three dimensions, publish them, and return all their rows."""
    # The jobs and bridge tables are read, if present, only so that new ids do not collide with their foreign keys.
    current_folder = VersionedFolder(spark, folder).current_folder()
    missing_tables = [
        name
        for name in ("jobs", "job_skills", "job_locations")
        if not has_table(spark, current_folder, name)
    ]
    scratch = Scratch(spark)
    warehouse = open_warehouse(spark, folder).emptying(*missing_tables)
    new_rows = build_new_dimension_rows(
        warehouse, filter_accepted(_read_incoming_names(spark, folder, scratch))
    )
    tables = {
        name: warehouse.table(name).unionByName(df) for name, df in new_rows.items()
    }
    merged = publish_tables(spark, output or scratch.location("merged"), tables)

    def list_dimension_rows(dimension: Dimension) -> DataFrame:
        existing_ids = warehouse.table(dimension.table).select(
            dimension.id, lit(True).alias("stored")
        )
        joined = merged[dimension.table].join(existing_ids, dimension.id, "left")
        return joined.select(
            col(dimension.name).alias("name"),
            col(dimension.id).alias("id"),
            (col("company_url") if dimension is COMPANY else lit(None)).alias(
                "company_url"
            ),
            col("stored").isNull().alias("created"),
        )

    return union_with_label(
        {dimension.label: list_dimension_rows(dimension) for dimension in DIMENSIONS},
        "dimension",
    )


def replace_bridge_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish both bridge tables in their post-load state, and return the bridge row changes for the incoming jobs.

    The referenced jobs, skills and countries are also published; new jobs have only their id and URL populated.
    """
    scratch = Scratch(spark)
    merge_plan = MergePlan.plan(
        open_warehouse(spark, folder),
        _read_incoming_names(spark, folder, scratch),
        scratch,
        BRIDGED_DIMENSIONS,
    )
    new_jobs = merge_plan.keys.filter("is_new").select("job_id", "job_url")
    tables = {
        name: merge_plan.merged().table(name)
        for d in BRIDGED_DIMENSIONS
        for name in (d.table, d.bridge)
    }
    tables["jobs"] = merge_plan.stored.jobs.unionByName(
        new_jobs, allowMissingColumns=True
    )
    publish_tables(spark, output or scratch.location("merged"), tables)
    return merge_plan.link_changes()


def load_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run two consecutive loads of the raw postings; return each one's insert, update, reject and create counts."""
    scratch = Scratch(spark)
    # The bridge tables do not affect the counts.
    warehouse = open_warehouse(spark, folder).emptying("job_skills", "job_locations")
    first_plan = MergePlan.plan(
        warehouse, _read_incoming_names(spark, folder, scratch), scratch
    )
    second_plan = MergePlan.plan(
        _merge_names_and_links(first_plan), first_plan.cleaned, scratch
    )
    return union_all(
        merge_plan.statistics().select(lit(load_no).alias("load_no"), "*")
        for load_no, merge_plan in enumerate((first_plan, second_plan), start=1)
    )


def retag_skills_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rerun skill detection on all existing jobs, publish the corrected tables, and return the changed tags."""
    scratch = Scratch(spark)
    warehouse = open_warehouse(spark, folder, for_parsing="jobs")
    retag_plan = plan_retagging(
        warehouse, read_table(spark, folder, "skill_keywords"), scratch
    )
    publish_tables(spark, output or scratch.location("retagged"), retag_plan.tables)
    return retag_plan.changes


def suggest_skill_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest new skill keywords from words listed alongside known skills in job descriptions."""
    return suggestions.suggest_keywords(
        open_warehouse(spark, folder, for_parsing="jobs")
    )


def warehouse_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned references for each relationship."""
    return audits.check_referential_integrity(open_warehouse(spark, folder))


def warehouse_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count uniqueness violations in ids, names, URLs and bridge key pairs."""
    return audits.count_duplicate_keys(open_warehouse(spark, folder))


def warehouse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each table and the fill rate of each of its columns."""
    return audits.profile_columns(open_warehouse(spark, folder))


def _read_deduplicated_records(
    spark: SparkSession, folder: str, *fields: str
) -> DataFrame:
    records = deduplicate_by_url(read_table(spark, folder, "raw_postings"), *fields)
    return records.withColumn("arrival", struct(*RECORD_ORDER))


def _read_incoming_names(
    spark: SparkSession, folder: str, scratch: Scratch
) -> DataFrame:
    """Read and clean only the posting columns needed to resolve names, ids and bridge rows."""
    records = _read_deduplicated_records(
        spark,
        folder,
        "job_title",
        "company",
        "company_url",
        "country",
        "required_skills",
    )
    return scratch.keep(
        with_clean_names(records).drop(
            "job_title", "company", "country", "required_skills"
        )
    )


def _merge_names_and_links(merge_plan: MergePlan) -> Warehouse:
    """Return the merged warehouse with only the id and URL populated for incoming jobs."""
    empty_jobs = merge_plan.stored.jobs.limit(0)
    return merge_plan.merged(
        jobs=empty_jobs.unionByName(
            merge_plan.keys.select("job_id", "job_url"), allowMissingColumns=True
        )
    )
