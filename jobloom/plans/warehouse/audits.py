"""Data quality checks for the warehouse's unenforced key constraints and column completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from jobloom.operators.frames import count_by, union_with_label, union_all, zero_if_null
from jobloom.plans.warehouse.model import BRIDGED_DIMENSIONS, DIMENSIONS, Warehouse


def check_referential_integrity(warehouse: Warehouse) -> DataFrame:
    """Count the rows ``checked`` and the orphaned references (``violations``) for each relationship."""
    jobs = warehouse.jobs
    job_skills = warehouse.job_skills
    job_locations = warehouse.job_locations
    primary_locations = jobs.select(
        "job_id", col("primary_location_id").alias("location_id")
    )
    checks = {
        "job_company": _count_orphaned_references(
            jobs, warehouse.companies, "company_id"
        ),
        "job_primary_location": _count_orphaned_references(
            primary_locations, warehouse.locations, "location_id"
        ),
        "primary_in_bridge": _count_orphaned_references(
            primary_locations, job_locations, "job_id", "location_id"
        ),
        "skill_link_job": _count_orphaned_references(job_skills, jobs, "job_id"),
        "skill_link_skill": _count_orphaned_references(
            job_skills, warehouse.skills, "skill_id"
        ),
        "location_link_job": _count_orphaned_references(job_locations, jobs, "job_id"),
        "location_link_location": _count_orphaned_references(
            job_locations, warehouse.locations, "location_id"
        ),
        "company_used": _count_orphaned_references(
            warehouse.companies, jobs.select("company_id").distinct(), "company_id"
        ),
    }
    return union_with_label(checks, "check_name")


def count_duplicate_keys(warehouse: Warehouse) -> DataFrame:
    """Count the duplicated values and surplus rows for each key that should be unique.

    Parquet does not enforce uniqueness, and most reports count each bridge row as one job.
    """
    unique_keys = [("jobs", ["job_id"]), ("jobs", ["job_url"])]
    unique_keys += [
        (dimension.table, [column])
        for dimension in DIMENSIONS
        for column in (dimension.id, dimension.name)
    ]
    unique_keys += [
        (dimension.bridge, ["job_id", dimension.id]) for dimension in BRIDGED_DIMENSIONS
    ]
    return union_all(
        count_by(warehouse.table(table_name), *key_columns, name="rows").agg(
            lit(table_name).alias("table_name"),
            lit(", ".join(key_columns)).alias("key"),
            count_if(col("rows") > 1).alias("repeated_values"),
            zero_if_null(F.sum(col("rows") - 1)).alias("surplus_rows"),
        )
        for table_name, key_columns in unique_keys
    )


def profile_columns(warehouse: Warehouse) -> DataFrame:
    """Return the table size and fill rate (fraction of non-null values) for every column of every table."""
    return union_with_label(
        {name: _compute_fill_rates(df) for name, df in warehouse.tables().items()},
        "table_name",
    )


def compute_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row and column counts of each table."""
    sizes = {
        name: df.agg(
            count("*").alias("table_rows"), lit(len(df.columns)).alias("table_columns")
        )
        for name, df in warehouse.tables().items()
    }
    return union_with_label(sizes, "table_name")


def _count_orphaned_references(
    child_df: DataFrame, parent_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Count total and orphaned references, aggregating before the join so that a hot key is looked up only once."""
    reference_counts = count_by(
        child_df.dropna(subset=list(join_keys)), *join_keys, name="references"
    )
    joined = reference_counts.join(
        parent_df.select(*join_keys, lit(True).alias("found")), list(join_keys), "left"
    )
    return joined.agg(
        zero_if_null(F.sum("references")).alias("checked"),
        zero_if_null(F.sum(when(col("found").isNull(), col("references")))).alias(
            "violations"
        ),
    )


def _compute_fill_rates(df: DataFrame) -> DataFrame:
    counts = df.agg(
        count("*").alias("table_rows"),
        *[count(name).alias(name) for name in df.columns],
    )
    return counts.unpivot("table_rows", df.columns, "column_name", "filled").select(
        "column_name",
        "table_rows",
        lit(len(df.columns)).alias("table_columns"),
        "filled",
        try_divide("filled", "table_rows").alias("coverage"),
    )
