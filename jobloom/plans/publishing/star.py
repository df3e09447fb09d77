"""Export the warehouse as a star schema of seven CSV tables for BI tools."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from jobloom.functions.dates import date_key
from jobloom.operators.frames import union_with_label
from jobloom.plans.analytics.trends import build_calendar
from jobloom.plans.warehouse.model import Warehouse
from jobloom.session import run_concurrently
from jobloom.sources.csv_tables import read_csv, write_csv_tables
from jobloom.sources.schemas import WAREHOUSE_SCHEMAS
from jobloom.sources.versions import Version, VersionedFolder
from jobloom.vocabulary import PAY_COLUMN

# The job columns of the exported fact table, in the order that BI reports rely on.
FACT_COLUMNS = (
    "job_id",
    "job_url",
    "job_title",
    "company_id",
    "primary_location_id",
    "city",
    "salary_min_usd_annual",
    "salary_max_usd_annual",
    PAY_COLUMN,
    "salary_currency",
    "employment_type",
    "work_setup",
    "experience_level",
    "posting_date",
    "valid_through",
)

# Maps each exported dimension and bridge table to its source table in the warehouse.
COPIED_TABLES = {
    "dim_companies": "companies",
    "dim_skills": "skills",
    "dim_locations": "locations",
    "bridge_job_skills": "job_skills",
    "bridge_job_locations": "job_locations",
}


def build_star_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {
        "fact_jobs": warehouse.jobs.select(
            *FACT_COLUMNS, date_key("posting_date").alias("date_key")
        ),
        "dim_date": build_calendar(warehouse),
        **{
            name: warehouse.table(table).select(*WAREHOUSE_SCHEMAS[table].names)
            for name, table in COPIED_TABLES.items()
        },
    }


def export_star(warehouse: Warehouse, output: str, **facts: Any) -> Version:
    """Publish the seven tables. The manifest records each table's row count and schema."""
    with VersionedFolder(warehouse.spark, output).publish(**facts) as version:
        version.facts.update(write_star(warehouse, version.folder))
    return version


def write_star(warehouse: Warehouse, folder: str) -> dict[str, dict]:
    """Write the tables to ``folder``, where they must not exist yet, and return their schemas and row counts."""
    spark = warehouse.spark
    tables = build_star_tables(warehouse)
    actions = {
        "files": partial(write_csv_tables, spark, folder, tables),
        "rows": _sizes(tables).collect,
    }
    return {
        "columns": {
            name: df.schema.toNullable().toDDL() for name, df in tables.items()
        },
        "rows": dict(run_concurrently(spark, actions)["rows"]),
    }


def read_star_table(spark: SparkSession, export: Version, name: str) -> DataFrame:
    """Read an exported CSV table as a BI tool would."""
    return read_csv(
        spark, export.folder, name, StructType.fromDDL(export.facts["columns"][name])
    )


def exported_rows(spark: SparkSession, export: Version) -> DataFrame:
    """Read back each exported table and return its row count."""
    return _sizes(
        {name: read_star_table(spark, export, name) for name in export.facts["columns"]}
    )


def _sizes(tables: dict[str, DataFrame]) -> DataFrame:
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")
