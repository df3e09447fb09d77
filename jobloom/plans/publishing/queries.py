"""Publishing queries over a folder of tables. Exports are written to scratch space and read back."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.frames import create_literal_df
from jobloom.plans.publishing import (
    dashboard,
    exploration,
    insights,
    refresh,
    report,
    serving,
    star,
    views,
)
from jobloom.plans.warehouse.audits import compute_table_sizes
from jobloom.plans.warehouse.load import load_raw
from jobloom.plans.warehouse.store import open_warehouse, write_warehouse
from jobloom.sources.scratch import Scratch
from jobloom.sources.versions import VersionedFolder
from jobloom.vocabulary import HYBRID, REMOTE

log = logging.getLogger(__name__)


def create_analytic_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create the eleven SQL views in the session and return totals for each."""
    views.create_views(open_warehouse(spark, folder))
    return views.compute_view_totals(spark)


def export_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as CSV and read its fact table back."""
    export = star.export_star(open_warehouse(spark, folder), Scratch(spark).folder)
    return star.read_star_table(spark, export, "fact_jobs")


def export_dashboard_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dashboard documents and count the entries in each."""
    export = dashboard.export_dashboard(
        open_warehouse(spark, folder), Scratch(spark).folder
    )
    return dashboard.exported_entries(spark, export)


def publish_serving_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Release the warehouse under stable names before and after a load, summarizing each release from a new session."""
    scratch = Scratch(spark)
    warehouse_path = scratch.location("warehouse")
    serving_path = scratch.location("served")

    def release_and_summarize() -> list[dict]:
        release_number = serving.release(spark, warehouse_path, serving_path).number
        summary_rows = serving.summarize_release(
            spark.newSession(), serving_path
        ).collect()
        return [{"release_no": release_number, **row.asDict()} for row in summary_rows]

    with VersionedFolder(spark, warehouse_path).publish() as version:
        write_warehouse(version, open_warehouse(spark, folder))
    initial_summary = release_and_summarize()
    load_raw(spark, folder, warehouse_path, incremental=True)
    return create_literal_df(
        spark,
        initial_summary + release_and_summarize(),
        "release_no: int, name: string, entries: bigint, total: bigint",
    )


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ranked tables for the exploratory report and log the input table sizes."""
    warehouse = open_warehouse(spark, folder)
    for name, num_rows, num_columns in compute_table_sizes(warehouse).collect():
        log.info("%s: %d rows, %d columns", name, num_rows, num_columns)
    return exploration.build_ranked_sections(warehouse)


def executive_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return headline findings and caveats for the executive summary."""
    return insights.build_insights(open_warehouse(spark, folder))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh end to end, from fetched pages to exports, and count the rows in each exported star table."""
    return star.exported_rows(
        spark, refresh.refresh(spark, folder, Scratch(spark).folder).star
    )
