"""Named SQL views over the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from jobloom.operators.frames import count_by, union_with_label, zero_if_null
from jobloom.plans.analytics import browsing, demand, pay, skills, trends
from jobloom.plans.warehouse.model import COMPANY, LOCATION, Warehouse


class ViewDefinition(NamedTuple):
    """A view's builder function and job count column. ``count_column`` is None if the view has one row per job."""

    build: Callable[[Warehouse], DataFrame]
    count_column: str | None = "postings"


VIEWS = {
    "v_jobs_enriched": ViewDefinition(browsing.enriched_jobs, None),
    "v_skill_demand": ViewDefinition(demand.skill_demand),
    "v_top_companies": ViewDefinition(
        lambda warehouse: demand.count_postings_by(warehouse, COMPANY)
    ),
    "v_country_demand": ViewDefinition(
        lambda warehouse: demand.count_postings_by(warehouse, LOCATION)
    ),
    "v_salary_by_skill": ViewDefinition(skills.salary_by_skill, "n_salaried_postings"),
    "v_salary_by_experience": ViewDefinition(
        pay.salary_by_experience, "n_total_postings"
    ),
    "v_experience_distribution": ViewDefinition(
        lambda warehouse: count_by(warehouse.jobs, "experience_level")
    ),
    "v_work_setup_distribution": ViewDefinition(
        lambda warehouse: count_by(warehouse.jobs, "work_setup")
    ),
    "v_employment_type_distribution": ViewDefinition(
        lambda warehouse: count_by(warehouse.jobs, "employment_type")
    ),
    "v_monthly_trend": ViewDefinition(trends.monthly_postings),
    "v_skill_cooccurrence": ViewDefinition(skills.cooccurrence, "co_occurrences"),
}


def create_views(warehouse: Warehouse) -> None:
    """Create or replace all views as temporary views in the warehouse's Spark session."""
    for name, view in VIEWS.items():
        view.build(warehouse).createOrReplaceTempView(name)


def build_views_script() -> str:
    """Return Spark SQL defining the same views over the six warehouse tables, for sessions without this library."""
    return Path(__file__).with_suffix(".sql").read_text(encoding="utf-8")


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Return each registered view's row count and the sum of its count column."""
    totals = {
        name: spark.table(name).agg(
            count("*").alias("row_count"),
            zero_if_null(F.sum(view.count_column or lit(1))).alias("total"),
        )
        for name, view in VIEWS.items()
    }
    return union_with_label(totals, "view_name")
