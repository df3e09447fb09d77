"""Build the dataset for each visual in the seven-page BI report, using one slicer selection shared by all pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, desc, format_string, lit

from jobloom.operators.frames import count_by, scalar_aggregate, row_count, union_all
from jobloom.operators.ranking import top_k
from jobloom.plans.analytics import demand, employers, pay, skills, slicers, trends
from jobloom.plans.analytics.slicers import Selection
from jobloom.plans.warehouse.model import (
    BRIDGED_DIMENSIONS,
    LOCATION,
    SKILL,
    Dimension,
    Warehouse,
)
from jobloom.session import run_concurrently
from jobloom.sources.scratch import Scratch
from jobloom.sources.tables import table_location, write_tables
from jobloom.sources.versions import Version, VersionedFolder
from jobloom.vocabulary import PAY_COLUMN

TOP_N = 15


def write_report(warehouse: Warehouse, selection: Selection, output: str) -> Version:
    """Publish one table per visual as ``PAGE/VISUAL.parquet``. The manifest records the selection and the schemas."""
    spark = warehouse.spark
    with Scratch(spark) as scratch, VersionedFolder(spark, output).publish(
        selection=asdict(selection)
    ) as version:
        visuals = _build_visuals(warehouse, selection, scratch)
        write_tables(spark, version.folder, visuals)
        version.facts["columns"] = {
            name: df.schema.toNullable().toDDL() for name, df in visuals.items()
        }
    return version


def read_visual(spark: SparkSession, report: Version, name: str) -> DataFrame:
    """Read the table for the visual named ``PAGE/VISUAL``."""
    return spark.read.schema(report.facts["columns"][name]).parquet(
        table_location(report.folder, name)
    )


def summarize_report(spark: SparkSession, report: Version) -> DataFrame:
    """Read back each published visual and return its columns and row count."""

    def summarize_visual(name: str) -> DataFrame:
        (page, visual), df = name.split("/"), read_visual(spark, report, name)
        return df.agg(
            lit(page).alias("page"),
            lit(visual).alias("visual"),
            lit(", ".join(df.columns)).alias("columns"),
            count("*").alias("row_count"),
        )

    return union_all(map(summarize_visual, report.facts["columns"]))


def _apply_slicers(
    warehouse: Warehouse, selection: Selection, scratch: Scratch
) -> Warehouse:
    """Materialize the selected jobs and their bridge rows to avoid re-evaluating the slicers for each visual."""
    if selection.jobs(warehouse) is warehouse.jobs:
        return warehouse
    sliced = warehouse.restricted_to(
        scratch.keep(selection.jobs(warehouse).drop("job_description"))
    )
    return sliced.replacing(
        **scratch.keep_all(
            {d.bridge: sliced.table(d.bridge) for d in BRIDGED_DIMENSIONS}
        )
    )


def _filter_dimension(
    warehouse: Warehouse, dimension: Dimension, names: Sequence[str]
) -> DataFrame:
    df = warehouse.table(dimension.table)
    return df.filter(col(dimension.name).isin(*names)) if names else df


def _build_visuals(
    warehouse: Warehouse, selection: Selection, scratch: Scratch
) -> dict[str, DataFrame]:
    sliced = _apply_slicers(warehouse, selection, scratch)
    # The skill and country slicers also filter the dimension values shown in the visuals.
    dimension_filtered = sliced.replacing(
        skills=_filter_dimension(warehouse, SKILL, selection.skills),
        locations=_filter_dimension(warehouse, LOCATION, selection.countries),
    )
    without_date_filter = replace(selection, posted_from=None, posted_to=None).apply(
        warehouse
    )
    aggregate_builders = {
        "cards": partial(slicers.measures, sliced, {"report": Selection()}),
        "skill_shares": partial(slicers.skill_shares, warehouse, selection),
        "skill_pay": partial(skills.demand_versus_pay, dimension_filtered),
        "countries": partial(demand.country_demand, dimension_filtered),
        "months": partial(trends.month_over_month, sliced, without_date_filter),
        "companies": partial(employers.scorecards, dimension_filtered),
    }
    aggregates = scratch.keep_all(run_concurrently(warehouse.spark, aggregate_builders))
    cards = aggregates["cards"]
    shares = aggregates["skill_shares"]
    months = aggregates["months"]
    demand_order = [desc("skill_postings"), "skill"]
    # As with the skill shares, the denominator ignores the skill slicer.
    percent = bround(
        col("postings") * 100 / scalar_aggregate(shares, F.max("base_jobs")), 1
    )
    return {
        "executive_summary/cards": cards.select(
            "total_jobs",
            "total_companies",
            "avg_salary",
            "remote_share",
            row_count(dimension_filtered.locations).alias("countries_covered"),
        ),
        "executive_summary/work_setups": count_by(sliced.jobs, "work_setup"),
        "executive_summary/top_skills": top_k(shares, 10, demand_order),
        "executive_summary/postings_by_month": months.select(
            "posting_month", "postings"
        ),
        "executive_summary/headline": top_k(shares, 1, demand_order).select(
            format_string(
                "%s is asked for in %.0f%% of postings.", "skill", col("share") * 100
            ).alias("text")
        ),
        "market_overview/cards": cards.select(
            "total_jobs", "full_time_share", "median_salary", "hybrid_jobs"
        ),
        "market_overview/types_by_level": count_by(
            sliced.jobs, "experience_level", "employment_type"
        ),
        "market_overview/levels": count_by(sliced.jobs, "experience_level"),
        "market_overview/top_titles": demand.top_titles(sliced, TOP_N),
        "market_overview/levels_by_setup": demand.level_mix(sliced).select(
            "experience_level", "remote", "hybrid", "on_site", "other_setup"
        ),
        "salaries/cards": cards.select(
            "avg_salary", "median_salary", "min_salary", "max_salary", "salary_coverage"
        ),
        "salaries/bands": pay.bands(sliced),
        "salaries/by_skill": aggregates["skill_pay"]
        .filter(col("n_salaried") >= skills.MIN_JOBS)
        .select("skill", "avg_salary", "n_salaried"),
        "salaries/boxes_by_level": pay.compute_box_plots_by_level(sliced),
        "skills/cards": cards.select(
            row_count(dimension_filtered.skills).alias("skills_tracked"),
            "avg_skills",
            scalar_aggregate(
                aggregates["skill_pay"], demand.top_name_by_postings("skill")
            ).alias("top_skill"),
        ),
        "skills/demand": shares,
        "skills/heat_map": skills.build_cooccurrence_matrix(dimension_filtered),
        "skills/demand_versus_pay": aggregates["skill_pay"].withColumn("pct", percent),
        "geography/cards": cards.select("multi_country_share"),
        "geography/countries": aggregates["countries"],
        "geography/top_countries": top_k(
            aggregates["countries"], TOP_N, demand.postings_sort_order("country_name")
        ),
        "trends/cards": top_k(months, 1, [desc("posting_month")]).select(
            scalar_aggregate(months, F.min("posting_month")).alias("first_month"),
            col("posting_month").alias("last_month"),
            "mom_change",
        ),
        "trends/months": months,
        "trends/months_by_level": trends.count_monthly_postings_by_level(sliced),
        "companies/top_hirers": top_k(
            aggregates["companies"], TOP_N, demand.postings_sort_order("company_name")
        ),
        "companies/scorecards": aggregates["companies"],
        "companies/top_payers": employers.get_top_paying_companies(sliced, TOP_N),
        "companies/top_hirers_by_level": employers.get_top_companies_by_level(
            sliced, TOP_N
        ),
        "companies/drill_through": sliced.named_jobs().select(
            "company_name",
            "job_title",
            PAY_COLUMN,
            "countries",
            "skills",
            "posting_date",
            "job_url",
        ),
    }
