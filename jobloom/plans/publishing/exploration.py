"""Ranked tables for the exploratory report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from jobloom.operators.frames import create_literal_df, count_by, union_with_label
from jobloom.operators.ranking import add_row_number, top_k
from jobloom.plans.analytics.demand import postings_sort_order, count_postings_by
from jobloom.plans.analytics.skills import cooccurrence
from jobloom.plans.analytics.trends import monthly_postings
from jobloom.plans.warehouse.model import COMPANY, LOCATION, SKILL, Warehouse
from jobloom.vocabulary import LEVELS

TOP_N = 15


def build_ranked_sections(warehouse: Warehouse, top_n: int = TOP_N) -> DataFrame:
    """Rank employers, titles, work setups, skills, countries, skill pairs, months and experience levels.

    Returns ``(section, rank, label, postings)`` rows. Months are ranked by date and levels by seniority. Levels
    with no jobs are included with null postings.
    """
    jobs = warehouse.jobs
    skill_pairs = cooccurrence(warehouse).select(
        concat_ws(" + ", "skill_a", "skill_b"), "co_occurrences"
    )
    level_ranks = [
        {"label": level, "rank": rank} for rank, level in enumerate(LEVELS, start=1)
    ]
    sections = {
        "companies": _rank_by_postings(count_postings_by(warehouse, COMPANY), top_n),
        "titles": _rank_by_postings(count_by(jobs, "job_title"), top_n),
        "setups": _rank_by_postings(count_by(jobs, "work_setup")),
        "skills": _rank_by_postings(count_postings_by(warehouse, SKILL)),
        "countries": _rank_by_postings(count_postings_by(warehouse, LOCATION), top_n),
        "skill_pairs": _rank_by_postings(skill_pairs, top_n),
        "months": add_row_number(
            _to_label_counts(monthly_postings(warehouse)), ["label"]
        ),
        "levels": create_literal_df(
            warehouse.spark, level_ranks, "label: string, rank: int"
        ).join(_to_label_counts(count_by(jobs, "experience_level")), "label", "left"),
    }
    return union_with_label(sections, "section").select(
        "section", "rank", "label", "postings"
    )


def _to_label_counts(counts: DataFrame) -> DataFrame:
    return counts.toDF("label", "postings").filter(col("label").isNotNull())


def _rank_by_postings(counts: DataFrame, top_n: int | None = None) -> DataFrame:
    order_by = postings_sort_order("label")
    return (
        top_k(_to_label_counts(counts), top_n, order_by)
        if top_n
        else add_row_number(_to_label_counts(counts), order_by)
    )
