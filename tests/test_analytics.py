"""Check the analytics reports against hand-calculated values and invariants."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col

from jobloom.plans.analytics import browsing, demand, pay, skills, trends
from jobloom.plans.warehouse.audits import count_duplicate_keys
from jobloom.plans.warehouse.store import open_warehouse
from jobloom.vocabulary import PAY_COLUMN
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables


@pytest.fixture
def warehouse_of(spark, tmp_path):
    def build_warehouse(jobs, **tables):
        job_rows = [
            {"job_id": job_id, "job_url": str(job_id), "job_title": "T"} | job
            for job_id, job in enumerate(jobs)
        ]
        return open_warehouse(spark, write_tables(tmp_path, jobs=job_rows, **tables))

    return build_warehouse


def test_views_round_half_up_and_dashboard_rounds_half_even(warehouse_of):
    warehouse = warehouse_of(
        [{PAY_COLUMN: 100.0, "work_setup": "Remote"}, {PAY_COLUMN: 101.0}] + [{}] * 14,
        skills=[{"skill_id": 1, "skill_name": "SQL"}],
        job_skills=[{"job_id": 0, "skill_id": 1}],
    )
    summary = browsing.summary(warehouse).first()
    assert (summary.avg_salary_usd, summary.median_salary_usd, summary.remote_pct) == (
        100.0,
        100.0,
        6.2,
    )
    assert pay.salary_by_experience(warehouse).first().avg_salary_usd == 101.0
    assert demand.skill_demand(warehouse).first().pct_of_postings == 6.3


def test_constant_pay_falls_in_first_bin_and_has_null_correlation(warehouse_of):
    warehouse = warehouse_of(
        [
            {PAY_COLUMN: 0.1, "experience_level": level}
            for level in ("Entry Level", "Mid Level") * 3
        ]
    )
    bins = sorted(map(tuple, pay.compute_histograms(warehouse, [3]).collect()))
    assert bins == [(3, 0, 0.0, 6), (3, 1, 1.0, 0), (3, 2, 2.0, 0)]
    assert tuple(pay.compute_seniority_correlation(warehouse).first()) == (6, None)


def test_calendar_covers_full_months_and_trends_include_empty_months(warehouse_of):
    warehouse = warehouse_of(
        [{"posting_date": day} for day in (date(2026, 4, 10), date(2026, 7, 7), None)]
    )
    days = sorted(map(tuple, trends.build_calendar(warehouse).collect()))
    assert len(days) == 122 and days[-1][0] == 20260731
    assert days[0] == (
        20260401,
        date(2026, 4, 1),
        2026,
        "Q2",
        4,
        "April",
        "2026-04",
        14,
        "Wednesday",
    )
    assert sorted(map(tuple, trends.month_over_month(warehouse).collect())) == [
        ("2026-04", 1, None, None, 1),
        ("2026-05", 0, 1, -1.0, 1),
        ("2026-06", 0, 0, None, 1),
        ("2026-07", 1, 0, None, 2),
    ]


def test_skill_demand_percentage_is_null_when_jobs_table_is_empty(warehouse_of):
    warehouse = warehouse_of(
        [],
        skills=[{"skill_id": 1, "skill_name": "R"}],
        job_skills=[{"job_id": 9, "skill_id": 1}],
    )
    assert collect_rows(demand.skill_demand(warehouse)) == [
        {"skill_name": "R", "postings": 1, "pct_of_postings": None}
    ]


def test_skill_pairs_are_unaffected_by_skill_ids_and_duplicate_bridge_rows(
    spark, awkward_folder
):
    warehouse = open_warehouse(spark, awkward_folder)
    skills_df, job_skills_df = (
        df.withColumn("skill_id", -col("skill_id"))
        for df in (warehouse.skills, warehouse.job_skills)
    )
    modified_warehouse = warehouse.replacing(
        skills=skills_df, job_skills=job_skills_df.union(job_skills_df)
    )
    assert_same_rows(
        skills.cooccurrence(modified_warehouse),
        run_sql(awkward_folder, "skill_cooccurrence"),
    )
    assert_same_rows(
        skills.compute_stack_uplift(modified_warehouse),
        run_sql(awkward_folder, "skill_stack_uplift"),
    )
    duplicate_counts_df = (
        count_duplicate_keys(modified_warehouse)
        .filter("surplus_rows > 0")
        .select("table_name", "surplus_rows")
    )
    assert dict(duplicate_counts_df.collect()) == {"job_skills": job_skills_df.count()}
