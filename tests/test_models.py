"""Tests that the predictive models use only their training data, with no leakage from the holdout set."""

from __future__ import annotations

import logging
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from jobloom.catalog import QUERIES
from jobloom.operators import regression
from jobloom.plans.models.holdout import HOLDOUT_START
from jobloom.plans.models.pay import estimate_pay
from jobloom.plans.models.segments import cluster_jobs_by_skills
from jobloom.plans.models.seniority import infer_levels
from jobloom.plans.warehouse.store import open_warehouse
from jobloom.vocabulary import PAY_COLUMN
from tests.expectations import check_result
from tests.support import assert_same_rows, read_rows, collect_rows, write_tables


def with_holdout_value(jobs, column, value):
    return jobs.withColumn(
        column, when(col("posting_date") >= HOLDOUT_START, value).otherwise(col(column))
    )


def test_holdout_pay_and_salary_columns_do_not_leak_into_estimates(
    spark, awkward_folder
):
    warehouse = open_warehouse(spark, awkward_folder)
    salary_cols = [
        name
        for name in warehouse.jobs.columns
        if name.startswith("salary_") and name != PAY_COLUMN
    ]
    modified = warehouse.replacing(
        jobs=with_holdout_value(warehouse.jobs, PAY_COLUMN, 299_000.0).drop(
            *salary_cols
        )
    )
    assert_same_rows(
        estimate_pay(modified).jobs.drop("role"),
        estimate_pay(warehouse).jobs.drop("role"),
    )


def test_holdout_levels_do_not_leak_into_predictions(spark, awkward_folder):
    jobs = open_warehouse(spark, awkward_folder).jobs
    modified = with_holdout_value(jobs, "experience_level", "Lead/Principal")
    assert_same_rows(
        infer_levels(modified).jobs.drop("role"), infer_levels(jobs).jobs.drop("role")
    )


def test_models_fit_on_single_training_example(spark, tmp_path):
    jobs = [
        {
            "job_id": 1,
            "job_url": "a",
            "job_title": "",
            PAY_COLUMN: 50_000.0,
            "experience_level": "Senior Level",
        },
        {
            "job_id": 2,
            "job_url": "b",
            "job_title": "Unseen",
            "posting_date": date(2026, 5, 1),
        },
    ]
    warehouse = open_warehouse(spark, write_tables(tmp_path, jobs=jobs))
    assert [
        row.estimated_pay for row in estimate_pay(warehouse).jobs.collect()
    ] == pytest.approx([50_000.0] * 2)
    assert [
        row.inferred_level for row in infer_levels(warehouse.jobs).jobs.collect()
    ] == ["Senior Level"] * 2


@pytest.mark.parametrize("profiles", [3, 5, 6])
def test_few_skill_profiles_produce_as_many_clusters_as_possible(
    spark, tmp_path, profiles
):
    skill_by_job = [0] * 200 + list(range(profiles))
    folder = write_tables(
        tmp_path,
        jobs=[
            {"job_id": job, "job_url": str(job), "job_title": "T"}
            for job in range(len(skill_by_job))
        ],
        skills=[
            {"skill_id": skill, "skill_name": f"S{skill}"} for skill in range(profiles)
        ],
        job_skills=[
            {"job_id": job, "skill_id": skill} for job, skill in enumerate(skill_by_job)
        ],
    )
    check_result(
        "skill_profile_segments",
        collect_rows(cluster_jobs_by_skills(open_warehouse(spark, folder))),
        folder,
    )


def test_predicts_majority_class_for_jobs_without_tokens(spark, tmp_path):
    levels = ["Entry Level", "Senior Level", "Senior Level"]
    jobs = [
        {"job_id": id_, "job_title": "?", "experience_level": level}
        for id_, level in enumerate(levels)
    ]
    predictions = infer_levels(
        open_warehouse(spark, write_tables(tmp_path, jobs=jobs)).jobs
    ).jobs
    assert {row.inferred_level for row in predictions.collect()} == {"Senior Level"}


def test_models_learn_rare_predictive_token_in_large_vocabulary(spark, tmp_path):
    def make_job(job_id: int) -> dict:
        common_tokens = " ".join(
            f"w{token_id}" for token_id in range(job_id % 4, 2_400, 4)
        )
        title, level, pay = (
            ("maestro", "Lead/Principal", 2e5)
            if job_id < 40
            else ("", "Entry Level", 4e4)
        )
        return {
            "job_id": job_id,
            "job_title": f"{title} {common_tokens}",
            "experience_level": level,
            PAY_COLUMN: pay,
        }

    warehouse = open_warehouse(
        spark, write_tables(tmp_path, jobs=[make_job(job_id) for job_id in range(168)])
    )
    lead_ids = {
        row.job_id
        for row in infer_levels(warehouse.jobs).jobs.collect()
        if row.inferred_level != "Entry Level"
    }
    assert lead_ids == {
        row.job_id
        for row in estimate_pay(warehouse).jobs.collect()
        if row.estimated_pay > 1e5
    }
    assert lead_ids == set(range(40))


def test_non_convergence_is_logged(spark, awkward_folder, monkeypatch, caplog):
    monkeypatch.setattr(regression, "MOST_ITERATIONS", 1)
    infer_levels(open_warehouse(spark, awkward_folder).jobs)
    assert "had not settled after 1 iterations" in caplog.text


def test_holdout_metrics_and_table_sizes_are_logged(spark, awkward_folder, caplog):
    with caplog.at_level(logging.INFO, "jobloom"):
        for name in (
            "estimate_undisclosed_pay",
            "infer_experience_level",
            "exploration_report",
        ):
            QUERIES[name](spark, awkward_folder)
    reports = dict(record.args for record in caplog.records if "held-out" in record.msg)
    assert list(reports["pay"]) == ["test_jobs", "model_error", "median_guess_error"]
    assert list(reports["level"]) == [
        "test_jobs",
        "model_accuracy",
        "commonest_guess_accuracy",
    ]
    assert all(metric > 0 for report in reports.values() for metric in report.values())
    assert (
        f"jobs: {len(read_rows(awkward_folder, 'jobs'))} rows, 20 columns"
        in caplog.text
    )
