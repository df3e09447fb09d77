"""Model queries over the warehouse in a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.frames import union_with_label
from jobloom.plans.models import pay, segments, seniority
from jobloom.plans.models.holdout import Predictions
from jobloom.plans.warehouse.store import open_warehouse

log = logging.getLogger(__name__)


def estimate_undisclosed_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pay for every job and log the holdout error."""
    return _report_evaluation("pay", pay.estimate_pay(open_warehouse(spark, folder)))


def infer_experience_level(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each job's experience level from its text and log the holdout accuracy."""
    return _report_evaluation(
        "level",
        seniority.infer_levels(open_warehouse(spark, folder, for_parsing="jobs").jobs),
    )


def model_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both predictive models with their naive baselines on the holdout set."""
    evaluations = {
        "pay_mean_absolute_error": pay.estimate_pay(
            open_warehouse(spark, folder)
        ).evaluation,
        "level_accuracy": seniority.infer_levels(
            open_warehouse(spark, folder, for_parsing="jobs").jobs
        ).evaluation,
    }
    metrics = {
        name: df.toDF("test_jobs", "model", "naive_guess")
        for name, df in evaluations.items()
    }
    return union_with_label(metrics, "measure")


def adjusted_skill_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each skill's effect on pay, controlling for level, primary country and other skills."""
    return pay.compute_adjusted_premiums(open_warehouse(spark, folder))


def skill_profile_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster jobs into five role segments by required skills."""
    return segments.cluster_jobs_by_skills(open_warehouse(spark, folder))


def _report_evaluation(model: str, predictions: Predictions) -> DataFrame:
    log.info(
        "%s model on held-out jobs: %s", model, predictions.evaluation.first().asDict()
    )
    return predictions.jobs
