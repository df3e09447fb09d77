"""Pay regression models. Both are log-linear, so each feature has a multiplicative effect on pay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    when,
)

from jobloom.functions.pay import is_plausible
from jobloom.operators.frames import create_literal_df, count_by
from jobloom.operators.quantiles import global_quantiles
from jobloom.operators.regression import fit_ridge, hash_features
from jobloom.plans.analytics.skills import MIN_JOBS
from jobloom.plans.models.holdout import (
    HOLDOUT_START,
    TEST,
    TRAIN,
    Predictions,
    feature_name,
    features_from_columns,
    features_from_array,
    is_in_split,
    assign_split,
    words,
)
from jobloom.plans.warehouse.model import SKILL, Warehouse
from jobloom.sources.scratch import Scratch, keep
from jobloom.vocabulary import MAX_PLAUSIBLE_PAY, MIN_PLAUSIBLE_PAY, PAY_COLUMN

L2_PENALTY = 1.0


def compute_adjusted_premiums(
    warehouse: Warehouse, min_jobs: int = MIN_JOBS
) -> DataFrame:
    """Estimate each skill's pay multiplier, controlling for experience level, primary country and other skills."""
    controls = features_from_columns("experience_level", "primary_location_id")
    features = concat(features_from_array("skill", "skills"), controls)
    jobs = warehouse.with_name_lists(
        warehouse.jobs.filter(is_plausible(col(PAY_COLUMN))), SKILL
    )
    train_df = keep(
        jobs.select(
            log(PAY_COLUMN).alias("label"), features.alias("features"), "skills"
        )
    )
    weights = [
        {"feature": name, "weight": weight}
        for name, weight in fit_ridge(train_df, L2_PENALTY).weights().items()
    ]
    return (
        count_by(
            train_df.select(explode("skills").alias("skill")), "skill", name="n_jobs"
        )
        .filter(col("n_jobs") >= min_jobs)
        .withColumn("feature", feature_name("skill", col("skill")))
        .join(
            create_literal_df(
                warehouse.spark, weights, "feature: string, weight: double"
            ),
            "feature",
        )
        .select("skill", "n_jobs", exp("weight").alias("pay_factor"))
    )


def estimate_pay(
    warehouse: Warehouse, holdout_start: date = HOLDOUT_START
) -> Predictions:
    """Predict each job's pay from its level, countries, employment terms, skills and title, excluding salary columns.

    The model is trained only on jobs with plausible pay posted before ``holdout_start``. The evaluation reports
    mean absolute error on the holdout set for the model and for a baseline that predicts the training median.
    """
    scratch = Scratch(warehouse.spark)
    features = concat(
        features_from_columns(
            "experience_level",
            "primary_location_id",
            "employment_type",
            "work_setup",
            "reach",
        ),
        features_from_array("skill", "skill_ids"),
        features_from_array("title", words("job_title")),
    )
    skills = warehouse.job_skills.groupBy("job_id").agg(
        collect_set("skill_id").alias("skill_ids")
    )
    country_count_buckets = warehouse.job_locations.groupBy("job_id").agg(
        floor(log2(count_distinct("location_id"))).alias("reach")
    )
    enriched_jobs = warehouse.jobs.join(skills, "job_id", "left").join(
        country_count_buckets, "job_id", "left"
    )
    split = assign_split(is_plausible(col(PAY_COLUMN)), holdout_start).alias("role")
    jobs = scratch.keep(
        enriched_jobs.select(
            "job_id", PAY_COLUMN, split, hash_features(features).alias("features")
        )
    )
    train_df = jobs.filter(is_in_split(TRAIN))
    model = fit_ridge(train_df.withColumn("label", log(PAY_COLUMN)), L2_PENALTY)
    clipped_pay = least(
        greatest(exp("prediction"), lit(MIN_PLAUSIBLE_PAY)), lit(MAX_PLAUSIBLE_PAY)
    )
    estimates = model.predict(jobs).withColumn(
        "estimated_pay", when(col("prediction").isNotNull(), clipped_pay)
    )

    median = global_quantiles(train_df, PAY_COLUMN, {"median": 0.5})["median"]
    evaluation = estimates.filter(is_in_split(TEST)).agg(
        count("*").alias("test_jobs"),
        avg(F.abs(col("estimated_pay") - col(PAY_COLUMN))).alias("model_error"),
        avg(F.abs(median - col(PAY_COLUMN))).alias("median_guess_error"),
    )
    return Predictions(estimates.select("job_id", "role", "estimated_pay"), evaluation)
