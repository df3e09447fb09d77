"""Infer experience level from the text of a job posting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, concat, count, lit

from jobloom.functions.classification import level_ordinal
from jobloom.operators.frames import count_by
from jobloom.operators.regression import fit_classifier, hash_features
from jobloom.plans.analytics.demand import postings_sort_order
from jobloom.plans.models.holdout import (
    HOLDOUT_START,
    TEST,
    TRAIN,
    Predictions,
    features_from_array,
    is_in_split,
    assign_split,
    words,
)
from jobloom.sources.scratch import Scratch, keep
from jobloom.vocabulary import SENIORITY_LEVELS

# Every word is a feature; regularization shrinks the weights of words too rare to be informative.
REGULARIZATION_STRENGTH = 10.0


def infer_levels(jobs: DataFrame, holdout_start: date = HOLDOUT_START) -> Predictions:
    """Classify each job into one of the four levels using the words in its title and full description.

    The model is trained only on jobs with a stated level posted before ``holdout_start``. The evaluation reports
    accuracy on the holdout set for the model and for a majority-class baseline.
    """
    level = col("experience_level")
    split = assign_split(level.isin(*SENIORITY_LEVELS), holdout_start).alias("role")
    text_features = hash_features(
        concat(
            features_from_array("title", words("job_title")), words("job_description")
        )
    )
    with Scratch(jobs.sparkSession) as scratch:
        features_df = scratch.keep(
            jobs.select("job_id", split, level, text_features.alias("features"))
        )
        level_counts = count_by(features_df.filter(is_in_split(TRAIN)), level).orderBy(
            *postings_sort_order("experience_level")
        )
        levels = [
            row.experience_level for row in level_counts.take(len(SENIORITY_LEVELS))
        ]
        predictions = keep(
            _with_inferred_level(features_df, levels).select(
                "job_id", "role", "inferred_level", level
            )
        )
    evaluation = predictions.filter(is_in_split(TEST)).agg(
        count("*").alias("test_jobs"),
        avg((level == col("inferred_level")).cast("int")).alias("model_accuracy"),
        avg(level.isin(levels[:1]).cast("int")).alias("commonest_guess_accuracy"),
    )
    return Predictions(predictions.drop("experience_level"), evaluation)


def _with_inferred_level(jobs: DataFrame, levels: list[str]) -> DataFrame:
    """Add ``inferred_level``. ``levels`` lists the training classes; with fewer than two, no model is trained."""
    if len(levels) < 2:
        return jobs.withColumn(
            "inferred_level", lit(levels[0] if levels else None).cast("string")
        )
    train_df = jobs.filter(is_in_split(TRAIN)).withColumn(
        "label", level_ordinal(col("experience_level"), levels) - 1
    )
    predictions = fit_classifier(train_df, REGULARIZATION_STRENGTH).predict(jobs)
    return predictions.withColumn(
        "inferred_level", lit(levels)[col("prediction").cast("int")]
    )
