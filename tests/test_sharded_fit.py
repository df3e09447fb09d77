"""Fits over very many features give the usual results without collecting a gradient in every step."""

from __future__ import annotations

import random

import pytest
from pyspark import RDD, cloudpickle
from pyspark.ml import Estimator

from jobloom.operators import regression, sharded_fit
from jobloom.plans.models.holdout import HOLDOUT_START
from jobloom.plans.models.queries import model_holdout_report
from jobloom.sources.scratch import keep
from jobloom.vocabulary import PAY_COLUMN
from tests.expectations import solve_ridge
from tests.support import assert_same_rows, collect_rows, write_tables


def forbid_gradient_collection(monkeypatch):
    monkeypatch.setattr(regression, "MOST_FEATURES_SOLVED_DIRECTLY", 0)
    monkeypatch.setattr(regression, "MOST_FEATURES_COLLECTED", 0)
    monkeypatch.setattr(
        Estimator,
        "fit",
        lambda *_: pytest.fail("this fit collects a gradient in every step"),
    )


def test_holdout_report_collects_weights_once_per_model(spark, tmp_path, monkeypatch):
    def make_job(job_id: int) -> dict:
        level, pay = ("Senior Level", 9e4) if job_id % 3 else ("Entry Level", 4e4)
        title = " ".join(f"w{token_id}" for token_id in range(job_id % 3, 1_500, 3))
        posting_date = HOLDOUT_START if job_id < 6 else None
        return {
            "job_id": job_id,
            "job_title": title,
            "experience_level": level,
            PAY_COLUMN: pay,
            "posting_date": posting_date,
        }

    def collect_spy(rdd: RDD, original_collect=RDD.collect) -> list:
        result_sizes.append(len(cloudpickle.dumps(collected := original_collect(rdd))))
        return collected

    folder = write_tables(tmp_path, jobs=[make_job(job_id) for job_id in range(30)])
    result_sizes = []
    expected = collect_rows(model_holdout_report(spark, folder).orderBy("measure"))
    forbid_gradient_collection(monkeypatch)
    monkeypatch.setattr(regression, "DECORRELATED_FEATURES", 4)
    monkeypatch.setattr(RDD, "collect", collect_spy)
    report = collect_rows(model_holdout_report(spark, folder).orderBy("measure"))
    assert report == [
        row | {"model": pytest.approx(row["model"], rel=1e-4)} for row in expected
    ]
    assert sum(size >= 1_490 * 8 for size in result_sizes) == 2


def use_small_fit_limits(monkeypatch):
    monkeypatch.setattr(sharded_fit, "FEATURES_PER_SHARD", 16)
    monkeypatch.setattr(sharded_fit, "MOST_BLOCK_ENTRIES", 200)
    monkeypatch.setattr(sharded_fit, "DENSE_ROWS_AT_ONCE", 7)
    monkeypatch.setattr(sharded_fit, "STEPS_PER_LINEAGE", 8)


def sample_features(rng: random.Random) -> list[list[str]]:
    names = [f"f{i}" for i in range(31)]
    return [["always", *rng.choices(names, k=rng.randint(0, 5))] for _ in range(120)]


def test_sharded_ridge_matches_exact_solution(spark, monkeypatch):
    rng = random.Random(7)
    features = sample_features(rng)
    labels = [
        len({"f1", "f2"} & set(row_features)) + rng.random()
        for row_features in features
    ]
    train_df = keep(
        spark.createDataFrame(
            list(zip(features, labels)), "features array<string>, label double"
        )
    )
    test_df = spark.createDataFrame(
        [([],), (["f1", "f1", "new"],), (["new"],)], "features array<string>"
    )
    expected = [
        row.prediction
        for row in regression.fit_ridge(train_df, 1.0).predict(test_df).collect()
    ]
    forbid_gradient_collection(monkeypatch)
    use_small_fit_limits(monkeypatch)
    model = regression.fit_ridge(train_df, 1.0)
    assert model.weights() == pytest.approx(
        solve_ridge(list(map(set, features)), labels), abs=1e-6
    )
    assert [
        row.prediction for row in model.predict(test_df).collect()
    ] == pytest.approx(expected, abs=1e-6)


def test_sharded_classifier_matches_spark_ml_iterations_and_weights(spark, monkeypatch):
    rng = random.Random(8)
    rows = [
        (features, 2 if "f1" in features else rng.choice([0, 0, 1, 2]))
        for features in sample_features(rng)
    ]
    train_df = keep(spark.createDataFrame(rows, "features array<string>, label int"))
    reference = regression.fit_classifier(train_df, 1.0)
    forbid_gradient_collection(monkeypatch)
    use_small_fit_limits(monkeypatch)
    sharded = regression.fit_classifier(train_df, 1.0)
    weights = sharded.fit.weights[
        [sharded.fit.places[name] for name in reference.features]
    ]
    assert sharded.fit.iterations == reference.fit.summary.totalIterations
    assert weights.T == pytest.approx(
        reference.fit.coefficientMatrix.toArray(), abs=1e-8
    )
    assert_same_rows(sharded.predict(train_df), reference.predict(train_df))
