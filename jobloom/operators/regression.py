"""Ridge and logistic regression on indicator features, given as an array of feature names per row."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    pmod,
    stddev_pop,
    transform,
)

from jobloom.operators.frames import count_by
from jobloom.operators.sharded_fit import (
    Objective,
    ShardedFit,
    fit_sharded,
    log_loss,
    squared_loss,
)

log = logging.getLogger(__name__)

# Up to this many features, the normal equations are solved in one pass. Larger models iterate on the executors.
MOST_FEATURES_SOLVED_DIRECTLY = 2_048

# Spark's classifier collects the full gradient every iteration. Above this many features, it stays on the executors.
MOST_FEATURES_COLLECTED = 16_384

# Frequent features, such as one column's categories, are collinear and would otherwise add hundreds of iterations.
DECORRELATED_FEATURES = 512

# A model must fit in a single process, so this caps the number of weights per class.
NUM_HASH_BUCKETS = 1 << 20

# Training normally stops at convergence. This cap only ends runs that fail to converge, which logs a warning.
MOST_ITERATIONS = 1_000
LOG_LOSS_TOLERANCE = 1e-4
SQUARED_LOSS_TOLERANCE = 1e-12


def hash_features(features: Column) -> Column:
    """Map open-vocabulary features, such as words, to hash buckets. No features are dropped."""
    return transform(
        features, lambda name: pmod(F.hash(name), lit(NUM_HASH_BUCKETS)).cast("string")
    )


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    if iterations >= MOST_ITERATIONS:
        log.warning(
            "the %s had not settled after %d iterations", model_name, iterations
        )


@dataclass(frozen=True)
class Ridge:
    """A fitted ridge model. With no features or no label variance, ``fit`` is None and all weights are 0."""

    features: list[str]
    mean: float | None
    fit: LinearRegressionModel | ShardedFit | None

    def weights(self) -> dict[str, float]:
        if isinstance(self.fit, ShardedFit):
            return {
                name: self.fit.weights[self.fit.places[name]].item()
                for name in self.features
            }
        coefficients = (
            self.fit.coefficients.toArray().tolist()
            if self.fit
            else [0.0] * len(self.features)
        )
        return dict(zip(self.features, coefficients))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Unseen features are ignored."""
        if self.fit is None:
            return rows.withColumn("prediction", lit(self.mean).cast("double"))
        return _predict(self.fit, rows, self.features)


def fit_ridge(train_df: DataFrame, penalty: float) -> Ridge:
    """Regress ``label`` on ``features``, minimising the summed squared error plus ``penalty`` times the squared weights.

    The intercept is unpenalised and nothing is standardised. Materialise ``train_df``, as it is read several times.
    """
    feature_counts = _count_features(train_df)
    features = sorted(feature_counts)
    num_rows, mean, stddev, has_variance = train_df.agg(
        count("*"), avg("label"), stddev_pop("label"), F.min("label") < F.max("label")
    ).first()
    if not features or not has_variance:
        return Ridge(features, mean, None)
    if len(features) > MOST_FEATURES_SOLVED_DIRECTLY:
        objective = Objective(
            squared_loss, np.array([mean]), penalty, SQUARED_LOSS_TOLERANCE
        )
        model = fit_sharded(
            train_df, feature_counts, objective, MOST_ITERATIONS, DECORRELATED_FEATURES
        )
        warn_if_not_converged("ridge regression", model.iterations)
        return Ridge(features, mean, model)

    # Rescale regParam because Spark averages the errors and divides the penalty by the label's standard deviation.
    estimator = LinearRegression(
        featuresCol="vector",
        regParam=penalty * stddev / num_rows,
        standardization=False,
        solver="normal",
        maxIter=MOST_ITERATIONS,
        tol=SQUARED_LOSS_TOLERANCE,
    )
    model = estimator.fit(_vectorise(train_df, features))
    warn_if_not_converged("ridge regression", model.summary.totalIterations)
    return Ridge(features, mean, model)


@dataclass(frozen=True)
class Classifier:
    """A fitted multinomial logistic regression."""

    features: list[str]
    fit: LogisticRegressionModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the index of the most likely class. Unseen features are ignored."""
        return _predict(self.fit, rows, self.features)


def fit_classifier(train_df: DataFrame, penalty: float) -> Classifier:
    """Train a classifier to predict ``label``, a 0-based class index, from the ``features`` of a materialised table.

    Training minimises the summed log loss plus half of ``penalty`` times the squared weights.
    """
    feature_counts = _count_features(train_df)
    # With no features only the intercepts are fitted, but Spark still requires a non-empty vocabulary.
    features = sorted(feature_counts) or [""]
    if len(feature_counts) > MOST_FEATURES_COLLECTED:
        objective = Objective(
            log_loss, _log_priors(train_df), penalty, LOG_LOSS_TOLERANCE
        )
        model = fit_sharded(train_df, feature_counts, objective, MOST_ITERATIONS)
        warn_if_not_converged("logistic regression", model.iterations)
        return Classifier(features, model)

    estimator = LogisticRegression(
        featuresCol="vector",
        rawPredictionCol="",
        probabilityCol="",
        family="multinomial",
        regParam=penalty / train_df.count(),
        standardization=False,
        maxIter=MOST_ITERATIONS,
        tol=LOG_LOSS_TOLERANCE,
    )
    model = estimator.fit(_vectorise(train_df, features))
    warn_if_not_converged("logistic regression", model.summary.totalIterations)
    return Classifier(features, model)


def _log_priors(train_df: DataFrame) -> np.ndarray:
    """Return the centred, smoothed log class priors, for use as initial intercepts."""
    class_counts = dict(count_by(train_df, col("label").cast("int")).collect())
    log_counts = np.log1p(
        [class_counts.get(label, 0) for label in range(max(class_counts) + 1)]
    )
    return log_counts - log_counts.mean()


def _count_features(train_df: DataFrame) -> dict[str, int]:
    """Return the number of rows that contain each feature."""
    feature_names = train_df.select(explode(array_distinct("features")).alias("name"))
    feature_counts = dict(
        count_by(feature_names, "name").limit(NUM_HASH_BUCKETS + 1).collect()
    )
    if len(feature_counts) > NUM_HASH_BUCKETS:
        raise ValueError(
            f"more than {NUM_HASH_BUCKETS} features; pass them through hashed()"
        )
    return feature_counts


def _predict(
    model: LinearRegressionModel | LogisticRegressionModel | ShardedFit,
    rows: DataFrame,
    features: list[str],
) -> DataFrame:
    if isinstance(model, ShardedFit):
        return model.predict(rows)
    return model.transform(_vectorise(rows, features)).drop("vector")


def _vectorise(rows: DataFrame, features: list[str]) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(
        features, "features", "vector", binary=True
    ).transform(rows)
