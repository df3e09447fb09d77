"""Distributed training of linear models on high-dimensional binary features, without a central gradient aggregation.

Rows are partitioned into *blocks* and weights into *shards*, both held on the executors. Each pass shuffles the
required weights to each block and the resulting gradients back to the shards. Vector-free L-BFGS needs only the inner
products of recent steps and gradients, so each pass sends the driver a few hundred numbers per shard. The weights are
collected once, at the end.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from jobloom.sources.scratch import Scratch

# Serialize this module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES_PER_SHARD = 1 << 15
FEWEST_BLOCK_ENTRIES = 1 << 21
MOST_BLOCK_ENTRIES = 1 << 23
REMEMBERED_STEPS = 10
REMEMBERED_LOSSES = 20
MOST_TRIALS = 20
STEPS_PER_LINEAGE = 20
DENSE_ROWS_AT_ONCE = 1 << 13

# Constants of the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
ENOUGH_DECREASE, FLAT_ENOUGH = 1e-4, 0.9

# Smaller relative changes in the loss are indistinguishable from rounding error.
NUMERIC_TOLERANCE = 1e-15


class Objective(NamedTuple):
    """An L2-regularised objective: ``loss`` plus ``penalty / 2`` times the sum of squared weights.

    ``loss`` maps scores and labels to the total loss and its gradient with respect to the scores. Training starts from
    ``intercepts``, one per score, and has converged when the relative improvement falls below ``tolerance``.
    """

    loss: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]
    intercepts: np.ndarray
    penalty: float
    tolerance: float


def squared_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    residuals = scores - labels[:, None]
    return np.square(residuals).sum() / 2, residuals


def log_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    label_indices = np.arange(len(labels)), labels.astype(int)
    scores = scores - scores.max(axis=1, keepdims=True)
    residuals = np.exp(scores)
    exp_sums = residuals.sum(axis=1, keepdims=True)
    residuals /= exp_sums
    residuals[label_indices] -= 1
    return np.log(exp_sums).sum() - scores[label_indices].sum(), residuals


@dataclass(frozen=True)
class ShardedFit:
    """A fitted model. ``places`` maps each feature to its row index in ``weights``, which has one column per score."""

    places: dict[str, int]
    weights: np.ndarray
    intercepts: np.ndarray
    iterations: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score ``features`` and add ``prediction``: the score of a single-output model, otherwise the argmax."""
        broadcast_model = rows.sparkSession.sparkContext.broadcast(
            (self.places, self.weights, self.intercepts)
        )

        @arrow_udf("double")
        def predict_udf(features: pa.Array) -> pa.Array:
            feature_index, weights, intercepts = broadcast_model.value
            scores = (
                _build_indicator_matrix(features, feature_index).times(weights)
                + intercepts
            )
            return pa.array(
                scores[:, 0]
                if scores.shape[1] == 1
                else scores.argmax(axis=1).astype(float)
            )

        return rows.withColumn("prediction", predict_udf("features"))


def fit_sharded(
    train_df: DataFrame,
    counts: Mapping[str, int],
    objective: Objective,
    max_iterations: int,
    num_decorrelated: int = 0,
) -> ShardedFit:
    """Fit ``label`` on ``features`` in a materialized DataFrame; ``counts`` holds the number of rows per feature.

    Features are standardised for optimisation, and the ``num_decorrelated`` most frequent ones are also decorrelated.
    This preconditioning speeds up convergence without changing the optimum.
    """
    sc = train_df.sparkSession.sparkContext
    rows = train_df.count()
    feature_index = {
        name: i
        for i, name in enumerate(sorted(counts, key=lambda name: (-counts[name], name)))
    }
    frequencies = np.array([counts[name] for name in feature_index]) / rows
    stddevs = np.sqrt(frequencies * (1 - frequencies) * rows / max(rows - 1, 1))
    # Model the intercept as an extra, unpenalised feature that is zero in every row and is given a mean of -1.
    means = np.append(frequencies, -1)
    penalties = np.append(np.full(len(feature_index), objective.penalty), 0)
    scales = np.append(
        np.divide(1, stddevs, out=np.zeros(len(feature_index)), where=stddevs > 0), 1
    )
    initial_point = np.vstack(
        [
            np.zeros((len(feature_index), len(objective.intercepts))),
            objective.intercepts,
        ]
    )
    shard_slices = [
        slice(start, start + FEATURES_PER_SHARD)
        for start in range(0, len(means), FEATURES_PER_SHARD)
    ]
    scalings = [_Scaling(np.zeros((0, 0)), scales[s]) for s in shard_slices]

    blocks = _blocks(
        train_df, feature_index, sum(counts.values()) + rows, len(shard_slices)
    )
    try:
        if common := min(num_decorrelated, len(feature_index), FEATURES_PER_SHARD):
            gram_matrix = (
                blocks.values()
                .map(lambda block: block.cooccurrences(common))
                .treeReduce(add)
            )
            hessian = (gram_matrix + np.diag(penalties[:common])) / rows - np.outer(
                means[:common], means[:common]
            )
            scalings[0] = _Scaling(
                _inverse_sqrt(hessian), scales[shard_slices[0]][common:]
            )
        initial_shards = [
            _FeatureShard(
                means[s],
                penalties[s],
                scaling,
                initial_point[s],
                np.zeros((1, *initial_point[s].shape)),
            )
            for s, scaling in zip(shard_slices, scalings)
        ]
        requests = blocks.flatMap(
            lambda kv: [
                (shard_id, (kv[0], indices))
                for shard_id, indices in enumerate(kv[1].needs)
            ]
        )
        shards = _route_messages(
            sc.parallelize(enumerate(initial_shards), len(shard_slices)),
            requests,
            _FeatureShard.needed_by,
        )
        with Scratch(train_df.sparkSession) as scratch:
            step_fn = partial(_take_step, blocks, objective.loss, rows)
            weights, iterations = _minimise(
                step_fn, shards, objective.tolerance, max_iterations, scratch
            )
    finally:
        blocks.unpersist()
    return ShardedFit(feature_index, weights[:-1], -means @ weights, iterations)


class _IndicatorMatrix(NamedTuple):
    """A sparse binary matrix, stored as the nonzero count of each row and the column indices in row-major order."""

    sizes: np.ndarray
    columns: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        nonempty = self.sizes > 0
        columns = self.columns.astype(np.intp)
        starts = (np.cumsum(self.sizes) - self.sizes)[nonempty]
        sums = np.zeros((len(nonempty), weights.shape[1]))
        sums[nonempty] = np.column_stack(
            [np.add.reduceat(vector.take(columns), starts) for vector in weights.T]
        )
        return sums

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        columns = self.columns.astype(np.intp)
        return np.column_stack(
            [np.bincount(columns, vector.repeat(self.sizes)) for vector in residuals.T]
        )


class _Scaling(NamedTuple):
    """A block-diagonal preconditioner: a ``dense`` block for the leading features and a ``diagonal`` for the rest."""

    dense: np.ndarray
    diagonal: np.ndarray

    def __matmul__(self, values: np.ndarray) -> np.ndarray:
        head, tail = np.split(values, [len(self.dense)])
        return np.vstack([self.dense @ head, self.diagonal[:, None] * tail])

    def transposed(self) -> _Scaling:
        return _Scaling(self.dense.T, self.diagonal)


@dataclass(frozen=True)
class _RowBlock:
    """A block of training rows with one column per active feature. ``needs`` holds their indices within each shard."""

    labels: np.ndarray
    indicators: _IndicatorMatrix
    needs: list[np.ndarray]

    def cooccurrences(self, common: int) -> np.ndarray:
        """Return the pairwise co-occurrence counts of the first ``common`` features."""
        indices, (sizes, columns) = (
            self.needs[0][self.needs[0] < common],
            self.indicators,
        )
        ends = np.cumsum(sizes)
        counts = np.zeros((common, common))
        for start in range(0, len(sizes), DENSE_ROWS_AT_ONCE):
            row_nnz = sizes[start : start + DENSE_ROWS_AT_ONCE]
            rows = np.arange(len(row_nnz)).repeat(row_nnz)
            cols = columns[ends[start] - row_nnz[0] :][: row_nnz.sum()]
            dense = np.zeros((len(row_nnz), common), np.float32)
            dense[rows[cols < len(indices)], indices[cols[cols < len(indices)]]] = 1
            counts += dense.T @ dense
        return counts

    def gradients(self, messages: Mapping[int, tuple], loss: Callable) -> list[tuple]:
        """For each shard, return this block's loss, intercept gradient and gradient for the shard's active weights."""
        offsets, weights = zip(*messages.values())
        block_loss, residuals = loss(
            self.indicators.times(np.vstack(weights)) + sum(offsets), self.labels
        )
        splits = np.cumsum([len(indices) for indices in self.needs[:-1]], dtype=int)
        intercept_grad = residuals.sum(axis=0)
        return [
            (block_loss, intercept_grad, grad)
            for grad in np.split(self.indicators.transposed_times(residuals), splits)
        ]


@dataclass(frozen=True)
class _FeatureShard:
    """Optimizer state for one shard of features, whose weights are ``scaling @ point``.

    ``history`` holds the recent steps, each followed by its gradient difference, and ends with the current gradient.
    """

    means: np.ndarray
    penalties: np.ndarray
    scaling: _Scaling
    point: np.ndarray
    history: np.ndarray
    needs: Mapping[int, np.ndarray] = field(default_factory=dict)
    loss_of_all_rows: float = 0.0
    own_penalty: float = 0.0

    def needed_by(self, blocks: Mapping[int, np.ndarray]) -> _FeatureShard:
        return replace(self, needs=blocks)

    def offers(self, mix: np.ndarray) -> list[tuple[int, tuple]]:
        """For each block, return the partial intercepts and the weights it needs after the step ``mix @ history``."""
        weights = self.scaling @ (self.point + np.tensordot(mix, self.history, 1))
        offset = -self.means @ weights
        return [
            (block_id, (offset, weights[indices]))
            for block_id, indices in self.needs.items()
        ]

    def after(
        self, messages: Mapping[int, tuple], mix: np.ndarray, rows: int
    ) -> _FeatureShard:
        step = np.tensordot(mix, self.history, 1)
        weights = self.scaling @ (self.point + step)
        losses, intercept_grads, block_grads = zip(*messages.values())
        penalty_grad = self.penalties[:, None] * weights
        weight_grad = penalty_grad - np.outer(self.means, sum(intercept_grads))
        for block_id, block_grad in zip(messages, block_grads):
            weight_grad[self.needs[block_id]] += block_grad
        gradient = self.scaling.transposed() @ weight_grad / rows
        history = np.stack(
            [
                *self.history[1 - 2 * REMEMBERED_STEPS : -1],
                step,
                gradient - self.history[-1],
                gradient,
            ]
        )
        loss_terms = {
            "loss_of_all_rows": sum(losses),
            "own_penalty": (penalty_grad * weights).sum() / 2,
        }
        return replace(self, point=self.point + step, history=history, **loss_terms)

    def report(self) -> tuple[float, float, np.ndarray]:
        vectors = self.history.reshape(len(self.history), -1)
        return self.loss_of_all_rows, self.own_penalty, vectors @ vectors.T


class _OptimizerState(NamedTuple):
    """The shards at one iterate, the objective value per row, and the Gram matrix of the history vectors."""

    shards: RDD
    loss: float
    products: np.ndarray


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float


def _build_indicator_matrix(
    features: pa.ListArray, feature_index: Mapping[str, int]
) -> _IndicatorMatrix:
    """Multi-hot encode each list of feature names, ignoring duplicates and unknown names."""
    encoded = features.flatten().dictionary_encode(null_encoding="encode")
    column_lookup = np.array(
        [feature_index.get(name, -1) for name in encoded.dictionary.to_pylist()],
        np.int32,
    )
    columns = column_lookup[encoded.indices.to_numpy()]
    rows = np.arange(len(features)).repeat(
        features.value_lengths().fill_null(0).to_numpy()
    )
    packed_coords = np.sort((rows << 32 | columns)[columns >= 0])
    packed_coords = packed_coords[np.diff(packed_coords, prepend=-1) > 0]
    return _IndicatorMatrix(
        np.bincount(packed_coords >> 32, minlength=len(features)),
        packed_coords.astype(np.int32),
    )


def _blocks(
    train_df: DataFrame, feature_index: Mapping[str, int], entries: int, shards: int
) -> RDD:
    """Split the training data into size-bounded blocks keyed by block id, one per partition."""
    sc = train_df.sparkSession.sparkContext
    shard_size = FEATURES_PER_SHARD
    parallelism = min(sc.defaultParallelism, math.ceil(entries / FEWEST_BLOCK_ENTRIES))
    num_blocks = max(parallelism, math.ceil(entries / MOST_BLOCK_ENTRIES))
    broadcast_index = sc.broadcast(feature_index)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = batch["label"].to_numpy(), *_build_indicator_matrix(
                batch["features"], broadcast_index.value
            )
            yield pa.record_batch({"piece": [pickle.dumps(chunk)]})

    def assign_block_ids(
        partition_id: int, chunks: Iterator
    ) -> Iterator[tuple[int, bytes]]:
        return (
            (i % num_blocks, row.piece)
            for i, row in enumerate(chunks, partition_id * num_blocks // num_partitions)
        )

    def build_block(chunks: Iterable[bytes]) -> _RowBlock:
        labels, sizes, columns = map(
            np.concatenate, zip(*map(pickle.loads, sorted(chunks)))
        )
        is_active = np.bincount(columns) > 0
        active_ids = np.flatnonzero(is_active).astype(np.int32)
        indices_by_shard = np.split(
            active_ids % shard_size,
            np.searchsorted(active_ids, np.arange(1, shards) * shard_size),
        )
        local_indices = (np.cumsum(is_active) - 1).astype(
            np.min_scalar_type(len(active_ids))
        )
        return _RowBlock(
            labels, _IndicatorMatrix(sizes, local_indices[columns]), indices_by_shard
        )

    chunks = (
        train_df.select(col("label").cast("double"), "features")
        .mapInArrow(serialize_batches, "piece binary")
        .rdd
    )
    num_partitions = chunks.getNumPartitions()
    chunks_by_block = chunks.mapPartitionsWithIndex(assign_block_ids).groupByKey(
        num_blocks
    )
    return chunks_by_block.mapValues(build_block).persist(StorageLevel.MEMORY_AND_DISK)


def _inverse_sqrt(hessian: np.ndarray) -> np.ndarray:
    """Return a whitening transform for ``hessian``, zeroing out directions with near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    return eigenvectors / np.sqrt(
        np.where(
            eigenvalues > NUMERIC_TOLERANCE * len(eigenvalues), eigenvalues, np.inf
        )
    )


def _route_messages(holders: RDD, messages: RDD, handler: Callable) -> RDD:
    """Group ``(holder_id, (sender_id, message))`` records by holder and call ``handler(holder, messages_by_sender)``."""
    cogrouped = holders.cogroup(
        messages.partitionBy(holders.getNumPartitions()), holders.getNumPartitions()
    )
    return cogrouped.mapValues(
        lambda groups: handler(
            *groups[0], dict(sorted(groups[1], key=lambda kv: kv[0]))
        )
    )


def _take_step(
    blocks: RDD, loss: Callable, rows: int, shards: RDD, mix: np.ndarray
) -> _OptimizerState:
    """Apply the step ``mix @ history`` and recompute the loss and gradient in one pass over the data."""
    weight_msgs = shards.flatMap(
        lambda kv: [(block_id, (kv[0], msg)) for block_id, msg in kv[1].offers(mix)]
    )
    gradients = _route_messages(
        blocks, weight_msgs, partial(_RowBlock.gradients, loss=loss)
    )
    gradient_msgs = gradients.flatMap(
        lambda kv: [(shard_id, (kv[0], msg)) for shard_id, msg in enumerate(kv[1])]
    )
    new_shards = _route_messages(
        shards, gradient_msgs, partial(_FeatureShard.after, mix=mix, rows=rows)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    losses, penalties, gram_matrices = zip(
        *new_shards.values().map(_FeatureShard.report).collect()
    )
    return _OptimizerState(
        new_shards, (losses[0] + sum(penalties)) / rows, sum(gram_matrices)
    )


def _minimise(
    step_fn: Callable[[RDD, np.ndarray], _OptimizerState],
    shards: RDD,
    tolerance: float,
    max_iterations: int,
    scratch: Scratch,
) -> tuple[np.ndarray, int]:
    """Run L-BFGS until it converges, stalls or reaches ``max_iterations``; return the weights and iteration count."""
    state = step_fn(shards, np.zeros(1))
    losses, iteration = [state.loss], 0
    while (
        iteration < max_iterations
        and math.sqrt(state.products[-1, -1]) > tolerance * state.loss
    ):
        mix = _lbfgs_direction(state.products, min(iteration, REMEMBERED_STEPS))
        next_state = _line_search(
            step_fn,
            state,
            mix,
            1 if iteration else 1 / math.sqrt(state.products[-1, -1]),
        )
        if next_state is None:
            break
        state.shards.unpersist()
        state, iteration = next_state, iteration + 1
        losses.append(state.loss)
        if (
            iteration > 1
            and losses[1:][-REMEMBERED_LOSSES:][0] - state.loss <= tolerance * losses[0]
        ):
            break
        if iteration % STEPS_PER_LINEAGE == 0:
            state = state._replace(
                shards=_checkpoint_shards(
                    state.shards, scratch.location(f"step-{iteration}")
                )
            )
    weights = np.vstack(
        state.shards.values().map(lambda shard: shard.scaling @ shard.point).collect()
    )
    state.shards.unpersist()
    return weights, iteration


def _checkpoint_shards(shards: RDD, location: str) -> RDD:
    shards.saveAsPickleFile(location)
    shards.unpersist()
    reloaded = shards.context.pickleFile(location).partitionBy(
        shards.getNumPartitions()
    )
    return reloaded.persist(StorageLevel.MEMORY_AND_DISK)


def _lbfgs_direction(gram_matrix: np.ndarray, num_steps: int) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on the last ``num_steps`` steps; return the history vectors' coefficients."""
    coefficients = -np.eye(len(gram_matrix))[-1]
    step_indices = [len(gram_matrix) - 3 - 2 * lag for lag in range(num_steps)]
    alphas = {}
    for i in step_indices:
        alphas[i] = gram_matrix[i] @ coefficients / gram_matrix[i, i + 1]
        coefficients[i + 1] -= alphas[i]
    if num_steps:
        coefficients *= gram_matrix[-3, -2] / gram_matrix[-2, -2]
    for i in reversed(step_indices):
        coefficients[i] += (
            alphas[i] - gram_matrix[i + 1] @ coefficients / gram_matrix[i, i + 1]
        )
    return coefficients


def _line_search(
    step_fn: Callable[[RDD, np.ndarray], _OptimizerState],
    state: _OptimizerState,
    mix: np.ndarray,
    length: float,
) -> _OptimizerState | None:
    """Return the state after a step along ``mix`` that meets the strong Wolfe conditions, or None if none is found."""
    initial = _LineSearchTrial(0.0, state.loss, state.products[-1] @ mix)
    low, high = initial, None
    for _ in range(MOST_TRIALS):
        if not -initial.slope * length > NUMERIC_TOLERANCE * initial.loss:
            break
        trial_state = step_fn(state.shards, mix * length)
        trial = _LineSearchTrial(
            length, trial_state.loss, trial_state.products[-3, -1] / length
        )
        if (
            trial.loss > initial.loss + ENOUGH_DECREASE * length * initial.slope
            or trial.loss >= low.loss
        ):
            high = trial
        elif abs(trial.slope) <= FLAT_ENOUGH * -initial.slope:
            return trial_state
        else:
            overshot = trial.slope * (high.length - low.length if high else 1) >= 0
            low, high = trial, low if overshot else high
        trial_state.shards.unpersist()
        length = _interpolate_cubic(*sorted([low, high])) if high else 1.5 * length
    return None


def _interpolate_cubic(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step length minimising the cubic through two trials, clipped to the middle 80% of their interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = math.sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )
