"""Logistic regression: full-batch gradient descent and an L-BFGS fit.

Gradient descent follows the classic SGD defaults with the whole batch:
no intercept, ``w = 0`` at the start, and for ``t = 1..T`` with
``η = step / sqrt(t)``::

    w ← w · (1 - reg · η) - η · (1/n) Σ (σ(w·x) - y) · x

The features are kept as blocks, each the matrix of a few thousand documents. A
task sums the gradient of its blocks with matrix products and returns F numbers,
and a step is one Spark job over all blocks. Starting a job takes longer than a
step over few documents, so where all blocks together stay below ``TASK_BYTES``,
one task takes all steps in a single job.

The optional loss ``(1/n) Σ [ln(1 + e^m) - y·m] + (reg/2)·|w|²`` of the
weights before a step is computed in that step's pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamdex.operators.features import NUM_FEATURES, sparse_dot, token_dot, with_vectors
from spamdex.session import cut_lineage

BLOCK_ROWS = 2048  # documents per block
TASK_BYTES = 64 << 20  # features that one task may hold


@dataclass
class LogisticModel:
    weights: list[float]
    intercept: float = 0.0
    threshold: float | None = 0.5
    num_features: int = NUM_FEATURES
    hash_scheme: str = "java"
    tokenizer: str = "classifier"

    def margin_from_pairs(self, pairs: Column) -> Column:
        return F.lit(float(self.intercept)) + sparse_dot(pairs, self.weights)

    def margin_from_buckets(self, buckets: Column) -> Column:
        return F.lit(float(self.intercept)) + token_dot(buckets, self.weights)

    def prediction(self, margin: Column) -> Column:
        """With a threshold: 1.0 iff σ(margin) > threshold. Without: σ(margin)."""
        score = sigmoid(margin)
        if self.threshold is None:
            return score
        if self.threshold == 0.5:
            return F.when(margin > 0, F.lit(1.0)).when(margin.isNotNull(), F.lit(0.0))
        return F.when(score > F.lit(float(self.threshold)), F.lit(1.0)).when(margin.isNotNull(), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def softplus(margin: Column) -> Column:
    """ln(1 + e^m) without overflow for large margins."""
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def fit_logistic_gd(
    pairs_df: DataFrame,
    label_col: str = "label",
    num_iterations: int = 100,
    step_size: float = 1.0,
    reg_param: float = 0.01,
    num_features: int = NUM_FEATURES,
    record_loss: bool = False,
    task_bytes: int = TASK_BYTES,
) -> tuple[LogisticModel, list[float]]:
    """Fit by ``num_iterations`` full-batch steps over all rows of ``pairs_df``.

    Returns the model and, with ``record_loss``, the loss after each step.
    Features of more than ``task_bytes`` are passed over by one job a step.
    """

    def descend(sums: Callable[[np.ndarray], np.ndarray], n: int) -> tuple[list[float], list[float]]:
        """Weights after all steps and the loss after each; ``sums`` passes over all documents."""
        w, losses = np.zeros(num_features), []
        for t in range(1, num_iterations + 1 + record_loss):
            # The pass of step t sees the weights after step t - 1.
            total = sums(w) / max(n, 1)
            losses.append(float(total[-1] + 0.5 * reg_param * (w @ w)) if n else math.nan)
            if t <= num_iterations:
                eta = step_size / math.sqrt(t)
                w = w * (1.0 - reg_param * eta) - eta * total[:-1]
        return w.tolist(), losses[1:] if record_loss else []

    base = cut_lineage(_feature_blocks(pairs_df, label_col, num_features))
    try:
        label_bytes, feature_bytes = base.agg(F.sum(F.length("y")), F.sum(F.length("x"))).first()
        n = (label_bytes or 0) // 8
        if 0 < (feature_bytes or 0) <= task_bytes:

            def all_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                blocks = list(_matrices(batches))
                weights, losses = descend(lambda w: _gradient_sums(blocks, w), n)
                yield pa.RecordBatch.from_pydict({"weights": [weights], "losses": pa.array([losses], pa.list_(pa.float64()))})

            weights, losses = base.coalesce(1).mapInArrow(all_steps, "weights array<double>, losses array<double>").first()
        else:
            weights, losses = descend(lambda w: _gradient_pass(base, w), n)
        return LogisticModel(weights=weights, intercept=0.0, threshold=0.5, num_features=num_features), losses
    finally:
        base.unpersist()


def _feature_blocks(pairs_df: DataFrame, label_col: str, num_features: int) -> DataFrame:
    """The rows as blocks: labels ``y`` and the dense matrix ``x``, both as bytes of doubles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                lists = part["pairs"]
                sizes = np.diff(lists.offsets.to_numpy())
                buckets, counts = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
                x = np.zeros((len(part), num_features))
                x[np.repeat(np.arange(len(part)), sizes), buckets] = counts
                y = part["y"].to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({"y": [y.tobytes()], "x": [x.tobytes()]})

    rows = pairs_df.select(F.col(label_col).cast("double").alias("y"), "pairs")
    tasks = 2 * pairs_df.sparkSession.sparkContext.defaultParallelism
    return rows.mapInArrow(pack, "y binary, x binary").coalesce(tasks)


def _matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labels and features of each block."""
    for batch in batches:
        for y, x in zip(batch["y"], batch["x"], strict=True):
            labels = np.frombuffer(y.as_buffer())
            yield labels, np.frombuffer(x.as_buffer()).reshape(len(labels), -1)


def _gradient_sums(blocks: Iterable[tuple[np.ndarray, np.ndarray]], w: np.ndarray) -> np.ndarray:
    """Sums over the documents of ``blocks`` of the gradient and, last, of the loss at weights ``w``."""
    total = np.zeros(len(w) + 1)
    for labels, features in blocks:
        margin = features @ w
        loss = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin))) - labels * margin
        residual = 1 / (1 + np.exp(-np.clip(margin, -700, 700))) - labels
        total += np.append(residual @ features, loss.sum())
    return total


def _gradient_pass(base: DataFrame, w: np.ndarray) -> np.ndarray:
    """The same sums over all blocks of ``base``, as one job."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"sums": [_gradient_sums(_matrices(batches), w).tolist()]})

    rows = base.mapInArrow(sums, "sums array<double>").collect()
    return np.sum([r[0] for r in rows], axis=0) if rows else np.zeros(len(w) + 1)


def fit_logistic_lbfgs(
    pairs_df: DataFrame,
    label_col: str = "label",
    reg_param: float = 0.01,
    num_features: int = NUM_FEATURES,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> LogisticModel:
    """Minimize ``(1/n) Σ logloss + (reg/2)·|w|²`` with Spark ML's L-BFGS.

    No intercept and no feature scaling, so the objective is the one the
    gradient-descent fit walks down, solved to convergence.
    """
    data = with_vectors(pairs_df.select(F.col(label_col).cast("double").alias("label"), "pairs"), num_features)
    lr = LogisticRegression(
        regParam=reg_param, elasticNetParam=0.0, fitIntercept=False, standardization=False,
        maxIter=max_iter, tol=tol, family="binomial",
    )
    fitted = lr.fit(data)
    return LogisticModel(weights=[float(x) for x in fitted.coefficients.toArray()], intercept=0.0, num_features=num_features)


def objective(pairs_df: DataFrame, model: LogisticModel, label_col: str = "label", reg_param: float = 0.01) -> float:
    """The regularized mean log-loss of ``model`` over ``pairs_df``."""
    m = model.margin_from_pairs(F.col("pairs"))
    row = pairs_df.agg(F.avg(softplus(m) - F.col(label_col) * m).alias("l")).collect()[0]
    return float(row["l"] or 0.0) + 0.5 * reg_param * sum(x * x for x in model.weights)
