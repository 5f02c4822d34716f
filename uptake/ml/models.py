"""Model fits: the logistic baseline, boosted trees and sigmoid calibration.

All three are trained where the rows live; only sums, coefficients and trees come
back to the driver. Trees and calibration are Spark ML estimators.

Baseline. The objective is 0.5·‖β‖² + Σ wᵢ·logloss(yᵢ, pᵢ) with balanced class
weights and an unpenalised intercept. Many inputs say nearly the same, so a search
along gradients, as Spark ML's own, takes hundreds of passes over the rows. Newton's
method takes about ten: each pass sums the gradient and the second derivatives.

Calibration. p = 1 / (1 + exp(a·f + b)) is fitted to smoothed targets
t₊ = (N₊+1)/(N₊+2) and t₋ = 1/(N₋+2). A fractional target is the same loss as two
rows, labelled 1 with weight t and 0 with weight 1 − t, so a weighted logistic
regression without penalty finds (a, b).

Booster. Spark grows trees level by level rather than leaf-wise; a depth of 4
caps each tree at 16 leaves, inside the 31-leaf limit.
Categorical inputs carry nominal metadata, so trees split them by category sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.ml.prepare import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    SCALED_FEATURES,
    as_binary,
)

TREES = 500
LEARNING_RATE = 0.05
# Spark grows trees level by level: depth 4 keeps every tree within 31 leaves (at most 16).
MAX_DEPTH = 4
MIN_INSTANCES_PER_NODE = 20
# Histogram bins per numeric input: 255 candidate thresholds instead of Spark's
# default 31, so splits can fall close to where the data changes.
HISTOGRAM_BINS = 255
BOOST_SEED = 42


# --- logistic baseline ----------------------------------------------------------------


def baseline_inputs(df: DataFrame, scaling: list[tuple[str, float, float]], levels: list[tuple[str, str | None]]):
    """Standardised numeric and binary inputs, then one 0/1 column per training level.

    Returns (frame with a `x` vector column, input names). A value not seen in
    training has zeros in all of its feature's columns.
    """
    d = as_binary(df)
    cols = [((F.col(f).cast("double") - F.lit(mean)) / F.lit(scale)) for f, mean, scale in scaling]
    names = [f for f, _, _ in scaling]
    for feature, level in levels:
        hit = F.col(feature).isNull() if level is None else F.col(feature).cast("string") == F.lit(level)
        cols.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
        names.append(f"{feature}={'NULL' if level is None else level}")
    return d.withColumn("x", array_to_vector(F.array(*cols))), names


@dataclass
class LogisticBaseline:
    """A fitted baseline: the scaling and levels it was fitted with, and its coefficients."""

    scaling: list[tuple[str, float, float]]
    levels: list[tuple[str, str | None]]
    names: list[str]
    intercept: float
    coefficients: list[float]

    def coefficient_table(self, spark) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + list(zip(self.names, map(float, self.coefficients)))
        return spark.createDataFrame(rows, "term string, coefficient double")

    def margin(self, df: DataFrame) -> DataFrame:
        """Add `margin`: intercept + Σ coefficient × input, as a projection."""
        x, _ = baseline_inputs(df, self.scaling, self.levels)
        arr = vector_to_array("x")
        terms = [arr[i] * F.lit(float(c)) for i, c in enumerate(self.coefficients)]
        total = F.lit(float(self.intercept))
        for t in terms:
            total = total + t
        return x.withColumn("margin", total).drop("x")

    def predict(self, df: DataFrame, out: str = "probability") -> DataFrame:
        m = self.margin(df)
        return m.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).drop("margin")


def _loss_sums(data: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The weighted log loss of `data` (x, y, w) at `beta`, intercept first, with its gradient and second derivatives."""
    k = len(beta)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, curvature = 0.0, np.zeros(k), np.zeros((k, k))
        for batch in batches:
            y, w = batch["y"].to_numpy(), batch["w"].to_numpy()
            x = np.column_stack([np.ones(len(y)), batch["x"].flatten().to_numpy().reshape(len(y), k - 1)])
            margin = x @ beta
            p = np.exp(-np.logaddexp(0, -margin))
            loss += float(w @ (np.logaddexp(0, margin) - y * margin))
            gradient += x.T @ (w * (p - y))
            curvature += (x * (w * p * (1 - p))[:, None]).T @ x
        yield pa.record_batch({"sums": pa.array([np.concatenate([[loss], gradient, curvature.ravel()])])})

    # One row for each task.
    total = np.sum([r.sums for r in data.mapInArrow(sums, "sums array<double>").collect()], axis=0)
    return total[0], total[1 : k + 1], total[k + 1 :].reshape(k, k)


def _newton(data: DataFrame, inputs: int, max_iter: int, tol: float = 1e-9) -> np.ndarray:
    """The intercept and coefficients with the least penalised loss."""
    penalised = np.array([0.0] + [1.0] * inputs)

    def at(beta: np.ndarray):
        loss, gradient, curvature = _loss_sums(data, beta)
        return loss + 0.5 * penalised @ beta**2, gradient + penalised * beta, curvature + np.diag(penalised)

    beta = np.zeros(inputs + 1)
    loss, gradient, curvature = at(beta)
    for _ in range(max_iter):
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() <= tol * max(1.0, np.abs(beta).max()):
            break
        found = at(beta - step)
        # Far from the optimum a whole step may lead uphill.
        while found[0] > loss * (1 + 1e-12) and np.abs(step).max() > tol:
            step = step / 2
            found = at(beta - step)
        beta, (loss, gradient, curvature) = beta - step, found
    return beta


def fit_logistic(
    train_filled: DataFrame,
    scaling: DataFrame,
    levels: DataFrame,
    weights: DataFrame,
    label: str = LABEL,
    max_iter: int = 1000,
) -> LogisticBaseline:
    """Weighted L2 logistic regression on standardised inputs and one-hot levels.

    Where all rows have the same label, the intercept is infinite and all coefficients are 0.
    """
    scale_rows = [(r.feature, float(r.mean), float(r.scale)) for r in scaling.collect()]
    level_rows = [(r.feature, r.level) for r in levels.orderBy("feature", "position").collect()]
    order = {f: i for i, f in enumerate(CATEGORICAL_FEATURES)}
    level_rows.sort(key=lambda fl: order[fl[0]])
    x, names = baseline_inputs(train_filled, scale_rows, level_rows)
    seen = {r.label for r in weights.select("label").collect()}
    if len(seen) == 1:
        return LogisticBaseline(scale_rows, level_rows, names, float("inf") if seen == {1} else float("-inf"), [0.0] * len(names))
    w = weights.select(F.col("label").alias(label), F.col("balanced_weight").alias("w"))
    data = x.join(F.broadcast(w), label).select(vector_to_array("x").alias("x"), F.col(label).cast("double").alias("y"), "w")
    data = sized_partitions(data).persist()
    try:
        beta = _newton(data, len(names), max_iter)
    finally:
        data.unpersist()
    return LogisticBaseline(scale_rows, level_rows, names, float(beta[0]), beta[1:].tolist())


# --- sigmoid calibration --------------------------------------------------------------


def fit_platt(df: DataFrame, score: str, label: str = LABEL, max_iter: int = 1000) -> DataFrame:
    """One row (a, b) minimising the smoothed-target log loss of 1/(1 + exp(a·score + b))."""
    # Stored first: the fit reads the scores many times in few tasks, which must not work them out as well.
    df = df.select(F.col(score).cast("double").alias(score), label).checkpoint()
    counts = df.agg(F.count_if(F.col(label) == 1).alias("n1"), F.count_if(F.col(label) == 0).alias("n0")).first()
    t_pos = (counts.n1 + 1.0) / (counts.n1 + 2.0)
    t_neg = 1.0 / (counts.n0 + 2.0)
    target = F.when(F.col(label) == 1, F.lit(t_pos)).otherwise(F.lit(t_neg))
    base = df.select(array_to_vector(F.array(score)).alias("x"), target.alias("t"))
    doubled = base.select("x", F.lit(1.0).alias("y"), F.col("t").alias("w")).unionByName(
        base.select("x", F.lit(0.0).alias("y"), (F.lit(1.0) - F.col("t")).alias("w"))
    )
    model = LogisticRegression(
        featuresCol="x", labelCol="y", weightCol="w", regParam=0.0, standardization=False,
        maxIter=max_iter, tol=1e-12, family="binomial",
    ).fit(sized_partitions(doubled))
    a = -float(model.coefficients[0])
    b = -float(model.intercept)
    return df.sparkSession.createDataFrame([(a, b)], "a double, b double")


def calibrate(col, a: float, b: float):
    """Calibrated probability 1 / (1 + exp(a·score + b))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * col + F.lit(b)))


# --- boosted trees --------------------------------------------------------------------


def category_counts(codes: DataFrame) -> dict[str, int]:
    """How many levels each categorical input has."""
    found = {r.feature: int(r["count"]) for r in codes.groupBy("feature").count().collect()}
    return {c: found.get(c, 0) for c in CATEGORICAL_FEATURES}


def tree_inputs(matrix: DataFrame, category_counts: dict[str, int]) -> DataFrame:
    """Vector `x` for the booster; categorical slots carry nominal metadata.

    A NULL category becomes its own extra category (index = number of levels).
    """
    arr = F.col("features")
    parts = []
    for i, name in enumerate(MODEL_FEATURES):
        v = arr[i]
        if name in CATEGORICAL_FEATURES:
            v = F.coalesce(v, F.lit(float(category_counts[name])))
        parts.append(v)
    attrs = {"numeric": [], "nominal": []}
    for i, name in enumerate(MODEL_FEATURES):
        if name in CATEGORICAL_FEATURES:
            k = category_counts[name] + 1
            attrs["nominal"].append({"idx": i, "name": name, "vals": [str(j) for j in range(k)]})
        else:
            attrs["numeric"].append({"idx": i, "name": name})
    meta = {"ml_attr": {"attrs": attrs, "num_attrs": len(MODEL_FEATURES)}}
    return matrix.withColumn("x", array_to_vector(F.array(*parts)).alias("x", metadata=meta))


def fit_boosted(
    train_matrix: DataFrame,
    weights: DataFrame,
    category_counts: dict[str, int],
    trees: int = TREES,
    learning_rate: float = LEARNING_RATE,
    max_depth: int | None = None,
    seed: int = BOOST_SEED,
) -> GBTClassificationModel:
    """Gradient-boosted trees with positives weighted by the negative/positive ratio."""
    w = weights.select("label", F.col("boosted_weight").alias("w"))
    data = tree_inputs(train_matrix, category_counts).join(F.broadcast(w), "label").select(
        "x", F.col("label").cast("double").alias("y"), "w"
    )
    max_bins = max([HISTOGRAM_BINS] + [c + 1 for c in category_counts.values()])
    # Walking a row down at most four levels costs less than storing every row's node after each level.
    gbt = GBTClassifier(
        featuresCol="x", labelCol="y", weightCol="w", maxIter=trees, stepSize=learning_rate,
        maxDepth=max_depth or MAX_DEPTH, minInstancesPerNode=MIN_INSTANCES_PER_NODE, maxBins=max_bins, seed=seed,
        subsamplingRate=1.0, featureSubsetStrategy="all", checkpointInterval=10, cacheNodeIds=False,
    )
    data = sized_partitions(data).persist()
    try:
        return gbt.fit(data)
    finally:
        data.unpersist()


# Each boosting round and each optimiser step is a job over every partition. Rows are
# therefore spread over all cores, but a task gets at least the first number of rows, as
# smaller ones only add overhead, and at most the second, to fit comfortably in memory.
TRAINING_ROWS_PER_TASK = 10_000
TRAINING_ROWS_PER_PARTITION = 250_000


def sized_partitions(df: DataFrame, rows_per_partition: int = TRAINING_ROWS_PER_PARTITION) -> DataFrame:
    """Stored rows `df` spread evenly over the cluster's cores, or over fewer or more partitions where its size asks for it."""
    rows = df.count()
    busy = min(df.sparkSession.sparkContext.defaultParallelism, rows // TRAINING_ROWS_PER_TASK)
    wanted = max(1, busy, -(-rows // rows_per_partition))
    return df.repartition(wanted) if wanted > 1 else df.coalesce(1)


def boosted_probability(model: GBTClassificationModel, matrix: DataFrame, category_counts: dict[str, int]) -> DataFrame:
    """Add `p_raw`, the booster's uncalibrated positive-class probability."""
    scored = model.transform(tree_inputs(matrix, category_counts))
    return scored.withColumn("p_raw", vector_to_array("probability")[1]).drop(
        "x", "rawPrediction", "probability", "prediction"
    )


__all__ = [
    "BINARY_FEATURES",
    "NUMERIC_FEATURES",
    "SCALED_FEATURES",
    "LogisticBaseline",
    "boosted_probability",
    "calibrate",
    "fit_boosted",
    "fit_logistic",
    "fit_platt",
    "tree_inputs",
]
