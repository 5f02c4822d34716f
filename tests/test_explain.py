"""Tree attributions: equal brute-force Shapley values and add up to the booster's log-odds."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from uptake.ml import explain


def _conditional(tree: explain.Tree, x: np.ndarray, known: set[int], node: int = 0) -> float:
    if tree.left[node] < 0:
        return tree.value[node]
    f = int(tree.feature[node])
    l, r = int(tree.left[node]), int(tree.right[node])
    if f in known:
        cats = tree.categories[node]
        go_left = (x[f] in cats) if cats is not None else (x[f] <= tree.threshold[node])
        return _conditional(tree, x, known, l if go_left else r)
    return (
        tree.cover[l] * _conditional(tree, x, known, l) + tree.cover[r] * _conditional(tree, x, known, r)
    ) / tree.cover[node]


def _brute_force(trees, x: np.ndarray) -> np.ndarray:
    m = len(x)
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for s in itertools.combinations(others, size):
                weight = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                with_i = sum(_conditional(t, x, set(s) | {i}) for t in trees)
                without = sum(_conditional(t, x, set(s)) for t in trees)
                phi[i] += weight * (with_i - without)
    return phi


@pytest.fixture(scope="module")
def small_booster(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up rows: two numeric inputs, one with a repeated split, and a 3-level category.
    for _ in range(400):
        a, b, c = rng.normal(), rng.normal(), float(rng.integers(0, 3))
        y = float((a + (c == 2) - 0.5 * b + rng.normal() * 0.5) > 0.3)
        rows.append((Vectors.dense([a, b, c, rng.normal()]), y))
    meta = {"ml_attr": {"attrs": {"numeric": [{"idx": 0, "name": "a"}, {"idx": 1, "name": "b"}, {"idx": 3, "name": "d"}],
                                  "nominal": [{"idx": 2, "name": "c", "vals": ["0", "1", "2"]}]}, "num_attrs": 4}}
    df = spark.createDataFrame(rows, ["x", "y"])
    df = df.withColumn("x", F.col("x").alias("x", metadata=meta))
    model = GBTClassifier(featuresCol="x", labelCol="y", maxIter=4, maxDepth=3, seed=1).fit(df)
    return model, df


def test_matches_brute_force_shapley(spark, small_booster):
    model, df = small_booster
    trees = explain.extract_trees(model, spark)
    X = np.array([r.x.toArray() for r in df.limit(25).collect()])
    phi = explain.ensemble_contributions(trees, X)
    for row, got in zip(X, phi):
        np.testing.assert_allclose(got, _brute_force(trees, row), atol=1e-9)


def test_deep_trees_with_repeated_features_match_brute_force():
    """Made-up trees of depth 4 over three inputs, so that every path meets a feature twice."""
    rng = np.random.default_rng(3)
    inner, nodes = 15, 31
    ids = np.arange(nodes)
    left = np.where(ids < inner, 2 * ids + 1, -1)
    right = np.where(ids < inner, 2 * ids + 2, -1)
    trees = []
    for _ in range(3):
        cover = np.where(ids < inner, 0.0, rng.integers(1, 50, nodes))
        for i in reversed(range(inner)):
            cover[i] = cover[left[i]] + cover[right[i]]
        feature = np.where(ids < inner, rng.integers(0, 3, nodes), -1)
        categories = [{0.0, 2.0} if f == 2 else None for f in feature]
        trees.append(explain.Tree(left, right, feature, rng.normal(size=nodes), categories, rng.normal(size=nodes), cover))
    X = np.column_stack((rng.normal(size=(40, 2)), rng.integers(0, 3, 40)))
    for row, got in zip(X, explain.ensemble_contributions(trees, X)):
        np.testing.assert_allclose(got, _brute_force(trees, row), atol=1e-12)


def test_a_full_tree_takes_two_lookups_a_row():
    """A made-up tree of depth 4 with a feature of its own for each split: looking up each leaf would take 16."""
    ids = np.arange(31)
    left, right = (np.where(ids < 15, 2 * ids + side, -1) for side in (1, 2))
    cover = 2.0 ** (4 - np.floor(np.log2(ids + 1)))
    tree = explain.Tree(left, right, np.where(ids < 15, ids, -1), np.zeros(31), [None] * 31, ids.astype(float), cover)
    parts = explain.parts(tree)
    assert [p.splits for p in parts] == [[0, 1, 3, 4, 7, 8, 9, 10], [0, 2, 5, 6, 11, 12, 13, 14]]
    X = np.random.default_rng(1).normal(size=(50, 15))
    found = explain.ensemble_contributions([tree], X, [parts]).sum(axis=1) + tree.expected_value()
    np.testing.assert_allclose(found, [_conditional(tree, x, set(range(15))) for x in X], atol=1e-9)


def test_contributions_add_up_to_log_odds(spark, small_booster):
    model, df = small_booster
    trees = explain.extract_trees(model, spark)
    keyed = df.withColumn("account_id", F.monotonically_increasing_id())
    contrib = explain.attribute(keyed, trees, 4)
    raw = model.transform(keyed).select("account_id", (2.0 * vector_to_array("rawPrediction")[1]).alias("log_odds"))
    base = explain.expected_value(trees)
    got = contrib.join(raw, "account_id").collect()
    assert len(got) == df.count()
    for r in got:
        assert sum(r.contributions) + base == pytest.approx(r.log_odds, abs=1e-9)
