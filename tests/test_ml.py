"""Model inputs and metrics: SQL parity, exact split sizes, hand-computed metrics, the baseline's optimum."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

import model_sql
from support import assert_same_rows, duck_models
from uptake.ml import metrics, models, prepare
from uptake.plans import modeling
from uptake.plans.models import Models

SQL_CASES = {
    "impute_median": model_sql.IMPUTE_MEDIAN_SQL,
    "stratified_split": model_sql.STRATIFIED_SPLIT_SQL,
    "label_profile": model_sql.LABEL_PROFILE_SQL,
    "class_weights": model_sql.CLASS_WEIGHTS_SQL,
    "standardize": model_sql.STANDARDIZE_SQL,
    "one_hot": model_sql.ONE_HOT_SQL,
    "feature_matrix": model_sql.FEATURE_MATRIX_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_preparation_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(modeling, name)(spark, data_dir), duck_models(spark, data_dir).sql(SQL_CASES[name]))


def test_split_sizes_are_exact_and_partitioning_free(spark, sf001):
    mart = Models.at(spark, sf001).mart_loan_propensity.checkpoint()
    a = {r.account_id: r.split for r in prepare.stratified_split(mart).collect()}
    b = {r.account_id: r.split for r in prepare.stratified_split(mart.repartition(7, "client_age")).collect()}
    assert a == b
    labels = {r.account_id: r.adopted_credit_product for r in mart.select("account_id", "adopted_credit_product").collect()}
    for y in (0, 1):
        ids = [k for k, v in labels.items() if v == y]
        test, cal, train = prepare.ceil_split_sizes(len(ids))
        got = [a[i] for i in ids]
        assert (got.count("test"), got.count("calibration"), got.count("train")) == (test, cal, train)


def test_metrics_on_a_hand_example(spark):
    # Made-up scores and labels with a known answer.
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "s double, y int")
    assert metrics.roc_auc(df, "s", "y").first().auc == pytest.approx(0.75)
    assert metrics.average_precision(df, "s", "y").first().ap == pytest.approx(0.833333, abs=1e-6)
    ties = spark.createDataFrame([(0.5, 0), (0.5, 1), (0.2, 0), (0.9, 1)], "s double, y int")
    assert metrics.roc_auc(ties, "s", "y").first().auc == pytest.approx((1 + 0.5 + 1 + 1) / 4)
    only_neg = spark.createDataFrame([(0.5, 0)], "s double, y int")
    assert metrics.roc_auc(only_neg, "s", "y").first().auc is None
    assert metrics.average_precision(only_neg, "s", "y").first().ap is None


def test_metrics_of_an_empty_table_are_null(spark):
    empty = spark.createDataFrame([], "s double, y int")
    assert metrics.roc_auc(empty, "s", "y").first().auc is None
    assert metrics.average_precision(empty, "s", "y").first().ap is None


def test_medians_are_exact(spark):
    """Odd and even counts, ties, missing values, a constant and an empty column; made-up numbers."""
    r = np.random.default_rng(3)
    for n in (1, 2, 3, 4, 7, 500, 4001, 30_000):
        columns = {"a": r.normal(size=n), "b": r.integers(0, 3, n).astype(float), "c": np.full(n, 5.0), "d": r.exponential(size=n)}
        rows = [tuple(None if k == "d" and i % 3 == 0 else float(v[i]) for k, v in columns.items()) + (None,) for i in range(n)]
        found = prepare.feature_medians(spark.createDataFrame(rows, "a double, b double, c double, d double, e double"), list("abcde"))
        found = {x.feature: x.median for x in found.collect()}
        for k, v in columns.items():
            kept = [x for i, x in enumerate(v) if k != "d" or i % 3]
            assert found[k] == (np.median(kept) if kept else None)
        assert found["e"] is None


def test_metrics_match_sql_on_many_tied_scores(spark, sf001):
    mart = Models.at(spark, sf001).mart_loan_propensity
    df = mart.select(((F.col("account_id") % 17) / 10.0).alias("s"), F.col("adopted_credit_product").alias("y"))
    sql = """
        SELECT sum(pos * (cum_neg - neg + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc FROM (
          SELECT *, sum(neg) OVER (ORDER BY s) AS cum_neg FROM (
            SELECT (account_id % 17) / 10.0 AS s, count(*) FILTER (WHERE adopted_credit_product = 1) AS pos,
                   count(*) FILTER (WHERE adopted_credit_product = 0) AS neg
            FROM mart_loan_propensity GROUP BY 1))"""
    want = duck_models(spark, sf001).sql(sql).fetchall()[0][0]
    assert metrics.roc_auc(df, "s", "y").first().auc == pytest.approx(float(want), rel=1e-12)


def test_baseline_is_the_penalised_optimum(spark, sf0001):
    train = modeling._train_filled(spark, sf0001).checkpoint()
    scaling, levels = prepare.standardization(train), prepare.one_hot_levels(train)
    weights = prepare.class_weights(train)
    fit = models.fit_logistic(train, scaling, levels, weights)
    x, _ = models.baseline_inputs(train, fit.scaling, fit.levels)
    w = {r.label: r.balanced_weight for r in weights.collect()}
    rows = x.select(vector_to_array("x").alias("x"), "adopted_credit_product").collect()
    X = np.array([r.x for r in rows])
    y = np.array([r.adopted_credit_product for r in rows], dtype=float)
    sw = np.array([w[int(v)] for v in y])
    Xa = np.hstack([np.ones((len(y), 1)), X])
    beta = np.zeros(Xa.shape[1])
    penalty = np.eye(len(beta))
    penalty[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xa @ beta))
        step = np.linalg.solve((Xa * (sw * p * (1 - p))[:, None]).T @ Xa + penalty, Xa.T @ (sw * (p - y)) + penalty @ beta)
        beta -= step
    got = np.concatenate([[fit.intercept], fit.coefficients])
    err = np.abs(got - beta)
    assert np.all((err <= 1e-3 * np.abs(beta)) | ((np.abs(beta) < 0.1) & (err < 1e-4)))


def test_baseline_takes_few_passes_over_nearly_equal_inputs(spark, sf0001, monkeypatch):
    """All features but one are copies of another, up to a little noise; a search along gradients takes hundreds of passes."""
    passes = []
    loss_sums = models._loss_sums
    monkeypatch.setattr(models, "_loss_sums", lambda *a: passes.append(1) or loss_sums(*a))
    train = modeling._train_filled(spark, sf0001)
    first = prepare.NUMERIC_FEATURES[0]
    train = train.withColumns({c: F.col(first) + F.col(c) * 1e-6 for c in prepare.NUMERIC_FEATURES[1:]}).checkpoint()
    fit = models.fit_logistic(train, prepare.standardization(train), prepare.one_hot_levels(train), prepare.class_weights(train))
    assert np.isfinite(fit.coefficients).all()
    assert 1 < len(passes) < 30


def test_calibration_works_out_each_score_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    def score(i: int) -> float:
        worked_out.add(1)
        return i % 10 / 10

    adopted = (F.col("id") % 3 == 0).cast("int").alias(prepare.LABEL)
    models.fit_platt(spark.range(0, 1000, 1, 4).select(F.udf(score, "double")("id").alias("score"), adopted), "score").collect()
    assert worked_out.value == 1000


def test_training_rows_are_spread_over_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = lambda rows: models.sized_partitions(spark.range(rows)).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sizes(5000) == [5000]
    spread = sizes(20_000 * cores)
    assert len(spread) == cores and max(spread) < 1.1 * 20_000


def test_boosting_stores_no_row_by_row_nodes(spark):
    """The trees are shallow, so stored nodes cost more than finding them again; made-up rows."""
    features = F.array(*[((F.col("id") * (i + 3)) % 11).cast("double") if f in prepare.NUMERIC_FEATURES else F.lit(0.0) for i, f in enumerate(prepare.MODEL_FEATURES)])
    rows = spark.range(200).select(features.alias("features"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    weights = prepare.class_weights(rows.withColumnRenamed("label", prepare.LABEL))
    fitted = models.fit_boosted(rows, weights, dict.fromkeys(prepare.CATEGORICAL_FEATURES, 1), trees=2)
    assert fitted.getNumTrees == 2
    assert not fitted.getCacheNodeIds()
