"""Readers and writers: delimited extracts bound by name, report files round-trip."""

from __future__ import annotations

import os
import tempfile

import numpy as np

from uptake.plans import modeling
from uptake.plans.models import Models
from uptake.sources import delimited, sinks
from uptake.sources.raw import read_raw


def test_delimited_extract_binds_columns_by_name(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "loan")
    folder = tempfile.mkdtemp(prefix="delivery-")
    # Columns written in reverse order, to show that binding is by header name.
    reversed_cols = list(reversed(raw.columns))
    raw.select(*reversed_cols).coalesce(1).write.option("header", True).option("sep", ";").csv(
        os.path.join(folder, "loan.csv")
    )
    back = delimited.read_delivery(spark, folder, "loan")
    assert back.columns == raw.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)


def test_scoring_outputs_read_back(spark):
    folder = tempfile.mkdtemp(prefix="outputs-")
    # Made-up scored rows and metrics, only to exercise the writers and readers.
    scored = spark.createDataFrame(
        [(1, 0.91, "High", "a", 0.5, "b", -0.25, "c", 0.125), (2, 0.2, "Low", "b", 0.1, "a", 0.05, "c", 0.0)],
        sinks.SCORED_SCHEMA,
    )
    sinks.write_single_csv(scored.orderBy("account_id"), f"{folder}/scored_users.csv")
    sinks.write_single_csv(spark.createDataFrame([("a", 0.3)], sinks.IMPORTANCE_SCHEMA), f"{folder}/global_shap.csv")
    sinks.write_json_record(
        spark, {"lr_auc_roc": 0.7, "lr_pr_auc": 0.3, "gbt_auc_roc": 0.9, "gbt_pr_auc": 0.6}, f"{folder}/model_metrics.json"
    )
    frames = sinks.read_outputs(spark, folder)
    assert [tuple(r) for r in frames["scored"].orderBy("account_id").collect()] == [
        tuple(r) for r in scored.orderBy("account_id").collect()
    ]
    assert tuple(frames["metrics"].first()) == (0.7, 0.3, 0.9, 0.6)
    assert frames["importance"].count() == 1


def test_approx_funnel_within_two_percent(spark, sf001):
    exact = Models.at(spark, sf001).mart_funnel.first()
    approx = modeling.approx_funnel(spark, sf001).first()
    for name in exact.asDict():
        assert abs(approx[name] - exact[name]) <= 0.02 * exact[name]
    assert tuple(modeling.approx_funnel(spark, sf001).first()) == tuple(approx)


def test_approx_medians_within_rank_tolerance(spark, sf001):
    mart = Models.at(spark, sf001).mart_loan_propensity
    got = {r.feature: r.median for r in modeling.approx_feature_medians(spark, sf001).collect()}
    for feature, m in got.items():
        values = np.sort([r[0] for r in mart.select(feature).collect() if r[0] is not None]).astype(float)
        if len(values) == 0:
            assert m is None
            continue
        n = len(values)
        lo, hi = np.searchsorted(values, m, "left"), np.searchsorted(values, m, "right")
        assert lo - 0.001 * n - 1 <= n / 2 <= hi + 0.001 * n + 1, feature
