"""Modelling and dashboard jobs over a folder of raw tables: each takes `(spark, data_dir)`.

Preparation steps (medians, split, weights, scaling, levels, feature matrix) are
cheap and computed directly. Anything that needs the fitted booster reads the
session's scoring run (see `uptake.plans.scoring`), fitted once per data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.ml import explain, models, prepare
from uptake.operators import analytics, reports
from uptake.plans import scoring
from uptake.plans.batch import DEFAULT_AS_OF
from uptake.plans.build import default_warehouse
from uptake.plans.models import Models


def _mart(spark, data_dir) -> DataFrame:
    return Models.at(spark, data_dir).mart_loan_propensity


def _computed_mart(spark, data_dir) -> DataFrame:
    """The mart, computed once for the steps that read it several times."""
    return _mart(spark, data_dir).checkpoint()


def _train_filled(spark, data_dir) -> DataFrame:
    mart = _computed_mart(spark, data_dir)
    splits = prepare.stratified_split(mart).where(F.col("split") == "train")
    return prepare.fill_medians(mart, prepare.feature_medians(mart)).join(splits, "account_id", "left_semi")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each numeric model feature over the whole mart."""
    return prepare.feature_medians(_computed_mart(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians of the numeric model features, for very large marts."""
    return prepare.approx_feature_medians(_mart(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, repeatable 60/20/20 split of the mart by label."""
    return prepare.stratified_split(_mart(spark, data_dir))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and positive rate overall and per split."""
    mart = _computed_mart(spark, data_dir)
    return prepare.label_profile(mart, prepare.stratified_split(mart))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and boosting class weights from the training split."""
    mart = _computed_mart(spark, data_dir)
    train = mart.join(prepare.stratified_split(mart).where(F.col("split") == "train"), "account_id", "left_semi")
    return prepare.class_weights(train)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training means and population deviations of the baseline's inputs."""
    return prepare.standardization(_train_filled(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training category levels and their one-hot positions."""
    mart = _computed_mart(spark, data_dir)
    train = mart.join(prepare.stratified_split(mart).where(F.col("split") == "train"), "account_id", "left_semi")
    return prepare.one_hot_levels(train)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-feature model input per mart account."""
    return prepare.feature_matrix(_computed_mart(spark, data_dir))


def feature_matrix_as_of(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_AS_OF, horizon: int = scoring.HORIZON_DAYS
) -> DataFrame:
    """The model input as known at `cutoff`, labelled by adoption in the `horizon` days after: training data without leakage."""
    return prepare.feature_matrix(Models.at(spark, data_dir).mart_as_of(cutoff, horizon).checkpoint())


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the weighted, L2-penalised logistic baseline."""
    train = _train_filled(spark, data_dir).checkpoint()
    baseline = models.fit_logistic(
        train, prepare.standardization(train), prepare.one_hot_levels(train), prepare.class_weights(train)
    )
    return baseline.coefficient_table(spark)


def _run(spark, data_dir) -> scoring.ScoringRun:
    return scoring.fit_run(spark, data_dir)


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tree of the fitted booster: weight, nodes, leaves and depth."""
    run = _run(spark, data_dir)
    if not run.trees:
        run.trees = explain.extract_trees(run.booster, spark)
    weights = list(run.booster.treeWeights)
    rows = []
    for i, t in enumerate(run.trees):
        depth = [0] * len(t.left)
        for n in range(len(t.left)):
            if t.left[n] >= 0:
                depth[t.left[n]] = depth[n] + 1
                depth[t.right[n]] = depth[n] + 1
        rows.append((i, float(weights[i]), len(t.left), int((t.left < 0).sum()), max(depth)))
    return spark.createDataFrame(rows, "tree int, weight double, nodes int, leaves int, depth int")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and feature, the uncalibrated booster's contribution in log-odds."""
    contrib = _run(spark, data_dir).contributions()
    names = F.array(*[F.lit(n) for n in prepare.MODEL_FEATURES])
    return contrib.select("account_id", F.posexplode("contributions").alias("j", "contribution")).select(
        "account_id", F.element_at(names, F.col("j") + 1).alias("feature"), "contribution"
    )


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every mart account: baseline probability, raw and calibrated booster probability."""
    run = _run(spark, data_dir)
    lr = run.baseline_probability(run.filled).select("account_id", "p_lr")
    gb = run.booster_probability(run.matrix).select("account_id", "label", "p_raw", "p_cal")
    return gb.join(lr, "account_id").select("account_id", "label", "p_lr", "p_raw", "p_cal")


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, gate and score every mart account; writes the scoring outputs to the export folder."""
    return scoring.train_and_score(spark, data_dir, f"{default_warehouse(spark)}/exports/scoring")


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC AUC and average precision of both models."""
    return _run(spark, data_dir).metrics()


def model_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The acceptance gates of the scoring run."""
    return reports.model_gates(model_metrics(spark, data_dir), scoring.AUC_FLOOR)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of both models' metrics."""
    return reports.model_comparison(model_metrics(spark, data_dir))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel stages with conversion from the previous stage."""
    return reports.funnel_conversion(Models.at(spark, data_dir).mart_funnel)


def adoption_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit adoption of mart accounts per branch district."""
    m = Models.at(spark, data_dir)
    return analytics.adoption_by_district(m.mart_loan_propensity, m.stg_accounts, m.stg_districts)


def monthly_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: postings, credits, debits and closing balance."""
    return analytics.monthly_account_activity(Models.at(spark, data_dir).postings)


def approx_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel counts from distinct-count sketches."""
    m = Models.at(spark, data_dir)
    return analytics.approx_funnel(m.raw.account, m.raw.trans, m.stg_loans)
