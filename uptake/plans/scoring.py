"""Scoring run: fit the baseline and the calibrated booster on the mart, gate them, score every account.

Order of work, as a data team runs it after the nightly build:

1. Fill numeric NULLs with whole-mart medians; split 60/20/20 by label.
2. Fit the logistic baseline on train (balanced weights, standardised inputs).
3. Fit the boosted trees on train (positives weighted neg/pos), then a sigmoid
   calibration of its probability on the calibration split.
4. Measure both on test; check the gates (booster beats baseline and 0.65 on
   ROC AUC) and the calibration gap. A failure stops the run before any write.
5. Score every mart account, attribute each score to its three strongest
   features (contributions of the uncalibrated booster, in log-odds), and write
   the scored accounts, the metrics record and the global importance.

A fitted run is kept per session and state of the input files, so the panels that read the
same run (metrics, gates, comparison, attributions) do not refit it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.functions import round4
from uptake.ml import explain, metrics, models, prepare
from uptake.ml.stored import PropensityModel
from uptake.operators import reports
from uptake.plans.models import Models
from uptake.sources import sinks
from uptake.sources.raw import RAW_TABLES

#: Days after a cut-off in which an account may become an adopter.
HORIZON_DAYS = 365
AUC_FLOOR = 0.65
CALIBRATION_TOLERANCE = 0.10
METRIC_COLUMNS = ["lr_auc_roc", "lr_pr_auc", "gbt_auc_roc", "gbt_pr_auc"]


class GateFailure(RuntimeError):
    """A scoring run did not pass its acceptance gates; nothing was written."""


class OneClassOnly(ValueError):
    """The training or calibration rows have no adopters, or nothing but adopters."""


@dataclass
class ScoringRun:
    """Everything one training run produces, as lazily evaluated or small driver-side values."""

    mart: DataFrame
    medians: DataFrame
    splits: DataFrame
    filled: DataFrame
    matrix: DataFrame
    weights: DataFrame
    scaling: DataFrame
    levels: DataFrame
    codes: DataFrame
    category_counts: dict
    baseline: models.LogisticBaseline
    booster: object
    platt: tuple[float, float]
    trees: list = field(default_factory=list)
    _contributions: DataFrame | None = None

    @property
    def model(self) -> PropensityModel:
        """The calibrated booster with what it needs to score accounts that it was not fitted on."""
        return PropensityModel(self.booster, self.platt, self.medians, self.codes)

    def new_scores(self, mart: DataFrame) -> DataFrame:
        """(account_id, label, p_lr, p_cal) for any mart rows, filled and coded as the run's own were."""
        known = prepare.fill_medians(prepare.with_known_levels(mart, self.codes), self.medians)
        return self.model.probabilities(mart).join(self.baseline_probability(known).select("account_id", "p_lr"), "account_id")

    def baseline_probability(self, rows: DataFrame) -> DataFrame:
        """Baseline probability `p_lr` for filled mart rows."""
        return self.baseline.predict(rows, "p_lr")

    def booster_probability(self, matrix_rows: DataFrame) -> DataFrame:
        """Uncalibrated `p_raw` and calibrated `p_cal` for feature-matrix rows."""
        return self.model.of_matrix(matrix_rows)

    def test_scores(self) -> DataFrame:
        """(account_id, label, p_lr, p_cal) on the test split."""
        test_ids = self.splits.where(F.col("split") == "test").select("account_id")
        lr = self.baseline_probability(self.filled.join(test_ids, "account_id")).select("account_id", "p_lr")
        gb = self.booster_probability(self.matrix.join(test_ids, "account_id")).select("account_id", "label", "p_cal")
        return gb.join(lr, "account_id")

    def metrics(self) -> DataFrame:
        """One row: test ROC AUC and average precision of both models, at 4 decimals."""
        test = self.test_scores().persist()
        parts = [
            metrics.roc_auc(test, "p_lr", "label").select(round4("auc").alias("lr_auc_roc")),
            metrics.average_precision(test, "p_lr", "label").select(round4("ap").alias("lr_pr_auc")),
            metrics.roc_auc(test, "p_cal", "label").select(round4("auc").alias("gbt_auc_roc")),
            metrics.average_precision(test, "p_cal", "label").select(round4("ap").alias("gbt_pr_auc")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.crossJoin(p)
        return out

    def contributions(self) -> DataFrame:
        """(account_id, contributions) for every mart row, in log-odds."""
        if self._contributions is None:
            if not self.trees:
                self.trees = explain.extract_trees(self.booster, self.mart.sparkSession)
            inputs = models.tree_inputs(self.matrix, self.category_counts)
            # Kept for the scored list and the importance panel, which both read it.
            self._contributions = explain.attribute(inputs, self.trees, len(prepare.MODEL_FEATURES)).persist()
        return self._contributions

    def scored(self) -> DataFrame:
        """Every mart account: rounded calibrated score, segment and its top three drivers."""
        p = self.booster_probability(self.matrix).select("account_id", "p_cal")
        seg = reports.segment(p, "p_cal")
        drivers = reports.top_drivers(self.contributions())
        return seg.join(drivers, "account_id").select(*reports.SCORED_COLUMNS)


_RUNS: dict = {}


def _inputs_state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes whenever a file of the raw tables is added, removed or written anew."""
    state = []
    for table in RAW_TABLES:
        file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = spark.read.parquet(f"{data_dir}/{table}.parquet").select(F.xxhash64(file).alias("file")).distinct()
        state.append(tuple(sorted(r.file for r in files.collect())))
    return tuple(state)


def fit_run(
    spark: SparkSession,
    data_dir: str,
    trees: int = models.TREES,
    learning_rate: float = models.LEARNING_RATE,
    cutoff: str | None = None,
) -> ScoringRun:
    """Fit (or reuse, within this session) the scoring run over the raw tables in `data_dir`.

    With a `cutoff`, the mart is the one known then, labelled by the year after it.
    """
    key = (spark.sparkContext.applicationId, data_dir, _inputs_state(spark, data_dir), trees, learning_rate, cutoff)
    if key in _RUNS:
        return _RUNS[key]
    m = Models.at(spark, data_dir)
    mart = m.mart_as_of(cutoff, HORIZON_DAYS) if cutoff else m.mart_loan_propensity
    run = fit_on_mart(mart, trees, learning_rate)
    _RUNS[key] = run
    return run


def fit_on_mart(mart: DataFrame, trees: int = models.TREES, learning_rate: float = models.LEARNING_RATE) -> ScoringRun:
    """Fit baseline, booster and calibration on a mart DataFrame.

    Raises `OneClassOnly` where the training or the calibration split has one class of label only.
    """
    # Training reads these many times; checkpoints in the shared checkpoint folder
    # cut their lineage, so a lost executor recomputes from the saved copy rather
    # than from the raw tables, and later plans stay small.
    mart = mart.checkpoint()
    medians = prepare.feature_medians(mart).checkpoint()
    splits = prepare.stratified_split(mart).checkpoint()
    profile = {r.split: r for r in prepare.label_profile(mart, splits).collect()}
    for split in ("train", "calibration"):
        if not 0 < profile[split].positives < profile[split].rows:
            raise OneClassOnly(f"{split}: {profile[split].positives} adopters among {profile[split].rows} accounts")
    filled = prepare.fill_medians(mart, medians).join(splits, "account_id").checkpoint()
    train = filled.where(F.col("split") == "train")
    weights = prepare.class_weights(train).checkpoint()
    scaling = prepare.standardization(train).checkpoint()
    levels = prepare.one_hot_levels(train).checkpoint()
    baseline = models.fit_logistic(train, scaling, levels, weights)

    codes = prepare.category_codes(mart).checkpoint()
    counts = models.category_counts(codes)
    matrix = prepare.feature_matrix(mart, medians, codes).join(splits, "account_id").checkpoint()
    booster = models.fit_boosted(
        matrix.where(F.col("split") == "train"), weights, counts, trees=trees, learning_rate=learning_rate
    )
    cal = models.boosted_probability(booster, matrix.where(F.col("split") == "calibration"), counts)
    platt_row = models.fit_platt(cal, "p_raw", "label").first()
    return ScoringRun(
        mart, medians, splits, filled, matrix, weights, scaling, levels, codes, counts, baseline, booster,
        (platt_row.a, platt_row.b),
    )


def gate_metrics(m: DataFrame, floor: float = AUC_FLOOR) -> DataFrame:
    return reports.model_gates(m, floor)


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = models.TREES,
) -> DataFrame:
    """Fit, gate and score. Writes scored accounts, metrics and importance only if every check passes.

    Raises `GateFailure` (and writes nothing) when a gate or the score check fails.
    """
    run = fit_run(spark, data_dir, trees)
    metric_row = run.metrics().first()
    gates = gate_metrics(spark.createDataFrame([tuple(metric_row)], ", ".join(f"{c} double" for c in METRIC_COLUMNS)))
    gate = gates.first()
    test = run.test_scores()
    gap = reports.calibration_gap(test, "p_cal", "label", CALIBRATION_TOLERANCE).first()
    scored = run.scored().persist()
    validity = reports.valid_scores(scored).first()
    problems = []
    if not gate.passed:
        problems.append(f"gates failed: booster AUC {gate.gbt_auc_roc}, baseline AUC {gate.lr_auc_roc}")
    if not gap.passed:
        problems.append(f"calibration gap {gap.gap:.4f} is not below {CALIBRATION_TOLERANCE}")
    if not validity.passed:
        problems.append(f"{validity.out_of_range} scores out of range, {validity.missing} missing")
    if problems:
        scored.unpersist()
        raise GateFailure("; ".join(problems))
    if output_dir:
        out = output_dir.rstrip("/")
        ranked = scored.orderBy(F.desc("score"), "account_id")
        sinks.write_single_csv(ranked, f"{out}/scored_users.csv")
        sinks.write_json_record(spark, {c: round(float(metric_row[c]), 4) for c in METRIC_COLUMNS}, f"{out}/model_metrics.json")
        importance = reports.global_importance(run.contributions()).orderBy("rank").select("feature", "mean_abs_shap")
        sinks.write_single_csv(importance, f"{out}/global_shap.csv")
    return scored
