"""Reports behind the dashboard: segments, drivers, importance, targeting, funnel and model panels.

Each report takes plain columns (a score, a label, a contributions array), so it
works the same on real model output and on any other scores. Widgets of the
dashboard become arguments: the chosen segments and the minimum score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions import format_percent, round4
from uptake.functions.ranking import with_rank
from uptake.ml.prepare import MODEL_FEATURES

SEGMENT_CUTS = (0.40, 0.70)
SEGMENTS = ("High", "Medium", "Low")
HIGH_PROPENSITY = 0.70
HISTOGRAM_BINS = 40
CALIBRATION_BINS = 10
TOP_DRIVERS = 3
TOP_FEATURES = 10
SCORED_COLUMNS = [
    "account_id", "score", "segment",
    "shap_1_name", "shap_1_value", "shap_2_name", "shap_2_value", "shap_3_name", "shap_3_value",
]


def segment_of(score, cuts: Sequence[float] = SEGMENT_CUTS):
    """'Low' up to and including the first cut, 'Medium' up to the second, else 'High'."""
    low, high = cuts
    return F.when(score <= low, F.lit("Low")).when(score <= high, F.lit("Medium")).otherwise(F.lit("High"))


def segment(scored: DataFrame, score: str = "score", cuts: Sequence[float] = SEGMENT_CUTS) -> DataFrame:
    """(account_id, score rounded to 4 decimals, segment from the unrounded score)."""
    s = F.col(score).cast("double")
    return scored.select("account_id", round4(s).alias("score"), segment_of(s, cuts).alias("segment"))


def top_drivers(
    contributions: DataFrame, names: Sequence[str] = MODEL_FEATURES, k: int = TOP_DRIVERS, col: str = "contributions"
) -> DataFrame:
    """Per row, the k features with the largest |contribution| (ties to the higher index), signed."""
    name_arr = F.array(*[F.lit(n) for n in names])
    ranked = F.sort_array(
        F.transform(F.col(col), lambda v, i: F.struct(F.abs(v).alias("m"), i.alias("j"), v.alias("v"))),
        asc=False,
    )
    out = [F.col("account_id")]
    for i in range(k):
        top = ranked[i]
        out += [
            F.element_at(name_arr, top["j"] + 1).alias(f"shap_{i + 1}_name"),
            round4(top["v"]).alias(f"shap_{i + 1}_value"),
        ]
    return contributions.select(*out)


def global_importance(
    contributions: DataFrame, names: Sequence[str] = MODEL_FEATURES, col: str = "contributions"
) -> DataFrame:
    """(feature, mean_abs_shap, rank): mean |contribution| per feature, ranked descending."""
    per_feature = (
        contributions.select(F.posexplode(col).alias("j", "v"))
        .groupBy("j")
        .agg(F.avg(F.abs("v")).alias("mean_abs_shap"))
    )
    labels = contributions.sparkSession.createDataFrame(list(enumerate(names)), "j int, feature string")
    # One row per model feature: a window over a table of bounded size.
    w = Window.orderBy(F.desc("mean_abs_shap"), "feature")
    return (
        F.broadcast(labels).join(per_feature, "j")
        .select("feature", "mean_abs_shap", F.row_number().over(w).cast("int").alias("rank"))
    )


def top_features(importance: DataFrame, n: int = TOP_FEATURES) -> DataFrame:
    """The n most important features, ordered by rank."""
    return importance.where(F.col("rank") <= n).orderBy("rank").select("feature", "mean_abs_shap", "rank")


def _bin(score, bins: int):
    return F.least(F.floor(score * F.lit(float(bins))), F.lit(bins - 1)).cast("int")


def calibration_curve(
    df: DataFrame, score: str = "score", label: str = "adopted_credit_product", bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Per non-empty bin of [0, 1] (last bin closed): rows, mean score, observed positive rate."""
    s = F.col(score).cast("double")
    return df.groupBy(_bin(s, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(s).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("positive_rate")
    )


def kpis(scored: DataFrame, metrics: DataFrame, high: float = HIGH_PROPENSITY) -> DataFrame:
    """Accounts scored, accounts with stored score >= `high`, and the booster's two metrics."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("accounts_scored"), F.count_if(F.col("score") >= F.lit(high)).alias("high_propensity")
    )
    return counts.crossJoin(F.broadcast(metrics.select("gbt_auc_roc", "gbt_pr_auc"))).select(
        "accounts_scored", "high_propensity", "gbt_auc_roc", "gbt_pr_auc"
    )


def _selected(scored: DataFrame, segments: Sequence[str], min_score: float):
    if not segments:
        return F.lit(False)
    return F.col("segment").isin(*segments) & (F.col("score") >= F.lit(float(min_score)))


def selection_counts(scored: DataFrame, segments: Sequence[str] = SEGMENTS, min_score: float = 0.0) -> DataFrame:
    """Accounts a targeting filter selects, out of all scored accounts."""
    return scored.agg(
        F.count_if(_selected(scored, segments, min_score)).alias("selected"), F.count(F.lit(1)).alias("total")
    )


def score_histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Accounts per score bin (1-based, last bin closed) and segment."""
    b = (_bin(F.col("score").cast("double"), bins) + 1).alias("bin")
    return (
        scored.groupBy(b, "segment")
        .agg(F.count(F.lit(1)).alias("accounts"))
        .select("bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_start"), "segment", "accounts")
    )


def targeting_list(
    scored_with_drivers: DataFrame, segments: Sequence[str] = SEGMENTS, min_score: float = 0.0
) -> DataFrame:
    """Accounts in the chosen segments with stored score >= min_score, ranked by score."""
    chosen = scored_with_drivers.where(_selected(scored_with_drivers, segments, min_score))
    ranked = with_rank(chosen, F.desc("score"), F.asc("account_id"))
    return ranked.withColumn("rank", F.col("rank").cast("int")).select("rank", *SCORED_COLUMNS)


FUNNEL_STAGES = [
    (1, "Accounts opened", "accounts_opened", None),
    (2, "Active accounts", "active_accounts", "opened"),
    (3, "Eligible accounts", "eligible_accounts", "active"),
    (4, "Adopted credit product", "adopted_accounts", "eligible"),
]


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Four stages with counts, share of the previous stage and a conversion label."""
    stacked = ", ".join(f"{o}, '{name}', CAST({col} AS BIGINT)" for o, name, col, _ in FUNNEL_STAGES)
    long = funnel.selectExpr(f"stack(4, {stacked}) AS (stage_order, stage, count)")
    prev = F.lag("count").over(Window.orderBy("stage_order"))
    suffix = F.element_at(F.array(*[F.lit(f" of {p}" if p else "") for *_, p in FUNNEL_STAGES]), F.col("stage_order"))
    with_share = long.withColumn("share", F.when(prev > 0, F.col("count") / prev))
    return with_share.select(
        F.col("stage_order").cast("int"),
        "stage",
        "count",
        "share",
        F.when(F.col("stage_order") == 1, F.lit("—"))
        .when(F.col("share").isNotNull(), F.concat(format_percent("share"), suffix))
        .alias("conversion"),
    )


def model_comparison(metrics: DataFrame) -> DataFrame:
    """Long table (model, metric, score) of the baseline and the calibrated booster."""
    return metrics.selectExpr(
        "stack(4, 'Logistic regression', 'AUC-ROC', lr_auc_roc, 'Boosted trees', 'AUC-ROC', gbt_auc_roc, "
        "'Logistic regression', 'PR-AUC', lr_pr_auc, 'Boosted trees', 'PR-AUC', gbt_pr_auc) AS (model, metric, score)"
    )


def segment_profile(scored: DataFrame, mart: DataFrame, label: str = "adopted_credit_product") -> DataFrame:
    """Per segment: size, adopters, adoption rate and the stored score's mean and range."""
    joined = scored.join(mart.select("account_id", label), "account_id")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col(label) == 1).alias("adopters"),
        (F.count_if(F.col(label) == 1) / F.count(F.lit(1))).alias("adoption_rate"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def segment_lift(scored: DataFrame, mart: DataFrame, accounts: DataFrame, label: str = "adopted_credit_product") -> DataFrame:
    """How much likelier each segment is to adopt than its whole opening cohort.

    A cohort holds the accounts opened in one calendar year; those without an opening date form
    one of their own. `lift` is NULL where nobody in the cohort adopted.
    """
    per = (
        scored.select("account_id", "segment")
        .join(mart.select("account_id", label), "account_id")
        .join(accounts.select("account_id", F.year("opened_date").alias("cohort_year")), "account_id", "left")
        .groupBy("cohort_year", "segment")
        .agg(F.count("*").alias("accounts"), F.count_if(F.col(label) == 1).alias("adopters"))
    )
    cohort = Window.partitionBy("cohort_year")  # at most one row per segment
    rate = F.col("adopters") / F.col("accounts")
    return per.withColumn("base_rate", F.sum("adopters").over(cohort) / F.sum("accounts").over(cohort)).select(
        "cohort_year",
        "segment",
        "accounts",
        "adopters",
        rate.alias("adoption_rate"),
        "base_rate",
        F.when(F.col("base_rate") > 0, rate / F.col("base_rate")).alias("lift"),
    )


def valid_scores(scored: DataFrame, score: str = "score") -> DataFrame:
    """Rows checked, scores outside [0, 1], scores missing (NULL or NaN), and the verdict."""
    s = F.col(score).cast("double")
    missing = s.isNull() | F.isnan(s)
    return scored.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(~missing & ((s < 0) | (s > 1))).alias("out_of_range"),
        F.count_if(missing).alias("missing"),
    ).withColumn("passed", (F.col("out_of_range") == 0) & (F.col("missing") == 0))


def calibration_gap(
    test: DataFrame, score: str = "score", label: str = "adopted_credit_product", tolerance: float = 0.10
) -> DataFrame:
    """Mean score against the observed positive rate; passes when the gap is below `tolerance`."""
    return (
        test.agg(F.avg(F.col(score).cast("double")).alias("mean_score"), F.avg(F.col(label).cast("double")).alias("positive_rate"))
        .withColumn("gap", F.abs(F.col("mean_score") - F.col("positive_rate")))
        .withColumn("passed", F.coalesce(F.col("gap") < F.lit(tolerance), F.lit(False)))
    )


def model_gates(metrics: DataFrame, floor: float = 0.65) -> DataFrame:
    """The booster's test AUC must beat the baseline's and the floor."""
    return metrics.select(
        "lr_auc_roc",
        "gbt_auc_roc",
        F.coalesce(
            (F.col("gbt_auc_roc") > F.col("lr_auc_roc")) & (F.col("gbt_auc_roc") > F.lit(floor)), F.lit(False)
        ).alias("passed"),
    )


DECILES = [i / 10 for i in range(1, 10)]


def approx_score_quantiles(df: DataFrame, score: str = "score", quantiles=DECILES, accuracy: int = 10_000) -> DataFrame:
    """Score at each quantile from a mergeable sketch (rank error at most n / accuracy)."""
    q = df.agg(F.percentile_approx(F.col(score).cast("double"), list(quantiles), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "score")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1).alias("quantile"), "score"
    )


TARGET_CSV_SCHEMA = (
    "account_id bigint, score double, segment string, shap_1_name string, shap_1_value double, "
    "shap_2_name string, shap_2_value double, shap_3_name string, shap_3_value double"
)


def export_targets(targeting: DataFrame, path: str) -> DataFrame:
    """Write a ranked targeting list (without rank) to one header CSV file, in rank order; read it back."""
    from uptake.sources import sinks

    sinks.write_single_csv(targeting.orderBy("rank").drop("rank"), path)
    return sinks.read_csv(targeting.sparkSession, path, TARGET_CSV_SCHEMA)


# Display names of the targeting list's columns on the dashboard.
TARGETING_DISPLAY_NAMES = {
    "account_id": "Account ID",
    "score": "Propensity Score",
    "segment": "Segment",
    "shap_1_name": "Driver 1",
    "shap_1_value": "Impact 1",
    "shap_2_name": "Driver 2",
    "shap_2_value": "Impact 2",
    "shap_3_name": "Driver 3",
    "shap_3_value": "Impact 3",
}


def targeting_view(targeting: DataFrame) -> DataFrame:
    """The targeting list's nine columns under their display names, in rank order."""
    return targeting.orderBy("rank").select(
        *[F.col(c).alias(name) for c, name in TARGETING_DISPLAY_NAMES.items()]
    )
