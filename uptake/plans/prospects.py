"""Jobs that fit on the past and look at later accounts: who gets an offer, how good the ranking is, what has moved.

All of them read the mart as it stood at a cut-off, labelled by the loans of the following
year, so nothing that happened later can leak into a model. Dates are 'YYYY-MM-DD'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.functions import round4
from uptake.functions.ranking import with_rank
from uptake.ml import drift, metrics, models, prepare
from uptake.ml.stored import PropensityModel, publish_model, read_model
from uptake.operators import reports
from uptake.plans import scoring
from uptake.plans.build import default_warehouse
from uptake.plans.models import Models
from uptake.sources import sinks

TODAY = "2000-12-31"
FIT_CUTOFF = "1997-12-31"
BACKTEST_TRAIN, BACKTEST_TEST = "1996-12-31", "1997-12-31"
MODEL, PROSPECTS = "propensity_model", "prospects"
BASELINE, BOOSTER = "Logistic regression", "Boosted trees"


def _mart(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    return Models.at(spark, data_dir).mart_as_of(cutoff, scoring.HORIZON_DAYS)


def rank_prospects(mart: DataFrame, model: PropensityModel | None) -> DataFrame:
    """(rank, account_id, score, segment) of every mart row, best first; without a model, scores are NULL and ids rank."""
    if model is None:
        scored = mart.select("account_id", F.lit(None).cast("double").alias("p"))
    else:
        scored = model.probabilities(mart).select("account_id", F.col("p_cal").alias("p"))
    segment = F.when(F.col("p").isNotNull(), reports.segment_of(F.col("p")))
    ranked = with_rank(scored, F.desc("p"), F.asc("account_id"))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "account_id", round4(F.col("p")).alias("score"), segment.alias("segment"))


def score_prospects(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = FIT_CUTOFF,
    today: str = TODAY,
    trees: int = models.TREES,
    warehouse: str | None = None,
) -> DataFrame:
    """Fit on the accounts of `cutoff`, store the model, and rank today's accounts that never had a loan.

    The ranked list is stored as table `prospects`, the model as `propensity_model`. Where the
    past has no adopters to learn from, no model is stored and the list has no scores.
    """
    root = warehouse or default_warehouse(spark)
    try:
        publish_model(scoring.fit_run(spark, data_dir, trees, cutoff=cutoff).model, root, MODEL)
        model = read_model(spark, root, MODEL)
    except scoring.OneClassOnly:
        model = None
    return _stored_ranking(_mart(spark, data_dir, today), model, root)


def rescore_prospects(spark: SparkSession, data_dir: str, today: str = TODAY, warehouse: str | None = None) -> DataFrame:
    """Rank today's accounts by the stored model, without fitting anything."""
    root = warehouse or default_warehouse(spark)
    return _stored_ranking(_mart(spark, data_dir, today), read_model(spark, root, MODEL), root)


def _stored_ranking(mart: DataFrame, model: PropensityModel | None, root: str) -> DataFrame:
    sinks.publish_table(rank_prospects(mart, model), root, PROSPECTS)
    return sinks.read_table(mart.sparkSession, root, PROSPECTS)


def _backtest_scores(spark: SparkSession, data_dir: str, train: str, test: str, trees: int) -> tuple[DataFrame, DataFrame]:
    """(account_id, label, p_lr, p_cal) of the split's own test accounts, and of all accounts of the later cut-off."""
    later = _mart(spark, data_dir, test)
    try:
        run = scoring.fit_run(spark, data_dir, trees, cutoff=train)
    except scoring.OneClassOnly:
        mart = _mart(spark, data_dir, train)
        held_out = prepare.stratified_split(mart).where("split = 'test'")
        unscored = [F.col("account_id"), F.col(prepare.LABEL).alias("label"), *[F.lit(None).cast("double").alias(p) for p in ("p_lr", "p_cal")]]
        return mart.join(held_out, "account_id", "left_semi").select(unscored), later.select(unscored)
    columns = ["account_id", "label", "p_lr", "p_cal"]
    return run.test_scores().select(columns), run.new_scores(later.checkpoint()).select(columns)


def out_of_time_backtest(
    spark: SparkSession, data_dir: str, train_cutoff: str = BACKTEST_TRAIN, test_cutoff: str = BACKTEST_TEST, trees: int = models.TREES
) -> DataFrame:
    """Both models' metrics on the accounts held out at random, and on those of a later year."""
    in_time, out_of_time = _backtest_scores(spark, data_dir, train_cutoff, test_cutoff, trees)
    rows = None
    for test_set, scores in (("in_time", in_time), ("out_of_time", out_of_time)):
        scores = scores.checkpoint()
        for model, p in ((BASELINE, "p_lr"), (BOOSTER, "p_cal")):
            known = scores.where(F.col(p).isNotNull())
            row = (
                scores.agg(F.count("*").alias("accounts"), F.count_if(F.col("label") == 1).alias("adopters"))
                .crossJoin(metrics.roc_auc(known, p, "label"))
                .crossJoin(metrics.average_precision(known, p, "label"))
                .select(F.lit(model).alias("model"), F.lit(test_set).alias("test_set"), "accounts", "adopters",
                        F.col("auc").alias("roc_auc"), F.col("ap").alias("average_precision"))
            )
            rows = row if rows is None else rows.union(row)
    return rows


def depth_table(scores: DataFrame, p: str = "p_cal") -> DataFrame:
    """For each percent of the ranked list: offers, the adopters they reach, and the lowest score among them."""
    ranked = with_rank(scores.select("account_id", "label", F.col(p).alias("p")), F.desc("p"), F.asc("account_id"))
    size = ranked.agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("all_adopters"))
    # The first percent whose offers reach a rank; from here on there are 100 rows.
    reached = F.expr("CAST((rank - 1) * 100 DIV n + 1 AS INT)")
    steps = ranked.crossJoin(F.broadcast(size)).groupBy(reached.alias("percent")).agg(
        F.count_if(F.col("label") == 1).alias("more"), F.min("p").alias("lowest")
    )
    upto = Window.orderBy("percent")
    percents = scores.sparkSession.range(1, 101).select(F.col("id").cast("int").alias("percent"))
    table = percents.join(steps, "percent", "left").crossJoin(F.broadcast(size)).where("n > 0").select(
        "percent",
        F.expr("(n * percent + 99) DIV 100").alias("offers"),
        F.sum(F.coalesce("more", F.lit(0))).over(upto).alias("adopters"),
        F.min("lowest").over(upto).alias("lowest"),
        "n",
        "all_adopters",
    )
    precision = F.col("adopters") / F.col("offers")
    return table.select(
        "percent",
        "offers",
        "adopters",
        precision.alias("precision"),
        F.try_divide("adopters", "all_adopters").alias("captured"),
        F.try_divide(precision, F.col("all_adopters") / F.col("n")).alias("lift"),
        round4(F.col("lowest")).alias("lowest_score"),
    )


def offer_depth(spark: SparkSession, data_dir: str, trees: int = models.TREES) -> DataFrame:
    """The share of a later year's adopters that offers to the top 1, 2, ... 100 percent of the ranked list reach."""
    return depth_table(_backtest_scores(spark, data_dir, BACKTEST_TRAIN, BACKTEST_TEST, trees)[1])


def score_drift(spark: SparkSession, data_dir: str, cutoff: str = FIT_CUTOFF, month_end: str = TODAY) -> DataFrame:
    """How far each feature of the accounts at `month_end` has moved from the training rows of `cutoff`."""
    mart = _mart(spark, data_dir, cutoff).checkpoint()
    train = prepare.stratified_split(mart).where("split = 'train'")
    return drift.score_drift(mart.join(train, "account_id", "left_semi").checkpoint(), _mart(spark, data_dir, month_end))
