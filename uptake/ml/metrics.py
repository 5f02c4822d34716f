"""Ranking metrics computed as distributed prefix sums over distinct scores.

Both ROC AUC (with half credit for ties) and average precision (tied scores are one
step) need, for every distinct score, the positives and negatives ranked above or
below it. Rows are first folded to one row per distinct score. Distinct scores
are then summed along their order by ranges, so no step sorts all scores in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions.ranking import with_running_totals


def _score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row `auc`: P(positive scores above negative), ties counted half; NULL without both classes."""
    counts = _score_counts(df, score, label)
    ranked = with_running_totals(counts, F.asc("s"), ["neg"])
    return ranked.agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * F.lit(0.5))).alias("num"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    ).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P") * F.col("N"))).alias("auc")
    )


def average_precision(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row `ap`: Σ over distinct scores (descending) of Δrecall × precision; NULL without positives."""
    counts = _score_counts(df, score, label).withColumn("rows", F.col("pos") + F.col("neg"))
    ranked = with_running_totals(counts, F.desc("s"), ["pos", "rows"])
    return ranked.agg(
        F.sum(F.col("pos") * (F.col("cum_pos") / F.col("cum_rows"))).alias("num"),
        F.sum("pos").alias("P"),
    ).select(F.when(F.col("P") > 0, F.col("num") / F.col("P")).alias("ap"))
