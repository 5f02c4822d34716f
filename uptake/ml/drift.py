"""How far the accounts of today have moved from those that a model was fitted on.

The population stability index compares, for each feature, the shares of two tables over
the same bins: tenths of the older table's values for numbers, one bin for each value of
other features, and one for missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptake.ml.prepare import MODEL_FEATURES, NUMERIC_FEATURES

TENTHS = 10
LEAST_SHARE = 0.0001
DRIFT_LIMIT = 0.2
#: Ranks this far from a wanted one, as a share of all rows, bound the values among which it
#: is looked up; ten times the error of the quantile sketch that finds the bounds.
BAND, SKETCH_ACCURACY = 0.001, 10_000


def exact_cuts(df: DataFrame, cols: list[str], parts: int = TENTHS) -> dict[str, list]:
    """For each column the non-NULL values at ascending positions ceil(k n / parts), k from 1 to parts - 1.

    A quantile sketch bounds all cuts of all columns in one pass. A second pass counts the
    values below each bound, a third those within, about one in 500 for each cut.
    """
    ranks = range(1, parts)
    values = {c: F.col(c).cast("double") for c in cols}
    around = [min(1.0, max(0.0, k / parts + side)) for k in ranks for side in (-BAND, BAND)]
    bounds = df.agg(*[F.percentile_approx(v, around, SKETCH_ACCURACY).alias(c) for c, v in values.items()]).first()
    known = [c for c in cols if bounds[c]]
    if not known:
        return {c: [] for c in cols}
    low = lambda c, k: bounds[c][2 * (k - 1)]
    high = lambda c, k: bounds[c][2 * k - 1]
    below = df.agg(*[
        F.array(F.count(values[c]), *[F.count_if(values[c] < low(c, k)) for k in ranks]).alias(c) for c in known
    ]).first()
    within = [
        F.struct(F.lit(c).alias("feature"), F.lit(k).alias("k"), F.when(values[c].between(low(c, k), high(c, k)), values[c]).alias("value"))
        for c in known
        for k in ranks
    ]
    counted = df.select(F.inline(F.array(*within))).where("value IS NOT NULL").groupBy("feature", "k", "value").count()
    wanted = df.sparkSession.createDataFrame(
        [(c, k, (k * below[c][0] + parts - 1) // parts - below[c][k]) for c in known for k in ranks], "feature string, k int, place long"
    )
    upto = F.sum("count").over(Window.partitionBy("feature", "k").orderBy("value"))
    # One row for each cut.
    placed = counted.withColumn("upto", upto).join(F.broadcast(wanted), ["feature", "k"]).where("upto >= place")
    found = {(r.feature, r.k): r.cut for r in placed.groupBy("feature", "k").agg(F.min("value").alias("cut")).collect()}
    return {c: [found[c, k] for k in ranks] if c in known else [] for c in cols}


def _bin(feature: str, cuts: dict[str, list]) -> Column:
    """The bin of a value as text: for numbers how many cuts lie below it, else the value; NULL stays NULL."""
    if feature not in cuts:
        return F.col(feature).cast("string")
    value = F.col(feature).cast("double")
    lower = sum((F.when(value > cut, 1).otherwise(0) for cut in cuts[feature]), F.lit(0))
    return F.when(value.isNotNull(), lower.cast("string"))


def score_drift(
    old: DataFrame,
    new: DataFrame,
    limit: float = DRIFT_LIMIT,
    numeric: list[str] = NUMERIC_FEATURES,
    features: list[str] = MODEL_FEATURES,
) -> DataFrame:
    """(feature, psi, train_missing, new_missing, drifted) of `new` rows against `old` ones; all NULL where either has none.

    Numbers are compared at six decimals, so that sums added in another order fall into the same bin.
    """
    rounded = {c: F.round(F.col(c).cast("double"), 6) for c in numeric}
    old, new = old.withColumns(rounded), new.withColumns(rounded)
    cuts = exact_cuts(old, numeric)
    bins = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), _bin(c, cuts).alias("bin")) for c in features]))
    both = old.select(bins, F.lit(1).alias("is_old")).union(new.select(bins, F.lit(0).alias("is_old")))
    # At most a row for each bin from here on.
    counts = both.groupBy("feature", "bin").agg(F.sum("is_old").alias("t"), F.sum(1 - F.col("is_old")).alias("u"))
    whole = Window.partitionBy("feature")
    share = lambda c: F.try_divide(F.col(c), F.sum(c).over(whole))
    shares = counts.select("feature", "bin", share("t").alias("t"), share("u").alias("u"))
    raised = lambda c: F.greatest(F.col(c), F.lit(LEAST_SHARE))
    missing = lambda c: F.sum(F.when(F.col("bin").isNull(), F.col(c)).otherwise(0.0))
    found = shares.where("t IS NOT NULL AND u IS NOT NULL").groupBy("feature").agg(
        F.sum((raised("u") - raised("t")) * F.log(raised("u") / raised("t"))).alias("psi"),
        missing("t").alias("train_missing"),
        missing("u").alias("new_missing"),
    )
    names = old.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return names.join(found, "feature", "left").withColumn("drifted", F.col("psi") > limit)
