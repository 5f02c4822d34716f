"""Model inputs: median filling, the exact stratified split, class weights, scaling and codes.

The split is exact and repeatable without sorting the whole mart in one task.
Each account gets a seeded MD5 hash. Rows are counted per (label, hash prefix);
those counts, a table bounded by the number of prefixes, give each prefix its
offset within its class, and rows are ranked only inside their prefix. The rank of
a row in its class is offset + rank in prefix, the same as a global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.operators.features import TRANSACTION_FEATURES

NUMERIC_FEATURES = TRANSACTION_FEATURES + [
    "client_age",
    "district_avg_salary",
    "district_unemployment_rate",
    "district_crimes_count",
    "district_urban_ratio",
    "standing_order_count",
    "avg_standing_order_amount",
]
CATEGORICAL_FEATURES = ["gender", "statement_frequency", "card_type"]
BINARY_FEATURES = ["has_card", "has_standing_order"]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES + BINARY_FEATURES
SCALED_FEATURES = NUMERIC_FEATURES + BINARY_FEATURES

LABEL = "adopted_credit_product"
KEY = "account_id"
SPLIT_SEED = 42
TEST_FRACTION = 0.2
CALIBRATION_FRACTION = 0.25
SPLITS = ("train", "calibration", "test")
# Hex digits of the hash used as ranking buckets: 16**4 buckets keep each ranked
# bucket small even for billions of accounts.
SPLIT_PREFIX_DIGITS = 4


def _unpivot(df: DataFrame, cols: list[str], value: str = "value") -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) AS (feature, {value})")


#: Ranks this far from the middle, as a share of all rows, bound the values among which a median is looked up;
#: ten times the error of the quantile sketch that finds the bounds.
MEDIAN_BAND, SKETCH_ACCURACY = 0.001, 10_000


def feature_medians(mart: DataFrame, cols: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Exact median of each feature's non-NULL values (mean of the middle two when even).

    A quantile sketch bounds the middle of each feature. Values below are only counted,
    and those within, about one in 500, are counted by value and summed along their order.
    """
    band = [0.5 - MEDIAN_BAND, 0.5 + MEDIAN_BAND]
    values = {c: F.col(c).cast("double") for c in cols}
    bounds = mart.agg(*[F.percentile_approx(v, band, SKETCH_ACCURACY).alias(c) for c, v in values.items()]).first()
    known = [c for c in cols if bounds[c]]
    below = mart.agg(
        *[F.count(values[c]).alias(f"n_{c}") for c in known], *[F.count_if(values[c] < bounds[c][0]).alias(f"below_{c}") for c in known]
    ).first()
    sizes = [(c, below[f"n_{c}"], below[f"below_{c}"], *bounds[c]) if c in known else (c, 0, 0, None, None) for c in cols]
    sizes = mart.sparkSession.createDataFrame(sizes, "feature string, n long, below long, low double, high double")
    # One row for each feature.
    within = _unpivot(mart, cols).join(F.broadcast(sizes), "feature").where("value BETWEEN low AND high")
    upto = F.col("below") + F.sum("rows").over(Window.partitionBy("feature").orderBy("value"))
    counted = within.groupBy("feature", "n", "below", "value").agg(F.count("*").alias("rows")).withColumn("upto", upto)
    middle = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("value")))
    found = counted.groupBy("feature").agg(
        ((middle(F.floor((F.col("n") + 1) / 2)) + middle(F.floor(F.col("n") / 2) + 1)) / 2).alias("median")
    )
    return sizes.select("feature").join(found, "feature", "left")


def approx_feature_medians(mart: DataFrame, cols: list[str] = NUMERIC_FEATURES, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians from a mergeable quantile sketch: rank error at most n / accuracy."""
    return _ordered(
        mart.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]),
        cols,
        "median",
    )


def _ordered(one_row: DataFrame, cols: list[str], value: str) -> DataFrame:
    return _unpivot(one_row, cols, value)


def fill_medians(mart: DataFrame, medians: DataFrame, cols: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Replace NULLs of each numeric feature by its median; other columns unchanged."""
    wide = medians.groupBy().pivot("feature", cols).agg(F.first("median"))
    wide = F.broadcast(wide.select(*[F.col(c).alias(f"__m_{c}") for c in cols]))
    filled = mart.crossJoin(wide)
    out = [
        F.coalesce(F.col(c).cast("double"), F.col(f"__m_{c}")).alias(c) if c in cols else F.col(c)
        for c in mart.columns
    ]
    return filled.select(*out)


def split_hash(key: str = KEY, seed: int = SPLIT_SEED):
    """Lower-case hex MD5 of '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_split(
    mart: DataFrame,
    label: str = LABEL,
    key: str = KEY,
    seed: int = SPLIT_SEED,
    test_fraction: float = TEST_FRACTION,
    calibration_fraction: float = CALIBRATION_FRACTION,
    prefix_digits: int = SPLIT_PREFIX_DIGITS,
) -> DataFrame:
    """(key, split): per class, the first ⌈0.2 n⌉ rows by hash are test, the next
    ⌈0.25 (n − test)⌉ calibration, the rest train. Independent of partitioning."""
    h = mart.select(key, label).withColumn("h", split_hash(key, seed)).withColumn(
        "bucket", F.substring("h", 1, prefix_digits)
    )
    per_bucket = h.groupBy(label, "bucket").agg(F.count(F.lit(1)).alias("n_bucket"))
    by_class = Window.partitionBy(label)
    offsets = per_bucket.select(
        label,
        "bucket",
        (F.sum("n_bucket").over(by_class.orderBy("bucket")) - F.col("n_bucket")).alias("offset"),
        F.sum("n_bucket").over(by_class).alias("n_class"),
    )
    # At most (labels × 16**prefix_digits) offset rows, whatever the mart's size.
    ranked = h.join(F.broadcast(offsets), [label, "bucket"]).withColumn(
        "pos",
        F.col("offset") + F.row_number().over(Window.partitionBy(label, "bucket").orderBy("h", key)) - 1,
    )
    n = F.col("n_class")
    n_test = F.ceil(n * F.lit(test_fraction))
    n_cal = F.ceil((n - n_test) * F.lit(calibration_fraction))
    split = (
        F.when(F.col("pos") < n_test, F.lit("test"))
        .when(F.col("pos") < n_test + n_cal, F.lit("calibration"))
        .otherwise(F.lit("train"))
    )
    return ranked.select(key, split.alias("split"))


def label_profile(mart: DataFrame, splits: DataFrame, label: str = LABEL, key: str = KEY) -> DataFrame:
    """Rows, positives and positive rate overall and per split."""
    tagged = mart.select(key, label).join(splits, key, "left")
    overall = tagged.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    by_split = tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives")
    )
    spark = mart.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    out = overall.select(F.lit("all").alias("split"), "rows", "positives").unionByName(
        names.join(by_split, "split", "left").select(
            "split", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("positives", F.lit(0)).alias("positives")
        )
    )
    return out.select(
        "split",
        F.col("rows").cast("long"),
        F.col("positives").cast("long"),
        F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).alias("positive_rate"),
    )


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per label: rows, balanced weight n / (2 · rows) and the booster's positive scaling."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(
        F.sum("rows").alias("n"),
        F.sum(F.when(F.col(label) == 0, F.col("rows"))).alias("n0"),
        F.sum(F.when(F.col(label) == 1, F.col("rows"))).alias("n1"),
    )
    return counts.crossJoin(F.broadcast(total)).select(
        F.col(label).cast("int").alias("label"),
        F.col("rows").cast("long"),
        (F.col("n") / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, F.col("n0") / F.col("n1")).otherwise(F.lit(1.0)).alias("boosted_weight"),
    )


def as_binary(df: DataFrame, cols: list[str] = BINARY_FEATURES) -> DataFrame:
    """Booleans as 1.0 / 0.0 doubles."""
    return df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c) for c in df.columns])


def standardization(train_filled: DataFrame, cols: list[str] = SCALED_FEATURES) -> DataFrame:
    """Training mean and population deviation per input (0 deviation → 1.0)."""
    long = _unpivot(as_binary(train_filled), cols)
    stats = long.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"))
    order = train_filled.sparkSession.createDataFrame(list(enumerate(cols)), "pos int, feature string")
    return (
        order.join(stats, "feature", "left")
        .select(
            "pos",
            "feature",
            "mean",
            F.when(F.coalesce(F.col("sd"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
        )
        .orderBy("pos")
        .drop("pos")
    )


def one_hot_levels(train: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct training values per categorical, NULL included, ranked by code point, NULL last."""
    long = train.selectExpr(
        f"stack({len(cols)}, " + ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols) + ") AS (feature, level)"
    ).distinct()
    w = Window.partitionBy("feature").orderBy(F.col("level").asc_nulls_last())
    return long.select("feature", "level", (F.row_number().over(w) - 1).cast("int").alias("position"))


def category_codes(mart: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical: each non-NULL value's 0-based position by code point over the whole mart."""
    long = (
        mart.selectExpr(
            f"stack({len(cols)}, " + ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols) + ") AS (feature, level)"
        )
        .where(F.col("level").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("feature").orderBy("level")
    return long.select("feature", "level", (F.row_number().over(w) - 1).cast("double").alias("code"))


def encode_categories(df: DataFrame, codes: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Replace each categorical by its code (NULL or unknown stays NULL).

    The code table holds one row per distinct category value, so it is joined
    by broadcast only after its size is checked.
    """
    from uptake.operators.joins import broadcast_if_small

    small = broadcast_if_small(codes)
    out = df
    for c in cols:
        m = small.where(F.col("feature") == c).select(F.col("level").alias(f"__l_{c}"), F.col("code").alias(f"__c_{c}"))
        out = out.join(m, F.col(c).cast("string") == F.col(f"__l_{c}"), "left").drop(f"__l_{c}")
    return out.select(*[F.col(f"__c_{c}").alias(c) if c in cols else F.col(c) for c in df.columns])


def with_known_levels(mart: DataFrame, codes: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """`mart` with NULL for every category value that `codes` don't have: a level not learned counts as missing."""
    levels = {c: [] for c in cols}
    # One row per distinct code of three code columns.
    for r in codes.select("feature", "level").collect():
        levels[r.feature].append(r.level)
    return mart.withColumns({c: F.when(F.col(c).cast("string").isin(levels[c]), F.col(c)) for c in cols})


def feature_matrix(mart: DataFrame, medians: DataFrame | None = None, codes: DataFrame | None = None) -> DataFrame:
    """(account_id, label, features): 24 doubles in model order, medians filled, categories coded.

    Pass the `medians` and `codes` of the rows that a model was fitted on to score other
    rows with it. Without them, they are those of `mart` itself.
    """
    medians = medians if medians is not None else feature_medians(mart)
    filled = fill_medians(mart, medians)
    coded = as_binary(encode_categories(filled, codes if codes is not None else category_codes(mart)))
    return coded.select(
        KEY,
        F.col(LABEL).cast("int").alias("label"),
        F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"),
    )


def ceil_split_sizes(n: int, test_fraction: float = TEST_FRACTION, calibration_fraction: float = CALIBRATION_FRACTION):
    """(test, calibration, train) sizes of a class of n rows."""
    t = math.ceil(n * test_fraction)
    c = math.ceil((n - t) * calibration_fraction)
    return t, c, n - t - c
