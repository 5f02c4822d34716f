"""A fitted model on disk: everything needed to score accounts later, in one versioned folder.

A version holds the boosted trees, their calibration, and the medians and category codes
of the rows they were fitted on. It becomes current only once it is complete, so a reader
gets either the previous model or the new one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.ml import models, prepare
from uptake.sources import sinks


@dataclass
class PropensityModel:
    """Calibrated boosted trees, and how to fill and code the accounts they score."""

    booster: GBTClassificationModel
    platt: tuple[float, float]
    medians: DataFrame
    codes: DataFrame

    def probabilities(self, mart: DataFrame) -> DataFrame:
        """(account_id, label, p_raw, p_cal) for any mart rows; category values that the model never met count as missing."""
        return self.of_matrix(prepare.feature_matrix(mart, self.medians, self.codes)).drop("features")

    def of_matrix(self, matrix: DataFrame) -> DataFrame:
        """Add p_raw, and p_cal after calibration, to rows already filled and coded."""
        scored = models.boosted_probability(self.booster, matrix, models.category_counts(self.codes))
        return scored.withColumn("p_cal", models.calibrate(F.col("p_raw"), *self.platt))


def publish_model(model: PropensityModel, root: str, name: str) -> str:
    """Store `model` under `root/name/<version>` and make it the current version; returns its folder."""
    spark = model.medians.sparkSession
    folder = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    model.booster.write().save(f"{folder}/booster")
    model.medians.write.parquet(f"{folder}/medians")
    model.codes.write.parquet(f"{folder}/codes")
    spark.createDataFrame([model.platt], "a double, b double").write.parquet(f"{folder}/calibration")
    sinks.make_current(spark, folder)
    return folder


def read_model(spark: SparkSession, root: str, name: str) -> PropensityModel:
    """The current version of a stored model."""
    folder = sinks.current_version(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"model {name} has not been published under {root}")
    calibration = spark.read.parquet(f"{folder}/calibration").first()
    return PropensityModel(
        GBTClassificationModel.load(f"{folder}/booster"),
        (calibration.a, calibration.b),
        spark.read.parquet(f"{folder}/medians"),
        spark.read.parquet(f"{folder}/codes"),
    )
