"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


#: Rows and bytes that go to a Python worker at once. Texts are long: Spark's default of 10,000 rows takes over 100 MB a task.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started within keep to `BATCH_LIMITS`; the session's settings are put back after."""
    usual = {name: spark.conf.get(name) for name in BATCH_LIMITS}
    for name, most in BATCH_LIMITS.items():
        own = int(usual[name].removesuffix("b"))
        spark.conf.set(name, str(min(own, most) if own > 0 else most))
    try:
        yield
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """The application's checkpoint folder, named by `spark.checkpoint.dir`. Only local sessions may do without one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write `df` once as Parquet in the shared folder and read it back.

    Later steps then read the table instead of computing it again, also after an
    executor is lost. Parquet keeps it several times smaller than a checkpoint of rows.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    with _small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
