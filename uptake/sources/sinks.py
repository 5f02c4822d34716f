"""Writers: whole-or-nothing table publishing and single-file report exports.

Stored tables are written to a fresh version folder and then made current by
replacing a small pointer file, so a reader sees either the previous version or
the new one, never a half-written folder. A job stopped part-way leaves only an
unreferenced version folder behind; rerunning writes a new one and repoints.

All paths go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

CURRENT_POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _replace(spark: SparkSession, src, dst) -> None:
    """Rename `src` onto `dst`, atomically replacing a file already there."""
    jvm = spark.sparkContext._jvm
    gateway = spark.sparkContext._gateway
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        dst.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(src, dst, opts)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to `path` through a temporary file and an atomic rename."""
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    _replace(spark, tmp, p)


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def publish_table(df: DataFrame, root: str, name: str) -> str:
    """Write `df` as Parquet under `root/name/<version>` and make it the current version.

    Returns the version folder. Earlier versions are left in place.
    """
    return publish_tables({name: df}, root)[name]


def publish_tables(frames: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write all of `frames`, then make them the current versions of the tables they are named for.

    Where one can't be written, every table stays as it was. Returns the version folders.
    """
    folders = {}
    for name, df in frames.items():
        folders[name] = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folders[name])
    for name, folder in folders.items():
        make_current(frames[name].sparkSession, folder)
    return folders


def make_current(spark: SparkSession, folder: str) -> None:
    """Make `folder`, a complete version of a table or model, the one that readers get."""
    parent, _, version = folder.rpartition("/")
    _write_text(spark, f"{parent}/{CURRENT_POINTER}", version)


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the current version of a published table, or None if never published."""
    version = _read_text(spark, f"{root.rstrip('/')}/{name}/{CURRENT_POINTER}")
    return f"{root.rstrip('/')}/{name}/{version.strip()}" if version else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of a published table."""
    folder = current_version(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"table {name} has not been published under {root}")
    return spark.read.parquet(folder)


def kept(df: DataFrame) -> DataFrame:
    """`df` computed once, for steps that read it several times: stored in the shared checkpoint folder and read back."""
    folder = df.sparkSession.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    path = f"{folder.rstrip('/')}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_single_csv(df: DataFrame, path: str, **options) -> str:
    """Write `df` as one header CSV file at `path`, replacing any earlier file.

    The frame is coalesced to one partition, so this is for reports whose size is
    bounded (a funnel row, a ranked list someone will open), not for raw data.
    Rows keep the frame's order when it is sorted. `options` are those of Spark's CSV writer.
    """
    spark = df.sparkSession
    staging = f"{path}.{uuid.uuid4().hex}.parts"
    df.coalesce(1).write.mode("errorifexists").option("header", True).options(**options).csv(staging)
    fs, out, jvm = _fs(spark, path)
    folder = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    _replace(spark, parts[0], out)
    # The staging folder was created above by this call, so it is ours to remove.
    fs.delete(folder, True)
    return path


def write_json_record(spark: SparkSession, record: dict, path: str) -> str:
    """Write one JSON object to `path`, replacing any earlier file."""
    _write_text(spark, path, json.dumps(record, indent=2))
    return path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a header CSV file written by `write_single_csv` with a declared schema."""
    return spark.read.option("header", True).schema(schema).csv(path)


def read_json_record(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a JSON record file written by `write_json_record`."""
    reader = spark.read.option("multiLine", True)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


SCORED_SCHEMA = (
    "account_id bigint, score double, segment string, shap_1_name string, shap_1_value double, "
    "shap_2_name string, shap_2_value double, shap_3_name string, shap_3_value double"
)
FUNNEL_SCHEMA = "accounts_opened bigint, active_accounts bigint, eligible_accounts bigint, adopted_accounts bigint"
IMPORTANCE_SCHEMA = "feature string, mean_abs_shap double"
METRICS_SCHEMA = "lr_auc_roc double, lr_pr_auc double, gbt_auc_roc double, gbt_pr_auc double"


def read_outputs(spark: SparkSession, folder: str, funnel_path: str | None = None) -> dict[str, DataFrame]:
    """Read a scoring run's files back for reporting: scored accounts, importance, metrics, funnel."""
    out = folder.rstrip("/")
    frames = {
        "scored": read_csv(spark, f"{out}/scored_users.csv", SCORED_SCHEMA),
        "importance": read_csv(spark, f"{out}/global_shap.csv", IMPORTANCE_SCHEMA),
        "metrics": read_json_record(spark, f"{out}/model_metrics.json", METRICS_SCHEMA),
    }
    if funnel_path:
        frames["funnel"] = read_csv(spark, funnel_path, FUNNEL_SCHEMA)
    return frames
