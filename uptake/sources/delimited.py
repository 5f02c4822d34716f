"""Delimited extracts: the core system delivers each table as a `;`-separated file with a header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.sources.raw import RAW_SCHEMAS
from uptake.sources.sinks import write_single_csv

# File name of each raw table in a delivery folder.
DELIVERY_FILES = {
    "account": "account.csv",
    "client": "client.csv",
    "disp": "disp.csv",
    "trans": "trans.csv",
    "loan": "loan.csv",
    "card": "card.csv",
    "district": "district.csv",
    "order_": "order.csv",
}


#: Stands for an empty field while a file is read, so that NULL and "" stay apart. No text may consist of it alone.
_NO_VALUE = "\x00"


def _leaves_quote_open(line: Column) -> Column:
    """1 for a line with an odd number of quotes, which begins or ends a text that goes over several lines; else 0."""
    return (F.length(line) - F.length(F.translate(line, '"', ""))) % 2


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of files as text, without headers: lines, put together where a text in quotes goes over several.

    Spark reads a file in splits. How many quotes come before a split says whether it begins
    inside a text, so all splits are worked on at once; only records that cross from one split
    to another are put together in a second step.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
        _leaves_quote_open(F.col("value")).alias("turns"),
    )
    earlier_splits = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.sum("turns").alias("turns"))
    splits = splits.select("file", "split", F.coalesce(F.sum("turns").over(earlier_splits), F.lit(0)).alias("turned"))

    so_far = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    outside = (F.col("turned") + F.sum("turns").over(so_far) - F.col("turns")) % 2 == 0
    text = lambda parts: F.array_join(F.transform(F.sort_array(F.collect_list(parts)), lambda x: x["text"]), "\n")
    parts = (
        lines.join(splits, ["file", "split"])
        .withColumn("begins", outside.cast("int"))
        .withColumn("record", F.sum("begins").over(so_far))
        .groupBy("file", "split", "record")
        .agg(text(F.struct("at", F.col("line").alias("text"))).alias("text"), (F.sum("turns") % 2 == 0).alias("closed"))
    )
    # Record 0 of a split began in an earlier one.
    is_whole = F.col("closed") & (F.col("record") > 0)
    begun = F.sum((F.col("record") > 0).cast("int")).over(Window.partitionBy("file").orderBy("split", "record"))
    crossing = (
        parts.where(~is_whole)
        .withColumn("begun", begun)
        .groupBy("file", "begun")
        .agg(F.min(F.struct("split", "record")).alias("first"), text(F.struct("split", "record", "text")).alias("text"))
    )
    records = parts.where(is_whole).select("split", "record", "text").union(crossing.select("first.split", "first.record", "text"))
    return records.where("not (split = 0 and record = 1)").select(F.rtrim("text", F.lit("\r")).alias("record")).where("trim(record) <> ''")


def read_delimited(
    spark: SparkSession, path: str, sep: str = ";", schema: T.StructType | None = None
) -> DataFrame:
    """Read a header-delimited file, or a folder of such files with the same header.

    An empty field is NULL and "" is empty text. Text in quotes may hold separators, line
    breaks and doubled quotes; other fields hold no quotes. Many tasks read a large file
    together. Where texts hold line breaks, its lines are shuffled once to put records together.

    With `schema`, columns are bound by header name, in any order, and others are ignored. A
    declared column that is missing is an error, and so is a value that doesn't fit its
    column's type, as soon as its row is read; both errors name the column. Without a
    schema the types are inferred, which costs an extra pass over the file, and one task
    reads each file whose texts hold line breaks.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "nullValue": _NO_VALUE, "emptyValue": ""}
    one_line_each = spark.read.text(path).where(_leaves_quote_open(F.col("value")) == 1).isEmpty()
    reader = spark.read.options(header=True, multiLine=not one_line_each, **options)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    text = reader.option("inferSchema", False).csv(path)
    if missing := [f.name for f in schema.fields if f.name not in text.columns]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    if not one_line_each:
        columns = ", ".join("`" + name.replace("`", "``") + "` string" for name in text.columns)
        fields = F.from_csv("record", columns, {"multiLine": "true", **options})
        text = _records(spark, path).select(fields.alias("fields")).select("fields.*")

    def typed(field: T.StructField) -> Column:
        written = text[field.name]
        value = written.try_cast(field.dataType)
        message = F.concat(F.lit(f"{path}: column {field.name} can't hold '"), written, F.lit("'"))
        return F.when(written.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value).alias(field.name)

    return text.select(*[typed(f) for f in schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> str:
    """Write `df` to one file that `read_delimited` reads back row for row, replacing any earlier one."""
    whole = {"sep": sep, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return write_single_csv(df, path, **whole)


def read_delivery(spark: SparkSession, folder: str, name: str, sep: str = ";") -> DataFrame:
    """Read one raw table from a delivery folder with its declared schema."""
    return read_delimited(spark, f"{folder.rstrip('/')}/{DELIVERY_FILES[name]}", sep, RAW_SCHEMAS[name])
