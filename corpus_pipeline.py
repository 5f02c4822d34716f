"""A training corpus from raw documents: language, near-duplicates, test passages, secrets, packing.

`STAGES` are applied in order. Each takes (spark, docs, data_dir) and returns the documents
that go on, with the columns they came with; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake.llm import decontamination, jaccard_join, language_id, queries, secret_scan
from uptake.llm.storage import stored

LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is clear: texts without letters go, and those that fit no language better than others.

    So do texts that fit their best language far worse than its labelled texts do: they are in a language not learned, or in none.

    Languages are learned from the documents that name theirs. Where none does, only texts without letters go.
    """
    model = language_id.fit(docs)
    if not model.value[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = language_id.least_fits(docs, model)
    found = docs.withColumn("__found", language_id.measurer(model)("text"))
    fits = F.lit(True)
    if least:
        cutoff = F.element_at(F.create_map(*[F.lit(x) for pair in least.items() for x in pair]), F.col("__found.lang"))
        fits = F.coalesce(F.col("__found.fit") >= cutoff, fits)
    return found.where((F.col("__found.score") >= LEAST_LANGUAGE_SCORE) & fits).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; of rows that repeat an id, one."""
    groups = jaccard_join.near_duplicate_groups(docs)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct())
    rest = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    if repeated.isEmpty():
        return rest
    again = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    first = rest.join(repeated, "doc_id", "left_semi").withColumn("__again", again).where("__again = 1")
    return rest.join(repeated, "doc_id", "left_anti").select(docs.columns).union(first.select(docs.columns))


def free_of_tests(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    marked = decontamination.with_marks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "__marks")
    return marked.where(~decontamination.contaminated(F.col("__marks"))).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document goes."""
    found = secret_scan.with_secrets(docs, name="__secrets")
    found = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("__secrets.spans")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return queries.packed(docs)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("benchmark passages", free_of_tests),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
