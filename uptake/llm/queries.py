"""The corpus operators applied to the tables of a folder.

Each function takes (spark, data_dir) and reads `documents.parquet` (doc_id, text, lang,
source) and, where it needs them, `benchmark.parquet` (item_id, text), `labels.parquet`
(doc_id, quality) or `pages.parquet` (page_id, url, html) in that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import (
    class_lm,
    decontamination,
    fill_in_middle,
    html_text,
    jaccard_join,
    language_id,
    lexical_search,
    license_scan,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    token_ids,
)
from uptake.llm.license_texts import LICENSE_TEXTS

SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A repeatable fold from 0 to folds - 1 for each id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and how much of the wording was found."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"), LICENSE_TEXTS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = decontamination.with_marks(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    marks = F.col("marks")
    return docs.select("doc_id", marks, decontamination.contaminated(marks).alias("contaminated")).select(
        "doc_id",
        "marks.n_words",
        "marks.n_hit",
        F.size("marks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("marks.items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it passes the rules certified for its language."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a fifth of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    predict = language_id.predictor(language_id.fit(docs.where(fold("doc_id", 5) != 0)))
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), predict("text").alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, and where it would be with one shard more."""
    tree = sharding.site(SHARDS)
    docs = sharding.assign_shards(_table(spark, data_dir, "documents"), tree, sharding.grown(tree, SHARDS))
    return docs.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicate_groups(_table(spark, data_dir, "documents"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.pack(packing.token_pieces(docs, tokenizer_file()))
    return pieces.select("doc_id", F.col("piece").cast("int"), "start", "length", F.col("crc").alias("ids_crc32"), "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and place of each piece of each document."""
    return packed(_table(spark, data_dir, "documents"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document."""
    docs = secret_scan.with_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets.base", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(secret_scan.listed(F.col("secrets.base")), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets.spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = html_text.main_text(_table(spark, data_dir, "pages"), ["page_id", "url"])
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared", "n_framed")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of each document under models learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 10) == 0)
    return class_lm.score(docs, docs.where(~F.col("held_out")), ["doc_id", "held_out"])


def middles_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document rearranged for fill-in-the-middle training, and of the text restored from that."""
    docs = fill_in_middle.with_middle_last(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        "moved.n",
        "moved.form",
        "moved.prefix_chars",
        "moved.middle_chars",
        F.sha2("moved.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("moved.output"), F.col("moved.form")), 256).alias("restored_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids, and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents")
    words = token_ids.known_words(docs, tokenizer_file())
    return token_ids.encoded(docs, words).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(token_ids.decoder(words)("ids"), 256).alias("decoded_sha256"),
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
