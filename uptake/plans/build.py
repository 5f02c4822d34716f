"""Nightly build: load raw extracts, build and publish the feature tables and marts, check them.

Tables are published whole or not at all (see `uptake.sources.sinks`). The data
checks run on the published tables, not on a second evaluation of the plans, so
the report describes exactly what readers will see. A failed check is reported
and stored; it does not undo the build.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import marts, profiling, quality
from uptake.plans.models import Models
from uptake.sources import sinks
from uptake.sources.delimited import read_delivery
from uptake.sources.raw import RAW_TABLES, RawTables, read_raw

WAREHOUSE_SUBDIR = "uptake"

STORED_MODELS = (
    "feat_transaction_aggregates",
    "feat_account_demographics",
    "feat_account_products",
    "mart_loan_propensity",
    "mart_funnel",
)

COUNTS_SCHEMA = "table_name string, rows bigint"


def default_warehouse(spark: SparkSession) -> str:
    """Where stored tables live: a folder under the session's SQL warehouse."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{WAREHOUSE_SUBDIR}"


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def load_raw_tables(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, tables=RAW_TABLES
) -> DataFrame:
    """Store each raw extract as a table of the same name, exactly as delivered.

    Extracts are read with their declared schemas and bound by column name.
    Repeated rows, odd casing and '?' markers are all kept. Returns one row per
    table with the number of rows stored, counted from the stored copy.
    """
    warehouse = warehouse or default_warehouse(spark)
    counts = []
    for name in tables:
        sinks.publish_table(read_raw(spark, source_dir, name), warehouse, name)
        counts.append((name, sinks.read_table(spark, warehouse, name).count()))
    return _counts(spark, counts)


def load_delivered_files(spark: SparkSession, delivery: str, warehouse: str | None = None, tables=RAW_TABLES) -> DataFrame:
    """Store the semicolon-separated files of a delivery as typed tables, and report what arrived.

    Returns the rows and the NULL fields of each stored table. A missing column or a value
    that doesn't fit its type stops the job, and no table is replaced.
    """
    warehouse = warehouse or default_warehouse(spark)
    sinks.publish_tables({name: read_delivery(spark, delivery, name) for name in tables}, warehouse)
    arrived = []
    for name in tables:
        stored = sinks.read_table(spark, warehouse, name)
        nulls = [F.count_if(F.col(c).isNull()) for c in stored.columns]
        arrived.append((name, *stored.agg(F.count("*"), sum(nulls[1:], nulls[0])).first()))
    return spark.createDataFrame(arrived, "table_name string, rows bigint, null_values bigint")


def stored_raw_tables(spark: SparkSession, warehouse: str) -> RawTables:
    """Raw tables as stored by `load_raw_tables`."""
    return RawTables.of({t: sinks.read_table(spark, warehouse, t) for t in RAW_TABLES})


def checked_models(m: Models, write: Callable[[str, DataFrame], DataFrame]) -> quality.CheckedModels:
    """All models under check. `write` stores a feature table or mart under its name and returns the stored copy.

    The staged postings are stored first: `trans` is read and freed of repeated rows once,
    for the features, the funnel and the checks. Each layer reads the layer stored before it.
    """
    checked = quality.CheckedModels()
    store = lambda name, df: checked.store(name, df, partial(write, name))
    m.keep_postings(lambda postings: checked.store("stg_transactions", postings, sinks.kept))
    features = [store(name, getattr(m, name)) for name in STORED_MODELS[:3]]
    store("mart_loan_propensity", marts.mart_loan_propensity(*features, m.stg_accounts, m.stg_loans))
    for name in ("stg_accounts", "stg_clients", "stg_loans", "stg_cards", "stg_districts", "stg_orders", "stg_dispositions"):
        checked[name] = getattr(m, name)
    checked["int_account_owner"], checked["int_account_cards"] = m.int_account_owner, m.int_account_cards
    # The view's rows, with the columns under check only.
    accounts = m.stg_accounts.select("account_id")
    checked["int_account_transactions"] = m.postings.select("trans_id", "account_id").join(accounts, "account_id", "left")
    return checked


def build_marts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and publish the three feature tables and two marts, then run the checks.

    Returns one row per published table with its row count. The data-quality
    report is published as the table `data_quality_report`.
    """
    warehouse = warehouse or default_warehouse(spark)
    m = Models.at(spark, source_dir)

    def publish(name: str, df: DataFrame) -> DataFrame:
        sinks.publish_table(df, warehouse, name)
        return sinks.read_table(spark, warehouse, name)

    checked = checked_models(m, publish)
    checked.store("mart_funnel", m.mart_funnel, partial(publish, "mart_funnel"))
    sinks.publish_table(quality.data_quality_report(checked, m.raw.loan), warehouse, "data_quality_report")
    return _counts(spark, [(name, checked.rows[name]) for name in STORED_MODELS])


def export_funnel(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Write the funnel mart to one header CSV file at `path` and read it back."""
    funnel = Models.at(spark, source_dir).mart_funnel
    sinks.write_single_csv(funnel, path)
    return sinks.read_csv(
        spark,
        path,
        "accounts_opened bigint, active_accounts bigint, eligible_accounts bigint, adopted_accounts bigint",
    )


def quarantine_transactions(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publish transactions that break ledger rules, with reasons, and the count per reason; return the counts."""
    warehouse = warehouse or default_warehouse(spark)
    raw = RawTables(spark, source_dir)
    breaks = profiling.transaction_rule_breaks(raw.trans, raw.account)
    sinks.publish_table(breaks, warehouse, "transaction_quarantine")
    stored = sinks.read_table(spark, warehouse, "transaction_quarantine")
    counts = stored.groupBy("reason").agg(F.count(F.lit(1)).alias("transactions"))
    sinks.publish_table(counts, warehouse, "transaction_quarantine_counts")
    return sinks.read_table(spark, warehouse, "transaction_quarantine_counts")
