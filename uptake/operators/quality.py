"""Data checks on the built models: not-null, unique, accepted values and two custom rules.

Every check returns its violating rows (or a count of them); zero is a pass. A failed
check is reported as data, never raised, so a nightly build can publish what it
built and the report together.

Checks on one model are evaluated together: all not-null counts of a model are a
single aggregation, so each model is read once for them. Models that are stored anyway
have them counted while they are written (`CheckedModels`), and aren't read for them at all.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from uptake.operators.marts import BAD_STATUSES

# Declared not-null checks, as (model, column).
NOT_NULL_CHECKS = [
    ("stg_accounts", "account_id"),
    ("stg_accounts", "district_id"),
    ("stg_accounts", "opened_date"),
    ("stg_clients", "client_id"),
    ("stg_transactions", "trans_id"),
    ("stg_transactions", "account_id"),
    ("stg_transactions", "amount"),
    ("stg_loans", "loan_id"),
    ("stg_loans", "account_id"),
    ("stg_cards", "card_id"),
    ("stg_districts", "district_id"),
    ("stg_orders", "order_id"),
    ("stg_dispositions", "disp_id"),
    ("int_account_owner", "account_id"),
    ("int_account_transactions", "trans_id"),
    ("int_account_transactions", "account_id"),
    ("int_account_cards", "account_id"),
    ("feat_transaction_aggregates", "account_id"),
    ("feat_transaction_aggregates", "avg_balance"),
    ("feat_transaction_aggregates", "account_age_days"),
    ("feat_account_demographics", "account_id"),
    ("feat_account_products", "account_id"),
    ("mart_loan_propensity", "account_id"),
    ("mart_loan_propensity", "adopted_credit_product"),
]

# Declared unique checks, as (model, column).
UNIQUE_CHECKS = [
    ("stg_accounts", "account_id"),
    ("stg_clients", "client_id"),
    ("stg_transactions", "trans_id"),
    ("stg_loans", "loan_id"),
    ("stg_cards", "card_id"),
    ("stg_districts", "district_id"),
    ("stg_orders", "order_id"),
    ("stg_dispositions", "disp_id"),
    ("int_account_owner", "account_id"),
    ("int_account_cards", "account_id"),
    ("feat_transaction_aggregates", "account_id"),
    ("feat_account_demographics", "account_id"),
    ("feat_account_products", "account_id"),
    ("mart_loan_propensity", "account_id"),
]

# Declared code lists, as (model, column, allowed values).
ACCEPTED_VALUES_CHECKS = [
    ("stg_loans", "loan_status", ("A", "B", "C", "D")),
    ("stg_dispositions", "disp_type", ("OWNER", "DISPONENT")),
]

LABEL_COLUMN = "adopted_credit_product"

REPORT_COLUMNS = ["check_type", "model", "column_name", "failures", "passed"]


class CheckedModels(dict[str, DataFrame]):
    """Models by name, and what was counted while they were stored: their rows, and the NULLs of their checked columns."""

    def __init__(self):
        super().__init__()
        self.rows: dict[str, int] = {}
        self.nulls: dict[tuple[str, str], int] = {}

    def store(self, name: str, df: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Add the model as `write` stores and returns it.

        The counts are taken in the tasks that write, each of which counts once even if it
        has to be repeated.
        """
        checked = [c for model, c in NOT_NULL_CHECKS if model == name]
        seen = Observation()
        nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in checked]
        self[name] = write(df.observe(seen, F.count(F.lit(1)).alias("all_rows"), *nulls))
        self.rows[name] = seen.get["all_rows"]
        self.nulls |= {(name, c): seen.get[f"null_{c}"] for c in checked}
        return self[name]


def _models_in_order(checks) -> list[str]:
    seen: list[str] = []
    for model, *_ in checks:
        if model not in seen:
            seen.append(model)
    return seen


def not_null_violations(models: Mapping[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """One row per not-null check: NULL rows of the column (0 when it passes)."""
    parts = []
    for model in _models_in_order(checks):
        cols = [c for m, c in checks if m == model]
        counts = models[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)]
        )
        stacked = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
        parts.append(
            counts.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, failures)").select(
                F.lit(model).alias("model"), "column_name", F.col("failures").cast("long")
            )
        )
    return _union(parts)


def unique_violations(models: Mapping[str, DataFrame], checks=UNIQUE_CHECKS) -> DataFrame:
    """Values occurring in more than one row of a column declared unique (NULLs never fail)."""
    parts = [
        models[model]
        .where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(model).alias("model"),
            F.lit(col).alias("column_name"),
            F.col("value").cast("long"),
            "occurrences",
        )
        for model, col in checks
    ]
    return _union(parts)


def accepted_values_violations(models: Mapping[str, DataFrame], checks=ACCEPTED_VALUES_CHECKS) -> DataFrame:
    """Values outside their code list, compared exactly; NULL passes."""
    parts = [
        models[model]
        .where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(
            F.lit(model).alias("model"),
            F.lit(col).alias("column_name"),
            F.col("value").cast("string"),
            "occurrences",
        )
        for model, col, values in checks
    ]
    return _union(parts)


def label_is_binary(mart: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Mart rows whose label is NULL or not 0/1."""
    return mart.where(F.col(label).isNull() | ~F.col(label).isin(0, 1)).select("account_id")


def no_bad_loans_in_mart(mart: DataFrame, raw_loans: DataFrame, bad=BAD_STATUSES) -> DataFrame:
    """(account, loan) pairs of mart accounts holding a B or D loan in the raw loan table."""
    bad_loans = (
        raw_loans.where(F.col("status").isin(*bad)).select("account_id", "loan_id").dropDuplicates()
    )
    return mart.select("account_id").join(bad_loans, "account_id", "inner").select("account_id", "loan_id")


def data_quality_report(models: Mapping[str, DataFrame], raw_loans: DataFrame) -> DataFrame:
    """The whole 42-check suite: one row per check with its failures and verdict.

    NULLs already counted in `CheckedModels` are not counted again.
    """
    spark = raw_loans.sparkSession
    counted = models.nulls if isinstance(models, CheckedModels) else {}
    nn = not_null_violations(models, [check for check in NOT_NULL_CHECKS if check not in counted])
    if counted:
        rows = [(model, column, n) for (model, column), n in counted.items()]
        nn = nn.union(spark.createDataFrame(rows, "model string, column_name string, failures long"))
    nn = nn.select(F.lit("not_null").alias("check_type"), "model", "column_name", "failures")
    uq_found = unique_violations(models).groupBy("model", "column_name").agg(
        F.count(F.lit(1)).alias("found")
    )
    uq = _declared(spark, "unique", UNIQUE_CHECKS).join(uq_found, ["model", "column_name"], "left")
    av_found = accepted_values_violations(models).groupBy("model", "column_name").agg(
        F.count(F.lit(1)).alias("found")
    )
    av = _declared(spark, "accepted_values", [(m, c) for m, c, _ in ACCEPTED_VALUES_CHECKS]).join(
        av_found, ["model", "column_name"], "left"
    )
    mart = models["mart_loan_propensity"]
    custom = (
        label_is_binary(mart)
        .agg(F.count(F.lit(1)).alias("found"))
        .select(
            F.lit("label_is_binary").alias("check_type"),
            F.lit("mart_loan_propensity").alias("model"),
            F.lit(LABEL_COLUMN).alias("column_name"),
            "found",
        )
        .unionByName(
            no_bad_loans_in_mart(mart, raw_loans)
            .agg(F.count(F.lit(1)).alias("found"))
            .select(
                F.lit("no_bad_loans").alias("check_type"),
                F.lit("mart_loan_propensity").alias("model"),
                F.lit("account_id").alias("column_name"),
                "found",
            )
        )
    )
    counted = [
        df.select("check_type", "model", "column_name", F.coalesce("found", F.lit(0)).cast("long").alias("failures"))
        for df in (uq, av, custom)
    ]
    return _union([nn] + counted).withColumn("passed", F.col("failures") == 0).select(*REPORT_COLUMNS)


def _declared(spark, check_type: str, pairs) -> DataFrame:
    return spark.createDataFrame(
        [(check_type, m, c) for m, c in pairs], "check_type string, model string, column_name string"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
