"""Marts: the model-ready propensity table and the adoption funnel.

Loan outcomes are folded to one row per account before they meet any other
table, so an account with several loans cannot repeat in the mart. Funnel
activity is counted from the per-day activity rows, so the busiest account is
pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.operators.features import TRANSACTION_FEATURES

GOOD_STATUSES = ("A", "C")
BAD_STATUSES = ("B", "D")
ACTIVE_DAYS = 90
ACTIVE_MIN_TRANSACTIONS = 3

DEMOGRAPHIC_FEATURES = [
    "gender",
    "client_age",
    "statement_frequency",
    "district_avg_salary",
    "district_unemployment_rate",
    "district_crimes_count",
    "district_urban_ratio",
]
PRODUCT_FEATURES = [
    "has_card",
    "card_type",
    "has_standing_order",
    "standing_order_count",
    "avg_standing_order_amount",
]
MART_COLUMNS = (
    ["account_id"] + TRANSACTION_FEATURES + DEMOGRAPHIC_FEATURES + PRODUCT_FEATURES
    + ["adopted_credit_product"]
)


def loan_outcomes(loans: DataFrame) -> DataFrame:
    """Per account: whether it holds a good (A/C) and whether a bad (B/D) loan.

    Statuses must match exactly; 'c' or ' A' are neither good nor bad.
    """
    status = F.col("loan_status")
    return loans.groupBy("account_id").agg(
        F.max(status.isin(*GOOD_STATUSES)).alias("has_good_loan"),
        F.max(status.isin(*BAD_STATUSES)).alias("has_bad_loan"),
    )


def mart_loan_propensity(
    transaction_features: DataFrame,
    demographics: DataFrame,
    products: DataFrame,
    accounts: DataFrame,
    loans: DataFrame,
) -> DataFrame:
    """One row per known account with transactions and no bad loan: 24 features and the label."""
    outcomes = loan_outcomes(loans)
    return (
        transaction_features.join(accounts.select("account_id"), "account_id", "inner")
        .join(outcomes, "account_id", "left")
        .where(~F.coalesce(F.col("has_bad_loan"), F.lit(False)))
        .join(demographics.drop("opened_date"), "account_id", "left")
        .join(products, "account_id", "left")
        .withColumn(
            "adopted_credit_product",
            F.when(F.coalesce(F.col("has_good_loan"), F.lit(False)), 1).otherwise(0).cast("int"),
        )
        .select(*MART_COLUMNS)
    )


def mart_as_of(
    transaction_features: DataFrame,
    demographics: DataFrame,
    products: DataFrame,
    accounts: DataFrame,
    loans: DataFrame,
    cutoff: str,
    horizon: int,
) -> DataFrame:
    """The mart as it stood at `cutoff`, labelled by the loans of the `horizon` days after it.

    Accounts that had a loan by then, or get a bad one in those days, have no row. The
    features must already be limited to what was known at `cutoff`.
    """
    at = F.lit(cutoff).cast("date")
    borrowed = loans.where(F.col("loan_date") <= at).select("account_id")
    following = loans.where((F.col("loan_date") > at) & (F.col("loan_date") <= F.date_add(at, horizon)))
    known = accounts.where(F.col("opened_date") <= at).join(borrowed, "account_id", "left_anti")
    return mart_loan_propensity(transaction_features, demographics, products, known, following)


def funnel_flags(
    accounts: DataFrame,
    transactions: DataFrame,
    loans: DataFrame,
    active_days: int = ACTIVE_DAYS,
    min_transactions: int = ACTIVE_MIN_TRANSACTIONS,
) -> DataFrame:
    """Per staged account: opening date and its active, eligible and adopted flags.

    Active means at least `min_transactions` postings dated on or before opening
    + `active_days` (earlier postings count too). Eligible is active without a
    bad loan; adopted is any good loan, whether active or not.
    """
    daily = transactions.groupBy("account_id", "trans_date").agg(F.count(F.lit(1)).alias("n"))
    opened = accounts.select("account_id", "opened_date")
    early = (
        daily.join(opened, "account_id", "inner")
        .where(F.col("trans_date") <= F.date_add("opened_date", active_days))
        .groupBy("account_id")
        .agg(F.sum("n").alias("early_n"))
    )
    outcomes = loan_outcomes(loans)
    active = F.coalesce(F.col("early_n") >= min_transactions, F.lit(False))
    return (
        opened.join(early, "account_id", "left")
        .join(outcomes, "account_id", "left")
        .select(
            "account_id",
            "opened_date",
            active.alias("active"),
            (active & ~F.coalesce(F.col("has_bad_loan"), F.lit(False))).alias("eligible"),
            F.coalesce(F.col("has_good_loan"), F.lit(False)).alias("adopted"),
        )
    )


def funnel_counts(flags: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Count opened, active, eligible and adopted accounts, optionally per group."""
    aggs = [
        F.count(F.lit(1)).alias("accounts_opened"),
        F.count_if("active").alias("active_accounts"),
        F.count_if("eligible").alias("eligible_accounts"),
        F.count_if("adopted").alias("adopted_accounts"),
    ]
    return flags.groupBy(*by).agg(*aggs) if by else flags.agg(*aggs)


def mart_funnel(accounts: DataFrame, transactions: DataFrame, loans: DataFrame) -> DataFrame:
    """The one-row funnel: opened, active in the first 90 days, eligible, adopted."""
    return funnel_counts(funnel_flags(accounts, transactions, loans))


def funnel_by_open_cohort(accounts: DataFrame, transactions: DataFrame, loans: DataFrame) -> DataFrame:
    """The funnel counts per calendar year of opening; NULL dates form one cohort."""
    flags = funnel_flags(accounts, transactions, loans).withColumn(
        "cohort_year", F.year("opened_date").cast("int")
    )
    return funnel_counts(flags, ["cohort_year"])
