"""Analyses in the bank's domain built on the staged tables and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions import exact_money, parse_yymmdd
from uptake.operators.features import CREDIT_TYPES, DEBIT_TYPES
from uptake.operators.joins import broadcast_if_small
from uptake.operators.marts import ACTIVE_DAYS, ACTIVE_MIN_TRANSACTIONS, loan_outcomes


def adoption_by_district(mart: DataFrame, accounts: DataFrame, districts: DataFrame) -> DataFrame:
    """Credit adoption of mart accounts per branch district (NULL district is its own group)."""
    names = broadcast_if_small(districts.select("district_id", "district_name", "region"))
    per = (
        mart.select("account_id", "adopted_credit_product", "avg_monthly_transaction_count")
        .join(accounts.select("account_id", "district_id"), "account_id", "left")
        .groupBy("district_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(F.col("adopted_credit_product") == 1).alias("adopters"),
            F.avg("avg_monthly_transaction_count").alias("mean_monthly_transactions"),
        )
    )
    return per.join(names, "district_id", "left").select(
        "district_id",
        "district_name",
        "region",
        "accounts",
        "adopters",
        (F.col("adopters") / F.col("accounts")).alias("adoption_rate"),
        "mean_monthly_transactions",
    )


def monthly_account_activity(transactions: DataFrame) -> DataFrame:
    """Per account and calendar month: postings, credits, debits and the closing balance."""
    amount = exact_money("amount")
    return (
        transactions.where(F.col("account_id").isNotNull() & F.col("trans_date").isNotNull())
        .groupBy("account_id", F.trunc("trans_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.when(F.col("trans_type").isin(*CREDIT_TYPES), amount)).alias("s_credit"),
            F.sum(F.when(F.col("trans_type").isin(*DEBIT_TYPES), amount)).alias("s_debit"),
            F.max(F.struct("trans_date", "trans_id", "balance")).alias("last"),
        )
        .select(
            "account_id",
            "month",
            "transactions",
            F.coalesce(F.col("s_credit").cast("double"), F.lit(0.0)).alias("credit_amount"),
            F.coalesce(F.col("s_debit").cast("double"), F.lit(0.0)).alias("debit_amount"),
            F.col("last.balance").alias("closing_balance"),
        )
    )


# Relative standard deviation of the distinct-count sketches: 2% is four of them.
APPROX_RSD = 0.005
# The same for the postings of one account, where only very small counts matter: these are all but exact.
POSTINGS_RSD = 0.05


def approx_funnel(raw_account: DataFrame, raw_trans: DataFrame, loans: DataFrame) -> DataFrame:
    """The four funnel counts from mergeable distinct-count sketches (HyperLogLog++).

    Repeated deliveries don't change a sketch, so the raw extracts need no
    de-duplicating shuffle: postings are moved once, by account. Sketches merge in any
    order, so the estimate is the same on every run over the same tables.
    """
    opened = raw_account.select("account_id", parse_yymmdd("date").alias("opened_date"))
    until = opened.groupBy("account_id").agg(F.date_add(F.max("opened_date"), ACTIVE_DAYS).alias("until"))
    active = (
        raw_trans.select("trans_id", "account_id", parse_yymmdd("date").alias("trans_date"))
        .join(until, "account_id")
        .where(F.col("trans_date") <= F.col("until"))
        .groupBy("account_id")
        .agg((F.approx_count_distinct("trans_id", POSTINGS_RSD) >= ACTIVE_MIN_TRANSACTIONS).alias("active"))
    )
    flags = until.join(active, "account_id", "left").join(loan_outcomes(loans), "account_id", "left")
    estimate = lambda wanted: F.approx_count_distinct(F.when(wanted, F.col("account_id")), APPROX_RSD).cast("double")
    return flags.agg(
        estimate(F.lit(True)).alias("accounts_opened"),
        estimate(F.col("active")).alias("active_accounts"),
        estimate(F.col("active") & ~F.coalesce("has_bad_loan", F.lit(False))).alias("eligible_accounts"),
        estimate(F.col("has_good_loan")).alias("adopted_accounts"),
    )
