"""Feature tables: behaviour from transactions, owner demographics, held products.

Transaction features are built in two aggregation steps. First every posting is
folded into one row per (account, posting day); Spark combines map-side, so the
busiest account is spread over many tasks and shrinks to at most one row per day
before it is shuffled. Then the day rows of each account, a number bounded by the
length of the history, are combined per account. The latest posting day of each
account, which anchors the trend windows, comes from a window over those day rows
on the same key, so it costs no extra shuffle.

Money is summed as exact two-decimal values. Means, the balance deviation and all
totals are therefore the same however the rows are partitioned or ordered.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions import days_between, exact_money, month_boundaries, safe_ratio, with_default
from uptake.operators.joins import one_row

CREDIT_TYPES = ("PRIJEM",)
DEBIT_TYPES = ("VYDAJ", "VYBER")
TREND_DAYS = 90

TRANSACTION_FEATURES = [
    "total_transaction_count",
    "account_age_days",
    "avg_monthly_transaction_count",
    "avg_transaction_amount",
    "total_credit_amount",
    "total_debit_amount",
    "credit_debit_ratio",
    "avg_balance",
    "balance_volatility",
    "min_balance_ever",
    "days_since_last_transaction",
    "transaction_trend",
]


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Fold staged transactions into one row per (account_id, trans_date).

    Keeps the additive pieces every per-account feature needs: row and amount
    counts, exact amount, credit and debit sums, and exact balance sums and sums
    of squares for the deviation.
    """
    amount = exact_money("amount")
    balance = exact_money("balance")
    return transactions.groupBy("account_id", "trans_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("amount").alias("n_amount"),
        F.sum(amount).alias("s_amount"),
        F.sum(F.when(F.col("trans_type").isin(*CREDIT_TYPES), amount)).alias("s_credit"),
        F.sum(F.when(F.col("trans_type").isin(*DEBIT_TYPES), amount)).alias("s_debit"),
        F.count("balance").alias("n_balance"),
        F.sum(balance).alias("s_balance"),
        F.sum(balance * balance).alias("s_balance2"),
        F.min("balance").alias("min_balance"),
    )


def _sample_stddev(n: str, s: str, s2: str):
    """Sample deviation from a count, an exact sum and an exact sum of squares."""
    nd = F.col(n).cast("double")
    sd = F.col(s).cast("double")
    s2d = F.col(s2).cast("double")
    var = (s2d - sd * sd / nd) / (nd - F.lit(1.0))
    return F.when(F.col(n) > 1, F.sqrt(F.greatest(var, F.lit(0.0))))


def _mean(s: str, n: str):
    return F.when(F.col(n) > 0, F.col(s).cast("double") / F.col(n).cast("double"))


def transaction_aggregates(
    transactions: DataFrame,
    accounts: DataFrame,
    cutoff: _dt.date | str | None = None,
    trend_days: int = TREND_DAYS,
) -> DataFrame:
    """The twelve behavioural features per non-NULL account, orphans included.

    With `cutoff`, only postings dated on or before it count (NULL dates are then
    left out), which gives point-in-time features for building training sets.
    """
    tx = transactions
    if cutoff is not None:
        tx = tx.where(F.col("trans_date") <= F.lit(cutoff).cast("date"))
    # A global maximum needs no shuffle: each task keeps its own maximum.
    end = tx.agg(F.max("trans_date").alias("dataset_end"))
    return features_from_daily(daily_activity(tx), accounts, trend_days, dataset_end=end)


def features_from_daily(
    daily: DataFrame,
    accounts: DataFrame,
    trend_days: int = TREND_DAYS,
    dataset_end: DataFrame | None = None,
) -> DataFrame:
    """The twelve features from per-(account, day) activity rows (see `daily_activity`).

    `dataset_end` is a one-row frame holding the latest posting date of the whole
    bank; by default it is the latest date over the per-account rows, which keep
    postings without an account as a group of their own until the end.
    """
    by_account = Window.partitionBy("account_id")
    day = F.col("trans_date")
    last = F.col("last_date")
    in_recent = (day >= F.date_sub(last, trend_days)) & (day <= last)
    in_prior = (day >= F.date_sub(last, 2 * trend_days)) & (day < F.date_sub(last, trend_days))

    per_account = (
        daily.withColumn("last_date", F.max("trans_date").over(by_account))
        .groupBy("account_id")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_amount").alias("n_amount"),
            F.sum("s_amount").alias("s_amount"),
            F.sum("s_credit").alias("s_credit"),
            F.sum("s_debit").alias("s_debit"),
            F.sum("n_balance").alias("n_balance"),
            F.sum("s_balance").alias("s_balance"),
            F.sum("s_balance2").alias("s_balance2"),
            F.min("min_balance").alias("min_balance"),
            F.max("last_date").alias("last_date"),
            F.sum(F.when(in_recent, F.col("s_amount"))).alias("s_recent"),
            F.sum(F.when(in_recent, F.col("n_amount"))).alias("n_recent"),
            F.sum(F.when(in_prior, F.col("s_amount"))).alias("s_prior"),
            F.sum(F.when(in_prior, F.col("n_amount"))).alias("n_prior"),
        )
    )

    # Latest posting date over all transactions (orphans and NULL accounts too),
    # read from the per-account rows: one row per account, not per posting.
    if dataset_end is None:
        dataset_end = per_account.agg(F.max("last_date").alias("dataset_end"))
    dataset_end = one_row(dataset_end)

    opened = accounts.select("account_id", "opened_date")
    credit = with_default(F.col("s_credit").cast("double"), 0.0)
    debit = with_default(F.col("s_debit").cast("double"), 0.0)
    months = month_boundaries("opened_date", "last_date")
    return (
        per_account.where(F.col("account_id").isNotNull())
        .join(opened, "account_id", "left")
        .crossJoin(dataset_end)
        .select(
            "account_id",
            F.col("n").cast("long").alias("total_transaction_count"),
            days_between("opened_date", "last_date").alias("account_age_days"),
            safe_ratio("n", months).alias("avg_monthly_transaction_count"),
            _mean("s_amount", "n_amount").alias("avg_transaction_amount"),
            credit.alias("total_credit_amount"),
            debit.alias("total_debit_amount"),
            safe_ratio(credit, debit).alias("credit_debit_ratio"),
            _mean("s_balance", "n_balance").alias("avg_balance"),
            _sample_stddev("n_balance", "s_balance", "s_balance2").alias("balance_volatility"),
            F.col("min_balance").alias("min_balance_ever"),
            days_between("last_date", "dataset_end").alias("days_since_last_transaction"),
            safe_ratio(_mean("s_recent", "n_recent"), _mean("s_prior", "n_prior")).alias(
                "transaction_trend"
            ),
        )
    )


def feat_transaction_aggregates(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Behavioural features over each account's whole transaction history."""
    return transaction_aggregates(transactions, accounts)


def feat_account_demographics(account_owner: DataFrame) -> DataFrame:
    """Owner and district features per account, projected from the owner view."""
    return account_owner.select(
        "account_id",
        "gender",
        "client_age",
        "statement_frequency",
        "district_avg_salary",
        "district_unemployment_rate",
        "district_crimes_count",
        "district_urban_ratio",
        "opened_date",
    )


def standing_order_stats(orders: DataFrame) -> DataFrame:
    """Standing orders per account: count and exact mean amount."""
    return orders.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("standing_order_count"),
        F.sum(exact_money("order_amount")).alias("s_amount"),
        F.count("order_amount").alias("n_amount"),
    )


def feat_account_products(accounts: DataFrame, account_cards: DataFrame, orders: DataFrame) -> DataFrame:
    """Card and standing-order features for every account, with defaults when absent."""
    stats = standing_order_stats(orders)
    count = with_default("standing_order_count", 0).cast("long")
    return (
        accounts.select("account_id")
        .join(account_cards.select("account_id", "has_card", "card_type"), "account_id", "left")
        .join(stats, "account_id", "left")
        .select(
            "account_id",
            with_default("has_card", False).alias("has_card"),
            with_default("card_type", "none").alias("card_type"),
            (count > 0).alias("has_standing_order"),
            count.alias("standing_order_count"),
            with_default(_mean("s_amount", "n_amount"), 0.0).alias("avg_standing_order_amount"),
        )
    )
