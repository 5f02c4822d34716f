"""What accounts went through: spells spent overdrawn, and payments made under standing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.functions import days_between, exact_money, parse_yymmdd
from uptake.operators.joins import one_row

ORDER_PAYMENT_TYPE = "VYDAJ"


def overdraft_episodes(postings: DataFrame) -> DataFrame:
    """Every unbroken run of postings with a balance below 0, per account in order of date and posting id.

    An episode ends with the account's next posting; one that has none is still open, and
    its days run to the bank's latest posting. Postings without an account, date or balance
    say nothing and are left out.

    Runs are first found within each day of an account, so a busy account is spread over as
    many tasks as it has days. Only those runs, not the postings, are ordered per account.
    """
    rows = postings.select("account_id", "trans_date", "trans_id", "balance").dropna().withColumn("under", F.col("balance") < 0)
    latest = one_row(rows.agg(F.max("trans_date").alias("latest")))

    def runs(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
        """`df` with the number of the run of equal `under` that each row belongs to."""
        along = Window.partitionBy(*by).orderBy(*order)
        turned = F.coalesce(F.col("under") != F.lag("under").over(along), F.lit(True))
        return df.withColumn("turned", turned.cast("int")).withColumn("run", F.sum("turned").over(along))

    day = ["account_id", "trans_date"]
    in_day = (
        runs(rows, day, ["trans_id"])
        .groupBy(*day, "run", "under")
        .agg(F.min("trans_id").alias("first_id"), F.count("*").alias("postings"), F.min("balance").alias("lowest_balance"))
        .drop("run")
    )
    spells = (
        runs(in_day, ["account_id"], ["trans_date", "first_id"])
        .groupBy("account_id", "run", "under")
        .agg(F.min("trans_date").alias("start_date"), F.sum("postings").alias("postings"), F.min("lowest_balance").alias("lowest_balance"))
    )
    in_order = Window.partitionBy("account_id").orderBy("run")
    return (
        spells.withColumn("end_date", F.lead("start_date").over(in_order))
        .withColumn("episode", F.sum(F.col("under").cast("long")).over(in_order))
        .where("under")
        .crossJoin(latest)
        .select(
            "account_id",
            "episode",
            "start_date",
            "end_date",
            days_between("start_date", F.coalesce("end_date", "latest")).cast("long").alias("days"),
            "postings",
            "lowest_balance",
        )
    )


def standing_order_payments(orders: DataFrame, trans: DataFrame) -> DataFrame:
    """Each standing order with the payments its account made to its payee: how many, how much, first and last.

    A payment counts for every order of the account to that payee, whatever its amount.
    Payments are summed per account and payee before they meet the orders, so a busy
    account is a few rows by then. `trans` is the raw extract; repeated deliveries count once.
    """
    paid = (
        trans.where(F.col("type") == ORDER_PAYMENT_TYPE)
        .select("trans_id", "account_id", "bank", "account", "date", "amount")
        .dropna(subset=["account_id", "bank", "account"])
        .distinct()
        .withColumn("paid_on", parse_yymmdd("date"))
        .where("paid_on IS NOT NULL")
        .groupBy("account_id", F.col("bank").alias("bank_to"), F.col("account").alias("account_to"))
        .agg(
            F.count("*").alias("payments"),
            F.sum(exact_money("amount")).alias("paid_amount"),
            F.min("paid_on").alias("first_paid"),
            F.max("paid_on").alias("last_paid"),
        )
    )
    return orders.join(paid, ["account_id", "bank_to", "account_to"], "left").select(
        "order_id",
        "account_id",
        "order_amount",
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce(F.col("paid_amount").cast("double"), F.lit(0.0)).alias("paid_amount"),
        "first_paid",
        "last_paid",
    )
