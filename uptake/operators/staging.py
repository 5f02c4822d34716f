"""Staging models: one cleaned, renamed view per raw table.

Staging only renames, parses packed dates and reads numbers leniently. It never
fixes codes or drops rows: a lower-case 'owner' stays 'owner', and transactions of
unknown accounts are kept, so the data checks can see every fault.

Identical repeated deliveries are collapsed here (`account`, `trans`, `order_`,
whose rows sharing a key are copies). The collapse is a `distinct` over the
columns in use: it runs as a hash aggregation that combines map-side, so a large
group of copies shrinks before the shuffle instead of landing in one task. (A
de-duplication by key alone would keep text columns through a sort-based
aggregation instead.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions import (
    decode_birth_age,
    decode_birth_gender,
    lenient_double,
    lenient_int,
    parse_date_prefix,
    parse_yymmdd,
)


def stg_accounts(account: DataFrame) -> DataFrame:
    """Accounts: statement frequency renamed, opening date parsed from `YYMMDD`."""
    return account.select("account_id", "district_id", "frequency", "date").distinct().select(
        "account_id",
        "district_id",
        F.col("frequency").alias("statement_frequency"),
        parse_yymmdd("date").alias("opened_date"),
    )


def stg_clients(client: DataFrame) -> DataFrame:
    """Clients: gender and age in 1998 decoded from the birth number."""
    return client.select(
        "client_id",
        "district_id",
        decode_birth_gender("birth_number").alias("gender"),
        decode_birth_age("birth_number").alias("client_age"),
    )


def stg_dispositions(disp: DataFrame) -> DataFrame:
    """Dispositions: which client may use which account, and in which role."""
    return disp.select("disp_id", "client_id", "account_id", F.col("type").alias("disp_type"))


POSTING_COLUMNS = ["trans_id", "account_id", "date", "type", "amount", "balance"]


def staged_postings(trans: DataFrame) -> DataFrame:
    """The staged columns that features and the funnel use, one row per `trans_id`.

    Rows sharing a `trans_id` are identical copies, so distinct rows of these
    columns are distinct postings. A distinct over narrow columns runs as a hash
    aggregation with map-side combining and reads only these columns, where a
    de-duplication by key alone would sort the rows to keep their text fields.
    """
    return trans.select(*POSTING_COLUMNS).distinct().select(
        "trans_id",
        "account_id",
        parse_yymmdd("date").alias("trans_date"),
        F.col("type").alias("trans_type"),
        "amount",
        "balance",
    )


def posting_dates(trans: DataFrame) -> DataFrame:
    """Account and date of each posting, one row per `trans_id`: all that the funnel reads."""
    return trans.select("trans_id", "account_id", "date").distinct().select(
        "trans_id", "account_id", parse_yymmdd("date").alias("trans_date")
    )


def stg_transactions(trans: DataFrame) -> DataFrame:
    """Transactions: one row per `trans_id`, date parsed, type and counterparty renamed."""
    return transaction_columns(trans.distinct())


def transaction_columns(trans: DataFrame) -> DataFrame:
    """The staged projection of transaction rows that are already one per `trans_id`."""
    return trans.select(
        "trans_id",
        "account_id",
        parse_yymmdd("date").alias("trans_date"),
        F.col("type").alias("trans_type"),
        "operation",
        "amount",
        "balance",
        "k_symbol",
        F.col("bank").alias("counterpart_bank"),
        F.col("account").alias("counterpart_account"),
    )


def stg_loans(loan: DataFrame) -> DataFrame:
    """Loans: grant date parsed; status kept exactly as delivered."""
    return loan.select(
        "loan_id",
        "account_id",
        parse_yymmdd("date").alias("loan_date"),
        F.col("amount").alias("loan_amount"),
        F.col("duration").alias("loan_duration_months"),
        F.col("payments").alias("monthly_payment"),
        F.col("status").alias("loan_status"),
    )


def stg_cards(card: DataFrame) -> DataFrame:
    """Cards: type renamed, issue date read from the first six non-blank characters."""
    return card.select(
        "card_id",
        "disp_id",
        F.col("type").alias("card_type"),
        parse_date_prefix("issued").alias("issued_date"),
    )


def stg_districts(district: DataFrame) -> DataFrame:
    """Districts: nine named attributes, numbers read leniently from their text."""
    return district.select(
        F.col("a1").alias("district_id"),
        F.col("a2").alias("district_name"),
        F.col("a3").alias("region"),
        lenient_int("a4").alias("population"),
        lenient_double("a10").alias("urban_ratio"),
        lenient_double("a11").alias("avg_salary"),
        lenient_double("a13").alias("unemployment_rate"),
        lenient_int("a14").alias("entrepreneurs_per_1000"),
        lenient_int("a16").alias("crimes_count"),
    )


def stg_orders(order_: DataFrame) -> DataFrame:
    """Standing orders: one row per `order_id`, amount and purpose renamed."""
    return order_.distinct().select(
        "order_id",
        "account_id",
        "bank_to",
        "account_to",
        F.col("amount").alias("order_amount"),
        F.col("k_symbol").alias("order_type"),
    )
