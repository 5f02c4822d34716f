"""Raw-table profiles: orphaned foreign keys, repeated deliveries, and ledger rule breaks.

These run on the raw extracts, before any cleaning, to show how the delivery
deviates from the bank's own rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.functions import parse_yymmdd
from uptake.sources.raw import RAW_TABLES, RawTables

# Foreign keys in the raw tables, as (child table, column, parent table, key).
RELATIONSHIPS = [
    ("trans", "account_id", "account", "account_id"),
    ("disp", "account_id", "account", "account_id"),
    ("loan", "account_id", "account", "account_id"),
    ("order_", "account_id", "account", "account_id"),
    ("disp", "client_id", "client", "client_id"),
    ("card", "disp_id", "disp", "disp_id"),
    ("account", "district_id", "district", "a1"),
    ("client", "district_id", "district", "a1"),
]

# Key column of each raw table (its first column).
RAW_KEYS = {
    "account": "account_id",
    "client": "client_id",
    "disp": "disp_id",
    "trans": "trans_id",
    "loan": "loan_id",
    "card": "card_id",
    "district": "a1",
    "order_": "order_id",
}

VALID_TRANS_TYPES = ("PRIJEM", "VYDAJ", "VYBER")


def relationships_violations(raw: RawTables, relations=RELATIONSHIPS) -> DataFrame:
    """Child key values with no parent row, counted over distinct child rows.

    Child rows are counted per key value before the anti-join, so a key held by
    a large share of rows is one row by the time it is shuffled against the parent.
    """
    parts = []
    for child, col, parent, key in relations:
        # Rows sharing the raw key are identical copies, so one row per key is one
        # row per distinct child row.
        child_key = RAW_KEYS[child]
        counts = (
            raw[child].select(child_key, col).dropDuplicates([child_key])
            .where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
        parents = raw[parent].select(F.col(key).alias("value")).where(F.col("value").isNotNull())
        parts.append(
            counts.join(parents, "value", "left_anti").select(
                F.lit(f"{child}.{col}").alias("child"), F.col("value").cast("long"), "occurrences"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct rows, repeated deliveries and keys held by conflicting rows."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(key).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
    rows, versions = F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.sum("versions"), F.lit(0))
    return per_key.agg(
        rows.cast("long").alias("rows"),
        versions.cast("long").alias("distinct_rows"),
        (rows - versions).cast("long").alias("repeated_rows"),
        F.count_if(F.col(key).isNotNull() & (F.col("versions") > 1)).cast("long").alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def raw_duplicate_profile(raw: RawTables, tables=RAW_TABLES) -> DataFrame:
    """Duplicate profile of every raw table."""
    out = None
    for t in tables:
        p = duplicate_profile(raw[t], t, RAW_KEYS[t])
        out = p if out is None else out.unionByName(p)
    return out


def transaction_rule_breaks(trans: DataFrame, account: DataFrame) -> DataFrame:
    """One row per (transaction, broken ledger rule) over distinct transaction rows.

    Rules: a known, non-NULL account; a non-NULL amount; a real calendar date;
    a type spelled exactly as one of the three codes; no posting before the
    account opened. Transactions that break no rule have no row.
    """
    accounts = account.dropDuplicates(["account_id"]).select(
        "account_id", parse_yymmdd("date").alias("opened_date"), F.lit(True).alias("known")
    )
    # Rows sharing a trans_id are copies, so distinct narrow rows are distinct postings.
    tx = trans.select("trans_id", "account_id", "amount", "type", "date").distinct().select(
        "trans_id", "account_id", "amount", "type", parse_yymmdd("date").alias("trans_date")
    )
    joined = tx.join(accounts, "account_id", "left")
    known = F.coalesce(F.col("known"), F.lit(False))
    rules = [
        ("null_account", F.col("account_id").isNull()),
        ("unknown_account", F.col("account_id").isNotNull() & ~known),
        ("null_amount", F.col("amount").isNull()),
        ("bad_date", F.col("trans_date").isNull()),
        ("bad_type", F.coalesce(~F.col("type").isin(*VALID_TRANS_TYPES), F.lit(True))),
        ("before_opening", F.coalesce(known & (F.col("trans_date") < F.col("opened_date")), F.lit(False))),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return joined.select("trans_id", F.explode(reasons).alias("reason"))
