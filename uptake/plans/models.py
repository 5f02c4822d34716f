"""The model graph: raw tables → staging → intermediate → features → marts.

`Models` wires the layer functions together lazily. Every attribute is a
`DataFrame` whose plan starts at the raw scans, so Catalyst sees each stored
table as one plan and can prune columns and push filters all the way down.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators import features, histories, intermediate, marts, staging
from uptake.sources.raw import RawTables


class Models:
    """Lazily built models over one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> "Models":
        """Models over the raw tables stored as Parquet in `data_dir`."""
        return cls(RawTables(spark, data_dir))

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # staging
    @cached_property
    def stg_accounts(self) -> DataFrame:
        return staging.stg_accounts(self.raw.account)

    @cached_property
    def stg_clients(self) -> DataFrame:
        return staging.stg_clients(self.raw.client)

    @cached_property
    def stg_dispositions(self) -> DataFrame:
        return staging.stg_dispositions(self.raw.disp)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw.trans)

    @cached_property
    def postings(self) -> DataFrame:
        """Staged transactions narrowed to the columns features and the funnel use."""
        return staging.staged_postings(self.raw.trans)

    @cached_property
    def posting_dates(self) -> DataFrame:
        """Account and date of each posting."""
        return staging.posting_dates(self.raw.trans)

    def keep_postings(self, keep: Callable[[DataFrame], DataFrame]) -> None:
        """Store the staged postings with `keep`, so that all models built from them read `trans` once between them."""
        self.postings = keep(self.postings)
        self.posting_dates = self.postings.select("trans_id", "account_id", "trans_date")

    @cached_property
    def stg_loans(self) -> DataFrame:
        return staging.stg_loans(self.raw.loan)

    @cached_property
    def stg_cards(self) -> DataFrame:
        return staging.stg_cards(self.raw.card)

    @cached_property
    def stg_districts(self) -> DataFrame:
        return staging.stg_districts(self.raw.district)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.order_)

    # intermediate
    @cached_property
    def int_account_owner(self) -> DataFrame:
        return intermediate.int_account_owner(
            self.stg_accounts, self.stg_dispositions, self.stg_clients, self.stg_districts
        )

    @cached_property
    def int_account_transactions(self) -> DataFrame:
        return intermediate.int_account_transactions(self.stg_transactions, self.stg_accounts)

    @cached_property
    def int_account_cards(self) -> DataFrame:
        return intermediate.int_account_cards(self.stg_cards, self.stg_dispositions)

    # features
    @cached_property
    def feat_transaction_aggregates(self) -> DataFrame:
        return features.feat_transaction_aggregates(self.postings, self.stg_accounts)

    @cached_property
    def feat_account_demographics(self) -> DataFrame:
        return features.feat_account_demographics(self.int_account_owner)

    @cached_property
    def feat_account_products(self) -> DataFrame:
        return features.feat_account_products(self.stg_accounts, self.int_account_cards, self.stg_orders)

    # marts
    @cached_property
    def mart_loan_propensity(self) -> DataFrame:
        return marts.mart_loan_propensity(
            self.feat_transaction_aggregates,
            self.feat_account_demographics,
            self.feat_account_products,
            self.stg_accounts,
            self.stg_loans,
        )

    @cached_property
    def mart_funnel(self) -> DataFrame:
        return marts.mart_funnel(self.stg_accounts, self.posting_dates, self.stg_loans)

    @cached_property
    def funnel_by_open_cohort(self) -> DataFrame:
        return marts.funnel_by_open_cohort(self.stg_accounts, self.posting_dates, self.stg_loans)

    def transaction_features_as_of(self, cutoff) -> DataFrame:
        return features.transaction_aggregates(self.postings, self.stg_accounts, cutoff=cutoff)

    # histories
    @cached_property
    def overdraft_episodes(self) -> DataFrame:
        return histories.overdraft_episodes(self.postings)

    @cached_property
    def standing_order_payments(self) -> DataFrame:
        return histories.standing_order_payments(self.stg_orders, self.raw.trans)

    def mart_as_of(self, cutoff: str, horizon: int) -> DataFrame:
        """The mart from what was known at `cutoff`: postings, cards issued and orders paid by then."""
        at = F.lit(cutoff).cast("date")
        cards = intermediate.int_account_cards(self.stg_cards.where(F.col("issued_date") <= at), self.stg_dispositions)
        paid = self.standing_order_payments.where(F.col("first_paid") <= at)
        return marts.mart_as_of(
            self.transaction_features_as_of(cutoff),
            self.feat_account_demographics,
            features.feat_account_products(self.stg_accounts, cards, paid),
            self.stg_accounts,
            self.stg_loans,
            cutoff,
            horizon,
        )
