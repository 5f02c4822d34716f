"""Batch jobs over a folder of raw tables: each takes `(spark, data_dir)` and returns a DataFrame.

These are the entry points a scheduler calls. They build the model graph over
the Parquet extracts in `data_dir` and return the requested model lazily; the
caller decides whether to write, show or count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uptake.operators import profiling, quality
from uptake.plans import build
from uptake.plans.models import Models
from uptake.sources import sinks
from uptake.sources.raw import RawTables


def stg_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged accounts."""
    return Models.at(spark, data_dir).stg_accounts


def stg_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged clients with decoded gender and age."""
    return Models.at(spark, data_dir).stg_clients


def stg_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged dispositions."""
    return Models.at(spark, data_dir).stg_dispositions


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged transactions, one row per posting id."""
    return Models.at(spark, data_dir).stg_transactions


def stg_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged loans."""
    return Models.at(spark, data_dir).stg_loans


def stg_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payment cards."""
    return Models.at(spark, data_dir).stg_cards


def stg_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged district facts."""
    return Models.at(spark, data_dir).stg_districts


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged standing orders."""
    return Models.at(spark, data_dir).stg_orders


def int_account_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with owner and district facts."""
    return Models.at(spark, data_dir).int_account_owner


def int_account_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with the account's opening date."""
    return Models.at(spark, data_dir).int_account_transactions


def int_account_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest owner card per account."""
    return Models.at(spark, data_dir).int_account_cards


def feat_transaction_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve behavioural features per account."""
    return Models.at(spark, data_dir).feat_transaction_aggregates


def feat_account_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner and district features per account."""
    return Models.at(spark, data_dir).feat_account_demographics


def feat_account_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and standing-order features per account."""
    return Models.at(spark, data_dir).feat_account_products


def mart_loan_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready propensity mart."""
    return Models.at(spark, data_dir).mart_loan_propensity


def mart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row adoption funnel."""
    return Models.at(spark, data_dir).mart_funnel


def funnel_by_open_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts per account-opening year."""
    return Models.at(spark, data_dir).funnel_by_open_cohort


# Default cut-off for point-in-time features: the end of the last full year
# before the loans in the history start to be repaid in bulk.
DEFAULT_AS_OF = "1997-12-31"


def transaction_features_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """Behavioural features from postings up to `cutoff` only, stamped with `as_of`."""
    from pyspark.sql import functions as F

    feats = Models.at(spark, data_dir).transaction_features_as_of(cutoff)
    return feats.select(F.lit(cutoff).cast("date").alias("as_of"), *feats.columns)


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell an account spent overdrawn, to see who needs an overdraft."""
    return Models.at(spark, data_dir).overdraft_episodes


def standing_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing orders with the payments made under them; those never paid included."""
    return Models.at(spark, data_dir).standing_order_payments


# --- data checks and profiles ---------------------------------------------------------


def _checked_models(m: Models) -> dict[str, DataFrame]:
    names = {model for model, _ in quality.NOT_NULL_CHECKS} | {model for model, _ in quality.UNIQUE_CHECKS}
    names |= {model for model, _, _ in quality.ACCEPTED_VALUES_CHECKS}
    return {n: getattr(m, n) for n in names}


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for the 24 declared not-null checks."""
    return quality.not_null_violations(_checked_models(Models.at(spark, data_dir)))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in the 14 columns declared unique."""
    return quality.unique_violations(_checked_models(Models.at(spark, data_dir)))


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan statuses and disposition types outside their code lists."""
    return quality.accepted_values_violations(_checked_models(Models.at(spark, data_dir)))


def label_is_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows whose label is missing or not 0/1."""
    return quality.label_is_binary(Models.at(spark, data_dir).mart_loan_propensity)


def no_bad_loans_in_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart accounts holding a B or D loan in the raw loan table."""
    m = Models.at(spark, data_dir)
    return quality.no_bad_loans_in_mart(m.mart_loan_propensity, m.raw.loan)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 42-check suite's failures and verdicts as a table, and return it."""
    m, warehouse = Models.at(spark, data_dir), build.default_warehouse(spark)
    checked = build.checked_models(m, lambda _, df: sinks.kept(df))
    sinks.publish_table(quality.data_quality_report(checked, m.raw.loan), warehouse, "data_quality_report")
    return sinks.read_table(spark, warehouse, "data_quality_report")


def relationships_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values in the raw tables without a parent row."""
    return profiling.relationships_violations(RawTables(spark, data_dir))


def raw_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, repeats and conflicting keys per raw table."""
    return profiling.raw_duplicate_profile(RawTables(spark, data_dir))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish transactions breaking ledger rules to the quarantine table and return them."""
    warehouse = build.default_warehouse(spark)
    build.quarantine_transactions(spark, data_dir, warehouse)
    return sinks.read_table(spark, warehouse, "transaction_quarantine")


# --- stored tables and exports --------------------------------------------------------


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the eight raw extracts in the warehouse and report their row counts."""
    return build.load_raw_tables(spark, data_dir)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly build of the feature tables and marts, followed by the data checks."""
    return build.build_marts(spark, data_dir)


def export_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the funnel mart as a header CSV file in the warehouse's export folder."""
    path = f"{build.default_warehouse(spark)}/exports/mart_funnel.csv"
    return build.export_funnel(spark, data_dir, path)
