"""Models against SQL over the tables they read, on regular tables and on odd ones.

The odd copy carries NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

import model_sql as sql
from support import assert_same_rows, duck_models
from uptake.plans import batch, modeling
from uptake.plans.models import Models

CASES = {
    "feat_transaction_aggregates": sql.FEAT_TRANSACTION_AGGREGATES_SQL,
    "mart_loan_propensity": sql.MART_LOAN_PROPENSITY_SQL,
    "mart_funnel": sql.MART_FUNNEL_SQL,
    "funnel_by_open_cohort": sql.FUNNEL_BY_OPEN_COHORT_SQL,
    "transaction_features_as_of": sql.TRANSACTION_FEATURES_AS_OF_QUERY_SQL,
    "adoption_by_district": sql.ADOPTION_BY_DISTRICT_SQL,
    "monthly_account_activity": sql.MONTHLY_ACCOUNT_ACTIVITY_SQL,
    "funnel_conversion": sql.FUNNEL_CONVERSION_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(batch, name, None) or getattr(modeling, name)
    assert_same_rows(job(spark, data_dir), duck_models(spark, data_dir).sql(CASES[name]))


def test_funnel_by_cohort_sums_to_funnel(spark, sf001):
    m = Models.at(spark, sf001)
    total = m.mart_funnel.collect()[0]
    by = m.funnel_by_open_cohort.groupBy().sum().collect()[0]
    assert [by[f"sum({c})"] for c in total.asDict()] == list(total)


def test_as_of_late_cutoff_equals_full_history(spark, sf001):
    from pyspark.sql import functions as F

    m = Models.at(spark, sf001)
    full = m.feat_transaction_aggregates
    # Postings with an unreadable date drop out of a cut-off view, so compare
    # only accounts without such postings.
    undated = m.stg_transactions.where(F.col("trans_date").isNull()).select("account_id").distinct()
    late = m.transaction_features_as_of("2100-01-01")
    skip = {r.account_id for r in undated.collect()}
    a = sorted(r for r in full.collect() if r.account_id not in skip)
    b = sorted(tuple(r) for r in late.collect() if r.account_id not in skip)
    assert [tuple(r) for r in a] == b
