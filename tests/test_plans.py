"""Physical plans: built-in expressions only, and scans that read only the columns a job needs."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from uptake.functions import parse_yymmdd
from uptake.plans import batch, modeling

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = {
    "feat_transaction_aggregates": batch.feat_transaction_aggregates,
    "mart_loan_propensity": batch.mart_loan_propensity,
    "mart_funnel": batch.mart_funnel,
    "data_quality_report": batch.data_quality_report,
    "relationships_violations": batch.relationships_violations,
    "monthly_account_activity": modeling.monthly_account_activity,
    "stratified_split": modeling.stratified_split,
    "feature_matrix": modeling.feature_matrix,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_feature_scan_reads_only_posting_columns(spark, sf0001):
    plan = batch.feat_transaction_aggregates(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    trans_reads = [s for s in schemas if "trans_id" in s or "balance" in s]
    assert trans_reads, plan
    for s in trans_reads:
        assert "k_symbol" not in s and "operation" not in s and "bank" not in s


def test_packed_dates_are_read_by_arithmetic(spark):
    """Every posting has one, and text functions take several times as long."""
    packed = [0, 1, 101, 229, 230, 315, 10229, 681231, 690101, 960229, 970229, 970431, 971301, 970100, 991231, 999999, 1000101, -101, 2**62, None]

    def read(n: int | None) -> dt.date | None:
        try:
            return dt.datetime.strptime(f"{n:06d}", "%y%m%d").date() if n is not None and 0 <= n <= 999_999 else None
        except ValueError:
            return None

    dates = spark.createDataFrame([(n,) for n in packed], "n long").select("n", parse_yymmdd("n").alias("date"))
    assert {r.n: r.date for r in dates.collect()} == {n: read(n) for n in packed}
    assert not re.search("lpad|substr|RLIKE|gettimestamp", _plan(dates), re.IGNORECASE)
