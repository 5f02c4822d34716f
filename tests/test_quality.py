"""Data checks, raw profiles, ledger validation and the build against SQL and invariants."""

from __future__ import annotations

import os
import tempfile

import pytest

import model_sql
from support import assert_same_rows, duck_models, duck_over
from uptake.operators import profiling, quality
from uptake.plans import batch, build
from uptake.sources import sinks

SQL_CASES = {
    "not_null_violations": model_sql.NOT_NULL_VIOLATIONS_SQL,
    "unique_violations": model_sql.UNIQUE_VIOLATIONS_SQL,
    "accepted_values_violations": model_sql.ACCEPTED_VALUES_VIOLATIONS_SQL,
    "label_is_binary": model_sql.LABEL_IS_BINARY_SQL,
    "no_bad_loans_in_mart": model_sql.NO_BAD_LOANS_IN_MART_SQL,
    "data_quality_report": model_sql.DATA_QUALITY_REPORT_SQL,
    "relationships_violations": model_sql.RELATIONSHIPS_VIOLATIONS_SQL,
    "raw_duplicate_profile": model_sql.RAW_DUPLICATE_PROFILE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_check_matches_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(batch, name)(spark, data_dir)
    assert_same_rows(got, duck_models(spark, data_dir).sql(SQL_CASES[name]))


def test_report_has_42_checks(spark, odd_dir):
    rows = {(r.check_type, r.model, r.column_name): r for r in batch.data_quality_report(spark, odd_dir).collect()}
    assert len(rows) == 42
    assert rows[("label_is_binary", "mart_loan_propensity", "adopted_credit_product")].passed
    assert rows[("no_bad_loans", "mart_loan_propensity", "account_id")].passed


def test_checks_read_the_largest_table_once(spark, odd_dir, monkeypatch):
    """Of all plans that the report runs, one scans `trans`: only its relation has a column `operation`."""
    plans = []

    def spy(name, run):
        def watched(df, *args):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return run(df, *args)

        monkeypatch.setattr(sinks, name, watched)

    spy("kept", sinks.kept)
    spy("publish_table", sinks.publish_table)
    batch.data_quality_report(spark, odd_dir)
    assert len(plans) == 6
    assert sum(plan.count("operation#") for plan in plans) == 1


def test_counts_taken_while_writing(spark):
    """Made-up rows; an empty model counts as well."""
    rows = [(1, None, None), (None, None, 5), (3, 4, None)]
    models = quality.CheckedModels()
    for name, part in (("mart_loan_propensity", rows), ("stg_orders", [])):
        df = spark.createDataFrame(part, "account_id long, adopted_credit_product int, order_id long")
        assert models.store(name, df.repartition(2), sinks.kept).count() == len(part) == models.rows[name]
    assert models.nulls == {("mart_loan_propensity", "account_id"): 1, ("mart_loan_propensity", "adopted_credit_product"): 2, ("stg_orders", "order_id"): 0}


def test_validate_transactions_matches_sql(spark, odd_dir):
    raw = batch.RawTables(spark, odd_dir)
    got = profiling.transaction_rule_breaks(raw.trans, raw.account)
    assert_same_rows(got, duck_over(odd_dir).sql(model_sql.VALIDATE_TRANSACTIONS_SQL))


def test_build_publishes_whole_tables_and_reruns_identically(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="wh-")
    first = {r.table_name: r.rows for r in build.build_marts(spark, sf0001, wh).collect()}
    assert set(first) == set(build.STORED_MODELS)
    mart1 = sorted(sinks.read_table(spark, wh, "mart_loan_propensity").collect())
    assert [tuple(r) for r in mart1] == sorted(tuple(r) for r in batch.mart_loan_propensity(spark, sf0001).collect())
    again = {r.table_name: r.rows for r in build.build_marts(spark, sf0001, wh).collect()}
    assert again == first
    assert sorted(sinks.read_table(spark, wh, "mart_loan_propensity").collect()) == mart1
    assert sinks.read_table(spark, wh, "data_quality_report").count() == 42


def test_load_raw_tables_keeps_rows_as_delivered(spark, odd_dir):
    wh = tempfile.mkdtemp(prefix="wh-")
    counts = {r.table_name: r.rows for r in build.load_raw_tables(spark, odd_dir, wh).collect()}
    con = duck_over(odd_dir)
    for t, n in counts.items():
        assert n == con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0]
    assert len(counts) == 8


def test_export_funnel_round_trips(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="exp-"), "funnel.csv")
    build.export_funnel(spark, sf0001, path)
    back = build.export_funnel(spark, sf0001, path).collect()
    assert open(path).readline().strip() == "accounts_opened,active_accounts,eligible_accounts,adopted_accounts"
    assert [tuple(r) for r in back] == [tuple(r) for r in batch.mart_funnel(spark, sf0001).collect()]
