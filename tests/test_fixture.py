"""A hand-computed bank: window edges, NULLs, the century pivot and one fault per check.

All rows are made up for the test. Expected values were worked out by hand from
the model definitions.
"""

from __future__ import annotations

import pytest

from uptake.operators import quality
from uptake.plans.models import Models
from uptake.sources.raw import RAW_SCHEMAS, RawTables


def _raw(spark, rows: dict[str, list[dict]]) -> RawTables:
    frames = {}
    for name, schema in RAW_SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return RawTables.of(frames)


def _acct(i, d, f, date):
    return dict(account_id=i, district_id=d, frequency=f, date=date)


def _tx(i, a, date, t, amount, balance):
    return dict(trans_id=i, account_id=a, date=date, type=t, amount=float(amount), balance=float(balance))


BANK = {
    "account": [
        _acct(1, 1, "monthly", 950131),
        _acct(2, 2, "weekly", 950301),
        _acct(3, 1, "monthly", 960101),
        _acct(4, 99, "monthly", 101),
    ],
    "client": [
        dict(client_id=1, birth_number=706213, district_id=2),
        dict(client_id=2, birth_number=450204, district_id=2),
        dict(client_id=3, birth_number=50101, district_id=1),
        dict(client_id=4, birth_number=805101, district_id=1),
    ],
    "disp": [
        dict(disp_id=1, client_id=1, account_id=1, type="OWNER"),
        dict(disp_id=2, client_id=2, account_id=2, type="OWNER"),
        dict(disp_id=3, client_id=3, account_id=3, type="OWNER"),
        dict(disp_id=4, client_id=4, account_id=1, type="DISPONENT"),
    ],
    "district": [
        dict(a1=1, a2="North", a3="R1", a4="1000", a10="50.5", a11="9000", a13="2.5", a14="100", a16="200"),
        dict(a1=2, a2="South", a3="R2", a4="2000", a10="100.0", a11="12000", a13="?", a14="120", a16="?"),
    ],
    "card": [
        dict(card_id=1, disp_id=1, type="classic", issued="950601 00:00:00"),
        dict(card_id=2, disp_id=1, type="gold", issued="960601 00:00:00"),
        dict(card_id=3, disp_id=4, type="junior", issued="970601 00:00:00"),
    ],
    "order_": [dict(order_id=1, account_id=1, amount=100.0), dict(order_id=2, account_id=1, amount=300.0)],
    "loan": [
        dict(loan_id=1, account_id=1, date=950601, status="A"),
        dict(loan_id=2, account_id=3, date=960201, status="D"),
    ],
    "trans": [
        _tx(1, 1, 950201, "PRIJEM", 1000, 1000),
        _tx(2, 1, 950202, "VYDAJ", 100, 900),
        _tx(3, 1, 950501, "VYBER", 300, 600),
        _tx(4, 1, 950503, "PRIJEM", 500, 1100),
        _tx(5, 1, 950801, "VYDAJ", 100, 1000),
        _tx(6, 2, 950315, "PRIJEM", 50, 50),
        _tx(7, 3, 960101, "PRIJEM", 10, 10),
        _tx(8, 3, 960102, "PRIJEM", 10, 20),
        _tx(9, 3, 960103, "VYDAJ", 5, 15),
    ],
}


@pytest.fixture(scope="module")
def bank(spark):
    return Models(_raw(spark, BANK))


def test_transaction_features_by_hand(bank):
    got = {r.account_id: r for r in bank.feat_transaction_aggregates.collect()}
    a1, a2, a3 = got[1], got[2], got[3]
    assert (a1.total_transaction_count, a2.total_transaction_count, a3.total_transaction_count) == (5, 1, 3)
    assert (a1.account_age_days, a2.account_age_days, a3.account_age_days) == (182, 14, 2)
    assert a1.avg_monthly_transaction_count == pytest.approx(5 / 7)
    assert a2.avg_monthly_transaction_count is None and a3.avg_monthly_transaction_count is None
    assert (a1.avg_transaction_amount, a2.avg_transaction_amount) == (400, 50)
    assert a3.avg_transaction_amount == pytest.approx(25 / 3)
    assert (a1.total_credit_amount, a1.total_debit_amount, a1.credit_debit_ratio) == (1500, 500, 3)
    assert (a2.total_debit_amount, a2.credit_debit_ratio) == (0, None)
    assert a3.credit_debit_ratio == 4
    assert (a1.avg_balance, a2.avg_balance, a3.avg_balance) == (920, 50, 15)
    assert a1.balance_volatility == pytest.approx(192.353841, abs=1e-6)
    assert a2.balance_volatility is None and a3.balance_volatility == pytest.approx(5)
    assert (a1.min_balance_ever, a2.min_balance_ever, a3.min_balance_ever) == (600, 50, 10)
    assert (a1.days_since_last_transaction, a2.days_since_last_transaction, a3.days_since_last_transaction) == (
        155, 294, 0)
    assert a1.transaction_trend == pytest.approx(1.5)
    assert a2.transaction_trend is None and a3.transaction_trend is None


def test_owner_and_products_by_hand(bank):
    owner = {r.account_id: r for r in bank.int_account_owner.collect()}
    assert (owner[1].gender, owner[1].client_age, owner[1].district_avg_salary) == ("F", 28, 9000)
    assert (owner[2].gender, owner[2].client_age) == ("M", 53)
    assert owner[2].district_unemployment_rate is None and owner[2].district_crimes_count is None
    assert (owner[3].gender, owner[3].client_age) == ("M", 93)
    assert str(owner[4].opened_date) == "2000-01-01" and owner[4].client_id is None
    assert owner[4].district_avg_salary is None
    prod = {r.account_id: r for r in bank.feat_account_products.collect()}
    assert (prod[1].card_type, prod[1].standing_order_count, prod[1].avg_standing_order_amount) == ("gold", 2, 200)
    for a in (2, 3, 4):
        assert (prod[a].has_card, prod[a].card_type, prod[a].standing_order_count) == (False, "none", 0)
        assert prod[a].avg_standing_order_amount == 0


def test_mart_and_funnel_by_hand(bank):
    mart = {r.account_id: r.adopted_credit_product for r in bank.mart_loan_propensity.collect()}
    assert mart == {1: 1, 2: 0}
    assert tuple(bank.mart_funnel.collect()[0]) == (4, 2, 1, 1)


def test_every_check_finds_its_seeded_fault(spark):
    faulty = {k: list(v) for k, v in BANK.items()}
    # Made-up faults, one per kind of check.
    faulty["loan"] = faulty["loan"] + [dict(loan_id=3, account_id=2, date=960201, status="c")]
    faulty["disp"] = faulty["disp"] + [dict(disp_id=5, client_id=4, account_id=2, type="owner")]
    faulty["trans"] = faulty["trans"] + [_tx(10, None, 950301, "PRIJEM", 5, 5)]
    faulty["account"] = faulty["account"] + [_acct(5, None, "monthly", 990230)]
    m = Models(_raw(spark, faulty))
    checked = {n: getattr(m, n) for n, _ in quality.NOT_NULL_CHECKS + quality.UNIQUE_CHECKS}
    report = {(r.check_type, r.model, r.column_name): r.failures
              for r in quality.data_quality_report(checked, m.raw.loan).collect()}
    assert report[("accepted_values", "stg_loans", "loan_status")] == 1
    assert report[("accepted_values", "stg_dispositions", "disp_type")] == 1
    assert report[("not_null", "stg_transactions", "account_id")] == 1
    assert report[("not_null", "stg_accounts", "district_id")] == 1
    assert report[("not_null", "stg_accounts", "opened_date")] == 1
    # A mart holding a bad-loan account and a non-binary label must be caught.
    bad_mart = m.mart_loan_propensity.unionByName(
        m.mart_loan_propensity.where("account_id = 1").selectExpr("*").withColumn("account_id", m.mart_loan_propensity.account_id + 2)
    ).withColumn("adopted_credit_product", m.mart_loan_propensity.adopted_credit_product + 0)
    assert quality.no_bad_loans_in_mart(bad_mart, m.raw.loan).count() == 1
    assert quality.label_is_binary(bad_mart.withColumn("adopted_credit_product", bad_mart.adopted_credit_product * 2)).count() == 2
