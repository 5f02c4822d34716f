"""Overdrawn spells, standing-order payments and the mart at a cut-off, on small banks made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from uptake.operators import reports
from uptake.plans.models import Models
from uptake.sources.raw import RAW_SCHEMAS, RawTables


def bank(spark, **rows: list[dict]) -> Models:
    tables = {
        name: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])], schema)
        for name, schema in RAW_SCHEMAS.items()
    }
    return Models(RawTables.of(tables))


def posting(trans_id, account_id, date, balance=None, **more) -> dict:
    return dict(trans_id=trans_id, account_id=account_id, date=date, balance=balance, type="PRIJEM") | more


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_overdraft_episodes(spark):
    trans = [
        posting(1, 1, 950101, -5.0),
        posting(2, 1, 950101, -9.0),
        posting(3, 1, 950105, -1.0),
        posting(4, 1, 950107, 0.0),  # ends the first episode
        posting(5, 1, 950107, -2.0),  # starts the second on the same day
        posting(6, 1, 950108, None),  # says nothing
        posting(7, 1, 950110, -3.0),
        posting(8, 2, 950120, 7.0),  # never overdrawn, but the bank's latest posting
        posting(9, None, 950130, -7.0),
        posting(10, 2, 951301, -7.0),  # no such month
    ]
    got = bank(spark, trans=trans + trans[:2]).overdraft_episodes.orderBy("account_id", "episode").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, day("1995-01-01"), day("1995-01-07"), 6, 3, -9.0),
        (1, 2, day("1995-01-07"), None, 13, 2, -3.0),
    ]


def test_overdraft_episodes_against_a_walk_through_the_postings(spark, odd_dir):
    m = Models.at(spark, odd_dir)
    rows = m.stg_transactions.select("account_id", "trans_date", "trans_id", "balance").dropna().distinct().collect()
    latest = max(r.trans_date for r in rows)
    want = []
    for account, own in itertools.groupby(sorted(rows), key=lambda r: r.account_id):
        spells = [(under, list(run)) for under, run in itertools.groupby(own, key=lambda r: r.balance < 0)]
        episode = 0
        for k, (under, run) in enumerate(spells):
            if under:
                episode += 1
                end = spells[k + 1][1][0].trans_date if k + 1 < len(spells) else None
                days = ((end or latest) - run[0].trans_date).days
                want.append((account, episode, run[0].trans_date, end, days, len(run), min(r.balance for r in run)))
    assert want and sorted(map(str, map(tuple, m.overdraft_episodes.collect()))) == sorted(map(str, want))


def test_standing_order_payments(spark):
    order = lambda order_id, account_id, to: dict(order_id=order_id, account_id=account_id, bank_to="AB", account_to=to, amount=10.0)
    paid = lambda trans_id, date, amount, **more: posting(trans_id, 1, date, type="VYDAJ", amount=amount, bank="AB", account=7) | more
    trans = [
        paid(1, 950301, 10.0),
        paid(2, 950201, None),
        paid(3, 950401, 5.5),
        paid(4, 950501, 1.0, bank="ab"),
        paid(5, 950501, 1.0, type="VYBER"),
        paid(6, 950230, 1.0),  # no such day
        paid(7, 950501, 1.0, account=None),
    ]
    orders = [order(1, 1, 7), order(2, 1, 7), order(3, 1, 8), order(4, 2, 7)]
    got = bank(spark, order_=orders + orders[:1], trans=trans + trans[:1]).standing_order_payments.orderBy("order_id").collect()
    first, last = day("1995-02-01"), day("1995-04-01")
    assert [tuple(r) for r in got] == [
        (1, 1, 10.0, 3, 15.5, first, last),
        (2, 1, 10.0, 3, 15.5, first, last),
        (3, 1, 10.0, 0, 0.0, None, None),
        (4, 2, 10.0, 0, 0.0, None, None),
    ]


LOANS = [
    dict(loan_id=1, account_id=2, date=971231, status="A"),  # borrowed by the cut-off
    dict(loan_id=2, account_id=3, date=980101, status="A"),
    dict(loan_id=3, account_id=4, date=981231, status="D"),
    dict(loan_id=4, account_id=5, date=990101, status="B"),  # after the horizon
]


def test_mart_as_of_knows_nothing_later(spark):
    accounts = [dict(account_id=a, district_id=1, frequency="MONTHLY", date=950101) for a in range(1, 7)]
    accounts.append(dict(account_id=7, district_id=1, frequency="MONTHLY", date=980101))
    trans = [posting(a, a, 970101, 5.0, amount=5.0) for a in (1, 2, 3, 4, 5, 7)]
    trans.append(posting(11, 1, 970601, type="VYDAJ", amount=4.0, balance=1.0, bank="AB", account=7))
    later = [posting(12, 3, 980101, 9.0, type="VYDAJ", amount=9.0, bank="AB", account=7), posting(13, 6, 980101, 9.0, amount=9.0)]
    tables = dict(
        account=accounts,
        loan=LOANS,
        disp=[dict(disp_id=1, client_id=1, account_id=1, type="OWNER")],
        client=[dict(client_id=1, birth_number=706213, district_id=1)],
        order_=[dict(order_id=a, account_id=a, bank_to="AB", account_to=7, amount=4.0) for a in (1, 3)],
    )
    gold = dict(card_id=2, disp_id=1, type="gold", issued="980101 00:00:00")
    classic = dict(card_id=1, disp_id=1, type="classic", issued="970101 00:00:00")
    before = bank(spark, trans=trans, card=[classic], **tables).mart_as_of("1997-12-31", 365)
    after = bank(spark, trans=trans + later, card=[classic, gold], **tables).mart_as_of("1997-12-31", 365)
    rows = sorted(after.collect())
    assert sorted(before.collect()) == rows
    assert [(r.account_id, r.adopted_credit_product) for r in rows] == [(1, 0), (3, 1), (5, 0)]
    assert [(r.card_type, r.standing_order_count) for r in rows] == [("classic", 1), ("none", 0), ("none", 0)]


def test_segment_lift(spark):
    scored = spark.createDataFrame([(1, "High"), (2, "High"), (3, "Low"), (4, "Low"), (5, "Low")], "account_id long, segment string")
    mart = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0), (5, 0)], "account_id long, adopted_credit_product int")
    opened = [(1, day("1995-01-01")), (2, day("1995-12-31")), (3, day("1995-06-01")), (4, day("1995-06-01")), (5, None)]
    accounts = spark.createDataFrame(opened, "account_id long, opened_date date")
    got = {(r.cohort_year, r.segment): tuple(r)[2:] for r in reports.segment_lift(scored, mart, accounts).collect()}
    assert got == {
        (1995, "High"): (2, 1, 0.5, 0.25, pytest.approx(2.0)),
        (1995, "Low"): (2, 0, 0.0, 0.25, 0.0),
        (None, "Low"): (1, 0, 0.0, 0.0, None),
    }
