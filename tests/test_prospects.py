"""Models fitted on the past and used on later accounts, against plain Python. All small tables are made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from uptake.ml import drift, prepare
from uptake.ml.stored import read_model
from uptake.plans import prospects, scoring
from uptake.plans.models import Models
from uptake.sources import sinks
from uptake.sources.raw import RAW_TABLES, RawTables

TREES = 3


def plain_drift(old: list, new: list, numeric: bool) -> tuple:
    """(psi, share missing before, share missing now, drifted) of one feature."""
    if not old or not new:
        return None, None, None, None
    known = sorted(v for v in old if v is not None)
    cuts = [known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)] if known else []

    def bin_of(v):
        if v is None or not numeric:
            return v
        return next((k for k, cut in enumerate(cuts) if cut >= v), len(cuts))

    old_bins, new_bins = [bin_of(v) for v in old], [bin_of(v) for v in new]
    psi = 0
    for b in {*old_bins, *new_bins}:
        t, u = (max(bins.count(b) / len(bins), 0.0001) for bins in (old_bins, new_bins))
        psi += (u - t) * math.log(u / t)
    return psi, old.count(None) / len(old), new.count(None) / len(new), psi > 0.2


@pytest.mark.parametrize("n_old, n_new", [(1, 3), (7, 500), (3000, 40), (0, 5), (5, 0)])
def test_drift_is_that_of_the_plain_version(spark, n_old, n_new):
    r = random.Random(n_old)

    def row(later):
        normal = r.gauss(0.5 * later, 1)
        tied = float(r.choice([0, 0, 0, 1, 2])) if r.random() < 0.8 else None
        return normal, tied, 1.0 if later else None, r.choice(["a", "A", "b ", None]), bool(r.random() < 0.3 + 0.4 * later)

    schema = "normal double, tied double, filled double, code string, flag boolean"
    old, new = [row(0) for _ in range(n_old)], [row(1) for _ in range(n_new)]
    names, numeric = ["normal", "tied", "filled", "code", "flag"], ["normal", "tied", "filled"]
    frames = [spark.createDataFrame(rows, schema) for rows in (old, new)]
    found = {x.feature: x for x in drift.score_drift(*frames, numeric=numeric, features=names).collect()}
    assert sorted(found) == sorted(names)
    for i, name in enumerate(names):
        shorten = (lambda v: v if v is None else round(v, 6)) if name in numeric else (lambda v: v)
        want = plain_drift([shorten(x[i]) for x in old], [shorten(x[i]) for x in new], name in numeric)
        assert tuple(found[name])[1:] == (pytest.approx(want[0]), pytest.approx(want[1]), pytest.approx(want[2]), want[3]), name


def test_cuts_of_many_values_are_exact(spark):
    r = random.Random(1)
    rows = [(r.expovariate(1), float(r.randrange(4)) if i % 3 else None) for i in range(30_000)]
    found = drift.exact_cuts(spark.createDataFrame(rows, "a double, b double"), ["a", "b"])
    for i, name in enumerate("ab"):
        known = sorted(x[i] for x in rows if x[i] is not None)
        assert found[name] == [known[math.ceil(k * len(known) / 10) - 1] for k in range(1, 10)]


@pytest.mark.parametrize("n", [0, 1, 37, 250])
def test_offer_depth_counts_the_top_of_the_list(spark, n):
    r = random.Random(n)
    rows = [(i, int(r.random() < 0.2), r.choice([0.1, 0.25, 0.3, r.random()])) for i in range(n)]
    found = prospects.depth_table(spark.createDataFrame(rows, "account_id long, label int, p_cal double")).collect()
    down, adopters = sorted(rows, key=lambda x: (-x[2], x[0])), sum(x[1] for x in rows)
    assert [x.percent for x in found] == (list(range(1, 101)) if n else [])
    for x in found:
        top = down[: math.ceil(n * x.percent / 100)]
        hits = sum(t[1] for t in top)
        assert (x.offers, x.adopters, x.precision) == (len(top), hits, pytest.approx(hits / len(top)))
        assert x.captured == (pytest.approx(hits / adopters) if adopters else None)
        assert x.lift == (pytest.approx(hits / len(top) / (adopters / n)) if adopters else None)
        assert x.lowest_score == pytest.approx(top[-1][2], abs=0.00005001)


def test_levels_not_learned_count_as_missing(spark):
    codes = spark.createDataFrame([("card_type", "gold", 0.0), ("gender", "F", 0.0)], "feature string, level string, code double")
    mart = spark.createDataFrame([(1, "gold", "F", "M"), (2, "new", "?", None), (3, None, "f", None)], "id int, card_type string, gender string, statement_frequency string")
    found = prepare.with_known_levels(mart, codes).orderBy("id").collect()
    assert [tuple(x) for x in found] == [(1, "gold", "F", None), (2, None, None, None), (3, None, None, None)]


@pytest.fixture(scope="module")
def ranked(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("prospects"))
    return root, prospects.score_prospects(spark, sf001, trees=TREES, warehouse=root).orderBy("rank").collect()


def test_prospects_are_ranked_by_the_stored_model_alone(spark, sf001, ranked, monkeypatch):
    root, rows = ranked
    monkeypatch.setattr(scoring, "fit_run", None)  # nothing may be fitted again
    assert prospects.rescore_prospects(spark, sf001, warehouse=root).orderBy("rank").collect() == rows
    mart = Models.at(spark, sf001).mart_as_of(prospects.TODAY, scoring.HORIZON_DAYS)
    assert sorted(x.account_id for x in rows) == sorted(x.account_id for x in mart.select("account_id").collect())
    exact = {x.account_id: x.p_cal for x in read_model(spark, root, prospects.MODEL).probabilities(mart).collect()}
    assert [x.account_id for x in rows] == sorted(exact, key=lambda i: (-exact[i], i))
    assert [x.rank for x in rows] == list(range(1, len(rows) + 1))
    for x in rows:
        p = exact[x.account_id]
        assert 0 <= p <= 1 and x.score == pytest.approx(p, abs=0.00005001)
        assert x.segment == ("Low" if p <= 0.4 else "Medium" if p <= 0.7 else "High")


def test_a_score_depends_on_the_account_alone(spark, sf001, ranked):
    """Medians and codes come from the stored model, not from the rows that are scored."""
    model = read_model(spark, ranked[0], prospects.MODEL)
    mart = Models.at(spark, sf001).mart_as_of(prospects.TODAY, scoring.HORIZON_DAYS).checkpoint()
    everyone = {x.account_id: x.p_cal for x in model.probabilities(mart).collect()}
    some = model.probabilities(mart.where("client_age > 60 OR client_age IS NULL")).collect()
    assert some and all(everyone[x.account_id] == x.p_cal for x in some)


def test_without_adopters_ids_rank_and_nothing_is_scored(spark, sf001, tmp_path):
    """No loan was granted in the year after the last day of the history."""
    found = prospects.score_prospects(spark, sf001, cutoff="2000-12-31", trees=TREES, warehouse=str(tmp_path)).collect()
    assert found and all(x.score is None and x.segment is None for x in found)
    assert [x.account_id for x in sorted(found, key=lambda x: x.rank)] == sorted(x.account_id for x in found)
    with pytest.raises(FileNotFoundError):
        read_model(spark, str(tmp_path), prospects.MODEL)
    tests = prospects.out_of_time_backtest(spark, sf001, "2000-12-31", "1997-12-31", TREES).collect()
    assert len(tests) == 4 and all(x.accounts > 0 and x.roc_auc is None and x.average_precision is None for x in tests)


def test_backtest_metrics_are_those_of_all_pairs(spark, sf001):
    found = {(x.model, x.test_set): x for x in prospects.out_of_time_backtest(spark, sf001, trees=TREES).collect()}
    sets = prospects._backtest_scores(spark, sf001, prospects.BACKTEST_TRAIN, prospects.BACKTEST_TEST, TREES)
    assert len(found) == 4
    for name, scores in zip(("in_time", "out_of_time"), sets):
        rows = scores.collect()
        for model, p in ((prospects.BASELINE, "p_lr"), (prospects.BOOSTER, "p_cal")):
            yes, no = ([x[p] for x in rows if x.label == y] for y in (1, 0))
            wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in yes for b in no)
            x = found[model, name]
            assert (x.accounts, x.adopters) == (len(rows), len(yes))
            assert x.roc_auc == pytest.approx(wins / (len(yes) * len(no)))
    late = {x.account_id for x in Models.at(spark, sf001).mart_as_of(prospects.BACKTEST_TEST, 365).select("account_id").collect()}
    assert {x.account_id for x in sets[1].collect()} == late


def test_nothing_after_the_test_date_reaches_the_training_rows(spark, sf001):
    raw = RawTables(spark, sf001)
    tables = {name: getattr(raw, name) for name in RAW_TABLES}
    by_then = lambda df: df.where(F.col("date") <= 971231).where(F.col("date") > 930000)  # years 00 to 09 mean 2000 to 2009
    known = tables | {name: by_then(tables[name]) for name in ("trans", "loan")}
    marts = [Models(RawTables.of(t)).mart_as_of(prospects.BACKTEST_TRAIN, 365).collect() for t in (tables, known)]
    assert marts[0] and sorted(marts[0], key=str) == sorted(marts[1], key=str)


def test_a_failed_gate_writes_nothing(spark, sf001, tmp_path, monkeypatch):
    """A few trees are enough to run the whole scoring job; the gate decides alone what is written."""
    monkeypatch.setattr(scoring.gate_metrics, "__defaults__", (1.01,))
    with pytest.raises(scoring.GateFailure, match="gates failed"):
        scoring.train_and_score(spark, sf001, str(tmp_path / "out"), trees=TREES)
    assert not (tmp_path / "out").exists()


def test_a_scoring_run_writes_what_it_returns(spark, sf001, tmp_path, monkeypatch):
    passed = spark.createDataFrame([(0.7, 0.8, True)], "lr_auc_roc double, gbt_auc_roc double, passed boolean")
    monkeypatch.setattr(scoring, "gate_metrics", lambda m: passed)  # so few trees would fail it
    monkeypatch.setattr(scoring, "CALIBRATION_TOLERANCE", 1.0)
    scored = {tuple(x) for x in scoring.train_and_score(spark, sf001, str(tmp_path), trees=TREES).collect()}
    mart = {x.account_id for x in Models.at(spark, sf001).mart_loan_propensity.select("account_id").collect()}
    assert {x[0] for x in scored} == mart and len(scored) == len(mart)
    back = sinks.read_outputs(spark, str(tmp_path))
    assert {tuple(x) for x in back["scored"].collect()} == scored
    record, run = back["metrics"].first(), scoring.fit_run(spark, sf001, TREES)
    rows = run.test_scores().collect()
    for name, p in (("lr_auc_roc", "p_lr"), ("gbt_auc_roc", "p_cal")):
        yes, no = ([x[p] for x in rows if x.label == y] for y in (1, 0))
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in yes for b in no)
        assert record[name] == pytest.approx(wins / (len(yes) * len(no)), abs=0.00005001)
