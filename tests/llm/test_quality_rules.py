import math
import random

from plain_words import blank_separated
from uptake.llm import quality_rules as q


def brute(text):
    words = blank_separated(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if blank_separated(x)]
    counts = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))
    return *counts, len(words) < 20 or 100 * len(again) > 30 * len(words)


def test_measures_equal_plain_counts(spark, odd_texts, no_docs):
    r = random.Random(2)
    texts = [t for t in odd_texts if len(t or "") < 10_000]
    texts += ["\n".join(" ".join(r.choices("a* b <c> d|e f", k=r.randint(0, 12))) for _ in range(9)) for _ in range(40)]
    passage = " ".join(map(str, range(9)))
    texts += [f"{passage} x y {passage} z {passage[2:]} " + " ".join(f"w{i}" for i in range(n)) for n in (5, 60, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' lang")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for x in q.apply_rules(docs, labels).collect():
        assert tuple(x)[1:7] == brute(texts[x.doc_id]), texts[x.doc_id]
        assert x.kept == (not x.base_failed)
    assert q.apply_rules(no_docs, labels).collect() == []


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n, p in ((1, 0.3), (40, 0.01), (900, 0.05), (5000, 0.2)) for k in range(0, math.ceil(n * p), max(1, n // 200))]
    df = spark.createDataFrame(cases, "k long, n long, p double")
    for k, n, p, found in df.select("*", q.log_at_most(df.k, df.n, df.p)).collect():
        logs = [math.log(math.comb(n, i)) + i * math.log(p) + (n - i) * math.log(1 - p) for i in range(k + 1)]
        exact = max(logs) + math.log(math.fsum(math.exp(x - max(logs)) for x in logs))
        assert math.isclose(found, exact, rel_tol=1e-8, abs_tol=1e-8)


def test_rules_find_bad_texts_and_spare_good_ones(spark):
    r = random.Random(5)

    def text(good):
        words = ["".join(r.choices("abcdefgh", k=5)) for _ in range(60)]
        return " ".join(w + "*" * (not good or r.random() < 0.02) for w in words)

    rows = [(i, text(i % 4 > 0), "few" if i < 8 else "many", int(i % 4 > 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth int")
    labels = docs.where("doc_id < 2000").selectExpr("doc_id", "truth quality", "1 lang")
    kept = {x.doc_id: x.kept for x in q.apply_rules(docs, labels).collect()}
    assert all(kept[i] for i in range(8))  # too few labels to be sure of anything
    assert not any(kept[i] for i in range(2000, 3000) if i % 4 == 0)
    good = [kept[i] for i in range(2000, 3000) if i % 4]
    assert sum(good) >= 0.95 * len(good)


def test_sets_are_chosen_by_exact_tests_in_order(spark):
    """Strata of several sizes and error rates, against the procedure worked out with whole numbers."""
    r = random.Random(9)
    sizes = {"few": (85, 0.0), "enough": (90, 0.0), "some": (400, 0.02), "lossy": (400, 0.2), "all bad": (0, 0.0)}
    rows = []
    for stratum, (n, lost) in sizes.items():
        share = lambda good: r.choice(q.RULES["symbol_share"]) + 0.001 if not good or r.random() < lost else 0.0
        rows += [(stratum, good, share(good)) for good in [True] * n + [False] * 30]
    others = {rule: "0D" for rule in q.RULES if rule != "symbol_share"}
    holdout = spark.createDataFrame(rows, "stratum string, good boolean, symbol_share double").selectExpr("*", *[f"{v} {k}" for k, v in others.items()])

    def chosen(stratum):
        best = (0, None)
        for k, cutoff in enumerate(q.RULES["symbol_share"]):
            good, bad = ([x > cutoff for s, g, x in rows if s == stratum and g == kind] for kind in (True, False))
            tail = sum(math.comb(len(good), i) * 0.05**i * 0.95 ** (len(good) - i) for i in range(sum(good) + 1))
            if tail > 0.05 / len(sizes):
                break
            best = max(best, (sum(bad) / len(bad) - sum(good) / len(good), k), key=lambda x: x[0])
        return best[1]

    expected = {s: chosen(s) for s in sizes}
    assert expected["few"] is None and expected["enough"] is not None
    assert {x.stratum: x.chosen for x in q.certified_sets(holdout).collect()} == {s: k for s, k in expected.items() if k is not None}
