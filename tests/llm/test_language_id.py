import itertools
import math
import random
from collections import Counter

import pytest

from uptake.llm import language_id as l

SOUNDS = {"aa": "ka lo mi nu ro ta".split(), "bb": "schtz ung ver ein keit ö".split(), "cc": "ção que dos uma pra é".split()}


def speech(lang, seed, words):
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SOUNDS[lang], k=r.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(speech(x, i, 40), x) for x in SOUNDS for i in range(60)] + [(None, "aa"), ("", "bb"), ("123", "cc"), ("no label", None)]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")


def test_held_out_texts_are_told_apart(spark, labelled):
    rows = [(x, speech(x, 1000 + i, r)) for x in SOUNDS for i, r in enumerate([3, 10, 200] * 10)]
    predict = l.predictor(l.fit(labelled))
    found = spark.createDataFrame(rows, "truth string, text string").select("truth", predict("text")["lang"].alias("lang")).collect()
    assert sum(r.truth == r.lang for r in found) >= 0.97 * len(rows)


def test_odd_texts(odd_docs, odd_texts, labelled, no_docs):
    predict = l.predictor(l.fit(labelled))
    for r in odd_docs.select("doc_id", predict("text").alias("p")).collect():
        letters = any(c.isalpha() for c in odd_texts[r.doc_id] or "")
        assert (r.p.lang in SOUNDS) == letters and 0 <= r.p.score <= 1
        assert letters or (r.p.lang, r.p.score) == ("und", 0.0)
    assert no_docs.select(predict("text")).collect() == []


def test_nothing_to_learn_from(odd_docs, no_docs):
    predict = l.predictor(l.fit(no_docs))
    assert {tuple(r[0]) for r in odd_docs.select(predict("text")).collect()} == {("und", 0.0)}


def test_scores_equal_plain_naive_bayes(spark, labelled):
    """Every language's probability, worked out trigram by trigram."""
    letters = l._letters()
    learned = [r for r in labelled.collect() if r.lang]
    counts = {x: Counter(t for r in learned if r.lang == x for t in l._trigrams(r.text, letters).tolist()) for x in SOUNDS}

    def fit(text, lang):
        total = counts[lang].total() + l.SMOOTHING * l.BUCKETS
        seen = sum(math.log((counts[lang][t] + l.SMOOTHING) / total) for t in l._trigrams(text, letters).tolist())
        return seen + math.log(sum(r.lang == lang for r in learned) / len(learned))

    texts = ["ka", "ver ka", "que schtz lo", "pra ein mi ung uma", "xyz", speech("bb", 7, 3) + speech("cc", 7, 3)]
    predict = l.predictor(l.fit(labelled))
    for r in spark.createDataFrame([(t,) for t in texts], "text string").select("text", predict("text").alias("p")).collect():
        fits = {x: fit(r.text, x) for x in SOUNDS}
        best = max(fits, key=fits.get)
        assert r.p.lang == best
        assert math.isclose(r.p.score, 1 / sum(math.exp(f - fits[best]) for f in fits.values()), rel_tol=1e-4)


def test_any_number_of_languages(spark):
    """Made-up languages of one word each, with a frequent one whose texts are all the same."""
    names = ["".join(x) for x in itertools.product("bdfgklmnprst", "aeiou", "bdfgklm")][:400]
    rows = [(i, f"{x} {x}{x}", x) for i, x in enumerate(names)] + [(1000 + i, "zzz zzz", "often") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = l.predictor(l.fit(docs, texts=20))
    assert docs.where(predict("text")["lang"] != docs.lang).count() == 0


def test_texts_are_measured_once(labelled):
    usual = l.usual_fits(labelled, l.fit(labelled))
    assert usual._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r["lang"] for r in usual.collect()} == set(SOUNDS)
