import re

from pyspark.sql import functions as F

from plain_words import words_of
from uptake.llm import decontamination as d


def brute(text, items):
    words = words_of(text)
    hit, found = set(), set()
    for item, t in items:
        w = words_of(t)
        n = min(13, len(w))
        passages = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in passages:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def marks(docs, bench, **more):
    return {r["doc_id"]: r["marks"] for r in d.with_marks(docs, bench, **more).select("doc_id", "marks").collect()}


def test_marks_equal_brute_force_in_one_and_in_many_blocks(spark, odd_docs, odd_texts):
    long = odd_texts[9].split()
    items = [(1, " ".join(long[100:130])), (10, " ".join(long[120:140])), (2, "Two, WORDS!"), (3, None), (4, "..."), (2, "one"), (5, "não está aqui")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    whole, blocks = marks(odd_docs, bench), marks(odd_docs, bench, block=5)
    for i, text in enumerate(odd_texts):
        assert (whole[i]["n_words"], whole[i]["n_hit"], whole[i]["items"]) == brute(text, items), text
        assert whole[i] == blocks[i]
    assert whole[9]["spans"] == [(100, 140)]


def test_spans_are_cut_and_rule_needs_a_twentieth(spark):
    text = "Keep this, then The Secret Test Question! and keep (that)."
    docs = spark.createDataFrame([(1, text), (2, "the secret test question " + "w " * 77), (3, "the secret test question " + "w " * 76)], "doc_id long, text string")
    bench = spark.createDataFrame([("q", "the secret test question")], "item_id string, text string")
    found = d.with_marks(docs, bench)
    rows = {r[0]: r for r in found.select("doc_id", d.without_spans(F.col("text"), F.col("marks")), d.contaminated(F.col("marks"))).collect()}
    assert re.sub(r"\s+", " ", rows[1][1]) == "Keep this, then ! and keep (that)."
    assert not rows[2][2] and rows[3][2]


def test_empty_tables(spark, no_docs, odd_docs):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert marks(no_docs, bench) == {}
    assert all(m["n_hit"] == 0 and m["items"] == [] for m in marks(odd_docs, bench).values())
