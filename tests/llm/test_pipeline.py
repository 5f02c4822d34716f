import corpus_pipeline as c
from llm_texts import prose


def test_each_stage_removes_its_kind_and_keeps_the_rest(spark, tmp_path):
    """All texts, ids and credentials here are made up for the test."""
    question = prose(500, 20)
    clean = {i: f"Text {prose(i, 120)}" for i in range(20)}
    rows = [(i, t, "xx", "s", len(t)) for i, t in clean.items()]
    rows += [(30, clean[3] + " more", None, "s", 0), (31, clean[3], "xx", None, 0), (3, clean[3], "xx", "s", 0)]
    rows += [(32, None, "xx", "s", None), (33, "", None, "s", 0), (34, "1234 !!", None, "s", 7)]
    rows += [(35, f"{prose(77, 100)} {question}", "xx", "s", 0), (36, f"{prose(78, 60)} password=abcdef123456 {prose(79, 40)}", "xx", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = []
    for _, stage in c.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint()
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[0] == sorted([*range(20), 3, 30, 31, 35, 36])
    assert kept[1] == [*range(20), 35, 36]
    assert kept[2] == kept[3] == [*range(20), 36]
    texts = {r.doc_id: r for r in docs.collect()}
    assert all(texts[i].text == t for i, t in clean.items())
    assert " [secret] " in texts[36].text and "abcdef123456" not in texts[36].text
    assert texts[36].n_chars == len(texts[36].text)

    packed = c.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept[3])


def test_texts_in_no_learned_language_go(spark):
    """The texts are made up for the test."""
    rows = [(i, f"{prose(i, 120)}", "xx") for i in range(40)] + [(50, prose(70, 60), None)]
    rows += [(60, "Сегодня хорошая погода, и мы пойдём гулять в парк вместе с детьми.", None), (61, "今天天气很好我们和孩子们一起去公园散步", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in c.known_language(spark, docs, "").collect()) == [*range(40), 50]


def test_no_documents(spark, no_docs, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = no_docs
    for _, stage in c.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.collect() == []
