import pytest

from llm_texts import prose
from uptake.llm import license_scan as l
from uptake.llm.license_texts import LICENSE_TEXTS


def test_every_wording_is_found_in_place_even_when_changed(spark):
    docs, truth = [], {}
    for i, (name, wording) in enumerate(LICENSE_TEXTS):
        words = wording.split()
        if len(words) > 20:
            words[12:13] = ["really", "very"]
        head = "é " + prose(i, 50) + "\n"
        docs.append((i, head + " ".join(words).upper() + "\n" + prose(i + 100, 30)))
        truth[i] = (name, len(head))
    found = l.find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), LICENSE_TEXTS).collect()
    assert {r.doc_id: (r.license, r.start) for r in found} == truth
    assert len(found) == len(docs) and all(r.coverage >= 0.9 for r in found)
    for r in found:
        assert docs[r.doc_id][1][r.start : r.end] in docs[r.doc_id][1].split("\n")[1]


def test_neighbours_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0": "This program is free software; " + gnu.format("General Public", 2),
        "LGPL-2.1": "This library is free software; " + gnu.format("Lesser General Public", 2.1),
        "AGPL-3.0": "This program is free software: " + gnu.format("Affero General Public", 3),
        "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International License, under which this work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    }
    found = l.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string"), LICENSE_TEXTS).collect()
    assert {(r.doc_id, r.license) for r in found} == {(x, x) for x in texts}


def test_texts_without_notices(spark, odd_docs, no_docs):
    assert l.find_licenses(odd_docs, LICENSE_TEXTS).collect() == []
    assert l.find_licenses(no_docs, LICENSE_TEXTS).collect() == []
    half = " ".join(LICENSE_TEXTS[1][1].split()[20:40])
    assert l.find_licenses(spark.createDataFrame([(1, half)], "doc_id long, text string"), LICENSE_TEXTS).collect() == []
    with pytest.raises(ValueError, match="fewer than 4 words"):
        l.license_index([("X", "too short")])
