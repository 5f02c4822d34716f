import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm_texts import prose
from uptake.llm import token_ids as t
from uptake.llm import word_ids
from uptake.llm.word_ids import WordIds

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts whose tokens depend on what stands far away: runs, marks that combine, endings after apostrophes.
BRICKS = [
    ["a"], ["x", "xx"], list("ab"), list("thein"), list("'sretdlmv!"), ["'", "'re", "'s", "!", " ", "l", "ve"], ["é", "e", "́", "̣", "x"],
    ["<|endoftext|>", "<|", "|>", "endoftext", " ", "a"], list("1 2ab"), ["Σ", "Α", "σ", " ", "İ", "ß"], ["한", "ᄒ", "ᅡ", "ᆫ"], ["中", "文", "。", "　"],
    ["\x1c", "a", " ", "\xa0", "\t\n", "᠎", "​"], ["😀", "‍", "👩", "<", "̸"], ["the ", "then", "ing", "tion's "],
]


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def words():
    with open(FILE, encoding="utf-8") as f:
        return WordIds(f.read())


@pytest.mark.parametrize("leaf, window", [(5, 1), (16, 4), (100, 32)])
def test_joined_leaves_are_the_whole_text(words, leaf, window):
    r, tokenizer, tree = random.Random(leaf), Tokenizer.from_file(FILE), t.TreeIds(words, leaf, window)
    texts = ["".join(r.choices(bricks, k=r.choice([2, 7, 30, 150, 400]))) for bricks in BRICKS for _ in range(25)]
    texts += [prose(i, 60) for i in range(20)]
    for text, ids in zip(texts, tree.of_texts(texts)):
        assert ids == ids_of(tokenizer, text), text


def test_words_in_steady_use_are_encoded_once(monkeypatch):
    """Few words are remembered, but "steady" comes in every text; all words are made up."""
    monkeypatch.setattr(word_ids, "REMEMBERED_WORDS", 50)
    with open(FILE, encoding="utf-8") as f:
        words = WordIds(f.read())
    learned, learn = [], words._learn
    monkeypatch.setattr(words, "_learn", lambda new: learned.extend(new) or learn(new))
    tokenizer = Tokenizer.from_file(FILE)
    for i in range(40):
        text = "steady " + " ".join(f"w{i}x{k}" for k in range(20))
        assert words.of_texts([text]) == [ids_of(tokenizer, text)]
        assert len(words.known) + len(words.earlier) < 200
    assert learned.count("steady") == 1


def test_long_texts_are_joined_from_several_tasks(spark, odd_docs, odd_texts):
    tokenizer, words = Tokenizer.from_file(FILE), t.known_words(odd_docs, FILE)
    for spread in (3000, t.SPREAD_CHARACTERS):
        found = t.encoded(odd_docs, words, spread=spread).withColumn("decoded", t.decoder(words)(F.col("ids"))).collect()
        assert sorted(r.doc_id for r in found) == list(range(len(odd_texts)))
        for row in found:
            assert bytes(row.ids) == ids_of(tokenizer, odd_texts[row.doc_id])
            assert row.decoded == tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist(), skip_special_tokens=False)


def test_repeated_and_null_ids_are_encoded_each(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c " * 50), (None, "c " * 50), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(t.encoded(docs, t.known_words(docs, FILE), spread=20).collect()) == 5


def test_no_documents(no_docs):
    assert t.encoded(no_docs, t.known_words(no_docs, FILE)).collect() == []
