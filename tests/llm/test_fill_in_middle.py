import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from uptake.llm import fill_in_middle as f


def plain_version(doc_id, text, percent=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_as_in_the_plain_version_and_come_back(spark, odd_texts):
    r = random.Random(3)
    texts = odd_texts + ["".join(r.choices(["\n", "é", "word ", "😀", "\r\n", "<", "P>", "S"], k=r.choice([3, 40, 4000]))) for _ in range(150)]
    texts += ["\n", "\n" * 5000, "<P>", "a<S>\nb", "no line feed " * 900, "<\nP>\n<", "x" * 1023 + "\n", "x" * 1024 + "\ny", "é" * 2000 + "\n" + "é" * 2000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(5, texts[20], None), (5, texts[20], None), (None, "a\nb\nc\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    for percent, suffix_first in [(100, 50), (40, 10)]:
        found = f.with_middle_last(docs, percent=percent, suffix_first=suffix_first)
        found = found.withColumn("back", f.restored(F.col("moved.output"), F.col("moved.form")))
        found = found.collect()
        assert len(found) == len(rows) and {r.n for r in found} == {"clash", None}
        for row in found:
            assert tuple(row.moved) == plain_version(row.doc_id, row.text, percent, suffix_first)
            assert row.back == (row.text or "")


def test_every_line_end_is_found():
    r = random.Random(4)
    for size in (1, 50, 3000, 20_000):
        text = "".join(r.choices("aé\n😀", weights=[20, 5, 1, 1], k=size))
        lines, ends = f.Lines(np.frombuffer(text.encode(), np.uint8)), [0]
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            ends.append(ends[-1] + len(line))
        assert [lines.end_of(k) for k in range(lines.count + 1)] == ends


def test_no_documents(no_docs):
    assert f.with_middle_last(no_docs).collect() == []
