import random
import re
import string
import time

from pyspark.sql import functions as F

from llm_texts import prose
from uptake.llm import secret_scan as s

ASSIGN = re.compile(r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def brute(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{s.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


# All credentials here are made up for the test.
MADE_UP = [
    "password=abc123 PassWord : 'x.y-z/1' secret==abcdef token=token:abcdefgh api_key= short",
    "😀 é password=0123456789abcdef0123456789 AKIA" + "Q" * 16 + " AKIASHORT AKIAAKIA" + "7" * 11,
    "f" * 23 + " " + "0f" * 12 + "g" + "a" * 24,
    "token\n=abcdefg token=\nabcdefg apikey:'longenough' and apı_key=notascii",
]


def test_known_forms_equal_python_matches(spark, odd_texts, odd_docs, no_docs):
    r = random.Random(1)
    texts = odd_texts + MADE_UP
    texts += ["".join(r.choices(["token", "Secret", "=", ":", " ", '"', "'", "abcdef0", "AKIA", "Z9", "é", "\n"], k=60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for x in docs.select("doc_id", s.listed(s.base_spans(F.col("text")))).collect():
        assert (x[1] or "") == brute(texts[x[0]]), texts[x[0]]
    assert s.with_secrets(no_docs).collect() == []
    assert s.with_secrets(odd_docs).columns == [*odd_docs.columns, "secrets"]


def test_random_strings_are_told_from_names(spark):
    r = random.Random(9)
    key = lambda: "".join(r.choices(string.ascii_letters + string.digits, k=32))
    name = lambda: "".join(prose(r.random(), 9).title().split()).encode("ascii", "ignore").decode()[:40].ljust(20, "a")
    samples = spark.createDataFrame([(f(), f is key) for f in [key, name] * 400], "run string, secret boolean")
    docs = spark.createDataFrame([(i, f"see {key() if i % 2 else name()} there") for i in range(200)], "doc_id long, text string")
    found = {x.doc_id: x.secrets["spans"] for x in s.with_secrets(docs, samples).collect()}
    assert sum(bool(found[i]) for i in range(1, 200, 2)) >= 97
    assert sum(bool(found[i]) for i in range(0, 200, 2)) <= 1
    assert found[1] == [(4, 36, 3)]


def test_redaction_keeps_the_rest(spark):
    text = "é token=abcdef0123456789abcdef01 end"
    docs = s.with_secrets(spark.createDataFrame([(1, text), (2, "plain"), (3, None)], "doc_id long, text string"))
    assert [r[0] for r in docs.orderBy("doc_id").select(s.redacted(F.col("text"), F.col("secrets.spans"))).collect()] == ["é [secret] end", "plain", None]


def test_long_lists_of_numbers_take_linear_time(spark):
    """A made-up list of 40,000 checksums, then a text of overlapping forms: all are found, and all are replaced."""
    r = random.Random(3)
    lists = ["é\n".join(f"{r.getrandbits(96):024x}" for _ in range(40_000)), " é ".join(f"token={i:06}{'af' * 12} x{i}" for i in range(700)) + " end"]
    docs = spark.createDataFrame(list(enumerate(lists)), "doc_id long, text string")
    start = time.perf_counter()
    found = s.with_secrets(docs).select("doc_id", s.listed(F.col("secrets.base")), s.redacted(F.col("text"), F.col("secrets.spans"))).collect()
    assert time.perf_counter() - start < 30
    for doc_id, base, text in found:
        assert base == brute(lists[doc_id])
        assert text == re.sub("token=[0-9a-f]+|[0-9a-f]{24}", "[secret]", lists[doc_id])
