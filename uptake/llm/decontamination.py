"""Benchmark decontamination: find test passages inside training documents.

Test items are cut into windows of 13 normalised words. The windows travel to every
task as a hash set; each task slides a window over its documents, compares the words
behind every hash that matches, and marks them. Documents, or only the marked spans,
can then be removed.

Words are runs of ASCII letters, digits and characters beyond ASCII, without regard
to the case of A to Z. An item of fewer than 13 words is one window of its own
length. Null and empty texts have no words, hit nothing and are never contaminated.
Items that repeat an id count once; an item without id marks words but isn't listed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.llm.words import ALPHANUMERIC, Words, windows, word_chunks

WINDOW_WORDS = 13
#: Windows broadcast at once, about 60 MB in a task; longer lists are scanned in blocks of this size.
BLOCK_WINDOWS = 200_000
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: For each document: words, words inside test passages, the items found, and the passages'
#: bounds as numbers of words, the end not included.
MARKS = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<first: long, last: long>>>"
_ARROW_MARKS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ]
)


def item_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the test items: their words, how many, and the items that hold them."""
    words = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(WORD), F.lit(0))
    cut = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1))),
        lambda i: F.slice("words", i, WINDOW_WORDS),
    )
    return (
        benchmark.select(F.col(id_col).cast("string").alias("item"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(cut).alias("window"))
        .groupBy(F.array_join("window", " ").alias("phrase"), F.size("window").alias("n"))
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def phrase_index(rows: list) -> tuple[dict[str, list], dict[int, np.ndarray]]:
    """The items of each phrase, and the sorted hashes of the phrases of each number of words."""
    hashes = {}
    for n in {r["n"] for r in rows}:
        phrases = pa.array([r["phrase"] for r in rows if r["n"] == n])
        hashes[n] = np.unique(np.concatenate([windows(w, n)[0] for w in word_chunks(phrases, ALPHANUMERIC)]))
    return {r["phrase"]: r["items"] for r in rows}, hashes


def _hits(index, words: Words):
    """(first word, number of words, items) of every phrase found; the words themselves are compared."""
    items_of, hashes = index
    for n, known in hashes.items():
        coarse = np.zeros(1 << 20, bool)
        coarse[known >> np.uint64(44)] = True
        h, at = windows(words, n)
        near = np.flatnonzero(coarse[h >> np.uint64(44)])
        found = known[np.minimum(np.searchsorted(known, h[near]), len(known) - 1)] == h[near]
        for i in at[near[found]].tolist():
            if (items := items_of.get(words.phrase(i, n))) is not None:
                yield i, n, items


def _marker(index):
    @F.arrow_udf(MARKS)
    def mark(texts: pa.Array, before: pa.Array) -> pa.Array:
        out, row = [], 0
        known = before.to_pylist()
        for words in word_chunks(texts, ALPHANUMERIC):
            covered = np.zeros(len(words.hash), bool)
            items: dict[int, set] = {}
            for i, size, found in _hits(index.value, words):
                covered[i : i + size] = True
                items.setdefault(int(np.searchsorted(words.first, i, side="right")) - 1, set()).update(found)
            for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                old = known[row + k]
                if k not in items and not (old and old["items"]) and not (old and old["spans"]):
                    out.append({"n_words": b - a, "n_hit": 0, "items": [], "spans": []})
                    continue
                hit = covered[a:b]
                for s in (old or {}).get("spans") or ():
                    hit[s["first"] : s["last"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
                out.append(
                    {
                        "n_words": b - a,
                        "n_hit": int(hit.sum()),
                        "items": sorted(items.get(k, set()).union((old or {}).get("items") or ())),
                        "spans": [{"first": int(x), "last": int(y)} for x, y in zip(edges[::2], edges[1::2])],
                    }
                )
            row += len(words.first) - 1
        return pa.array(out, _ARROW_MARKS)

    return mark


def with_marks(
    docs: DataFrame, benchmark: DataFrame, name: str = "marks", text_col: str = "text", block: int = BLOCK_WINDOWS
) -> DataFrame:
    """Add the struct column `name` (see `MARKS`) to `docs`; a column of that name is replaced.

    The benchmark's windows are counted first. Up to `block` of them are broadcast in
    one go; a longer list is scanned block by block, each pass adding to the marks.
    """
    found = stored(item_windows(benchmark))
    blocks = max(1, math.ceil(found.count() / block))
    context = docs.sparkSession.sparkContext
    docs = docs.withColumn(name, F.lit(None).cast(MARKS))
    for k in range(blocks):
        part = found if blocks == 1 else found.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == k)
        mark = _marker(context.broadcast(phrase_index(part.collect())))
        docs = docs.withColumn(name, mark(F.col(text_col), F.col(name)))
        docs = docs if k == blocks - 1 else stored(docs)
    return docs


def contaminated(marks: Column) -> Column:
    """True where at least a twentieth of a document's words are inside test passages."""
    return (marks["n_hit"] > 0) & (20 * marks["n_hit"] >= marks["n_words"])


def without_spans(text: Column, marks: Column) -> Column:
    """The text without its marked words; what lies between the words of a passage goes too."""
    words = F.regexp_extract_all(text, F.lit(ANY_CASE_WORD), F.lit(0))

    def inside(i: Column) -> Column:
        return F.exists(marks["spans"], lambda s: (i >= s["first"]) & (i < s["last"]))

    def kept(gap: Column, word: Column) -> Column:
        return F.struct(gap.alias("gap"), F.coalesce(word, F.lit("")).alias("word"))

    # Gap i stands before word i; after the last word comes one more gap.
    pieces = F.transform(
        F.zip_with(F.split(text, ANY_CASE_WORD, -1), words, kept),
        lambda x, i: F.concat(
            F.when(inside(i) & inside(i - 1), "").otherwise(x["gap"]), F.when(inside(i), "").otherwise(x["word"])
        ),
    )
    return F.when(F.size(marks["spans"]) == 0, text).otherwise(F.array_join(pieces, ""))
