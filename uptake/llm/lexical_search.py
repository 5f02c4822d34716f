"""Ranked word search: the best documents for each of many queries, without scoring them all.

A document's score for a query sums, over the query's words, the word's weight times a
share that rises with its occurrences and falls with the document's length. Rare words
weigh more. All but the weights' logarithm is integer arithmetic, so scores are the same
in any order and on any machine.

Each document's impacts (what a word would add to a score) are folded into a sketch: words
hash to places, and a place keeps the greatest of its impacts. What a query's words read
there adds up to a bound that no score exceeds; one matrix product gives the bounds of a
block of documents for all queries. Documents are then scored in the order of their bounds
until no bound reaches the lowest score that still ranks.

Words are runs of ASCII letters, digits and characters beyond ASCII, without regard to the
case of A to Z; they are compared by 64-bit hashes. Null and empty texts have no words and
are never found, nor is anything found for such a query. Equal scores rank by document id,
nulls last; repeated documents rank each on their own. Queries that repeat an id are one
query with the words of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.llm.words import ALPHANUMERIC, word_chunks

BEST = 10
PLACES = 1024
#: Query texts searched for at once, in bytes; a longer list is searched block by block.
BLOCK_BYTES = 1 << 20
#: Documents whose bounds are held at once.
BLOCK_DOCUMENTS = 1000
#: Of 100 parts of a document's length norm, those that depend on its length.
LENGTH_PART = 90

_FOUND = pa.struct([("n", pa.int64()), ("words", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


class Queries:
    """The distinct words of some queries: `hashes` of all, and the words of query i in `words[first[i]:first[i + 1]]`."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = list(dict.fromkeys(ids))
        number = {x: i for i, x in enumerate(self.ids)}
        pairs, row = [np.zeros((0, 2), np.uint64)], 0
        for words in word_chunks(pa.array(texts, pa.string()), ALPHANUMERIC):
            own = np.array([number[x] for x in ids[row : row + len(words.first) - 1]], np.uint64)
            pairs.append(np.stack([own[words.text_of_word()], words.hash], axis=1))
            row += len(words.first) - 1
        pairs = np.unique(np.concatenate(pairs), axis=0)
        self.hashes, self.words = np.unique(pairs[:, 1], return_inverse=True)
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(self.ids) + 1, dtype=np.uint64))


def _finder(queries: Broadcast):
    @F.arrow_udf("struct<n: long, words: array<int>, times: array<int>>")
    def find(texts: pa.Array) -> pa.Array:
        """The number of words of each text, and how often it has which of the queries' words."""
        known = queries.value.hashes
        sizes, ends, found, times = [], [np.zeros(1, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for words in word_chunks(texts, ALPHANUMERIC):
            at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
            hits = np.flatnonzero(known[at] == words.hash)
            keys, counts = np.unique(words.text_of_word()[hits] * len(known) + at[hits], return_counts=True)
            sizes.append(np.diff(words.first))
            ends.append(ends[-1][-1] + np.searchsorted(keys, np.arange(1, len(words.first)) * len(known)))
            found.append((keys % len(known)).astype(np.int32))
            times.append(counts.astype(np.int32))
        ends = pa.array(np.concatenate(ends).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (found, times)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])), *lists], fields=list(_FOUND))

    return find


class _Ranking:
    """Ranks documents for all queries, block by block, and remembers the best scores so far."""

    def __init__(self, queries: Queries, weights: np.ndarray, documents: int, words: int, best: int):
        self.queries, self.weights, self.documents, self.all_words, self.best = queries, weights, documents, words, best
        self.place = (queries.hashes % np.uint64(PLACES)).astype(np.int64)
        query = np.repeat(np.arange(len(queries.ids)), np.diff(queries.first))
        self.lookup = np.zeros((PLACES, len(queries.ids)))
        np.add.at(self.lookup, (self.place[queries.words], query), 1)
        self.top = np.zeros((len(queries.ids), best), np.int64)

    def add(self, sizes: np.ndarray, ends: np.ndarray, words: np.ndarray, times: np.ndarray, order: np.ndarray):
        """(query, document, score) of those that may rank, from the words found in each document; ties rank by `order`."""
        row = np.repeat(np.arange(len(sizes)), np.diff(ends))
        norm = 100 - LENGTH_PART + LENGTH_PART * sizes * self.documents // self.all_words
        times = times.astype(np.int64)
        impact = self.weights[words] * (1_000_000_000 * times // (1000 * times + 8 * norm[row]))
        sketch = np.zeros((len(sizes), PLACES))
        np.maximum.at(sketch, (row, self.place[words]), impact)
        bounds = sketch @ self.lookup
        keys = row * len(self.weights) + words
        scored = [np.zeros((3, 0), np.int64)]
        most = self.best
        while True:
            doc, query = np.nonzero(bounds >= np.maximum(self.top[:, -1], 1))
            if not len(doc):
                break
            down = np.lexsort((-bounds[doc, query], query))
            doc, query = doc[down], query[down]
            next_ones = self._place_among_equals(query) < most
            doc, query = doc[next_ones], query[next_ones]
            bounds[doc, query] = 0
            score = self._scores(doc, query, keys, impact)
            scored.append(np.stack([query, doc, score]))
            self._remember(query, score)
            most *= 2
        query, doc, score = np.concatenate(scored, axis=1)
        ranks = np.flatnonzero(score >= np.maximum(self.top[query, -1], 1))
        ranks = ranks[np.lexsort((order[doc[ranks]], -score[ranks], query[ranks]))]
        ranks = ranks[self._place_among_equals(query[ranks]) < self.best]
        return query[ranks], doc[ranks], score[ranks]

    def _scores(self, doc: np.ndarray, query: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        first, number = self.queries.first[query], np.diff(self.queries.first)[query]
        pair = np.repeat(np.arange(len(doc)), number)
        word = self.queries.words[np.arange(len(pair)) - np.repeat(np.cumsum(number) - number - first, number)]
        wanted = doc[pair] * len(self.weights) + word
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        scores = np.zeros(len(doc), np.int64)
        np.add.at(scores, pair, np.where(keys[at] == wanted, impact[at], 0))
        return scores

    def _remember(self, query: np.ndarray, score: np.ndarray) -> None:
        query = np.concatenate([np.repeat(np.arange(len(self.top)), self.best), query])
        score = np.concatenate([self.top.ravel(), score])
        down = np.lexsort((-score, query))
        self.top = score[down][self._place_among_equals(query[down]) < self.best].reshape(self.top.shape)

    @staticmethod
    def _place_among_equals(values: np.ndarray) -> np.ndarray:
        """For sorted values, how many equal ones come before each."""
        return np.arange(len(values)) - np.searchsorted(values, values)


def _ranker(queries: Broadcast, weights: np.ndarray, documents: int, words: int, best: int, schema: pa.Schema):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = _Ranking(queries.value, weights, documents, words, best)
        ids = pa.array(queries.value.ids, schema.field(0).type)
        for batch in batches:
            for i in range(0, len(batch), BLOCK_DOCUMENTS):
                part = batch.slice(i, BLOCK_DOCUMENTS)
                order = np.empty(len(part), np.int64)
                order[pc.sort_indices(part["id"]).to_numpy()] = np.arange(len(part))
                found, times = part["words"], part["times"]
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(found).to_numpy())])
                query, doc, score = ranking.add(part["n"].to_numpy(), ends, found.flatten().to_numpy(), times.flatten().to_numpy(), order)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(query)), part["id"].take(pa.array(doc)), pa.array(score)], schema=schema)

    return rank


def search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text",
    best: int = BEST, block: int = BLOCK_BYTES,
) -> DataFrame:
    """(`query_id`, rank, `id_col`, score) of the `best` documents for each query; fewer where fewer have a word of it."""
    queries = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text"))
    blocks = max(1, math.ceil((queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block))
    found = [_search_block(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), queries, best, k, blocks) for k in range(blocks)]
    ranks = found[0]
    for more in found[1:]:
        ranks = ranks.union(more)
    down = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranks = ranks.withColumn("rank", F.row_number().over(down)).where(F.col("rank") <= best)
    return ranks.select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def _search_block(docs: DataFrame, queries: DataFrame, best: int, k: int, blocks: int) -> DataFrame:
    """Candidates (query, id, score) for the queries of block `k`: the best ones of each task, at least."""
    spark = docs.sparkSession
    rows = queries.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == k).collect()
    wanted = Queries([r["query"] for r in rows], [r["text"] for r in rows])
    kinds = [queries.schema["query"].dataType, docs.schema["id"].dataType]
    schema = f"query {kinds[0].simpleString()}, id {kinds[1].simpleString()}, score long"
    if not len(wanted.hashes):
        return spark.createDataFrame([], schema)
    shared = spark.sparkContext.broadcast(wanted)
    found = stored(docs.select("id", _finder(shared)("text").alias("found")).select("id", "found.*").where("n > 0"))
    documents, words = found.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return spark.createDataFrame([], schema)
    holders = np.zeros(len(wanted.hashes), np.int64)
    for word, n in found.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[word] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    arrow = pa.schema([("query", _arrow(queries, "query")), ("id", _arrow(docs, "id")), ("score", pa.int64())])
    return found.where(F.size("words") > 0).mapInArrow(_ranker(shared, weights, documents, words, best, arrow), schema)


def _arrow(df: DataFrame, name: str) -> pa.DataType:
    return df.select(name).limit(0).toArrow().schema.field(0).type
