"""Language identification: naive Bayes over hashed character trigrams.

Spark adds up counts of trigrams per language over labelled texts. They are turned into
log-probabilities and broadcast as one sparse matrix, whatever the number of languages. A
text's few distinct trigrams select its rows of that matrix, and their weighted sum ranks
the languages; of languages that fit equally well, the first by name is taken.

Letters count without regard to case; everything else separates words. A null text, or
one without any letter, is `und` with score 0, and so is every text where nothing was
learned. Of the labelled rows, those without a language or letters teach nothing; repeated
rows count each time, if their text is drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.storage import stored

#: Trigrams are counted by a 16-bit hash.
BUCKETS = 1 << 16
#: About so many texts of each language are learned from, drawn by a hash of the text and its id.
TEXTS_PER_LANGUAGE = 5_000
SMOOTHING = 0.1
#: Trigrams that a task holds before it adds them up.
TRIGRAMS_HELD = 1 << 20
#: The last letter that Unicode has assigned comes before this code point.
CODE_POINTS = 0x32400

PREDICTION = "struct<lang: string, score: double>"
MEASURED = "struct<lang: string, score: double, fit: double>"


def _letters() -> np.ndarray:
    """For each code point its letter in lower case, or a blank."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in map(chr, range(CODE_POINTS))], np.uint32)


def _trigrams(text: str | None, letters: np.ndarray) -> np.ndarray:
    """Hashes of the text's trigrams that have a letter in the middle."""
    points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), np.uint32)
    x = letters[np.minimum(points, CODE_POINTS - 1)]
    mixed = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1]) * np.uint32(0x85EBCA77) + x[2:]
    return ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(16))[x[1:-1] != 32]


def _tallied(held: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for lang, trigrams in held.items():
        bucket, n = np.unique(np.concatenate(trigrams), return_counts=True)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "bucket": bucket.astype(np.int32), "n": n})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, held, size = _letters(), {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            trigrams = _trigrams(text.as_py(), letters)
            held.setdefault(lang, []).append(trigrams)
            size += len(trigrams)
            if size >= TRIGRAMS_HELD:
                yield from _tallied(held)
                held, size = {}, 0
    yield from _tallied(held)


class Model(NamedTuple):
    """What is known of each language, and the trigrams seen in any, by bucket.

    The entries of bucket b are those from first[b] to first[b + 1]. Each says by how much one
    such trigram makes a language likelier than a trigram never seen in it.
    """

    langs: list[str]
    prior: np.ndarray
    unseen: np.ndarray
    first: np.ndarray
    lang: np.ndarray
    gain: np.ndarray

    def fits(self, trigrams: np.ndarray) -> np.ndarray:
        """The text's log-probability in each language, without the prior."""
        counts = np.bincount(trigrams, minlength=BUCKETS)
        rows = np.flatnonzero(counts)
        size = self.first[rows + 1] - self.first[rows]
        at = np.repeat(self.first[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())
        gains = np.repeat(counts[rows], size) * self.gain[at]
        return len(trigrams) * self.unseen + np.bincount(self.lang[at], gains, len(self.langs))


def fit(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", texts: int = TEXTS_PER_LANGUAGE
) -> Broadcast:
    """Learn a `Model` from `labelled`; its size grows with the trigrams that were seen in each language."""
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where("lang is not null")
    number = stored(rows.groupBy("lang").agg(F.count("*").alias("texts")))
    drawn = F.pmod(F.xxhash64("text", "id"), F.lit(1 << 20)) * F.col("texts") < texts * (1 << 20)
    counts = rows.where("text is not null").join(number, "lang").where(drawn).select("lang", "text").mapInArrow(_count, "lang string, bucket int, n long")
    found = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    texts_of = dict(zip(*(c.to_pylist() for c in number.toArrow().columns)))

    langs = sorted(found["lang"].unique().to_pylist())
    lang = pc.index_in(found["lang"], pa.array(langs, pa.string())).to_numpy()
    bucket, n = found["bucket"].to_numpy(), found["n"].to_numpy()
    order = np.lexsort((lang, bucket))
    total = np.bincount(lang, n, len(langs)) + SMOOTHING * BUCKETS
    model = Model(
        langs,
        np.log(np.array([texts_of[x] for x in langs], float) / max(1, sum(texts_of.values()))),
        np.log(SMOOTHING / total),
        np.searchsorted(bucket[order], np.arange(BUCKETS + 1)),
        lang[order],
        np.log1p(n[order] / SMOOTHING).astype(np.float32),
    )
    return labelled.sparkSession.sparkContext.broadcast(model)


def _predictions(batches: Iterator[pa.Array], model: Broadcast) -> Iterator[pa.StructArray]:
    known, letters = model.value, _letters()
    for texts in batches:
        best, score, fit = [], [], []
        for text in texts:
            trigrams = _trigrams(text.as_py(), letters)
            if not len(trigrams) or not known.langs:
                best.append("und")
                score.append(0.0)
                fit.append(None)
                continue
            alone = known.fits(trigrams)
            fits = known.prior + alone
            k = int(fits.argmax())
            best.append(known.langs[k])
            score.append(float(1 / np.exp(fits - fits[k]).sum()))
            fit.append(float(alone[k] / len(trigrams)))
        columns = [pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(fit, pa.float64())]
        yield pa.StructArray.from_arrays(columns, ["lang", "score", "fit"])


def measurer(model: Broadcast):
    """A column function from text to `MEASURED`: the prediction, and the text's log-probability per trigram in that language.

    The score only compares the languages learned; a text of another one, or of none, is told by its low `fit`.
    """

    @F.arrow_udf(MEASURED)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _predictions(batches, model)

    # A filter on the result would otherwise measure each text a second time, in a Python worker of its own.
    return measure.asNondeterministic()


def usual_fits(labelled: DataFrame, model: Broadcast, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, usual): the median `fit` of the texts that are labelled with a language and recognised as such."""
    found = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), measurer(model)(text_col).alias("p"))
    return found.where("p.lang = lang").groupBy("lang").agg(F.percentile_approx("p.fit", 0.5).alias("usual"))


def least_fits(labelled: DataFrame, model: Broadcast, text_col: str = "text", lang_col: str = "lang") -> dict[str, float]:
    """For each language the least `fit` of its texts: halfway from the median of those labelled with it to a trigram never seen."""
    rows = usual_fits(labelled, model, text_col, lang_col).collect()
    unseen = dict(zip(model.value.langs, model.value.unseen.tolist()))
    return {r["lang"]: (r["usual"] + unseen[r["lang"]]) / 2 for r in rows}


def predictor(model: Broadcast):
    """A column function from text to `PREDICTION`; the score is the language's posterior probability."""

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in _predictions(batches, model):
            yield pa.StructArray.from_arrays([found.field("lang"), found.field("score")], ["lang", "score"])

    return predict
