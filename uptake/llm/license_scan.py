"""Licence notices in texts, found by fingerprints and confirmed by alignment.

Each template's runs of four words are hashed, and of every two neighbouring hashes the
smaller is kept: a shared passage of five words or more always shares one. These
fingerprints form an inverted index that is broadcast. Where a text's own runs hit it,
the template is aligned with the words around, inside a band about the diagonal of the
hits, so words may be missing, added or changed, but not those that tell licences apart.

A match reports the share of the template's words that were found in order (`coverage`)
and the place of the passage in characters from 0, the end not included. Of matches that
overlap, the one with the most words found is reported; ties go to the higher coverage,
then to the earlier template. Texts without a notice, empty and null ones have no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.license_texts import TELLING_WORDS
from uptake.llm.words import ALPHANUMERIC, Words, windows, word_chunks

RUN_WORDS, WINNOWED = 4, 2
LEAST_COVERAGE = 0.8
#: Words by which a match may drift from the diagonal of its hits.
BAND = 8
_TELLING = set(next(word_chunks(pa.array([TELLING_WORDS]), ALPHANUMERIC)).hash.tolist())

MATCHES = "array<struct<license: string, coverage: double, words: int, start: long, end: long>>"


def license_index(templates: list[tuple[str, str]]) -> tuple[list, dict[int, list[tuple[int, int]]]]:
    """The templates' words, and by fingerprint the templates and places that have it.

    A template shorter than a run of words can't be found and is refused.
    """
    found, index = [], {}
    for t, (name, text) in enumerate(templates):
        words = next(word_chunks(pa.array([text]), ALPHANUMERIC))
        runs, _ = windows(words, RUN_WORDS)
        if not len(runs):
            raise ValueError(f"the template {text!r} of {name} has fewer than {RUN_WORDS} words")
        found.append((name, words.hash.tolist()))
        for i in range(max(1, len(runs) - WINNOWED + 1)):
            k = i + int(runs[i : i + WINNOWED].argmin())
            places = index.setdefault(int(runs[k]), [])
            if (t, k) not in places:
                places.append((t, k))
    return found, index


def align(template: list[int], text: list[int], first: int) -> tuple[int, int, int]:
    """Most words matched in order, and the first and last word matched, counted in `text`.

    Word i of the template may match words first + i - BAND to first + i + BAND of the text.
    """
    best: dict[int, tuple[int, int, int]] = {}  # by last place used in the text: words matched, start, end
    for i, word in enumerate(template):
        low, high = max(0, first + i - BAND), min(len(text), first + i + BAND + 1)
        for j in range(high - 1, low - 1, -1):
            if text[j] == word:
                before = max((v for k, v in best.items() if k < j), key=lambda v: (v[0], v[1]), default=(0, j, j))
                own = (before[0] + 1, before[1] if before[0] else j, j)
                best[j] = max(own, best.get(j, own), key=lambda v: (v[0], v[1]))
    return max(best.values(), key=lambda v: (v[0], v[1] - v[2]), default=(0, 0, 0))


def _scanner(index):
    @F.arrow_udf(MATCHES)
    def scan(texts: pa.Array) -> pa.Array:
        templates, places = index.value
        known = np.array(sorted(places), np.uint64)
        out: list[list[dict]] = []
        for words in word_chunks(texts, ALPHANUMERIC):
            runs, at = windows(words, RUN_WORDS)
            hit = np.isin(runs, known)
            of = np.searchsorted(words.first, at[hit], side="right") - 1
            by_text: dict[int, set] = {}
            for i, run, k in zip(at[hit].tolist(), runs[hit].tolist(), of.tolist()):
                for t, place in places[run]:
                    by_text.setdefault(k, set()).add((t, (i - place - int(words.first[k])) // BAND))
            for k in range(len(words.first) - 1):
                out.append(list(_best(words, k, by_text[k], templates)) if k in by_text else [])
        return pa.array(out, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("words", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])))

    return scan


def _best(words: Words, k: int, diagonals: set, templates: list) -> Iterator[dict]:
    """The matches of text k that are kept, in order."""
    a, b = int(words.first[k]), int(words.first[k + 1])
    found = []
    for t, band in diagonals:
        name, template = templates[t]
        low = max(0, band * BAND - BAND)
        text = words.hash[a + low : min(b, a + band * BAND + len(template) + 2 * BAND)].tolist()
        matched, first, last = align(template, text, band * BAND + BAND // 2 - low)
        same = [w for w in text[first : last + 1] if w in _TELLING] == [w for w in template if w in _TELLING]
        if same and matched >= LEAST_COVERAGE * len(template):
            found.append((-matched, -matched / len(template), t, low + first, low + last))
    kept: list[tuple] = []
    for m in sorted(found):
        if all(m[4] < x[3] or x[4] < m[3] for x in kept):
            kept.append(m)
    if not kept:
        return
    base = int(words.text_at[k])
    for matched, coverage, t, first, last in sorted(kept, key=lambda m: m[3]):
        head = words.lowered[base : words.start[a + first]]
        body = words.lowered[words.start[a + first] : words.end[a + last]]
        start = int(np.count_nonzero((head & 0xC0) != 0x80))
        yield {
            "license": templates[t][0],
            "coverage": -coverage,
            "words": -matched,
            "start": start,
            "end": start + int(np.count_nonzero((body & 0xC0) != 0x80)),
        }


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(`id_col`, license, coverage, words, start, end): one row for each notice found."""
    scan = _scanner(docs.sparkSession.sparkContext.broadcast(license_index(templates)))
    return docs.select(F.col(id_col), F.inline(scan(F.col(text_col))))
