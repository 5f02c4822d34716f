"""Byte-pair encoding and decoding of whole texts, long ones by concatenation.

A long text is cut into leaves of equal length, wherever the cuts fall. The leaves are
encoded apart, then neighbours are joined in pairs, and those again, up to the whole text.
At each join a window around the cut is encoded anew and grows until it comes to the same
token as the left side, and as the right side, at the same place. What lies beyond those
two tokens stays. Leaves of texts beyond `SPREAD_CHARACTERS` go to many tasks.

The result is that of encoding the text in one go. A row of tokens is what byte-pair
encoding yields if each pair of neighbours is what it yields for the pair alone; every pair
here stems from one side or from the window. A side's or window's first characters may be
taken for an apostrophe's ending like 're, so tokens count as the same only beyond those.

Cuts are made in the tokenizer's normal form of a text, in which no character changes with
its neighbours, and never inside a special token. A null text is encoded as an empty one,
and decodes to an empty one. Each row is encoded, also where ids repeat or are null.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.word_ids import WordIds

LEAF_CHARACTERS, WINDOW_CHARACTERS = 2048, 32
#: The leaves of longer texts are dealt to many tasks.
SPREAD_CHARACTERS = 1 << 20
#: Bytes of the longest ending that the tokenizer splits off after an apostrophe.
ENDING_BYTES = 3
TEXTS_AT_ONCE = 300
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class TreeIds:
    """Token ids of texts as little-endian 32-bit numbers, joined from those of their leaves."""

    def __init__(self, words: WordIds, leaf: int = LEAF_CHARACTERS, window: int = WINDOW_CHARACTERS):
        self.words, self.leaf, self.window = words, leaf, window
        vocabulary = words.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.bytes[i] = len(token.removesuffix("</w>"))
        special = words.tokenizer.get_added_tokens_decoder().values()
        self.special = re.compile("(" + "|".join(re.escape(t.content) for t in special) + ")")

    def parts(self, text: str) -> list[str]:
        """The text in its normal form, special tokens apart."""
        return [p if k % 2 else self._normal(p) for k, p in enumerate(self.special.split(text)) if p]

    def _normal(self, text: str) -> str:
        if "Σ" not in text and unicodedata.is_normalized("NFC", text):
            return text.lower()
        return self.words.tokenizer.normalizer.normalize_str(text)

    def of_texts(self, texts: list[str]) -> list[bytes]:
        parts = [[t] if len(t) <= self.leaf else self.parts(t) for t in texts]
        found = iter(self.of_parts([p for own in parts for p in own]))
        return [b"".join([next(found) for _ in own]) for own in parts]

    def of_parts(self, parts: list[str]) -> list[bytes]:
        cuts = [range(0, max(1, len(p)), self.leaf) for p in parts]
        ids = iter(self.words.of_texts([p[i : i + self.leaf] for p, own in zip(parts, cuts) for i in own]))
        return [self.joined(p, [min(i + self.leaf, len(p)) for i in own], [next(ids) for _ in own]) for p, own in zip(parts, cuts)]

    def joined(self, text: str, ends: list[int], ids: list[bytes]) -> bytes:
        """The ids of `text` from those of its pieces, which end at `ends`."""
        if len(ids) == 1:
            return ids[0]
        pieces = [(a, b, np.frombuffer(x, "<u4")) for a, b, x in zip([0, *ends], ends, ids)]
        while len(pieces) > 1:
            pairs = zip(pieces[::2], pieces[1::2])
            pieces = [(a[0], b[1], self._join(text, *a, *b[1:])) for a, b in pairs] + pieces[len(pieces) & ~1 :]
        return pieces[0][2].tobytes()

    def _join(self, text: str, start: int, cut: int, left: np.ndarray, end: int, right: np.ndarray) -> np.ndarray:
        reach = self.window
        while True:
            a, b = max(start, cut - reach), min(end, cut + reach)
            middle = np.frombuffer(self.words.of_texts([text[a:b]])[0], "<u4")
            before = len(WHITE_SPACE.sub("", text[a:cut]).encode())
            at = self._starts(middle) - before
            # The tokens to keep of the left, the window and the right: up to `i`, from `j` up to `k`, and from `m`.
            i, j, k, m = 0, 0, len(middle), len(right)
            if a > start:
                near = left[max(0, len(left) - before) :]
                same = self._same(near, self._starts(near) - self.bytes[near].sum(), middle, at, ENDING_BYTES - before, 0)
                i, j = (len(left) - len(near) + same[0][0], same[1][0]) if len(same[0]) else (None, None)
            if b < end and i is not None:
                near = right[: len(middle)]
                same = self._same(near, self._starts(near), middle, at, ENDING_BYTES, None)
                m, k = (same[0][-1], same[1][-1]) if len(same[0]) else (None, None)
            if i is not None and m is not None:
                return np.concatenate([left[:i], middle[j:k], right[m:]])
            reach *= 2

    def _starts(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.bytes[ids]
        return np.cumsum(sizes) - sizes

    @staticmethod
    def _same(one, one_at, other, other_at, least: int, below: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Where two rows of tokens have the same one at the same place, from `least` on."""
        places, i, j = np.intersect1d(one_at, other_at, assume_unique=True, return_indices=True)
        same = (one[i] == other[j]) & (places >= least)
        if below is not None:
            same &= places < below
        return i[same], j[same]


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in small parts, so that only a few texts and their tokens are in memory at once."""
    for batch in batches:
        for i in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(i, TEXTS_AT_ONCE)


def _encoder(words: Broadcast):
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = TreeIds(words.value)
        for texts in _slices(batches):
            yield pa.array(tree.of_texts(pc.fill_null(texts, "").to_pylist()), pa.binary())

    return encode


def _cutter(words: Broadcast, size: int):
    @F.arrow_udf("array<struct<part: int, text: string>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("part", pa.int32()), ("text", pa.string())]))
        tree = TreeIds(words.value)
        for texts in batches:
            parts = [tree.parts(t) for t in texts.to_pylist()]
            yield pa.array([[{"part": k, "text": p[i : i + size]} for k, p in enumerate(own) for i in range(0, len(p), size)] for own in parts], kind)

    return cut


def _joiner(words: Broadcast):
    def join(pieces: pa.Table) -> pa.Table:
        """One row: the ids of a text from those of its pieces."""
        pieces, tree, parts = pieces.sort_by("place"), TreeIds(words.value), {}
        for part, text, ids in zip(*(pieces[c].to_pylist() for c in ("part", "text", "ids"))):
            parts.setdefault(part, []).append((text, ids))
        found = b"".join(
            tree.joined("".join(t for t, _ in own), np.cumsum([len(t) for t, _ in own]).tolist(), [x for _, x in own]) for own in parts.values()
        )
        return pieces.slice(0, 1).select([0]).append_column("ids", pa.array([found], pa.binary()))

    return join


def known_words(docs: DataFrame, tokenizer_file: str) -> Broadcast:
    """The tokenizer for `encoded` and `decoder`, a few MB for each worker."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(WordIds(f.read()))


def encoded(docs: DataFrame, words: Broadcast, id_col: str = "doc_id", text_col: str = "text", spread: int = SPREAD_CHARACTERS) -> DataFrame:
    """(`id_col`, ids) of every document; ids are little-endian 32-bit numbers."""
    encode, text = _encoder(words), F.col(text_col)
    long = F.coalesce(F.length(text) > spread, F.lit(False))
    pieces = docs.where(long).select(F.col(id_col), F.monotonically_increasing_id().alias("row"), _cutter(words, spread)(text).alias("pieces"))
    pieces = pieces.select(id_col, "row", F.posexplode("pieces").alias("place", "piece")).select(id_col, "row", "place", "piece.*")
    pieces = pieces.repartition("row", "place").withColumn("ids", encode(F.col("text")))
    kind = docs.schema[id_col].dataType.simpleString()
    joined = pieces.groupBy("row").applyInArrow(_joiner(words), f"`{id_col}` {kind}, ids binary")
    return docs.where(~long).select(F.col(id_col), encode(text).alias("ids")).union(joined)


def decoder(words: Broadcast):
    """A column function from ids to the text that the tokenizer makes of them, special tokens included."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = words.value.tokenizer
        for ids in _slices(batches):
            numbers = [np.frombuffer(x or b"", "<u4").tolist() for x in ids.to_pylist()]
            yield pa.array(tokenizer.decode_batch(numbers, skip_special_tokens=False), pa.string())

    return decode
