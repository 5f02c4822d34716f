"""Words of whole Arrow batches of text, found and hashed with array operations.

Texts are handled as UTF-8 bytes. All separators are ASCII, so bytes of longer
characters are always part of a word and words end at the same places as in the
decoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a single longer text is handled on its own.
CHUNK_BYTES = 256 << 10
#: Texts of a batch that are copied at once.
SLICE_TEXTS = 256

_STEP = 0x9E3779B97F4A7C15 | 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_WEIGHTS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _lower_table(is_word) -> np.ndarray:
    """For each byte its lower-case form, or 0 where it separates words."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        low = b + 32 if 65 <= b <= 90 else b
        table[b] = low if is_word(low) else 0
    return table


#: Words are runs without the ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK_SEPARATED = _lower_table(lambda b: b != 32 and not 9 <= b <= 13)
BLANK_SEPARATED[0] = 1  # a NUL character belongs to its word; 1 keeps it apart from separators
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _lower_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, n of them."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


@dataclass
class Words:
    """The words of some texts, in order: byte bounds, 64-bit hashes, and where each text's words and bytes begin."""

    lowered: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def phrase(self, i: int, n: int) -> str:
        """Words i to i + n - 1, in lower case, with single blanks between."""
        return b" ".join(self.lowered[a:b].tobytes() for a, b in zip(self.start[i : i + n], self.end[i : i + n])).decode()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; a null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), at


def find_words(data: np.ndarray, at: np.ndarray, table: np.ndarray) -> Words:
    low = table[data[at[0] : at[-1]]]
    at = at - at[0]
    n = len(low)
    inside = low != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    rows = at[:-1][np.diff(at) > 0]
    begins[rows] = inside[rows]
    last = at[1:][np.diff(at) > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_WEIGHTS[low] * _powers(_STEP, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(_STEP_INVERSE, n + 1)[start])
    return Words(low, at, start, end, hashes, np.searchsorted(start, at))


def word_chunks(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """The words of all texts, in pieces of whole texts that keep memory bounded."""
    for first in range(0, len(texts), SLICE_TEXTS):
        data, at = utf8(texts[first : first + SLICE_TEXTS])
        i, n = 0, len(at) - 1
        while i < n:
            j = max(i + 1, int(np.searchsorted(at, at[i] + CHUNK_BYTES, side="right")) - 1)
            yield find_words(data, at[i : min(j, n) + 1], table)
            i = j


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words of one text, and each one's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * np.uint64(0xC2B2AE3D27D4EB4F) + words.hash[k : k + n]
    text = words.text_of_word()
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(h[at]), at
