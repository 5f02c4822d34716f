"""Token ids of texts, word by word, each word encoded once."""

from __future__ import annotations

import os
import string
import unicodedata

import numpy as np

#: A worker remembers the ids of the last so many words that it met, and of as many before those.
REMEMBERED_WORDS = 80_000


class WordIds:
    """Token ids by word, as little-endian 32-bit numbers.

    The tokenizer never joins characters across white space, so words are encoded once
    each. Lower-case words of letters need no normalising; they are encoded many at a
    time, without the marks that follow them, and the ids that end a word tell them apart.

    Broadcast it: a Python worker then goes on with the words that its earlier tasks met.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer_json = tokenizer_json
        self.tokenizer, self.letters = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        self.letters.normalizer = None
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.is_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_end[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def __reduce__(self):
        return WordIds, (self.tokenizer_json,)

    def of_texts(self, texts: list[str]) -> list[bytes]:
        words = [self._words(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.earlier = {}, self.known
        new = dict.fromkeys([w for own in words for w in own if w not in self.known])
        # Words in steady use are taken along, so only rare ones are encoded again.
        self.known.update((w, self.earlier[w]) for w in new if w in self.earlier)
        self._learn(dict.fromkeys([w for w in new if w not in self.known]))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def _words(self, text: str) -> list[str]:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [text]  # Python alone splits at these
        # Capitals change neither special tokens nor a final sigma, which Python writes differently.
        return text.split() if "<|" in text or "Σ" in text else text.lower().split()

    def _learn(self, words: dict[str, None]) -> None:
        known, whole, lettered, cores = self.known, [], [], []
        for w in words:
            core = w.rstrip(string.punctuation)
            if core.isalpha() and core == core.lower() and (core.isascii() or unicodedata.is_normalized("NFC", core)):
                lettered.append(w)
                cores.append(core)
            else:
                whole.append(w)
        marks = {w[len(core) :] for w, core in zip(lettered, cores) if len(w) > len(core)}
        for part in (whole, [m for m in marks if m not in known]):
            for w, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[w] = _bytes(e.ids)
        new = [core for core in dict.fromkeys(cores) if core not in known]
        for i in range(0, len(new), 200):
            part = new[i : i + 200]
            ids = np.array(self.letters.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.is_end[ids]) + 4).tolist()
            if len(ends) == len(part):
                data, start = ids.tobytes(), 0
                for core, end in zip(part, ends):
                    known[core] = data[start:end]
                    start = end
            else:
                for core, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                    known[core] = _bytes(e.ids)
        for w, core in zip(lettered, cores):
            if len(w) > len(core):
                known[w] = known[core] + known[w[len(core) :]]


def _bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
