import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from uptake.llm import packing as p

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(odd_docs, odd_texts):
    tokenizer, found = Tokenizer.from_file(FILE), {}
    for r in p.token_pieces(odd_docs, FILE).collect():
        found.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.crc))
    for i, text in enumerate(odd_texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        cuts = [ids[k : k + 4096] for k in range(0, len(ids), 4096)]
        assert sorted(found[i]) == [(k, 4096 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cuts)], text


@pytest.mark.parametrize("group", [10_000, 40])
def test_every_piece_has_its_own_place(spark, group):
    r = random.Random(6)
    lengths = [r.choice([1, 5, 30, 60, 99, 100]) if r.random() < 0.5 else r.randint(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    sequences = {}
    for x in p.pack(pieces, limit=100, group=group).collect():
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length, x.doc_id))
    assert sorted(d for s in sequences.values() for _, _, d in s) == list(range(3000))
    for s in sequences.values():
        end = 0
        for offset, length, _ in sorted(s):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= -(-sum(lengths) // 100) * (1.02 if group > 3000 else 1.08)


def test_nothing_to_pack(no_docs):
    assert p.pack(p.token_pieces(no_docs, FILE)).collect() == []
