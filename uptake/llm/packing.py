"""Packing documents into training sequences with little room left over.

Documents are turned into token ids, each ended by a separator; only those longer than
a sequence are cut. Pieces are then packed by rounds of best fit: groups of pieces are
packed on their own, longest first, each piece into the fullest sequence that has room.
All but the emptiest sequences of a group are final. The others go on as items of their
own to a round over groups eight times as large, until one group remains.

After best fit at most one sequence of a group is half empty, and only such sequences
can take in another one, so `OPEN_SEQUENCES` from each group are enough to go on with.

A null text is packed as an empty one: its separator alone. Every row is packed, also
where ids repeat.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.storage import stored
from uptake.llm.word_ids import WordIds

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
#: Pieces that one task packs in the first round, and groups that meet in each later one.
GROUP_PIECES, MERGED_GROUPS = 50_000, 8
OPEN_SEQUENCES = 500
TEXTS_AT_ONCE = 300

_PIECES = "array<struct<start: long, length: long, crc: long>>"


def _cutter(known_words: Broadcast, limit: int):
    @F.arrow_udf(_PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, end = known_words.value, np.array([SEPARATOR_ID], "<u4").tobytes()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("crc", pa.int64())]))
        for texts in batches:
            out = []
            for i in range(0, len(texts), TEXTS_AT_ONCE):
                for ids in words.of_texts(pc.fill_null(texts[i : i + TEXTS_AT_ONCE], "").to_pylist()):
                    ids += end
                    cuts = range(0, len(ids), 4 * limit)
                    out.append([{"start": k // 4, "length": min(limit, (len(ids) - k) // 4), "crc": zlib.crc32(ids[k : k + 4 * limit])} for k in cuts])
            yield pa.array(out, kind)

    return cut


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """(`id_col`, piece, start, length, crc) of every document, in tokens; crc is of the ids as little-endian 32-bit numbers."""
    with open(tokenizer_file, encoding="utf-8") as f:
        cut = _cutter(docs.sparkSession.sparkContext.broadcast(WordIds(f.read())), limit)
    pieces = docs.select(F.col(id_col), F.posexplode(cut(F.col(text_col))).alias("piece", "at"))
    return pieces.select(id_col, "piece", "at.*")


def best_fit(lengths: list[int], limit: int) -> tuple[list[int], list[int]]:
    """For items in the given order: the first item of the sequence each goes to, and its offset there."""
    room: dict[int, list[int]] = {}  # sequences by tokens left
    sizes = 0  # bit r is set where some sequence has r tokens left
    first, offset = [], []
    for i, n in enumerate(lengths):
        if fitting := sizes >> n:
            left = n + (fitting & -fitting).bit_length() - 1
            sequence = room[left].pop()
            if not room[left]:
                sizes ^= 1 << left
        else:
            sequence, left = i, limit
        first.append(sequence)
        offset.append(limit - left)
        if left > n:
            room.setdefault(left - n, []).append(sequence)
            sizes |= 1 << (left - n)
    return first, offset


def _packer(limit: int):
    def pack(group: pa.Table) -> pa.Table:
        """Add each item's sequence (the number of its first item), offset, the sequence's length and whether it goes on."""
        item, length = group["item"].to_numpy(), group["length"].to_numpy()
        order = np.lexsort((item, -length))
        first, offset = best_fit(length[order].tolist(), limit)
        first = np.array(first)
        filled = np.bincount(first, weights=length[order], minlength=len(order)).astype(np.int64)
        heads = np.flatnonzero((filled > 0) & (filled < limit))
        goes_on = np.zeros(len(order), bool)
        goes_on[heads[np.argsort(filled[heads], kind="stable")[:OPEN_SEQUENCES]]] = True
        group = group.take(pa.array(order))
        for name, column in (("sequence", item[order][first]), ("offset", offset), ("filled", filled[first]), ("open", goes_on[first])):
            group = group.append_column(name, pa.array(column))
        return group

    return pack


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to `pieces`, which have a `length` of 1 to `limit` tokens."""
    pieces = stored(pieces.withColumn("item", F.monotonically_increasing_id()))
    groups = max(1, math.ceil(pieces.count() / group))
    added = "sequence long, offset long, filled long, open boolean"

    def packed(items: DataFrame) -> DataFrame:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
        return stored(items.groupBy("grp").applyInArrow(_packer(limit), f"{schema}, {added}"))

    done = packed(pieces.withColumn("grp", F.pmod(F.xxhash64("item"), F.lit(groups))))
    last, moved = done, None
    while groups > 1:
        groups = math.ceil(groups / MERGED_GROUPS)
        heads = last.where("open and offset = 0").select(
            F.col("sequence").alias("item"), F.col("filled").alias("length"), F.floor(F.col("grp") / MERGED_GROUPS).alias("grp")
        )
        last = packed(heads)
        step = last.select("item", F.col("sequence").alias("into"), F.col("offset").alias("shift"))
        if moved is None:
            moved = step
        else:
            later = step.select(F.col("item").alias("into"), F.col("into").alias("next"), F.col("shift").alias("more"))
            moved = moved.join(later, "into", "left").select(
                "item", F.coalesce("next", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            )
    done = done.drop("item", "grp", "filled", "open")
    if moved is None:
        return done.withColumnRenamed("sequence", "sequence_id")
    moved = moved.withColumnRenamed("item", "sequence")
    return (
        done.join(moved, "sequence", "left")
        .withColumn("sequence_id", F.coalesce("into", "sequence"))
        .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
        .drop("sequence", "into", "shift")
    )
