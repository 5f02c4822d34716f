"""Fill-in-the-middle: move a stretch of lines from inside a text to its end.

A model trained on such texts learns to write what belongs between a given beginning
and a given end. Two numbers drawn from a hash of the document's id say after how many
lines the middle begins and ends, so a run can be repeated, on any number of machines.

A Fenwick tree over blocks of 1024 bytes holds each text's line ends and characters. A
descent of the tree finds the block of a cut, and only that block is searched for the
line end itself; the characters before the cut are added up on the way.

A line reaches up to and including its line feed; the last one may have none. A null
text counts as an empty one. Empty texts and those that hold a mark already stay as they
are. Rows that repeat an id are cut after the same draws; a null id draws like an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from uptake.llm.columns import let
from uptake.llm.words import utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 1024
LINE_FEED = 10

_CUTS = pa.struct([("n", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


class Lines:
    """The line ends and characters of one text, given as UTF-8 bytes, in a Fenwick tree over its blocks."""

    def __init__(self, data: np.ndarray):
        self.data = data
        ends, begins = data == LINE_FEED, (data & 0xC0) != 0x80
        blocks = np.arange(0, len(data), BLOCK_BYTES)
        before = np.zeros((len(blocks) + 1, 2), np.int64)
        if len(blocks):
            np.cumsum(np.add.reduceat(np.stack([ends, begins], axis=1), blocks, dtype=np.int64), axis=0, out=before[1:])
        node = np.arange(len(before))
        self.tree = (before - before[node - (node & -node)]).tolist()
        self.line_feeds, self.characters = before[-1].tolist()
        self.count = self.line_feeds + int(len(data) > 0 and data[-1] != LINE_FEED)

    def end_of(self, line: int) -> int:
        """How many characters the first `line` lines have."""
        if line == 0:
            return 0
        if line > self.line_feeds:
            return self.characters
        block, characters, left = 0, 0, line
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step][0] < left:
                block += step
                left -= self.tree[block][0]
                characters += self.tree[block][1]
        inside = self.data[block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES]
        cut = int(np.flatnonzero(inside == LINE_FEED)[left - 1]) + 1
        return characters + int(np.count_nonzero((inside[:cut] & 0xC0) != 0x80))


@F.arrow_udf(StructType().add("n", LongType()).add("first", LongType()).add("last", LongType()))
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Lines of each text, and the characters before and up to the end of its middle."""
    data, at = utf8(texts)
    found = []
    for a, b, h1, h2 in zip(at[:-1].tolist(), at[1:].tolist(), one.to_pylist(), other.to_pylist()):
        lines = Lines(data[a:b])
        first, last = sorted((h1 % (lines.count + 1), h2 % (lines.count + 1)))
        found.append({"n": lines.count, "first": lines.end_of(first), "last": lines.end_of(last)})
    return pa.array(found, _CUTS)


def with_middle_last(
    docs: DataFrame, name: str = "moved", id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100, suffix_first: int = 50
) -> DataFrame:
    """Add the struct column `name`: n (lines), form, prefix_chars, middle_chars and the rearranged text as output.

    `percent` of the texts are rearranged, and `suffix_first` percent of those begin with
    the suffix (form `spm`), the others with the prefix (`psm`). The rest is `plain`.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4))
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (h3 % 100 >= percent)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")

    def rearranged(cuts: Column) -> Column:
        first, last = cuts["first"].cast("int"), cuts["last"].cast("int")
        prefix, middle = F.substr(text, F.lit(1), first), F.substr(text, first + 1, last - first)
        suffix = F.substr(text, last + 1)
        output = (
            F.when(plain, text)
            .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
            .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        )
        return F.struct(
            cuts["n"].alias("n"),
            form.alias("form"),
            F.when(~plain, cuts["first"]).alias("prefix_chars"),
            F.when(~plain, cuts["last"] - cuts["first"]).alias("middle_chars"),
            output.alias("output"),
        )

    return docs.withColumn(name, _cuts(F.col(text_col), h1, h2)).withColumn(name, rearranged(F.col(name)))


def restored(output: Column, form: Column) -> Column:
    """The text that `output` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    pick = lambda p, *order: F.concat(*[F.get(p, F.lit(k)) for k in order])
    return F.when(form == "plain", output).otherwise(
        let(parts, lambda p: F.when(form == "spm", pick(p, 2, 3, 1)).otherwise(pick(p, 1, 3, 2)))
    )
