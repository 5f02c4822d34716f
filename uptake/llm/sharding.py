"""Assignment of documents to shards by a weighted hash tree.

Shards hang in racks and racks in regions; each node weighs as much as the shards below
it. A document descends from the top: at every level each child draws a number from the
document's key and the child's name, scaled by its weight, and the smallest draw wins.
A child's draws depend on nothing else, so when weights change, documents move only
into or out of the subtrees that changed. A new shard in a region of its own takes
documents from everywhere into itself, and none move between the others.

Documents are numbered within their shard without gaps. Documents with a null key, or
with equal keys, share a shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which a shard's documents are numbered; each part is a task's work.
NUMBERED_PARTS = 1024


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; shards have a number and a weight, the others children."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def site(shards: int, regions: int = 4, racks: int = 2) -> Node:
    """A tree of equal shards; regions and racks that can't be filled evenly differ by one."""
    def split(first: int, n: int, parts: int) -> list[tuple[int, int]]:
        cuts = [first + n * i // parts for i in range(parts + 1)]
        return [(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]

    return Node("site", tuple(
        Node(f"region{r}", tuple(
            Node(f"region{r}/rack{k}", tuple(Node(f"shard{i}", shard=i) for i in range(a, a + m)))
            for k, (a, m) in enumerate(split(start, n, racks))
        ))
        for r, (start, n) in enumerate(split(0, shards, regions))
    ))


def grown(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a region and rack of its own."""
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    return Node(tree.name, (*tree.children, Node(f"region-of-{leaf.name}", (Node(f"rack-of-{leaf.name}", (leaf,)),))))


def shard_of(key: Column, node: Node) -> Column:
    """The shard that a key descends to."""
    if node.shard is not None:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0])
    # -ln(u) / weight is the smallest for a child with a probability in proportion to its weight.
    draw = lambda c: -F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(c.name)), 11) + 0.5) / 2.0**53) / c.weight
    draws = [F.struct(draw(c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(node.children)]
    won = F.array_min(F.array(*draws))["child"]
    return F.element_at(F.array(*[shard_of(key, c) for c in node.children]), won + 1)


def numbered(assigned: DataFrame, shard_col: str, key_col: str, order: list[str]) -> DataFrame:
    """Add `slot`, which counts each shard's rows from 0 without gaps.

    Rows are numbered within parts of a shard, and each part starts where those before
    it end. Only keys are read to count the parts.
    """
    part = F.pmod(F.xxhash64(F.col(key_col), F.lit("part")), F.lit(NUMBERED_PARTS)).alias("part")
    parts = assigned.select(shard_col, part).groupBy(shard_col, "part").count()
    before = Window.partitionBy(shard_col).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(shard_col, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy(shard_col, "part").orderBy(*order)
    rows = assigned.select("*", part).withColumn("slot", F.row_number().over(within) - 1)
    # At most NUMBERED_PARTS rows a shard.
    return rows.join(F.broadcast(starts), [shard_col, "part"]).withColumn("slot", F.col("slot") + F.col("first")).drop("part", "first")


def assign_shards(docs: DataFrame, tree: Node, larger: Node, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every document, its size and checksum, and its shard in a `larger` tree."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    assigned = docs.select(
        key,
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, larger).alias("grown_shard"),
    )
    return numbered(assigned, "shard", id_col, [id_col, "text_crc32", "size"])
