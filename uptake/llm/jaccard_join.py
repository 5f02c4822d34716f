"""Near-duplicate documents: a join of n-gram sets on Jaccard similarity, by prefix trees.

A document's set holds its distinct shingles of five consecutive words. Two documents
link when they share at least 80% of the union of their sets; linked documents and
whatever is linked to those form a group, named after its smallest id.

Sets are ordered by a global order of shingles and stored in a trie. Ordering them in
`ORDERS` different ways gives as many tries, and the first `DEPTH` shingles of a set say
in which branch of each it lies. Branches are what is distributed: documents meet only
where they share one. Within a branch, sets are visited along the trie: the overlap with
a probing set is counted once for a shared beginning, and a subtree is left as soon as
what remains below can't reach the overlap needed. Rare shingles come first there, and
only sets that share one of their first shingles are visited, so texts that have no
more than a common passage between them aren't compared.

Two sets with similarity s share a given branch with probability about s ** DEPTH, so a
link at the threshold goes unseen with probability 0.36 ** 20, about one in a billion.

Exact copies are folded first. Then two of the orders are joined; they find most groups.
The others are joined only where a branch still holds documents of different groups, so
large groups aren't compared again and again. Branches that outgrow `BLOCK_SETS` are cut
into blocks, and every two blocks are joined in a task of their own.

Words end at blanks, and A to Z count as a to z. A text of fewer than five words has one
shingle, its whole sequence of words. Null texts and texts without words have an empty
set and are linked with nothing. Every row has its own row in the result, also where
ids repeat or are null; a group without any id has a null component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from uptake.llm.components import connected_components
from uptake.llm.storage import stored
from uptake.llm.words import BLANK_SEPARATED, Words, mix, windows, word_chunks

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent.
PERCENT = 80
ORDERS, FIRST_ORDERS, DEPTH = 20, 2, 2
#: Sets of one branch that a task compares at once.
BLOCK_SETS = 4000
#: Bytes kept of each shingle's 64-bit hash when sets are compared.
HASH_BYTES = 5

_SEEDS = np.random.default_rng(5).integers(1, 1 << 62, (ORDERS, DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    h, at = windows(words, SHINGLE_WORDS)
    bounds = np.searchsorted(at, words.first)
    for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(h[bounds[k] : bounds[k + 1]])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for x in words.hash[a:b]:
                short = mix(short * np.uint64(31) + x)
            yield short
        else:
            yield np.zeros(0, np.uint64)


_SKETCH = pa.struct([("n", pa.int64()), ("node", pa.int64()), ("branches", pa.list_(pa.int64()))])


@F.arrow_udf(from_arrow_type(_SKETCH))
def _sketch(texts: pa.Array) -> pa.Array:
    """Size of each text's set, a fingerprint that equal sets share, and its branch in every trie."""
    sizes, nodes, branches = [], [], []
    for words in word_chunks(texts, BLANK_SEPARATED):
        for s in shingle_sets(words):
            sizes.append(len(s))
            nodes.append(_fingerprint(s) if len(s) else None)
            branches.append(_branches(s) if len(s) else None)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(branches, pa.list_(pa.int64()))],
        fields=list(_SKETCH),
    )


def _fingerprint(s: np.ndarray) -> int:
    return int(mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))).view(np.int64)[0])


def _branches(s: np.ndarray) -> np.ndarray:
    """The first shingles of the set in each global order, folded to one number per order."""
    path = np.arange(ORDERS, dtype=np.uint64)
    for d in range(DEPTH):
        first = np.array([(s * seed).min() for seed in _SEEDS[:, d]])
        path = path * np.uint64(0xC2B2AE3D27D4EB4F) + first
    return mix(path).view(np.int64)


_PACKED = pa.struct([("node", pa.int64()), ("packed", pa.binary())])


@F.arrow_udf(from_arrow_type(_PACKED))
def _packed_set(texts: pa.Array) -> pa.Array:
    """Each text's set as ascending numbers of `HASH_BYTES` bytes, the highest byte first."""
    nodes, packed = [], []
    for words in word_chunks(texts, BLANK_SEPARATED):
        for s in shingle_sets(words):
            nodes.append(_fingerprint(s) if len(s) else None)
            packed.append(s.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes())
    return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(packed, pa.binary())], fields=list(_PACKED))


def packed_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, packed): the set of each node in `wanted` (node, doc), from the texts of `docs` (doc, text)."""
    found = docs.join(wanted, docs["doc"].eqNullSafe(wanted["doc"]), "left_semi")
    # The filter on nodes would otherwise make each set a second time, in a Python worker of its own.
    sets = found.select(_packed_set.asNondeterministic()("text").alias("s")).select("s.*")
    return sets.where("node is not null").join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    wide[:, 8 - HASH_BYTES :] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view(">u8").ravel().astype(np.int64)


def _needed(p: int, q: int) -> int:
    """Least overlap of linked sets of sizes p and q."""
    return -(-PERCENT * (p + q) // (100 + PERCENT))


def _spare(p: int) -> int:
    """Most shingles of a set of size p that are missing from a set it links with."""
    return p - _needed(p, -(-PERCENT * p // 100))


class Trie:
    """Ordered sets as a prefix tree: sorted as sequences, each with the length it shares with the one before.

    Shingles that few of the sets hold come first, so a passage that many texts share lies deep in
    the tree. Linked sets have one of their first `_spare` + 1 shingles in common; `heads` lists
    the paths by those.
    """

    def __init__(self, sets: list[np.ndarray]):
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int32)
        rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
        parts = [np.sort(part) for part in np.split(rank[codes], np.cumsum([len(s) for s in sets])[:-1])]
        self.order = np.array(sorted(range(len(sets)), key=lambda k: parts[k].astype(">i4").tobytes()))
        paths = [parts[k] for k in self.order]
        self.paths, self.sizes = paths, np.array([len(path) for path in paths])
        self.shared = np.zeros(len(sets), np.int64)
        for k, (a, b) in enumerate(zip(paths, paths[1:]), 1):
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[:n] != b[:n])
            self.shared[k] = differ[0] if len(differ) else n
        self.tails = [path[n:] for path, n in zip(paths, self.shared.tolist())]
        self._grow()
        self.marked = np.zeros(len(counts), bool)
        heads = [path[: _spare(len(path)) + 1] for path in paths]
        owners = np.repeat(np.arange(len(heads)), [len(head) for head in heads])
        by_shingle = np.argsort(np.concatenate(heads), kind="stable")
        self.heads, self.owners = np.concatenate(heads)[by_shingle], owners[by_shingle]

    def _grow(self) -> None:
        """Find the path from which each path's tail branches off, and list the paths by their number of branchings."""
        self.parent = np.full(len(self.paths), -1)
        level = np.zeros(len(self.paths), np.int64)
        open_paths: list[int] = []
        for k, n in enumerate(self.shared.tolist()):
            while open_paths and self.shared[open_paths[-1]] >= n:
                open_paths.pop()
            if n:
                self.parent[k] = open_paths[-1]
                level[k] = level[open_paths[-1]] + 1
            open_paths.append(k)
        self.levels = np.split(np.argsort(level, kind="stable"), np.cumsum(np.bincount(level))[:-1])

    def forget_united(self, group: np.ndarray) -> None:
        """Leave out of `heads` the shingles that only paths of one group have there."""
        if len(self.heads):
            starts = np.flatnonzero(np.diff(self.heads, prepend=-1))
            owned = group[self.owners]
            mixed = np.minimum.reduceat(owned, starts) < np.maximum.reduceat(owned, starts)
            kept = np.repeat(mixed, np.diff(starts, append=len(owned)))
            self.heads, self.owners = self.heads[kept], self.owners[kept]

    def _candidates(self, probe: int, wanted: np.ndarray) -> np.ndarray:
        """Marks the wanted paths of fitting size that share a shingle of their heads with the probe."""
        own = self.paths[probe][: _spare(self.sizes[probe]) + 1]
        first, last = np.searchsorted(self.heads, own, "left"), np.searchsorted(self.heads, own, "right")
        met = np.zeros(len(self.paths), bool)
        for a, b in zip(first[first < last].tolist(), last[first < last].tolist()):
            met[self.owners[a:b]] = True
        p, q = self.sizes[probe], self.sizes
        return met & wanted & (100 * np.minimum(p, q) >= PERCENT * np.maximum(p, q))

    def links(self, probe: int, wanted: np.ndarray) -> np.ndarray:
        """Numbers of the paths marked in `wanted` that link with path number `probe`."""
        found = self._candidates(probe, wanted)
        if not found.any():
            return np.flatnonzero(found)
        visited = found.copy()
        for paths in self.levels[:0:-1]:
            visited[self.parent[paths[visited[paths]]]] = True
        p = self.sizes[probe]
        largest = 100 * p // PERCENT
        spare = largest - _needed(p, largest)  # shingles that a linked set may hold beyond the probe's
        self.marked[self.paths[probe]] = True
        overlap = np.zeros(len(self.paths), np.int64)  # with the probe: up to the branching, then of the whole path
        begin = np.zeros(len(self.paths), np.int64)
        before = np.zeros(1, np.int64)
        for level, paths in enumerate(self.levels):
            paths = paths[visited[paths]]
            if level:
                left = ~visited[self.parent[paths]]
                visited[paths[left]] = False
                paths = paths[~left]
                parent, depth = self.parent[paths], self.shared[paths]
                root = begin[parent] - self.shared[parent]
                overlap[paths] = overlap[parent] - before[root + self.sizes[parent]] + before[root + depth]
                left = depth - overlap[paths] > spare
                visited[paths[left]] = False  # and with it the subtree
                paths = paths[~left]
            if not len(paths):
                visited[np.concatenate(self.levels[level + 1 :] or [paths])] = False
                break
            before = np.concatenate(([0], np.cumsum(self.marked[np.concatenate([self.tails[k] for k in paths.tolist()])])))
            ends = np.cumsum(self.sizes[paths] - self.shared[paths])
            begin[paths] = np.append(0, ends[:-1])
            overlap[paths] += before[ends] - before[begin[paths]]
        self.marked[self.paths[probe]] = False
        return np.flatnonzero(found & visited & (PERCENT * (p + self.sizes) <= (100 + PERCENT) * overlap))


def _join_branch(branch: pa.Table) -> pa.Table:
    """Links within a branch (or two blocks of it) that unite different groups; one for each union.

    Sets probe the trie until all that have not done so are of one group, so most of a large group needn't.
    """
    trie = Trie([_unpacked(p) for p in branch["packed"].to_pylist()])
    nodes = branch["node"].to_numpy()[trie.order]
    names, group = np.unique(branch["grp"].to_numpy()[trie.order], return_inverse=True)
    waiting = np.ones(len(nodes), bool)
    members = np.bincount(group)  # that are waiting, by group
    left = listed = len(names)
    trie.forget_united(group)
    ends: list[tuple[int, int]] = []
    while True:
        others = waiting & (group != members.argmax())
        probe = int(others.argmax())
        if not others[probe]:
            break
        waiting[probe] = False
        members[group[probe]] -= 1
        linked = trie.links(probe, waiting & (group != group[probe]))
        if len(linked):
            united, first = np.unique(group[linked], return_index=True)
            ends += [(nodes[probe], nodes[k]) for k in linked[first]]
            members[group[probe]] += members[united].sum()
            members[united] = 0
            group[np.isin(group, united)] = group[probe]
            left -= len(united)
            if 10 * left < 9 * listed:
                trie.forget_united(group)
                listed = left
    return pa.table({"a": pa.array([a for a, _ in ends], pa.int64()), "b": pa.array([b for _, b in ends], pa.int64())})


def _join_orders(members: DataFrame, groups: DataFrame | None, sets: DataFrame, block: int) -> DataFrame:
    """Links between different groups that meet in a branch; members has (node, branch)."""
    if groups is not None:
        members = members.join(groups, "node", "left")
    members = members.withColumn("grp", F.coalesce("component", "node") if groups is not None else F.col("node"))
    crowded = (
        members.groupBy("branch")
        .agg(F.count("*").alias("size"), F.min("grp").alias("low"), F.max("grp").alias("high"))
        .where("low < high")
        .select("branch", F.ceil(2 * F.col("size") / block).alias("cuts"))
        .withColumn("cuts", F.when(F.col("cuts") <= 2, 1).otherwise(F.col("cuts")))
    )
    own = F.pmod(F.xxhash64("node"), "cuts")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda j: F.struct(F.least(own, j), F.greatest(own, j)))
    return (
        members.join(crowded, "branch")
        .withColumn("blocks", F.explode(pairs))
        .join(sets, "node")
        .groupBy("branch", "blocks")
        .applyInArrow(_join_branch, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK_SETS
) -> DataFrame:
    """(`id_col`, n_shingles, component_id) for every row of `docs`."""
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    rows = stored(docs.select("doc", _sketch("text").alias("s")).select("doc", "s.*"))
    nodes = rows.where("n > 0").groupBy("node").agg(F.min("doc").alias("doc"), F.first("branches").alias("branches"))
    members = stored(nodes.select("node", "doc", F.posexplode("branches").alias("order", "branch")))

    shared = members.groupBy("branch").agg(F.count("*").alias("size")).where("size > 1")
    wanted = members.join(shared, "branch", "left_semi").select("node", "doc").distinct()
    sets = stored(packed_sets(docs, wanted))

    members = members.join(shared, "branch", "left_semi").select("node", "order", "branch")
    first = stored(_join_orders(members.where(F.col("order") < FIRST_ORDERS).drop("order"), None, sets, block))
    groups = connected_components(first)
    rest = stored(_join_orders(members.where(F.col("order") >= FIRST_ORDERS).drop("order"), groups, sets, block))
    groups = connected_components(groups.select("node", "component").toDF("a", "b").union(rest))

    named = nodes.select("node", "doc").join(groups, "node")
    smallest = named.groupBy("component").agg(F.min("doc").alias("smallest"))
    named = named.join(smallest, "component").select("node", "smallest")
    copies = nodes.select("node", F.col("doc").alias("own"))
    return (
        rows.join(copies, "node", "left")
        .join(named, "node", "left")
        .select(
            F.col("doc").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("smallest", "own", "doc").alias("component_id"),
        )
    )
