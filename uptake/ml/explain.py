"""Per-account feature contributions of the boosted trees (path-dependent TreeSHAP).

Contributions follow Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles" (2018), Algorithm 2, with node covers taken from
the training counts stored in each node. They are in log-odds: Spark's booster
outputs σ(2·Σ wᵢ·treeᵢ(x)), so each leaf is scaled by 2·wᵢ. For every row the
base value plus the contributions equals the booster's log-odds.

The trees come from the saved model (a few thousand nodes, independent of the data
size). What a leaf adds to a row depends only on which of its path's features meet
their conditions, so each leaf gets a table of contributions with one line for every
such set. A tree is then taken in parts of at most `PART_SPLITS` splits, and the leaves
of a part are added up in one table with a line for every way its splits can go: two
tables of 256 lines at depth 4. The tables are worked out once and shipped to every
task; a row then costs one lookup for each part.
"""

from __future__ import annotations

import math
import sys
import uuid
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Splits of a tree that are looked up together; a part with more, on a single path, is still one part.
PART_SPLITS = 8


@dataclass
class Tree:
    """One regression tree as flat arrays indexed by node id."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    categories: list  # per node: None for a numeric split, else the set of categories going left
    value: np.ndarray  # leaf value in log-odds
    cover: np.ndarray

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float((self.cover[leaves] * self.value[leaves]).sum() / self.cover[0])


def astuple_shallow(item: Tree | Part) -> tuple:
    """The fields in order, as builtin and NumPy values only."""
    return tuple(getattr(item, f.name) for f in fields(item))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the model export needs a shared folder")
    return root


def extract_trees(model: GBTClassificationModel, spark: SparkSession) -> list[Tree]:
    """Read a fitted booster's trees (node arrays) through its saved form."""
    path = f"{checkpoint_root(spark).rstrip('/')}/uptake-models/gbt-{uuid.uuid4().hex}"
    model.write().save(path)
    nodes = (
        spark.read.parquet(f"{path}/data")
        .select(
            "treeID",
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.prediction").alias("prediction"),
            F.col("nodeData.rawCount").alias("raw_count"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.col("nodeData.split.leftCategoriesOrThreshold").alias("split"),
            F.col("nodeData.split.numCategories").alias("num_categories"),
        )
        .toPandas()
    )
    weights = list(model.treeWeights)
    trees = []
    for tid, g in nodes.groupby("treeID"):
        g = g.sort_values("id")
        n = int(g["id"].max()) + 1
        left = np.full(n, -1)
        right = np.full(n, -1)
        feature = np.full(n, -1)
        threshold = np.zeros(n)
        value = np.zeros(n)
        cover = np.zeros(n)
        cats: list = [None] * n
        for r in g.itertuples(index=False):
            i = int(r.id)
            left[i], right[i] = int(r.left), int(r.right)
            cover[i] = float(r.raw_count)
            value[i] = 2.0 * weights[int(tid)] * float(r.prediction)
            if r.left >= 0:
                feature[i] = int(r.feature)
                if int(r.num_categories) > 0:
                    cats[i] = set(float(c) for c in r.split)
                else:
                    threshold[i] = float(r.split[0])
        trees.append(Tree(left, right, feature, threshold, cats, value, cover))
    return trees


# --- contributions of leaves ------------------------------------------------------------


@dataclass
class Leaf:
    """What one leaf adds to a row, by the features on its path."""

    features: list[int]
    sides: list[list[tuple[int, bool]]]  # per feature: its splits on the path, and whether the path goes left there
    table: np.ndarray  # line m: contributions where the features of m's bits meet their conditions


def _shares(missing: np.ndarray) -> np.ndarray:
    """Shapley values of a path's features for a leaf of value 1, one line for each set of features that meet their conditions.

    `missing` holds the share of training rows that stay on the path where a feature isn't known.
    """
    k = len(missing)
    meets = (np.arange(1 << k)[:, None] >> np.arange(k)) & 1
    weights = np.array([math.factorial(s) * math.factorial(k - s - 1) / math.factorial(k) for s in range(k)])
    shares = np.empty((1 << k, k))
    for f in range(k):
        # Column s sums over all sets of s known features among the others.
        reached = np.zeros((1 << k, k))
        reached[:, 0] = 1.0
        for other in range(k):
            if other != f:
                known = reached[:, :-1] * meets[:, [other]]
                reached *= missing[other]
                reached[:, 1:] += known
        shares[:, f] = reached @ weights * (meets[:, f] - missing[f])
    return shares


def leaves(tree: Tree) -> list[Leaf]:
    """The tree's leaves with their tables; a table has 2^d lines for d features on the path."""
    found = []

    def walk(node: int, missing: dict[int, float], sides: dict[int, list[tuple[int, bool]]]) -> None:
        if tree.left[node] < 0:
            table = _shares(np.array(list(missing.values()))) * tree.value[node]
            found.append(Leaf(list(missing), list(sides.values()), table))
            return
        f = int(tree.feature[node])
        for child, goes_left in ((int(tree.left[node]), True), (int(tree.right[node]), False)):
            share = missing.get(f, 1.0) * tree.cover[child] / tree.cover[node]
            walk(child, missing | {f: share}, sides | {f: sides.get(f, []) + [(node, goes_left)]})

    walk(0, {}, {})
    return found


@dataclass
class Part:
    """What some neighbouring leaves of a tree add to a row, by the ways in which the splits above them go."""

    splits: list[int]
    features: list[int]
    table: np.ndarray  # per feature: contributions by line m, where the splits of m's bits go left


def parts(tree: Tree) -> list[Part]:
    """The tree's leaves added up by parts, each as large a subtree as `PART_SPLITS` allows."""
    found = []

    def splits_of(group: list[Leaf]) -> list[int]:
        return sorted({node for leaf in group for sides in leaf.sides for node, _ in sides})

    def walk(group: list[Leaf], node: int) -> None:
        splits = splits_of(group)
        if len(splits) > PART_SPLITS and len(group) > 1:
            # Leaves come from left to right, so those below a node's left child are the first.
            below = sum(any((node, True) in sides for sides in leaf.sides) for leaf in group)
            walk(group[:below], int(tree.left[node]))
            walk(group[below:], int(tree.right[node]))
            return
        features = sorted({f for leaf in group for f in leaf.features})
        table = np.zeros((len(features), 1 << len(splits)))
        goes_left = {n: (np.arange(1 << len(splits)) >> bit & 1).astype(bool) for bit, n in enumerate(splits)}
        for leaf in group:
            line = np.zeros(table.shape[1], np.int64)
            for bit, sides in enumerate(leaf.sides):
                line |= np.logical_and.reduce([goes_left[n] == side for n, side in sides]).astype(np.int64) << bit
            table[[features.index(f) for f in leaf.features]] += leaf.table[line].T
        found.append(Part(splits, features, table))

    walk(leaves(tree), 0)
    return found


def tree_contributions(tree: Tree, its_parts: list[Part], inputs: np.ndarray, phi: np.ndarray) -> None:
    """Add one tree's contributions into `phi`; it and `inputs` have a line for each feature and a column for each row."""
    goes_left = {}
    for node in np.flatnonzero(tree.left >= 0).tolist():
        x, cats = inputs[tree.feature[node]], tree.categories[node]
        goes_left[node] = np.isin(x, list(cats)) if cats is not None else x <= tree.threshold[node]
    for part in its_parts:
        line = np.zeros(inputs.shape[1], np.int64)
        for bit, node in enumerate(part.splits):
            line |= goes_left[node].astype(np.int64) << bit
        for f, column in zip(part.features, part.table):
            phi[f] += column[line]


def ensemble_contributions(trees: list[Tree], X: np.ndarray, tables: list[list[Part]] | None = None) -> np.ndarray:
    """Contributions for the rows of `X`; `tables` holds the parts of each tree where they are known already."""
    inputs = np.ascontiguousarray(X.T)
    phi = np.zeros(inputs.shape, dtype=float)
    for tree, its_parts in zip(trees, tables or map(parts, trees)):
        tree_contributions(tree, its_parts, inputs, phi)
    return phi.T


def expected_value(trees: list[Tree]) -> float:
    """Base value: the ensemble's cover-weighted mean output in log-odds."""
    return float(sum(t.expected_value() for t in trees))


def attribute(
    inputs: DataFrame, trees: list[Tree], n_features: int, key: str = "account_id", x_col: str = "x"
) -> DataFrame:
    """(key, contributions array<double>) for every row of `inputs` (which holds vector `x_col`)."""
    spark = inputs.sparkSession
    # Ship this module's code with the task and the trees as plain arrays, so
    # Python workers need nothing installed beyond NumPy and pandas.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shipped = spark.sparkContext.broadcast([(astuple_shallow(t), [astuple_shallow(x) for x in parts(t)]) for t in trees])
    arrays = inputs.select(key, vector_to_array(x_col).alias("__x"))

    def per_batch(batches):
        model = [Tree(*tree) for tree, _ in shipped.value]
        tables = [[Part(*part) for part in its_parts] for _, its_parts in shipped.value]
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = np.vstack(pdf["__x"].to_numpy()).astype(float)
            phi = ensemble_contributions(model, X, tables)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "contributions": list(phi)})

    return arrays.mapInPandas(per_batch, f"{key} long, contributions array<double>")
