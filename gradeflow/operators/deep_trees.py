"""Deep decision trees on many rows.

``pyspark.ml`` sums up the statistics of every node over all partitions, which for the
thousands of small nodes far down a tree is much more than the rows themselves.  Here it
grows the top levels only.  Below them each node has few rows, so Spark brings these
together and the branch under it is grown in one task.  All levels choose among the same
thresholds, by the same rule, and the tree is stored and loaded as a ``pyspark.ml`` model.

The functions that run inside tasks are sent along with them, so executors don't need this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.session import new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Levels that pyspark.ml grows at first, and by how many more if a branch has too many rows.
TOP_LEVELS, MORE_LEVELS = 8, 3
#: Different rows that a branch grown in one task may have.
BRANCH_ROWS = 1_000_000
#: Rows of a partition while the top is grown.
TOP_PARTITION_ROWS = 100_000
#: Nodes whose class counts are held at a time.
_NODES_AT_ONCE = 2048
#: Rows per node below which cuts are found from the rows instead of whole bins.
_FEW_ROWS = 100

NODE = ("id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double, leftChild int, "
        "rightChild int, split struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>")
BRANCH = "leaf int, node int, left int, feature int, bin int, gain double, impurity double, counts array<double>"


def thresholds(examples: DataFrame, width: int, max_bins: int) -> list[list[float]]:
    """At most ``max_bins - 1`` thresholds of each feature, with about as many rows between any two."""
    shares = F.array(*[F.lit(i / max_bins) for i in range(1, max_bins)])
    found = examples.agg(*[F.percentile_approx(F.get("features", F.lit(j)), shares, F.lit(10_000)) for j in range(width)]).first()
    return [sorted(set(values)) for values in found]


def _binner(cuts: list[list[float]]) -> Callable:
    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
            # A value equal to a threshold is on its left.
            bins = np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)], axis=1).astype(np.int8)
            rows = pa.ListArray.from_arrays(np.arange(0, bins.size + 1, len(cuts), np.int32), bins.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("label"), rows], ["label", "bins"])

    return to_bins


def _cuts_by_bin(node: np.ndarray, value: np.ndarray, labels: np.ndarray, weights: np.ndarray, counts: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Best cut of each node by one feature, from the class counts of every bin."""
    n, classes = counts.shape
    held = np.bincount((node * n_bins + value) * classes + labels, weights, n * n_bins * classes)
    return best_cuts(held.reshape(n, n_bins, classes), counts)


def best_cuts(held: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Value and last bin on the left of the best cut, from the class counts of each node's bins."""
    left = held.cumsum(1)[:, :-1]
    score = _purity(left, counts[:, None] - left)
    at = score.argmax(1)
    return score[np.arange(len(counts)), at], at


def _purity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_left, n_right = left.sum(-1), right.sum(-1)
    score = (left ** 2).sum(-1) / np.maximum(n_left, 1) + (right ** 2).sum(-1) / np.maximum(n_right, 1)
    score[(n_left == 0) | (n_right == 0)] = -np.inf
    return score


class _NodeRows:
    """Rows of some nodes, in order of node and class, for finding cuts without a count per bin and class.

    Gini impurity takes the sum of the squared class counts on either side of a cut.  In order
    of class and bin, each row adds ``w * (2 * before + w)`` to that sum on the left, where
    ``before`` is the weight of its class so far; in order of bin, these parts add up to the
    sum at every cut.  The right side follows from the totals.
    """

    def __init__(self, node: np.ndarray, labels: np.ndarray, weights: np.ndarray, counts: np.ndarray, n_bins: int) -> None:
        self.node, self.weights, self.n_bins = node, weights, n_bins
        self.total, self.squares = counts.sum(1), (counts ** 2).sum(1)
        self.total_before, self.squares_before = self.total.cumsum() - self.total, self.squares.cumsum() - self.squares
        each = node * counts.shape[1] + labels
        self.of_class, self.twice_before = counts.ravel()[each], 2 * (counts.cumsum() - counts.ravel())[each]
        self.bits = len(node).bit_length()
        self.place = np.arange(len(node))
        self.class_bins, self.node_bins = each * n_bins, node * n_bins
        self.goes_on = node[1:] == node[:-1]

    def _sorted(self, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells in order, and where each was."""
        key = (cell << self.bits) | self.place
        key.sort()
        return key >> self.bits, key & ((1 << self.bits) - 1)

    def best_cuts(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value and last bin on the left of each node's best cut by a feature with these bins."""
        cell, at = self._sorted(self.class_bins + value)
        weights = self.weights[at]
        squares = weights * (2 * weights.cumsum() - weights - self.twice_before)
        cell, at = self._sorted(cell - self.class_bins + self.node_bins)
        last = np.flatnonzero(self.goes_on & (cell[1:] != cell[:-1]))
        best, cut = np.full(len(self.total), -np.inf), np.zeros(len(self.total), np.int64)
        if len(last):
            of = self.node[last]
            n_left = weights[at].cumsum()[last] - self.total_before[of]
            left = squares[at].cumsum()[last] - self.squares_before[of]
            shared = (weights * self.of_class)[at].cumsum()[last] - self.squares_before[of]
            score = left / n_left + (self.squares[of] - 2 * shared + left) / (self.total[of] - n_left)
            first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            best[of[first]] = np.maximum.reduceat(score, first)
            top = np.flatnonzero(score == best[of])[::-1]  # of equal cuts, the first one stays
            cut[of[top]] = cell[last[top]] - self.node_bins[last[top]]
        return best, cut


def _counts(cell: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(cell, weights, n).astype(np.int64)


def grow_branch(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, levels: int, classes: int, n_bins: int,
    tried: int | None = None, random: np.random.Generator | None = None,
) -> dict[str, np.ndarray]:
    """Grow a tree of at most ``levels`` levels below its root, by Gini impurity.

    Each node chooses among all features, or among ``tried`` of them drawn by ``random``.
    Returns its nodes, a level after the other: class ``counts``, ``gain``, ``impurity``,
    and for inner nodes the ``left`` child (the right one is next to it), ``feature`` and
    ``bin``: rows up to this bin go left.  Other nodes have ``left`` -1.
    """
    first, out, width = 0, [], bins.shape[1]
    order = np.argsort(labels, kind="stable")  # rows stay in order of node and class
    bins, labels, weights = bins[order], labels[order].astype(np.int64), weights[order].astype(np.int64)
    node = np.zeros(len(labels), np.int64)
    counts = _counts(labels, weights, classes)[None]
    total = counts.sum(1)
    mixed = np.flatnonzero(counts.max(1) < total)  # rows of one class need no split; ``node`` numbers the others
    for level in range(levels + 1):
        n = len(counts)
        best, feature, cut = np.full(n, -np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
        if level == levels:
            mixed = mixed[:0]
        starts = np.searchsorted(node, np.arange(0, len(mixed) + _NODES_AT_ONCE, _NODES_AT_ONCE))
        for i, a in enumerate(range(0, len(mixed), _NODES_AT_ONCE)):
            rows, some = slice(starts[i], starts[i + 1]), mixed[a:a + _NODES_AT_ONCE]
            at, held = node[rows] - a, bins[rows].ravel()
            row = np.arange(0, len(held), width)
            few = _NodeRows(at, labels[rows], weights[rows], counts[some], n_bins) if len(at) < _FEW_ROWS * len(some) else None
            choice = None if tried is None else random.random((len(some), width)).argsort(1)[:, :tried]
            for j in range(width if tried is None else choice.shape[1]):
                of = np.full(len(some), j) if tried is None else choice[:, j]
                values = held[row + of[at]].astype(np.int64)
                value, where = few.best_cuts(values) if few else _cuts_by_bin(at, values, labels[rows], weights[rows], counts[some], n_bins)
                better = value > best[some]
                best[some[better]], feature[some[better]], cut[some[better]] = value[better], of[better], where[better]
        purity = (counts ** 2).sum(1) / total ** 2
        gain = best / total - purity
        inner = gain > 1e-12
        children = np.cumsum(inner) * 2 - 2
        out.append({"left": np.where(inner, first + n + children, -1), "feature": feature, "bin": cut, "gain": np.where(inner, gain, 0.0),
                    "impurity": 1 - purity, "counts": counts.astype(float)})
        first += n
        if not inner.any():
            break
        # The last node stands for rows whose node stays a leaf.
        goes_right = bins.ravel()[np.arange(0, bins.size, width) + feature[mixed][node]] > cut[mixed][node]
        n = 2 * int(inner.sum())
        child = np.where(inner, children, n)[mixed][node] + goes_right
        counts = _counts(child * classes + labels, weights, (n + 2) * classes)[:n * classes].reshape(n, classes)
        total = counts.sum(1)
        goes_on = counts.max(1) < total
        mixed = np.flatnonzero(goes_on)
        number = np.append(np.where(goes_on, np.cumsum(goes_on) - 1, -1), [-1, -1])[child]
        kept, bits = np.flatnonzero(number >= 0), len(bins).bit_length()
        key = (number[kept] << bits) | kept
        key.sort()
        order, node = key & ((1 << bits) - 1), key >> bits
        bins, labels, weights = bins[order], labels[order], weights[order]
    return without_equal_leaves({name: np.concatenate([part[name] for part in out]) for name in out[0]})


def without_equal_leaves(nodes: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Join leaves side by side that predict the same class, from the bottom up, and number the rest anew."""
    left, predicted = nodes["left"].copy(), nodes["counts"].argmax(1)
    kept = np.ones(len(left), bool)
    while True:
        inner = np.flatnonzero(left >= 0)
        a = left[inner]
        equal = (left[a] < 0) & (left[a + 1] < 0) & (predicted[a] == predicted[a + 1])
        if not equal.any():
            break
        kept[a[equal]] = kept[a[equal] + 1] = False
        left[inner[equal]] = -1
    number = np.cumsum(kept) - 1
    return {name: part[kept] for name, part in nodes.items()} | {"left": np.where(left >= 0, number[left], -1)[kept]}


def _grower(depths: list[int], max_depth: int, classes: int, n_bins: int) -> Callable:
    def grow(rows: pa.Table) -> pa.Table:
        leaf = rows.column("leaf")[0].as_py()
        bins = rows.column("bins").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        labels, weights = rows.column("label").to_numpy().astype(np.int64), rows.column("count").to_numpy().astype(float)
        nodes = grow_branch(bins, labels, weights, max_depth - depths[leaf], classes, n_bins)
        n = len(nodes["left"])
        whole = {"leaf": np.full(n, leaf), "node": np.arange(n)} | {k: nodes[k] for k in ("left", "feature", "bin")}
        counts = pa.ListArray.from_arrays(np.arange(0, n * classes + 1, classes, np.int32), nodes["counts"].ravel())
        return pa.table({k: v.astype(np.int32) for k, v in whole.items()} | {"gain": nodes["gain"], "impurity": nodes["impurity"], "counts": counts})

    return grow


def fit_deep_tree(examples: DataFrame, tree: DecisionTreeClassifier, classes: int, frame: Callable[[DataFrame], DataFrame]) -> DecisionTreeClassificationModel:
    """Fit ``tree`` on ``label, features`` rows.  ``frame`` adds to such rows what pyspark.ml needs."""
    width = examples.select(F.size("features")).first()[0]
    cuts = thresholds(examples, width, tree.getMaxBins())
    binned = examples.select("label", "features").mapInArrow(_binner(cuts), "label double, bins array<tinyint>")
    rows = binned.groupBy("bins", "label").count().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, levels = rows.count(), min(TOP_LEVELS, tree.getMaxDepth())
        framed = frame(rows.withColumn("features", F.col("bins").cast("array<double>"))).coalesce(-(-n // TOP_PARTITION_ROWS))
        while True:
            top = tree.copy({tree.maxDepth: levels, tree.weightCol: "count"}).fit(framed)
            placed = top.transform(framed, {top.predictionCol: "", top.rawPredictionCol: "", top.probabilityCol: "", top.leafCol: "leaf"})
            placed = placed.select(F.col("leaf").cast("int").alias("leaf"), "bins", "label", "count")
            largest = placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
            if largest <= BRANCH_ROWS or levels == tree.getMaxDepth():
                break
            levels = min(levels + MORE_LEVELS, tree.getMaxDepth())
        return _with_branches(top, placed, tree, classes, cuts)
    finally:
        rows.unpersist()


def _with_branches(top: DecisionTreeClassificationModel, placed: DataFrame, tree: DecisionTreeClassifier, classes: int, cuts: list[list[float]]) -> DecisionTreeClassificationModel:
    """Grow a branch at each leaf of ``top`` from the rows that reach it, and load the whole as one tree."""
    spark, max_depth = placed.sparkSession, tree.getMaxDepth()
    path, grown = new_run_dir(spark, "deep-tree"), new_run_dir(spark, "tree-branches")
    top.copy({top.maxDepth: max_depth}).save(path)
    nodes = spark.read.schema(NODE).parquet(f"{path}/data").orderBy("id").collect()  # a few levels
    depth = {0: 0}
    for node in nodes:
        depth |= {child: depth[node.id] + 1 for child in (node.leftChild, node.rightChild) if child >= 0}
    leaves = [node.id for node in nodes if node.leftChild < 0]  # numbered from left to right
    grow = _grower([depth[i] for i in leaves], max_depth, classes, tree.getMaxBins())
    placed.groupBy("leaf").applyInArrow(grow, BRANCH).write.parquet(grown)
    branches = spark.read.schema(BRANCH).parquet(grown)

    # A branch's root takes the place of the leaf; its other nodes are numbered after those of the top.
    sizes = {r["leaf"]: r["n"] for r in branches.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, after = [], len(nodes)
    for leaf, root in enumerate(leaves):
        places.append((leaf, root, after - 1))
        after += sizes[leaf] - 1
    placed_branches = branches.join(F.broadcast(spark.createDataFrame(places, "leaf int, root int, before int")), "leaf")
    inner, child = F.col("left") >= 0, F.col("before") + F.col("left")
    cut = F.get(F.get(F.lit(cuts), F.col("feature")), F.col("bin"))
    below = placed_branches.select(
        F.when(F.col("node") == 0, F.col("root")).otherwise(F.col("before") + F.col("node")).alias("id"),
        (F.array_position("counts", F.array_max("counts")) - 1).cast("double").alias("prediction"),
        "impurity", F.col("counts").alias("impurityStats"),
        F.aggregate("counts", F.lit(0.0), lambda a, b: a + b).cast("long").alias("rawCount"),
        F.when(inner, F.col("gain")).otherwise(-1.0).alias("gain"),
        F.when(inner, child).otherwise(-1).alias("leftChild"), F.when(inner, child + 1).otherwise(-1).alias("rightChild"),
        F.struct(F.when(inner, F.col("feature")).otherwise(-1).alias("featureIndex"),
                 F.when(inner, F.array(cut)).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
                 F.lit(-1).alias("numCategories")).alias("split"))
    above = []
    for node in nodes:
        if node.leftChild >= 0:
            feature, (at,), _ = node.split
            above.append((*node[:-1], (feature, [cuts[feature][int(at)]], -1)))
    whole = below.unionByName(spark.createDataFrame(above, NODE))
    whole.write.mode("overwrite").parquet(f"{path}/data")
    return DecisionTreeClassificationModel.load(path)
