"""Random forests of deep trees, and single trees on many rows, kept as a table.

The nodes of a forest grow with the rows times the trees, far beyond what fits on Spark's
driver.  Here no step holds the forest, or a whole tree of one on many rows: the rows are
packed into blocks, each block draws its part of every tree's bootstrap sample, and a tree
(or, on many rows, each branch of it) is grown in one task from the rows that reach it.
A decision tree is grown the same way, from every row once and with all features tried.
The branches are rows of a table, which is the model.  For predictions the table meets the
blocks of the rows to be predicted, and the trees' votes are added up per row.

The functions that run inside tasks are sent along with them, so executors don't need this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators.deep_trees import best_cuts, grow_branch, thresholds
from gradeflow.session import new_run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Different rows that a branch grown in one task may have: one of many trees, or the only tree, whose branches are all there is to share out.
BRANCH_ROWS, TREE_BRANCH_ROWS = 2_000_000, 100_000
#: Different rows of a block.
BLOCK_ROWS = 1_000_000
#: Rows whose votes are added up together.
SLICE_ROWS = 25_000
#: Trees that vote on a block in one task, 255 at most.
TREES_AT_ONCE = 10
#: Tasks that the branches or votes are spread over at most.
MOST_TASKS = 4000

# ``left`` holds the left child of each node (the right one is next to it) or -1, ``cell`` and ``weight``
# the leaves' class counts other than 0.  Branch -1 is the top of a tree: its leaf i is the root of branch i.
# Tree -1 holds the thresholds.
FOREST = ("tree int, branch int, nodes long, depth int, left binary, feature binary, bin binary, class binary, cell binary, "
          "weight binary, cuts array<array<double>>, classes int")
NODE = "node_id int, depth int, feature int, threshold double, prediction double, is_leaf boolean"
BLOCK = "block long, bins binary, labels binary, counts binary"
_ARROW = pa.schema([("tree", pa.int32()), ("branch", pa.int32()), ("nodes", pa.int64()), ("depth", pa.int32()),
                    *((name, pa.binary()) for name in ("left", "feature", "bin", "class", "cell", "weight")),
                    ("cuts", pa.list_(pa.list_(pa.float64()))), ("classes", pa.int32())])


def binned(features_col: str, cuts: list[list[float]]) -> str:
    """SQL for the bin of each feature: how many thresholds are below its value."""
    sizes = [f"cast(size(filter(array({', '.join(f'{c!r}D' for c in some)}), t -> t < get(`{features_col}`, {j}))) as tinyint)"
             for j, some in enumerate(cuts)]
    return f"array({', '.join(sizes)})"


def _blocks(rows: DataFrame) -> DataFrame:
    """Pack ``bins, label, count`` rows into blocks and store them, so that they stay as they are."""
    most = BLOCK_ROWS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, block = [], 0, TaskContext.get().partitionId() << 32

        def whole() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            bins = b"".join(c.flatten().to_numpy().tobytes() for c in rows.column("bins").chunks)
            labels, counts = rows.column("label").to_numpy().astype(np.int8), rows.column("count").to_numpy()
            return pa.RecordBatch.from_pydict({"block": [block], "bins": [bins], "labels": [labels.tobytes()], "counts": [counts.tobytes()]})

        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= most:
                yield whole()
                held, n, block = [], 0, block + 1
        if n:
            yield whole()

    path = new_run_dir(rows.sparkSession, "row-blocks")
    rows.select("bins", "label", "count").mapInArrow(pack, BLOCK).write.parquet(path)
    return rows.sparkSession.read.schema(BLOCK).parquet(path)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def leaves_reached(left: np.ndarray, feature: np.ndarray, cut: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The leaf that each row of ``bins`` ends in."""
    at = np.zeros(len(bins), np.int32)
    if left[0] < 0 or not len(bins):
        return at
    nodes = left.astype(np.int64) << 32 | feature.astype(np.int64) << 8 | cut  # one lookup gives all of a node
    values, rows = bins.ravel(), np.arange(len(bins))
    first, node = rows * bins.shape[1], np.full(len(bins), nodes[0])
    while len(rows):
        reached = (node >> 32) + (values[first + (node >> 8 & 0xFFFFFF)] > (node & 0xFF))
        node = nodes[reached]
        goes_on = node >= 0
        at[rows[~goes_on]] = reached[~goes_on]
        rows, first, node = rows[goes_on], first[goes_on], node[goes_on]
    return at


@dataclass
class Growth:
    """How the trees of a forest are grown."""

    trees: int
    max_depth: int
    n_bins: int
    classes: int
    width: int
    seed: int
    #: Whether it is a single tree, grown from the rows as they are, in which every node chooses among all features.
    alone: bool = False

    @property
    def tried(self) -> int:
        return self.width if self.alone else int(np.ceil(np.sqrt(self.width)))

    @property
    def branch_rows(self) -> int:
        return TREE_BRANCH_ROWS if self.alone else BRANCH_ROWS

    def samples(self, block: dict, tops: list[dict]) -> Iterator[tuple]:
        """A block's part of each tree's bootstrap sample: tree, leaf of its top, bins, labels and weights."""
        bins = np.frombuffer(block["bins"], np.int8).reshape(-1, self.width)
        labels, counts = np.frombuffer(block["labels"], np.int8), np.frombuffer(block["counts"], np.int64)
        for tree, top in enumerate(tops):
            weights = counts if self.alone else np.random.default_rng([self.seed, tree, block["block"]]).poisson(counts)
            drawn = np.flatnonzero(weights)
            held = bins.take(drawn, 0)
            yield tree, leaves_reached(top["left"], top["feature"], top["bin"], held), held, labels[drawn], weights[drawn]


def _grow_tops(blocks: DataFrame, growth: Growth, n_rows: int) -> list[dict]:
    """The upper nodes of each tree, until no leaf has more rows than a branch may have."""
    one = {"left": np.array([-1], np.int32), "feature": np.zeros(1, np.int64), "bin": np.zeros(1, np.int64), "class": np.zeros(1, np.int64), "depth": np.zeros(1, np.int64)}
    tops = [dict(one) for _ in range(growth.trees)]
    large = {(tree, 0) for tree in range(growth.trees) if n_rows > growth.branch_rows and growth.max_depth}
    cells = (growth.tried, growth.n_bins, growth.classes + 1)

    def features(tree: int, leaf: int) -> np.ndarray:
        return np.arange(growth.width) if growth.alone else np.random.default_rng([growth.seed, tree, leaf, 1]).permutation(growth.width)[:growth.tried]

    while large:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _records(batches):
                for tree, leaf, bins, labels, weights in growth.samples(block, tops):
                    out = []
                    for i in np.unique(leaf):
                        if (tree, i) in large:
                            rows, held = leaf == i, np.zeros(cells)
                            for j, f in enumerate(features(tree, i)):
                                value = bins[rows, f].astype(np.int64)
                                held[j, :, :-1] = np.bincount(value * growth.classes + labels[rows], weights[rows], growth.n_bins * growth.classes).reshape(growth.n_bins, -1)
                                held[j, :, -1] = np.bincount(value, minlength=growth.n_bins)
                            out.append((tree, int(i), held.tobytes()))
                    if out:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["tree", "leaf", "held"])

        def choose(rows: pa.Table) -> pa.Table:
            tree, leaf = rows.column("tree")[0].as_py(), rows.column("leaf")[0].as_py()
            held = sum(np.frombuffer(v.as_py()).reshape(cells) for v in rows.column("held"))
            counts = held[:, :, :-1].sum(1)
            value, cut = best_cuts(held[:, :, :-1], counts)
            j = int(value.argmax())
            gain = value[j] / counts[j].sum() - (counts[j] ** 2).sum() / counts[j].sum() ** 2
            on_left = held[j, :cut[j] + 1, -1].sum()
            found = (tree, leaf, int(features(tree, leaf)[j]), int(cut[j]), int(counts[j].argmax()), float(gain), int(on_left), int(held[j, :, -1].sum() - on_left))
            return pa.Table.from_arrays([pa.array([v]) for v in found], ["tree", "leaf", "feature", "bin", "class", "gain", "on_left", "on_right"])

        counted = blocks.mapInArrow(count, "tree long, leaf long, held binary")
        splits = counted.groupBy("tree", "leaf").applyInArrow(choose, "tree long, leaf long, feature long, bin long, class long, gain double, on_left long, on_right long")
        found, large = splits.collect(), set()  # a few per tree
        for s in found:
            if s["gain"] > 1e-12:
                top, leaf = tops[s["tree"]], s["leaf"]
                child, depth = len(top["left"]), top["depth"][leaf] + 1
                top = {"left": np.append(top["left"], [-1, -1]).astype(np.int32), "depth": np.append(top["depth"], [depth, depth])} | {
                    name: np.append(top[name], [0, 0]) for name in ("feature", "bin", "class")}
                top["left"][leaf], top["feature"][leaf], top["bin"][leaf], top["class"][leaf] = child, s["feature"], s["bin"], s["class"]
                tops[s["tree"]] = top
                large |= {(s["tree"], child + i) for i, n in enumerate((s["on_left"], s["on_right"])) if n > growth.branch_rows and depth < growth.max_depth}
    return tops


def _spread(growth: Growth, tops: list[dict]) -> Callable:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _records(batches):
            for tree, leaf, bins, labels, weights in growth.samples(block, tops):
                for i in np.unique(leaf):
                    rows = leaf == i
                    parts = bins[rows], labels[rows], weights[rows].astype(np.int32)
                    yield pa.RecordBatch.from_pydict({
                        "tree": pa.array([tree], pa.int32()), "branch": pa.array([i], pa.int32()), "block": [block["block"]],
                        **{name: [part.tobytes()] for name, part in zip(("bins", "labels", "weights"), parts)}})

    return spread


def _grower(growth: Growth, tops: list[dict]) -> Callable:
    def grow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")  # the same order whenever the task runs
        tree, branch = rows.column("tree")[0].as_py(), rows.column("branch")[0].as_py()

        def whole(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(v.as_py(), kind) for v in rows.column(name)])

        above = int(tops[tree]["depth"][branch])
        random = np.random.default_rng([growth.seed, tree, branch, 2])
        nodes = grow_branch(whole("bins", np.int8).reshape(-1, growth.width), whole("labels", np.int8).astype(np.int64), whole("weights", np.int32).astype(float),
                            growth.max_depth - above, growth.classes, growth.n_bins, None if growth.alone else growth.tried, random)
        left, counts = nodes["left"], nodes["counts"]
        depth, level = above, np.zeros(1, np.int64)
        while len(level := level[left[level] >= 0]):
            depth, level = depth + 1, np.concatenate([left[level], left[level] + 1])
        cell = np.flatnonzero(np.where(left[:, None] < 0, counts, 0))
        held = {"left": left.astype(np.int32), "feature": nodes["feature"].astype(np.int16), "bin": nodes["bin"].astype(np.int8),
                "class": counts.argmax(1).astype(np.int8), "cell": cell.astype(np.int64), "weight": counts.ravel()[cell]}
        return pa.Table.from_pylist([{"tree": tree, "branch": branch, "nodes": len(left), "depth": depth} | {k: v.tobytes() for k, v in held.items()}], _ARROW)

    return grow


def fit_deep_forest(examples: DataFrame, num_trees: int, max_depth: int, max_bins: int, seed: int, classes: int) -> DeepForest:
    """Fit a forest on all ``label, features`` rows: Gini impurity, bootstrap samples as large as
    the rows, and the square root of the number of features tried per node."""
    return _fit(examples, max_bins, lambda width: Growth(num_trees, max_depth, max_bins, classes, width, seed))


def fit_table_tree(examples: DataFrame, max_depth: int, max_bins: int, classes: int) -> DeepForest:
    """Fit a decision tree on all ``label, features`` rows by Gini impurity."""
    return _fit(examples, max_bins, lambda width: Growth(1, max_depth, max_bins, classes, width, 0, alone=True))


def _fit(examples: DataFrame, max_bins: int, growth_for: Callable[[int], Growth]) -> DeepForest:
    spark = examples.sparkSession
    width = examples.select(F.size("features")).first()[0]
    cuts = thresholds(examples, width, max_bins)
    growth = growth_for(width)
    blocks = _blocks(examples.select("label", F.expr(binned("features", cuts)).alias("bins")).groupBy("bins", "label").count())
    n_rows = blocks.agg(F.sum(F.length("labels"))).first()[0]
    tops = _grow_tops(blocks, growth, n_rows)
    tasks = min(MOST_TASKS, sum(int((top["left"] < 0).sum()) for top in tops))
    drawn = blocks.mapInArrow(_spread(growth, tops), "tree int, branch int, block long, bins binary, labels binary, weights binary")
    path = new_run_dir(spark, "forest")
    drawn.repartition(tasks, "tree", "branch").groupBy("tree", "branch").applyInArrow(_grower(growth, tops), FOREST).write.parquet(path)
    above = [(-1, -1, 0, 0, *[None] * 6, cuts, growth.classes)]
    for tree, top in enumerate(tops):
        held = top["left"], top["feature"].astype(np.int16), top["bin"].astype(np.int8), top["class"].astype(np.int8)
        above.append((tree, -1, int((top["left"] >= 0).sum()), 0, *(bytearray(part.tobytes()) for part in held), *[None] * 4))
    spark.createDataFrame(above, FOREST).coalesce(1).write.mode("append").parquet(path)
    return DeepForest(spark, path)


class DeepForest:
    """A forest whose branches are the rows of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.table = spark.read.schema(FOREST).parquet(path)
        settings = self.table.where("tree = -1").first()
        self.cuts, self.numClasses, self.numFeatures = settings["cuts"], settings["classes"], len(settings["cuts"])

    def save(self, path: str) -> None:
        """Write the forest to ``path``, replacing a model there."""
        self.table.write.mode("overwrite").parquet(path)

    def trees(self) -> DataFrame:
        """One row per tree: size, depth and leaves."""
        nodes = F.sum("nodes")
        return self.table.where("tree >= 0").groupBy(F.col("tree").alias("tree_id")).agg(
            nodes.cast("int").alias("nodes"), F.max("depth").alias("depth"), ((nodes + 1) / 2).cast("int").alias("leaves"))

    def nodes(self) -> DataFrame:
        """The nodes of the first tree, its root being node 0 of depth 0."""
        branches = self.table.where("tree = 0")
        top = branches.where("branch = -1").first()
        left = np.frombuffer(top["left"], np.int32)
        # A branch's root takes the place of the leaf above; its other nodes are numbered after those of the branches before it.
        depth, places, after = _depths(left), {-1: (0, 0, 0)}, len(left)
        for row in branches.where("branch >= 0").select("branch", "nodes").orderBy("branch").collect():  # one row for thousands of examples
            places[row["branch"]] = row["branch"], after - 1, int(depth[row["branch"]])
            after += row["nodes"] - 1
        return branches.mapInArrow(_lister(places, self.cuts), NODE)

    def predict(self, df: DataFrame, prediction_col: str, features_col: str, shares: bool = False) -> DataFrame:
        """Add the class that most trees vote for or, with ``shares``, the one with the largest
        average share in the leaves reached; ties go to the smallest.

        Rows in the same bins get the same prediction, so each set of bins is predicted once.
        """
        framed = df.withColumn("_bins", F.expr(binned(features_col, self.cuts)))
        found = self._predicted(framed.select(F.col("_bins").alias("bins")), shares)
        return framed.join(found.select(F.col("bins").alias("_bins"), F.col("prediction").alias(prediction_col)), "_bins", "left").drop("_bins")

    def _predicted(self, rows: DataFrame, shares: bool) -> DataFrame:
        spark, width, classes = rows.sparkSession, self.numFeatures, self.numClasses
        path = new_run_dir(spark, "different-rows")
        rows.groupBy("bins").agg(F.lit(0.0).alias("label"), F.count(F.lit(1)).alias("count")).write.parquet(path)
        different = spark.read.schema("bins array<tinyint>, label double, count long").parquet(path)
        # Every block meets the whole forest, which is much larger, so there are no more blocks than need be.
        blocks = _blocks(different.coalesce(max(1, -(-different.count() // BLOCK_ROWS))))
        n_trees = self.table.agg(F.max("tree")).first()[0] + 1
        groups = -(-n_trees // TREES_AT_ONCE)
        each = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
        voters = self.table.where("tree >= 0").select((F.col("tree") % groups).alias("group"), "tree", "branch", "left", "feature", "bin", *(("cell", "weight") if shares else ("class",)))
        ids = blocks.select("block")
        met = ids.join(voters).unionByName(blocks.select("block", each, F.lit(-1).alias("tree"), F.lit(-1).alias("branch"), "bins"), allowMissingColumns=True)
        tasks = max(1, min(MOST_TASKS, groups * ids.count()))
        ordered = met.repartition(tasks, "block", "group").sortWithinPartitions("block", "group", "tree", "branch")
        votes = ordered.mapInArrow(_voter(width, classes, shares, SLICE_ROWS), "block long, slice int, group int, bins binary, votes binary")
        path = new_run_dir(spark, "forest-votes")
        votes.groupBy("block", "slice").applyInArrow(_adder(width, classes, shares), "bins array<tinyint>, prediction double").write.parquet(path)
        return spark.read.schema("bins array<tinyint>, prediction double").parquet(path)


def _depths(left: np.ndarray) -> np.ndarray:
    """Levels between each node and the root."""
    depth, level = np.zeros(len(left), np.int32), np.zeros(1, np.int64)
    while len(level := level[left[level] >= 0]):
        below = np.concatenate([left[level], left[level] + 1])
        depth[below] = np.tile(depth[level] + 1, 2)
        level = below
    return depth


def _lister(places: dict[int, tuple[int, int, int]], cuts: list[list[float]]) -> Callable:
    """Lists nodes.  ``places``: for each branch the number of its root, what is added to those of its other nodes, and the root's depth."""
    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in _records(batches):
            left, feature, cut, predicted = (np.frombuffer(record[name], kind) for name, kind in (("left", np.int32), ("feature", np.int16), ("bin", np.int8), ("class", np.int8)))
            root, before, above = places[record["branch"]]
            number = np.arange(len(left), dtype=np.int32) + before
            number[0] = root
            leaf = left < 0
            limits = np.array([c + [0.0] * (max(map(len, cuts)) + 1 - len(c)) for c in cuts])[feature, cut]
            kept = ~leaf if record["branch"] < 0 else np.ones(len(left), bool)  # the top's leaves are the branches' roots
            columns = (number, _depths(left) + np.int32(above), pa.array(feature.astype(np.int32), mask=leaf), pa.array(limits, mask=leaf), predicted.astype(float), leaf)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in NODE.split(", ")]).filter(pa.array(kept))

    return nodes_of


def _voter(width: int, classes: int, shares: bool, slice_rows: int) -> Callable:
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None

        def slices() -> Iterator[pa.RecordBatch]:
            for i, a in enumerate(range(0, len(bins), slice_rows)):
                b = a + slice_rows
                yield pa.RecordBatch.from_pydict({"block": [key[0]], "slice": pa.array([i], pa.int32()), "group": pa.array([key[1]], pa.int32()),
                                                  "bins": [bins[a:b].tobytes() if key[1] == 0 else b""], "votes": [total[a:b].tobytes()]})

        for record in _records(batches):
            if record["tree"] < 0:  # the rows come first, then each tree's top and its branches
                if key:
                    yield from slices()
                key = record["block"], record["group"]
                bins = np.frombuffer(record["bins"], np.int8).reshape(-1, width)
                total = np.zeros((len(bins), classes), _kind(shares))
                continue
            nodes = [np.frombuffer(record[name], kind) for name, kind in (("left", np.int32), ("feature", np.int16), ("bin", np.int8))]
            if record["branch"] < 0:
                branch = leaves_reached(*nodes, bins)
                continue
            rows = np.flatnonzero(branch == record["branch"])
            leaf = leaves_reached(*nodes, bins[rows])
            if shares:
                held = np.zeros((len(nodes[0]), classes))
                held.ravel()[np.frombuffer(record["cell"], np.int64)] = np.frombuffer(record["weight"], np.float64)
                reached = held[leaf]
                total[rows] += reached / reached.sum(1, keepdims=True)
            else:
                total[rows, np.frombuffer(record["class"], np.int8)[leaf]] += 1
        if key:
            yield from slices()

    return vote


def _kind(shares: bool) -> type:
    """How the votes of a few trees are held."""
    return np.float64 if shares else np.uint8


def _adder(width: int, classes: int, shares: bool) -> Callable:
    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("group")
        bins = np.frombuffer(rows.column("bins")[0].as_py(), np.int8)
        n = len(bins) // width
        total = np.zeros(n * classes)
        for votes in rows.column("votes"):
            total += np.frombuffer(votes.as_py(), _kind(shares))
        lists = pa.ListArray.from_arrays(np.arange(0, n * width + 1, width, np.int32), bins)
        return pa.Table.from_arrays([lists, pa.array(total.reshape(n, classes).argmax(1).astype(float))], ["bins", "prediction"])

    return add
