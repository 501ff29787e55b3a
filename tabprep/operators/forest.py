"""A random forest classifier for tables of any length.

``RandomForestClassifier`` keeps about 2 KB for each row while 100 trees grow, and reads
all of it once per level. ``LongTableForest`` grows the same kind of forest on rows packed
to one byte per feature: every level is one Spark job in which tasks count the classes of
their rows for each node, the counts are added up per tree, and each tree's best splits are
chosen from the sums. Only those splits reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, functions as F

from tabprep.session import fresh_work_folder

# Up to this many rows (2 GB while 100 trees grow) memory holds them all, and the inherited fit is quicker.
SHORT_TABLE_ROWS = 1_000_000
# Rows counted at a time: enough to outweigh the table of counts that each block adds to.
BLOCK_ROWS = 100_000
# Rows that one task counts: each task sends its own counts of every node.
ROWS_PER_COUNT = 1_000_000
# Rows from which the places of possible splits are read, as the inherited fit does with 10,000.
CUT_ROWS = 50_000

NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,"
    " rawCount: bigint, gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` rising thresholds that part ``values`` into groups of like size."""
    found, counts = np.unique(values, return_counts=True)
    last = np.arange(len(found) - 1)
    if len(found) > bins:
        shares = np.arange(1, bins) * counts.sum() / bins
        last = np.unique(np.searchsorted(counts.cumsum(), shares).clip(max=len(found) - 2))
    return np.unique((found[last] + found[last + 1]) / 2) if len(found) > 1 else np.empty(0)


def pack(batches: Iterator[pa.RecordBatch], cuts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows as numbered blocks: a byte ``2 * bin + label`` per row and feature."""
    number, parts = TaskContext.get().partitionId() << 32, []

    def block() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"block": [number], "codes": [np.concatenate(parts).tobytes()]})

    for batch in batches:
        values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
        label = batch.column(1).to_numpy(zero_copy_only=False)
        if not np.isfinite(values).all() or not np.isin(label, (0, 1)).all():
            raise ValueError("a forest needs finite features and labels 0 and 1")
        label = label.astype(np.uint8)
        codes = [2 * np.searchsorted(c, values[:, i]).astype(np.uint8) + label for i, c in enumerate(cuts)]
        parts.append(np.stack(codes, axis=1))
        if sum(map(len, parts)) >= BLOCK_ROWS:
            yield block()
            number, parts = number + 1, []
    if parts:
        yield block()


def bootstrap_weights() -> np.ndarray:
    """How often a row is drawn (Poisson with mean 1), for each of 65,536 equally likely numbers."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(upto, (np.arange(65536) + 0.5) / 65536).astype(np.float64)


def cell_starts(subset: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where the counts of each node begin, a row for each place in the nodes' subsets, and where they end."""
    return np.pad(sizes[subset.T].cumsum(axis=1), ((0, 0), (1, 0)))


def class_counts(blocks, sizes: np.ndarray, seed: int, paths: list, subsets: list):
    """(tree, counts) over the given blocks; counts are by place in the node's subset, node and code.

    ``sizes`` holds the number of codes of each feature. ``paths`` holds per tree the splits of
    each level so far: feature, highest code that goes left, and the two children's places in the
    next level (-1: a leaf). ``subsets`` holds the features that each node of this level may split by.
    """
    table = bootstrap_weights()
    blocks = [(number, np.frombuffer(codes, np.uint8)) for number, codes in blocks]
    # All places are valid; "clip" only spares numpy a copy.
    for tree, (path, subset) in enumerate(zip(paths, subsets)):
        if not len(subset) or not blocks:
            continue
        features, starts = subset.T.copy(), cell_starts(subset, sizes)
        totals = [np.zeros(s[-1]) for s in starts]
        for number, codes in blocks:
            draws = np.random.default_rng((seed, tree, number))
            weight = table.take(draws.integers(0, 65536, len(codes) // len(sizes), np.uint16), mode="clip")
            row = np.flatnonzero(weight)
            weight = weight.take(row, mode="clip")
            row *= len(sizes)
            node = np.zeros(len(row), np.int64)
            for feature, highest, children in path:
                at = feature.take(node, mode="clip")
                at += row
                right = codes.take(at, mode="clip") > highest.take(node, mode="clip")
                node *= 2
                node += right
                node = children.take(node, mode="clip")
                if children.min() < 0:
                    inner = np.flatnonzero(node >= 0)
                    node, row, weight = (v.take(inner, mode="clip") for v in (node, row, weight))
            for feature, start, total in zip(features, starts, totals):
                at = feature.take(node, mode="clip")
                at += row
                cell = start.take(node, mode="clip")
                cell += codes.take(at, mode="clip")
                total += np.bincount(cell, weight, len(total))
        yield tree, np.concatenate(totals).astype(np.int64)


def gini(counts: np.ndarray) -> np.ndarray:
    return 1 - np.square(counts / np.maximum(counts.sum(-1, keepdims=True), 1)).sum(-1)


def best_splits(counts: np.ndarray, subset: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per node: the best feature of its subset, the bin to split after, the gain, and the classes left and right."""
    best: tuple = ()
    for feature, start in zip(subset.T, cell_starts(subset, sizes)):
        part, counts = np.split(counts, [start[-1]])
        first, bins = start[:-1] // 2, np.diff(start) // 2
        upto = np.pad(part.reshape(-1, 2).cumsum(axis=0), ((1, 0), (0, 0)))
        left = upto[1:] - upto[first].repeat(bins, axis=0)
        every = upto[first + bins] - upto[first]
        right = every.repeat(bins, axis=0) - left
        n_left, n_right = left.sum(-1), right.sum(-1)
        n = np.maximum(n_left + n_right, 1)
        gain = gini(every).repeat(bins) - n_left / n * gini(left) - n_right / n * gini(right)
        gain[(n_left == 0) | (n_right == 0)] = -1
        # Of equal gains the first counts.
        highest = np.flatnonzero(gain == np.maximum.reduceat(gain, first).repeat(bins))
        at = highest[np.searchsorted(highest, first)]
        found = (feature, at - first, gain[at], left[at], right[at])
        if best:
            better = found[2] > best[2]
            found = tuple(np.where(better if f.ndim == 1 else better[:, None], f, b) for f, b in zip(found, best))
        best = found
    return best


def tree_nodes(levels: list, cuts: list[np.ndarray]) -> list[tuple]:
    """A tree's nodes as Spark saves them, parents first. Leaves of one parent that predict alike are merged."""

    def grow(level: int, place: int, counts: np.ndarray) -> tuple:
        prediction = float(counts.argmax())
        # A node that no feature of its subset parts stays a leaf.
        if place >= 0 and levels[level][2][place] > 0:
            feature, code, gain, left, right, children = (column[place] for column in levels[level])
            below = [grow(level + 1, child, c) for child, c in zip(children, (left, right))]
            if below[0][2] or below[1][2] or below[0][0] != below[1][0]:
                return prediction, counts, (feature, code, gain, *below)
        return prediction, counts, None

    nodes: list = []

    def write(node: tuple) -> int:
        prediction, counts, split = node
        number = len(nodes)
        nodes.append(None)
        gain, children, by = -1.0, (-1, -1), (-1, [], -1)
        if split:
            feature, code, gain, *below = split
            children = tuple(write(b) for b in below)
            by = (int(feature), [float(cuts[feature][code])], -1)
        stats = [float(c) for c in counts]
        nodes[number] = (number, prediction, float(gini(counts)), stats, int(sum(stats)), float(gain), *children, by)
        return number

    _, _, _, left, right, _ = (column[0] for column in levels[0])
    write(grow(0, 0, left + right))
    return nodes


class LongTableForest(RandomForestClassifier):
    """``RandomForestClassifier`` for labels 0 and 1 that stays cheap to grow on long tables.

    It takes the same settings and gives the same kind of model: bootstrapped trees, Gini
    impurity, a random subset of sqrt(p) features per node. Every row is counted in every tree.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        n = dataset.count()
        if n <= SHORT_TABLE_ROWS:
            return super()._fit(dataset)
        spark, seed = dataset.sparkSession, self.getSeed() % 2**32
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).alias("y"))
        sample = rows.select("x").sample(min(1.0, CUT_ROWS / n), seed).toArrow().column(0).combine_chunks()
        # A bin and a label share one byte.
        width, bins = len(sample[0]), min(self.getMaxBins(), 128)
        cuts = [cut_points(column, bins) for column in sample.flatten().to_numpy().reshape(-1, width).T]
        sizes = np.array([2 * len(c) + 2 for c in cuts])
        packed = rows.mapInArrow(lambda batches: pack(batches, cuts), "block long, codes binary")
        blocks = packed.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trees = self._grow(blocks, n, sizes, seed)
        finally:
            blocks.unpersist()
        nodes = [(tree, node) for tree, levels in enumerate(trees) for node in tree_nodes(levels, cuts)]
        return self._model(spark.createDataFrame(nodes, NODE_SCHEMA), width)

    def _grow(self, blocks, n: int, sizes: np.ndarray, seed: int) -> list[list]:
        """Per tree and level: feature, bin, gain, classes left and right, and children of every node."""
        context, width = blocks.context, len(sizes)
        tasks = max(context.defaultParallelism, math.ceil(n / ROWS_PER_COUNT))
        rng = np.random.default_rng(seed)
        trees: list[list] = [[] for _ in range(self.getNumTrees())]
        paths: list[list] = [[] for _ in trees]
        open_nodes = [1] * len(trees)
        for level in range(self.getMaxDepth()):
            subsets = [rng.random((k, width)).argsort(1)[:, : math.ceil(math.sqrt(width))] for k in open_nodes]
            state = context.broadcast((paths, subsets))
            found = (
                blocks.coalesce(tasks)
                .mapPartitions(lambda part, state=state: class_counts(part, sizes, seed, *state.value))
                .reduceByKey(np.add, min(len(trees), 4 * context.defaultParallelism))
                .map(lambda found, state=state: (found[0], best_splits(found[1], state.value[1][found[0]], sizes)))
                .collectAsMap()
            )
            state.destroy()
            open_nodes = [0] * len(trees)
            for tree, (feature, code, gain, left, right) in found.items():
                halves = np.stack([left, right], axis=1)
                grows = (gain > 0)[:, None] & (halves.min(-1) > 0) & (level + 1 < self.getMaxDepth())
                children = np.where(grows, grows.cumsum().reshape(grows.shape) - 1, -1)
                trees[tree].append((feature, code, gain, left, right, children))
                paths[tree].append((feature, (2 * code + 1).astype(np.uint8), children.ravel()))
                open_nodes[tree] = int(grows.sum())
            if not any(open_nodes):
                break
        return trees

    def _model(self, nodes: DataFrame, width: int) -> RandomForestClassificationModel:
        """The model with these nodes: a forest of bare roots, saved, given the nodes and loaded again."""
        path = fresh_work_folder(nodes.sparkSession, "forests")
        roots = nodes.sparkSession.range(2).select(
            F.col("id").cast("double").alias(self.getLabelCol()),
            array_to_vector(F.array_repeat(F.lit(0.0), width)).alias(self.getFeaturesCol()),
        )
        super()._fit(roots).write().save(path)
        nodes.write.mode("overwrite").parquet(path + "/data")
        return RandomForestClassificationModel.load(path)
