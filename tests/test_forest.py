"""Forests on long tables: exact counts, best splits, and a model like that of short tables."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from tabprep.operators import forest
from tabprep.plans import modeling


def test_counts_and_splits_match_a_plain_count():
    rng = np.random.default_rng(5)
    sizes = np.array([8, 4, 2])
    codes = (2 * rng.integers(0, sizes // 2, (3000, 3)) + rng.integers(0, 2, (3000, 1))).astype(np.uint8)
    blocks = [(0, codes[:1000].tobytes()), (7, codes[1000:].tobytes())]
    # The root is split after bin 0 of feature 1; both children may split by features 2 and 0.
    path = [(np.array([1]), np.array([1], np.uint8), np.array([0, 1]))]
    subset = np.array([[2, 0], [0, 2]])
    ((tree, counts),) = forest.class_counts(blocks, sizes, 3, [path], [subset])
    table = forest.bootstrap_weights()
    weight = np.concatenate(
        [table[np.random.default_rng((3, 0, b)).integers(0, 65536, n, np.uint16)] for b, n in ((0, 1000), (7, 2000))]
    )
    node = codes[:, 1] > 1
    plain = [np.bincount(codes[node == i, f], weight[node == i], sizes[f]) for i, f in ((0, 2), (1, 0), (0, 0), (1, 2))]
    assert tree == 0 and counts.tolist() == np.concatenate(plain).tolist()

    feature, after, gain, left, right = forest.best_splits(counts, subset, sizes)
    for i, by_bin in enumerate((plain[2], plain[1])):
        by_bin = by_bin.reshape(-1, 2)
        halves = [(by_bin[: k + 1].sum(0), by_bin[k + 1 :].sum(0)) for k in range(3)]
        whole = by_bin.sum()
        gains = [forest.gini(by_bin.sum(0)) - sum(h.sum() / whole * forest.gini(h) for h in pair) for pair in halves]
        k = int(np.argmax(gains))
        assert (feature[i], after[i]) == (0, k) and np.isclose(gain[i], gains[k])
        assert left[i].tolist() == halves[k][0].tolist() and right[i].tolist() == halves[k][1].tolist()


def test_a_long_table_gives_a_forest_like_that_of_a_short_one(spark, monkeypatch):
    x = F.hash("id") % 1000
    rows = spark.range(6000).select(
        (x / 10).alias("a"),
        (F.hash("id", F.lit(1)) % 7).alias("b"),
        F.lit(1.0).alias("same"),
        ((x > 300) | (F.hash("id", F.lit(2)) % 10 == 0)).cast("int").alias("label"),
    )
    models = []
    for short in (10_000, 1_000):
        monkeypatch.setattr(forest, "SHORT_TABLE_ROWS", short)
        models.append(modeling.find_forest(modeling.forest_on_columns(["a", "b", "same"], "label").fit(rows)))
    short, long = models
    assert isinstance(long, RandomForestClassificationModel) and long.getNumTrees == short.getNumTrees == 100
    assert all(0 < t.depth <= 10 for t in long.trees)
    assert np.allclose(long.featureImportances.toArray(), short.featureImportances.toArray(), atol=0.1)
    test = modeling.VectorAssembler(inputCols=["a", "b", "same"], outputCol="features").transform(rows)
    right = [m.transform(test).where("prediction = label").count() / 6000 for m in models]
    assert right[1] >= right[0] - 0.01
