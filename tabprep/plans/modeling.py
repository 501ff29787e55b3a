"""Random-forest models on prepared tables: split, fit, score, explain.

Training is a distributed random forest: executors aggregate split
statistics for their rows and the driver grows the trees, so the data never
has to fit on one machine. Fitted pipelines are saved under the session's
work folder and reused by later scoring runs over the same input.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabprep.functions.stats import hash_split_is_test
from tabprep.operators.forest import LongTableForest
from tabprep.session import work_folder

# Forest settings: 100 bootstrapped trees, Gini impurity, sqrt(p) features per split.
NUM_TREES = 100
MAX_DEPTH = 10
FOREST_SEED = 46
SPLIT_SEED = 17
TEST_SIZE = 0.3
# Most rows in one partition of the table that a forest is grown on.
ROWS_PER_TASK = 100_000


def with_split(df: DataFrame, key: str, seed: int = SPLIT_SEED, test_size: float = TEST_SIZE) -> DataFrame:
    """Adds ``is_test`` from a seeded hash of the key (independent of partitioning)."""
    return df.withColumn("is_test", hash_split_is_test(F.col(key), seed, test_size))


def forest(label: str, features: str = "features", seed: int = FOREST_SEED, max_depth: int = MAX_DEPTH):
    return LongTableForest(
        labelCol=label,
        featuresCol=features,
        numTrees=NUM_TREES,
        maxDepth=max_depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        subsamplingRate=1.0,
        bootstrap=True,
        seed=seed,
        # More node statistics per pass over the data means fewer passes.
        maxMemoryInMB=1024,
        # Keep each row's current node id with the data (checkpointed every
        # 10 levels) instead of sending the growing trees to every task.
        cacheNodeIds=True,
        checkpointInterval=10,
    )


def spread(rows: DataFrame, key: str, features: list[str | Column]) -> DataFrame:
    """``rows`` dealt and ordered so that growing a forest on them stays cheap however many there are.

    Partitions hold about ``ROWS_PER_TASK`` rows at most, so no task grows with the
    table. Within them rows alike in ``features`` are neighbours: they reach the same
    tree nodes, whose counts then stay in the processor's cache. The rows of a table
    that fits one task are left as they are. Keys should differ.
    """
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("n"))
    total, largest = sizes.agg(F.sum("n"), F.max("n")).first()
    if (total or 0) <= ROWS_PER_TASK:
        return rows
    if largest > ROWS_PER_TASK:
        rows = rows.repartition(math.ceil(total / ROWS_PER_TASK), F.col(f"`{key}`"))
    return rows.sortWithinPartitions(*[F.col(f"`{c}`") if isinstance(c, str) else c for c in features])


def forest_on_columns(feature_cols: list[str], label: str) -> Pipeline:
    """Assembler plus forest over named numeric columns."""
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, forest(label)])


def find_forest(model: PipelineModel) -> RandomForestClassificationModel:
    for stage in reversed(model.stages):
        if isinstance(stage, RandomForestClassificationModel):
            return stage
        if isinstance(stage, PipelineModel):
            return find_forest(stage)
    raise ValueError("model has no fitted forest, so it has no feature importances")


def find_assembler_inputs(model: PipelineModel) -> list[str]:
    for stage in reversed(model.stages):
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
        if isinstance(stage, PipelineModel):
            return find_assembler_inputs(stage)
    raise ValueError("model has no feature assembler")


def with_probability(scored: DataFrame) -> DataFrame:
    """Adds ``p1``, the forest's estimated chance of class 1."""
    return scored.withColumn("p1", vector_to_array(F.col("probability"))[1])


def tree_shapes(model: RandomForestClassificationModel, spark: SparkSession) -> DataFrame:
    """(tree, n_nodes, depth) per tree of a fitted forest."""
    rows = [(i, int(t.numNodes), int(t.depth)) for i, t in enumerate(model.trees)]
    return spark.createDataFrame(rows, "tree bigint, n_nodes bigint, depth bigint")


def top_importances(
    model: RandomForestClassificationModel, names: list[str], spark: SparkSession, top_n: int = 10
) -> DataFrame:
    """(rank, feature, importance) for the ``top_n`` most important features.

    Importances are the forest's mean decrease in impurity, normalised to
    sum to 1; ties are broken by feature name.
    """
    if not hasattr(model, "featureImportances"):
        raise ValueError("model has no feature importances")
    weights = model.featureImportances.toArray().tolist()
    if len(weights) != len(names):
        raise ValueError(f"{len(names)} feature names for {len(weights)} importances")
    ranked = sorted(zip(names, weights), key=lambda p: (-p[1], p[0]))[:top_n]
    rows = [(i + 1, n, float(w)) for i, (n, w) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank bigint, feature string, importance double")


def area_under_roc(scored: DataFrame, label: str) -> float | None:
    labeled = scored.select(F.col(label).cast("double").alias(label), "rawPrediction")
    evaluator = BinaryClassificationEvaluator(
        labelCol=label, rawPredictionCol="rawPrediction", metricName="areaUnderROC"
    )
    return float(evaluator.evaluate(labeled))


# ---------------------------------------------------------------------------
# Saved models


def files_mark(spark: SparkSession, path: str) -> str:
    """A mark of the files under ``path``: it changes when one is added, removed or replaced.

    Spark lists the files with their sizes and times; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    ).first()
    return f"{row[0]}:{row[1]}"


def model_path(spark: SparkSession, name: str, source: str, settings: object = None) -> str:
    """Where a model fitted on the table at ``source`` is kept.

    Keyed by the table's files, the settings it is fitted with and the library
    version: a model of other data, settings or code is never reused.
    """
    from tabprep import __version__

    tag = hashlib.md5(f"{__version__}:{files_mark(spark, source)}:{settings!r}".encode()).hexdigest()[:12]
    return work_folder(spark, "models", f"{name}-{tag}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path + "/metadata")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def fit_or_load(spark: SparkSession, path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """Load the fitted pipeline saved at ``path``, or fit it and save it there.

    A folder that does not load (say, left half-written by a stopped run) is
    fitted again and overwritten.
    """
    if _exists(spark, path):
        try:
            return PipelineModel.load(path)
        except Exception:  # an unreadable save is replaced below
            pass
    model = fit()
    model.write().overwrite().save(path)
    return model
