"""Whole-number codes for labels, however many there are.

A dictionary is a table with one row per column and label: ``column``, ``label``,
``code`` and ``n_rows``. It is learned, extended and joined back by Spark, so its
size is bounded by storage, not by a plan or by one machine.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import OneHotEncoder as CodeVectors
from pyspark.sql import DataFrame, functions as F

from tabprep.operators.fitted import TableModel
from tabprep.operators.joins import salted_join
from tabprep.operators.numbering import numbered
from tabprep.operators.profile import col, dtype_of, is_text_type, present_value


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n) per column and non-null value; values as text, compared exactly."""
    if not columns:
        raise ValueError("level_counts needs at least one column")
    long_form = df.select(*[present_value(df, c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "value"
    )
    return long_form.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def learn_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Codes from 0 for each column's distinct non-null values, in code-point order of their text."""
    labels = level_counts(df, columns).select("column", F.col("value").alias("label"), F.col("n").alias("n_rows"))
    return numbered(labels, ["label"], within=["column"], number="code").select("column", "label", "code", "n_rows")


def extend_dictionary(dictionary: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The dictionary with the labels of ``df`` that it lacks, coded from each column's next free code on.

    Known labels keep their codes; ``n_rows`` counts the rows of ``df`` alone, 0 for
    a label that it does not hold.
    """
    found = learn_dictionary(
        df.select(*[col(c).cast("string").alias(c) for c in columns]), columns
    ).select("column", "label", F.col("n_rows").alias("__rows"))
    new = found.join(dictionary, ["column", "label"], "left_anti")
    used = dictionary.groupBy("column").agg((F.max("code") + 1).alias("__used"))
    added = (
        numbered(new, ["label"], within=["column"], number="__place")
        .join(used, "column", "left")
        .select("column", "label", (F.col("__place") + F.coalesce("__used", F.lit(0))).alias("code"), F.col("__rows").alias("n_rows"))
    )
    known = dictionary.drop("n_rows").join(found, ["column", "label"], "left").select(
        "column", "label", "code", F.coalesce("__rows", F.lit(0)).alias("n_rows")
    )
    return known.unionByName(added)


def with_codes(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str], missing: dict[str, int] | None = None
) -> DataFrame:
    """Replace each column's labels by their codes; labels without a code become null.

    So does null, unless ``missing`` names a code for the column's gaps.

    ``n_rows`` of the dictionary tells which labels hold a large share of the rows;
    those are spread over many tasks.
    """
    order = df.columns
    for c in columns:
        codes = dictionary.where(F.col("column") == c).select(
            F.col("label").alias("__label"), F.col("code").alias("__code"), F.col("n_rows").alias("__label_rows")
        )
        keyed = df.withColumn("__label", present_value(df, c).cast("string")).drop(c)
        gap = F.when(F.col("__label").isNull(), F.lit((missing or {}).get(c)))
        df = salted_join(keyed, codes, "__label", "__label_rows").withColumn(
            c, F.coalesce("__code", gap).cast("long")
        ).drop("__label", "__code", "__label_rows")
    return df.select(*[col(c) for c in order])


def _ranks(df: DataFrame, column: str) -> DataFrame:
    """As ``learn_dictionary`` for one column, in the order of the column's own type."""
    if is_text_type(dtype_of(df, column)):
        return learn_dictionary(df, [column])
    values = df.select(present_value(df, column).alias("value")).where("value is not null")
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows"))
    return numbered(counts, ["value"], number="code").select(
        F.lit(column).alias("column"), F.col("value").cast("string").alias("label"), "code", "n_rows"
    )


class LabelTableModel(TableModel):
    """Ranks of the labels of columns with many levels: missing gets the level count, unseen labels null."""

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str], **settings):
        table = reduce(DataFrame.unionByName, [_ranks(df, c) for c in columns])
        model = cls.from_table({"columns": list(columns), **settings}, table)
        sizes = model.table(df.sparkSession).groupBy("column").count().collect()
        return model._set(stats=json.dumps(model.getStats() | {"sizes": {r[0]: r[1] for r in sizes}}))

    def _codes(self, dataset: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        stats = self.getStats()
        sizes = {c: stats["sizes"].get(c, 0) for c in stats["columns"] if c in dataset.columns}
        return with_codes(dataset, self.table(dataset.sparkSession), list(sizes), sizes), sizes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._codes(dataset)[0]


class LevelVectorModel(LabelTableModel):
    """Sparse 0/1 vectors with one entry per level; missing and unseen labels are all zeros."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coded, sizes = self._codes(dataset)
        drop_first = self.getStats()["drop_first"]
        for c, n in sizes.items():
            # The encoder leaves out the last of its places: the one for missing labels,
            # which the first level shares when it is dropped.
            last = n - 1 if drop_first else n
            place = F.when(F.col(c) < n, F.col(c) - 1 if drop_first else F.col(c))
            place = F.when(place >= 0, place).otherwise(F.lit(last)).cast("double")
            places = coded.sparkSession.createDataFrame([(float(last),)], "place double")
            encoder = CodeVectors(inputCols=["place"], outputCols=["vector"]).fit(places)
            encoder = encoder.setInputCols(["__place"]).setOutputCols(["__vector"])
            coded = encoder.transform(coded.withColumn("__place", place)).withColumn(c, F.col("__vector")).drop("__place", "__vector")
        return coded
