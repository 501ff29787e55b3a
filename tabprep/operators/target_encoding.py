"""Codes for columns with many levels: the mean target of a level's other rows.

A row's own target must not enter its code, or a model reads the answer from it.
Rows are therefore dealt into folds, and a labeled row learns from the other
folds only. Every level is summed up once, by fold, so each fold's view is its
total less the fold's own part, and no fold needs a pass of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tabprep.operators.joins import salted_join
from tabprep.operators.profile import col


def _level(column: Column) -> Column:
    """The level as a key that is never null, since missing is a level of its own."""
    return F.when(column.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), column.cast("string")))


def level_targets(df: DataFrame, column: str, target: str, fold: str, folds: int) -> DataFrame:
    """What each level of ``column`` teaches: one row per level, to be saved for new rows.

    ``rate`` is the mean target of all labeled rows of the ``level``, null if there are
    none. ``labeled`` and ``total`` hold the number of labeled rows and the sum of
    their targets in each fold, ``n_rows`` all rows, ``key`` the level as never null text.
    """
    counted = df.groupBy(col(column).cast("string").alias("level")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*[F.count(F.when(F.col(fold) == i, F.col(target))) for i in range(folds)]).alias("labeled"),
        F.array(
            *[F.coalesce(F.sum(F.when(F.col(fold) == i, F.col(target))), F.lit(0)) for i in range(folds)]
        ).alias("total"),
        F.avg(target).alias("rate"),
    )
    return counted.select("level", "rate", "n_rows", "labeled", "total", _level(F.col("level")).alias("key"))


def with_target_rates(
    df: DataFrame, levels: DataFrame, column: str, target: str, fold: str, name: str | None = None
) -> DataFrame:
    """Add ``<column>_rate``: the mean target of other rows with the row's level of ``column``.

    ``levels`` comes from ``level_targets``. A row with a target learns from the other
    folds; a row without one, such as a new application, from all labeled rows. A
    level without any of those gets the mean of all of them, null if there are none.
    Levels that hold a large share of the rows are spread over many tasks.
    """
    folds = range(len(levels.select("labeled").first()[0])) if levels.take(1) else ()
    # Two numbers per fold.
    sums = levels.agg(
        *[F.sum(F.col("labeled")[i]) for i in folds], *[F.sum(F.col("total")[i]) for i in folds], F.lit(0)
    ).first()
    everywhere = {"labeled": list(sums[: len(folds)]), "total": list(sums[len(folds) : 2 * len(folds)])}

    def others(values: Column) -> Column:
        """The sum over all folds that the row may learn from."""
        every = F.aggregate(values, F.lit(0).cast("double"), lambda a, x: a + x)
        return every - F.when(F.col(target).isNotNull(), F.get(values, F.col(fold).cast("int"))).otherwise(0)

    of_level = F.try_divide(others(F.col("__total")), others(F.col("__labeled")))
    of_all = F.lit(None).cast("double")
    if folds:
        n, s = (F.array(*[F.lit(float(x)) for x in everywhere[k]]) for k in ("labeled", "total"))
        of_all = F.try_divide(others(s), others(n))
    learnt = levels.select(
        F.col("key").alias("__key"),
        F.col("n_rows").alias("__rows"),
        F.col("labeled").alias("__labeled"),
        F.col("total").alias("__total"),
    )
    joined = salted_join(df.withColumn("__key", _level(col(column))), learnt, "__key", "__rows")
    return joined.select(*[col(c) for c in df.columns], F.coalesce(of_level, of_all).alias(name or f"{column}_rate"))
