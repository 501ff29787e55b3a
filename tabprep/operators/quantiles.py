"""Exact quantiles of any number of columns or groups, from one distributed sort.

``percentile`` keeps a (value, count) map per column or group and merges the
maps in one task, so its memory grows with the number of distinct values. Here
values are counted per (group, value) and sorted over all tasks, which cuts them
into blocks. Block totals say which block holds a wanted rank, and only those
blocks are counted through. No task holds more than a block, however large a
group is, and the number of jobs does not depend on the number of columns.

Quantiles interpolate as ``percentile`` does: for n values and fraction p,
position (n - 1) * p lies between ranks lower and higher, and the quantile is
(higher - position) * v[lower] + (position - lower) * v[higher].
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, functions as F

from tabprep.session import reliable_checkpoint


def group_quantiles(df: DataFrame, value: str, probs: Sequence[float], group: str) -> DataFrame:
    """(group, n_rows, n, q): q holds the quantiles of ``value`` in the order of ``probs``.

    ``n_rows`` counts the group's rows and ``n`` those with a value; q is null
    where there is none. ``value`` must be free of NaN. Rows without a group are
    left out.
    """
    counts = (
        df.where(F.col(group).isNotNull())
        .groupBy(F.col(group).alias("__g"), F.col(value).cast("double").alias("__v"))
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    # Written once, so that every later step sees the same blocks.
    blocks = reliable_checkpoint(
        counts.repartitionByRange("__g", "__v").select(
            "*",
            F.when(F.col("__v").isNotNull(), F.col("__rows")).otherwise(F.lit(0)).alias("__c"),
            F.spark_partition_id().alias("__block"),
        )
    )
    in_order = Window.partitionBy("__g").orderBy("__block")
    sizes = blocks.groupBy("__g", "__block").agg(F.sum("__c").alias("__size")).select(
        "__g",
        "__block",
        (F.sum("__size").over(in_order) - F.col("__size")).alias("__before"),
        F.sum("__size").over(in_order).alias("__after"),
        F.sum("__size").over(Window.partitionBy("__g")).alias("__n"),
    )
    positions = [(F.col("__n") - 1).cast("double") * F.lit(float(p)) for p in probs]
    lower = [F.floor(p).cast("long") for p in positions]
    higher = [F.ceil(p).cast("long") for p in positions]

    def holds(rank: Column, first: str, end: str) -> Column:
        return (F.col(first) <= rank) & (rank < F.col(end))

    wanted = sizes.where(reduce(or_, [holds(r, "__before", "__after") for r in (*lower, *higher)]))
    running = Window.partitionBy("__g", "__block").orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        blocks.where("__c > 0")
        .join(wanted, ["__g", "__block"])
        .withColumn("__end", F.col("__before") + F.sum("__c").over(running))
        .withColumn("__first", F.col("__end") - F.col("__c"))
    )
    found = ranked.groupBy("__g", "__n").agg(
        *[F.max(F.when(holds(r, "__first", "__end"), F.col("__v"))).alias(f"__lo{i}") for i, r in enumerate(lower)],
        *[F.max(F.when(holds(r, "__first", "__end"), F.col("__v"))).alias(f"__hi{i}") for i, r in enumerate(higher)],
    )

    def between(i: int) -> Column:
        lo, hi = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        return F.when(lo == hi, lo).otherwise((higher[i] - positions[i]) * lo + (positions[i] - lower[i]) * hi)

    quantiles = found.select("__g", "__n", F.array(*[between(i) for i in range(len(positions))]).alias("q"))
    rows = blocks.groupBy("__g").agg(F.sum("__rows").alias("n_rows"))
    return rows.join(quantiles, "__g", "left").select(
        F.col("__g").alias(group), "n_rows", F.coalesce("__n", F.lit(0)).cast("long").alias("n"), "q"
    )


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(column, n, q) for every column, as ``group_quantiles``; NaN counts as missing."""
    from tabprep.operators.profile import present_value

    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    long_form = df.select(*[present_value(df, c).cast("double").alias(c) for c in columns]).unpivot(
        [], [F.col(f"`{c}`") for c in columns], "column", "value"
    )
    return names.join(group_quantiles(long_form, "value", probs, "column"), "column", "left").select(
        "column", F.coalesce("n", F.lit(0)).alias("n"), "q"
    )
