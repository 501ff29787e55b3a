"""Spearman's rank correlation of every pair of columns, over the rows where both have a value.

The rows that count differ from pair to pair, and so do the ranks. But the ranks of
a column depend only on which rows the other column leaves out. Each distinct value
therefore gets one rank for every column with gaps, and one for all columns
without. One sort of all columns' distinct values finds them all.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tabprep.operators.joins import salted_join
from tabprep.operators.profile import present_value
from tabprep.session import reliable_checkpoint

SCHEMA = "column_a string, column_b string, n long, correlation double"
# Rows whose products are added up at a time within a task.
SLICE_ROWS = 2000


def rank_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_a``, ``column_b`` (its name later in code-point order), ``n`` and ``correlation``.

    ``n`` counts the rows where neither value is null or NaN. Ranks are taken among
    those rows, and equal values share their mean rank. The correlation is null if n is
    below 2 or a column has one value only. Columns are compared as doubles. The driver
    receives a few numbers per pair of columns.
    """
    spark, names = df.sparkSession, sorted(columns)
    if len(names) < 2:
        return spark.createDataFrame([], SCHEMA)
    values = df.select(*[present_value(df, c).cast("double").alias(f"v{i}") for i, c in enumerate(names)])
    gaps = values.agg(*[F.count_if(F.col(c).isNull()) for c in values.columns]).first()
    with_gaps = [i for i, g in enumerate(gaps) if g]
    # views[0] is all rows; the others are the rows where a column with gaps has a value.
    view_of = np.array([with_gaps.index(i) + 1 if i in with_gaps else 0 for i in range(len(names))])
    present = F.array(F.lit(True), *[F.col(f"v{i}").isNotNull() for i in with_gaps])
    n_views = len(with_gaps) + 1

    # Written once, as the row numbers must not change.
    cells = reliable_checkpoint(
        values.withColumn("row", F.monotonically_increasing_id()).select(
            "row",
            present.alias("present"),
            F.posexplode(F.array(*values.columns)).alias("c", "v"),
        ).where("v is not null")
    )
    counts = cells.groupBy("c", "v").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col("present")[k]).alias(f"n{k}") for k in range(n_views)]
    )
    blocks = reliable_checkpoint(
        counts.repartitionByRange("c", "v").withColumn("block", F.spark_partition_id())
    )
    # One row per column and block.
    earlier = Window.partitionBy("c").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.groupBy("c", "block").agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(n_views)])
    starts = sizes.select(
        "c",
        "block",
        *[F.coalesce(F.sum(f"n{k}").over(earlier), F.lit(0)).alias(f"before{k}") for k in range(n_views)],
        *[F.sum(f"n{k}").over(Window.partitionBy("c")).alias(f"all{k}") for k in range(n_views)],
    )
    inside = Window.partitionBy("c", "block").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def centred(k: int):
        """The mean rank's distance from the middle rank, as a share of the rows."""
        last = F.col(f"before{k}") + F.sum(f"n{k}").over(inside)
        from_middle = (2 * last - F.col(f"n{k}") - F.col(f"all{k}")).cast("double") / 2
        return F.coalesce(F.try_divide(from_middle, F.col(f"all{k}")), F.lit(0.0))

    ranks = reliable_checkpoint(
        blocks.join(starts, ["c", "block"]).select(
            F.struct("c", "v").alias("cell"),
            "rows",
            F.array(*[F.col(f"n{k}") for k in range(n_views)]).alias("n"),
            F.array(*[centred(k) for k in range(n_views)]).alias("ranks"),
        )
    )
    n = np.zeros((len(names), n_views), np.int64)
    spread = np.zeros((len(names), n_views))
    totals = ranks.groupBy("cell.c").agg(
        F.array(*[F.sum(F.col("n")[k]) for k in range(n_views)]).alias("n"),
        F.array(*[F.sum(F.col("n")[k] * F.col("ranks")[k] * F.col("ranks")[k]) for k in range(n_views)]).alias("spread"),
    )
    for r in totals.collect():
        n[r.c], spread[r.c] = r.n, r.spread

    def add_products(batches):
        total = np.zeros((len(names), len(names)))
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                lists = batch.column("cells").slice(start, SLICE_ROWS)
                found = lists.flatten()
                lengths = np.diff(lists.offsets.to_numpy())
                by_view = np.zeros((len(lists), len(names), n_views))
                by_view[np.repeat(np.arange(len(lists)), lengths), found.field("c").to_numpy()] = (
                    found.field("ranks").flatten().to_numpy().reshape(-1, n_views)
                )
                # [row, a, b]: the rank of a among the rows where b has a value.
                of_pair = by_view[:, :, view_of]
                total += (of_pair * of_pair.transpose(0, 2, 1)).sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["pair", "product"]
        )

    ranked = salted_join(
        cells.select("row", F.struct("c", "v").alias("cell")), ranks.select("cell", "rows", "ranks"), "cell", "rows", salt_by=["row"]
    )
    products = (
        ranked.groupBy("row")
        .agg(F.collect_list(F.struct("cell.c", "ranks")).alias("cells"))
        .select("cells")
        .mapInArrow(add_products, "pair long, product double")
        .groupBy("pair")
        .agg(F.sum("product").alias("product"))
    )
    product = np.zeros(len(names) ** 2)
    for r in products.collect():
        product[r.pair] = r["product"]

    def correlation(a: int, b: int) -> float | None:
        scale = float(np.sqrt(spread[a, view_of[b]]) * np.sqrt(spread[b, view_of[a]]))
        return max(-1.0, min(1.0, float(product[a * len(names) + b]) / scale)) if scale else None

    return spark.createDataFrame(
        [
            (names[a], names[b], int(n[a, view_of[b]]), correlation(a, b))
            for a in range(len(names))
            for b in range(a + 1, len(names))
        ],
        SCHEMA,
    )
