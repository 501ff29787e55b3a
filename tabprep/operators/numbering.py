"""Exact places in a sort order, found by many tasks at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tabprep.session import reliable_checkpoint

# monotonically_increasing_id() keeps the row's place in its partition below this bit.
_PLACE_BITS = 33


def numbered(
    rows: DataFrame, order: Sequence[Column | str], within: Sequence[str] = (), number: str = "number"
) -> DataFrame:
    """Add ``number``: each row's place in ``order``, counted from 0, in its group of ``within``.

    The rows are sorted over all tasks, so that each task holds one stretch of the
    order. The lengths of the stretches tell where each one starts; no task sees a
    whole group, however large it is. ``order`` should end with a column that settles
    ties, and the columns of ``within`` must not hold nulls.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    groups = [F.col(c) for c in within]
    place = F.monotonically_increasing_id()
    # Written once: a repeated task must not cut the order in other places.
    placed = reliable_checkpoint(
        rows.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .select(
            "*",
            F.shiftright(place, _PLACE_BITS).alias("__stretch"),
            place.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("__place"),
        )
    )
    before = Window.partitionBy(*groups).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    # One row per stretch and group.
    starts = (
        placed.groupBy(*groups, "__stretch")
        .agg(F.count(F.lit(1)).alias("__size"), F.min("__place").alias("__first"))
        .select(*groups, "__stretch", (F.coalesce(F.sum("__size").over(before), F.lit(0)) - F.col("__first")).alias("__shift"))
    )
    return placed.join(starts, [*within, "__stretch"]).select(
        *[F.col(f"`{c}`") for c in rows.columns], (F.col("__place") + F.col("__shift")).alias(number)
    )


def equal_groups(number: Column, total: Column, groups: int) -> Column:
    """The group, from 1, of a place among ``total``: consecutive groups, sizes differing by at most one, larger first."""
    size, larger = F.floor(total / F.lit(groups)), total % F.lit(groups)
    in_larger = larger * (size + 1)
    return (
        F.when(number < in_larger, F.floor(number / (size + 1)))
        .otherwise(larger + F.floor((number - in_larger) / F.greatest(size, F.lit(1))))
        .cast("long")
        + 1
    )
