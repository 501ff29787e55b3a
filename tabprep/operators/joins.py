"""Joins that stay balanced when a few keys hold a large share of the rows.

The joins here attach per-key statistics (a group's size, its median) back
to the rows of the group. A plain shuffle join sends every row of one key
to one task, so a key holding a third of the table would make that task a
third of the job. ``salted_join`` uses the per-key row counts the statistics
already carry: rows of keys holding at least ``hot_share`` of all rows get a
salt from a hash of the row, spreading them over ``salt_buckets`` tasks, and
the statistics of those keys are copied once per salt value. Hot keys are at
most ``1 / hot_share``, so the list broadcast to tag them is bounded whatever
the data. Rows without a key match nothing and are salted in any case. The row
side is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import AtomicType, MapType

# Keys holding at least this share of all rows are spread over salt buckets.
HOT_SHARE = 0.001
SALT_BUCKETS = 64


def salted_join(
    rows: DataFrame,
    stats: DataFrame,
    key: str,
    weight: str,
    total_rows: Column | int | None = None,
    how: str = "left",
    salt_by: Sequence[str] | None = None,
    hot_share: float = HOT_SHARE,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``stats`` (one row per key, ``weight`` = that key's row count) onto ``rows``.

    ``total_rows`` is the count the shares are taken of (a Column such as a
    scalar subquery, or a number); by default the sum of the weights, read
    from the small statistics table rather than from the rows. ``salt_by``
    names row columns whose hash picks the salt (all row columns by
    default); a hash, not a random draw, keeps the assignment the same when
    a task is retried.
    """
    if total_rows is None:
        total = stats.select(F.sum(weight)).scalar()
    else:
        total = total_rows if isinstance(total_rows, Column) else F.lit(total_rows)
    is_hot = F.col(weight) >= F.lit(float(hot_share)) * total
    hashable = [f.name for f in rows.schema.fields if not isinstance(f.dataType, MapType)]
    salt_cols = [F.col(f"`{c}`") for c in (salt_by or hashable)]
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)).cast("int")
    if isinstance(stats.schema[key].dataType, AtomicType):
        # The hot keys are few (at most 1 / hot_share): collect them once and
        # tag rows with a literal set, so the statistics are read twice in all
        # and the rows once.
        bound = int(1 / hot_share) + 1
        hot = [r[0] for r in stats.where(is_hot).select(key).limit(bound).collect()]
        stat_is_hot = F.col(f"`{key}`").isin(*hot) if hot else F.lit(False)
        spread_row = F.col(f"`{key}`").isNull() | stat_is_hot
        tagged = rows.withColumn("__salt", F.when(spread_row, salt).otherwise(F.lit(0)))
    else:
        hot_keys = stats.where(is_hot).select(key, F.lit(True).alias("__hot"))
        tagged = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
            "__salt", F.when(F.col(f"`{key}`").isNull() | F.col("__hot"), salt).otherwise(F.lit(0))
        ).drop("__hot")
        stat_is_hot = is_hot
    spread = stats.withColumn(
        "__salt",
        F.explode(
            F.when(stat_is_hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return tagged.join(spread, [key, "__salt"], how).drop("__salt")
