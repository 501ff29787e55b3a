"""Interleaving sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks of about equal text volume. Block i of a
source with weight w may run from floor(i / w) and must run before
ceil((i + 1) / w); serving the released block with the earliest deadline keeps
every source less than one block away from its target share at any time. Both
limits come from the exact weights, over all blocks, so no error adds up.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tabprep.llm.batches import stored

BLOCK_CHARS = 100_000
# A larger corpus has larger blocks, so that the plan of all blocks stays small.
MOST_BLOCKS = 1_000_000
PLAN_BLOCKS = 1000  # slots in one row of the plan that goes to the tasks


def block_slots(
    weights: Mapping[str | None, float], blocks: Mapping[str | None, int]
) -> dict[str | None, np.ndarray]:
    """The slot of every block of each source, earliest deadline first.

    Slots count all blocks from 0. A source without blocks left is passed over,
    and the others keep their releases and deadlines.
    """
    names = sorted(blocks, key=str)
    exact = [Fraction(weights[s]) for s in names]
    scale = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * scale) for w in exact]
    whole = sum(parts)
    slots = [np.empty(blocks[s], np.int64) for s in names]
    releases = [(0, k, 0) for k, s in enumerate(names) if blocks[s]]
    ready: list[tuple[int, int, int]] = []
    now = 0
    for slot in range(sum(blocks.values())):
        if not ready:
            now = max(now, releases[0][0])
        while releases and releases[0][0] <= now:
            _, k, i = heapq.heappop(releases)
            heapq.heappush(ready, (-(-(i + 1) * whole // parts[k]), k, i))
        _, k, i = heapq.heappop(ready)
        slots[k][i] = slot
        now += 1
        if i + 1 < len(slots[k]):
            heapq.heappush(releases, ((i + 1) * whole // parts[k], k, i + 1))
    return dict(zip(names, slots))


def _with_offsets(rows: DataFrame) -> DataFrame:
    """Rows in order of source and key hash, each with the volume of its source before it.

    A source may hold any share of the rows: it spans as many range partitions
    as it needs, each sums its own part, and the parts' totals are added up.
    """
    order = [F.col("source"), F.col("rank")]
    schema = StructType(
        [*rows.schema.fields, StructField("part", IntegerType()), StructField("inside", LongType())]
    )

    def run(batches):
        part, last, total = TaskContext.get().partitionId(), object(), 0
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            inside = np.empty(batch.num_rows, np.int64)
            sources = batch.column("source").to_pylist()
            cuts = [0, *(i for i in range(1, len(sources)) if sources[i] != sources[i - 1]), len(sources)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if sources[a] != last:
                    last, total = sources[a], 0
                ends = np.cumsum(sizes[a:b])
                inside[a:b] = total + ends - sizes[a:b]
                total += int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(sources), part, np.int32)), pa.array(inside)],
                schema.fieldNames(),
            )

    summed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema), "mixing"
    )
    # One row per partition and source in it.
    totals = summed.groupBy("source", "part").agg(F.sum("size").alias("volume"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("volume").over(earlier), F.lit(0)).alias("before")
    )
    return summed.join(
        F.broadcast(before), F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))
    ).withColumn("offset", F.col("before") + F.col("inside")).drop("s", "p", "part", "before", "inside")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    source: str = "source",
    key: str = "doc_id",
    size: str = "n_chars",
    block_size: int | None = None,
) -> DataFrame:
    """Every row with its place in a mix of the sources at their target weights.

    Returns ``document`` (the input row as a struct), ``source``, ``block`` (the
    row's block within its source), ``slot`` (when the block runs; order by it),
    and ``in_balance``: whether all sources still had blocks at that slot. Up to
    there every source's blocks stay less than one from weight x slots; later
    the sources that are left go on in the same order, so no row is lost.

    ``weights`` names a positive weight for each source; sources it leaves out,
    and all sources when it is None, weigh their volume to the power of
    ``exponent``, scaled to the others. Volume is the sum of ``size``; a null,
    zero or negative size counts as 1. A null source is a source of its own,
    null keys and repeated rows are rows like others, and an empty table gives
    an empty result. One row per source reaches the driver, which works out one
    number per block. Blocks hold ``block_size`` of the volume, by default
    ``BLOCK_CHARS`` or a ``MOST_BLOCKS``-th of all, whichever is more.
    """
    rows = documents.select(
        F.struct(*documents.columns).alias("document"),
        F.col(source).cast("string").alias("source"),
        F.xxhash64(key).alias("rank"),
        F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(1)), F.lit(1)).cast("long").alias("size"),
    )
    volumes = {r.source: r.volume for r in rows.groupBy("source").agg(F.sum("size").alias("volume")).collect()}
    if not volumes:
        return rows.select(
            "document", "source", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("slot"),
            F.lit(True).alias("in_balance"),
        )
    block_size = block_size or max(BLOCK_CHARS, -(-sum(volumes.values()) // MOST_BLOCKS))
    by_volume = {s: v**exponent for s, v in volumes.items()}
    given = {s: w for s, w in (weights or {}).items() if s in volumes}
    scale = sum(given.values()) / sum(by_volume[s] for s in given) if given else 1.0
    slots = block_slots(
        {s: given.get(s, by_volume[s] * scale) for s in volumes},
        {s: (v - 1) // block_size + 1 for s, v in volumes.items()},
    )
    last_balanced = min(int(own[-1]) for own in slots.values())
    chunks = [(s, c) for s, own in slots.items() for c in range(0, len(own), PLAN_BLOCKS)]
    plan = documents.sparkSession.createDataFrame(
        pa.table(
            {
                "s": pa.array([s for s, _ in chunks], pa.string()),
                "chunk": pa.array([c // PLAN_BLOCKS for _, c in chunks], pa.int64()),
                "slots": pa.array([slots[s][c : c + PLAN_BLOCKS] for s, c in chunks], pa.list_(pa.int64())),
            }
        )
    )
    return (
        _with_offsets(rows)
        .withColumn("block", F.floor(F.col("offset") / F.lit(block_size)).cast("long"))
        .join(
            F.broadcast(plan),
            F.col("source").eqNullSafe(F.col("s")) & (F.expr(f"block div {PLAN_BLOCKS}") == F.col("chunk")),
        )
        .withColumn("slot", F.expr(f"slots[cast(block % {PLAN_BLOCKS} as int)]"))
        .select("document", "source", "block", "slot", (F.col("slot") <= last_balanced).alias("in_balance"))
    )


def in_mixed_order(mixed: DataFrame, place: str | None = None) -> DataFrame:
    """The documents, partitioned and sorted by slot, so files written from them follow the mix.

    ``place`` names a column to add that holds ``source``, ``block``, ``slot`` and ``in_balance``.
    """
    order = [F.col("slot"), F.xxhash64("document")]
    added = [F.struct("source", "block", "slot", "in_balance").alias(place)] if place else []
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select("document.*", *added)


def with_positions(written: DataFrame, name: str = "position") -> DataFrame:
    """Rows read from Parquet files, each with its place, from 0, in the order they were written.

    Spark packs files into tasks by size, so the order of the rows read says
    nothing. Part files are numbered in the order of the partitions written. One
    row per file reaches the driver.
    """
    placed = written.select("*", F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    counts = {r["__file"]: r["count"] for r in placed.groupBy("__file").count().collect()}
    # Part numbers have at least five digits, so longer names come later.
    files = sorted(counts, key=lambda f: (len(f), f))
    starts = np.cumsum([0, *(counts[f] for f in files)]).tolist()
    before = written.sparkSession.createDataFrame(list(zip(files, starts)), "__file string, __start long")
    return placed.join(F.broadcast(before), "__file").select(
        *written.columns, (F.col("__start") + F.col("__row")).alias(name)
    )
