"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators.joins import salted_join
from tabprep.session import reliable_checkpoint


def _attach_to_lowest(links: DataFrame, n_links: int) -> DataFrame:
    """Link the larger neighbours of every node to its lowest neighbour (or itself)."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    return (
        salted_join(both.where("b > a"), lowest, "a", "n", n_links, "inner", ["b"])
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )


def _attach_down(links: DataFrame, n_links: int) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    moved = salted_join(links, lowest, "a", "n", n_links, "inner", ["b"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", "low")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every linked node but the roots.

    ``links`` has the columns ``a`` and ``b``; order, repeats and self-links do
    not matter. Alternates two star contractions until the links no longer
    change, which takes a number of rounds logarithmic in the component size;
    each round's links are checkpointed. The links of a node that has very many
    are spread over many tasks. A node missing from the result is its own component.
    """
    current = reliable_checkpoint(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    mark = None
    while True:
        seen = current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if seen == mark or seen[0] == 0:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
        mark = seen
        attached = reliable_checkpoint(_attach_to_lowest(current, seen[0]))
        current = reliable_checkpoint(_attach_down(attached, seen[0]))
