"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Steps


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that it can reach.

    `links` has two integer columns, `a` and `b`; direction, repeats and links of a node
    with itself don't matter, and links with a null are ignored. Returns `node` and
    `component`, one row per node that has a link to another one.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond") alternate until nothing changes. They keep the number of links and need about
    log(nodes) rounds. Each step is a grouped minimum and a join, so a node with very many
    links never has to fit into one task.
    """
    steps = Steps(links.sparkSession)
    links = steps.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        links = steps.save(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()
