"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm import tables

#: Links of a task. Each step shuffles several times, and every task leaves files each time: a few
#: links in each of many tasks would take far more disk than the links themselves.
LINKS = 200_000


def _to_smallest(links: DataFrame) -> DataFrame:
    """``u, v, low``: each link with the smallest node next to ``u``, or ``u`` itself."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(lowest, "u").select("u", "v", F.least("u", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (columns ``u`` and ``v``).

    A component is named by its smallest node. Links are rewired to the smallest neighbour,
    first for larger neighbours, then for smaller ones, until every node links to the smallest
    node of its component; the number of steps grows with the logarithm of the graph. Nothing
    but one row of counts reaches the driver, and every step is a written table.
    """
    links = tables.keep_table(links.where("u != v").select(F.greatest("u", "v").alias("u"),
                                                           F.least("u", "v").alias("v")).distinct(), "components")
    state, size = None, links.count()
    while True:
        tasks = 1 + 2 * size // LINKS
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(tasks)
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.where("u != v").coalesce(tasks).distinct().coalesce(tasks)
        small = _to_smallest(large).coalesce(tasks)
        links = tables.keep_table(small.select("u", F.col("low").alias("v"))
                                  .unionByName(small.select(F.col("v").alias("u"), F.col("low").alias("v")))
                                  .where("u != v").coalesce(tasks).distinct().coalesce(tasks), "components")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        size = state[0]
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
