"""Connected components of a graph held in a DataFrame.

Alternating star steps: every node hands its larger neighbours, then its
smaller ones, to the smallest node it knows.  The graph shrinks to stars
around the smallest node of each component in a logarithmic number of steps.
A node with very many links is aggregated on the map side and joined, never
collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.common import stored


def _star(links: DataFrame) -> DataFrame:
    """Links (node, other) re-hung on the smallest value each node knows."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    return links.join(least, "node")


def _large(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    hung = _star(both).where("other > node")
    return hung.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small(links: DataFrame) -> DataFrame:
    hung = _star(links)
    moved = hung.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = hung.select("node", F.col("least").alias("other"))
    return moved.unionByName(own).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (LONG columns ``node`` and
    ``other``) that is not itself the smallest node of its component."""
    ordered = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    current = stored(ordered.distinct(), "links")
    mark = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if mark == seen:
            return current.withColumnRenamed("other", "root")
        mark = seen
        current = stored(_small(_large(current)), "links")


def with_components(rows: DataFrame, node: str, links: DataFrame, key: str) -> DataFrame:
    """All columns and rows of ``rows`` with ``_component``: the smallest ``key``
    among all rows whose LONG ``node`` is reachable through ``links`` (node,
    other)."""
    first = stored(rows.groupBy(F.col(node).alias("node")).agg(F.min(key).alias("first")), "nodes")
    rooted = first.join(component_roots(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first").alias("_component"))
    named = rooted.join(least, "root").select(F.col("node").alias(node), "_component")
    return rows.join(named, node).select(*rows.columns, "_component")
