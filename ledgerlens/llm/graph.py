"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every ``v`` of each ``u`` to the least node next to ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")) \
        .select("u", F.least("u", "least").alias("least"))
    return edges.join(least.hint("merge"), "u")


def _edge(u: str, v: str) -> Column:
    return F.struct(F.col(u).alias("u"), F.col(v).alias("v"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one edge to a smaller node or only edges
    to larger ones."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")) \
        .where("down + up > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the least node of its ``component``, for all nodes that have
    a link.  ``links`` has two columns of comparable ids, one row per link.

    Alternates two steps until each component is a star around its least node:
    larger neighbours are linked to a node's least neighbour, then smaller ones.
    Each round at least halves the distances, every step is an aggregation and
    a join that a node with very many links cannot hold up, and rounds are
    stored, so none is repeated.  No join is a broadcast, which the driver
    would have to hold.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u <> v").distinct())
    while not _are_stars(edges):
        # Both ends come from one row: a union would plan all steps before it twice.
        both = edges.select(F.inline(F.array(_edge("u", "v"), _edge("v", "u"))))
        larger = _towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        near = _towards_least(larger.where("u <> v").distinct())
        edges = stored(near.select(F.inline(F.array(_edge("v", "least"), _edge("u", "least")))).where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after further ``links`` between nodes.  It has ``node`` and
    ``component`` and lists every node once, also those without a link.

    Only the components that links connect are searched, each as one node, so
    what was found before isn't gone through again.
    """
    for end in links.columns:
        of = components.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
        links = links.join(of.hint("merge"), end).drop(end)
    joined = connected_components(links).select(F.col("node").alias("old"), F.col("component").alias("new"))
    return stored(components.join(joined.hint("merge"), F.col("component") == F.col("old"), "left")
                  .select("node", F.coalesce("new", "component").alias("component")))
