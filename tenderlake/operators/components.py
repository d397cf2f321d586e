"""Connected components of links too many for one machine.

Every round runs a large-star and a small-star step: each node's neighbours are linked to the
smallest node among them, first the larger neighbours, then the smaller ones. The links become
stars around each component's smallest node after a number of rounds that grows with the
logarithm of the longest path. No round holds a component in one task: the smallest neighbours are
stored before they are joined, so that Spark can split the links of a hot node. Each round's links
are written to the shared folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.session import materialize


def all_stars(pairs: DataFrame) -> bool:
    """Whether every ``hi`` has one ``lo`` and no ``lo`` is itself a ``hi``."""
    ends = F.explode(F.array(F.struct(F.col("hi").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("centre")),
                             F.struct(F.col("lo").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("centre"))))
    nodes = pairs.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.links").alias("links"), F.max("end.centre").alias("centre"))
    return nodes.where("links > 0 and links + centre > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has the columns ``a`` and ``b`` of one type that has an order, such as integers or
    strings; null ends, self-links and repeats are ignored. Returns one row (``node``, ``component``) for every node that is not the smallest of
    its component, ``component`` being that smallest node. No links give no rows."""
    pairs = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .distinct(), "components")
    while not all_stars(pairs):
        both = pairs.union(pairs.select("lo", "hi")).toDF("node", "next")
        lowest = materialize(both.groupBy("node").agg(F.min("next").alias("low")), "components")
        large = (both.join(lowest, "node").where("next > node")
                 .select(F.col("next").alias("hi"), F.least("low", "node").alias("lo")).distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = (large.join(lowest, "hi")
                 .select(F.explode(F.array(F.struct("hi", F.col("low").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo")))).alias("e"))
                 .select("e.*").where("hi <> lo").distinct())
        pairs = materialize(small, "components")
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
