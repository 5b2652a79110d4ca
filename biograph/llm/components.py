"""Connected components of pairs, with alternating star steps that converge for any graph shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from biograph.session import keep



def link_components(pairs: DataFrame) -> DataFrame:
    """The component of each node in a table of links (a, b): rows node, component.

    A component is named by its smallest node. Each round links a node's larger neighbours, then its
    smaller ones, to its smallest neighbour, and writes the links; it ends when a round changes nothing.
    Links of a node to itself and repeated links don't matter.
    """
    links = keep(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), "least")
        links = keep(smaller.union(least).distinct().toDF("a", "b"), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
