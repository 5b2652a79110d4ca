"""Graded evidence that joins compounds, diseases and anatomy: short paths
discounted for hubs, and anatomy enriched for a disease's genes."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.graph import Graph
from biograph.operators.skew import lookup_join, salted_join
from biograph.schema import ANATOMY, COMPOUND, DISEASE, GENE
from biograph.session import checkpointed

#: Link types of the paths, with the kinds that their names give to source and target.
_KINDS = {"CbG": (COMPOUND, GENE), "CuG": (COMPOUND, GENE), "CdG": (COMPOUND, GENE), "CrC": (COMPOUND, COMPOUND),
          "CtD": (COMPOUND, DISEASE), "DaG": (DISEASE, GENE), "DuG": (DISEASE, GENE), "DdG": (DISEASE, GENE),
          "DrD": (DISEASE, DISEASE)}
_UNDIRECTED = ["CrC", "DrD"]

#: Paths from a compound to a disease: the types of their two links.
PATHS = [("CbG", "DaG"), ("CuG", "DdG"), ("CdG", "DuG"), ("CrC", "CtD"), ("CtD", "DrD")]


def _weighted_links(graph: Graph, damping: float) -> DataFrame:
    """(type, a, b, weight): distinct links, undirected ones from both ends, weighing
    the product of degree^-damping over both ends."""
    fits = F.lit(False)
    for metaedge, (source, target) in _KINDS.items():
        fits = fits | ((F.col("metaedge") == metaedge) & (F.col("src_kind") == source) & (F.col("dst_kind") == target))
    undirected = F.col("metaedge").isin(_UNDIRECTED)
    edges = (graph.edges_of(_KINDS).where(fits & ~(undirected & (F.col("src_id") == F.col("dst_id"))))
             .select(F.col("metaedge").alias("type"), F.col("src_id").alias("a"), F.col("dst_id").alias("b")))
    turned = edges.where(F.col("type").isin(_UNDIRECTED)).select("type", F.col("b").alias("a"), F.col("a").alias("b"))
    links = edges.unionByName(turned).distinct()

    def degrees(end: str) -> DataFrame:
        return links.groupBy("type", end).agg(F.count(F.lit(1)).alias(f"_{end}"))

    sized = lookup_join(lookup_join(links, degrees("a"), ["type", "a"]), degrees("b"), ["type", "b"])
    return (sized.select("type", "a", "b", (F.pow("_a", F.lit(-damping)) * F.pow("_b", F.lit(-damping))).alias("weight")))


def compound_disease_paths(graph: Graph, damping: float = 0.4) -> DataFrame:
    """Per compound, disease and path type, how many two-link paths join them and the
    sum of the paths' weights: (disease_id, compound_id, path_type, paths, score).

    All path types meet in one join, on the path type and the middle node."""
    links = checkpointed(_weighted_links(graph, damping))

    def halves(place: int, outer: str, outer_id: str, middle: str) -> DataFrame:
        path = F.explode(F.array(*[F.when(F.col("type") == types[place], "-".join(types)) for types in PATHS]))
        return (links.select(path.alias("path_type"), F.col(outer).alias(outer_id), F.col(middle).alias("middle"),
                             F.col("weight").alias(f"_weight_{place}"))
                .where(F.col("path_type").isNotNull()))

    # Only 'CtD' points at the disease when it is a path's second link.
    second = (halves(1, "a", "disease_id", "b").where("path_type != 'CrC-CtD'")
              .unionByName(halves(1, "b", "disease_id", "a").where("path_type = 'CrC-CtD'")))
    return (salted_join(halves(0, "a", "compound_id", "b"), second, ["path_type", "middle"])
            .groupBy("disease_id", "compound_id", "path_type")
            .agg(F.count(F.lit(1)).alias("paths"), F.sum(F.col("_weight_0") * F.col("_weight_1")).alias("score")))


@lru_cache(maxsize=1)
def _log_factorials(n: int) -> np.ndarray:
    return np.array([math.lgamma(i + 1) for i in range(n + 1)])


def chance_of_overlap(universe: int, marked: int, drawn: int, shared: int) -> float:
    """The probability that ``drawn`` of ``universe`` items, taken without replacement,
    include at least ``shared`` of the ``marked`` ones."""
    if shared <= max(0, marked + drawn - universe):
        return 1.0
    log = _log_factorials(universe)
    k = np.arange(shared, min(marked, drawn) + 1)
    terms = (log[marked] - log[k] - log[marked - k]
             + log[universe - marked] - log[drawn - k] - log[universe - marked - drawn + k]
             - log[universe] + log[drawn] + log[universe - drawn])
    return min(1.0, float(np.exp(terms).sum()))


def disease_anatomy_enrichment(graph: Graph) -> DataFrame:
    """Per disease and anatomy that share a gene, how surprising their overlap is:
    (disease_id, anatomy_id, disease_genes, anatomy_genes, shared, p_value, located).

    Only genes that some anatomy expresses count."""
    expressed = (graph.edges_of(["AeG"], ANATOMY, GENE)
                 .select(F.col("src_id").alias("anatomy_id"), F.col("dst_id").alias("gene_id")).distinct())
    genes = expressed.select("gene_id").distinct()
    linked = (graph.edges_of(["DaG", "DuG", "DdG"], DISEASE, GENE)
              .select(F.col("src_id").alias("disease_id"), F.col("dst_id").alias("gene_id")).distinct()
              .join(genes, "gene_id", "left_semi"))
    located = (graph.edges_of(["DlA"], DISEASE, ANATOMY)
               .select(F.col("src_id").alias("disease_id"), F.col("dst_id").alias("anatomy_id")).distinct()
               .withColumn("_located", F.lit(True)))
    universe = genes.count()

    def chances(marked: pd.Series, drawn: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([chance_of_overlap(universe, *counts) for counts in zip(marked, drawn, shared)], dtype="float64")

    sizes = ["disease_genes", "anatomy_genes", "shared"]
    return (salted_join(linked, expressed, ["gene_id"])
            .groupBy("disease_id", "anatomy_id").agg(F.count(F.lit(1)).alias("shared"))
            .join(linked.groupBy("disease_id").agg(F.count(F.lit(1)).alias("disease_genes")), "disease_id")
            .join(expressed.groupBy("anatomy_id").agg(F.count(F.lit(1)).alias("anatomy_genes")), "anatomy_id")
            .join(located, ["disease_id", "anatomy_id"], "left")
            .select("disease_id", "anatomy_id", *sizes, F.pandas_udf(chances, "double")(*sizes).alias("p_value"),
                    F.coalesce("_located", F.lit(False)).alias("located")))
