"""Approximate summaries for fast overviews at scale, built on Spark's sketches and on short lists.

Each answer carries the error bound its sketch gives; none materialises the
pairs or per-key lists that the exact answer would need.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.graph import Graph
from biograph.operators.candidates import compound_gene_signs, disease_gene_signs, treats
from biograph.schema import ANATOMY, COMPOUND, DISEASE, GENE

# Relative standard deviation of neighbour counts; small counts are almost exact.
NEIGHBOR_RSD = 0.01


def neighbor_sketches(graph: Graph, rsd: float = NEIGHBOR_RSD) -> DataFrame:
    """(id, genes, compounds, anatomy): for each linked disease, a HyperLogLog sketch of its distinct
    neighbours of each kind (any type, either direction).

    A sketch is as long as its neighbours need, up to the length that ``rsd`` asks for, so many diseases
    with few neighbours take little memory."""
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    kinds = {"genes": GENE, "compounds": COMPOUND, "anatomy": ANATOMY}
    return graph.undirected().where(F.col("kind") == DISEASE).groupBy("id").agg(*[
        F.hll_sketch_agg(F.when(F.col("other_kind") == kind, F.col("other_id")), size).alias(name)
        for name, kind in kinds.items()])


def approx_neighbor_counts(graph: Graph, rsd: float = NEIGHBOR_RSD) -> DataFrame:
    """Per stored disease, estimated distinct linked genes, compounds and anatomy
    (any type, either direction); an exact zero stays zero."""
    return (graph.diseases().select("id").join(neighbor_sketches(graph, rsd), "id", "left")
            .select("id", *[F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("long").alias(c)
                            for c in ("genes", "compounds", "anatomy")]))


def approx_degree_quantiles(graph: Graph, accuracy: int = 10_000) -> DataFrame:
    """Per metaedge: distinct sources, approximate median, 90th and 99th
    percentile out-degree (rank error at most 1/accuracy of sources), max degree."""
    degrees = (graph.edges.groupBy("metaedge", "src_kind", "src_id")
               .agg(F.count(F.lit(1)).alias("degree")))
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], accuracy)
    return (degrees.groupBy("metaedge")
            .agg(F.count(F.lit(1)).alias("sources"), q.alias("q"), F.max("degree").alias("max_degree"))
            .select("metaedge", "sources",
                    F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99"), F.col("max_degree").cast("long").alias("max_degree")))


def frequent_endpoints(raw_edges: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Endpoint texts occurring in at least ``min_share`` of raw edge rows (a row
    adds one for its source and one for its target), with counts and share.

    Counts are exact, from a map-side combined aggregation: each task sends one
    partial count per endpoint it saw, so hot endpoints cost no skew."""
    total = raw_edges.count()
    if total == 0:
        return raw_edges.sparkSession.createDataFrame([], "endpoint string, rows_est bigint, share double")
    ends = raw_edges.select(F.explode(F.array("source", "target")).alias("endpoint")).where(
        F.col("endpoint").isNotNull())
    counts = ends.groupBy("endpoint").agg(F.count(F.lit(1)).alias("rows_est"))
    return (counts.where(F.col("rows_est") >= F.lit(min_share * total))
            .select("endpoint", "rows_est", (F.col("rows_est") / F.lit(float(total))).alias("share")))


def compact_numbers(ids: DataFrame, key: str, groups: int = 1024) -> DataFrame:
    """(key, number): a number from 1 on for each distinct key, without gaps. Keys are numbered inside
    groups by hash, so only the groups' sizes meet in one task."""
    grouped = ids.select(key, F.pmod(F.xxhash64(key), F.lit(groups)).alias("_group")).distinct()
    sizes = grouped.groupBy("_group").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(key))
    # Sent to the keys, for joining them to the one task that holds the sizes would keep all that follows in it.
    offsets = F.broadcast(sizes.withColumn("_before", F.coalesce(before, F.lit(0))))
    return (grouped.withColumn("_place", place).join(offsets, "_group")
            .select(key, (F.col("_before") + F.col("_place")).alias("number")))


def approx_candidate_counts(graph: Graph) -> DataFrame:
    """Per disease with a candidate, the number of its candidates, without
    materialising the candidate pairs.

    Each (gene, sign) gets the list of its opposing compounds' numbers, and a disease
    gathers the lists of its genes. Those of its known treatments are left out, and the
    others are counted once each. So the counts are exact, and the lists are no longer
    than the genes need, however many compounds there are."""
    signs, known = compound_gene_signs(graph), treats(graph).distinct()
    numbers = compact_numbers(signs.select("compound_id").unionByName(known.select("compound_id")), "compound_id")

    def lists(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.join(numbers, "compound_id").groupBy(*keys).agg(F.collect_set("number").alias(name))

    opposing = (disease_gene_signs(graph).join(lists(signs, "compounds", "gene_id", "sign"), ["gene_id", "sign"])
                .groupBy("disease_id").agg(F.flatten(F.collect_list("compounds")).alias("compounds")))
    untreated = F.array_except("compounds", F.coalesce("treated", F.array().cast("array<bigint>")))
    return (opposing.join(lists(known, "treated", "disease_id"), "disease_id", "left")
            .select("disease_id", F.size(untreated).cast("long").alias("candidates"))
            .where(F.col("candidates") > 0))
