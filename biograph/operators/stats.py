"""Counts, inventories and checks over the raw rows and the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from biograph.functions.lists import empty_names, sorted_set_of
from biograph.graph import Graph
from biograph.schema import ANATOMY, COMPOUND, CORE_TYPES, DISEASE, GENE, REGULATION_PAIRS


def graph_counts(graph: Graph) -> DataFrame:
    """One row: stored nodes and stored relationships (each edge once).

    Both counts come from one aggregation over a tagged union of the two
    tables, so no join of single-row results is needed."""
    tagged = (graph.nodes.select(F.lit(1).alias("n"), F.lit(0).alias("e"))
              .unionByName(graph.edges.select(F.lit(0).alias("n"), F.lit(1).alias("e"))))
    return tagged.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_nodes"),
                      F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("total_relationships"))


def node_counts_by_kind(graph: Graph) -> DataFrame:
    """Stored nodes per kind (exact text, any kind)."""
    return graph.nodes.groupBy("kind").agg(F.count(F.lit(1)).alias("nodes"))


def edge_counts_by_signature(accepted_edge_rows: DataFrame) -> DataFrame:
    """Raw rows of accepted edge files per (src_kind, metaedge, dst_kind), before
    endpoint resolution and deduplication."""
    return (accepted_edge_rows.groupBy("src_kind", "metaedge", "dst_kind")
            .agg(F.count(F.lit(1)).alias("rows")))


def edge_type_mix_by_file(raw_edges: DataFrame) -> DataFrame:
    """Raw rows per edge file and type, each type's share of the file against its
    share of all other files' rows, and the file's drift: the total variation
    distance between its type mix and the others' (0 alike, 1 disjoint).

    (batch_no, metaedge, rows, file_share, others_share, file_drift); the
    others' shares and the drift are null when there is only one file. Types a
    file lacks enter the drift as 1 minus the others' shares of the types it
    has, so no file-by-type grid is built. Only per-(file, type) counts leave
    the map side.
    """
    per = raw_edges.groupBy("batch_no", "metaedge").agg(F.count(F.lit(1)).alias("rows"))
    files = per.groupBy("batch_no").agg(F.sum("rows").alias("file_rows"))
    # The grand total is a window over one row per edge type, so its single
    # partition is tiny, and the raw rows are not scanned a second time.
    types = (per.groupBy("metaedge").agg(F.sum("rows").alias("type_rows"))
             .withColumn("all_rows", F.sum("type_rows").over(Window.partitionBy())))
    types = types.withColumnRenamed("metaedge", "type")
    others = F.col("all_rows") - F.col("file_rows")
    shares = (per.join(files, "batch_no")
              .join(types, per["metaedge"].eqNullSafe(types["type"]))
              .select("batch_no", "metaedge", "rows",
                      (F.col("rows") / F.col("file_rows")).alias("file_share"),
                      F.when(others > 0, (F.col("type_rows") - F.col("rows")) / others).alias("others_share")))
    drift = shares.groupBy("batch_no").agg(
        (F.lit(0.5) * (F.sum(F.abs(F.col("file_share") - F.col("others_share")))
                       + F.lit(1.0) - F.sum("others_share"))).alias("file_drift"))
    return shares.join(drift, "batch_no")


def edge_filter_counts(accepted_edge_rows: DataFrame, keep=CORE_TYPES) -> DataFrame:
    """Rows of accepted edge files the default load keeps (exact core type) and skips."""
    core = F.col("metaedge").isin(list(keep))
    return accepted_edge_rows.agg(F.count_if(core).cast("long").alias("kept"),
                                  F.count_if(~core | F.col("metaedge").isNull()).cast("long").alias("skipped"))


def distinct_node_kinds(raw_nodes: DataFrame) -> DataFrame:
    """Kinds in the raw node rows (null kinds as one row), with row counts."""
    return raw_nodes.groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))


def distinct_edge_types(raw_edges: DataFrame, vocab: DataFrame) -> DataFrame:
    """Types in the raw edge rows with row counts and whether the vocabulary has them.

    The vocabulary is the fixed table of known types, so broadcasting it is safe."""
    known = F.broadcast(vocab.select("metaedge", F.lit(True).alias("known")))
    return (raw_edges.groupBy("metaedge").agg(F.count(F.lit(1)).alias("rows"))
            .join(known, "metaedge", "left")
            .select("metaedge", "rows", F.coalesce(F.col("known"), F.lit(False)).alias("known")))


def node_degrees(graph: Graph) -> DataFrame:
    """In- and out-degree of every stored node over stored edges, all types."""
    out_deg = (graph.edges.groupBy(F.col("src_kind").alias("kind"), F.col("src_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("out_edges")))
    in_deg = (graph.edges.groupBy(F.col("dst_kind").alias("kind"), F.col("dst_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("in_edges")))
    return (graph.nodes.select("kind", "id")
            .join(out_deg, ["kind", "id"], "left")
            .join(in_deg, ["kind", "id"], "left")
            .select("kind", "id", F.coalesce(F.col("out_edges"), F.lit(0)).alias("out_edges"),
                    F.coalesce(F.col("in_edges"), F.lit(0)).alias("in_edges")))


def distinct_neighbors(graph: Graph) -> DataFrame:
    """Distinct (kind, id, other_kind, other_id) sharing a stored edge, either
    direction; a self-loop pairs a node with itself."""
    return graph.undirected().select("kind", "id", "other_kind", "other_id").distinct()


def top_hub_genes(graph: Graph, k: int = 50) -> DataFrame:
    """The k genes linked to the most distinct other stored nodes, ties by id.

    The neighbour pairs are made distinct on the full pair, so a hub gene's
    rows spread over many tasks; only the per-gene count meets in one place,
    and the top k is taken before ranking."""
    pairs = (distinct_neighbors(graph)
             .where((F.col("kind") == GENE)
                    & ~((F.col("other_kind") == GENE) & (F.col("other_id") == F.col("id")))))
    counts = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("neighbors"))
    top = counts.orderBy(F.col("neighbors").desc(), F.col("id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("neighbors").desc(), F.col("id").asc())))
    names = graph.nodes_of(GENE).select("id", "name")
    return ranked.join(names, "id", "left").select("rank", "id", "name", "neighbors")


def shared_node_names(graph: Graph) -> DataFrame:
    """(kind, name) held by two or more stored nodes, with their sorted ids."""
    return (graph.nodes.groupBy("kind", "name")
            .agg(F.count(F.lit(1)).alias("nodes"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("nodes") > 1))


def edge_signature_violations(graph: Graph, vocab: DataFrame) -> DataFrame:
    """Stored edges whose type is unknown, reversed, or between wrong kinds."""
    sig = F.broadcast(vocab.select("metaedge", "source_kind", "target_kind"))
    checked = graph.edges.join(sig, "metaedge", "left")
    problem = (F.when(F.col("source_kind").isNull(), F.lit("unknown_type"))
               .when((F.col("src_kind") == F.col("source_kind")) & (F.col("dst_kind") == F.col("target_kind")),
                     F.lit(None))
               .when((F.col("src_kind") == F.col("target_kind")) & (F.col("dst_kind") == F.col("source_kind")),
                     F.lit("reversed"))
               .otherwise(F.lit("wrong_kinds")))
    return (checked.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("src_kind", "src_id", "metaedge", "dst_kind", "dst_id", "problem"))


def disease_neighbor_counts(graph: Graph) -> DataFrame:
    """Per stored disease, distinct linked nodes of kind Compound, Anatomy, Gene
    and Disease (a self-loop counts the disease once)."""
    pairs = distinct_neighbors(graph).where(F.col("kind") == DISEASE)
    counts = pairs.groupBy("id").agg(*[
        F.count_if(F.col("other_kind") == kind).cast("long").alias(name)
        for kind, name in ((COMPOUND, "compounds"), (ANATOMY, "anatomy"), (GENE, "genes"), (DISEASE, "diseases"))])
    cols = ["compounds", "anatomy", "genes", "diseases"]
    return (graph.diseases().select("id").join(counts, "id", "left")
            .select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]))


def conflicting_regulation(graph: Graph) -> DataFrame:
    """(src_kind, src_id, gene_id) stored as both up- and down-regulating a gene."""
    parts = []
    for kind, (up, down) in REGULATION_PAIRS.items():
        parts.append(graph.edges_of([up, down], kind, GENE))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("src_kind", "src_id", F.col("dst_id").alias("gene_id"))
            .agg(F.countDistinct("metaedge").alias("types"))
            .where(F.col("types") == 2)
            .select("src_kind", "src_id", "gene_id"))


def compound_profile(graph: Graph) -> DataFrame:
    """Per stored compound, names of diseases it treats or palliates and genes it
    up- or down-regulates (sorted distinct names)."""
    fields = (("CtD", DISEASE, "treats"), ("CpD", DISEASE, "palliates"),
              ("CuG", GENE, "upregulates"), ("CdG", GENE, "downregulates"))
    cond = None
    for t, kind, _ in fields:
        c = (F.col("metaedge") == t) & (F.col("dst_kind") == kind)
        cond = c if cond is None else cond | c
    edges = graph.edges.where((F.col("src_kind") == COMPOUND) & cond)
    names = graph.nodes.select(F.col("kind").alias("dst_kind"), F.col("id").alias("dst_id"),
                               F.col("name").alias("other_name"))
    lists = (edges.join(names, ["dst_kind", "dst_id"])
             .groupBy(F.col("src_id").alias("id"))
             .agg(*[sorted_set_of(F.when(F.col("metaedge") == t, F.col("other_name"))).alias(f)
                    for t, _, f in fields]))
    return (graph.nodes_of(COMPOUND).select("id", "name").join(lists, "id", "left")
            .select("id", "name", *[F.coalesce(F.col(f), empty_names()).alias(f) for _, _, f in fields]))


def adjacency_sets(raw_edges: DataFrame) -> DataFrame:
    """Neighbour sets per (node, metaedge) in both directions from raw rows, values
    exactly as written."""
    rows = raw_edges.where(F.col("source").isNotNull() & F.col("metaedge").isNotNull()
                           & F.col("target").isNotNull())
    both = (rows.select(F.col("source").alias("node"), "metaedge", F.col("target").alias("neighbor"))
            .unionByName(rows.select(F.col("target").alias("node"), "metaedge", F.col("source").alias("neighbor"))))
    return (both.distinct().groupBy("node", "metaedge")
            .agg(F.sort_array(F.collect_list("neighbor")).alias("neighbors")))
