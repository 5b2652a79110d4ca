"""Treatment candidates: compounds that regulate some gene opposite to a disease.

With T(x, y) a stored edge of type T from x to y (endpoint kinds as the type
names them), compound c is a candidate for disease d when

    some gene g has (DuG(d, g) and CdG(c, g)) or (DdG(d, g) and CuG(c, g)),
    and there is no CtD(c, d).

One opposing gene suffices, same-direction genes veto nothing, and CpD does
not exclude. The two-way OR becomes one equi-join: each regulation edge gets a
sign (+1 up, -1 down) with the compound side negated, and sides meet on
(gene, sign). All joins run on ids; names are attached last.

Hub genes make the gene join's output large before the pairs are made
distinct. The join is on ids only and salts hot genes (see ``skew``), and
partial aggregation removes repeated pairs map-side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from biograph.graph import Graph, id_filter
from biograph.operators.anatomy_blocks import pairs_through_anatomy
from biograph.operators.skew import salted_join
from biograph.schema import ANATOMY, COMPOUND, DISEASE, GENE
from biograph.session import checkpointed


def _signed(graph: Graph, up: str, down: str, src_kind: str, flip: bool, ids=None, extra=()) -> DataFrame:
    """(node_id, gene_id, sign) for up/down regulation edges from src_kind to Gene,
    with the edge columns named in ``extra``."""
    edges = graph.edges_of([up, down], src_kind, GENE)
    cond = id_filter("src_id", ids)
    if cond is not None:
        edges = edges.where(cond)
    up_sign, down_sign = (-1, 1) if flip else (1, -1)
    return edges.select(
        F.col("src_id").alias("node_id"), F.col("dst_id").alias("gene_id"),
        F.when(F.col("metaedge") == up, F.lit(up_sign)).otherwise(F.lit(down_sign)).alias("sign"), *extra)


def disease_gene_signs(graph: Graph, disease_ids=None, extra=()) -> DataFrame:
    """(disease_id, gene_id, sign): DuG is +1, DdG is -1."""
    signs = _signed(graph, "DuG", "DdG", DISEASE, False, disease_ids, extra)
    return signs.withColumnRenamed("node_id", "disease_id")


def compound_gene_signs(graph: Graph, extra=()) -> DataFrame:
    """(compound_id, gene_id, sign) negated: CdG is +1 (meets DuG), CuG is -1."""
    return _signed(graph, "CuG", "CdG", COMPOUND, True, extra=extra).withColumnRenamed("node_id", "compound_id")


def treats(graph: Graph, metaedges=("CtD",), extra=()) -> DataFrame:
    """(disease_id, compound_id) with a stored Compound-to-Disease edge of the given types."""
    return (graph.edges_of(metaedges, COMPOUND, DISEASE)
            .select(F.col("dst_id").alias("disease_id"), F.col("src_id").alias("compound_id"), *extra))


def opposing_gene_rows(graph: Graph, disease_ids=None) -> DataFrame:
    """(disease_id, compound_id, gene_id) for every opposing gene, not yet distinct.

    Over all diseases, hub genes sit on both sides of the join, so their rows
    are salted; a lookup for a few diseases joins plainly."""
    diseases, compounds = disease_gene_signs(graph, disease_ids), compound_gene_signs(graph)
    on = ["gene_id", "sign"]
    joined = salted_join(diseases, compounds, on) if disease_ids is None else diseases.join(compounds, on)
    return joined.select("disease_id", "compound_id", "gene_id")


def opposing_pairs(graph: Graph, disease_ids=None) -> DataFrame:
    """Distinct (disease_id, compound_id) that regulate some gene oppositely."""
    return opposing_gene_rows(graph, disease_ids).select("disease_id", "compound_id").distinct()


def opposite_regulation_pairs(graph: Graph) -> DataFrame:
    """Opposing pairs with ``treated``: whether a CtD edge runs compound to disease."""
    treated = treats(graph).distinct().withColumn("treated", F.lit(True))
    return (opposing_pairs(graph)
            .join(treated, ["disease_id", "compound_id"], "left")
            .select("disease_id", "compound_id", F.coalesce(F.col("treated"), F.lit(False)).alias("treated")))


def candidate_pairs(graph: Graph, disease_ids=None, exclude=("CtD",)) -> DataFrame:
    """Distinct (disease_id, compound_id) candidate pairs.

    ``disease_ids`` narrows to one id or a list (pushed to the scans);
    ``exclude`` names the edge types that mark a known treatment."""
    known = treats(graph, exclude)
    cond = id_filter("disease_id", disease_ids)
    if cond is not None:
        known = known.where(cond)
    return opposing_pairs(graph, disease_ids).join(known, ["disease_id", "compound_id"], "left_anti")


def _names(graph: Graph, kind: str, id_col: str, name_col: str) -> DataFrame:
    return graph.nodes_of(kind).select(F.col("id").alias(id_col), F.col("name").alias(name_col))


def with_names(pairs: DataFrame, graph: Graph) -> DataFrame:
    """Adds disease_name and compound_name to (disease_id, compound_id) pairs."""
    return (pairs.join(_names(graph, DISEASE, "disease_id", "disease_name"), "disease_id")
            .join(_names(graph, COMPOUND, "compound_id", "compound_name"), "compound_id")
            .select("disease_id", "disease_name", "compound_id", "compound_name"))


def treatment_candidates(graph: Graph, disease_id: str) -> DataFrame:
    """Candidates for one disease: (compound_id, compound_name). Compounds that
    share a name stay separate rows; an unknown id gives no rows."""
    pairs = candidate_pairs(graph, disease_id)
    return (pairs.join(_names(graph, COMPOUND, "compound_id", "compound_name"), "compound_id")
            .select("compound_id", "compound_name"))


def candidates_for(graph: Graph, disease_ids: DataFrame) -> DataFrame:
    """Candidate pairs with names for a table of disease ids (column ``id``);
    the ids reach the disease-gene scan through a semi-join. Their genes are
    checkpointed because the join counts them first."""
    wanted = disease_ids.select(F.col("id").alias("disease_id")).distinct()
    diseases = checkpointed(disease_gene_signs(graph).join(wanted, "disease_id", "left_semi"))
    opposing = (salted_join(diseases, compound_gene_signs(graph), ["gene_id", "sign"])
                .select("disease_id", "compound_id").distinct())
    pairs = opposing.join(treats(graph), ["disease_id", "compound_id"], "left_anti")
    return with_names(pairs, graph)


def all_treatment_candidates(graph: Graph) -> DataFrame:
    """Every candidate pair with names; diseases without candidates are absent."""
    return with_names(candidate_pairs(graph), graph)


def candidate_sweep(graph: Graph) -> DataFrame:
    """One row per stored disease with its candidates as (id, name) records sorted
    by id; an empty list where there are none."""
    per_disease = (all_treatment_candidates(graph)
                   .groupBy("disease_id")
                   .agg(F.sort_array(F.collect_list(F.struct(F.col("compound_id").alias("id"),
                                                             F.col("compound_name").alias("name"))))
                        .alias("compounds")))
    empty = F.array().cast("array<struct<id:string,name:string>>")
    return (graph.diseases().withColumnsRenamed({"id": "disease_id", "name": "disease_name"})
            .join(per_disease, "disease_id", "left")
            .select("disease_id", "disease_name", F.coalesce(F.col("compounds"), empty).alias("compounds")))


def _located(graph: Graph) -> DataFrame:
    """(disease_id, anatomy_id): where each disease occurs."""
    return (graph.edges_of(["DlA"], DISEASE, ANATOMY)
            .select(F.col("src_id").alias("disease_id"), F.col("dst_id").alias("anatomy_id")))


def _anatomy_gene_signs(graph: Graph) -> DataFrame:
    """(anatomy_id, gene_id, sign): AuG is +1, AdG is -1."""
    return _signed(graph, "AuG", "AdG", ANATOMY, False).withColumnRenamed("node_id", "anatomy_id")


def _opposed_anatomy(graph: Graph, *columns: str) -> DataFrame:
    """The distinct ``columns`` of (anatomy_id, compound_id, gene_id): compounds opposing an anatomy on a
    gene. They are checkpointed because they are counted before they meet the diseases located there."""
    rows = salted_join(_anatomy_gene_signs(graph), compound_gene_signs(graph), ["gene_id", "sign"])
    return checkpointed(rows.select(*columns).distinct())


def anatomy_treatment_candidates(graph: Graph) -> DataFrame:
    """The documented variant: compounds opposing, on some gene, an anatomy the
    disease localizes to, neither treating nor palliating it."""
    opposed = _opposed_anatomy(graph, "anatomy_id", "compound_id")
    return pairs_through_anatomy(_located(graph), opposed, treats(graph, ("CtD", "CpD")))


def anatomy_candidate_support(graph: Graph) -> DataFrame:
    """Per pair of ``anatomy_treatment_candidates``, the sorted anatomy terms and
    genes of all paths behind it: (disease_id, compound_id, anatomy, genes)."""
    opposed = _opposed_anatomy(graph, "anatomy_id", "compound_id", "gene_id")
    return pairs_through_anatomy(_located(graph), opposed, treats(graph, ("CtD", "CpD")))


def shared_gene_pairs(graph: Graph) -> DataFrame:
    """(disease_id, compound_id, shared_genes): pairs touching a common gene
    through DuG/DdG and CuG/CdG edges in either stored direction, any sign."""
    def touching(types, kind, id_name):
        edges = graph.edges_of(types)
        fwd = (edges.where((F.col("src_kind") == kind) & (F.col("dst_kind") == GENE))
               .select(F.col("src_id").alias(id_name), F.col("dst_id").alias("gene_id")))
        back = (edges.where((F.col("dst_kind") == kind) & (F.col("src_kind") == GENE))
                .select(F.col("dst_id").alias(id_name), F.col("src_id").alias("gene_id")))
        return fwd.unionByName(back).distinct()

    diseases = touching(["DuG", "DdG"], DISEASE, "disease_id")
    compounds = touching(["CuG", "CdG"], COMPOUND, "compound_id")
    return (salted_join(diseases, compounds, ["gene_id"])
            .groupBy("disease_id", "compound_id")
            .agg(F.count(F.lit(1)).alias("shared_genes")))


def candidate_gene_evidence(graph: Graph) -> DataFrame:
    """Per candidate pair, the sorted distinct genes on which the compound opposes
    the disease, and how many."""
    rows = (opposing_gene_rows(graph)
            .join(treats(graph), ["disease_id", "compound_id"], "left_anti"))
    return (rows.groupBy("disease_id", "compound_id")
            .agg(F.sort_array(F.collect_set("gene_id")).alias("genes"))
            .withColumn("gene_count", F.size("genes").cast("long")))


def candidate_support(graph: Graph) -> DataFrame:
    """Per candidate pair, how many genes back it and how many speak against it:
    (disease_id, compound_id, opposing_genes, alike_genes, net, rank).

    ``opposing_genes`` counts the distinct genes the compound regulates opposite
    to the disease (the candidate rule), ``alike_genes`` those it regulates in
    the same direction; ``net`` is their difference, and ``rank`` orders each
    disease's candidates by net, then opposing genes, then compound id. The
    gene join is on the gene alone, salted for hub genes, and each (pair, gene,
    verdict) row is made distinct before the per-pair counts."""
    diseases = disease_gene_signs(graph)
    compounds = compound_gene_signs(graph).withColumnRenamed("sign", "compound_sign")
    rows = (salted_join(diseases, compounds, ["gene_id"])
            .select("disease_id", "compound_id", "gene_id",
                    (F.col("sign") == F.col("compound_sign")).alias("opposes"))
            .distinct())
    counts = (rows.groupBy("disease_id", "compound_id")
              .agg(F.count_if(F.col("opposes")).cast("long").alias("opposing_genes"),
                   F.count_if(~F.col("opposes")).cast("long").alias("alike_genes"))
              .where(F.col("opposing_genes") > 0)
              .join(treats(graph), ["disease_id", "compound_id"], "left_anti")
              .withColumn("net", F.col("opposing_genes") - F.col("alike_genes")))
    order = Window.partitionBy("disease_id").orderBy(F.col("net").desc(), F.col("opposing_genes").desc(),
                                                     "compound_id")
    return counts.withColumn("rank", F.row_number().over(order))


def opposing_among(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Those of the distinct (disease_id, compound_id) ``pairs`` that regulate some
    gene oppositely. Only the given pairs' genes are compared, so a few known
    pairs don't cost the candidates of the whole graph."""
    return (pairs.join(disease_gene_signs(graph), "disease_id")
            .join(compound_gene_signs(graph), ["compound_id", "gene_id", "sign"], "left_semi")
            .select("disease_id", "compound_id").distinct())


def palliative_candidates(graph: Graph) -> DataFrame:
    """Candidate pairs that a CpD edge already covers."""
    palliated = treats(graph, ("CpD",)).distinct().join(treats(graph), ["disease_id", "compound_id"], "left_anti")
    return opposing_among(graph, palliated)


def top_repurposing_compounds(graph: Graph, k: int = 100) -> DataFrame:
    """The k compounds that are candidates for the most diseases, ties by id."""
    counts = (candidate_pairs(graph).groupBy("compound_id")
              .agg(F.count(F.lit(1)).alias("diseases")))
    top = counts.orderBy(F.col("diseases").desc(), F.col("compound_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("diseases").desc(), F.col("compound_id").asc())))
    return (ranked.join(_names(graph, COMPOUND, "compound_id", "compound_name"), "compound_id", "left")
            .select("rank", "compound_id", "compound_name", "diseases"))


def known_treatments_opposing(graph: Graph) -> DataFrame:
    """Per disease with known treatments: how many, and how many oppose it on a gene."""
    known = treats(graph).distinct()
    opposing = opposing_among(graph, known).withColumn("opposes", F.lit(1))
    return (known.join(opposing, ["disease_id", "compound_id"], "left")
            .groupBy("disease_id")
            .agg(F.count(F.lit(1)).alias("treatments"),
                 F.count(F.col("opposes")).alias("opposing")))


def resembling_disease_drugs(graph: Graph) -> DataFrame:
    """Compounds treating a resembling disease (DrD either way) but neither
    treating nor palliating this one, with the resembling diseases they treat."""
    drd = graph.edges_of(["DrD"], DISEASE, DISEASE).where(F.col("src_id") != F.col("dst_id"))
    resembles = (drd.select(F.col("src_id").alias("disease_id"), F.col("dst_id").alias("via"))
                 .unionByName(drd.select(F.col("dst_id").alias("disease_id"), F.col("src_id").alias("via")))
                 .distinct())
    treated = treats(graph).withColumnRenamed("disease_id", "via").distinct()
    rows = resembles.join(treated, "via")
    return (rows.join(treats(graph, ("CtD", "CpD")), ["disease_id", "compound_id"], "left_anti")
            .groupBy("disease_id", "compound_id")
            .agg(F.sort_array(F.collect_set("via")).alias("via")))


def opening_times(diseases: DataFrame, compounds: DataFrame) -> DataFrame:
    """(disease_id, compound_id, opened): when both edges of an opposing gene were
    first there. Both sides are gene signs with ``seen``, when an edge arrived."""
    rows = salted_join(diseases.withColumnRenamed("seen", "_disease_seen"),
                       compounds.withColumnRenamed("seen", "_compound_seen"), ["gene_id", "sign"])
    return (rows.groupBy("disease_id", "compound_id")
            .agg(F.min(F.greatest("_disease_seen", "_compound_seen")).alias("opened")))


def while_untreated(opened: DataFrame, graph: Graph) -> DataFrame:
    """Pairs with ``opened`` that were candidates for a time: those a treats edge had
    not reached by then. ``closed`` is when it did, or null if it never has."""
    treated = treats(graph, extra=["seen"]).groupBy("disease_id", "compound_id").agg(F.min("seen").alias("closed"))
    return (opened.join(treated, ["disease_id", "compound_id"], "left")
            .where(F.col("closed").isNull() | (F.col("closed") > F.col("opened"))))


def candidate_periods(graph: Graph) -> DataFrame:
    """(disease_id, compound_id, opened, closed): from when to when each pair was a
    treatment candidate. The graph's edges carry ``seen``, when each first arrived.

    Edges are only ever added, so a pair has one period: it opens with the first
    opposing gene and closes for good with the first treats edge."""
    opened = opening_times(disease_gene_signs(graph, extra=["seen"]), compound_gene_signs(graph, extra=["seen"]))
    return while_untreated(opened, graph)
