"""Semantics on a small hand-made graph (made up for the test) whose rows each
separate two readings of the rules: profile kinds against roles, candidate
rules, exclusions, duplicates and dangling edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from biograph.functions.lists import join_names, split_names
from biograph.graph import Graph
from biograph.operators import candidates as C
from biograph.operators import load as L
from biograph.operators import profiles as P
from biograph.operators import stats as S
from tests.conftest import normalized, raw_frames

NODES = [
    (0, "Disease::DOID:1", "alpha", "Disease"),
    (0, "Disease::DOID:2", "beta", "Disease"),
    (0, "Disease::DOID:3", "isolated", "Disease"),
    (0, "Gene::1", "GA", "Gene"),
    (0, "Gene::2", "GB", "Gene"),
    (0, "Gene::3", "GC", "Gene"),
    (0, "Gene::4", "GA", "Gene"),
    (0, "Anatomy::UBERON:1", "liver", "Anatomy"),
    (0, "Compound::DB1", "reverser", "Compound"),
    (0, "Compound::DB2", "treater", "Compound"),
    (0, "Compound::DB3", "soother", "Compound"),
    (0, "Compound::DB4", "follower", "Compound"),
    (0, "Compound::DB5", "mixed", "Compound"),
    (0, "Compound::DB6", "2,4-diol", "Compound"),
    (0, "Compound::DB7", "ghost", "Compound"),
]

EDGES = [
    (100, "Disease::DOID:1", "DuG", "Gene::1"),
    (100, "Disease::DOID:1", "DuG", "Gene::1"),          # repeated row
    (100, "Disease::DOID:1", "DdG", "Gene::2"),
    (100, "Disease::DOID:1", "DaG", "Gene::3"),
    (100, "Disease::DOID:1", "DaG", "Gene::4"),          # same name as gene 1
    (100, "Disease::DOID:1", "DuG", "Gene::99"),         # dangling
    (100, "Disease::DOID:1", "DlA", "Anatomy::UBERON:1"),
    (100, "Disease::DOID:1", "DrD", "Disease::DOID:2"),
    (100, "Disease::DOID:2", "DdG", "Gene::1"),
    (100, "Compound::DB1", "CdG", "Gene::1"),
    (100, "Compound::DB1", "CuG", "Gene::2"),
    (100, "Compound::DB2", "CdG", "Gene::1"),
    (100, "Compound::DB2", "CtD", "Disease::DOID:1"),
    (100, "Compound::DB3", "CuG", "Gene::2"),
    (100, "Compound::DB3", "CpD", "Disease::DOID:1"),
    (100, "Compound::DB4", "CuG", "Gene::1"),
    (100, "Compound::DB5", "CdG", "Gene::1"),
    (100, "Compound::DB5", "CdG", "Gene::2"),
    (100, "Compound::DB6", "CtD", "Disease::DOID:2"),
    (100, "Compound::DB7", "CdG", "Gene::99"),
    (100, "Anatomy::UBERON:1", "AdG", "Gene::2"),
    (100, "Gene::1", "Gr>G", "Gene::2"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return raw_frames(spark, NODES, EDGES)


@pytest.fixture(scope="module")
def graph(raw):
    result = L.load_graph(*raw)
    return Graph(result.nodes.persist(), result.edges.persist())


def rows_by_id(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def test_graph_profiles_pick_lists_by_neighbour_kind(graph):
    got = rows_by_id(P.graph_profiles(graph))
    assert got["DOID:1"] == {"id": "DOID:1", "name": "alpha", "drugs": ["soother", "treater"],
                             "locations": ["liver"], "genes": ["GA", "GB", "GC"]}
    assert got["DOID:2"]["drugs"] == ["2,4-diol"] and got["DOID:2"]["genes"] == ["GA"]
    assert got["DOID:3"] == {"id": "DOID:3", "name": "isolated", "drugs": [], "locations": [], "genes": []}


def test_core_profiles_see_only_core_types(graph):
    got = rows_by_id(P.core_profiles(graph))
    assert (got["DOID:1"]["drugs"], got["DOID:1"]["locations"], got["DOID:1"]["genes"]) == (
        ["treater"], [], ["GA", "GB"])
    assert got["DOID:3"]["genes"] == []


def test_single_disease_profile_and_unknown_id(graph):
    assert [r["id"] for r in P.graph_profiles(graph, disease_ids="DOID:2").collect()] == ["DOID:2"]
    assert P.graph_profiles(graph, disease_ids="DOID:404").collect() == []


def test_typed_profiles_pick_lists_by_role(raw):
    got = rows_by_id(P.typed_profiles(*raw))
    assert got["DOID:1"]["drugs"] == ["soother", "treater"]
    assert got["DOID:1"]["locations"] == ["liver"]
    assert got["DOID:1"]["genes"] == ["GA", "GB", "GC"]
    assert "DOID:3" not in got


def test_lookup_of_missing_ids_echoes_empty_profile(spark):
    dump = spark.createDataFrame([("disease:DOID:1", "alpha", "a,,b", "", None)],
                                 "hash_key string, name string, drugs string, genes string, locations string")
    ids = spark.createDataFrame([("DOID:1",), ("DOID:404",)], "id string")
    got = rows_by_id(P.lookup_profiles(ids, dump))
    assert got["DOID:1"]["drugs"] == ["a", "", "b"] and got["DOID:1"]["genes"] == []
    assert got["DOID:404"] == {"id": "DOID:404", "name": None, "drugs": [], "genes": [], "locations": []}


def test_candidates(graph):
    pairs = normalized(C.candidate_pairs(graph).collect())
    assert pairs == [("DOID:1", "DB1"), ("DOID:1", "DB3"), ("DOID:1", "DB5"), ("DOID:2", "DB4")]
    one = normalized(C.treatment_candidates(graph, "DOID:1").collect())
    assert one == [("DB1", "reverser"), ("DB3", "soother"), ("DB5", "mixed")]
    assert C.treatment_candidates(graph, "DOID:404").collect() == []


def test_sweep_keeps_diseases_without_candidates(graph):
    got = {r["disease_id"]: [c["id"] for c in r["compounds"]] for r in C.candidate_sweep(graph).collect()}
    assert got == {"DOID:1": ["DB1", "DB3", "DB5"], "DOID:2": ["DB4"], "DOID:3": []}


def test_anatomy_variant_excludes_palliating_drugs(graph):
    assert normalized(C.anatomy_treatment_candidates(graph).collect()) == [("DOID:1", "DB1")]


def test_anatomy_support_names_the_path_behind_each_pair(graph):
    assert normalized(C.anatomy_candidate_support(graph).collect()) == [("DOID:1", "DB1", ("UBERON:1",), ("2",))]


def test_known_pairs_are_checked_gene_by_gene(graph):
    assert normalized(C.known_treatments_opposing(graph).collect()) == [("DOID:1", 1, 1), ("DOID:2", 1, 0)]


def test_profiles_for_a_table_of_ids(spark, graph):
    asked = spark.createDataFrame([("DOID:2",), ("DOID:404",)], "id string")
    assert P.graph_profiles(graph, disease_ids=asked).collect() == P.graph_profiles(graph, disease_ids="DOID:2").collect()


def test_pair_counts_of_each_join(graph):
    assert C.shared_gene_pairs(graph).count() == 9
    assert C.opposing_pairs(graph).count() == 5
    assert C.candidate_pairs(graph).count() == 4


def test_palliative_candidates_and_evidence(graph):
    assert normalized(C.palliative_candidates(graph).collect()) == [("DOID:1", "DB3")]
    evidence = {(r["disease_id"], r["compound_id"]): r["genes"] for r in C.candidate_gene_evidence(graph).collect()}
    assert evidence[("DOID:1", "DB1")] == ["1", "2"]
    assert evidence[("DOID:1", "DB5")] == ["1"]


def test_counts(graph, raw):
    assert S.graph_counts(graph).first().asDict() == {"total_nodes": 15, "total_relationships": 19}
    result = L.load_graph(*raw)
    assert S.edge_filter_counts(result.accepted_edge_rows).first().asDict() == {"kept": 15, "skipped": 7}
    core_edges = graph.edges.where(F.col("metaedge").isin(["CuG", "CdG", "CtD", "DuG", "DdG"]))
    assert core_edges.count() == 12


def test_flat_lists_split_names_with_commas(graph):
    beta = P.graph_profiles(graph, disease_ids="DOID:2")
    flat = beta.select(join_names(F.col("drugs"), ",").alias("drugs"))
    back = flat.select(split_names(F.col("drugs"), ",").alias("drugs")).first()["drugs"]
    assert back == ["2", "4-diol"]
