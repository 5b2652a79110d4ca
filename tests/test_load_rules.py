"""The validating load's file rules on small files built here, including
deliberately malformed rows, against a brute-force reading of the rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from biograph.graph import Graph
from biograph.operators import load as L
from biograph.operators import profiles as P
from biograph.operators import stats as S
from tests.conftest import normalized, raw_frames

GOOD_NODES = [
    (0, "Disease::DOID:1", "alpha", "Disease"),
    (0, "Gene::1", "GA", "Gene"),
    (0, "Gene::3", "GC", "Gene"),
    (0, "Compound::1", "c-one", "Compound"),
]
GOOD_EDGES = [(100, "Disease::DOID:1", "DuG", "Gene::1")]


def verdicts(result):
    return {r["batch_no"]: (r["status"], r["reason"]) for r in result.file_verdicts().collect()}


def test_malformed_edge_rows_reject_their_whole_file(spark):
    # Made-up malformed endpoints: one colon, two separators, a missing field.
    edges = GOOD_EDGES + [(101, "Gene:1", "GiG", "Gene::3"), (101, "Gene::1", "GiG", "Gene::3"),
                          (102, "Gene::1::2", "GiG", "Gene::3"), (103, "Gene::1", None, None),
                          (104, "Gene::1", "GiG", "Gene::3")]
    result = L.load_graph(*raw_frames(spark, GOOD_NODES, edges))
    v = verdicts(result)
    assert v[101] == v[102] == v[103] == ("rejected", "malformed")
    assert v[100] == v[104] == ("accepted", None)
    assert normalized(result.edges.select("metaedge").collect()) == [("DuG",), ("GiG",)]
    reasons = {r["row_no"]: r["reason"] for r in
               L.malformed_rows(*raw_frames(spark, GOOD_NODES, edges)).where(F.col("table") == "kg_edges").collect()}
    assert reasons == {1: "bad_endpoint", 3: "bad_endpoint", 4: "missing_field"}


def test_node_rules(spark):
    nodes = GOOD_NODES + [
        (1, "Gene7", "no separator", "Gene"),            # malformed: the whole file goes
        (1, "Gene::5", "five", "Gene"),
        (2, "Gene::7::x", "seven", "Gene"),               # local id is the text before the second '::'
        (2, "Gene::8", "eight", "Compound"),              # kind comes from the kind column
        (3, "Gene::9", "nine", "Gene"),
        (3, "Gene::9", "nine again", "Gene"),             # repeated key inside one file
        (4, "Gene::1", "GZ", "Gene"),                     # key stored by an earlier file
        (5, "Gene::10", None, "Gene"),                    # null name is stored as ''
    ]
    edges = GOOD_EDGES + [(100, "Disease::DOID:1", "DaG", "Gene::8"), (100, "Disease::DOID:1", "DaG", "Gene::7")]
    result = L.load_graph(*raw_frames(spark, nodes, edges))
    v = verdicts(result)
    assert v[0] == ("accepted", None) and v[2] == ("accepted", None) and v[5] == ("accepted", None)
    assert v[1] == ("rejected", "malformed")
    assert v[3] == v[4] == ("rejected", "duplicate_key")
    stored = {(r["kind"], r["id"]): r["name"] for r in result.nodes.collect()}
    assert stored[("Gene", "7")] == "seven" and stored[("Compound", "8")] == "eight"
    assert stored[("Gene", "10")] == "" and stored[("Gene", "1")] == "GA"
    assert ("Compound", "1") in stored and ("Gene", "5") not in stored
    # The edge to Gene::8 dangles: that node is a Compound.
    assert normalized(result.edges.select("dst_id").collect()) == [("1",), ("7",)]
    # The typed profile reads names last-wins by row, with no file rejected.
    names = {r["qualified_id"]: r["name"] for r in P.latest_names(raw_frames(spark, nodes, edges)[0]).collect()}
    assert names["Gene::1"] == "GZ"


def test_backwards_edge_counts_for_profiles_not_candidates(spark):
    edges = GOOD_EDGES + [(100, "Gene::3", "DuG", "Disease::DOID:1")]
    result = L.load_graph(*raw_frames(spark, GOOD_NODES, edges))
    graph = Graph(result.nodes, result.edges)
    assert P.graph_profiles(graph).first()["genes"] == ["GA", "GC"]


def test_header_only_input_gives_empty_tables(spark):
    result = L.load_graph(*raw_frames(spark, [], []))
    graph = Graph(result.nodes, result.edges)
    assert S.graph_counts(graph).first().asDict() == {"total_nodes": 0, "total_relationships": 0}


def greedy_acceptance(files: dict[int, list[tuple]], order: list[int]) -> dict[int, bool]:
    """The rule read literally: walk files in order, keep a set of stored keys."""
    stored, accepted = set(), {}
    for b in order:
        rows = files[b]
        bad = any(i is None or k is None or "::" not in i for i, k in rows)
        keys = [(k, i.split("::")[1]) for i, k in rows] if not bad else []
        ok = not bad and len(set(keys)) == len(keys) and not (set(keys) & stored)
        accepted[b] = ok
        if ok:
            stored |= set(keys)
    return accepted


def test_file_acceptance_matches_brute_force(spark):
    rng = random.Random(7)
    for trial in range(6):
        files, rows = {}, []
        for b in range(8):
            file_rows = []
            for _ in range(rng.randint(1, 4)):
                roll = rng.random()
                if roll < 0.06:
                    idv = f"Gene{rng.randint(0, 9)}"       # malformed: no separator
                else:
                    idv = f"Gene::{rng.randint(0, 9)}"
                file_rows.append((idv, "Gene"))
            files[b] = file_rows
            rows += [(b, i, f"n{b}", k) for i, k in file_rows]
        order = list(range(8))
        want = greedy_acceptance(files, order)
        nodes, _ = raw_frames(spark, rows, [])
        decided = L.node_file_decisions(L.keyed_node_rows(nodes))
        got = {r["batch_no"]: r["status"] == "accepted" for r in decided.collect()}
        assert got == want, f"trial {trial}"


def test_chain_of_files_needs_rounds(spark):
    # File 1 repeats a key of file 0; file 2 repeats a key of file 1 only, so it
    # is accepted once file 1 is rejected; file 3 repeats file 2's key.
    rows = [(0, "Gene::1", "a", "Gene"), (1, "Gene::1", "b", "Gene"), (1, "Gene::2", "b", "Gene"),
            (2, "Gene::2", "c", "Gene"), (2, "Gene::3", "c", "Gene"), (3, "Gene::3", "d", "Gene")]
    nodes, _ = raw_frames(spark, rows, [])
    got = {r["batch_no"]: r["status"] for r in L.node_file_decisions(L.keyed_node_rows(nodes)).collect()}
    assert got == {0: "accepted", 1: "rejected", 2: "accepted", 3: "rejected"}


def test_core_type_load_keeps_only_core_edges_and_judges_files_on_every_row(spark):
    from biograph.schema import CORE_TYPES

    edges = GOOD_EDGES + [
        (100, "Disease::DOID:1", "DaG", "Gene::3"),
        (100, "Compound::1", "CtD", "Disease::DOID:1"),
        (100, "Gene::1", "GiG", "Gene::3"),
        # A made-up malformed row of a non-core type: it still voids file 101.
        (101, "Compound::1", "CuG", "Gene::1"),
        (101, "Gene::3", "GiG", "Gene:1"),
    ]
    full = L.load_graph(*raw_frames(spark, GOOD_NODES, edges))
    core = L.load_graph(*raw_frames(spark, GOOD_NODES, edges), edge_types=CORE_TYPES)
    want = full.edges.where(F.col("metaedge").isin(list(CORE_TYPES)))
    assert normalized(core.edges.collect()) == normalized(want.collect())
    assert {r["metaedge"] for r in core.edges.collect()} == {"DuG", "CtD"}
    assert verdicts(core)[101] == ("rejected", "malformed")
