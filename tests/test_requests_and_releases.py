"""Typed disease ids, files of differing layouts, releases that fail a check, and
the chance of an overlap."""

from __future__ import annotations

from math import comb

import pytest

from biograph.operators import requests as R
from biograph.operators.evidence import chance_of_overlap
from biograph.operators.load import load_graph
from biograph.graph import Graph
from biograph.plans.release import ReleaseCheckError, Releases
from biograph.session import new_work_path
from biograph.sources.tsv import read_edge_files
from tests.conftest import normalized, raw_frames


def test_typed_disease_ids_find_the_disease_they_mean(spark):
    names = ["DOID:1", "DOID:2", "doid:2", "DOID:3"]
    loaded = load_graph(*raw_frames(spark, [(0, f"Disease::{n}", n, "Disease") for n in names], []))
    # Made-up requests: padding, full-width letters, a zero-width space, a prefix, a typo.
    typed = {1: " DOID:1\n", 2: "ＤＯＩＤ:1", 3: "doid:1​", 4: "Disease::DOID:3", 5: "Doid:2",
             6: "doid:2", 7: "DOID:4", 8: " ​", 9: None, 10: "D OID:\t3"}
    rows = [(i, "profile", ref) for i, ref in typed.items()] * 2 + [(11, "diseases", None)]
    requests = spark.createDataFrame(rows, "request_id long, action string, disease_ref string")
    got = R.resolve_disease_refs(requests, Graph(loaded.nodes, loaded.edges))
    assert normalized(got.select("request_id", "disease_id", "status").collect()) == normalized([
        (1, "DOID:1", "exact"), (2, "DOID:1", "repaired"), (3, "DOID:1", "repaired"), (4, "DOID:3", "repaired"),
        (5, None, "ambiguous"), (6, "doid:2", "exact"), (7, None, "unknown"), (8, None, "blank"), (9, None, "blank"),
        (10, "DOID:3", "repaired")])


def test_files_are_read_by_their_own_headers(spark):
    folder = new_work_path(spark, "layouts")
    dialect = {"sep": "\t", "quote": '"', "escape": '"', "header": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    one = [(1, " a\tb ", "x", 'c"d', 10), (1, None, "", "line\nbreak", 11)]
    two = [(2, 12, "t", "note", "m", "s")]
    for rows, columns in ((one, "batch_no long, source string, metaedge string, target string, row_no long"),
                          (two, "batch_no long, row_no long, target string, note string, metaedge string, source string")):
        (spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").partitionBy("batch_no")
         .options(**dialect).csv(folder))
    assert normalized(read_edge_files(spark, folder).collect()) == normalized([
        (1, 10, " a\tb ", "x", 'c"d'), (1, 11, "", "", "line\nbreak"), (2, 12, "s", "m", "t")])


def _release(spark, edges, pairs=()):
    loaded = load_graph(*raw_frames(spark, [(0, "Disease::1", "d", "Disease"), (0, "Compound::1", "c", "Compound")], []))
    return {"nodes": loaded.nodes,
            "edges": spark.createDataFrame(edges, loaded.edges.schema),
            "profiles": spark.createDataFrame([], "id string"),
            "candidates": spark.createDataFrame(list(pairs), "disease_id string, compound_id string")}


def test_a_release_that_fails_a_check_leaves_the_one_before_in_force(spark):
    releases = Releases(spark, new_work_path(spark, "releases-test"))
    edge = ("Compound", "1", "CtD", "Disease", "1")
    releases.publish(_release(spark, [edge]))
    want = normalized([("nodes", 2), ("edges", 1), ("profiles", 0), ("candidates", 0)])
    assert normalized(releases.manifest().collect()) == want
    for edges, pairs in (([edge, edge], []), ([("Compound", "1", "CtD", "Disease", "9")], []), ([edge], [("9", "1")])):
        with pytest.raises(ReleaseCheckError):
            releases.publish(_release(spark, edges, pairs))
    assert normalized(releases.manifest().collect()) == want
    releases.publish(_release(spark, []))
    assert releases.table("edges").count() == 0


@pytest.mark.parametrize("universe,marked,drawn", [(30, 7, 12), (30, 25, 20), (5, 5, 5), (400, 90, 300)])
def test_chance_of_overlap_equals_counting(universe, marked, drawn):
    for shared in range(1, min(marked, drawn) + 1):
        ways = sum(comb(marked, k) * comb(universe - marked, drawn - k)
                   for k in range(shared, min(marked, drawn) + 1) if drawn - k <= universe - marked)
        assert chance_of_overlap(universe, marked, drawn, shared) == pytest.approx(ways / comb(universe, drawn), rel=1e-9)
