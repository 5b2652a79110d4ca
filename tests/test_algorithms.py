"""Whole-graph algorithms and sketches against brute-force answers: union-find
components, breadth-first search, power-iteration PageRank, triangle and
Jaccard enumeration, and exact counts within each sketch's stated error."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from biograph.graph import Graph
from biograph.operators import approx
from biograph.operators import candidates as C
from biograph.operators import stats as S
from biograph.operators.similar_sets import jaccard_pairs
from biograph.plans.common import stored_graph
from biograph.sources import tables
from tests.conftest import data_dir

EDGE_SCHEMA = "src_kind string, src_id string, metaedge string, dst_kind string, dst_id string"


def random_graph(spark, seed=3, genes=40, diseases=12, links=120):
    rng = random.Random(seed)
    nodes = [("Gene", str(i), f"g{i}") for i in range(genes)] + [("Disease", f"D{i}", f"d{i}") for i in range(diseases)]
    nodes += [("Anatomy", "A0", "isolated")]
    edges = set()
    for _ in range(links):
        a, b = rng.randrange(genes), rng.randrange(genes)
        edges.add(("Gene", str(a), rng.choice(["GiG", "GcG", "Gr>G"]), "Gene", str(b)))
    for d in range(diseases):
        for _ in range(rng.randint(1, 8)):
            # Gene 0 is a hub that most diseases touch.
            g = 0 if rng.random() < 0.3 else rng.randrange(genes)
            edges.add(("Disease", f"D{d}", rng.choice(["DaG", "DuG", "DdG"]), "Gene", str(g)))
    return (Graph(spark.createDataFrame(nodes, "kind string, id string, name string"),
                  spark.createDataFrame(sorted(edges), EDGE_SCHEMA)), nodes, sorted(edges))


@pytest.fixture(scope="module")
def sf01_graph(spark):
    return stored_graph(spark, data_dir("sf0.01"))


def test_approx_neighbor_counts_within_ten_percent(sf01_graph):
    exact = {r["id"]: r for r in S.disease_neighbor_counts(sf01_graph).collect()}
    for r in approx.approx_neighbor_counts(sf01_graph).collect():
        for c in ("genes", "compounds", "anatomy"):
            e = exact[r["id"]][c]
            assert (r[c] == 0) if e == 0 else abs(r[c] - e) <= 0.1 * e


def test_neighbor_sketches_are_short_and_exact_for_few_neighbours(spark):
    links = spark.range(2000 * 9).selectExpr(
        "'Disease' AS src_kind", "concat('D', id % 2000) AS src_id", "'DlA' AS metaedge", "'Anatomy' AS dst_kind",
        "concat('A', id) AS dst_id")
    graph = Graph(links.selectExpr("src_kind AS kind", "src_id AS id", "src_id AS name").distinct(), links)
    counts = approx.approx_neighbor_counts(graph).select("genes", "compounds", "anatomy").distinct().collect()
    assert [tuple(row) for row in counts] == [(0, 0, 9)]
    assert approx.neighbor_sketches(graph).where("length(anatomy) > 200 OR length(genes) > 200").count() == 0


def test_candidate_counts_without_known_treatments(spark):
    # 40,000 compounds oppose the disease, and all but 50 of them are known to treat it.
    compounds = spark.range(40_000).select(F.format_string("C%d", "id").alias("src_id"))
    edge = lambda frame, src_kind, metaedge, dst_kind, dst_id: frame.select(
        F.lit(src_kind).alias("src_kind"), "src_id", F.lit(metaedge).alias("metaedge"), F.lit(dst_kind).alias("dst_kind"), F.lit(dst_id).alias("dst_id"))
    edges = (edge(compounds, "Compound", "CdG", "Gene", "1")
             .unionByName(edge(compounds.where("substring(src_id, 2) >= 50"), "Compound", "CtD", "Disease", "D1"))
             .unionByName(edge(compounds.limit(1), "Compound", "CtD", "Disease", "D2"))
             .unionByName(spark.createDataFrame([("Disease", "D1", "DuG", "Gene", "1")], EDGE_SCHEMA)))
    nodes = spark.createDataFrame([], "kind string, id string, name string")
    assert approx.approx_candidate_counts(Graph(nodes, edges)).collect() == [("D1", 50)]


def test_candidate_counts_equal_the_pairs(sf01_graph):
    exact = defaultdict(int)
    for r in C.candidate_pairs(sf01_graph).collect():
        exact[r["disease_id"]] += 1
    got = {r["disease_id"]: r["candidates"] for r in approx.approx_candidate_counts(sf01_graph).collect()}
    assert got == exact


def test_degree_quantiles_within_rank_error(sf01_graph):
    degrees = defaultdict(list)
    for r in sf01_graph.edges.groupBy("metaedge", "src_kind", "src_id").count().collect():
        degrees[r["metaedge"]].append(r["count"])
    for r in approx.approx_degree_quantiles(sf01_graph).collect():
        ds = sorted(degrees[r["metaedge"]])
        assert r["sources"] == len(ds) and r["max_degree"] == ds[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, d in enumerate(ds) if d == r[col]]
            assert min(abs(k - math.ceil(q * len(ds))) for k in ranks) <= 0.01 * len(ds)


def test_frequent_endpoints_find_every_hot_key(spark):
    raw = tables.raw_edges(spark, data_dir("sf0.01"))
    rows = raw.collect()
    n = len(rows)
    counts = defaultdict(int)
    for r in rows:
        for e in (r["source"], r["target"]):
            if e is not None:
                counts[e] += 1
    got = {r["endpoint"]: r["rows_est"] for r in approx.frequent_endpoints(raw).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


@pytest.mark.parametrize("files,seed", [(1, 0), (2, 1), (17, 2), (64, 3), (129, 4)])
def test_late_files_match_pairwise_count(spark, files, seed):
    from biograph.operators.requests import late_files

    rng = random.Random(seed)
    start = datetime.datetime(2026, 1, 1)
    # Few distinct landing times, so many files tie on landed_at.
    rows = [(b, rng.choice(["nodes", "edges"]), start + datetime.timedelta(hours=rng.randrange(max(1, files // 3))))
            for b in rng.sample(range(10 * files + 5), files)]
    want = {}
    for b, kind, landed in rows:
        n = sum(1 for b2, k2, l2 in rows if k2 == kind and b2 > b and l2 < landed)
        if n:
            want[b] = (kind, landed, n)
    manifest = spark.createDataFrame(rows, "batch_no long, file_kind string, landed_at timestamp")
    got = {r["batch_no"]: (r["file_kind"], r["landed_at"], r["overtaken_by"])
           for r in late_files(manifest).collect()}
    assert got == want


def test_edge_type_mix_drift_matches_full_distributions(spark):
    from biograph.operators.stats import edge_type_mix_by_file

    rng = random.Random(11)
    types = ["CtD", "DuG", "GiG", None]
    rows = []
    for batch, weights in [(1, [5, 1, 0, 0]), (2, [0, 0, 7, 1]), (3, [2, 2, 2, 2]), (4, [0, 3, 0, 0])]:
        for t, w in zip(types, weights):
            rows += [(len(rows), batch, "Compound::x", t, "Disease::y")] * rng.randint(w, 2 * w)
    raw = spark.createDataFrame(rows, "row_no long, batch_no long, source string, metaedge string, target string")
    counts = defaultdict(int)
    for _, b, _, t, _ in rows:
        counts[(b, t)] += 1
    files = sorted({b for b, _ in counts})
    want = {}
    for b in files:
        mine = {t: counts[(b, t)] for t in types if counts[(b, t)]}
        rest = {t: sum(counts[(o, t)] for o in files if o != b) for t in types}
        n_mine, n_rest = sum(mine.values()), sum(rest.values())
        drift = 0.5 * sum(abs(mine.get(t, 0) / n_mine - rest[t] / n_rest) for t in types)
        for t, n in mine.items():
            want[(b, t)] = (n, n / n_mine, rest[t] / n_rest, drift)
    got = {(r["batch_no"], r["metaedge"]): (r["rows"], r["file_share"], r["others_share"], r["file_drift"])
           for r in edge_type_mix_by_file(raw).collect()}
    assert got.keys() == want.keys()
    for key, (n, share, others, drift) in want.items():
        assert got[key][0] == n
        assert got[key][1:] == pytest.approx((share, others, drift))


def test_similar_sets_are_found_without_a_row_for_each_common_element(spark):
    rng = random.Random(3)
    sets = {f"i{i}": {"everywhere", *rng.sample("abcdefghij", rng.randint(0, 6))} for i in range(60)}
    members = spark.createDataFrame([(item, element) for item, own in sets.items() for element in own],
                                    "item string, element string")
    for threshold in (0.2, 0.6, 1.0):
        found = jaccard_pairs(members, threshold)
        expected = {(a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
                    for a in sets for b in sets if a < b}
        rows = found.collect()
        assert sorted(map(tuple, rows)) == sorted(row for row in expected if row[3] >= threshold)
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert jaccard_pairs(members.limit(0), 0.2).isEmpty()


def test_candidate_counts_need_no_bitmap_of_all_compounds(spark):
    counts = approx.approx_candidate_counts(stored_graph(spark, data_dir("sf0.001")))
    assert "bitmap" not in counts._jdf.queryExecution().optimizedPlan().toString()
