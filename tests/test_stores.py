"""Stores and files: TSV round trips, graph store read-back and reset, the
incremental loader's commit log, and profile upserts."""

from __future__ import annotations

import datetime
import os
import random

import duckdb
import pytest

from biograph.graph import Graph
from biograph.operators import load as L
from biograph.plans.common import _input_signature
from biograph.plans.graph_admin import INCREMENTAL_GRAPH_LOAD_SQL
from biograph.plans.incremental import IncrementalGraphStore
from biograph.plans.store import GraphStore, ProfileStore
from biograph.plans.tsv import RoundTripError, check_read_back, export_tsv
from biograph.schema import LOAD_BATCHES, NODES, PROFILES
from biograph.session import new_work_path
from biograph.sources import tsv
from biograph.sources.tables import read_if_written
from tests.conftest import normalized, raw_frames

# Names made up for the test, each hard for a TSV writer in its own way.
AWKWARD = ["plain", "", "a \"q\" b", "tab\there", "line\nbreak", "2,4-diol", "naïve ünïcode", "trailing  ",
           "  leading", "x" * 600]


def test_tsv_round_trip_by_header_and_position(spark):
    nodes = spark.createDataFrame([("Gene", str(i), n) for i, n in enumerate(AWKWARD)], NODES)
    edges = spark.createDataFrame([("Gene", "0", "Gr>G", "Gene", "1"), ("Gene", "1", "CtD ", "Gene", "1")],
                                  "src_kind string, src_id string, metaedge string, dst_kind string, dst_id string")
    nodes_path, edges_path = export_tsv(nodes, edges, new_work_path(spark, "tsv-test"))
    by_header = tsv.read_tsv_by_header(spark, nodes_path, ["kind", "name", "id"])
    by_position = tsv.read_tsv_by_position(spark, nodes_path, tsv.NODE_FILE)
    expected = normalized(tsv.node_file_rows(nodes).collect())
    assert normalized(by_header.select("id", "name", "kind").collect()) == expected
    assert normalized(by_position.collect()) == expected
    assert normalized(tsv.read_tsv_by_position(spark, edges_path, tsv.EDGE_FILE).collect()) == normalized(
        tsv.edge_file_rows(edges).collect())


def test_read_back_is_compared_in_one_pass(spark):
    rows = [("Gene::1", "tab\there", "Gene"), ("Gene::2", None, "Gene"), ("Gene::2", None, "Gene")]
    schema = "id string, name string, kind string"
    stored = spark.createDataFrame(rows, schema)
    read = stored.selectExpr("*", "true AS _alike")
    check_read_back(read, stored, "node")
    for wrong in (rows[:2], [*rows, rows[0]], [rows[0], ("Gene::2", "", "Gene"), rows[2]]):
        with pytest.raises(RoundTripError, match="differs from the stored nodes"):
            check_read_back(read, spark.createDataFrame(wrong, schema), "node")
    with pytest.raises(RoundTripError, match="by position and by header"):
        check_read_back(stored.selectExpr("*", "id != 'Gene::1' AS _alike"), stored, "node")


def test_columns_in_another_order_read_differently_by_position(spark):
    folder = new_work_path(spark, "swapped-tsv")
    tsv.write_tsv(spark.createDataFrame([("Gene", "Gene::1", "one")], "kind string, id string, name string"), folder)
    row = tsv.read_tsv_both_ways(spark, folder, tsv.NODE_FILE).first()
    assert tuple(row["by_position"]) == ("Gene", "Gene::1", "one")
    assert tuple(row["by_header"]) == ("Gene::1", "one", "Gene")


def test_one_tsv_file_is_read_by_many_tasks(spark):
    # Made-up names with quoted line breaks, tabs, doubled and stray quotes, so that byte ranges begin
    # inside and outside quotes.
    rng = random.Random(4)
    parts = ["a", "bc", '"', '""', "\n", "\n\n", "\t", " ", "é", '"\t"', "\r\n"]
    rows = [(f"Gene::{i}", "".join(rng.choices(parts, k=rng.randrange(9))), rng.choice(["", "Gene"])) for i in range(400)]
    text = "id\tname\tkind\n" + "".join(
        "\t".join(f'"{value.replace(chr(34), chr(34) * 2)}"' for value in row) + "\n" for row in rows)
    text += 'Gene::x\t5" long\tGene\n\nGene::y\tshort\nGene::z\tlong\t\tmore\n'
    rows += [("Gene::x", '5" long', "Gene"), ("Gene::y", "short", None), ("Gene::z", "long", None)]
    folder = new_work_path(spark, "large-tsv")
    os.makedirs(folder.removeprefix("file:"))
    with open(f"{folder.removeprefix('file:')}/nodes.tsv", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    kept = {name: spark.conf.get(name) for name in sizes}
    try:
        for size in ("97b", "1000b", "1m"):
            for name in sizes:
                spark.conf.set(name, size)
            found = tsv.read_tsv_by_position(spark, folder, tsv.NODE_FILE)
            assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str), size
            assert size == "1m" or spark.read.text(folder).rdd.getNumPartitions() > 5
            named = tsv.read_tsv_by_header(spark, folder, ["kind", "id"])
            assert sorted(map(tuple, named.collect()), key=str) == sorted(((kind, key) for key, _, kind in rows), key=str)
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_graph_store_reads_back_and_resets(spark):
    nodes = [(0, "Gene::1", "a", "Gene"), (0, "Gene::2", "b", ""), (0, "X::3", "c", "Gene")]
    edges = [(100, "Gene::1", "Gr>G", "Gene::3"), (100, "Gene::1", "", "Gene::3")]
    result = L.load_graph(*raw_frames(spark, nodes, edges))
    store = GraphStore(spark, new_work_path(spark, "store-test")).write(result)
    assert normalized(store.nodes().collect()) == normalized(result.nodes.collect())
    assert normalized(store.edges().collect()) == normalized(result.edges.collect())
    store.reset()
    assert store.nodes().count() == 0 and store.edges().count() == 0
    assert store.nodes().schema.names == ["kind", "id", "name"]


def _batches(spark, rows):
    base = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    data = [(b, kind, f"landing/{b}", base + datetime.timedelta(days=day), "host") for b, kind, day in rows]
    return spark.createDataFrame(data, LOAD_BATCHES)


def _incremental_case(spark):
    nodes = [(0, "Gene::1", "a", "Gene"), (0, "Disease::D1", "d", "Disease"),
             (1, "Gene::2", "b", "Gene"), (2, "Gene::1", "dup", "Gene"), (2, "Gene::3", "c", "Gene")]
    edges = [(100, "Disease::D1", "DuG", "Gene::1"), (100, "Disease::D1", "DuG", "Gene::2"),
             (101, "Disease::D1", "DdG", "Gene::2"), (101, "Disease::D1", "DuG", "Gene::1"),
             (102, "Disease::D1", "DaG", "Gene:3")]
    # File 1 lands after edge file 100, so the DuG edge to Gene::2 misses its node.
    batches = _batches(spark, [(0, "nodes", 0), (100, "edges", 1), (1, "nodes", 2), (101, "edges", 3),
                               (2, "nodes", 4), (102, "edges", 5)])
    raw_nodes, raw_edges = raw_frames(spark, nodes, edges)
    return raw_nodes, raw_edges, batches


def test_incremental_load_resumes_and_matches_its_definition(spark):
    raw_nodes, raw_edges, batches = _incremental_case(spark)
    whole = IncrementalGraphStore(spark, new_work_path(spark, "inc-whole"))
    report = whole.run(raw_nodes, raw_edges, batches)
    assert [(b, s) for b, s, _ in report] == [(0, "accepted"), (100, "accepted"), (1, "accepted"),
                                              (101, "accepted"), (2, "rejected"), (102, "rejected")]
    stopped = IncrementalGraphStore(spark, new_work_path(spark, "inc-stopped"))
    stopped.run(raw_nodes, raw_edges, batches, max_files=2)
    stopped.run(raw_nodes, raw_edges, batches, max_files=1)
    stopped.run(raw_nodes, raw_edges, batches)
    assert normalized(stopped.edges().collect()) == normalized(whole.edges().collect())
    assert stopped.commits().select("batch_no").distinct().count() == 6 == stopped.commits().count()
    assert stopped.run(raw_nodes, raw_edges, batches) == []
    con = duckdb.connect()
    for name, df in (("kg_nodes", raw_nodes), ("kg_edges", raw_edges), ("load_batches", batches)):
        con.register(name, df.toPandas())
    assert normalized(whole.edges().collect()) == normalized(con.sql(INCREMENTAL_GRAPH_LOAD_SQL).fetchall())
    assert normalized(whole.edges().collect()) == [("Disease", "D1", "DdG", "Gene", "2"),
                                                   ("Disease", "D1", "DuG", "Gene", "1")]


def test_upsert_replaces_whole_ids_and_keeps_others(spark):
    stored = spark.createDataFrame([("D1", "old", ["x"], ["g"], []), ("D2", "keep", ["b", "a"], [], ["l"])],
                                   PROFILES)
    fresh = spark.createDataFrame([("D1", None, [], ["h"], [])], PROFILES)
    store = ProfileStore(spark, new_work_path(spark, "upsert-test")).write(stored)
    assert store.upsert(fresh) == 1
    got = {r["id"]: r.asDict() for r in store.read().collect()}
    assert got["D1"] == {"id": "D1", "name": None, "drugs": [], "genes": ["h"], "locations": []}
    assert got["D2"]["drugs"] == ["a", "b"] and got["D2"]["name"] == "keep"


def test_graph_built_from_store_equals_load(spark):
    nodes = [(0, "Gene::1", "a", "Gene"), (0, "Gene::2", "b", "Gene")]
    edges = [(100, "Gene::1", "GiG", "Gene::2")]
    result = L.load_graph(*raw_frames(spark, nodes, edges))
    copy = GraphStore(spark, new_work_path(spark, "copy")).write_graph(Graph(result.nodes, result.edges))
    assert normalized(copy.edges().collect()) == normalized(result.edges.collect())


def test_append_nodes_refuses_repeated_keys_and_merge_is_idempotent(spark):
    store = IncrementalGraphStore(spark, new_work_path(spark, "append-test"))
    first = spark.createDataFrame([("Gene", "1", "a"), ("Gene", "2", "b")], NODES)
    assert store.append_nodes(first).isEmpty()
    clash = spark.createDataFrame([("Gene", "2", "again"), ("Gene", "3", "c")], NODES)
    assert normalized(store.append_nodes(clash).collect()) == [("Gene", "2")]
    assert store.nodes().count() == 2
    fine = spark.createDataFrame([("Gene", "3", "c"), ("Compound", "1", "k")], NODES)
    assert store.append_nodes(fine).count() == 0 and store.nodes().count() == 4
    edges = spark.createDataFrame([("Gene", "1", "GiG", "Gene", "3"), ("Gene", "1", "GiG", "Gene", "9"),
                                   ("Compound", "1", "CuG", "Gene", "2")],
                                  "src_kind string, src_id string, metaedge string, dst_kind string, dst_id string")
    assert store.merge_edges(edges) == 2
    assert store.merge_edges(edges) == 0
    assert store.edges().count() == 2


def test_changed_input_is_noticed_where_only_spark_can_read_it(spark, tmp_path):
    base = f"file://{tmp_path}"
    for name in ("kg_nodes", "kg_edges"):
        spark.range(3).write.parquet(f"{base}/{name}.parquet")
    before = _input_signature(spark, base)
    assert before == _input_signature(spark, base)
    spark.range(1).write.mode("append").parquet(f"{base}/kg_edges.parquet")
    assert before != _input_signature(spark, base)


def test_a_table_not_yet_written_reads_as_empty(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none"), NODES).isEmpty()
