"""The salted join equals the plain join, whether or not keys are split."""

from __future__ import annotations

import random

from biograph.operators import candidates as C
from biograph.operators.skew import lookup_join, salted_join, split_keys
from biograph.plans.common import stored_graph
from tests.conftest import data_dir, normalized


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(5)
    # Key 0 holds about half of each side; rows repeat on purpose, and some keys are null.
    left = [(0 if rng.random() < 0.5 else rng.randint(1, 20), rng.randint(0, 3)) for _ in range(400)] + [(None, 1)] * 9
    right = [(0 if rng.random() < 0.5 else rng.randint(1, 20), f"r{rng.randint(0, 5)}") for _ in range(300)] + [(None, "n")]
    a = spark.createDataFrame(left, "k int, x int")
    b = spark.createDataFrame(right, "k int, y string")
    plain = normalized(a.join(b, ["k"]).collect())
    assert [r["k"] for r in split_keys(a, b, ["k"], 0.1, 100).collect()] == [0]
    assert normalized(salted_join(a, b, ["k"], 0.1, 100).select("k", "x", "y").collect()) == plain
    assert split_keys(a, b, ["k"]) is None
    assert normalized(salted_join(a, b, ["k"]).select("k", "x", "y").collect()) == plain


def test_joins_get_tasks_for_their_joined_rows(spark):
    # 40 keys with 2 * 2 joined and 4 input rows each.
    a = spark.createDataFrame([(i % 40, i) for i in range(80)], "k int, x int")
    b = spark.createDataFrame([(i % 40, i) for i in range(80)], "k int, y int")
    plan = salted_join(a, b, ["k"], 1.0, 10)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [k") == 2 and ", 32" in plan


def test_keys_are_split_by_joined_rows_and_copy_their_smaller_side(spark):
    # Keys 0 and 1 have 220 rows and 4,000 joined rows each; key 2 has 230 rows but none on the right.
    left = [(0, i) for i in range(200)] + [(1, i) for i in range(20)] + [(2, i) for i in range(230)]
    right = [(0, f"r{i}") for i in range(20)] + [(1, f"r{i}") for i in range(200)]
    a = spark.createDataFrame(left, "k int, x int")
    b = spark.createDataFrame(right, "k int, y string")
    found = {r["k"]: (r["_parts"], r["_spread_left"]) for r in split_keys(a, b, ["k"], 0.0, 1000).collect()}
    assert found == {0: (5, True), 1: (5, False)}
    plain = normalized(a.join(b, ["k"]).collect())
    assert normalized(salted_join(a, b, ["k"], 0.0, 1000).select("k", "x", "y").collect()) == plain


def test_splitting_busy_genes_changes_no_pair(spark):
    graph = stored_graph(spark, data_dir("sf0.01"))
    diseases, compounds = C.disease_gene_signs(graph), C.compound_gene_signs(graph)
    on = ["gene_id", "sign"]
    # Small tasks make the busiest genes hot, with some spread on each side.
    assert {r["_spread_left"] for r in split_keys(diseases, compounds, on, 0.002, 1).collect()} == {True, False}
    cols = ["disease_id", "compound_id", "gene_id", "sign"]
    plain = normalized(diseases.join(compounds, on).select(*cols).collect())
    assert len(plain) > 1000
    assert normalized(salted_join(diseases, compounds, on, 0.002, 1).select(*cols).collect()) == plain


def test_lookups_spread_hot_keys_and_keep_rows_without_a_match(spark):
    # Key 0 holds most rows; keys 7 and null have no entry in the table.
    rows = spark.createDataFrame([(0, i) for i in range(300)] + [(i % 9, i) for i in range(60)] + [(None, 1), (None, 1)], "k int, x int")
    table = spark.createDataFrame([(i, f"n{i}") for i in range(7)], "k int, name string")
    for how in ("inner", "left"):
        plain = normalized(rows.join(table, ["k"], how).select("k", "x", "name").collect())
        for least in (20, 1000):
            assert normalized(lookup_join(rows, table, ["k"], how, 0.0, least).select("k", "x", "name").collect()) == plain
    plan = lookup_join(rows, table, ["k"], "left", 0.0, 20)._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
