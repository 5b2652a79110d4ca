"""Keyed tables: what small changes read and write, what readers see, and stopped runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from biograph.plans.incremental import IncrementalGraphStore
from biograph.plans.keyed import KeyedTable
from biograph.schema import EDGE_COLUMNS, EDGES
from biograph.session import new_work_path
from tests.conftest import normalized
from tests.test_stores import _incremental_case

ROWS = "id string, value long"


def _table(spark, buckets=16):
    return KeyedTable(spark, new_work_path(spark, "keyed"), spark.createDataFrame([], ROWS).schema, ["id"], buckets)


def _files(df):
    return {row[0] for row in df.select(F.input_file_name()).distinct().collect()}


def test_small_changes_touch_few_buckets_and_keep_one_row_for_each_key(spark):
    table = _table(spark)
    expected = {str(i): i for i in range(500)}
    assert table.replace_all(spark.createDataFrame(list(expected.items()), ROWS)) == 500
    assert len(_files(table.read())) == 16

    change = spark.createDataFrame([("7", 70), ("8", 8), ("new", None)], ROWS)
    assert len(_files(table.read_near(change))) <= 3
    assert table.upsert(change) == 2, "the row that equals the stored one is not written"
    expected |= {"7": 70, "new": None}
    assert normalized(table.read().collect()) == normalized(expected.items())
    assert table.upsert(change) == 0

    assert table.insert(spark.createDataFrame([("7", 1), ("other", 2)], ROWS)) == 1
    expected["other"] = 2
    assert normalized(table.read().collect()) == normalized(expected.items())

    assert table.unused_folders() == []
    assert 1 <= table.compact() <= 4
    assert normalized(table.read().collect()) == normalized(expected.items())
    assert len(_files(table.read())) == 16 and len(table.unused_folders()) >= 2
    assert table.compact() == 0

    reopened = KeyedTable(spark, table.path, table.schema, ["id"], buckets=3)
    assert reopened.insert(spark.createDataFrame([("7", 1)], ROWS)) == 0, "the stored number of buckets counts"
    assert reopened.replace_all(spark.createDataFrame([("a", 1)], ROWS)) == 1
    assert normalized(table.read().collect()) == [("a", 1)]


def test_an_empty_table_and_empty_changes(spark):
    table, nothing = _table(spark), spark.createDataFrame([], ROWS)
    assert table.read().isEmpty() and table.compact() == 0
    assert table.insert(nothing) == table.upsert(nothing) == table.replace_all(nothing) == 0
    assert table.insert(spark.createDataFrame([("a", 1), ("a", 2)], ROWS)) == 1
    assert normalized(table.read().collect()) == [("a", 2)]


def test_a_write_that_stops_before_its_log_row_stays_unseen(spark, monkeypatch):
    table = _table(spark)
    table.insert(spark.createDataFrame([("a", 1)], ROWS))
    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            table.upsert(table.read().withColumn("value", F.lit(5).cast("long")))
    assert normalized(table.read().collect()) == [("a", 1)]
    assert table.upsert(spark.createDataFrame([("a", 3)], ROWS)) == 1
    assert normalized(table.read().collect()) == [("a", 3)]


def test_edges_already_stored_are_not_written_again(spark):
    table = KeyedTable(spark, new_work_path(spark, "edges"), EDGES, EDGE_COLUMNS)
    edges = spark.createDataFrame([("Gene", str(i), "GiG", "Gene", str(i + 1)) for i in range(50)], EDGES)
    assert table.insert(edges) == 50 and table.insert(edges) == 0
    assert table.insert(edges.unionByName(edges.withColumn("metaedge", F.lit("Gr>G")))) == 50
    assert table.spark.read.parquet(f"{table.path}/rows").count() == 100
    assert "Aggregate" not in table.read()._jdf.queryExecution().toString(), "edges are read without a shuffle"


@pytest.mark.parametrize("file", [0, 100])
def test_a_load_stopped_between_a_file_and_its_commit_finishes_that_file(spark, monkeypatch, file):
    case = _incremental_case(spark)
    whole = IncrementalGraphStore(spark, new_work_path(spark, "whole"))
    report = whole.run(*case)
    store = IncrementalGraphStore(spark, new_work_path(spark, "stopped"))
    commit = store._commit

    def stop_at(batch_no, *rest):
        if batch_no == file:
            raise KeyboardInterrupt
        commit(batch_no, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(store, "_commit", stop_at)
        with pytest.raises(KeyboardInterrupt):
            store.run(*case)
    done = store.commits().count()
    assert store.run(*case) == report[done:]
    assert normalized(store.edges().collect()) == normalized(whole.edges().collect())
    assert normalized(store.nodes().collect()) == normalized(whole.nodes().collect())


def test_waiting_files_are_written_together_and_a_pass_stopped_midway_is_finished(spark, monkeypatch):
    case = _incremental_case(spark)
    whole = IncrementalGraphStore(spark, new_work_path(spark, "whole"))
    report = whole.run(*case)
    assert len(whole.node_table.labels()) == len(whole.edge_table.labels()) == 1
    store = IncrementalGraphStore(spark, new_work_path(spark, "stopped"))
    with monkeypatch.context() as patched:
        patched.setattr(store, "merge_edges", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            store.run(*case)
    assert store.nodes().count() == 3 and store.commits().isEmpty()
    assert store.run(*case) == report and store.run(*case) == []
    assert normalized(store.edges().collect()) == normalized(whole.edges().collect())
    assert normalized(store.nodes().collect()) == normalized(whole.nodes().collect())
