"""Shared pieces of the jobs: loading a folder's raw tables into a graph store once.

A job is a function of (spark, base_dir) that reads the raw tables of one
folder and returns a lazy DataFrame. Jobs that work "on the stored graph" run
the validating load once per session and input folder, write the store under
the session's checkpoint folder, and read it back, as a deployment would load
once and query many times. The store's partitioning (kind, metaedge) then lets
each query read only the edge types it needs.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from biograph.graph import Graph
from biograph.operators.load import LoadResult, load_graph
from biograph.plans.store import GraphStore
from biograph.session import checkpoint_root, new_work_path
from biograph.sources import tables

#: Edge rows for each partition of a shuffle. Pairs of nodes are several times as many as edges.
SHUFFLED_ROWS = 250_000

_lock = threading.Lock()
_stores: dict[tuple, tuple[GraphStore, LoadResult]] = {}


def _input_signature(spark: SparkSession, base_dir: str) -> tuple:
    """Changes when the folder's raw graph tables do, wherever they are stored."""
    sig = []
    for name in ("kg_nodes", "kg_edges"):
        path = tables.table_path(base_dir, name)
        try:
            st = os.stat(path)
            sig.append((st.st_size, st.st_mtime_ns))
        except OSError:  # on shared storage: Spark lists the files without reading them
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            sig.append(tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first()))
    return tuple(sig)


def size_shuffles(spark: SparkSession, edge_rows: int) -> None:
    """Deal shuffles out to as many partitions as a graph needs, unless the session has more. With a fixed
    number, tasks would grow with the graph. Adaptive execution joins partitions that turn out small."""
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    chosen = int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if edge_rows > chosen * SHUFFLED_ROWS:
        spark.conf.set(key, -(-edge_rows // SHUFFLED_ROWS))


def loaded(spark: SparkSession, base_dir: str) -> tuple[GraphStore, LoadResult]:
    """The graph store for a folder's raw tables (loading it on first use), and
    the load's lazy result over the raw rows."""
    checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), _input_signature(spark, base_dir))
    with _lock:
        entry = _stores.get(key)
        if entry is None:
            raw_edges = tables.raw_edges(spark, base_dir)
            size_shuffles(spark, raw_edges.count())
            result = load_graph(tables.raw_nodes(spark, base_dir), raw_edges)
            store = GraphStore(spark, new_work_path(spark, "graph")).write(result)
            entry = (store, result)
            _stores[key] = entry
    return entry


def graph_store(spark: SparkSession, base_dir: str) -> GraphStore:
    """The graph store for a folder's raw tables, loading it on first use."""
    return loaded(spark, base_dir)[0]


def stored_graph(spark: SparkSession, base_dir: str) -> Graph:
    """The graph as the validating load stores it, read back from its store."""
    return graph_store(spark, base_dir).graph()
