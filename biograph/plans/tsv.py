"""Exporting the stored graph as node and edge TSV files, with a read-back check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.functions.ids import local_id, prefix
from biograph.plans.common import stored_graph
from biograph.plans.load import STORED_GRAPH_SQL
from biograph.schema import EDGE_COLUMNS
from biograph.session import new_work_path
from biograph.sources import tsv

EXPORT_GRAPH_TSV_SQL = STORED_GRAPH_SQL + "SELECT kind || '::' || id AS id, name, kind FROM nodes"


class RoundTripError(AssertionError):
    """A TSV read-back differs from what was written."""


def check_read_back(read: DataFrame, stored: DataFrame, name: str) -> None:
    """Raises an error unless a file holds the stored rows, each as often, and reads alike both ways.

    ``read`` has the columns of ``stored``, and ``_alike``: whether a record reads the same by position and
    by header name. Both sides are read and shuffled once."""
    sides = (read.select(*stored.columns, (~F.col("_alike")).alias("_differs"), F.lit(1).alias("_times"))
             .union(stored.select("*", F.lit(False), F.lit(-1))))
    wrong = (sides.groupBy(*stored.columns).agg(F.max("_differs").alias("_differs"), F.sum("_times").alias("_times"))
             .where(F.col("_differs") | (F.col("_times") != 0)).first())
    if wrong:
        raise RoundTripError(f"{name} file reads differently by position and by header" if wrong["_differs"]
                             else f"{name} file read-back differs from the stored {name}s")


def export_tsv(nodes: DataFrame, edges: DataFrame, folder: str) -> tuple[str, str]:
    """Writes ``nodes.tsv`` and ``edges.tsv`` folders under ``folder``."""
    nodes_path, edges_path = f"{folder}/nodes.tsv", f"{folder}/edges.tsv"
    tsv.write_tsv(tsv.node_file_rows(nodes), nodes_path)
    tsv.write_tsv(tsv.edge_file_rows(edges), edges_path)
    return nodes_path, edges_path


def export_graph_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the stored graph as TSV node and edge files in the original layout,
    reads both back by position and by header name, checks the read-backs
    against the stored graph, and returns the node file read by header."""
    graph = stored_graph(spark, base_dir)
    nodes_path, edges_path = export_tsv(graph.nodes, graph.edges, new_work_path(spark, "tsv-export"))

    alike = F.col("by_position").eqNullSafe(F.col("by_header")).alias("_alike")
    nodes_back = tsv.read_tsv_both_ways(spark, nodes_path, tsv.NODE_FILE).select("by_header.*", alike)
    check_read_back(nodes_back, tsv.node_file_rows(graph.nodes), "node")

    source, target = F.col("by_header.source"), F.col("by_header.target")
    edges_back = tsv.read_tsv_both_ways(spark, edges_path, tsv.EDGE_FILE).select(
        prefix(source).alias("src_kind"), local_id(source).alias("src_id"), "by_header.metaedge",
        prefix(target).alias("dst_kind"), local_id(target).alias("dst_id"), alike)
    check_read_back(edges_back, graph.edges.select(*EDGE_COLUMNS), "edge")
    return tsv.read_tsv_by_header(spark, nodes_path, tsv.NODE_FILE.fieldNames())
