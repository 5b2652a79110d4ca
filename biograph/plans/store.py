"""Stored tables: the graph store and the profile store.

The node table is partitioned by kind and the edge table by metaedge, so a
query for a few edge types reads only their folders. Tables are always read
with their explicit schema: an empty partitioned folder has no schema to infer,
and partition values must stay strings. A partition value of '' comes back as
null from the folder name, and since no stored kind or type is null, it is
turned back into ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.functions.lists import name_set
from biograph.graph import Graph
from biograph.operators.load import LoadResult
from biograph.operators.profiles import PROFILE_FIELDS
from biograph.plans.keyed import KeyedTable
from biograph.schema import EDGE_COLUMNS, EDGES, NODE_COLUMNS, NODES, PROFILES


class GraphStore:
    """A graph stored under one folder: ``nodes/`` by kind, ``edges/`` by metaedge,
    and ``files/`` with the load's verdict on every file (rejected ones with
    their reason)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def nodes_path(self) -> str:
        return f"{self.path}/nodes"

    @property
    def edges_path(self) -> str:
        return f"{self.path}/edges"

    @property
    def files_path(self) -> str:
        return f"{self.path}/files"

    def write(self, result: LoadResult, mode: str = "overwrite") -> "GraphStore":
        """Writes a validated load. Rejected files contribute no row."""
        self.write_graph(Graph(result.nodes, result.edges), mode)
        result.file_verdicts().write.mode(mode).parquet(self.files_path)
        return self

    def write_graph(self, graph: Graph, mode: str = "overwrite") -> "GraphStore":
        """Writes a graph's nodes and edges. Edges are dealt out by type first, so that
        a type gets as many files as its size needs and not one from every task."""
        (graph.nodes.select(*NODE_COLUMNS)
         .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("kind").parquet(self.nodes_path))
        (graph.edges.select(*EDGE_COLUMNS).hint("rebalance", F.col("metaedge"))
         .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("metaedge").parquet(self.edges_path))
        return self

    def nodes(self) -> DataFrame:
        df = self.spark.read.schema(NODES).parquet(self.nodes_path)
        return df.select(F.coalesce(F.col("kind"), F.lit("")).alias("kind"), "id", "name")

    def edges(self) -> DataFrame:
        df = self.spark.read.schema(EDGES).parquet(self.edges_path)
        return df.select("src_kind", "src_id", F.coalesce(F.col("metaedge"), F.lit("")).alias("metaedge"),
                         "dst_kind", "dst_id")

    def file_verdicts(self) -> DataFrame:
        """(batch_no, file_kind, rows, malformed, status, reason) per loaded file."""
        return self.spark.read.parquet(self.files_path)

    def rejected_files(self) -> DataFrame:
        """Files the load refused, with batch_no and reason."""
        return self.file_verdicts().where(F.col("status") == "rejected")

    def graph(self) -> Graph:
        return Graph(self.nodes(), self.edges())

    def reset(self) -> "GraphStore":
        """Empties the node and edge tables, keeping their schemas."""
        empty_nodes = self.spark.createDataFrame([], NODES)
        empty_edges = self.spark.createDataFrame([], EDGES)
        (empty_nodes.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("kind").parquet(self.nodes_path))
        (empty_edges.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("metaedge").parquet(self.edges_path))
        return self


class ProfileStore:
    """Typed disease profiles keyed by id. Lists are stored as sorted sets."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        self.table = KeyedTable(spark, path, PROFILES, ["id"], buckets)

    @staticmethod
    def _sorted(profiles: DataFrame) -> DataFrame:
        return profiles.select("id", "name", *[name_set(F.col(f)).alias(f) for f in PROFILE_FIELDS])

    def write(self, profiles: DataFrame) -> "ProfileStore":
        """Makes ``profiles`` the whole store."""
        self.table.replace_all(self._sorted(profiles))
        return self

    def upsert(self, profiles: DataFrame) -> int:
        """Replaces the profiles of the ids in ``profiles`` whole, even by empty or null
        values, and leaves all others. Only profiles that differ from what is stored are
        written; returns how many."""
        return self.table.upsert(self._sorted(profiles))

    def read(self) -> DataFrame:
        return self.table.read()

    def lookup(self, ids: DataFrame) -> DataFrame:
        """The stored profiles of the given ids (column ``id``), read from their buckets only."""
        return self.table.read_near(ids).join(ids.select("id"), "id", "left_semi")


def new_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Writes a result to a new Parquet table at ``path`` and reads it back."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
