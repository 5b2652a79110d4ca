"""Readers for the raw landed tables.

Each table is read with its fixed schema, so columns bind by name, types are
never inferred, and Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from biograph.schema import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table (kg_nodes, kg_edges, metaedge_vocab, load_batches,
    lookup_requests or profile_dump) from a folder of Parquet tables."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def raw_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kg_nodes")


def raw_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kg_edges")


def metaedge_vocab(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metaedge_vocab")


def load_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_batches")


def lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lookup_requests")


def profile_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profile_dump")
