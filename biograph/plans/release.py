"""Releases: nodes, edges, profiles and candidates published together.

Each release is a new folder. It is checked after it is written, and becomes the
current one through a single-row file added to ``published/``, which appears
whole or not at all. A run that stops or fails a check adds no such row, so
readers stay with the release before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.schema import COMPOUND, DISEASE, EDGE_COLUMNS
from biograph.sources.tables import read_if_written

KEYS = {"nodes": ["kind", "id"], "edges": EDGE_COLUMNS, "profiles": ["id"], "candidates": ["disease_id", "compound_id"]}


class ReleaseCheckError(ValueError):
    """A release's tables contradict each other or repeat a key."""


def check_release(tables: dict[str, DataFrame]) -> None:
    """Raises ReleaseCheckError unless keys are unique and edges and candidates name nodes."""
    for name, key in KEYS.items():
        if not tables[name].groupBy(*key).count().where("count > 1").isEmpty():
            raise ReleaseCheckError(f"a key occurs twice in {name}")
    edges, pairs = tables["edges"], tables["candidates"]
    used = (edges.select(F.col("src_kind").alias("kind"), F.col("src_id").alias("id"))
            .unionByName(edges.select(F.col("dst_kind").alias("kind"), F.col("dst_id").alias("id")))
            .unionByName(pairs.select(F.lit(DISEASE).alias("kind"), F.col("disease_id").alias("id")))
            .unionByName(pairs.select(F.lit(COMPOUND).alias("kind"), F.col("compound_id").alias("id"))))
    if not used.distinct().join(tables["nodes"], ["kind", "id"], "left_anti").isEmpty():
        raise ReleaseCheckError("an edge or a candidate names a node that the release lacks")


class Releases:
    """The releases under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _published(self) -> DataFrame:
        return read_if_written(self.spark, f"{self.path}/published", "number long, folder string")

    def _current(self) -> tuple[int, str] | None:
        return self._published().orderBy(F.desc("number"), "folder").first()

    def table(self, name: str) -> DataFrame:
        """A table of the current release."""
        current = self._current()
        if current is None:
            raise LookupError("nothing has been published yet")
        return self.spark.read.parquet(f"{self.path}/{current[1]}/{name}")

    def manifest(self) -> DataFrame:
        """(table_name, rows) of the current release."""
        return self.table("manifest")

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Writes, checks and publishes the four tables. One run may publish at a time."""
        folder = f"release-{uuid.uuid4().hex}"
        for name in KEYS:
            tables[name].write.parquet(f"{self.path}/{folder}/{name}")
        written = {name: self.spark.read.parquet(f"{self.path}/{folder}/{name}") for name in KEYS}
        check_release(written)
        counts = [(name, table.count()) for name, table in written.items()]
        (self.spark.createDataFrame(counts, "table_name string, rows long").coalesce(1)
         .write.parquet(f"{self.path}/{folder}/manifest"))
        current = self._current()
        (self.spark.createDataFrame([(current[0] + 1 if current else 1, folder)], "number long, folder string")
         .coalesce(1).write.mode("append").parquet(f"{self.path}/published"))
