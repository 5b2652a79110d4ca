"""Keeping the stored edge table (and the treatment candidates) current while
edge files land in a folder.

A landed file is its rows under ``edges/batch_no=N/``, in any number of parts,
and a line in the manifest ``files/``, written once all the parts are there. A
Structured Streaming source follows the manifest, so a file is judged by all of
its rows however it was split. Each micro-batch takes the files that the
manifest names since the last one and applies the load's edge rules:

* a file with a malformed row is dropped whole and listed as dropped;
* the edges of other files are merged if both endpoints are stored nodes.

Merging writes a file's own edges only and never reads those stored before:
``edges`` removes repeats when it reads. The work of a micro-batch therefore
grows with what has landed, not with what is stored.

Every micro-batch writes only into partitions named by its epoch (dynamic
overwrite). One replayed after a stop rewrites exactly its own output, and the
checkpoint makes a restarted query continue at the first unfinished one.

With candidate tracking on, each file's effect on the treatment candidates is
published too: the pairs it adds (a regulation edge completes an opposing gene)
and those it removes (a treats edge), as if files came one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biograph.graph import Graph
from biograph.operators import load as load_ops
from biograph.operators.candidates import (compound_gene_signs, disease_gene_signs, opening_times, treats,
                                           while_untreated)
from biograph.schema import EDGE_COLUMNS, EDGES, LOAD_BATCHES, RAW_EDGES
from biograph.sources.tables import read_if_written

_FILE = [T.StructField("landed_at", T.TimestampType()), T.StructField("batch_no", T.LongType(), False)]
_EPOCH = T.StructField("epoch", T.LongType(), False)
_EDGE_STATE = T.StructType([*EDGES.fields, *_FILE, _EPOCH])
_DROPPED = T.StructType([T.StructField("batch_no", T.LongType(), False),
                         T.StructField("reason", T.StringType(), False), _EPOCH])
_CHANGES = T.StructType([T.StructField("disease_id", T.StringType(), False),
                         T.StructField("compound_id", T.StringType(), False),
                         T.StructField("change", T.StringType(), False),
                         T.StructField("batch_no", T.LongType(), False), _EPOCH])
_PAIR = ["disease_id", "compound_id"]
ADDED, REMOVED = "added", "removed"


class EdgeStream:
    """The state of an edge-merging stream under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _table(self, name: str, schema: T.StructType) -> DataFrame:
        return read_if_written(self.spark, f"{self.path}/{name}", schema)

    def _write(self, df: DataFrame, name: str, epoch: int, *partitions: str) -> None:
        (df.withColumn("epoch", F.lit(epoch).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch", *partitions).parquet(f"{self.path}/{name}"))

    def _arrivals(self) -> DataFrame:
        """Merged edges, one row for each micro-batch that held them, with ``seen``:
        the place of the first such file in the order of arrival."""
        # A folder named for the empty type reads back as null.
        return (self._table("edges", _EDGE_STATE).fillna("", ["metaedge"])
                .select(*EDGE_COLUMNS, "epoch", F.struct("epoch", "landed_at", "batch_no").alias("seen")))

    def edges(self) -> DataFrame:
        """Stored edges, each once."""
        return self._arrivals().select(*EDGE_COLUMNS).distinct()

    def dropped_files(self) -> DataFrame:
        """Files dropped whole: (batch_no, reason)."""
        return self._table("dropped", _DROPPED).select("batch_no", "reason").distinct()

    def candidate_changes(self) -> DataFrame:
        """Published candidate changes, each with the file that caused it:
        (disease_id, compound_id, change, batch_no, epoch)."""
        return self._table("changes", _CHANGES)

    def candidates(self, before_epoch: int | None = None) -> DataFrame:
        """Current candidate pairs: added and not removed since. A removal is
        final, since stored treats edges are never taken away."""
        changes = self.candidate_changes()
        if before_epoch is not None:
            changes = changes.where(F.col("epoch") < before_epoch)
        return (changes.groupBy(*_PAIR).agg(F.max(F.col("change") == REMOVED).alias("removed"))
                .where(~F.col("removed")).select(*_PAIR))

    def _merge(self, arrived: DataFrame, epoch: int, landing_dir: str, nodes: DataFrame,
               track_candidates: bool) -> None:
        files = arrived.groupBy("batch_no").agg(F.min("landed_at").alias("landed_at")).persist()
        # One number per landed file, so that only their folders are read.
        numbers = [row["batch_no"] for row in files.toLocalIterator()]
        landed = read_if_written(self.spark, f"{landing_dir}/edges", RAW_EDGES)
        rows = load_ops.parsed_edge_rows(landed.where(F.col("batch_no").isin(numbers))).persist()
        verdicts = load_ops.edge_file_decisions(rows).persist()
        self._write(verdicts.where(F.col("status") == load_ops.REJECTED).select("batch_no", "reason"),
                    "dropped", epoch)
        good = rows.join(load_ops.accepted_files(verdicts), "batch_no", "left_semi")
        first = F.min(F.struct("landed_at", "batch_no")).alias("file")
        dated = good.join(F.broadcast(files) if len(numbers) <= load_ops.SENT_FILES else files, "batch_no")
        merged = load_ops.resolve_endpoints(dated, nodes).groupBy(*EDGE_COLUMNS).agg(first)
        self._write(merged.select(*EDGE_COLUMNS, "file.*").hint("rebalance", F.col("metaedge")),
                    "edges", epoch, "metaedge")
        if track_candidates:
            self._publish_changes(nodes, epoch)
        for kept in (verdicts, rows, files):
            kept.unpersist()

    def _publish_changes(self, nodes: DataFrame, epoch: int) -> None:
        edges = self._arrivals().where(F.col("epoch") <= epoch)
        stored, fresh = Graph(nodes, edges), Graph(nodes, edges.where(F.col("epoch") == epoch))
        seen = ["seen"]
        # A pair can only open through a new edge on one side or the other.
        opened = (opening_times(disease_gene_signs(fresh, extra=seen), compound_gene_signs(stored, extra=seen))
                  .unionByName(opening_times(disease_gene_signs(stored, extra=seen),
                                             compound_gene_signs(fresh, extra=seen)))
                  .groupBy(*_PAIR).agg(F.min("opened").alias("opened")))
        before = self.candidate_changes().where((F.col("epoch") < epoch) & (F.col("change") == ADDED))
        added = while_untreated(opened.join(before, _PAIR, "left_anti"), stored).persist()
        treated = treats(fresh, extra=seen).groupBy(*_PAIR).agg(F.min("seen").alias("closed"))
        removed = (self.candidates(before_epoch=epoch).join(treated, _PAIR)
                   .unionByName(added.where(F.col("closed").isNotNull()).select(*_PAIR, "closed")))
        changes = (added.select(*_PAIR, F.lit(ADDED).alias("change"), "opened.batch_no")
                   .unionByName(removed.select(*_PAIR, F.lit(REMOVED).alias("change"), "closed.batch_no")))
        self._write(changes, "changes", epoch)
        added.unpersist()

    def run(self, landing_dir: str, nodes: DataFrame, checkpoint_path: str, track_candidates: bool = False) -> None:
        """Processes every file the manifest now names and returns; a later call
        continues from the checkpoint with newer files."""
        landing_dir = landing_dir.rstrip("/")
        query = (self.spark.readStream.schema(LOAD_BATCHES).parquet(f"{landing_dir}/files").writeStream
                 .foreachBatch(lambda df, epoch: self._merge(df, int(epoch), landing_dir, nodes, track_candidates))
                 .option("checkpointLocation", checkpoint_path)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
