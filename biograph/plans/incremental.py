"""Incremental graph loading: landed files applied in landing order, many in one pass.

The store keeps three tables under one folder:

* ``nodes/`` keyed by kind and id, and ``edges/`` keyed by all their columns. Both
  are spread over hash buckets, so adding rows reads only the buckets that the new
  keys fall into, and a row already stored is never written again.
* ``commits/``, one row per processed file: its position in the run order,
  status and reason.

Files waiting together are judged and added together, as if one came after the
other, so the number of Spark jobs doesn't follow the number of files. Each write
to a table is labelled with the verdicts on all files of its pass. A run stopped
before the first write leaves nothing visible, and the next run redoes the pass. One
stopped later left the label behind: the next run keeps its verdicts, does only what
is missing and goes on. No file is applied twice.

A node file is rejected whole if a row is malformed, or a key repeats inside it
or equals a key already stored. An edge file with a malformed row is rejected
whole; otherwise its edges whose two endpoints are nodes stored at that moment
are added.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biograph.operators import load as load_ops
from biograph.operators.load import resolve_endpoints
from biograph.plans.keyed import KeyedTable
from biograph.schema import EDGE_COLUMNS, EDGES, NODE_COLUMNS, NODES
from biograph.session import checkpointed
from biograph.sources.tables import read_if_written

COMMITS = T.StructType([
    T.StructField("batch_no", T.LongType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("file_kind", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("reason", T.StringType()),
    T.StructField("committed_at", T.TimestampType(), False),
])

#: Most files in one pass. Their verdicts are one label in the tables' logs.
PASS_FILES = 10_000


class IncrementalGraphStore:
    """A graph store that takes each landed file once."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.node_table = KeyedTable(spark, f"{self.path}/nodes", NODES, ["kind", "id"], buckets)
        self.edge_table = KeyedTable(spark, f"{self.path}/edges", EDGES, EDGE_COLUMNS, buckets)
        self._verdicts: list[tuple] = []

    # --- reading -----------------------------------------------------------
    def commits(self) -> DataFrame:
        """Processed files, with their order, status and reason."""
        return read_if_written(self.spark, f"{self.path}/commits", COMMITS)

    def nodes(self) -> DataFrame:
        """The stored nodes: (kind, id, name)."""
        return self.node_table.read()

    def edges(self) -> DataFrame:
        """The stored edges, each once."""
        return self.edge_table.read()

    def rejected_files(self) -> DataFrame:
        return self.commits().where(F.col("status") == load_ops.REJECTED)

    # --- writing -----------------------------------------------------------
    def append_nodes(self, new_nodes: DataFrame, label: str | None = None) -> DataFrame:
        """Appends a batch of nodes (kind, id, name). A key already stored, or
        repeated inside the batch, refuses the whole batch: the clashing keys are
        returned and nothing is written. Returns an empty frame on success."""
        batch = new_nodes.select(*NODE_COLUMNS).persist()
        repeated = batch.groupBy("kind", "id").count().where(F.col("count") > 1).select("kind", "id")
        stored = batch.select("kind", "id").join(self.node_table.read_near(batch), ["kind", "id"], "left_semi")
        clashes = checkpointed(repeated.unionByName(stored).distinct())
        if clashes.isEmpty():
            self.node_table.insert(batch, label)
        batch.unpersist()
        return clashes

    def merge_edges(self, new_edges: DataFrame, label: str | None = None) -> int:
        """Adds edges whose endpoints are stored nodes and which are not stored
        yet, so merging the same edges twice changes nothing. Returns how many
        edges were added."""
        return self.edge_table.insert(resolve_endpoints(new_edges, self.nodes()).select(*EDGE_COLUMNS), label)

    def compact(self) -> None:
        """Joins the files that many small additions have left in a bucket."""
        self.node_table.compact()
        self.edge_table.compact()

    def _commit(self, batch_no: int, seq: int, file_kind: str, status: str, reason: str | None) -> None:
        """Takes one file's verdict into the commits that are written next."""
        self._verdicts.append((int(batch_no), int(seq), file_kind, status, reason, datetime.now(timezone.utc)))

    def _write_commits(self) -> None:
        self.spark.createDataFrame(self._verdicts, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _files(self, files: list[tuple]) -> DataFrame:
        """(batch_no, seq) of some files, small enough to send to every task."""
        return F.broadcast(self.spark.createDataFrame([file[:2] for file in files], "batch_no long, seq long"))

    def _judge(self, files: list[tuple], raw_nodes: DataFrame, raw_edges: DataFrame) -> list[tuple]:
        """(batch_no, seq, file_kind, status, reason) for (batch_no, seq, file_kind) in landing order.
        Keys already stored count as one more file, which came before all others."""
        reasons = {}
        node_files = [file for file in files if file[2] == "nodes"]
        if node_files:
            rows = load_ops.keyed_node_rows(raw_nodes.join(self._files(node_files), "batch_no").withColumn("batch_no", F.col("seq")))
            rows = rows.select("batch_no", "kind", "id", "reason").persist()
            keys = rows.where(F.col("reason").isNull()).select("kind", "id").distinct()
            stored = self.node_table.read_near(keys).join(keys, ["kind", "id"], "left_semi")
            judged = load_ops.node_file_decisions(rows.unionByName(
                stored.select(F.lit(-1).cast("long").alias("batch_no"), "kind", "id", F.lit(None).cast("string").alias("reason"))))
            reasons |= {row["batch_no"]: row["reason"] for row in judged.where(F.col("status") == load_ops.REJECTED).collect()}
            rows.unpersist()
        edge_files = [file for file in files if file[2] != "nodes"]
        if edge_files:
            rows = raw_edges.join(self._files(edge_files), "batch_no").withColumn("batch_no", F.col("seq"))
            judged = load_ops.edge_file_decisions(load_ops.parsed_edge_rows(rows))
            reasons |= {row["batch_no"]: row["reason"] for row in judged.where(F.col("status") == load_ops.REJECTED).collect()}
        return [(*file, load_ops.REJECTED if file[1] in reasons else load_ops.ACCEPTED, reasons.get(file[1])) for file in files]

    def _add(self, verdicts: list[tuple], raw_nodes: DataFrame, raw_edges: DataFrame, published: set[str]) -> None:
        """Adds the accepted files' rows, unless a stopped run has. An edge counts if both its
        nodes were stored when its file landed, so nodes of later files are left out for it."""
        label = json.dumps(verdicts)
        accepted = [file for file in verdicts if file[3] == load_ops.ACCEPTED]
        node_files = [file for file in accepted if file[2] == "nodes"]
        edge_files = [file for file in accepted if file[2] != "nodes"]
        if node_files and ("nodes", label) not in published:
            keyed = load_ops.keyed_node_rows(raw_nodes.join(self._files(node_files), "batch_no", "left_semi"))
            clashes = self.append_nodes(keyed.select("kind", "id", F.coalesce("name", F.lit("")).alias("name")), label)
            if not clashes.isEmpty():
                raise RuntimeError("node files changed while they were loaded")
        if edge_files and ("edges", label) not in published:
            edges = load_ops.parsed_edge_rows(raw_edges.join(self._files(edge_files), "batch_no", "left_semi"))
            later = [file for file in node_files if file[1] > edge_files[0][1]]
            if later:
                edges = edges.join(self._files(edge_files), "batch_no")
                nodes = load_ops.keyed_node_rows(raw_nodes.join(self._files(later), "batch_no", "left_semi"))
                nodes = nodes.join(self._files(later), "batch_no").select("kind", "id", F.col("seq").alias("node_seq"))
                for end in ("src", "dst"):
                    edges = edges.join(nodes, (F.col(f"{end}_kind") == F.col("kind")) & (F.col(f"{end}_id") == F.col("id"))
                                       & (F.col("node_seq") > F.col("seq")), "left_anti")
            self.merge_edges(edges, label)

    def run(self, raw_nodes: DataFrame, raw_edges: DataFrame, load_batches: DataFrame,
            max_files: int | None = None) -> list[tuple[int, str, str | None]]:
        """Applies landed files not yet committed, in landing order (ties by
        batch number), committing each; stops after ``max_files`` commits if
        given. Returns (batch_no, status, reason) for the files of this run.

        The manifest has one row per file; each pass over up to PASS_FILES files
        runs as Spark jobs over the rows of all of them. A pass that a stopped run
        began is finished first, whole."""
        done = self.commits()
        seq = done.count()
        pending = (load_batches.join(done.select("batch_no"), "batch_no", "left_anti")
                   .groupBy("batch_no").agg(F.min(F.struct("landed_at", "file_kind")).alias("first"))
                   .orderBy("first.landed_at", "batch_no").select("batch_no", "first.file_kind"))
        pending = pending if max_files is None else pending.limit(max_files)
        files = [(row["batch_no"], row["file_kind"]) for row in pending.collect()]
        published = {(name, label) for name, table in (("nodes", self.node_table), ("edges", self.edge_table))
                     for label in table.labels()}
        report = []
        # Verdicts that a stopped run has begun to apply; other labels come from callers.
        begun = [json.loads(label) for label in {label for _, label in published} if label.startswith("[[")]
        begun = [verdicts for verdicts in begun if verdicts[0][1] >= seq]
        while files or begun:
            if begun:
                verdicts = [tuple(v) for v in begun.pop()]
            else:
                now = [(batch_no, seq + i, kind) for i, (batch_no, kind) in enumerate(files[:PASS_FILES])]
                verdicts = self._judge(now, raw_nodes, raw_edges)
            self._add(verdicts, raw_nodes, raw_edges, published)
            self._verdicts = []
            for verdict in verdicts:
                self._commit(*verdict)
            self._write_commits()
            taken = {verdict[0] for verdict in verdicts}
            files = [file for file in files if file[0] not in taken]
            seq += len(verdicts)
            report += [(batch_no, status, reason) for batch_no, _, _, status, reason in verdicts]
        return report
