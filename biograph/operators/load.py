"""Validating graph load: from raw node and edge rows to the stored graph.

Rules, applied file by file and all or nothing per file:

* A node row is malformed if its id or kind is null, or its id holds no '::'.
  Its key is (kind, local id), the local id being the text between the first
  and second '::'. A node file is rejected whole if a row is malformed, if a key
  repeats inside it, or if a key equals one stored by an earlier accepted file.
  Otherwise all its nodes are stored, a null name as ''.
* An edge row is malformed if a field is null or an endpoint does not hold '::'
  exactly once. An edge file with a malformed row is rejected whole. Endpoints
  split at '::' into (kind, local id), compared exactly. An edge is stored only
  if both endpoints are stored nodes; each (source, type, target) once.

"Earlier" is a processing order over files: batch number for a full load,
landing time for an incremental one. Whether a node file is accepted depends on
which earlier files were accepted, so that part is settled in rounds over only
the keys that several otherwise-good files share (usually few or none); every
other file is decided in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from biograph.functions.ids import has_separator, has_single_separator, local_id, prefix
from biograph.graph import Graph
from biograph.schema import EDGE_COLUMNS
from biograph.session import checkpoint_root, checkpointed

MISSING_FIELD = "missing_field"
NO_SEPARATOR = "no_separator"
BAD_ENDPOINT = "bad_endpoint"
MALFORMED = "malformed"
DUPLICATE_KEY = "duplicate_key"
ACCEPTED = "accepted"
REJECTED = "rejected"
UNDECIDED = "undecided"

#: Most files whose verdicts are sent to every executor; more are joined by a shuffle.
SENT_FILES = 1_000_000


def node_row_reason(id_col: Column | None = None, kind_col: Column | None = None) -> Column:
    """Why a raw node row voids its file, or null if it does not."""
    id_col = F.col("id") if id_col is None else id_col
    kind_col = F.col("kind") if kind_col is None else kind_col
    return (F.when(id_col.isNull() | kind_col.isNull(), F.lit(MISSING_FIELD))
            .when(~has_separator(id_col), F.lit(NO_SEPARATOR)))


def edge_row_reason() -> Column:
    """Why a raw edge row voids its file, or null if it does not."""
    src, meta, dst = F.col("source"), F.col("metaedge"), F.col("target")
    return (F.when(src.isNull() | meta.isNull() | dst.isNull(), F.lit(MISSING_FIELD))
            .when(~has_single_separator(src) | ~has_single_separator(dst), F.lit(BAD_ENDPOINT)))


def malformed_rows(raw_nodes: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Every raw row that voids its file's load, with the first reason that applies."""
    nodes = (raw_nodes.select(F.lit("kg_nodes").alias("table"), "row_no", "batch_no",
                              node_row_reason().alias("reason"))
             .where(F.col("reason").isNotNull()))
    edges = (raw_edges.select(F.lit("kg_edges").alias("table"), "row_no", "batch_no",
                              edge_row_reason().alias("reason"))
             .where(F.col("reason").isNotNull()))
    return nodes.unionByName(edges)


def keyed_node_rows(raw_nodes: DataFrame) -> DataFrame:
    """Raw node rows with their problem (or null) and key (kind, local id)."""
    return raw_nodes.select(
        "row_no", "batch_no", "kind", "name",
        local_id(F.col("id")).alias("id"),
        node_row_reason().alias("reason"),
    )


def parsed_edge_rows(raw_edges: DataFrame) -> DataFrame:
    """Raw edge rows with their problem (or null) and both endpoints split."""
    return raw_edges.select(
        "row_no", "batch_no", "metaedge",
        prefix(F.col("source")).alias("src_kind"),
        local_id(F.col("source")).alias("src_id"),
        prefix(F.col("target")).alias("dst_kind"),
        local_id(F.col("target")).alias("dst_id"),
        edge_row_reason().alias("reason"),
    )


def batch_order(files: DataFrame) -> DataFrame:
    """Processing order by batch number: (batch_no, pos)."""
    return files.select("batch_no", F.col("batch_no").alias("pos"))


def landing_order(load_batches: DataFrame) -> DataFrame:
    """Processing order by landing time, ties by batch number: (batch_no, pos).

    The manifest holds one row per file, so this window sorts file metadata
    only, never data rows."""
    w = Window.orderBy("landed_at", "batch_no")
    return load_batches.select("batch_no", F.row_number().over(w).cast("long").alias("pos"))


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoints a small per-file table, computing its plan once."""
    df = df.persist()
    out = df.checkpoint()
    df.unpersist()
    return out


def _settle_rounds(contested: DataFrame, status: DataFrame) -> DataFrame:
    """Greedy acceptance for files the first pass left undecided.

    ``contested`` holds (batch_no, pos, kind, id) for keys in two or more good
    files; ``status`` holds (batch_no, pos, state). A file is accepted if no
    earlier accepted file holds one of its keys. Each round accepts every
    undecided file that no earlier undecided file can still beat, and rejects
    every file an earlier accepted file beats, so each round settles at least
    the earliest undecided file. Returns (batch_no, pos, state).
    """
    contested = _materialize(contested)
    while True:
        if status.where(F.col("state") == UNDECIDED).isEmpty():
            return status
        live = contested.join(status.where(F.col("state") != REJECTED).drop("pos"), "batch_no")
        per_key = live.groupBy("kind", "id").agg(
            F.min(F.when(F.col("state") == ACCEPTED, F.col("pos"))).alias("first_accepted"),
            F.min(F.when(F.col("state") == UNDECIDED, F.col("pos"))).alias("first_undecided"),
        )
        per_file = (live.where(F.col("state") == UNDECIDED)
                    .join(per_key, ["kind", "id"])
                    .groupBy("batch_no")
                    .agg(F.max(F.coalesce(F.col("first_accepted") < F.col("pos"), F.lit(False))).alias("beaten"),
                         F.max(F.coalesce(F.col("first_undecided") < F.col("pos"), F.lit(False))).alias("blocked")))
        status = (status.join(per_file, "batch_no", "left")
                  .select("batch_no", "pos",
                          F.when(F.col("state") != UNDECIDED, F.col("state"))
                          .when(F.col("beaten"), F.lit(REJECTED))
                          .when(~F.col("blocked"), F.lit(ACCEPTED))
                          .otherwise(F.lit(UNDECIDED)).alias("state"))
                  )
        status = _materialize(status)


def node_file_decisions(keyed: DataFrame, order: DataFrame | None = None) -> DataFrame:
    """(batch_no, rows, malformed, status, reason, pos) for every node file with rows.

    ``keyed`` comes from :func:`keyed_node_rows`; ``order`` is (batch_no, pos),
    by default the batch number itself. One pass settles every file that is malformed or repeats a key inside
    itself (rejected), every good file that is the first good holder of each of
    its keys (accepted), and every file sharing a key with such a file
    (rejected). Only chains of files that share keys with files still open need
    further rounds. The result is checkpointed, since loads and reports reuse it.
    """
    per_key = (keyed.where(F.col("reason").isNull())
               .groupBy("batch_no", "kind", "id").agg(F.count(F.lit(1)).alias("copies")))
    files = (keyed.groupBy("batch_no")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.col("reason")).alias("malformed"))
             .join(per_key.groupBy("batch_no").agg(F.max("copies").alias("max_copies")),
                   "batch_no", "left"))
    files = (files.withColumn("pos", F.col("batch_no")) if order is None
             else files.join(order, "batch_no", "left"))
    files = files.withColumn(
        "intrinsic",
        F.when(F.col("malformed") > 0, F.lit(MALFORMED))
        .when(F.col("max_copies") > 1, F.lit(DUPLICATE_KEY)))
    good = files.where(F.col("intrinsic").isNull()).select("batch_no", "pos")
    holders = Window.partitionBy("kind", "id")
    good_keys = (per_key.join(good, "batch_no")
                 .withColumn("holders", F.count(F.lit(1)).over(holders))
                 .withColumn("first_pos", F.min("pos").over(holders)))
    first = (good_keys.groupBy("batch_no")
             .agg(F.min((F.col("first_pos") == F.col("pos")).cast("int")).alias("first")))
    # A key held by a single good file can never reject anything.
    contested = good_keys.where(F.col("holders") > 1).select("batch_no", "pos", "kind", "id")
    sure = contested.join(first, "batch_no")
    beaten = (sure.join(sure.groupBy("kind", "id")
                        .agg(F.min(F.when(F.col("first") == 1, F.col("pos"))).alias("first_accepted")),
                        ["kind", "id"])
              .groupBy("batch_no")
              .agg(F.max(F.coalesce(F.col("first_accepted") < F.col("pos"), F.lit(False))).alias("beaten")))
    files = (files.join(first, "batch_no", "left").join(beaten, "batch_no", "left")
             .withColumn("state",
                         F.when(F.col("intrinsic").isNotNull(), F.lit(REJECTED))
                         .when(F.coalesce(F.col("first"), F.lit(1)) == 1, F.lit(ACCEPTED))
                         .when(F.col("beaten"), F.lit(REJECTED))
                         .otherwise(F.lit(UNDECIDED)))
             .select("batch_no", "rows", "malformed", "pos", "intrinsic", "state"))
    files = _materialize(files)
    open_files = files.where(F.col("state") == UNDECIDED)
    if not open_files.isEmpty():
        settled = _settle_rounds(
            contested.join(open_files.select("batch_no"), "batch_no", "left_semi")
            .unionByName(contested.join(files.where(F.col("state") == ACCEPTED).select("batch_no"),
                                        "batch_no", "left_semi")),
            files.select("batch_no", "pos", "state"))
        files = _materialize(files.drop("state").join(settled.select("batch_no", "state"), "batch_no"))
    return files.select(
        "batch_no", "rows", "malformed",
        F.col("state").alias("status"),
        F.coalesce(F.col("intrinsic"),
                   F.when(F.col("state") == REJECTED, F.lit(DUPLICATE_KEY))).alias("reason"),
        "pos",
    )


def edge_file_decisions(parsed: DataFrame) -> DataFrame:
    """(batch_no, rows, malformed, status, reason) for every edge file with rows."""
    return (parsed.groupBy("batch_no")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.col("reason")).alias("malformed"))
            .select("batch_no", "rows", "malformed",
                    F.when(F.col("malformed") > 0, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("status"),
                    F.when(F.col("malformed") > 0, F.lit(MALFORMED)).alias("reason")))


def accepted_files(files: DataFrame) -> DataFrame:
    """(batch_no) of the accepted files, to pick their rows.

    Up to SENT_FILES of them are broadcast, which keeps data rows from being
    shuffled by file (one file could be a third of all rows)."""
    accepted = files.where(F.col("status") == ACCEPTED).select("batch_no")
    return F.broadcast(accepted) if accepted.count() <= SENT_FILES else accepted


@dataclass(frozen=True)
class LoadResult:
    """A graph as the validating load stores it, and the verdict on each file."""

    nodes: DataFrame        # kind, id, name
    edges: DataFrame        # src_kind, src_id, metaedge, dst_kind, dst_id
    node_files: DataFrame   # batch_no, rows, malformed, status, reason, pos
    edge_files: DataFrame   # batch_no, rows, malformed, status, reason
    accepted_edge_rows: DataFrame  # parsed rows of accepted edge files

    def file_verdicts(self) -> DataFrame:
        """(batch_no, file_kind, rows, malformed, status, reason) for every file with rows."""
        cols = ["batch_no", "rows", "malformed", "status", "reason"]
        nodes = self.node_files.select(*cols).withColumn("file_kind", F.lit("nodes"))
        edges = self.edge_files.select(*cols).withColumn("file_kind", F.lit("edges"))
        return nodes.unionByName(edges).select("batch_no", "file_kind", *cols[1:])

    def rejected_files(self) -> DataFrame:
        return self.file_verdicts().where(F.col("status") == REJECTED)


def resolve_endpoints(edge_rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keeps edge rows whose two endpoints are stored nodes (two semi-joins)."""
    keys = nodes.select("kind", "id")
    src_keys = keys.withColumnsRenamed({"kind": "src_kind", "id": "src_id"})
    dst_keys = keys.withColumnsRenamed({"kind": "dst_kind", "id": "dst_id"})
    return (edge_rows.join(src_keys, ["src_kind", "src_id"], "left_semi")
            .join(dst_keys, ["dst_kind", "dst_id"], "left_semi"))


def load_graph(raw_nodes: DataFrame, raw_edges: DataFrame, order: DataFrame | None = None,
               edge_types: Iterable[str] | None = None) -> LoadResult:
    """Validates raw rows and returns the stored graph, lazily.

    Deciding node files runs small actions over per-file and shared-key
    summaries; node and edge rows themselves stay in lazy DataFrames.
    ``order`` is (batch_no, pos); by default files go in batch-number order.
    ``edge_types`` keeps only edges of those exact types (``CORE_TYPES`` gives
    the five-type default load); every type is kept when it is None. Files are
    judged on all their rows either way, so a malformed row of a dropped type
    still voids its file.
    """
    checkpoint_root(raw_nodes.sparkSession)
    keyed = keyed_node_rows(raw_nodes)
    node_files = node_file_decisions(keyed, order)
    nodes = (keyed.join(accepted_files(node_files), "batch_no", "left_semi")
             .select("kind", "id", F.coalesce(F.col("name"), F.lit("")).alias("name")))

    parsed = parsed_edge_rows(raw_edges)
    # Computed once: both the edge rows and the verdict report need it, and
    # recomputing it would scan every raw edge row again.
    edge_files = _materialize(edge_file_decisions(parsed))
    accepted_rows = parsed.join(accepted_files(edge_files), "batch_no", "left_semi")
    kept = accepted_rows if edge_types is None else accepted_rows.where(F.col("metaedge").isin(list(edge_types)))
    edges = resolve_endpoints(kept, nodes).select(*EDGE_COLUMNS).distinct()
    return LoadResult(nodes, edges, node_files, edge_files, accepted_rows)


def dangling_edges(result: LoadResult, nodes: DataFrame | None = None) -> DataFrame:
    """Edge rows of accepted files dropped because an endpoint is no stored node.

    One row per distinct (source, metaedge, target) text, with which end is
    missing and how many raw rows carry it. ``nodes`` defaults to the load's.
    """
    nodes = result.nodes if nodes is None else nodes
    keys = nodes.select("kind", "id", F.lit(True).alias("found"))
    rows = (result.accepted_edge_rows
            .join(keys.withColumnsRenamed({"kind": "src_kind", "id": "src_id", "found": "src_found"}),
                  ["src_kind", "src_id"], "left")
            .join(keys.withColumnsRenamed({"kind": "dst_kind", "id": "dst_id", "found": "dst_found"}),
                  ["dst_kind", "dst_id"], "left"))
    missing = (F.when(F.col("src_found").isNull() & F.col("dst_found").isNull(), F.lit("both"))
               .when(F.col("src_found").isNull(), F.lit("source"))
               .when(F.col("dst_found").isNull(), F.lit("target")))
    return (rows.withColumn("missing", missing)
            .where(F.col("missing").isNotNull())
            .groupBy("src_kind", "src_id", "metaedge", "dst_kind", "dst_id", "missing")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.concat_ws("::", "src_kind", "src_id").alias("source"), "metaedge",
                    F.concat_ws("::", "dst_kind", "dst_id").alias("target"), "missing", "rows"))


def first_landed(result: LoadResult, nodes: DataFrame, load_batches: DataFrame) -> DataFrame:
    """Stored edges with ``seen``, when the first accepted file that holds each landed.
    Files missing from the manifest don't count."""
    landed = load_batches.groupBy("batch_no").agg(F.min("landed_at").alias("seen"))
    rows = result.accepted_edge_rows.join(landed, "batch_no")
    return resolve_endpoints(rows, nodes).groupBy(*EDGE_COLUMNS).agg(F.min("seen").alias("seen"))


@dataclass(frozen=True)
class Salvage:
    """What can be saved from files that a load rejected."""

    nodes: DataFrame      # kind, id, name: nodes to add
    edges: DataFrame      # edge columns and batch_no: edges to add, with the first file that holds each
    set_aside: DataFrame  # table, row_no, batch_no, reason: rows that stay out


def salvage(raw_nodes: DataFrame, raw_edges: DataFrame, rejected_files: DataFrame, stored: Graph) -> Salvage:
    """The good rows of rejected files that add something to the stored graph.

    Of the rows with one new key the first is kept, the others are set aside as
    duplicates, as are rows whose key is stored. Edges come from all files, since
    a recovered node may complete an edge that an accepted file held. Run again
    on the enlarged graph, it finds nothing to add."""
    keyed = keyed_node_rows(raw_nodes).where(F.col("reason").isNull())
    rows = keyed.join(rejected_files.select("batch_no"), "batch_no", "left_semi")
    firsts = (rows.groupBy("kind", "id")
              .agg(F.min(F.struct("row_no", F.coalesce("name", F.lit("")).alias("name"))).alias("first"))
              .join(stored.nodes, ["kind", "id"], "left_anti"))
    nodes = checkpointed(firsts.select("kind", "id", "first.name", "first.row_no"))
    repeated = (rows.join(nodes.select("row_no"), "row_no", "left_anti")
                .select(F.lit("kg_nodes").alias("table"), "row_no", "batch_no", F.lit(DUPLICATE_KEY).alias("reason")))
    all_nodes = stored.nodes.select("kind", "id").unionByName(nodes.select("kind", "id"))
    parsed = parsed_edge_rows(raw_edges).where(F.col("reason").isNull())
    edges = (resolve_endpoints(parsed, all_nodes).groupBy(*EDGE_COLUMNS).agg(F.min("batch_no").alias("batch_no"))
             .join(stored.edges, EDGE_COLUMNS, "left_anti"))
    return Salvage(nodes.drop("row_no"), checkpointed(edges),
                   malformed_rows(raw_nodes, raw_edges).unionByName(repeated))
