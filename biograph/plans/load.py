"""Jobs of the validating load: the stored graph, per-file verdicts and row checks.

Each SQL constant states, for DuckDB over the raw tables, what its job returns;
tests compare the two. The SQL follows the load rules clause by clause (a
recursive walk over node files in order) and shares nothing with the Spark
plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.functions.ids import prefix
from biograph.operators import load as load_ops
from biograph.plans.common import graph_store, loaded
from biograph.sources import tables

# The graph as the load stores it: CTEs `nodes` (kind, id, name), `edges`
# (src_kind, src_id, metaedge, dst_kind, dst_id), `node_files` and `edge_files`
# (verdicts) and `accepted_edge_rows`. Queries append their own CTEs and SELECT.
STORED_GRAPH_SQL = r"""
WITH RECURSIVE
node_rows AS (
  SELECT row_no, batch_no, id AS raw_id, kind, name, split_part(id, '::', 2) AS lid,
         CASE WHEN id IS NULL OR kind IS NULL THEN 'missing_field'
              WHEN strpos(id, '::') = 0 THEN 'no_separator' END AS reason
  FROM kg_nodes),
key_copies AS (
  SELECT batch_no, kind, lid, count(*) AS copies FROM node_rows WHERE reason IS NULL GROUP BY ALL),
node_file_facts AS (
  SELECT r.batch_no, row_number() OVER (ORDER BY r.batch_no) AS pos,
         count(*) AS rows, count(r.reason) AS malformed,
         coalesce((SELECT max(copies) FROM key_copies k WHERE k.batch_no = r.batch_no), 0) > 1 AS has_dup
  FROM node_rows r GROUP BY r.batch_no),
walk(pos, accepted) AS (
  SELECT 0::BIGINT, []::BIGINT[]
  UNION ALL
  SELECT f.pos, CASE WHEN f.malformed = 0 AND NOT f.has_dup AND NOT EXISTS (
        SELECT 1 FROM key_copies a JOIN key_copies b ON a.kind = b.kind AND a.lid = b.lid
        WHERE a.batch_no = f.batch_no AND list_contains(w.accepted, b.batch_no))
     THEN list_append(w.accepted, f.batch_no) ELSE w.accepted END
  FROM walk w JOIN node_file_facts f ON f.pos = w.pos + 1),
accepted_node_files AS (
  SELECT unnest(accepted) AS batch_no FROM (SELECT accepted FROM walk ORDER BY pos DESC LIMIT 1)),
node_files AS (
  SELECT batch_no, rows, malformed,
         CASE WHEN batch_no IN (SELECT batch_no FROM accepted_node_files) THEN 'accepted' ELSE 'rejected' END AS status,
         CASE WHEN malformed > 0 THEN 'malformed'
              WHEN batch_no NOT IN (SELECT batch_no FROM accepted_node_files) THEN 'duplicate_key' END AS reason
  FROM node_file_facts),
nodes AS (
  SELECT kind, lid AS id, coalesce(name, '') AS name FROM node_rows
  WHERE batch_no IN (SELECT batch_no FROM accepted_node_files)),
edge_rows AS (
  SELECT row_no, batch_no, source, metaedge, target,
         CASE WHEN source IS NULL OR metaedge IS NULL OR target IS NULL THEN 'missing_field'
              WHEN len(string_split(source, '::')) <> 2 OR len(string_split(target, '::')) <> 2
              THEN 'bad_endpoint' END AS reason
  FROM kg_edges),
edge_files AS (
  SELECT batch_no, count(*) AS rows, count(reason) AS malformed,
         CASE WHEN count(reason) > 0 THEN 'rejected' ELSE 'accepted' END AS status,
         CASE WHEN count(reason) > 0 THEN 'malformed' END AS reason
  FROM edge_rows GROUP BY batch_no),
accepted_edge_rows AS (
  SELECT source, metaedge, target,
         split_part(source, '::', 1) AS src_kind, split_part(source, '::', 2) AS src_id,
         split_part(target, '::', 1) AS dst_kind, split_part(target, '::', 2) AS dst_id
  FROM edge_rows WHERE batch_no IN (SELECT batch_no FROM edge_files WHERE status = 'accepted')),
edges AS (
  SELECT DISTINCT src_kind, src_id, metaedge, dst_kind, dst_id FROM accepted_edge_rows e
  WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.kind = e.src_kind AND n.id = e.src_id)
    AND EXISTS (SELECT 1 FROM nodes n WHERE n.kind = e.dst_kind AND n.id = e.dst_id))
"""

LOAD_GRAPH_SQL = STORED_GRAPH_SQL + "SELECT * FROM edges"


def load_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads raw node and edge rows into validated node (by kind) and edge (by
    metaedge) tables, file by file, all or nothing per file; returns the stored
    edges read back. The store also lists each rejected file with its reason."""
    return graph_store(spark, base_dir).edges()


MALFORMED_ROWS_SQL = r"""
SELECT 'kg_nodes' AS "table", row_no, batch_no,
       CASE WHEN id IS NULL OR kind IS NULL THEN 'missing_field' ELSE 'no_separator' END AS reason
FROM kg_nodes WHERE id IS NULL OR kind IS NULL OR strpos(id, '::') = 0
UNION ALL
SELECT 'kg_edges', row_no, batch_no,
       CASE WHEN source IS NULL OR metaedge IS NULL OR target IS NULL THEN 'missing_field' ELSE 'bad_endpoint' END
FROM kg_edges
WHERE source IS NULL OR metaedge IS NULL OR target IS NULL
   OR len(string_split(source, '::')) <> 2 OR len(string_split(target, '::')) <> 2
"""


def malformed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw node and edge row that voids its file's load, with the reason."""
    return load_ops.malformed_rows(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir))


FILE_LOAD_REPORT_SQL = STORED_GRAPH_SQL + r""",
verdicts AS (
  SELECT batch_no, 'nodes' AS file_kind, rows, malformed, status, reason FROM node_files
  UNION ALL
  SELECT batch_no, 'edges', rows, malformed, status, reason FROM edge_files)
SELECT b.batch_no, b.file_kind, coalesce(v.rows, 0) AS rows, coalesce(v.malformed, 0) AS malformed,
       coalesce(v.status, 'accepted') AS status, v.reason
FROM load_batches b LEFT JOIN verdicts v ON v.batch_no = b.batch_no AND v.file_kind = b.file_kind
"""


def file_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows, malformed rows, and the load's verdict with reason."""
    verdicts = graph_store(spark, base_dir).file_verdicts()
    return (tables.load_batches(spark, base_dir).select("batch_no", "file_kind")
            .join(verdicts, ["batch_no", "file_kind"], "left")
            .select("batch_no", "file_kind",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.col("malformed"), F.lit(0)).cast("long").alias("malformed"),
                    F.coalesce(F.col("status"), F.lit(load_ops.ACCEPTED)).alias("status"),
                    "reason"))


DANGLING_EDGES_SQL = STORED_GRAPH_SQL + r""",
flagged AS (
  SELECT source, metaedge, target,
         EXISTS (SELECT 1 FROM nodes n WHERE n.kind = e.src_kind AND n.id = e.src_id) AS src_ok,
         EXISTS (SELECT 1 FROM nodes n WHERE n.kind = e.dst_kind AND n.id = e.dst_id) AS dst_ok
  FROM accepted_edge_rows e)
SELECT source, metaedge, target,
       CASE WHEN NOT src_ok AND NOT dst_ok THEN 'both' WHEN NOT src_ok THEN 'source' ELSE 'target' END AS missing,
       count(*) AS rows
FROM flagged WHERE NOT (src_ok AND dst_ok)
GROUP BY ALL
"""


def dangling_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge rows of accepted files that the load drops because an endpoint is
    not a stored node, by distinct text, with which end is missing."""
    store, result = loaded(spark, base_dir)
    return load_ops.dangling_edges(result, store.nodes())


DUPLICATE_NODE_KEYS_SQL = r"""
SELECT kind, split_part(id, '::', 2) AS id, count(*) AS rows,
       list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names
FROM kg_nodes
WHERE id IS NOT NULL AND kind IS NOT NULL AND strpos(id, '::') > 0
GROUP BY kind, split_part(id, '::', 2)
HAVING count(*) > 1
"""


def duplicate_node_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node keys (kind, local id) on two or more well-formed raw rows, all files."""
    keyed = load_ops.keyed_node_rows(tables.raw_nodes(spark, base_dir)).where(F.col("reason").isNull())
    return (keyed.groupBy("kind", "id")
            .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set("name")).alias("names"))
            .where(F.col("rows") > 1))


KIND_PREFIX_MISMATCH_SQL = r"""
SELECT row_no, id, kind, split_part(id, '::', 1) AS prefix
FROM kg_nodes
WHERE id IS NOT NULL AND kind IS NOT NULL AND strpos(id, '::') > 0 AND split_part(id, '::', 1) <> kind
"""


def kind_prefix_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed node rows whose id prefix names another kind than the kind column."""
    raw = tables.raw_nodes(spark, base_dir)
    rows = raw.where(load_ops.node_row_reason().isNull()).withColumn("prefix", prefix(F.col("id")))
    return rows.where(F.col("prefix") != F.col("kind")).select("row_no", "id", "kind", "prefix")
