"""Jobs that administer stored graphs: incremental loading, reset, salvage and releases.

Each ``*_SQL`` constant states for DuckDB, over the raw tables, what the job of
the same name returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biograph.graph import Graph
from biograph.operators import profiles as profile_ops
from biograph.operators import stats
from biograph.operators.candidates import all_treatment_candidates
from biograph.operators.load import salvage
from biograph.plans.candidates import _CANDIDATE_CTES
from biograph.plans.common import graph_store, stored_graph
from biograph.plans.incremental import IncrementalGraphStore
from biograph.plans.load import STORED_GRAPH_SQL
from biograph.plans.profiles import _TYPED_PROFILE_CTES
from biograph.plans.release import Releases
from biograph.plans.store import GraphStore, ProfileStore
from biograph.session import new_work_path
from biograph.sources import tables

# The declarative meaning of loading files one by one in landing order: node
# files settle in that order, and an edge counts only if both endpoint nodes
# came from files that landed before its own file.
INCREMENTAL_GRAPH_LOAD_SQL = r"""
WITH RECURSIVE
landing AS (SELECT batch_no, row_number() OVER (ORDER BY landed_at, batch_no) AS pos FROM load_batches),
node_rows AS (
  SELECT batch_no, kind, name, split_part(id, '::', 2) AS lid,
         (id IS NULL OR kind IS NULL OR strpos(id, '::') = 0) AS bad
  FROM kg_nodes),
key_copies AS (SELECT batch_no, kind, lid, count(*) AS copies FROM node_rows WHERE NOT bad GROUP BY ALL),
node_file_facts AS (
  SELECT r.batch_no, l.pos, row_number() OVER (ORDER BY l.pos) AS step, bool_or(r.bad) AS any_bad,
         coalesce((SELECT max(copies) FROM key_copies k WHERE k.batch_no = r.batch_no), 0) > 1 AS has_dup
  FROM node_rows r JOIN landing l ON l.batch_no = r.batch_no GROUP BY r.batch_no, l.pos),
walk(step, accepted) AS (
  SELECT 0::BIGINT, []::BIGINT[]
  UNION ALL
  SELECT f.step, CASE WHEN NOT f.any_bad AND NOT f.has_dup AND NOT EXISTS (
        SELECT 1 FROM key_copies a JOIN key_copies b ON a.kind = b.kind AND a.lid = b.lid
        WHERE a.batch_no = f.batch_no AND list_contains(w.accepted, b.batch_no))
     THEN list_append(w.accepted, f.batch_no) ELSE w.accepted END
  FROM walk w JOIN node_file_facts f ON f.step = w.step + 1),
accepted_node_files AS (
  SELECT unnest(accepted) AS batch_no FROM (SELECT accepted FROM walk ORDER BY step DESC LIMIT 1)),
nodes AS (
  SELECT r.kind, r.lid AS id, l.pos FROM node_rows r JOIN landing l ON l.batch_no = r.batch_no
  WHERE r.batch_no IN (SELECT batch_no FROM accepted_node_files)),
edge_rows AS (
  SELECT e.*, l.pos,
         (source IS NULL OR metaedge IS NULL OR target IS NULL
          OR len(string_split(source, '::')) <> 2 OR len(string_split(target, '::')) <> 2) AS bad
  FROM kg_edges e JOIN landing l ON l.batch_no = e.batch_no),
good_rows AS (
  SELECT pos, split_part(source, '::', 1) AS src_kind, split_part(source, '::', 2) AS src_id, metaedge,
         split_part(target, '::', 1) AS dst_kind, split_part(target, '::', 2) AS dst_id
  FROM edge_rows WHERE batch_no NOT IN (SELECT batch_no FROM edge_rows WHERE bad))
SELECT DISTINCT src_kind, src_id, metaedge, dst_kind, dst_id FROM good_rows g
WHERE EXISTS (SELECT 1 FROM nodes n WHERE n.kind = g.src_kind AND n.id = g.src_id AND n.pos < g.pos)
  AND EXISTS (SELECT 1 FROM nodes n WHERE n.kind = g.dst_kind AND n.id = g.dst_id AND n.pos < g.pos)
"""


def incremental_graph_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adds the landed node and edge files to a new incremental store in landing
    order, each file once with its own verdict, and returns the stored edges.
    Rejected files are listed in the store's commit log."""
    store = IncrementalGraphStore(spark, new_work_path(spark, "incremental-graph"))
    store.run(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir),
              tables.load_batches(spark, base_dir))
    return store.edges()


RESET_GRAPH_SQL = "SELECT CAST(0 AS BIGINT) AS total_nodes, CAST(0 AS BIGINT) AS total_relationships"


class ResetCheckError(AssertionError):
    """A reset left rows behind or touched the profile store."""


def reset_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies the loaded graph into a new store next to a new profile store,
    empties the node and edge tables (schemas kept), checks the profile store is
    unchanged, and reports the counts read back."""
    work = new_work_path(spark, "reset")
    store = GraphStore(spark, f"{work}/graph").write_graph(stored_graph(spark, base_dir))
    profiles = ProfileStore(spark, f"{work}/profiles").write(
        profile_ops.typed_profiles(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir)))
    before = profiles.read().persist()
    before.count()
    store.reset()
    after = profiles.read()
    if not (before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()):
        raise ResetCheckError("the profile store changed during a graph reset")
    before.unpersist()
    return stats.graph_counts(store.graph())


SALVAGE_REJECTED_FILES_SQL = STORED_GRAPH_SQL + r""",
all_nodes AS (
  SELECT kind, id FROM nodes
  UNION
  SELECT kind, lid FROM node_rows WHERE reason IS NULL),
good_rows AS (
  SELECT split_part(source, '::', 1) AS src_kind, split_part(source, '::', 2) AS src_id, metaedge,
         split_part(target, '::', 1) AS dst_kind, split_part(target, '::', 2) AS dst_id, batch_no
  FROM edge_rows WHERE reason IS NULL)
SELECT src_kind, src_id, metaedge, dst_kind, dst_id, min(batch_no) AS batch_no FROM good_rows g
WHERE EXISTS (SELECT 1 FROM all_nodes n WHERE n.kind = g.src_kind AND n.id = g.src_id)
  AND EXISTS (SELECT 1 FROM all_nodes n WHERE n.kind = g.dst_kind AND n.id = g.dst_id)
  AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.src_kind = g.src_kind AND e.src_id = g.src_id
                  AND e.metaedge = g.metaedge AND e.dst_kind = g.dst_kind AND e.dst_id = g.dst_id)
GROUP BY ALL
"""


def salvage_rejected_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adds the good rows of rejected files to a copy of the stored graph, lists the
    bad ones with their reason in a table ``set_aside`` beside it, and returns the
    edges added, each with the first file that holds it."""
    loaded_store = graph_store(spark, base_dir)
    rejected = loaded_store.rejected_files().where("file_kind = 'nodes'")
    found = salvage(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir), rejected,
                    loaded_store.graph())
    work = new_work_path(spark, "salvage")
    store = GraphStore(spark, f"{work}/graph").write_graph(loaded_store.graph())
    store.write_graph(Graph(found.nodes, found.edges), mode="append")
    found.set_aside.write.parquet(f"{work}/set_aside")
    return found.edges


PUBLISH_RELEASE_SQL = (_CANDIDATE_CTES + "," + _TYPED_PROFILE_CTES.replace("WITH latest AS", "latest AS", 1) + r"""
SELECT 'nodes' AS table_name, count(*) AS rows FROM nodes
UNION ALL SELECT 'edges', count(*) FROM edges
UNION ALL SELECT 'profiles', count(*) FROM typed_profile
UNION ALL SELECT 'candidates', count(*) FROM candidates
""")


def publish_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes nodes, edges, profiles and treatment candidates as one checked
    release and returns its manifest: (table_name, rows)."""
    graph = stored_graph(spark, base_dir)
    profiles = profile_ops.typed_profiles(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir))
    releases = Releases(spark, new_work_path(spark, "releases"))
    releases.publish({"nodes": graph.nodes, "edges": graph.edges, "profiles": profiles,
                      "candidates": all_treatment_candidates(graph)})
    return releases.manifest()
