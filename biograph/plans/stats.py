"""Jobs counting and checking the raw rows and the stored graph.

Each ``*_SQL`` constant states for DuckDB, over the raw tables, what the job of
the same name returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biograph.operators import stats as ops
from biograph.plans.common import loaded, stored_graph
from biograph.plans.load import STORED_GRAPH_SQL
from biograph.sources import tables

GRAPH_COUNTS_SQL = STORED_GRAPH_SQL + r"""
SELECT (SELECT count(*) FROM nodes) AS total_nodes, (SELECT count(*) FROM edges) AS total_relationships
"""


def graph_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored nodes and stored relationships of the loaded graph, in one row."""
    return ops.graph_counts(stored_graph(spark, base_dir))


LIST_DISEASES_SQL = STORED_GRAPH_SQL + "SELECT id, name FROM nodes WHERE kind = 'Disease'"


def list_diseases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored disease with its local id and name, isolated ones included."""
    return stored_graph(spark, base_dir).diseases()


NODE_COUNTS_BY_KIND_SQL = STORED_GRAPH_SQL + "SELECT kind, count(*) AS nodes FROM nodes GROUP BY kind"


def node_counts_by_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored nodes per kind after the load."""
    return ops.node_counts_by_kind(stored_graph(spark, base_dir))


EDGE_COUNTS_BY_SIGNATURE_SQL = STORED_GRAPH_SQL + r"""
SELECT src_kind, metaedge, dst_kind, count(*) AS rows FROM accepted_edge_rows GROUP BY ALL
"""


def edge_counts_by_signature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw edge rows of accepted files per (source kind, type, target kind)."""
    return ops.edge_counts_by_signature(loaded(spark, base_dir)[1].accepted_edge_rows)


EDGE_TYPE_MIX_BY_FILE_SQL = r"""
WITH per AS (SELECT batch_no, metaedge, count(*) AS rows FROM kg_edges GROUP BY ALL),
files AS (SELECT batch_no, sum(rows) AS file_rows FROM per GROUP BY ALL),
types AS (SELECT metaedge, sum(rows) AS type_rows FROM per GROUP BY ALL),
total AS (SELECT sum(rows) AS all_rows FROM per),
shares AS (
  SELECT p.batch_no, p.metaedge, p.rows, p.rows / f.file_rows AS file_share,
         CASE WHEN t.all_rows > f.file_rows
              THEN (ty.type_rows - p.rows) / (t.all_rows - f.file_rows) END AS others_share
  FROM per p JOIN files f USING (batch_no)
  JOIN types ty ON ty.metaedge IS NOT DISTINCT FROM p.metaedge, total t),
drift AS (
  SELECT batch_no, 0.5 * (sum(abs(file_share - others_share)) + 1 - sum(others_share)) AS file_drift
  FROM shares GROUP BY ALL)
SELECT s.batch_no, s.metaedge, s.rows, s.file_share, s.others_share, d.file_drift
FROM shares s JOIN drift d USING (batch_no)
"""


def edge_type_mix_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed edge file and type: rows, the type's share in the file and in
    all other files, and how far the file's type mix drifts from the others'."""
    return ops.edge_type_mix_by_file(tables.raw_edges(spark, base_dir))


EDGE_FILTER_COUNTS_SQL = STORED_GRAPH_SQL + r"""
SELECT count(*) FILTER (WHERE metaedge IN ('CuG', 'CdG', 'CtD', 'DuG', 'DdG')) AS kept,
       count(*) FILTER (WHERE metaedge NOT IN ('CuG', 'CdG', 'CtD', 'DuG', 'DdG')) AS skipped
FROM accepted_edge_rows
"""


def edge_filter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw edge rows of accepted files the default load keeps and skips by type."""
    return ops.edge_filter_counts(loaded(spark, base_dir)[1].accepted_edge_rows)


DISTINCT_NODE_KINDS_SQL = "SELECT kind, count(*) AS rows FROM kg_nodes GROUP BY kind"


def distinct_node_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node kinds in the raw rows, with row counts."""
    return ops.distinct_node_kinds(tables.raw_nodes(spark, base_dir))


DISTINCT_EDGE_TYPES_SQL = r"""
SELECT e.metaedge, count(*) AS rows,
       coalesce(bool_or(e.metaedge IN (SELECT metaedge FROM metaedge_vocab)), false) AS known
FROM kg_edges e GROUP BY e.metaedge
"""


def distinct_edge_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge types in the raw rows, with row counts and whether the vocabulary knows them."""
    return ops.distinct_edge_types(tables.raw_edges(spark, base_dir), tables.metaedge_vocab(spark, base_dir))


NODE_DEGREES_SQL = STORED_GRAPH_SQL + r"""
SELECT n.kind, n.id,
  (SELECT count(*) FROM edges e WHERE e.src_kind = n.kind AND e.src_id = n.id) AS out_edges,
  (SELECT count(*) FROM edges e WHERE e.dst_kind = n.kind AND e.dst_id = n.id) AS in_edges
FROM nodes n
"""


def node_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """In- and out-degree of every stored node."""
    return ops.node_degrees(stored_graph(spark, base_dir))


_NEIGHBOR_CTE = r""",
neighbor_pairs AS (
  SELECT src_kind AS kind, src_id AS id, dst_kind AS other_kind, dst_id AS other_id FROM edges
  UNION
  SELECT dst_kind, dst_id, src_kind, src_id FROM edges)
"""

TOP_HUB_GENES_SQL = STORED_GRAPH_SQL + _NEIGHBOR_CTE + r""",
counts AS (
  SELECT id, count(*) AS neighbors FROM neighbor_pairs
  WHERE kind = 'Gene' AND NOT (other_kind = 'Gene' AND other_id = id) GROUP BY id),
ranked AS (SELECT row_number() OVER (ORDER BY neighbors DESC, id) AS rank, * FROM counts)
SELECT CAST(r.rank AS INTEGER) AS rank, r.id, n.name, r.neighbors
FROM ranked r LEFT JOIN nodes n ON n.kind = 'Gene' AND n.id = r.id
WHERE r.rank <= 50
"""


def top_hub_genes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 genes linked to the most distinct stored nodes."""
    return ops.top_hub_genes(stored_graph(spark, base_dir), 50)


SHARED_NODE_NAMES_SQL = STORED_GRAPH_SQL + r"""
SELECT kind, name, count(*) AS nodes, list_sort(list(id)) AS ids FROM nodes GROUP BY kind, name HAVING count(*) > 1
"""


def shared_node_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names held by several stored nodes of one kind."""
    return ops.shared_node_names(stored_graph(spark, base_dir))


EDGE_SIGNATURE_VIOLATIONS_SQL = STORED_GRAPH_SQL + r"""
SELECT e.src_kind, e.src_id, e.metaedge, e.dst_kind, e.dst_id,
       CASE WHEN v.metaedge IS NULL THEN 'unknown_type'
            WHEN e.src_kind = v.target_kind AND e.dst_kind = v.source_kind THEN 'reversed'
            ELSE 'wrong_kinds' END AS problem
FROM edges e LEFT JOIN metaedge_vocab v ON v.metaedge = e.metaedge
WHERE v.metaedge IS NULL OR NOT (e.src_kind = v.source_kind AND e.dst_kind = v.target_kind)
"""


def edge_signature_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored edges whose type is unknown or whose endpoint kinds disagree with
    the vocabulary's signature."""
    return ops.edge_signature_violations(stored_graph(spark, base_dir), tables.metaedge_vocab(spark, base_dir))


DISEASE_NEIGHBOR_COUNTS_SQL = STORED_GRAPH_SQL + _NEIGHBOR_CTE + r"""
SELECT d.id,
  count(p.other_id) FILTER (WHERE p.other_kind = 'Compound') AS compounds,
  count(p.other_id) FILTER (WHERE p.other_kind = 'Anatomy') AS anatomy,
  count(p.other_id) FILTER (WHERE p.other_kind = 'Gene') AS genes,
  count(p.other_id) FILTER (WHERE p.other_kind = 'Disease') AS diseases
FROM nodes d LEFT JOIN neighbor_pairs p ON p.kind = 'Disease' AND p.id = d.id
WHERE d.kind = 'Disease'
GROUP BY d.id
"""


def disease_neighbor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per disease, distinct linked compounds, anatomy terms, genes and diseases."""
    return ops.disease_neighbor_counts(stored_graph(spark, base_dir))


CONFLICTING_REGULATION_SQL = STORED_GRAPH_SQL + r"""
SELECT u.src_kind, u.src_id, u.dst_id AS gene_id
FROM edges u JOIN edges d ON d.src_kind = u.src_kind AND d.src_id = u.src_id AND d.dst_kind = 'Gene'
                         AND d.dst_id = u.dst_id
WHERE u.dst_kind = 'Gene'
  AND ((u.src_kind = 'Disease' AND u.metaedge = 'DuG' AND d.metaedge = 'DdG')
    OR (u.src_kind = 'Compound' AND u.metaedge = 'CuG' AND d.metaedge = 'CdG')
    OR (u.src_kind = 'Anatomy' AND u.metaedge = 'AuG' AND d.metaedge = 'AdG'))
"""


def conflicting_regulation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes stored as both up- and down-regulating the same gene."""
    return ops.conflicting_regulation(stored_graph(spark, base_dir))


COMPOUND_PROFILE_SQL = STORED_GRAPH_SQL + r""",
linked AS (
  SELECT e.src_id AS id, e.metaedge, n.name FROM edges e
  JOIN nodes n ON n.kind = e.dst_kind AND n.id = e.dst_id
  WHERE e.src_kind = 'Compound'
    AND ((e.metaedge IN ('CtD', 'CpD') AND e.dst_kind = 'Disease')
      OR (e.metaedge IN ('CuG', 'CdG') AND e.dst_kind = 'Gene')))
SELECT c.id, c.name,
  coalesce(list_sort(list(DISTINCT l.name) FILTER (WHERE l.metaedge = 'CtD')), []) AS treats,
  coalesce(list_sort(list(DISTINCT l.name) FILTER (WHERE l.metaedge = 'CpD')), []) AS palliates,
  coalesce(list_sort(list(DISTINCT l.name) FILTER (WHERE l.metaedge = 'CuG')), []) AS upregulates,
  coalesce(list_sort(list(DISTINCT l.name) FILTER (WHERE l.metaedge = 'CdG')), []) AS downregulates
FROM nodes c LEFT JOIN linked l ON l.id = c.id
WHERE c.kind = 'Compound'
GROUP BY c.id, c.name
"""


def compound_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every compound, the names of diseases it treats or palliates and of
    genes it up- or down-regulates."""
    return ops.compound_profile(stored_graph(spark, base_dir))


ADJACENCY_SETS_SQL = r"""
WITH rows AS (SELECT * FROM kg_edges WHERE source IS NOT NULL AND metaedge IS NOT NULL AND target IS NOT NULL),
both_ways AS (
  SELECT source AS node, metaedge, target AS neighbor FROM rows
  UNION
  SELECT target, metaedge, source FROM rows)
SELECT node, metaedge, list_sort(list(neighbor)) AS neighbors FROM both_ways GROUP BY node, metaedge
"""


def adjacency_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour sets per node and edge type, both directions, from the raw rows."""
    return ops.adjacency_sets(tables.raw_edges(spark, base_dir))
