"""Jobs running whole-graph algorithms and approximate summaries on the stored graph.

Exact results have a ``*_SQL`` constant stating for DuckDB, over the raw
tables, what the job of the same name returns. Approximate and iterative
numeric results are tested against exact brute-force answers with their
stated tolerance instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biograph.operators import approx, network
from biograph.plans.common import stored_graph
from biograph.plans.load import STORED_GRAPH_SQL
from biograph.schema import DISEASE
from biograph.sources import tables

DEFAULT_START = "DOID:70000000"
SIMILARITY_THRESHOLD = 0.2

_PAIRS_CTE = r""",
pairs AS (
  SELECT src_kind || '::' || src_id AS a, dst_kind || '::' || dst_id AS b FROM edges
  UNION
  SELECT dst_kind || '::' || dst_id, src_kind || '::' || src_id FROM edges)
"""

GRAPH_COMPONENTS_SQL = STORED_GRAPH_SQL + _PAIRS_CTE + r""",
reach(node, other) AS (
  SELECT kind || '::' || id, kind || '::' || id FROM nodes
  UNION
  SELECT r.node, p.b FROM reach r JOIN pairs p ON p.a = r.other)
SELECT n.kind, n.id, min(r.other) AS component
FROM nodes n JOIN reach r ON r.node = n.kind || '::' || n.id
GROUP BY n.kind, n.id
"""


def graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored node with its connected component, named by the smallest
    qualified id in it, over all stored edges taken as undirected."""
    return network.connected_components(stored_graph(spark, base_dir))


HOPS_FROM_DISEASE_SQL = STORED_GRAPH_SQL + _PAIRS_CTE + f""",
bfs(node, hops) AS (
  SELECT kind || '::' || id, 0 FROM nodes WHERE kind = 'Disease' AND id = '{DEFAULT_START}'
  UNION
  SELECT p.b, b.hops + 1 FROM bfs b JOIN pairs p ON p.a = b.node
  WHERE b.hops < (SELECT count(*) FROM nodes))
SELECT n.kind, n.id, CAST(min(b.hops) AS INTEGER) AS hops
FROM nodes n JOIN bfs b ON b.node = n.kind || '::' || n.id
GROUP BY n.kind, n.id
"""


def hops_from_disease(spark: SparkSession, base_dir: str, disease_id: str = DEFAULT_START) -> DataFrame:
    """Shortest hop count from one disease to every reachable stored node, over
    all edge types, direction ignored."""
    return network.hops_from(stored_graph(spark, base_dir), DISEASE, disease_id)


def gene_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of genes over the stored gene-to-gene network (GiG, GcG, Gr>G)."""
    return network.gene_pagerank(stored_graph(spark, base_dir))


GENE_TRIANGLE_COUNTS_SQL = STORED_GRAPH_SQL + r""",
e AS (
  SELECT DISTINCT least(src_id, dst_id) AS a, greatest(src_id, dst_id) AS b FROM edges
  WHERE metaedge = 'GiG' AND src_kind = 'Gene' AND dst_kind = 'Gene' AND src_id <> dst_id),
tri AS (
  SELECT e1.a AS x, e1.b AS y, e2.b AS z
  FROM e e1 JOIN e e2 ON e2.a = e1.b JOIN e e3 ON e3.a = e1.a AND e3.b = e2.b)
SELECT gene_id, count(*) AS triangles
FROM (SELECT x AS gene_id FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri)
GROUP BY gene_id
"""


def gene_triangle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of gene-interaction (GiG) triangles through each gene."""
    return network.gene_triangles(stored_graph(spark, base_dir))


DISEASE_SIMILARITY_SQL = STORED_GRAPH_SQL + f""",
dg AS (
  SELECT DISTINCT src_id AS disease, dst_id AS gene FROM edges
  WHERE metaedge IN ('DaG', 'DuG', 'DdG') AND src_kind = 'Disease' AND dst_kind = 'Gene'),
sizes AS (SELECT disease, count(*) AS size FROM dg GROUP BY disease),
shared AS (
  SELECT a.disease AS disease_a, b.disease AS disease_b, count(*) AS shared
  FROM dg a JOIN dg b ON a.gene = b.gene AND a.disease < b.disease
  GROUP BY ALL)
SELECT s.disease_a, s.disease_b, s.shared,
       s.shared / (sa.size + sb.size - s.shared) AS jaccard
FROM shared s JOIN sizes sa ON sa.disease = s.disease_a JOIN sizes sb ON sb.disease = s.disease_b
WHERE s.shared / (sa.size + sb.size - s.shared) >= {SIMILARITY_THRESHOLD}
"""


def disease_similarity(spark: SparkSession, base_dir: str,
                       threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Disease pairs whose gene sets (DaG, DuG, DdG) have Jaccard similarity at
    least ``threshold``."""
    return network.disease_similarity(stored_graph(spark, base_dir), threshold)


# Compounds regulate many genes each, so even close drugs share a small part of
# their gene sets; a lower default than for diseases keeps useful neighbours.
COMPOUND_SIMILARITY_THRESHOLD = 0.05
NEIGHBOR_LIMIT = 10

COMPOUND_NEIGHBORS_SQL = STORED_GRAPH_SQL + f""",
cg AS (
  SELECT DISTINCT src_id AS compound, metaedge || '|' || dst_id AS element FROM edges
  WHERE metaedge IN ('CuG', 'CdG') AND src_kind = 'Compound' AND dst_kind = 'Gene'),
sizes AS (SELECT compound, count(*) AS size FROM cg GROUP BY compound),
shared AS (
  SELECT a.compound AS a, b.compound AS b, count(*) AS shared
  FROM cg a JOIN cg b ON a.element = b.element AND a.compound <> b.compound
  GROUP BY ALL),
scored AS (
  SELECT s.a, s.b, s.shared, s.shared / (sa.size + sb.size - s.shared) AS jaccard
  FROM shared s JOIN sizes sa ON sa.compound = s.a JOIN sizes sb ON sb.compound = s.b),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, shared DESC, b) AS rank
  FROM scored WHERE jaccard >= {COMPOUND_SIMILARITY_THRESHOLD})
SELECT r.a AS compound_id, na.name AS compound_name, r.b AS neighbor_id, nb.name AS neighbor_name,
       r.shared, r.jaccard, CAST(r.rank AS INTEGER) AS rank
FROM ranked r
JOIN nodes na ON na.kind = 'Compound' AND na.id = r.a
JOIN nodes nb ON nb.kind = 'Compound' AND nb.id = r.b
WHERE r.rank <= {NEIGHBOR_LIMIT}
"""


def compound_neighbors(spark: SparkSession, base_dir: str, threshold: float = COMPOUND_SIMILARITY_THRESHOLD,
                       k: int = NEIGHBOR_LIMIT) -> DataFrame:
    """For each compound, the ``k`` compounds most alike in the genes they raise
    and lower (Jaccard at least ``threshold``), for "drugs like this one"."""
    return network.compound_neighbors(stored_graph(spark, base_dir), threshold, k)


def approx_neighbor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct genes, compounds and anatomy linked to each disease."""
    return approx.approx_neighbor_counts(stored_graph(spark, base_dir))


def approx_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile source out-degree per type."""
    return approx.approx_degree_quantiles(stored_graph(spark, base_dir))


def frequent_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Endpoints in at least one percent of raw edge rows, to find hot keys."""
    return approx.frequent_endpoints(tables.raw_edges(spark, base_dir))


def approx_candidate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of treatment candidates per disease."""
    return approx.approx_candidate_counts(stored_graph(spark, base_dir))
