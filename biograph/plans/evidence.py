"""Jobs that grade the evidence between compounds, diseases and anatomy.

Each ``*_SQL`` constant states for DuckDB, over the raw tables, what the job of
the same name returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biograph.operators import evidence as ops
from biograph.plans.common import stored_graph
from biograph.plans.load import STORED_GRAPH_SQL

COMPOUND_DISEASE_PATHS_SQL = STORED_GRAPH_SQL + r""",
named AS (
  SELECT metaedge AS t, src_id AS a, dst_id AS b FROM edges
  WHERE (metaedge IN ('CbG', 'CuG', 'CdG') AND src_kind = 'Compound' AND dst_kind = 'Gene')
     OR (metaedge IN ('DaG', 'DuG', 'DdG') AND src_kind = 'Disease' AND dst_kind = 'Gene')
     OR (metaedge = 'CtD' AND src_kind = 'Compound' AND dst_kind = 'Disease')
     OR (metaedge = 'CrC' AND src_kind = 'Compound' AND dst_kind = 'Compound' AND src_id <> dst_id)
     OR (metaedge = 'DrD' AND src_kind = 'Disease' AND dst_kind = 'Disease' AND src_id <> dst_id)),
links AS (SELECT t, a, b FROM named UNION SELECT t, b, a FROM named WHERE t IN ('CrC', 'DrD')),
weighted AS (
  SELECT t, a, b, power(count(*) OVER (PARTITION BY t, a), -0.4) * power(count(*) OVER (PARTITION BY t, b), -0.4) AS w
  FROM links),
paths AS (
  SELECT d.a AS disease_id, c.a AS compound_id, c.t || '-' || d.t AS path_type, c.w * d.w AS w
  FROM weighted c JOIN weighted d ON c.b = d.b
   AND (c.t, d.t) IN (('CbG', 'DaG'), ('CuG', 'DdG'), ('CdG', 'DuG'), ('CtD', 'DrD'))
  UNION ALL
  SELECT d.b, c.a, 'CrC-CtD', c.w * d.w FROM weighted c JOIN weighted d ON c.b = d.a AND c.t = 'CrC' AND d.t = 'CtD')
SELECT disease_id, compound_id, path_type, count(*) AS paths, sum(w) AS score FROM paths GROUP BY ALL
"""


def compound_disease_paths(spark: SparkSession, base_dir: str, damping: float = 0.4) -> DataFrame:
    """Scores compounds and diseases by the two-link paths that join them, paths
    through hubs counting less."""
    return ops.compound_disease_paths(stored_graph(spark, base_dir), damping)


DISEASE_ANATOMY_ENRICHMENT_SQL = STORED_GRAPH_SQL + r""",
expressed AS (
  SELECT src_id AS anatomy_id, dst_id AS gene_id FROM edges
  WHERE metaedge = 'AeG' AND src_kind = 'Anatomy' AND dst_kind = 'Gene'),
linked AS (
  SELECT DISTINCT src_id AS disease_id, dst_id AS gene_id FROM edges
  WHERE metaedge IN ('DaG', 'DuG', 'DdG') AND src_kind = 'Disease' AND dst_kind = 'Gene'
    AND dst_id IN (SELECT gene_id FROM expressed)),
counted AS (
  SELECT disease_id, anatomy_id, count(*) AS x,
         (SELECT count(*) FROM linked l WHERE l.disease_id = d.disease_id) AS k,
         (SELECT count(*) FROM expressed e WHERE e.anatomy_id = a.anatomy_id) AS n,
         (SELECT count(DISTINCT gene_id) FROM expressed) AS u
  FROM linked d JOIN expressed a USING (gene_id) GROUP BY disease_id, anatomy_id)
SELECT disease_id, anatomy_id, k AS disease_genes, n AS anatomy_genes, x AS shared,
       least(1.0, list_sum(list_transform(range(greatest(x, k + n - u), least(k, n) + 1), lambda i: exp(
         lgamma(k + 1) - lgamma(i + 1) - lgamma(k - i + 1)
         + lgamma(u - k + 1) - lgamma(n - i + 1) - lgamma(u - k - n + i + 1)
         - lgamma(u + 1) + lgamma(n + 1) + lgamma(u - n + 1))))) AS p_value,
       EXISTS (SELECT 1 FROM edges e WHERE e.metaedge = 'DlA' AND e.src_kind = 'Disease' AND e.dst_kind = 'Anatomy'
               AND e.src_id = disease_id AND e.dst_id = anatomy_id) AS located
FROM counted
"""


def disease_anatomy_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anatomy that expresses more of a disease's genes than chance would give."""
    return ops.disease_anatomy_enrichment(stored_graph(spark, base_dir))
