"""Jobs over the lookup request log and the landing manifest.

Each ``*_SQL`` constant states for DuckDB, over the raw tables, what the job of
the same name returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biograph.graph import Graph
from biograph.operators import requests as ops
from biograph.operators.load import first_landed
from biograph.plans.candidates import _CANDIDATE_CTES
from biograph.plans.common import loaded, stored_graph
from biograph.plans.load import STORED_GRAPH_SQL
from biograph.plans.profiles import _CLEAN, _GRAPH_PROFILE_TEMPLATE
from biograph.sources import tables

_DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM lookup_requests)"

LATE_REQUESTS_SQL = rf"""
SELECT request_id, requested_at, received_at,
       (epoch_us(received_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM {_DISTINCT_REQUESTS}
WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000
"""


def late_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that arrived more than an hour after they were made."""
    return ops.late_requests(tables.lookup_requests(spark, base_dir))


REQUEST_COUNTS_BY_HOUR_SQL = rf"""
SELECT date_trunc('hour', requested_at) AS window_start, action, count(DISTINCT request_id) AS requests
FROM lookup_requests GROUP BY ALL
"""


def request_counts_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests per hour of request time and action."""
    return ops.request_counts_by_hour(tables.lookup_requests(spark, base_dir))


_LOOKUPS_CTE = rf"""
lookups AS (
  SELECT request_id, action, disease_ref, nullif({_CLEAN}, '') AS disease_id
  FROM {_DISTINCT_REQUESTS} WHERE action IN ('profile', 'candidates'))
"""

TOP_REQUESTED_DISEASES_SQL = "WITH " + _LOOKUPS_CTE + r""",
counts AS (SELECT disease_id, count(*) AS requests FROM lookups WHERE disease_id IS NOT NULL GROUP BY disease_id),
ranked AS (SELECT row_number() OVER (ORDER BY requests DESC, disease_id) AS rank, * FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, disease_id, requests FROM ranked WHERE rank <= 20
"""


def top_requested_diseases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 disease ids users ask about most."""
    return ops.top_requested_diseases(tables.lookup_requests(spark, base_dir), 20)


UNKNOWN_ID_REQUESTS_SQL = _CANDIDATE_CTES + "," + _LOOKUPS_CTE + r"""
SELECT request_id, disease_ref,
       CASE WHEN disease_id IS NULL THEN 'blank' ELSE 'unknown' END AS reason
FROM lookups
WHERE disease_id IS NULL OR disease_id NOT IN (SELECT id FROM disease_names)
"""


def unknown_id_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup requests whose typed id is blank or names no stored disease."""
    return ops.unknown_id_requests(tables.lookup_requests(spark, base_dir), stored_graph(spark, base_dir))


REQUEST_REPORTS_SQL = (_CANDIDATE_CTES + _GRAPH_PROFILE_TEMPLATE.format(types="") + "," + _LOOKUPS_CTE + r""",
profile_text AS (
  SELECT id,
         'DISEASE:' || chr(9) || name || chr(10) || 'DRUGS:' || chr(9) || array_to_string(coalesce(drugs, []), ', ')
         || chr(10) || 'LOCATIONS:' || chr(9) || array_to_string(coalesce(locations, []), ', ')
         || chr(10) || 'GENES:' || chr(9) || array_to_string(coalesce(genes, []), ', ') AS report
  FROM graph_profile),
candidate_text AS (
  SELECT c.disease_id,
         'Here is the compunds list:' || chr(10) || 'name' || chr(9) || chr(9) || 'id' || chr(10)
         || string_agg(n.name || chr(9) || '(' || c.compound_id || ')', chr(10) ORDER BY c.compound_id) AS report
  FROM candidates c JOIN compound_names n ON n.id = c.compound_id
  GROUP BY c.disease_id)
SELECT l.request_id, l.action, l.disease_id,
       CASE WHEN l.disease_id IS NULL THEN 'Error: Disease ID cannot be empty.'
            WHEN l.action = 'profile' THEN p.report
            ELSE coalesce(t.report, 'Ups! No compounds on sight') END AS report
FROM lookups l
LEFT JOIN profile_text p ON p.id = l.disease_id
LEFT JOIN candidate_text t ON t.disease_id = l.disease_id
""")


def request_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The terminal report for every distinct profile or candidate request."""
    return ops.request_reports(tables.lookup_requests(spark, base_dir), stored_graph(spark, base_dir))


LATE_FILES_SQL = r"""
SELECT f.batch_no, f.file_kind, f.landed_at, count(*) AS overtaken_by
FROM load_batches f JOIN load_batches o
  ON o.file_kind = f.file_kind AND o.batch_no > f.batch_no AND o.landed_at < f.landed_at
GROUP BY ALL
"""


PROFILE_REPORTS_SQL = (_CANDIDATE_CTES + _GRAPH_PROFILE_TEMPLATE.format(types="") + r""",
profile_text AS (
  SELECT id,
         'DISEASE:' || chr(9) || name || chr(10) || 'DRUGS:' || chr(9) || array_to_string(coalesce(drugs, []), ', ')
         || chr(10) || 'LOCATIONS:' || chr(9) || array_to_string(coalesce(locations, []), ', ')
         || chr(10) || 'GENES:' || chr(9) || array_to_string(coalesce(genes, []), ', ') AS report
  FROM graph_profile)
SELECT id AS disease_id, report FROM profile_text
""")


def profile_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four-line profile report of every stored disease."""
    return ops.profile_reports(stored_graph(spark, base_dir))


CANDIDATE_REPORTS_SQL = _CANDIDATE_CTES + r""",
candidate_text AS (
  SELECT c.disease_id,
         'Here is the compunds list:' || chr(10) || 'name' || chr(9) || chr(9) || 'id' || chr(10)
         || string_agg(n.name || chr(9) || '(' || c.compound_id || ')', chr(10) ORDER BY c.compound_id) AS report
  FROM candidates c JOIN compound_names n ON n.id = c.compound_id
  GROUP BY c.disease_id)
SELECT d.id AS disease_id, coalesce(t.report, 'Ups! No compounds on sight') AS report
FROM disease_names d LEFT JOIN candidate_text t ON t.disease_id = d.id
"""


def candidate_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The candidate list report of every stored disease, the none-found
    message where it has no candidate."""
    return ops.candidate_reports(stored_graph(spark, base_dir))


def late_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files that arrived after a file of the same kind with a higher batch number."""
    return ops.late_files(tables.load_batches(spark, base_dir))


def resolve_disease_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches the disease ids users typed, in whatever case, width or form, to the
    stored disease they mean."""
    return ops.resolve_disease_refs(tables.lookup_requests(spark, base_dir), stored_graph(spark, base_dir))


# Candidate pairs as they stood at each distinct time of a request, compared with those of today.
OUTDATED_CANDIDATE_ANSWERS_SQL = STORED_GRAPH_SQL + r""",
dated AS (
  SELECT split_part(r.source, '::', 1) AS src_kind, split_part(r.source, '::', 2) AS src_id, r.metaedge,
         split_part(r.target, '::', 1) AS dst_kind, split_part(r.target, '::', 2) AS dst_id, min(b.landed_at) AS seen
  FROM edge_rows r JOIN load_batches b ON b.batch_no = r.batch_no
  WHERE r.batch_no IN (SELECT batch_no FROM edge_files WHERE status = 'accepted')
  GROUP BY ALL),
first_edges AS (SELECT d.* FROM dated d JOIN edges e USING (src_kind, src_id, metaedge, dst_kind, dst_id)),
opened AS (
  SELECT d.src_id AS disease_id, c.src_id AS compound_id, min(greatest(d.seen, c.seen)) AS opened
  FROM first_edges d JOIN first_edges c ON c.dst_kind = 'Gene' AND c.dst_id = d.dst_id
  WHERE d.src_kind = 'Disease' AND d.dst_kind = 'Gene' AND c.src_kind = 'Compound'
    AND ((d.metaedge = 'DuG' AND c.metaedge = 'CdG') OR (d.metaedge = 'DdG' AND c.metaedge = 'CuG'))
  GROUP BY ALL),
treated AS (
  SELECT dst_id AS disease_id, src_id AS compound_id, seen AS treated FROM first_edges
  WHERE metaedge = 'CtD' AND src_kind = 'Compound' AND dst_kind = 'Disease'),
asked AS (
  SELECT DISTINCT request_id, requested_at, """ + _CLEAN + r""" AS disease_id
  FROM lookup_requests WHERE action = 'candidates'),
pairs AS (
  SELECT a.request_id, a.disease_id, a.requested_at, t.treated IS NULL AS now,
         o.opened <= a.requested_at AND (t.treated IS NULL OR t.treated > a.requested_at) AS before
  FROM asked a JOIN opened o ON o.disease_id = a.disease_id
  LEFT JOIN treated t ON t.disease_id = o.disease_id AND t.compound_id = o.compound_id)
SELECT request_id, disease_id, requested_at, count(*) FILTER (WHERE before) AS candidates_then,
       count(*) FILTER (WHERE now) AS candidates_now, count(*) FILTER (WHERE now AND NOT before) AS added,
       count(*) FILTER (WHERE before AND NOT now) AS removed
FROM pairs GROUP BY ALL HAVING added > 0 OR removed > 0
"""


def outdated_candidate_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past candidate requests whose answer has changed through files that landed
    later, with how many compounds came and went."""
    store, result = loaded(spark, base_dir)
    edges = first_landed(result, store.nodes(), tables.load_batches(spark, base_dir))
    return ops.outdated_candidate_answers(tables.lookup_requests(spark, base_dir), Graph(store.nodes(), edges))
