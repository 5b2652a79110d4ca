"""Jobs over disease profiles: graph profiles, the typed profile store, lookups
and comparisons between the two.

Each ``*_SQL`` constant states for DuckDB, over the raw tables, what the job of
the same name returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.operators import profiles as ops
from biograph.plans.common import stored_graph
from biograph.plans.load import STORED_GRAPH_SQL
from biograph.plans.store import ProfileStore, new_table
from biograph.session import new_work_path
from biograph.sources import tables

# Distinct neighbour names by kind for every stored disease; `{types}` narrows
# the edge types that count.
_GRAPH_PROFILE_TEMPLATE = r""",
touching AS (
  SELECT src_id AS disease_id, dst_kind AS other_kind, dst_id AS other_id FROM edges
  WHERE src_kind = 'Disease' {types}
  UNION
  SELECT dst_id, src_kind, src_id FROM edges WHERE dst_kind = 'Disease' {types}),
named AS (
  SELECT t.disease_id, t.other_kind, n.name FROM touching t
  JOIN nodes n ON n.kind = t.other_kind AND n.id = t.other_id),
graph_profile AS (
  SELECT d.id, d.name,
    list_sort(list(DISTINCT x.name) FILTER (WHERE x.other_kind = 'Compound')) AS drugs,
    list_sort(list(DISTINCT x.name) FILTER (WHERE x.other_kind = 'Anatomy')) AS locations,
    list_sort(list(DISTINCT x.name) FILTER (WHERE x.other_kind = 'Gene')) AS genes
  FROM nodes d LEFT JOIN named x ON x.disease_id = d.id
  WHERE d.kind = 'Disease'
  GROUP BY d.id, d.name)
"""

_GRAPH_PROFILE_SELECT = r"""
SELECT id, name, coalesce(drugs, []) AS drugs, coalesce(locations, []) AS locations, coalesce(genes, []) AS genes
FROM graph_profile
"""

DISEASE_PROFILE_SQL = STORED_GRAPH_SQL + _GRAPH_PROFILE_TEMPLATE.format(types="") + _GRAPH_PROFILE_SELECT


def disease_profile(spark: SparkSession, base_dir: str, disease_id: str | None = None) -> DataFrame:
    """Every stored disease, or the one asked for, with the distinct names of
    compounds, anatomy and genes linked to it by any stored edge, either
    direction. An id that is no stored disease gives no row."""
    return ops.graph_profiles(stored_graph(spark, base_dir), disease_ids=disease_id)


DISEASE_PROFILE_CORE_SQL = (STORED_GRAPH_SQL
                            + _GRAPH_PROFILE_TEMPLATE.format(
                                types="AND metaedge IN ('CuG', 'CdG', 'CtD', 'DuG', 'DdG')")
                            + _GRAPH_PROFILE_SELECT)


def disease_profile_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Disease profiles as the default load sees them: only the five core edge
    types link; files are accepted or rejected as in the full load."""
    return ops.core_profiles(stored_graph(spark, base_dir))


# The typed profile store from the raw rows, as a CTE `typed_profile`.
_TYPED_PROFILE_CTES = r"""
WITH latest AS (
  SELECT id AS qualified_id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY row_no DESC) AS r
    FROM kg_nodes WHERE id IS NOT NULL) WHERE r = 1),
roles AS (
  SELECT replace(CASE WHEN metaedge IN ('CtD', 'CpD') THEN target ELSE source END, 'Disease::', '') AS id,
         CASE WHEN metaedge IN ('CtD', 'CpD') THEN 'drugs' WHEN metaedge = 'DlA' THEN 'locations'
              ELSE 'genes' END AS role,
         CASE WHEN metaedge IN ('CtD', 'CpD') THEN source ELSE target END AS other
  FROM kg_edges
  WHERE metaedge IN ('CtD', 'CpD', 'DaG', 'DlA', 'DuG', 'DdG')
    AND (CASE WHEN metaedge IN ('CtD', 'CpD') THEN target ELSE source END) IS NOT NULL),
typed_profile AS (
  SELECT r.id,
         (SELECT l.name FROM latest l WHERE l.qualified_id = 'Disease::' || r.id) AS name,
         coalesce(list_sort(list(DISTINCT o.name) FILTER (WHERE r.role = 'drugs' AND o.name IS NOT NULL)), []) AS drugs,
         coalesce(list_sort(list(DISTINCT o.name) FILTER (WHERE r.role = 'genes' AND o.name IS NOT NULL)), []) AS genes,
         coalesce(list_sort(list(DISTINCT o.name) FILTER (WHERE r.role = 'locations' AND o.name IS NOT NULL)), [])
           AS locations
  FROM roles r LEFT JOIN latest o ON o.qualified_id = r.other
  GROUP BY r.id)
"""

BUILD_PROFILE_STORE_SQL = _TYPED_PROFILE_CTES + "SELECT * FROM typed_profile"


def build_profile_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds every disease's typed profile (drugs, genes, locations by edge role)
    from the raw rows, stores it keyed by id with lists as arrays, and returns
    the stored table."""
    profiles = ops.typed_profiles(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir))
    return ProfileStore(spark, new_work_path(spark, "profiles")).write(profiles).read()


FLAT_PROFILES_SQL = _TYPED_PROFILE_CTES + r"""
SELECT id, name, array_to_string(drugs, ',') AS drugs, array_to_string(genes, ',') AS genes,
       array_to_string(locations, ',') AS locations
FROM typed_profile
"""


def flat_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every typed profile with each list as one comma-joined string, for stores
    whose fields hold plain text. A name with a comma reads back as several."""
    return ops.flatten_profiles(
        ops.typed_profiles(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir)))


EXPORT_PROFILE_DUMP_SQL = FLAT_PROFILES_SQL.replace(
    "SELECT id, name, array", "SELECT 'disease:' || id AS hash_key, name, array")


def export_profile_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every typed profile in the key-value store's own form, keyed
    'disease:' + id, to refill that store; returns what was written."""
    flat = flat_profiles(spark, base_dir)
    dump = flat.select(F.concat(F.lit("disease:"), "id").alias("hash_key"), "name", *ops.PROFILE_FIELDS)
    return new_table(spark, dump, new_work_path(spark, "profile-dump"))


PROFILE_RECORDS_SQL = DISEASE_PROFILE_SQL.removesuffix(_GRAPH_PROFILE_SELECT) + r"""
SELECT {'name': name, 'id': id, 'drugs': coalesce(drugs, []), 'locations': coalesce(locations, []),
        'genes': coalesce(genes, [])} AS data
FROM graph_profile
"""


def profile_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every disease profile as one nested record, for export as JSON documents."""
    return ops.profile_records(disease_profile(spark, base_dir))


_CLEAN = r"regexp_replace(disease_ref, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')"

LOOKUP_PROFILES_SQL = rf"""
WITH ids AS (
  SELECT DISTINCT {_CLEAN} AS id FROM lookup_requests WHERE action = 'profile'),
wanted AS (SELECT id FROM ids WHERE id IS NOT NULL AND id <> '')
SELECT w.id, p.name,
       CASE WHEN p.drugs IS NULL OR p.drugs = '' THEN [] ELSE string_split(p.drugs, ',') END AS drugs,
       CASE WHEN p.genes IS NULL OR p.genes = '' THEN [] ELSE string_split(p.genes, ',') END AS genes,
       CASE WHEN p.locations IS NULL OR p.locations = '' THEN [] ELSE string_split(p.locations, ',') END AS locations
FROM wanted w LEFT JOIN profile_dump p ON p.hash_key = 'disease:' || w.id
"""


def lookup_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers users' profile requests from the stored profile dump; unknown ids
    echo back with a null name and empty lists."""
    ids = ops.requested_profile_ids(tables.lookup_requests(spark, base_dir))
    return ops.lookup_profiles(ids, tables.profile_dump(spark, base_dir))


# The dump as sets of comma pieces, empty pieces dropped, as CTE `old_profile`.
_OLD_PROFILE_CTE = r"""
old_profile AS (
  SELECT regexp_replace(hash_key, '^disease:', '') AS id, name,
    list_sort(list_distinct(list_filter(coalesce(string_split(drugs, ','), []), lambda x: x <> ''))) AS drugs,
    list_sort(list_distinct(list_filter(coalesce(string_split(genes, ','), []), lambda x: x <> ''))) AS genes,
    list_sort(list_distinct(list_filter(coalesce(string_split(locations, ','), []), lambda x: x <> ''))) AS locations
  FROM profile_dump)
"""

UPSERT_PROFILES_SQL = _TYPED_PROFILE_CTES + "," + _OLD_PROFILE_CTE + r"""
SELECT id, name, drugs, genes, locations FROM typed_profile
UNION ALL
SELECT id, name, drugs, genes, locations FROM old_profile
WHERE id NOT IN (SELECT id FROM typed_profile)
"""


def upsert_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges freshly built typed profiles into the existing profile store: ids in
    the new build are replaced whole, all other stored ids survive. The merged
    store lies in a new location, so the old dump stays as it was."""
    old = ops.read_dump(tables.profile_dump(spark, base_dir), drop_empty=True)
    fresh = ops.typed_profiles(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir))
    store = ProfileStore(spark, new_work_path(spark, "profiles-merged")).write(old)
    store.upsert(fresh)
    return store.read()


def _diff_sql(left: str, right: str, left_label: str, right_label: str, status: bool) -> str:
    fields = []
    for f in ("name", "drugs", "genes", "locations"):
        if f == "name":
            lv = f"CASE WHEN l.name IS NULL THEN [] ELSE [l.name] END"
            rv = f"CASE WHEN r.name IS NULL THEN [] ELSE [r.name] END"
        else:
            lv = f"coalesce(l.{f}, [])"
            rv = f"coalesce(r.{f}, [])"
        fields.append(
            f"SELECT coalesce(l.id, r.id) AS id, '{f}' AS field, "
            f"list_sort(list_distinct(list_filter({lv}, lambda x: NOT list_contains({rv}, x)))) AS {left_label}, "
            f"list_sort(list_distinct(list_filter({rv}, lambda x: NOT list_contains({lv}, x)))) AS {right_label}, "
            f"CASE WHEN l.id IS NULL THEN 'new_id' WHEN r.id IS NULL THEN 'dropped_id' ELSE 'changed' END AS status "
            f"FROM {left} l FULL JOIN {right} r ON l.id = r.id")
    cols = f"id, field, status, {right_label}, {left_label}" if status else f"id, field, {left_label}, {right_label}"
    return (f"SELECT {cols} FROM ({' UNION ALL '.join(fields)}) "
            f"WHERE len({left_label}) > 0 OR len({right_label}) > 0")


PROFILE_STORE_DRIFT_SQL = (_TYPED_PROFILE_CTES + "," + _OLD_PROFILE_CTE
                           + _diff_sql("old_profile", "typed_profile", "removed", "added", True))


def profile_store_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per disease and field, the names a fresh build adds to or removes from the
    old profile dump, with whether the id is new, dropped or changed."""
    old = ops.read_dump(tables.profile_dump(spark, base_dir), drop_empty=True)
    fresh = ops.typed_profiles(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir))
    diffs = ops.field_differences(old, fresh, "removed", "added", ("name", "drugs", "genes", "locations"),
                                  status=True)
    return diffs.select("id", "field", "status", "added", "removed")


PROFILE_SOURCE_DIFFERENCES_SQL = (STORED_GRAPH_SQL + _GRAPH_PROFILE_TEMPLATE.format(types="")
                                  + "," + _TYPED_PROFILE_CTES.replace("WITH latest AS", "latest AS", 1)
                                  + _diff_sql("graph_profile", "typed_profile", "only_graph", "only_store", False))


def profile_source_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per disease and field, where the graph profile and the typed profile store
    disagree: names only in one or only in the other."""
    graph = ops.graph_profiles(stored_graph(spark, base_dir))
    store = ops.typed_profiles(tables.raw_nodes(spark, base_dir), tables.raw_edges(spark, base_dir))
    return ops.field_differences(graph, store, "only_graph", "only_store",
                                 ("name", "drugs", "locations", "genes"))
