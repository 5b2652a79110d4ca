"""Disease profiles: a disease's name with the names of its drugs, locations and genes.

Two definitions coexist and users move between them:

* The graph profile picks lists by the neighbour's kind (Compound, Anatomy,
  Gene), over stored edges of any type, in either direction.
* The typed profile picks lists by edge type (its role), straight from the raw
  rows, with no file rejected: drugs from CtD/CpD, genes from DaG/DuG/DdG,
  locations from DlA.

Every list holds sorted (code point) distinct names; nodes sharing a name give
one entry, and '' is a name like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.functions.ids import clean_ref
from biograph.functions.lists import (empty_names, join_names, name_set, single_name_set, sorted_set_of,
                                     split_names)
from biograph.graph import Graph, with_ids
from biograph.operators.skew import lookup_join
from biograph.schema import ANATOMY, COMPOUND, CORE_TYPES, DISEASE, DISEASE_EDGE_ROLES, GENE

PROFILE_FIELDS = ("drugs", "genes", "locations")
_KIND_FIELDS = ((COMPOUND, "drugs"), (ANATOMY, "locations"), (GENE, "genes"))


def disease_neighbors(graph: Graph, metaedges=None, disease_ids=None) -> DataFrame:
    """Distinct (disease_id, other_kind, other_id): stored nodes of kind Compound,
    Anatomy or Gene sharing an edge with a disease, either direction."""
    und = graph.undirected().where((F.col("kind") == DISEASE)
                                   & F.col("other_kind").isin([k for k, _ in _KIND_FIELDS]))
    if metaedges is not None:
        und = und.where(F.col("metaedge").isin(list(metaedges)))
    return with_ids(und, "id", disease_ids).select(F.col("id").alias("disease_id"), "other_kind", "other_id").distinct()


def graph_profiles(graph: Graph, metaedges=None, disease_ids=None) -> DataFrame:
    """One row per stored disease: (id, name, drugs, locations, genes), lists by
    neighbour kind. ``metaedges`` limits the edge types that count;
    ``disease_ids`` narrows to one id, a list or a table of ids before any list
    is built (an unknown id gives no row)."""
    names = graph.nodes.select(F.col("kind").alias("other_kind"), F.col("id").alias("other_id"),
                               F.col("name").alias("other_name"))
    neighbors = disease_neighbors(graph, metaedges, disease_ids).join(names, ["other_kind", "other_id"])
    lists = neighbors.groupBy("disease_id").agg(*[
        sorted_set_of(F.when(F.col("other_kind") == kind, F.col("other_name"))).alias(field)
        for kind, field in _KIND_FIELDS])
    return (with_ids(graph.diseases(), "id", disease_ids).join(lists.withColumnRenamed("disease_id", "id"), "id", "left")
            .select("id", "name", *[F.coalesce(F.col(f), empty_names()).alias(f)
                                    for f in ("drugs", "locations", "genes")]))


def core_profiles(graph: Graph) -> DataFrame:
    """Graph profiles as the default load sees them: only the five core types count."""
    return graph_profiles(graph, metaedges=CORE_TYPES)


def profile_records(profiles: DataFrame) -> DataFrame:
    """Packs each profile into one nested value, ``data``."""
    return profiles.select(F.struct("name", "id", "drugs", "locations", "genes").alias("data"))


def latest_names(raw_nodes: DataFrame) -> DataFrame:
    """(qualified_id, name): each raw qualified id with the name on its
    highest-row_no row (null if that row's name is null)."""
    return (raw_nodes.where(F.col("id").isNotNull())
            .groupBy(F.col("id").alias("qualified_id"))
            .agg(F.max_by("name", "row_no").alias("name")))


def disease_edge_roles(raw_edges: DataFrame) -> DataFrame:
    """Raw edges of the six role types as (id, role, other): the disease end with
    every 'Disease::' removed, the profile field, and the other end's text."""
    types = list(DISEASE_EDGE_ROLES)
    target_end = [t for t, (end, _) in DISEASE_EDGE_ROLES.items() if end == "target"]
    role = F.lit(None).cast("string")
    for t, (_, field) in DISEASE_EDGE_ROLES.items():
        role = F.when(F.col("metaedge") == t, F.lit(field)).otherwise(role)
    disease_end = F.when(F.col("metaedge").isin(target_end), F.col("target")).otherwise(F.col("source"))
    other_end = F.when(F.col("metaedge").isin(target_end), F.col("source")).otherwise(F.col("target"))
    return (raw_edges.where(F.col("metaedge").isin(types))
            .select(disease_end.alias("disease_end"), role.alias("role"), other_end.alias("other"))
            .where(F.col("disease_end").isNotNull())
            .select(F.replace(F.col("disease_end"), F.lit("Disease::"), F.lit("")).alias("id"), "role", "other"))


def typed_profiles(raw_nodes: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Every disease's typed profile from the raw rows, by edge role:
    (id, name, drugs, genes, locations). No file is rejected and endpoint kinds
    are not checked; an unresolved endpoint adds no name but its disease still
    gets a row. Diseases without role edges get no row."""
    names = latest_names(raw_nodes)
    roles = disease_edge_roles(raw_edges)
    other_names = names.withColumnsRenamed({"qualified_id": "other", "name": "other_name"})
    lists = (lookup_join(roles, other_names, ["other"], "left")
             .groupBy("id")
             .agg(*[sorted_set_of(F.when(F.col("role") == f, F.col("other_name"))).alias(f)
                    for f in PROFILE_FIELDS]))
    own = names.withColumnsRenamed({"qualified_id": "disease_key"})
    return (lists.withColumn("disease_key", F.concat(F.lit("Disease::"), F.col("id")))
            .join(own, "disease_key", "left")
            .select("id", "name", *PROFILE_FIELDS))


def dump_id(hash_key):
    """The id in a profile-store key 'disease:{id}' (only the leading prefix goes)."""
    return F.regexp_replace(hash_key, "^disease:", "")


def read_dump(dump: DataFrame, drop_empty: bool) -> DataFrame:
    """A flat profile dump as (id, name, drugs, genes, locations) with list
    strings split on ','. ``drop_empty`` drops empty pieces and makes each list a
    sorted set; otherwise pieces stay in stored order, repeats kept."""
    lists = [split_names(F.col(f), ",", drop_empty) for f in PROFILE_FIELDS]
    if drop_empty:
        lists = [name_set(c) for c in lists]
    return dump.select(dump_id(F.col("hash_key")).alias("id"), "name",
                       *[c.alias(f) for c, f in zip(lists, PROFILE_FIELDS)])


def flatten_profiles(profiles: DataFrame, sep: str = ",") -> DataFrame:
    """Profiles with each list exported as one delimited string ('' if empty)."""
    return profiles.select("id", "name", *[join_names(F.col(f), sep).alias(f) for f in PROFILE_FIELDS])


def lookup_profiles(requested_ids: DataFrame, dump: DataFrame) -> DataFrame:
    """Stored profiles for a table of ids (column ``id``): lists split on ',' in
    stored order; an id with no stored hash echoes with a null name and empty lists."""
    stored = (dump.select(F.col("hash_key"), "name", *PROFILE_FIELDS))
    found = requested_ids.select("id").distinct().withColumn("hash_key", F.concat(F.lit("disease:"), F.col("id")))
    return (found.join(stored, "hash_key", "left")
            .select("id", "name", *[split_names(F.col(f), ",").alias(f) for f in PROFILE_FIELDS]))


def requested_profile_ids(requests: DataFrame) -> DataFrame:
    """Cleaned ids of profile requests, non-blank, one row each."""
    return (requests.where(F.col("action") == "profile")
            .select(clean_ref(F.col("disease_ref")).alias("id"))
            .where(F.col("id").isNotNull())
            .distinct())


def field_differences(left: DataFrame, right: DataFrame, left_label: str, right_label: str,
                      fields=("name", "drugs", "locations", "genes"), status: bool = False) -> DataFrame:
    """Per id in either table and per field whose value differs as a set of
    names (a name is a one-element set, null the empty set): the sorted names
    only on the left and only on the right. A missing id counts as a null name
    and empty lists. With ``status``, adds 'new_id' (right only), 'dropped_id'
    (left only) or 'changed'."""
    def sets(df, side):
        cols = [F.col("id")]
        for f in fields:
            c = single_name_set(F.col(f)) if f == "name" else name_set(F.col(f))
            cols.append(c.alias(f"{side}_{f}"))
        return df.select(*cols, F.lit(True).alias(f"{side}_present"))

    joined = sets(left, "l").join(sets(right, "r"), "id", "full")
    diffs = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 F.sort_array(F.array_except(F.coalesce(F.col(f"l_{f}"), empty_names()),
                                             F.coalesce(F.col(f"r_{f}"), empty_names()))).alias(left_label),
                 F.sort_array(F.array_except(F.coalesce(F.col(f"r_{f}"), empty_names()),
                                             F.coalesce(F.col(f"l_{f}"), empty_names()))).alias(right_label))
        for f in fields])
    out = (joined.select("id", "l_present", "r_present", F.explode(diffs).alias("d"))
           .select("id", "l_present", "r_present", "d.*")
           .where((F.size(left_label) > 0) | (F.size(right_label) > 0)))
    cols = ["id", "field", left_label, right_label]
    if status:
        out = out.withColumn("status", F.when(F.col("l_present").isNull(), F.lit("new_id"))
                             .when(F.col("r_present").isNull(), F.lit("dropped_id"))
                             .otherwise(F.lit("changed")))
        cols = ["id", "field", "status", left_label, right_label]
    return out.select(*cols)
