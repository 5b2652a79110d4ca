"""Schemas of the raw inputs and stored tables, and the edge-type vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw node rows, one per line of a node file.
RAW_NODES = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("batch_no", T.LongType(), False),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
])

# Raw edge rows, one per line of an edge file.
RAW_EDGES = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("batch_no", T.LongType(), False),
    T.StructField("source", T.StringType()),
    T.StructField("metaedge", T.StringType()),
    T.StructField("target", T.StringType()),
])

METAEDGE_VOCAB = T.StructType([
    T.StructField("metaedge", T.StringType(), False),
    T.StructField("source_kind", T.StringType(), False),
    T.StructField("target_kind", T.StringType(), False),
    T.StructField("relation", T.StringType(), False),
    T.StructField("core", T.BooleanType(), False),
    T.StructField("profile_role", T.StringType()),
])

LOAD_BATCHES = T.StructType([
    T.StructField("batch_no", T.LongType(), False),
    T.StructField("file_kind", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("loader_host", T.StringType(), False),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("channel", T.StringType(), False),
    T.StructField("action", T.StringType(), False),
    T.StructField("disease_ref", T.StringType()),
])

PROFILE_DUMP = T.StructType([
    T.StructField("hash_key", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("drugs", T.StringType()),
    T.StructField("genes", T.StringType()),
    T.StructField("locations", T.StringType()),
])

RAW_SCHEMAS = {
    "kg_nodes": RAW_NODES,
    "kg_edges": RAW_EDGES,
    "metaedge_vocab": METAEDGE_VOCAB,
    "load_batches": LOAD_BATCHES,
    "lookup_requests": LOOKUP_REQUESTS,
    "profile_dump": PROFILE_DUMP,
}

# Stored graph: a node is keyed by (kind, id); an edge by all five columns.
NODES = T.StructType([
    T.StructField("kind", T.StringType(), False),
    T.StructField("id", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
])

EDGES = T.StructType([
    T.StructField("src_kind", T.StringType(), False),
    T.StructField("src_id", T.StringType(), False),
    T.StructField("metaedge", T.StringType(), False),
    T.StructField("dst_kind", T.StringType(), False),
    T.StructField("dst_id", T.StringType(), False),
])

NAMES = T.ArrayType(T.StringType(), False)

# A typed disease profile, as the profile store holds it.
PROFILES = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("drugs", NAMES, False),
    T.StructField("genes", NAMES, False),
    T.StructField("locations", NAMES, False),
])

NODE_COLUMNS = [f.name for f in NODES.fields]
EDGE_COLUMNS = [f.name for f in EDGES.fields]
PROFILE_COLUMNS = [f.name for f in PROFILES.fields]

# Node kinds the queries know about.
DISEASE, COMPOUND, GENE, ANATOMY = "Disease", "Compound", "Gene", "Anatomy"

# The five edge types the default load keeps: up/down-regulation by compounds
# and diseases, and "compound treats disease".
CORE_TYPES = ("CuG", "CdG", "CtD", "DuG", "DdG")

# Edge type -> (end of the edge that is the disease, profile field it fills),
# for the typed profile store.
DISEASE_EDGE_ROLES = {
    "CtD": ("target", "drugs"),
    "CpD": ("target", "drugs"),
    "DaG": ("source", "genes"),
    "DlA": ("source", "locations"),
    "DuG": ("source", "genes"),
    "DdG": ("source", "genes"),
}

# Up- and down-regulating edge types per source kind, as (up, down) pairs.
REGULATION_PAIRS = {
    DISEASE: ("DuG", "DdG"),
    COMPOUND: ("CuG", "CdG"),
    ANATOMY: ("AuG", "AdG"),
}
