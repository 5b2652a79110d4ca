"""Shared fixtures: one local Spark session, the test-data folders, and helpers
to compare results order-insensitively."""

from __future__ import annotations

import datetime
import os

import duckdb
import pyarrow.parquet as pq
import pytest

from biograph.schema import RAW_EDGES, RAW_NODES, RAW_SCHEMAS
from biograph.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
RAW_TABLES = ("kg_nodes", "kg_edges", "metaedge_vocab", "load_batches", "lookup_requests", "profile_dump")


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="biograph-tests")
    yield session
    session.stop()


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> None:
    """Writes raw tables as single Parquet files, empty where ``rows`` lacks them."""
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(spark.createDataFrame(rows.get(name, []), schema).toArrow(), f"{folder}/{name}.parquet")


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _plain(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _plain(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalized(rows) -> list:
    """Rows as plain tuples, sorted, for order-insensitive comparison."""
    return sorted((tuple(_plain(x) for x in r) for r in rows), key=repr)


def raw_frames(spark, nodes, edges):
    """Raw node and edge DataFrames from (batch_no, id, name, kind) and
    (batch_no, source, metaedge, target) tuples; row numbers follow list order."""
    n = [(i, b, idv, name, kind) for i, (b, idv, name, kind) in enumerate(nodes)]
    e = [(i, b, s, m, t) for i, (b, s, m, t) in enumerate(edges)]
    return spark.createDataFrame(n, RAW_NODES), spark.createDataFrame(e, RAW_EDGES)
