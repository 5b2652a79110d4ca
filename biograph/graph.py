"""The stored graph: an immutable pair of DataFrames.

``nodes(kind, id, name)`` is keyed by (kind, id): ids are unique per kind only.
``edges(src_kind, src_id, metaedge, dst_kind, dst_id)`` is keyed by all five
columns; direction matters and self-loops are kept. Operators take a Graph and
return lazy DataFrames; callers compose them with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.schema import DISEASE


@dataclass(frozen=True)
class Graph:
    nodes: DataFrame
    edges: DataFrame

    def edges_of(self, metaedges: Iterable[str], src_kind: str | None = None,
                 dst_kind: str | None = None) -> DataFrame:
        """Stored edges of the given types, optionally with the endpoint kinds
        the types name. The filters reach the scan (and prune partitions of a
        stored graph partitioned by metaedge)."""
        cond = F.col("metaedge").isin(list(metaedges))
        if src_kind is not None:
            cond = cond & (F.col("src_kind") == src_kind)
        if dst_kind is not None:
            cond = cond & (F.col("dst_kind") == dst_kind)
        return self.edges.where(cond)

    def nodes_of(self, kind: str) -> DataFrame:
        return self.nodes.where(F.col("kind") == kind)

    def diseases(self) -> DataFrame:
        """Every stored Disease node as (id, name), isolated ones included."""
        return self.nodes_of(DISEASE).select("id", "name")

    def undirected(self) -> DataFrame:
        """Each stored edge seen from both ends:
        (kind, id, metaedge, other_kind, other_id). A self-loop appears twice."""
        out = self.edges.select(
            F.col("src_kind").alias("kind"), F.col("src_id").alias("id"), "metaedge",
            F.col("dst_kind").alias("other_kind"), F.col("dst_id").alias("other_id"))
        back = self.edges.select(
            F.col("dst_kind").alias("kind"), F.col("dst_id").alias("id"), "metaedge",
            F.col("src_kind").alias("other_kind"), F.col("src_id").alias("other_id"))
        return out.unionByName(back)


def with_ids(df: DataFrame, column: str, ids) -> DataFrame:
    """Rows whose ``column`` is among ``ids``: None for all rows, one id, a short
    list, or a DataFrame with a column ``id`` of any length."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col("id").alias(column)), column, "left_semi")
    return df if ids is None else df.where(id_filter(column, ids))


def id_filter(column: str, ids) -> Column | None:
    """A filter for a single id or a short literal list (pushed to the scan)."""
    if ids is None:
        return None
    if isinstance(ids, str):
        return F.col(column) == ids
    return F.col(column).isin(list(ids))
