"""Exact top-k search by inner product with one threshold for all score lists.

A vector's dimensions are cut into slices, and each slice has a score list: every vector's inner
product with the query on those dimensions alone. Three phases find the vectors with the highest sums:

1. gather the head of each list and add up what is found; the k-th best sum is a safe cutoff;
2. send the cutoff to every list. A sum can only reach it if one of its parts reaches an equal
   share of it, so entries at or above that share are enough;
3. add up the missing parts of those entries exactly and keep the best.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.llm.vector_blocks import best, first_k, search_blocks
from biograph.session import keep

#: Score lists that the dimensions are cut into.
LISTS = 2

#: Queries whose score lists a task holds at once.
AT_ONCE = 128

#: The cutoff of a query with fewer than k candidates.
NO_CUTOFF = -(1 << 62)


def _score_lists(asked: np.ndarray, held: np.ndarray) -> list[np.ndarray]:
    """Each slice's scores, as whole numbers: a row for each query, a column for each vector."""
    largest = max(float(np.abs(asked).max(initial=0)) * float(np.abs(held).max(initial=0)), 1.0) * held.shape[1]
    kind = np.float64 if largest < 1 << 53 else np.int64  # floating point is exact below 2^53, and faster
    cuts = np.array_split(np.arange(held.shape[1]), LISTS)
    return [(asked[:, cut].astype(kind) @ held[:, cut].astype(kind).T).astype(np.int64) for cut in cuts]


def top_scores(queries: DataFrame, vectors: DataFrame, key: str, vector: str, k: int) -> DataFrame:
    """The k highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Components are whole numbers whose products sum below 2^63. Ties go to the smaller id. Rows with
    a query's own id are no candidates for it. Rows that repeat id and vector count once. Vectors that
    are null, empty or hold a null take no part. Fewer than k candidates give fewer rows.
    """
    usable = F.expr(f"`{vector}` is not null and size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null)")
    asked, held = (side.where(usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
                   .where("id is not null").dropDuplicates() for side in (queries, vectors))

    def heads(query_ids, some, ids, others, _extra):
        found = []
        for start in range(0, len(some), AT_ONCE):
            lists = _score_lists(some[start : start + AT_ONCE], others)
            sums = sum(lists)
            most = min(k + 1, len(ids)) - 1
            seen = [np.argpartition(-scores, most, axis=1)[:, : most + 1] for scores in lists]
            for i, heads_of in enumerate(np.concatenate(seen, axis=1), start):
                near = np.unique(heads_of)
                near = near[ids[near] != query_ids[i]]
                top = near[first_k(ids[near], -sums[i - start, near], k)]
                found.append((i, ids[top], sums[i - start, top]))
        return found

    def above(query_ids, some, ids, others, cutoffs):
        found = []
        for start in range(0, len(some), AT_ONCE):
            lists = _score_lists(some[start : start + AT_ONCE], others)
            shares = -(-cutoffs[start : start + AT_ONCE] // LISTS)[:, None]
            enough = np.logical_or.reduce([scores >= shares for scores in lists])
            for i, row in enumerate(enough, start):
                near = np.flatnonzero(row & (ids != query_ids[i]))
                sums = sum(scores[i - start, near] for scores in lists)
                top = first_k(ids[near], -sums, k)
                found.append((i, ids[near][top], sums[top]))
        return found

    in_order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    gathered = search_blocks(asked, held, heads, "bigint").withColumn("rank", F.row_number().over(in_order))
    cutoffs = keep(gathered.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("extra")), "cutoffs")
    told = asked.join(cutoffs, "id", "left").fillna(NO_CUTOFF, ["extra"])
    return best(search_blocks(told, held, above, "bigint"), k, descending=True)
