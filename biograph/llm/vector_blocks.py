"""Search a set of query vectors against all vectors, a block of each at a time.

Both sides are dealt into blocks of bounded size by a hash of the id, and every pair of blocks
meets in one task. No task holds more than two blocks, and many equal vectors spread over all blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of a block of searched vectors.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192

FOUND_FIELDS = {"bigint": pa.int64(), "double": pa.float64()}

#: Given ids and vectors of queries and candidates, and the queries' extra column or None: for each
#: query in turn, its number in the block, and the ids and scores of what it found.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray | None], list[tuple[int, np.ndarray, np.ndarray]]]


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks()
    values = values.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(table), -1)


def search_blocks(queries: DataFrame, vectors: DataFrame, search: Search, score: str) -> DataFrame:
    """Run a search on every pair of blocks: rows query_id, vec_id, score.

    Both inputs have `id` and `vector`, vectors of numbers without nulls; queries may have a third
    column, `extra`. Only vectors of the same length meet.

    :param score: SQL type of the score.
    """
    deal = lambda frame, block: max(1, -(-frame.count() // block))
    query_blocks, vector_blocks = deal(queries, QUERY_BLOCK), deal(vectors, VECTOR_BLOCK)
    spread = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.select("*", F.size("vector").alias("size"), spread(query_blocks).alias("q"), every(vector_blocks).alias("v"))
    right = vectors.select("*", F.size("vector").alias("size"), spread(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", FOUND_FIELDS[score])])

    def meet(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return schema.empty_table()
        ids, extra = asked["id"].to_numpy(), asked["extra"].to_numpy() if "extra" in asked.column_names else None
        found = search(ids, _matrix(asked), held["id"].to_numpy(), _matrix(held), extra)
        if not found:
            return schema.empty_table()
        owners = np.repeat(ids[[at for at, _, _ in found]], [len(hits) for _, hits, _ in found])
        return pa.table([owners, np.concatenate([hits for _, hits, _ in found]),
                         np.concatenate([scores for _, _, scores in found])], schema=schema)

    return left.groupBy("size", "q", "v").cogroup(right.groupBy("size", "q", "v")).applyInArrow(
        meet, f"query_id bigint, vec_id bigint, score {score}")


def best(found: DataFrame, k: int, descending: bool) -> DataFrame:
    """The k best of each query's finds, with `rank` from 1; ties go to the smaller id."""
    order = F.col("score").desc() if descending else F.col("score").asc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def first_k(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k smallest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
        return near[np.lexsort((ids[near], scores[near]))[:k]]
    return np.lexsort((ids, scores))[:k]
