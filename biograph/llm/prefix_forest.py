"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long hash string, one bit for each random hyperplane, and keeps the
strings in a sorted array, where vectors that share a prefix are neighbours. A query descends to
its longest matching prefix in every tree. Then all trees ascend together, one bit at a time, and
so take in more neighbours, until the query has enough candidates; their true distances decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.vector_blocks import best, first_k, search_blocks

#: Sorted arrays in the forest, and bits of a hash string.
TREES, BITS = 64, 32

#: Trees ascend until a query has this many candidates for each vector in the block, repeats counted.
ENOUGH = 1.0

#: They also ascend until it has this many different candidates for each neighbour that it asks for. In
#: a small block, the query's own vector and a few copies, found again in every tree, look like enough.
DIFFERENT = 10


def _hashes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Hash strings as numbers, first bit highest: one row for each tree."""
    bits = (vectors @ planes).reshape(len(vectors), TREES, BITS) > 0
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def nearest_vectors(queries: DataFrame, vectors: DataFrame, key: str, vector: str, k: int, seed: int = 1,
                    enough: float = ENOUGH) -> DataFrame:
    """The k nearest vectors found for each query, by Euclidean distance: query_id, rank, vec_id, score.

    Rows with a query's own id are no candidates for it. Rows that repeat id and vector count once.
    Vectors that are null, empty, all zero, or hold a null or a non-finite component take no part.
    Fewer than k candidates give fewer rows.

    :param enough: candidates to look at for each indexed vector; more finds more of the true neighbours.
    """
    usable = F.expr(f"`{vector}` is not null and forall(`{vector}`, x -> x is not null and abs(x) < double('infinity'))"
                    f" and exists(`{vector}`, x -> x != 0)")
    sides = [side.where(usable).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
             .where("id is not null").dropDuplicates() for side in (queries, vectors)]

    def search(query_ids, asked, ids, held, _extra):
        middle = held.mean(axis=0)
        planes = np.random.default_rng(seed).standard_normal((held.shape[1], TREES * BITS))
        trees, wanted = _hashes(held - middle, planes), _hashes(asked - middle, planes)
        order = np.argsort(trees, axis=1, kind="stable")
        trees = np.take_along_axis(trees, order, axis=1)
        open_ = np.ones(len(asked), dtype=bool)
        need = max(k, enough * len(held))
        found = []
        for free in range(BITS + 1):  # bits that may differ: none at the longest prefix, all at the root
            at = np.flatnonzero(open_)
            if not len(at):
                break
            low, high = np.zeros((2, TREES, len(at)), dtype=np.int64)
            for tree in range(TREES):
                prefix = wanted[tree, at] >> free
                low[tree] = np.searchsorted(trees[tree], prefix << free)
                high[tree] = np.searchsorted(trees[tree], (prefix + 1) << free)
            for place in np.flatnonzero(((high - low).sum(axis=0) >= need) | (free == BITS)):
                i = at[place]
                near = np.zeros(len(held), dtype=bool)
                for tree in range(TREES):
                    near[order[tree, low[tree, place] : high[tree, place]]] = True
                near = np.flatnonzero(near & (ids != query_ids[i]))
                if len(near) < DIFFERENT * k and free < BITS:
                    continue
                open_[i] = False
                distances = np.sqrt(((held[near] - asked[i]) ** 2).sum(axis=1))
                nearest = first_k(ids[near], distances, k)
                found.append((i, ids[near][nearest], distances[nearest]))
        return found

    return best(search_blocks(*sides, search, "double"), k, descending=False)
