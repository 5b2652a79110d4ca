"""Pairs of items whose sets of elements are alike, found in blocks.

Common elements are in very many sets, so a row for each two sets that share one would be far more than
the sets themselves. Items are dealt out to parts instead, and each two parts form a cell. A cell reads the
sets of its parts, counts the elements that each two of them share, some sets at a time, and returns only
the pairs that are alike enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.session import checkpointed

#: Elements of the sets in one part, and the fewest parts that items are dealt out to.
PART_ELEMENTS, FEWEST_PARTS = 2_000_000, 8

#: Pairs of sets whose shared elements are counted at a time, and the shared elements, unless one set has more.
PAIRS, SHARED = 1_000_000, 2_000_000


def _alike(table: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """The similar pairs between the first and the second part of a cell, or within its only part."""
    items, side = table["item"].combine_chunks(), table["side"].to_numpy()
    sizes = pc.list_value_length(table["elements"]).to_numpy().astype(np.int64)
    codes = np.unique(table["elements"].combine_chunks().flatten().to_numpy(), return_inverse=True)[1]
    owners = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    within = side[0] == 0
    lefts, rights = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    place = np.full(len(sizes), -1)
    place[rights] = np.arange(len(rights))

    # The sets of the second part that hold an element lie next to each other.
    held = np.flatnonzero(place[owners] >= 0)
    held = held[np.argsort(codes[held], kind="stable")]
    holders = place[owners[held]]
    counts = np.bincount(codes[held], minlength=codes.max(initial=-1) + 1)
    firsts = np.cumsum(counts) - counts
    shared_until = np.append(0, np.cumsum(counts[codes]))
    shared_by = np.cumsum(shared_until[ends[lefts]] - shared_until[ends[lefts] - sizes[lefts]])

    start, most = 0, max(1, PAIRS // max(1, len(rights)))
    while start < len(lefts):
        done = shared_by[start - 1] if start else 0
        end = max(start + 1, min(start + most, np.searchsorted(shared_by, done + SHARED, "right")))
        own = lefts[start:end]
        taken = np.repeat(ends[own] - np.cumsum(sizes[own]), sizes[own]) + np.arange(sizes[own].sum())
        lengths = counts[codes[taken]]
        rows = np.repeat(firsts[codes[taken]] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        base = np.repeat(np.arange(len(own)), sizes[own]) * len(rights)
        shared = np.bincount(np.repeat(base, lengths) + holders[rows])
        pairs = np.flatnonzero(shared)
        shared = shared[pairs]
        one, other = own[pairs // len(rights)], rights[pairs % len(rights)]
        jaccard = shared / (sizes[one] + sizes[other] - shared)
        kept = (jaccard >= threshold) & ((one < other) | (not within))
        start = end
        if kept.any():
            yield pa.record_batch({"one": items.take(pa.array(one[kept])), "other": items.take(pa.array(other[kept])),
                                   "shared": shared[kept], "jaccard": jaccard[kept]})


def jaccard_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """(item_a, item_b, shared, jaccard) for item pairs, item_a < item_b, whose
    element sets have Jaccard similarity at least ``threshold``.

    ``members`` holds distinct (item, element) rows. A set is copied once for each part, of which there
    are as many as the sets' sizes need, and no row is made for pairs below the threshold."""
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    numbers = checkpointed(members.select("element").distinct().withColumn("number", F.monotonically_increasing_id()))
    sets = checkpointed(members.join(numbers, "element").groupBy("item").agg(F.collect_list("number").alias("elements")))
    elements = sets.agg(F.sum(F.size("elements"))).first()[0] or 0
    parts = max(FEWEST_PARTS, -(-elements // PART_ELEMENTS))
    part, other = F.pmod(F.xxhash64("item"), F.lit(parts)), F.col("other")
    copies = (sets.withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
              .select("item", "elements", F.signum(F.col("part") - other).cast("int").alias("side"),
                      (F.least("part", "other") * parts + F.greatest("part", "other")).alias("cell")))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _alike(pa.Table.from_batches(batches), threshold)

    found = copies.groupBy("cell").applyInArrow(alike, "one string, other string, shared long, jaccard double")
    return found.select(F.least("one", "other").alias("item_a"), F.greatest("one", "other").alias("item_b"),
                        "shared", "jaccard")
