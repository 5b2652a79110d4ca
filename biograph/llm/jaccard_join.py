"""Link documents whose word shingles overlap strongly, by a size-aware exact join.

A document's set holds its runs of five words. Two sets with Jaccard similarity of at least 0.8 share
some of their rarest shingles, so those lead from one to the other:

* small sets are light: each lists all pairs of its rarest shingles, and sets meet that share a pair,
  which is rarely a chance meeting;
* large sets would list too many pairs: they are entered in the inverted lists of single shingles,
  and the lists are scanned;
* the boundary is the size at which the pairs of a set outnumber the entries that its lists hold on
  average. Sets just below it are entered in both ways, so no link across it is lost.

How many documents hold a shingle is counted exactly, in slices of the hash range that take equal
parts of every document. A document with too few shared shingles drops out there, with all its text.
What meets forms groups; inside a group, each set is compared only with those not yet connected to
it, so a group of many copies costs about one comparison a copy, and is never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.components import link_components
from biograph.llm.words import cut_words, hash_runs, hash_words, mix, release_memory, slices
from biograph.session import keep

#: Words in a shingle, and the similarity of linked documents in percent.
SHINGLE_WORDS, PERCENT = 5, 80

#: Documents for each slice of the hash range, and the fewest slices.
SLICE_DOCUMENTS, FEWEST_SLICES = 4096, 64

#: Sets of one group that a task holds from either side.
GROUP_BLOCK = 2048


def _shingles(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, some texts at a time. A text of fewer words
    is one shingle."""
    for start, end in slices(column):
        words = cut_words(column.slice(start, end - start), lower=True)
        hashed = hash_words(words)
        runs = hash_runs(hashed, SHINGLE_WORDS)
        sets = []
        for low, high in zip(words.first, words.first[1:]):
            if high - low >= SHINGLE_WORDS:
                sets.append(np.unique(runs[low : high - SHINGLE_WORDS + 1]))
            else:  # the length keeps a short text apart from a run of five words
                sets.append(hash_runs(hashed[low:high], high - low) + np.uint64(high - low) if high > low else hashed[:0])
        yield sets


def _set_hash(shingles: np.ndarray) -> int:
    """A number that is equal for equal sets."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def _describe(column: pa.Array) -> pa.Array:
    """Size and hash of each text's set."""
    sets = [(len(s), _set_hash(s)) for part in _shingles(column) for s in part]
    sizes, hashes = zip(*sets) if sets else ((), ())
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64())], ["n", "hash"])


def _needed(sizes: np.ndarray) -> np.ndarray:
    """Fewest shingles that a set shares with any set it links with."""
    return -(-sizes * PERCENT // 100)


def _shared_shingles(texts: DataFrame, count: int) -> DataFrame:
    """Shingles held by several documents. Documents go in chunks; a row has one chunk's shingles in
    one slice, `docs` (numbers in the chunk), `shingles` and `holders` side by side, and one row of
    each chunk its documents' `sizes` and `hashes`."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for sets in _shingles(batch["text"]):
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                docs, flat = np.repeat(np.arange(len(sets), dtype=np.int32), sizes), np.concatenate(sets)
                part = (flat >> np.uint64(32)) % np.uint64(count)
                order = np.argsort(part.astype(np.int32), kind="stable")
                cuts = np.searchsorted(part[order], np.arange(count + 1, dtype=np.uint64))
                docs, flat = docs[order], flat[order].astype(np.uint32)
                home = (chunk + (chunk >> 32)) % count
                hashes = np.array([_set_hash(s) for s in sets], dtype=np.int64)
                rows = range(count)
                yield pa.record_batch({
                    "chunk": pa.array([chunk] * count, pa.int64()), "slice": pa.array(rows, pa.int32()),
                    "docs": pa.array([docs[cuts[i] : cuts[i + 1]].tobytes() for i in rows], pa.binary()),
                    "shingles": pa.array([flat[cuts[i] : cuts[i + 1]].tobytes() for i in rows], pa.binary()),
                    "sizes": pa.array([sizes.tobytes() if i == home else None for i in rows], pa.binary()),
                    "hashes": pa.array([hashes.tobytes() if i == home else None for i in rows], pa.binary())})
                chunk += 1

    def count_holders(table: pa.Table) -> pa.Table:
        docs, flat = _joined(table["docs"], np.int32), _joined(table["shingles"], np.uint32)
        _, places, holders = np.unique(flat, return_inverse=True, return_counts=True)
        holders = np.minimum(holders[places], 1 << 30).astype(np.int32)
        cuts = np.cumsum([0] + [len(value) // 4 for value in table["docs"].to_pylist()])
        kept = [np.flatnonzero(holders[low:high] > 1) + low for low, high in zip(cuts, cuts[1:])]
        counted = pa.table({
            "chunk": table["chunk"], "slice": table["slice"],
            **{name: pa.array([values[at].tobytes() for at in kept], pa.binary())
               for name, values in (("docs", docs), ("shingles", flat), ("holders", holders))},
            "sizes": table["sizes"], "hashes": table["hashes"],
            "entries": pa.array([len(at) for at in kept], pa.int64()),
            "lists": pa.array([float((1 / holders[at]).sum()) for at in kept], pa.float64())})
        del docs, flat, holders, places, kept
        release_memory()
        return counted

    fields = "chunk bigint, slice int, docs binary, shingles binary, {}sizes binary, hashes binary"
    return texts.mapInArrow(deal, fields.format("")).groupBy("slice").applyInArrow(
        count_holders, fields.format("holders binary, ") + ", entries bigint, lists double")


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(value for value in column.to_pylist() if value), dtype=kind)


def _leads(shared: DataFrame, boundary: int) -> DataFrame:
    """Sets that may have a link: hash, n, shared `shingles`, and the `leads` under which they meet others."""

    def lead(table: pa.Table) -> pa.Table:
        sizes, hashes = _joined(table["sizes"], np.int64), _joined(table["hashes"], np.int64)
        docs, holders = _joined(table["docs"], np.int32), _joined(table["holders"], np.int32)
        parts = np.repeat(np.array(table["slice"].to_pylist(), dtype=np.int64), table["entries"].to_numpy())
        shingles = parts << 32 | _joined(table["shingles"], np.uint32).astype(np.int64)
        order = np.lexsort((shingles, holders, docs))  # rarest first in each document
        docs, shingles = docs[order], shingles[order]
        cuts = np.searchsorted(docs, np.arange(len(sizes) + 1))
        rows = []
        # Shingles that no other document holds come first in the order, and lead nowhere.
        rare = sizes - _needed(sizes) + 1 - (sizes - np.diff(cuts))
        for doc in np.flatnonzero((rare > 0) & (sizes >= 4)):  # smaller sets only link with equal ones
            own, n, leads = shingles[cuts[doc] : cuts[doc + 1]], int(sizes[doc]), []
            if n <= boundary:
                leads += [hash((1, *sorted(pair))) for pair in combinations(own[: rare[doc] + 1].tolist(), 2)]
            if n >= boundary * PERCENT // 100:
                leads += own[: rare[doc]].tolist()
            rows.append((int(hashes[doc]), n, leads, own.tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        del rows, docs, holders, parts, shingles, order
        release_memory()
        kinds = {"hash": pa.int64(), "n": pa.int64(), "leads": pa.list_(pa.int64()), "shingles": pa.binary()}
        return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)})

    return shared.groupBy("chunk").applyInArrow(lead, "hash bigint, n bigint, leads array<bigint>, shingles binary")


def _links(table: pa.Table) -> pa.Table:
    """Links that connect all linked sets of a block: each set is compared with those not reached yet."""
    hashes, sizes = table["hash"].to_numpy(), table["n"].to_numpy()
    _, flat = np.unique(_joined(table["shingles"], np.int64), return_inverse=True)
    lengths = np.array([len(value) // 8 for value in table["shingles"].to_pylist()])
    sets = np.split(flat, np.cumsum(lengths)[:-1])
    held, found = np.zeros(len(flat) + 1, dtype=bool), []
    left = np.argsort(-sizes, kind="stable")
    reached: list[int] = []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
            stale = True
        at = reached.pop()
        if not len(left):
            break
        if stale:
            others = np.concatenate([sets[i] for i in left])
            starts = np.concatenate([[0], np.cumsum(lengths[left])[:-1]])
        held[sets[at]] = True
        common = np.add.reduceat(held[others], starts, dtype=np.int64)
        held[sets[at]] = False
        linked = 100 * common >= PERCENT * (sizes[at] + sizes[left] - common)
        stale = bool(linked.any())
        for other in left[linked].tolist():
            found.append((int(hashes[at]), int(hashes[other])))
            reached.append(other)
        left = left[~linked]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def link_documents(documents: DataFrame, text: str, group: str = "group") -> DataFrame:
    """Add `n_shingles` (size of the document's set) and a column named by `group` to documents.

    Documents link when their sets have a Jaccard similarity of at least 0.8; the group is a number
    that all documents reachable over links share. A null or empty text, or one of spaces only, has an
    empty set and no links, whatever its group; a text of one to four words is one shingle. Repeated
    rows link with each other. Input columns named like an added one are replaced.
    """
    own = [name for name in documents.columns if name not in ("n_shingles", group)]
    describe = F.arrow_udf(_describe, "struct<n: bigint, hash: bigint>")
    described = documents.select(*own, describe(text).alias("_set"))
    count = max(FEWEST_SLICES, -(-documents.count() // SLICE_DOCUMENTS))
    shared = keep(_shared_shingles(documents.select(F.col(text).alias("text")).where("text is not null"), count), "shingles")
    entries, lists = shared.agg(F.sum("entries"), F.sum("lists")).first()
    # A set of n has about n / 5 rare shingles: as many inverted lists to scan, or (n / 5)^2 / 2 pairs to list.
    boundary = int(10 * entries / lists) if entries else 0

    sets = keep(_leads(shared, boundary), "shingle-sets")
    entered = sets.select("hash", F.explode("leads").alias("lead"))
    first = entered.groupBy("lead").agg(F.min("hash").alias("first"), F.max("hash").alias("last")).where("first < last")
    meetings = entered.join(first, "lead").where("hash > first").select(F.col("hash").alias("a"), F.col("first").alias("b"))
    groups = keep(link_components(meetings), "groups")

    members = sets.groupBy("hash").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles")).join(
        groups.withColumnRenamed("node", "hash"), "hash")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("hash"), F.col("blocks")).cast("int")
    cells = (members.join(blocks, "component").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    linked = link_components(cells.applyInArrow(_links, "a bigint, b bigint"))

    return described.join(linked, F.col("_set.hash") == F.col("node"), "left").select(
        *own, F.col("_set.n").alias("n_shingles"), F.coalesce("component", "_set.hash").alias(group))


def similar_documents(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Add `n_shingles` and `component_id` to documents: the smallest key of the documents that
    `link_documents` puts in the same group, the document's own included. Input columns named like an
    added one are replaced.
    """
    own = [name for name in documents.columns if name not in ("n_shingles", "component_id")]
    placed = link_documents(documents.select(*own), text, "_component")
    least = placed.where("n_shingles > 0").groupBy("_component").agg(F.min(key).alias("_least"))
    joined = placed.join(least, (F.col("n_shingles") > 0) & (placed["_component"] == least["_component"]), "left")
    return joined.select(*own, "n_shingles", F.coalesce("_least", key).alias("component_id"))
