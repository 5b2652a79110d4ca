"""Ranked full-text search for many queries at once over all documents, by pipelined term partitioning.

The terms that queries ask for are dealt among owners by how many documents hold them, the rarest terms
to the first owner. Queries travel in bundles, one for each block of documents, and carry the scores that
the block's documents have so far. A bundle visits one owner after the other; each adds the contributions
of its terms as integers. Common terms come last, so that few documents have a score while bundles travel.
After the last owner, each block's best documents meet in the final selection.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.llm.words import slices, text_bytes
from biograph.session import keep

#: A term: digits, ASCII letters and all characters outside ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: The shares of all documents up to which a term belongs to the first owners; the last one owns the rest.
OWNED_SHARES = (0.01, 0.1)

#: Most documents in a block, and queries in a bundle.
BLOCK_DOCUMENTS, BUNDLE_QUERIES = 4096, 256

#: Size of the filter of asked terms that each task gets, in bits. Terms that pass by chance are left out by the join.
FILTER_BITS = 1 << 18

_INSIDE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_LOWER = np.array([byte + 32 * (65 <= byte <= 90) for byte in range(256)], np.uint8)


def cut_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of all texts, each term's number among them, and how many terms each text has."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _INSIDE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    bounds = np.concatenate([[0], np.cumsum(end - start)])
    letters = _LOWER[data[inside[1:-1]]]
    held = [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
    terms = pa.Array.from_buffers(pa.large_string(), len(start), held).dictionary_encode()
    return terms.dictionary, terms.indices.to_numpy(), np.diff(np.searchsorted(start, offsets))


def _index(documents: DataFrame, key: str, text: str, asked: bytes) -> DataFrame:
    """Blocks of documents: a row with the keys and lengths of each block's documents, and a row for each
    asked term with the places of the documents that hold it and how often they do."""
    kind = documents.schema[key].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        wanted = np.unpackbits(np.frombuffer(asked, np.uint8)).view(bool)
        for batch in batches:
            for first, last in slices(batch[1]):
                for start in range(first, last, BLOCK_DOCUMENTS):
                    size = min(BLOCK_DOCUMENTS, last - start)
                    terms, codes, lengths = cut_terms(batch[1].slice(start, size))
                    hit = np.array([wanted[crc32(term) % FILTER_BITS] for term in terms.cast(pa.large_binary()).to_pylist()], dtype=bool)
                    place = np.repeat(np.arange(size), lengths)
                    chosen = hit[codes]
                    held, times = np.unique(codes[chosen] * size + place[chosen], return_counts=True)
                    code, place = np.divmod(held, size)
                    begins = np.flatnonzero(np.append(True, code[1:] != code[:-1])[: len(code)])
                    bounds = pa.array(np.append(begins, len(code)), pa.int32())
                    lists = [pa.ListArray.from_arrays(bounds, pa.array(values, pa.int32())) for values in (place, times)]
                    columns = [pa.array(np.full(len(begins), number)), terms.take(pa.array(code[begins])).cast(pa.string()), *lists]
                    none = pa.nulls(len(begins), pa.list_(batch[0].type))
                    yield pa.RecordBatch.from_arrays([*columns, none], names)
                    own = [[number], [None], [[*range(size)]], [lengths.tolist()], [batch[0].slice(start, size).to_pylist()]]
                    yield pa.RecordBatch.from_arrays([pa.array(value, column.type) for value, column in zip(own, [*columns, none])], names)
                    number += 1

    names = ["block", "term", "places", "times", "keys"]
    schema = f"block long, term string, places array<int>, times array<int>, keys array<{kind}>"
    return keep(documents.select(key, text).mapInArrow(blocks, schema), "postings")


def search_documents(queries: DataFrame, documents: DataFrame, query: str, key: str, text: str, k: int = 10) -> DataFrame:
    """The k highest-scoring documents of each query, as (query, rank, key, score).

    Queries and documents have their text in column `text`. Upper case counts only outside ASCII. With N
    documents that have a term, and df of them holding a term, the term weighs 1000 * ln((2N + 2) / (2df + 1)),
    rounded down. A document's score adds, for each term of the query, repeats included, its weight times
    1000000000 * tf / (1000 * tf + 8 * m), rounded down, where tf is how often the document holds the term
    and m is 25 plus 75 times the document's length by the mean length.

    Only scores above 0 count; equal scores are ranked by key, nulls last. A query without such documents has
    no row. Rows with equal keys are documents or queries of their own. Null and empty texts have no terms.
    Texts of any length are read whole. Other columns are not read.
    """
    spark = documents.sparkSession
    asking = keep(queries.select(F.col(query).alias("query"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("asker")), "queries")
    upper = "".join(map(chr, range(65, 91)))
    terms = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(TERM), F.lit(0))
    bundles = max(1, ceil(asking.count() / BUNDLE_QUERIES))
    bundle = F.pmod(F.xxhash64("asker"), F.lit(bundles)).cast("int")
    wanted = asking.select("asker", bundle.alias("bundle"), F.explode(terms).alias("term")).groupBy("asker", "bundle", "term").agg(F.count("*").alias("repeats"))
    bits = np.zeros(FILTER_BITS, dtype=bool)
    slot = (F.crc32(F.col("term").cast("binary")) % FILTER_BITS).cast("int")
    bits[[row.slot for row in wanted.select(slot.alias("slot")).distinct().collect()]] = True

    index = _index(documents, key, text, np.packbits(bits).tobytes())
    postings, heads = index.where("term is not null").drop("keys"), index.where("term is null").select(F.col("block").alias("own"), F.col("keys").alias("documents"), F.col("times").alias("lengths"))
    filled = F.filter("lengths", lambda length: length > 0)
    total = heads.agg(F.sum(F.size(filled)).alias("n"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("length")).first()
    n, length = total.n or 0, total.length or 1

    held = postings.groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(float(2 * n + 2)) / (2 * F.col("df") + 1)))
    owner = sum(((F.col("df") > share * n).cast("int") for share in OWNED_SHARES), F.lit(0))
    requests = keep(
        wanted.join(held, "term").groupBy("term", "bundle", owner.alias("owner"))
        .agg(F.collect_list("asker").alias("askers"), F.collect_list(weight * F.col("repeats")).alias("weights")), "requests")

    kind = documents.schema[key].dataType.simpleString()
    state = f"block long, bundle int, documents array<{kind}>, lengths array<int>, askers array<long>, filled array<int>, scored array<int>, scores array<long>"
    carried = heads.select(
        F.col("own").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"), "documents", "lengths",
        F.array().cast("array<long>").alias("askers"), F.array().cast("array<int>").alias("filled"),
        F.array().cast("array<int>").alias("scored"), F.array().cast("array<long>").alias("scores"))

    def added(bundle: pa.Table, found: pa.Table) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """The scores of a bundle's queries after one owner's terms, and the documents' keys."""
        lists = {name: bundle[name].combine_chunks().flatten() for name in bundle.column_names[2:]}
        lengths, scores = lists["lengths"].to_numpy().astype(np.int64), {}
        bounds = np.cumsum([0, *lists["filled"].to_pylist()])
        for asker, start, end in zip(lists["askers"].to_pylist(), bounds, bounds[1:]):
            scores[asker] = np.zeros(len(lengths), np.int64)
            scores[asker][lists["scored"].to_numpy()[start:end]] = lists["scores"].to_numpy()[start:end]
        norm = 8 * (100 - 75 + 75 * lengths * n // length)
        for row in found.select(["places", "times", "askers", "weights"]).to_batches():
            for places, times, askers, weights in zip(*row.columns):
                places, times = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
                share = 1_000_000_000 * times // (1000 * times + norm[places])
                for asker, weight in zip(askers.as_py(), weights.as_py()):
                    scores.setdefault(asker, np.zeros(len(lengths), np.int64))[places] += weight * share
        return scores, lists["documents"]

    def visit(bundle: pa.Table, found: pa.Table) -> pa.Table:
        """The bundle with the scores of one owner's terms added."""
        scores, _ = added(bundle, found)
        scored = [np.flatnonzero(own) for own in scores.values()]
        lists = [[*scores], [len(own) for own in scored]]
        lists += [np.concatenate([[], *scored]).astype(np.int32), np.concatenate([[], *(own[at] for own, at in zip(scores.values(), scored))]).astype(np.int64)]
        columns = [pa.array([values], bundle.schema.field(4 + i).type) for i, values in enumerate(lists)]
        return pa.Table.from_arrays([*bundle.columns[:4], *columns], bundle.column_names)

    def select(bundle: pa.Table, found: pa.Table) -> pa.Table:
        """Each query's k best documents of the block."""
        scores, keys = added(bundle, found)
        best = []
        for asker, own in scores.items():
            least = max(1, np.partition(own, -k)[-k]) if len(own) > k else 1
            places = np.flatnonzero(own >= least)
            rows = pa.table({"asker": np.full(len(places), asker), "key": keys.take(pa.array(places)), "score": own[places]})
            best.append(rows.take(pc.sort_indices(rows, [("score", "descending"), ("key", "ascending")])[:k]))
        return pa.concat_tables(best) if best else pa.table({"asker": pa.array([], pa.int64()), "key": keys[:0], "score": pa.array([], pa.int64())})

    for stage in range(len(OWNED_SHARES) + 1):
        owned = postings.join(requests.where(F.col("owner") == stage), "term").select(
            F.col("block").alias("at"), F.col("bundle").alias("for"), "places", "times", F.col("askers"), "weights")
        last = stage == len(OWNED_SHARES)
        visited = carried.groupBy("block", "bundle").cogroup(owned.groupBy("at", "for"))
        carried = visited.applyInArrow(*((select, f"asker long, key {kind}, score long") if last else (visit, state)))

    order = Window.partitionBy("asker").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    ranked = carried.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asking.select("asker", "query"), "asker").select(
        F.col("query").alias(query), "rank", F.col("key").alias(key), "score")
