"""Remove passages that occur earlier in the documents, found with a compressed index for each shard.

A window is 20 neighbouring words. Each window has an anchor, the smallest hash among its five-word
runs, so equal windows have equal anchors wherever they are. The work goes in three steps:

1. anchors are counted, and those that occur more than once are marked in a bit filter of bounded
   size. A full filter only lets more text through, it never loses a repeat;
2. the text around marked anchors goes to shards by anchor. Each shard indexes its distinct passages
   in an FM-index and streams them through it by backward search, which yields, for every window, the
   earliest place where the same words start;
3. the words that repeated windows cover are cut from their documents.

A passage that a chunk of documents holds many times leaves the chunk once; its other occurrences are
known to be repeats and travel without their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.fm_index import FMIndex
from biograph.llm.words import Words, cut_words, hash_runs, hash_words, mix, slices

#: Words in a window and in the runs that anchors come from.
WINDOW, ANCHOR_WORDS = 20, 5

#: Slices of the anchor filter, and the most bits in one (64 MB in all).
FILTER_SLICES, MOST_FILTER_BITS = 256, 1 << 21

#: Documents for each shard, and the fewest shards.
SHARD_DOCUMENTS, FEWEST_SHARDS = 4096, 16

#: Windows of one passage, at most.
PASSAGE_WINDOWS = 32

#: Order of documents without an id: after all others.
NO_ID = (1 << 63) - 1


def _sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each value and those after it, `length` (a power of 2) in all."""
    step = 1
    while step < length:
        values = np.concatenate([pick(values[:-step], values[step:]), values[-step:]])
        step *= 2
    return values


def _anchors(words: Words, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor by its first word, 0 where no window starts; hashes of all five-word runs."""
    runs = np.maximum(hash_runs(hashed, ANCHOR_WORDS), np.uint64(1))
    runs = np.concatenate([runs, np.zeros(len(hashed) - len(runs), np.uint64)])
    reach = WINDOW - ANCHOR_WORDS + 1
    anchors = _sliding(runs, reach, np.minimum)
    counts = np.diff(words.first)
    last = np.repeat(words.first[1:] - WINDOW, counts)
    return np.where(np.arange(len(hashed)) <= last, anchors, np.uint64(0)), runs


def _place(anchors: np.ndarray, slices_of: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of the hash range that an anchor is in, and the rest of its hash."""
    spread = mix(anchors)
    return (spread >> np.uint64(32)) % np.uint64(slices_of), spread.astype(np.uint32)


def _repeated_anchors(texts: DataFrame) -> list[tuple[int, bytes]]:
    """The anchor filter: for each slice, bits that are set for anchors found more than once."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                words = cut_words(batch["text"].slice(start, end - start))
                anchors, runs = _anchors(words, hash_words(words))
                # A run is an anchor if it is as small as the largest anchor of the windows around it.
                widest = _sliding(anchors[::-1], WINDOW - ANCHOR_WORDS + 1, np.maximum)[::-1]
                part, rest = _place(runs[(runs == widest) & (runs > 0)], FILTER_SLICES)
                order = np.argsort(part.astype(np.uint8), kind="stable")
                cuts = np.searchsorted(part[order], np.arange(FILTER_SLICES + 1, dtype=np.uint64))
                yield pa.record_batch({"slice": pa.array(range(FILTER_SLICES), pa.int32()), "anchors": pa.array(
                    [rest[order[low:high]].tobytes() for low, high in zip(cuts, cuts[1:])], pa.binary())})

    def mark(table: pa.Table) -> pa.Table:
        found, counts = np.unique(np.frombuffer(b"".join(table["anchors"].to_pylist()), np.uint32), return_counts=True)
        found = found[counts > 1]
        size = min(MOST_FILTER_BITS, 1 << max(6, (16 * len(found)).bit_length()))
        bits = np.zeros(size, dtype=bool)
        bits[found % size] = True
        return pa.table({"slice": table["slice"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    dealt = texts.mapInArrow(deal, "slice int, anchors binary")
    return [tuple(row) for row in dealt.groupBy("slice").applyInArrow(mark, "slice int, bits binary").collect()]


_PASSAGES = {"shard": pa.int32(), "id": pa.binary(), "body": pa.binary(), "start": pa.binary(), "length": pa.binary(),
             "known": pa.binary(), "words": pa.binary()}
_PASSAGE_FIELDS = "shard int, id binary, body binary, start binary, length binary, known binary, words binary"


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of several stretches, one after the other."""
    steps = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return values[steps + np.arange(len(steps))]


def _names(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each of several stretches of word hashes that lie one after the other."""
    starts = np.cumsum(lengths) - lengths
    steps = np.arange(len(words)) - np.repeat(starts, lengths)
    return np.add.reduceat(mix(words + mix(steps.astype(np.uint64))), starts)


def _later(ids: np.ndarray, starts: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether an equal passage (one of the same name) starts earlier."""
    order = np.lexsort((starts, ids, names))
    same = np.concatenate([[False], names[order[1:]] == names[order[:-1]]])
    ties = same & np.concatenate([[False], (ids[order[1:]] == ids[order[:-1]]) & (starts[order[1:]] == starts[order[:-1]])])
    # Rows that repeat a document's id have places of their own that are no earlier than each other's.
    group = np.maximum.accumulate(np.where(~same, np.arange(len(order)), 0))
    level = np.cumsum(~ties)
    later = np.zeros(len(order), dtype=bool)
    later[order] = level > level[group] if len(order) else later
    return later


def _repeats(table: pa.Table) -> pa.Table:
    """Word ranges that repeated windows cover, from all passages of a shard."""
    column = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)
    ids, bodies, begins = column("id", np.int64), column("body", np.int64), column("start", np.int32)
    lengths, known = column("length", np.int32).astype(np.int64), column("known", bool)
    low = np.where(known, begins, 0)
    high = np.where(known, begins + lengths, 0)
    at = np.flatnonzero(~known)
    if len(at):
        short = column("words", np.uint16).reshape(-1, 3)
        words = np.zeros((len(short), 4), np.uint16)
        words[:, :3] = short
        words, sizes = words.view(np.uint64).ravel(), lengths[at]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        later = _later(ids[at], begins[at], _names(words, sizes))
        low[at[later]], high[at[later]] = begins[at[later]], (begins[at] + sizes)[later]

        at, starts, sizes = at[~later], starts[~later], sizes[~later]
        text = np.unique(_gather(words, starts, sizes), return_inverse=True)[1] + 1
        places = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])  # a 0 follows each passage
        spaced = np.zeros(int((sizes + 1).sum()), dtype=np.int64)
        inside = np.repeat(places, sizes) + np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        spaced[inside] = text
        index = FMIndex(spaced, WINDOW)
        match = index.match_windows(spaced, places, sizes)
        when = np.full(len(spaced), NO_ID, dtype=np.int64)  # order of all places by document and word
        rank = np.unique(ids[at], return_inverse=True)[1].astype(np.int64) << 32
        when[inside] = np.repeat(rank + begins[at] - places, sizes) + inside
        blocks = np.flatnonzero(index.whole_from == np.arange(len(spaced)))
        earliest = np.empty(len(spaced), dtype=np.int64)
        earliest[blocks] = np.minimum.reduceat(when[index.order], blocks)
        repeated = np.zeros(len(spaced) + 1, dtype=np.int8)
        windows = np.flatnonzero(match >= 0)
        repeated[windows] = earliest[index.whole_from[match[windows]]] < when[windows]
        turns = np.diff(repeated, prepend=0)
        runs, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        owner = np.searchsorted(places, runs, side="right") - 1
        ids, bodies = np.concatenate([ids, ids[at[owner]]]), np.concatenate([bodies, bodies[at[owner]]])
        offset = begins[at[owner]] - places[owner]
        low, high = np.concatenate([low, runs + offset]), np.concatenate([high, ends + offset + WINDOW - 1])
    covered = high > low
    return pa.table({"id": ids[covered], "body": bodies[covered], "words": low[covered].astype(np.int64) << 32 | high[covered]})


def repeated_words(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Word ranges that occur earlier: rows id, body (hash of the text), words (first << 32 | end)."""
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
                             F.xxhash64(text).alias("body"), F.col(text).alias("text")).where("text is not null")
    shards = max(FEWEST_SHARDS, -(-documents.count() // SHARD_DOCUMENTS))
    marked = documents.sparkSession.sparkContext.broadcast(_repeated_anchors(texts.select("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, offsets, bits = np.ones(FILTER_SLICES, np.int64), np.zeros(FILTER_SLICES, np.int64), [np.zeros(1, bool)]
        for part, packed in marked.value:
            bits.append(np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").astype(bool))
            sizes[part], offsets[part] = len(bits[-1]), sum(map(len, bits[:-1]))
        bits = np.concatenate(bits)
        for batch in batches:
            for first, last in slices(batch["text"]):
                words = cut_words(batch["text"].slice(first, last - first))
                hashed = hash_words(words)
                anchors, _ = _anchors(words, hashed)
                at = np.flatnonzero(anchors)
                part, rest = _place(anchors[at], FILTER_SLICES)
                part = part.astype(np.int64)
                at = at[bits[offsets[part] + rest % sizes[part]]]
                if not len(at):
                    continue
                # Neighbouring windows with one anchor make a passage, up to a fixed length.
                doc = np.searchsorted(words.first, at, side="right") - 1
                new = np.concatenate([[True], (np.diff(at) != 1) | (anchors[at[1:]] != anchors[at[:-1]]) | (np.diff(doc) != 0)])
                run = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
                new |= (np.arange(len(at)) - run) % PASSAGE_WINDOWS == 0
                begins = np.flatnonzero(new)
                lengths = np.diff(np.append(begins, len(at))) + WINDOW - 1
                starts, owner = at[begins], doc[begins] + first
                ids, bodies = batch["id"].to_numpy()[owner], batch["body"].to_numpy()[owner]
                begin = starts - words.first[doc[begins]]
                known = _later(ids, begin, _names(_gather(hashed, starts, lengths), lengths))
                shard = (mix(anchors[starts] + np.uint64(1)) % np.uint64(shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                cuts = np.flatnonzero(np.concatenate([[True], np.diff(shard[order]) != 0, [True]]))
                rows = []
                for low, high in zip(cuts, cuts[1:]):
                    own = order[low:high]
                    sent = own[~known[own]]
                    short = _gather(hashed, starts[sent], lengths[sent]).view(np.uint16).reshape(-1, 4)[:, :3]
                    rows.append((shard[own[0]], ids[own].tobytes(), bodies[own].tobytes(), begin[own].astype(np.int32).tobytes(),
                                 lengths[own].astype(np.int32).tobytes(), known[own].tobytes(), short.tobytes()))
                yield pa.record_batch({name: pa.array(values, kind) for (name, kind), values in zip(_PASSAGES.items(), zip(*rows))})

    return texts.mapInArrow(cut, _PASSAGE_FIELDS).groupBy("shard").applyInArrow(_repeats, "id bigint, body bigint, words bigint")


def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text's number of words, how many of them lie in the ranges, and the others joined by spaces."""
    totals, removed, kept = [], [], []
    for text, covered in zip(texts.to_pylist(), ranges):
        words = cut_words(pa.array([text], pa.string()))
        total = len(words.start)
        cover = np.zeros(total + 1, dtype=np.int64)
        if covered.is_valid and len(covered):
            spans = covered.values.to_numpy()
            np.add.at(cover, spans >> 32, 1)
            np.add.at(cover, spans & 0xFFFFFFFF, -1)
        stay = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
        data = words.data.tobytes()
        totals.append(total)
        removed.append(total - len(stay))
        kept.append(b" ".join([data[a:b] for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist())]).decode())
    return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                      ["n_words", "n_removed", "kept_text"])


def remove_repeats(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text` to documents.

    A word goes if it is in a window of 20 words that also starts earlier: in a document with a
    smaller key, or before it in the same document. Windows are judged on the input. Kept words are
    joined by single spaces. A null or empty text keeps an empty text; fewer than 20 words all stay.
    Rows with equal keys are equally early, and rows without a key come last. Input columns named
    like an added one are replaced.
    """
    own = [name for name in documents.columns if name not in ("n_words", "n_removed", "kept_text")]
    covered = repeated_words(documents, key, text).groupBy("id", "body").agg(F.collect_set("words").alias("ranges"))
    keyed = documents.select(*own, F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("_id"), F.xxhash64(text).alias("_body"))
    joined = keyed.join(covered.toDF("_id", "_body", "_ranges"), ["_id", "_body"], "left")
    without = F.arrow_udf(_without, "struct<n_words: bigint, n_removed: bigint, kept_text: string>")
    return joined.select(*own, without(text, "_ranges").alias("_kept")).select(*own, "_kept.*")
