"""Encoding whole Arrow batches of text by their distinct segments.

A tokenizer never joins certain neighbours, such as a letter and a following space. Cut there, a text
falls into segments that can be encoded one by one with the same result. Words repeat, so a batch has
far fewer distinct segments than segments, and only those are encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from biograph.llm.words import slices, text_bytes

#: Encoded segments that a worker remembers, and the characters of the longest one it keeps: at most
#: about 50 MB for each vocabulary.
REMEMBERED, LONGEST_REMEMBERED = 200_000, 32

#: Bytes of text that are cut into segments at a time, unless one text is longer.
SLICE_BYTES = 2 << 20

Encode = Callable[[str], bytes]
Ends = Callable[[np.ndarray, np.ndarray], np.ndarray]


def remember(encode: Encode) -> Encode:
    """The same function with a memory for the first short segments that it meets. Frequent words are
    soon among them."""
    known: dict[str, bytes] = {}

    def look_up(segment: str) -> bytes:
        found = known.get(segment)
        if found is None:
            found = encode(segment)
            if len(segment) <= LONGEST_REMEMBERED and len(known) < REMEMBERED:
                known[segment] = found
        return found

    return look_up


def distinct_segments(texts: pa.Array, ends: Ends) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct segments of all texts, each segment's number among them, and the first segment of
    each text, followed by the number of segments.

    :param ends: for the bytes of all texts and each text's place in them, the places where segments end inside texts.
    """
    data, offsets = text_bytes(texts)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[ends(data, offsets)] = True
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    held = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    found = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, held).dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), np.searchsorted(bounds, offsets)


def spread(counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of the coded lists lie, when list i has counts[i] entries and all lists are stored
    one after the other. Also returns each coded list's first place in the result, and the result's length."""
    ends = np.concatenate([[0], np.cumsum(counts[codes])])
    begins = (np.cumsum(counts) - counts)[codes]
    return np.repeat(begins - ends[:-1], counts[codes]) + np.arange(ends[-1]), ends


def encode_batch(texts: pa.Array, ends: Ends, encode: Encode) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit ids of all texts, and each text's first place in them, followed by their number.

    :param encode: returns the ids of one segment as the bytes of 32-bit integers.
    """
    parts, firsts, total = [], [np.zeros(1, np.int64)], 0
    for start, end in slices(texts, SLICE_BYTES):
        segments, codes, first = distinct_segments(texts[start:end], ends)
        encoded = [encode(segment) for segment in segments.to_pylist()]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        places, bounds = spread(counts, codes)
        parts.append(np.frombuffer(b"".join(encoded), np.int32)[places])
        firsts.append(bounds[first[1:]] + total)
        total += len(places)
    return np.concatenate([np.zeros(0, np.int32), *parts]), np.concatenate(firsts)


def listed(ids: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """One list of ids for each text."""
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids, pa.int32()))


def flat_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists, and each list's first place in them, followed by their number; a null is an empty list."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def joined_bytes(table: pa.Array, ids: np.ndarray, firsts: np.ndarray) -> Iterator[bytes]:
    """For each list of ids, the table's byte strings of these ids, joined."""
    _, offsets, held = table.take(pa.array(ids)).buffers()
    offsets = np.frombuffer(offsets, np.int64)[firsts] if len(ids) else np.zeros(len(firsts), np.int64)
    data = memoryview(held or b"")
    return (bytes(data[start:end]) for start, end in zip(offsets, offsets[1:]))


def plain(texts: pa.Array) -> pa.Array:
    """The texts with nulls as empty texts."""
    return pc.fill_null(texts, "").cast(pa.large_string())
