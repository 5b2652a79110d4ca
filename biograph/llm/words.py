"""Words of whole Arrow batches of text as NumPy arrays.

A word is a longest run of bytes other than the space and the control characters
9 to 13 (tab to carriage return). All texts of a batch are cut and hashed together,
so the cost per word is a few vector operations and no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same definition of a word for Spark's regular expressions.
SPACES = r"[\x20\x09-\x0D]+"

#: Multipliers of the 64-bit mixing steps: odd constants with evenly spread bits.
_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Words of several texts: text i owns words first[i] to first[i + 1] - 1."""

    data: np.ndarray  # UTF-8 bytes of all texts, one after the other
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words


def release_memory() -> None:
    """Give the memory of finished batches back to the system. Python workers are reused by later
    stages, and what they hold on to adds up on a machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold at most this many bytes each, or one longer text.
    After the last one, unused memory is released."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    row, total = 0, len(column)
    while row < total:
        before = sizes[row - 1] if row else 0
        after = max(row + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield row, after
        row = after
    release_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's offset in them; a null is an empty text."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut_words(column: pa.Array, lower: bool = False) -> Words:
    """Cut every text into words; with lower, A to Z become a to z and nothing else changes."""
    data, offsets = text_bytes(column)
    if lower:
        data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, start, end, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_A
    values = (values ^ (values >> np.uint64(29))) * _MIX_B
    return values ^ (values >> np.uint64(32))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    start, left = words.start, words.end - words.start
    hashed = mix(left.astype(np.uint64) + _MIX_A)
    hashed = mix(hashed ^ (eight[start] & _LOW_BYTES[np.minimum(left, 8)]))
    live = np.flatnonzero(left > 8)
    while len(live):
        start, left = words.start[live], words.end[live] - words.start[live]
        step = 8
        while len(live):
            rest = left - step
            hashed[live] = mix(hashed[live] * _MIX_B ^ (eight[start + step] & _LOW_BYTES[np.minimum(rest, 8)]))
            step += 8
            more = left > step
            live, start, left = live[more], start[more], left[more]
    return hashed


def hash_runs(hashed: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` neighbouring word hashes, by the run's first word."""
    count = max(0, len(hashed) - length + 1)
    runs = hashed[:count]
    for step in range(1, length):
        runs = mix(runs * _MIX_B + hashed[step : step + count])
    return runs
