"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

A text is cut into pieces by the byte-level pattern. Inside a piece, neighbouring symbols
are merged in the order of their merge's rank: a priority queue holds the possible merges,
a doubly linked list holds the symbols, and queue entries whose symbols have changed since
are skipped. Decoding joins the vocabulary's byte strings.

Texts are encoded by their distinct segments (see `segments`), so a worker's memory for words it
has met stays small at any length of text.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from biograph.llm.segments import encode_batch, flat_lists, joined_bytes, listed, plain, remember

#: Kinds of characters: white space, letters, numbers, others, and what lies outside a text.
BLANK, LETTER, NUMBER, OTHER, OUTSIDE = range(5)

#: English endings that are pieces of their own where an apostrophe begins a piece.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")

#: Stands in the symbol list for a symbol that was merged into the one before it, and for the end.
GONE = -1


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary file: printable Latin-1
    characters stand for themselves, the other bytes take the characters from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(byte if byte in plain else next(spare)) for byte in range(256)]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of each Unicode character."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for kind, pattern in ((BLANK, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        kinds[list(map(ord, regex.findall(pattern, characters)))] = kind
    return kinds


def shifted(values: np.ndarray, edges: np.ndarray, outside: int) -> np.ndarray:
    """The value before each one; before the edges, and of the place after the last value, it is `outside`."""
    before = np.concatenate([[outside], values]).astype(values.dtype)
    before[edges] = outside
    return before


def piece_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bytes at which pieces begin, besides those at the edges of texts.

    A piece is a run of letters, of numbers or of other signs, with one space before it if there is one;
    or the white space that is left; or an English ending after an apostrophe.
    """
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    edges = np.searchsorted(places, edges)
    kind = character_kinds()[codes]
    before = shifted(kind, edges, OUTSIDE)[:-1]
    after = shifted(kind[::-1], len(kind) - edges, OUTSIDE)[:-1][::-1]
    spaced = shifted(codes, edges, 0)[:-1] == 32
    starts = np.where(
        kind == BLANK, (before != BLANK) | (after != BLANK) & (after != OUTSIDE),
        np.where(before == BLANK, ~spaced, kind != before))
    marks = np.flatnonzero(starts & (codes == ord("'")) & (after == LETTER))
    padded = np.concatenate([codes, [0, 0]])
    for ending in ENDINGS:
        ended = marks[np.all([padded[marks + 1 + i] == ord(letter) for i, letter in enumerate(ending)], axis=0)]
        ended = ended[after[ended + len(ending) - 1] != OUTSIDE]
        starts[ended + 1] = False
        rest = ended + 1 + len(ending)
        starts[rest[rest < len(starts)]] = True
    return places[starts]


class BytePairs:
    """A vocabulary with its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        model = description["model"]
        ids = model["vocab"]
        symbols = byte_symbols()
        byte_of = {symbol: byte for byte, symbol in enumerate(symbols)}
        self.byte_ids = [ids[symbol] for symbol in symbols]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self.products = [ids[left + right] for left, right in merges]
        self.special = {token["content"]: token["id"] for token in description["added_tokens"]}
        texts = dict.fromkeys(range(max(*ids.values(), *self.special.values()) + 1), b"")
        texts |= {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        texts |= {i: token.encode() for token, i in self.special.items()}
        self.texts = pa.array(texts.values(), pa.large_binary())
        names = sorted(self.special, key=len, reverse=True)
        self.find_special = regex.compile("|".join(map(regex.escape, names)).encode() or rb"(?!)").finditer
        self.encode = remember(self.encode)

    def ends(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces end, with each special token's string as one piece."""
        spans = np.array([
            (start + found.start(), start + found.end()) for start, end in zip(offsets, offsets[1:])
            for found in self.find_special(data[start:end].tobytes())], np.int64).reshape(-1, 2)
        edges = np.union1d(offsets, spans)
        starts = piece_starts(data, edges)
        span = np.searchsorted(spans[:, 0], starts)  # one more than the last span that begins before
        inside = starts < np.concatenate([[0], spans[:, 1]])[span]
        return np.concatenate([edges, starts[~inside]])

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one piece after all merges. A queue entry is rank * length + position."""
        rank_of, products = self.ranks.get, self.products
        symbols = [*map(self.byte_ids.__getitem__, piece), GONE]
        count = len(symbols)
        queue = [rank * count + at for at, rank in enumerate(map(rank_of, pairwise(symbols))) if rank is not None]
        heapify(queue)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while queue:
            rank, at = divmod(heappop(queue), count)
            right = after[at]
            if rank_of((symbols[at], symbols[right])) != rank:
                continue  # one of the two symbols has changed since
            symbols[at] = merged = products[rank]
            symbols[right] = GONE
            after[at] = following = after[right]
            before[following] = at
            found = rank_of((merged, symbols[following]))
            if found is not None:
                heappush(queue, found * count + at)
            previous = before[at]
            if previous >= 0:
                found = rank_of((symbols[previous], merged))
                if found is not None:
                    heappush(queue, found * count + previous)
        return [symbol for symbol in symbols if symbol != GONE]

    def encode(self, piece: str) -> bytes:
        """The ids of a piece as the bytes of 32-bit integers."""
        return array("i", [self.special[piece]] if piece in self.special else self.merged(piece.encode())).tobytes()


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> BytePairs:
    """The vocabulary of a tokenizer file, read once for each Python process."""
    return BytePairs(path)


def encode_texts(text: Column, vocabulary: str) -> Column:
    """The token ids of a text column, as an array of integers.

    A null or empty text gives an empty array. Texts are encoded whole at any length.

    :param vocabulary: path of a byte-level BPE tokenizer file (JSON), the same on every machine.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = load_vocabulary(vocabulary)
        return listed(*encode_batch(plain(texts), pairs.ends, pairs.encode))

    # Spark repeats a deterministic function for each use of its result.
    return encode.asNondeterministic()(text)


def decoded_texts(lists: pa.Array, vocabulary: str) -> list[str]:
    """The text that each list of ids stands for; broken UTF-8 becomes U+FFFD."""
    texts = joined_bytes(load_vocabulary(vocabulary).texts, *flat_lists(lists))
    return [text.decode("utf-8", "replace") for text in texts]


def decode_ids(ids: Column, vocabulary: str) -> Column:
    """The text that an array of token ids stands for; a null or empty array gives an empty text, broken
    UTF-8 becomes U+FFFD."""

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        return pa.array(decoded_texts(arrays, vocabulary), pa.string())

    return decode(ids)
