"""Encoding and decoding of whole texts with a sentence-piece BPE model file.

The result is exactly that of joining the best-scored neighbours again and again, but it is found from
left to right. A row of pieces is the right one if, and only if, each two neighbours are what joining
would make of their common text. So an automaton (Aho-Corasick) finds the longest piece at each
position; the longest one that fits the piece before it is taken. Where none fits, the position is
marked in a bit field as failed, and the search goes back one piece and tries a shorter one there.
"""

from __future__ import annotations

import codecs
from array import array
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from biograph.llm.segments import encode_batch, flat_lists, joined_bytes, listed, plain, remember

#: Stands for a space inside the model's pieces.
SPACE_SIGN = "▁"

#: Pairs of pieces whose check a worker remembers, about 200 bytes each.
REMEMBERED_PAIRS = 200_000

#: Characters that the automaton is given at a time.
WINDOW = 1024

#: The order of two neighbours that never join.
NEVER = float("inf")

#: Stands for no piece.
NONE = -1

# Each broken byte becomes one U+FFFD, as the model's library has it.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class PiecePairs:
    """A model's pieces, with spaces as spaces, and the order in which neighbours join into them.

    Models that change texts before encoding (other than by a space in front) or hold fixed user
    pieces are refused.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if model.normalize(" A  b\n") != f"{SPACE_SIGN * 2}A{SPACE_SIGN * 2}b\n" or not all(map(model.is_byte, self.byte_ids)):
            raise ValueError(f"{path} changes texts before encoding, or has no pieces for single bytes")
        self.pieces = [model.id_to_piece(i).replace(SPACE_SIGN, " ") for i in range(size)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.order = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.single = {piece for piece in self.ids if len(piece) == 1}
        self.begin, self.end = model.bos_id(), model.eos_id()
        texts = [b"" if i in special else piece.encode() for i, piece in enumerate(self.pieces)]
        for byte, i in enumerate(self.byte_ids):
            texts[i] = bytes([byte])
        texts[model.unk_id()] = " ⁇ ".encode()
        self.texts, self.visible = pa.array(texts, pa.large_binary()), list(map(bool, texts))

        automaton = ahocorasick.Automaton()
        joined = np.zeros(1 << 16, dtype=bool)
        self.shorter = [NONE] * size
        for piece, i in self.ids.items():
            automaton.add_word(piece, i)
            if len(piece) > 1:
                self.shorter[i] = next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), NONE)
                data = np.frombuffer(piece.encode(), np.uint8)
                joined[data[:-1].astype(np.uint16) << 8 | data[1:]] = True
        automaton.make_automaton()
        self.matches = automaton.iter_long
        self.widest = max(map(len, self.ids))
        self.sizes = [len(piece) for piece in self.pieces]
        # Bytes that are neighbours in no piece are never joined. The second must begin a character.
        self.apart = ~joined & ((np.arange(1 << 16) & 0xC0) != 0x80)
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self.encode = remember(self.encode)

    def ends(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The places between neighbouring bytes that are never joined."""
        return np.flatnonzero(self.apart[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1

    def join(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours join first, the leftmost of equal ones."""
        order = self.order.get
        parts = list(text)
        queue = [order(left + right, NEVER) for left, right in zip(parts, parts[1:])]
        while queue and (best := min(queue)) < NEVER:
            at = queue.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del queue[at]
            if at:
                queue[at - 1] = order(parts[at - 1] + parts[at], NEVER)
            if at < len(queue):
                queue[at] = order(parts[at] + parts[at + 1], NEVER)
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether joining the common text of two pieces gives these two, or with no left piece the right one."""
        pair = [self.pieces[right]] if left == NONE else [self.pieces[left], self.pieces[right]]
        found = self.join("".join(pair)) == pair
        if len(self.known_pairs) < REMEMBERED_PAIRS:
            self.known_pairs[left, right] = found
        return found

    def split(self, text: str) -> array:
        """The ids of a text of any length whose characters are all pieces themselves."""
        known, fits, sizes, shorter = self.known_pairs.get, self.fits, self.sizes, self.shorter
        found, failed, size = array("i"), None, len(text)
        at, before = 0, NONE
        expected = refill = 0  # where the automaton's next match begins, and where it needs more text
        while at < size:
            if at != expected or at >= refill:
                matches, refill = self.matches(text[at : at + WINDOW]), at + WINDOW - self.widest
            piece = next(matches)[1]
            expected = end = at + sizes[piece]
            while failed and failed[end >> 3] >> (end & 7) & 1 or not (fits(before, piece) if (fit := known((before, piece))) is None else fit):
                while (piece := shorter[piece]) == NONE:  # nothing fits here: mark the place and go back one piece
                    failed = failed or bytearray(size // 8 + 1)
                    failed[at >> 3] |= 1 << (at & 7)
                    piece = found.pop()
                    at -= sizes[piece]
                    before = found[-1] if found else NONE
                end = at + sizes[piece]
            found.append(piece)
            at, before = end, piece
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text that has its leading space, as the bytes of 32-bit integers. A character
        outside the model becomes its bytes, which join with nothing."""
        if self.single.issuperset(text):
            return self.split(text).tobytes()
        ids = array("i")
        for known, part in groupby(text, self.single.__contains__):
            part = "".join(part)
            ids.extend(self.split(part) if known else map(self.byte_ids.__getitem__, part.encode()))
        return ids.tobytes()

    def opens(self, ids: np.ndarray) -> bool:
        """Whether decoding these ids leaves out a leading space: their first piece with a text begins with one."""
        return any(self.pieces[i].startswith(" ") for i in next(([i] for i in ids if self.visible[i]), []))


@lru_cache(maxsize=4)
def load_model(path: str) -> PiecePairs:
    """The model of a file, read once for each Python process."""
    return PiecePairs(path)


def with_leading_space(texts: pa.Array) -> pa.Array:
    """The texts as the model sees them: a space before each text that isn't empty, and the space sign as a space."""
    texts = plain(texts)
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    return pc.replace_substring(pc.if_else(pc.equal(texts, ""), texts, spaced), SPACE_SIGN, " ")


def encode_pieces(text: Column, model: str, ends: bool = True) -> Column:
    """The piece ids of a text column, as an array of integers.

    A null or empty text has no pieces. Texts are encoded whole at any length, in memory that grows
    with the longest text; repeated rows are encoded alike.

    :param model: path of a sentence-piece BPE model file, the same on every machine.
    :param ends: put the begin id before and the end id after each text's ids, also around no pieces.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pairs = load_model(model)
        ids, firsts = encode_batch(with_leading_space(texts), pairs.ends, pairs.encode)
        if ends:
            places = np.stack([firsts[:-1], firsts[1:]], axis=1).ravel()
            ids = np.insert(ids, places, np.tile([pairs.begin, pairs.end], len(texts)))
            firsts = firsts + 2 * np.arange(len(firsts))
        return listed(ids, firsts)

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """The text that an array of piece ids stands for, without its leading space.

    Begin and end ids add nothing. Bytes that aren't UTF-8 become one U+FFFD each. A null or empty
    array gives an empty text.
    """

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        pairs = load_model(model)
        ids, firsts = flat_lists(arrays)
        return pa.array([
            text.decode("utf-8", "each-byte")[pairs.opens(ids[first:after]) :]
            for text, first, after in zip(joined_bytes(pairs.texts, ids, firsts), firsts, firsts[1:])
        ], pa.string())

    return decode(ids)
