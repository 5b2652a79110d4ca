"""Alignment of two tokenizers on the same texts, and how typical each pair of aligned tokens is.

Tokens of a byte-level BPE vocabulary (A) and of a sentence-piece model (B) are intervals of a text's
bytes. Sorted by their starts, with the running maximum of their ends, they fall into groups wherever a
token starts at that maximum: there, both tokenizers end a token. Inside a group, every A and B token
that overlap are linked.

How many documents hold a pair of ids linked is counted over the corpus. Documents are worked on in
blocks. A block keeps its distinct pairs once, asks for their counts by a join, and gets them back as
one group, whose size is bounded by the block's text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.byte_pairs import load_vocabulary
from biograph.llm.piece_pairs import load_model, with_leading_space
from biograph.llm.segments import encode_batch, joined_bytes, plain, spread
from biograph.llm.words import slices
from biograph.session import keep

#: Bytes of text in a block, unless one text is longer.
BLOCK_BYTES = 2 << 20

#: How the byte-level tokenizer splits a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Columns of a block that hold one value for each document.
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Tokens(NamedTuple):
    """Tokens of several texts, one after the other: their ids, the byte after each, and each text's first token."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)


@lru_cache(maxsize=4)
def _byte_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a file, whose ids are in the order of their merges."""
    vocabulary = load_vocabulary(path)
    ranks = {text: i for i, text in enumerate(vocabulary.texts.to_pylist()) if i not in vocabulary.special.values()}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def _written_ids(size: int) -> pa.Array:
    """Each id followed by a comma, then each followed by a bar, then each followed by a semicolon."""
    return pa.array([f"{i}{sign}" for sign in ",|;" for i in range(size)], pa.large_binary())


def tokens_of_both(texts: pa.Array, vocabulary: str, model: str) -> tuple[Tokens, Tokens]:
    """Tokens of each text with a space before it. A text that is null or empty, or that one of the
    tokenizers doesn't give back unchanged, has none."""
    tables = load_vocabulary(vocabulary).texts, load_model(model).texts
    encode = _byte_tokenizer(vocabulary).encode_to_numpy
    spaced = [f" {text}" if text else "" for text in plain(texts).to_pylist()]
    found = [encode(text, allowed_special=set(), disallowed_special=()).astype(np.int32) for text in spaced]
    firsts = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int64)
    encoded = [(np.concatenate([np.zeros(0, np.int32), *found]), firsts)]
    encoded.append(encode_batch(with_leading_space(texts), load_model(model).ends, load_model(model).encode))
    back = zip(*(joined_bytes(table, *ids) for table, ids in zip(tables, encoded)))
    same = np.array([a == b == text.encode() for (a, b), text in zip(back, spaced)], dtype=bool)
    both = []
    for table, (ids, firsts) in zip(tables, encoded):
        counts = np.diff(firsts)
        ids = ids[np.repeat(same, counts)]
        sizes = pc.binary_length(table).to_numpy()
        both.append(Tokens(ids, np.cumsum(sizes[ids]), np.concatenate([[0], np.cumsum(counts * same)])))
    return both[0], both[1]


def groups_of(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The number of the group of each A token and of each B token. Groups end where both end a token."""
    starts, ends = np.concatenate([a.starts, b.starts]), np.concatenate([a.ends, b.ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(starts[order[1:]] >= reached[:-1])
    return group[: len(a.ids)], group[len(a.ids) :]


def links_of(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token that share a byte, as places in a and in b."""
    first = np.searchsorted(b.ends, a.starts, side="right")
    count = np.searchsorted(b.starts, a.ends, side="left") - first
    ends = np.cumsum(count)
    return np.repeat(np.arange(len(count)), count), np.repeat(first - ends + count, count) + np.arange(count.sum())


def write_groups(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, size: int) -> Iterator[bytes]:
    """Each text's groups as `a1,a2|b1;a3|b2,b3`."""
    part = np.concatenate([2 * group_a, 2 * group_b + 1])
    order = np.argsort(part, kind="stable")
    part = part[order]
    last = np.append(part[1:] != part[:-1], True)[: len(part)]
    codes = np.concatenate([a.ids, b.ids])[order] + size * (last * (1 + part % 2))
    return (text[:-1] for text in joined_bytes(_written_ids(size), codes, a.first + b.first))


def _smallest(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on as the bytes of the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _numbers(data: bytes, count: int) -> np.ndarray:
    """What `_smallest` has stored."""
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64) if count else np.zeros(0, np.int64)


def _block(keys: pa.Array, texts: pa.Array, vocabulary: str, model: str, digest: bool) -> dict:
    """One row for all documents of a block, with its distinct pairs of linked ids."""
    a, b = tokens_of_both(texts, vocabulary, model)
    group_a, group_b = groups_of(a, b)
    at_a, at_b = links_of(a, b)
    size = max(len(load_vocabulary(vocabulary).texts), len(load_model(model).texts))
    groups = [(sha256(text).hexdigest() if digest else text.decode()) if text else "" for text in write_groups(a, b, group_a, group_b, size)]
    document = np.repeat(np.arange(len(texts)), np.diff(a.first))
    n_groups = np.bincount(document[np.append(True, group_a[1:] != group_a[:-1])[: len(group_a)]], minlength=len(texts))
    pairs = pa.array(a.ids[at_a].astype(np.int64) << 32 | b.ids[at_b]).dictionary_encode()
    held = pa.array(document[at_a] * len(pairs.dictionary) + pairs.indices.to_numpy()).value_counts()
    owner, code = np.divmod(held.field(0).to_numpy(), max(1, len(pairs.dictionary)))
    counts = np.diff(a.first), np.diff(b.first), n_groups, np.bincount(document[at_a], minlength=len(texts))
    return {
        "keys": keys.to_pylist(), **{name: count.tolist() for name, count in zip(COUNTS, counts)}, "groups": groups,
        "pairs": pairs.dictionary.to_numpy(), "holders": np.bincount(code, minlength=len(pairs.dictionary)),
        "n_held": len(code), "owners": _smallest(owner), "codes": _smallest(code), "repeats": _smallest(held.field(1).to_numpy()),
    }


def align_tokens(documents: DataFrame, key: str, text: str, vocabulary: str, model: str, digest: bool = False) -> DataFrame:
    """The groups of aligned tokens of each document, and how common its links are in the corpus.

    Returns a row for each row of `documents`: its key; n_a, n_b, n_groups and n_links, the numbers of
    tokens, groups and links; groups, as `a1,a2|b1;a3|b2,b3`; n_best, the links whose pair of ids occurs
    in the most documents among the pairs of its A id, ties included; and count_sum, the sum over the
    links of the number of documents that hold the link's pair. Special tokens' strings are ordinary text.

    Texts that are null or empty, or that the model changes (such as those with its space sign), have no
    tokens: zeros and an empty string. Null keys and repeated rows are kept, each row as a document of its
    own. Other columns are not read. Memory grows with the longest text.

    :param vocabulary: path of the byte-level BPE tokenizer file (JSON), the same on every machine.
    :param model: path of the sentence-piece BPE model file.
    :param digest: give the SHA-256 of the groups instead, as they are several times longer than the texts.
    """
    kind = documents.schema[key].dataType.simpleString()
    schema = (f"block long, keys array<{kind}>, " + "".join(f"{name} array<long>, " for name in COUNTS) + "groups array<string>, "
              "pairs array<long>, holders array<long>, n_held long, owners binary, codes binary, repeats binary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        shape = None
        for batch in batches:
            for start, end in slices(batch[1], BLOCK_BYTES):
                row = {"block": number} | _block(batch[0][start:end], batch[1][start:end], vocabulary, model, digest)
                shape = shape or pa.schema([(name, _block_type(name, batch[0].type)) for name in row])
                yield pa.RecordBatch.from_pylist([row], shape)
                number += 1

    kept = keep(documents.select(key, text).mapInArrow(blocks, schema), "alignment")
    asked = kept.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held")).select("block", "place", "held.*")
    counts = asked.groupBy("pairs").agg(F.sum("holders").alias("count"))
    best = counts.groupBy(F.shiftright("pairs", 32).alias("a")).agg(F.max("count").alias("most"))
    counts = counts.join(best, F.shiftright("pairs", 32) == best["a"]).select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.select("block", "place", "pairs").join(counts, "pairs").select(F.col("block").alias("asker"), "place", "count", "best")

    def sums(block: pa.Table, answered: pa.Table) -> pa.Table:
        row = block.slice(0, 1)
        size, held = row["n_a"].combine_chunks().flatten(), row["n_held"][0].as_py()
        place = answered["place"].to_numpy()
        count, is_best = np.zeros(len(place), np.int64), np.zeros(len(place), bool)
        count[place], is_best[place] = answered["count"].to_numpy(), answered["best"].to_numpy()
        owner, code, repeats = (_numbers(row[name][0].as_py(), held) for name in ("owners", "codes", "repeats"))
        best_links, all_counts = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        np.add.at(best_links, owner, repeats * is_best[code])
        np.add.at(all_counts, owner, repeats * count[code])
        columns = [row[name].combine_chunks().flatten() for name in ("keys", *COUNTS, "groups")]
        return pa.Table.from_arrays([*columns, pa.array(best_links), pa.array(all_counts)], [key, *COUNTS, "groups", "n_best", "count_sum"])

    result = f"`{key}` {kind}, " + "".join(f"{name} long, " for name in COUNTS) + "groups string, n_best long, count_sum long"
    blocks_alone = kept.drop("pairs", "holders")
    return blocks_alone.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(sums, result)


def _block_type(name: str, key: pa.DataType) -> pa.DataType:
    """The Arrow type of a block's column."""
    if name == "keys":
        return pa.list_(key)
    if name == "groups":
        return pa.list_(pa.string())
    if name in (*COUNTS, "pairs", "holders"):
        return pa.list_(pa.int64())
    return pa.int64() if name in ("block", "n_held") else pa.binary()
