"""Identify languages by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (one to three letters, with word edges) of a
language in order. A document gets a profile of its own; its distance to a language is how far
its n-grams are out of place there, summed over its profile. The nearest language wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.llm.words import slices, text_bytes

#: N-grams in a profile.
PROFILE_SIZE = 400

#: About how many labelled documents each language's profile is made from, chosen by a hash of their text.
TRAINING_DOCUMENTS = 5_000

#: Prediction for a text without letters.
UNKNOWN = "und"

_EDGE = np.int64(32)


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 text, lower-cased, with a space for all that is no letter and no mark on one;
    and whether each is a letter."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype="<u4")
    kinds, places = np.unique(points, return_inverse=True)
    classes = [unicodedata.category(chr(point))[0] for point in kinds.tolist()]
    lower = [ord(chr(point).lower()[0]) if kind in "LM" else _EDGE for point, kind in zip(kinds.tolist(), classes)]
    return np.array(lower, dtype=np.int64)[places], np.array([kind == "L" for kind in classes], dtype=bool)[places]


def _grams(letters: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of a text with single spaces between words: 21 bits for each letter."""
    space = letters == _EDGE
    letters = np.concatenate([[_EDGE], letters[~(space & np.concatenate([[True], space[:-1]]))], [_EDGE]])
    one = letters[1:-1]
    two = letters[:-1] << 21 | letters[1:]
    three = two[:-1] << 21 | letters[2:]
    # An n-gram may start or end a word, but not span two.
    return np.concatenate([one[one != _EDGE], two, three[letters[1:-1] != _EDGE]])


def _counted(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """N-grams and counts of each text, the most frequent first; None for a text without a letter."""
    for start, end in slices(column):
        data, offsets = text_bytes(column.slice(start, end - start))
        letters, real = _letters(data)
        firsts = np.flatnonzero((data & 0xC0) != 0x80)  # one byte of each code point
        cuts = np.searchsorted(firsts, offsets)
        for low, high in zip(cuts, cuts[1:]):
            text = letters[low:high]
            if not real[low:high].any():
                yield None
                continue
            grams, counts = np.unique(_grams(text), return_counts=True)
            order = np.argsort(-counts, kind="stable")
            yield grams[order], counts[order]


def learn_profiles(documents: DataFrame, text: str, lang: str) -> dict[str, np.ndarray]:
    """The n-gram profile of each language in the labelled documents.

    Learns from about TRAINING_DOCUMENTS whole documents of each language, or all if there are fewer;
    equal texts count once, and rows with a null text or language don't count. Without labelled
    documents there are no profiles.
    """
    labelled = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    chosen = F.pmod(F.xxhash64("text"), F.col("size")) < TRAINING_DOCUMENTS
    # One row for each language; every task gets the much larger profiles too.
    sample = labelled.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, found) for lang, found in zip(batch["lang"].to_pylist(), _counted(batch["text"])) if found]
            for name in dict.fromkeys(lang for lang, _ in rows):
                grams, places = np.unique(np.concatenate([found[0] for lang, found in rows if lang == name]), return_inverse=True)
                counts = np.bincount(places, weights=np.concatenate([found[1] for lang, found in rows if lang == name]))
                yield pa.record_batch({"lang": pa.array([name] * len(grams)), "gram": grams, "n": counts.astype(np.int64)})

    counts = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    rows = counts.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {name: np.array(grams, dtype=np.int64) for name, grams in profiles.items()}


def identify_language(documents: DataFrame, text: str, profiles: dict[str, np.ndarray], label: str | None = None) -> DataFrame:
    """Add `lang_pred` and `score` to documents, from their whole texts alone.

    The score is 1 minus the distance to the nearest profile as a share of the largest possible one.
    Ties go to the language first in order. A text that is null or has no letter, and every text if
    there are no profiles, is UNKNOWN with score 0. With a `label` column, `label_score` is added: the score of the
    language it names, or null if that has no profile. Columns of these names are replaced.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[name] for name in names])) if names else np.zeros(0, np.int64)
    ranks = np.full((len(known) + 1, len(names)), -1, dtype=np.int64)  # the last row is for unknown n-grams
    for language, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), language] = np.arange(len(profiles[name]))

    @F.arrow_udf("struct<lang: string, score: double, label_score: double>")
    def predict(column: pa.Array, labels: pa.Array) -> pa.Array:
        langs, scores, label_scores = [], [], []
        for found, named in zip(_counted(column), labels.to_pylist()):
            label_scores.append(None)
            if found is None or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            grams = found[0][:PROFILE_SIZE]
            at = np.searchsorted(known, grams)
            at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
            there = ranks[at]
            apart = np.where(there < 0, PROFILE_SIZE, np.abs(there - np.arange(len(grams))[:, None])).sum(axis=0)
            nearest = int(np.argmin(apart))
            langs.append(names[nearest])
            each = 1 - apart / (PROFILE_SIZE * len(grams))
            scores.append(float(each[nearest]))
            if named in profiles:
                label_scores[-1] = float(each[names.index(named)])
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(label_scores, pa.float64())],
            ["lang", "score", "label_score"])

    added = {"lang_pred": "lang", "score": "score"} | ({"label_score": "label_score"} if label else {})
    own = [name for name in documents.columns if name not in added]
    labels = F.col(label) if label else F.lit(None).cast("string")
    # Spark would run a deterministic function again for each filter on what it found.
    found = predict.asNondeterministic()(text, labels).alias("_found")
    return documents.select(*own, found).select(
        *own, *(F.col("_found")[field].alias(name) for name, field in added.items()))
