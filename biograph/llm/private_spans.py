"""Find personal data and credentials in whole texts.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed patterns. Credentials
follow none, so a semi-Markov conditional random field finds them: it scores whole candidate spans by
their shape, length, checks and the words before them, and picks the best way to cut a stretch of text
into typed spans and other text, boundaries and types together. Spans have a bounded number of pieces,
so that this takes time in proportion to the text. The field learns all kinds, because they compete for
the same digits, but only adds those that have no pattern.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds with a pattern, in the order in which spans are listed, and the kind that the field adds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

#: Most pieces in a span, and the stretches of text that the field learns from.
SPAN_PIECES, TRAINING_STRETCHES = 12, 3000

#: Characters after which a stretch ends at the next white space.
STRETCH = 2000

#: How many of those stretches hold a marked credential, if there are as many: they may be very rare.
SECRET_STRETCHES = 500

# Digits before an address or dots before a number never change where a leftmost match starts, so the
# searches begin at '@' and at the first digit of a run: time stays in proportion to the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words before a value that mark it as a credential in the training texts.
_SECRET = re.compile(r"""(?i)\b(?:password|passwd|pwd|token|secret|api_?key)["']?\s*[=:]\s*["']?([A-Za-z0-9+/_-]{8,})""")
_SECRET_WORDS = ("password", "passwd", "pwd", "token", "secret", "apikey", "api_key")

#: Text that may hold a span: tokens with a digit, and up to three tokens before them. Values without a
#: digit are read where a credential word stands before them.
_DIGIT_TOKENS = re.compile(r"[0-9]\S*(?:\s\S*[0-9]\S*)*")
_DIGIT = re.compile("[0-9]")
_TOKENS_BEFORE = re.compile(r"(?:\S+\s+){0,3}\S*\Z")
_GAP = re.compile(r"\s")
_PIECE = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the kinds with a pattern, by kind and start; matches that fail their check are dropped."""
    found: list[Span] = []
    last = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            last = match.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part) < 4 and int(part or 0) <= 255 for part in (digits.lstrip("0") for digits in m[0].split(".")))]
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


class SpanModel(NamedTuple):
    """A learned field: feature numbers, and each feature's weight for every kind."""

    features: dict[str, int]
    weights: np.ndarray


def _shape(text: str) -> str:
    return re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "0", re.sub("[A-Za-z]", "a", text)))


def _candidates(text: str) -> tuple[list[re.Match], list[tuple[int, int]], list[list[str]]]:
    """Pieces of a stretch, its candidate spans as piece ranges, and each span's features. A candidate
    holds a digit or is the whole value after a credential word."""
    pieces = list(_PIECE.finditer(text))
    marked = {match.span(1) for match in _SECRET.finditer(text)}
    ranges, features = [], []
    for first, opening in enumerate(pieces):
        if not (opening[0][0].isalnum() or opening[0] in "+("):
            continue
        before = text[max(0, opening.start() - 1) : opening.start()]
        word = next((p[0].lower() for p in pieces[first - 1 : max(-1, first - 5) : -1] if p[0].isalpha()), "") if first else ""
        for last in range(first, min(len(pieces), first + SPAN_PIECES)):
            if last > first and pieces[last].start() - pieces[last - 1].end() > 1:
                break
            own = text[opening.start() : pieces[last].end()]
            if not pieces[last][0].isalnum() or not (any(c.isdigit() for c in own) or (opening.start(), pieces[last].end()) in marked):
                continue
            digits, after = _digits(own), text[pieces[last].end() : pieces[last].end() + 1]
            mixed = own.isalnum() and not own.isdigit() and len(own) >= 8
            ranges.append((first, last + 1))
            features.append(["always", f"shape {_shape(own) if len(own) < 60 else 'long'}"[:40], f"length {len(own).bit_length()}",
                             f"digits {min(len(digits), 20)} {_passes_luhn(digits)}", f"mixed {mixed}", f"before {before}",
                             f"after {after}", f"word {word}", f"word {word} mixed {mixed}"])
    return pieces, ranges, features


def _numbered(features: list[list[str]], numbers: dict[str, int], grow: bool) -> np.ndarray:
    """Features as rows of numbers; 0 stands for one that wasn't learned."""
    if grow:
        return np.array([[numbers.setdefault(f, len(numbers) + 1) for f in row] for row in features])
    return np.array([[numbers.get(f, 0) for f in row] for row in features])


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + float(np.log(np.exp(np.array(values) - top).sum()))


def _learn(stretches: list[tuple[str, list[Span]]], rounds: int = 4, rate: float = 0.3) -> SpanModel:
    """Fit the field by the likelihood of the known spans, summing over all ways to cut each stretch."""
    numbers: dict[str, int] = {}
    known = []
    for text, spans in stretches:
        pieces, ranges, features = _candidates(text)
        if ranges:
            truth = {(start, end): KINDS.index(kind) for kind, start, end in spans}
            gold = np.array([truth.get((pieces[a].start(), pieces[b - 1].end()), -1) for a, b in ranges])
            known.append((len(pieces), ranges, _numbered(features, numbers, grow=True), gold))
    weights = np.zeros((len(numbers) + 1, len(KINDS)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        for count, ranges, rows, gold in known:
            scores = weights[rows].sum(axis=1)
            summed = np.logaddexp.reduce(scores, axis=1)
            ending: list[list[int]] = [[] for _ in range(count + 1)]
            opening: list[list[int]] = [[] for _ in range(count + 1)]
            for at, (a, b) in enumerate(ranges):
                ending[b].append(at)
                opening[a].append(at)
            forward, backward = [0.0] * (count + 1), [0.0] * (count + 1)
            for place in range(1, count + 1):  # a piece outside all spans scores 0
                forward[place] = _log_sum([forward[place - 1], *(forward[ranges[at][0]] + summed[at] for at in ending[place])])
            for place in range(count - 1, -1, -1):
                backward[place] = _log_sum([backward[place + 1], *(backward[ranges[at][1]] + summed[at] for at in opening[place])])
            around = np.array([forward[a] + backward[b] for a, b in ranges]) - forward[count]
            change = -np.exp(scores + around[:, None])
            change[gold >= 0, gold[gold >= 0]] += 1
            for column in range(rows.shape[1]):
                np.add.at(squares, rows[:, column], change**2)
            for column in range(rows.shape[1]):
                np.add.at(weights, rows[:, column], rate * change / np.sqrt(squares[rows[:, column]]))
    weights[0] = 0
    return SpanModel(numbers, weights)


def _best_spans(text: str, model: SpanModel) -> list[Span]:
    """The best way to cut a stretch into spans and other text."""
    pieces, ranges, features = _candidates(text)
    if not ranges:
        return []
    scores = model.weights[_numbered(features, model.features, grow=False)].sum(axis=1)
    kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
    best, chosen = [0.0] * (len(pieces) + 1), [-1] * (len(pieces) + 1)
    order = iter(sorted(range(len(ranges)), key=lambda at: ranges[at][1]))
    at = next(order, None)
    for place in range(1, len(pieces) + 1):
        best[place] = best[place - 1]
        while at is not None and ranges[at][1] == place:
            if (total := best[ranges[at][0]] + tops[at]) > best[place]:
                best[place], chosen[place] = total, at
            at = next(order, None)
    spans, place = [], len(pieces)
    while place:
        if (at := chosen[place]) >= 0:
            a, b = ranges[at]
            spans.append((KINDS[kinds[at]], pieces[a].start(), pieces[b - 1].end()))
            place = a
        else:
            place -= 1
    return spans[::-1]


def _stretches(text: str) -> Iterator[tuple[int, str]]:
    """Parts of a text that may hold a span the patterns don't know, with their place. They never cut a
    value without white space, however long it is. The ends of a part may be read again as the context of
    the next one."""
    last = 0
    for match in _DIGIT_TOKENS.finditer(text):
        start, end = match.span()
        while start > last and not text[start - 1].isspace():
            start -= 1
        while start < end:
            before = max(last, start - 100)
            first = before + _TOKENS_BEFORE.search(text[before:start]).start()
            gap = _GAP.search(text, start + STRETCH, end)
            stop = gap.start() if gap else end
            yield first, text[first:stop]
            start, last = stop + 1, first
        last = end
    lower = text.lower()  # most texts have no credential word, and plain searches tell so quickly
    for match in _SECRET.finditer(text) if any(word in lower for word in _SECRET_WORDS) else ():
        if not _DIGIT.search(match[1]):
            yield match.start(), match[0]


def learn_spans(documents: DataFrame, text: str) -> SpanModel:
    """Learn the field from stretches of the documents.

    The patterns, and for credentials the words before a value, mark the spans to learn from. Reads up
    to SECRET_STRETCHES stretches with a marked credential, and others up to TRAINING_STRETCHES in all,
    each time those with the lowest hash. Without any, the field finds nothing.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part for value in batch["text"].to_pylist() for _, part in _stretches(value)]
            secret = [_SECRET.search(part) is not None for part in found]
            yield pa.record_batch({"part": pa.array(found, pa.string()), "secret": pa.array(secret, pa.bool_())})

    texts = documents.select(F.col(text).alias("text")).where("text is not null")
    parts = texts.mapInArrow(mark, "part string, secret boolean").distinct().orderBy(F.xxhash64("part"), "part")
    sample = parts.where("secret").limit(SECRET_STRETCHES).collect()
    sample += parts.where("not secret").limit(TRAINING_STRETCHES - len(sample)).collect()
    sample.sort(key=lambda row: zlib.crc32(row["part"].encode()))  # both kinds mixed, in a fixed order
    return _learn([(part, [*pattern_spans(part), *(("secret", *m.span(1)) for m in _SECRET.finditer(part))]) for part, _ in sample])


def _spans_of(value: str, model: SpanModel) -> list[Span]:
    """All spans of a text, by kind and start."""
    spans = pattern_spans(value)
    taken, added = [(start, end) for _, start, end in spans], []
    for place, part in _stretches(value):
        for kind, start, end in _best_spans(part, model):
            start, end = start + place, end + place
            if kind not in BASE_KINDS and all(end <= a or b <= start for a, b in taken):
                added.append((kind, start, end))
                taken.append((start, end))
    return spans + sorted(added)


def _masked(value: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first one's."""
    parts, last = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= last:
            parts += [value[last:start], f"[{kind}]"]
        last = max(last, end)
    return "".join(parts) + value[last:]


def find_spans(text: Column | str, model: SpanModel) -> Column:
    """All spans of a text as an array of (kind, start, end), by kind in the order of KINDS, then start.

    Places are code points; the end is exclusive. A null or empty text has none. Pattern spans of
    different kinds may overlap; an added span never overlaps another one.
    """

    def find(texts: pa.Array) -> pa.Array:
        rows = [_spans_of(value, model) if value else [] for value in texts.to_pylist()]
        named = [[{"kind": kind, "start": start, "end": end} for kind, start, end in spans] for spans in rows]
        return pa.array(named, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(find, "array<struct<kind: string, start: int, end: int>>")(text)


def mask_spans(text: str, spans: str) -> Column:
    """The text with each of the found spans replaced by its kind in brackets; of overlapping spans, the
    first one's. A null text stays null, and null spans are none."""

    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), found.to_pylist())
        return pa.array([value and _masked(value, [(s["kind"], s["start"], s["end"]) for s in own or []]) for value, own in rows], pa.string())

    return F.arrow_udf(mask, "string")(text, spans)


def mask_private(text: str, model: SpanModel) -> Column:
    """The text with all its spans masked, found and replaced in one step."""

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([value and _masked(value, _spans_of(value, model)) for value in texts.to_pylist()], pa.string())

    return F.arrow_udf(mask, "string")(text)
