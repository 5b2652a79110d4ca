"""Text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from biograph.llm.byte_pairs import byte_symbols, decode_ids, encode_texts
from biograph.llm.jaccard_join import similar_documents
from biograph.llm.language_id import identify_language, learn_profiles
from biograph.llm.lexical_search import search_documents
from biograph.llm.piece_pairs import decode_pieces, encode_pieces
from biograph.llm.private_spans import _stretches, find_spans, learn_spans, mask_spans, pattern_spans
from biograph.llm.repeated_passages import remove_repeats
from biograph.llm.token_alignment import align_tokens
from tests.conftest import data_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, n_words int, id string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """Invented word salad with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    fresh = lambda n: " ".join(rng.choice("abcdefghijklmno") + str(rng.randrange(300)) for _ in range(n))
    passage, base = fresh(45), fresh(120)
    texts = [fresh(rng.randrange(1, 150)) for _ in range(40)] + [base, base, base.upper()]
    for changes in (1, 2, 3, 4, 5, 6):
        changed = base.split()
        for _ in range(changes):
            changed[rng.randrange(len(changed))] = "other"
        texts.append(" ".join(changed))
    texts += [f"{fresh(20)} {passage}\n{fresh(9)}", f"{passage} {passage}", passage, "La " * 90, fresh(6000) + " " + passage]
    texts += [None, "", " \t\n", "one two", "one two", "a b c d e", "x" * 50_000, "é ü 漢字 \x1c end"]
    short = " ".join(f"s{i}" for i in range(24))
    return texts + [short, short + " s24", short + " s24 s25", "s0 " + short]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, 0, "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows + [rows[-1], (None, "no id here", 0, "x")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_ids_equal_the_tokenizer_and_decode_to_the_text(documents, nothing):
    texts = documents.unionByName(documents.sparkSession.createDataFrame(
        [(900, "a<|endoftext|>b  <|endoftext|>", 0, ""), (901, "don't I'LL ²³½ \x85\x1d ﻿😀", 0, "")], SCHEMA))
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = texts.withColumn("ids", encode_texts("text", VOCABULARY)).withColumn("back", decode_ids("ids", VOCABULARY)).collect()
    for row in rows:
        assert row["ids"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")
    assert nothing.select(encode_texts("text", VOCABULARY)).count() == 0


def character_salad(count):
    """Made-up texts that mix spaces, line ends, word parts, signs and strings of special tokens."""
    rng = random.Random(13)
    parts = [" ", "  ", "\n", "\t", "\x85", "\xa0", "　", "'s", "'re", "'", "don't", "a", "thing", "ción", "é", "漢字", "12", "½",
             "--", "▁", "\0", "<s>", "<unk>", "<0x0A>", "😀", " " * 40, "=" * 30, "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(count)]


def test_texts_are_encoded_once_for_all_uses_of_their_ids(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = documents.select(encode_texts("text", path).alias("ids"))
    plan = ids.select(F.size("ids"), decode_ids("ids", path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encode(text") == 1


def test_ids_of_character_salad_equal_the_tokenizers(spark):
    texts = character_salad(5000) + [None, "", "ab" * 20_000]
    tokenizer, processor = Tokenizer.from_file(VOCABULARY), SentencePieceProcessor(model_file=PIECE_MODEL)
    asked = spark.createDataFrame([(i, text, 0, "") for i, text in enumerate(texts)], SCHEMA).select(
        "text", encode_texts("text", VOCABULARY).alias("tokens"), encode_pieces("text", PIECE_MODEL).alias("pieces"),
        encode_pieces("text", PIECE_MODEL, ends=False).alias("bare"))
    rows = asked.select("*", decode_pieces("pieces", PIECE_MODEL).alias("back")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert row.tokens == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.bare == processor.encode(text) and row.pieces == [1, *row.bare, 2]
        assert row.back == processor.decode(row.pieces)


def test_pieces_of_whole_documents(documents, nothing):
    processor = SentencePieceProcessor(model_file=PIECE_MODEL)
    rows = documents.withColumn("ids", encode_pieces("text", PIECE_MODEL)).withColumn("back", decode_pieces("ids", PIECE_MODEL)).collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert row.ids == processor.encode(row.text or "", add_bos=True, add_eos=True) and row.back == (row.text or "")
    assert nothing.select(encode_pieces("text", PIECE_MODEL)).count() == 0
    odd = documents.sparkSession.createDataFrame([(None,), ([],), ([0, 306],), ([1, 35 + 3, 2],)], "ids array<int>")
    assert [row[0] for row in odd.select(decode_pieces("ids", PIECE_MODEL)).collect()] == ["", "", " ⁇  th", "#"]


def aligned_by_brute_force(rows):
    """Rows of (key, text), aligned byte by byte with the tokenizers' own libraries."""
    tokenizer, processor = Tokenizer.from_file(VOCABULARY), SentencePieceProcessor(model_file=PIECE_MODEL)
    tokenizer.encode_special_tokens = True
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    bytes_a = lambda i: bytes(byte_of[sign] for sign in tokenizer.id_to_token(i))
    bytes_b = lambda i: bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i) else processor.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for key, text in rows:
        a = [(i, bytes_a(i)) for i in (tokenizer.encode(" " + text, add_special_tokens=False).ids if text else [])]
        b = [(i, bytes_b(i)) for i in (processor.encode(text) if text else [])]
        whole = f" {text}".encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        ends_a, ends_b = ([sum(len(t) for _, t in side[: n + 1]) for n in range(len(side))] for side in (a, b))
        groups, links, start = [], [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            inside = [[(i, e - len(t), e) for (i, t), e in zip(side, ends) if start < e <= end] for side, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(",".join(str(i) for i, _, _ in side) for side in inside))
            links += [(i, j) for i, s, e in inside[0] for j, t, f in inside[1] if max(s, t) < min(e, f)]
            start = end
        found.append((key, len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(pair for row in found for pair in set(row[4]))
    most = defaultdict(int)
    for (i, _), count in counts.items():
        most[i] = max(most[i], count)
    return sorted(((key, n_a, n_b, n_groups, len(links), groups, sum(counts[pair] == most[pair[0]] for pair in links),
                    sum(counts[pair] for pair in links)) for key, n_a, n_b, n_groups, links, groups in found), key=str)


def test_aligned_tokens_equal_brute_force(documents, nothing):
    salad = [(1000 + i, text, 0, "") for i, text in enumerate(character_salad(300))]
    short = documents.where("text is null or length(text) < 2000").unionByName(documents.sparkSession.createDataFrame(salad, SCHEMA))
    found = align_tokens(short, "doc_id", "text", VOCABULARY, PIECE_MODEL).collect()
    assert sorted(map(tuple, found), key=str) == aligned_by_brute_force([(row.doc_id, row.text) for row in short.collect()])
    assert align_tokens(nothing, "doc_id", "text", VOCABULARY, PIECE_MODEL).count() == 0
    named = short.where("doc_id = 3").select(F.col("text").alias("block"), F.lit("x").alias("keys"))
    assert align_tokens(named, "keys", "block", VOCABULARY, PIECE_MODEL).first().n_a > 0


def ranked_by_brute_force(queries, documents, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(key, Counter(terms(text))) for key, text in documents]
    n, total = sum(bool(own) for _, own in held), sum(own.total() for _, own in held)
    df = Counter(term for _, own in held for term in own)
    found = []
    for item, text in queries:
        rows = []
        for key, own in held:
            m = 25 + 75 * own.total() * n // total
            score = sum(int(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m)) for t in terms(text) if own[t])
            rows += [(-score, key is None, key or 0)] if score else []
        found += [(item, rank + 1, None if unnamed else key, -score) for rank, (score, unnamed, key) in enumerate(sorted(rows)[:k])]
    return sorted(found, key=str)


def test_ranked_documents_equal_brute_force(documents, nothing):
    spark, rows = documents.sparkSession, documents.select("doc_id", "text").collect()
    asked = [row.text for row in rows if row.text and len(row.text) < 900] + ["other other OTHER é", "漢字", "nowhere", "", None, "a0 b1", "a0 b1"]
    queries = [(i // 2 * 2 if i % 7 else None, text) for i, text in enumerate(asked * 9)]  # more queries than one bundle holds
    found = search_documents(spark.createDataFrame(queries, "item long, text string"), documents, "item", "doc_id", "text", k=5)
    assert found.columns == ["item", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranked_by_brute_force(queries, rows, 5)
    few = spark.createDataFrame(queries[:3], "score long, text string")
    assert search_documents(few, nothing, "score", "doc_id", "text").count() == 0
    assert search_documents(few.limit(0), documents, "score", "id", "text").count() == 0


def similar_by_brute_force(rows):
    sets = []
    for _, text in rows:
        own = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    groups = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                groups = [groups[b] if g == groups[a] else g for g in groups]
    least = {g: min((rows[i][0] for i in range(len(rows)) if groups[i] == g and rows[i][0] is not None), default=None) for g in groups}
    return sorted(((key, len(s), least[g]) for (key, _), s, g in zip(rows, sets, groups)), key=str)


def test_similar_documents_equal_brute_force(documents, nothing):
    found = similar_documents(documents, "doc_id", "text")
    assert found.columns == ["doc_id", "text", "n_words", "id", "n_shingles", "component_id"]
    got = sorted((tuple(row) for row in found.select("doc_id", "n_shingles", "component_id").collect()), key=str)
    assert got == similar_by_brute_force([(row.doc_id, row.text) for row in documents.select("doc_id", "text").collect()])
    assert similar_documents(nothing, "doc_id", "text").count() == 0


def test_removed_passages_equal_brute_force(documents, nothing):
    rows = [(row.doc_id, words(row.text)) for row in documents.collect()]
    order = lambda key: (key is None, key or 0)
    first = {}
    for key, own in rows:
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            first[window] = min(first.get(window, (order(key), i)), (order(key), i))
    expected = []
    for key, own in rows:
        gone = {j for i in range(len(own) - 19) if first[tuple(own[i : i + 20])] < (order(key), i) for j in range(i, i + 20)}
        expected.append((key, len(own), len(gone), " ".join(word for j, word in enumerate(own) if j not in gone)))
    found = remove_repeats(documents, "doc_id", "text").select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert remove_repeats(nothing, "doc_id", "text").count() == 0


def test_language_of_held_out_documents(spark, nothing):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = learn_profiles(documents.where(~held_out), "text", "lang")
    found = identify_language(documents.where(held_out), "text", profiles)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None, 0, ""), (2, "", 0, ""), (3, "12 +- 3", 0, ""), (4, "the and of " * 30_000, 0, "")], SCHEMA)
    assert [row.lang_pred for row in identify_language(odd, "text", profiles).orderBy("doc_id").collect()] == ["und"] * 3 + ["en"]
    assert learn_profiles(nothing.withColumn("lang", F.lit("en")), "text", "lang") == {}
    assert identify_language(odd, "text", {}).where("lang_pred = 'und' and score = 0").count() == 4


def test_letters_and_rare_languages(spark):
    # Invented words; one language has few documents among many.
    rng = random.Random(17)
    text = lambda signs: " ".join("".join(rng.choices(signs, k=5)) for _ in range(30))
    rows = [(i, text("abcdef"), 0, "many") for i in range(300)] + [(i, text("uvwxyz"), 0, "few") for i in range(2)]
    profiles = learn_profiles(spark.createDataFrame(rows, SCHEMA), "text", "id")
    assert sorted(profiles) == ["few", "many"]
    odd = spark.createDataFrame([(0, "\u0130", 0, ""), (1, "\u0301", 0, ""), (2, "vwx zyx", 0, "")], SCHEMA)
    found = [row.lang_pred for row in identify_language(odd, "text", profiles).orderBy("doc_id").collect()]
    assert found[0] in profiles and found[1:] == ["und", "few"]


def test_cards_and_phones_equal_plain_searches():
    luhn = lambda digits: sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, digits[::-1]))) % 10 == 0
    count = lambda text: re.sub("[^0-9]", "", text)
    rng = random.Random(6)
    for _ in range(20_000):  # made-up digit salad
        text = "".join(rng.choice("0123456789012345678901234567890123456789-- +().x") for _ in range(60))
        cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        expected = [("card", *m.span()) for m in cards if 13 <= len(count(m[0])) <= 19 and luhn(count(m[0]))]
        expected += [("phone", *m.span()) for m in phones if 9 <= len(count(m[0])) <= 15]
        assert [span for span in pattern_spans(text) if span[0] in ("card", "phone")] == expected
    assert pattern_spans(f"{'0' * 5000}1.2.3.4 {'9' * 5000}.2.3.4") == [("ip", 0, 5007)]


def test_pattern_spans_equal_plain_searches():
    rng = random.Random(5)
    for _ in range(20_000):  # made-up character salad
        text = "".join(rng.choice("aB1@@..+-( )0059 %é") for _ in range(50))
        mails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        places = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        expected = [("email", *m.span()) for m in mails]
        expected += [("ip", *m.span()) for m in places if all(int(part) <= 255 for part in m[0].split("."))]
        assert [span for span in pattern_spans(text) if span[0] in ("email", "ip")] == expected


def test_the_field_finds_credentials_it_has_not_seen(spark, nothing):
    # All names, numbers and credentials here are made up for the test.
    rng = random.Random(3)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24)) + "0a"
    rows = [(i, f"some words here password={secret()} and more than {rng.randrange(99)} words", 0, "") for i in range(200)]
    model = learn_spans(spark.createDataFrame(rows, SCHEMA), "text")
    value = secret()
    text = f"write to ann.b@mail.example or log in with password={value} on 3 May"
    odd = spark.createDataFrame([(1, text, 0, ""), (2, None, 0, ""), (3, "", 0, ""), (4, "7" * 100_000, 0, "")], SCHEMA)
    found = odd.withColumn("spans", find_spans("text", model)).withColumn("masked", mask_spans("text", "spans")).orderBy("doc_id").collect()
    assert found[0].masked == "write to [email] or log in with password=[secret] on 3 May"
    assert [row.masked for row in found[1:3]] == [None, ""] and not found[1].spans and not found[2].spans
    # A credential stays whole at any place of a long line of numbers, and with a long start without digits.
    for fill in range(1960, 2010):
        line = f"{'12 ' * (fill // 3)}{'1' * (fill % 3)} password={value} and 3 more"
        spans = [span for _, part in _stretches(line) for span in [part.find(value)] if span >= 0]
        assert spans, fill
    long = "a" * 300 + value
    assert [text for _, text in _stretches(f"so password={long} is it")] == [f"so password={long}"]
    empty = learn_spans(nothing, "text")
    assert odd.select(F.size(find_spans("text", empty)).alias("n")).orderBy(F.desc("n")).first().n == 1


def test_rare_credentials_are_learned_among_many_numbers(spark):
    # All numbers and credentials here are made up for the test.
    rng = random.Random(9)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24)) + "0a"
    plain = [(i, f"in {rng.randrange(1800, 2000)} about {rng.randrange(10**6)} people of town {i} sold part b{i}x for {i % 97} coins", 0, "")
             for i in range(40_000)]
    values = [secret() for _ in range(4)]
    told = [(100_000 + i, f"some words here password={value} and more words", 0, "") for i, value in enumerate(values)]
    documents = spark.createDataFrame(plain + told, SCHEMA).repartition(8)
    found = documents.withColumn("spans", find_spans("text", learn_spans(documents, "text")))
    masked = found.where("size(spans) > 0").select("doc_id", mask_spans("text", "spans").alias("text")).collect()
    assert sorted(map(tuple, masked)) == [(100_000 + i, "some words here password=[secret] and more words") for i in range(4)]


@pytest.mark.parametrize("lettered", [0, 20])
def test_credentials_of_letters_only_are_found(spark, lettered):
    # All credentials here are made up for the test.
    rng = random.Random(11)
    value = lambda signs: "".join(rng.choice(signs) for _ in range(20))
    rows = [(i, f"some words here password={value('abcdefgh' if i < lettered else 'abcdef0123456789')} and more than {i} words", 0, "")
            for i in range(200)]
    model = learn_spans(spark.createDataFrame(rows, SCHEMA), "text")
    texts = ["log in with password=horsebatterystaple today", "the password=horsebatterystaple 12 times", "a password is a word, said all 12"]
    asked = spark.createDataFrame([(i, text, 0, "") for i, text in enumerate(texts)], SCHEMA)
    masked = asked.withColumn("spans", find_spans("text", model)).select("doc_id", mask_spans("text", "spans").alias("text"))
    assert [row.text for row in masked.orderBy("doc_id").collect()] == [
        "log in with password=[secret] today", "the password=[secret] 12 times", texts[2]]
