"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from corpus_pipeline import encode_documents, keep_known_languages, keep_one_of_similar, mask_private_data, mix_by_weight

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed, count):
    """Word salad, with uneven spacing."""
    rng = random.Random(seed)
    return "  ".join(f"{rng.choice('abcdefgh')}{rng.randrange(1000)}" for _ in range(count)) + "\n"


def documents(spark, rows):
    return spark.createDataFrame([(key, text, "en", source, len(text)) for key, text, source in rows], SCHEMA)


@pytest.mark.parametrize("each", [1, 20])
def test_mixed_texts_are_whole_and_sources_near_their_targets(spark, each):
    rows = [(3 * i + at, invented(3 * i + at, 40), source) for i in range(each) for at, source in enumerate("abc")]
    mixed = mix_by_weight(spark, documents(spark, rows), "").collect()
    assert {(row.doc_id, row.text, row.source) for row in mixed} <= set(rows)
    assert all(row.n_chars == len(row.text) for row in mixed)
    counts = Counter(row.source for row in mixed)
    for source, weight in zip("abc", (5, 2, 1)):
        assert abs(counts[source] - 3 * each * weight / 8) <= 0.5


def test_mix_keeps_documents_without_id_and_repeated_rows(spark):
    rows = [(None, invented(i, 30), "a") for i in range(5)] + [(7, invented(7, 30), "a")] * 3 + [(8, invented(8, 30), "a")]
    mixed = mix_by_weight(spark, documents(spark, rows), "").collect()
    assert Counter((row.doc_id, row.text, row.source) for row in mixed) == Counter(rows)


def test_one_of_each_group_of_near_copies_stays(spark):
    first, second, third = (invented(i, 60) for i in (1, 2, 3))
    clean = [(5, invented(5, 60), "a"), (5, invented(6, 60), "a"), (None, invented(7, 60), "a"), (None, invented(8, 60), "a")]
    copies = [(3, first, "a"), (5, first + "end", "a"), (None, first, "a"), (9, third, "a"), (9, third, "a")]
    unnamed = [(None, second, "a"), (None, second, "a"), (None, second + "end", "a"), (None, second + "other end", "a")]
    kept = keep_one_of_similar(spark, documents(spark, clean + copies + unnamed), "").collect()
    left = Counter((row.doc_id, row.text, row.source) for row in kept)
    assert sum(left[row] for row in set(unnamed)) == 1
    assert left - Counter(unnamed) == Counter([*clean, copies[0], copies[3]])


@pytest.mark.parametrize("lang", [None, "en"])
def test_only_texts_without_letters_are_dropped_as_unknown(spark, lang):
    texts = ["the cat and the dog", "漢字", "é", "12 +- 3", "", None]
    rows = [(i, text, lang if i == 0 else None, "a", 0) for i, text in enumerate(texts)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((row.doc_id, row.lang) for row in kept) == [(i, lang) for i in range(3)]


def test_texts_in_another_language_than_their_label_are_dropped(spark):
    # Texts made up for the test.
    english = "the cat and the dog went with the other animals through the woods and then they slept"
    french = "le chat et le chien sont partis avec les autres animaux dans les bois et puis ils ont dormi"
    rows = [(i, f"{text} {i}", lang, "a", 0) for i, (text, lang) in enumerate([(english, "en"), (french, "fr")] * 10)]
    odd = [(20, english, "fr", "a", 0), (21, french, None, "a", 0), (22, "animal", "fr", "a", 0)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows + odd, SCHEMA), "").collect()
    assert sorted((row.doc_id, row.lang) for row in kept) == [(i, "en" if i % 2 == 0 else "fr") for i in range(20)] + [
        (21, "fr"), (22, "fr")]


def test_stages_keep_the_columns_of_the_corpus(spark):
    # Columns with the names that the operators use for their own results.
    names = ["score", "lang_pred", "size", "source_size", "target", "pass", "words", "shard", "position", "row_id", "key", "row"]
    docs = documents(spark, [(i, invented(i, 40), "a") for i in range(8)]).selectExpr("*", *(f"doc_id + {i} as {name}" for i, name in enumerate(names)))
    expected = sorted(map(tuple, docs.collect()))
    for stage in (keep_known_languages, keep_one_of_similar, mask_private_data, mix_by_weight):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == expected


def test_private_data_is_masked_and_texts_encoded(spark):
    # The address is made up for the test.
    docs = documents(spark, [(1, "write to ann.b@mail.example now", "a"), (2, "", "a")])
    masked = mask_private_data(spark, docs, "").orderBy("doc_id").collect()
    assert [(row.text, row.n_chars) for row in masked] == [("write to [email] now", 20), ("", 0)]
    assert [row.n_tokens for row in encode_documents(spark, docs, "").orderBy("doc_id").collect()] == [10, 0]
