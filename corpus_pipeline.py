"""Prepare a corpus for training: identify languages, drop near copies, mask private data, mix the
sources and encode the texts.

Each stage is a function of (spark, docs, base_dir) that works on all documents the stage before it
kept. `run` applies them to a folder's `documents` table, writing every stage's result as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.llm.byte_pairs import encode_texts
from biograph.llm.jaccard_join import link_documents
from biograph.llm.language_id import UNKNOWN, identify_language, learn_profiles
from biograph.llm.mixing import mix_sources
from biograph.llm.private_spans import learn_spans, mask_private
from biograph.llm.shared import table, use_small_batches
from biograph.session import keep

#: Most keys of near copies that are sent to every executor; more are joined by a shuffle.
SENT_IDS = 1_000_000

#: A text's score for its label, as a share of that for the nearest language, below which the label is wrong.
#: Short texts, mixed ones and labels for much the same language (`en` and `en-GB`) score higher.
LIKE_LABEL = 0.85


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose text is in the language they are labelled with, and fill in missing languages
    if any document has one to learn from. Documents without a letter (null and empty texts among them)
    are dropped, and so are those whose whole text clearly reads as another language than their label:
    they would pass for examples of it. Repeated rows are treated alike."""
    use_small_batches(spark)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    # The whole row travels as one column, so that none of its own columns can clash.
    rows = lettered.select(F.struct("*").alias("row"), "text", "lang")
    found = identify_language(rows, "text", learn_profiles(docs, "text", "lang"), "lang")
    kept = found.where(F.coalesce(F.col("label_score") >= LIKE_LABEL * F.col("score"), F.lit(True)))
    filled = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(UNKNOWN))).alias("lang")
    return kept.select(*(filled if name == "lang" else F.col("row")[name].alias(name) for name in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or any fixed one
    if none has an id. Ids may be missing or repeated, so a row is known by its id and text."""
    use_small_batches(spark)
    row = F.xxhash64("doc_id", "text")
    grouped = link_documents(docs.select("doc_id", "text", row.alias("_row")), "text").where("n_shingles > 0")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    members = keep(grouped.select("group", "_row", order.alias("place")), "similar")
    firsts = members.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = keep(members.join(firsts, "group").where("place != first").select("_row").distinct(), "copies")
    kept = docs.withColumn("_row", row).join(F.broadcast(copies) if copies.count() <= SENT_IDS else copies, "_row", "left_anti")
    repeated = members.groupBy("_row").count().where("count > 1").limit(1).count()
    return (kept.dropDuplicates(["doc_id", "text"]) if repeated else kept).select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind in brackets. Null and empty texts
    stay as they are, texts of any length are read whole, and repeated rows are masked alike."""
    use_small_batches(spark)
    masked = docs.withColumn("text", mask_private("text", learn_spans(docs, "text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources have their target shares of all words.
    The document in which a source's share ends is taken if most of it lies inside. Each file is in
    random order. Documents without a word are left out; a null source is a source of its own, and
    repeated rows are documents of their own."""
    words = F.coalesce(F.regexp_count("row.text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    # The text is part of the key, so that documents without an id have a fixed order too.
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    readings = mix_sources(keyed, "key", words, F.col("row.source")).where("words > 0 and 2 * words >= size")
    return readings.sortWithinPartitions("position").select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts with the byte-pair vocabulary in the folder TOKENIZER_DIR. A null or empty text has no ids."""
    use_small_batches(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = docs.select("doc_id", "lang", "source", encode_texts("text", vocabulary).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_similar),
    ("private data", mask_private_data),
    ("mixing", mix_by_weight),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to a folder's documents."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
