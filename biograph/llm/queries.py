"""Jobs of (spark, base_dir) that apply each operator to the whole of its table.

They return digests beside the operators' own results where those are whole texts or lists,
so that two runs, or another program's results, can be compared row by row.
"""

from __future__ import annotations

import os
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.llm.byte_pairs import decoded_texts, encode_texts, load_vocabulary
from biograph.llm.curve_shards import curve_shards
from biograph.llm.jaccard_join import similar_documents
from biograph.llm.language_id import identify_language, learn_profiles
from biograph.llm.lexical_search import search_documents
from biograph.llm.mixing import mix_sources
from biograph.llm.piece_pairs import decode_pieces, encode_pieces
from biograph.llm.prefix_forest import nearest_vectors
from biograph.llm.private_spans import BASE_KINDS, find_spans, learn_spans
from biograph.llm.repeated_passages import remove_repeats
from biograph.llm.segments import flat_lists, joined_bytes
from biograph.llm.shared import table
from biograph.llm.threshold_topk import top_scores
from biograph.llm.token_alignment import align_tokens
from biograph.llm.web_archive import find_captures, read_records, write_archive

#: A word of a text, for counting.
WORD = r"[^\x20\x09-\x0D]+"


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, identified from its text. A quarter of the documents, chosen by a
    hash of the id, is held out of learning, so that accuracy can be measured on it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    documents = table(spark, base_dir, "documents").withColumn("held_out", held_out)
    profiles = learn_profiles(documents.where("not held_out"), "text", "lang")
    return identify_language(documents.select("doc_id", "held_out", "text"), "text", profiles).drop("text")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    return similar_documents(documents, "doc_id", "text").select("doc_id", "n_shingles", "component_id")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of byte-pair tokens, with SHA-256 digests of the ids and of
    the text decoded from them. The vocabulary lies in the folder TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = table(spark, base_dir, "documents")
    found = documents.select("doc_id", token_digests(encode_texts("text", vocabulary), vocabulary).alias("found"))
    return found.select("doc_id", "found.*")


@lru_cache(maxsize=1)
def decimal_ids(count: int) -> pa.Array:
    """Each id in decimal digits, after a comma."""
    return pa.array([b",%d" % i for i in range(count)], pa.large_binary())


def token_digests(ids: Column, vocabulary: str) -> Column:
    """The number of ids in each list, with SHA-256 digests of the ids and of the text decoded from them.
    All are found where the texts are encoded, so that no ids are sent on."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(lists: pa.Array) -> pa.Array:
        numbers, firsts = flat_lists(lists)
        listed = joined_bytes(decimal_ids(len(load_vocabulary(vocabulary).texts)), numbers, firsts)
        return pa.StructArray.from_arrays([
            pa.array(np.diff(firsts), pa.int64()),
            pa.array([sha256(digits[1:]).hexdigest() for digits in listed], pa.string()),
            pa.array([sha256(text.encode()).hexdigest() for text in decoded_texts(lists, vocabulary)], pa.string()),
        ], ["n_tokens", "ids_sha256", "decoded_sha256"])

    # Spark repeats a deterministic function for each use of its result.
    return digest.asNondeterministic()(ids)


def ids_digest(ids: Column | str) -> Column:
    """SHA-256 of each list's ids as little-endian 32-bit integers."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        ids, firsts = flat_lists(lists)
        data = memoryview(ids.astype("<u4").tobytes())
        return pa.array([sha256(data[4 * start : 4 * end]).hexdigest() for start, end in zip(firsts, firsts[1:])], pa.string())

    return digest(ids)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of sentence-piece ids, begin and end included, with SHA-256 digests of
    the ids and of the text decoded from them. The model lies in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = table(spark, base_dir, "documents").select("doc_id", encode_pieces("text", model).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
        F.sha2(decode_pieces("ids", model), 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the byte-level tokens (A) and the sentence pieces (B) of each document line up, and how common
    their links are in the corpus. The groups of aligned tokens are given as their SHA-256."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    documents = table(spark, base_dir, "documents")
    return align_tokens(documents, "doc_id", "text", *paths, digest=True).withColumnRenamed("groups", "groups_sha256")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row count along a Hilbert curve through source,
    size and id. `size` is the text's bytes plus 8."""
    documents = table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    return curve_shards(documents, ["source", "size", "doc_id"], key="doc_id", shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources with weights 5, 2, 1 repeating."""
    documents = table(spark, base_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    readings = mix_sources(documents, "doc_id", F.col("size"), F.col("source"))
    return (readings.groupBy("row_id", "doc_id", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards")).drop("row_id"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to web archives and read back through the archives' index."""
    pages = table(spark, base_dir, "pages")
    archive = write_archive(pages, "page_id", "url", "html")
    records = read_records(find_captures(archive, pages.select("url")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, found with a forest of hash prefixes."""
    vectors = table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "embedding", k=10)


def top_embedding_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, on components
    in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    usable = F.expr("forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    vectors = table(spark, base_dir, "embeddings").where(usable).select("vec_id", steps.alias("vector"))
    return top_scores(vectors.where("vec_id % 20 = 0"), vectors, "vec_id", "vector", k=20)


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's words after removing passages of 20 words or more that occur earlier."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents, "doc_id", "text").select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data and credentials in each document: counts by kind, a digest of the spans that
    follow fixed patterns, and all spans as kind:start:end."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", find_spans("text", learn_spans(documents, "text")).alias("found"))
    counts = [F.expr(f"cast(size(filter(found, span -> span.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("found", lambda span: span["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by its words."""
    items, documents = table(spark, base_dir, "benchmark"), table(spark, base_dir, "documents")
    return search_documents(items, documents, "item_id", "doc_id", "text", k=10)
