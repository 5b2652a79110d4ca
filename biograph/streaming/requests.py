"""Streams over user lookup requests landing in a folder.

* Answers: profile requests answered once per request_id from the stored
  profile dump. Redelivered rows are dropped by streaming deduplication on
  request_id, whose state keeps every id seen, so a copy is dropped however
  late it comes; the exactly-once Parquet sink records what was written.
* Hourly counts: distinct requests per UTC hour of request time and action.
  A request counts however late it comes, so deduplication keeps every id seen
  here too (in RocksDB, on disk); the per-hour counts are small and kept whole,
  and each micro-batch publishes the full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.functions.ids import clean_ref
from biograph.functions.lists import split_names
from biograph.operators.profiles import PROFILE_FIELDS
from biograph.schema import LOOKUP_REQUESTS

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps large streaming state (such as every request id seen) in RocksDB
    instead of executor memory, unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, _ROCKSDB)


def request_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lookup requests as a stream over a landing folder. Each micro-batch takes all
    files that have landed, so the parts of one delivery never make each other late."""
    return spark.readStream.schema(LOOKUP_REQUESTS).parquet(landing_dir)


def profile_answers(requests: DataFrame, dump: DataFrame) -> DataFrame:
    """Profile requests with a non-blank cleaned id, once per request_id, with
    the dump's profile: name (null if no hash 'disease:' + id) and the three
    lists split on ',' in stored order."""
    asked = (requests.where(F.col("action") == "profile")
             .withColumn("id", clean_ref(F.col("disease_ref")))
             .where(F.col("id").isNotNull())
             .dropDuplicates(["request_id"])
             .withColumn("hash_key", F.concat(F.lit("disease:"), F.col("id"))))
    stored = dump.select("hash_key", "name", *PROFILE_FIELDS)
    return (asked.join(stored, "hash_key", "left")
            .select("request_id", "id", "name", *[split_names(F.col(f), ",").alias(f) for f in PROFILE_FIELDS]))


def answer_requests(spark: SparkSession, landing_dir: str, dump: DataFrame, output_path: str,
                    checkpoint_path: str) -> DataFrame:
    """Answers every request now in the landing folder and returns all answers
    written so far; a later call continues from the checkpoint."""
    use_rocksdb_state(spark)
    answers = profile_answers(request_stream(spark, landing_dir), dump)
    query = (answers.writeStream.format("parquet")
             .option("path", output_path).option("checkpointLocation", checkpoint_path)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output_path)


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Distinct requests per (hour of requested_at, action), late rows included and
    redeliveries counted once."""
    return (requests.dropDuplicates(["request_id"])
            .groupBy(F.window("requested_at", "1 hour"), "action")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("window.start").alias("window_start"), "action", "requests"))


def count_requests(spark: SparkSession, landing_dir: str, output_path: str, checkpoint_path: str) -> DataFrame:
    """Maintains hourly request counts over the landing folder and returns the
    latest published table."""
    use_rocksdb_state(spark)

    def publish(df: DataFrame, epoch: int) -> None:
        (df.withColumn("epoch", F.lit(int(epoch)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(output_path))

    query = (hourly_counts(request_stream(spark, landing_dir)).writeStream
             .outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    published = spark.read.parquet(output_path)
    last = published.agg(F.max("epoch")).first()[0]
    return published.where(F.col("epoch") == last).select("window_start", "action", "requests")
