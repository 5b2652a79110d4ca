"""Spark session settings and the shared work folder.

Every job that writes a table (the graph store, the profile store, a stream's
state) writes under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster. Only a local session may fall
back to a fresh temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE re-plans joins at runtime from measured
# shuffle sizes (broadcasting only a side that really is small, splitting skewed
# partitions), so no join in the library forces a broadcast of data that grows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE packs small shuffles into partitions of at least this size. Joins
    # that fan out (one anatomy to all the diseases located there) produce many
    # times their input, so a small floor keeps such stages spread over all
    # cores; large shuffles are sized by data per core and are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "biograph", extra: dict | None = None) -> SparkSession:
    """A session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use.

    Reads ``spark.checkpoint.dir``. Where it is unset, a local session gets a
    new temporary folder; any other session must be given a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset; point it at a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="biograph-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept under the checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path, never used before, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def keep(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and return it read back.

    What follows starts from the written files, so a lost executor costs no earlier
    stage, and steps with side effects or random order run exactly once.
    """
    path = new_work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
