"""Reading the input tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of at most 8 MB, unless the session has chosen a size.
    Texts are long, and workers keep the memory that their largest batch took."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, 8 << 20)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with all its columns."""
    use_small_batches(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
