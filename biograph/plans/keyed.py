"""Tables of keyed rows that change in small steps.

A key's hash picks its bucket, and every write adds one version: a new folder
with a subfolder for each bucket it touches. Adding or replacing rows reads
only the buckets that the new keys fall into and writes only the rows that
differ, so its cost follows the change and not the table.

A version counts once its row is in ``log/``. That row appears whole or not at
all, so readers never see half a write, and a run that stops earlier leaves
only a folder that nobody reads. One run may write at a time.

``compact`` joins a bucket's versions into one. The folders it replaces are no
longer read; ``unused_folders`` lists them for the storage's own clean-up.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biograph.sources.tables import read_if_written

_LOG = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("buckets", T.IntegerType(), False),
    T.StructField("written", T.ArrayType(T.IntegerType()), False),
    T.StructField("cleared", T.ArrayType(T.IntegerType()), False),
    T.StructField("replaces", T.BooleanType(), False),
    T.StructField("label", T.StringType()),
])


class KeyedTable:
    """Rows of ``schema``, one for each value of the ``key`` columns. ``buckets``
    counts for a new table; a stored one keeps the number it was made with."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], buckets: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.values = [c for c in schema.names if c not in key]
        self._new_buckets = buckets

    # --- the log: one row for each write -------------------------------------
    def _log(self) -> list:
        rows = read_if_written(self.spark, f"{self.path}/log", _LOG).collect()
        return sorted(rows, key=lambda row: row["version"])

    def _buckets(self, log: list) -> int:
        return log[-1]["buckets"] if log else self._new_buckets

    @staticmethod
    def _live(log: list) -> dict[int, list]:
        """The log rows whose files are still read, for each bucket, oldest first."""
        live: dict[int, list] = {}
        for row in log:
            for bucket in row["cleared"]:
                live.pop(bucket, None)
            for bucket in row["written"]:
                live.setdefault(bucket, []).append(row)
        return live

    def labels(self) -> set[str]:
        """The labels given to published writes."""
        return {row["label"] for row in self._log() if row["label"] is not None}

    def unused_folders(self) -> list[str]:
        """Folders of published writes that later writes have replaced."""
        log = self._log()
        live = {(row["version"], bucket) for bucket, rows in self._live(log).items() for row in rows}
        return [self._folder(row["version"], bucket) for row in log for bucket in row["written"]
                if (row["version"], bucket) not in live]

    # --- reading -------------------------------------------------------------
    def _folder(self, version: str, bucket: int) -> str:
        return f"{self.path}/rows/version={version}/bucket={bucket}"

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("version", T.StringType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*folders)

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of those named. Only buckets in which
        a later write replaced rows are grouped by key; the others are plain scans."""
        return self._read(self._log(), buckets)

    def _read(self, log: list, buckets: set[int] | None) -> DataFrame:
        plain, replaced = [], []
        for bucket, rows in self._live(log).items():
            if buckets is None or bucket in buckets:
                group = replaced if any(row["replaces"] for row in rows[1:]) else plain
                group.extend(self._folder(row["version"], bucket) for row in rows)
        found = self._scan(plain).select(*self.schema.names)
        if replaced:
            newest = (self._scan(replaced).groupBy(*self.key)
                      .agg(F.max_by(F.struct(*self.values), "version").alias("newest")))
            found = found.unionByName(newest.select(*self.key, "newest.*"))
        return found

    def read_near(self, rows: DataFrame) -> DataFrame:
        """The current rows of the buckets that the keys of ``rows`` fall into."""
        return self._read_near(self._log(), rows)

    def _read_near(self, log: list, rows: DataFrame) -> DataFrame:
        if not log:
            return self._scan([]).select(*self.schema.names)
        touched = rows.select(self._bucket(self._buckets(log)).alias("bucket")).distinct().collect()
        return self._read(log, {row["bucket"] for row in touched})

    # --- writing -------------------------------------------------------------
    def _bucket(self, buckets: int):
        return F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        if not self.values:
            return rows.select(*self.key).distinct()
        return (rows.groupBy(*self.key).agg(F.max(F.struct(*self.values)).alias("greatest"))
                .select(*self.key, "greatest.*"))

    def _without(self, rows: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
        same = reduce(and_, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns])
        return rows.alias("new").join(stored.select(*columns).alias("old"), same, "left_anti")

    def _write(self, log: list, rows: DataFrame, cleared: list[int] = (), replaces: bool = False,
               label: str | None = None) -> int:
        buckets = self._buckets(log)
        version = f"{len(log):012d}-{uuid.uuid4().hex}"
        folder = f"{self.path}/rows/version={version}"
        (rows.select(*self.schema.names, self._bucket(buckets).alias("bucket"))
         .hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", *self.key)
         .write.partitionBy("bucket").parquet(folder))
        counts = (self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())]))
                  .parquet(folder).groupBy("bucket").count().collect())
        entry = (version, buckets, sorted(row["bucket"] for row in counts), list(cleared), replaces, label)
        self.spark.createDataFrame([entry], _LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return sum(row["count"] for row in counts)

    def _change(self, rows: DataFrame, compared: list[str], replaces: bool, label: str | None = None) -> int:
        log, rows = self._log(), self._one_per_key(rows)
        if not log:
            return self._write(log, rows, label=label)
        rows.persist()
        try:
            return self._write(log, self._without(rows, self._read_near(log, rows), compared), (), replaces, label)
        finally:
            rows.unpersist()

    def replace_all(self, rows: DataFrame) -> int:
        """Makes ``rows`` the whole table. Of rows with equal keys the greatest stays,
        here and in the methods below. Returns how many rows were written."""
        log = self._log()
        return self._write(log, self._one_per_key(rows), cleared=list(range(self._buckets(log))))

    def insert(self, rows: DataFrame, label: str | None = None) -> int:
        """Adds the rows whose keys are not stored yet; returns how many."""
        return self._change(rows, self.key, replaces=False, label=label)

    def upsert(self, rows: DataFrame) -> int:
        """Adds new keys and replaces the rows of stored ones. Rows equal to what is
        stored are not written again. Returns how many were written."""
        return self._change(rows, self.schema.names, replaces=True)

    def compact(self, versions: int = 2) -> int:
        """Rewrites each bucket spread over at least ``versions`` writes as one;
        returns how many buckets that were."""
        log = self._log()
        spread = sorted(bucket for bucket, rows in self._live(log).items() if len(rows) >= versions)
        if spread:
            self._write(log, self._read(log, set(spread)), cleared=spread)
        return len(spread)
