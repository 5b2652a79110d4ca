"""Joins that stay balanced when a few keys make most of the rows.

A key with l rows on one side and r on the other makes l * r joined rows, all in
one task. ``salted_join`` counts both sides per key and splits every key whose
work (its joined rows and its input rows) is more than one task should do. The
side holding more of the key's rows is spread over as many salt values as the
work needs; the other side's rows are copied once per value. All other rows
have a single salt value, so both sides are read and joined once. The result
equals the plain inner join.

Both sides are small next to the joined rows, so their sizes say little about a
task's work. The join is dealt out to as many tasks as its joined rows need.

``lookup_join`` is for tables with at most one row for each key, such as names or
counts that were aggregated on it. Spark can't split such a join's hot keys by
itself, because the aggregated side is already dealt out by key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The share of the whole join's work that one task may do. At most 1 / SHARE keys are split, which
#: bounds the table of split keys that is broadcast.
SHARE = 0.001

#: Work that isn't worth splitting, whatever its share.
LEAST_WORK = 1_000_000


def split_keys(left: DataFrame, right: DataFrame, on: list[str], share: float = SHARE,
               least_work: int = LEAST_WORK) -> DataFrame | None:
    """(on, _parts, _spread_left) for every key to split, or None if there is none:
    into how many parts, and whether the left side holds more of its rows."""
    return _split_keys(left, right, on, share, least_work)[0]


def _split_keys(left: DataFrame, right: DataFrame, on: list[str], share: float,
                least_work: int) -> tuple[DataFrame | None, float]:
    """The keys to split, and the work of the whole join."""
    def counts(side: DataFrame, name: str) -> DataFrame:
        return side.dropna(subset=on).groupBy(*on).agg(F.count(F.lit(1)).cast("double").alias(name))

    rows_left, rows_right = F.coalesce("_left", F.lit(0.0)), F.coalesce("_right", F.lit(0.0))
    keys = (counts(left, "_left").join(counts(right, "_right"), on, "full")
            .withColumn("_work", rows_left * rows_right + rows_left + rows_right).persist())
    work = keys.agg(F.sum("_work")).first()[0] or 0.0
    part = max(share * work, least_work)
    found = keys.where(F.col("_work") > part).select(
        *on, F.least(F.ceil(F.col("_work") / part), F.greatest(rows_left, rows_right)).cast("int").alias("_parts"),
        (rows_left >= rows_right).alias("_spread_left"))
    rows = found.collect()
    keys.unpersist()
    return left.sparkSession.createDataFrame(rows, found.schema) if rows else None, work


def salted_join(left: DataFrame, right: DataFrame, on: list[str], share: float = SHARE,
                least_work: int = LEAST_WORK) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``on`` with the work of hot keys split."""
    keys, work = _split_keys(left, right, on, share, least_work)
    tasks = math.ceil(work / least_work)
    if tasks > 1:
        tasks = max(tasks, int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def joined(one: DataFrame, other: DataFrame, by: list[str]) -> DataFrame:
        return one.repartition(tasks, *by).join(other.repartition(tasks, *by), by) if tasks > 1 else one.join(other, by)

    if keys is None:
        return joined(left, right, on)

    def salted(side: DataFrame, spread: bool) -> DataFrame:
        others = [F.col(c) for c in side.columns if c not in on] or [F.lit(0)]
        own = F.pmod(F.xxhash64(*others), F.col("_parts")).cast("int")
        salts = (F.when(F.col("_parts").isNull(), F.array(F.lit(0)))
                 .when(F.col("_spread_left") == spread, F.array(own))
                 .otherwise(F.sequence(F.lit(0), F.col("_parts") - 1)))
        return (side.join(F.broadcast(keys), on, "left").withColumn("_salt", F.explode(salts))
                .drop("_parts", "_spread_left"))

    return joined(salted(left, True), salted(right, False), [*on, "_salt"]).drop("_salt")


def lookup_join(rows: DataFrame, table: DataFrame, on: list[str], how: str = "inner", share: float = SHARE,
                least_rows: int = LEAST_WORK) -> DataFrame:
    """Inner or left join of ``rows`` with a ``table`` that has at most one row for each key.

    A key with more than ``share`` of all rows (and more than ``least_rows``) has its rows
    spread over as many salt values as it needs, and its one row in ``table`` copied to each.
    Rows with a null key meet nothing, as in a plain join."""
    counts = rows.dropna(subset=on).groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).persist()
    part = max(share * (counts.agg(F.sum("_rows")).first()[0] or 0), least_rows)
    found = counts.where(F.col("_rows") > part).select(*on, F.ceil(F.col("_rows") / part).cast("int").alias("_parts"))
    hot = found.collect()  # at most 1 / share keys
    counts.unpersist()
    if not hot:
        return rows.join(table, on, how)
    keys = F.broadcast(rows.sparkSession.createDataFrame(hot, found.schema))
    others = [F.col(c) for c in rows.columns if c not in on] or [F.lit(0)]
    salt = F.coalesce(F.pmod(F.xxhash64(*others), F.col("_parts")).cast("int"), F.lit(0))
    salts = F.sequence(F.lit(0), F.coalesce(F.col("_parts"), F.lit(1)) - 1)
    spread = rows.join(keys, on, "left").withColumn("_salt", salt).drop("_parts")
    copied = table.join(keys, on, "left").withColumn("_salt", F.explode(salts)).drop("_parts")
    return spread.join(copied, [*on, "_salt"], how).drop("_salt")
