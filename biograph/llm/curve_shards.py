"""Shards of documents along a Hilbert curve through their metadata.

Each metadata dimension is quantised to a grid, every row gets the index of its grid cell on a
Hilbert curve, and the rows in curve order are cut into runs of equal row count. Rows that are
near each other in all dimensions share a shard, so a reader that filters on any of the
dimensions can skip most files by their minimum and maximum values.

Everything is built-in DataFrame functions. A row's place in the order is the number of rows in
earlier cells plus its place in its own cell part; the first comes from counts summed in levels,
so no task sorts or holds more than one small part of a cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from biograph.session import keep


#: Bits of the grid in each dimension.
GRID_BITS = 6

#: Parts of equal key range that each grid cell is cut into.
CELL_PARTS = 4096


def hilbert_index(point: list[Column], bits: int = GRID_BITS) -> Column:
    """The place on the Hilbert curve of a grid point with coordinates from 0 to 2^bits - 1.

    A fold over the coordinates' bits, highest first, undoes the turns and reflections of the
    enclosing cubes. The Gray code of what is left, with its bits interleaved, is the index.
    """
    axes = range(len(point))
    steps = F.array(*[F.struct(F.lit(1 << level).cast("long").alias("bit"), F.lit(axis).alias("axis"))
                      for level in range(bits - 1, 0, -1) for axis in axes])

    def turn(at: Column, step: Column) -> Column:
        own, low = F.get(at, step["axis"]), step["bit"] - 1
        reflected = own.bitwiseAND(step["bit"]) != 0
        exchange = F.get(at, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(at, lambda value, axis: F.when(reflected & (axis == 0), value.bitwiseXOR(low))
                           .when(~reflected & ((axis == 0) | (axis == step["axis"])) & (step["axis"] != 0),
                                 value.bitwiseXOR(exchange))
                           .otherwise(value))

    def interleaved(at: Column) -> Column:
        gray = [reduce(Column.bitwiseXOR, [at[i] for i in range(axis + 1)]) for axis in axes]
        last = gray[-1]
        flips = reduce(Column.bitwiseXOR, [F.when(last.bitwiseAND(F.lit(1 << level)) != 0, F.lit((1 << level) - 1))
                                           .otherwise(F.lit(0)).cast("long") for level in range(1, bits)])
        return reduce(Column.__add__, [
            F.shiftleft(F.shiftright(gray[axis].bitwiseXOR(flips), level).bitwiseAND(F.lit(1)),
                        level * len(point) + len(point) - 1 - axis)
            for level in range(bits) for axis in axes])

    start = F.array(*[coordinate.cast("long") for coordinate in point])
    return F.aggregate(steps, start, turn, interleaved)


def _as_number(frame: DataFrame, name: str) -> Column:
    """A number that orders a column's values; text counts by the six bytes after the longest
    prefix that all its values share."""
    if dict(frame.dtypes)[name] != "string":
        return F.col(name).cast("double")
    low, high = frame.agg(F.min(name), F.max(name)).first()
    low, high = (low or "").encode(), (high or "").encode()
    shared = next((at for at, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    bytes_after = F.substring(F.encode(F.col(name), "UTF-8"), shared + 1, 6)
    return F.conv(F.rpad(F.hex(bytes_after), 12, "0"), 16, 10).cast("double")


def _coordinate(name: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below a column's value; 0 for null."""
    if not cuts:
        return F.lit(0)
    below = F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < F.col(name))
    return F.when(F.col(name).isNull(), 0).otherwise(F.size(below))


def _rows_before(*by: str) -> Column:
    """The sum of `rows` over earlier values of the last column, within the columns before it."""
    window = Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("rows").over(window), F.lit(0))


def curve_shards(frame: DataFrame, dimensions: list[str], key: str, shards: int) -> DataFrame:
    """Add `shard` (0 to shards - 1), `slot` (0, 1, ... in each shard) and `curve_index`.

    Shard sizes differ by at most one row. Rows in one grid cell are ordered by the numeric
    column `key`. Nulls come first in every dimension and in the key; repeated rows get slots
    of their own; an empty table stays empty. Input columns named like an added one are replaced.

    :param dimensions: numeric or text columns, each quantised by its approximate quantiles.
    """
    names = [f"_dimension_{i}" for i in range(len(dimensions))]
    numbers = frame.select("*", *[_as_number(frame, d).alias(n) for d, n in zip(dimensions, names)])
    shares = [i / (1 << GRID_BITS) for i in range(1, 1 << GRID_BITS)]
    bounds = numbers.agg(F.min(key).alias("low"), F.max(key).alias("high"),
                         *[F.percentile_approx(n, shares, 10_000).alias(n) for n in names]).first()
    point = [_coordinate(name, bounds[name] or []) for name in names]
    width = float((bounds["high"] or 0) - (bounds["low"] or 0) + 1)
    part = F.coalesce(F.floor((F.col(key) - F.lit(bounds["low"] or 0)) * (CELL_PARTS - 1) / width) + 1, F.lit(0))
    placed = numbers.withColumns({"curve_index": hilbert_index(point), "_part": part.cast("int")}).drop(*names)

    counts = keep(placed.groupBy("curve_index", "_part").agg(F.count("*").alias("rows")), "curve-cells")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    block = F.shiftright("curve_index", GRID_BITS * len(dimensions) // 2).alias("block")
    blocks = counts.groupBy(block).agg(F.sum("rows").alias("rows")).select("block", _rows_before("block").alias("in_blocks"))
    cells = (counts.groupBy(block, "curve_index").agg(F.sum("rows").alias("rows"))
             .select("block", "curve_index", _rows_before("block", "curve_index").alias("in_cells"))
             .join(blocks, "block").select("curve_index", (F.col("in_blocks") + F.col("in_cells")).alias("in_cells")))
    parts = (counts.select("curve_index", "_part", _rows_before("curve_index", "_part").alias("in_parts"))
             .join(cells, "curve_index")
             .select("curve_index", "_part", (F.col("in_cells") + F.col("in_parts")).alias("_before")))

    inside = Window.partitionBy("curve_index", "_part").orderBy(key, *dimensions)
    rank = F.col("_before") + F.row_number().over(inside) - 1
    ranked = placed.join(parts, ["curve_index", "_part"]).withColumn("_rank", rank)
    return (ranked.withColumn("shard", F.expr(f"(_rank * {shards}L) div {max(total, 1)}L").cast("int"))
            .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}L) div {shards}L"))
            .select(*[c for c in frame.columns if c not in ("shard", "slot", "curve_index")],
                    "shard", "slot", "curve_index"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder of Parquet files in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
