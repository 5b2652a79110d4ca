"""Mix sources of documents to target weights and deal the mix out among output shards.

Each source's documents are put into a fixed random order and read as one stream of words, again
from the start when the target needs more words than the source has. The stream is cut into
blocks. A splitting tree deals the blocks out: at each node it halves the shards and draws how
many blocks of every source go left, which is one multivariate hypergeometric draw, so each shard
gets an exact share of all blocks and the sources mix as in one big shuffle. Every shard then
takes its own run of each source's permuted blocks and orders its documents at random.

Everything is built-in DataFrame functions. All draws come from hashes of the seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from biograph.session import keep


#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)

#: No source gives more than this many times its own words.
MOST_PASSES = 3

#: Average number of blocks that each shard gets.
BLOCKS_PER_SHARD = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words that each source gives to a mix as large as the input: source, source_size, target.

    Sources share all words by weight. A source's target stops at MOST_PASSES times its size, and
    the excess goes to the others by weight until none is above. This table has one row for each
    distinct source; it is the only thing that one task sees whole.

    :param sizes: rows with `source` and `size`.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumns({"place": place, "weight": weight, "most": F.col("source_size") * MOST_PASSES}))
    # Sources reach their limit in the order of limit / weight; the level at which the rest settles is
    # the first one that leaves the next source below its limit.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))) / F.sum("weight").over(rest)
    settled = F.when(level <= F.col("most") / F.col("weight"), level)
    return (totals.withColumn("settled", settled).withColumn("level", F.first("settled", ignorenulls=True).over(
                by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "place", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def split_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's blocks out among shards: place, shard, blocks.

    :param quotas: rows (place, blocks), one for each source.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("place", "blocks"))).alias("quotas")).select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    for _ in range(max(0, shards - 1).bit_length()):
        # Every block goes left with chance (room left) / (blocks left), which draws without replacement.
        drawn = F.expr(f"""aggregate(quotas,
            struct(total as blocks_left, total * (middle - low) div (high - low) as room, cast(array() as array<bigint>) as went),
            (node, quota) -> aggregate(slice(sequence(0L, quota.blocks), 2, cast(quota.blocks as int)),
                struct(node.blocks_left as blocks_left, node.room as room, 0L as went),
                (draw, i) -> struct(draw.blocks_left - 1 as blocks_left,
                    draw.room - if({_chance(f"{seed}, low, high, quota.place, i")} * draw.blocks_left < draw.room, 1, 0) as room,
                    draw.went + if({_chance(f"{seed}, low, high, quota.place, i")} * draw.blocks_left < draw.room, 1, 0) as went),
                draw -> struct(draw.blocks_left as blocks_left, draw.room as room, concat(node.went, array(draw.went)) as went)),
            node -> node.went)""")
        halves = (nodes.withColumn("middle", F.expr("(low + high + 1) div 2").cast("int"))
                  .withColumn("total", F.expr("aggregate(quotas, 0L, (sum, quota) -> sum + quota.blocks)"))
                  .withColumn("went", drawn))
        nodes = halves.select(F.explode(F.expr("""filter(array(
            struct(low, middle as high, transform(quotas, (q, i) -> struct(q.place as place, went[i] as blocks)) as quotas),
            struct(middle as low, high, transform(quotas, (q, i) -> struct(q.place as place, q.blocks - went[i] as blocks)) as quotas)),
            node -> node.low < node.high)""")).alias("node")).select("node.*")
    return nodes.select(F.col("low").alias("shard"), F.explode("quotas").alias("quota")).select("shard", "quota.*")


def _chance(values: str) -> str:
    """SQL for a number from 0 to 1, the same for the same values."""
    return f"((xxhash64({values}) & 4503599627370495L) / 4503599627370496D)"


def mix_sources(documents: DataFrame, key: str, size: Column, source: Column, shards: int = 8,
                weights: tuple[int, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """Rows of the mix: each document once for every time that the mix reads it.

    Adds `size`, `source_size` and `target` (its source's), `pass` (0 for the first reading),
    `words` (how many of its first words this reading takes; all but for the last document of a
    source's share), `shard` and `position` (a random order inside the shard), and `row_id`, which
    rows of one input row share. A document that the mix leaves out, or that has no words, has one
    row with words 0 and a null shard. Repeated input rows are separate documents. A null source is
    a source of its own. Input columns named like an added one are replaced.

    :param key: a column that, with the size, tells documents apart when putting them in order.
    :param size: number of words of a document.
    """
    added = ("size", "source_size", "target", "pass", "words", "shard", "position", "row_id")
    own = [name for name in documents.columns if name not in added]
    # Documents of a source are in hash order; the hash's first bits cut the order into parts.
    sized = documents.select(*own, size.cast("long").alias("size"), source.alias("_source"))
    mixed = sized.withColumn("_order", F.xxhash64(F.lit(seed), key, "size")).withColumn("_part", F.shiftright("_order", 48))
    parts = keep(mixed.groupBy("_source", "_part").agg(F.sum("size").alias("size")), "source-parts")
    targets = keep(source_targets(parts.withColumnRenamed("_source", "source"), weights), "source-targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    block_words = max(1, -(-total // (shards * BLOCKS_PER_SHARD)))

    taken = F.round("target").cast("long")
    quotas = targets.select("place", F.ceil(taken / block_words).cast("long").alias("blocks"))
    runs = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (split_blocks(quotas, shards, seed).withColumn("first", F.coalesce(F.sum("blocks").over(runs), F.lit(0)))
             .where("blocks > 0").select("place", "shard", F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("turn")))
    permuted = quotas.where("blocks > 0").select("place", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    permuted = permuted.withColumn("turn", F.row_number().over(
        Window.partitionBy("place").orderBy(F.xxhash64(F.lit(seed), "place", "block"), "block")).cast("long") - 1)
    blocks = keep(permuted.join(dealt, ["place", "turn"]).select("place", "block", "shard"), "source-blocks")

    in_source = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.withColumn("_before", F.coalesce(F.sum("size").over(in_source), F.lit(0))).drop("size")
              .join(targets.withColumnRenamed("source", "_source_of"), F.expr("_source <=> _source_of")).drop("_source_of")
              .withColumnsRenamed({"_source": "_source_of", "_part": "_part_of"}))
    in_part = Window.partitionBy("_source", "_part").orderBy("_order", key, "size")
    placed = (mixed.withColumns({
                  "_inside": F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"),
                  "_number": F.row_number().over(in_part)})
              .join(starts, F.expr("_source <=> _source_of and _part = _part_of")))
    start = F.col("_before") + F.col("_inside") + F.col("pass") * F.col("source_size")
    readings = placed.withColumn("pass", F.explode(F.expr(
        f"""if(size > 0, sequence(0, greatest(0, least({MOST_PASSES - 1},
            cast((cast(round(target) as bigint) - _before - _inside - 1) div greatest(source_size, 1) as int)))), array(0))""")))
    readings = readings.withColumn("words", F.greatest(F.lit(0), F.least("size", taken - start)))
    readings = readings.withColumn("_block", F.when(F.col("words") > 0, F.floor(start / block_words)))
    shard_of = blocks.withColumnsRenamed({"place": "_place", "block": "_block_of"})
    return readings.join(shard_of, F.expr("place = _place and _block = _block_of"), "left").select(
        *own, "size", "source_size", "target", "pass", "words", "shard",
        F.xxhash64(F.lit(seed), "_order", "pass", "_number").alias("position"),
        F.struct("place", "_part", "_number").alias("row_id"))
