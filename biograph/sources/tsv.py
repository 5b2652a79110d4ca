"""Tab-separated node and edge files in the original layout.

Node files have the header ``id<TAB>name<TAB>kind`` and edge files
``source<TAB>metaedge<TAB>target``, with qualified ids. UTF-8; a field holding
a tab, double quote or line break is quoted with inner quotes doubled, blanks
around values are kept, and an empty name is written as ``""`` so it reads
back as '' rather than null.

A table is written as a folder of part files, each with its header. On reading,
a large file is split among tasks by byte ranges, quoted line breaks included.
Whether a range begins inside quotes depends on all text before it, so each task
follows both cases at once; the ranges' ends, chained for each file, then tell
which one holds (see ``read_records``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biograph.functions.ids import qualify
from biograph.session import new_work_path

NODE_FILE = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "name", "kind")])
EDGE_FILE = T.StructType([T.StructField(c, T.StringType()) for c in ("source", "metaedge", "target")])

_DIALECT = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, only an unquoted empty field is null: a quoted "" stays ''. The
# null marker is a NUL character, which never makes up a whole text field.
_READ_NULL = "\u0000"

# A quoted field that ends in the same line, and the start of a field with a quote.
_CLOSED_FIELD = re.compile(r'(^|\t)"(?:[^"]|"")*"(?!")[^\t]*')
_OPEN_FIELD = re.compile(r'(?:^|\t)"')

# What becomes of a line if its byte range begins outside (0) or inside (1) quotes: whether the
# line begins and ends inside quotes, and how many lines have opened a longer record so far.
_CASES = "inside0 boolean, open0 boolean, opened0 long, inside1 boolean, open1 boolean, opened1 long"


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes string columns as a TSV folder, quoting only where needed."""
    df.write.mode(mode).options(**_DIALECT).option("quoteAll", "false").csv(path)


def _stays_open(line: str) -> bool:
    """Whether a line that begins outside quotes ends inside them. A quote inside a field that
    doesn't begin with one is an ordinary character."""
    return _OPEN_FIELD.search(_CLOSED_FIELD.sub(r"\1", line)) is not None


def _follow_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the lines of each byte range and follows the quotes for both cases of its beginning.
    The columns that are the same for all lines of a range stay in its first line only."""
    part, line, states = None, 0, [[False, 0], [True, 0]]
    for batch in batches:
        parts, values = batch["part"].to_numpy(), batch["value"]
        size = len(values)
        numbers = np.zeros(size, np.int64)
        found = [[np.zeros(size, kind) for kind in (bool, bool, np.int64)] for _ in states]
        new = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[:size])
        # States change only at lines with a quote and where a range begins.
        turns = np.union1d(new, np.flatnonzero(pc.match_substring(values, '"').to_numpy(zero_copy_only=False)))
        for at, after in zip(turns.tolist(), [*turns[1:].tolist(), size]):
            if parts[at] != part:
                part, line, states = parts[at], 0, [[False, 0], [True, 0]]
            text = values[at].as_py()
            numbers[at:after] = np.arange(line, line + after - at)
            line += after - at
            for state, (inside, is_open, opened) in zip(states, found):
                inside[at], before = state[0], state[0]
                state[0] = _stays_open(f'"{text}' if before else text) if '"' in text else before
                state[1] += state[0] and not before
                is_open[at] = inside[at + 1 : after] = is_open[at + 1 : after] = state[0]
                opened[at:after] = state[1]
        first = pa.array(numbers == 0)
        once = [pc.if_else(first, column, None) for name, column in zip(batch.schema.names, batch.columns) if name not in ("part", "value")]
        yield pa.RecordBatch.from_arrays(
            [batch["part"], values, pa.array(numbers), *map(pa.array, [*found[0], *found[1]]), *once],
            ["part", "value", "line", "inside0", "open0", "opened0", "inside1", "open1", "opened1",
             *(name for name in batch.schema.names if name not in ("part", "value"))])


def _follow_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Only the lines that tell how a byte range begins and ends: its first one, and the last one of each batch."""
    for batch in _follow_quotes(batches):
        parts = batch["part"].to_numpy()
        last = np.append(parts[1:] != parts[:-1], True)[:len(parts)]
        yield batch.filter(pa.array(last | (batch["line"].to_numpy() == 0)))


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The records of a TSV file or folder, each as text, with the names in its file's header line.

    Returns (record, names) with the columns of ``key=value`` folders, and how many names the longest
    header has. A record may hold quoted line breaks; its lines are brought together, while all other
    lines stay in the task that read them. Empty lines are left out. A quote that opens a field and is
    never closed makes one record of the rest of its file.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    folders = [name for name in text.columns if name != "value"]
    # A file goes by a hash of its path, as the path would be longer than most lines that it comes with.
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start")]
    text = text.select(F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("part"), "value", *place, *folders)
    kinds = "".join(f", `{field.name}` {field.dataType.simpleString()}" for field in text.schema.fields[2:])
    schema = f"part long, value string, line long, {_CASES}{kinds}"
    lines = text.mapInArrow(_follow_quotes, schema)

    # One row for each byte range, then one for each file: a state that runs through the file's ranges.
    ends = text.mapInArrow(_follow_ends, schema).groupBy("part").agg(
        *(F.max(name).alias(name) for name in ("_file", "_start", *folders)),
        F.min_by("value", "line").alias("header"),
        *(F.struct(F.max_by(f"open{case}", "line").alias("inside"), F.max(f"opened{case}").alias("opened")).alias(f"end{case}") for case in (0, 1)))
    ranges = F.sort_array(F.collect_list(F.struct("_start", "part", "end0", "end1", "header")))
    state = "struct(false as inside, 0L as opened, cast(array() as array<struct<part: bigint, start: bigint, begins: boolean, before: bigint>>) as found)"
    chained = F.expr(f"""aggregate(ranges, {state}, (file, own) -> struct(
        if(file.inside, own.end1.inside, own.end0.inside) as inside,
        file.opened + if(file.inside, own.end1.opened, own.end0.opened) as opened,
        concat(file.found, array(struct(own.part as part, own._start as start, file.inside as begins, file.opened as before))) as found))""")
    files = ends.groupBy("_file", *folders).agg(ranges.alias("ranges")).select("*", chained.alias("file"))
    names = F.split(F.regexp_replace(F.expr("ranges[0].header"), '[\uFEFF"\r]', ""), "\t").alias("names")
    path = new_work_path(spark, "tsv-ranges")  # written, so that the join below knows how small it is
    files.select("_file", *folders, names, F.expr("ranges[0].part").alias("first"), F.col("file.opened").alias("longer"),
                 F.explode("file.found").alias("own")).select("*", "own.*").drop("own").write.parquet(path)
    parts = spark.read.parquet(path)
    width = parts.agg(F.max(F.size("names"))).first()[0] or 1

    own = lambda name: F.when(F.col("begins"), F.col(f"{name}1")).otherwise(F.col(f"{name}0"))
    placed = lines.drop("_file", "_start", *folders).join(parts, "part").where((F.col("part") != F.col("first")) | (F.col("line") > 0))
    whole = placed.where(~own("inside") & ~own("open") & (F.col("value") != "")).select(F.col("value").alias("record"), "names", *folders)
    if parts.where("longer > 0").isEmpty():
        return whole, width
    pieces = F.sort_array(F.collect_list(F.struct("start", "line", "value")))
    joined = (placed.where(own("inside") | own("open"))
              .groupBy("_file", (F.col("before") + own("opened")).alias("number"), "names", *folders).agg(pieces.alias("pieces")))
    return whole.unionByName(joined.select(F.array_join("pieces.value", "\n").alias("record"), "names", *folders)), width


def _fields(record: str, schema: T.StructType) -> Column:
    """A record's fields by position. Short records are padded with null and extra fields ignored."""
    return F.from_csv(record, schema.simpleString()[len("struct<"):-1].replace(":", " "),
                      {**_DIALECT, "multiLine": "true", "mode": "PERMISSIVE", "nullValue": _READ_NULL})


def read_tsv_by_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a TSV file or folder binding columns by position (the header line is skipped).
    Short rows are padded with null and extra fields ignored."""
    return read_records(spark, path)[0].select(_fields("record", schema).alias("own")).select("own.*")


def _named(records: DataFrame, columns: list[str]) -> dict[str, Column]:
    """The values of columns by name, null where a record or its header lacks them. ``records``
    needs its fields as the array ``_values``."""
    return {c: F.get("_values", F.array_position("names", F.lit(c)).cast("int") - 1) for c in columns}


def _valued(records: DataFrame, width: int) -> DataFrame:
    """Records with their first ``width`` fields as the array ``_values``."""
    schema = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(width)])
    return records.withColumn("_own", _fields("record", schema)).withColumn(
        "_values", F.array(*(F.col("_own")[name] for name in schema.names)))


def read_tsv_by_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a TSV file or folder binding columns by header name, so column order and
    extra columns do not matter; every value stays a string."""
    rows = _valued(*read_records(spark, path))
    return rows.select(*(value.alias(c) for c, value in _named(rows, columns).items()))


def read_tsv_both_ways(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a TSV file or folder once, binding the columns of each record by position and by header
    name: (by_position, by_header), two structs of strings."""
    records, width = read_records(spark, path)
    rows = _valued(records, max(width, len(schema)))
    named = _named(rows, schema.names)
    return rows.select(F.struct(*(F.get("_values", F.lit(i)).alias(c) for i, c in enumerate(schema.names))).alias("by_position"),
                       F.struct(*(value.alias(c) for c, value in named.items())).alias("by_header"))


def read_tsv_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads a folder of TSV files, each by the names in its own header line, so that
    files may differ in column order and extra columns. Values are strings; an empty
    field, or a column that a file lacks, is ''. Folders named ``key=value`` add a column ``key``."""
    records, width = read_records(spark, path)
    folders = [name for name in records.columns if name not in ("record", "names")]
    rows = _valued(records, width)
    return rows.select(*folders, *(F.coalesce(value, F.lit("")).alias(c) for c, value in _named(rows, columns).items()))


def read_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed edge files under ``batch_no=N`` folders: (batch_no, row_no, source, metaedge, target)."""
    rows = read_tsv_files(spark, path, ["row_no", *EDGE_FILE.names])
    return rows.select(F.col("batch_no").cast("long"), F.col("row_no").cast("long"), *EDGE_FILE.names)


def node_file_rows(nodes: DataFrame) -> DataFrame:
    """Stored nodes as node-file rows: qualified id, name, kind."""
    return nodes.select(qualify(F.col("kind"), F.col("id")).alias("id"), "name", "kind")


def edge_file_rows(edges: DataFrame) -> DataFrame:
    """Stored edges as edge-file rows with qualified endpoints."""
    return edges.select(qualify(F.col("src_kind"), F.col("src_id")).alias("source"), "metaedge",
                        qualify(F.col("dst_kind"), F.col("dst_id")).alias("target"))
