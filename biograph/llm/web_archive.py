"""Write pages to WARC files with a two-level capture index, and read them back through it.

Every task writes one archive of compressed records. A record whose payload another page already
holds becomes a revisit record that refers to it. The index lists each record's place under its
page's reversed-host key (``com,example)/path``), sorted over all archives and cut into compressed
blocks of lines; a sparse directory holds each block's first key. A lookup searches the directory,
reads one block or a few, searches their lines, and then reads just the byte ranges of its records.

Archives and index blocks lie in the shared work folder, reached through ``pyarrow.fs``, so any
executor can read what another wrote. File names are new for each task attempt, and only files
named in the written index count, so a repeated task does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.session import keep, new_work_path

#: Index lines in one compressed block.
BLOCK_LINES = 1000

#: Prefix of record ids; the page's id follows.
RECORD_ID = "urn:capture:"

CAPTURE_FIELDS = "page_id bigint, url_key string, archive string, offset bigint, length bigint"
RECORD_FIELDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
                 "payload_bytes bigint, payload binary")


class Archive(NamedTuple):
    """A written archive: the directory has a row for each index block."""

    directory: DataFrame  # first_key, last_key, file, offset, length


def url_key(url: Column) -> Column:
    """Sort key of a URL: its host's parts reversed, then the rest. A null URL has an empty key."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.coalesce(F.regexp_replace(key, r"[\x00-\x20]", "+"), F.lit(""))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        folder = "file://" + re.sub("^file:/*", "/", folder)
    return fs.FileSystem.from_uri(folder)


def _record(row: dict, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed by itself so that it can be read by its byte range."""
    payload = (row["payload"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    page = "" if row["page_id"] is None else row["page_id"]
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD_ID}{page}>", f"WARC-Date: {date}"]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", row["url"]))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _page_of(record_id: str | None) -> int | None:
    """The page id in a record id; a page may have none."""
    page = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(page) if page else None


def parse_record(data: bytes) -> dict:
    """The fields of a compressed record; a revisit's payload is null."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": _page_of(fields.get("WARC-Record-ID")), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": _page_of(fields.get("WARC-Refers-To")), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": None if revisit else payload}


def write_archive(pages: DataFrame, page_id: str, url: str, payload: str, smallest_revisit: int = 0,
                  date: str = "2000-01-01T00:00:00Z") -> Archive:
    """Write one record for each page.

    Among pages with equal payloads of at least `smallest_revisit` bytes, the one with the largest
    id is the response and the others are revisits of it. A null payload is an empty one. Rows that
    repeat the response's id are responses too. A null URL is archived under the empty key. A page
    without an id is archived without one, and is a response unless another page has its payload.
    """
    folder = new_work_path(pages.sparkSession, "archive")
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), text.alias("payload"),
                        url_key(F.col(url)).alias("url_key"), F.sha1(text.cast("binary")).alias("digest"))
    first = (pages.groupBy(F.sha1(text.cast("binary")).alias("digest"))
             .agg(F.max(F.col(page_id).cast("long")).alias("response"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    other = F.when(~F.col("page_id").eqNullSafe(F.col("response")) & (F.octet_length("payload") >= smallest_revisit), F.col("response"))
    marked = rows.join(first, "digest", "left").withColumn("refers_to", other).drop("response")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in batches:
                captures = []
                for i in range(len(batch)):
                    row = {column: batch[column][i].as_py() for column in batch.schema.names}
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    data = _record(row, digest, row["refers_to"], date)
                    file.write(data)
                    captures.append((row["page_id"], row["url_key"], f"{folder}/{name}", offset, len(data)))
                    offset += len(data)
                yield _batch(captures, CAPTURE_FIELDS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        name, offset, lines = f"{uuid.uuid4().hex}.cdx.gz", 0, []
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in batches:
                lines += [tuple(row.values()) for row in batch.to_pylist()]
                whole = len(lines) - len(lines) % BLOCK_LINES
                for start in range(0, whole, BLOCK_LINES):
                    yield (made := _index_block(lines[start : start + BLOCK_LINES], f"{folder}/{name}", offset, file))
                    offset += made["length"][0].as_py()
                lines = lines[whole:]
            if lines:
                yield _index_block(lines, f"{folder}/{name}", offset, file)

    captures = keep(marked.mapInArrow(write, CAPTURE_FIELDS), "captures")
    in_order = captures.repartitionByRange("url_key", "page_id", "offset").sortWithinPartitions("url_key", "page_id", "offset")
    return Archive(keep(in_order.mapInArrow(index, _DIRECTORY_FIELDS), "capture-directory"))


_DIRECTORY_FIELDS = "first_key string, last_key string, file string, offset bigint, length bigint"
_ARROW = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    """Rows as an Arrow batch with the fields of a Spark schema string."""
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, fields.split(", "))])
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _index_block(lines: list[tuple], name: str, offset: int, file: pa.NativeFile) -> pa.RecordBatch:
    """Write one compressed block of index lines; returns its directory row."""
    text = "\n".join("\t".join("" if value is None else str(value) for value in (key, page, *place)) for page, key, *place in lines)
    data = gzip.compress(text.encode(), 1, mtime=0)
    file.write(data)
    return _batch([(lines[0][1], lines[-1][1], name, offset, len(data))], _DIRECTORY_FIELDS)


def find_captures(archive: Archive, urls: DataFrame) -> DataFrame:
    """Places of all captures of the URLs in a one-column table: page_id, url_key, archive, offset, length.

    Repeated URLs count once, unknown ones give no row. A lookup goes to the index files whose range
    of keys holds it, found by binary search over one range for each file; each file's directory rows
    are then searched with its lookups. A URL with very many captures has lines in many files.
    """
    keys = urls.select(url_key(F.col(urls.columns[0])).alias("key")).distinct()
    files = archive.directory.groupBy("file").agg(F.min("first_key").alias("low"), F.max("last_key").alias("high"))
    ranges = sorted((row["low"], row["high"], row["file"]) for row in files.toLocalIterator())  # one for each index task
    lows, highs, names = ([r[i] for r in ranges] for i in range(3))

    @F.arrow_udf("array<string>")
    def holders(wanted: pa.Array) -> pa.Array:
        return pa.array([names[bisect_left(highs, key) : bisect_right(lows, key)] for key in wanted.to_pylist()], pa.list_(pa.string()))

    def search(_key, wanted: pa.Table, blocks: pa.Table) -> pa.Table:
        found, wanted = [], sorted(wanted["key"].to_pylist())
        for block in sorted(blocks.to_pylist(), key=lambda b: b["offset"]) if wanted else []:
            asked = wanted[bisect_left(wanted, block["first_key"]) : bisect_right(wanted, block["last_key"])]
            if not asked:
                continue
            store, path = _open(block["file"])
            with store.open_input_file(path) as file:
                lines = gzip.decompress(file.read_at(block["length"], block["offset"])).decode().split("\n")
            lines = [line.split("\t") for line in lines]
            in_block = [line[0] for line in lines]
            for key in asked:
                for line in lines[bisect_left(in_block, key) : bisect_right(in_block, key)]:
                    found.append((int(line[1]) if line[1] else None, key, line[2], int(line[3]), int(line[4])))
        return pa.Table.from_batches([_batch(found, CAPTURE_FIELDS)])

    by_file = keys.select("key", F.explode(holders("key")).alias("file"))
    return by_file.groupBy("file").cogroup(archive.directory.groupBy("file")).applyInArrow(search, CAPTURE_FIELDS)


def read_records(captures: DataFrame) -> DataFrame:
    """The archived records at these places, each read by its byte range. Reads go through an
    archive in the order of its bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for start in range(0, len(batch), 256):
                records = []
                for place in batch.slice(start, 256).to_pylist():
                    if place["archive"] != name:
                        name = place["archive"]
                        store, path = _open(name)
                        file = store.open_input_file(path)
                    records.append(tuple(parse_record(file.read_at(place["length"], place["offset"])).values()))
                yield _batch(records, RECORD_FIELDS)

    in_order = captures.repartition("archive").sortWithinPartitions("archive", "offset")
    return in_order.mapInArrow(read, RECORD_FIELDS)
