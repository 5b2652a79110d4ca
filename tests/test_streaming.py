"""Streaming jobs over landing folders built here: restarts from the checkpoint,
files delivered twice, dropped files, published candidate changes, and
request streams with redeliveries and late rows."""

from __future__ import annotations

import datetime
import glob
import os
import shutil

from biograph.operators import load as L
from biograph.schema import LOAD_BATCHES, LOOKUP_REQUESTS, RAW_EDGES
from biograph.session import new_work_path
from biograph.streaming.edges import EdgeStream
from biograph.streaming.requests import answer_requests, count_requests
from tests.conftest import normalized, raw_frames


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class Landing:
    """A landing folder that receives one Parquet file at a time, oldest first."""

    def __init__(self, spark, root: str):
        self.spark, self.root, self.seq = spark, root, 0

    @property
    def folder(self) -> str:
        return f"{self.root}/landing"

    def land(self, rows, schema) -> None:
        staging = f"{self.root}/staging/{self.seq}"
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
        part = sorted(glob.glob(f"{_local(staging)}/part-*.parquet"))[0]
        os.makedirs(_local(self.folder), exist_ok=True)
        dest = f"{_local(self.folder)}/{self.seq:04d}.parquet"
        shutil.copyfile(part, dest)
        os.utime(dest, (1_700_000_000 + self.seq,) * 2)
        self.seq += 1


NODES = [(0, "Disease::D1", "d1", "Disease"), (0, "Disease::D2", "d2", "Disease"),
         (0, "Gene::1", "g1", "Gene"), (0, "Gene::2", "g2", "Gene"),
         (0, "Compound::C1", "c1", "Compound"), (0, "Compound::C2", "c2", "Compound")]


def _land_edges(spark, folder, files, day):
    """Adds (batch_no, rows) files in two parts each, then their manifest lines."""
    for batch_no, rows in files:
        for part in (rows[::2], rows[1::2]):
            (spark.createDataFrame([(i, batch_no, *row) for i, row in enumerate(part)], RAW_EDGES)
             .write.mode("append").partitionBy("batch_no").parquet(f"{folder}/edges"))
    landed = datetime.datetime(2026, 1, day, tzinfo=datetime.timezone.utc)
    lines = [(batch_no, "edges", "f", landed + datetime.timedelta(hours=i), "h") for i, (batch_no, _) in enumerate(files)]
    spark.createDataFrame(lines, LOAD_BATCHES).write.mode("append").parquet(f"{folder}/files")


def test_edge_stream_restarts_drops_and_publishes_changes(spark):
    nodes = L.load_graph(*raw_frames(spark, NODES, [])).nodes
    root = new_work_path(spark, "edge-stream-test")
    stream = EdgeStream(spark, f"{root}/state")
    landing, ckpt = f"{root}/landing", f"{root}/checkpoint"
    first = [("Disease::D1", "DuG", "Gene::1"), ("Compound::C1", "CdG", "Gene::1"),
             ("Compound::C2", "CdG", "Gene::1"), ("Compound::C1", "CdG", "Gene::9")]
    _land_edges(spark, landing, [(100, first)], 1)
    stream.run(landing, nodes, ckpt, track_candidates=True)
    assert normalized(stream.candidates().collect()) == [("D1", "C1"), ("D1", "C2")]
    # A file with a malformed row (made-up bad endpoint) in one of its parts is
    # dropped whole; a later treats edge removes a pair; a file delivered twice
    # adds nothing; a pair may come and go within one micro-batch.
    _land_edges(spark, landing, [
        (101, [("Gene:1", "GiG", "Gene::2"), ("Compound::C1", "CtD", "Disease::D1")]),
        (102, [("Compound::C2", "CtD", "Disease::D1")]), (100, first),
        (103, [("Disease::D2", "DdG", "Gene::2"), ("Compound::C1", "CuG", "Gene::2")]),
        (104, [("Compound::C1", "CtD", "Disease::D2")])], 2)
    stream.run(landing, nodes, ckpt, track_candidates=True)
    assert normalized(stream.candidates().collect()) == [("D1", "C1")]
    assert normalized(stream.dropped_files().collect()) == [(101, "malformed")]
    assert normalized(stream.edges().collect()) == [
        ("Compound", "C1", "CdG", "Gene", "1"), ("Compound", "C1", "CtD", "Disease", "D2"),
        ("Compound", "C1", "CuG", "Gene", "2"), ("Compound", "C2", "CdG", "Gene", "1"),
        ("Compound", "C2", "CtD", "Disease", "D1"), ("Disease", "D1", "DuG", "Gene", "1"),
        ("Disease", "D2", "DdG", "Gene", "2")]
    changes = stream.candidate_changes().select("disease_id", "compound_id", "change", "batch_no")
    assert normalized(changes.collect()) == [
        ("D1", "C1", "added", 100), ("D1", "C2", "added", 100), ("D1", "C2", "removed", 102),
        ("D2", "C1", "added", 103), ("D2", "C1", "removed", 104)]


def _request(rid, minute, delay_minutes, action, ref):
    t0 = datetime.datetime(2026, 1, 5, tzinfo=datetime.timezone.utc)
    asked = t0 + datetime.timedelta(minutes=minute)
    return (rid, asked, asked + datetime.timedelta(minutes=delay_minutes), "gui", action, ref)


def test_request_streams_answer_once_and_count_late_rows(spark):
    dump = spark.createDataFrame([("disease:D1", "d1", "a,b", "", None)],
                                 "hash_key string, name string, drugs string, genes string, locations string")
    root = new_work_path(spark, "request-stream-test")
    landing = Landing(spark, root)
    # Made-up requests: a padded id, a redelivery, one 40 hours late, a blank id.
    first = [_request(1, 0, 1, "profile", " D1\t"), _request(2, 5, 1, "profile", "D9"),
             _request(3, 70, 1, "candidates", "D1"), _request(4, 80, 1, "profile", "  ")]
    later = [_request(1, 0, 1, "profile", " D1\t"), _request(5, 10, 40 * 60, "profile", "D1"),
             _request(6, 3000, 1, "diseases", None)]
    landing.land(first, LOOKUP_REQUESTS)
    answers = answer_requests(spark, landing.folder, dump, f"{root}/answers", f"{root}/a-ckpt")
    assert sorted(r["request_id"] for r in answers.collect()) == [1, 2]
    landing.land(later, LOOKUP_REQUESTS)
    answers = answer_requests(spark, landing.folder, dump, f"{root}/answers", f"{root}/a-ckpt")
    got = {r["request_id"]: (r["id"], r["name"], r["drugs"]) for r in answers.collect()}
    assert got == {1: ("D1", "d1", ["a", "b"]), 2: ("D9", None, []), 5: ("D1", "d1", ["a", "b"])}
    counts = count_requests(spark, landing.folder, f"{root}/counts", f"{root}/c-ckpt")
    hour = datetime.datetime(2026, 1, 5)
    assert normalized(counts.collect()) == normalized([
        (hour, "profile", 3), (hour + datetime.timedelta(hours=1), "candidates", 1),
        (hour + datetime.timedelta(hours=1), "profile", 1), (hour + datetime.timedelta(hours=50), "diseases", 1)])
    # One that comes ten days late, after a restart, still counts, and a redelivery doesn't.
    landing.land([_request(7, 20, 10 * 24 * 60, "profile", "D1"), _request(6, 3000, 1, "diseases", None)], LOOKUP_REQUESTS)
    counts = count_requests(spark, landing.folder, f"{root}/counts", f"{root}/c-ckpt")
    assert {tuple(row)[1:] for row in counts.collect()} == {("profile", 4), ("candidates", 1), ("profile", 1), ("diseases", 1)}
