"""Every job with a check SQL constant returns what its SQL states, on the sf0.01
tables, on the small tables full of nulls, repeats and bad rows, and on a small
graph whose files are partly accepted."""

from __future__ import annotations

import datetime
import importlib

import pytest

from tests.conftest import data_dir, duck_for, normalized, write_tables

MODULES = ("load", "candidates", "profiles", "stats", "requests", "network", "tsv", "graph_admin", "evidence")


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"biograph.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and name != "STORED_GRAPH_SQL":
                job = name[:-4].lower()
                if hasattr(mod, job):
                    out.append((m, job))
    return out


CASES = _cases()


def test_every_check_has_a_job():
    assert len(CASES) >= 50


# Made-up files. Node file 2 repeats a stored key and file 3 has a malformed row;
# edge file 101 has a malformed row. The other files are accepted.
NODE_FILES = {
    0: ["Disease::DOID:70000000", "Disease::D2", "Disease::D3", "Compound::C1", "Compound::C2", "Compound::C3",
        "Gene::1", "Gene::2", "Gene::3", "Anatomy::A1", "Anatomy::A2"],
    1: ["Gene::4", "Pathway::P1", "Disease::d2", "Symptom::S1"],
    2: ["Gene::1", "Gene::5", "Compound::C4"],
    3: ["Gene:6", "Gene::7", "Gene::7"],
}
EDGE_FILES = {
    100: "D1 DuG G1, D1 DdG G2, D2 DuG G1, D2 DaG G3, C1 CdG G1, C1 CuG G2, C2 CdG G1, C2 CuG G1, C2 CtD D1, C1 CpD D1,"
         "D1 DlA A1, D2 DlA A1, D2 DlA A2, A1 AuG G1, A2 AdG G3, A1 AeG G1, A1 AeG G2, A2 AeG G3, C1 CbG G3, G1 GiG G2",
    101: "D3 DuG G4, C3 CdG G4, C3 CtD D2, bad GiG G1",
    102: "D1 DuG G1, C3 CdG G1, C3 CuG G3, D3 DdG G3, C1 CtD D2, D1 DrD D2, D2 DrD D1, D3 DrD D3, C1 CrC C2, G1 DuG D1,"
         "G2 GiG G3, G3 Gr>G G1, G3 GiG G1, G9 GiG G1, D1 DuG G5, C1 ctd D1, G4 GpPW P1, A1 DuG G2",
    103: "C4 CdG G1, D3 DaG G5, C3 CtD D1, D1 DaG G4, G1 GiG G4",
}
_KINDS = {"D": "Disease", "C": "Compound", "G": "Gene", "A": "Anatomy", "P": "Pathway"}


def _endpoint(short: str) -> str:
    """'G1' as 'Gene::1'; 'bad' has a single colon."""
    if short == "bad":
        return "Gene:1"
    local = {"D1": "DOID:70000000"}.get(short, short[1:] if short[0] == "G" else short)
    return f"{_KINDS[short[0]]}::{local}"


@pytest.fixture(scope="module")
def partly_accepted(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("partly-accepted"))
    names = {"Gene::4": None, "Compound::C2": "shared", "Compound::C3": "shared"}
    nodes = [(b, i, names.get(i, f"name of {i}, {b}"), i.split(":")[0].replace("Symptom", "Disease"))
             for b, ids in NODE_FILES.items() for i in ids]
    edges = [(b, *(_endpoint(p) if p[0] in "DCGAPb" and k != 1 else p for k, p in enumerate(e.split())))
             for b, text in EDGE_FILES.items() for e in text.split(",")]
    start = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    landed = [0, 1, 2, 100, 3, 103, 102, 101]
    asked = [(i, start + datetime.timedelta(hours=7 * i), start + datetime.timedelta(hours=8 * i), "gui",
              ("candidates", "profile")[i % 2], ref)
             for i, ref in enumerate(["D3", "D3", " DOID:70000000", "D2", "D2\n", "D9", "DOID:70000000", " ", "D3", "D1"] * 3)]
    write_tables(spark, folder, {
        "kg_nodes": [(i, b, *row) for i, (b, *row) in enumerate(nodes)],
        "kg_edges": [(i, b, *row) for i, (b, *row) in enumerate(edges)],
        "load_batches": [(b, "nodes" if b < 100 else "edges", f"file {b}", start + datetime.timedelta(days=i), "host")
                         for i, b in enumerate(landed)],
        "metaedge_vocab": [tuple(r) for r in spark.read.parquet(data_dir("sf0.01") + "/metaedge_vocab.parquet").select(
            "metaedge", "source_kind", "target_kind", "relation", "core", "profile_role").collect()],
        "lookup_requests": asked + asked[:4],
        "profile_dump": [("disease:D2", "old", "a,b,,a", "", None), ("disease:D8", None, None, "g", "x,y")]})
    return folder


def check(spark, base: str, module: str, job: str) -> int:
    """Compares the job with its SQL and returns the number of rows."""
    mod = importlib.import_module(f"biograph.plans.{module}")
    got = normalized(getattr(mod, job)(spark, base).collect())
    want = normalized(duck_for(base).sql(getattr(mod, job.upper() + "_SQL")).fetchall())
    assert got == want
    return len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql(spark, folder, module, job):
    check(spark, data_dir(folder), module, job)


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql_on_partly_accepted_files(spark, partly_accepted, module, job):
    assert check(spark, partly_accepted, module, job) > 0
