"""The job runner finds jobs by name and writes their rows as Parquet."""

from __future__ import annotations

import pytest

from biograph.plans import profiles, stats
from biograph.run import find_job, job_parameters, run
from tests.conftest import data_dir, normalized


def test_runner_writes_the_job_result(spark, tmp_path):
    out = str(tmp_path / "counts")
    run(spark, "stats.node_counts_by_kind", data_dir("sf0.01"), out)
    written = normalized(spark.read.parquet(out).collect())
    assert written == normalized(stats.node_counts_by_kind(spark, data_dir("sf0.01")).collect())
    with pytest.raises(Exception):
        run(spark, "stats.node_counts_by_kind", data_dir("sf0.01"), out)
    run(spark, "stats.node_counts_by_kind", data_dir("sf0.01"), out, overwrite=True)


@pytest.mark.parametrize("name", ["stats", "stats.", "nope.graph_counts", "stats.no_such_job", "stats._x", "a.b.c"])
def test_runner_refuses_unknown_names(name):
    with pytest.raises(ValueError):
        find_job(name)


def test_runner_passes_parameters(spark, tmp_path):
    base = data_dir("sf0.01")
    wanted = profiles.disease_profile(spark, base).orderBy("id").first()
    for disease_id, rows in ((wanted["id"], [wanted]), ("no such disease", [])):
        out = str(tmp_path / disease_id.replace(":", "-"))
        run(spark, "profiles.disease_profile", base, out, parameters=[f"disease_id={disease_id}"])
        assert spark.read.parquet(out).collect() == rows


def test_parameters_take_the_type_of_their_default():
    assert job_parameters(find_job("network.compound_neighbors"), ["threshold=0.5", "k=3"]) == {"threshold": 0.5, "k": 3}
    for given in ("k", "spark=1", "depth=2"):
        with pytest.raises(ValueError):
            job_parameters(find_job("network.compound_neighbors"), [given])


def test_runner_refuses_helpers_that_are_not_jobs(spark, tmp_path):
    with pytest.raises(ValueError):
        run(spark, "common.stored_graph", data_dir("sf0.001"), str(tmp_path / "graph"))
