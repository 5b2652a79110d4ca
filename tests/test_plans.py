"""Physical plans: the queries stay JVM-side with no cartesian products, and
scans of the stored graph prune partitions and push filters down."""

from __future__ import annotations

import contextlib
import io

import pytest

from biograph.operators import candidates as C
from biograph.operators import profiles as P
from biograph.operators import requests as R
from biograph.operators import stats as S
from biograph.plans.common import stored_graph
from biograph.sources import tables
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def graph(spark):
    return stored_graph(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("build", [
    C.all_treatment_candidates, C.candidate_sweep, C.anatomy_treatment_candidates, C.shared_gene_pairs,
    C.candidate_gene_evidence, C.candidate_support, C.resembling_disease_drugs, P.graph_profiles, P.core_profiles,
    S.graph_counts, S.top_hub_genes, S.disease_neighbor_counts, S.compound_profile,
    
])
def test_no_python_or_cartesian_work(graph, build):
    text = plan_text(build(graph))
    assert not [f for f in FORBIDDEN if f in text]


def test_candidate_scans_prune_edge_types_and_push_the_disease_id(graph):
    text = plan_text(C.treatment_candidates(graph, "DOID:70000000"))
    # The three edge scans (disease genes, compound genes, treats) each read
    # only their edge types' folders.
    pruned = [line for line in text.splitlines() if line.startswith("PartitionFilters: [") and "metaedge" in line]
    assert len(pruned) >= 3
    assert "EqualTo(src_id,DOID:70000000)" in text and "EqualTo(dst_id,DOID:70000000)" in text


def test_scans_read_only_needed_columns(spark):
    raw = tables.raw_edges(spark, data_dir("sf0.01"))
    text = plan_text(S.distinct_edge_types(raw, tables.metaedge_vocab(spark, data_dir("sf0.01"))))
    assert "ReadSchema: struct<metaedge:string>" in text


def test_request_reports_stay_jvm_side(spark, graph):
    text = plan_text(R.request_reports(tables.lookup_requests(spark, data_dir("sf0.01")), graph))
    assert not [f for f in FORBIDDEN if f in text]


def test_raw_table_reports_stay_jvm_side_without_pairs(spark):
    base = data_dir("sf0.01")
    for df in (S.edge_type_mix_by_file(tables.raw_edges(spark, base)), R.late_files(tables.load_batches(spark, base))):
        text = plan_text(df)
        assert not [f for f in FORBIDDEN if f in text]
