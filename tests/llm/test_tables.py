"""Sharding, mixing, archives and vector search on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from biograph.llm.curve_shards import curve_shards, hilbert_index
from biograph.llm.mixing import mix_sources, split_blocks
from biograph.llm.prefix_forest import nearest_vectors
from biograph.llm.threshold_topk import top_scores
from biograph.llm.web_archive import find_captures, read_records, write_archive


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2)])
def test_hilbert_curve_visits_each_point_once_and_moves_by_one(spark, axes, bits):
    points = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=axes)), [f"x{i}" for i in range(axes)])
    rows = sorted(points.select(hilbert_index([F.col(c) for c in points.columns], bits).alias("at"), "*").collect())
    assert [row[0] for row in rows] == list(range(len(rows)))
    assert all(sum(abs(a - b) for a, b in zip(one[1:], two[1:])) == 1 for one, two in itertools.pairwise(rows))


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i % 90 or None, ["a", "b", None][i % 3], i * i % 50, 7) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, slot int")
    found = curve_shards(table, ["source", "size", "doc_id"], "doc_id", 24)
    slots = {}
    for row in found.collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(slots) == 24 and {len(own) for own in slots.values()} == {8, 9}
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert curve_shards(table.limit(0), ["source", "size"], "doc_id", 24).count() == 0


def targets_by_steps(sizes, weights):
    """Share by weight, stop at three times the size, and share the excess again until it is gone."""
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in capped]
        rest = total - sum(capped.values())
        shares = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s: 3 * sizes[s] for s in free if shares[s] > 3 * sizes[s]}
        if not above:
            return capped | shares
        capped |= above


def test_mix_meets_its_targets(spark):
    counts = {"a": 3, "b": 40, "c": 200, "d": 90, None: 5}
    rows = [(i, source, (i * 37) % 50) for source, n in counts.items() for i in range(n)] + [(1, "b", 37), (2, "b", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, words int")
    mix = lambda: mix_sources(table, "doc_id", F.coalesce("words", F.lit(0)), F.col("source"))
    found = mix().toPandas()
    assert found["row_id"].map(str).nunique() == len(rows)
    sizes = {s: sum(w or 0 for _, own, w in rows if own == s) for s in counts}
    targets = targets_by_steps(sizes, dict(zip(counts, (5, 2, 1, 5, 2))))
    for source, target in targets.items():
        own = found[found["target"].notna() & (found["source_size"] == sizes[source])]
        assert own["words"].sum() == round(target) and abs(own["target"].iloc[0] - target) < 1e-6
    assert (found["words"] <= found["size"]).all() and found["pass"].max() <= 2
    assert found[found["words"] > 0]["shard"].nunique() == 8 and found[found["words"] == 0]["shard"].isna().all()
    again = mix().toPandas()
    key = ["row_id", "pass", "shard", "words", "position"]
    assert sorted(map(str, found[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))
    assert mix_sources(table.limit(0), "doc_id", F.col("words"), F.col("source")).count() == 0


def test_tree_deals_exact_shares_of_all_blocks(spark):
    quotas = {0: 200, 1: 0, 2: 37, 3: 4}
    dealt = split_blocks(spark.createDataFrame(list(quotas.items()), "place int, blocks long"), 7, seed=4).toPandas()
    assert dealt.groupby("place")["blocks"].sum().to_dict() == quotas
    shards = dealt.groupby("shard")["blocks"].sum()
    assert len(shards) == 7 and shards.min() >= 241 // 7 - 1 and shards.max() <= 241 // 7 + 2


def test_archived_pages_come_back_through_the_index(spark):
    rows = [(i, f"https://www.site{i % 7}.example/p?{i % 50}", f"<p>page {i % 30}") for i in range(2500)]
    rows += [(9001, None, None), (9002, "not a url\n", ""), (None, "http://x.example/", "<p>no id"), (9003, "http://é.example/ü", "é" * 90_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    archive = write_archive(pages, "page_id", "url", "html")
    found = read_records(find_captures(archive, pages.select("url"))).collect()
    last = {}
    for page, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    expected = []
    for page, _, html in rows:
        payload, other = (html or "").encode(), last[html or ""]
        first = page == other or other == -1
        expected.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if first else "revisit",
                         None if first else other, payload if first else None))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in found]
    assert sorted(map(str, [(*g[:5], g[5] or None) for g in got])) == sorted(map(str, [(*e[:5], e[5] or None) for e in expected]))
    one = find_captures(archive, spark.createDataFrame([("https://www.site3.example/p?3",), ("http://absent.example/",)], "url string"))
    assert sorted(row.page_id for row in one.collect()) == [i for i in range(2500) if i % 7 == 3 and i % 50 == 3]
    assert find_captures(write_archive(pages.limit(0), "page_id", "url", "html"), pages.select("url")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    made = rng.integers(-40, 40, (900, 12)) + rng.integers(-90, 90, (9, 12)).repeat(100, axis=0)
    made[5:12] = made[4]  # ties
    return made


def test_nearest_vectors_find_most_true_neighbours(spark, vectors):
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1100, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = nearest_vectors(table.where("vec_id % 20 = 0"), table, "vec_id", "vector", 10).toPandas()
    hits = 0
    for query in range(0, 900, 20):
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, apart[own.vec_id]) and list(own["rank"]) == list(range(1, 11))
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(900), apart))[:10]))
    assert set(found.query_id) == set(range(0, 900, 20)) and hits >= 0.9 * 450
    assert nearest_vectors(table.limit(0), table.limit(0), "vec_id", "vector", 10).count() == 0


@pytest.mark.parametrize("count, copies", [(12, 0), (60, 0), (300, 7)])
def test_few_vectors_or_copies_still_give_k_neighbours(spark, count, copies):
    made = np.random.default_rng(4).standard_normal((count, 12))
    made[1 : copies + 1] = made[0]
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(made)], "vec_id long, vector array<double>")
    found = nearest_vectors(table.where("vec_id < 10"), table, "vec_id", "vector", 10).toPandas()
    hits = 0
    for query in range(10):
        apart = np.sqrt(((made - made[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        own = found[found.query_id == query]
        assert len(own) == 10
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(count), apart))[:10]))
    assert hits >= 90


def test_top_scores_equal_brute_force(spark, vectors):
    rows = [(i, [int(x) for x in row]) for i, row in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (1000, None), (1020, [None] * 12)], "vec_id long, vector array<bigint>")
    found = top_scores(table.where("vec_id % 20 = 0"), table, "vec_id", "vector", 15).toPandas()
    for query in range(0, 900, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:15]
        own = found[found.query_id == query].sort_values("rank")
        assert list(zip(own.vec_id, own.score)) == list(zip(order, scores[order]))
    few = top_scores(table.limit(3), table.limit(3), "vec_id", "vector", 15)
    assert few.count() == 6 and top_scores(table.limit(0), table.limit(0), "vec_id", "vector", 3).count() == 0
