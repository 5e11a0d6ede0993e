import json
import random

import pytest
from pyspark.sql import functions as F

from simrec.operators import ranking as rk
from simrec.plans import similar_items as si

# The golden case: items 1-8 in city 1, items 9, 10 and 12 in city 2, item 11 in city 3.
CITY = {i: 1 for i in range(1, 9)} | {9: 2, 10: 2, 12: 2, 11: 3}
USERS = {
    "u01": [1, 2, 3], "u02": [1, 2], "u03": [1, 4], "u04": [2, 3, 5], "u05": [4, 5, 6], "u06": [6, 7],
    "u07": [1, 7, 9], "u08": [9, 10], "u09": [3, 11], "u10": [8], "u11": [9, 10, 12], "u12": [5, 10],
    "u13": [8], "u14": [2, 6, 12],
}


@pytest.fixture
def golden(visits_of):
    return visits_of({u: [(CITY[i], i) for i in items] for u, items in USERS.items()})


def lists_of(ranking):
    out = {}
    for r in ranking.ranked.collect():
        out.setdefault(r["item_id"], []).append((r["rank"], r["rec_item_id"], r["tier"], r["value"]))
    return {k: [t[1:] for t in sorted(v)] for k, v in out.items()}


def test_golden_lists(spark, golden):
    r = si.rank_similar_items(golden)
    got = lists_of(r)
    want_1 = [(2, "jaccard", 0.198766), (4, "jaccard", 0.213483), (7, "jaccard", 0.115924), (3, "jaccard", -0.020688),
              (8, "latent", 0.0), (6, "latent", -0.076080), (5, "latent", -0.144230)]
    assert [(i, t) for i, t, _ in got[1]] == [(i, t) for i, t, _ in want_1]
    assert all(abs(v - w) < 1e-6 for (_, _, v), (_, _, w) in zip(got[1], want_1))
    assert [i for i, _, _ in got[7]] == [6, 1, 5, 3, 8, 2, 4]
    assert [i for i, _, _ in got[9]] == [10, 12] and [i for i, _, _ in got[12]] == [9, 10]
    anchors = {row["item_id"] for row in r.anchors.collect()}
    assert 8 not in anchors and 11 in anchors and len(anchors) == 11
    assert sum(len(v) for v in got.values()) == 55


def test_golden_publish_keeps_empty_list(spark, golden):
    r = si.rank_similar_items(golden)
    records = {row["key"]: json.loads(row["value"]) for row in si.json_records(si.recommendation_lists(r.anchors, r.ranked)).collect()}
    assert records["recom_cid_andprojectid_to_hids^3^11"] == []
    assert "recom_cid_andprojectid_to_hids^1^8" not in records
    first = records["recom_cid_andprojectid_to_hids^1^1"][0]
    assert list(first) == ["item", "value"] and first["item"] == {"cityid": 1, "projectId": "2"}


def test_golden_options(spark, golden):
    norm = lists_of(si.rank_similar_items(golden, normalize=True))
    assert abs(norm[1][0][2] - 0.259314) < 1e-6
    top3 = lists_of(si.rank_similar_items(golden, top_n_items=3))
    assert [i for i, _, _ in top3[7]] == [6, 1, 5]
    cold = lists_of(si.rank_similar_items(golden, include_cold=True))
    assert [t for _, t, _ in cold[8]] == ["latent"] * 7


def test_rewrites_match_the_direct_composition(spark, visits_of):
    rnd = random.Random(11)
    items = [(c, i) for c in (1, 2) for i in range(1, 30)]
    log = {f"u{k}": rnd.sample(items, rnd.randint(1, 4)) for k in range(50)}
    log[None] = rnd.sample(items, 8)
    visits = visits_of(log)
    factors = spark.createDataFrame(
        [(c, i, [rnd.uniform(-0.3, 0.3) for _ in range(9)]) for c, i in items if rnd.random() < 0.9],
        "city_id int, item_id int, factors array<double>",
    )
    fast = si.rank_similar_items(visits, factors=factors).ranked.select("city_id", "item_id", "rank", "rec_item_id", "score")
    direct = rk.top_n(rk.hybrid_scores(visits, factors), 10).select("city_id", "item_id", "rank", "rec_item_id", "score")
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, direct.collect()))


def test_salted_candidates_cover_every_pair_once(spark):
    anchors = spark.createDataFrame([(1, i) for i in range(1, 20)] + [(2, 1)], "city_id int, item_id int")
    items = anchors.union(spark.createDataFrame([(1, 50), (2, 51)], "city_id int, item_id int"))
    got = rk.city_candidates(anchors, items, per_task=7).collect()
    want = [(1, a, b) for a in range(1, 20) for b in list(range(1, 20)) + [50] if a != b] + [(2, 1, 51)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_lists_have_bounded_length_and_no_cross_city(spark, golden):
    r = si.rank_similar_items(golden)
    rows = r.ranked.collect()
    assert all(CITY[row["item_id"]] == CITY[row["rec_item_id"]] == row["city_id"] for row in rows)
    assert all(row["item_id"] != row["rec_item_id"] for row in rows)
    lens = r.ranked.groupBy("item_id").count().agg(F.max("count")).first()[0]
    assert lens <= 10


def test_list_churn(spark):
    import datetime as dt

    d1, d2, d3 = dt.date(2026, 11, 12), dt.date(2026, 11, 13), dt.date(2026, 11, 15)
    rows = [(d1, 1, 1, 1, 5), (d1, 1, 1, 2, 6), (d1, 1, 1, 3, 7), (d2, 1, 1, 1, 6), (d2, 1, 1, 2, 5), (d2, 1, 1, 3, 7),
            (d2, 1, 1, 4, 8), (d1, 1, 2, 1, 9), (d3, 1, 1, 1, 5)]
    ranked = spark.createDataFrame(rows, "as_of date, city_id int, item_id int, rank int, rec_item_id int")
    got = {(r["as_of"], r["item_id"]): tuple(r)[3:] for r in si.list_churn(ranked).collect()}
    assert got == {(d2, 1): (1, 0, 2, 1), (d2, 2): (0, 1, 0, 0)}


def test_ranking_plan_has_no_quadratic_or_python_steps(spark, golden):
    import contextlib
    import io

    factors = spark.createDataFrame([(CITY[i], i, [0.1 * i] * 9) for i in CITY], "city_id int, item_id int, factors array<double>")
    ranked = si.rank_similar_items(golden, factors=factors).ranked
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        ranked.explain("formatted")
    plan = buf.getvalue()
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node
    assert "WindowGroupLimit" in plan


def test_supplied_factors_of_any_length_count_in_full(spark, visits_of):
    visits = visits_of({"a": [(1, 1), (1, 2)], "b": [(1, 3), (1, 4)]})
    factors = spark.createDataFrame([(1, i, [0.0] * 11 + [1.0]) for i in range(1, 5)], "city_id int, item_id int, factors array<double>")
    latent = {(r.item_id, r.rec_item_id): r.score for r in rk.hybrid_scores(visits, factors).where("tier = 'latent'").collect()}
    assert latent[1, 3] == 1.0


def test_large_cities_copy_few_rows(spark):
    anchors = spark.range(40).selectExpr("1 as city_id", "int(id) as item_id")
    left, right = rk.city_blocks(anchors, anchors.withColumnRenamed("item_id", "rec_item_id"), ["city_id"], per_task=16)
    assert left.count() == right.count() == 40 * 10
    assert rk.city_candidates(anchors, anchors, per_task=16).distinct().count() == 40 * 39


def test_similarities_meet_candidates_in_their_blocks(spark):
    anchors = spark.range(40).selectExpr("1 + id % 2 as city_id", "int(id) as item_id")
    pairs = anchors.where("item_id % 3 = 0").selectExpr(
        "city_id as a_city_id", "item_id as a_item_id", "city_id as b_city_id", "item_id + 2 as b_item_id", "(item_id + 1) / 50 as jaccard")
    blocks = rk.block_counts(anchors, anchors, ["city_id"], per_task=16)
    got = rk.candidate_jaccard(rk.city_candidates(anchors, anchors, blocks=blocks), pairs, blocks=blocks)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "item_id" in line and "rec_item_id" in line]
    want = rk.candidate_jaccard(rk.city_candidates(anchors, anchors), pairs)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))
    assert got.where("jaccard > 0").count() == 2 * len([i for i in range(0, 38, 3)])
