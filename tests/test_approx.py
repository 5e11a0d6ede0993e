import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from simrec.operators import approx
from simrec.operators import covisit as cv
from simrec.operators import ranking as rk
from simrec.operators.visits import distinct_visits


@pytest.fixture(scope="module")
def visits(spark):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/accesslog.parquet").select("userId", "cityId", "projectId")
    return distinct_visits(log).cache()


def test_visitor_estimates_within_bound(spark, visits):
    exact = cv.item_visitor_counts(visits)
    est = approx.approx_item_visitors(visits)
    j = exact.join(est, ["city_id", "item_id"], "full")
    bad = j.where(F.col("est_visitors").isNull() | F.col("n_visitors").isNull()
                  | (F.abs(F.col("est_visitors") - F.col("n_visitors")) > F.greatest(F.col("n_visitors") * 0.05, F.lit(2))))
    assert bad.count() == 0


def test_sketches_merge_across_parts(spark, visits):
    parts = [visits.where(F.col("user_id") < "1"), visits.where(~(F.col("user_id") < "1") | F.col("user_id").isNull())]
    merged = approx.merge_visitor_sketches(approx.item_visitor_sketches(parts[0]).unionByName(approx.item_visitor_sketches(parts[1])))
    j = cv.item_visitor_counts(visits).join(merged, ["city_id", "item_id"])
    assert j.where(F.abs(F.col("est_visitors") - F.col("n_visitors")) > F.greatest(F.col("n_visitors") * 0.05, F.lit(2))).count() == 0


def test_minhash_jaccard_rules(spark, visits):
    est = approx.approx_same_city_jaccard(visits, min_estimate=0.15)
    exact = cv.item_jaccard(visits, same_city=True).select(
        F.col("a_city_id").alias("city_id"), "a_item_id", "b_item_id", "jaccard")
    j = est.join(exact, ["city_id", "a_item_id", "b_item_id"], "full").fillna({"jaccard": 0.0})
    assert j.where(F.col("est_jaccard").isNull() & (F.col("jaccard") >= 0.3)).count() == 0
    rows = j.where(F.col("est_jaccard").isNotNull())
    assert rows.where(F.col("jaccard") < 0.05).count() == 0
    n = rows.count()
    assert rows.where(F.abs(F.col("est_jaccard") - F.col("jaccard")) <= 0.1).count() >= 0.95 * n


def test_similar_items_recall(spark, visits):
    got = approx.approx_similar_items(visits)
    exact = cv.symmetric(cv.item_jaccard(visits, same_city=True), "jaccard").select(
        F.col("i_city_id").alias("city_id"), F.col("i_item_id").alias("item_id"), F.col("j_item_id").alias("rec_item_id"), "jaccard")
    top = rk.top_n(exact, 10, score="jaccard")
    hit = top.join(got, ["city_id", "item_id", "rec_item_id"], "left_semi").count()
    assert hit >= 0.9 * top.count()
    listed = got.join(exact, ["city_id", "item_id", "rec_item_id"], "left")
    assert listed.where(F.col("jaccard").isNull()).count() == 0
    assert listed.where(F.abs(F.col("est_jaccard") - F.col("jaccard")) <= 0.1).count() >= 0.95 * listed.count()


def test_visitor_estimates_do_not_need_distinct_visits(spark, visits):
    once = sorted(map(tuple, approx.approx_item_visitors(visits).collect()))
    assert once == sorted(map(tuple, approx.approx_item_visitors(visits.unionByName(visits)).collect()))


def test_splitting_a_hot_visitor_changes_no_estimate(spark, visits):
    plain = sorted(map(tuple, approx.approx_same_city_jaccard(visits, k=16).collect()))
    assert plain == sorted(map(tuple, approx.approx_same_city_jaccard(visits, k=16, per_task=3).collect()))


def test_pairs_count_shared_visitors_without_carrying_sketches(spark, visits):
    k = 8
    found = approx.approx_same_city_jaccard(visits, k=k)
    sketches = {(r.city_id, r.item_id): r for r in approx.bottom_k_sketches(visits, k).collect()}
    rows = found.collect()
    assert rows
    for r in rows:
        a, b = sketches[r.city_id, r.a_item_id], sketches[r.city_id, r.b_item_id]
        cut = min([x.s[-1] for x in (a, b) if x.n > k], default=2**63)
        below = [{h for h in x.s if h <= cut} for x in (a, b)]
        assert r.est_jaccard == len(below[0] & below[1]) / len(below[0] | below[1])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" not in plan and "array_union" not in plan
