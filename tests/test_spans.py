import datetime as dt

import numpy as np
import pytest

from simrec.operators import covisit, spans
from simrec.operators.svd import train_item_factors
from simrec.plans.similar_items import rank_similar_items

START = dt.date(2024, 3, 1)
DAYS, RUNS = 3, 9


def day(n):
    return START + dt.timedelta(n)


def random_log(seed=5, n=260):
    rng = np.random.default_rng(seed)
    users = [None, "a", "b", "c", "d", "e", "-"]
    return [(users[rng.integers(7)], int(rng.integers(1, 3)), int(rng.integers(1, 9)), day(int(rng.integers(RUNS + DAYS)))) for _ in range(n // 4)]


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(random_log(), "user_id string, city_id int, item_id int, log_date date")


@pytest.fixture(scope="module")
def held(daily):
    return spans.visit_spans(daily, day(DAYS), day(DAYS + RUNS - 1), DAYS).checkpoint()


def windows():
    """The distinct visits of every run date, counted the plain way."""
    for r in range(DAYS, DAYS + RUNS):
        yield day(r), {(u, c, i) for u, c, i, d in random_log() if day(r - DAYS) <= d < day(r)}


def test_spans_give_each_run_date_its_window(spark, held):
    got = sorted(map(str, map(tuple, spans.each_run(held).collect())))
    assert got == sorted(str((run, *v)) for run, visits in windows() for v in visits)
    visit = [("a", 1, 1, day(n)) for n in (0, 0, 3, 7)]
    one = spans.visit_spans(spark.createDataFrame(visit, "user_id string, city_id int, item_id int, log_date date"), day(2), day(9), DAYS)
    assert sorted(tuple(r)[3:] for r in one.collect()) == [(day(2), day(6)), (day(8), day(9))]


@pytest.mark.parametrize("same_city", [False, True])
def test_counts_equal_those_of_each_window_alone(spark, held, same_city):
    by = ("as_of",)
    copied = spans.each_run(held)
    visitors = spans.visitor_counts_by_run(held)
    assert set(map(tuple, visitors.select("as_of", "city_id", "item_id", "n_visitors").collect())) == set(map(tuple, covisit.item_visitor_counts(copied, by).collect()))
    got = spans.covisit_counts_by_run(held, visitors, same_city).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, covisit.covisit_counts(copied, by, same_city).collect()))
    anchors = sorted(map(tuple, covisit.covisit_domain(copied, by).collect()))
    for per_task in (2, 2000):
        assert sorted(map(tuple, spans.covisit_domain_by_run(held, per_task).collect())) == anchors


@pytest.mark.parametrize("hot_key_visits", [4, 200_000])
def test_factors_equal_those_of_each_window_alone(held, hot_key_visits):
    """Factors are compared by their products, which the signs of vectors do not change."""
    res = train_item_factors(held, rank=2, hot_key_visits=hot_key_visits)
    found = {}
    for r in res.factors.collect():
        found.setdefault(r["as_of"], {})[r["city_id"], r["item_id"]] = r["factors"]
    for run, visits in windows():
        users, items = sorted({str(u) if u else "" for u, _, _ in visits}), sorted({v[1:] for v in visits})
        a = np.zeros((len(users), len(items)))
        for u, *item in visits:
            a[users.index(str(u) if u else ""), items.index(tuple(item))] = 1
        _, sigma, vt = np.linalg.svd(a)
        np.testing.assert_allclose(res.sigma[run,], sigma[:2], rtol=1e-6)
        if sigma[1] - sigma[2] > 1e-3:
            f = np.array([found[run][i] for i in items])
            np.testing.assert_allclose(f @ f.T, vt[:2].T @ vt[:2], atol=1e-6)


def test_ranking_of_spans_equals_that_of_copied_visits(spark, held):
    items = held.select("city_id", "item_id").distinct().collect()
    factors = [(run, c, i, [c / 10, 1 / i]) for run, _ in windows() for c, i in items]
    factors = spark.createDataFrame(factors, "as_of date, city_id int, item_id int, factors array<double>")
    columns = ["as_of", "city_id", "item_id", "rank", "rec_item_id", "tier", "value"]
    got, want = (sorted(map(tuple, rank_similar_items(v, factors, top_n_items=3, by=("as_of",)).ranked.select(columns).collect())) for v in (held, spans.each_run(held)))
    assert got == want and got


def test_no_visits(spark, daily):
    none = spans.visit_spans(daily.limit(0), day(3), day(5), DAYS)
    assert train_item_factors(none).factors.count() == 0
    assert spans.covisit_domain_by_run(none).count() == 0
