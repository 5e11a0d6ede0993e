import datetime as dt
import json
from simrec.plans import monitoring
from simrec.plans.similar_items import Ranking
from simrec.sources import kv

PREFIX = "recom_cid_andprojectid_to_hids"


def ranking_of(spark, anchors, lists):
    rows = [(c, i, r) for (c, i), recs in lists.items() for r in recs]
    return Ranking(
        spark.createDataFrame(anchors, "city_id int, item_id int"),
        spark.createDataFrame(rows, "city_id int, item_id int, rec_item_id int"), None, None,
    )


def test_hit_rate_counts_visits_of_listed_items_by_the_same_user(spark, visits_of):
    ranking = ranking_of(spark, [(1, 1), (1, 2), (2, 1)], {(1, 1): [2, 3], (1, 2): [9]})
    visits = visits_of({"a": [(1, 1), (1, 2)], "b": [(1, 1), (1, 4)], "c": [(1, 1)], "d": [(1, 1), (2, 1)], None: [(1, 1), (1, 2)]})
    assert [tuple(r) for r in monitoring.hit_rate(ranking, visits).collect()] == [(1, 3, 1, 1 / 3)]


def test_exposure_counts_listings_on_the_site(spark):
    ranking = ranking_of(spark, [(1, 1), (1, 2)], {(1, 1): [2, 3, 4, 8], (1, 2): [3]})
    day = dt.date(2024, 3, 5)
    rows = [(1, 1, None), (1, 2, day + dt.timedelta(1)), (1, 3, None), (1, 4, day), (1, 5, None), (2, 1, day)]
    listings = spark.createDataFrame(rows, "city_id bigint, item_id bigint, left_on date")
    assert [tuple(r) for r in monitoring.exposure(ranking, listings, day).collect()] == [(1, 4, 2, 0.5, 2, 1)]


def test_heavy_user_share(spark):
    days = [dt.date(2024, 3, d) for d in range(1, 5)]
    visits = {"a": 4, "b": 3, "c": 3, "d": 1, None: 5}
    rows = [(u, "1", f"100001{i:07d}", d) for d in days for u, n in visits.items() for i in range(n)]
    log = spark.createDataFrame(rows, "userId string, cityId string, projectId string, log_date date")
    got = [tuple(r) for r in monitoring.heavy_user_share(log, "2024-03-04", "2024-03-05", days=3, top=2).collect()]
    assert got == [(dt.date(2024, 3, d), 4, 22, 9 / 22, 10 / 22) for d in (4, 5)]
    single = log.where("userId = 'd'")
    assert tuple(monitoring.heavy_user_share(single, "2024-03-04", "2024-03-04", days=3).first())[1:] == (1, 0, None, None)


def test_sweep_removes_left_listings_and_keeps_every_other_value(spark):
    def entry(item, value="0.10", city="3"):
        return f'{{"item":{{"cityid":{city},"projectId":"{item}"}},"value":{value}}}'

    day = dt.date(2024, 3, 5)
    gone = spark.createDataFrame([(3, 5, day), (3, 6, day + dt.timedelta(1)), (3, 7, None)], "city_id bigint, item_id bigint, left_on date")
    values = {
        f"{PREFIX}^3^1": f"[{entry(5)}, {entry(6)},{entry(5)},{entry(8, -1e-7)}]", f"{PREFIX}^3^2": f"[{entry(5)}]",
        f"{PREFIX}^3^3": f"[ {entry(6)} ]", f"{PREFIX}^3^5": "[]", f"{PREFIX}^3^6": f"[{entry(5)}] x", f"{PREFIX}^3^7": f"[{entry(5)},1]",
        "other^3^1": f"[{entry(5)}]", f"{PREFIX}^3^8": None, f"{PREFIX}^3^9": f"[{entry(5, city=4)}]",
    }
    store = spark.createDataFrame(list(values.items()), "key string, value string")
    swept = kv.sweep_lists(store, gone, day)
    got = {r.key: (r.value, r.n_removed) for r in swept.collect()}
    assert json.loads(got[f"{PREFIX}^3^1"][0]) == json.loads(f"[{entry(6)},{entry(8, -1e-7)}]") and got.pop(f"{PREFIX}^3^1")[1] == 2
    assert got.pop(f"{PREFIX}^3^2") == ("[]", 1)
    assert got == {k: (v, 0) for k, v in values.items() if k in got} and len(got) == len(values) - 2
    assert kv.sweep_lists(swept, gone, day).where("n_removed > 0").count() == 0
