import datetime as dt
import json
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from simrec import jobs
from simrec.functions.codes import SERVING_PREFIX
from simrec.plans import similar_items as si
from simrec.sources import json_lines as jl
from simrec.sources import kv
from simrec.sources import logs


def lines_df(spark, lines):
    return spark.createDataFrame([(dt.date(2026, 11, 2), l) for l in lines], "log_date date, line string")


def test_parse_log_lines(spark):
    # Made-up raw log lines in the shapes the daily files hold.
    lines = [
        '{"userId":7,"CityId":"01","projectId":1000010000042,"x":{"a":[1]}}',
        '  [{"userid":"a","cityid":3},{"UserId":null,"projectId":"1000030000518"}]',
        '{"userId":"7","proje',
        "",
        "   ",
        '{"userId":"10\\u00e9","cityId":null}',
        '{"userId":"1"}   ',
        "[1,2]",
    ]
    got = [tuple(r)[1:] for r in jl.scan_log_lines(lines_df(spark, lines)).collect()]
    assert got == [
        ("7", "01", "1000010000042"),
        ("a", "3", None),
        (None, None, "1000030000518"),
        (None, None, None),
        ("10é", None, None),
        ("1", None, None),
        (None, None, None),
    ]


def test_quarantine_reasons(spark):
    lines = ['{"userId":"1","cityId":"3","projectId":"1000030000518"}', '{"userId":"1","proj', '{"cityId":"3"}',
             '{"cityId":"3","projectId":"2000030000518"}', '{"cityId":"3","projectId":"100003x"}',
             '{"cityId":"3.0","projectId":"1000030000518"}', ""]
    got = [r["reason"] for r in jl.quarantine_log_lines(lines_df(spark, lines)).collect()]
    assert got == ["malformed", "no_project", "wrong_prefix", "bad_item", "bad_city"]


def test_profile_fields(spark):
    lines = ['{"userId":"1","cityId":3,"ext":{"a":1}}', '[{"userId":2,"cityid":null},5]', '{"userId":true,"t":[1]}', "oops"]
    got = {r["field"]: (r["n_objects"], r["kinds"]) for r in jl.profile_log_fields(lines_df(spark, lines)).collect()}
    assert got == {"userId": (3, ["bool", "number", "string"]), "cityId": (1, ["number"]), "cityid": (1, ["null"]),
                   "ext": (1, ["object"]), "t": (1, ["array"])}


def write_day(root, day, rows):
    folder = logs.day_folder(root, day)
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")


def test_day_folder_window_includes_leap_day(spark):
    root = tempfile.mkdtemp(prefix="simrec-days-")
    first = dt.date(2024, 2, 22)
    for k in range(13):
        d = first + dt.timedelta(days=k)
        write_day(root, d, [{"userId": k, "cityId": "1", "projectId": "100001" + str(k)}])
    df = logs.read_day_folders(spark, root, "2024-03-05")
    days = sorted(r["log_date"] for r in df.collect())
    assert days[0] == dt.date(2024, 2, 23) and days[-1] == dt.date(2024, 3, 4) and len(days) == 11
    assert dt.date(2024, 2, 29) in days
    assert {r["userId"] for r in df.collect()} == {str(k) for k in range(1, 12)}


def test_missing_day_fails_unless_allowed(spark):
    root = tempfile.mkdtemp(prefix="simrec-days-")
    for k in range(11):
        if k != 4:
            write_day(root, dt.date(2024, 2, 23) + dt.timedelta(days=k), [{"userId": 1, "cityId": "1", "projectId": "1000011"}])
    with pytest.raises(logs.MissingLogDaysError):
        logs.read_day_folders(spark, root, "2024-03-05")
    assert logs.read_day_folders(spark, root, "2024-03-05", allow_missing_days=True).count() == 10


def test_trailing_window_on_dated_table(spark):
    rows = [(dt.date(2026, 11, 1) + dt.timedelta(days=k),) for k in range(30)]
    log = spark.createDataFrame(rows, "log_date date")
    got = logs.trailing_window(log, "2026-11-21").collect()
    assert [r[0] for r in got] == [dt.date(2026, 11, 10) + dt.timedelta(days=k) for k in range(11)]
    gap = log.where("log_date <> DATE'2026-11-15'")
    with pytest.raises(logs.MissingLogDaysError):
        logs.trailing_window(gap, "2026-11-21")
    assert logs.trailing_window(gap, "2026-11-21", allow_missing_days=True).count() == 10
    comp = {r["log_date"]: r["present"] for r in logs.window_completeness(gap, "2026-11-21").collect()}
    assert len(comp) == 11 and comp[dt.date(2026, 11, 15)] is False


def test_table_store_upsert_is_idempotent_and_never_deletes(spark):
    root = tempfile.mkdtemp(prefix="simrec-kv-")
    initial = spark.createDataFrame([("p^1^1", "[]"), ("other", "x"), ("p^03^1", "old")], "key string, value string")
    store = kv.TableKeyValueStore(spark, root, initial=initial)
    records = spark.createDataFrame([("p^1^1", "[1]"), ("p^2^2", "[2]")], "key string, value string")
    once = sorted(map(tuple, store.upsert(records).collect()))
    twice = sorted(map(tuple, store.upsert(records).collect()))
    assert once == twice == [("other", "x"), ("p^03^1", "old"), ("p^1^1", "[1]"), ("p^2^2", "[2]")]


def test_client_sink_writes_every_record(spark):
    out = tempfile.mkdtemp(prefix="simrec-client-")

    def factory():
        class FileClient:
            """Stands in for a key-value server: one file per client."""

            def __init__(self):
                self.path = tempfile.mktemp(dir=out)

            def set_many(self, batch):
                with open(self.path, "a") as f:
                    for k, v in batch.items():
                        f.write(f"{k}\t{v}\n")

        return FileClient()

    records = spark.createDataFrame([(f"k{i}", f"v{i}") for i in range(100)], "key string, value string").repartition(4)
    kv.upsert_with_client(records, factory, batch_size=7)
    written = {}
    for name in os.listdir(out):
        with open(os.path.join(out, name)) as f:
            for line in f:
                k, v = line.rstrip("\n").split("\t")
                written[k] = v
    assert written == {f"k{i}": f"v{i}" for i in range(100)}


def test_parse_payloads(spark):
    good = kv.payload_json([(3, "7", 0.5), (3, "9", -0.25)])
    store = spark.createDataFrame(
        [("recom_cid_andprojectid_to_hids^03^518", good), ("recom_cid_andprojectid_to_hids^3^1", "[]"),
         ("recom_cid_andprojectid_to_hids^3^2", "not json"), ("other^3^4", good), ("recom_cid_andprojectid_to_hids^x^1", good)],
        "key string, value string",
    )
    got = sorted(tuple(r)[1:] for r in kv.parse_payloads(store).collect())
    assert got == [(3, 2, None, None, None, None), (3, 518, 0, 3, "7", 0.5), (3, 518, 1, 3, "9", -0.25)]


def test_a_line_must_be_one_strict_json_value(spark):
    # Lines made up for the test.
    lines = ['{"userId":"a"} junk', '{"userId":"a"}{"userId":"b"}', "{'userId':'a'}", '{"userId":"a"},{"userId":"b"}',
             '{"projectId":1000030000518.0,"cityId":3e0,"userId":"1E5"}', '{"userId":"x","userId":"y"}']
    got = [(r.userId, r.cityId, r.projectId, r.malformed) for r in jl.parse_log_lines(lines_df(spark, lines)).collect()]
    assert got[:4] == [(None, None, None, True)] * 4
    assert got[4] in [("1E5", "3", "1000030000518", False), ("1E5", "3", "1000030000518.0", False)]
    fields = {r.field: r.n_objects for r in jl.profile_log_fields(lines_df(spark, lines[:4])).collect()}
    assert fields == {}


def test_quarantine_of_a_clean_log_is_empty(spark):
    lines = lines_df(spark, ['{"userId":"1","cityId":"3","projectId":"1000030000518"}'])
    assert jl.write_quarantine(lines, tempfile.mkdtemp(prefix="simrec-quarantine-") + "/q").count() == 0


def test_day_folders_find_keys_in_any_case(spark):
    root = tempfile.mkdtemp(prefix="simrec-days-")
    write_day(root, dt.date(2024, 3, 4), [{"userid": "7", "CityId": 3, "projectId": "1000030000518"}])
    row = logs.read_day_folders(spark, root, "2024-03-05", days=1).first()
    assert (row.userId, row.cityId, row.projectId) == ("7", "3", "1000030000518")


def test_payloads_that_are_no_list_of_entries_give_one_null_row(spark):
    good = '{"item":{"cityid":3,"projectId":"5"},"value":0.5}'
    bad = [good, f"[{good}] x", '[{"item":{"cityid":3,"projectId":"5"}}]', '[{"item":{"cityid":3},"value":1}]', "x", ""]
    rows = [(f"recom_cid_andprojectid_to_hids^3^{i}", v) for i, v in enumerate([*bad, f"[{good},{good}]", "[]"])]
    got = kv.parse_payloads(spark.createDataFrame(rows, "key string, value string")).collect()
    assert sorted((r.item_id, r.pos) for r in got if r.pos is None) == [(i, None) for i in range(len(bad))]
    assert [(r.item_id, r.pos, r.rec_city_id, r.rec_item_id, r.value) for r in got if r.pos is not None] == [(6, i, 3, "5", 0.5) for i in (0, 1)]


def test_an_unfinished_version_is_neither_read_nor_overwritten(spark):
    root = tempfile.mkdtemp(prefix="simrec-kv-")
    store = kv.TableKeyValueStore(spark, root)
    store.upsert(spark.createDataFrame([("a", "1")], "key string, value string"))
    os.makedirs(f"{root}/v=000002")
    assert [tuple(r) for r in store.current().collect()] == [("a", "1")]
    store.upsert(spark.createDataFrame([("b", "2")], "key string, value string"))
    assert os.listdir(f"{root}/v=000002") == []
    assert sorted(map(tuple, store.current().collect())) == [("a", "1"), ("b", "2")]


# Made-up log lines: two listings of one city share visitor 7; the others are filtered or rejected.
DAY = [
    {"userid": "7", "CityId": 3, "projectId": "1000030000518"},
    {"userId": "7", "cityId": "3", "projectId": "1000030000519"},
    {"userId": "7", "cityId": "3", "projectId": "2000030000519"},
    {"userId": "7", "cityId": "3", "projectId": "100003x"},
    {"userId": "7", "cityId": "n/a", "projectId": "1000030000519"},
    {"userId": "7", "cityId": "", "projectId": "1000030000519"},
]


def test_the_daily_job_runs_from_day_folders_and_publishes_to_one_store(spark):
    root, store = tempfile.mkdtemp(prefix="simrec-days-"), tempfile.mkdtemp(prefix="simrec-kv-")
    for day in logs.window_days("2024-03-05"):
        write_day(root, day, DAY)
    seen = []
    for _ in range(2):
        jobs.publish_day_folders(spark, root, "2024-03-05", store_root=store)
        seen.append(sorted(map(tuple, kv.TableKeyValueStore(spark, store).current().collect())))
    assert seen[0] == seen[1]
    assert {k: [e["item"]["projectId"] for e in json.loads(v)] for k, v in seen[0]} == {
        "recom_cid_andprojectid_to_hids^3^518": ["519"], "recom_cid_andprojectid_to_hids^3^519": ["518"],
    }


def test_the_daily_job_publishes_through_a_client(spark):
    root, out = tempfile.mkdtemp(prefix="simrec-days-"), tempfile.mkdtemp(prefix="simrec-client-")
    for day in logs.window_days("2024-03-05"):
        write_day(root, day, DAY)

    def factory():
        class FileClient:
            """Stands in for a key-value server: one file per key."""

            def set_many(self, batch):
                for k, v in batch.items():
                    with open(os.path.join(out, k), "w") as f:
                        f.write(v)

        return FileClient()

    jobs.publish_day_folders(spark, root, "2024-03-05", client_factory=factory)
    assert len(os.listdir(out)) == 2


def test_rows_of_the_log_are_counted_by_outcome(spark):
    rows = spark.createDataFrame([("7", "3", r["projectId"]) for r in DAY[:4]] + [("7", "x", "1000030000519"), (None, None, None)], "userId string, cityId string, projectId string")
    assert si.rank_log(rows).outcomes == {"kept": 2, "filtered": 2, "bad_item": 1, "bad_city": 1}
    flagged = rows.withColumn("malformed", F.col("projectId").isNull())
    assert si.rank_log(flagged).outcomes == {"kept": 2, "filtered": 1, "bad_item": 1, "bad_city": 1, "malformed": 1}
    rejected = si.rank_log(rows.where("cityId = 'x'"))
    assert rejected.ranked.count() == 0 and rejected.outcomes == {"kept": 0, "filtered": 0, "bad_item": 0, "bad_city": 1}


def test_nothing_may_follow_a_json_value(spark):
    # Made-up broken lines: a stray bracket must not hide what stands behind it.
    lines = ['{"userId":"a"}] junk', '{"userId":"a"}]{"userId":"b"}', '{"userId":"a"}]', '{"userId":"a"},"x":1', '[{"userId":"a"}]]']
    assert [(r.userId, r.malformed) for r in jl.parse_log_lines(lines_df(spark, lines)).collect()] == [(None, True)] * len(lines)


def test_a_sweep_leaves_malformed_lists_as_they_are(spark):
    good = kv.payload_json([(3, "7", 0.5), (3, "8", 0.25)])
    store = spark.createDataFrame([(f"{SERVING_PREFIX}^3^1", good), (f"{SERVING_PREFIX}^3^2", good + "] junk")], "key string, value string")
    left = spark.createDataFrame([(3, 7, "2026-11-01")], "city_id long, item_id long, left_on string").withColumn("left_on", F.col("left_on").cast("date"))
    found = {r.key[-1]: (r.value, r.n_removed) for r in kv.sweep_lists(store, left, "2026-11-21").collect()}
    assert found["2"] == (good + "] junk", 0) and found["1"][1] == 1
