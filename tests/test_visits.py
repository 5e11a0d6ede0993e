import datetime as dt

from simrec.operators import visits as vs

LOG_SCHEMA = "userId string, cityId string, projectId string, log_date date"
D = dt.date(2026, 11, 5)


def dirty_log(spark):
    # Made-up log rows covering the parsing rules.
    rows = [
        ("7", "1", "1000010000042"),
        ("7", "1", "19999942"),          # first six characters are ignored
        ("7", "01", "1000010000042"),    # city parsed before deduplication
        ("7", "2", "1000020000042"),     # another city is another item
        (None, "1", "1000010000043"),    # the anonymous user
        ("8", "1", "10000112.7"),        # fraction cut off
        ("8", "1", "2000010000042"),     # wrong prefix
        ("8", "1", None),                # no listing code
        ("8", "1", "100001"),            # empty number
        ("8", "1", "100001abc"),
        ("8", "1", "100001 12"),
        ("8", "1", "1000012147483648"),  # overflow
        ("8", None, "1000010000042"),    # no city
        ("8", "x", "1000010000042"),
        ("8", " 1", "1000010000042"),
    ]
    return spark.createDataFrame([(*r, D) for r in rows], LOG_SCHEMA)


def test_distinct_visits_on_dirty_rows(spark):
    got = sorted(vs.distinct_visits(dirty_log(spark)).collect(), key=lambda r: (r[0] or "", r[1], r[2]))
    assert [tuple(r) for r in got] == [(None, 1, 43), ("7", 1, 42), ("7", 2, 42), ("8", 1, 12)]


def test_drop_null_users(spark):
    got = vs.distinct_visits(dirty_log(spark), drop_null_users=True).collect()
    assert all(r["user_id"] is not None for r in got) and len(got) == 3


def test_row_outcomes_sum_to_rows(spark):
    log = dirty_log(spark)
    got = {r["outcome"]: r["n"] for r in vs.log_row_outcomes(log).collect()}
    assert got == {"kept": 6, "filtered": 2, "bad_item": 4, "bad_city": 3}
    assert sum(got.values()) == log.count()


def test_late_rows_and_duplicates(spark):
    schema = "requestId string, ts timestamp_ntz, log_date date"
    rows = [
        ("r1", dt.datetime(2026, 11, 3, 23, 0), dt.date(2026, 11, 5)),
        ("r1", dt.datetime(2026, 11, 3, 23, 0), dt.date(2026, 11, 5)),
        ("r1", dt.datetime(2026, 11, 3, 23, 0), dt.date(2026, 11, 6)),
        ("r2", dt.datetime(2026, 11, 6, 0, 1), dt.date(2026, 11, 5)),
        ("r3", dt.datetime(2026, 11, 5, 12, 0), dt.date(2026, 11, 5)),
    ]
    log = spark.createDataFrame(rows, schema)
    late = {(r["requestId"], r["log_date"]): r["lag_days"] for r in vs.late_rows(log).collect()}
    assert late == {("r1", dt.date(2026, 11, 5)): 2, ("r1", dt.date(2026, 11, 6)): 3, ("r2", dt.date(2026, 11, 5)): -1}
    dup = vs.duplicate_deliveries(log).collect()
    assert [(r["requestId"], r["n_rows"], r["n_days"]) for r in dup] == [("r1", 3, 2)]


def test_daily_city_visits_counts_the_anonymous_user_once(spark):
    rows = [
        (None, "1", "1000010000001", D), (None, "1", "1000010000002", D), ("7", "1", "1000010000001", D),
        ("7", "1", "1000010000001", D), ("7", "01", "1000010000003", D), ("8", "2", "1000020000001", D),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r["city_id"]: tuple(r)[2:] for r in vs.daily_city_visits(log).collect()}
    assert got == {1: (5, 4, 2, 3), 2: (1, 1, 1, 1)}
