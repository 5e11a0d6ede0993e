"""From log rows to the visit set: prefix filter, projection, deduplication and log-quality reports.

An item is the pair (city_id, item_id): the same listing number under two
cities is two items. All null userIds form one anonymous user, which every
grouping here keeps as a single null group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions.codes import decode_item_id, parse_int

ITEM = ["city_id", "item_id"]
VISIT = ["user_id", "city_id", "item_id"]
OUTCOMES = ["kept", "filtered", "bad_item", "bad_city"]


def prefix_filter(log: DataFrame, prefix: str = "1") -> DataFrame:
    """Rows whose projectId starts with `prefix`, compared as is; null ids drop out."""
    return log.where(F.col("projectId").startswith(prefix))


def project_visits(log: DataFrame, prefix: str = "1", keep: tuple[str, ...] = ("log_date",)) -> DataFrame:
    """user_id, city_id, item_id (plus `keep` columns) of each usable row, repeats kept.

    Rows whose city or listing number cannot be read are dropped.
    """
    keep = [c for c in keep if c in log.columns]
    return (
        prefix_filter(log, prefix)
        .select(
            F.col("userId").cast("string").alias("user_id"),
            parse_int("cityId").alias("city_id"),
            decode_item_id("projectId").alias("item_id"),
            *keep,
        )
        .where(F.col("city_id").isNotNull() & F.col("item_id").isNotNull())
    )


def distinct_visits(log: DataFrame, prefix: str = "1", drop_null_users: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Each (user, item) pair once over the whole input (per `by` group when given).

    Decoding happens before deduplication, so raw codes that decode alike and
    cities written with leading zeros count once.
    """
    by = list(by)
    v = project_visits(log, prefix, keep=tuple(by))
    if drop_null_users:
        v = v.where(F.col("user_id").isNotNull())
    return v.select(*by, *VISIT).dropDuplicates()


def distinct_users(visits: DataFrame) -> DataFrame:
    """One row per user (the anonymous user as one null row) with its distinct item count."""
    return visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))


def distinct_items(visits: DataFrame) -> DataFrame:
    return visits.select(*ITEM).distinct()


def row_outcome(prefix: str = "1"):
    """One of OUTCOMES for a log row: 'filtered', 'bad_item' or 'bad_city', the first that applies, else 'kept'."""
    pid = F.col("projectId")
    return (
        F.when(pid.isNull() | ~pid.startswith(prefix), F.lit("filtered"))
        .when(decode_item_id(pid).isNull(), F.lit("bad_item"))
        .when(parse_int("cityId").isNull(), F.lit("bad_city"))
        .otherwise(F.lit("kept"))
    )


def log_outcome(log: DataFrame, prefix: str = "1"):
    """`row_outcome` of the log's rows, and 'malformed' for lines that its reader flagged as such."""
    outcome = row_outcome(prefix)
    return F.when(F.col("malformed"), F.lit("malformed")).otherwise(outcome) if "malformed" in log.columns else outcome


def log_row_outcomes(log: DataFrame, prefix: str = "1") -> DataFrame:
    """How many rows end in each outcome; the counts sum to the row count."""
    return log.groupBy(log_outcome(log, prefix).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def late_rows(log: DataFrame) -> DataFrame:
    """Distinct (requestId, log_date) rows whose delivery day differs from the event day."""
    lag = F.datediff(F.col("log_date"), F.to_date(F.col("ts")))
    return (
        log.select("requestId", "log_date", "ts", lag.alias("lag_days"))
        .where(F.col("lag_days") != 0)
        .dropDuplicates(["requestId", "log_date"])
    )


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """requestIds delivered in more than one row, with how many rows and days."""
    return (
        log.groupBy("requestId")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("log_date").alias("n_days"),
            F.min("log_date").alias("first_day"),
            F.max("log_date").alias("last_day"),
        )
        .where(F.col("n_rows") > 1)
    )


def daily_city_visits(log: DataFrame, prefix: str = "1") -> DataFrame:
    """Per delivery day and city: usable rows, distinct visits, users and listings.

    Distinct counts are exact; they are computed from one deduplication per
    day and city rather than several count-distinct passes.
    """
    v = project_visits(log, prefix)
    rows = v.groupBy("log_date", "city_id").agg(F.count(F.lit(1)).alias("n_rows"))
    visits = v.select("log_date", "city_id", "user_id", "item_id").dropDuplicates()
    per_visit = visits.groupBy("log_date", "city_id").agg(F.count(F.lit(1)).alias("n_visits"))
    users = visits.select("log_date", "city_id", "user_id").dropDuplicates().groupBy("log_date", "city_id").agg(
        F.count(F.lit(1)).alias("n_users")
    )
    items = visits.select("log_date", "city_id", "item_id").dropDuplicates().groupBy("log_date", "city_id").agg(
        F.count(F.lit(1)).alias("n_items")
    )
    key = ["log_date", "city_id"]
    return rows.join(per_visit, key).join(users, key).join(items, key).select(
        *key, "n_rows", "n_visits", "n_users", "n_items"
    )


# Expected-result SQL (DuckDB, tables as views named after them) for tests of these operators.

# A row's city and listing number under the strict parsing rules, or null.
CITY_SQL = "CASE WHEN regexp_full_match(cityId, '[+-]?[0-9]+') THEN try_cast(cityId AS INTEGER) END"
ITEM_SQL = (
    "CASE WHEN regexp_full_match(substr(projectId, 7), '[+-]?[0-9]+([.][0-9]*)?') "
    "THEN try_cast(regexp_extract(substr(projectId, 7), '^[+-]?[0-9]+') AS INTEGER) END"
)


def visits_cte_sql(where: str = "TRUE") -> str:
    """`WITH proj AS (...), visits AS (...)`: projected rows and distinct visits of accesslog rows matching `where`."""
    return f"""WITH proj AS (
  SELECT * FROM (
    SELECT userId AS user_id, {CITY_SQL} AS city_id, {ITEM_SQL} AS item_id, log_date
    FROM accesslog WHERE starts_with(projectId, '1') AND ({where})
  ) WHERE city_id IS NOT NULL AND item_id IS NOT NULL
), visits AS (SELECT DISTINCT user_id, city_id, item_id FROM proj)
"""


WINDOW_SQL = "log_date BETWEEN DATE '2026-11-10' AND DATE '2026-11-20'"

LOG_PREFIX_FILTER_SQL = "SELECT * FROM accesslog WHERE starts_with(projectId, '1')"
VISIT_PROJECTION_SQL = visits_cte_sql() + "SELECT user_id, city_id, item_id, log_date FROM proj"
DISTINCT_VISITS_SQL = visits_cte_sql() + "SELECT * FROM visits"
DISTINCT_USERS_SQL = visits_cte_sql() + "SELECT user_id, count(*)::BIGINT AS n_items FROM visits GROUP BY user_id"
DISTINCT_ITEMS_SQL = visits_cte_sql() + "SELECT DISTINCT city_id, item_id FROM visits"
LOG_ROW_OUTCOMES_SQL = f"""SELECT outcome, count(*)::BIGINT AS n FROM (
  SELECT CASE WHEN projectId IS NULL OR NOT starts_with(projectId, '1') THEN 'filtered'
              WHEN ({ITEM_SQL}) IS NULL THEN 'bad_item'
              WHEN ({CITY_SQL}) IS NULL THEN 'bad_city' ELSE 'kept' END AS outcome
  FROM accesslog) GROUP BY outcome"""
LATE_ROWS_SQL = """SELECT DISTINCT requestId, log_date, ts, (log_date - CAST(ts AS DATE))::INTEGER AS lag_days
FROM accesslog WHERE log_date <> CAST(ts AS DATE)"""
DUPLICATE_DELIVERIES_SQL = """SELECT requestId, count(*)::BIGINT AS n_rows, count(DISTINCT log_date)::BIGINT AS n_days,
  min(log_date) AS first_day, max(log_date) AS last_day FROM accesslog GROUP BY requestId HAVING count(*) > 1"""
DAILY_CITY_VISITS_SQL = visits_cte_sql() + """SELECT log_date, city_id, count(*)::BIGINT AS n_rows,
  count(DISTINCT (user_id, item_id))::BIGINT AS n_visits,
  (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_users,
  count(DISTINCT item_id)::BIGINT AS n_items
FROM proj GROUP BY log_date, city_id"""
LOG_TRAILING_WINDOW_SQL = f"SELECT * FROM accesslog WHERE {WINDOW_SQL}"
LOG_WINDOW_COMPLETENESS_SQL = """SELECT CAST(d AS DATE) AS log_date, count(a.log_date)::BIGINT AS n_rows, count(a.log_date) > 0 AS present
FROM range(TIMESTAMP '2026-11-10', TIMESTAMP '2026-11-21', INTERVAL 1 DAY) t(d)
LEFT JOIN accesslog a ON a.log_date = CAST(d AS DATE) GROUP BY 1"""
