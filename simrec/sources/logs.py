"""Access-log scans: the trailing day window the daily job reads, and its completeness check.

The log is delivered in one folder per day. A dated table carries that day as
`log_date`; the raw layout `<root>/<yyyyMMdd>/accesslog_<yyyyMMdd>/` holds JSON
lines. In both cases a day is the delivery folder, never the event time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.sources.json_lines import JOB_FIELDS, parse_log_lines

# The string fields the job reads from a raw log line.
LOG_FIELDS_SCHEMA = "userId string, cityId string, projectId string"


class MissingLogDaysError(RuntimeError):
    """A day of the trailing window has no log rows."""


def window_days(as_of, days: int = 11) -> list[dt.date]:
    """The `days` dates before `as_of`, oldest first; `as_of` itself is excluded."""
    as_of = _to_date(as_of)
    return [as_of - dt.timedelta(days=d) for d in range(days, 0, -1)]


def _to_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def window_completeness(log: DataFrame, as_of, days: int = 11) -> DataFrame:
    """One row per window day: n_rows with that log_date, and whether any is present."""
    first, last = window_days(as_of, days)[0], window_days(as_of, days)[-1]
    spark = log.sparkSession
    calendar = spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("log_date"))
    counts = (
        log.where(F.col("log_date").between(F.lit(first), F.lit(last)))
        .groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return (
        calendar.join(counts, "log_date", "left")
        .select("log_date", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
        .withColumn("present", F.col("n_rows") > 0)
    )


def missing_days(log: DataFrame, as_of, days: int = 11) -> list[dt.date]:
    """Window days without rows. Collects at most `days` small rows."""
    rows = window_completeness(log, as_of, days).where(~F.col("present")).select("log_date").collect()
    return sorted(r["log_date"] for r in rows)


def trailing_window(log: DataFrame, as_of, days: int = 11, allow_missing_days: bool = False) -> DataFrame:
    """Rows of a dated log delivered in the `days` days before `as_of`.

    The predicate is on `log_date`, so it prunes partitions of a table
    partitioned by day and is pushed to the Parquet scan otherwise. Unless
    `allow_missing_days`, a window day without rows fails the call.
    """
    first, last = window_days(as_of, days)[0], window_days(as_of, days)[-1]
    if not allow_missing_days:
        missing = missing_days(log, as_of, days)
        if missing:
            raise MissingLogDaysError(f"no log rows for {', '.join(map(str, missing))} (as_of {as_of})")
    return log.where(F.col("log_date").between(F.lit(first), F.lit(last)))


def day_folder(root: str, day: dt.date) -> str:
    stamp = day.strftime("%Y%m%d")
    return f"{root.rstrip('/')}/{stamp}/accesslog_{stamp}"


def read_day_folders(
    spark: SparkSession,
    root: str,
    as_of,
    days: int = 11,
    allow_missing_days: bool = False,
) -> DataFrame:
    """Parse the raw JSON log folders of the window, tagging each row with its folder day.

    Lines are read as text and parsed like the raw-line table, so keys in any
    case are found; a line that is not JSON gives a row of nulls flagged `malformed`.

    A missing folder fails the scan unless `allow_missing_days`, in which case
    only the folders present are read.
    """
    from simrec.session import path_exists

    wanted = window_days(as_of, days)
    present = [d for d in wanted if path_exists(spark, day_folder(root, d))]
    missing = [d for d in wanted if d not in present]
    if missing and not allow_missing_days:
        raise MissingLogDaysError(f"missing log folders for {', '.join(map(str, missing))} under {root}")
    if not present:
        return spark.createDataFrame([], f"{LOG_FIELDS_SCHEMA}, log_date date, malformed boolean")
    stamp = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{8})/accesslog_[0-9]{8}/", 1)
    lines = spark.read.option("lineSep", "\n").text([day_folder(root, d) for d in present])
    dated = lines.select(F.to_date(stamp, "yyyyMMdd").alias("log_date"), F.col("value").alias("line"))
    return parse_log_lines(dated).select(*JOB_FIELDS, "log_date", "malformed")
