"""The key-value store the recommendation lists are published to.

Publishing is an upsert: published keys get their new value, every other key
keeps its value and nothing is deleted. Two sinks are provided:

* `TableKeyValueStore` keeps the store as versioned Parquet snapshots in a
  folder. An upsert writes the merged snapshot as the next version; a version
  counts only once Spark's committer has written its `_SUCCESS` marker, so a
  stopped run leaves the previous version current and re-running it gives the
  same content. No version is ever overwritten. One run at a time may publish
  to a store.
* `upsert_with_client` writes records through a client (for example a Redis
  connection) with the data source of `kv_writer`. Writes are idempotent SETs,
  so retried tasks are harmless, and a failing write fails the task so that
  Spark retries it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions.codes import INT_TEXT, SERVING_PREFIX
from simrec.session import version_path, versions
from simrec.sources.json_lines import only_value
from simrec.sources.kv_writer import BATCH_SIZE, client_source

class TableKeyValueStore:
    """A key/value table kept as numbered Parquet snapshots under `root`."""

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    def current(self) -> DataFrame:
        finished_ones = [v for v, finished in versions(self.spark, self.root).items() if finished]
        if finished_ones:
            return self.spark.read.parquet(version_path(self.root, finished_ones[-1]))
        if self.initial is not None:
            return self.initial.select("key", "value")
        return self.spark.createDataFrame([], "key string, value string")

    def upsert(self, records: DataFrame) -> DataFrame:
        """Write `records` over the current content as a new version and return the new content."""
        target = version_path(self.root, max(versions(self.spark, self.root), default=0) + 1)
        upsert(self.current(), records).write.parquet(target)
        return self.spark.read.parquet(target)


def upsert(store: DataFrame, records: DataFrame) -> DataFrame:
    """Store content after publishing `records`: new keys added, existing keys overwritten, none deleted."""
    new = records.select("key", "value")
    kept = store.select("key", "value").join(new.select("key"), "key", "left_anti")
    return kept.unionByName(new)


def upsert_with_client(records: DataFrame, client_factory: Callable[[], object], batch_size: int = BATCH_SIZE, report: str | None = None) -> None:
    """SET every record through a client made once per task, in batches of `batch_size`.

    The client needs `set_many(dict)`; see `RedisClient` for a Redis adapter.
    `report` names a file for how many records a finished or failed run wrote.
    """
    # A name of its own, so that jobs of one session cannot take each other's client.
    name = f"key_values_{uuid.uuid4().hex}"
    records.sparkSession.dataSource.register(client_source(client_factory, name))
    write = records.select("key", "value").write.format(name).mode("append").option("batch_size", batch_size)
    (write.option("report", report) if report else write).save()


class RedisClient:
    """`set_many` over a Redis connection, pipelined; needs the optional `redis` package."""

    def __init__(self, **connection):
        import redis

        self._conn = redis.Redis(**connection)

    def set_many(self, batch: dict) -> None:
        pipe = self._conn.pipeline(transaction=False)
        for k, v in batch.items():
            pipe.set(k, v)
        pipe.execute()

    def close(self) -> None:
        self._conn.close()


def stale_keys(store: DataFrame, published_keys: DataFrame, prefix: str = SERVING_PREFIX) -> DataFrame:
    """Keys of this job's prefix in the store that the run did not rewrite, with their values."""
    mine = store.where(F.col("key").startswith(prefix + "^"))
    return mine.join(published_keys.select("key"), "key", "left_anti").select("key", "value")


def sweep_lists(store: DataFrame, listings: DataFrame, as_of, prefix: str = SERVING_PREFIX) -> DataFrame:
    """key, value, n_removed: the store without list entries whose listing left the site by `as_of`.

    A list is a JSON array of objects with item.cityid, item.projectId and
    value, under a key of `prefix`. Entries are kept whole and in order. Every
    other value, and a list without such entries, stays as it is stored.
    """
    left = listings.where(F.col("left_on") <= F.lit(str(as_of)).cast("date")).select(
        F.col("city_id").cast("bigint").alias("_city"), F.col("item_id").cast("bigint").alias("_item")
    )
    is_list = F.col("key").startswith(prefix + "^") & F.ltrim("value").startswith("[")
    entries = F.when(is_list, only_value(F.col("value"), "array<variant>"))

    def number(e, path):
        return F.try_variant_get(e, path, "string").try_cast("bigint")

    def is_entry(e):
        fields = ("$.item.cityid", "$.item.projectId", "$.value")
        return F.forall(F.array(*[F.try_variant_get(e, f, "string") for f in fields]), lambda v: v.isNotNull())

    lists = store.select("key", "value", entries.alias("_e")).where(F.forall("_e", is_entry))
    rows = lists.select("key", "value", F.posexplode("_e").alias("_pos", "_entry")).select(
        "key", "value", "_pos", number(F.col("_entry"), "$.item.cityid").alias("_city"),
        number(F.col("_entry"), "$.item.projectId").alias("_item"),
    )
    gone = rows.join(left, ["_city", "_item"], "left_semi").groupBy("key", "value").agg(F.collect_set("_pos").alias("_gone"))
    rest = F.filter(only_value(F.col("value"), "array<variant>"), lambda e, i: ~F.array_contains("_gone", i))
    text = F.concat(F.lit("["), F.array_join(F.transform(rest, lambda e: F.to_json(e)), ","), F.lit("]"))
    return store.select("key", "value").join(gone, ["key", "value"], "left").select(
        "key",
        F.when(F.col("_gone").isNull(), F.col("value")).otherwise(text).alias("value"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"),
    )


# Expected-result SQL (DuckDB) of the sweep on 2026-11-21: how many entries each key loses.
SWEPT_ENTRIES_SQL = """SELECT key, count(l.item_id)::INTEGER AS n_removed FROM (
  SELECT key, unnest(CASE WHEN starts_with(key, 'recom_cid_andprojectid_to_hids^') AND json_valid(value) AND starts_with(value, '[{')
    THEN CAST(value AS JSON[]) ELSE [NULL] END) AS e FROM kv_store WHERE value <> '[]'
  UNION ALL SELECT key, NULL FROM kv_store WHERE value = '[]')
LEFT JOIN listings l ON l.city_id = (e->>'$.item.cityid')::BIGINT AND l.item_id = (e->>'$.item.projectId')::BIGINT
  AND l.left_on <= DATE '2026-11-21' GROUP BY key"""

_ENTRIES = "array<struct<item:struct<cityid:string,projectId:string>,value:string>>"


def parse_payloads(store: DataFrame, prefix: str = SERVING_PREFIX) -> DataFrame:
    """Published lists read back: one row per list entry, or one null row for an unreadable value."""
    parts = F.split(F.col("key"), r"\^", -1)
    city_txt, item_txt = F.get(parts, 1), F.get(parts, 2)
    keyed = store.where(
        F.col("key").startswith(prefix + "^")
        & (F.size(parts) == 3)
        & city_txt.rlike(INT_TEXT)
        & item_txt.rlike(INT_TEXT)
    ).select(
        "key",
        city_txt.try_cast("int").alias("city_id"),
        item_txt.try_cast("int").alias("item_id"),
        F.when(F.ltrim("value").startswith("["), only_value(F.col("value"), _ENTRIES)).alias("_a"),
    ).where(F.col("city_id").isNotNull() & F.col("item_id").isNotNull())
    valid = F.forall(F.col("_a"), lambda e: (
        e["item"]["cityid"].isNotNull() & e["item"]["projectId"].isNotNull() & e["value"].isNotNull()
    ))
    null_entry = F.array(F.lit(None).cast("struct<pos:int,e:struct<item:struct<cityid:string,projectId:string>,value:string>>"))
    entries = F.when(valid, F.transform(F.col("_a"), lambda e, i: F.struct(i.alias("pos"), e.alias("e")))).otherwise(null_entry)
    rows = keyed.select("key", "city_id", "item_id", F.explode(entries).alias("_x"))
    return rows.select(
        "key", "city_id", "item_id",
        F.col("_x.pos").alias("pos"),
        F.col("_x.e.item.cityid").try_cast("int").alias("rec_city_id"),
        F.col("_x.e.item.projectId").alias("rec_item_id"),
        F.col("_x.e.value").try_cast("double").alias("value"),
    )


def payload_json(entries: list[tuple[int, str, float]]) -> str:
    """The JSON text of a list, for building small expected values in tests and tools."""
    return json.dumps([{"item": {"cityid": c, "projectId": p}, "value": v} for c, p, v in entries],
                      separators=(",", ":"))
