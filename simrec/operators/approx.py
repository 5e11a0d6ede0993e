"""Approximate operators for logs too large for exact distinct or pair counting.

* Distinct visitors per item use mergeable HyperLogLog sketches
  (`hll_sketch_agg`), so per-day or per-part sketches can be unioned later.
* Same-city Jaccard uses bottom-k sketches: each item keeps the k smallest
  hashes of its visitors (a windowed limit that Spark applies per task before
  the shuffle, so a popular item never gathers all its visitors in one
  place). Pairs are found by joining sketch entries on (city, hash), so only
  items sharing a sketched visitor are ever paired. The estimate compares the
  two sketches below the smaller of their cut-offs; it is exact when both
  items have at most k visitors and a k-sample estimate otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simrec.operators.covisit import user_key
from simrec.operators.ranking import top_n
from simrec.operators.skew import SALT, salt_counts, salted_sides
from simrec.operators.visits import ITEM, distinct_visits, project_visits
from simrec.session import checkpoint_dir

HLL_LG_K = 14
SKETCH_K = 256
# Items sharing one visitor hash that a task pairs.
PAIR_ITEMS_PER_TASK = 2000


def approx_item_visitors(visits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """city_id, item_id, est_visitors from HLL sketches; repeated visits change nothing, and the null user counts as one user."""
    sketches = item_visitor_sketches(visits, lg_k)
    return sketches.select(*ITEM, F.greatest(F.lit(1), F.hll_sketch_estimate("sketch")).cast("bigint").alias("est_visitors"))


def item_visitor_sketches(visits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per-item HLL sketches (binary), mergeable with `hll_union_agg`."""
    return visits.groupBy(*ITEM).agg(F.hll_sketch_agg(user_key(), lg_k).alias("sketch"))


def merge_visitor_sketches(parts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Union per-item sketches of disjoint parts into one estimate per item."""
    merged = parts.groupBy(*ITEM).agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select(*ITEM, F.greatest(F.lit(1), F.hll_sketch_estimate("sketch")).cast("bigint").alias("est_visitors"))


def bottom_k_sketches(visits: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """city_id, item_id, s (sorted k smallest visitor hashes), n (visitor count)."""
    hashed = visits.select(*ITEM, F.xxhash64(user_key()).alias("h"))
    w = Window.partitionBy(*ITEM).orderBy("h")
    kept = hashed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    sketches = kept.groupBy(*ITEM).agg(F.array_sort(F.collect_list("h")).alias("s"))
    counts = visits.groupBy(*ITEM).agg(F.count(F.lit(1)).alias("n"))
    return sketches.join(counts, ITEM)


def approx_same_city_jaccard(
    visits: DataFrame, k: int = SKETCH_K, min_estimate: float = 0.0, per_task: int = PAIR_ITEMS_PER_TASK
) -> DataFrame:
    """city_id, a_item_id, b_item_id, est_jaccard for same-city pairs sharing a sketched visitor.

    A visitor in the sketches of more than `per_task` items of a city, such as
    the anonymous user, is split into several tasks.
    """
    checkpoint_dir(visits.sparkSession)
    distinct = F.array_distinct("s")
    # A complete sketch has no cut-off; a truncated one is cut at its largest hash.
    sk = bottom_k_sketches(visits, k).select(*ITEM, distinct.alias("s"), F.when(F.col("n") > k, F.element_at("s", -1)).alias("cut")).checkpoint()
    entries = sk.select("city_id", "item_id", "cut", F.size("s").alias("m"), F.explode("s").alias("h"))
    a = entries.select("city_id", "h", *[F.col(c).alias(f"a_{c}") for c in ("item_id", "cut", "m")])
    b = entries.select("city_id", "h", *[F.col(c).alias(f"b_{c}") for c in ("item_id", "cut", "m")])
    hot = entries.groupBy("city_id", "h").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") > per_task)
    a, b = salted_sides(a, b, ["city_id", "h"], salt_counts(hot, ["city_id", "h"], F.col("d"), per_task), ["a_item_id"])
    # The pair is cut at the smaller cut-off. The item that sets it has its whole sketch below; the other one's is counted later.
    cut = F.least("a_cut", "b_cut")
    a_sets = F.col("a_cut").eqNullSafe(cut)
    shared = a.join(b, ["city_id", "h", SALT]).where((F.col("a_item_id") < F.col("b_item_id")) & (cut.isNull() | (F.col("h") <= cut)))
    pairs = shared.groupBy(
        "city_id", "a_item_id", "b_item_id", cut.alias("cut"), F.when(a_sets, F.col("a_m")).otherwise(F.col("b_m")).alias("m"),
        F.when(a_sets, F.col("b_item_id")).otherwise(F.col("a_item_id")).alias("other"),
    ).agg(F.count(F.lit(1)).alias("common"))
    # Sketches are read where they lie: no pair carries one through a shuffle.
    p = pairs.join(sk.select("city_id", F.col("item_id").alias("other"), "s"), ["city_id", "other"])
    below = F.when(F.col("cut").isNull(), F.size("s")).otherwise(F.size(F.filter("s", lambda x: x <= F.col("cut"))))
    est = F.col("common") / (F.col("m") + below - F.col("common"))
    out = p.select("city_id", "a_item_id", "b_item_id", est.cast("double").alias("est_jaccard"))
    return out.where(F.col("est_jaccard") >= min_estimate) if min_estimate > 0 else out


def approx_similar_items(visits: DataFrame, n: int = 10, k: int = SKETCH_K) -> DataFrame:
    """Up to n same-city neighbours per item ranked by estimated Jaccard, ties by rec_item_id."""
    est = approx_same_city_jaccard(visits, k)
    both = est.select("city_id", F.col("a_item_id").alias("item_id"), F.col("b_item_id").alias("rec_item_id"), "est_jaccard").unionByName(
        est.select("city_id", F.col("b_item_id").alias("item_id"), F.col("a_item_id").alias("rec_item_id"), "est_jaccard")
    )
    return top_n(both, n, score="est_jaccard").select("city_id", "item_id", "rank", "rec_item_id", "est_jaccard")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/accesslog.parquet").select("userId", "cityId", "projectId")


def approx_item_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_item_visitors(project_visits(_log(spark, data_dir)))


def approx_item_jaccard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Pairs estimated at 0.15 or more: far above the 0.05 floor and far below 0.3 with k = 256.
    return approx_same_city_jaccard(distinct_visits(_log(spark, data_dir)), min_estimate=0.15)


def approx_similar_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_similar_items(distinct_visits(_log(spark, data_dir)))
