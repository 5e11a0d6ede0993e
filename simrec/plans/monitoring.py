"""Figures that tell how the published lists do: hits on the day they serve, listings shown, weight of heavy users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.operators.visits import ITEM, VISIT, visits_cte_sql
from simrec.plans.similar_items import Ranking, backfill_visits


def hit_rate(ranking: Ranking, day_visits: DataFrame) -> DataFrame:
    """city_id, n_trials, n_hits, hit_rate of a ranking on later visits of named users.

    A trial is a user and a visited anchor of a city where the user also
    visited another listing; it is a hit if one of those others is in the
    anchor's list. Cities without trials have no row.
    """
    visits = day_visits.where(F.col("user_id").isNotNull()).select(*VISIT)
    several = visits.groupBy("user_id", "city_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    trials = visits.join(several, ["user_id", "city_id"], "left_semi").join(ranking.anchors, ITEM, "left_semi")
    listed = trials.join(ranking.ranked.select(*ITEM, "rec_item_id"), ITEM)
    others = visits.select("user_id", "city_id", F.col("item_id").alias("rec_item_id"))
    hits = listed.join(others, ["user_id", "city_id", "rec_item_id"], "left_semi").select(*VISIT).distinct()
    n_hits = hits.groupBy("city_id").agg(F.count(F.lit(1)).alias("n_hits"))
    return (
        trials.groupBy("city_id").agg(F.count(F.lit(1)).alias("n_trials"))
        .join(n_hits, "city_id", "left")
        .select("city_id", "n_trials", F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"))
        .withColumn("hit_rate", F.col("n_hits") / F.col("n_trials"))
    )


def exposure(ranking: Ranking, listings: DataFrame, as_of) -> DataFrame:
    """Per city, how many listings still on the site on `as_of` some list shows, in all and among those without co-visits."""
    on_site = listings.where(F.col("left_on").isNull() | (F.col("left_on") > F.lit(str(as_of)).cast("date"))).select(*ITEM)
    shown = ranking.ranked.select("city_id", F.col("rec_item_id").alias("item_id")).distinct().withColumn("shown", F.lit(True))
    anchors = ranking.anchors.select(*ITEM, F.lit(True).alias("anchor"))
    cold, is_shown = F.col("anchor").isNull(), F.col("shown").isNotNull()
    counts = on_site.join(shown, ITEM, "left").join(anchors, ITEM, "left").groupBy(F.col("city_id").cast("bigint").alias("city_id")).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(is_shown).alias("n_shown"),
        (F.count_if(is_shown) / F.count(F.lit(1))).alias("share_shown"),
        F.count_if(cold).alias("n_cold"),
        F.count_if(cold & is_shown).alias("n_cold_shown"),
    )
    return counts


def heavy_user_share(log_df: DataFrame, first_as_of, last_as_of, days: int = 11, top: int = 100) -> DataFrame:
    """Per run date, the share of co-visit pairs from the heaviest 1/`top` of named users and from the anonymous user.

    A user with d listings makes d(d-1)/2 pairs. The heaviest users are found
    from the number of users for each d, so no task sorts all users of a date.
    Both shares are null for a run without pairs.
    """
    spark = log_df.sparkSession
    first, last = dt.date.fromisoformat(str(first_as_of)), dt.date.fromisoformat(str(last_as_of))
    runs = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("as_of"))
    visits = backfill_visits(log_df, first, last, days)
    per_user = visits.groupBy("as_of", "user_id").agg(F.count(F.lit(1)).alias("d"))
    sizes = per_user.groupBy("as_of", F.col("user_id").isNotNull().alias("named"), "d").agg(F.count(F.lit(1)).alias("n"))
    groups = Window.partitionBy("as_of", "named")
    before = F.sum("n").over(groups.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    n_top = F.ceil(F.sum("n").over(groups) / top)
    pairs = F.expr("d * (d - 1) div 2")
    in_top = F.greatest(F.lit(0), F.least("n", n_top - before))
    ranked = sizes.select("as_of", "named", "n", pairs.alias("pairs"), in_top.alias("in_top"))
    named, total = F.col("named"), F.sum(F.col("n") * F.col("pairs"))
    shares = ranked.groupBy("as_of").agg(
        F.sum(F.when(named, F.col("n")).otherwise(0)).alias("n_users"),
        total.alias("n_pairs"),
        F.sum(F.when(named, F.col("in_top") * F.col("pairs")).otherwise(0)).alias("top_pairs"),
        F.sum(F.when(~named, F.col("pairs")).otherwise(0)).alias("anonymous_pairs"),
    )
    n_pairs = F.when(F.col("n_pairs") > 0, F.col("n_pairs"))
    return runs.join(shares, "as_of", "left").select(
        "as_of",
        F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        (F.col("top_pairs") / n_pairs).alias("top_share"),
        (F.col("anonymous_pairs") / n_pairs).alias("anonymous_share"),
    )


# Expected-result SQL (DuckDB) for run dates 2026-11-12 to 2026-11-30.
HEAVY_USER_SHARE_SQL = visits_cte_sql() + """, runs AS (
  SELECT CAST(r AS DATE) AS as_of FROM range(TIMESTAMP '2026-11-12', TIMESTAMP '2026-12-01', INTERVAL 1 DAY) t(r)
), per_user AS (
  SELECT as_of, user_id, count(DISTINCT (city_id, item_id)) AS d
  FROM runs JOIN proj ON log_date BETWEEN as_of - 11 AND as_of - 1 GROUP BY ALL
), ranked AS (
  SELECT as_of, user_id, d * (d - 1) // 2 AS pairs,
    row_number() OVER (PARTITION BY as_of, user_id IS NULL ORDER BY d DESC) AS r,
    count(user_id) OVER (PARTITION BY as_of) AS n_users
  FROM per_user)
SELECT as_of, max(n_users)::BIGINT AS n_users, sum(pairs)::BIGINT AS n_pairs,
  coalesce(sum(pairs) FILTER (WHERE user_id IS NOT NULL AND r <= ceil(n_users / 100.0)), 0) / nullif(sum(pairs), 0)::DOUBLE AS top_share,
  coalesce(sum(pairs) FILTER (WHERE user_id IS NULL), 0) / nullif(sum(pairs), 0)::DOUBLE AS anonymous_share
FROM ranked GROUP BY as_of"""
