"""The daily similar-listing job: trailing-window log in, ranked same-city lists out.

For each anchor (an item sharing a visitor with any other item, in any city)
every other item of its city is ranked by a hybrid score: 1 + Jaccard when the
two share a visitor, else the latent similarity (dot product of SVD factor
rows, rounded to 9 places for ranking). Jaccard-tier items always outrank
latent-tier ones because latent values lie in [-1, 1]. The top N keep their
rank and carry the unrounded latent as published value.

Two rewrites keep the plan off the quadratic paths without changing results:

* Jaccard pairs are formed within a city (the self-join key is user and city),
  since ranking never reads cross-city similarities; anchors are found
  separately as the items of users with two or more items.
* Latent candidates are scored only for anchors with fewer than N co-visited
  items in their city, in blocks that could still win (see `products`). The top
  N by latent are kept before co-visited ones are removed, which leaves at
  least the N - n_jaccard latent-tier winners needed.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from simrec.functions.codes import SERVING_PREFIX, serving_key
from simrec.operators.covisit import (
    covisit_domain,
    item_visitor_counts,
    jaccard,
    covisit_counts,
    symmetric,
)
from simrec.operators.latent import DIM, factor_dot, factor_length, normalize_rows
from simrec.operators.products import largest_products
from simrec.operators.ranking import top_n, with_factors
from simrec.operators.spans import (
    RUN,
    SPAN,
    covisit_counts_by_run,
    covisit_domain_by_run,
    each_run,
    visit_spans,
    visitor_counts_by_run,
)
from simrec.operators.svd import train_item_factors
from simrec.operators.visits import ITEM, OUTCOMES, distinct_visits, log_outcome, log_row_outcomes, project_visits
from simrec.session import checkpoint_dir
from simrec.sources.logs import MissingLogDaysError, trailing_window, window_days

log = logging.getLogger(__name__)

RANKED = ["city_id", "item_id", "rank", "rec_item_id", "tier", "value"]
REC_TYPE = "array<struct<item:struct<cityid:int,projectId:string>,value:double>>"


@dataclass
class Ranking:
    """Anchors, the long ranked table (with score), the factors used and the visits ranked.

    `outcomes` counts the log rows kept, filtered and rejected, if the ranking started from a log.
    """

    anchors: DataFrame
    ranked: DataFrame
    factors: DataFrame
    visits: DataFrame
    sigma: dict = field(default_factory=dict)
    outcomes: dict = field(default_factory=dict)


def rank_similar_items(
    visits: DataFrame,
    factors: DataFrame | None = None,
    top_n_items: int = 10,
    rank: int = DIM,
    normalize: bool = False,
    include_cold: bool = False,
    by: tuple[str, ...] = (),
    svd_options: dict | None = None,
) -> Ranking:
    """Rank, for each anchor, the `top_n_items` most similar items of its city.

    `visits` are distinct (user_id, city_id, item_id) rows plus `by` columns.
    Without `factors`, rank-`rank` factors are trained on the visits; supplied
    factors are matched on (city_id, item_id) and items without a row have
    latent 0 with every item. `normalize` scales factor rows to unit length.
    `include_cold` makes every item an anchor.

    Visits with the columns first_run and last_run (see `spans`) are ranked for
    each run date from the first to the last, tagged with as_of.
    """
    spans = set(SPAN) <= set(visits.columns)
    by = [RUN] if spans else list(by)
    sigma: dict = {}
    checkpoint_dir(visits.sparkSession)
    # The visits feed the pair counts, the anchors, the item list and the SVD:
    # materialise them once (reliable checkpoint, so lost executors do not
    # send the plan back to the raw log).
    visits = visits.select(*(SPAN if spans else by), "user_id", *ITEM).checkpoint(eager=True)
    if factors is None:
        res = train_item_factors(visits, rank=rank, by=tuple(by), **(svd_options or {}))
        factors, sigma = res.factors, res.sigma
        dim = rank
    else:
        factors = factors.select(*by, *ITEM, "factors")
        dim = factor_length(factors)
    if normalize:
        factors = normalize_rows(factors)

    if spans:
        visitors = visitor_counts_by_run(visits).checkpoint()
        counts, domain = covisit_counts_by_run(visits, visitors, same_city=True), covisit_domain_by_run(visits)
    else:
        visitors = item_visitor_counts(visits, tuple(by))
        counts, domain = covisit_counts(visits, tuple(by), same_city=True), covisit_domain(visits, tuple(by))
    items = visitors.select(*by, *ITEM)
    anchors = items if include_cold else domain

    same_city = jaccard(counts, tuple(by))
    partners = symmetric(same_city, "jaccard", tuple(by)).select(
        *by, F.col("i_city_id").alias("city_id"), F.col("i_item_id").alias("item_id"),
        F.col("j_item_id").alias("rec_item_id"), "jaccard",
    )
    # Anchors that need latent candidates have fewer than N co-visited items, so the top N hold all of these: all pairs are read once.
    jac_top = top_n(partners.withColumn("score", F.col("jaccard") + 1.0), top_n_items, tuple(by)).checkpoint()

    n_partners = jac_top.groupBy(*by, *ITEM).agg(F.count(F.lit(1)).alias("n_jac"))
    city_size = items.groupBy(*by, "city_id").agg(F.count(F.lit(1)).alias("n_city"))
    need = (
        anchors.join(n_partners, by + ITEM, "left")
        .join(city_size, by + ["city_id"])
        .withColumn("n_jac", F.coalesce("n_jac", F.lit(0)))
        .where((F.col("n_jac") < top_n_items) & (F.col("n_jac") < F.col("n_city") - 1))
        .select(*by, *ITEM, "n_jac")
    )
    lat_top = largest_products(
        with_factors(need, factors, tuple(by)), with_factors(items, factors, tuple(by)), top_n_items, dim, tuple(by))
    lat_top = lat_top.join(jac_top.select(*by, *ITEM, "rec_item_id"), by + ITEM + ["rec_item_id"], "left_anti")
    lat_top = lat_top.join(need, by + ITEM)
    w = Window.partitionBy(*by, *ITEM).orderBy(F.col("score").desc(), F.col("rec_item_id").asc())
    lat_rows = (
        lat_top.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= top_n_items - F.col("n_jac"))
        .select(*by, *ITEM, (F.col("n_jac") + F.col("_r")).cast("int").alias("rank"), "rec_item_id",
                F.lit("latent").alias("tier"), F.col("latent").alias("value"), "score")
    )

    jac_rows = with_factors(with_factors(jac_top, factors, tuple(by), name="a_factors"), factors, tuple(by),
                            name="rec_factors", item="rec_item_id")
    jac_rows = jac_rows.select(
        *by, *ITEM, F.col("rank").cast("int").alias("rank"), "rec_item_id", F.lit("jaccard").alias("tier"),
        factor_dot("a_factors", "rec_factors", dim).alias("value"), "score",
    )
    return Ranking(anchors, jac_rows.unionByName(lat_rows), factors, visits, sigma)


def recommendation_lists(anchors: DataFrame, ranked: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per anchor: its entries in rank order as item = (cityid, projectId) and value; [] when none."""
    by = list(by)
    entry = F.struct(
        F.col("rank"),
        F.struct(F.col("city_id").alias("cityid"), F.col("rec_item_id").cast("string").alias("projectId")).alias("item"),
        F.col("value").alias("value"),
    )
    lists = ranked.groupBy(*by, *ITEM).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    recs = F.transform(F.col("_e"), lambda e: F.struct(e["item"].alias("item"), e["value"].alias("value")))
    return (
        anchors.select(*by, *ITEM)
        .join(lists, by + ITEM, "left")
        .select(*by, *ITEM, F.coalesce(recs, F.array().cast(REC_TYPE)).alias("recs"))
    )


def json_records(lists: DataFrame, prefix: str = SERVING_PREFIX) -> DataFrame:
    """key, value: each anchor's list as a JSON array under its serving key."""
    return lists.select(serving_key("city_id", "item_id", prefix).alias("key"), F.to_json("recs").alias("value"))


def window_visits(log_df: DataFrame, as_of, days: int = 11, drop_null_users: bool = False,
                  allow_missing_days: bool = False) -> DataFrame:
    """Distinct visits of the trailing window; fails when a window day has no rows."""
    return distinct_visits(trailing_window(log_df, as_of, days, allow_missing_days), drop_null_users=drop_null_users)


def rank_log(log_df: DataFrame, drop_null_users: bool = False, **options) -> Ranking:
    """The ranking of all given log rows.

    How many rows were kept, filtered by product line and rejected for a bad
    listing code or city is counted in the pass that reads them, and logged; so
    are malformed lines if the rows come from raw lines.
    """
    seen = Observation()
    names = [*OUTCOMES, *(["malformed"] if "malformed" in log_df.columns else [])]
    counts = [F.count_if(F.col("_outcome") == o).alias(o) for o in names]
    counted = log_df.withColumn("_outcome", log_outcome(log_df)).observe(seen, *counts)
    ranking = rank_similar_items(distinct_visits(counted, drop_null_users=drop_null_users), **options)
    if ranking.visits.isEmpty():  # Spark then drops the observed step from its plan, so the rows are counted apart.
        ranking.outcomes = dict.fromkeys(names, 0) | {r["outcome"]: r["n"] for r in log_row_outcomes(log_df).collect()}
    else:
        ranking.outcomes = dict(seen.get)
    log.info("log rows: %s", ranking.outcomes)
    return ranking


def similar_items(log_df: DataFrame, as_of, days: int = 11, drop_null_users: bool = False, **options) -> Ranking:
    """The daily ranking of the window ending the day before `as_of`; fails when a window day has no rows."""
    return rank_log(trailing_window(log_df, as_of, days), drop_null_users, **options)


def backfill_spans(log_df: DataFrame, first_as_of, last_as_of, days: int = 11) -> DataFrame:
    """Distinct visits with the run dates whose windows hold them, as spans from first_run to last_run.

    Each run date must find rows on all its window days (checked on the
    distinct delivery days, a bounded set).
    """
    first, last = dt.date.fromisoformat(str(first_as_of)), dt.date.fromisoformat(str(last_as_of))
    lo, hi = window_days(first, days)[0], window_days(last, days)[-1]
    scoped = log_df.where(F.col("log_date").between(F.lit(lo), F.lit(hi)))
    present = {r["log_date"] for r in scoped.select("log_date").distinct().collect()}
    runs = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    bad = [d for d in runs if any(day not in present for day in window_days(d, days))]
    if bad:
        raise MissingLogDaysError(f"run dates with an incomplete window: {', '.join(map(str, bad))}")
    return visit_spans(project_visits(scoped), first, last, days)


def backfill_visits(log_df: DataFrame, first_as_of, last_as_of, days: int = 11) -> DataFrame:
    """Distinct visits of every run date's own window, one row for each run date, tagged with `as_of`."""
    return each_run(backfill_spans(log_df, first_as_of, last_as_of, days))


def backfill(log_df: DataFrame, first_as_of, last_as_of, days: int = 11, runs_at_once: int = 31, **options) -> DataFrame:
    """The daily ranking for every run date in a range, each on its own window, tagged with as_of.

    Up to `runs_at_once` run dates are computed in one set of Spark jobs, which
    hold each visit once, with the run dates that it counts for. Longer ranges
    are computed in turns, so that visits far apart in time never meet. No
    result depends on the other run dates.
    """
    first, last = dt.date.fromisoformat(str(first_as_of)), dt.date.fromisoformat(str(last_as_of))
    ranked = []
    while first <= last:
        until = min(last, first + dt.timedelta(days=runs_at_once - 1))
        spans = backfill_spans(log_df, first, until, days)
        ranked.append(rank_similar_items(spans, **options).ranked.select(RUN, *RANKED))
        first = until + dt.timedelta(days=1)
    return reduce(DataFrame.unionByName, ranked)


def list_churn(ranked: DataFrame) -> DataFrame:
    """How each anchor's list changed from one run date to the next.

    `ranked` holds the ranked rows of several run dates (as_of plus the
    ranking columns). For every run date that has the previous day's run in
    the input, and every anchor listed on either day: n_added entries new in
    the list, n_dropped entries gone, n_moved entries kept at another rank and
    n_same entries kept at the same rank.
    """
    cur = ranked.select("as_of", *ITEM, "rec_item_id", F.col("rank").alias("rank_now"))
    prev = ranked.select(F.date_add("as_of", 1).alias("as_of"), *ITEM, "rec_item_id", F.col("rank").alias("rank_before"))
    dates = ranked.select("as_of").distinct()
    both_days = dates.join(dates.select(F.date_add("as_of", 1).alias("as_of")), "as_of")
    joined = cur.join(prev, ["as_of", *ITEM, "rec_item_id"], "full").join(both_days, "as_of", "left_semi")
    now, before = F.col("rank_now"), F.col("rank_before")
    return joined.groupBy("as_of", *ITEM).agg(
        F.count_if(before.isNull()).alias("n_added"),
        F.count_if(now.isNull()).alias("n_dropped"),
        F.count_if(now.isNotNull() & before.isNotNull() & (now != before)).alias("n_moved"),
        F.count_if(now == before).alias("n_same"),
    )


def stage_counts(visits: DataFrame) -> DataFrame:
    """stage, n: distinct visits, directed similarity entries (cross-city), anchors and published keys."""
    pairs = covisit_counts(visits)
    anchors = covisit_domain(visits)
    n_visits = visits.agg(F.count(F.lit(1)).alias("n")).select(F.lit("visits").alias("stage"), "n")
    n_entries = pairs.agg((F.count(F.lit(1)) * 2).alias("n")).select(F.lit("similarity_entries").alias("stage"), "n")
    n_anchors = anchors.agg(F.count(F.lit(1)).alias("n"))
    return (
        n_visits.unionByName(n_entries)
        .unionByName(n_anchors.select(F.lit("anchors").alias("stage"), "n"))
        .unionByName(n_anchors.select(F.lit("published").alias("stage"), "n"))
        .select("stage", F.col("n").cast("bigint").alias("n"))
    )


def log_stage_counts(counts: DataFrame, published: int | None = None) -> dict:
    """Log the job's stage counts (four small rows) and return them.

    `published`, when given, is the number of records actually written and
    replaces the count derived from the anchors.
    """
    values = {r["stage"]: int(r["n"]) for r in counts.collect()}
    if published is not None:
        values["published"] = int(published)
    log.info("similar items stage counts: %s", values)
    return values


__all__ = [
    "Ranking", "rank_similar_items", "recommendation_lists", "json_records", "window_visits",
    "rank_log", "similar_items", "backfill", "backfill_spans", "backfill_visits", "list_churn", "stage_counts", "log_stage_counts",
]
