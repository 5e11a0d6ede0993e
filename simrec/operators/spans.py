"""Visits of many run dates at once, held as spans of run dates instead of one copy for each date.

A visit delivered on some day belongs to the windows of the next `days` run
dates. `visit_spans` turns its delivery days into spans from a first to a last
run date. Spans of one visit never overlap, so whatever a run date counts
changes only where a span begins or ends: `held_by_run` adds up these steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.operators.covisit import PAIR, PAIR_ITEMS_PER_TASK, UKEY, attach_counts, user_item_pairs, user_key
from simrec.operators.skew import SALT, salt_counts, salted_sides
from simrec.operators.visits import ITEM, VISIT

RUN = "as_of"
SPAN = ["first_run", "last_run"]


def visit_spans(daily: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """user_id, city_id, item_id, first_run, last_run: when each visit lies in the window of a run date.

    `daily` holds visits with their delivery day `log_date`, repeats allowed.
    Only run dates from `first` to `last` count; visits of no such date drop out.
    """
    by_visit = daily.groupBy(*VISIT).agg(F.sort_array(F.collect_set("log_date")).alias("seen"))
    # A gap of more than `days` between deliveries leaves a run date without the visit.
    begins = F.filter("seen", lambda d, i: (i == 0) | (F.datediff(d, F.get("seen", i - 1)) > days))
    ends = F.filter("seen", lambda d, i: (i == F.size("seen") - 1) | (F.datediff(F.get("seen", i + 1), d) > days))
    spans = F.zip_with(begins, ends, lambda b, e: F.struct(
        F.greatest(F.date_add(b, 1), F.lit(first)).alias("first_run"), F.least(F.date_add(e, days), F.lit(last)).alias("last_run")))
    return by_visit.select(*VISIT, F.inline(spans)).where("first_run <= last_run")


def each_run(spans: DataFrame) -> DataFrame:
    """One row for every run date of a span, as column as_of."""
    others = [c for c in spans.columns if c not in SPAN]
    return spans.select(F.explode(F.sequence(*SPAN)).alias(RUN), *others)


def held_by_run(spans: DataFrame, keys: list[str], name: str) -> DataFrame:
    """keys, `name`, first_run, last_run: how many spans of the key hold, for each stretch of run dates with the same number above 0."""
    edges = F.array(F.struct(F.col("first_run").alias("run"), F.lit(1).alias("step")), F.struct(F.date_add("last_run", 1).alias("run"), F.lit(-1).alias("step")))
    steps = spans.select(*keys, F.inline(edges)).groupBy(*keys, "run").agg(F.sum("step").alias("step")).where("step != 0")
    order = Window.partitionBy(*keys).orderBy("run")
    held = steps.select(*keys, F.sum("step").over(order).alias(name), F.col("run").alias("first_run"), F.date_sub(F.lead("run").over(order), 1).alias("last_run"))
    return held.where(F.col(name) > 0)


def visitor_counts_by_run(spans: DataFrame) -> DataFrame:
    """as_of, city_id, item_id, n_visitors."""
    return each_run(held_by_run(spans, ITEM, "n_visitors"))


def covisit_counts_by_run(spans: DataFrame, visitors: DataFrame, same_city: bool = False) -> DataFrame:
    """as_of, the pair, n_a, n_b, n_common for pairs that share a visitor in the window of as_of.

    A user's two visits are paired once, however many run dates have both.
    `visitors` are the counts of `visitor_counts_by_run`.
    """
    pairs = user_item_pairs(spans, same_city=same_city, carry={"first_run": "first", "last_run": "last"})
    both = pairs.select(*PAIR, F.greatest("a_first", "b_first").alias("first_run"), F.least("a_last", "b_last").alias("last_run"))
    common = each_run(held_by_run(both.where("first_run <= last_run"), PAIR, "n_common"))
    return attach_counts(common, visitors, [RUN]).select(RUN, *PAIR, "n_a", "n_b", "n_common")


def covisit_domain_by_run(spans: DataFrame, per_task: int = PAIR_ITEMS_PER_TASK) -> DataFrame:
    """as_of, city_id, item_id of items that share a user with another item, in any city, in the window of as_of.

    They are the items of users with two or more items there. The visits of
    users with more than `per_task` spans are spread over several tasks.
    """
    v = spans.select(user_key().alias(UKEY), *ITEM, *SPAN)
    load = v.groupBy(UKEY).agg(F.count("*").alias("d")).where(F.col("d") > per_task)
    busy = held_by_run(v, [UKEY], "n_items").where("n_items >= 2").select(UKEY, F.col("first_run").alias("_from"), F.col("last_run").alias("_to"))
    left, right = salted_sides(v, busy, [UKEY], salt_counts(load, [UKEY], F.col("d"), per_task), ITEM)
    shared = left.join(right, [UKEY, SALT]).select(*ITEM, F.greatest("first_run", "_from").alias("first_run"), F.least("last_run", "_to").alias("last_run"))
    return each_run(shared.where("first_run <= last_run")).distinct()
