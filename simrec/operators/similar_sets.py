"""Pairs of items whose visitor sets have at least a given Jaccard similarity, without forming all co-visited pairs.

Two sets of similarity t or more share a member among the first few of each,
if all members stand in one global order: n - ceil(t n) + 1 of a set of n. With
users in order of how many items they visited, the anonymous user and other
heavy users come last and are rarely among the first, so that their many pairs
are not formed. Sets whose sizes alone rule the similarity out are not paired
either. What is left is counted exactly.

Users are ordered by classes of activity, and an item's first users are whole
classes, which takes a short histogram for each item instead of a sorted list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.operators.covisit import ITEM_JACCARD_SQL, PAIR, UKEY, user_item_pairs, user_key
from simrec.operators.indexing import LOOKUPS_PER_TASK, look_up
from simrec.operators.visits import ITEM
from simrec.session import checkpoint_dir

#: Keeps rounding from excluding a pair that has exactly the wanted similarity.
SLACK = 1e-9


def first_visitors(visits: DataFrame, least: float) -> DataFrame:
    """The visits (with `activity` of the user) that can decide about a similarity of `least`, and n_visitors of the item."""
    classes = visits.groupBy(*ITEM, "activity").agg(F.count("*").alias("n"))
    item = Window.partitionBy(*ITEM)
    n, up_to = F.sum("n").over(item), F.sum("n").over(item.orderBy("activity"))
    enough = up_to >= n - F.ceil(n * least - SLACK) + 1
    last = classes.select(*ITEM, "activity", n.alias("n_visitors"), enough.alias("enough")).where("enough")
    last = last.groupBy(*ITEM).agg(F.min("activity").alias("last_class"), F.first("n_visitors").alias("n_visitors"))
    return look_up(visits, last, ITEM, [UKEY]).where("activity <= last_class")


def item_jaccard_above(visits: DataFrame, least: float, per_task: int = LOOKUPS_PER_TASK) -> DataFrame:
    """a_city_id, a_item_id, b_city_id, b_item_id, jaccard of all pairs with a similarity of at least `least`, which is above 0."""
    if not 0 < least <= 1:
        raise ValueError(f"a similarity above 0 and at most 1 is needed, not {least}")
    checkpoint_dir(visits.sparkSession)
    v = visits.select("user_id", *ITEM).withColumn(UKEY, user_key())
    activity = v.groupBy(UKEY).agg(F.floor(4 * F.log2(F.count("*"))).alias("activity"))
    v = look_up(v, activity, [UKEY], ITEM, per_task).checkpoint()

    pairs = user_item_pairs(first_visitors(v, least), carry={"n_visitors": "n"})
    alike = F.least("a_n", "b_n") >= F.greatest("a_n", "b_n") * least - SLACK
    pairs = pairs.where(alike).select(*PAIR, "a_n", "b_n").distinct()

    a_visits = v.select(UKEY, F.col("city_id").alias("a_city_id"), F.col("item_id").alias("a_item_id"))
    b_visits = v.select(UKEY, F.col("city_id").alias("b_city_id"), F.col("item_id").alias("b_item_id"))
    shared = look_up(a_visits, pairs, PAIR[:2], [UKEY], per_task).join(b_visits, [UKEY, *PAIR[2:]])
    common = shared.groupBy(*PAIR, "a_n", "b_n").agg(F.count("*").alias("c"))
    jaccard = F.col("c").cast("double") / (F.col("a_n") + F.col("b_n") - F.col("c")).cast("double")
    return common.select(*PAIR, jaccard.alias("jaccard")).where(F.col("jaccard") >= least)


# Expected-result SQL (DuckDB) for a similarity of at least 0.5.
ITEM_JACCARD_ABOVE_HALF_SQL = f"SELECT * FROM ({ITEM_JACCARD_SQL}) WHERE jaccard >= 0.5"
