"""Co-visit statistics: visitor counts, user/item pairs, co-visit counts and Jaccard similarity.

Pairs are unordered: items are ordered by (city_id, item_id) and a pair (a, b)
has a before b. A user with d items makes d(d-1)/2 pairs, so the pair
self-join on the user is salted for heavy users (see `skew`). Where only counts
are wanted, no pair is moved (see `pair_counts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.operators.pair_counts import count_pairs
from simrec.operators.skew import SALT, salt_counts, salted_sides
from simrec.operators.visits import ITEM, visits_cte_sql

UKEY = "_ukey"
# Items of one user handled by one task in the pair self-join.
PAIR_ITEMS_PER_TASK = 2000


def user_key(user_id: str = "user_id"):
    """A never-null join key for users: all null users share the key '-'."""
    return F.coalesce(F.concat(F.lit("u"), F.col(user_id)), F.lit("-"))


def item_visitor_counts(visits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct visitors per item; `visits` is already distinct, so this is a partial-aggregated count."""
    return visits.groupBy(*by, *ITEM).agg(F.count(F.lit(1)).alias("n_visitors"))


def visits_with_popularity(visits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    counts = item_visitor_counts(visits, by)
    return visits.join(counts, [*by, *ITEM])


def _before(a_city, a_item, b_city, b_item):
    return (a_city < b_city) | ((a_city == b_city) & (a_item < b_item))


def user_item_pairs(
    visits: DataFrame,
    by: tuple[str, ...] = (),
    same_city: bool = False,
    per_task: int = PAIR_ITEMS_PER_TASK,
    carry: dict[str, str] | None = None,
) -> DataFrame:
    """Every user's unordered pairs of distinct items: by, user_id, a_city_id, a_item_id, b_city_id, b_item_id.

    With `same_city` only pairs within one city are formed (the join key then
    includes the city). Users with more than `per_task` items in a join key
    are split into several tasks. `carry` maps columns of `visits` to the end
    of their names in the pairs: {"n_visitors": "n"} gives a_n and b_n.
    """
    by, carry = list(by), carry or {}
    keys = by + [UKEY] + (["city_id"] if same_city else [])
    v = visits.select(*by, "user_id", *ITEM, *carry).withColumn(UKEY, user_key())
    degree = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("d")).where(F.col("d") > per_task)
    salts = salt_counts(degree, keys, F.col("d"), per_task)
    left = v.select(*keys, "user_id", F.col("city_id").alias("a_city_id"), F.col("item_id").alias("a_item_id"),
                    *[F.col(c).alias(f"a_{end}") for c, end in carry.items()])
    right = v.select(*keys, F.col("city_id").alias("b_city_id"), F.col("item_id").alias("b_item_id"),
                     *[F.col(c).alias(f"b_{end}") for c, end in carry.items()])
    if same_city:
        left = left.withColumn("city_id", F.col("a_city_id"))
        right = right.withColumn("city_id", F.col("b_city_id"))
    ls, rs = salted_sides(left, right, keys, salts, ["a_city_id", "a_item_id"])
    joined = ls.join(rs, keys + [SALT]).where(
        _before(F.col("a_city_id"), F.col("a_item_id"), F.col("b_city_id"), F.col("b_item_id"))
    )
    carried = [f"{side}_{end}" for end in carry.values() for side in "ab"]
    return joined.select(*by, "user_id", "a_city_id", "a_item_id", "b_city_id", "b_item_id", *carried)


def attach_counts(pairs: DataFrame, counts: DataFrame, by: list[str]) -> DataFrame:
    """The pairs with both items' visitor counts as n_a and n_b."""
    ca = counts.select(*by, F.col("city_id").alias("a_city_id"), F.col("item_id").alias("a_item_id"),
                       F.col("n_visitors").alias("n_a"))
    cb = counts.select(*by, F.col("city_id").alias("b_city_id"), F.col("item_id").alias("b_item_id"),
                       F.col("n_visitors").alias("n_b"))
    return pairs.join(ca, by + ["a_city_id", "a_item_id"]).join(cb, by + ["b_city_id", "b_item_id"])


PAIR = ["a_city_id", "a_item_id", "b_city_id", "b_item_id"]


def covisit_pairs(visits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Each user's pairs with both items' visitor counts, which the visits carry into the pairing."""
    pairs = user_item_pairs(visits_with_popularity(visits, by), by, carry={"n_visitors": "n"})
    return pairs.select(*by, "user_id", *PAIR, F.col("a_n").alias("n_a"), F.col("b_n").alias("n_b"))


def covisit_counts(visits: DataFrame, by: tuple[str, ...] = (), same_city: bool = False) -> DataFrame:
    """Pairs sharing at least one visitor: n_common shared users and both visitor counts.

    The visits are moved to where their pairs are counted (see `pair_counts`):
    the pairs, by far the most rows, are never shuffled.
    """
    keys = [*by, "city_id"] if same_city else list(by)
    users = visits.select(*by, user_key().alias(UKEY), *ITEM)
    return count_pairs(users, UKEY, item_visitor_counts(visits, by), keys).select(*by, *PAIR, "n_a", "n_b", "n_common")


def jaccard(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """n_common / (n_a + n_b - n_common) in double for every co-visited pair."""
    j = F.col("n_common").cast("double") / (F.col("n_a") + F.col("n_b") - F.col("n_common")).cast("double")
    return counts.select(*by, *PAIR, j.alias("jaccard"))


def item_jaccard(visits: DataFrame, by: tuple[str, ...] = (), same_city: bool = False) -> DataFrame:
    return jaccard(covisit_counts(visits, by, same_city), by)


def symmetric(pairs: DataFrame, value: str = "jaccard", by: tuple[str, ...] = ()) -> DataFrame:
    """Both directions of each unordered pair as (i, j) entries."""
    def entry(i: str, j: str):
        return F.struct(
            F.col(f"{i}_city_id").alias("i_city_id"), F.col(f"{i}_item_id").alias("i_item_id"),
            F.col(f"{j}_city_id").alias("j_city_id"), F.col(f"{j}_item_id").alias("j_item_id"),
            F.col(value).alias(value),
        )

    return pairs.select(*by, F.inline(F.array(entry("a", "b"), entry("b", "a"))))


def similarity_matrix(visits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return symmetric(item_jaccard(visits, by), "jaccard", by)


def covisit_domain(visits: DataFrame, by: tuple[str, ...] = (), per_task: int = PAIR_ITEMS_PER_TASK) -> DataFrame:
    """Items sharing a user with another item, in any city.

    Equal to the items of either side of the co-visit pairs, but found without
    forming pairs: they are the items of users with at least two items. The
    visits of users with more than `per_task` items are spread over several
    tasks in the join back to the visits.
    """
    by = list(by)
    keys = by + [UKEY]
    v = visits.select(*by, "user_id", *ITEM).withColumn(UKEY, user_key())
    degree = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("d"))
    salts = salt_counts(degree.where(F.col("d") > per_task), keys, F.col("d"), per_task)
    multi = degree.where(F.col("d") >= 2).select(*keys)
    ls, rs = salted_sides(v, multi, keys, salts, ITEM)
    return ls.join(rs, keys + [SALT], "left_semi").select(*by, *ITEM).distinct()


def eligible_anchors(visits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Items with at least one co-visit, with their co-visited item counts in all cities and in their own."""
    by = list(by)
    entries = symmetric(covisit_counts(visits, tuple(by)).withColumn("_one", F.lit(1)), "_one", tuple(by))
    return entries.groupBy(*by, F.col("i_city_id").alias("city_id"), F.col("i_item_id").alias("item_id")).agg(
        F.count(F.lit(1)).alias("n_neighbours"),
        F.count(F.when(F.col("i_city_id") == F.col("j_city_id"), 1)).alias("n_same_city"),
    )


def cold_items(visits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Items none of whose visitors visited any other item, with their visitor counts."""
    by = list(by)
    counts = item_visitor_counts(visits, tuple(by))
    return counts.join(covisit_domain(visits, tuple(by)), by + ITEM, "left_anti")


def cold_item_padding(visits: DataFrame) -> DataFrame:
    """The similarity matrix plus one (cold item, null, 0.0) entry per cold item."""
    pad = cold_items(visits).select(
        F.col("city_id").alias("i_city_id"), F.col("item_id").alias("i_item_id"),
        F.lit(None).cast("int").alias("j_city_id"), F.lit(None).cast("int").alias("j_item_id"),
        F.lit(0.0).alias("jaccard"),
    )
    return similarity_matrix(visits).unionByName(pad)


def user_pair_load(visits: DataFrame) -> DataFrame:
    """Per user: items, cities, pairs contributed and same-city pairs, computed from counts alone."""
    per_city = visits.groupBy("user_id", "city_id").agg(F.count(F.lit(1)).alias("n"))
    return per_city.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_items"),
        F.count(F.lit(1)).alias("n_cities"),
        (F.sum("n") * (F.sum("n") - 1) / 2).cast("bigint").alias("n_pairs"),
        F.sum(F.col("n") * (F.col("n") - 1) / 2).cast("bigint").alias("n_same_city_pairs"),
    )


# Expected-result SQL (DuckDB) for the co-visit operators over the whole log.

_COUNTS_CTE = """, counts AS (SELECT city_id, item_id, count(*)::BIGINT AS n FROM visits GROUP BY city_id, item_id),
pairs AS (
  SELECT a.user_id, a.city_id AS a_city_id, a.item_id AS a_item_id, b.city_id AS b_city_id, b.item_id AS b_item_id
  FROM visits a JOIN visits b ON a.user_id IS NOT DISTINCT FROM b.user_id
   AND (a.city_id < b.city_id OR (a.city_id = b.city_id AND a.item_id < b.item_id))
), cc AS (
  SELECT p.a_city_id, p.a_item_id, p.b_city_id, p.b_item_id, ca.n AS n_a, cb.n AS n_b, count(*)::BIGINT AS n_common
  FROM pairs p JOIN counts ca ON ca.city_id = p.a_city_id AND ca.item_id = p.a_item_id
  JOIN counts cb ON cb.city_id = p.b_city_id AND cb.item_id = p.b_item_id
  GROUP BY ALL
), jac AS (
  SELECT a_city_id, a_item_id, b_city_id, b_item_id, n_common::DOUBLE / (n_a + n_b - n_common)::DOUBLE AS jaccard FROM cc
), sim AS (
  SELECT a_city_id AS i_city_id, a_item_id AS i_item_id, b_city_id AS j_city_id, b_item_id AS j_item_id, jaccard FROM jac
  UNION ALL SELECT b_city_id, b_item_id, a_city_id, a_item_id, jaccard FROM jac
), domain AS (SELECT DISTINCT i_city_id AS city_id, i_item_id AS item_id FROM sim)
"""


def covisit_cte_sql(where: str = "TRUE") -> str:
    """Visits plus counts, pairs, cc (co-visit counts), jac, sim (both directions) and domain CTEs."""
    return visits_cte_sql(where) + _COUNTS_CTE


ITEM_VISITOR_COUNTS_SQL = covisit_cte_sql() + "SELECT city_id, item_id, n AS n_visitors FROM counts"
VISITS_WITH_POPULARITY_SQL = covisit_cte_sql() + (
    "SELECT v.user_id, v.city_id, v.item_id, c.n AS n_visitors FROM visits v JOIN counts c USING (city_id, item_id)"
)
COVISIT_PAIRS_SQL = covisit_cte_sql() + """SELECT p.*, ca.n AS n_a, cb.n AS n_b FROM pairs p
JOIN counts ca ON ca.city_id = p.a_city_id AND ca.item_id = p.a_item_id
JOIN counts cb ON cb.city_id = p.b_city_id AND cb.item_id = p.b_item_id"""
COVISIT_COUNTS_SQL = covisit_cte_sql() + "SELECT * FROM cc"
ITEM_JACCARD_SQL = covisit_cte_sql() + "SELECT * FROM jac"
SIMILARITY_MATRIX_SQL = covisit_cte_sql() + "SELECT * FROM sim"
COVISIT_DOMAIN_SQL = covisit_cte_sql() + "SELECT * FROM domain"
ELIGIBLE_ANCHORS_SQL = covisit_cte_sql() + """SELECT i_city_id AS city_id, i_item_id AS item_id, count(*)::BIGINT AS n_neighbours,
  count(*) FILTER (WHERE i_city_id = j_city_id)::BIGINT AS n_same_city FROM sim GROUP BY 1, 2"""
COLD_ITEMS_SQL = covisit_cte_sql() + """SELECT c.city_id, c.item_id, c.n AS n_visitors FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM domain d WHERE d.city_id = c.city_id AND d.item_id = c.item_id)"""
COLD_ITEM_PADDING_SQL = covisit_cte_sql() + """SELECT * FROM sim UNION ALL
SELECT c.city_id, c.item_id, NULL::INTEGER, NULL::INTEGER, 0.0::DOUBLE FROM counts c
WHERE NOT EXISTS (SELECT 1 FROM domain d WHERE d.city_id = c.city_id AND d.item_id = c.item_id)"""
USER_PAIR_LOAD_SQL = visits_cte_sql() + """, pc AS (SELECT user_id, city_id, count(*) AS n FROM visits GROUP BY ALL)
SELECT user_id, sum(n)::BIGINT AS n_items, count(*)::BIGINT AS n_cities, (sum(n) * (sum(n) - 1) / 2)::BIGINT AS n_pairs,
  sum(n * (n - 1) / 2)::BIGINT AS n_same_city_pairs FROM pc GROUP BY user_id"""
CITY_SIZES_SQL = covisit_cte_sql() + """SELECT c.city_id, count(*)::BIGINT AS n_items, count(d.item_id)::BIGINT AS n_anchors,
  (count(d.item_id) * (count(*) - 1))::BIGINT AS n_candidates, sum(c.n)::BIGINT AS n_visits
FROM counts c LEFT JOIN domain d USING (city_id, item_id) GROUP BY c.city_id"""
POPULAR_ITEMS_PER_CITY_SQL = covisit_cte_sql() + """SELECT city_id, rank::INTEGER AS rank, item_id, n_visitors FROM (
  SELECT city_id, item_id, n AS n_visitors, row_number() OVER (PARTITION BY city_id ORDER BY n DESC, item_id) AS rank FROM counts
) WHERE rank <= 10"""
