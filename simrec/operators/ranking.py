"""Same-city candidates, hybrid scores and per-anchor top-N.

The candidate set of an anchor is every other item of its city, so its size is
quadratic in the city. A large city is cut into blocks of some anchors by some
items, which are spread over many tasks, and each side carries its factors into
the join so that scoring needs no further shuffle of the candidate rows. Top-N uses `row_number` under a filter,
which Spark plans as a partial per-task limit before the shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simrec.operators.latent import factor_dot, factor_length
from simrec.operators.covisit import covisit_cte_sql
from simrec.operators.products import cogrouped
from simrec.operators.visits import ITEM, WINDOW_SQL

# Candidate pairs in one block of a city. Each anchor and item is copied once for every block that it is in.
CANDIDATES_PER_TASK = 16_000_000
# Candidates that a task holds at once to look up their similarities.
LOOKUPS_PER_TASK = 4_000_000
#: Numbers of a block among the parts of its city's anchors and items.
BLOCK = ["_anchor", "_item"]


def block_counts(anchors: DataFrame, items: DataFrame, city: list[str], per_task: int = CANDIDATES_PER_TASK) -> DataFrame:
    """city, item_blocks, anchor_blocks: into how many parts a city's items and its anchors are dealt."""
    side = max(1, math.isqrt(per_task))
    n_items = items.groupBy(*city).agg(F.ceil(F.count("*") / side).cast("int").alias("item_blocks"))
    n_anchors = anchors.groupBy(*city).agg(F.ceil(F.count("*") / side).cast("int").alias("anchor_blocks"))
    return n_items.join(n_anchors, city)


def _number(item: str, own: str) -> Column:
    return F.pmod(F.xxhash64(item), F.col(f"{own}_blocks")).cast("int")


def _dealt(df: DataFrame, city: list[str]) -> DataFrame:
    """With a given number of partitions, Spark does not merge the few input rows of many blocks into one task."""
    n_part = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.drop("item_blocks", "anchor_blocks").repartition(n_part, *city, *BLOCK)


def city_blocks(anchors: DataFrame, items: DataFrame, city: list[str], per_task: int = CANDIDATES_PER_TASK,
                counts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides with the numbers of their city's blocks, `_anchor` and `_item`; every anchor meets every item in one block.

    Rows are copied once for every block that they are in, which are as many
    as the other side fills: copies grow far slower than the pairs.
    """
    blocks = block_counts(anchors, items, city, per_task) if counts is None else counts

    def placed(df: DataFrame, item: str, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return _dealt(df.join(blocks, city).withColumn(f"_{own}", _number(item, own)).withColumn(f"_{other}", every), city)

    return placed(anchors, "item_id", "anchor", "item"), placed(items, "rec_item_id", "item", "anchor")


def city_candidates(
    anchors: DataFrame,
    items: DataFrame,
    by: tuple[str, ...] = (),
    anchor_cols: tuple[str, ...] = (),
    item_cols: tuple[str, ...] = (),
    per_task: int = CANDIDATES_PER_TASK,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """(by, city_id, item_id, rec_item_id) for each anchor and every other item of its city.

    `anchor_cols` of `anchors` and `item_cols` of `items` (renamed `rec_<col>`)
    travel along with each candidate. With `blocks`, as `block_counts` gives
    them, candidates keep the numbers of their block.
    """
    city = [*by, "city_id"]
    left = anchors.select(*city, "item_id", *anchor_cols)
    right = items.select(*city, F.col("item_id").alias("rec_item_id"), *[F.col(c).alias(f"rec_{c}") for c in item_cols])
    left, right = city_blocks(left, right, city, per_task, blocks)
    # Merged, the candidates come out ordered by block, however small one side is.
    pairs = left.join(right.hint("merge"), [*city, *BLOCK]).where(F.col("item_id") != F.col("rec_item_id"))
    return pairs.drop(*BLOCK) if blocks is None else pairs


def with_factors(df: DataFrame, factors: DataFrame, by: tuple[str, ...] = (), name: str = "factors",
                 item: str = "item_id") -> DataFrame:
    """Left-join each row's factors (matched on by, city_id and `item`) as column `name`."""
    f = factors.select(*by, "city_id", F.col("item_id").alias(item), F.col("factors").alias(name))
    return df.join(f, [*by, "city_id", item], "left")


def hybrid_score(jaccard="jaccard", latent="latent"):
    """1 + jaccard for co-visited pairs, else the latent similarity rounded to 9 places."""
    j, lat = F.col(jaccard), F.col(latent)
    return F.when(j > 0, j + 1.0).otherwise(F.round(lat, 9))


def tier(jaccard="jaccard"):
    return F.when(F.col(jaccard) > 0, F.lit("jaccard")).otherwise(F.lit("latent"))


def top_n(scored: DataFrame, n: int, by: tuple[str, ...] = (), score: str = "score", rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n per anchor by descending score, ties by ascending rec_item_id."""
    w = Window.partitionBy(*by, *ITEM).orderBy(F.col(score).desc(), F.col("rec_item_id").asc())
    return scored.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def candidate_jaccard(candidates: DataFrame, same_city_jaccard: DataFrame, by: tuple[str, ...] = (),
                      blocks: DataFrame | None = None) -> DataFrame:
    """Candidates with the Jaccard of their pair, 0.0 when the items share no user.

    For candidates made with `blocks`, the similarities are sent to the blocks
    where the candidates are formed. So no candidate is shuffled or sorted.
    """
    from simrec.operators.covisit import symmetric

    entries = symmetric(same_city_jaccard, "jaccard", by).select(
        *by, F.col("i_city_id").alias("city_id"), F.col("i_item_id").alias("item_id"),
        F.col("j_item_id").alias("rec_item_id"), "jaccard",
    )
    if blocks is None:
        return candidates.join(entries, [*by, "city_id", "item_id", "rec_item_id"], "left").withColumn(
            "jaccard", F.coalesce("jaccard", F.lit(0.0)))
    city = [*by, "city_id"]
    entries = _dealt(entries.join(blocks, city).withColumn(BLOCK[0], _number("item_id", "anchor")).withColumn(BLOCK[1], _number("rec_item_id", "item")), city)

    def code(table: pa.Table) -> np.ndarray:
        return (table["item_id"].to_numpy().astype(np.int64) << 32) + table["rec_item_id"].to_numpy()

    def look_up(candidates: pa.Table, entries: pa.Table) -> pa.Table:
        jaccard = np.zeros(len(candidates))
        if len(candidates) and len(entries):
            known, wanted = code(entries), code(candidates)
            order = np.argsort(known)
            known = known[order]
            place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            found = known[place] == wanted
            jaccard[found] = entries["jaccard"].to_numpy()[order[place[found]]]
        return candidates.drop_columns(BLOCK).append_column("jaccard", pa.array(jaccard))

    schema = ", ".join(f"{c} {t}" for c, t in candidates.drop(*BLOCK).dtypes) + ", jaccard double"
    return cogrouped(candidates, entries, [*city, *BLOCK]).applyInArrow(look_up, schema)


def hybrid_scores(visits: DataFrame, factors: DataFrame) -> DataFrame:
    """Every same-city candidate of every anchor with its hybrid score and tier (the full quadratic set)."""
    from simrec.operators.covisit import covisit_domain, item_jaccard
    from simrec.operators.visits import distinct_items

    domain, items = covisit_domain(visits), distinct_items(visits)
    blocks = block_counts(domain, items, ["city_id"], LOOKUPS_PER_TASK)
    cands = city_candidates(with_factors(domain, factors, name="a_factors"), with_factors(items, factors),
                            anchor_cols=("a_factors",), item_cols=("factors",), blocks=blocks)
    latent = factor_dot("a_factors", "rec_factors", factor_length(factors)).alias("latent")
    cands = cands.select("city_id", *BLOCK, "item_id", "rec_item_id", latent)
    scored = candidate_jaccard(cands, item_jaccard(visits, same_city=True), blocks=blocks)
    return scored.select(*ITEM, "rec_item_id", hybrid_score().alias("score"), tier().alias("tier"))


# Expected-result SQL (DuckDB): the direct, quadratic composition of candidates, scores and ranks.


def ranking_cte_sql(where: str = "TRUE") -> str:
    """Co-visit CTEs plus cand, cj (with jaccard), scored and ranked (all candidates, with rank)."""
    return covisit_cte_sql(where) + """, f AS (SELECT city_id, item_id, factors FROM item_factors),
cand AS (SELECT d.city_id, d.item_id, c.item_id AS rec_item_id FROM domain d
  JOIN counts c ON c.city_id = d.city_id AND c.item_id <> d.item_id),
cj AS (SELECT cand.*, coalesce(s.jaccard, 0.0) AS jaccard FROM cand LEFT JOIN sim s
  ON s.i_city_id = cand.city_id AND s.i_item_id = cand.item_id AND s.j_city_id = cand.city_id AND s.j_item_id = cand.rec_item_id),
hs AS (SELECT cj.*, coalesce(list_inner_product(fa.factors, fb.factors), 0.0) AS latent FROM cj
  LEFT JOIN f fa ON fa.city_id = cj.city_id AND fa.item_id = cj.item_id
  LEFT JOIN f fb ON fb.city_id = cj.city_id AND fb.item_id = cj.rec_item_id),
scored AS (SELECT *, CASE WHEN jaccard > 0 THEN 1 + jaccard ELSE round(latent, 9) END AS score,
  CASE WHEN jaccard > 0 THEN 'jaccard' ELSE 'latent' END AS tier FROM hs),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY city_id, item_id ORDER BY score DESC, rec_item_id))::INTEGER AS rank FROM scored)
"""


SAME_CITY_CANDIDATES_SQL = ranking_cte_sql() + "SELECT city_id, item_id, rec_item_id FROM cand"
CANDIDATE_JACCARD_SQL = ranking_cte_sql() + "SELECT city_id, item_id, rec_item_id, jaccard FROM cj"
HYBRID_SCORES_SQL = ranking_cte_sql() + "SELECT city_id, item_id, rec_item_id, score, tier FROM scored"
TOP_N_PER_ITEM_SQL = ranking_cte_sql() + "SELECT city_id, item_id, rank, rec_item_id, score FROM ranked WHERE rank <= 10"
RESCORED_TOP_N_SQL = ranking_cte_sql() + (
    "SELECT city_id, item_id, rank, rec_item_id, tier, latent AS value FROM ranked WHERE rank <= 10"
)
SIMILAR_ITEMS_SUPPLIED_FACTORS_SQL = ranking_cte_sql(WINDOW_SQL) + (
    "SELECT city_id, item_id, rank, rec_item_id, tier, latent AS value FROM ranked WHERE rank <= 10"
)
JACCARD_SIMILAR_ITEMS_SQL = covisit_cte_sql(WINDOW_SQL) + """SELECT city_id, item_id, rank, rec_item_id, jaccard FROM (
  SELECT i_city_id AS city_id, i_item_id AS item_id, j_item_id AS rec_item_id, jaccard,
    (row_number() OVER (PARTITION BY i_city_id, i_item_id ORDER BY jaccard DESC, j_item_id))::INTEGER AS rank
  FROM sim WHERE i_city_id = j_city_id) WHERE rank <= 10"""
SERVING_KEYS_SQL = covisit_cte_sql() + """SELECT city_id, item_id,
  'recom_cid_andprojectid_to_hids^' || CAST(city_id AS VARCHAR) || '^' || CAST(item_id AS VARCHAR) AS key FROM domain"""
STAGE_COUNTS_SQL = covisit_cte_sql(WINDOW_SQL) + """SELECT 'visits' AS stage, (SELECT count(*) FROM visits)::BIGINT AS n
UNION ALL SELECT 'similarity_entries', (SELECT 2 * count(*) FROM cc)::BIGINT
UNION ALL SELECT 'anchors', (SELECT count(*) FROM domain)::BIGINT
UNION ALL SELECT 'published', (SELECT count(*) FROM domain)::BIGINT"""
KV_STALE_KEYS_SQL = covisit_cte_sql(WINDOW_SQL) + """SELECT key, value FROM kv_store
WHERE starts_with(key, 'recom_cid_andprojectid_to_hids^') AND key NOT IN (
  SELECT 'recom_cid_andprojectid_to_hids^' || CAST(city_id AS VARCHAR) || '^' || CAST(item_id AS VARCHAR) FROM domain)"""
