"""Runnable jobs: each takes a session and a folder of tables stored as `<folder>/<table>.parquet`.

These are the entry points a scheduler calls. Each reads only the columns it
needs, so the Parquet scan prunes the rest, and returns a DataFrame (jobs with
a side effect, such as publishing, perform it and return what they wrote).
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions.codes import compose_item_key, decode_item_id, origin_item_id, split_item_key
from simrec.operators import covisit as cv
from simrec.operators import indexing as ix
from simrec.operators import latent as lt
from simrec.operators import personal
from simrec.operators import ranking as rk
from simrec.operators import similar_sets
from simrec.operators import svd
from simrec.operators import text as tx
from simrec.operators import visits as vs
from simrec.plans import monitoring
from simrec.plans import similar_items as si
from simrec.session import path_exists, work_dir
from simrec.sources import json_lines as jl
from simrec.sources import kv
from simrec.sources import logs

log = logging.getLogger(__name__)

# Run date of the daily job when none is given, the first run dates of daily factors and of the daily index, and the backfill range.
RUN_DATE = "2026-11-21"
FACTORS_FIRST = "2026-11-20"
INDEX_FIRST = "2026-11-19"
BACKFILL_FIRST, BACKFILL_LAST = "2026-11-12", "2026-11-30"
WINDOW_DAYS = 11
TOP_N = 10
LOG_COLUMNS = ["userId", "cityId", "projectId", "log_date"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def access_log(spark: SparkSession, data_dir: str, columns=LOG_COLUMNS) -> DataFrame:
    return table(spark, data_dir, "accesslog").select(*columns)


def all_visits(spark, data_dir) -> DataFrame:
    return vs.distinct_visits(access_log(spark, data_dir))


def window_visits(spark, data_dir, as_of=RUN_DATE, drop_null_users=False) -> DataFrame:
    return si.window_visits(access_log(spark, data_dir), as_of, WINDOW_DAYS, drop_null_users)


def item_factors(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "item_factors").select("city_id", "item_id", "factors")


# Scans and log quality ---------------------------------------------------------------------

def log_trailing_window(spark, data_dir, as_of=RUN_DATE, allow_missing_days=False):
    return logs.trailing_window(table(spark, data_dir, "accesslog"), as_of, WINDOW_DAYS, allow_missing_days)


def log_window_completeness(spark, data_dir, as_of=RUN_DATE):
    return logs.window_completeness(access_log(spark, data_dir, ["log_date"]), as_of, WINDOW_DAYS)


def log_json_scan(spark, data_dir):
    return jl.scan_log_lines(table(spark, data_dir, "accesslog_json"))


def log_json_quarantine(spark, data_dir):
    lines = table(spark, data_dir, "accesslog_json")
    return jl.write_quarantine(lines, work_dir(spark, "quarantine"))


def log_json_fields(spark, data_dir):
    return jl.profile_log_fields(table(spark, data_dir, "accesslog_json"))


def log_row_outcomes(spark, data_dir):
    return vs.log_row_outcomes(access_log(spark, data_dir))


def log_prefix_filter(spark, data_dir):
    return vs.prefix_filter(table(spark, data_dir, "accesslog"))


def visit_projection(spark, data_dir):
    return vs.project_visits(access_log(spark, data_dir))


def late_rows(spark, data_dir):
    return vs.late_rows(access_log(spark, data_dir, ["requestId", "ts", "log_date"]))


def duplicate_deliveries(spark, data_dir):
    return vs.duplicate_deliveries(access_log(spark, data_dir, ["requestId", "log_date"]))


def daily_city_visits(spark, data_dir):
    return vs.daily_city_visits(access_log(spark, data_dir))


def text_line_scan(spark, data_dir):
    return table(spark, data_dir, "text_lines").select("value")


# Visits, keys and dictionaries -------------------------------------------------------------

def distinct_visits(spark, data_dir):
    return all_visits(spark, data_dir)


def distinct_users(spark, data_dir):
    return vs.distinct_users(all_visits(spark, data_dir))


def distinct_items(spark, data_dir):
    return vs.distinct_items(all_visits(spark, data_dir))


def decode_item_codes(spark, data_dir):
    codes = access_log(spark, data_dir, ["projectId"]).where(F.col("projectId").isNotNull()).distinct()
    return codes.select("projectId", decode_item_id("projectId").alias("item_id"))


def origin_item_ids(spark, data_dir):
    codes = access_log(spark, data_dir, ["projectId"]).where(F.col("projectId").isNotNull()).distinct()
    return codes.select("projectId", origin_item_id("projectId").alias("origin_id"))


def compose_item_keys(spark, data_dir):
    items = vs.distinct_items(all_visits(spark, data_dir))
    return items.select("city_id", "item_id", compose_item_key("city_id", "item_id").alias("item_key"))


def split_item_keys(spark, data_dir):
    rows = vs.prefix_filter(access_log(spark, data_dir)).select(
        "cityId", decode_item_id("projectId").alias("item_id")
    ).where(F.col("item_id").isNotNull())
    keys = rows.select(compose_item_key("cityId", "item_id").alias("raw_key")).distinct()
    parts = split_item_key("raw_key")
    return keys.select("raw_key", parts["city_id"].alias("city_id"), parts["project_id"].alias("project_id"))


def item_index(spark, data_dir):
    return ix.item_index(all_visits(spark, data_dir))


def daily_item_index(spark, data_dir, first=INDEX_FIRST, last=RUN_DATE, index_root: str | None = None):
    """city_id, item_id, item_idx, added_on: listings numbered day by day, so that a listing keeps its number.

    Each run date adds the listings of its window that no earlier run had.
    With `index_root`, the index goes on from where earlier calls left it.
    """
    index = ix.StoredIndex(spark, index_root or work_dir(spark, "item-index"), vs.ITEM, "item_idx")
    day = dt.date.fromisoformat(str(first))
    while day <= dt.date.fromisoformat(str(last)):
        index.add(window_visits(spark, data_dir, day), day)
        day += dt.timedelta(days=1)
    return index.current()


def user_index(spark, data_dir):
    return ix.user_index(all_visits(spark, data_dir))


def _encoded(spark, data_dir):
    visits = all_visits(spark, data_dir)
    items = ix.item_index(visits)
    return ix.encode_visits(visits, ix.user_index(visits), items), items


def visits_encoded(spark, data_dir):
    return _encoded(spark, data_dir)[0]


def interaction_matrix(spark, data_dir):
    return ix.interaction_matrix(_encoded(spark, data_dir)[0])


def items_decoded(spark, data_dir):
    enc, items = _encoded(spark, data_dir)
    return ix.decode_items(ix.interaction_matrix(enc), items)


def user_sparse_rows(spark, data_dir):
    return ix.sparse_rows(ix.interaction_matrix(_encoded(spark, data_dir)[0]), "user_idx", "item_idx", "value")


def similarity_sparse_rows(spark, data_dir):
    visits = all_visits(spark, data_dir)
    return ix.similarity_sparse_rows(cv.similarity_matrix(visits), ix.item_index(visits))


# Co-visits ---------------------------------------------------------------------------------

def item_visitor_counts(spark, data_dir):
    return cv.item_visitor_counts(all_visits(spark, data_dir))


def visits_with_popularity(spark, data_dir):
    return cv.visits_with_popularity(all_visits(spark, data_dir))


def covisit_pairs(spark, data_dir):
    return cv.covisit_pairs(all_visits(spark, data_dir))


def covisit_counts(spark, data_dir):
    return cv.covisit_counts(all_visits(spark, data_dir))


def item_jaccard(spark, data_dir):
    return cv.item_jaccard(all_visits(spark, data_dir))


def item_jaccard_above_half(spark, data_dir):
    """Pairs of listings that share at least half of their joint visitors, found without forming all co-visited pairs."""
    return similar_sets.item_jaccard_above(all_visits(spark, data_dir), 0.5)


def similarity_matrix(spark, data_dir):
    return cv.similarity_matrix(all_visits(spark, data_dir))


def covisit_domain(spark, data_dir):
    return cv.covisit_domain(all_visits(spark, data_dir))


def eligible_anchors(spark, data_dir):
    return cv.eligible_anchors(all_visits(spark, data_dir))


def cold_items(spark, data_dir):
    return cv.cold_items(all_visits(spark, data_dir))


def cold_item_padding(spark, data_dir):
    return cv.cold_item_padding(all_visits(spark, data_dir))


def user_pair_load(spark, data_dir):
    return cv.user_pair_load(all_visits(spark, data_dir))


def city_sizes(spark, data_dir):
    visits = all_visits(spark, data_dir)
    items = visits.groupBy("city_id", "item_id").agg(F.count(F.lit(1)).alias("v"))
    anchors = cv.covisit_domain(visits).withColumn("_a", F.lit(1))
    return (
        items.join(anchors, ["city_id", "item_id"], "left")
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("n_items"), F.count("_a").alias("n_anchors"), F.sum("v").alias("n_visits"))
        .select("city_id", "n_items", "n_anchors", (F.col("n_anchors") * (F.col("n_items") - 1)).alias("n_candidates"),
                F.col("n_visits").cast("bigint"))
    )


def popular_items_per_city(spark, data_dir):
    counts = cv.item_visitor_counts(all_visits(spark, data_dir))
    from pyspark.sql import Window

    w = Window.partitionBy("city_id").orderBy(F.col("n_visitors").desc(), F.col("item_id").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_N).select(
        "city_id", "rank", "item_id", "n_visitors"
    )


# Latent factors ----------------------------------------------------------------------------

def svd_spectrum(spark, data_dir):
    return svd.spectrum(all_visits(spark, data_dir), k=10)


def approx_svd_spectrum(spark, data_dir):
    return svd.spectrum(all_visits(spark, data_dir), k=10, approx=True).withColumnRenamed("sigma", "sigma_est")


def svd_item_factors(spark, data_dir):
    return svd.train_item_factors(all_visits(spark, data_dir), rank=9).factors


def daily_item_factors(spark, data_dir, first=FACTORS_FIRST, last=RUN_DATE, basis_root: str | None = None):
    """as_of, city_id, item_id, factors: the factors of every run date, each started from the basis of the day before.

    Each run stores its basis under `basis_root`, by date, where the next run
    finds it, also one of a later call; a stored basis stays as it is. A run
    without one starts cold. Windows
    of neighbouring days share most visits, so a started run takes fewer products.
    """
    root = basis_root or work_dir(spark, "factor-basis")
    runs, day = [], dt.date.fromisoformat(str(first))
    while day <= dt.date.fromisoformat(str(last)):
        before = f"{root}/{day - dt.timedelta(days=1)}"
        start = spark.read.parquet(before) if path_exists(spark, f"{before}/_SUCCESS") else None
        found = svd.train_item_factors(window_visits(spark, data_dir, day), rank=9, start=start)
        found.basis.write.mode("ignore").parquet(f"{root}/{day}")
        log.info("item factors of %s: %d products", day, found.products)
        runs.append(found.factors.select(F.lit(day).alias("as_of"), "city_id", "item_id", "factors"))
        day += dt.timedelta(days=1)
    return reduce(DataFrame.unionByName, runs)


def normalized_factors(spark, data_dir):
    return lt.normalize_rows(item_factors(spark, data_dir))


def latent_similarity(spark, data_dir):
    pairs = cv.covisit_counts(all_visits(spark, data_dir)).select(*cv.PAIR)
    f = item_factors(spark, data_dir)
    fa = f.select(F.col("city_id").alias("a_city_id"), F.col("item_id").alias("a_item_id"), F.col("factors").alias("fa"))
    fb = f.select(F.col("city_id").alias("b_city_id"), F.col("item_id").alias("b_item_id"), F.col("factors").alias("fb"))
    joined = pairs.join(fa, ["a_city_id", "a_item_id"]).join(fb, ["b_city_id", "b_item_id"])
    return joined.select(*cv.PAIR, lt.array_dot("fa", "fb").alias("latent"))


def known_anchor_filter(spark, data_dir):
    items = vs.distinct_items(all_visits(spark, data_dir))
    return item_factors(spark, data_dir).join(items, ["city_id", "item_id"], "left_semi")


# Ranking on supplied factors over the whole log --------------------------------------------

def same_city_candidates(spark, data_dir):
    visits = all_visits(spark, data_dir)
    return rk.city_candidates(cv.covisit_domain(visits), vs.distinct_items(visits))


def candidate_jaccard(spark, data_dir):
    visits = all_visits(spark, data_dir)
    anchors, items = cv.covisit_domain(visits), vs.distinct_items(visits)
    blocks = rk.block_counts(anchors, items, ["city_id"], rk.LOOKUPS_PER_TASK)
    cands = rk.city_candidates(anchors, items, blocks=blocks)
    return rk.candidate_jaccard(cands, cv.item_jaccard(visits, same_city=True), blocks=blocks)


def hybrid_scores(spark, data_dir):
    return rk.hybrid_scores(all_visits(spark, data_dir), item_factors(spark, data_dir))


def _supplied_ranking(spark, data_dir) -> si.Ranking:
    return si.rank_similar_items(all_visits(spark, data_dir), factors=item_factors(spark, data_dir))


def top_n_per_item(spark, data_dir):
    return _supplied_ranking(spark, data_dir).ranked.select("city_id", "item_id", "rank", "rec_item_id", "score")


def rescored_top_n(spark, data_dir):
    return _supplied_ranking(spark, data_dir).ranked.select(*si.RANKED)


def recommendation_lists(spark, data_dir):
    r = _supplied_ranking(spark, data_dir)
    return si.recommendation_lists(r.anchors, r.ranked)


def serving_keys(spark, data_dir):
    from simrec.functions.codes import serving_key

    anchors = cv.covisit_domain(all_visits(spark, data_dir))
    return anchors.select("city_id", "item_id", serving_key("city_id", "item_id").alias("key"))


def json_payloads(spark, data_dir):
    r = _supplied_ranking(spark, data_dir)
    return si.json_records(si.recommendation_lists(r.anchors, r.ranked))


# The daily job on the trailing window ------------------------------------------------------

def similar_items_ranked(spark, data_dir, as_of=RUN_DATE):
    return si.similar_items(access_log(spark, data_dir), as_of, WINDOW_DAYS).ranked.select(*si.RANKED)


def similar_items_lists(spark, data_dir, as_of=RUN_DATE):
    r = si.rank_similar_items(window_visits(spark, data_dir, as_of))
    return si.recommendation_lists(r.anchors, r.ranked)


def jaccard_similar_items(spark, data_dir, as_of=RUN_DATE):
    visits = window_visits(spark, data_dir, as_of)
    same = cv.item_jaccard(visits, same_city=True)
    entries = cv.symmetric(same, "jaccard").select(
        F.col("i_city_id").alias("city_id"), F.col("i_item_id").alias("item_id"),
        F.col("j_item_id").alias("rec_item_id"), "jaccard",
    )
    return rk.top_n(entries, TOP_N, score="jaccard").select("city_id", "item_id", "rank", "rec_item_id", "jaccard")


def similar_items_normalized(spark, data_dir, as_of=RUN_DATE):
    return si.rank_similar_items(window_visits(spark, data_dir, as_of), normalize=True).ranked.select(*si.RANKED)


def similar_items_with_cold(spark, data_dir, as_of=RUN_DATE):
    return si.rank_similar_items(window_visits(spark, data_dir, as_of), include_cold=True).ranked.select(*si.RANKED)


def similar_items_known_users(spark, data_dir, as_of=RUN_DATE):
    visits = window_visits(spark, data_dir, as_of, drop_null_users=True)
    return si.rank_similar_items(visits).ranked.select(*si.RANKED)


def similar_items_supplied_factors(spark, data_dir, as_of=RUN_DATE):
    visits = window_visits(spark, data_dir, as_of)
    return si.rank_similar_items(visits, factors=item_factors(spark, data_dir)).ranked.select(*si.RANKED)


def similar_items_backfill(spark, data_dir, first=BACKFILL_FIRST, last=BACKFILL_LAST):
    return si.backfill(access_log(spark, data_dir), first, last, WINDOW_DAYS)


def list_churn(spark, data_dir, first=BACKFILL_FIRST, last=BACKFILL_LAST):
    """Day-over-day change of every anchor's list across the backfill range."""
    out = work_dir(spark, "backfill")
    si.backfill(access_log(spark, data_dir), first, last, WINDOW_DAYS).write.mode("overwrite").parquet(out)
    return si.list_churn(spark.read.parquet(out))


def stage_counts(spark, data_dir, as_of=RUN_DATE):
    return si.stage_counts(window_visits(spark, data_dir, as_of))


def table_store(spark, store_root: str | None = None, initial: DataFrame | None = None) -> kv.TableKeyValueStore:
    """The table store at `store_root`, else at the session's `spark.simrec.store`, else in a new folder that is logged."""
    root = store_root or spark.conf.get("spark.simrec.store", None) or work_dir(spark, "kv-store")
    log.info("key-value store: %s", root)
    return kv.TableKeyValueStore(spark, root, initial)


def recommendation_hit_rate(spark, data_dir, as_of=RUN_DATE):
    """How often visitors of a listing on the run date also visit one that its list names."""
    rows = access_log(spark, data_dir)
    served = vs.distinct_visits(rows.where(F.col("log_date") == F.lit(str(as_of)).cast("date")), drop_null_users=True)
    return monitoring.hit_rate(si.similar_items(rows, as_of, WINDOW_DAYS), served)


def recommendation_exposure(spark, data_dir, as_of=RUN_DATE):
    """Per city, the share of listings on the site that at least one list shows."""
    ranking = si.similar_items(access_log(spark, data_dir), as_of, WINDOW_DAYS)
    return monitoring.exposure(ranking, table(spark, data_dir, "listings"), as_of)


def heavy_user_share(spark, data_dir, first=BACKFILL_FIRST, last=BACKFILL_LAST):
    """Per run date, the part of co-visit pairs that heavy users and the anonymous user make."""
    return monitoring.heavy_user_share(access_log(spark, data_dir), first, last, WINDOW_DAYS)


def user_recommendations(spark, data_dir, as_of=RUN_DATE):
    """For each named user, the unvisited listings most similar to those visited in the window."""
    return personal.user_recommendations(window_visits(spark, data_dir, as_of), TOP_N)


def publish_ranking(ranking: si.Ranking, store_root: str | None = None, client_factory=None, initial: DataFrame | None = None) -> DataFrame:
    """Upsert a ranking's lists and return the published records.

    With `client_factory` they are written through clients (see
    `kv.upsert_with_client`), else to the table store at `store_root` or, if
    that is not given, at the session's setting `spark.simrec.store`; without
    either, to a new folder that is logged. A store without any version starts
    from `initial`. The records are first written once as a table, so what is
    published and what is returned come from one computation.
    """
    spark = ranking.visits.sparkSession
    path = work_dir(spark, "published")
    si.json_records(si.recommendation_lists(ranking.anchors, ranking.ranked)).write.parquet(path)
    records = spark.read.parquet(path)
    if client_factory:
        kv.upsert_with_client(records, client_factory)
    else:
        table_store(spark, store_root, initial).upsert(records)
    si.log_stage_counts(si.stage_counts(ranking.visits), published=records.count())
    return records


def similar_items_publish(spark, data_dir, as_of=RUN_DATE, store_root: str | None = None, client_factory=None):
    """Run the daily job on the log table and publish its lists; a new store starts from the `kv_store` table."""
    ranking = si.similar_items(access_log(spark, data_dir), as_of, WINDOW_DAYS)
    return publish_ranking(ranking, store_root, client_factory, table(spark, data_dir, "kv_store"))


def publish_day_folders(spark, log_root: str, as_of, store_root: str | None = None, client_factory=None, allow_missing_days=False):
    """Run the daily job on the raw JSON day folders under `log_root` and publish its lists."""
    rows = logs.read_day_folders(spark, log_root, as_of, WINDOW_DAYS, allow_missing_days)
    return publish_ranking(si.rank_log(rows), store_root, client_factory)


def kv_upsert(spark, data_dir, as_of=RUN_DATE):
    root = work_dir(spark, "kv-store")
    similar_items_publish(spark, data_dir, as_of, store_root=root)
    return kv.TableKeyValueStore(spark, root).current()


def published_list_sweep(spark, data_dir, as_of=RUN_DATE, store_root: str | None = None, client_factory=None):
    """Take listings that have left the site out of the store's lists and write the changed lists back.

    A new table store starts from the `kv_store` table. With `client_factory`
    the lists are read from that table and changed ones are written through clients.
    """
    initial = table(spark, data_dir, "kv_store")
    store = None if client_factory else table_store(spark, store_root, initial)
    path = work_dir(spark, "swept")
    kv.sweep_lists(store.current() if store else initial, table(spark, data_dir, "listings"), as_of).write.parquet(path)
    swept = spark.read.parquet(path)
    changed = swept.where("n_removed > 0")
    if store:
        store.upsert(changed)
    else:
        kv.upsert_with_client(changed, client_factory)
    return swept


def kv_stale_keys(spark, data_dir, as_of=RUN_DATE):
    from simrec.functions.codes import serving_key

    anchors = cv.covisit_domain(window_visits(spark, data_dir, as_of))
    keys = anchors.select(serving_key("city_id", "item_id").alias("key"))
    return kv.stale_keys(table(spark, data_dir, "kv_store"), keys)


def kv_payload_parse(spark, data_dir):
    return kv.parse_payloads(table(spark, data_dir, "kv_store"))


# Text --------------------------------------------------------------------------------------

def _lines(spark, data_dir):
    return table(spark, data_dir, "text_lines").select("value")


def tokenize_lines(spark, data_dir):
    return tx.tokens(_lines(spark, data_dir))


def word_count(spark, data_dir):
    return tx.word_count(_lines(spark, data_dir))


def word_count_lines(spark, data_dir):
    out = work_dir(spark, "word-count-lines")
    tx.write_count_lines(tx.word_count(_lines(spark, data_dir)), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def word_count_job(spark, data_dir):
    out = work_dir(spark, "word-count")
    counts_path = work_dir(spark, "word-counts")
    tx.word_count(_lines(spark, data_dir)).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    tx.write_count_lines(counts, out)
    return counts


def lines_containing(spark, data_dir):
    return tx.lines_containing(_lines(spark, data_dir))
