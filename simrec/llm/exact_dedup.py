"""Exact deduplication that takes the most copied texts out of the shuffle.

A Misra-Gries summary of the text digests finds every digest that occurs very
often. The exact winner of each such group is computed with map-side combining
and broadcast (at most `MAX_HEAVY` groups), so the copies are settled where
they are read. All other digests go through an ordinary shuffle, in which no
group can be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simrec.llm.rows import keep_rows, read_documents, row_key, saved

SPACES = " \t\n\x0b\x0c\r"
#: Size of the summary: a digest with more than about 1/3000 of all rows cannot be missed.
TRACKED = 4096
MAX_HEAVY = 1000
#: Summaries are merged in this many groups before the last merge.
MERGE_GROUPS = 64

EXACT_COPIES_SQL = """
WITH d AS (
  SELECT row_number() OVER () AS row_no, doc_id, length(coalesce(text, '')) AS n_points,
         sha256(translate(coalesce(text, ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13), '')) AS text_sha256
  FROM documents
), r AS (
  SELECT *, count(*) OVER (PARTITION BY text_sha256) AS group_size,
         row_number() OVER w AS place, first_value(doc_id) OVER w AS keep_id
  FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n_points DESC, doc_id NULLS LAST, row_no)
)
SELECT doc_id, keep_id, group_size, place = 1 AS kept, text_sha256 FROM r
"""


def heavy_tags(tags: DataFrame, min_rows: int) -> DataFrame:
    """Values of the long column `tag` that a Misra-Gries summary counts at least `min_rows` times; at most MAX_HEAVY."""
    parts = tags.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(tag, {TRACKED})").alias("summary")
    )
    # The constant key keeps partitions without rows out of the last merge.
    top = parts.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {TRACKED}), {MAX_HEAVY})").alias("top"))
    return top.select(F.explode("top").alias("t")).where(F.col("t.count") >= min_rows).select(F.col("t.item").alias("tag"))


def mark_copies(docs: DataFrame, min_heavy_rows: int = 200) -> DataFrame:
    """One row for each document: which row of its group of equal texts stays.

    Texts are equal if identical after deleting ASCII white space; a null text
    is empty. The row with the most code points stays, then the smallest doc_id
    (null last); of fully repeated rows one stays. An empty table gives no rows.
    Returns row_key, doc_id, keep_id, group_size, kept, text_sha256.
    """
    text = F.coalesce("text", F.lit(""))
    d = saved(
        docs.select(
            row_key().alias("row_key"), "doc_id", F.length(text).alias("n_points"),
            F.sha2(F.translate(text, SPACES, ""), 256).alias("text_sha256"),
        )
        .withColumn("tag", F.xxhash64("text_sha256"))
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    rank = F.struct(-F.col("n_points"), F.isnull("doc_id"), "doc_id", "row_no")
    heavy = saved(heavy_tags(d, min_heavy_rows))
    winners = (
        d.join(F.broadcast(heavy), "tag", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))
    )
    copied = d.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    rest = (
        d.join(F.broadcast(heavy), "tag", "left_anti")
        .withColumn("best", F.min(rank).over(same))
        .withColumn("group_size", F.count("*").over(same))
    )
    return copied.unionByName(rest).select(
        "row_key", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("best.row_no") == F.col("row_no")).alias("kept"), "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies; columns as given."""
    return keep_rows(docs, mark_copies(docs).where("kept"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return mark_copies(read_documents(spark, data_dir)).drop("row_key")
