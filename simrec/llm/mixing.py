"""Mixing sources to target weights by temperature.

A source's weight is its token share raised to an exponent between 0 (all
sources alike) and 1 (as they come), then normalised. The exponent is found by
bisection: the largest whose weights reach a target entropy, but never so small
that a source would be repeated more often than allowed.

The weights are realised without ordering a whole source. Each source is dealt
into blocks of about equal size by a keyed hash. A source that is to be read r
times gives all its documents floor(r) times, and from every block the share
r - floor(r) once more. Each pass has its own permutation of the blocks and of
the documents in them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simrec.llm.rows import read_documents, row_key, rows_with, saved

#: Of the entropy that equal weights would have.
TARGET_ENTROPY = 0.95
MAX_REPEATS = 3.0
BLOCK_TOKENS = 1_000_000
#: Exponents tried in one pass over the sources; 4 passes narrow [0, 1] to a millionth.
POINTS = 31
PASSES = 4


def source_tokens(docs: DataFrame) -> DataFrame:
    """row_key, doc_id, source and n_tokens (words) of every different row; a null source is a source of its own."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+"))
    return docs.select(row_key().alias("row_key"), "doc_id", F.col("source").cast("string"), words.cast("long").alias("n_tokens")).dropDuplicates(["row_key"])


def find_exponent(sources: DataFrame, budget_share: float, target_entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS) -> float:
    """The exponent for sources (source, tokens), if `budget_share` times all tokens are to be drawn."""
    total, n = sources.agg(F.sum("tokens").cast("double"), F.count("*")).first()
    if not n:
        return 1.0
    share = F.col("tokens") / F.lit(total)

    def measure(points: list[float]) -> list[tuple[float, float]]:
        """Entropy and most repeats of any source, for each exponent."""
        cols = [c for a in points for c in (F.sum(share**a), F.sum(share**a * F.log(share)), F.max(share ** (a - 1)))]
        z = sources.agg(*[c.alias(f"c{i}") for i, c in enumerate(cols)]).first()
        return [(math.log(z[3 * i]) - a * z[3 * i + 1] / z[3 * i], budget_share * z[3 * i + 2] / z[3 * i]) for i, a in enumerate(points)]

    most_entropy = target_entropy * math.log(n)

    def boundary(low_side) -> float:
        """Where `low_side`, true up to some exponent, turns false."""
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            points = [low + (high - low) * (i + 1) / (POINTS + 1) for i in range(POINTS)]
            held = sum(map(low_side, measure(points)))
            low, high = ([low, *points])[held], ([*points, high])[held]
        return (low + high) / 2

    ends = measure([0.0, 1.0])
    by_entropy = 1.0 if ends[1][0] >= most_entropy else boundary(lambda m: m[0] >= most_entropy)
    by_repeats = 0.0 if ends[0][1] <= max_repeats else boundary(lambda m: m[1] > max_repeats)
    return max(by_entropy, by_repeats)


def _draw(seed: int, *columns: Column | str) -> Column:
    """A number in [0, 1) from a keyed hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def plan_mixture(docs: DataFrame, budget_share: float = 1.0, target_entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often each document is read: row_key, doc_id, source, n_tokens, weight, repeats (of the source), dealt (block of the source), copies.

    `budget_share` times the corpus's tokens are drawn. Documents without
    tokens have no share and get no copies; fully repeated rows count as one.
    """
    d = saved(source_tokens(docs)).where("n_tokens > 0")
    sources = saved(d.groupBy("source").agg(F.sum("n_tokens").alias("tokens")))
    exponent = find_exponent(sources, budget_share, target_entropy, max_repeats)
    total = sources.agg(F.sum("tokens").alias("all"), F.sum(F.col("tokens").cast("double") ** exponent).alias("powers"))
    weights = sources.crossJoin(F.broadcast(total)).select(
        F.col("source").alias("name"), (F.col("tokens").cast("double") ** exponent / F.col("powers")).alias("weight"),
        (F.lit(budget_share) * F.col("all") / F.col("tokens")).alias("passes"), F.ceil(F.col("tokens") / BLOCK_TOKENS).alias("blocks"),
    )
    dealt = (
        d.join(weights, F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("repeats", F.col("weight") * F.col("passes"))
        .withColumn("dealt", F.floor(_draw(seed, F.lit("deal"), "row_key") * F.col("blocks")))
    )
    block = Window.partitionBy("source", "dealt")
    before = block.orderBy(_draw(seed, F.lit("part"), "row_key"), "row_key").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.floor("repeats")
    middle = F.sum("n_tokens").over(before) - F.col("n_tokens") / 2
    once_more = middle < (F.col("repeats") - whole) * F.sum("n_tokens").over(block)
    return dealt.withColumn("copies", (whole + once_more.cast("long")).cast("int")).drop("passes", "blocks")


def order_mixture(plan: DataFrame, seed: int = 0) -> DataFrame:
    """One row for each reading of a document, with its place in [0, 1) of the training run.

    Blocks of a pass are permuted over that pass, documents over their block.
    """
    read = plan.where("copies > 0").select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("epoch"))
    length = F.least(F.lit(1.0), F.col("repeats") - F.col("epoch") + 1)
    at = F.col("epoch") - 1 + length * _draw(seed, "source", "epoch", "dealt")
    return read.withColumn("block_place", at / F.greatest("repeats", "epoch")).withColumn("place_in_block", _draw(seed, "row_key", "epoch"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mixture, each as often as it is read; columns as given."""
    plan = plan_mixture(docs, **options).where("copies > 0").select("row_key", "copies")
    return rows_with(docs, plan).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents by source: one row for each time a document is read."""
    return order_mixture(plan_mixture(read_documents(spark, data_dir))).select(
        "doc_id", "source", "n_tokens", "weight", "repeats", "epoch", "dealt", "block_place", "place_in_block"
    )
