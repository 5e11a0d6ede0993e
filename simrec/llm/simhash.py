"""SimHash near-duplicates found with covering locality-sensitive hashing.

A fingerprint has 64 bits. Every bit position gets a vector of RADIUS + 1 bits;
for each non-zero vector v, one table masks out the positions whose vector is
orthogonal to v. The vectors of up to RADIUS differing positions never span the
whole space, so some v is orthogonal to all of them: in that table the two
fingerprints are equal after masking. No pair within the radius can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm.components import connected_components
from simrec.llm.rows import keep_rows, read_documents, row_key, saved

SHINGLE_WORDS = 4
RADIUS = 4
#: Most fingerprints that one task compares; larger buckets are dealt out as pairs of parts.
BUCKET_PART = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[:n].tolist(), stops.tolist())], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The 2^(radius+1) - 1 masks. Position i has vector 1 + i mod (2^(radius+1) - 1), which spreads the bits evenly."""
    size = 2 ** (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(64)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2 == 1) for v in range(1, size)]


def spanning_links(prints: np.ndarray, radius: int = RADIUS) -> list[tuple[np.uint64, np.uint64]]:
    """Links that join all distinct fingerprints within the radius of each other, directly or over others.

    A search that removes what it reaches: each fingerprint is linked once, so
    a dense bucket costs little more than reading it.
    """
    left, links = np.asarray(prints).view(np.uint64), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count(left ^ x) <= radius
            if near.any():
                reached = left[near]
                links += [(x, y) for y in reached]
                queue += list(reached)
                left = left[~near]
    return links


def near_links(prints: DataFrame, radius: int = RADIUS, part: int = BUCKET_PART) -> DataFrame:
    """Links (a, b) between distinct fingerprints `fp` that connect all pairs within the radius."""
    tables = F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for i, m in enumerate(covering_masks(radius))
    ])
    rows = prints.select("fp", F.explode(tables).alias("bucket"))
    # Spark takes exploded rows for as few as the fingerprints, and would send all buckets through the driver: merge instead.
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # A bucket of several parts goes to one task for each pair of parts, which sees every pair of fingerprints.
    parts = F.ceil(F.col("n") / part).cast("int")
    own = F.pmod(F.xxhash64("fp", F.lit(7)), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least(j, F.col("own")).alias("i"), F.greatest(j, F.col("own")).alias("j")))
    dealt = (
        rows.join(sizes.withColumn("parts", parts).hint("merge"), "bucket").withColumn("own", own)
        .select("bucket", "fp", F.explode(others).alias("pair"))
        .groupBy("bucket", "pair").agg(F.collect_list("fp").alias("fps")).where("size(fps) > 1")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for fps in batch.column(0) for x in spanning_links(fps.values.to_numpy(), radius)]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return dealt.select("fps").mapInArrow(compare, "a long, b long")


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """row_key, doc_id and the fingerprint `fp` (as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), batch.column("doc_id"), pa.array(fps.view(np.int64))], ["row_key", "doc_id", "fp"])

    rows = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(run, "row_key struct<a: long, b: int>, doc_id long, fp long")


def mark_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Every row with its fingerprint and component: rows linked, over any steps, by at most `radius` differing bits.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. `component_id` is the smallest doc_id of the component; it is null
    only if all its ids are. `kept` marks one row of each component, that with
    the smallest id (and its full repeats, which share a row_key). Returns
    row_key, doc_id, fp, component_id, kept.
    """
    d = saved(add_fingerprints(docs, shingle_words))
    roots = connected_components(near_links(d.select("fp").distinct(), radius))
    rooted = d.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    best = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("best"))
    return rooted.join(best.hint("merge"), "root").select("row_key", "doc_id", "fp", "component_id", (F.col("best.row_key") == F.col("row_key")).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each component; columns as given."""
    return keep_rows(docs, mark_near_copies(docs, shingle_words, radius).where("kept"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its fingerprint and the component of near copies it belongs to."""
    marked = mark_near_copies(read_documents(spark, data_dir))
    return marked.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
