"""Removal of long byte strings that occur more than once in a corpus, with hash-compared suffix sorting.

Equal strings of `LENGTH` bytes are found without sorting every suffix of the
corpus in one place:

1. Each string of LENGTH bytes is filed under its anchor, the shorter gram
   inside it with the least hash, so equal strings always meet. Neighbouring
   strings with one anchor form a block; texts keep about one anchor for 100 bytes.
2. Blocks that occur twice as a whole are settled by counting their hashes.
3. Of the others, those that share an anchor with a different block are cut out
   of their texts and brought together by anchor. There, all suffixes at the
   same distance from the anchor are merge sorted. Two suffixes are compared by
   a binary search for their common extension on prefix hashes; suffixes that
   end up equal are checked byte by byte.
4. An anchor shared by very many different blocks is not gathered in a task: the
   hashes of its strings are counted by Spark instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm.rows import read_documents, row_key
from simrec.session import work_dir

LENGTH = 400
GRAM = 128
#: String starts that are hashed at once; longer texts are taken in overlapping parts, whole.
PART = 1 << 21
#: Most different blocks of one anchor whose suffixes a task sorts.
MAX_BLOCKS = 1000
#: Bytes whose suffixes are sorted together.
SORTED_BYTES = 1 << 21

_BLOCK = "row_key struct<a: long, b: int>, first long, n int, lead int, gram long, block long, check long"


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHashes:
    """Polynomial hashes of all prefixes of a byte string, from which any substring's hash follows at once."""

    BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
    _tables: dict = {}

    def __init__(self, data: np.ndarray, base: int = 0):
        n = len(data) + 1
        known = self._tables.get(base)
        if known is None or len(known[1]) < n:
            b, size = self.BASES[base], max(n, PART + 2 * LENGTH)
            values = np.random.default_rng(base).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            known = self._tables[base] = (values, _powers(b, size), _powers(pow(b, -1, 1 << 64), size))
        values, up, self.down = known
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values[data] * up[: n - 1], out=self.sums[1:])

    def of(self, start, stop) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.down[start]


def find_blocks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """first, n, lead, gram, block and check of the blocks of texts laid end to end; `ends` holds each text's end.

    A block is `n` neighbouring starts of strings whose anchor is the same; it
    lies `lead` bytes behind the first start. `gram` is the hash of the anchor;
    `block` and `check` are two independent hashes of all bytes of the block.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = PrefixHashes(data)
    starts = np.arange(len(data) - GRAM + 1)
    gram = _mix(hashes.of(starts, starts + GRAM))
    low = np.uint64((1 << 23) - 1)
    least = (gram & ~low) | starts.astype(np.uint64)
    width, span = 1, LENGTH - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    anchor = (least[:n] & low).astype(np.int64)
    text_end = ends[np.searchsorted(ends, np.arange(n), "right")]
    anchor[np.arange(n) + LENGTH > text_end] = -1
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, n])
    real = anchor[first] >= 0
    first, count = first[real], count[real]
    at = anchor[first]
    shape = _mix(((at - first) << 32 | count).astype(np.uint64))
    block, check = (_mix(h.of(first, first + count + LENGTH - 1) + shape) for h in (hashes, PrefixHashes(data, 2)))
    return first, count, at - first, gram[at].view(np.int64), block.view(np.int64), check.view(np.int64)


def text_blocks(docs: DataFrame) -> DataFrame:
    """The blocks of every text, `first` counted from the start of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks(keys: pa.Array, rows: np.ndarray, parts: list[bytes], offsets: list[int]) -> pa.RecordBatch:
            sizes = np.cumsum([len(p) for p in parts])
            first, n, lead, gram, block, check = find_blocks(np.frombuffer(b"".join(parts), np.uint8), sizes)
            own = np.searchsorted(sizes, first, "right")
            begin = np.r_[0, sizes][own] - np.array(offsets, np.int64)[own]
            return pa.RecordBatch.from_arrays(
                [keys.take(pa.array(np.asarray(rows)[own], pa.int64())), pa.array(first - begin), pa.array(n, pa.int32()), pa.array(lead, pa.int32()), pa.array(gram), pa.array(block), pa.array(check)],
                ["row_key", "first", "n", "lead", "gram", "block", "check"],
            )

        for batch in batches:
            keys = batch.column("row_key")
            rows, parts, offsets, size = [], [], [], 0
            for i, text in enumerate(batch.column("text")):
                data = (text.as_py() or "").encode()
                for start in range(0, len(data) - LENGTH + 1, PART):
                    part = data[start : start + PART + LENGTH - 1]
                    if size and size + len(part) > PART + LENGTH:
                        yield blocks(keys, rows, parts, offsets)
                        rows, parts, offsets, size = [], [], [], 0
                    rows.append(i)
                    parts.append(part)
                    offsets.append(start)
                    size += len(part)
            if parts:
                yield blocks(keys, rows, parts, offsets)

    return docs.select(row_key().alias("row_key"), "text").mapInArrow(run, _BLOCK)


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length, up to LENGTH, of the common beginning of the suffixes at a and b."""
    same, differ = np.zeros(len(a), np.int64), np.full(len(a), LENGTH + 1)
    for _ in range(LENGTH.bit_length()):
        middle = (same + differ) // 2
        equal = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        same, differ = np.where(equal, middle, same), np.where(equal, differ, np.maximum(middle, same + 1))
    return same


def repeated_suffixes(data: np.ndarray, at: np.ndarray, group: np.ndarray, base: int = 0) -> np.ndarray:
    """Which suffixes `at` share their first LENGTH bytes with another one of the same group.

    A merge sort in which all groups advance together: each suffix finds its
    place in the neighbouring run by binary search.
    """
    hashes = PrefixHashes(data, base)
    padded = np.r_[data, np.uint8(0)]

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = common_extension(hashes, a, b)
        step = padded[a + np.minimum(common, LENGTH - 1)].astype(np.int64) - padded[b + np.minimum(common, LENGTH - 1)]
        return np.where(common >= LENGTH, 0, step)

    by = np.argsort(group, kind="stable")
    suffix, grouped = at[by], group[by]
    head = np.r_[True, grouped[1:] != grouped[:-1]]
    bounds = np.r_[np.flatnonzero(head), len(by)]
    begin, size = np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(np.diff(bounds), np.diff(bounds))
    own = np.arange(len(by)) - begin
    width = 1
    while len(size) and width < size.max():
        i = np.flatnonzero(size > width)
        run = own[i] // width
        right = run % 2 == 1
        low = begin[i] + np.minimum(np.where(right, run - 1, run + 1) * width, size[i])
        start, high = low.copy(), begin[i] + np.minimum(np.where(right, run, run + 2) * width, size[i])
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            order = compare(suffix[middle], suffix[i[open_]])
            before = (order < 0) | (order == 0) & right[open_]
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        place = begin[i] + (run - right) * width + own[i] % width + low - start
        moved, moved_by = suffix.copy(), by.copy()
        moved[place], moved_by[place] = suffix[i], by[i]
        suffix, by = moved, moved_by
        width *= 2
    pair = np.flatnonzero(~head[1:])
    pair = pair[common_extension(hashes, suffix[pair], suffix[pair + 1]) >= LENGTH]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH) if len(data) >= LENGTH else None
    for i in range(0, len(pair), 4096):
        p = pair[i : i + 4096]
        if (strings[suffix[p]] != strings[suffix[p + 1]]).any():  # different strings with one hash
            return repeated_suffixes(data, at, group, base + 1)
    found = np.zeros(len(by), bool)
    found[by[pair]] = found[by[pair + 1]] = True
    return found


def runs(starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring starts of one owner joined: owner, first start and number of starts of each run."""
    head = np.flatnonzero(np.r_[True, (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])]) if len(starts) else np.zeros(0, np.int64)
    return owner[head], starts[head], np.diff(np.r_[head, len(starts)])


def _span_batch(keys: pa.Array, owner: np.ndarray, first: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([keys.take(pa.array(owner, pa.int64())), pa.array(first, pa.int64()), pa.array(n, pa.int32())], ["row_key", "first", "n"])


def _starts(first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All starts of the blocks, and the block of each."""
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[owner], owner


def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated starts in blocks that arrive ordered by anchor; those that are `settled` only serve as partners."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        n, lead, gram, first = (table[c].to_numpy() for c in ("n", "lead", "gram", "first"))
        parts = table["bytes"].to_pylist()
        begin = np.cumsum([0, *map(len, parts)])[:-1]
        at, owner = _starts(begin, n)
        distance = lead[owner] - (at - begin[owner])
        group = pd.factorize(gram)[0][owner] * (LENGTH + 1) + distance
        found = repeated_suffixes(np.frombuffer(b"".join(parts), np.uint8), at, group) & ~table["settled"].to_numpy()[owner]
        own, start, count = runs(at[found], owner[found])
        return _span_batch(table["row_key"].combine_chunks(), own, first[own] + start - begin[own], count)

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        gram = batch.column("gram").to_numpy()
        cuts = np.flatnonzero(gram[1:] != gram[:-1]) + 1
        weight = np.cumsum([len(b.as_buffer()) for b in batch.column("bytes")])
        done = 0
        if waiting and size >= SORTED_BYTES and waiting[-1].column("gram")[-1].as_py() != gram[0]:
            yield solve(pa.Table.from_batches(waiting))
            waiting, size = [], 0
        for cut in cuts.tolist():
            if size + weight[cut - 1] - (weight[done - 1] if done else 0) >= SORTED_BYTES:
                yield solve(pa.Table.from_batches([*waiting, batch.slice(done, cut - done)]))
                waiting, size, done = [], 0, cut
        waiting.append(batch.slice(done))
        size += int(weight[-1] - (weight[done - 1] if done else 0))
    if waiting:
        yield solve(pa.Table.from_batches(waiting))


def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of every string of the blocks, with its start in the text."""
    for batch in batches:
        parts, n = batch.column("bytes").to_pylist(), batch.column("n").to_numpy()
        data = np.frombuffer(b"".join(parts), np.uint8)
        begin = np.cumsum([0, *map(len, parts)])[:-1]
        at, owner = _starts(begin, n)
        a, b = (PrefixHashes(data, k).of(at, at + LENGTH).view(np.int64) for k in (0, 1))
        start = batch.column("first").to_numpy()[owner] + at - begin[owner]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_key").take(pa.array(owner)), pa.array(start), pa.array(a), pa.array(b), batch.column("settled").take(pa.array(owner))], ["row_key", "start", "x", "y", "settled"]
        )


def cut_blocks(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted blocks with their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("blocks")
            inner = lists.flatten()
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            first, n = inner.field("first").to_numpy(), inner.field("n").to_numpy()
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            parts = [texts[o][f : f + k + LENGTH - 1] for o, f, k in zip(owner.tolist(), first.tolist(), n.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key").take(pa.array(owner)), *(inner.field(c) for c in ("first", "n", "lead", "gram", "settled", "many")), pa.array(parts, pa.binary())],
                ["row_key", "first", "n", "lead", "gram", "settled", "many", "bytes"],
            )

    lists = wanted.groupBy("row_key").agg(F.collect_list(F.struct("first", "n", "lead", "gram", "settled", "many")).alias("blocks"))
    texts = docs.select(row_key().alias("row_key"), "text").join(lists, "row_key").dropDuplicates(["row_key"])
    return texts.mapInArrow(run, "row_key struct<a: long, b: int>, first long, n int, lead int, gram long, settled boolean, many boolean, bytes binary")


def repeated_spans(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """row_key, first and n: starts first .. first + n - 1 of strings of LENGTH bytes that start elsewhere too."""
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-spans")
    text_blocks(docs).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    different = blocks.groupBy("gram", "block", "check").agg(
        F.count("*").alias("times"), F.min(F.struct("row_key", "first", "n", "lead")).alias("one")
    )
    whole = blocks.join(different.where("times > 1").select("gram", "block", "check"), ["gram", "block", "check"], "left_semi").select("row_key", "first", "n")
    shared = different.groupBy("gram").agg(F.count("*").alias("others")).where("others > 1")
    wanted = different.join(shared, "gram").select(
        "one.*", "gram", (F.col("times") > 1).alias("settled"), (F.col("others") > max_blocks).alias("many")
    )
    cut_blocks(docs, wanted).write.parquet(f"{folder}/bytes")
    parts = spark.read.parquet(f"{folder}/bytes")
    few = parts.where("not many").repartition("gram").sortWithinPartitions("gram")
    sorted_ = few.mapInArrow(sort_blocks, "row_key struct<a: long, b: int>, first long, n int")
    strings = parts.where("many").mapInArrow(hash_strings, "row_key struct<a: long, b: int>, start long, x long, y long, settled boolean")
    repeated = strings.groupBy("x", "y").agg(F.count("*").alias("times")).where("times > 1")
    counted = strings.where("not settled").join(repeated, ["x", "y"], "left_semi").select("row_key", F.col("start").alias("first"), F.lit(1).alias("n"))
    return whole.unionByName(sorted_).unionByName(counted)


def cut_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes left without the strings that start in the spans (first, n); bytes removed and runs removed."""
    kept, at, removed, n_spans = [], 0, 0, 0
    stop = -1
    for first, n in sorted(spans):
        end = first + n + LENGTH - 1
        if first > stop:
            kept.append(data[at:first])
            n_spans += 1
            removed -= first
        else:
            removed -= stop
        stop = max(stop, end)
        removed += stop
        at = stop
    kept.append(data[at:])
    return b"".join(kept), removed, n_spans


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row with the bytes left of its text, and how many were removed in how many runs.

    A byte goes if a string of LENGTH bytes over it also starts anywhere else,
    in this or another row; repeated rows count as copies of each other. Null
    texts are empty. What is left may not be valid UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = (text.as_py() or "").encode()
                found = [] if not spans.is_valid else list(zip(*(spans.values.field(c).to_pylist() for c in ("first", "n"))))
                out.append((len(data), *cut_spans(data, found)))
            n, kept, removed, n_spans = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, removed, n_spans)), pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    spans = repeated_spans(docs).groupBy("row_key").agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    rows = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long"), "text").join(spans, "row_key", "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, what is left without long passages that occur elsewhere.

    `text_left` is the rest as text; a character that a cut went through becomes a replacement character.
    """
    return remove_repeats(read_documents(spark, data_dir)).withColumn("text_left", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
