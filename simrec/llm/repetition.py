"""Quality rules on repetition inside a document, from a suffix array over its words.

The suffix array of a text brings equal passages together; the longest common
prefix of neighbours in it gives, for every word, the longest passage that
starts there and occurs again (the depth of the deepest common-prefix interval
that holds the suffix). The union of these maximal repeats is the repeated part
of the text. A document is kept if that part and the longest single repeat stay
within their limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm.rows import read_documents

MIN_WORDS = 10
#: A repeat has at least this many words.
REPEAT_WORDS = 5
MAX_REPEAT_WORD_PERCENT = 20
#: Most of a text's word characters that may lie in repeats, in percent.
MAX_COVERED_PERCENT = 25
#: Longest passage, in words, that may occur twice.
MAX_LONGEST_REPEAT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
#: Words whose suffixes are sorted together; a longer text is sorted alone, whole.
SORTED_WORDS = 500_000

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long, base_failed boolean, kept boolean"
)


def longest_repeats(codes: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of codes that starts there and at some other position.

    Suffixes are ordered by prefix doubling; positions that are already alone
    in their group take no further part. The ranks of all rounds give common
    prefixes by binary lifting.
    """
    n = len(codes)
    if n < 2:
        return np.zeros(n, np.int64)
    slots = np.arange(n)
    order = np.argsort(codes, kind="stable")
    head = np.r_[True, codes[order][1:] != codes[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, slots, 0))
    levels = [rank]
    shared = np.r_[False, ~head[1:]]
    active = np.flatnonzero(~(head & np.r_[head[1:], True]))
    step = 1
    while len(active):
        suffix = order[active]
        after = suffix + step
        key = rank[suffix] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        suffix, key = suffix[by], key[by]
        order[active] = suffix
        head = np.r_[True, key[1:] != key[:-1]]
        rank = rank.copy()
        rank[suffix] = active[np.maximum.accumulate(np.where(head, np.arange(len(active)), 0))]
        levels.append(rank)
        active = active[~(head & np.r_[head[1:], True])]
        step *= 2
    slot = np.flatnonzero(shared)
    a, b = order[slot - 1], order[slot]
    common = np.zeros(len(slot), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        i, j = a + common, b + common
        inside = np.maximum(i, j) < n
        equal = inside & (levels[k][np.where(inside, i, 0)] == levels[k][np.where(inside, j, 0)])
        common += equal * (1 << k)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in one of the spans [i, i + lengths[i])."""
    at = np.arange(len(lengths))
    return np.maximum.accumulate(np.where(lengths > 0, at + lengths, 0)) > at


def text_statistics(texts: list[str | None]) -> pd.DataFrame:
    """The columns of COLUMNS for each text; a null text counts as one without words."""
    texts = [t or "" for t in texts]
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    n_words = np.array([len(w) for w in words], np.int64)
    flat = np.empty(n_words.sum(), object)
    flat[:] = [w for ws in words for w in ws]
    code, _ = pd.factorize(flat)
    doc = np.repeat(np.arange(len(texts)), n_words)
    # Codes of different texts differ, so no repeat crosses from one text to another.
    repeats = longest_repeats(doc * (len(flat) + 1) + code)
    repeats[repeats < REPEAT_WORDS] = 0
    inside = covered(repeats)
    chars = np.fromiter((len(w) if w.isascii() else len(w.decode("utf-8", "surrogatepass")) for w in flat), np.int64, len(flat))

    def total(values):
        return np.bincount(doc, values, len(texts)).astype(np.int64)

    out = pd.DataFrame({"n_words": n_words, "word_chars": total(chars)})
    out["n_symbols"] = [sum(map(t.count, SYMBOLS)) for t in texts]
    out["n_dup_lines"] = [_repeated_lines(t) for t in texts]
    out["n_repeat_words"] = total(inside)
    out["repeat_chars"] = total(chars * inside)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, doc, repeats)
    out["longest_repeat"] = longest
    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out.n_repeat_words > MAX_REPEAT_WORD_PERCENT * n_words)
    out["kept"] = ~out.base_failed & (100 * out.repeat_chars <= MAX_COVERED_PERCENT * out.word_chars) & (longest <= MAX_LONGEST_REPEAT)
    return out


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def _measured(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pd.DataFrame]]:
    """Parts of a batch, each with the statistics of its texts."""
    texts = batch.column(batch.schema.get_field_index("text"))
    sizes = np.cumsum([len(t.as_py() or "") // 6 for t in texts])
    cuts = [0, *(np.flatnonzero(np.diff(sizes // SORTED_WORDS)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start), text_statistics(texts.slice(start, stop - start).to_pylist())


def mark_repetitive(docs: DataFrame) -> DataFrame:
    """doc_id and the columns of COLUMNS for every row.

    Null, empty and blank texts have no words and fail the base rules; all
    repeated rows are marked alike. Texts are read whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _measured(batch):
                stats = pa.RecordBatch.from_pandas(found, preserve_index=False)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *stats.columns], ["doc_id", *stats.schema.names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, f"doc_id long, {COLUMNS}")


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows that pass the rules, with all their columns; nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in _measured(batch):
                yield rows.filter(pa.array(found["kept"]))

    return docs.mapInArrow(run, docs.schema)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its repetition statistics and whether it is kept."""
    return mark_repetitive(read_documents(spark, data_dir))
