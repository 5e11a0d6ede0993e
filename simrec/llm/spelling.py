"""Groups spelling variants of words that differ by one inserted, deleted or replaced letter.

Words of one length form a k-d tree over their letter counts. One edit changes
at most one count up and one down, so the tree's boxes rule out nearly all
words before letter order is compared. Shallow trees, cut from a sample, deal
the words out to cells; each cell is searched by its own full tree in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.llm.rows import saved

MIN_LETTERS, MIN_COUNT = 6, 5
#: A word's usual form is at least this many times as frequent.
RATIO = 5
#: Distinct words that one task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Aim for the words of a cell, and for the words, picked by hash, whose letter counts decide where cells are cut. Neither changes the result.
CELL_WORDS, SAMPLE_WORDS = 50_000, 50_000
LEAF = 64

_WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters of a word: a to z, then the Latin-1 letters.
LETTERS = 26 + 64


def lower_ascii(text: str) -> str:
    """The text with A to Z in lower case; bytes know no other capitals."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame) -> DataFrame:
    """word, n: how often every run of Latin letters occurs in the column `text`, with A to Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                seen.update(_WORD.findall(lower_ascii(text.as_py() or "")))
                if len(seen) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def codes(words: list[str], length: int) -> np.ndarray:
    """The letters of words of one length, as numbers from 0 to 89."""
    points = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length)
    return np.where(points < 128, points - 97, points - 166).astype(np.uint8)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    cells = np.arange(len(letters))[:, None] * LETTERS + letters
    return np.bincount(cells.ravel(), minlength=len(letters) * LETTERS).reshape(-1, LETTERS).astype(np.int16)


def cut(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and count (x <= count goes left) that halve the words best; None if all counts are equal."""
    spread = counts.var(axis=0)
    letter = int(spread.argmax())
    if not spread[letter]:
        return None
    values, sizes = np.unique(counts[:, letter], return_counts=True)
    below = np.cumsum(sizes)[:-1]
    return letter, int(values[np.abs(2 * below - len(counts)).argmin()])


def build(counts: np.ndarray, rows: np.ndarray, leaf: int):
    """A k-d tree as nested (letter, count, left, right), with arrays of row numbers as leaves."""
    split = cut(counts[rows]) if len(rows) > leaf else None
    if split is None:
        return rows
    left = counts[rows, split[0]] <= split[1]
    return *split, build(counts, rows[left], leaf), build(counts, rows[~left], leaf)


def reach(tree, counts: np.ndarray, up: int, down: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(leaf, rows of `counts`) for each leaf whose box has room for words within `up` letters more and `down` fewer.

    `raised` and `lowered` hold the letter that a row must have more or less of
    to lie in the box, or -1; a second such letter rules the box out.
    """
    none = np.full(len(counts), -1, np.int16)
    stack = [(tree, np.arange(len(counts)), none, none)]
    while stack:
        node, rows, raised, lowered = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, np.ndarray):
            yield node, rows
            continue
        letter, most, left, right = node
        have = counts[rows, letter]
        less = have - most
        stay = less <= 0
        fits = stay | ((less == 1) & (down > 0) & ((lowered == -1) | (lowered == letter)))
        stack.append((left, rows[fits], raised[fits], np.where(stay, lowered, letter)[fits]))
        fits = ~stay | ((less == 0) & (up > 0) & ((raised == -1) | (raised == letter)))
        stack.append((right, rows[fits], np.where(stay, letter, raised)[fits], lowered[fits]))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the letter rows of `a` and `b`, whose lengths differ by at most one, are exactly one edit apart."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    front = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= a.shape[1]


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i, j) of all words and others that are one edit apart; each list holds words of one length."""
    n, m = len(words[0]), len(others[0])
    a, b = codes(words, n), codes(others, m)
    ca, cb = letter_counts(a), letter_counts(b)
    # Bit k tells whether the count of letters k and k + 64 is odd; one edit flips at most two bits.
    odd = [np.bitwise_xor.reduce(np.uint64(1) << (x.astype(np.uint64) & np.uint64(63)), axis=1) for x in (a, b)]
    found = []
    for leaf, rows in reach(build(cb, np.arange(len(others)), LEAF), ca, int(m >= n), int(m <= n)):
        i, j = np.nonzero(np.bitwise_count(odd[0][rows][:, None] ^ odd[1][leaf]) <= 2)
        i, j = rows[i], leaf[j]
        same = one_edit(a[i], b[j])
        found.append((i[same], j[same]))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, int) for k in (0, 1))


def cells(sample: list[str], sizes: dict[int, int]) -> dict[int, tuple]:
    """For every word length, a shallow tree whose leaves are numbered cells, and the first cell's number."""
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees, first = {}, 0

    def number(node):
        nonlocal first
        if isinstance(node, tuple):
            return node[0], node[1], number(node[2]), number(node[3])
        first += 1
        return np.array([first - 1])

    for length, size in sorted(sizes.items()):
        words = by_length.get(length, [])
        leaf = max(8, len(words) * CELL_WORDS // size)
        trees[length] = number(build(letter_counts(codes(words, length)), np.arange(len(words)), leaf))
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """For every word, n_near and `best`, its most frequent near word as (-n, word).

    `words` holds distinct words of Latin letters and their counts n. A word is
    looked up in each cell that may hold near words, and all cells are summed.
    """
    words = words.withColumn("length", F.length("word"))
    sizes = {r.length: r.n for r in words.groupBy("length").agg(F.count("*").alias("n")).collect()}
    part = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    sample = [r.word for r in words.where(F.abs(F.hash("word") / 2.0**31) <= part).select("word").collect()]
    trees = cells(sample, sizes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for n in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == n))
                counts = letter_counts(codes(part.column("word").to_pylist(), n))
                for m in (n, n - 1, n + 1):
                    if m not in trees:
                        continue
                    moves = [(True, 0, 0)] * (m == n) + [(False, int(m >= n), int(m <= n))]
                    for own, up, down in moves:
                        for cell, rows in reach(trees[m], counts, up, down):
                            out = part.take(pa.array(rows))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(rows), cell[0], np.int32)), pa.array(np.full(len(rows), own)), out.column("word"), out.column("n")],
                                ["cell", "own", "word", "n"])

    def compare(table: pa.Table) -> pa.Table:
        own = table.filter(table["own"])
        others, n_others = own["word"].to_pylist(), own["n"].to_numpy()
        asked = table.filter(pa.compute.invert(table["own"]))
        out = []
        lengths = pa.compute.utf8_length(asked["word"]).to_numpy()
        for length in np.unique(lengths).tolist() if others else []:
            words = asked["word"].filter(pa.array(lengths == length)).to_pylist()
            i, j = near_pairs(words, others)
            order = np.lexsort((np.array(others)[j], -n_others[j], i))
            i, j = i[order], j[order]
            rows, start, size = np.unique(i, return_index=True, return_counts=True)
            out.append(pa.table({"word": [words[r] for r in rows], "n_near": size, "near_n": n_others[j[start]], "near": [others[k] for k in j[start]]}, schema))
        return pa.concat_tables(out) if out else schema.empty_table()

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])
    dealt = words.select("word", "n", "length").mapInArrow(deal, "cell int, own boolean, word string, n long")
    found = dealt.groupBy("cell").applyInArrow(compare, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """word, root: where the links (word, form) lead in the end. Each step doubles the links followed.

    A form is at least RATIO times as frequent as its word, so links have no circle.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        found = saved(found)
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of the column `text` with their usual form.

    Words have at least MIN_LETTERS letters and occur at least MIN_COUNT times.
    `form` is the most frequent word one edit away (ties: the smallest), if it
    is at least RATIO times as frequent, else null; `root` is where forms lead
    in the end, the word itself if it has none. `n`, `form_n` and `n_near`
    count the word, its form and its near words. Null and empty texts have no
    words, repeated rows count each time, and other columns are ignored.
    """
    words = saved(word_counts(docs).where((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LETTERS)))
    usual = -F.col("best.n") >= RATIO * F.col("n")
    found = saved(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")))
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
