"""Toxic spans tagged by a linear-chain conditional random field.

Only whole documents carry labels, so token labels are derived first: word
forms and word beginnings that explain the toxic documents, and hardly occur in
clean ones, are chosen one after another until every toxic document that can be
explained is. Tokens with a chosen form are labelled toxic, all tokens of clean
documents are labelled clean, and other tokens of toxic documents stay out of
training. The field is fitted on windows around these tokens.

Forward-backward sums give each token's probability of being toxic. A
document's score is that of its most toxic token; runs of tokens at or above
`SPAN_AT` are reported as spans.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm.rows import read_documents

#: Most labelled documents of either class that the model is fitted on, chosen by a hash of the id.
TRAIN_DOCS = 1500
#: A form explains toxic documents if at least so many have it, and so few clean ones for each of them.
MIN_TOXIC, CLEAN_SHARE = 3, 0.02
#: Words on either side of a toxic token that training sees; clean documents are seen whole, in windows of the same length.
WINDOW = 8
SLOTS = 1 << 18
STEPS = 100
PREDICT_AT = 0.7
SPAN_AT = 0.5
_MARKS = ".,;:!?\"'()[]«»¿¡"


def forms(word: str) -> list[str]:
    """The features of a word: its form without punctuation, and its beginnings."""
    w = word.lower().strip(_MARKS)
    return [f"={w}", *(w[:n] for n in range(3, 7) if len(w) >= n)]


def slots(word: str) -> list[int]:
    return [zlib.crc32(f.encode()) % SLOTS for f in forms(word)]


def explaining_forms(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """Forms, chosen greedily, that cover the toxic documents and hardly occur in the clean ones."""
    has, seen = defaultdict(set), defaultdict(int)
    for i, doc in enumerate(toxic):
        for f in {f for w in doc for f in forms(w)}:
            has[f].add(i)
    for doc in clean:
        for f in {f for w in doc for f in forms(w)} & has.keys():
            seen[f] += 1
    fit = {f: docs for f, docs in has.items() if len(docs) >= MIN_TOXIC and seen[f] <= CLEAN_SHARE * len(docs)}
    chosen, left = set(), set(range(len(toxic)))
    while fit:
        best = max(fit, key=lambda f: (len(fit[f]), len(f), f))
        if len(fit[best]) < MIN_TOXIC:
            break
        chosen.add(best)
        left = left - fit[best]
        fit = {f: d for f, docs in fit.items() if len(d := docs & left) >= MIN_TOXIC}
    return chosen


@dataclass
class TokenField:
    """Weights of the field: for word features, for a toxic token as such, and for pairs of neighbouring labels."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, np.float32))
    bias: float = -20.0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def evidence(self, word: str) -> float:
        """Score of the label toxic over the label clean, for one word."""
        return self.bias + float(self.weights[slots(word)].sum())


def chain_marginals(evidence: np.ndarray, lengths: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sequences laid end to end: each token's probability of being toxic, and the expected pairs of labels.

    All sequences advance together, the longest first, so short ones drop out.
    """
    n = len(evidence)
    order = np.argsort(-lengths, kind="stable")
    starts, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(size[0]) if len(size) else 0
    alive = np.searchsorted(-size, -np.arange(1, steps + 1), "right")
    # Log of the ratio toxic : clean is enough for two labels; `up` and `down` carry it along the chain.
    up, down = np.zeros(n), np.zeros(n)

    def carry(ratio, to_toxic, to_clean, toxic_toxic, toxic_clean):
        return np.logaddexp(to_toxic, ratio + toxic_toxic) - np.logaddexp(to_clean, ratio + toxic_clean)

    for t in range(steps):
        i = starts[: alive[t]] + t
        up[i] = evidence[i] + (carry(up[i - 1], pairs[0, 1], pairs[0, 0], pairs[1, 1], pairs[1, 0]) if t else 0.0)
    for t in range(steps - 2, -1, -1):
        i = starts[: alive[t + 1]] + t
        down[i] = carry(down[i + 1] + evidence[i + 1], pairs[1, 0], pairs[0, 0], pairs[1, 1], pairs[0, 1])
    marginal = 1 / (1 + np.exp(-np.clip(up + down, -500, 500)))
    last = np.cumsum(lengths) - 1
    inner = np.ones(n, bool)
    inner[last[lengths > 0]] = False
    i = np.flatnonzero(inner)
    joint = np.zeros((2, 2, len(i)))
    for a in (0, 1):
        for b in (0, 1):
            joint[a, b] = a * up[i] + pairs[a, b] + b * (evidence[i + 1] + down[i + 1])
    joint = np.exp(joint - joint.max(axis=(0, 1)))
    return marginal, (joint / joint.sum(axis=(0, 1))).sum(axis=2)


def fit_field(texts: list[str], toxic: list[int]) -> TokenField:
    """Fit on labelled documents; without toxic documents that can be explained, every token stays clean."""
    docs = [t.split() for t in texts]
    words = [set(d) for d in docs]
    chosen = explaining_forms([w for w, y in zip(words, toxic) if y], [w for w, y in zip(words, toxic) if not y])
    model = TokenField()
    if not chosen:
        return model
    marked = {w for ws, y in zip(words, toxic) if y for w in ws if chosen.intersection(forms(w))}
    clean = {w for ws, y in zip(words, toxic) if not y for w in ws}
    tokens, labels, lengths = [], [], []
    for doc, y in zip(docs, toxic):
        if y:
            at = [i for i, w in enumerate(doc) if w in marked]
        else:
            at = range(WINDOW, len(doc) + WINDOW, 2 * WINDOW + 1)
        parts = [[w for w in doc[max(0, i - WINDOW) : i + WINDOW + 1] if w in marked or w in clean] for i in at]
        for part in parts:
            tokens += part
            labels += [int(bool(y) and w in marked) for w in part]
            lengths.append(len(part))
    # Features are summed once for each different word, then handed to its tokens.
    number = {w: i for i, w in enumerate(dict.fromkeys(tokens))}
    word = np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens))
    features = [slots(w) for w in number]
    ids = np.array([s for f in features for s in f], np.int64)
    owner = np.repeat(np.arange(len(number)), [len(f) for f in features])
    label, lengths = np.array(labels), np.array(lengths)
    after = np.ones(len(label), bool)
    after[np.cumsum(lengths) - 1] = False
    i = np.flatnonzero(after)
    seen_pairs = np.bincount(2 * label[i] + label[i + 1], minlength=4).reshape(2, 2)
    bias, model.bias = 0.0, 0.0
    squares, bias_squares, pair_squares = np.full(SLOTS, 1e-6), 1e-6, np.full((2, 2), 1e-6)
    weights = np.zeros(SLOTS)
    for _ in range(STEPS):
        evidence = bias + np.bincount(owner, weights[ids], len(number))[word]
        marginal, joint = chain_marginals(evidence, lengths, model.pairs)
        error = label - marginal
        slope = np.bincount(ids, np.bincount(word, error, len(number))[owner], SLOTS) - 0.01 * weights
        squares += slope**2
        weights += 0.5 * slope / np.sqrt(squares)
        bias_squares += error.sum() ** 2
        bias += 0.5 * error.sum() / np.sqrt(bias_squares)
        slope = seen_pairs - joint - 0.1 * model.pairs
        pair_squares += slope**2
        model.pairs = model.pairs + 0.1 * slope / np.sqrt(pair_squares)
    model.weights, model.bias = weights.astype(np.float32), float(bias)
    return model


def toxic_spans(text: str, marginals: np.ndarray) -> list[dict]:
    """Runs of toxic tokens as character offsets, with the highest probability in each."""
    spans: list[dict] = []
    before = -2
    hot = np.flatnonzero(marginals >= SPAN_AT)
    if not len(hot):
        return spans
    places = [m.span() for m in re.finditer(r"\S+", text)]
    for i in hot.tolist():
        start, stop = places[i]
        if i == before + 1:
            spans[-1] |= {"stop": stop, "score": max(spans[-1]["score"], float(marginals[i]))}
        else:
            spans.append({"start": start, "stop": stop, "score": float(marginals[i])})
        before = i
    return spans


def score_texts(docs: DataFrame, model: TokenField) -> DataFrame:
    """doc_id, score and toxic spans of every row; a text without words scores 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            if len(known) > 800_000:
                known = {}
            texts = [t or "" for t in batch.column("text").to_pylist()]
            evidence, lengths = [], []
            for t in texts:
                words = t.split()
                for w in words:
                    if w not in known:
                        known[w] = model.evidence(w)
                evidence.append(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))
                lengths.append(len(words))
            marginal, _ = chain_marginals(np.concatenate([*evidence, np.zeros(0)]), np.array(lengths, np.int64), model.pairs)
            parts = np.split(marginal, np.cumsum(lengths)[:-1]) if lengths else []
            scores = [float(p.max()) if len(p) else 0.0 for p in parts]
            spans = pa.array([toxic_spans(t, p) for t, p in zip(texts, parts)], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), spans], ["doc_id", "score", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(run, "doc_id long, score double, spans array<struct<start: int, stop: int, score: double>>")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id, that training never sees; a null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCS) -> TokenField:
    """Fit on at most `most` labelled documents of each class that are not held out."""
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label"))
    chosen = None
    for label in (0, 1):
        part = usable.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    found = sorted((r.id, r.text, r.label) for r in rows.select("id", "text", "label").collect())
    return fit_field([t for _, t, _ in found], [y for *_, y in found])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on the labels that are not held out."""
    docs = read_documents(spark, data_dir)
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"), "spans"
    )
