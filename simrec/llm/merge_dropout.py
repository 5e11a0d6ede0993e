"""SentencePiece merge-type encoding with seeded dropout, and decoding.

Encoding starts from characters and always applies the best-scored merge of two
neighbours (the leftmost of equals). With dropout, each merge that is due in a
word is skipped by a draw of its own, a hash of the seed, the document, the
word's place in it and the merge's turn. So a word is split anew wherever it
stands, and a text gets other pieces under another seed, yet the same pieces in
every run. Joining the pieces always gives the text back: characters outside the
vocabulary, the space mark itself among them, are written as their bytes.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from simrec.llm.rows import read_documents
from simrec.llm.token_files import portions

DROPOUT = 0.1
SPACE = "▁"
#: Longer words, which are rare, are merged one by one.
SHORT = 48
_WORDS = re.compile(r" +[^ ]*")
_NEVER = 1 << 60
_GONE = -(1 << 40)
_MASK = (1 << 64) - 1
_STRIDE = 0x9E3779B97F4A7C15


def mix(x):
    """Spread the bits of 64-bit numbers: numpy arrays, or Python's own."""
    if isinstance(x, int):
        x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & _MASK
        x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & _MASK
        return x ^ (x >> 31)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class MergeEncoder:
    """Encodes texts; each way to split a word is worked out once while the cache lasts.

    The ways to split a short word form a tree. Its root is the word without
    skipped merges, and a branch skips one more of the merges that its parent
    makes after the parent's own last skip. Every word of a text starts at the
    root and draws how many merges pass before the next skip, until no merge is
    left to skip. The draws are independent, so the tree limits no outcome.
    """

    def __init__(self, model: bytes, dropout: float, seed: int, most: int = 400_000):
        sp = SentencePieceProcessor(model_proto=model)
        n = sp.vocab_size()
        pieces = [sp.id_to_piece(i) for i in range(n)]
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(sp.is_byte, self.byte_ids)):
            raise ValueError("the model has no byte pieces, so decoding would lose characters")
        symbols = {p: i for i, p in enumerate(pieces) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        if any(SPACE in p.lstrip(SPACE) for p in symbols):
            raise ValueError("the model has pieces that span words")
        self.bytes_of = [p.replace(SPACE, " ").encode() for p in pieces]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        inner = {c for p in symbols for c in p} - symbols.keys()
        parts = symbols | {c: n + i for i, c in enumerate(sorted(inner))}
        # Characters by code point; those in no piece are negative.
        self.char_ids = -1 - np.arange(0x110000, dtype=np.int64)
        for c, i in parts.items():
            if len(c) == 1 and c != SPACE:
                self.char_ids[ord(c)] = i
        self.char_ids[ord(" ")] = parts[SPACE]
        self.n_pieces = n
        scores = sorted({sp.get_score(i) for i in symbols.values()}, reverse=True)
        place = {s: i for i, s in enumerate(scores)}
        merges = {(parts[p[:k]] << 24) | parts[p[k:]]: i for p, i in symbols.items() for k in range(1, len(p)) if p[:k] in parts and p[k:] in parts}
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64)
        self.merges = merges
        self.place = np.zeros(n, np.int64)
        for i in symbols.values():
            self.place[i] = place[sp.get_score(i)]
        self.limit, self.seed = int(dropout * 2**64), mix(seed & _MASK)
        # Chances that SHORT, ..., 2, 1 merges in a row are not skipped.
        self.pass_chances = np.cumprod(np.full(SHORT, 1.0 - dropout))[::-1].copy()
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.roots: dict[str, int] = {}
        self.branches: dict[int, int] = {}
        # For each node: the word, the skipped turns as bits, the merges after the last skip, and the piece ids.
        self.words: list[str] = []
        self.skips: list[int] = []
        self.left = bytearray()
        self.ids: list[bytes] = []

    def _candidates(self, left, right):
        """Merged piece and its place in the order, `_NEVER` if there is no such merge."""
        key = (left << 24) | right
        slot = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        good = (self.pairs[slot] == key) & (left >= 0) & (right >= 0)
        piece = self.merged[slot]
        return piece, np.where(good, self.place[piece], _NEVER)

    def merge_together(self, words: list[str], skips: list[int]) -> tuple[list[bytes], np.ndarray]:
        """Piece ids of many short words, and how many merges were due in each.

        In each turn, every word makes its best merge, or skips it for good if
        that turn's bit is set in `skips`.
        """
        lengths = np.array([len(w) for w in words])
        n, width = len(words), int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        symbol = np.full((n, width + 1), _GONE, np.int64)
        symbol[:, :-1][inside] = self.char_ids[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        merged, order = np.zeros((n, width + 1), np.int64), np.full((n, width + 1), _NEVER, np.int64)
        r, c = np.nonzero(inside[:, 1:])
        merged[r, c], order[r, c] = self._candidates(symbol[r, c], symbol[r, c + 1])
        size = -(-max(s.bit_length() for s in skips) // 8)
        skipped = np.unpackbits(np.frombuffer(b"".join([s.to_bytes(size, "little") for s in skips]), np.uint8).reshape(n, size), axis=1, bitorder="little").astype(bool)
        live, turns = np.arange(n), np.zeros(n, np.int64)
        for turn in count():
            c = order[live].argmin(axis=1)
            open_ = order[live, c] < _NEVER
            live, c = live[open_], c[open_]
            if not len(live):
                break
            turns[live] += 1
            rows = live
            if turn < skipped.shape[1]:
                skip = skipped[live, turn]
                order[live[skip], c[skip]] = _NEVER
                rows, c = live[~skip], c[~skip]
            gone = after[rows, c]
            symbol[rows, c] = merged[rows, c]
            symbol[rows, gone], order[rows, gone] = _GONE, _NEVER
            follow = np.minimum(after[rows, gone], width)
            after[rows, c] = follow
            before[rows, follow] = c
            merged[rows, c], order[rows, c] = self._candidates(symbol[rows, c], symbol[rows, follow])
            lead = before[rows, c]
            has = lead >= 0
            r, p, q = rows[has], lead[has], c[has]
            merged[r, p], order[r, p] = self._candidates(symbol[r, p], symbol[r, q])
        left = symbol != _GONE
        flat, ends = symbol[left], np.cumsum(left.sum(axis=1))
        plain = np.logical_and.reduceat((flat >= 0) & (flat < self.n_pieces), np.r_[0, ends[:-1]])
        data = flat.astype("<i4").tobytes()
        starts = np.r_[0, ends[:-1]]
        ids = [data[4 * a : 4 * b] if ok else self._spelled(flat[a:b].tolist()) for a, b, ok in zip(starts.tolist(), ends.tolist(), plain.tolist())]
        return ids, turns

    def merge_alone(self, word: str, skips: Iterable[bool]) -> bytes:
        """Merge one word with an agenda of candidates; `skips` says for each merge that is due whether it is skipped."""
        symbol = self.char_ids[np.frombuffer(word.encode("utf-32-le"), "<u4")].tolist()
        n = len(symbol)
        after, before, agenda, skips = list(range(1, n + 1)), list(range(-1, n - 1)), [], iter(skips)

        def push(i: int, j: int) -> None:
            key = (symbol[i] << 24) | symbol[j]
            if symbol[i] >= 0 and symbol[j] >= 0 and key in self.merges:
                piece = self.merges[key]
                heapq.heappush(agenda, (int(self.place[piece]), i, j, key, piece))

        for i in range(n - 1):
            push(i, i + 1)
        while agenda:
            _, i, j, key, piece = heapq.heappop(agenda)
            if symbol[i] is None or after[i] != j or symbol[j] is None or (symbol[i] << 24) | symbol[j] != key:
                continue
            if next(skips):
                continue
            symbol[i], symbol[j], after[i] = piece, None, after[j]
            if after[i] < n:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return self._spelled([s for s in symbol if s is not None])

    def _spelled(self, symbols: list[int]) -> bytes:
        """Piece ids, with the bytes of every character that is no piece."""
        ids: list[int] = []
        for s in symbols:
            if 0 <= s < self.n_pieces:
                ids.append(s)
            else:
                char = chr(-1 - s) if s < 0 else chr(int(np.flatnonzero(self.char_ids == s)[0]))
                ids += [self.byte_ids[b] for b in char.encode()]
        return np.array(ids, "<i4").tobytes()

    def _add(self, words: list[str], skips: list[int]) -> list[int]:
        """New nodes for short words with the given skipped turns."""
        nodes = [0] * len(words)
        by_length = sorted(range(len(words)), key=[len(w) for w in words].__getitem__)
        for i in range(0, len(words), 8192):
            part = by_length[i : i + 8192]
            some, bits = [words[j] for j in part], [skips[j] for j in part]
            ids, turns = self.merge_together(some, bits)
            for k, j in enumerate(part, len(self.ids)):
                nodes[j] = k
            self.words += some
            self.skips += bits
            self.left += bytes([t - s.bit_length() for t, s in zip(turns.tolist(), bits)])
            self.ids += ids
        return nodes

    def _branch(self, keys: list[int]) -> list[int]:
        """The nodes that skip one more merge; a key is parent * SHORT + merges that pass before the skip."""
        new = [k for k in keys if k not in self.branches]
        if new:
            parents = [k // SHORT for k in new]
            skips = [self.skips[p] | 1 << self.skips[p].bit_length() + k % SHORT for p, k in zip(parents, new)]
            self.branches.update(zip(new, self._add([self.words[p] for p in parents], skips)))
        return [self.branches[k] for k in keys]

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of each text; `keys` tell apart texts that should draw different merges."""
        if len(self.ids) > self.most:
            self._forget()
        split = [_WORDS.findall(" " + t) if t else [] for t in texts]
        words, sizes = list(chain.from_iterable(split)), np.array([len(ws) for ws in split], np.int64)
        ends = np.cumsum(sizes)
        places = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
        drawn = mix(np.repeat(np.array([mix(self.seed ^ (k & _MASK)) for k in keys], np.uint64), sizes) + places.astype(np.uint64))
        new = [w for w in set(words) if len(w) <= SHORT and w not in self.roots]
        if new:
            self.roots.update(zip(new, self._add(new, [0] * len(new))))
        node = np.fromiter(map(self.roots.get, words, repeat(-1)), np.int64, len(words))
        long_words = {i: self.merge_alone(words[i], self._draws(int(drawn[i]))) for i in np.flatnonzero(node < 0).tolist()}
        live = np.flatnonzero(node >= 0)
        while len(live):
            drawn[live] += np.uint64(_STRIDE)
            chance = (mix(drawn[live]) >> np.uint64(11)).astype(np.float64) * 2.0**-53
            passed = SHORT - np.searchsorted(self.pass_chances, chance, "right")
            skips = passed < np.frombuffer(bytes(self.left), np.uint8)[node[live]]
            live, passed = live[skips], passed[skips]
            branch, which = np.unique(node[live] * SHORT + passed, return_inverse=True)
            node[live] = np.array(self._branch(branch.tolist()), np.int64)[which]
        ids = list(map(self.ids.__getitem__, node.tolist())) if self.ids else [b""] * len(words)
        for i, x in long_words.items():
            ids[i] = x
        return [np.frombuffer(b"".join(ids[e - n : e]), "<i4") for e, n in zip(ends.tolist(), sizes.tolist())]

    def _draws(self, key: int) -> Iterator[bool]:
        """Whether each merge in turn is skipped."""
        for turn in count(1):
            yield mix((key + turn * _STRIDE) & _MASK) < self.limit

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]


@lru_cache(1)
def encoder(model: bytes, dropout: float, seed: int) -> MergeEncoder:
    return MergeEncoder(model, dropout, seed)


def encode_pieces(docs: DataFrame, model: bytes, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """doc_id, n_pieces, the piece ids and whether they decode to the very text, for every row.

    Null and empty texts have no pieces and decode to an empty text. Repeated
    rows get the same pieces; equal texts under different ids usually do not.
    A text without an id draws by its checksum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(model, dropout, seed)
        for batch in batches:
            texts, keys = [t or "" for t in batch.column("text").to_pylist()], batch.column("doc_id")
            for part in portions(texts):
                known = zip(keys[part.start : part.stop].to_pylist(), texts[part])
                ids = enc.encode(texts[part], [zlib.crc32(t.encode()) if k is None else k for k, t in known])
                ends = np.cumsum([0, *map(len, ids)])
                same = [enc.decode(x.tolist()) == t for x, t in zip(ids, texts[part])]
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [keys[part.start : part.stop], pa.array(np.diff(ends)), pieces, pa.array(same)], ["doc_id", "n_pieces", "pieces", "lossless"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    return rows.mapInArrow(run, "doc_id long, n_pieces long, pieces array<int>, lossless boolean")


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def sampled_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as piece ids with merge dropout."""
    return encode_pieces(read_documents(spark, data_dir), read_model(model))
