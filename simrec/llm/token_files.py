"""Token ids in binary shard files, packed by Simple-8b.

A 64-bit word holds a 4-bit selector and 60 payload bits; the selector says how
many ids of how many bits follow. An id too wide for the narrow packings takes
a word of its own, which holds any id below 2^52. Every `BLOCK` ids start a new
word and the file keeps the offset of each block, so many blocks are packed and
unpacked together, and any range of ids can be read alone.

A shard file is: the words; then the index (word offset of each block, then id,
null mark and token count of each document); then a footer of four numbers and
the magic bytes.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from simrec.llm.rows import read_documents, saved
from simrec.session import work_dir

MAGIC = b"TOKS8B01"
BLOCK = 1024
#: Ids in a word, by selector; each takes 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
#: Ids that are packed or unpacked at once.
CHUNK = 1 << 20
END_OF_TEXT = 2


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks, and the number of words in each block."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK + 60, np.uint64)
    padded[:n] = ids
    if int(padded.max()) >> 52:
        raise ValueError("an id takes more than 52 bits")
    width = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    # Selector at each position: the largest run of ids from there that all fit.
    selector = np.full(blocks * BLOCK, len(COUNTS) - 1, np.uint8)
    widest, have = width[: blocks * BLOCK].copy(), 1
    for s in range(len(COUNTS) - 1, -1, -1):
        for k in range(have, COUNTS[s]):
            np.maximum(widest, width[k : k + blocks * BLOCK], out=widest)
        have = COUNTS[s]
        selector[widest <= BITS[s]] = s
    # All blocks advance together, one word in each step.
    at, first, starts, owner = np.zeros(blocks, np.int64), np.arange(blocks) * BLOCK, [], []
    limit = np.minimum(BLOCK, n - first)
    live = np.arange(blocks)
    while len(live):
        here = first[live] + at[live]
        starts.append(here)
        owner.append(live)
        at[live] += COUNTS[selector[here]]
        live = live[at[live] < limit[live]]
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    start = np.concatenate(starts)
    by = np.argsort(start)
    start, owned = start[by], np.concatenate(owner)[by]
    stop = np.minimum(n, (owned + 1) * BLOCK)
    words = selector[start].astype(np.uint64) << np.uint64(60)
    for s, (count, bits) in enumerate(zip(COUNTS, BITS)):
        w = np.flatnonzero(selector[start] == s)
        for k in range(count):
            p = start[w] + k
            words[w] |= np.where(p < stop[w], padded[p], 0).astype(np.uint64) << np.uint64(k * bits)
    return words, np.bincount(owned, minlength=blocks)


def unpack(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The n ids of the blocks that `pack` wrote."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    before = np.cumsum(count) - count
    first_word = np.cumsum(block_words) - block_words
    block = np.repeat(np.arange(len(block_words)), block_words)
    start = before - before[first_word][block] + block * BLOCK if len(words) else before
    stop = np.minimum(n, (block + 1) * BLOCK)
    ids = np.zeros(n, np.uint64)
    for s, (c, bits) in enumerate(zip(COUNTS, BITS)):
        w = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(bits)) - 1)
        for k in range(c):
            p = start[w] + k
            inside = p < stop[w]
            ids[p[inside]] = (words[w[inside]] >> np.uint64(k * bits)) & mask
    return ids


class TokenWriter:
    """Writes one shard file to an open binary stream; documents arrive in order."""

    def __init__(self, stream):
        self.stream, self.waiting, self.n_waiting = stream, [], 0
        self.block_words, self.docs, self.lengths = [], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= CHUNK:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        words, sizes = pack(ids[:n])
        self.stream.write(words.astype("<u8").tobytes())
        self.block_words.append(sizes)
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self.n_waiting)
        sizes = np.concatenate(self.block_words)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.array([d or 0 for d in self.docs], "<i8")
        nulls = np.array([d is None for d in self.docs], "u1")
        for part in (offsets.astype("<i8"), ids, nulls, np.array(self.lengths, "<i8")):
            self.stream.write(part.tobytes())
        self.stream.write(np.array([sum(self.lengths), len(sizes), len(self.docs), BLOCK], "<i8").tobytes() + MAGIC)


class TokenFile:
    """Reads a shard file: its documents, and any range of its ids."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        tail = stream.read_at(40, size - 40)
        if tail[32:] != MAGIC:
            raise ValueError("not a token file")
        self.n_ids, n_blocks, n_docs, block = np.frombuffer(tail[:32], "<i8").tolist()
        if block != BLOCK:
            raise ValueError(f"blocks of {block} ids; this reader takes {BLOCK}")
        length = 8 * (n_blocks + 1) + 17 * n_docs
        index = stream.read_at(length, size - 40 - length)
        self.offsets = np.frombuffer(index, "<i8", n_blocks + 1)
        ids = np.frombuffer(index, "<i8", n_docs, 8 * (n_blocks + 1))
        nulls = np.frombuffer(index, "u1", n_docs, 8 * (n_blocks + 1 + n_docs))
        self.doc_ids = [None if z else x for x, z in zip(ids.tolist(), nulls.tolist())]
        self.n_tokens = np.frombuffer(index, "<i8", n_docs, 8 * (n_blocks + 1) + 9 * n_docs)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids start to stop, not included, as 32-bit numbers."""
        a, b = start // BLOCK, -(-stop // BLOCK)
        first, last = int(self.offsets[a]), int(self.offsets[b])
        words = np.frombuffer(self.stream.read_at(8 * (last - first), 8 * first), "<u8")
        ids = unpack(words, np.diff(self.offsets[a : b + 1]), min(self.n_ids, b * BLOCK) - a * BLOCK)
        return ids[start - a * BLOCK : stop - a * BLOCK].astype("<u4")

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of each document in order, read about a million at a time."""
        ends = np.cumsum(self.n_tokens)
        i = start = 0
        while i < len(ends):
            j = max(i + 1, int(np.searchsorted(ends, start + CHUNK, "right")))
            ids = self.read(start, int(ends[j - 1]))
            yield from np.split(ids, ends[i : j - 1] - start)
            i, start = j, int(ends[j - 1])


#: White space as the tokenizer's split pattern knows it.
_SPACE = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


#: The tokenizer's own split pattern, used on Latin words; Unicode versions agree on these characters.
_LATIN_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LAST_LATIN = "\u024f"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Known(dict):
    """Works out the value of a missing key, once."""

    def __init__(self, work_out):
        self.work_out = work_out

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.work_out(key)
        return value


class WordCache:
    """Encodes texts with a byte-level BPE tokenizer, each different word once.

    Such a tokenizer never joins across white space except for one leading
    space, so a text's ids are those of its words in a row. New Latin words are
    split into pieces, which are known more often, and new pieces go straight to
    the tokenizer's merge model. The caches start anew when they hold `most` entries.
    A text that holds an added token, such as an end mark, goes to the tokenizer as a whole.
    """

    def __init__(self, tokenizer_json: str, most: int = 1_300_000):
        pre = json.loads(tokenizer_json)
        if (pre["pre_tokenizer"] or {}).get("type") != "ByteLevel" or pre["normalizer"] or pre["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("a byte-level tokenizer without normalizer or prefix space is needed")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t["content"] for t in pre["added_tokens"]]
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.most, self.words, self.pieces = most, Known(self._word), Known(self._piece)

    def _piece(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if max(word) > _LAST_LATIN:
            return self._whole(word)
        return b"".join(map(self.pieces.__getitem__, _LATIN_PIECES.findall(word)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) + len(self.pieces) > self.most:
            self.words.clear()
            self.pieces.clear()
        return [
            np.frombuffer(self._whole(t) if any(a in t for a in self.added) else b"".join(map(self.words.__getitem__, _PIECES.findall(t))), "<u4")
            for t in texts
        ]


@lru_cache(1)
def word_cache(tokenizer_json: str) -> WordCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCache(tokenizer_json)


def portions(texts: list[str], most_chars: int = 2_000_000) -> Iterator[slice]:
    """Slices of neighbouring texts that hold about so many characters, or one longer text."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > most_chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(t)
    if texts:
        yield slice(start, len(texts))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_OF_TEXT) -> DataFrame:
    """Write all documents' ids in ascending doc_id order; one row (shard, path, n_tokens) for each file.

    Null ids come first; rows with equal ids are ordered by their text. A null
    text is empty and holds only the end id. A task writes under a name of its
    own and then renames, so a task that runs twice leaves one whole file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"{root}/tokens-{task.partitionId():06d}.s8b"
        own, writer, stream = f"{name}.{task.taskAttemptId()}", None, None
        cache = word_cache(tokenizer_json)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            for part in portions(texts):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(own)
                    writer = TokenWriter(stream)
                for doc_id, tokens in zip(ids[part], cache.encode(texts[part])):
                    writer.add(doc_id, np.append(tokens, np.uint32(end_id)))
        if writer:
            writer.close()
            stream.close()
            store.move(own, name)
            yield pa.RecordBatch.from_pydict({"shard": [task.partitionId()], "file": [os.path.basename(name)], "n_tokens": [sum(writer.lengths)]})

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    )
    return saved(ordered.mapInArrow(run, "shard long, file string, n_tokens long"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Each document of the files: doc_id, start, n_tokens and the checksum of its ids; one task for a file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(f"{root}/{name}") as stream:
                    tokens = TokenFile(stream)
                    sums = [zlib.crc32(ids.tobytes()) for ids in tokens.documents()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tokens.doc_ids, pa.int64()), pa.array(start + np.cumsum(tokens.n_tokens) - tokens.n_tokens), pa.array(tokens.n_tokens), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # One small row for each file.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    tasks = max(1, files.count())
    return placed.repartition(tasks, "shard").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared work folder, read them back, and say where each document lies.

    `tokenizer` is the path of a byte-level BPE file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = work_dir(spark, "token-files")
    return read_token_files(write_token_files(read_documents(spark, data_dir), folder, tokenizer_json), folder)
