"""Token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton over the vocabulary reports every piece that ends at
each character. A Viterbi pass keeps, for each position, the best score and the
number of pieces on that path, so nothing has to be traced back.

Rules of the tokenizer that are kept exactly: a word starts with all spaces
before it, so pieces of several spaces match; of equally good paths the one whose
last piece starts first wins; a character that is no piece costs the lowest score
minus 10. It counts as its UTF-8 bytes if the model has byte pieces, else a run
of such characters counts as one piece. Texts are first normalised by the model.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from simrec.llm.rows import read_documents

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|^[^{SPACE}]+")


def unigram_vocabulary(model: bytes) -> dict[str, float]:
    """Pieces and log probabilities of a SentencePiece model.

    The scores of a merge-type model are only ranks; its pieces get the log
    probabilities of Zipf's law over these ranks.
    """
    sp = SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(sp.vocab_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
    pieces = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
    if min(pieces.values()) > -1000:
        return pieces
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    order = sorted(pieces, key=lambda p: (-pieces[p], p))
    return {p: -math.log(i + 1) - total for i, p in enumerate(order)}


class TokenCounter:
    """Counts pieces word by word; each different word is worked out once while the cache lasts."""

    def __init__(self, vocabulary: dict[str, float], normalize: Callable[[str], str] | None = None, byte_pieces: bool = True, most: int = 600_000):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self.normalize = normalize or (lambda text: SPACE + text.replace(" ", SPACE))
        self.byte_pieces, self.most, self.known = byte_pieces, most, {}

    def best_path(self, word: str) -> tuple[int, float]:
        """Number of pieces and score of the best path over `word`."""
        score, count, strange = [0.0], [0], False
        ends: list[list] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        for i, matches in enumerate(ends):
            best, pieces, single = -math.inf, 0, False
            for length, s in matches:  # the longest, which starts first, comes first
                single |= length == 1
                if (total := s + score[i + 1 - length]) > best:
                    best, pieces = total, count[i + 1 - length] + 1
            if not single and (total := self.unknown + score[i]) > best:
                size = len(word[i].encode()) if self.byte_pieces else int(not strange)
                best, pieces, strange = total, count[i] + size, True
            else:
                strange = False
            score.append(best)
            count.append(pieces)
        return count[-1], score[-1]

    def count(self, text: str) -> tuple[int, float]:
        if not text:
            return 0, 0.0
        if len(self.known) > self.most:
            self.known = {}
        words = _WORDS.findall(self.normalize(text))
        if not words:
            return 0, 0.0
        for w in words:
            if w not in self.known:
                self.known[w] = self.best_path(w)
        counts, scores = zip(*map(self.known.__getitem__, words))
        return sum(counts), math.fsum(scores)


@lru_cache(1)
def counter(model: bytes) -> TokenCounter:
    sp = SentencePieceProcessor(model_proto=model)
    return TokenCounter(unigram_vocabulary(model), sp.normalize, any(map(sp.is_byte, range(sp.vocab_size()))))


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens and score for every row; null and empty texts have no tokens and score 0. Repeated rows count alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model).count
        for batch in batches:
            found = [count(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.float64())], ["doc_id", "n_tokens", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(run, "doc_id long, n_tokens long, score double")


def token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Token count of every document. `model` is a SentencePiece file; by default piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return count_tokens(read_documents(spark, data_dir), f.read())
