"""Language of texts, by compressing them with a dictionary of each language.

Zstandard finds phrases of a text in the dictionary it is given, so a text
compresses best with a dictionary in its own language. The dictionaries are
plain passages of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm.rows import read_documents

#: A dictionary is made of one passage each from up to so many labelled documents of its language, and cut at so many bytes.
DICTIONARY_DOCS, PASSAGE, DICTIONARY_BYTES = 256, 1000, 1 << 16
#: Texts are compressed in blocks, so that the dictionary counts throughout a long text.
BLOCK_BYTES, LEVEL = 1024, 6
#: Least part by which the best language must compress better than the next for a prediction to count as sure.
MARGIN = 0.02
UNKNOWN = "und"

_NO_LETTER = re.compile(r"[\W\d_]+")


def plain(text: str) -> bytes:
    """The text's words in lower case, with single spaces."""
    return f" {_NO_LETTER.sub(' ', text.lower()).strip()} ".encode("utf-8", "replace")


def dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """The dictionary of every value of `lang`, the most frequent language first.

    `labelled` has text and lang; rows where either is null are skipped. Of the
    texts whose hashes fall in the same of DICTIONARY_DOCS buckets, the one with
    the smallest hash gives a passage from a place set by its hash. Copies thus
    count once, and Spark keeps one passage for each bucket and language. Only
    these reach the driver: at most 256 kB of characters for a language.
    """
    h = F.xxhash64("text")
    start = F.pmod(h, F.greatest(F.length("text") - PASSAGE, F.lit(1))).cast("int") + 1
    passages = labelled.where("lang is not null and text is not null").select(
        "lang", F.pmod(h, F.lit(DICTIONARY_DOCS)).alias("bucket"), F.struct(h.alias("h"), F.substring("text", start, F.lit(PASSAGE)).alias("passage")).alias("x"))
    rows = passages.groupBy("lang", "bucket").agg(F.min("x").alias("x"), F.count("*").alias("n")).collect()
    size, parts = {}, {}
    for r in sorted(rows, key=lambda r: r.x.h):
        size[r.lang] = size.get(r.lang, 0) + r.n
        parts.setdefault(r.lang, []).append(plain(r.x.passage))
    return {lang: b"".join(parts[lang])[:DICTIONARY_BYTES] for lang in sorted(size, key=lambda k: (-size[k], k))}


class Classifier:
    """Compressors of every language; ties go to the language that comes first."""

    def __init__(self, books: dict[str, bytes]):
        self.compressors = {}
        for lang, passages in books.items():
            book = zstandard.ZstdCompressionDict(passages, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            book.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(dict_data=book, write_content_size=False, write_checksum=False, write_dict_id=False)

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language, and by what part of the size it compresses the text better than the next one."""
        if not self.compressors or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = plain(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self.compressors.items()}
        best = min(sizes, key=sizes.get)
        rest = [n for lang, n in sizes.items() if lang != best]
        return best, 1 - sizes[best] / min(rest) if rest else 1.0


def add_language(docs: DataFrame, books: dict[str, bytes]) -> DataFrame:
    """doc_id, lang_pred, score and `sure` for every row of `docs`, repeated rows included.

    `lang_pred` is the likeliest language, or `und` for a text that is null or
    has no letter, and for all texts if there is no dictionary. `score` tells
    by how much it wins, from 0 (a tie) to 1. Where that is below MARGIN the
    prediction is rejected: `sure` is false.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Classifier(books)
        for batch in batches:
            found = [model.classify(t.as_py()) for t in batch.column("text")]
            langs, scores = [f[0] for f in found], [f[1] for f in found]
            sure = [lang != UNKNOWN and score >= MARGIN for lang, score in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                ["doc_id", "lang_pred", "score", "sure"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, sure boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them; the rest are held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = add_language(docs, dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")
