"""The sample text job: tokenising lines, counting words, writing word:count lines, needle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.functions.text import tokenize


def tokens(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per token occurrence (column `token`)."""
    return lines.select(F.explode(tokenize(col)).alias("token"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """word, n: occurrences of each token over all lines (map-side combined)."""
    return tokens(lines, col).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def count_lines(counts: DataFrame) -> DataFrame:
    """'word:count' text lines."""
    return counts.select(F.concat(F.col("word"), F.lit(":"), F.col("n").cast("string")).alias("line"))


def write_count_lines(counts: DataFrame, path: str) -> None:
    """Write the word:count lines as a text folder, one line per word ended by a newline.

    Read it back with `lineSep` set to a newline: a word may hold a carriage return.
    """
    count_lines(counts).write.mode("overwrite").option("lineSep", "\n").text(path)


def lines_containing(lines: DataFrame, needles: tuple[str, ...] = ("a", "b"), col: str = "value") -> DataFrame:
    """needle, n_lines: lines containing each needle, case-sensitive, all counted in one pass."""
    aggs = [F.count_if(F.col(col).contains(n)).alias(f"_n{i}") for i, n in enumerate(needles)]
    counted = lines.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"_n{i}").alias("n_lines")) for i, n in enumerate(needles)])
    return counted.select(F.inline(pairs)).select("needle", F.col("n_lines").cast("bigint"))


# Expected-result SQL (DuckDB) for the text job.
TOKENS_SQL = """SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(value, ' '), ' ') END) AS token FROM text_lines"""
TEXT_LINE_SCAN_SQL = "SELECT value FROM text_lines"
TOKENIZE_LINES_SQL = TOKENS_SQL
WORD_COUNT_SQL = f"SELECT token AS word, count(*)::BIGINT AS n FROM ({TOKENS_SQL}) GROUP BY token"
WORD_COUNT_LINES_SQL = f"SELECT word || ':' || CAST(n AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})"
LINES_CONTAINING_SQL = """SELECT 'a' AS needle, count(*) FILTER (WHERE contains(value, 'a'))::BIGINT AS n_lines FROM text_lines
UNION ALL SELECT 'b', count(*) FILTER (WHERE contains(value, 'b'))::BIGINT FROM text_lines"""
