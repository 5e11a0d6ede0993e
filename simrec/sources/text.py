"""Text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored line in column `value`, unchanged; use for plain text files."""
    return spark.read.option("lineSep", "\n").text(path)


def text_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a table that already holds one line per row in `value`."""
    return spark.read.parquet(path).select("value")
