"""Row identity for document tables whose ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.session import checkpoint_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """96 hash bits of a row's id and text; only fully repeated rows share a key."""
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.hash(text, doc_id).alias("b"))


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder; use it for thin tables read several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def rows_with(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Every different row of `docs` whose key is in `marks.row_key`, as the struct `row`, with the other columns of `marks`.

    Within the struct, the document columns cannot clash with those of `marks`.
    """
    keyed = docs.select(row_key().alias("row_key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return keyed.join(marks, "row_key").dropDuplicates(["row_key"])


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of `docs` whose key is in `kept.row_key`, one for each key, with all their columns."""
    return rows_with(docs, kept.select("row_key")).select("row.*")
