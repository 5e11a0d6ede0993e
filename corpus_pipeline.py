"""Prepares a text corpus for training, in stages that each write a Parquet table.

Repetitive and tiny documents go first, then exact copies, then near copies.
What is left is mixed by source and encoded as pieces. `run` applies all stages
to a folder's `documents` table; a stage can also be called alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from simrec.llm import exact_dedup, merge_dropout, mixing, repetition, simhash
from simrec.llm.rows import read_documents
from simrec.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are neither tiny nor repetitive."""
    return repetition.drop_repetitive(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each component of near copies."""
    return simhash.drop_near_copies(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources reads them."""
    return mixing.mix_documents(docs)


def pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document that is read."""
    return merge_dropout.encode_pieces(docs, merge_dropout.read_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("source_mixture", source_mixture),
    ("pieces", pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training pieces made from the folder's documents."""
    folder = work_dir(spark, "corpus")
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
