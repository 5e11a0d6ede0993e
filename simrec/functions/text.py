"""Tokenising text lines the way the sample word-count job does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize(line) -> Column:
    """Words of a line, split on single spaces.

    An empty line gives one empty token and a line of spaces gives none.
    Otherwise trailing spaces are dropped and every single space splits, so
    leading and repeated spaces leave empty tokens. Only the space character
    splits; tabs and carriage returns stay inside tokens.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
