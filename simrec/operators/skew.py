"""Salted joins for hot keys.

A few keys carry a large share of rows (the anonymous user, heavy users, the
largest cities). An equi-join on such a key sends all its pairs to one task.
Here each hot key is split into `n_salt` sub-keys: the left side sends every
row to one sub-key picked by hashing the row, the right side copies its rows
to all sub-keys. Every left/right pair still meets exactly once, and the work
of one key is spread over `n_salt` tasks. Cold keys get `n_salt = 1` and are
not copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salt_counts(sizes: DataFrame, keys: list[str], work: Column, per_task: int) -> DataFrame:
    """keys + n_salt: sub-keys needed so that each handles about `per_task` units of work."""
    n = F.greatest(F.lit(1), F.ceil(work / F.lit(float(per_task)))).cast("int")
    return sizes.select(*keys, n.alias("n_salt"))


def salted_sides(
    left: DataFrame, right: DataFrame | None, keys: list[str], salts: DataFrame, left_spread: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Both sides with a `_salt` column; join them on `keys + ['_salt']`.

    `salts` maps each key to its sub-key count (absent keys count as 1);
    `left_spread` are the left columns hashed to pick a left row's sub-key.
    """
    n = F.coalesce(F.col("n_salt"), F.lit(1))
    ls = (
        left.join(salts, keys, "left")
        .withColumn(SALT, F.pmod(F.xxhash64(*left_spread), n).cast("int"))
        .drop("n_salt")
    )
    rs = None if right is None else copy_to_salts(right, keys, salts)
    return ls, rs


def copy_to_salts(right: DataFrame, keys: list[str], salts: DataFrame) -> DataFrame:
    """`right` with a `_salt` column, each row copied once per sub-key of its key."""
    n = F.coalesce(F.col("n_salt"), F.lit(1))
    return right.join(salts, keys, "left").withColumn(SALT, F.explode(F.sequence(F.lit(0), n - 1))).drop("n_salt")
