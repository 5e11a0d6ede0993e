"""Algebra of listings' latent factors: products and lengths of factor rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.operators.covisit import covisit_cte_sql

DIM = 9


def factor_dot(fa, fb, dim: int = DIM) -> Column:
    """Sum of the element products of two factor arrays, unrolled for code generation.

    Positions past an array's end count as 0, so arrays of up to `dim` values
    of unequal length are handled.
    """
    fa = F.col(fa) if isinstance(fa, str) else fa
    fb = F.col(fb) if isinstance(fb, str) else fb
    terms = [F.coalesce(F.get(fa, i) * F.get(fb, i), F.lit(0.0)) for i in range(dim)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def factor_length(factors: DataFrame) -> int:
    """Length of the longest factor row, at least 1."""
    return factors.agg(F.max(F.size("factors"))).first()[0] or 1


def array_dot(fa, fb) -> Column:
    """Dot product of two arrays of any length (higher-order functions, not unrolled)."""
    fa = F.col(fa) if isinstance(fa, str) else fa
    fb = F.col(fb) if isinstance(fb, str) else fb
    prods = F.zip_with(fa, fb, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(prods, F.lit(0.0), lambda s, x: s + x)


def normalize_rows(factors: DataFrame, col: str = "factors", eps: float = 1e-9) -> DataFrame:
    """Each factor row divided by its Euclidean length; rows shorter than `eps` become zeros."""
    f = F.col(col)
    norm = F.sqrt(F.aggregate(f, F.lit(0.0), lambda s, x: s + x * x))
    scaled = F.when(norm < eps, F.transform(f, lambda x: F.lit(0.0))).otherwise(F.transform(f, lambda x: x / norm))
    return factors.withColumn(col, scaled)


# Expected-result SQL (DuckDB) for factor algebra on supplied factors.
NORMALIZED_FACTORS_SQL = """SELECT city_id, item_id,
  CASE WHEN sqrt(list_sum(list_transform(factors, lambda x: x * x))) < 1e-9 THEN list_transform(factors, lambda x: 0.0::DOUBLE)
       ELSE list_transform(factors, lambda x: x / sqrt(list_sum(list_transform(factors, lambda y: y * y)))) END AS factors
FROM item_factors"""
LATENT_SIMILARITY_SQL = covisit_cte_sql() + """SELECT cc.a_city_id, cc.a_item_id, cc.b_city_id, cc.b_item_id,
  list_inner_product(fa.factors, fb.factors) AS latent FROM cc
JOIN item_factors fa ON fa.city_id = cc.a_city_id AND fa.item_id = cc.a_item_id
JOIN item_factors fb ON fb.city_id = cc.b_city_id AND fb.item_id = cc.b_item_id"""
KNOWN_ANCHOR_FILTER_SQL = covisit_cte_sql() + """SELECT f.city_id, f.item_id, f.factors FROM item_factors f
WHERE EXISTS (SELECT 1 FROM counts c WHERE c.city_id = f.city_id AND c.item_id = f.item_id)"""
