"""Largest factor products in blocks, against all pairs."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from simrec.operators import products


def made_up_factors(seed, sizes):
    """Rows of very unequal length, with zeros, missing rows and many equal products."""
    rng = np.random.default_rng(seed)
    for city, size in sizes.items():
        for item in range(size):
            row = rng.normal(size=3) * 10.0 ** -rng.integers(0, 12)
            kind = rng.integers(0, 5)
            if kind < 3:
                row = [row * 0, np.round(row, 5) * [1, 0, 0], row * [0, 0, 1]][kind]
            yield city, item, None if kind == 0 and item % 2 else [float(x) for x in row]


def by_hand(rows, n):
    best = {}
    for city, item, row in rows:
        if item % 3:
            continue
        scores = []
        for other_city, other, other_row in rows:
            if other_city == city and other != item:
                x = sum(a * b for a, b in zip(row or [], other_row or []))
                scores.append((-float(Decimal(repr(float(x))).quantize(Decimal("1e-9"), ROUND_HALF_UP)), other))
        best[city, item] = sorted(scores)[:n]
    return best


@pytest.mark.parametrize("per_group,n", [(10, 1), (10, 4), (20_000, 10)])
def test_largest_products_match_all_pairs(spark, monkeypatch, per_group, n):
    from simrec.session import checkpoint_dir

    checkpoint_dir(spark)
    monkeypatch.setattr(products, "ANCHORS_PER_GROUP", per_group)
    monkeypatch.setattr(products, "ITEMS_PER_GROUP", per_group)
    monkeypatch.setattr(products, "LONGEST", 3)
    monkeypatch.setattr(products, "PRODUCTS", 70)
    rows = list(made_up_factors(n, {1: 120, 2: 5, 3: 60}))
    items = spark.createDataFrame(rows, "city_id int, item_id int, factors array<double>")
    found = {}
    for r in products.largest_products(items.where(F.col("item_id") % 3 == 0), items, n, 3).collect():
        found.setdefault((r.city_id, r.item_id), []).append((-r.score, r.rec_item_id))
    assert {k: sorted(v) for k, v in found.items()} == by_hand(rows, n)


def test_rounding_is_that_of_spark(spark):
    values = [0.1234567895, -0.1234567895, 2.5e-9, 1.0000000005, 5e-10, 4.9e-10, 0.0, -3e-17, 0.3]
    expected = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(F.round("v", 9)).collect()]
    assert (products.rounded(np.array(values)) / 1e9).tolist() == expected
