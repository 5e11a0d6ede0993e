"""Each anchor's listings of largest factor product, without forming a row for every pair.

Anchors meet the listings of their city in groups, as matrix products. The
product of two factor rows is at most the product of their lengths. So the
listings of a large city are grouped in bands of like length, and an anchor
visits a band only if the band's longest row could still beat what it has:

1. Seeds. Every anchor is compared with the city's longest rows and with the
   listings of smallest number in each band. Its n-th best product so far is
   the floor that a band must be able to reach.
2. Bands. Anchors are sent to the bands that can reach their floor, and meet
   the other listings there.

Scores are products rounded to 9 places, ties go to the smaller listing number.
A band so short that every product with it rounds to 0 is never visited: of its
listings only those of smallest number could win, and they are among the seeds.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from simrec.operators.visits import ITEM

#: Places that scores are rounded to, and room for the last bits of a product computed in another order.
PLACES, SLACK = 9, 2e-9
#: Longest rows of a city that every anchor is compared with.
LONGEST = 128
#: Most anchors and listings that meet in one group; cities with more listings are searched by bands.
ANCHORS_PER_GROUP, ITEMS_PER_GROUP = 20_000, 20_000
#: Most products held at once.
PRODUCTS = 1_000_000
#: Bands narrow by a factor of sqrt(2); all rows below the last limit share one.
LAST_BAND = 64


def rounded(x: np.ndarray) -> np.ndarray:
    """x in units of the last place, halves away from zero as in Spark's `round`."""
    scaled = np.abs(x) * 10.0**PLACES
    out = np.floor(scaled + 0.5)
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-5):
        out[i] = int(Decimal(repr(float(abs(x[i])))).scaleb(PLACES).quantize(Decimal(1), ROUND_HALF_UP))
    return np.copysign(out, x)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row products, summed from the first factor to the last."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


def best(ids: np.ndarray, rows: np.ndarray, item_ids: np.ndarray, items: np.ndarray, n: int, floor: np.ndarray | None = None):
    """(anchor row, item row, product, score) of each anchor's n best items other than itself, best first.

    With `floor`, items that score below it are left out.
    """
    found, size = [], max(1, PRODUCTS // len(items))
    for start in range(0, len(ids), size):
        part = slice(start, start + size)
        dots = rows[part] @ items.T
        if floor is not None:
            least = floor[part]
        elif len(item_ids) > n + 1:
            least = np.partition(dots, len(item_ids) - n - 1, axis=1)[:, len(item_ids) - n - 1]
        else:
            least = np.full(len(dots), -np.inf)
        i, j = np.nonzero(dots >= (least - SLACK)[:, None])
        other = ids[part][i] != item_ids[j]
        i, j = i[other] + start, j[other]
        value = products(rows[i], items[j])
        score = rounded(value)
        order = np.lexsort((item_ids[j], -score, i))
        i, j, value, score = i[order], j[order], value[order], score[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        kept = place < n
        found.append((i[kept], j[kept], value[kept], score[kept]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _matrix(table: pa.Table, dim: int) -> np.ndarray:
    return np.column_stack([table[f"f{k}"].to_numpy() for k in range(dim)])


def _length(dim: int) -> Column:
    return F.sqrt(sum((F.col(f"f{k}") * F.col(f"f{k}") for k in range(1, dim)), F.col("f0") * F.col("f0")))


def _groups(df: DataFrame, keys: list[str], per_group: int, name: str) -> tuple[DataFrame, DataFrame | None]:
    """`df` with a group number `name` for each row, and how many groups (`n_groups`) the larger keys have, if there are any."""
    sizes = df.groupBy(*keys).agg(F.ceil(F.count("*") / per_group).cast("int").alias("n_groups")).where("n_groups > 1").checkpoint()
    if sizes.isEmpty():
        return df.withColumn(name, F.lit(0)), None
    number = F.pmod(F.xxhash64("item_id"), F.coalesce("n_groups", F.lit(1))).cast("int")
    return df.join(sizes, keys, "left").withColumn(name, number).drop("n_groups"), sizes


def _copied(df: DataFrame, sizes: DataFrame | None, keys: list[str], name: str) -> DataFrame:
    """`df` with a copy of each row for every group of its key."""
    if sizes is None:
        return df.withColumn(name, F.lit(0))
    numbers = F.sequence(F.lit(0), F.coalesce("n_groups", F.lit(1)) - 1)
    return df.join(sizes, keys, "left").withColumn(name, F.explode(numbers)).drop("n_groups")


def cogrouped(left: DataFrame, right: DataFrame, keys: list[str]) -> PandasCogroupedOps:
    """Both sides grouped by `keys`; `toDF` gives columns that both took from one table an identity of their own."""
    return left.toDF(*left.columns).groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))


def _seeds(items: DataFrame, city: list[str], n: int) -> tuple[DataFrame, DataFrame | None]:
    """The listings that every anchor is compared with, and those left for the bands, if there are any.

    The bands' greatest lengths travel with the seeds, as rows without a listing.
    """
    large = items.groupBy(*city).count().where(F.col("count") > ITEMS_PER_GROUP).select(*city).checkpoint()
    if large.isEmpty():
        return items.withColumn("band", F.lit(None).cast("int")), None
    small = items.join(large, city, "left_anti")
    length = F.col("length")
    band = F.when(length > 0, F.least(F.lit(LAST_BAND), F.greatest(F.lit(-LAST_BAND), F.floor(-2 * F.log2(length))))).otherwise(LAST_BAND)
    banded = items.join(large, city, "left_semi").withColumn("band", band.cast("int"))
    longest = Window.partitionBy(*city).orderBy(F.col("length").desc(), "item_id")
    lowest = Window.partitionBy(*city, "band").orderBy("item_id")
    seeds = (
        banded.withColumn("_r", F.row_number().over(longest)).where(F.col("_r") <= LONGEST)
        .unionByName(banded.withColumn("_r", F.row_number().over(lowest)).where(F.col("_r") <= n + 1))
        .drop("_r").dropDuplicates([*city, "item_id"]).checkpoint()
    )
    rest = banded.join(seeds.select(*city, "item_id"), [*city, "item_id"], "left_anti").checkpoint()
    bands = rest.groupBy(*city, "band").agg(F.max("length").alias("length"))
    return seeds.unionByName(small, allowMissingColumns=True).unionByName(bands, allowMissingColumns=True), rest


def largest_products(anchors: DataFrame, items: DataFrame, n: int, dim: int, by: tuple[str, ...] = ()) -> DataFrame:
    """by, city_id, item_id, rec_item_id, latent, score: for each anchor the `n` items of its city with the best scores.

    Both inputs have by, city_id, item_id and `factors`; missing factors count
    as 0. `latent` is the product and `score` its rounded value.
    """
    by = list(by)
    city, head = [*by, "city_id"], [*by, *ITEM]
    factors = [f"f{k}" for k in range(dim)]
    columns = [F.coalesce(F.get("factors", k), F.lit(0.0)).alias(f) for k, f in enumerate(factors)]
    types = dict(items.dtypes)
    keys = "".join(f"{c} {types[c]}, " for c in city)

    items = items.select(*head, *columns).withColumn("length", _length(dim)).checkpoint()
    anchors, chunks = _groups(anchors.select(*head, *columns).checkpoint(), city, ANCHORS_PER_GROUP, "chunk")
    given, rest = _seeds(items, city, n)

    visit = pa.schema([("item_id", pa.int32()), ("rec_item_id", pa.int32()), ("latent", pa.float64()), ("band", pa.int32()),
                       ("floor", pa.float64()), *[(f, pa.float64()) for f in factors]])

    def keyed(key: tuple, table: pa.Table) -> pa.Table:
        fields = [pa.repeat(k, len(table)) for k in key[: len(city)]]
        return pa.Table.from_arrays([*fields, *table.columns], names=[*city, *table.column_names])

    def from_seeds(key: tuple, asked: pa.Table, given: pa.Table) -> pa.Table:
        """Each anchor's best seeds, then a row for every band that can reach its floor."""
        is_item = pa.compute.is_valid(given["item_id"])
        near, limits = given.filter(is_item), given.filter(pa.compute.invert(is_item))
        if not len(asked) or not len(near):
            return keyed(key, visit.empty_table())
        ids, rows, item_ids = asked["item_id"].to_numpy(), _matrix(asked, dim), near["item_id"].to_numpy()
        i, j, value, score = best(ids, rows, item_ids, _matrix(near, dim), n)
        out = [pa.table({"item_id": ids[i], "rec_item_id": item_ids[j], "latent": value})]
        if len(limits):
            floor = np.full(len(ids), -np.inf)
            last = np.arange(len(i)) - np.searchsorted(i, i) == n - 1
            floor[i[last]] = score[last] / 10.0**PLACES
            most = np.sqrt((rows * rows).sum(axis=1))[:, None] * limits["length"].to_numpy()
            a, b = np.nonzero((most >= floor[:, None] - SLACK) & (most >= 0.49 * 10.0**-PLACES))
            sent = {"item_id": ids[a], "band": limits["band"].to_numpy()[b], "floor": floor[a]}
            out.append(pa.table(sent | {f: rows[a, k] for k, f in enumerate(factors)}))
        return keyed(key, pa.concat_tables([visit.empty_table(), *out], promote_options="permissive").select(visit.names).cast(visit))

    def in_band(key: tuple, asked: pa.Table, near: pa.Table) -> pa.Table:
        found = pa.schema([("item_id", pa.int32()), ("rec_item_id", pa.int32()), ("latent", pa.float64())])
        if not len(asked) or not len(near):
            return keyed(key, found.empty_table())
        ids, item_ids = asked["item_id"].to_numpy(), near["item_id"].to_numpy()
        i, j, value, _ = best(ids, _matrix(asked, dim), item_ids, _matrix(near, dim), n, asked["floor"].to_numpy())
        return keyed(key, pa.table({"item_id": ids[i], "rec_item_id": item_ids[j], "latent": value}, found))

    first_key = [*city, "chunk"]
    pairs = keys + "item_id int, rec_item_id int, latent double"
    first = cogrouped(anchors, _copied(given, chunks, city, "chunk"), first_key).applyInArrow(
        from_seeds, pairs + ", band int, floor double" + "".join(f", {f} double" for f in factors)).checkpoint()

    found = first.where("band is null").select(*head, "rec_item_id", "latent")
    if rest:
        band_key = [*city, "band"]
        rest, blocks = _groups(rest, band_key, ITEMS_PER_GROUP, "block")
        sent, senders = _groups(first.where("band is not null"), band_key, ANCHORS_PER_GROUP, "chunk")
        left, right = _copied(sent, blocks, band_key, "block"), _copied(rest, senders, band_key, "chunk")
        found = found.unionByName(cogrouped(left, right, [*band_key, "block", "chunk"]).applyInArrow(in_band, pairs))
    found = found.withColumn("score", F.round("latent", PLACES))
    order = Window.partitionBy(*head).orderBy(F.col("score").desc(), "rec_item_id")
    return found.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n).drop("_r")
