"""Counts shared visitors of listing pairs without moving a row for every pair.

A user with d listings makes d(d-1)/2 pairs, so pairs soon outnumber the visits
by far. Here the visits move instead, to where their pairs are counted:

1. Listings are dealt into groups by hash. Two groups, or a group and itself,
   make a cell; each pair of listings belongs to exactly one.
2. Users are taken in parts. For each cell, a part sends the listings of its
   users that have a pair there, as one row of arrays.
3. A cell forms the pairs of all users, counts them in bounded steps and adds
   both listings' visitor counts.

There are as many groups as keep the pairs of a cell within `CELL_PAIRS`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.operators.products import cogrouped
from simrec.operators.visits import ITEM

#: Pairs that a cell should have, at least and at most. Between them, every core gets a few cells.
LEAST_PAIRS, CELL_PAIRS = 1_000_000, 8_000_000
#: Visits in one part of the users, at least and at most.
LEAST_VISITS, PART_VISITS = 20_000, 500_000
#: Pairs that are formed at once.
STEP_PAIRS = 4_000_000

_CELL = "_i int, _j int, a array<long>, a_sizes array<int>, b array<long>, b_sizes array<int>"
_COUNTS = "a_city_id int, a_item_id int, b_city_id int, b_item_id int, n_a long, n_b long, n_common long"


def listing_code() -> Column:
    """City and listing number as one long, in the same order."""
    return F.shiftleft(F.col("city_id").cast("long"), 32) + F.col("item_id").cast("long") + F.lit(1 << 31)


def _decoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (codes >> 32).astype(np.int32), ((codes & 0xFFFFFFFF) - (1 << 31)).astype(np.int32)


def deal_visits(user: np.ndarray, listing: np.ndarray, group: np.ndarray) -> list[tuple]:
    """For each cell (i, j): the listings of both groups by user, and how many each user has, for users with a pair in the cell."""
    order = np.lexsort((listing, user, group))
    user, listing, group = user[order], listing[order], group[order]
    n_users, names = int(user.max(initial=-1)) + 1, np.unique(group)
    bounds = np.r_[np.searchsorted(group, names), len(group)]
    sizes = [np.bincount(user[s:e], minlength=n_users) for s, e in zip(bounds, bounds[1:])]
    cells = []
    for x, i in enumerate(names.tolist()):
        for y, j in enumerate(names.tolist()[x:], x):
            paired = sizes[x] > 1 if x == y else (sizes[x] > 0) & (sizes[y] > 0)
            if paired.any():
                sides = []
                for side in (x, y):
                    part = slice(bounds[side], bounds[side + 1])
                    sides += [listing[part][paired[user[part]]], sizes[side][paired].astype(np.int32)]
                cells.append((i, j, *(sides if x != y else [*sides[:2], listing[:0], np.zeros(0, np.int32)])))
    return cells


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    head = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return key[head], np.add.reduceat(count[order], head) if len(head) else count


def count_cell(rows: list[tuple], same: bool, width: int, step: int = STEP_PAIRS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs x * width + y of listing places in the rows (a, a_sizes, b, b_sizes), and how many users have each.

    With `same`, both listings come from `a`, the smaller place first.
    """
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, a_sizes, b, b_sizes in rows:
        owner = np.repeat(np.arange(len(a_sizes)), a_sizes)
        if same:
            b, start = a, np.arange(1, len(a) + 1)
            partners = np.cumsum(a_sizes)[owner] - start
        else:
            start, partners = (np.cumsum(b_sizes) - b_sizes)[owner], b_sizes[owner].astype(np.int64)
        total = np.cumsum(partners)
        at = 0
        while at < len(a):
            done = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, done + step, "right")))
            n = partners[at:stop]
            first = np.repeat(start[at:stop] - (np.cumsum(n) - n), n)
            found, times = np.unique(np.repeat(a[at:stop], n) * width + b[first + np.arange(len(first))], return_counts=True)
            keys.append(found)
            counts.append(times)
            if sum(map(len, keys[1:])) > max(step, len(keys[0])):
                key, count = _merged(keys, counts)
                keys, counts = [key], [count]
            at = stop
    return _merged(keys, counts)


def count_pairs(visits: DataFrame, user: str, listings: DataFrame, keys: list[str]) -> DataFrame:
    """keys, both listings, n_a, n_b, n_common for every two listings that share a user within `keys`.

    `visits` holds each (keys, `user`, city_id, item_id) once, `listings` the
    `n_visitors` of each (keys, city_id, item_id). The first listing of a pair
    is the smaller by (city_id, item_id).
    """
    spark = visits.sparkSession
    cores, n_part = spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    types = dict(visits.dtypes)
    head = "".join(f"{k} {types[k]}, " for k in keys if k != "city_id")
    named = [k for k in keys if k != "city_id"]
    group_keys = [f"_k{n}" for n in range(len(keys))]
    key_types = "".join(f"{g} {types[k]}, " for g, k in zip(group_keys, keys))

    n = F.count("*").cast("double")
    load = visits.groupBy(*keys, user).agg(n.alias("n")).agg(F.sum("n").alias("visits"), (F.sum(F.col("n") * (F.col("n") - 1)) / 2).alias("pairs"))
    per_cell = F.least(F.lit(CELL_PAIRS), F.greatest(F.lit(LEAST_PAIRS), F.col("pairs") / (3 * cores)))
    per_part = F.least(F.lit(PART_VISITS), F.greatest(F.lit(LEAST_VISITS), F.col("visits") / cores))
    plan = load.select(
        F.greatest(F.lit(1), F.ceil(F.sqrt(2 * F.col("pairs") / per_cell))).cast("int").alias("_groups"),
        F.greatest(F.lit(1), F.ceil(F.col("visits") / per_part)).cast("int").alias("_parts"),
    )
    fields = [F.col(k).alias(g) for g, k in zip(group_keys, keys)]
    group = F.pmod(F.xxhash64(*ITEM), F.col("_groups")).cast("int")
    planned = plan.select(F.struct("_groups", "_parts")).scalar()

    def keyed(key: tuple, names: list[str], table: pa.Table) -> pa.Table:
        return pa.Table.from_arrays([*(pa.repeat(k, len(table)) for k in key), *table.columns], names=[*names, *table.column_names])

    def deal(key: tuple, table: pa.Table) -> pa.Table:
        users = table["user"].combine_chunks().dictionary_encode()
        users = users.combine_chunks() if isinstance(users, pa.ChunkedArray) else users
        cells = deal_visits(users.indices.to_numpy(), table["listing"].to_numpy(), table["_group"].to_numpy())
        columns = list(zip(*cells)) or [[]] * 6
        kinds = [pa.int32(), pa.int32(), *[pa.list_(pa.int64()), pa.list_(pa.int32())] * 2]
        out = pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=["_i", "_j", "a", "a_sizes", "b", "b_sizes"])
        return keyed(key[:-1], group_keys, out)

    def count(key: tuple, cells: pa.Table, known: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key[-2:])
        code, n_visitors, own = (known[c].to_numpy() for c in ("listing", "n_visitors", "_group"))
        order = np.argsort(code)
        code, n_visitors, own = code[order], n_visitors[order], own[order]
        left, right = code[own == i], code[own == j]
        rows = [
            (np.searchsorted(left, a.values.to_numpy()), a_sizes.values.to_numpy(), np.searchsorted(right, b.values.to_numpy()), b_sizes.values.to_numpy())
            for a, a_sizes, b, b_sizes in zip(*(cells[c] for c in ("a", "a_sizes", "b", "b_sizes")))
        ]
        pair, n_common = count_cell(rows, i == j, max(1, len(right)))
        x, y = np.divmod(pair, max(1, len(right)))
        a, b, n_a, n_b = left[x], right[y], n_visitors[own == i][x], n_visitors[own == j][y]
        swap = a > b
        a, b, n_a, n_b = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, n_b, n_a), np.where(swap, n_a, n_b)
        names = ["a_city_id", "a_item_id", "b_city_id", "b_item_id", "n_a", "n_b", "n_common"]
        out = pa.table([*_decoded(a), *_decoded(b), n_a, n_b, n_common.astype(np.int64)], names=names)
        return keyed([k for k, name in zip(key, keys) if name != "city_id"], named, out)

    dealt = visits.select("*", planned.alias("_plan")).select("*", "_plan.*").select(
        *fields, F.pmod(F.xxhash64(user), F.col("_parts")).cast("int").alias("_part"),
        F.col(user).alias("user"), listing_code().alias("listing"), group.alias("_group"))
    # With a given number of partitions, Spark does not merge small inputs of long work into one task.
    cells = dealt.repartition(n_part, *group_keys, "_part").groupBy(*group_keys, "_part").applyInArrow(deal, key_types + _CELL)
    other = F.explode(F.sequence(F.lit(0), F.col("_groups") - 1))
    known = listings.crossJoin(F.broadcast(plan)).select(*fields, listing_code().alias("listing"), "n_visitors", group.alias("_group"), other.alias("_other"))
    known = known.select(*group_keys, F.least("_group", "_other").alias("_i"), F.greatest("_group", "_other").alias("_j"), "listing", "n_visitors", "_group")
    cell = [*group_keys, "_i", "_j"]
    return cogrouped(cells.repartition(n_part, *cell), known.repartition(n_part, *cell), cell).applyInArrow(count, head + _COUNTS)
