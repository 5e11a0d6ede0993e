"""The truncated SVD of the 0/1 user x listing visit matrix A, run as Spark jobs.

The factors of a listing are its row of V, the top right singular vectors of A
(unscaled, uncentred): the leading eigenvectors of G = A^T A. They are found by
subspace iteration with a Chebyshev filter:

* A basis of `block` vectors lives in a DataFrame with a row for each listing.
  For G times the basis, users are placed in parts by the city that they visit
  most. A part gets the rows of the listings that its users visited, multiplies
  them by its users' rows of A and back, and returns one sum for each listing.
* Rayleigh-Ritz: the basis's small Gram matrices are summed in NumPy per task
  and by Spark across tasks. Only they reach the driver, which finds the best
  approximations within the basis and how far each is from an eigenvector.
* The filter is a polynomial in G that stays small on the unwanted part of the
  spectrum and grows fast above it. It takes several products in a row without
  any Gram matrix between them.

Every product is written as a table, which keeps plans short and survives lost
executors. It is deleted once the next one is there, and so are the shuffle
files between them: the disk in use does not grow with the number of products.
Several independent problems (such as one for each run date) iterate together,
keyed by the `by` columns.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simrec.operators.covisit import UKEY, user_key
from simrec.operators.products import cogrouped
from simrec.operators.spans import RUN, SPAN, each_run, held_by_run
from simrec.operators.visits import ITEM
from simrec.session import StepTables, shuffles_removed

log = logging.getLogger(__name__)

RANK = 9
#: Number of the problem that a row belongs to.
GROUP = "_grp"
#: First and last problem that a row belongs to, where rows belong to several in a row.
FIRST, LAST = "_first", "_last"
#: Number of the part that a user's visits are placed in, and the fewest visits that are worth a part.
PART, LEAST_PART = "_part", 50_000
#: Eigenvalues below this part of the largest count as zero when judging convergence.
ZERO = 1e-12


@dataclass
class SvdResult:
    """Factors of each listing, singular values by group, the basis to start the next run from, and products taken."""

    factors: DataFrame
    sigma: dict = field(default_factory=dict)
    products: int = 0
    basis: DataFrame | None = None


def whiten(gram: np.ndarray, least: float) -> np.ndarray:
    """B with B^T gram B = I over the well-conditioned part of a Gram matrix, whose columns may differ much in length."""
    size = np.sqrt(np.clip(np.diag(gram), 0.0, None))
    scale = np.divide(1.0, size, out=np.zeros_like(size), where=size > 0)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2 * np.outer(scale, scale))
    kept = values > max(values.max(initial=0.0), 0.0) * least
    return scale[:, None] * (vectors[:, kept] / np.sqrt(values[kept]))


def ritz(m: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate eigenvalues (descending) and the basis coefficients of their vectors, from Q^T Q and Q^T G Q."""
    b = whiten(m, 1e-13)
    inner = b.T @ h @ b
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    order = np.argsort(values)[::-1]
    return values[order], b @ vectors[:, order]


def errors(m: np.ndarray, h: np.ndarray, s: np.ndarray, values: np.ndarray, w: np.ndarray, k: int) -> float:
    """Largest estimated angle between the top k approximations and true eigenvectors.

    It is the length of the residual G x - value x over the distance to the
    part of the spectrum that the basis leaves out. A residual close to the
    rounding error of the Gram matrices counts as converged.
    """
    top, w = values[:k], w[:, :k]
    squares = np.einsum("ij,ij->j", w, s @ w - 2 * (h @ w) * top + (m @ w) * top**2)
    residual = np.sqrt(np.clip(squares, 0.0, None))
    real = top > ZERO * max(values[0], 0.0) if len(values) else np.zeros(0, bool)
    if not real.any():
        return 0.0
    residual, top = residual[real], top[real]
    away = np.maximum(top - values[-1], np.finfo(float).tiny)
    return float(np.max(np.where(residual < 1e-7 * top, 0.0, residual / away)))


def chebyshev(x: float, degree: int) -> float:
    return float(np.cosh(degree * np.arccosh(max(x, 1.0))))


@dataclass
class _Visits:
    """The visits placed in parts, each with all visits of its users. Users are dealt out in the order of the city they visit most.

    Each product moves a listing's row only to the parts that have visitors of
    it, and one sum back from each, however many visits there are. `listings`
    says which parts these are. Visits of several run dates are placed once for
    all of them, and meet the rows of the dates they span.
    """

    visits: DataFrame
    listings: DataFrame

    @classmethod
    def place(cls, visits: DataFrame, part_visits: int, tables: StepTables | None = None) -> _Visits:
        tables = tables or StepTables(visits.sparkSession, "item-factors")
        n_part = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        in_city = visits.groupBy(UKEY, "city_id").agg(F.sum(F.col(LAST) - F.col(FIRST) + 1).alias("n"))
        homes = in_city.groupBy(UKEY).agg(F.max_by("city_id", F.struct("n", "city_id")).alias("home"), F.sum("n").alias("n"))
        cities = homes.groupBy("home").agg(F.sum("n").alias("size"))
        # One row for each city: all of them fit in one task.
        before = F.coalesce(F.sum("size").over(Window.orderBy("home").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        share = F.sum("size").over(Window.partitionBy()) / visits.sparkSession.sparkContext.defaultParallelism
        per_part = F.least(F.lit(part_visits), F.greatest(F.lit(LEAST_PART), share))
        cities = cities.select("home", "size", before.alias("before"), per_part.alias("per_part"))
        within = F.pmod(F.xxhash64(UKEY), F.lit(1_000_000)) / 1_000_000
        number = F.floor((F.col("before") + F.col("size") * within) / F.col("per_part"))
        parts = homes.join(cities, "home").select(UKEY, number.alias(PART))
        part = Window.partitionBy(PART)
        placed = tables.save("visits", (
            visits.join(parts, UKEY).repartition(n_part, PART)
            .withColumn("user", F.dense_rank().over(part.orderBy(UKEY)) - 1)
            .withColumn("listing", F.dense_rank().over(part.orderBy(*ITEM)) - 1)
            .select(PART, "user", "listing", FIRST, LAST, *ITEM)
        ))
        listings = placed.groupBy(PART, "listing", *ITEM).agg(F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST))
        listings = tables.save("listings", listings)
        # Cached by the keys that products join them on, both are shuffled once.
        return cls(placed.drop(*ITEM).repartition(n_part, PART).persist(), listings.repartition(n_part, *ITEM).persist())

    def release(self) -> None:
        self.visits.unpersist()
        self.listings.unpersist()

    def times(self, basis: DataFrame, source: list[str], target: list[str]) -> DataFrame:
        """G times the `source` columns of `basis`, as `target` columns of each listing."""

        def multiply(visits: pa.Table, rows: pa.Table) -> pa.Table:
            user, listing, first, last = (visits[c].to_numpy() for c in ("user", "listing", FIRST, LAST))
            groups, numbers, x = rows[GROUP].to_numpy(), rows["listing"].to_numpy(), [rows[c].to_numpy() for c in source]
            sums, visited = np.zeros((len(source), len(rows))), np.zeros(len(rows), bool)
            place = np.zeros(listing.max() + 1, np.int64)
            for g in np.unique(groups):
                own, held = np.flatnonzero(groups == g), (first <= g) & (g <= last)
                place[numbers[own]] = np.arange(len(own))
                u, i = user[held], place[listing[held]]
                visited[own] = np.bincount(i, minlength=len(own)) > 0
                for total, column in zip(sums, x):
                    total[own] = np.bincount(i, np.bincount(u, column[own][i])[u], len(own))
            return pa.table([*(rows[c] for c in (GROUP, *ITEM)), *sums], names=[GROUP, *ITEM, *source]).filter(pa.array(visited))

        given = basis.select(GROUP, *ITEM, *source).join(self.listings, ITEM).where(F.col(GROUP).between(F.col(FIRST), F.col(LAST)))
        schema = f"{GROUP} int, city_id int, item_id int" + "".join(f", {c} double" for c in source)
        parts = cogrouped(self.visits, given.drop(FIRST, LAST), [PART]).applyInArrow(multiply, schema)
        # Given as text, since building hundreds of column objects for every product takes longer than small products do.
        out = parts.groupBy(GROUP, *ITEM).agg(dict.fromkeys(source, "sum"))
        return out.selectExpr(GROUP, *ITEM, *[f"`sum({c})` as {t}" for c, t in zip(source, target)])


def _columns(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([batch.column(c).to_numpy() for c in names]) if names else np.zeros((batch.num_rows, 0))


def _grams(wide: DataFrame, qs: list[str], zs: list[str]) -> dict[int, np.ndarray]:
    """Per group, the stack of Q^T Q, Q^T Z and Z^T Z."""
    b = len(qs)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            groups, q, z = batch.column(GROUP).to_numpy(), _columns(batch, qs), _columns(batch, zs)
            for g in np.unique(groups).tolist():
                x, y = q[groups == g], z[groups == g]
                total[g] = total.get(g, 0.0) + np.stack([x.T @ x, x.T @ y, y.T @ y])
        for g, sums in total.items():
            place = np.arange(sums.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(sums.size, g, np.int32)), pa.array(place), pa.array(sums.ravel())], [GROUP, "place", "value"])

    sums = wide.select(GROUP, *qs, *zs).mapInArrow(partial, f"{GROUP} int, place int, value double")
    found: dict[int, np.ndarray] = {}
    for g, place, value in sums.groupBy(GROUP, "place").agg(F.sum("value")).collect():
        found.setdefault(g, np.zeros(3 * b * b))[place] = value
    return {g: sums.reshape(3, b, b) for g, sums in found.items()}


def _rotated(wide: DataFrame, source: list[str], rotations: dict[int, np.ndarray], target: list[str]) -> DataFrame:
    """The `source` columns of each listing times its group's matrix, as `target` columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, x = batch.column(GROUP).to_numpy(), _columns(batch, source)
            out = np.zeros((len(x), len(target)))
            for g in np.unique(groups).tolist():
                out[groups == g] = x[groups == g] @ rotations[g]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(c) for c in out.T)], [GROUP, *ITEM, *target])

    schema = f"{GROUP} int, city_id int, item_id int" + "".join(f", {c} double" for c in target)
    return wide.select(GROUP, *ITEM, *source).mapInArrow(run, schema)


def _wide(matrix: np.ndarray, columns: int, rows: int) -> np.ndarray:
    """The matrix with zeros added up to the given size."""
    out = np.zeros((rows, columns))
    out[: matrix.shape[0], : matrix.shape[1]] = matrix
    return out


def train_item_factors(
    visits: DataFrame,
    rank: int = RANK,
    by: tuple[str, ...] = (),
    block: int = 32,
    degree: int = 3,
    tol: float = 1e-7,
    max_products: int = 150,
    value_tol: float | None = None,
    drop_below: float = 1e-6,
    full_basis_items: int = 128,
    hot_key_visits: int = 4_000_000,
    start: DataFrame | None = None,
) -> SvdResult:
    """Top-`rank` right singular vectors of each group's 0/1 visit matrix.

    `visits` holds distinct (user_id, city_id, item_id) rows plus the `by`
    columns. k = min(rank, items, users) per group; directions whose singular
    value is at most `drop_below` times the largest are dropped. Iteration
    stops when the estimated angle to the true vectors is below `tol`, or, with
    `value_tol`, when the top values change by less than that part, which is
    enough for the spectrum alone. A group with at most `full_basis_items`
    listings has a basis as wide as its listings, which is exact at once.

    `start` is the `basis` of an earlier result, such as that of the day before
    (by, city_id, item_id, basis); listings it lacks start from noise, and so
    do a quarter of the vectors, so that nothing new can be missed. The result
    is as exact as from a cold start, only reached with fewer products.

    Visits are multiplied in parts, one for each core or more if a part would
    have over `hot_key_visits` visits. Fewer parts move less. One user's visits,
    at most one for each listing, stay together.

    Visits with the columns first_run and last_run (see `spans`) belong to a
    matrix for each run date from the first to the last; `by` is then as_of.
    """
    with shuffles_removed(visits.sparkSession):
        return _train(visits, rank, by, block, degree, tol, max_products, value_tol, drop_below, full_basis_items, hot_key_visits, start)


def _train(visits, rank, by, block, degree, tol, max_products, value_tol, drop_below, full_basis_items, hot_key_visits, start) -> SvdResult:
    spark = visits.sparkSession
    tables = StepTables(spark, "item-factors")
    spans = set(SPAN) <= set(visits.columns)
    by = [RUN] if spans else list(by)
    v = visits.select(*(SPAN if spans else by), user_key().alias(UKEY), *ITEM)
    if spans:
        listed = each_run(held_by_run(v, ITEM, "n")).select(RUN, *ITEM)
        users = each_run(held_by_run(v, [UKEY], "n")).groupBy(RUN).agg(F.count("*").alias("users"))
        sizes = listed.groupBy(RUN).agg(F.count("*").alias("items")).join(users, RUN).orderBy(RUN).collect()
    else:
        listed = v.select(*by, *ITEM).distinct()
        sizes = v.groupBy(*by).agg(F.count_distinct(*ITEM).alias("items"), F.count_distinct(UKEY).alias("users")).where("items > 0").collect()
    if not sizes:
        return SvdResult(listed.select(*by, *ITEM, F.array().cast("array<double>").alias("factors")).limit(0))
    groups = [tuple(r[c] for c in by) for r in sizes]
    k_of = [min(rank, r["items"], r["users"]) for r in sizes]
    small = [r["items"] <= max(block, full_basis_items) for r in sizes]
    b_of = [r["items"] if s else block for r, s in zip(sizes, small)]
    width = max(b_of)
    # One row for each problem.
    numbers = spark.createDataFrame([(*g, i, b) for i, (g, b) in enumerate(zip(groups, b_of))], T.StructType(
        [listed.schema[c] for c in by] + [T.StructField(GROUP, T.IntegerType()), T.StructField("_b", T.IntegerType())]))

    def numbered(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(numbers), by) if by else df.select("*", F.lit(0).alias(GROUP), F.lit(width).alias("_b"))

    if spans:  # Every run date of a span has visits, so their problems have numbers in a row.
        length = F.datediff("last_run", "first_run")
        first = numbered(v.withColumn(RUN, F.col("first_run")))
        numbered_visits = first.select(F.col(GROUP).alias(FIRST), (F.col(GROUP) + length).alias(LAST), UKEY, *ITEM)
    else:
        numbered_visits = numbered(v).select(F.col(GROUP).alias(FIRST), F.col(GROUP).alias(LAST), UKEY, *ITEM)
    placed = _Visits.place(numbered_visits.dropna(subset=ITEM), hot_key_visits, tables)
    ps, qs, zs = ([f"{c}{j}" for j in range(width)] for c in "pqz")
    items = numbered(listed)
    noise = [F.xxhash64(GROUP, *ITEM, F.lit(j)).cast("double") / 2.0**63 for j in range(width)]
    if start is not None:
        items = items.join(start.select(*by, *ITEM, "basis"), [*by, *ITEM], "left")
        known = 3 * block // 4
        noise = [F.coalesce(F.get("basis", j), n * 1e-3) if j < known else n for j, n in enumerate(noise)]
    basis = tables.save("basis", items.select(GROUP, *ITEM, *[F.when(F.col("_b") > j, n).otherwise(0.0).alias(q) for j, (q, n) in enumerate(zip(qs, noise))]))

    n_products, last, before = 0, {g: s for g, s in enumerate(small)}, {}
    while True:
        wide = tables.save("products", basis.select(GROUP, *ITEM, *qs).join(placed.times(basis, qs, zs), [GROUP, *ITEM]))
        n_products += 1
        found, change, filters = {}, {}, {}
        for g, (m, h, s) in _grams(wide, qs, zs).items():
            values, w = ritz(m, h)
            k = k_of[g]
            found[g] = values, w
            if value_tol is not None and g in before:
                old, new = before[g][:k], values[:k]
                change[g] = float(np.max(np.abs(new - old[: len(new)]) / np.maximum(np.abs(new), np.finfo(float).tiny), initial=0.0))
            else:
                change[g] = errors(m, h, s, values, w, k) if value_tol is None else np.inf
            before[g] = values
            # Half the width of the unwanted part of the spectrum, which the filter maps to [-1, 1].
            filters[g] = max(values[-1], 1e-3 * values[min(k, len(values)) - 1], ZERO * values[0]) / 2
        log.info("item factors after %d products: %s", n_products, change)
        limit = tol if value_tol is None else value_tol
        if all(last[g] or change[g] < limit for g in found):
            break
        if n_products >= max_products:
            raise RuntimeError(f"the item factors did not converge in {max_products} products")
        for g, (values, _) in found.items():
            gain = chebyshev(values[min(k_of[g], len(values)) - 1] / filters[g] - 1, degree)
            last[g] = small[g] or change[g] < limit or value_tol is None and change[g] < 1e-3 and 3 * change[g] / gain < limit
        # p and q: the filter polynomials of degree 0 and 1, from the vectors X and their products: X and (G X - c X) / c.
        turns = {}
        for g, (_, w) in found.items():
            w, c = _wide(w, width, width), filters[g]
            turns[g] = np.block([[w, -w], [np.zeros_like(w), w / c]])
        basis = tables.save("basis", _rotated(wide, [*qs, *zs], turns, [*ps, *qs]))
        half = F.element_at(F.create_map(*[F.lit(x) for g, c in filters.items() for x in (g, float(c))]), F.col(GROUP))
        following = [f"2 * ({z} / _c - {q}) - {p} as {q}" for p, q, z in zip(ps, qs, zs)]
        for _ in range(degree - 1):
            stepped = basis.join(placed.times(basis, qs, zs), [GROUP, *ITEM]).withColumn("_c", half)
            basis = tables.save("basis", stepped.selectExpr(GROUP, *ITEM, *[f"{q} as {p}" for p, q in zip(ps, qs)], *following))
            n_products += 1

    sigma, top, every = {}, {}, {}
    for g, (values, w) in found.items():
        k = k_of[g]
        sv = np.zeros(k)  # a matrix of lower rank has zero singular values
        sv[: len(values[:k])] = np.sqrt(np.clip(values[:k], 0.0, None))
        sigma[groups[g]] = sv.tolist()
        kept = int(np.sum(sv > drop_below * sv[0])) if sv[0] > 0 else 0
        top[g], every[g] = kept, _wide(w, width, width)
    vectors = tables.save("vectors", _rotated(wide, qs, every, qs)).join(F.broadcast(numbers), GROUP)
    placed.release()
    tables.drop("visits", "listings", "basis", "products")
    size = F.element_at(F.create_map(*[F.lit(x) for pair in top.items() for x in pair]), F.col(GROUP))
    array = F.array(*qs)
    return SvdResult(vectors.select(*by, *ITEM, F.slice(array, F.lit(1), size).alias("factors")), sigma, n_products,
                     vectors.select(*by, *ITEM, F.slice(array, 1, min(width, block)).alias("basis")))


def spectrum(visits: DataFrame, k: int = 10, approx: bool = False) -> DataFrame:
    """j, sigma: the k largest singular values of the 0/1 visit matrix (fewer if the matrix is smaller)."""
    res = train_item_factors(visits, rank=k, value_tol=1e-4 if approx else None, drop_below=0.0)
    values = next(iter(res.sigma.values()), [])
    schema = T.StructType([T.StructField("j", T.IntegerType()), T.StructField("sigma", T.DoubleType())])
    return visits.sparkSession.createDataFrame([(i + 1, float(s)) for i, s in enumerate(values)], schema)
