import numpy as np
import pytest

from simrec.operators import latent as lt
from simrec.operators import svd


def planted_blocks(visits_of):
    """Twelve disjoint blocks of sizes 2..13: in block s, s users each visit all s items."""
    log, item = {}, 0
    for s in range(2, 14):
        items = [(1, item + k) for k in range(s)]
        item += s
        for u in range(s):
            log[f"b{s}u{u}"] = items
    return visits_of(log)


def test_planted_blocks_closed_form(spark, visits_of):
    visits = planted_blocks(visits_of)
    res = svd.train_item_factors(visits, rank=9)
    assert np.allclose(next(iter(res.sigma.values())), [13, 12, 11, 10, 9, 8, 7, 6, 5], atol=1e-9)
    f = {r["item_id"]: np.array(r["factors"]) for r in res.factors.collect()}
    assert len(f) == 90
    start, blocks = 0, {}
    for s in range(2, 14):
        blocks.update({start + k: s for k in range(s)})
        start += s
    for a in (0, 20, 50, 89):
        for b in (1, 21, 51, 88, 77):
            want = 1.0 / blocks[a] if blocks[a] == blocks[b] and blocks[a] >= 5 else 0.0
            assert abs(float(f[a] @ f[b]) - want) < 1e-9


def test_matches_numpy_on_a_random_matrix(spark, visits_of):
    rnd = np.random.default_rng(4)
    a = (rnd.random((120, 300)) < 0.05).astype(float)
    a[:, a.sum(axis=0) == 0] = 0
    log = {f"u{u}": [(1 + int(j) % 3, int(j)) for j in np.flatnonzero(a[u])] for u in range(a.shape[0]) if a[u].any()}
    visits = visits_of(log)
    res = svd.train_item_factors(visits, rank=9, block=72, tol=1e-9, full_basis_items=0)
    cols = sorted({j for items in log.values() for _, j in items})
    sub = a[:, cols]
    _, s, vt = np.linalg.svd(sub, full_matrices=False)
    assert np.allclose(next(iter(res.sigma.values())), s[:9], rtol=1e-9)
    f = {r["item_id"]: np.array(r["factors"]) for r in res.factors.collect()}
    fm = np.array([f[j] for j in cols])
    v = vt[:9].T
    assert np.abs(fm @ fm.T - v @ v.T).max() < 1e-6
    assert np.abs(fm.T @ fm - np.eye(9)).max() < 1e-9


def test_training_keeps_one_table_on_disk(spark, visits_of, tmp_path):
    """However many products it takes, only the result stays."""
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    res = svd.train_item_factors(planted_blocks(visits_of), rank=3, block=8, full_basis_items=0)
    assert res.products > 1
    tables = [p for p in tmp_path.rglob("*") if p.is_dir() and any(f.name.startswith("part-") for f in p.iterdir())]
    assert len(tables) == 1
    assert res.factors.count() == 90


def test_independent_groups_iterate_together(spark, visits_of):
    log = {"u1": [(1, 1), (1, 2)], "u2": [(1, 2), (1, 3)], "u3": [(1, 1)]}
    one = visits_of(log)
    from pyspark.sql import functions as F

    two = one.withColumn("g", F.lit(1)).unionByName(
        visits_of({"x": [(1, 1), (1, 3)], "y": [(1, 3)]}).withColumn("g", F.lit(2))
    )
    res = svd.train_item_factors(two, rank=2, by=("g",))
    alone = svd.train_item_factors(one, rank=2)
    assert np.allclose(res.sigma[(1,)], next(iter(alone.sigma.values())))
    assert len(res.sigma[(2,)]) == 2


def test_normalize_rows_and_dot(spark):
    df = spark.createDataFrame([(1, 1, [3.0, 4.0]), (1, 2, [0.0, 0.0]), (1, 3, [1e-12, 0.0])], "city_id int, item_id int, factors array<double>")
    got = {r["item_id"]: r["factors"] for r in lt.normalize_rows(df).collect()}
    assert got == {1: [0.6, 0.8], 2: [0.0, 0.0], 3: [0.0, 0.0]}
    pair = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, -5.0])], "a array<double>, b array<double>")
    assert pair.select(lt.factor_dot("a", "b", 9)).first()[0] == -6.0
    assert pair.select(lt.array_dot("a", "b")).first()[0] == -6.0


def test_hot_key_salting_changes_nothing(spark, visits_of):
    log = {f"u{u}": [(1, (u * 7 + j) % 40) for j in range(1 + u % 6)] for u in range(80)}
    log[None] = [(1, j) for j in range(30)]
    visits = visits_of(log)
    plain = svd.train_item_factors(visits, rank=5, block=12, full_basis_items=0, tol=1e-10)
    salted = svd.train_item_factors(visits, rank=5, block=12, full_basis_items=0, tol=1e-10, hot_key_visits=3)
    assert np.allclose(next(iter(plain.sigma.values())), next(iter(salted.sigma.values())), rtol=1e-9)
    fp = {r["item_id"]: np.array(r["factors"]) for r in plain.factors.collect()}
    fs = {r["item_id"]: np.array(r["factors"]) for r in salted.factors.collect()}
    a = np.array([fp[i] for i in sorted(fp)])
    b = np.array([fs[i] for i in sorted(fs)])
    assert np.abs(a @ a.T - b @ b.T).max() < 1e-7


def test_a_product_moves_listings_and_not_visits(spark, visits_of):
    # 60 users of each of two cities visit the same four listings.
    visits = visits_of({f"c{c}u{u}": [(c, i) for i in range(4)] for c in (1, 2) for u in range(60)})
    numbered = visits.selectExpr("0 as _first", "0 as _last", "user_id as _ukey", "city_id", "item_id")
    placed = svd._Visits.place(numbered, 240)
    basis = placed.listings.selectExpr("0 as _grp", "city_id", "item_id", "item_id + 1.0D as q")
    assert placed.visits.count() == 480 and placed.listings.count() == 8
    assert {tuple(r) for r in placed.times(basis, ["q"], ["z"]).collect()} == {(0, c, i, 600.0) for c in (1, 2) for i in range(4)}


@pytest.mark.parametrize("shape", ["few users", "low rank", "two sizes"])
def test_factors_match_numpy_for_any_matrix_shape(spark, shape):
    rng = np.random.default_rng(3)
    if shape == "few users":
        groups = {0: rng.random((30, 200)) < 0.2}
    elif shape == "low rank":
        groups = {0: (np.arange(180)[None, :] % 3) == (np.arange(300)[:, None] % 3)}
    else:
        groups = {0: rng.random((60, 100)) < 0.2, 1: rng.random((60, 200)) < 0.2}
    rows = [(g, str(u), 1, int(i)) for g, a in groups.items() for u, i in zip(*np.nonzero(a))]
    visits = spark.createDataFrame(rows, "run int, user_id string, city_id int, item_id int")
    found = svd.train_item_factors(visits, by=("run",))
    for g, a in groups.items():
        a = a[:, a.any(axis=0)].astype(float)
        sigma = np.linalg.svd(a, compute_uv=False)[:9]
        np.testing.assert_allclose(found.sigma[(g,)], sigma, atol=1e-6)


def test_factors_that_do_not_converge_are_an_error(spark):
    a = np.random.default_rng(4).random((300, 200)) < 0.1
    rows = [(str(u), 1, int(i)) for u, i in zip(*np.nonzero(a))]
    with pytest.raises(RuntimeError, match="converge"):
        svd.train_item_factors(spark.createDataFrame(rows, "user_id string, city_id int, item_id int"), max_products=1)


def test_a_run_started_from_an_earlier_basis_gives_the_same_factors(spark):
    rng = np.random.default_rng(8)
    a = rng.random((150, 260)) < 0.04 * np.linspace(0.2, 3, 260)
    today = a.copy()
    today[:2] = rng.random((2, 260)) < 0.1
    rows = lambda m: spark.createDataFrame([(str(u), 1, int(i)) for u, i in zip(*np.nonzero(m))], "user_id string, city_id int, item_id int")
    # Some listings are new today and have no row in the earlier basis.
    before = svd.train_item_factors(rows(a).where("item_id < 250"))
    assert svd.train_item_factors(rows(a).where("item_id < 250"), start=before.basis).products < before.products
    started = svd.train_item_factors(rows(today), start=before.basis)
    y = np.array([r.factors for r in started.factors.orderBy("item_id").collect()])
    _, _, v = np.linalg.svd(today[:, today.any(axis=0)].astype(float), full_matrices=False)
    np.testing.assert_allclose(y @ y.T, v[:9].T @ v[:9], atol=1e-6)
