import itertools
import random

from simrec.operators import covisit as cv


def brute_counts(by_user):
    users = {}
    for u, items in by_user.items():
        for it in items:
            users.setdefault(it, set()).add(u)
    out = {}
    for a, b in itertools.combinations(sorted(users), 2):
        common = len(users[a] & users[b])
        if common:
            out[(a, b)] = (len(users[a]), len(users[b]), common)
    return out


def random_log(seed=1, n_users=60, heavy=True):
    rnd = random.Random(seed)
    items = [(c, i) for c in (1, 2, 3) for i in range(1, 15)]
    by_user = {f"u{k}": set(rnd.sample(items, rnd.randint(1, 6))) for k in range(n_users)}
    if heavy:
        by_user[None] = set(rnd.sample(items, 30))   # the anonymous user, heavy
        by_user["heavy"] = set(items)
    return {u: sorted(v) for u, v in by_user.items()}


def counts_of(df):
    return {((r[0], r[1]), (r[2], r[3])): (r[4], r[5], r[6]) for r in df.collect()}


def test_covisit_counts_match_brute_force(spark, visits_of):
    log = random_log()
    got = counts_of(cv.covisit_counts(visits_of(log)))
    assert got == brute_counts(log)


def test_salting_hot_users_changes_nothing(spark, visits_of):
    log = random_log(seed=7)
    visits = visits_of(log)
    plain = sorted(map(tuple, cv.user_item_pairs(visits, per_task=10**9).collect()), key=str)
    salted = sorted(map(tuple, cv.user_item_pairs(visits, per_task=3).collect()), key=str)
    assert plain == salted
    degrees = {u: len(v) for u, v in log.items()}
    assert len(plain) == sum(d * (d - 1) // 2 for d in degrees.values())


def test_same_city_pairs_are_the_same_city_subset(spark, visits_of):
    log = random_log(seed=3)
    same = counts_of(cv.covisit_counts(visits_of(log), same_city=True))
    full = brute_counts(log)
    assert same == {k: v for k, v in full.items() if k[0][0] == k[1][0]}


def test_jaccard_symmetric_and_bounded(spark, visits_of):
    m = cv.similarity_matrix(visits_of(random_log(seed=5))).collect()
    entries = {((r[0], r[1]), (r[2], r[3])): r[4] for r in m}
    assert all(0 < v <= 1 for v in entries.values())
    assert all(entries[(j, i)] == v for (i, j), v in entries.items())
    assert all(i != j for i, j in entries)


def test_domain_cold_split_and_user_load(spark, visits_of):
    log = {"a": [(1, 1), (1, 2)], "b": [(1, 3)], None: [(2, 4), (1, 1)], "c": [(2, 5)], "d": [(2, 5)]}
    visits = visits_of(log)
    domain = {tuple(r) for r in cv.covisit_domain(visits).collect()}
    cold = {(r[0], r[1]) for r in cv.cold_items(visits).collect()}
    assert domain == {(1, 1), (1, 2), (2, 4)}
    assert cold == {(1, 3), (2, 5)}
    load = {r["user_id"]: tuple(r)[1:] for r in cv.user_pair_load(visits).collect()}
    assert load[None] == (2, 2, 1, 0) and load["a"] == (2, 1, 1, 1)
    anchors = {(r[0], r[1]): (r[2], r[3]) for r in cv.eligible_anchors(visits).collect()}
    assert anchors == {(1, 1): (2, 1), (1, 2): (1, 1), (2, 4): (1, 0)}


def test_domain_with_split_heavy_users_changes_nothing(spark, visits_of):
    log = random_log(seed=9)
    visits = visits_of(log)
    plain = sorted(map(tuple, cv.covisit_domain(visits).collect()))
    split = sorted(map(tuple, cv.covisit_domain(visits, per_task=2).collect()))
    assert plain == split
    assert set(plain) == {a for pair in brute_counts(log) for a in pair}


def test_counted_pairs_are_not_joined_again(visits_of):
    counts = cv.covisit_counts(visits_of({"a": [(1, 1), (1, 2)], "b": [(1, 1), (1, 2), (2, 3)]}))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join")
