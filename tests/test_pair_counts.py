import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from simrec.operators import covisit as cv
from simrec.operators import pair_counts as pc


@pytest.fixture
def log():
    rng = random.Random(4)
    return {u: sorted({(rng.randint(1, 3), rng.randint(-2, 30)) for _ in range(rng.choice([1, 3, 12, 40]))}) for u in [None, *map(str, range(50))]}


@pytest.mark.parametrize("same_city", [False, True])
def test_pairs_of_many_cells_are_counted_once(visits_of, monkeypatch, log, same_city):
    monkeypatch.setattr(pc, "LEAST_PAIRS", 50)
    monkeypatch.setattr(pc, "CELL_PAIRS", 200)
    monkeypatch.setattr(pc, "LEAST_VISITS", 60)
    n = Counter(i for items in log.values() for i in items)
    common = Counter(p for items in log.values() for p in combinations(items, 2) if not same_city or p[0][0] == p[1][0])
    want = sorted((*a, *b, n[a], n[b], k) for (a, b), k in common.items())
    assert sorted(map(tuple, cv.covisit_counts(visits_of(log), same_city=same_city).collect())) == want


def test_pairs_are_not_shuffled(visits_of, log):
    plan = cv.covisit_counts(visits_of(log))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "a_item_id" in line]


@pytest.mark.parametrize("step", [1, 7, 1000])
def test_counting_in_steps_changes_nothing(step):
    a, sizes = np.array([0, 1, 2, 5, 1, 2]), np.array([4, 2], np.int32)
    found = pc.count_cell([(a, sizes, a[:0], sizes[:0]), (a[4:], sizes[1:], a[:0], sizes[:0])], True, 10, step)
    assert dict(zip(*map(np.ndarray.tolist, found))) == {1: 1, 2: 1, 5: 1, 12: 3, 15: 1, 25: 1}
    found = pc.count_cell([(a, sizes, np.array([3, 4, 3]), np.array([2, 1], np.int32))], False, 10, step)
    assert dict(zip(*map(np.ndarray.tolist, found))) == {3: 1, 4: 1, 13: 2, 14: 1, 23: 2, 24: 1, 53: 1, 54: 1}
