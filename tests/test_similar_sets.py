import numpy as np
import pytest

from simrec.operators.covisit import item_jaccard
from simrec.operators.similar_sets import item_jaccard_above


@pytest.fixture(scope="module")
def visits(spark):
    """Listings in families with similar visitors, and an anonymous user who saw almost all."""
    rng = np.random.default_rng(3)
    rows = {(None, 1 + i % 2, i) for i in range(60) if i % 7}
    for i in range(60):
        family = range(i // 4 * 10, i // 4 * 10 + 10)
        rows |= {(f"u{u}", 1 + i % 2, i) for u in family if rng.random() < 0.8}
    return spark.createDataFrame(sorted(rows, key=str), "user_id string, city_id int, item_id int").checkpoint()


@pytest.mark.parametrize(("least", "per_task"), [(0.2, 1000), (0.5, 5), (0.7, 1000), (1.0, 1000)])
def test_equals_the_filtered_similarities_of_all_pairs(visits, least, per_task):
    want = sorted(map(tuple, item_jaccard(visits).where(f"jaccard >= {least}D").collect()))
    assert sorted(map(tuple, item_jaccard_above(visits, least, per_task).collect())) == want
    assert want or least == 1.0


def test_no_visits_and_no_threshold(visits):
    assert item_jaccard_above(visits.limit(0), 0.5).collect() == []
    with pytest.raises(ValueError, match="above 0"):
        item_jaccard_above(visits, 0)
