"""Spelling variants of made-up words, against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from simrec.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(counts):
    forms, near = {}, {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if one_edit(word, w))
        near[word] = len(others)
        forms[word] = others[0][1] if others and -others[0][0] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return rows


def made_up_words(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abéÿ", k=rng.randint(6, 9))) for _ in range(n)]
    return Counter({w: rng.choice([4, 5, 6, 30, 200, 1000]) for w in words})


@pytest.mark.parametrize("cell", [20, 50_000])
def test_variants_match_all_pairs(spark, documents, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF", 4)
    counts = made_up_words(1, 400)
    texts = [" ".join([w.replace("a", "A")] * n) for w, n in counts.items()] + [None, "", " 12,", "short " * 9]
    found = spelling.spelling_variants(documents(texts)).collect()
    assert {tuple(r) for r in found} == by_hand({w: n for w, n in counts.items() if n >= 5})
    assert len(found) == len({r.word for r in found})


def test_chain_of_forms(documents):
    texts = ["abcdefgh " * 3125, "abcdefgx " * 625, "abcdefxx " * 125, "abcdexxx " * 25, "abcdxxxx " * 5]
    assert {r.root for r in spelling.spelling_variants(documents(texts)).collect()} == {"abcdefgh"}


def test_no_words(documents):
    assert spelling.spelling_variants(documents([None, "few words"])).count() == 0
    assert spelling.spelling_variants(documents([])).count() == 0


def test_tree_reaches_every_near_word():
    words = [w for w in made_up_words(2, 3000) if len(w) == 7]
    i, j = spelling.near_pairs(words, words)
    assert set(zip(i.tolist(), j.tolist())) == {(a, b) for a, x in enumerate(words) for b, y in enumerate(words) if one_edit(x, y)}
    assert np.all(i != j)
