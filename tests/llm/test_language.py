"""Language by compression, on made-up words of two made-up languages."""

import random

import pytest

from simrec.llm import language

SYLLABLES = {"aa": ["ba", "lo", "mi", "ne", "ru"], "bb": ["tsch", "erk", "unf", "olz", "ipf"]}


def text(lang, seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def books(spark):
    rows = [(text(lang, i), lang) for lang in SYLLABLES for i in range(40)] + [(None, "aa"), ("x y", None), ("", "bb")]
    return language.dictionaries(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_accuracy(books):
    model = language.Classifier(books)
    found = [(lang, model.classify(text(lang, seed))) for lang in SYLLABLES for seed in range(1000, 1200)]
    assert sum(lang == guess for lang, (guess, _) in found) >= 0.99 * len(found)
    assert all(0 <= score <= 1 for _, (_, score) in found)
    assert model.classify(text("aa", 1).upper() * 300)[0] == "aa"


def test_odd_texts(documents, books):
    texts = [None, "", " 12 .,", "ba", text("bb", 5), text("bb", 5), "日本語"]
    rows = language.add_language(documents(texts, [None, 1, 2, 3, 4, 4, 5]), books).collect()
    assert [r.lang_pred for r in rows][:3] == ["und"] * 3 and rows[4] == rows[5] and rows[4].lang_pred == "bb"
    assert rows[3].lang_pred in books and not rows[0].sure and rows[4].sure
    assert {r.lang_pred for r in language.add_language(documents(texts), {}).collect()} == {"und"}
    assert language.add_language(documents([]), books).count() == 0


def test_copies_count_once_in_dictionaries(spark):
    rows = [(text("aa", 1), "aa")] * 500 + [(text("aa", 2), "aa")]
    (book,) = language.dictionaries(spark.createDataFrame(rows, "text string, lang string")).values()
    assert book.count(language.plain(text("aa", 1))) == 1
