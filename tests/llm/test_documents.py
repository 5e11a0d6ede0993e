"""Operators on small invented documents, against brute-force versions and exact round trips."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from simrec.llm import exact_dedup, html_text, merge_dropout, mixing, repetition, simhash, span_dedup, token_counts, token_files, toxicity
from simrec.session import work_dir


def words(seed, n, pool=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(pool)}é" if rng.random() < 0.1 else f"w{rng.randrange(pool)}" for _ in range(n))


ODD = [None, "", " \n\t", "one", "one", "a" * 5000, words(1, 3000), words(1, 3000), "é x", "▁ \x00 日本"]


@pytest.fixture
def odd(documents):
    return documents([*ODD, words(2, 50)], [None, 1, 2, 3, 4, 5, 6, 6, 7, 8, 1])


def repeats_by_hand(codes):
    n = len(codes)
    best = [0] * n
    for i, j in itertools.combinations(range(n), 2):
        k = 0
        while j + k < n and codes[i + k] == codes[j + k]:
            k += 1
        best[i], best[j] = max(best[i], k), max(best[j], k)
    return best


def test_longest_repeats():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 9, 60):
        for pool in (1, 2, 5):
            codes = rng.integers(0, pool, n)
            assert repetition.longest_repeats(codes).tolist() == repeats_by_hand(codes.tolist())


def test_repetition_rules(odd, documents):
    again = "a b c d e f g h i j k l"
    docs = documents([again + " m\n" + again, words(3, 100), "# x |\n# x |\ny"])
    rows = repetition.mark_repetitive(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_repeat_words, r.n_symbols, r.n_dup_lines, r.longest_repeat, r.kept) for r in rows] == [
        (25, 24, 0, 0, 12, False), (100, 0, 0, 0, 0, True), (7, 0, 4, 1, 0, False)]
    assert repetition.mark_repetitive(odd).count() == odd.count()
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
    assert repetition.drop_repetitive(docs.where("false")).count() == 0


def test_exact_copies_match_sql(odd):
    for heavy in (1, 200):
        found = exact_dedup.mark_copies(odd, heavy).drop("row_key").toPandas()
        documents = odd.select("doc_id", "text").toPandas().astype({"doc_id": "Int64"})
        con = duckdb.connect()
        con.register("documents", documents)
        expected = con.sql(exact_dedup.EXACT_COPIES_SQL).df()
        key = lambda df: sorted(map(str, df.astype({"doc_id": "Int64", "keep_id": "Int64"})[list(expected.columns)].itertuples(index=False, name=None)))
        assert key(found) == key(expected)
    assert exact_dedup.drop_copies(odd).count() == found["text_sha256"].nunique()
    assert exact_dedup.mark_copies(odd.where("false")).count() == 0


def test_covering_masks_miss_no_pair():
    masks, rng = simhash.covering_masks(), random.Random(1)
    for _ in range(3000):
        x = sum(1 << i for i in rng.sample(range(64), rng.randint(0, simhash.RADIUS)))
        assert any(x & m == 0 for m in masks)


def test_near_copies(spark, odd):
    rng = random.Random(2)
    centers = [rng.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))) for c in centers for _ in range(25)})
    root = {p: p for p in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 4:
            root[top(a)] = top(b)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    for part in (5, 20_000):
        stars = {r.node: r.root for r in simhash.connected_components(simhash.near_links(df, part=part)).collect()}
        found = Counter(frozenset(g) for g in pd.Series(prints).groupby([stars.get(s, s) for s in signed]).apply(list))
        assert found == Counter(frozenset(g) for g in pd.Series(prints).groupby([top(p) for p in prints]).apply(list))
    marked = simhash.mark_near_copies(odd).collect()
    assert len(marked) == odd.count()
    assert {r.component_id for r in marked if r.fp == 0} == {1}
    assert simhash.drop_near_copies(odd).count() == len({r.row_key for r in marked if r.kept})
    assert simhash.drop_near_copies(odd.where("false")).count() == 0


def test_near_copy_search_broadcasts_no_buckets(spark):
    links = simhash.near_links(spark.range(50).select(F.xxhash64("id").alias("fp")))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_packed_ids_come_back():
    rng = np.random.default_rng(0)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        for most in (1, 2, 50_000, 2**32):
            ids = np.where(rng.random(n) < 0.5, rng.integers(0, most, n), rng.integers(0, 2, n)).astype(np.uint64)
            packed, sizes = token_files.pack(ids)
            assert (token_files.unpack(packed, sizes, n) == ids).all()


def test_token_files(spark, odd, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    assert tokenizer.encode("a<|endoftext|>", add_special_tokens=False).ids[-1] == 50256
    odd = odd.unionByName(documents(["one <|endoftext|> two", "<|endoftext|>", "<|endoftext|"], [20, 21, 22]))
    folder = work_dir(spark, "token-test")
    with open(path) as f:
        files = token_files.write_token_files(odd, folder, f.read())
    rows = sorted(token_files.read_token_files(files, folder).collect(), key=lambda r: r.start)
    expected = Counter()
    for r in odd.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        expected[r.doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == expected
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)


def test_merge_dropout(odd):
    model = merge_dropout.read_model()
    reference = SentencePieceProcessor(model_proto=model)
    plain = merge_dropout.MergeEncoder(model, 0.0, 1)
    texts = [t for t in ODD if t and "▁" not in t]
    assert [x.tolist() for x in plain.encode(texts, [0] * len(texts))] == reference.encode(texts)
    varied = merge_dropout.MergeEncoder(model, 0.3, 1)
    for w in (" together", " x\nAnd", " Größe", " " * 7 + "ab"):
        for skips in (0, 1, 0b100, 0b1011):
            turns = itertools.chain(map(int, reversed(f"{skips:b}")), itertools.repeat(0))
            assert varied.merge_alone(w, turns) == varied.merge_together([w], [skips])[0][0]
    first, second = (merge_dropout.encode_pieces(odd, model, 0.3, seed).collect() for seed in (1, 2))
    assert all(r.lossless for r in first + second)
    assert Counter(map(str, first)) != Counter(map(str, second))
    assert Counter(map(str, first)) == Counter(map(str, merge_dropout.encode_pieces(odd, model, 0.3, 1).collect()))


def test_every_word_draws_its_own_skips():
    varied = merge_dropout.MergeEncoder(merge_dropout.read_model(), 0.1, 1)
    word, n, rng = "international", 4000, random.Random(0)
    expected = Counter(varied.merge_alone(" " + word, iter(lambda: rng.random() < 0.1, None)) for _ in range(n))
    # At the same place of many documents, and at many places of one.
    documents = Counter(x.tobytes() for x in varied.encode([word] * n, list(range(n))))
    places = varied.encode([" ".join([word] * n)], [7])[0].tobytes()
    assert len(documents) > 30 and len(expected) > 30
    assert all(abs(documents[x] - expected[x]) < 0.04 * n for x in documents | expected)
    assert abs(len(places) - sum(len(x) * k for x, k in expected.items())) < 0.05 * len(places)
    assert len({places[i : i + 80] for i in range(0, len(places) - 80, 80)}) > 50


def test_token_counts_take_the_best_path(odd):
    vocabulary = {"▁": -2.0, "a": -2.0, "b": -3.0, "ab": -4.0, "▁a": -4.0, "ba": -5.0, "aba": -6.0}
    counter = token_counts.TokenCounter(vocabulary)

    def paths(w):
        if not w:
            yield 0.0, 0
        for k in range(1, len(w) + 1):
            piece = w[:k]
            if piece in vocabulary or k == 1:
                cost, n = (vocabulary[piece], 1) if piece in vocabulary else (-16.0, len(piece.encode()))
                yield from ((cost + s, n + m) for s, m in paths(w[k:]))

    for w in ("", "a", "abab", "bé", "aabba"):
        n, score = counter.best_path("▁" + w)
        options = list(paths("▁" + w))
        assert score == max(s for s, _ in options) and n in {m for s, m in options if s == score}
    assert token_counts.count_tokens(odd, merge_dropout.read_model()).count() == odd.count()


def test_token_counts_know_pieces_of_several_spaces():
    counter = token_counts.TokenCounter({"▁": -2.0, "▁▁": -2.5, "▁▁▁▁": -3.0, "a": -2.0, "▁a": -3.0, "b": -4.0})
    assert counter.count(" " * 4 + "a") == (2, -6.0)  # four spaces, then the word with its own
    for text in ("a", " ", "a  b", "  a\n    b   ", "a" + " " * 9 + "b a", "▁▁ b"):
        assert counter.count(text) == counter.best_path("▁" + text.replace(" ", "▁"))
    indented = token_counts.counter(merge_dropout.read_model())
    assert indented.count(" " * 7 + "a")[0] < 4


@pytest.mark.parametrize("one_space,byte_pieces", [(True, False), (False, False), (False, True)])
def test_token_counts_equal_those_of_a_unigram_model(one_space, byte_pieces):
    # A small model written by hand, with the normalisation flags of common models.
    model = sentencepiece_model_pb2.ModelProto()
    rng = random.Random(7)
    kinds = model.SentencePiece
    pieces = [("<unk>", 0.0, kinds.UNKNOWN), ("<s>", 0.0, kinds.CONTROL), ("</s>", 0.0, kinds.CONTROL)]
    pieces += [(f"<0x{i:02X}>", 0.0, kinds.BYTE) for i in range(256)] if byte_pieces else []
    plain = {"▁", "a", "b", "c"} | {"".join(rng.choices("▁abcé", k=rng.randint(2, 4))) for _ in range(60)}
    pieces += [(p, -rng.uniform(2, 12), kinds.NORMAL) for p in sorted(plain) if "▁" not in p[1:]]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = model.trainer_spec.UNIGRAM, byte_pieces
    model.normalizer_spec.remove_extra_whitespaces = one_space
    data = model.SerializeToString()
    sp, counter = SentencePieceProcessor(model_proto=data), token_counts.counter(data)
    for _ in range(500):
        text = "".join(rng.choices("aabbccéx日  ", k=rng.randrange(30)))
        assert counter.count(text)[0] == len(sp.encode(text)), text


def test_the_suffix_array_decides_where_the_base_rule_does_not():
    rare = [f"word{i}" for i in range(1000)]
    passage = " ".join(rare[:60])
    long_words = " ".join(f"{'x' * 40}{i}" for i in range(9))
    found = repetition.text_statistics([" ".join([*rare, passage]), " ".join([long_words, *rare[:90], long_words]), " ".join([*rare, *rare[:40]])])
    assert not found.base_failed.any() and found.kept.tolist() == [False, False, True]


def test_mixture_meets_its_weights(documents, odd):
    docs = documents([words(i, 40) for i in range(600)], sources=["a"] * 500 + ["b"] * 80 + [None] * 20)
    plan = mixing.plan_mixture(docs, target_entropy=0.9, max_repeats=4.0).toPandas()
    read = (plan.n_tokens * plan.copies).groupby(plan.source.fillna("none")).sum() / plan.n_tokens.sum()
    weight = plan.groupby(plan.source.fillna("none")).weight.first()
    assert (read - weight).abs().max() < 0.01 and plan.repeats.max() < 4.01
    mixed = mixing.mix_documents(docs, target_entropy=0.9, max_repeats=4.0)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()
    assert mixing.order_mixture(mixing.plan_mixture(odd)).where("block_place between 0 and 1").count() > 0
    assert mixing.mix_documents(odd.where("false")).count() == 0


def test_repeated_passages(documents, odd):
    shared, other = words(5, 90), words(6, 200)
    texts = [*ODD, words(7, 60) + shared + words(8, 20), shared + words(9, 30), other[:700] + "x" + other[700:], other, words(10, 20) + shared[5:]]
    docs = documents(texts)
    data = [(t or "").encode() for t in texts]
    n = span_dedup.LENGTH
    times = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    expected = {}
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - n + 1):
            if times[d[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        expected[k] = (len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, x in zip(d, gone) if not x)).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in span_dedup.remove_repeats(docs).collect()}
    assert found == expected
    assert span_dedup.remove_repeats(odd.where("false")).count() == 0


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(0)
    evidence, pairs = rng.normal(size=6), rng.normal(size=(2, 2))
    total, each = 0.0, np.zeros(6)
    for labels in itertools.product((0, 1), repeat=6):
        weight = np.exp(evidence @ labels + sum(pairs[a, b] for a, b in zip(labels, labels[1:])))
        total, each = total + weight, each + weight * np.array(labels)
    np.testing.assert_allclose(toxicity.chain_marginals(evidence, np.array([6]), pairs)[0], each / total)


def test_toxic_documents_are_found(spark, documents, odd):
    # Labels and insults are made up for the test.
    bad = ["idiot", "scum"]
    texts = [words(i, 40) + (f" {bad[i // 4 % 2]} w1" if i % 4 == 0 else "") for i in range(240)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    rows = toxicity.score_texts(docs, model).collect()
    assert all((r.score >= toxicity.PREDICT_AT) == (r.doc_id % 4 == 0) for r in rows)
    assert {texts[r.doc_id][s.start : s.stop] for r in rows for s in r.spans} == set(bad)
    assert toxicity.score_texts(odd, toxicity.train(docs, labels.where("false"))).where("score >= 0.5").count() == 0


def test_all_words_of_clean_documents_count():
    # Labels and insults are made up for the test.
    toxic = [words(i, 40) + " idiot" for i in range(30)]
    clean = [" ".join([words(i, 17 * k + 5), "idiotic", words(i + 99, 17 * (60 - k))]) for i, k in enumerate([1, 2, 3, 4] * 10)]
    model = toxicity.fit_field([*toxic, *clean], [1] * len(toxic) + [0] * len(clean))
    assert model.evidence("idiot") > 0 > model.evidence("idiotic")
    assert model.evidence("idiotic") < model.evidence("idiotism") - 1


def test_page_layout(spark):
    page = """<title>no</title><p>One<p>Two<br>lines<ul><li>a<li>b</ul><table><tr><th>Name<th>Qty<tr><td>pie<td>3</table>
    <div hidden>no</div><p style="display:none">no</p><script>"</p>"</script>&lt;end"""
    assert html_text.visible_text(page) == "One\n\nTwo\nlines\n\n- a\n- b\n\nName  Qty\npie   3\n\n<end"
    odd_pages = [None, "", "plain", "<", "<div", "<p a='", "</p></td>", "<td>x", "<b>" * 30_000 + "deep"]
    rows = html_text.extract_text(spark.createDataFrame([(i, "u", p) for i, p in enumerate(odd_pages)], "page_id long, url string, html string")).collect()
    assert len(rows) == len(odd_pages) and rows[7].text == "x" and rows[8].text == "deep" and rows[0].text == ""


def test_only_attributes_hide_elements():
    shown = [
        '<a title="The hidden cost">x</a>', '<div class="hidden md:block">x</div>', "<body class='menu hidden wide'>x", "<p data-hidden=1 id=hidden>x",
        '<p title="style=display:none">x', '<p data-style="display:none">x', '<details title="now" open>x</details>', '<p title = "a > b hidden ">x',
    ]
    unseen = [
        "<p hidden>x", "<p HIDDEN=''>x", '<p class="a"hidden>x', "<div id=a hidden/>x", '<p style="color: red; Display : none">x', "<p style=visibility:hidden>x",
        "<p style='font: \"a\"; display:none'>x", '<details title="an open door">x</details>', '<dialog class="not open">x</dialog>',
    ]
    assert [html_text.visible_text(p) for p in shown] == ["x"] * len(shown)
    assert [html_text.visible_text(p) for p in unseen] == [""] * len(unseen)


def test_table_cells_begin_where_their_columns_do():
    """Random tables, against a grid in which every cell marks the places it takes."""
    rng = random.Random(4)
    for _ in range(60):
        taken, at, page = set(), {}, "<table>"
        for row in range(rng.randrange(1, 7)):
            page += "<tr>"
            column = 0
            for n in range(rng.randrange(1, 5)):
                while (row, column) in taken:
                    column += 1
                down, wide = rng.choice([1, 1, 2, 3]), rng.choice([1, 1, 1, 2])
                if any((row, column + i) in taken for i in range(wide)):
                    wide = 1
                text = f"r{row}n{n}" + "x" * rng.choice([0, 3, 70])
                page += f"<td rowspan={down} colspan={wide}>{text}</td>"
                at[text.rstrip("x")] = column
                taken |= {(row + i, column + j) for i in range(down) for j in range(wide)}
                column += wide
        found = {}
        for line in html_text.visible_text(page).split("\n"):
            for cell in re.finditer(r"(r\dn\d)x*", line):
                found[cell[1]] = cell.start()
        assert found.keys() == at.keys()
        begins = {column: found[name] for name, column in at.items()}
        assert all(found[name] == begins[column] for name, column in at.items())
        assert sorted(begins.values()) == [begins[c] for c in sorted(begins)] and len(set(begins.values())) == len(begins)


def test_wide_cells_drawings_and_visible_children():
    long = "long " * 20
    text = html_text.visible_text
    assert text(f"<table><tr><td>{long}<td>1<td>2<tr><td>short<td>3<td>4</table>") == f"{long.strip()}\n       1  2\nshort  3  4"
    assert text("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d<td>e</table>") == "a  b\n   c\nd  e"
    assert text("<p>Map <svg><title>no</title><defs><text>no</text></defs><text>North</text><text>South</text></svg>") == "Map\nNorth\nSouth"
    assert text("<div style='visibility:hidden'>no <b style='visibility: visible'>yes <i>too</i></b> no</div>") == "yes too"
    assert text("<div style='display:none'>no <b style='visibility: visible'>no</b></div>") == ""


def test_page_rows_with_odd_columns(spark):
    rows = spark.createDataFrame([(1, "u", "<p>a", "x"), (1, "u", "<p>a", "y")], "page_id int, url string, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(rows).collect()] == [(1, "u", "a")] * 2
    assert html_text.extract_text(rows.limit(0)).collect() == []
