import os
import tempfile

from simrec.operators import text as tx

# Made-up text lines with the padding cases of the sample job.
LINES = ["Ka ka", "ka  b", " a", "a b  ", "", "   ", "x\ty", "a:b c\r", "Ka ka"]


def test_word_count(spark):
    df = spark.createDataFrame([(l,) for l in LINES], "value string")
    got = {r["word"]: r["n"] for r in tx.word_count(df).collect()}
    assert got == {"Ka": 2, "ka": 3, "": 3, "b": 2, "a": 2, "x\ty": 1, "a:b": 1, "c\r": 1}
    assert sum(got.values()) == tx.tokens(df).count()


def test_count_lines_round_trip(spark):
    df = spark.createDataFrame([(l,) for l in LINES], "value string")
    out = os.path.join(tempfile.mkdtemp(prefix="simrec-wc-"), "lines")
    counts = tx.word_count(df)
    tx.write_count_lines(counts, out)
    back = spark.read.option("lineSep", "\n").text(out).collect()
    parsed = {r[0].rsplit(":", 1)[0]: int(r[0].rsplit(":", 1)[1]) for r in back}
    assert parsed == {r["word"]: r["n"] for r in counts.collect()}


def test_lines_containing(spark):
    df = spark.createDataFrame([("abc",), ("A",), ("b",), ("á",), ("ab",)], "value string")
    assert {r[0]: r[1] for r in tx.lines_containing(df).collect()} == {"a": 2, "b": 3}
