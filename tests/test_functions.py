from pyspark.sql import functions as F

from simrec.functions import compose_item_key, decode_item_id, origin_item_id, parse_int, serving_key, split_item_key
from simrec.functions.text import tokenize


def col_values(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_decode_item_id_rules(spark):
    codes = ["1000030000518", "100003518", "1000030000518.7", "100003+518", "100003-5",
             "100003 518", "100003", "1000032147483648", "100003518abc", "100003518\t", "100003518\n", "1000030000000", None]
    want = [518, 518, 518, 518, -5, None, None, None, None, None, None, 0, None]
    assert col_values(spark, codes, decode_item_id) == want


def test_parse_int_rules(spark):
    cities = ["3", "03", "+3", " 3", "3.0", "x", "", "n/a", "2147483648", "三", None]
    assert col_values(spark, cities, parse_int) == [3, 3, 3, None, None, None, None, None, None, None, None]


def test_origin_item_id(spark):
    codes = ["1000030000518", "1000030000000", "10000300", "1000030", "10000300005.5", "1000030 12", "10000309223372036854775808"]
    assert col_values(spark, codes, origin_item_id) == ["518", "0", "0", None, None, None, None]


def test_item_keys_round_trip(spark):
    df = spark.createDataFrame([(3, 518), (12, 7)], "city_id int, item_id int")
    keys = [r[0] for r in df.select(compose_item_key("city_id", "item_id")).collect()]
    assert keys == ["3_518", "12_7"]
    raw = spark.createDataFrame([("03_518",), ("x_5",), ("_5",), (" 3_5",), (None,)], "k string")
    parts = [tuple(r[0]) if r[0] is not None else None for r in raw.select(split_item_key("k")).collect()]
    assert parts == [(3, "518"), (None, "5"), (None, "5"), (None, "5"), (None, None)]


def test_serving_key(spark):
    df = spark.createDataFrame([(3, 518)], "city_id int, item_id int")
    assert df.select(serving_key("city_id", "item_id")).first()[0] == "recom_cid_andprojectid_to_hids^3^518"


def test_tokenize_like_a_single_space_split(spark):
    lines = ["a b", "a  b", " a", "a b  ", "", "  ", "a\tb", "Ka ka\r"]
    got = col_values(spark, lines, tokenize)
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["a\tb"], ["Ka", "ka\r"]]
