"""Edge cases of the column rules, on small rows built here (odd values included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    GENDER_CODES,
    GENDER_WORDS,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode,
    match_key,
    normalize_country,
    null_after,
    parse_yyyymmdd,
    repair_amount,
    repair_price,
    strip_spaces,
)


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_decode_marital_status(spark):
    got = one_column(spark, [" m", "S", "X", "", None], "string", lambda c: decode(c, MARITAL_STATUS_CODES))
    assert got == ["Married", "Single", "n/a", "n/a", "n/a"]


def test_decode_gender_code_rejects_words(spark):
    assert one_column(spark, ["f ", "Male"], "string", lambda c: decode(c, GENDER_CODES)) == ["Female", "n/a"]


def test_decode_product_line(spark):
    got = one_column(spark, ["S ", None, "t", "m "], "string", lambda c: decode(c, PRODUCT_LINE_CODES))
    assert got == ["Other Sales", "n/a", "Touring", "Mountain"]


def test_decode_gender_words(spark):
    got = one_column(spark, [" female", "Male", "", "x"], "string", lambda c: decode(c, GENDER_WORDS))
    assert got == ["Female", "Male", "n/a", "n/a"]


def test_normalize_country(spark):
    got = one_column(spark, ["USA", "de", " ", None, " Canada", "us "], "string", normalize_country)
    assert got == ["United States", "Germany", "n/a", "n/a", " Canada", "United States"]


def test_strip_spaces_keeps_tabs(spark):
    assert one_column(spark, ["  a b  ", "\tx\t ", None], "string", strip_spaces) == ["a b", "\tx\t", None]


def test_match_key(spark):
    assert one_column(spark, ["ab-1  ", " Ab-1", None], "string", match_key) == ["AB-1", " AB-1", None]


def test_parse_yyyymmdd(spark):
    got = one_column(spark, [20130228, 0, 12345, None, 20130230, -1, 20600101], "int", parse_yyyymmdd)
    assert got == [dt.date(2013, 2, 28), None, None, None, None, None, dt.date(2060, 1, 1)]


def test_parse_yyyymmdd_strict_raises(spark):
    df = spark.createDataFrame([(20130230,)], "x int")
    with pytest.raises(Exception):
        df.select(parse_yyyymmdd("x", strict=True)).collect()


def test_null_after(spark):
    got = one_column(spark, [dt.date(2025, 1, 2), dt.date(2025, 1, 1), dt.date(1910, 1, 1)], "date",
                     lambda c: null_after(c, dt.date(2025, 1, 1)))
    assert got == [None, dt.date(2025, 1, 1), dt.date(1910, 1, 1)]


REPAIRS = [
    # amount, quantity, price -> repaired amount, repaired price
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((20, 2, None), (20, 10)),
    ((20, 2, -10), (20, 10)),
    ((30, 2, -10), (20, 15)),
    ((20, 2, 0), (0, 10)),
    ((7, 2, None), (7, 3)),
    ((-7, 2, None), (None, -3)),
    ((None, 2, -10), (20, None)),
    ((20, 0, None), (20, None)),
    ((20, 0, 10), (0, 10)),
    ((20, None, 10), (20, 10)),
]


def test_sales_repairs_read_raw_values(spark):
    df = spark.createDataFrame([r for r, _ in REPAIRS], "a int, q int, p int")
    got = df.select(repair_amount("a", "q", "p"), repair_price("a", "q", "p")).collect()
    assert [tuple(r) for r in got] == [want for _, want in REPAIRS]


def test_key_derivations(spark):
    from strata.functions import category_id, prefer_source, product_number, strip_prefix, strip_separator
    df = spark.createDataFrame([("AB-CD-XY-100", "NASCU1"), ("AB", "NASNAS1"), (None, "CUNAS1")], "k string, c string")
    got = [tuple(r) for r in df.select(category_id("k"), product_number("k"), strip_prefix("c", "NAS")).collect()]
    assert got == [("AB_CD", "XY-100", "CU1"), ("AB", "", "NAS1"), (None, None, "CUNAS1")]
    assert one_column(spark, ["CU-0-1"], "string", strip_separator) == ["CU01"]
    pairs = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in pairs.select(prefer_source("a", "b", "n/a")).collect()] == ["Male", "Female", "n/a"]
