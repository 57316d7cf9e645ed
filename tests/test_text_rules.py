"""Cleaning and parsing rules on small hand-built values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from payline.functions.text import clean_columns, clean_route, clean_text, normalize_kpi, parse_number


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [("  rota  ", "ROTA"), ("-", None), ("null", None), ("None", None), ("nan", None), ("", None),
     ("\t bdpn ", "BDPN"), ("ação", "AÇÃO"), (None, None)],
)
def test_clean_text(spark, raw, expected):
    assert one(spark, clean_text, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("1,25", 1.25), ("87,5%", 0.875), ("-", None), ("1.234,56", 1234.56), ("1,234.56", 1.23456),
     ("1.234", 1.234), ("1.234.567", None), ("1%", 1.0), ("0,5%", 0.5), ("-5%", -5.0), ("150%", 1.5),
     ("1d", None), ("0x1p3", None), ("inf", None), ("1_000", None), (" 0.87", 0.87), ("87.5 %", 0.875),
     ("#N/D", None), ("NULL", None), (None, None), ("1e3", 1000.0), (".5", 0.5)],
)
def test_parse_number(spark, raw, expected):
    got = one(spark, parse_number, raw)
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_clean_columns_matches_single_column_rules(spark):
    values = ["1,25", "87,5%", "-", " x ", None, "150%", "#REF!"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "row_no long, v string")
    got = clean_columns(df, keep=["row_no"], text={"t": "v"}, numbers={"n": "v"}, errors={"e": "v"}).orderBy("row_no")
    rows = got.collect()
    singles = df.select("row_no", clean_text("v").alias("t"), parse_number("v").alias("n")).orderBy("row_no").collect()
    assert [(r.t, r.n) for r in rows] == [(r.t, r.n) for r in singles]
    assert [r.e for r in rows] == [False] * 6 + [True]


def test_normalize_kpi(spark):
    assert one(spark, normalize_kpi, "  positivacao   total  ") == "POSITIVACAO TOTAL"


@pytest.mark.parametrize("raw", ["ROTA - VA300CRBC", "ROTA-VA300CRBC", "ROTAVA300CRBC", " rota - va300 "])
def test_clean_route(spark, raw):
    df = spark.createDataFrame([(raw, "CRBC")], "r string, c string")
    assert df.select(clean_route("r", F.col("c")).alias("x")).collect()[0].x == "VA300"


def test_clean_route_only_prefix_is_null(spark):
    df = spark.createDataFrame([("ROTA", "CRBC"), ("CRBC", "CRBC")], "r string, c string")
    assert [r.x for r in df.select(clean_route("r", F.col("c")).alias("x")).collect()] == [None, None]


def test_columns_are_parsed_alike_however_many(spark):
    values = ["1,25", " 87,5%", "1.234,56", "1%", "250 %", "\u00a07\t", "-", "none", "", "1e3", "+.5", "1 000,5", "#N/D", "inf", "ação", None]
    df = spark.createDataFrame([(v, v, v) for v in values], "a string, b string, c string")
    few = clean_columns(df, text={"T": "a"}, numbers={"A": "a"}).collect()
    many = clean_columns(df, text={"T": "a"}, numbers={"A": "a", "B": "b", "C": "c"}).collect()
    rules = df.select(clean_text("a"), parse_number("a")).collect()
    assert [tuple(r) for r in few] == [tuple(r) for r in rules]
    assert [tuple(r) for r in many] == [(t, n, n, n) for t, n in rules]
