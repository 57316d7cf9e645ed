"""Relational operators on small frames: as-of tier lookup, first-row rules, verdicts."""

import pytest
from pyspark.sql import functions as F

from payline.functions.scoring import band, null_skipping_sum, performance
from payline.operators.relational import first_values, keep_first, numeric_verdict, with_tier


def ladder(spark, tiers):
    return spark.createDataFrame(
        [(i, float(d), float(g)) for i, (d, g) in enumerate(tiers)], "row_no long, FaixaDe double, EscalaAtingida double"
    )


@pytest.mark.parametrize(
    "tiers, total, expected",
    [([(0, 0), (0.8, 0.7), (0.9, 0.8)], 0.85, 0.7), ([(0, 0), (0.8, 0.7), (0.9, 0.8)], 1.5, 0.8),
     ([(0, 0), (0.8, 0.7), (1.0, 1.0)], 0.95, 0.7), ([(0.05, 0)], 0.01, None), ([(0, 0.5)], None, None)],
)
def test_tier_lookup(spark, tiers, total, expected):
    df = spark.createDataFrame([(total,)], "t double")
    got = with_tier(df, "p", "t", ladder(spark, tiers)).collect()[0].p
    assert got == expected


def test_equal_thresholds_take_later_tier(spark):
    df = spark.createDataFrame([(1.0,)], "t double")
    assert with_tier(df, "p", "t", ladder(spark, [(1, 0.5), (1, 0.9)])).collect()[0].p == 0.9


def test_performance_and_band(spark):
    df = spark.createDataFrame(
        [(100.0, 80.0, 5.0, 10.0)], "t1 double, a1 double, t2 double, a2 double"
    )
    r = df.select(performance(F.col("t1"), F.col("a1")).alias("hi"),
                  performance(F.col("t2"), F.col("a2"), lower_is_better=True).alias("lo"),
                  performance(F.lit(0.0), F.col("a1")).alias("zero")).collect()[0]
    assert (r.hi, r.lo, r.zero) == (0.8, 0.5, None)
    vals = [None, 0.70, 0.71, 0.75, 0.81, 0.90, 1.0, 1.01]
    got = [x.b for x in spark.createDataFrame([(v,) for v in vals], "v double").select(band(F.col("v")).alias("b")).collect()]
    assert got == ["Sem cálculo", "Irregular", "Regular", "Regular", "Em linha", "Em linha", "Em linha", "Alta"]


def test_null_skipping_sum_snaps_threshold_noise(spark):
    df = spark.createDataFrame([(0.2, None, 0.3, 0.4, 0.1)], "a double, b double, c double, d double, e double")
    r = df.select(null_skipping_sum([F.col("a"), F.col("b"), F.col("c")]).alias("s1"),
                  null_skipping_sum([F.col("b")]).alias("s2"),
                  null_skipping_sum([F.col("a"), F.col("d"), F.col("c"), F.col("e")]).alias("s3")).collect()[0]
    assert r.s1 == 0.5 and r.s2 == 0.0 and r.s3 == 1.0


def test_first_row_and_first_non_null(spark):
    df = spark.createDataFrame([("k", 2, 5.0), ("k", 1, None), ("j", 1, 1.0)], "key string, row_no long, v double")
    got = {r.key: r for r in first_values(df, ["key"], [("row", F.col("v"), None, False),
                                                          ("nn", F.col("v"), None, True)]).collect()}
    assert got["k"].row is None and got["k"].nn == 5.0 and got["j"].row == 1.0


def test_keep_first_survives_repartition(spark):
    rows = [("k", i, f"v{i}") for i in range(50, 0, -1)] + [("j", 7, "x")]
    df = spark.createDataFrame(rows, "key string, row_no long, v string").repartition(7)
    got = {r.key: (r.row_no, r.v, r.n) for r in keep_first(df, ["key"], count_as="n").collect()}
    assert got == {"k": (1, "v1", 50), "j": (7, "x", 1)}


def test_numeric_verdicts(spark):
    df = spark.createDataFrame([(None, None), (None, 0.00005), (None, 1.0), (1.0, 1.00005), (1.0, 1.1)],
                               "a double, b double")
    sup = [r.v for r in df.select(numeric_verdict(F.col("a"), F.col("b"), 0.0001, True).alias("v")).collect()]
    hid = [r.v for r in df.select(numeric_verdict(F.col("a"), F.col("b"), 0.0001, False).alias("v")).collect()]
    assert sup == ["OK", "OK_EQUIVALENTE_ZERO", "DIVERGENTE_NULO_NUMERO", "OK", "DIVERGENTE"]
    assert hid[1] == "DIVERGENTE_NULO_NUMERO"


def test_tier_lookup_with_a_long_ladder(spark):
    tiers = spark.range(12_000).select(
        F.col("id").alias("row_no"), F.col("id").cast("double").alias("FaixaDe"), (F.col("id") * 2.0).alias("EscalaAtingida")
    )
    df = spark.createDataFrame([(11_500.5,), (-1.0,), (None,)], "t double")
    assert [r.p for r in with_tier(df, "p", "t", tiers).collect()] == [23_000.0, None, None]
