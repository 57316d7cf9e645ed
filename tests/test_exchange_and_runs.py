"""Semicolon CSV round trip and rerunnable table-writing runs."""

import os

from payline.close import MonthlyClose
from payline.runs import run_promoter_close
from payline.sources.csv import read_semicolon_csv, write_semicolon_csv


def test_csv_round_trip_is_exact(spark, data_root, tmp_path):
    staged = MonthlyClose(spark, os.path.join(data_root, "odd")).actuals
    path = write_semicolon_csv(staged, str(tmp_path / "stg_actuals"))
    back = read_semicolon_csv(spark, path, staged.schema)
    assert back.columns == staged.columns
    assert back.exceptAll(staged).count() == 0 and staged.exceptAll(back).count() == 0
    first_line = open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")),
                      encoding="utf-8").readline()
    assert first_line.startswith("﻿row_no;AnoMes;KPI")


def test_small_csv_header(spark, tmp_path):
    df = spark.createDataFrame([("CRBC", " PA 1;x ")], "Centro string, Rota string")
    path = write_semicolon_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, read_semicolon_csv(spark, path, df.schema).collect())) == [("CRBC", " PA 1;x ")]


def test_promoter_close_rerun_overwrites(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "out")
    first = {r.Tabela: r.Linhas for r in run_promoter_close(spark, base, out).collect()}
    second = {r.Tabela: r.Linhas for r in run_promoter_close(spark, base, out).collect()}
    assert first == second and first["promoter_scorecard"] == first["promoter_base"] > 0


def test_csv_keeps_empty_text_nulls_and_line_breaks(spark, tmp_path):
    # Rows made up for the test.
    rows = [("a", ""), ("b", None), ("c", "two\nlines; \"quoted\""), (None, " padded ")]
    df = spark.createDataFrame(rows, "k string, v string")
    back = read_semicolon_csv(spark, write_semicolon_csv(df, str(tmp_path / "texts")), df.schema)
    assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, rows))


def test_csv_files_have_a_bounded_number_of_rows(spark, tmp_path):
    df = spark.range(0, 10, 1, 1).selectExpr("id", "concat('line\\n', id) AS text")
    path = write_semicolon_csv(df, str(tmp_path / "t"), file_rows=4)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    assert sorted(map(tuple, read_semicolon_csv(spark, path, df.schema).collect())) == [(i, f"line\n{i}") for i in range(10)]
