"""Parsing, rounding, numbering and ranking on hand-built rows.

All values, including the deliberately malformed numbers and flags, are made up for the tests.
"""

from __future__ import annotations

import time
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.decimals import margin_pct, round_mean, round_ratio
from tillroll.functions.parse import int_literal, iso_date, natural_key, plain_decimal, time_literal, yn_flag
from tillroll.operators.keys import number_rows
from tillroll.operators.ranking import dense_rank_desc
from tillroll.plans.reports import catalogue_margin_expr, lead_time_band, risk_band


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize("text,expected", [
    ("123.4", Decimal("123.40")), (" 123.40", Decimal("123.40")), ("-5", Decimal("-5.00")),
    ("123.455", Decimal("123.46")), ("-0.005", Decimal("-0.01")), ("1.2340e+02", None),
    ("$123.40", None), ("12,34", None), ("N/A", None), ("", None), (None, None),
    ("1e2", None), ("123.", None), ("99999999999", None),
])
def test_plain_decimal(spark, text, expected):
    df = one_column(spark, [text]).select(plain_decimal("v", T.DecimalType(10, 2)).alias("x"))
    assert df.first()["x"] == expected


@pytest.mark.parametrize("text,expected", [
    ("1", 1), (" 2", 2), ("-1", -1), ("+7", 7), ("1.0", None), ("abc", None), ("", None),
    (None, None), ("2147483648", None), ("20241201.0", None),
])
def test_int_literal(spark, text, expected):
    assert one_column(spark, [text]).select(int_literal("v").alias("x")).first()["x"] == expected


@pytest.mark.parametrize("text,expected", [
    ("Y", True), ("y", True), ("Y ", True), (" Y", False), ("Yes", False), ("TRUE", False),
    ("1", False), ("", False), (None, False), ("N ", False),
])
def test_yn_flag(spark, text, expected):
    assert one_column(spark, [text]).select(yn_flag("v").alias("x")).first()["x"] is expected


def test_iso_date_and_key(spark):
    df = one_column(spark, ["2024-02-29", "2025-02-30", "20240131", " 2024-01-05 "])
    got = [r["d"] for r in df.select(iso_date("v").alias("d")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-02-29", None, None, "2024-01-05"]
    keys = one_column(spark, ["prd001 ", " prd001", "PRD001"]).select(natural_key("v").alias("k"))
    assert [r["k"] for r in keys.collect()] == ["PRD001", " PRD001", "PRD001"]


def test_mean_is_exact(spark):
    # 9,999 values of 0.01 among 20,000: the mean 0.0049995 rounds to 0.00, not 0.01.
    rows = [(Decimal("0.01"),)] * 9999 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "x decimal(12,2)")
    out = df.agg(round_mean(F.sum("x"), F.count("x")).alias("m")).first()["m"]
    assert out == Decimal("0.00")
    half = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.00"),)], "x decimal(12,2)")
    assert half.agg(round_mean(F.sum("x"), F.count("x")).alias("m")).first()["m"] == Decimal("0.01")


def test_margin_and_ratio(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("3.00")), (Decimal("-1.00"), Decimal("8.00")),
         (Decimal("5.00"), Decimal("0.00")), (None, Decimal("2.00"))],
        "gp decimal(22,2), rev decimal(22,2)")
    got = [r["m"] for r in df.select(margin_pct(F.col("gp"), F.col("rev")).alias("m")).collect()]
    assert got == [Decimal("33.33"), Decimal("-12.50"), None, None]
    assert df.select(round_ratio(F.col("gp"), F.col("rev"), out_scale=4).alias("r")).first()[
        "r"] == Decimal("0.3333")


def test_catalogue_margin_limits(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("0.00")), (Decimal("11.00"), Decimal("1.00")),
         (Decimal("10.00"), Decimal("1.00")), (Decimal("60.00"), Decimal("100.00"))],
        "cost decimal(10,2), price decimal(10,2)")
    got = [r["m"] for r in df.select(
        catalogue_margin_expr(F.col("cost"), F.col("price")).alias("m")).collect()]
    assert got == [None, None, Decimal("-900.00"), Decimal("40.00")]


def test_bands(spark):
    df = spark.createDataFrame([(Decimal("0.95"), 14), (Decimal("0.85"), 30),
                                (Decimal("0.84"), 31), (None, None)],
                               "r decimal(4,2), d int")
    got = [(r["a"], r["b"]) for r in df.select(risk_band(F.col("r")).alias("a"),
                                               lead_time_band(F.col("d")).alias("b")).collect()]
    assert got == [("Low Risk", "Fast (<= 14 days)"), ("Medium Risk", "Standard (15-30 days)"),
                   ("High Risk", "Long Lead (> 30 days)"), ("High Risk", "Long Lead (> 30 days)")]


@pytest.mark.parametrize("small_rows", [0, 1000])
def test_number_rows_dense_and_ordered(spark, small_rows):
    keys = [f"K{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    out = number_rows(df, ["k"], "key", base=41, parts=7, small_rows=small_rows).collect()
    by_key = {r["k"]: r["key"] for r in out}
    assert sorted(by_key.values()) == list(range(42, 1042))
    assert [by_key[k] for k in sorted(by_key)] == list(range(42, 1042))


def test_numbered_rows_move_once(spark, capsys):
    number_rows(spark.range(50), ["id"], "key", parts=3, small_rows=0).explain()
    # Only the row counts of the ranges are grouped.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_dense_rank_desc(spark):
    values = [5, 3, None, 5, 1, None, 3, 7]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["rk"] for r in dense_rank_desc(df, "v", "rk").collect()}
    assert got == {0: 2, 1: 3, 2: 5, 3: 2, 4: 4, 5: 5, 6: 3, 7: 1}


@pytest.mark.parametrize("zone", ["UTC", "Australia/Sydney"])
def test_time_literal_ignores_the_process_time_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        text = spark.range(1).select(time_literal(datetime(2025, 1, 7, 3, 4, 5, 60)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-01-07 03:04:05.00006"


def rows_of(df):
    return Counter((r["g"], r["n"], r["sx"]) for r in df.collect())
