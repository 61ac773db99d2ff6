"""Parsing, formatting and exact rounding expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ticketyard.functions.numbers import rounded_ratio
from ticketyard.functions.parse import (
    parse_day_first_date,
    parse_day_first_timestamp,
    parse_money,
    parse_score,
    parse_year_first_date,
)
from ticketyard.functions.text import day_month_year_time, shortest_decimal


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_day_first_timestamps(spark):
    values = [
        "01-08-2023 00:00", "1/8/2023 3:05", "01.08.2023 10:00", "1-8-2023", "31-02-2023 10:00",
        "01-08-2023 11:13:59", "2023-08-01 10:00", "n/a", "01-08-2023 24:00", None,
    ]
    got = [r[0] for r in one_col(spark, values).select(parse_day_first_timestamp("v")).collect()]
    assert got == [
        dt.datetime(2023, 8, 1, 0, 0), dt.datetime(2023, 8, 1, 3, 5), dt.datetime(2023, 8, 1, 10, 0),
        dt.datetime(2023, 8, 1), None, None, None, None, None, None,
    ]


def test_year_first_dates(spark):
    got = [r[0] for r in one_col(spark, ["2023-08-02", "2023-8-2", "02-08-2023", "2023-02-30"]).select(
        parse_year_first_date("v")).collect()]
    assert got == [dt.date(2023, 8, 2), dt.date(2023, 8, 2), None, None]


def test_money_and_scores(spark):
    prices = ["10.50", "20.005", " 42.10", "-15.00", "1,001.00", "1e3", "12..5", "99999999.995", "0.5", "-"]
    got = [r[0] for r in one_col(spark, prices).select(parse_money("v")).collect()]
    assert got == [Decimal("10.50"), Decimal("20.01"), Decimal("42.10"), Decimal("-15.00"), None, None, None,
                   None, Decimal("0.50"), None]
    scores = ["4.5", "5.5", "0", "6", " 4", "3.0", "x", "-1"]
    got = [r[0] for r in one_col(spark, scores).select(parse_score("v")).collect()]
    assert got == [5, None, None, None, 4, 3, None, None]


def test_rounded_mean_is_exact(spark):
    # 200 scores of 4 and one of 5: 805 / 201 = 4.00497..., rounds to 4.00
    df = spark.createDataFrame([(4,)] * 200 + [(5,)], "s int")
    row = df.agg(F.sum("s").alias("t"), F.count("s").alias("n")).select(
        rounded_ratio(F.col("t"), F.col("n"), 2, "decimal(5,2)")
    ).first()
    assert row[0] == Decimal("4.00")


def test_half_away_from_zero_for_negatives(spark):
    df = spark.createDataFrame([(-5, 2), (5, 2), (-1, 3)], "t long, n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("t"), F.col("n"), 0, "decimal(5,0)")).collect()]
    assert got == [Decimal("-3"), Decimal("3"), Decimal("0")]


def test_shortest_decimal_and_dates(spark):
    df = spark.createDataFrame(
        [(Decimal("10.50"),), (Decimal("0.50"),), (Decimal("100.00"),), (Decimal("-0.25"),), (Decimal("0.00"),)],
        "v decimal(10,2)",
    )
    assert [r[0] for r in df.select(shortest_decimal("v")).collect()] == ["10.5", ".5", "100", "-.25", "0"]
    ts = spark.createDataFrame([(dt.datetime(2023, 8, 7, 10, 0),)], "v timestamp_ntz")
    assert ts.select(day_month_year_time("v")).first()[0] == "07-AUG-2023 10:00:00"


def test_a_line_feed_after_a_value_is_not_part_of_it(spark):
    row = one_col(spark, ["x"]).select(
        parse_day_first_timestamp(F.lit("12-05-2023 10:00\n")), parse_day_first_timestamp(F.lit("12-05-2023\n")), parse_year_first_date(F.lit("2023-05-12\n")),
        parse_money(F.lit("5\n")), parse_score(F.lit("5\n")),
    ).first()
    assert tuple(row) == (None,) * 5


def test_numbers_are_rounded_once(spark):
    prices = ["0.00499999999999999999999", "-0.005", "0.0050000000000000000000001", "7.", ".125", "1." + "9" * 60]
    got = [r[0] for r in one_col(spark, prices).select(parse_money("v")).collect()]
    assert got == [Decimal(x) for x in ("0.00", "-0.01", "0.01", "7.00", "0.13", "2.00")]
    assert one_col(spark, ["4.4999999999999999999999"]).select(parse_score("v")).first()[0] == 4


def test_day_first_dates(spark):
    got = [r[0] for r in one_col(spark, ["02-08-2023", "2/8/2023", "2.8.2023", "02-08-2023 10:00", "2023-08-02", "31-02-2023", "02-08-2023\n"]).select(parse_day_first_date("v")).collect()]
    assert got == [dt.date(2023, 8, 2)] * 3 + [None] * 4
