"""Column functions: strict time parsing, day counts, bins, labels and text formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.config import FREQUENCY_EDGES, MONETARY_EDGES, RECENCY_EDGES, SEGMENT_THRESHOLDS
from marketlens.functions import (
    bin_score,
    days_since,
    fold_text,
    format_amount,
    format_count,
    month_index,
    month_label,
    parse_timestamp,
    threshold_label,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2018-01-09 11:40:54", dt.datetime(2018, 1, 9, 11, 40, 54)),
        ("  2018-01-09 11:40:54 ", dt.datetime(2018, 1, 9, 11, 40, 54)),
        ("2018-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2018-06-20T20:59:02", None),
        ("2017-04-14", None),
        ("29/09/2017 19:22", None),
        ("NA", None),
        ("", None),
        (None, None),
        ("2018-01-09 24:00:00", None),
    ],
)
def test_parse_timestamp_accepts_only_the_exact_shape(spark, text, expected):
    assert _one(spark, parse_timestamp("v"), text) == expected


@pytest.mark.parametrize(
    "ts, days",
    [
        (dt.datetime(2018, 12, 1, 10, 0), 29),
        (dt.datetime(2018, 12, 31, 0, 0), 0),
        (dt.datetime(2018, 12, 31, 0, 0, 1), -1),
        (dt.datetime(2017, 12, 31, 0, 0), 365),
    ],
)
def test_days_since_rounds_down(spark, ts, days):
    assert _one(spark, days_since("v", "2018-12-31 00:00:00"), ts, "v timestamp_ntz") == days


def test_bins_include_lower_edge_only(spark):
    values = [-2, -1, 0, 29, 30, 364, 365, 10000]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r.s for r in df.select(bin_score("v", RECENCY_EDGES).alias("s")).collect()]
    assert got == [0, 1, 1, 1, 2, 5, 0, 0]
    freq = [r.s for r in df.select(bin_score("v", FREQUENCY_EDGES).alias("s")).collect()]
    assert freq == [0, 1, 1, 5, 0, 0, 0, 0]
    money = [r.s for r in df.select(bin_score("v", MONETARY_EDGES).alias("s")).collect()]
    assert money == [0, 1, 1, 1, 1, 3, 3, 0]


def test_threshold_labels_take_the_first_minimum_met(spark):
    df = spark.createDataFrame([(v,) for v in (15, 13, 12, 10, 9, 7, 6, 0)], "v int")
    got = [r.s for r in df.select(threshold_label("v", SEGMENT_THRESHOLDS, "low_value").alias("s")).collect()]
    assert got == ["high_value", "high_value", "potential_high_value", "potential_high_value",
                   "general_value", "general_value", "low_value", "low_value"]


def test_month_label_and_index(spark):
    ts = dt.datetime(2017, 1, 5, 3, 0)
    assert _one(spark, month_label("v"), ts, "v timestamp_ntz") == "2017-01"
    assert _one(spark, month_label("v", padded=False), ts, "v timestamp_ntz") == "2017-1"
    df = spark.createDataFrame([(2017, 11)], "y int, m int")
    assert df.select(month_index("y", "m").alias("p")).first().p == 2017 * 12 + 11


def test_display_formats(spark):
    assert _one(spark, format_count("v"), 1234567, "v long") == "1,234,567"
    assert _one(spark, format_amount(F.col("v"), 2, "R$"), Decimal("13591643.70"), "v decimal(18,2)") == "R$13,591,643.70"
    assert _one(spark, format_amount(F.col("v"), 2, "R$"), Decimal("0.50"), "v decimal(18,2)") == "R$0.50"


@pytest.mark.parametrize(
    "city, key",
    [
        ("São Paulo", "sao paulo"),
        ("São  Paulo ", "sao paulo"),
        ("  SAO PAULO", "sao paulo"),
        ("sao paulo", "sao paulo"),
        ("Sa\u0303o\tPaulo", "sao paulo"),
        (None, None),
    ],
)
def test_fold_text_ignores_case_accents_and_spacing(spark, city, key):
    assert _one(spark, fold_text("v"), city) == key


@pytest.mark.parametrize(
    "total, count, expected",
    [
        ("2469.13", 2, 1234.57),
        ("-2469.13", 2, -1234.57),
        ("5.35", 2, 2.68),
        ("1.00", 3, 0.33),
        ("2.00", 3, 0.67),
        ("0.01", 2, 0.01),
        ("-0.01", 2, -0.01),
        ("5.00", 0, None),
    ],
)
def test_rounded_mean_rounds_halves_away_from_zero_exactly(spark, total, count, expected):
    from marketlens.functions.scalar import rounded_mean

    df = spark.createDataFrame([(Decimal(total), count)], "t decimal(18,2), n long")
    assert df.select(rounded_mean("t", "n").alias("m")).first().m == expected


def test_times_lose_any_white_space_around_them(spark):
    rows = [("\t2018-01-02 03:04:05",), ("\u00a02018-01-02 03:04:05 \n",), ("\t",)]
    parsed = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_timestamp("t")).collect()]
    assert [str(p) for p in parsed] == ["2018-01-02 03:04:05"] * 2 + ["None"]
