"""Column helpers against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from arrivals_mart.functions import (
    age_band,
    days_in_month,
    guarded_correlation,
    guarded_slope,
    iso_weekday,
    month_start,
    sas_date,
    to_int,
    visa_label,
    week_start,
)


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("r")).first().r


@pytest.mark.parametrize(
    "days,expected",
    [(20454.0, dt.date(2016, 1, 1)), (20513.0, dt.date(2016, 2, 29)), (0.0, dt.date(1960, 1, 1)),
     (-1.0, dt.date(1959, 12, 31)), (None, None), (float("nan"), None)],
)
def test_sas_date(spark, days, expected):
    assert one(spark, sas_date, days, "v double") == expected


@pytest.mark.parametrize("code,label", [(1.0, "Business"), (2.0, "Pleasure"), (3.0, "Student"), (4.0, "Student"),
                                        (None, "Student"), (float("nan"), "Student")])
def test_visa_label(spark, code, label):
    assert one(spark, visa_label, code, "v double") == label


@pytest.mark.parametrize("age,band", [(0, 0), (9, 0), (10, 10), (119, 110), (120, 120), (300, 120), (-1, -1),
                                      (None, None)])
def test_age_band(spark, age, band):
    assert one(spark, age_band, age, "v int") == band


def test_to_int_truncates_and_nulls_bad_values(spark):
    assert one(spark, to_int, 2016.0, "v double") == 2016
    assert one(spark, to_int, -1.7, "v double") == -1
    assert one(spark, to_int, float("nan"), "v double") is None
    assert one(spark, to_int, 1e12, "v double") is None


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),), (dt.date(2016, 2, 29),)], "d date")
    got = df.select(month_start("d"), week_start("d"), iso_weekday("d")).collect()
    # 2016-01-03 is a Sunday: its ISO week starts on Monday 2015-12-28.
    assert tuple(got[0]) == (dt.date(2016, 1, 1), dt.date(2015, 12, 28), 7)
    assert tuple(got[1]) == (dt.date(2016, 2, 1), dt.date(2016, 2, 29), 1)
    ym = spark.createDataFrame([(2016, 2), (2015, 2), (2016, 13), (None, 4)], "y int, m int")
    assert [r[0] for r in ym.select(days_in_month("y", "m")).collect()] == [29, 28, None, None]


def test_guarded_correlation_and_slope(spark):
    xs = [1.0, 2.0, 3.0, 4.0]
    df = spark.createDataFrame([(x, 3 * x + 1) for x in xs] + [(None, 5.0)], "x double, y double")
    r = df.agg(guarded_correlation(F.col("x"), F.col("y")).alias("c"), guarded_slope(F.col("y"), F.col("x")).alias("s")).first()
    assert math.isclose(r.c, 1.0) and math.isclose(r.s, 3.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    r = const.agg(guarded_correlation(F.col("x"), F.col("y")).alias("c"), guarded_slope(F.col("y"), F.col("x")).alias("s")).first()
    assert r.c is None and r.s is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert single.agg(guarded_correlation(F.col("x"), F.col("y"))).first()[0] is None
