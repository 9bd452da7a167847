import math

import pytest

from quotecast.functions import pct_change


def _round(spark, values, fn, places):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(fn("x", places)).collect()]


def test_percent_change_is_null_for_a_zero_or_missing_previous_price(spark):
    df = spark.createDataFrame([(10.0, None), (0.0, 10.0), (5.0, 0.0), (float("nan"), 5.0), (6.0, float("nan"))],
                               "x double, p double")
    assert [r[0] for r in df.select(pct_change("x", "p")).collect()] == [None, -100.0, None, None, None]


def test_exact_mean_does_not_depend_on_summation_order(spark):
    from pyspark.sql import functions as F

    from quotecast.functions import exact_mean
    values = [0.1, 0.2, 0.3, 1.0, 1.01]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = df.agg(exact_mean("x").alias("m"), exact_mean(F.col("x") * 1e-9).alias("tiny")).first()
    assert got.m == 2.61 / 5
    assert got.tiny == pytest.approx(2.61e-9 / 5)
