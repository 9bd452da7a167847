"""Ranges around served forecasts, as wide as the errors of earlier forecasts call for."""

from __future__ import annotations

from bisect import insort
from fractions import Fraction
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.operators import serving
from quotecast.operators.forecasters import spread_series
from quotecast.session import ship_package

KEY = ["series_id", "step", "issued_on"]


def margins(forecast_runs: DataFrame, history: DataFrame, coverage: float = 0.8) -> DataFrame:
    """For every issue of a series and step: ``n`` errors known when it was issued, and the ``margin`` they give.

    The margin is the smallest past error that at least ``coverage`` of ``n + 1`` errors reach or stay below, null when the
    past errors are too few. Each series and step is one pass over its issues, with the known errors kept in order.
    """
    ship_package(history.sparkSession)
    share = Fraction(str(coverage))

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        errors = rows[rows["error"].notna()].sort_values("date")
        later = list(zip(errors["date"], errors["error"].abs()))[::-1]
        issues = rows[KEY].sort_values("issued_on")
        known: list[float] = []
        found = []
        for issued in issues["issued_on"]:
            while later and later[-1][0] <= issued:
                insort(known, later.pop()[1])
            k = ceil(share * (len(known) + 1))
            found.append((len(known), known[max(k, 1) - 1] if k <= len(known) else None))
        return issues.assign(n=[n for n, _ in found], margin=pd.Series([m for _, m in found], issues.index, dtype=float))

    matched = serving.forecast_vs_actual(forecast_runs, history).select(*KEY, "error")
    rows = serving.dedup_forecasts(forecast_runs).select(*KEY, "date").join(matched, KEY, "left")
    return spread_series(rows).groupBy("series_id", "step").applyInPandas(
        group, "series_id string, step int, issued_on date, n long, margin double")


def forecast_intervals(current: DataFrame, known: DataFrame) -> DataFrame:
    """The current forecasts with the range that :func:`margins` gives them."""
    usable = F.when(~F.isnan("forecast"), F.col("forecast"))
    return current.join(known, KEY).select(
        "series_id", "step", "date", "forecast", "n", "margin",
        (usable - F.col("margin")).alias("lower"), (usable + F.col("margin")).alias("upper"))


def measured_coverage(matched: DataFrame, known: DataFrame) -> DataFrame:
    """Per step, how many later quotes fell inside the range that earlier errors alone gave their forecast."""
    judged = matched.where("error is not null").join(known.where("margin is not null"), KEY)
    inside = F.count_if(F.abs("error") <= F.col("margin"))
    return judged.groupBy("step").agg(F.count("*").alias("forecasts"), inside.alias("inside"), (inside / F.count("*")).alias("share"))
