"""Blend the three forecasters of a series by how well they did just before the holdout."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.operators import forecasters
from quotecast.operators.backtest import walk_forward_forecasts
from quotecast.operators.boosted_trees import TreeParams
from quotecast.operators.features import HORIZON
from quotecast.operators.registry import MODEL_ORDER
from quotecast.operators.sarima import MIN_TRAIN

MODELS = tuple(MODEL_ORDER)


def blend_weights(errors: np.ndarray) -> np.ndarray:
    """Weights for the columns of ``errors``, none below zero and with sum 1, whose weighted errors have the least squares.

    The best weights use some set of columns; for each set they solve a small linear system. Columns with an error that
    is not finite get no weight, and the first column gets all when none is left.
    """
    width = errors.shape[1]
    usable = [i for i in range(width) if np.isfinite(errors[:, i]).all()]
    best, least = np.eye(width)[0], np.inf
    scale = max((np.abs(errors[:, i]).max() for i in usable), default=0) or 1.0
    for size in range(1, len(usable) + 1):
        for some in map(list, combinations(usable, size)):
            e = errors[:, some] / scale
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = e.T @ e, 0
            found = np.linalg.lstsq(system, np.eye(size + 1)[size], rcond=None)[0][:size]
            if found.min() < 0 or not np.isclose(found.sum(), 1):
                continue
            loss = np.square(e @ found).sum()
            if loss < least:
                best, least = np.zeros(width), loss
                best[some] = found / found.sum()
    return best


def blended_forecast(ranked: DataFrame, params: TreeParams = TreeParams(), horizon: int = HORIZON) -> DataFrame:
    """Forecasts of each series' test rows by each model and by their blend, from the rows of ``ranked_holdout``.

    The models are fitted twice: without the last ``horizon`` training rows, which then give the weights, and to all
    training rows. Test prices are only carried along as ``actual``. Series with too few rows for that are left out.
    """
    rows = ranked.where(F.col("n") >= 2 * horizon + MIN_TRAIN)
    part = [rows.where(F.col("rev") > skip).select(F.concat(F.lit(f"{tag}/"), "series_id").alias("series_id"), "date", "buy_price",
                                                   (F.col("rev") - skip).alias("rev"), (F.col("n") - skip).alias("n"))
            for tag, skip in (("t", 0), ("w", horizon))]
    forecasts = walk_forward_forecasts(part[0].unionByName(part[1]), params)
    wide = forecasts.groupBy("series_id", "step", "date", "actual").agg(
        *[F.max(F.when(F.col("model") == m, F.col("forecast"))).alias(m) for m in MODELS])
    wide = wide.withColumns({"part": F.substring("series_id", 1, 1), "series_id": F.expr("substring(series_id, 3)")})

    @F.pandas_udf("array<double>")
    def weigh(errors: pd.Series) -> pd.Series:
        return pd.Series([blend_weights(np.stack(e)) for e in errors])

    error = F.struct("step", F.array(*[F.col(m) - F.col("actual") for m in MODELS]).alias("errors"))
    each = forecasters.spread_series(wide).groupBy("series_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("part") == "w", error))).alias("_before"),
        F.collect_list(F.when(F.col("part") == "t", F.struct("step", "date", "actual", *MODELS))).alias("_test"))
    weighed = each.withColumn("weights", weigh(F.transform("_before", lambda e: e["errors"])))
    # a model without weight may have no finite forecast
    blend = sum((F.when(F.col("weights")[i] > 0, F.col("weights")[i] * F.col(m)).otherwise(0.0) for i, m in enumerate(MODELS)), F.lit(0.0))
    return weighed.select("series_id", "weights", F.inline("_test")).select(
        "series_id", "step", "date", "actual", *MODELS, "weights", blend.alias("blend"))
