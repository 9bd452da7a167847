"""Boosted trees saved as rows: one row per leaf, with the feature ranges that lead to it.

A saved model needs no loading. Its prediction is the sum of the leaves whose ranges
hold the features, so any number of models is served by one join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions import is_usable, retention_cutoff
from quotecast.operators import series_trees
from quotecast.operators.boosted_trees import MIN_FEATURE_ROWS
from quotecast.operators.forecasters import spread_series
from quotecast.session import ship_package

FEATURES = ["lag1", "lag7", "mean7"]
BOUNDS = [f"{f}_{end}" for f in FEATURES for end in ("from", "to")]
FITTED = ("name string, series_id string, tree int, leaf int, " + ", ".join(f"{b} double" for b in BOUNDS)
          + ", value double, " + ", ".join(f"{f} double" for f in FEATURES) + ", predicted double")


def holds(leaf, features: dict[str, Column]) -> Column:
    """True when the ranges of ``leaf`` (anything indexed by bound name) hold all features; null and NaN bounds are open."""
    inside = F.lit(True)
    for f, x in features.items():
        low, high = leaf[f"{f}_from"], leaf[f"{f}_to"]
        inside &= (low.isNull() | F.isnan(low) | (low <= x)) & (high.isNull() | F.isnan(high) | (x < high))
    return inside


def price_features(rows: DataFrame) -> DataFrame:
    """Usable prices that have seven before them, with the last one, the seventh last and the mean of the last seven."""
    w = Window.partitionBy("series_id").orderBy("date")
    return rows.where(is_usable("buy_price")).select(
        "series_id", "date", "buy_price", F.lag("buy_price", 1).over(w).alias("lag1"),
        F.lag("buy_price", 7).over(w).alias("lag7"), F.avg("buy_price").over(w.rowsBetween(-7, -1)).alias("mean7"),
    ).where(F.col("lag7").isNotNull())


def latest_months(features: DataFrame, months: int) -> DataFrame:
    """Rows within ``months`` of their series' last one, however old that is."""
    last = F.max("date").over(Window.partitionBy("series_id"))
    return features.withColumn("_last", last).where(F.col("date") >= retention_cutoff(F.col("_last"), months)).drop("_last")


def fit_leaves(live: DataFrame, features: DataFrame, least: int = MIN_FEATURE_ROWS) -> DataFrame:
    """Fit trees for every live model (``name``, ``series_id``, ``params``) to the feature rows of its series.

    ``params`` are ``[trees, depth, learning_rate]``. The constant part is tree 0. Each row also carries the features of
    the series' latest row and what the trained trees predict for it. Series with fewer than ``least`` rows give none.
    """
    ship_package(features.sparkSession)

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < least:
            return pd.DataFrame(columns=[c.split()[0] for c in FITTED.split(", ")])
        rows = rows.sort_values("date")
        x, (trees, depth, rate) = rows[FEATURES].to_numpy(), rows["params"].iloc[0]
        model = series_trees.fit(x, rows["buy_price"].to_numpy(), int(trees), int(depth), float(rate))
        tree, low, high, value = model.ranges()
        out = pd.DataFrame({"tree": tree, "value": value})
        for i, f in enumerate(FEATURES):
            out[f"{f}_from"], out[f"{f}_to"] = low[:, i], high[:, i]
        out = pd.concat([pd.DataFrame({"tree": [0], "value": [model.base]}), out], ignore_index=True)
        out["leaf"] = out.groupby("tree").cumcount() + 1
        out["name"], out["series_id"] = rows["name"].iloc[0], rows["series_id"].iloc[0]
        out[FEATURES], out["predicted"] = x[-1], model.predict(x[-1])
        return out[[c.split()[0] for c in FITTED.split(", ")]]

    rows = features.join(live.select("name", "series_id", "params"), "series_id").select(
        "name", "series_id", "date", "buy_price", *FEATURES, "params")
    fitted = spread_series(rows).groupBy("series_id", "name").applyInPandas(group, FITTED)
    return fitted.select("name", "series_id", "tree", "leaf", *[F.when(~F.isnan(b), F.col(b)).alias(b) for b in BOUNDS],
                         "value", *FEATURES, "predicted")


def leaf_number(tree: Column, leaf: Column) -> Column:
    """One number for a leaf of a model; it orders the leaves by tree."""
    return (tree.cast("long") * F.lit(1 << 20) + leaf).alias("leaf_id")


def mismatches(fitted: DataFrame, saved: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Models of :func:`fit_leaves` whose ``saved`` leaves don't predict what the trained trees predict."""
    latest = fitted.where("tree = 0").select("name", *FEATURES, "predicted")
    read = saved.select("name", *BOUNDS, "value").join(latest, "name", "right")
    inside = F.when(holds({b: F.col(b) for b in BOUNDS}, {f: F.col(f) for f in FEATURES}), F.col("value"))
    got = read.groupBy("name", "predicted").agg(F.sum(inside).alias("from_leaves"))
    near = F.abs(F.col("from_leaves") - F.col("predicted")) <= tolerance * F.greatest(F.abs("predicted"), F.lit(1.0))
    return got.where(~F.coalesce(near, F.lit(False)))


def pooled_leaves(model: GBTRegressionModel) -> list[tuple]:
    """``(tree, leaf, *bounds, value)`` for every leaf of a fitted MLlib model; its size depends on the tree settings alone."""
    rows = []

    def walk(node, tree: int, weight: float, bounds: dict) -> None:
        if node.subtreeDepth() == 0:
            rows.append((tree, len(rows) + 1, *(bounds.get(b) for b in BOUNDS), weight * node.prediction()))
            return
        feature, cut = FEATURES[node.split().featureIndex()], float(node.split().threshold())
        walk(node.leftChild(), tree, weight, bounds | {f"{feature}_to": cut})
        walk(node.rightChild(), tree, weight, bounds | {f"{feature}_from": cut})

    for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights), 1):
        walk(tree._java_obj.rootNode(), i, weight, {})
    return rows


def leaves_by_run(model: GBTRegressionModel, runs: DataFrame) -> DataFrame:
    """Leaf rows for each of ``runs`` (``run_id``, ``scale``) served by one pooled model of prices divided by ``scale``.

    Cuts lie midway between training values, so whether a bound itself belongs to the lower or upper leaf makes no difference
    to them. The runs are dealt out by a fixed number of tasks: they are few bytes, but each becomes a thousand rows or more.
    """
    spark = runs.sparkSession
    runs = runs.repartition(spark.sparkContext.defaultParallelism * 4, "run_id")
    schema = "tree int, leaf int, " + ", ".join(f"{b} double" for b in BOUNDS) + ", value double"
    pooled = spark.createDataFrame(pooled_leaves(model), schema)
    packed = pooled.agg(F.collect_list(F.struct(*pooled.columns)).alias("leaves")).withColumn("pool", F.lit(1))
    each = runs.withColumn("pool", F.lit(1)).join(F.broadcast(packed), "pool").select(
        "run_id", "scale", F.explode("leaves").alias("x"))
    return each.select(leaf_number(F.col("x.tree"), F.col("x.leaf")), "run_id",
                       *[(F.col(f"x.{b}") * F.col("scale")).alias(b) for b in BOUNDS],
                       (F.col("x.value") * F.col("scale")).alias("value"))
