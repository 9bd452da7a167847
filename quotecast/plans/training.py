"""Holdout, feature and forecaster jobs, model comparison and the weekly training job."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecast import schemas
from quotecast.operators import backtest, blending, boosted_trees, features, forecasters, metrics, registry, saved_trees, serving
from quotecast.plans.common import DEFAULT_AS_OF, history, out_dir, recent, table
from quotecast.sources import tables


def _ranked(spark: SparkSession, root: str, as_of) -> DataFrame:
    return features.ranked_holdout(recent(spark, root, as_of))


def _stored_ranked(spark: SparkSession, root: str, as_of) -> DataFrame:
    """:func:`_ranked`, written once for jobs that read it several times."""
    path = out_dir(spark, None, "holdout_rows")
    tables.overwrite(_ranked(spark, root, as_of), path)
    return tables.read_parquet(spark, path)


def holdout_split(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return features.holdout_split(recent(spark, root, as_of))


def lag_features(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return features.lag_features(holdout_split(spark, root, as_of)).select(
        "series_id", "date", "buy_price", "lag1", "lag7", "rolling_mean7", "split"
    )


def lag_matrix(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return features.lag_matrix(recent(spark, root, as_of))


def future_dates(spark: SparkSession, root: str) -> DataFrame:
    return features.future_dates(history(spark, root))


def last_k_quotes(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    return features.last_k(history(spark, root), k)


def moving_average_holdout(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return forecasters.moving_average_holdout(_ranked(spark, root, as_of))


def moving_average_scores(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return metrics.score(moving_average_holdout(spark, root, as_of), ["series_id"])


def seasonal_difference_holdout(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return forecasters.seasonal_difference_holdout(_ranked(spark, root, as_of))


def sarima_holdout(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return forecasters.sarima_holdout(_ranked(spark, root, as_of)).drop("params")


def sarima_holdout_scores(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Holdout RMSE, MAE, MAPE and R squared of the fitted seasonal ARIMA per series."""
    return metrics.score(sarima_holdout(spark, root, as_of), ["series_id"])


def boosted_tree_holdout(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return boosted_trees.holdout_forecasts(_stored_ranked(spark, root, as_of))


def tree_one_step_holdout(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    return boosted_trees.holdout_forecasts(_stored_ranked(spark, root, as_of), one_step=True)


def holdout_runs(ranked: DataFrame, tree_params: boosted_trees.TreeParams = boosted_trees.TreeParams()) -> DataFrame:
    """Forecasts of all three models on the holdout, with ``model``, ``model_order`` and ``params``."""
    return holdout_runs_and_model(ranked, tree_params)[0]


def holdout_runs_and_model(ranked: DataFrame, tree_params: boosted_trees.TreeParams = boosted_trees.TreeParams()):
    """:func:`holdout_runs` and the fitted tree model."""
    ma = forecasters.moving_average_holdout(ranked).select(
        "series_id", "step", "date", "actual", "forecast",
        F.lit("moving_average").alias("model"), F.array(F.lit(7.0)).alias("params"))
    sa = forecasters.sarima_holdout(ranked).select(
        "series_id", "step", "date", "actual", "forecast", F.lit("sarima").alias("model"), "params")
    bt_fc, model = boosted_trees.holdout_forecasts_and_model(ranked, tree_params)
    bt = bt_fc.select(
        "series_id", "step", "date", "actual", "forecast", F.lit("boosted_trees").alias("model"),
        F.array(*[F.lit(x) for x in tree_params.as_list()]).alias("params"))
    order = F.when(F.col("model") == "moving_average", 1).when(F.col("model") == "sarima", 2).otherwise(3)
    return ma.unionByName(sa).unionByName(bt).withColumn("model_order", order.cast("int")), model


def compare(runs_forecasts: DataFrame) -> DataFrame:
    """Per series and model: RMSE and MAE, and ``best`` on the lowest finite RMSE (ties to lower order)."""
    scored = metrics.score(runs_forecasts, ["series_id", "model", "model_order"], carry=["params"])
    finite = F.col("rmse").isNotNull() & ~F.isnan("rmse")
    w = Window.partitionBy("series_id").orderBy(F.when(finite, 0).otherwise(1), "rmse", "model_order")
    return scored.withColumn("best", finite & (F.row_number().over(w) == 1))


def model_comparison(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF,
                     tree_params: boosted_trees.TreeParams = boosted_trees.TreeParams()) -> DataFrame:
    return compare(holdout_runs(_stored_ranked(spark, root, as_of), tree_params)).select(
        "series_id", "model", "model_order", "rmse", "mae", "best"
    )


BACKTEST_ORIGINS = ("2026-09-06", "2026-10-04", "2026-11-01", "2026-12-06")


def walk_forward_backtest(spark: SparkSession, root: str, origins: Sequence[str | dt.date] = BACKTEST_ORIGINS,
                          tree_params: boosted_trees.TreeParams = boosted_trees.TreeParams()) -> DataFrame:
    """Errors of all three forecasters on the 14 quotes after each past ``origin``, fitted to what was known then.

    The training rows are written once and read by each forecaster.
    """
    path = out_dir(spark, None, "backtest")
    tables.overwrite(backtest.walk_forward_rows(table(spark, root, "raw_quotes"), origins), path)
    scored = compare(backtest.walk_forward_forecasts(tables.read_parquet(spark, path), tree_params))
    return backtest.split_origin(scored).select("origin", "series_id", "model", "model_order", "rmse", "mae", "best")


def blended_forecast(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF, out: str | None = None,
                     tree_params: boosted_trees.TreeParams = boosted_trees.TreeParams()) -> DataFrame:
    """Holdout forecasts of the weighted forecasters; writes them, and in ``scores`` the error of the blend and of each model."""
    base = out_dir(spark, out, "blend")
    tables.overwrite(blending.blended_forecast(_stored_ranked(spark, root, as_of), tree_params), f"{base}/forecasts")
    found = spark.read.parquet(f"{base}/forecasts")
    each = found.unpivot(["series_id", "step", "date", "actual"], [*blending.MODELS, "blend"], "model", "forecast")
    tables.overwrite(metrics.score(each, ["series_id", "model"]), f"{base}/scores")
    return found


def weekly_training(spark: SparkSession, root: str, batch_id: int = 2026122709, limit: float = 500.0,
                    as_of: str | dt.date = DEFAULT_AS_OF, out: str | None = None,
                    tree_params: boosted_trees.TreeParams = boosted_trees.TreeParams()) -> DataFrame:
    """Fit all three forecasters per series, log the runs, save the models and register winners.

    Appends to ``runs``, ``artifacts`` (the tree model, saved with MLlib; moving
    average and seasonal ARIMA are fully given by ``params``), ``tree_leaves`` (the tree
    model as leaf rows of each series' run, from which it is served) and
    ``model_versions``, which starts as a copy of the input registry. With the same
    ``out``, each week continues from the last.
    """
    base = out_dir(spark, out, "training")
    ranked = _stored_ranked(spark, root, as_of)
    forecasts, tree_model = holdout_runs_and_model(ranked, tree_params)
    tree_path = f"{base}/artifacts/boosted_trees-{int(batch_id)}"
    if tree_model is not None:
        tree_model.write().overwrite().save(tree_path)
    # ids are fresh for each call, and stay the same when a lost task is run again
    run_id = F.md5(F.concat_ws("|", F.lit(uuid.uuid4().hex), "series_id", "model"))
    params_path = f"{base}/artifacts/params"
    runs = compare(forecasts).select(
        run_id.alias("run_id"),
        F.lit(int(batch_id)).cast("long").alias("batch_id"), "series_id", "model", "model_order",
        F.lit("FINISHED").alias("status"), "rmse", "mae", "params",
        F.when(F.col("model") == "boosted_trees", F.lit(tree_path)).otherwise(F.lit(params_path))
        .alias("artifact_path"),
        F.current_timestamp().alias("started_at"),
    )
    runs_path = f"{base}/runs"
    tables.append(runs, runs_path, partition_by=["batch_id"])
    logged = tables.read_parquet(spark, runs_path, schemas.MODEL_RUNS).where(
        (F.col("batch_id") == int(batch_id)) & (F.col("run_id") == run_id))
    tables.append(
        logged.where(F.col("model") != "boosted_trees").select("run_id", "model", "params", "batch_id"),
        params_path, partition_by=["batch_id"])
    if tree_model is not None:
        mean = F.avg("buy_price")
        scales = ranked.where(F.col("rev") > features.HORIZON).groupBy("series_id").agg(
            F.when(mean == 0, 1.0).otherwise(mean).alias("scale"))
        tree_runs = logged.where(F.col("model") == "boosted_trees").join(scales, "series_id").select("run_id", "scale")
        tables.append(saved_trees.leaves_by_run(tree_model, tree_runs), f"{base}/tree_leaves")
    winners = registry.batch_winner(logged).where(registry.passes_gate("rmse", limit)).select("series_id", "run_id")
    registry_path = f"{base}/model_versions"
    if not tables.exists(spark, registry_path):
        tables.overwrite(table(spark, root, "model_versions"), registry_path)
    versions = tables.read_parquet(spark, registry_path, schemas.MODEL_VERSIONS)
    new_versions = registry.next_versions(winners, versions).select(
        "name", "version", "run_id", F.lit(registry.PRODUCTION).alias("stage"), "series_id",
        F.current_timestamp().alias("created_at"))
    tables.append(new_versions, registry_path)
    return logged.select("run_id", "batch_id", "series_id", "model", "model_order", "rmse", "mae", "params")


def retrain_live_trees(spark: SparkSession, root: str, as_of: str | dt.date = DEFAULT_AS_OF, out: str | None = None,
                       tree_params: boosted_trees.TreeParams = boosted_trees.TreeParams()) -> DataFrame:
    """Refit the trees of every series that a tree model serves to its recent window, and save them as leaf rows.

    Appends to ``tree_leaves`` under a new run for each name, so earlier saved models stay as they are, and lists live tree
    models with too few prices in ``left_out``. Fails when saved leaves don't predict what the trained trees predict.
    """
    base = out_dir(spark, out, "retrained")
    attempt = uuid.uuid4().hex
    live = serving.live_models(table(spark, root, "model_versions"), table(spark, root, "model_runs"), "boosted_trees")
    wanted = live.withColumn("params", F.array(*map(F.lit, tree_params.as_list())))
    window = recent(spark, root, as_of).join(live.select("series_id"), "series_id", "left_semi")
    fitted_path = f"{base}/fitted/{attempt}"
    tables.overwrite(saved_trees.fit_leaves(wanted, saved_trees.price_features(window)), fitted_path)
    fitted = spark.read.parquet(fitted_path)
    run_id = F.md5(F.concat_ws("|", F.lit(attempt), "name"))
    tables.append(fitted.select(saved_trees.leaf_number(F.col("tree"), F.col("leaf")), run_id.alias("run_id"),
                                *saved_trees.BOUNDS, "value"), f"{base}/tree_leaves")
    names = fitted.where("tree = 0").select("name", run_id.alias("run_id"))
    saved = tables.read_parquet(spark, f"{base}/tree_leaves", schemas.TREE_LEAVES).join(names, "run_id")
    wrong = saved_trees.mismatches(fitted, saved).count()
    if wrong:
        raise RuntimeError(f"the saved leaves of {wrong} retrained models don't predict what their trees predict")
    tables.overwrite(live.join(names, "name", "left_anti").select("name", "series_id", "version", "run_id"), f"{base}/left_out")
    return fitted.select("name", "series_id", "tree", "leaf", *saved_trees.BOUNDS, "value")
