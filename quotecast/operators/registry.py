"""Run selection, quality gates and the model registry.

``model_runs`` holds one row per tracked training run and ``model_versions``
one row per registered version (name ``forecast/<series_id>``). Decisions are
aggregates and joins keyed by series or name; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.functions import is_usable

PRODUCTION, ARCHIVED, STAGING = "Production", "Archived", "Staging"
NAME_PREFIX = "forecast/"
MODEL_ORDER = {"moving_average": 1, "sarima": 2, "boosted_trees": 3}


def model_name(series_id: Column | str) -> Column:
    sid = F.col(series_id) if isinstance(series_id, str) else series_id
    return F.concat(F.lit(NAME_PREFIX), sid)


def scored_runs(runs: DataFrame) -> DataFrame:
    """Runs whose RMSE is a number (neither null nor NaN); only these can win."""
    return runs.where(is_usable("rmse"))


def batch_winner(runs: DataFrame) -> DataFrame:
    """Per series and batch: lowest RMSE, ties to the lower ``model_order``, then the smaller run id."""
    order = F.struct("rmse", "model_order", "run_id")
    won = F.min_by(F.struct("run_id", "model", "rmse"), order).alias("w")
    return scored_runs(runs).groupBy("series_id", "batch_id").agg(won).select(
        "series_id", "batch_id", "w.run_id", "w.model", "w.rmse"
    )


def best_run(runs: DataFrame) -> DataFrame:
    """Per series over all batches: lowest RMSE, ties to the newest batch, then the smaller run id."""
    order = F.struct(F.col("rmse"), (-F.col("batch_id")).alias("newest"), F.col("run_id"))
    won = F.min_by(F.struct("run_id", "batch_id", "model", "rmse"), order).alias("w")
    return scored_runs(runs).groupBy("series_id").agg(won).select(
        "series_id", "w.run_id", "w.batch_id", "w.model", "w.rmse"
    )


def passes_gate(rmse: Column | str, limit: float) -> Column:
    """True when the RMSE is a number at most ``limit``; false otherwise (never null)."""
    r = F.col(rmse) if isinstance(rmse, str) else rmse
    return F.coalesce(is_usable(r) & (r <= F.lit(float(limit))), F.lit(False))


def training_gate(runs: DataFrame, limit: float = 500.0) -> DataFrame:
    return runs.select("run_id", "series_id", "batch_id", "rmse", passes_gate("rmse", limit).alias("passed"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Greatest registered version per name."""
    return versions.groupBy("name").agg(F.max("version").alias("_max_version"))


def next_versions(candidates: DataFrame, versions: DataFrame) -> DataFrame:
    """Candidates (with ``series_id``) get ``name`` and a ``version`` one above the name's greatest, or 1."""
    named = candidates.withColumn("name", model_name("series_id"))
    return named.join(latest_versions(versions), "name", "left").withColumn(
        "version", (F.coalesce(F.col("_max_version"), F.lit(0)) + 1).cast("int")
    ).drop("_max_version")


def register_winners(runs: DataFrame, versions: DataFrame, batch_id: int | Column | None = None,
                     limit: float = 500.0) -> DataFrame:
    """New Production versions for one batch's winners that pass the gate; nothing is archived."""
    if batch_id is None:
        batch = runs.select(F.max("batch_id")).scalar()
    elif isinstance(batch_id, Column):
        batch = batch_id
    else:
        batch = F.lit(int(batch_id))
    winners = batch_winner(runs.where(F.col("batch_id") == batch)).where(passes_gate("rmse", limit))
    return next_versions(winners, versions).select(
        "name", "version", "run_id", F.lit(PRODUCTION).alias("stage"), "series_id"
    )


def production_versions(versions: DataFrame) -> DataFrame:
    return versions.where(F.col("stage") == PRODUCTION)


def production_lookup(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each name's live version (greatest Production version) with its run's model, RMSE and params."""
    live = production_versions(versions).groupBy("name").agg(
        F.max_by(F.struct("series_id", "version", "run_id"), "version").alias("v")
    ).select("name", "v.series_id", "v.version", "v.run_id")
    return live.join(runs.select("run_id", "model", "rmse", "params"), "run_id", "left").select(
        "name", "series_id", "version", "run_id", "model", "rmse", "params"
    )


def promotion(runs: DataFrame, versions: DataFrame, limit: float = 600.0) -> DataFrame:
    """Champion and challenger: the stage changes the promotion makes.

    The candidate is the series' best run. It needs ``rmse <= limit``; then it
    gets a new version, which is Production when there is no incumbent, the
    incumbent's RMSE is unknown, or the candidate is strictly better, in which
    case every earlier Production version of the name is archived. Otherwise
    the new version is archived. Returns the new versions and changed rows.
    """
    cand = best_run(runs).where(passes_gate("rmse", limit)).select(
        "series_id", "run_id", F.col("rmse").alias("cand_rmse"))
    cand = next_versions(cand, versions)
    incumbent = production_versions(versions).groupBy("name").agg(
        F.max_by("run_id", "version").alias("inc_run")
    ).join(runs.select(F.col("run_id").alias("inc_run"), F.col("rmse").alias("inc_rmse")), "inc_run", "left")
    decided = cand.join(incumbent, "name", "left").withColumn(
        "promote",
        F.col("inc_run").isNull() | ~is_usable("inc_rmse") | (F.col("cand_rmse") < F.col("inc_rmse")),
    )
    new_rows = decided.select(
        "name", "version", "run_id", "series_id",
        F.when(F.col("promote"), PRODUCTION).otherwise(ARCHIVED).alias("stage"),
    )
    archived = (production_versions(versions)
                .join(decided.where("promote").select("name"), "name", "left_semi")
                .select("name", "version", "run_id", "series_id", F.lit(ARCHIVED).alias("stage"))
                .dropDuplicates(["name", "version"]))
    return new_rows.unionByName(archived)


def replay(runs: DataFrame, limit: float = 600.0) -> DataFrame:
    """The registry as if :func:`promotion` had run after every training batch, from an empty one on.

    After each batch, a series whose best run so far passes the gate gets a version, even if nothing changed.
    The best run so far is a running minimum, and only a strictly lower RMSE is promoted, so the version in
    Production at the end is the first with the lowest RMSE. A series' window has one row per batch at most.
    """
    batches = runs.agg(F.sort_array(F.collect_set("batch_id"))).scalar()
    by_batch = Window.partitionBy("series_id").orderBy("batch_id")
    order = F.struct("rmse", (-F.col("batch_id")).alias("newest"), "run_id")
    won = scored_runs(runs).groupBy("series_id", "batch_id").agg(F.min(order).alias("won"))
    # a series' best run stands until the next batch that trained it
    first = F.array_position(batches, F.col("batch_id"))
    until = F.coalesce(F.array_position(batches, F.lead("batch_id").over(by_batch)), F.size(batches) + 1)
    best = won.select("series_id", "batch_id", F.min("won").over(by_batch).alias("best"), F.slice(
        batches, first.cast("int"), (until - first).cast("int")).alias("stands"))
    versions = best.where(passes_gate("best.rmse", limit)).select(
        "series_id", F.explode("stands").alias("batch_id"), "best.run_id", "best.rmse")
    versions = versions.withColumn("version", F.row_number().over(by_batch))
    live = F.min(F.struct("rmse", "version")).over(Window.partitionBy("series_id"))["version"]
    return versions.select(
        model_name("series_id").alias("name"), "version", "series_id", "batch_id", "run_id",
        F.when(F.col("version") == live, PRODUCTION).otherwise(ARCHIVED).alias("stage"))


def default_rollback_targets(versions: DataFrame) -> DataFrame:
    """Per name with a Production version: its greatest Archived version below the greatest Production one."""
    live = production_versions(versions).groupBy("name").agg(F.max("version").alias("_live"))
    return (versions.where(F.col("stage") == ARCHIVED).join(live, "name")
            .where(F.col("version") < F.col("_live"))
            .groupBy("name").agg(F.max("version").alias("version")))


def model_rollback(versions: DataFrame, targets: DataFrame | Iterable[tuple[str, int]] | None = None) -> DataFrame:
    """Stage changes that make each target version Production and archive the name's other live ones.

    A target that does not exist or is already in Production changes nothing.
    """
    spark = versions.sparkSession
    if targets is None:
        tgt = default_rollback_targets(versions)
    elif isinstance(targets, DataFrame):
        tgt = targets.select("name", F.col("version").cast("int"))
    else:
        tgt = spark.createDataFrame(list(targets), "name string, version int")
    valid = (versions.join(tgt.distinct(), ["name", "version"], "left_semi")
             .where(F.col("stage") != PRODUCTION))
    promote = valid.select("name", "version", "run_id", F.lit(PRODUCTION).alias("stage"))
    demote = (production_versions(versions).join(valid.select("name").distinct(), "name", "left_semi")
              .select("name", "version", "run_id", F.lit(ARCHIVED).alias("stage")))
    return promote.unionByName(demote).dropDuplicates(["name", "version"])


def degraded(versions: DataFrame, accuracy: DataFrame, limit: float = 600.0) -> DataFrame:
    """Live models whose error on later quotes is above ``limit``, with the earlier version to go back to, if any."""
    live = production_versions(versions).groupBy("name").agg(
        F.max_by(F.struct("series_id", "version"), "version").alias("v")).select("name", "v.*")
    bad = live.join(accuracy.select("series_id", "version", "n", F.col("rmse").alias("live_rmse")), ["series_id", "version"]).where(
        is_usable("live_rmse") & (F.col("live_rmse") > limit))
    earlier = default_rollback_targets(versions).withColumnRenamed("version", "rollback_to")
    return bad.join(earlier, "name", "left").select("name", "series_id", "version", "n", "live_rmse", "rollback_to")


def apply_stage_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """The registry after ``changes``: changed rows take the new stage, new versions are added."""
    ch = changes.select("name", "version", F.col("stage").alias("_new_stage"),
                        *([F.col("run_id").alias("_run_id")] if "run_id" in changes.columns else []),
                        *([F.col("series_id").alias("_series_id")] if "series_id" in changes.columns else []))
    merged = versions.join(ch, ["name", "version"], "full")
    cols = []
    for c in versions.columns:
        if c == "stage":
            cols.append(F.coalesce("_new_stage", "stage").alias("stage"))
        elif c == "run_id" and "_run_id" in ch.columns:
            cols.append(F.coalesce("run_id", "_run_id").alias("run_id"))
        elif c == "series_id" and "_series_id" in ch.columns:
            cols.append(F.coalesce("series_id", "_series_id").alias("series_id"))
        elif c == "created_at":
            cols.append(F.coalesce("created_at", F.current_timestamp()).alias("created_at"))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def registry_checks(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Registry rows with several live versions of their name, or a run that is not tracked."""
    live = production_versions(versions)
    crowded = live.groupBy("name").agg(F.count(F.lit(1)).alias("_live")).where(F.col("_live") > 1)
    several = (live.join(crowded, "name", "left_semi")
               .select("name", "version", "run_id", "stage", F.lit("several_production").alias("problem")))
    missing = (versions.join(runs.select("run_id"), "run_id", "left_anti")
               .select("name", "version", "run_id", "stage", F.lit("missing_run").alias("problem")))
    return several.unionByName(missing)
