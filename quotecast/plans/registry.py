"""Model selection and registry jobs.

Registry changes are written as a new snapshot of ``model_versions`` in a
folder of its own, never over the snapshot being read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators import registry, serving
from quotecast.plans.common import history, out_dir, table
from quotecast.sources import tables


def batch_winner(spark: SparkSession, root: str) -> DataFrame:
    return registry.batch_winner(table(spark, root, "model_runs"))


def best_run(spark: SparkSession, root: str) -> DataFrame:
    return registry.best_run(table(spark, root, "model_runs"))


def training_gate(spark: SparkSession, root: str, limit: float = 500.0) -> DataFrame:
    return registry.training_gate(table(spark, root, "model_runs"), limit)


def register_winners(spark: SparkSession, root: str, batch_id: int | None = None, limit: float = 500.0,
                     out: str | None = None) -> DataFrame:
    """Append the batch's gated winners to the registry as new Production versions."""
    path = out_dir(spark, out, "model_versions")
    versions = table(spark, root, "model_versions")
    new = registry.register_winners(table(spark, root, "model_runs"), versions, batch_id, limit)
    tables.overwrite(versions.unionByName(new.withColumn("created_at", F.current_timestamp())), path)
    return new


def _snapshot(spark: SparkSession, versions: DataFrame, changes: DataFrame, out: str | None, name: str) -> None:
    path = out_dir(spark, out, name)
    tables.overwrite(registry.apply_stage_changes(versions, changes), path)


def promotion(spark: SparkSession, root: str, limit: float = 600.0, out: str | None = None) -> DataFrame:
    """Champion-challenger promotion; writes the new registry snapshot and returns the changes."""
    versions = table(spark, root, "model_versions")
    changes = registry.promotion(table(spark, root, "model_runs"), versions, limit)
    path = out_dir(spark, out, "model_versions")
    changes_path = f"{path}-changes"
    tables.overwrite(changes, changes_path)
    written = spark.read.parquet(changes_path)
    _snapshot(spark, versions, written, path, "model_versions")
    return written


def registry_replay(spark: SparkSession, root: str, limit: float = 600.0, out: str | None = None) -> DataFrame:
    """Rebuild the registry from the tracked runs alone; writes it as a snapshot of its own and returns it."""
    path = out_dir(spark, out, "model_versions")
    rebuilt = registry.replay(table(spark, root, "model_runs"), limit)
    tables.overwrite(rebuilt.withColumn("created_at", F.current_timestamp()), path)
    return tables.read_parquet(spark, path).drop("created_at")


def production_lookup(spark: SparkSession, root: str) -> DataFrame:
    return registry.production_lookup(table(spark, root, "model_versions"), table(spark, root, "model_runs"))


def model_rollback(spark: SparkSession, root: str, targets: Iterable[tuple[str, int]] | None = None,
                   out: str | None = None) -> DataFrame:
    """Roll names back to earlier archived versions; writes the new registry snapshot."""
    versions = table(spark, root, "model_versions")
    changes = registry.model_rollback(versions, targets)
    path = out_dir(spark, out, "model_versions")
    changes_path = f"{path}-changes"
    tables.overwrite(changes, changes_path)
    written = spark.read.parquet(changes_path)
    _snapshot(spark, versions, written, path, "model_versions")
    return written


def rollback_degraded(spark: SparkSession, root: str, limit: float = 600.0, out: str | None = None) -> DataFrame:
    """Roll back live models whose error on later quotes is above ``limit``; writes the new registry snapshot.

    A model without an earlier archived version is listed and stays live.
    """
    path = out_dir(spark, out, "model_versions")
    versions = table(spark, root, "model_versions")
    matched = serving.forecast_vs_actual(table(spark, root, "forecast_runs"), history(spark, root))
    tables.overwrite(registry.degraded(versions, serving.forecast_accuracy(matched), limit), f"{path}-degraded")
    found = spark.read.parquet(f"{path}-degraded")
    targets = found.where("rollback_to is not null").select("name", F.col("rollback_to").alias("version"))
    _snapshot(spark, versions, registry.model_rollback(versions, targets), path, "model_versions")
    return found


def registry_checks(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_checks(table(spark, root, "model_versions"), table(spark, root, "model_runs"))
