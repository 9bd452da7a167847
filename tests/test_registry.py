import random

import pytest

from quotecast.operators import registry

RUNS = ("run_id string, batch_id bigint, series_id string, model string, model_order int, status string, "
        "rmse double, mae double, params array<double>, artifact_path string, started_at timestamp")
VERSIONS = "name string, version int, run_id string, stage string, series_id string, created_at timestamp"


def runs(spark, rows):
    full = [(rid, b, s, m, registry.MODEL_ORDER[m], "FINISHED", r, r, [7.0], None, None) for rid, b, s, m, r in rows]
    return spark.createDataFrame(full, RUNS)


def versions(spark, rows):
    return spark.createDataFrame([(f"forecast/{s}", v, rid, st, s, None) for s, v, rid, st in rows], VERSIONS)


def test_batch_winner_ties_go_to_the_simpler_model_and_nan_never_wins(spark):
    r = runs(spark, [("r1", 1, "a", "sarima", 5.0), ("r2", 1, "a", "moving_average", 5.0),
                     ("r3", 1, "a", "boosted_trees", float("nan")), ("r4", 2, "a", "boosted_trees", 1.0),
                     ("r5", 1, "b", "sarima", float("nan")), ("r6", 1, "c", "sarima", None)])
    out = {(w.series_id, w.batch_id): w.run_id for w in registry.batch_winner(r).collect()}
    assert out == {("a", 1): "r2", ("a", 2): "r4"}


def test_best_run_ties_go_to_the_newest_batch_then_the_smaller_run_id(spark):
    r = runs(spark, [("r9", 1, "a", "sarima", 3.0), ("r8", 2, "a", "sarima", 3.0), ("r7", 2, "a", "sarima", 3.0),
                     ("r1", 3, "a", "sarima", 4.0)])
    assert registry.best_run(r).first().run_id == "r7"


def test_gate_passes_the_limit_itself(spark):
    r = runs(spark, [("a", 1, "a", "sarima", 600.0), ("b", 1, "b", "sarima", 600.01),
                     ("c", 1, "c", "sarima", float("nan")), ("d", 1, "d", "sarima", None)])
    out = {x.run_id: x.passed for x in registry.training_gate(r, 600).collect()}
    assert out == {"a": True, "b": False, "c": False, "d": False}


@pytest.mark.parametrize("candidate, incumbent, new_stage, incumbent_after", [
    (600.01, None, None, None),
    (600.0, None, "Production", None),
    (300.0, 400.0, "Production", "Archived"),
    (400.0, 400.0, "Archived", "Production"),
    (450.0, 400.0, "Archived", "Production"),
])
def test_champion_and_challenger(spark, candidate, incumbent, new_stage, incumbent_after):
    run_rows = [("cand", 9, "s", "sarima", candidate)]
    version_rows = []
    if incumbent is not None:
        run_rows.append(("inc", 1, "other", "sarima", incumbent))  # tracked, but not a candidate of "s"
        version_rows.append(("s", 3, "inc", "Production"))
    changes = registry.promotion(runs(spark, run_rows), versions(spark, version_rows)
                                 if version_rows else spark.createDataFrame([], VERSIONS), 600.0)
    out = {(c.name, c.version): c.stage for c in changes.collect()}
    if new_stage is None:
        assert out == {}
        return
    new_version = 4 if incumbent is not None else 1
    assert out[("forecast/s", new_version)] == new_stage
    if incumbent_after == "Archived":
        assert out[("forecast/s", 3)] == "Archived"
    else:
        assert ("forecast/s", 3) not in out


def test_register_winners_adds_production_versions_without_archiving(spark):
    r = runs(spark, [("w", 5, "s", "moving_average", 10.0), ("x", 5, "t", "sarima", 900.0),
                     ("old", 4, "s", "sarima", 1.0)])
    v = versions(spark, [("s", 2, "old", "Production")])
    out = registry.register_winners(r, v).collect()
    assert [(o.name, o.version, o.run_id, o.stage) for o in out] == [("forecast/s", 3, "w", "Production")]


def test_production_lookup_takes_the_greatest_live_version(spark):
    r = runs(spark, [("a", 1, "s", "sarima", 2.0)])
    v = versions(spark, [("s", 1, "a", "Production"), ("s", 2, "gone", "Production"), ("s", 3, "a", "Staging")])
    out = registry.production_lookup(v, r).collect()
    assert [(o.version, o.run_id, o.model) for o in out] == [(2, "gone", None)]


def test_rollback_restores_the_latest_archived_version_below_the_live_one(spark):
    v = versions(spark, [("s", 1, "a", "Archived"), ("s", 2, "b", "Archived"), ("s", 3, "c", "Production"),
                         ("s", 4, "d", "Archived"), ("t", 1, "e", "Production")])
    out = {(c.name, c.version): c.stage for c in registry.model_rollback(v).collect()}
    assert out == {("forecast/s", 2): "Production", ("forecast/s", 3): "Archived"}
    assert registry.model_rollback(v, [("forecast/s", 3), ("forecast/x", 1)]).count() == 0
    snapshot = {(r.name, r.version): r.stage
                for r in registry.apply_stage_changes(v, registry.model_rollback(v)).collect()}
    assert sum(stage == "Production" for (name, _), stage in snapshot.items() if name == "forecast/s") == 1


def test_registry_checks_list_each_failing_row_per_problem(spark):
    r = runs(spark, [("a", 1, "s", "sarima", 2.0)])
    v = versions(spark, [("s", 1, "a", "Production"), ("s", 2, "zz", "Production"), ("t", 1, "a", "Archived")])
    out = sorted((c.name, c.version, c.problem) for c in registry.registry_checks(v, r).collect())
    assert out == [("forecast/s", 1, "several_production"), ("forecast/s", 2, "missing_run"),
                   ("forecast/s", 2, "several_production")]


def test_promotion_and_rollback_leave_one_live_version_per_changed_name(spark, data_root):
    import os

    from quotecast.sources import tables as t
    root = os.path.join(data_root, "sf0.01")
    v = t.read_table(spark, root, "model_versions")
    r = t.read_table(spark, root, "model_runs")
    for changes in (registry.promotion(r, v, 600.0), registry.model_rollback(v)):
        after = registry.apply_stage_changes(v, changes)
        promoted = changes.where("stage = 'Production'").select("name").distinct()
        live = (after.join(promoted, "name", "left_semi").where("stage = 'Production'")
                .groupBy("name").count().collect())
        assert live and all(row["count"] == 1 for row in live)


def test_replay_equals_promoting_after_every_batch(spark):
    """The job runs once; here promotion itself runs batch by batch and its changes are applied."""
    rng = random.Random(6)
    rows = [(f"r{i:03}", rng.choice([3, 5, 9, 11, 20]), rng.choice("abcdefgh"), rng.choice(list(registry.MODEL_ORDER)),
             rng.choice([None, float("nan"), 2.0, 3.0, 3.0, 5.0, 600.0, 601.0, 700.0])) for i in range(70)]
    rows += [("x1", 9, "never", "sarima", 600.5), ("x2", 3, "first", "sarima", 600.0)]
    tracked = runs(spark, rows).repartition(3)
    state: dict[tuple[str, int], list] = {}
    for batch in sorted({r[1] for r in rows}):
        known = versions(spark, [(name.removeprefix("forecast/"), v, x[1], x[2]) for (name, v), x in state.items()])
        for c in registry.promotion(tracked.where(f"batch_id <= {batch}"), known).collect():
            state.setdefault((c.name, c.version), [batch, c.run_id, None])[2] = c.stage
    got = registry.replay(tracked).collect()
    assert {(r.name, r.version): [r.batch_id, r.run_id, r.stage] for r in got} == state
    assert len(got) == len(state) and all(r.name == f"forecast/{r.series_id}" for r in got)
    live = [r.name for r in got if r.stage == registry.PRODUCTION]
    assert len(live) == len(set(live)) == len({r.name for r in got})
