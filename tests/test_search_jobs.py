"""Tuning, model persistence, scoring of the history, and models of stand pumps."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpsight.operators.classifier import Candidate, fit_classifier, grid_candidates, predict, space_candidates
from pumpsight.operators.clustering import cluster_impute
from pumpsight.operators.scaling import fit_group_scalers, fit_scaler, merge_scalers
from pumpsight.plans import clean, stand_tests
from pumpsight.plans import training as TR

from .conftest import sf_dir

D = sf_dir("sf0.01")
PARAMETERS = ["max_depth", "n_trees", "learning_rate", "positive_weight"]


def f1(frame, predicted="broken_pred"):
    return 2 * ((frame.label == 1) & (frame[predicted] == 1)).sum() / ((frame.label == 1).sum() + (frame[predicted] == 1).sum())


@pytest.mark.parametrize("candidate", [Candidate(), Candidate(4, 40, 0.05, 1000.0)])
def test_fold_scores_match_the_classifier(spark, candidate):
    data = TR.prepare_training(spark, D)
    model = fit_classifier(data.folds.filter("fold <> 1"), candidate)
    scored = predict(model, data.folds.filter("fold = 1"), ["label"]).toPandas()
    assert data.fold_scorer().scores([candidate])[0][1] == pytest.approx(f1(scored), abs=0.04)


def test_search_jobs(spark):
    trials = TR.bayes_search_job(spark, D).toPandas()
    points = {Candidate(int(d), int(n), r, w) for d, n, r, w in trials[PARAMETERS].itertuples(index=False)}
    assert len(points) == 50 and points <= set(space_candidates())
    best = trials[trials.is_best]
    assert len(best) == 1 and best.index[0] == trials.mean_f1.idxmax()
    log = TR.trial_log_job(spark, D).toPandas()
    assert len(log) == 150 and log.run_id.nunique() == 1
    means = log.groupby("trial").f1.mean()
    assert np.allclose(means, trials.mean_f1) and set(log[log.is_best].trial) == set(best.trial)
    grid = TR.grid_search_job(spark, D).toPandas()
    assert {Candidate(int(d), int(n), r, w) for d, n, r, w in grid[PARAMETERS].itertuples(index=False)} == set(grid_candidates())
    assert sorted(grid["rank"]) == list(range(1, 55)) and grid[grid.is_best]["rank"].tolist() == [1]
    assert grid.sort_values("rank").mean_f1.is_monotonic_decreasing
    # A search from the raw readings, in a new session's state, tries the same points with the same results.
    TR._PREPARED.clear()
    again = TR.bayes_search_job(spark, D).toPandas()
    assert again.equals(trials)


def test_holdout_saved_model_and_history(spark):
    data = TR.prepare_training(spark, D)
    held_out = TR.predict_holdout_job(spark, D).toPandas()
    assert len(held_out) == data.split.filter("split = 'test'").count()
    assert f1(held_out) > 2 * held_out.label.sum() / (held_out.label.sum() + len(held_out))
    both = TR.model_save_load_job(spark, D).toPandas()
    assert len(both) == data.feats.filter("complete").count() and (both.pred_before == both.pred_after).all()
    history = TR.score_fleet_history_job(spark, D)
    folder = os.path.dirname(history.inputFiles()[0].removeprefix("file:").replace("///", "/")).removesuffix("/scored")
    rows = history.toPandas()
    assert len(rows) == data.feats.count()
    expected = {(1, 1): "hit", (1, 0): "miss", (0, 1): "false_alarm"}
    assert all(o == expected.get((a, b)) for a, b, o in zip(rows.machine_status_BROKEN, rows.broken_pred, rows.outcome))
    alerts, pumps = (spark.read.parquet(f"{folder}/{name}").toPandas() for name in ("alerts", "per_pump"))
    assert set(alerts.reading_id) == set(rows[rows.broken_pred == 1].reading_id)
    assert pumps[["hits", "misses", "false_alarms"]].sum().tolist() == [(rows.outcome == o).sum() for o in ("hit", "miss", "false_alarm")]


def test_merged_fold_statistics_equal_a_direct_fit(spark):
    draw = np.random.default_rng(2)
    rows = [(i % 4, float(draw.normal(1e6, 1)), None if i % 3 else float(i), 5.0, None) for i in range(200)]
    df = spark.createDataFrame(rows, "fold int, a double, b double, c double, d double")
    stats = fit_group_scalers(df, ["a", "b", "c", "d"], "fold")
    merged, direct = merge_scalers([stats[f] for f in (0, 1, 3)]), fit_scaler(df.filter("fold <> 2"), ["a", "b", "c", "d"])
    assert merged.means[3] is direct.means[3] is None
    assert merged.means[:3] == pytest.approx(direct.means[:3]) and merged.stds[:3] == pytest.approx(direct.stds[:3])


def test_evaluation_protocols(spark):
    out = stand_tests.evaluation_folds_job(spark, D).toPandas()
    feats = clean.clean_table(spark, D, table="stand_readings")
    rows = stand_tests.feature_table(feats).filter("complete")
    first = out[out.protocol == "split_first"]
    assert sorted(first.fold) == [0, 1, 2] and first.n_eval.sum() == rows.count()
    assert first.positives.sum() == rows.filter("machine_status_BROKEN = 1").count()
    assert np.allclose(out.f1, 2 * out.tp / (out.tp + out.fp + out.positives))
    assert np.allclose(out.groupby("protocol").f1.transform("mean"), out.mean_f1)


def test_early_warnings(spark):
    out = stand_tests.early_warning_job(spark, D).toPandas()
    table = clean.clean_table(spark, D, table="stand_readings").df.toPandas()
    used, held_out = table[table.machine_status == "NORMAL"], set(out.pump_id)
    assert len(held_out) == math.ceil(0.3 * used.pump_id.nunique())
    assert set(out.reading_id) == set(used[used.pump_id.isin(held_out)].reading_id)
    labels = dict(zip(out.reading_id, out.label))
    for _, pump in table[table.pump_id.isin(held_out)].sort_values("ts").groupby("pump_id"):
        broken = pump.machine_status == "BROKEN"
        starts = pump[broken & ~broken.shift(fill_value=False)].ts
        for r in pump[pump.machine_status == "NORMAL"].itertuples():
            left = (starts[starts > r.ts] - r.ts).min()
            assert labels[r.reading_id] == int(left.total_seconds() <= 6 * 3600 if left == left else False)
    assert f1(out, "warned") > 2 * out.label.sum() / (out.label.sum() + len(out))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_gaps_take_their_clusters_mean(spark, sf):
    current = clean.written_current_readings(spark, sf_dir(sf)).toPandas().set_index(["pump_id", "ts"]).sort_index()
    out = clean.cluster_impute_job(spark, sf_dir(sf)).toPandas().set_index(["pump_id", "ts"]).sort_index()
    assert out.index.equals(current.index) and out.cluster.between(0, 7).all()
    sensors = [c for c in out.columns if c.startswith("sensor_")]
    given = current[sensors]
    means = given.groupby(out.cluster).transform("mean").fillna(given.mean())
    assert not out[sensors].isna().any(axis=None)
    assert np.allclose(out[sensors], given.fillna(means))
    x = ((given - given.mean()) / given.std(ddof=0).replace(0, np.inf)).fillna(0).to_numpy()
    labels = np.unique(out.cluster)
    centres = np.stack([x[out.cluster == c].mean(axis=0) for c in labels])
    nearest = labels[((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)]
    assert (nearest == out.cluster).mean() >= 0.99


def test_imputing_small_tables(spark):
    schema = "id long, a double, b double, c double, note string"
    rows = [(1, 1.0, None, None, "x"), (2, 1.0, 3.0, None, None), (3, 50.0, 9.0, None, "y"), (4, 50.0, None, None, "z")]
    out = {r.id: r for r in cluster_impute(spark.createDataFrame(rows, schema), ["a", "b", "c"], ["id"], k=2).collect()}
    assert [(*out[i][:2], *out[i][3:]) for i in (1, 2, 3, 4)] == [(1, "x", 1.0, 3.0, None), (2, None, 1.0, 3.0, None), (3, "y", 50.0, 9.0, None), (4, "z", 50.0, 9.0, None)]
    assert out[1].cluster == out[2].cluster != out[3].cluster == out[4].cluster
    assert cluster_impute(spark.createDataFrame([], schema), ["a", "b"], ["id"]).count() == 0
