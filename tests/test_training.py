"""Sampling, neighbours, PCA, classifier and persistence."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpsight.functions.hashing import seeded_hash
from pumpsight.operators import sampling as S
from pumpsight.operators.classifier import Candidate
from pumpsight.operators import knn
from pumpsight.operators.knn import approx_minority_knn, minority_knn
from pumpsight.operators.pca import fit_pca, project
from pumpsight.operators.ranking import exact_rank, hash_bucket
from pumpsight.plans import training as TR

from .conftest import sf_dir

D = sf_dir("sf0.01")


def _rows(spark, pts, labels=None):
    labels = labels or [1] * len(pts)
    return spark.createDataFrame([(i, lab, [float(v) for v in p]) for i, (p, lab) in enumerate(zip(pts, labels))],
                                 "row_id long, label int, features array<double>")


def test_seeded_hash_value(spark):
    assert spark.range(1).select(seeded_hash("split", F.lit(7), 42)).first()[0] == 3948244035


def test_exact_rank_matches_sort(spark):
    df = spark.range(3000).withColumn("_h", seeded_hash("t", "id"))
    got = exact_rank(df, ["_h", "id"], hash_bucket("_h")).toPandas().sort_values("_rank")
    pdf = df.toPandas().sort_values(["_h", "id"])
    assert got["id"].tolist() == pdf["id"].tolist()
    assert got["_rank"].tolist() == list(range(1, 3001))
    by_quantile = exact_rank(df, ["id"]).toPandas().sort_values("_rank")
    assert by_quantile["id"].tolist() == list(range(3000))


def test_knn_golden(spark):
    rows = _rows(spark, [(0, 0), (1, 0), (0, 2), (4, 0), (9, 9)])
    got = minority_knn(rows, 3).orderBy("row_id", "rank").collect()
    nb = {}
    for r in got:
        nb.setdefault(r["row_id"], []).append(r["neighbour_id"])
    assert nb == {0: [1, 2, 3], 1: [0, 2, 3], 2: [0, 1, 3], 3: [1, 0, 2], 4: [3, 2, 1]}
    blocked = minority_knn(rows, 3, block_rows=2).orderBy("row_id", "rank").collect()
    assert [(r["row_id"], r["neighbour_id"]) for r in blocked] == [(r["row_id"], r["neighbour_id"]) for r in got]


def test_knn_against_brute_force_and_approx_recall(spark):
    data = TR.prepare_training(spark, D)
    got = minority_knn(data.rows, 3, block_rows=4).toPandas()
    pts = data.rows.filter("label = 1").toPandas()
    X = np.stack(pts["features"].to_numpy())
    ids = pts["row_id"].to_numpy()
    expected = set()
    for i in range(len(ids)):
        d2 = ((X - X[i]) ** 2).sum(1)
        order = [j for j in np.lexsort((ids, np.round(d2, 9))) if j != i][:3]
        expected |= {(ids[i], ids[j]) for j in order}
    assert set(zip(got.row_id, got.neighbour_id)) == expected
    approx = approx_minority_knn(data.rows, 3).toPandas()
    found = set(zip(approx.row_id, approx.neighbour_id))
    assert len(found & expected) >= 0.9 * len(expected)


def test_knn_over_pivot_groups_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(0, 1, (3000, 6)) + 12 * draw.integers(0, 3, (3000, 1))
    points[1000:1900] = points[1000]                       # a third of all failures are copies of one
    points[2999] = 500                                     # and one lies far from all others
    ids = draw.permutation(3000)
    rows = spark.createDataFrame([(int(i), 1, p.tolist()) for i, p in zip(ids, points)], "row_id long, label int, features array<double>")
    got = minority_knn(rows, 3, block_rows=100).toPandas().sort_values(["row_id", "rank"])
    d2 = np.round(((points[:, None] - points[None]) ** 2).sum(2), 9)
    np.fill_diagonal(d2, np.inf)
    order = np.argsort(ids)
    near = {int(ids[i]): [int(ids[j]) for j in np.lexsort((ids, d2[i]))[:3]] for i in order}
    assert got.groupby("row_id")["neighbour_id"].agg(list).to_dict() == near
    d = {int(i): p for i, p in zip(ids, points)}
    assert np.allclose(got.distance, [np.linalg.norm(d[a] - d[b]) for a, b in zip(got.row_id, got.neighbour_id)])


def test_only_rows_in_reach_are_copied(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(0, 1, (2000, 6)) + 12 * draw.integers(0, 3, (2000, 1))
    minority = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "row_id long, features array<double>")
    pivots = points[:20]
    located = knn._around_pivots(minority, pivots, 100)
    own = knn._compare_blocks(located, located, ["group", "block"], 3)
    blocks = located.select("group", "block").distinct().count()
    assert knn._rows_in_reach(located, own, pivots, 3).count() < 0.4 * 2000 * blocks


def test_smote_laws(spark):
    data = TR.prepare_training(spark, D)
    n0, n1 = S.class_counts(data.rows)
    sm = data.smoted.toPandas()
    n_new = math.floor(0.1 * n0 - n1)
    assert (sm.label == 1).sum() == n1 + n_new and (sm.label == 0).sum() == n0
    synth = sm[sm.is_synthetic]
    assert sorted(synth.row_id) == list(range(-n_new, 0))
    failures = {r.row_id: np.array(r.features) for r in data.rows.filter("label = 1").collect()}
    pairs = [(failures[r.row_id], failures[r.neighbour_id]) for r in minority_knn(data.rows, 3).collect()]
    a, ab = np.array([x for x, _ in pairs]), np.array([y - x for x, y in pairs])
    for v in np.stack(synth.features.to_numpy()):
        # Where on each segment the row lies, and how far from that point.
        u = np.einsum("ij,ij->i", v - a, ab) / np.maximum(np.einsum("ij,ij->i", ab, ab), 1e-300)
        off = np.abs(a + u[:, None] * ab - v).max(axis=1)
        assert ((off < 1e-9) & (u > -1e-9) & (u < 1 + 1e-9)).any()


def test_smote_needs_enough_failures(spark):
    rows = _rows(spark, [(i, 0) for i in range(103)], [1, 1, 1] + [0] * 100)
    with pytest.raises(ValueError):
        S.smote(rows)


def test_sampling_golden_counts(spark):
    pts = [(0, 0), (1, 0), (0, 2), (4, 0), (9, 9)] + [(i, i % 7) for i in range(100)]
    rows = _rows(spark, pts, [1] * 5 + [0] * 100)
    sm = S.smote(rows)
    assert sm.filter("is_synthetic").count() == 5
    us = S.undersample(sm)
    assert us.filter("label = 0").count() == 20 and us.filter("label = 1").count() == 10
    sp = S.train_test_split(us)
    assert sp.filter("split = 'test'").count() == 9 and sp.filter("split = 'train'").count() == 21


def test_split_and_folds_repeatable_at_any_partitioning(spark):
    data = TR.prepare_training(spark, D)
    under = data.undersampled
    a = S.train_test_split(under.repartition(3)).select("row_id", "split").toPandas().sort_values("row_id")
    b = S.train_test_split(under.repartition(7)).select("row_id", "split").toPandas().sort_values("row_id")
    assert a["split"].tolist() == b["split"].tolist()
    m = under.count()
    assert (a.split == "test").sum() == math.ceil(0.3 * m)
    folds = data.folds.toPandas()
    for _, g in folds.groupby("label"):
        sizes = g.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1
    assert S.approx_train_test_split(under).count() == m


def test_pca_golden(spark):
    rows = _rows(spark, [(13, 20, 30), (7, 20, 30), (10, 22, 30), (10, 18, 30), (10, 20, 31), (10, 20, 29)])
    fit = fit_pca(rows, 3)
    assert fit.variances == pytest.approx([3.6, 1.6, 0.4])
    out = project(rows, fit, ["row_id"]).orderBy("row_id").first()
    assert [out["pc1"], out["pc2"], out["pc3"]] == pytest.approx([3.0, 0.0, 0.0], abs=1e-9)


def test_pca_projection_laws(spark):
    pcs = TR.pca_project_job(spark, D).toPandas()
    P = pcs[["pc1", "pc2", "pc3"]].to_numpy()
    assert np.abs(P.mean(0)).max() < 1e-9
    var = P.var(0, ddof=1)
    assert (np.diff(var) <= 1e-9).all()
    ev = TR.pca_explained_variance_job(spark, D).toPandas()
    assert ev.variance.to_numpy() == pytest.approx(var)
    assert 0 <= ev.ratio.sum() <= 1


def test_stage_counts_laws(spark):
    sc = {(r["stage"], r["label"]): r["rows"] for r in TR.stage_counts_job(spark, D).collect()}
    c0, c1 = sc[("complete", 0)], sc[("complete", 1)]
    assert sc[("smote", 1)] == c1 + math.floor(0.1 * c0 - c1)
    assert sc[("undersampled", 0)] == 2 * sc[("undersampled", 1)]
    total = sc[("undersampled", 0)] + sc[("undersampled", 1)]
    assert sc[("test", None)] == math.ceil(0.3 * total) and sc[("train", None)] + sc[("test", None)] == total


def test_classifier_quality_and_cross_validation(spark):
    pred = TR.boosted_classifier_job(spark, D).toPandas()
    assert pred.probability.between(0, 1).all()
    assert (pred.broken_pred == (pred.probability > 0.5).astype(int)).all()
    tp = ((pred.label == 1) & (pred.broken_pred == 1)).sum()
    fp = ((pred.label == 0) & (pred.broken_pred == 1)).sum()
    fn = ((pred.label == 1) & (pred.broken_pred == 0)).sum()
    f1 = 2 * tp / (2 * tp + fp + fn)
    pos = (pred.label == 1).sum()
    assert f1 > 2 * pos / (pos + len(pred))
    cv = TR.cross_validate_job(spark, D).toPandas()
    assert cv.f1.mean() == pytest.approx(cv.mean_f1.iloc[0])
    assert (cv.n_fit + cv.n_eval).nunique() == 1


def test_model_roundtrip_and_load_errors(spark, tmp_path):
    data = TR.prepare_training(spark, D)
    from pyspark.ml import PipelineModel
    from pumpsight.operators.classifier import fit_classifier
    from pumpsight.operators.stages import PrincipalProjection, ZScoreFeatures
    gbt = fit_classifier(data.split.filter("split = 'train'"), Candidate(2, 10, 0.1, 100.0))
    model = PipelineModel(stages=[ZScoreFeatures.from_stats(data.scaler), PrincipalProjection.from_fit(data.pca), gbt])
    path = str(tmp_path / "model")
    TR.save_failure_model(model, path)
    with pytest.raises(Exception):
        TR.save_failure_model(model, path)
    TR.save_failure_model(model, path, overwrite=True)
    again = TR.load_failure_model(path)
    feats = data.feats
    a = TR.score_features(model, feats, data.clean.features).select("reading_id", F.col("broken_pred").alias("a"))
    b = TR.score_features(again, feats, data.clean.features).select("reading_id", F.col("broken_pred").alias("b"))
    assert a.join(b, "reading_id").filter("NOT (a <=> b)").count() == 0
    with pytest.raises(Exception):
        TR.load_failure_model(str(tmp_path / "missing"))


def test_split_first_evaluation_laws(spark):
    # a short search keeps the test quick; the job's default is the full 50-trial search
    row = TR.leakage_free_evaluation_job(spark, D, trials=8).first()
    feats = TR.prepare_training(spark, D).feats.filter("complete")
    n = feats.count()
    assert row["n_test"] == math.ceil(0.3 * n) and row["n_train_real"] + row["n_test"] == n
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_test"]
    split = S.train_test_split(feats.select(F.col("reading_id").alias("row_id"),
                                            F.col("machine_status_BROKEN").alias("label")))
    assert row["tp"] + row["fn"] == split.filter("split = 'test' AND label = 1").count()


def test_approximate_samplers_within_error_bounds(spark):
    data = TR.prepare_training(spark, D)
    n0, n1 = S.class_counts(data.smoted)
    au = S.approx_undersample(data.smoted)
    kept0 = au.filter("label = 0").count()
    assert abs(kept0 - 2 * n1) <= 3 * math.sqrt(2 * n1) + 1
    assert au.filter("label = 1").count() == n1
    assert au.count() == au.select("row_id").distinct().count()
    assert au.join(data.smoted.select("row_id"), "row_id", "left_anti").count() == 0
    m = data.undersampled.count()
    test = S.approx_train_test_split(data.undersampled).filter("split = 'test'").count()
    assert abs(test - 0.3 * m) <= 3 * math.sqrt(0.21 * m) + 1


def test_approximate_neighbours_in_large_buckets(spark):
    random = np.random.default_rng(9)
    points = random.normal(0, 1, (1500, 6))
    rows = spark.createDataFrame([(i, 1, [float(x) for x in p]) for i, p in enumerate(points)],
                                 "row_id long, label int, features array<double>")
    near = {(r.row_id, r.neighbour_id) for r in approx_minority_knn(rows, 3, block_rows=200).collect()}
    d2 = ((points[:, None] - points[None]) ** 2).sum(2)
    np.fill_diagonal(d2, np.inf)
    true = {(i, int(j)) for i, order in enumerate(d2.argsort(1)[:, :3]) for j in order}
    assert len(near & true) >= 0.9 * len(true)
