"""Training, tuning and evaluating the failure classifier, and scoring with it.

The preparation chain is: complete feature rows -> z-scores -> SMOTE -> exact
undersampling -> 3 principal components -> exact 70/30 split -> stratified
folds. What a stage adds is written to the shared work folder once per session and
tables folder, so the many jobs that start from it (sampling reports, search,
refit, scoring) neither recompute it nor carry its lineage into model fitting.
Scaled and oversampled rows are read from the written features and synthetic rows.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import LABEL, PUMP, READING_ID, TS
from ..functions.metrics import confusion_counts, metric_columns
from ..operators import sampling as S
from ..operators.classifier import (PCS, Candidate, fit_classifier, grid_candidates, predict,
                                    space_candidates)
from ..operators.cleaning import CleanTable, feature_table
from ..operators.knn import approx_minority_knn, minority_knn
from ..operators.pca import PCAFit, explained_variance, fit_pca
from ..operators.scaling import ScalerStats, fit_scaler, scaled_feature_array
from ..operators.search import bayes_search
from ..operators.stages import PrincipalProjection, ZScoreFeatures
from ..operators.tuning import FoldScorer
from ..session import fresh_work_dir
from .clean import clean_table

#: Rows per partition for model inputs; small inputs stay in one partition so
#: the many short jobs of tree boosting are not spread over idle tasks.
MODEL_ROWS_PER_PARTITION = 500_000
SEED = 42


def _write(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    if rows is not None:
        # By id and sorted, so that a fit reads the same rows in the same order each time.
        df = df.repartition(max(1, math.ceil(rows / MODEL_ROWS_PER_PARTITION)), "row_id").sortWithinPartitions("row_id")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@dataclass
class TrainingData:
    """Every stage of training preparation, each read from written tables."""

    clean: CleanTable
    feats_path: str
    scaler: ScalerStats
    rows: DataFrame          # row_id, label, features: complete rows, z-scored
    smoted: DataFrame        # row_id, is_synthetic, label, features
    undersampled: DataFrame
    pca: PCAFit
    split: DataFrame         # row_id, label, pc1..pc3, split
    folds: DataFrame         # training rows with fold
    seed: int = SEED
    scorer: FoldScorer | None = None
    results: dict = field(default_factory=dict)

    @property
    def feats(self) -> DataFrame:
        return self.rows.sparkSession.read.parquet(self.feats_path)

    def fold_scorer(self) -> FoldScorer:
        if self.scorer is None:
            self.scorer = FoldScorer.of_folds(self.folds, 3, self.seed)
        return self.scorer


_PREPARED: dict[tuple, TrainingData] = {}


def training_rows(clean: CleanTable, feats: DataFrame, scaler: ScalerStats) -> DataFrame:
    """Complete feature rows as (row_id = reading_id, label, z-scored feature array)."""
    return feats.filter("complete").select(F.col(READING_ID).alias("row_id"),
                                            F.col(LABEL).alias("label"),
                                            scaled_feature_array(scaler).alias("features"))


def _table_version(spark: SparkSession, base_dir: str) -> tuple:
    """Changes when a file of the readings table is added, removed or rewritten; reads no column."""
    files = spark.read.parquet(f"{base_dir}/pump_readings.parquet").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


def prepare_training(spark: SparkSession, base_dir: str, seed: int = SEED) -> TrainingData:
    """Build every stage of training preparation, once per session and state of the readings table."""
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), seed, *_table_version(spark, base_dir))
    if key in _PREPARED:
        return _PREPARED[key]
    clean = clean_table(spark, base_dir)
    feats_path = fresh_work_dir(spark, "features")
    feature_table(clean).write.parquet(feats_path)
    feats = spark.read.parquet(feats_path)
    scaler = fit_scaler(feats, clean.features)
    rows = training_rows(clean, feats, scaler)  # a plain projection of the written features
    smoted = S.smote(rows, 3, 0.1, seed)
    under = _write(S.undersample(smoted, 0.5, seed), "undersampled")
    fit = fit_pca(under, 3)
    m = under.count()
    projected = under.select("row_id", "label", *fit.projection("features"))
    split = _write(S.train_test_split(projected, 0.3, seed), "split", m)
    folds = _write(S.stratified_folds(split.filter(F.col("split") == "train"), 3, seed), "folds", m)
    data = TrainingData(clean, feats_path, scaler, rows, smoted, under, fit, split, folds, seed)
    _PREPARED[key] = data
    return data


# --- sampling and reduction reports -----------------------------------------

def minority_knn_job(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Three nearest other failure rows of every failure row, in scaled feature space."""
    return minority_knn(prepare_training(spark, base_dir).rows, k)


def approx_minority_knn_job(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Approximate failure neighbours from random-projection hash buckets."""
    return approx_minority_knn(prepare_training(spark, base_dir).rows, k)


def smote_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real training rows plus synthetic failures up to a tenth of normal rows."""
    return prepare_training(spark, base_dir).smoted


def undersample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failure row and exactly twice as many randomly kept normal rows."""
    return prepare_training(spark, base_dir).undersampled


def approx_undersample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Independent per-row undersampling of normal rows (approximate class ratio)."""
    return S.approx_undersample(prepare_training(spark, base_dir).smoted, 0.5, SEED)


def train_test_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact seeded 70/30 split of the resampled rows."""
    return prepare_training(spark, base_dir).split.select("row_id", "label", "split")


def approx_train_test_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """About 70/30 split of the resampled rows by independent draws."""
    under = prepare_training(spark, base_dir).undersampled
    return S.approx_train_test_split(under, 0.3, SEED).select("row_id", "label", "split")


def stratified_folds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three class-balanced folds of the training rows."""
    return prepare_training(spark, base_dir).folds.select("row_id", "label", "fold")


def pca_project_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resampled rows projected onto their three principal components."""
    return prepare_training(spark, base_dir).split.select("row_id", "label", *PCS)


def pca_explained_variance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance and variance share of each principal component."""
    return explained_variance(prepare_training(spark, base_dir).pca, spark)


def stage_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows by class at each stage from the feature table to the train/test split."""
    d = prepare_training(spark, base_dir)

    def by_label(df: DataFrame, stage: str, label: str = "label") -> DataFrame:
        return df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows")) \
                 .select(F.lit(stage).alias("stage"), "label", "rows")

    parts = [by_label(d.feats, "features", LABEL),
             by_label(d.feats.filter("complete"), "complete", LABEL),
             by_label(d.smoted, "smote"), by_label(d.undersampled, "undersampled"),
             d.split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.col("split").alias("stage"), F.lit(None).cast("int").alias("label"), "rows")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", "label", F.col("rows").cast("bigint"))


# --- fitting, tuning, evaluation ---------------------------------------------

def boosted_classifier_job(spark: SparkSession, base_dir: str, candidate: Candidate = Candidate()) -> DataFrame:
    """Fit one candidate on the training split and predict the test rows."""
    d = prepare_training(spark, base_dir)
    model = fit_classifier(d.split.filter(F.col("split") == "train"), candidate, d.seed)
    return predict(model, d.split.filter(F.col("split") == "test"), ["row_id", "label"])


def cross_validate_job(spark: SparkSession, base_dir: str, candidate: Candidate = Candidate()) -> DataFrame:
    """Positive-class F1 of one candidate on each of the three folds."""
    d = prepare_training(spark, base_dir)
    scorer = d.fold_scorer()
    f1s = scorer.scores([candidate])[0]
    mean = sum(f1s) / len(f1s)
    rows = [(f, scorer.n_fit(f), scorer.n_eval(f), f1s[f], mean) for f in range(3)]
    return spark.createDataFrame(rows, "fold int, n_fit bigint, n_eval bigint, f1 double, mean_f1 double")


def _trial_rows(run_id: str, tried: list[tuple[Candidate, float]], per_fold: list[list[float]],
                best: int) -> list[tuple]:
    out = []
    for t, ((c, _), f1s) in enumerate(zip(tried, per_fold)):
        for f, v in enumerate(f1s):
            out.append((run_id, t, f, c.max_depth, c.n_trees, float(c.learning_rate),
                        float(c.positive_weight), float(v), t == best))
    return out


TRIAL_SCHEMA = ("run_id string, trial int, fold int, max_depth int, n_trees int, learning_rate double, "
                "positive_weight double, f1 double, is_best boolean")


def _best_index(scores: list[float]) -> int:
    best = 0
    for i, s in enumerate(scores):
        if s > scores[best]:
            best = i
    return best


def run_search(spark: SparkSession, base_dir: str, method: str = "bayes", trials: int = 50) -> dict:
    """Run a grid or Bayesian search once per session and folder; refit the best on
    all training rows and write its trial log (partitioned by run, appended)."""
    d = prepare_training(spark, base_dir)
    if method in d.results:
        return d.results[method]
    scorer = d.fold_scorer()
    if method == "grid":
        cands = grid_candidates()
        means = scorer.mean_f1(cands)
        tried = list(zip(cands, means))
    else:
        tried = bayes_search(space_candidates(), scorer.mean_f1, trials, seed=d.seed)
    per_fold = scorer.scores([c for c, _ in tried])
    best = _best_index([s for _, s in tried])
    model = fit_classifier(d.split.filter(F.col("split") == "train"), tried[best][0], d.seed)
    run_id = f"{method}-{uuid.uuid4().hex[:12]}"
    log = spark.createDataFrame(_trial_rows(run_id, tried, per_fold, best), TRIAL_SCHEMA)
    log_dir = f"{fresh_work_dir(spark, 'trial-log').rsplit('/', 1)[0]}/trial-log"
    log.write.mode("append").partitionBy("run_id").parquet(log_dir)
    result = {"tried": tried, "per_fold": per_fold, "best": best, "model": model,
              "run_id": run_id, "log": log, "log_dir": log_dir}
    d.results[method] = result
    return result


def grid_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 54 grid candidates with mean fold F1, rank and the chosen one."""
    r = run_search(spark, base_dir, "grid")
    means = [s for _, s in r["tried"]]
    order = sorted(range(len(means)), key=lambda i: (-means[i], i))
    rank = {i: n + 1 for n, i in enumerate(order)}
    rows = [(c.max_depth, c.n_trees, float(c.learning_rate), float(c.positive_weight), s, rank[i], i == r["best"])
            for i, (c, s) in enumerate(r["tried"])]
    return spark.createDataFrame(rows, "max_depth int, n_trees int, learning_rate double, "
                                       "positive_weight double, mean_f1 double, rank int, is_best boolean")


def bayes_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """50 guided trials over the 243-point space, in the order tried."""
    r = run_search(spark, base_dir, "bayes")
    rows = [(t, c.max_depth, c.n_trees, float(c.learning_rate), float(c.positive_weight), s, t == r["best"])
            for t, (c, s) in enumerate(r["tried"])]
    return spark.createDataFrame(rows, "trial int, max_depth int, n_trees int, learning_rate double, "
                                       "positive_weight double, mean_f1 double, is_best boolean")


def trial_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trial's parameters and per-fold F1 of the Bayesian search run."""
    r = run_search(spark, base_dir, "bayes")
    return spark.read.parquet(r["log_dir"]).filter(F.col("run_id") == r["run_id"]).select(
        "run_id", "trial", "fold", "max_depth", "n_trees", "learning_rate", "positive_weight", "f1", "is_best")


def predict_holdout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows predicted by the best searched candidate, refit on all training rows."""
    d = prepare_training(spark, base_dir)
    r = run_search(spark, base_dir, "bayes")
    return predict(r["model"], d.split.filter(F.col("split") == "test"), ["row_id", "label"])


def failure_model(spark: SparkSession, base_dir: str) -> PipelineModel:
    """Scaler, components and the tuned classifier as one pipeline model."""
    d = prepare_training(spark, base_dir)
    r = run_search(spark, base_dir, "bayes")
    return PipelineModel(stages=[ZScoreFeatures.from_stats(d.scaler), PrincipalProjection.from_fit(d.pca),
                                 r["model"]])


def save_failure_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Write the model folder; an existing folder is replaced only when asked."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_failure_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Read a saved model into ``spark`` or else the active session; a missing or damaged folder raises."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)


def train_failure_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, refit and evaluate on the test split; save the model; one summary row."""
    d = prepare_training(spark, base_dir)
    r = run_search(spark, base_dir, "bayes")
    save_failure_model(failure_model(spark, base_dir), fresh_work_dir(spark, "failure-model"))
    c = r["tried"][r["best"]][0]
    pred = predict(r["model"], d.split.filter(F.col("split") == "test"), ["label"])
    counts = pred.agg(*confusion_counts(F.col("label"), F.col("broken_pred")))
    n_train = d.split.filter(F.col("split") == "train").count()
    return counts.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("bigint").alias("n_test"),
        "tp", "fp", "fn", "tn", *metric_columns(with_rates=False),
        F.lit(c.max_depth).alias("max_depth"), F.lit(c.n_trees).alias("n_trees"),
        F.lit(float(c.learning_rate)).alias("learning_rate"),
        F.lit(float(c.positive_weight)).alias("positive_weight"))


def score_features(model: PipelineModel, feats: DataFrame, features: list[str]) -> DataFrame:
    """``broken_pred`` for every feature row; NULL when any feature is NULL."""
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    keys = [PUMP, TS, READING_ID, LABEL]
    scored = model.transform(feats.filter(complete)).select(
        *keys, F.col("prediction").cast("int").alias("broken_pred"))
    missing = feats.filter(~complete).select(*keys, F.lit(None).cast("int").alias("broken_pred"))
    return scored.unionByName(missing)


def model_save_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the in-memory model and of its copy in a fresh session, side by side."""
    d = prepare_training(spark, base_dir)
    model = failure_model(spark, base_dir)
    work = fresh_work_dir(spark, "failure-model")
    save_failure_model(model, f"{work}/model")
    fresh = spark.newSession()
    again = score_features(load_failure_model(f"{work}/model", fresh), fresh.read.parquet(d.feats_path).filter("complete"), d.clean.features)
    again.write.parquet(f"{work}/predictions")
    before = score_features(model, d.feats.filter("complete"), d.clean.features)
    after = spark.read.parquet(f"{work}/predictions")
    return before.select(PUMP, TS, F.col("broken_pred").alias("pred_before")).join(
        after.select(PUMP, TS, F.col("broken_pred").alias("pred_after")), [PUMP, TS])


def score_fleet_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature row scored by the saved model, with hit, miss or false alarm.

    Writes the scored history, the alert list and a report per pump; returns the history.
    """
    work = fresh_work_dir(spark, "scored-history")
    save_failure_model(failure_model(spark, base_dir), f"{work}/model")
    write_scored_history(spark, base_dir, f"{work}/model", work)
    return spark.read.parquet(f"{work}/scored")


def write_scored_history(spark: SparkSession, base_dir: str, model_path: str, out_dir: str) -> None:
    """Score the history with a saved model: ``scored``, ``alerts`` and ``per_pump`` under ``out_dir``."""
    d = prepare_training(spark, base_dir)
    failed, alarm = F.col(LABEL) == 1, F.col("broken_pred") == 1
    outcome = F.when(failed & alarm, "hit").when(failed & ~alarm, "miss").when(~failed & alarm, "false_alarm")
    scored = score_features(load_failure_model(model_path), d.feats, d.clean.features).withColumn("outcome", outcome)
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scored")
    hist = spark.read.parquet(f"{out_dir}/scored")
    hist.filter(alarm).orderBy(TS, PUMP).write.mode("errorifexists").parquet(f"{out_dir}/alerts")
    counts = [F.count_if(F.col("outcome") == o).alias(name) for o, name in (("hit", "hits"), ("miss", "misses"), ("false_alarm", "false_alarms"))]
    hist.groupBy(PUMP).agg(*counts).write.mode("errorifexists").parquet(f"{out_dir}/per_pump")


# --- evaluation with the split made first ---------------------------------------

def resample_and_reduce(rows: DataFrame, seed: int, name: str) -> tuple[DataFrame, PCAFit]:
    """SMOTE, exact undersampling and a 3-component PCA fitted on ``rows`` only."""
    under = _write(S.undersample(S.smote(rows, 3, 0.1, seed), 0.5, seed), f"{name}-under")
    fit = fit_pca(under, 3)
    m = under.count()
    return _write(under.select("row_id", "label", *fit.projection("features")), f"{name}-pcs", m), fit


def leakage_free_evaluation_job(spark: SparkSession, base_dir: str, seed: int = SEED,
                                trials: int = 50) -> DataFrame:
    """Split the real rows first; fit scaling, resampling, components and the search on
    training rows only (resampling inside each fold); score the untouched test rows."""
    clean = clean_table(spark, base_dir)
    feats = _write(feature_table(clean), "lf-features")
    real = feats.filter("complete").select(F.col(READING_ID).alias("row_id"), F.col(LABEL).alias("label"),
                                           *clean.features)
    split = _write(S.train_test_split(real, 0.3, seed), "lf-split")
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    scaler = fit_scaler(train, clean.features)

    def scaled(df: DataFrame) -> DataFrame:
        return df.select("row_id", "label", scaled_feature_array(scaler).alias("features"))

    train_rows = scaled(train)
    folded = _write(S.stratified_folds(train_rows, 3, seed), "lf-folds")
    pairs = []
    for f in range(3):
        fit_rows = folded.filter(F.col("fold") != f).select("row_id", "label", "features")
        fit_pcs, fold_pca = resample_and_reduce(fit_rows, seed, f"lf-fold{f}")
        eval_pcs = folded.filter(F.col("fold") == f).select("row_id", "label", *fold_pca.projection("features"))
        pairs.append((fit_pcs, eval_pcs))
    scorer = FoldScorer(pairs, seed)
    tried = bayes_search(space_candidates(), scorer.mean_f1, trials, seed=seed)
    best = tried[_best_index([s for _, s in tried])][0]
    train_pcs, pca = resample_and_reduce(train_rows, seed, "lf-train")
    model = fit_classifier(train_pcs, best, seed)
    test_pcs = scaled(test).select("row_id", "label", *pca.projection("features"))
    pred = predict(model, test_pcs, ["label"])
    counts = pred.agg(*confusion_counts(F.col("label"), F.col("broken_pred")))
    n_train = train.count()
    return counts.select(
        F.lit(n_train).cast("bigint").alias("n_train_real"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("bigint").alias("n_test"),
        "tp", "fp", "fn", "tn", *metric_columns(with_rates=False))
