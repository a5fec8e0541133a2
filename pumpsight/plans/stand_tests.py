"""Models of pumps that a test stand wears to failure: early warnings, and honest evaluation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import LABEL, NORMAL_STATUS, PUMP, READING_ID, STATUS, TS, hours_between
from ..operators.classifier import Candidate
from ..operators.cleaning import feature_table, with_operational_hours
from ..operators.episodes import tag_runs
from ..operators.ordered import fill_gaps
from ..operators.sampling import class_counts, stratified_folds, train_test_split
from ..operators.scaling import fit_group_scalers, merge_scalers, scaled_feature_array
from ..operators.tuning import FoldScorer
from ..session import fresh_work_dir, materialize
from ..sources.tables import STAND_READINGS
from .clean import clean_table
from .training import SEED, resample_and_reduce, save_failure_model


def hours_to_failure(clean: DataFrame) -> DataFrame:
    """Each clean row's status and the hours until its pump's next failure episode starts."""
    runs = tag_runs(with_operational_hours(clean))
    starts = runs.withColumn("next_start", F.when(F.col("_b") & (F.col("_start") == F.col(TS)), F.col(TS)))
    return fill_gaps(starts, ["next_start"], direction="backward").select(
        PUMP, TS, STATUS, hours_between(TS, "next_start").alias("hours_left"))


def fit_warning_model(rows: DataFrame, features: list[str], seed: int = SEED) -> PipelineModel:
    """Scaling and boosted trees for complete ``rows`` with ``label``; both classes weigh the same in total."""
    n0, n1 = class_counts(rows)
    weighted = rows.withColumn("weight", F.when(F.col("label") == 1, F.lit(n0 / max(1, n1))).otherwise(1.0))
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        GBTClassifier(featuresCol="scaled", labelCol="label", weightCol="weight", maxDepth=4, maxIter=40, stepSize=0.1, seed=seed),
    ]).fit(weighted)


def early_warning_job(spark: SparkSession, base_dir: str, horizon_hours: float = 6.0, seed: int = SEED) -> DataFrame:
    """Warnings that a pump fails within the next hours, for pumps that the model never saw.

    Learns from normal readings of 70% of the pumps and returns those of the others. The model is
    saved under spark.checkpoint.dir.
    """
    clean = clean_table(spark, base_dir, table=STAND_READINGS)
    soon = F.coalesce(F.col("hours_left") <= horizon_hours, F.lit(False)).cast("int").alias("label")
    normal = hours_to_failure(clean.df).filter(F.col(STATUS) == NORMAL_STATUS).select(PUMP, TS, soon)
    used = materialize(feature_table(clean).drop(LABEL).join(normal, [PUMP, TS]), "warning-rows")
    pumps = train_test_split(used.select(F.col(PUMP).alias("row_id")).distinct(), 0.3, seed).select(F.col("row_id").alias(PUMP), "split")
    used = materialize(used.join(pumps, PUMP).sortWithinPartitions(PUMP, TS), "warning-split")
    model = fit_warning_model(used.filter((F.col("split") == "train") & F.col("complete")), clean.features, seed)
    save_failure_model(model, fresh_work_dir(spark, "warning-model"))
    held_out = used.filter(F.col("split") == "test")
    probability = vector_to_array("probability")[1].alias("probability")
    columns = [PUMP, TS, READING_ID, "label"]
    scored = model.transform(held_out.filter("complete")).select(*columns, probability)
    return (scored.unionByName(held_out.filter("NOT complete").select(*columns, F.lit(None).cast("double").alias("probability")))
            .withColumn("warned", (F.col("probability") > 0.5).cast("int")))


def fit_life_model(rows: DataFrame, features: list[str], seed: int = SEED) -> PipelineModel:
    """Scaling and boosted trees for complete ``rows`` with ``hours_left``.

    Trees are fitted to absolute errors, so a few very long lives don't pull up all predictions.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        GBTRegressor(featuresCol="scaled", labelCol="hours_left", lossType="absolute", maxDepth=4, maxIter=30, stepSize=0.1, seed=seed),
    ]).fit(rows)


def remaining_life_job(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Hours to each pump's next failure, predicted by a model of other pumps.

    Also fits a model on all pumps and saves it under spark.checkpoint.dir.
    """
    clean = clean_table(spark, base_dir, table=STAND_READINGS)
    normal = hours_to_failure(clean.df).filter((F.col(STATUS) == NORMAL_STATUS) & F.col("hours_left").isNotNull()).drop(STATUS)
    used = materialize(feature_table(clean).drop(LABEL).join(normal, [PUMP, TS]), "life-rows")
    pumps = used.select(F.col(PUMP).alias("row_id"), F.lit(0).alias("label")).distinct()
    folds = stratified_folds(pumps, 3, seed).select(F.col("row_id").alias(PUMP), "fold")
    used = materialize(used.join(folds, PUMP).sortWithinPartitions(PUMP, TS), "life-folds")
    complete, columns = used.filter("complete"), [PUMP, TS, READING_ID, "hours_left"]
    save_failure_model(fit_life_model(complete, clean.features, seed), fresh_work_dir(spark, "life-model"))
    out = used.filter("NOT complete").select(*columns, F.lit(None).cast("double").alias("predicted_hours"))
    for fold in range(3):
        others = complete.filter(F.col("fold") != fold)
        if not others.isEmpty():
            scored = fit_life_model(others, clean.features, seed).transform(complete.filter(F.col("fold") == fold))
            out = out.unionByName(scored.select(*columns, F.greatest(F.lit(0.0), "prediction").alias("predicted_hours")))
    return out


def evaluation_folds_job(spark: SparkSession, base_dir: str, candidate: Candidate = Candidate(), seed: int = SEED) -> DataFrame:
    """Scores of one model per fold, when folds are dealt before resampling and when after.

    Resampling first puts copies and neighbours of one failure on both sides, so its scores are
    too good; the difference between the two protocols shows by how much.
    """
    clean = clean_table(spark, base_dir, table=STAND_READINGS)
    rows = feature_table(clean).filter("complete").select(F.col(READING_ID).alias("row_id"), F.col(LABEL).alias("label"), *clean.features)
    folded = materialize(stratified_folds(rows, 3, seed), "stand-folds")
    # One pass gives the statistics of each fold; those of any two folds are merged from these.
    stats = fit_group_scalers(folded, clean.features, "fold")

    def scaled(df: DataFrame, folds: list[int]) -> DataFrame:
        features = scaled_feature_array(merge_scalers([stats[f] for f in folds if f in stats]))
        return df.select("row_id", "label", features.alias("features"))

    pairs = []
    for fold in range(3):
        others = [f for f in range(3) if f != fold]
        fit, pca = resample_and_reduce(scaled(folded.filter(F.col("fold") != fold), others), seed, f"stand-fold{fold}")
        held_out = scaled(folded.filter(F.col("fold") == fold), others).select("row_id", "label", *pca.projection("features"))
        pairs.append((fit, held_out))
    resampled, _ = resample_and_reduce(scaled(folded, [0, 1, 2]), seed, "stand-all")
    dealt = materialize(stratified_folds(resampled, 3, seed), "stand-resampled-folds")
    out = []
    for protocol, scorer in (("split_first", FoldScorer(pairs, seed)), ("resample_first", FoldScorer.of_folds(dealt, 3, seed))):
        scores = scorer.results([candidate])[0]
        mean = sum(s.f1 for s in scores) / len(scores)
        out += [(protocol, f, scorer.n_eval(f), s.positives, s.tp, s.fp, s.f1, mean) for f, s in enumerate(scores)]
    return spark.createDataFrame(out, "protocol string, fold int, n_eval bigint, positives bigint, tp bigint, fp bigint, f1 double, mean_f1 double")
