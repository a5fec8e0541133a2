"""Evaluating stored model predictions against recorded failures.

A model run stores one or more scores per reading. The scored rows used here
are, per model run, the latest score of each reading that is still current
(its ``reading_id`` survives in the current readings); the label is whether the
current reading's status is exactly 'BROKEN'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import PUMP, READING_ID, STATUS, TS, failure_label, hours_between
from ..functions.metrics import confusion_counts, metric_columns, precision, recall
from .joins import join_small

TAG = "model_tag"
PRED = "broken_pred"
PROB = "probability"
DEFAULT_MODEL_TAG = "gbt-2025-03"


def latest_scores(scores: DataFrame) -> DataFrame:
    """The valid score of each model run for each reading: the latest, or the larger ``score_id``.

    This partial aggregation comes before any join, which then sees each pair once.
    ``broken_pred`` is NULL whenever ``probability`` is.
    """
    best = (scores.groupBy(TAG, READING_ID)
            .agg(F.max(F.struct("scored_at", "score_id", PROB, PRED)).alias("_s")))
    return best.select(TAG, READING_ID, F.col(f"_s.{PROB}").alias(PROB),
                       F.when(F.col(f"_s.{PROB}").isNotNull(), F.col(f"_s.{PRED}")).cast("int").alias(PRED))


def scored_rows(latest: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per (model_tag, current reading) that the run scored."""
    cur = latest.select(READING_ID, PUMP, TS, STATUS)
    return (latest_scores(scores).join(cur, READING_ID, "inner")
            .select(TAG, READING_ID, PUMP, TS, STATUS, failure_label(STATUS).alias("label"), PROB, PRED))


def attach_predictions(latest: DataFrame, scores: DataFrame, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    """Every current reading with one run's prediction (NULL when it has none), by a single join."""
    preds = latest_scores(scores.filter(F.col(TAG) == model_tag)).select(READING_ID, PROB, PRED)
    return (latest.select(PUMP, TS, READING_ID, STATUS)
            .join(preds, READING_ID, "left")
            .select(PUMP, TS, READING_ID, failure_label(STATUS).alias("label"), PROB, PRED, STATUS))


def alert_outcomes(attached: DataFrame) -> DataFrame:
    """Readings that failed or were predicted to fail: hit, miss or false alarm."""
    outcome = (F.when((F.col("label") == 1) & (F.col(PRED) == 1), "hit")
               .when(F.col("label") == 1, "miss")
               .otherwise("false_alarm"))
    return (attached.filter((F.col("label") == 1) | (F.col(PRED) == 1))
            .select(PUMP, TS, READING_ID, "label", PRED, outcome.alias("outcome")))


def predicted_failures(attached: DataFrame) -> DataFrame:
    """The alert list: readings predicted as failures, in time order."""
    return (attached.filter(F.col(PRED) == 1)
            .select(PUMP, TS, READING_ID, PROB, STATUS)
            .orderBy(TS, PUMP))


def _counts_per_tag(scores: DataFrame, scored: DataFrame) -> DataFrame:
    """tp, fp, fn, tn per model run; runs with no counted rows get zeros."""
    counted = (scored.filter(F.col(PRED).isNotNull())
               .groupBy(TAG).agg(*confusion_counts(F.col("label"), F.col(PRED))))
    tags = scores.select(TAG).distinct()
    return tags.join(counted, TAG, "left").select(
        TAG, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")])


def confusion_matrix(scores: DataFrame, scored: DataFrame) -> DataFrame:
    """Four cells (actual x predicted) per model run, empty cells included."""
    counts = _counts_per_tag(scores, scored)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("rows"))
                      for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return counts.select(TAG, F.inline(cells)).select(
        TAG, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("bigint"))


def classification_metrics(scores: DataFrame, scored: DataFrame) -> DataFrame:
    """Counts and the standard metric set per model run."""
    return _counts_per_tag(scores, scored).select(TAG, "tp", "fp", "fn", "tn", *metric_columns())


def per_pump_metrics(scored: DataFrame) -> DataFrame:
    """Counts, precision and recall per model run and pump (recall NULL without failures)."""
    return (scored.filter(F.col(PRED).isNotNull())
            .groupBy(TAG, PUMP).agg(*confusion_counts(F.col("label"), F.col(PRED)))
            .select(TAG, PUMP, "tp", "fp", "fn", "tn", precision().alias("precision"),
                    recall(undefined=None).alias("recall")))


def model_run_comparison(scored: DataFrame) -> DataFrame:
    """Agreement between each pair of runs on the readings both scored.

    An equi-join on ``reading_id``: each reading meets only the other runs'
    scores of itself, so the join grows with readings x pairs of runs.
    """
    s = scored.filter(F.col(PRED).isNotNull()).select(TAG, READING_ID, "label", PRED)
    a = s.select(F.col(TAG).alias("model_a"), READING_ID, "label", F.col(PRED).alias("pred_a"))
    b = s.select(F.col(TAG).alias("model_b"), READING_ID, F.col(PRED).alias("pred_b"))
    return (a.join(b, READING_ID).filter(F.col("model_a") < F.col("model_b"))
            .groupBy("model_a", "model_b", "label", "pred_a", "pred_b")
            .agg(F.count(F.lit(1)).alias("rows")))


#: Ranges into which a model run's probabilities are cut, so that running counts spread over tasks.
PROBABILITY_RANGES = 256


def alert_thresholds(scored: DataFrame) -> DataFrame:
    """Ranking quality of each model run, and the alert threshold with the best F1.

    Rows are first counted per distinct probability. Running counts from the highest
    probability down are taken inside ranges cut at the run's approximate quantiles; a
    table with one row per range adds what lies above each.
    """
    rows = scored.filter(F.col(PROB).isNotNull() & ~F.isnan(PROB))
    points = rows.groupBy(TAG, PROB).agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    quantiles = [i / PROBABILITY_RANGES for i in range(1, PROBABILITY_RANGES)]
    cuts = points.groupBy(TAG).agg(F.percentile_approx(PROB, quantiles).alias("_cuts"))
    points = (join_small(points, cuts, TAG, "inner")
              .withColumn("_range", F.size(F.filter("_cuts", lambda c: c < F.col(PROB)))).drop("_cuts"))
    ranges = points.groupBy(TAG, "_range").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    run, above = Window.partitionBy(TAG), Window.partitionBy(TAG).orderBy(F.desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = ranges.select(TAG, "_range", F.sum("_p").over(run).alias("positives"),
                            F.sum("_n").over(run).alias("negatives"),
                            F.coalesce(F.sum("_p").over(above), F.lit(0)).alias("_p_above"),
                            F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_n_above"))
    inside = Window.partitionBy(TAG, "_range").orderBy(F.desc(PROB)).rowsBetween(Window.unboundedPreceding, 0)
    curve = (points.join(offsets, [TAG, "_range"])
             .withColumn("tp", F.col("_p_above") + F.sum("pos").over(inside))
             .withColumn("fp", F.col("_n_above") + F.sum("neg").over(inside)))
    pos, neg, tp, fp = F.col("positives"), F.col("negatives"), F.col("tp"), F.col("fp")
    # twice the pairs this probability wins, a tie counting half: whole numbers beyond 64 bits
    won = F.col("pos").cast("decimal(19,0)") * (2 * (neg - fp) + F.col("neg")).cast("decimal(19,0)")
    f1 = F.when(pos > 0, 2.0 * tp / (tp + fp + pos))
    best = F.max(F.when(pos > 0, F.struct(f1.alias("f1"), F.col(PROB))))
    return (curve.groupBy(TAG, "positives", "negatives")
            .agg(F.sum(won).cast("double").alias("_won"), F.sum(F.col("pos") * (tp / (tp + fp))).alias("_ap"),
                 best.alias("_best"))
            .select(TAG, "positives", "negatives",
                    F.try_divide(F.col("_won"), 2.0 * pos.cast("double") * neg.cast("double")).alias("roc_auc"),
                    F.try_divide(F.col("_ap"), pos).alias("average_precision"),
                    F.col(f"_best.{PROB}").alias("best_threshold"), F.col("_best.f1").alias("best_f1")))


def failure_warning_times(scored: DataFrame, episodes: DataFrame, tags: list[str],
                          window_hours: int = 24) -> DataFrame:
    """First alert of each model run for each failure episode, and how early it came.

    An episode's window runs from ``window_hours`` before its start to its end, without
    what belongs to the pump's previous episode. Predictions meet the windows on pump and
    hour. ``tags`` lists the model runs; every episode appears once for each.
    """
    previous_end = F.lag("end_ts").over(Window.partitionBy(PUMP).orderBy("episode"))
    windows = episodes.select(PUMP, "episode", "start_ts", "end_ts", previous_end.alias("_after"),
                              (F.col("start_ts") - F.expr(f"INTERVAL {window_hours} HOURS")).alias("_from"))
    hours = F.explode(F.sequence(F.floor(_epoch_hour("_from")), F.floor(_epoch_hour("end_ts")))).alias("_hour")
    preds = (scored.filter(F.col(PRED).isNotNull())
             .select(TAG, PUMP, TS, PRED, F.floor(_epoch_hour(TS)).alias("_hour")))
    hits = (join_small(preds, windows.select("*", hours), [PUMP, "_hour"], "inner")
            .filter(F.col(TS).between(F.col("_from"), F.col("end_ts"))
                    & (F.col("_after").isNull() | (F.col(TS) > F.col("_after"))))
            .groupBy(TAG, PUMP, "episode")
            .agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col(PRED) == 1).alias("alerts"),
                 F.min(F.when(F.col(PRED) == 1, F.col(TS))).alias("first_alert_ts")))
    grid = episodes.select(F.explode(F.array(*[F.lit(t) for t in tags]).cast("array<string>")).alias(TAG),
                           PUMP, "episode", "start_ts")
    return grid.join(hits, [TAG, PUMP, "episode"], "left").select(
        TAG, PUMP, "episode", "start_ts", F.coalesce("scored", F.lit(0)).alias("scored"),
        F.coalesce("alerts", F.lit(0)).alias("alerts"), "first_alert_ts",
        hours_between("first_alert_ts", "start_ts").alias("lead_hours"))


def _epoch_hour(c: str):
    return hours_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
