"""Jobs that evaluate stored model runs against the current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import STATUS
from ..operators import evaluation as E
from ..operators.episodes import failure_episodes, tag_runs
from ..sources.tables import read_scores
from .clean import FAILURE_EPISODES_SQL, status_timeline
from .current import LATEST_READINGS_SQL, current_readings


def _scored(spark: SparkSession, base_dir: str):
    latest = current_readings(spark, base_dir, [STATUS])
    scores = read_scores(spark, base_dir)
    return latest, scores, E.scored_rows(latest, scores)


def _attached(spark: SparkSession, base_dir: str, model_tag: str) -> DataFrame:
    return E.attach_predictions(current_readings(spark, base_dir, [STATUS]), read_scores(spark, base_dir), model_tag)


def attach_predictions_job(spark: SparkSession, base_dir: str,
                           model_tag: str = E.DEFAULT_MODEL_TAG) -> DataFrame:
    """Current readings with one run's stored prediction attached by reading_id."""
    return _attached(spark, base_dir, model_tag).drop("machine_status")


def alert_outcomes_job(spark: SparkSession, base_dir: str,
                       model_tag: str = E.DEFAULT_MODEL_TAG) -> DataFrame:
    """Failed or predicted readings marked hit, miss or false alarm."""
    return E.alert_outcomes(_attached(spark, base_dir, model_tag))


def predicted_failures_job(spark: SparkSession, base_dir: str,
                           model_tag: str = E.DEFAULT_MODEL_TAG) -> DataFrame:
    """Alert list of one stored run, in time order."""
    return E.predicted_failures(_attached(spark, base_dir, model_tag))


def confusion_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual x predicted counts for every stored run."""
    _, scores, scored = _scored(spark, base_dir)
    return E.confusion_matrix(scores, scored)


def classification_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1, MCC and false-alarm rates per stored run."""
    _, scores, scored = _scored(spark, base_dir)
    return E.classification_metrics(scores, scored)


def per_pump_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, precision and recall per run and pump."""
    _, _, scored = _scored(spark, base_dir)
    return E.per_pump_metrics(scored)


def model_run_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement between pairs of stored runs."""
    _, _, scored = _scored(spark, base_dir)
    return E.model_run_comparison(scored)


def alert_threshold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each stored run ranks failures, and its alert threshold with the best F1."""
    _, _, scored = _scored(spark, base_dir)
    return E.alert_thresholds(scored)


def failure_warning_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How early, or late, each stored run flagged each failure episode."""
    _, scores, scored = _scored(spark, base_dir)
    tags = sorted(r[0] for r in scores.select(E.TAG).distinct().collect())
    return E.failure_warning_times(scored, failure_episodes(tag_runs(status_timeline(spark, base_dir))), tags)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

_SCORED_CTES = f"""
latest AS ({LATEST_READINGS_SQL}),
best AS (SELECT * FROM (
           SELECT *, row_number() OVER (PARTITION BY model_tag, reading_id
                                        ORDER BY scored_at DESC, score_id DESC) AS rk
           FROM pump_scores) WHERE rk = 1),
scored AS (SELECT b.model_tag, l.reading_id, l.pump_id, l.ts, l.machine_status,
                  CASE WHEN l.machine_status = 'BROKEN' THEN 1 ELSE 0 END AS label,
                  b.probability,
                  CAST(CASE WHEN b.probability IS NOT NULL THEN b.broken_pred END AS INTEGER) AS broken_pred
           FROM best b JOIN latest l ON l.reading_id = b.reading_id),
attached AS (SELECT l.pump_id, l.ts, l.reading_id,
                    CASE WHEN l.machine_status = 'BROKEN' THEN 1 ELSE 0 END AS label,
                    s.probability, s.broken_pred, l.machine_status
             FROM latest l LEFT JOIN (SELECT * FROM scored WHERE model_tag = 'gbt-2025-03') s
               ON s.reading_id = l.reading_id),
counts AS (SELECT t.model_tag,
                  CAST(count(*) FILTER (WHERE label = 1 AND broken_pred = 1) AS BIGINT) AS tp,
                  CAST(count(*) FILTER (WHERE label = 0 AND broken_pred = 1) AS BIGINT) AS fp,
                  CAST(count(*) FILTER (WHERE label = 1 AND broken_pred = 0) AS BIGINT) AS fn,
                  CAST(count(*) FILTER (WHERE label = 0 AND broken_pred = 0) AS BIGINT) AS tn
           FROM (SELECT DISTINCT model_tag FROM pump_scores) t
           LEFT JOIN scored s ON s.model_tag = t.model_tag AND s.broken_pred IS NOT NULL
           GROUP BY t.model_tag)
"""

#: Current readings with the default run's latest prediction.
ATTACH_PREDICTIONS_SQL = f"""WITH {_SCORED_CTES}
SELECT pump_id, ts, reading_id, label, probability, broken_pred FROM attached"""

#: Failed or predicted readings with their outcome.
ALERT_OUTCOMES_SQL = f"""WITH {_SCORED_CTES}
SELECT pump_id, ts, reading_id, label, broken_pred,
       CASE WHEN label = 1 AND broken_pred = 1 THEN 'hit'
            WHEN label = 1 THEN 'miss' ELSE 'false_alarm' END AS outcome
FROM attached WHERE label = 1 OR broken_pred = 1"""

#: Readings the default run predicts as failures.
PREDICTED_FAILURES_SQL = f"""WITH {_SCORED_CTES}
SELECT pump_id, ts, reading_id, probability, machine_status FROM attached WHERE broken_pred = 1
ORDER BY ts, pump_id"""

#: Four confusion cells per stored run.
CONFUSION_MATRIX_SQL = f"""WITH {_SCORED_CTES}
SELECT model_tag, 0 AS actual, 0 AS predicted, tn AS rows FROM counts
UNION ALL SELECT model_tag, 0, 1, fp FROM counts
UNION ALL SELECT model_tag, 1, 0, fn FROM counts
UNION ALL SELECT model_tag, 1, 1, tp FROM counts"""

#: Counts and metrics per stored run.
CLASSIFICATION_METRICS_SQL = f"""WITH {_SCORED_CTES}
SELECT model_tag, tp, fp, fn, tn,
  CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / CAST(tp + fp + fn + tn AS DOUBLE) END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) ELSE 1.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
  CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
       THEN (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
            / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0.0 END AS mcc,
  CASE WHEN fp + tn > 0 THEN fp / CAST(fp + tn AS DOUBLE) END AS false_positive_rate,
  CASE WHEN fp + tp > 0 THEN fp / CAST(fp + tp AS DOUBLE) END AS false_discovery_rate
FROM counts"""

#: Counts, precision and recall per stored run and pump.
PER_PUMP_METRICS_SQL = f"""WITH {_SCORED_CTES},
pc AS (SELECT model_tag, pump_id,
              CAST(count(*) FILTER (WHERE label = 1 AND broken_pred = 1) AS BIGINT) AS tp,
              CAST(count(*) FILTER (WHERE label = 0 AND broken_pred = 1) AS BIGINT) AS fp,
              CAST(count(*) FILTER (WHERE label = 1 AND broken_pred = 0) AS BIGINT) AS fn,
              CAST(count(*) FILTER (WHERE label = 0 AND broken_pred = 0) AS BIGINT) AS tn
       FROM scored WHERE broken_pred IS NOT NULL GROUP BY model_tag, pump_id)
SELECT model_tag, pump_id, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) ELSE 1.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) END AS recall
FROM pc"""

#: Label and both predictions for readings scored by two runs.
MODEL_RUN_COMPARISON_SQL = f"""WITH {_SCORED_CTES},
s AS (SELECT * FROM scored WHERE broken_pred IS NOT NULL)
SELECT a.model_tag AS model_a, b.model_tag AS model_b, a.label, a.broken_pred AS pred_a,
       b.broken_pred AS pred_b, CAST(count(*) AS BIGINT) AS rows
FROM s a JOIN s b ON a.reading_id = b.reading_id AND a.model_tag < b.model_tag
GROUP BY ALL"""

#: Ranking quality and best threshold per stored run, by comparing every threshold.
ALERT_THRESHOLD_SQL = f"""WITH {_SCORED_CTES},
v AS (SELECT model_tag, probability AS p, sum(label) AS pos, sum(1 - label) AS neg
      FROM scored WHERE probability IS NOT NULL AND NOT isnan(probability) GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER t AS np, sum(neg) OVER t AS nn
      FROM v WINDOW w AS (PARTITION BY model_tag ORDER BY p DESC), t AS (PARTITION BY model_tag))
SELECT model_tag, CAST(max(np) AS BIGINT) AS positives, CAST(max(nn) AS BIGINT) AS negatives,
       CASE WHEN max(np) > 0 AND max(nn) > 0
            THEN sum(pos * (nn - fp + neg / 2.0)) / (CAST(max(np) AS DOUBLE) * max(nn)) END AS roc_auc,
       CASE WHEN max(np) > 0 THEN sum(pos * tp / CAST(tp + fp AS DOUBLE)) / max(np) END AS average_precision,
       CASE WHEN max(np) > 0 THEN arg_max(p, (2.0 * tp / (tp + fp + np), p)) END AS best_threshold,
       CASE WHEN max(np) > 0 THEN max(2.0 * tp / (tp + fp + np)) END AS best_f1
FROM c GROUP BY model_tag"""

#: First alert per stored run and failure episode.
FAILURE_WARNING_TIMES_SQL = f"""WITH {_SCORED_CTES},
ep AS (SELECT *, lag(end_ts) OVER (PARTITION BY pump_id ORDER BY episode) AS after_ts FROM ({FAILURE_EPISODES_SQL})),
g AS (SELECT * FROM ep, (SELECT DISTINCT model_tag FROM pump_scores))
SELECT g.model_tag, g.pump_id, g.episode, g.start_ts, count(s.reading_id) AS scored,
       count(*) FILTER (WHERE s.broken_pred = 1) AS alerts,
       min(s.ts) FILTER (WHERE s.broken_pred = 1) AS first_alert_ts,
       date_diff('microsecond', min(s.ts) FILTER (WHERE s.broken_pred = 1), g.start_ts) / 3.6e9 AS lead_hours
FROM g LEFT JOIN scored s ON s.model_tag = g.model_tag AND s.pump_id = g.pump_id AND s.broken_pred IS NOT NULL
  AND s.ts BETWEEN g.start_ts - INTERVAL 24 HOUR AND g.end_ts AND (g.after_ts IS NULL OR s.ts > g.after_ts)
GROUP BY g.model_tag, g.pump_id, g.episode, g.start_ts"""
