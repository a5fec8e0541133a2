"""Failure episodes, recovery and the readings before each failure.

An episode is a maximal run of consecutive 'BROKEN' readings of one pump in
time order. Runs are found with a distributed ``lag`` of the status
(:func:`with_previous`), so no pump's history is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (FAILURE_STATUS, NORMAL_STATUS, OPERATIONAL_HR, PUMP, RECOVERING_STATUS, STATUS,
                                 TS, hours_between, is_failure, micros_between, minutes_between)
from .joins import join_small
from ..session import materialize
from .ordered import BUCKET, DEFAULT_BUCKET_ROWS, add_time_buckets, fill_gaps, with_previous


def tag_runs(clean_hr: DataFrame, target_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Every clean row with ``_b`` (exactly BROKEN) and ``_start``: the start time of
    the latest failure run at or before it (NULL before the pump's first failure).

    A run starts at a failure row whose previous row is not one (a distributed
    lag); a forward fill then carries each start over the rows that follow, so
    failure rows learn their own run and later rows the run they recover from.
    The result is written to the shared work folder, as both episode and
    recovery jobs read it several times.
    """
    base = add_time_buckets(clean_hr.select(PUMP, TS, STATUS, OPERATIONAL_HR,
                                            is_failure(STATUS).alias("_b")),
                            PUMP, TS, target_rows)
    prev = with_previous(base, ["_b"], PUMP, TS, "prev", target_rows)
    starts = F.col("_b") & ~F.coalesce(F.col("prev_b"), F.lit(False))
    marked = prev.withColumn("_start", F.when(starts, F.col(TS))).drop("prev_b")
    tagged = fill_gaps(marked, ["_start"], PUMP, TS, "forward", target_rows).drop(BUCKET)
    return materialize(tagged, "failure-runs")


def failure_episodes(tagged: DataFrame) -> DataFrame:
    """One row per episode: bounds, size, operating hours at onset, hours since the last one."""
    eps = (tagged.filter("_b").groupBy(PUMP, "_start")
           .agg(F.min(TS).alias("start_ts"), F.max(TS).alias("end_ts"),
                F.count(F.lit(1)).alias("rows"),
                F.min_by(OPERATIONAL_HR, TS).alias("start_hr"),
                F.max_by(OPERATIONAL_HR, TS).alias("_end_hr")))
    w = Window.partitionBy(PUMP).orderBy("start_ts")
    return eps.select(
        PUMP, F.row_number().over(w).cast("int").alias("episode"), "start_ts", "end_ts",
        F.col("rows").cast("bigint").alias("rows"), "start_hr",
        (F.col("start_hr") - F.lag("_end_hr").over(w)).alias("hours_since_previous"))


def recovery_durations(tagged: DataFrame, episodes: DataFrame) -> DataFrame:
    """After each episode: RECOVERING rows until the first exactly NORMAL or BROKEN row.

    Rows between two episodes carry the earlier episode's start (see
    :func:`tag_runs`). The first NORMAL row of that stretch, or else the next
    episode's first row, ends the recovery.
    """
    after = tagged.filter(~F.col("_b") & F.col("_start").isNotNull())
    first_normal = (after.filter(F.col(STATUS) == NORMAL_STATUS)
                    .groupBy(PUMP, F.col("_start").alias("start_ts"))
                    .agg(F.min(TS).alias("_normal_ts")))
    w = Window.partitionBy(PUMP).orderBy("start_ts")
    eps = (episodes.select(PUMP, "episode", "start_ts", "end_ts")
           .withColumn("_next_start", F.lead("start_ts").over(w))
           .join(first_normal, [PUMP, "start_ts"], "left"))
    end_ts = F.least(F.col("_normal_ts"), F.col("_next_start"))
    back_to = (F.when(F.col("_normal_ts").isNotNull() & (F.col("_normal_ts") == end_ts),
                      F.lit(NORMAL_STATUS))
               .when(F.col("_next_start").isNotNull(), F.lit("BROKEN")))
    eps = eps.select(PUMP, "episode", "start_ts", "end_ts", end_ts.alias("_stop"),
                     back_to.alias("back_to"))
    recovering = (after.filter(F.col(STATUS) == RECOVERING_STATUS)
                  .select(PUMP, F.col("_start").alias("start_ts"), TS))
    counted = (join_small(recovering, eps.select(PUMP, "start_ts", "_stop"), [PUMP, "start_ts"], "inner")
               .filter(F.col("_stop").isNull() | (F.col(TS) < F.col("_stop")))
               .groupBy(PUMP, "start_ts").agg(F.count(F.lit(1)).alias("_n")))
    return (eps.join(counted, [PUMP, "start_ts"], "left")
            .select(PUMP, "episode",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("recovering_rows"),
                    "back_to",
                    F.when(F.col("back_to").isNotNull(), hours_between("end_ts", "_stop"))
                    .alias("recovery_hours")))


def pre_failure_readings(clean: DataFrame, episodes: DataFrame, sensors: list[str],
                         window_hours: int = 24) -> DataFrame:
    """Clean rows of the same pump with ``start_ts - window <= ts < start_ts``.

    A range join done as an equi-join on (pump, hour bucket): each episode is
    expanded to the hour buckets its window touches (window_hours + 1 of them),
    so readings are matched without comparing every reading with every episode.
    """
    span = F.sequence(F.date_trunc("hour", F.col("start_ts") - F.expr(f"INTERVAL {window_hours} HOURS")),
                      F.date_trunc("hour", F.col("start_ts")), F.expr("INTERVAL 1 HOUR"))
    windows = episodes.select(PUMP, "episode", "start_ts", F.explode(span).alias("_hour"))
    rows = clean.withColumn("_hour", F.date_trunc("hour", F.col(TS)))
    lower = F.col("start_ts") - F.expr(f"INTERVAL {window_hours} HOURS")
    joined = (join_small(rows, windows, [PUMP, "_hour"], "inner")
              .filter((F.col(TS) >= lower) & (F.col(TS) < F.col("start_ts"))))
    return joined.select(PUMP, "episode", TS, hours_between(TS, "start_ts").alias("hours_before"),
                         STATUS, *sensors)


def reading_gaps(latest: DataFrame, factor: float = 5.0,
                 target_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Gaps longer than ``factor`` x the pump's most frequent gap (smaller on ties)."""
    prev = with_previous(latest.select(PUMP, TS), [TS], PUMP, TS, "prev_", target_rows)
    gaps = (prev.filter(F.col("prev_ts").isNotNull())
            .select(PUMP, F.col("prev_ts").alias("gap_start"), F.col(TS).alias("gap_end"),
                    minutes_between("prev_ts", TS).alias("gap_minutes")))
    freq = gaps.groupBy(PUMP, "gap_minutes").agg(F.count(F.lit(1)).alias("_n"))
    usual = freq.groupBy(PUMP).agg(
        F.max_by("gap_minutes", F.struct(F.col("_n"), -F.col("gap_minutes"))).alias("usual_gap_minutes"))
    return (join_small(gaps, usual, PUMP, "inner")
            .filter(F.col("gap_minutes") > F.lit(factor) * F.col("usual_gap_minutes"))
            .select(PUMP, "gap_start", "gap_end", "gap_minutes", "usual_gap_minutes"))


def pre_failure_drift(clean: DataFrame, episodes: DataFrame, sensors: list[str],
                      window_hours: int = 24) -> DataFrame:
    """How far each sensor's mean before a failure moved from the pump's normal baseline.

    The baseline is the mean and population sd of the pump's exactly-NORMAL
    clean rows; the window is the ``window_hours`` before the episode began.
    ``drift`` is ``(window_mean - baseline_mean) / baseline_sd`` (NULL for a
    constant or empty baseline). Both sides are per-pump aggregates before they
    meet, so only small tables are joined.
    """
    window = pre_failure_readings(clean, episodes, sensors, window_hours)
    win = window.groupBy(PUMP, "episode").agg(F.count(F.lit(1)).alias("window_rows"),
                                               *[F.avg(c).alias(f"w_{c}") for c in sensors])
    base = (clean.filter(F.col(STATUS) == NORMAL_STATUS).groupBy(PUMP)
            .agg(*[F.avg(c).alias(f"m_{c}") for c in sensors],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in sensors]))
    joined = join_small(win, base, PUMP, "left")
    per_sensor = F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(f"w_{c}").alias("window_mean"),
                                    F.col(f"m_{c}").alias("baseline_mean"),
                                    F.col(f"s_{c}").alias("baseline_sd")) for c in sensors])
    long = joined.select(PUMP, "episode", "window_rows", F.inline(per_sensor))
    drift = F.try_divide(F.col("window_mean") - F.col("baseline_mean"),
                         F.when(F.col("baseline_sd") > 0, F.col("baseline_sd")))
    return long.select(PUMP, "episode", "sensor", F.col("window_rows").cast("bigint"), "window_mean",
                       "baseline_mean", "baseline_sd", drift.alias("drift"))


def down_times(timeline: DataFrame, target_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Observed time, down time (microseconds) and number of down stretches per pump.

    A pump is down from a 'BROKEN' row until its next 'NORMAL' row, or else its last
    row. Only rows of these two statuses change that state: the time after each
    'BROKEN' one, up to the next of them, is down time.
    """
    events = materialize(timeline.filter(F.col(STATUS).isin(FAILURE_STATUS, NORMAL_STATUS))
                         .select(PUMP, TS, is_failure(STATUS).alias("_b")), "status-events")
    was_down = F.coalesce(F.col("prev_b"), F.lit(False))
    per_pump = (with_previous(events.withColumn("_at", F.col(TS)), ["_b", "_at"], PUMP, TS, "prev", target_rows)
                .groupBy(PUMP)
                .agg(F.count_if(F.col("_b") & ~was_down).alias("failures"),
                     F.sum(F.when(was_down, micros_between("prev_at", TS))).alias("_down"),
                     F.max_by(F.struct("_b", TS), TS).alias("_last")))
    span = timeline.groupBy(PUMP).agg(F.min(TS).alias("_t0"), F.max(TS).alias("_t1"))
    still_down = F.when(F.col("_last._b"), micros_between(f"_last.{TS}", "_t1"))
    return span.join(per_pump, PUMP, "left").select(
        PUMP, micros_between("_t0", "_t1").alias("observed_us"),
        (F.coalesce("_down", F.lit(0)) + F.coalesce(still_down, F.lit(0))).alias("down_us"),
        F.coalesce("failures", F.lit(0)).alias("failures"))
