"""Exploration tables: the data behind the per-sensor plots and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import PUMP, READING_ID, STATUS, TS, is_failure, nan_to_null


def failure_overlay(clean: DataFrame, sensors: list[str]) -> DataFrame:
    """Long table (one row per reading and non-null sensor) with failures marked."""
    long = clean.unpivot([PUMP, TS, READING_ID, STATUS], sensors, "sensor", "value")
    return (long.filter(F.col("value").isNotNull())
            .select(PUMP, TS, "sensor", READING_ID, "value",
                    is_failure(STATUS).alias("is_failure")))


def sensor_histogram(clean: DataFrame, sensors: list[str], bins: int = 50) -> DataFrame:
    """Equal-width histogram of every sensor, empty bins included.

    One aggregation finds each sensor's range; those 2 x d numbers are the only
    data that reaches the driver. Bin numbers are then computed per value and
    counted with a partial aggregation whose output is at most d x bins rows.
    The last bin includes the maximum; a constant sensor gets one bin 0.
    """
    spark: SparkSession = clean.sparkSession
    aggs = []
    for c in sensors:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    stats = clean.agg(*aggs).collect()[0]
    ranges = {c: (stats[f"lo_{c}"], stats[f"hi_{c}"]) for c in sensors
              if stats[f"lo_{c}"] is not None}
    if not ranges:
        return spark.createDataFrame([], "sensor string, bin int, lo_edge double, hi_edge double, count bigint")
    bin_cols = []
    for c, (lo, hi) in ranges.items():
        if hi == lo:
            b = F.when(F.col(c).isNotNull(), F.lit(0))
        else:
            # least() skips NULLs, so guard it to keep missing values out of the last bin
            b = F.when(F.col(c).isNotNull(), F.least(
                F.floor((F.col(c) - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(bins))),
                F.lit(bins - 1)))
        bin_cols.append(b.cast("int").alias(c))
    counts = (clean.select(*bin_cols)
              .unpivot([], list(ranges), "sensor", "bin")
              .filter(F.col("bin").isNotNull())
              .groupBy("sensor", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid_rows = []
    for c, (lo, hi) in ranges.items():
        n = 1 if hi == lo else bins
        grid_rows += [(c, i, float(lo), float(hi), n) for i in range(n)]
    grid = spark.createDataFrame(grid_rows, "sensor string, bin int, lo double, hi double, n int")
    lo_edge = F.when(F.col("n") == 1, F.col("lo")).otherwise(
        F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    hi_edge = F.when(F.col("n") == 1, F.col("hi")).otherwise(
        F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    return (grid.join(counts, ["sensor", "bin"], "left")
            .select("sensor", "bin", lo_edge.alias("lo_edge"), hi_edge.alias("hi_edge"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def hourly_rollup(clean: DataFrame, sensors: list[str]) -> DataFrame:
    """Hourly means per pump and the count of failure readings in each hour.

    The hour is cut off in wall-clock time, so no session time zone can move it.
    """
    past_hour = F.make_dt_interval(mins=F.minute(TS), secs=F.expr(f"extract(SECOND FROM {TS})"))
    return (clean.groupBy(PUMP, (F.col(TS) - past_hour).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(is_failure(STATUS)).cast("bigint").alias("broken_rows"),
                 *[F.avg(c).alias(c) for c in sensors]))


def sensor_profile_per_pump(latest: DataFrame, sensors: list[str]) -> DataFrame:
    """Presence, mean, population sd and range of every sensor for every pump.

    One grouped aggregation per pump computes all statistics for all sensors
    (partial aggregation keeps a busy pump from landing in one task), and the
    wide result is unpivoted to one row per pump and sensor.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(sensors):
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.stddev_pop(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
    wide = latest.groupBy(PUMP).agg(*aggs)
    structs = F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(f"n{i}").alias("non_null"),
                                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("sd"),
                                 F.col(f"lo{i}").alias("min_value"),
                                 F.col(f"hi{i}").alias("max_value"))
                        for i, c in enumerate(sensors)])
    return (wide.select(PUMP, "rows", F.inline(structs))
            .select(PUMP, "sensor", F.col("rows").cast("bigint").alias("rows"),
                    F.col("non_null").cast("bigint").alias("non_null"), "mean", "sd",
                    "min_value", "max_value"))


#: Percentiles reported by :func:`approx_sensor_quantiles`.
DEFAULT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_sensor_quantiles(latest: DataFrame, sensors: list[str],
                            quantiles=DEFAULT_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of every sensor in one pass (Greenwald-Khanna sketches).

    ``percentile_approx`` with ``accuracy`` a has rank error at most n / a, so the
    default keeps every answer within 0.0001 x n ranks of the exact one. Sketches
    merge across partitions, so no sensor's values meet in one task.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    aggs = []
    for i, c in enumerate(sensors):
        v = nan_to_null(c)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, qs, accuracy).alias(f"p{i}")]
    wide = latest.agg(*aggs)
    qarr = F.array(*[F.lit(float(q)) for q in quantiles])
    per_sensor = F.array(*[F.struct(F.lit(c).alias("sensor"), F.col(f"n{i}").alias("n"),
                                    F.arrays_zip(qarr.alias("q"), F.col(f"p{i}").alias("value"))
                                    .alias("qv"))
                           for i, c in enumerate(sensors)])
    rows = wide.select(F.inline(per_sensor)).filter(F.col("n") > 0)
    return (rows.select("sensor", "n", F.inline("qv"))
            .select("sensor", F.col("q").cast("double").alias("q"),
                    F.col("n").cast("bigint").alias("n"), F.col("value").cast("double").alias("value")))
