"""Resolving raw deliveries into current readings, and column profiling.

Gateways redeliver records (same ``reading_id``, identical values) and send
corrections (a new ``reading_id`` for the same pump and time, arriving later).
The current state of the fleet is one row per ``(pump_id, ts)``: the row that
arrived last, the larger ``reading_id`` on a tie.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (PUMP, READING_ID, SENSOR_COLUMNS, STATUS, TS,
                                 micros_between, nan_to_null)
from .joins import join_small

def latest_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per (pump_id, ts); rows with a NULL ts are left out.

    ``columns`` names the sensors and status a job needs (default: all of them);
    the others are neither read nor shuffled. Ids and times always stay.

    A single aggregation keeps the maximum of ``(ingested_at, reading_id, ...)``
    per key; Spark combines partial maxima before the shuffle, so repeated
    deliveries cost little, and the key is fine-grained enough that a busy
    pump spreads over all reducers. NaN sensor values become NULL.
    """
    columns = [*SENSOR_COLUMNS, STATUS] if columns is None else columns
    payload = F.struct("ingested_at", READING_ID, *columns)
    kept = (readings.filter(F.col(TS).isNotNull())
            .groupBy(PUMP, TS).agg(F.max(payload).alias("_r")))
    return kept.select(
        F.col(f"_r.{READING_ID}").alias(READING_ID), F.col(PUMP), F.col(TS),
        F.col("_r.ingested_at").alias("ingested_at"),
        *[(F.col(f"_r.{c}") if c == STATUS else nan_to_null(f"_r.{c}")).alias(c) for c in columns])


def null_ts_readings(readings: DataFrame) -> DataFrame:
    """Deliveries whose reading time is missing, one row per reading_id."""
    return readings.filter(F.col(TS).isNull()).dropDuplicates([READING_ID])


def drop_columns_matching(df: DataFrame, pattern: str = r"unnamed|^_c\d+$") -> DataFrame:
    """Drop columns whose name matches ``pattern``, ignoring case (exported row indexes)."""
    rx = re.compile(pattern, re.IGNORECASE)
    return df.drop(*[c for c in df.columns if rx.search(c)])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop named columns, failing on a name the frame lacks (Spark would ignore it)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*names)


def null_profile(df: DataFrame, columns: list[str] | None = None,
                 max_null_share: float = 0.5) -> DataFrame:
    """Present and missing values per column, and whether the column is kept.

    One aggregation pass counts rows and non-null (non-NaN) values for every
    column at once; the single result row is unpivoted to one row per column.
    ``kept`` is ``null_share <= max_null_share``, so exactly half empty is kept.
    """
    columns = columns or [c for c in SENSOR_COLUMNS if c in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(nan_to_null(c)).alias(c) for c in columns])
    long = counts.unpivot("_rows", columns, "column_name", "non_null")
    share = F.try_divide((F.col("rows") - F.col("non_null")).cast("double"), F.col("rows"))
    return (long.select("column_name", F.col("_rows").cast("bigint").alias("rows"),
                        F.col("non_null").cast("bigint").alias("non_null"))
            .withColumn("null_share", share)
            .withColumn("kept", F.coalesce(F.col("null_share") <= F.lit(max_null_share),
                                           F.lit(False)) & (F.col("non_null") > 0)))


def kept_columns(profile: DataFrame, order: list[str]) -> list[str]:
    """Names of kept columns from :func:`null_profile`, in ``order``."""
    kept = {r["column_name"] for r in profile.filter("kept").select("column_name").collect()}
    return [c for c in order if c in kept]


def add_operational_hours(df: DataFrame, key: str = PUMP, order: str = TS,
                          name: str = "operational_hr") -> DataFrame:
    """Hours since the key's earliest ``order`` value, cut to whole minutes.

    The difference is truncated, not each time: 00:00:50 -> 00:01:10 is 0.
    The earliest time per pump is a small aggregate joined back by pump.
    """
    origin = df.groupBy(key).agg(F.min(order).alias("_t0"))
    joined = join_small(df, origin, key, "left")
    minutes = F.floor(micros_between("_t0", order) / F.lit(60_000_000))
    return joined.withColumn(name, minutes.cast("double") / F.lit(60.0)).drop("_t0")
