"""Bronze to silver: prune, fill and label the current readings.

The silver ("clean") table drops export row indexes and sparse sensors, then
fills every gap per pump in time order. The failure subset, operating hours and
the model's feature table all derive from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (LABEL, OPERATIONAL_HR, PUMP, READING_ID, SENSOR_COLUMNS,
                                 STATUS, TS, failure_label, is_failure)
from .ordered import DEFAULT_BUCKET_ROWS, fill_gaps
from .readings import add_operational_hours, drop_columns, drop_columns_matching, kept_columns, null_profile


@dataclass(frozen=True)
class CleanTable:
    """The clean readings and the sensors that survived the sparsity rule."""

    df: DataFrame
    kept_sensors: list[str]

    @property
    def features(self) -> list[str]:
        """Model features: kept sensors in order, then operating hours."""
        return [*self.kept_sensors, OPERATIONAL_HR]


def clean_readings(latest: DataFrame, max_null_share: float = 0.5,
                   target_rows: int = DEFAULT_BUCKET_ROWS) -> CleanTable:
    """Drop index and arrival columns and sparse sensors, then forward-fill per pump.

    Sparsity is judged over all pumps together. Each NULL kept-sensor value and
    each NULL status takes the pump's last earlier non-null value; status text
    is kept as delivered. Rows are left unordered; see :func:`order_by_time`.
    """
    df = drop_columns(drop_columns_matching(latest), ["ingested_at"])
    sensors = [c for c in SENSOR_COLUMNS if c in df.columns]
    kept = kept_columns(null_profile(df, sensors, max_null_share), sensors)
    base = df.select(PUMP, TS, READING_ID, *kept, STATUS)
    filled = fill_gaps(base, [*kept, STATUS], PUMP, TS, "forward", target_rows)
    return CleanTable(filled, kept)


def order_by_time(df: DataFrame, tiebreak: str = PUMP) -> DataFrame:
    """Global ascending order by reading time (missing times last), then ``tiebreak``.

    A range-partitioned sort: every task sorts one slice of the time line.
    """
    return df.orderBy(F.col(TS).asc_nulls_last(), F.col(tiebreak).asc())


def with_operational_hours(clean: DataFrame) -> DataFrame:
    """Clean rows plus ``operational_hr``, the clock started at each pump's first row."""
    return add_operational_hours(clean, PUMP, TS, OPERATIONAL_HR)


def failure_snapshot(clean: CleanTable) -> DataFrame:
    """Rows whose status is exactly 'BROKEN', with operating hours at that time.

    Hours are computed over all clean rows before the filter, so the clock
    never restarts after a failure.
    """
    hr = with_operational_hours(clean.df)
    return (hr.filter(is_failure(STATUS))
            .select(PUMP, TS, READING_ID, OPERATIONAL_HR, *clean.kept_sensors, STATUS))


def feature_table(clean: CleanTable) -> DataFrame:
    """Model input: kept sensors and operating hours, the binary label and ``complete``."""
    hr = with_operational_hours(clean.df)
    complete = F.lit(True)
    for c in clean.features:
        complete = complete & F.col(c).isNotNull()
    return hr.select(PUMP, TS, READING_ID, *clean.kept_sensors, OPERATIONAL_HR,
                     failure_label(STATUS).alias(LABEL), complete.alias("complete"))
