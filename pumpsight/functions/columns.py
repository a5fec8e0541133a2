"""Column names and small column expressions for the pump tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The twenty sensor channels a pump reading carries, in schema order.
SENSOR_COLUMNS = [f"sensor_{i:02d}" for i in range(20)]

PUMP = "pump_id"
TS = "ts"
READING_ID = "reading_id"
STATUS = "machine_status"
LABEL = "machine_status_BROKEN"
OPERATIONAL_HR = "operational_hr"

#: Status texts a gateway should send; anything else (case, padding, null) is nonstandard.
STANDARD_STATUSES = ["NORMAL", "RECOVERING", "BROKEN"]
FAILURE_STATUS = "BROKEN"
RECOVERING_STATUS = "RECOVERING"
NORMAL_STATUS = "NORMAL"


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that counts, fills and statistics skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def is_failure(status: str | Column = STATUS) -> Column:
    """True only for the exact text 'BROKEN'; NULL and other spellings are False."""
    col = F.col(status) if isinstance(status, str) else status
    return col.eqNullSafe(F.lit(FAILURE_STATUS))


def failure_label(status: str | Column = STATUS) -> Column:
    """Binary failure label (1 for 'BROKEN', else 0) as an int."""
    return is_failure(status).cast("int")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Exact difference ``end - start`` in microseconds for zoneless timestamps."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Exact (fractional) hours from ``start`` to ``end``."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Exact (fractional) minutes from ``start`` to ``end``."""
    return micros_between(start, end).cast("double") / F.lit(60_000_000.0)
