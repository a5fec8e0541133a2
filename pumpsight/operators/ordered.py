"""Per-pump scans in time order without sending a whole pump to one task.

A window ``partitionBy(pump_id).orderBy(ts)`` puts every reading of a pump in
one task; one busy pump can hold a large share of all rows. These helpers split
each pump's time line into buckets sized from the pump's own row count, run the
window inside each bucket, and stitch buckets together with a small per-bucket
table (one row per bucket) that carries values across bucket edges.

* :func:`add_time_buckets` assigns ``_bucket`` so each holds about ``target_rows``.
* :func:`fill_gaps` is forward (or backward) fill with unlimited gap length.
* :func:`with_previous` adds the previous row's values (a distributed ``lag``).

The order column must be non-null and unique within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import PUMP, TS, micros_between
from .joins import join_small

BUCKET = "_bucket"
#: Rows per time bucket. A bucket is one window partition inside one task, which sorts and
#: buffers its rows with all sensors (about 1 kB each), so a few must fit into a task's memory.
DEFAULT_BUCKET_ROWS = 200_000
#: Time slots in which the readings of busy pumps are counted: an hour, a minute, a second, a millisecond.
SLOT_MICROS = (3_600_000_000, 60_000_000, 1_000_000, 1_000)


def _time_cuts(df: DataFrame, key: str, order: str, target_rows: int) -> tuple[Column, DataFrame] | None:
    """The time slot of a row, and the bucket of each slot of the keys with more than ``target_rows`` rows; None without such keys."""
    busy = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > target_rows).select(key))
    if busy.isEmpty():
        return None
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    for width in SLOT_MICROS:
        slot = F.floor(micros_between(epoch, F.col(order)) / F.lit(width)).cast("long")
        counts = (join_small(df.select(key, slot.alias("_slot")), busy, key, "inner")
                  .groupBy(key, "_slot").agg(F.count(F.lit(1)).alias("_n")))
        if counts.filter(F.col("_n") > target_rows).isEmpty():
            break
    before = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    rows_before = F.coalesce(F.sum("_n").over(before), F.lit(0))
    return slot, counts.select(key, "_slot", F.floor(rows_before / F.lit(target_rows)).cast("long").alias(BUCKET))


def add_time_buckets(df: DataFrame, key: str = PUMP, order: str = TS,
                     target_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``_bucket``: consecutive time slices per key, each of at most twice ``target_rows`` rows.

    Keys within the target form one bucket. For the others, rows are counted per
    time slot, and a running sum over these counts cuts the slots into buckets, so
    neither a burst nor a stray time far from the rest makes a bucket overflow.
    Slots are hours, or the first shorter unit in which none exceeds the target. A
    frame that already carries ``_bucket`` is returned unchanged, so chained scans
    share one bucketing.
    """
    if BUCKET in df.columns:
        return df
    cuts = _time_cuts(df, key, order, target_rows)
    return df.withColumn(BUCKET, F.lit(0).cast("long")) if cuts is None else _cut(df, key, *cuts)


def _cut(df: DataFrame, key: str, slot: Column, buckets: DataFrame) -> DataFrame:
    return (join_small(df.withColumn("_slot", slot), buckets, [key, "_slot"], "left")
            .select(*df.columns, F.coalesce(F.col(BUCKET), F.lit(0)).alias(BUCKET)))


def _bucket_ends(b: DataFrame, columns: list[str], key: str, order: str, pick) -> DataFrame:
    """Each bucket's last (or first) non-null value of every column.

    Spark sorts whole rows to aggregate text, so text columns are taken on their own.
    """
    text = [c for c, kind in b.select(*columns).dtypes if kind == "string"]
    ends = [b.groupBy(key, BUCKET).agg(*[pick(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in some])
            for some in ([c for c in columns if c not in text], text) if some]
    return ends[0] if len(ends) == 1 else ends[0].join(ends[1], [key, BUCKET])


def fill_gaps(df: DataFrame, columns: list[str], key: str = PUMP, order: str = TS,
              direction: str = "forward", target_rows: int = DEFAULT_BUCKET_ROWS,
              keep_bucket: bool = False) -> DataFrame:
    """Replace each NULL in ``columns`` by the nearest non-null of the same key.

    ``direction='forward'`` takes the last earlier value, ``'backward'`` the next
    later one. Values before the first (after the last) non-null stay NULL.
    Output keeps the input columns in their order.
    """
    if direction not in ("forward", "backward"):
        raise ValueError("direction must be 'forward' or 'backward'")
    fwd = direction == "forward"
    cuts = None if BUCKET in df.columns else _time_cuts(df, key, order, target_rows)
    whole = BUCKET not in df.columns and cuts is None  # each key is one bucket, so nothing is carried
    b = df.withColumn(BUCKET, F.lit(0).cast("long")) if whole else df if cuts is None else _cut(df, key, *cuts)
    o = F.col(order).asc() if fwd else F.col(order).desc()
    w = (Window.partitionBy(key, BUCKET).orderBy(o)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    others = [c for c in b.columns if c not in columns]
    local = b.select(*others, *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns])
    keep = df.columns + ([BUCKET] if keep_bucket and BUCKET not in df.columns else [])
    if whole:
        return local.select(*keep)
    ends = _bucket_ends(b, columns, key, order, F.max_by if fwd else F.min_by)
    ob = F.col(BUCKET).asc() if fwd else F.col(BUCKET).desc()
    wc = Window.partitionBy(key).orderBy(ob).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(key, BUCKET, *[
        F.last(c, ignorenulls=True).over(wc).alias(f"_carry_{i}")
        for i, c in enumerate(columns)])
    out = local.join(carry, [key, BUCKET], "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_carry_{i}")).alias(c) for i, c in enumerate(columns)}
    return out.select(*[filled.get(c, F.col(c)) for c in keep])


def with_previous(df: DataFrame, columns: list[str], key: str = PUMP, order: str = TS,
                  prefix: str = "prev_", target_rows: int = DEFAULT_BUCKET_ROWS,
                  keep_bucket: bool = False) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the key's previous row in ``order``."""
    b = add_time_buckets(df, key, order, target_rows)
    w = Window.partitionBy(key, BUCKET).orderBy(order)
    local = b.select("*", F.row_number().over(w).alias("_rn"),
                     *[F.lag(c).over(w).alias(f"_lag_{i}") for i, c in enumerate(columns)])
    ends = local.groupBy(key, BUCKET).agg(F.max_by(F.struct(*columns), F.col(order)).alias("_end"))
    carry = ends.select(key, BUCKET, F.lag("_end").over(Window.partitionBy(key).orderBy(BUCKET))
                        .alias("_carry"))
    out = local.join(carry, [key, BUCKET], "left")
    prev = [F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(f"_lag_{i}"))
            .alias(f"{prefix}{c}") for i, c in enumerate(columns)]
    keep = df.columns + ([BUCKET] if keep_bucket and BUCKET not in df.columns else [])
    return out.select(*[F.col(c) for c in keep], *prev)
