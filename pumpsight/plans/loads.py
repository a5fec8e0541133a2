"""Loading deliveries week by week into stored tables, without rereading the history.

Each load updates two tables, divided by reading date: ``current``, with the current reading of
each pump and time, and ``filled``, the same without gaps. A third table, ``day_ends``, stores each
pump's last filled values of every day. A late or corrected reading can change the filled rows
behind it, so a pump is filled anew from the first day that a load touches, starting with the
values at the end of its last day before. Earlier days are not read, and other pumps' rows are copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import PUMP, READING_ID, SENSOR_COLUMNS, STATUS, TS
from ..operators.joins import join_small
from ..operators.merge import PART, current_parts, part_name, read_current, replace_parts, upsert
from ..operators.ordered import fill_gaps
from ..operators.readings import latest_readings, null_ts_readings
from ..session import fresh_work_dir, materialize
from ..sources.tables import read_readings

KEYS, VALUES = [PUMP, TS], [*SENSOR_COLUMNS, STATUS]
LOG_SCHEMA = "week_start date, readings long, null_ts long, added long, replaced long, refilled long"


def _day() -> Column:
    """The reading date, which names the part of a row."""
    return F.to_date(TS).cast("string")


def load_readings(batch: DataFrame, tables: str) -> dict[str, int]:
    """Bring the tables in folder ``tables`` up to date with ``batch``; returns how many rows changed.

    ``added`` rows are new, ``replaced`` ones hold another reading now, and ``refilled`` ones keep
    their reading but got other values in their gaps. Loading a batch again changes nothing.
    """
    spark = batch.sparkSession
    upsert(null_ts_readings(batch), f"{tables}/null_ts", [READING_ID], ["ingested_at"])
    changes = _changes(batch, tables)
    days = changes.groupBy(_day().alias("day")).agg(F.count_if(~F.col("stored")).alias("added"), F.count_if("stored").alias("replaced")).collect()
    if not days:
        return {"added": 0, "replaced": 0, "refilled": 0}
    _store_changes(changes, tables, [r.day for r in days])
    refilled = _refill(changes, tables, min(r.day for r in days))
    return {"added": sum(r.added for r in days), "replaced": sum(r.replaced for r in days), "refilled": refilled}


def _changes(batch: DataFrame, tables: str) -> DataFrame:
    """Current readings of ``batch`` that are newer than what ``current`` has for their pump and time, if anything (``stored``)."""
    delivered = latest_readings(batch)
    first, last = batch.agg(F.min(_day()), F.max(_day())).first()
    known = read_current(batch.sparkSession, f"{tables}/current", first, last)
    if known is None:
        return materialize(delivered.withColumn("stored", F.lit(False)), "changes")
    known = known.select(*KEYS, F.struct("ingested_at", READING_ID).alias("_known"))
    newer = F.col("_known").isNull() | (F.struct("ingested_at", READING_ID) > F.col("_known"))
    return materialize(delivered.join(known, KEYS, "left").filter(newer).withColumn("stored", F.col("_known").isNotNull()).drop("_known"), "changes")


def _parts(spark: SparkSession, table: str, days: list[str]) -> DataFrame | None:
    """The rows that ``table`` has for ``days``."""
    folders = current_parts(spark, table)[1]
    wanted = [folders[d] for d in days if d in folders]
    return spark.read.parquet(*wanted) if wanted else None


def _store_changes(changes: DataFrame, tables: str, days: list[str]) -> None:
    """Put the changes into ``current``. Stored rows only have to make room for them, which needs no shuffle."""
    rows, old = changes.drop("stored"), _parts(changes.sparkSession, f"{tables}/current", days)
    if old is not None:
        rows = rows.unionByName(join_small(old, changes.filter("stored").select(*KEYS), KEYS, "left_anti"))
    replace_parts(rows.withColumn(PART, part_name(_day())), f"{tables}/current", days)


def _refill(changes: DataFrame, tables: str, first: str) -> int:
    """Fill the changed pumps' rows anew, each pump from its first changed day on; returns how many older rows got other values."""
    spark, columns = changes.sparkSession, [PUMP, TS, READING_ID, *VALUES]
    since = changes.groupBy(PUMP).agg(F.min(_day()).alias("since"))
    rows = join_small(read_current(spark, f"{tables}/current", first), since, PUMP, "inner").filter(_day() >= F.col("since")).select(*columns)
    days = [r.day for r in rows.select(_day().alias("day")).distinct().collect()]
    if not days:
        return 0
    ends = read_current(spark, f"{tables}/day_ends")
    if ends is not None:
        before = join_small(ends, since, PUMP, "inner").filter(F.col("day") < F.col("since").cast("date")).groupBy(PUMP).agg(F.max_by("end", "day").alias("end"))
        rows = rows.unionByName(before.select(PUMP, "end.*").withColumn(READING_ID, F.lit(None).cast("long")))
    load = current_parts(spark, f"{tables}/filled")[0] + 1
    filled = fill_gaps(rows, VALUES).filter(F.col(READING_ID).isNotNull()).withColumn("load", F.lit(load))
    old = _parts(spark, f"{tables}/filled", days)
    if old is not None:
        kept = join_small(old, since, PUMP, "left").filter(F.col("since").isNull() | (_day() < F.col("since"))).drop("since")
        filled = filled.unionByName(kept)
    replace_parts(filled.withColumn(PART, part_name(_day())), f"{tables}/filled", days)
    written = _parts(spark, f"{tables}/filled", days).filter(F.col("load") == load)
    last = written.groupBy(PUMP, F.to_date(TS).alias("day"), "load").agg(F.max_by(F.struct(TS, *VALUES), TS).alias("end"))
    upsert(last, f"{tables}/day_ends", [PUMP, "day"], ["load"], part=F.date_format("day", "yyyy-MM"))
    return 0 if old is None else _count_refilled(written, old)


def _count_refilled(filled: DataFrame, before: DataFrame) -> int:
    """Rows that keep their reading but not their values, told by a 64-bit hash, so that only ids and hashes are shuffled."""
    values = F.xxhash64(*VALUES, *[F.col(c).isNull() for c in VALUES])  # the hash alone skips nulls
    now, then = (df.select(*KEYS, READING_ID, values.alias(name)) for df, name in ((filled, "now"), (before, "then")))
    return now.join(then, [*KEYS, READING_ID]).filter(F.col("now") != F.col("then")).count()


def weekly_load_job(spark: SparkSession, base_dir: str, tables: str | None = None) -> DataFrame:
    """Load all deliveries week by week, by arrival; one row per week with what it changed.

    The tables and the ``log`` are written to the folder ``tables``, by default a new one.
    """
    tables = tables or fresh_work_dir(spark, "weekly-load")
    readings = read_readings(spark, base_dir)
    week = F.date_trunc("week", "ingested_at").cast("date")
    weeks = readings.groupBy(week.alias("week_start")).agg(
        F.count_distinct(READING_ID).alias("readings"), F.count_distinct(F.when(F.col(TS).isNull(), F.col(READING_ID))).alias("null_ts"))
    log = []
    for w in weeks.orderBy("week_start").collect():
        start = F.lit(w.week_start).cast("timestamp_ntz")
        batch = readings.filter((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 7 DAYS")))
        log.append({**w.asDict(), **load_readings(batch, tables)})
    upsert(spark.createDataFrame(log, LOG_SCHEMA), f"{tables}/log", ["week_start"], ["added", "replaced", "refilled"])
    return read_current(spark, f"{tables}/log")
