"""Keeping a current-state table up to date, one part at a time.

Merging is "newest arrival wins" over the union of what the table holds and
what arrives; taking a maximum is idempotent and order-free, so replaying the
same inputs, in any order or batch split, leaves the same table.

Without a transactional table format, a merge writes the parts that it touches
(such as reading dates) to a new folder and then appends a commit that names
them; readers take each part from its latest commit. A run stopped before its
commit leaves an unused folder and the old parts current, so rerunning it
produces the same table. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"
#: The only part of a table that isn't divided.
WHOLE = "all"


def keep_newest(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (partial aggregation)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(F.struct(*order_cols).alias("_o"),
                                               *[F.col(c) for c in payload])).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])


def current_parts(spark: SparkSession, target_dir: str) -> tuple[int, dict[str, str]]:
    """Number of the latest commit, and each part's current folder; (0, {}) for a new table."""
    try:
        commits = spark.read.schema("seq long, part string, folder string").json(f"{target_dir}/_commits")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return 0, {}
        raise
    rows = commits.groupBy("part").agg(F.max("seq").alias("seq"), F.max_by("folder", "seq").alias("folder")).collect()
    return max((r.seq for r in rows), default=0), {r.part: r.folder for r in rows}


def read_current(spark: SparkSession, target_dir: str, first: str | None = None, last: str | None = None) -> DataFrame | None:
    """The table as of its latest commits, or its parts from ``first`` to ``last``; None where there are none."""
    _, folders = current_parts(spark, target_dir)
    wanted = [folder for part, folder in sorted(folders.items()) if (first or part) <= part <= (last or part)]
    return spark.read.parquet(*wanted) if wanted else None


def upsert(incoming: DataFrame, target_dir: str, keys: list[str], order: list[str | Column], part: Column | None = None) -> None:
    """Merge ``incoming`` into the table at ``target_dir``.

    ``part`` divides the table by a value that follows from the keys, such as a date; only
    parts that ``incoming`` has rows for are read and rewritten.
    """
    spark = incoming.sparkSession
    seq, folders = current_parts(spark, target_dir)
    if part is None:
        touched = [WHOLE]
    else:
        name = part_name(part)
        touched = [r[0] for r in incoming.select(name).distinct().collect()]
    if not touched:
        return
    old = [folders[p] for p in touched if p in folders]
    merged = keep_newest(spark.read.parquet(*old).unionByName(incoming) if old else incoming, keys, order)
    if part is None:
        new = _new_folder(target_dir, seq)
        merged.repartition(*[F.col(k) for k in keys]).write.mode("errorifexists").parquet(new)
        _commit(spark, target_dir, seq, {WHOLE: new})
    else:
        # Large parts get several files, small ones share a task.
        replace_parts(merged.withColumn(PART, name).hint("rebalance", PART), target_dir, touched)


def part_name(part: Column) -> Column:
    """The part that a row belongs to, by the value that divides the table."""
    return F.coalesce(part.cast("string"), F.lit("none"))


def replace_parts(rows: DataFrame, target_dir: str, touched: list[str]) -> None:
    """Make ``rows``, which name their part in ``_part``, the whole content of the parts ``touched``.

    Rows are written as they are distributed, so nothing is shuffled here. Each part in
    ``touched`` must have rows.
    """
    seq, _ = current_parts(rows.sparkSession, target_dir)
    new = _new_folder(target_dir, seq)
    rows.write.mode("errorifexists").partitionBy(PART).parquet(new)
    _commit(rows.sparkSession, target_dir, seq, {p: f"{new}/{PART}={p}" for p in touched})


def _new_folder(target_dir: str, seq: int) -> str:
    return f"{target_dir}/parts/{seq + 1:010d}-{uuid.uuid4().hex[:12]}"


def _commit(spark: SparkSession, target_dir: str, seq: int, written: dict[str, str]) -> None:
    (spark.createDataFrame([(seq + 1, p, folder) for p, folder in written.items()], "seq long, part string, folder string")
     .coalesce(1).write.mode("append").json(f"{target_dir}/_commits"))
