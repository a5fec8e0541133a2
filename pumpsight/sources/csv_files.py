"""Reading headed CSV exports of sensor readings as typed DataFrames.

Exporters write missing values as several tokens (empty, ``NA``, ``NaN``,
``null``) and a blank first header field for the row index. Spark's CSV reader
takes a single ``nullValue``, so every column is read as text, the token list
is turned into NULL, and the columns are then cast. Times are read as written,
without a zone. Quoted text may hold commas, quotes (doubled) and line breaks.

Large files are read by many tasks, also where quoted text holds line breaks. A
line lies inside of quotes if the lines before it hold an odd number of them, and
the counts of a file's splits tell that for each split's first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .exports import MISSING_TOKENS


#: Types that a column can turn out to have, the narrowest first; text fits all.
INFERRED_TYPES = ("boolean", "bigint", "double", "date", "timestamp_ntz")


def _read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, by the names in the header, which stands on one line."""
    plain = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", odd.alias("odd"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"))
    if lines.filter("odd = 1").isEmpty():
        return plain
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in plain.columns)
    parsed = F.from_csv("record", schema, {"escape": '"', "multiLine": "true"})
    return _records(lines).filter("NOT header AND record <> ''").select(parsed.alias("r")).select("r.*")


def _records(lines: DataFrame) -> DataFrame:
    """``record, header``: lines put together where a line break is quoted."""
    by_split = Window.partitionBy("file").orderBy("split")
    earlier = by_split.rowsBetween(Window.unboundedPreceding, -1)
    in_split = Window.partitionBy("file", "split").orderBy("line")
    quotes = lines.groupBy("file", "split").agg(F.sum("odd").alias("n")).select(
        "file", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    before = F.col("before") + F.coalesce(F.sum("odd").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.join(quotes, ["file", "split"]).select(
        "file", "split", "line", "value", "odd", (before % 2 == 0).alias("starts"),
        ((F.col("split") == 0) & (F.row_number().over(in_split) == 1)).alias("header"))
    whole = lines.filter("starts AND odd = 0").select(F.col("value").alias("record"), "header")
    # Of a record on several lines, each line finds the start, which can lie in an earlier split.
    start = F.when(F.col("starts"), F.struct("split", "line"))
    broken = lines.filter("NOT starts OR odd = 1").withColumn("start", F.last(start, ignorenulls=True).over(in_split))
    last = broken.groupBy("file", "split").agg(F.max(start).alias("last")).select(
        "file", "split", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    parts = broken.join(last, ["file", "split"]).groupBy("file", F.coalesce("start", "carried").alias("start")).agg(
        F.sort_array(F.collect_list(F.struct("split", "line", "value"))).alias("parts"), F.bool_or("header").alias("header"))
    return whole.unionByName(parts.select(F.array_join("parts.value", "\n").alias("record"), "header"))


def _present(name: str) -> Column:
    """The text of a field, or null where it is a missing-value token."""
    text = F.col(f"`{name}`")
    return F.when(~F.trim(text).isin(*MISSING_TOKENS), text)


def _as_type(text: Column, kind: str) -> Column:
    """The value, or null if the text is of another type; a date with a time is no date."""
    text = F.trim(text)
    return (F.when(F.length(text) <= 10, text) if kind == "date" else text).try_cast(kind)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV file(s) at ``path`` with the type of each column found from all of its values.

    Missing-value tokens fit every type. A column takes the first of ``INFERRED_TYPES`` that
    fits its other values, or else stays text, as does a column without any.
    """
    raw = _read_text_columns(spark, path)
    fits = [F.count(_present(c)) == F.count(_as_type(_present(c), t)) for c in raw.columns for t in INFERRED_TYPES]
    found = raw.agg(F.array(*[F.count(_present(c)) > 0 for c in raw.columns]), F.array(*fits)).first()
    cols = []
    for i, c in enumerate(raw.columns):
        mine = found[1][i * len(INFERRED_TYPES):(i + 1) * len(INFERRED_TYPES)]
        kind = next((t for t, fit in zip(INFERRED_TYPES, mine, strict=True) if fit and found[0][i]), None)
        cols.append((_as_type(_present(c), kind) if kind else _present(c)).alias(c))
    return raw.select(*cols)


def read_sensor_csv(spark: SparkSession, path: str, id_column: str | None = "_c0",
                    time_column: str = "timestamp", status_column: str = "machine_status") -> DataFrame:
    """Typed readings from headed CSV file(s) at ``path``.

    ``id_column`` (the exporter's row index, default the blank header) becomes a
    ``row_id`` long; pass None to drop nothing and generate no id. The time becomes
    a zoneless timestamp, the status stays text, everything else becomes a double.
    """
    raw = _read_text_columns(spark, path)
    cols = []
    for c in raw.columns:
        text = F.when(~F.trim(F.col(f"`{c}`")).isin(*MISSING_TOKENS), F.trim(F.col(f"`{c}`")))
        if c == id_column:
            cols.append(text.try_cast("long").alias("row_id"))
        elif c == time_column:
            cols.append(text.try_cast("timestamp_ntz").alias(c))
        elif c == status_column:
            cols.append(text.alias(c))
        else:
            cols.append(text.try_cast("double").alias(c))
    return raw.select(*cols)


def read_table_csv(spark: SparkSession, path: str, schema: StructType,
                   headers: dict[str, str] | None = None) -> DataFrame:
    """CSV file(s) at ``path`` as a table with the names and types of ``schema``.

    ``headers`` gives the header text of columns that the file names differently; a
    blank text stands for the column whose header is blank. A field that is exactly a
    missing-value token reads as NULL; other text comes back as written, outer spaces
    included. Malformed values read as NULL.
    """
    raw = _read_text_columns(spark, path)
    blank = next((c for i, c in enumerate(raw.columns) if c == f"_c{i}"), None)
    cols = []
    for f in schema.fields:
        name = (headers or {}).get(f.name, f.name) or blank
        text = F.when(~F.col(f"`{name}`").isin(*MISSING_TOKENS), F.col(f"`{name}`"))
        cols.append(text.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
