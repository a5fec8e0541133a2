"""Parsing gateway CSV exports that arrive as one table row per file line.

Each uploaded file (``file_id``) has a header at ``line_no`` 0 naming its
columns: a blank row-index field, ``timestamp``, sensor names and
``machine_status``; older gateways omit some sensors. Every data line is
validated against its own file's header and either parsed into a typed reading
or quarantined with the first reason it fails:

1. ``field_count``   - not as many comma-separated fields as the header;
2. ``bad_timestamp`` - time is not a valid ``YYYY-MM-DD HH:MM:SS``;
3. ``bad_number``    - a sensor field is neither a decimal number nor a missing token;
4. ``bad_status``    - status (without surrounding quotes, upper-cased) is not standard.

A trailing carriage return is removed first and empty lines are skipped.
Parsing is pure column expressions, so it runs vectorised in every task; the
only shuffle is the join of lines to their file's header (one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SENSOR_COLUMNS, STANDARD_STATUSES, STATUS
from ..operators.joins import join_small

#: Field texts that mean "no value" in an export.
MISSING_TOKENS = ["", "NA", "NaN", "null"]
#: A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
#: Reading time as written by gateways.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"

LINE_KEYS = ["file_id", "line_no"]
PARSED_COLUMNS = ["file_id", "line_no", "pump_id", "uploaded_at", "ts", *SENSOR_COLUMNS, STATUS]
REJECT_COLUMNS = ["file_id", "line_no", "pump_id", "file_name", "reason", "line"]


def _field(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def _parse_time(text: Column) -> Column:
    """Zone-free parse of 'YYYY-MM-DD HH:MM:SS'; NULL when malformed or not a real time."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    t = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                 F.substring(text, 18, 2).cast("decimal(8,6)"))
    return F.when(text.rlike(TIMESTAMP_PATTERN), t)


def with_headers(lines: DataFrame) -> DataFrame:
    """Data lines joined to their file's header fields (``_header``), with ``_text``."""
    base = lines.withColumn("_text", F.regexp_replace(F.col("line"), "\r$", ""))
    headers = (base.filter(F.col("line_no") == 0)
               .select("file_id", F.split(F.col("_text"), ",", -1).alias("_header")))
    data = base.filter((F.col("line_no") > 0) & (F.col("_text") != ""))
    return join_small(data, headers, "file_id", "left")


def validate_lines(joined: DataFrame) -> DataFrame:
    """Add parsed values and ``reason`` (NULL for a valid line) to header-joined lines."""
    df = joined.withColumn("_fields", F.split(F.col("_text"), ",", -1))
    header, fields = F.col("_header"), F.col("_fields")
    ts_text = _field(fields, F.array_position(header, "timestamp"))
    status_raw = _field(fields, F.array_position(header, STATUS))
    status = F.upper(F.regexp_replace(status_raw, r'^"(.*)"$', "$1"))
    pairs = F.arrays_zip(header, fields)
    bad_number = F.exists(pairs, lambda p: p["_header"].startswith("sensor_") & ~(
        p["_fields"].rlike(NUMBER_PATTERN) | p["_fields"].isin(*MISSING_TOKENS)))
    sensors = []
    for s in SENSOR_COLUMNS:
        raw = _field(fields, F.array_position(header, s))
        sensors.append(F.when(raw.rlike(NUMBER_PATTERN), raw.cast("double")).alias(s))
    ts = _parse_time(ts_text)
    reason = (F.when(header.isNull() | (F.size(fields) != F.size(header)), "field_count")
              .when(ts.isNull(), "bad_timestamp")
              .when(bad_number, "bad_number")
              .when(~F.coalesce(status.isin(*STANDARD_STATUSES), F.lit(False)), "bad_status"))
    return df.select("file_id", "line_no", "pump_id", "file_name", "uploaded_at", "line",
                     ts.alias("ts"), *sensors, status.alias(STATUS), reason.alias("reason"))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed values and rejection ``reason`` (NULL if valid)."""
    return validate_lines(with_headers(lines))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed readings of the lines that pass validation."""
    return parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine: rejected lines with their first failing reason and stored text."""
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def write_export_tables(lines: DataFrame, out_dir: str) -> None:
    """Write the typed export table and the quarantine, from one parse of the lines."""
    parsed = parse_export_lines(lines)
    parsed.write.mode("errorifexists").parquet(f"{out_dir}/parsed")
    p = lines.sparkSession.read.parquet(f"{out_dir}/parsed")
    valid_rows(p).write.mode("errorifexists").parquet(f"{out_dir}/readings")
    rejected_rows(p).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
