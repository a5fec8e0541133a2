"""Per-pump state carried across micro-batches: forward fill and live scoring.

``applyInPandasWithState`` keeps, for every pump, each column's newest non-null value
with its reading time, and the pump's first reading time. Each micro-batch's rows of a
pump are filled in time order. A gap takes the nearest earlier value among the batch
and the state, never a later one, and a late reading never replaces a newer value. A gap
older than the value in the state stays empty unless its own batch can fill it. The
streams of the jobs bound a micro-batch's input bytes, and so a pump's rows in one call.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.columns import OPERATIONAL_HR, PUMP, READING_ID, SENSOR_COLUMNS, STATUS, TS, nan_to_null
from ..session import fresh_work_dir
from .common import read_sink, run_to_end, table_stream, use_rocksdb_state

FILL_COLUMNS = [*SENSOR_COLUMNS, STATUS]
FILLED_SCHEMA = (f"{PUMP} long, {TS} timestamp_ntz, {READING_ID} long, "
                 + ", ".join(f"{c} double" for c in SENSOR_COLUMNS) + f", {STATUS} string")
OUT_SCHEMA = f"{FILLED_SCHEMA}, _first_ts timestamp_ntz"
ALERT_SCHEMA = f"{PUMP} long, {TS} timestamp_ntz, {READING_ID} long, {STATUS} string, probability double, broken_pred int"
STATE_SCHEMA = ("first_ts timestamp_ntz, " + ", ".join(f"{c} double, {c}_ts timestamp_ntz" for c in SENSOR_COLUMNS)
                + f", {STATUS} string, {STATUS}_ts timestamp_ntz")
#: Input of one micro-batch of the per-pump jobs (Parquet bytes; one larger file is still read whole).
MICRO_BATCH_BYTES = 1 << 30


def _fill_function():
    """The per-pump fill step, built as a closure so executors receive it by value."""
    columns = list(FILL_COLUMNS)
    sensors = list(SENSOR_COLUMNS)

    def _fill_group(key, pdfs, state):
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values([TS, READING_ID], kind="mergesort",
                                                                   ignore_index=True)
        saved = list(state.get) if state.exists else [None] * (1 + 2 * len(columns))
        times = pdf[TS]
        first_ts = times.iloc[0] if saved[0] is None else min(pd.Timestamp(saved[0]), times.iloc[0])
        kept = [first_ts.to_pydatetime()]
        for i, c in enumerate(columns):
            value, at = saved[1 + 2 * i], saved[2 + 2 * i]
            present = pdf[c].notna()
            seen_at = times.where(present).ffill()
            pdf[c] = pdf[c].ffill()
            if at is not None:
                at = pd.Timestamp(at)
                pdf.loc[~present & (times >= at) & (seen_at.isna() | (seen_at < at)), c] = value
            if present.any() and (at is None or seen_at.iloc[-1] >= at):
                last = present[present].index[-1]
                value, at = pdf[c].iloc[last], times.iloc[last]
            kept += [value if c == STATUS or value is None else float(value),
                     None if at is None else at.to_pydatetime()]
        state.update(tuple(kept))
        pdf["_first_ts"] = first_ts
        for c in sensors:
            pdf[c] = pd.to_numeric(pdf[c])
        yield pdf[[PUMP, TS, READING_ID, *sensors, STATUS, "_first_ts"]]

    return _fill_group


def filled_stream(stream: DataFrame) -> DataFrame:
    """Readings with a time, once each, every gap filled from the pump's earlier values so far."""
    use_rocksdb_state(stream.sparkSession)
    rows = (stream.filter(F.col(TS).isNotNull()).dropDuplicates([READING_ID])
            .select(PUMP, TS, READING_ID, *[nan_to_null(c).alias(c) for c in SENSOR_COLUMNS], STATUS))
    return rows.groupBy(PUMP).applyInPandasWithState(
        _fill_function(), OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def forward_fill_stream(stream: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    out = filled_stream(stream).drop("_first_ts")
    w = (out.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def score_stream(stream: DataFrame, model, out_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Fill, add operating hours since the pump's first streamed reading, score with a
    saved failure model and append predicted failures."""
    features = model.stages[0].getInputCols()
    filled = filled_stream(stream)
    minutes = F.floor(F.timestamp_diff("MICROSECOND", F.col("_first_ts"), F.col(TS)) / F.lit(60_000_000))
    rows = filled.withColumn(OPERATIONAL_HR, minutes.cast("double") / F.lit(60.0))
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    scored = model.transform(rows.filter(complete))
    prob = F.col("probability")
    alerts = (scored.select(PUMP, TS, READING_ID, STATUS, vector_to_array(prob)[1].alias("probability"),
                            F.col("prediction").cast("int").alias("broken_pred"))
              .filter(F.col("broken_pred") == 1))
    w = (alerts.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def stream_forward_fill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings filled per pump as they stream in, once the whole feed has arrived."""
    work = fresh_work_dir(spark, "stream-fill")
    feed = table_stream(spark, base_dir, "pump_readings", max_bytes=MICRO_BATCH_BYTES)
    run_to_end(forward_fill_stream(feed, f"{work}/filled", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/filled", FILLED_SCHEMA)


def stream_score_readings_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted failures emitted by scoring the feed with the model saved at ``model_path``,
    or with one tuned and saved first."""
    from ..plans.training import failure_model, load_failure_model, save_failure_model
    work = fresh_work_dir(spark, "stream-score")
    if model_path is None:
        model_path = f"{work}/model"
        save_failure_model(failure_model(spark, base_dir), model_path)
    feed = table_stream(spark, base_dir, "pump_readings", max_bytes=MICRO_BATCH_BYTES)
    run_to_end(score_stream(feed, load_failure_model(model_path), f"{work}/alerts", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/alerts", ALERT_SCHEMA)
