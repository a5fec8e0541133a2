"""Streaming jobs over split feeds, with stops and restarts."""

import datetime as dt

import pyspark.sql.functions as F

from pumpsight.functions.columns import SENSOR_COLUMNS
from pumpsight.operators.merge import read_current
from pumpsight.plans import current as C
from pumpsight.plans import exports as X
from pumpsight.session import fresh_work_dir
from pumpsight.streaming.common import folder_stream, run_to_end
from pumpsight.streaming.exports import parse_export_stream, read_parsed, stream_export_ingest_job
from pumpsight.streaming.readings import (STREAM_FAILURE_ALERTS_SQL, STREAM_INGEST_READINGS_SQL, failure_alerts,
                                          ingest_readings, merge_readings_stream, stream_failure_alerts_job,
                                          stream_ingest_readings_job)
from pumpsight.streaming.stateful import forward_fill_stream, stream_forward_fill_job

from .conftest import match_sql, sf_dir

D = sf_dir("sf0.001")


def _split_feed(spark, table, parts, order="rand"):
    """Write the table as ``parts`` files in stored order; returns (folder, schema, files)."""
    src = spark.read.parquet(f"{D}/{table}.parquet")
    pdf = src.toPandas()
    folder = fresh_work_dir(spark, f"feed-{table}")
    size = -(-len(pdf) // parts)
    chunks = [pdf.iloc[i:i + size] for i in range(0, len(pdf), size)]
    return folder, src.schema, chunks


def _write_chunk(spark, folder, schema, chunk, i):
    spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{folder}/part{i:03d}")


def _feed_in_two_runs(spark, table, start_query):
    """Deliver half the files, stop, deliver the rest and restart from the checkpoint."""
    folder, schema, chunks = _split_feed(spark, table, 6)
    half = len(chunks) // 2
    for i, c in enumerate(chunks[:half]):
        _write_chunk(spark, folder, schema, c, i)
    run_to_end(start_query(folder_stream(spark, f"{folder}/*", schema, 1)))
    for i, c in enumerate(chunks[half:], start=half):
        _write_chunk(spark, folder, schema, c, i)
    run_to_end(start_query(folder_stream(spark, f"{folder}/*", schema, 1)))


def test_ingest_restart_has_no_loss_or_duplicates(spark):
    work = fresh_work_dir(spark, "t-ingest")
    _feed_in_two_runs(spark, "pump_readings",
                      lambda s: ingest_readings(s, f"{work}/raw", f"{work}/ckpt"))
    cols = spark.read.parquet(f"{D}/pump_readings.parquet").columns
    match_sql(spark.read.parquet(f"{work}/raw").select(*cols), D, "SELECT DISTINCT * FROM pump_readings",
              ["reading_id"])


def test_alerts_once_per_reading(spark):
    work = fresh_work_dir(spark, "t-alerts")
    _feed_in_two_runs(spark, "pump_readings", lambda s: failure_alerts(s, f"{work}/a", f"{work}/ckpt"))
    match_sql(spark.read.parquet(f"{work}/a"), D,
              "SELECT DISTINCT reading_id, pump_id, ts, ingested_at FROM pump_readings WHERE machine_status = 'BROKEN'",
              ["reading_id"])


def test_merge_stream_equals_batch_latest(spark):
    work = fresh_work_dir(spark, "t-merge")
    _feed_in_two_runs(spark, "pump_readings",
                      lambda s: merge_readings_stream(s, f"{work}/cur", f"{work}/nullts", f"{work}/ckpt"))
    match_sql(read_current(spark, f"{work}/cur").select(*C.latest_readings_job(spark, D).columns), D,
              C.LATEST_READINGS_SQL, ["pump_id", "ts"])


def test_export_stream_with_headers_arriving_late(spark):
    work = fresh_work_dir(spark, "t-exports")
    src = spark.read.parquet(f"{D}/export_lines.parquet")
    pdf = src.toPandas()
    data, headers = pdf[pdf.line_no > 0], pdf[pdf.line_no == 0]
    folder = fresh_work_dir(spark, "feed-exports")
    _write_chunk(spark, folder, src.schema, data.iloc[: len(data) // 2], 0)
    run_to_end(parse_export_stream(folder_stream(spark, f"{folder}/*", src.schema, 1), f"{work}/p", f"{work}/ckpt"))
    _write_chunk(spark, folder, src.schema, headers, 1)
    _write_chunk(spark, folder, src.schema, data.iloc[len(data) // 2:], 2)
    run_to_end(parse_export_stream(folder_stream(spark, f"{folder}/*", src.schema, 1), f"{work}/p", f"{work}/ckpt"))
    rows, quarantine = read_parsed(spark, f"{work}/p")
    match_sql(rows, D, X.INGEST_EXPORT_FILES_SQL, ["file_id", "line_no"])
    match_sql(quarantine, D, X.EXPORT_LINE_ERRORS_SQL, ["file_id", "line_no"])


def test_stream_fill_equals_batch_fill_for_time_ordered_feed(spark):
    src = C.latest_readings_job(spark, D).orderBy("ts")
    pdf = src.toPandas()
    folder = fresh_work_dir(spark, "feed-fill")
    schema = src.schema
    size = -(-len(pdf) // 4)
    for i in range(4):
        _write_chunk(spark, folder, schema, pdf.iloc[i * size:(i + 1) * size], i)
    work = fresh_work_dir(spark, "t-fill")
    run_to_end(forward_fill_stream(folder_stream(spark, f"{folder}/*", schema, 1), f"{work}/f", f"{work}/ckpt"))
    got = spark.read.parquet(f"{work}/f")
    match_sql(got, D, C.FORWARD_FILL_SQL, ["pump_id", "ts"])


def test_stream_scoring_emits_only_predicted_failures(spark):
    from pyspark.ml import PipelineModel

    from pumpsight.operators.classifier import Candidate, fit_classifier
    from pumpsight.operators.stages import PrincipalProjection, ZScoreFeatures
    from pumpsight.plans import training as TR
    from pumpsight.streaming.common import table_stream
    from pumpsight.streaming.stateful import score_stream, stream_score_readings_job

    data = TR.prepare_training(spark, sf_dir("sf0.01"))
    gbt = fit_classifier(data.split.filter("split = 'train'"), Candidate(2, 5, 0.1, 100.0))
    model = PipelineModel(stages=[ZScoreFeatures.from_stats(data.scaler),
                                  PrincipalProjection.from_fit(data.pca), gbt])
    work = fresh_work_dir(spark, "t-score")
    run_to_end(score_stream(table_stream(spark, D, "pump_readings"), model, f"{work}/alerts", f"{work}/ckpt"))
    alerts = spark.read.parquet(f"{work}/alerts")
    assert alerts.filter("broken_pred <> 1 OR probability <= 0.5").count() == 0
    assert set(alerts.columns) >= {"pump_id", "ts", "reading_id", "probability"}

    TR.save_failure_model(model, f"{work}/model")
    parts = stream_score_readings_job(spark, _in_part_files(spark, "pump_readings"), f"{work}/model")
    assert parts.columns == alerts.columns
    assert sorted(r["reading_id"] for r in parts.collect()) == sorted(r["reading_id"] for r in alerts.collect())


def _readings(spark, rows):
    """Readings of pump 1 from (reading_id, hour, sensor_00 value)."""
    t0 = dt.datetime(2025, 3, 1)
    df = spark.createDataFrame([(i, 1, None if h is None else t0 + dt.timedelta(hours=h), v) for i, h, v in rows],
                               "reading_id long, pump_id long, ts timestamp_ntz, sensor_00 double")
    return df.select("*", F.col("ts").alias("ingested_at"),
                     *[F.lit(None).cast("double").alias(c) for c in SENSOR_COLUMNS[1:]],
                     F.lit("NORMAL").alias("machine_status"))


def test_stream_fill_never_takes_a_later_value(spark):
    folder, work = fresh_work_dir(spark, "feed-late"), fresh_work_dir(spark, "t-late")
    batches = [[(1, 10, 100.0)],
               [(2, 3, 5.0), (3, 4, None), (4, 2, None)],   # late: an old value, a gap after it, a gap before it
               [(5, 11, None), (1, 10, 100.0), (6, 9, None)]]  # a new gap, a redelivery, a late gap
    for i, rows in enumerate(batches):
        df = _readings(spark, rows)
        df.coalesce(1).write.parquet(f"{folder}/part{i}")
        run_to_end(forward_fill_stream(folder_stream(spark, f"{folder}/*", df.schema, 1), f"{work}/f", f"{work}/ckpt"))
    got = {r["reading_id"]: r["sensor_00"] for r in spark.read.parquet(f"{work}/f").collect()}
    assert got == {1: 100.0, 2: 5.0, 3: 5.0, 4: None, 5: 100.0, 6: None}
    assert spark.read.parquet(f"{work}/f").count() == 6


def test_replayed_batch_leaves_the_null_time_table_unchanged(spark):
    folder, work = fresh_work_dir(spark, "feed-null"), fresh_work_dir(spark, "t-null")
    df = _readings(spark, [(1, None, 1.0), (2, 5, 2.0)])
    df.coalesce(1).write.parquet(f"{folder}/part0")
    for attempt in range(2):  # a new checkpoint replays batch 0
        run_to_end(merge_readings_stream(folder_stream(spark, f"{folder}/*", df.schema), f"{work}/cur",
                                         f"{work}/nullts", f"{work}/ckpt{attempt}"))
    assert [r["reading_id"] for r in spark.read.parquet(f"{work}/nullts").collect()] == [1]
    assert read_current(spark, f"{work}/cur").count() == 1


def _in_part_files(spark, table, rows=None):
    """A tables folder where ``table`` is a folder of part files, as Spark writes it."""
    folder = fresh_work_dir(spark, "part-files")
    rows = spark.read.parquet(f"{D}/{table}.parquet") if rows is None else rows
    rows.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_export_stream_reads_a_table_of_part_files(spark):
    got = stream_export_ingest_job(spark, _in_part_files(spark, "export_lines"))
    match_sql(got, D, X.INGEST_EXPORT_FILES_SQL, ["file_id", "line_no"])


def test_ingest_stream_reads_a_table_of_part_files(spark):
    got = stream_ingest_readings_job(spark, _in_part_files(spark, "pump_readings"))
    match_sql(got, D, STREAM_INGEST_READINGS_SQL, ["reading_id"])


def test_alerts_from_a_table_of_part_files(spark):
    got = stream_failure_alerts_job(spark, _in_part_files(spark, "pump_readings"))
    match_sql(got, D, STREAM_FAILURE_ALERTS_SQL, ["reading_id"])


def test_no_failures_give_no_alerts(spark):
    healthy = spark.read.parquet(f"{D}/pump_readings.parquet").filter("machine_status = 'NORMAL'")
    got = stream_failure_alerts_job(spark, _in_part_files(spark, "pump_readings", healthy))
    assert got.columns == ["reading_id", "pump_id", "ts", "ingested_at"] and got.isEmpty()


def test_stream_fill_reads_a_table_of_part_files(spark):
    current = C.latest_readings_job(spark, D)
    match_sql(stream_forward_fill_job(spark, _in_part_files(spark, "pump_readings", current)), D, C.FORWARD_FILL_SQL, ["pump_id", "ts"])
