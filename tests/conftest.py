"""Shared fixtures: a local Spark session and a DuckDB comparison helper.

``TEST_DATA_DIR`` names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("pump_readings", "pumps", "export_lines", "pump_scores")


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("pumpsight-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pumpsight-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def duck_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duck(base_dir)
    return con.execute(sql).df()


def _normalise(pdf: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    out = pdf[cols].copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same rows (order-free), doubles equal within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    key = key or cols
    a = _normalise(actual, cols).sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    e = _normalise(expected, cols).sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in cols:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            af = av.astype("float64").to_numpy()
            ef = ev.astype("float64").to_numpy()
            same_nan = np.isnan(af) & np.isnan(ef)
            close = np.isclose(af, ef, rtol=rtol, atol=atol) | same_nan
            assert close.all(), f"column {c} differs at rows {np.where(~close)[0][:5]}"
        else:
            an = av.isna().to_numpy()
            en = ev.isna().to_numpy()
            assert (an == en).all(), f"column {c} nulls differ"
            assert (av[~an].astype(str).to_numpy() == ev[~en].astype(str).to_numpy()).all(), \
                f"column {c} differs"


def match_sql(spark_df, base_dir: str, sql: str, key: list[str] | None = None, **tol) -> None:
    actual = spark_df.toPandas()
    expected = duck_frame(base_dir, sql)
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_frames_match(actual, expected, key, **tol)
