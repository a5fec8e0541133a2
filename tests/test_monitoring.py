"""Anomaly scores and remaining life against direct calculations."""

import numpy as np
import pytest

from pumpsight.operators.readings import drop_columns
from pumpsight.plans import clean, stand_tests

from .conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_anomalies_are_rare_among_normal_rows(spark, sf):
    table = clean.clean_table(spark, sf_dir(sf))
    rows = table.df.toPandas().set_index("reading_id").sort_index()
    out = clean.anomaly_scores_job(spark, sf_dir(sf)).toPandas().set_index("reading_id").sort_index()
    normal = (rows.machine_status == "NORMAL").to_numpy()
    values = rows[table.kept_sensors]
    by_pump = values[normal].groupby(rows.pump_id[normal])
    mean, sd = (s.reindex(rows.pump_id).to_numpy() for s in (by_pump.mean(), by_pump.std(ddof=0)))
    constant = (by_pump.max() == by_pump.min()).reindex(rows.pump_id, fill_value=True).to_numpy()
    with np.errstate(all="ignore"):
        x = np.nan_to_num(np.where(constant, 0, (values.to_numpy() - mean) / sd))
    off = x - x[normal].mean(axis=0)
    top = np.linalg.eigh(np.cov(x[normal].T))[1][:, -3:]
    error = np.linalg.norm(off - off @ top @ top.T, axis=1)
    assert np.allclose(out.error, error, rtol=1e-6, atol=1e-6)
    assert 0.009 * normal.sum() - 1 < out.is_anomaly[normal].sum() <= 0.01 * normal.sum()
    assert out.error[out.is_anomaly].min() > out.error[~out.is_anomaly].max()


def test_remaining_life(spark):
    out = stand_tests.remaining_life_job(spark, sf_dir("sf0.01")).toPandas()
    table = clean.clean_table(spark, sf_dir("sf0.01"), table="stand_readings").df.toPandas()
    left = {}
    for _, pump in table.sort_values("ts").groupby("pump_id"):
        broken = pump.machine_status == "BROKEN"
        starts = pump[broken & ~broken.shift(fill_value=False)].ts
        for r in pump[pump.machine_status == "NORMAL"].itertuples():
            if (starts > r.ts).any():
                left[r.reading_id] = (starts[starts > r.ts].min() - r.ts).total_seconds() / 3600
    assert dict(zip(out.reading_id, out.hours_left)) == pytest.approx(left)
    known = out.dropna()
    assert len(known) > 0.9 * len(out) and (known.predicted_hours >= 0).all()
    assert (known.predicted_hours - known.hours_left).abs().mean() < (known.hours_left - known.hours_left.median()).abs().mean()


def test_dropping_unknown_columns_fails(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(KeyError, match="c"):
        drop_columns(df, ["a", "c"])
