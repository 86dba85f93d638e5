"""Hand-computed cases for the core operators (small rows built here, including odd ones)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridlytics.operators import allocation as A
from gridlytics.operators import demand as D
from gridlytics.operators import forecast as M
from gridlytics.operators.business import progress_series
from gridlytics.operators.ledger import rate_meter_readings

T = dt.datetime


def test_allocation_over_midnight_and_exact_boundary(spark):
    rows = [(1, 7, T(2025, 3, 3, 23, 50), T(2025, 3, 4, 0, 20), 30.0, 60.0),
            (2, 7, T(2025, 3, 4, 0, 0), T(2025, 3, 4, 0, 15), 10.0, 20.0)]
    df = spark.createDataFrame(rows, "session_id long, station_id long, created timestamp_ntz, ended timestamp_ntz, "
                                     "kwh_total double, charging_fees double")
    out = A.allocate_session_quarters(df).orderBy("session_id", "bucket_start").collect()
    assert [r.allocated_kwh for r in out] == pytest.approx([10.0, 15.0, 5.0, 10.0])
    assert [r.allocated_fees for r in out] == pytest.approx([20.0, 30.0, 10.0, 20.0])
    assert len({r.bucket_start.date() for r in out}) == 2
    audit = A.conservation_check(A.allocate_session_quarters(df), df).first()
    assert audit.passed and audit.max_relative_error < 1e-12


def test_reversed_and_empty_intervals_allocate_nothing(spark):
    rows = [(1, 7, T(2025, 3, 4, 1, 0), T(2025, 3, 3, 1, 0), 3.0, 1.0),
            (2, 7, T(2025, 3, 4, 1, 0), T(2025, 3, 4, 1, 0), 3.0, 1.0)]
    df = spark.createDataFrame(rows, "session_id long, station_id long, created timestamp_ntz, ended timestamp_ntz, "
                                     "kwh_total double, charging_fees double")
    assert A.allocate_session_quarters(df).count() == 0


def test_regression_metrics_undefined_and_negative(spark):
    a = spark.createDataFrame([(1, 0.0, 0.0), (1, 0.0, 1.0)], "g int, actual double, forecast double")
    r = M.regression_metrics(a, ["g"]).first()
    assert r.mae == 0.5 and r.wmape is None and r.r2 is None and math.isfinite(r.smape)
    b = spark.createDataFrame([(1, 1.0, 9.0), (1, 2.0, 9.0), (1, 3.0, 9.0)], "g int, actual double, forecast double")
    r = M.regression_metrics(b, ["g"]).first()
    assert r.mae == 7.0 and r.r2 < 0


def _series(spark, n, start=T(2025, 1, 1), value=lambda i: float(i)):
    rows = [(1, start + dt.timedelta(hours=i), value(i)) for i in range(n)]
    return spark.createDataFrame(rows, "station_id long, event_hour timestamp_ntz, load_kwh double")


def test_baselines_hour_and_day(spark):
    series = _series(spark, 200)
    origins = spark.createDataFrame([(1, 200)], "station_id long, _o long").withColumn(
        "_o", F.lit(int((T(2025, 1, 1) - T(1970, 1, 1)).total_seconds() // 3600) + 200))
    f = M.baseline_forecast(series, origins, ["hour", "day"]).orderBy("kind", "step").collect()
    day = [r.forecast_kwh for r in f if r.kind == "day"]
    hour = [r.forecast_kwh for r in f if r.kind == "hour"]
    assert hour == [199.0] * 24 and day == [float(v) for v in range(176, 200)]


def test_backtest_needs_a_complete_day(spark):
    series = _series(spark, 200)
    rows = M.rolling_backtest(series, T(2025, 1, 9), T(2025, 1, 10))
    assert rows.count() == 0


def test_ranking_metrics(spark):
    ranks = spark.createDataFrame([(1, 1), (2, 4)], "user_id long, r int")
    m = D.ranking_metrics(ranks).first()
    assert m.hit_at_1 == 0.5 and m.hit_at_3 == 0.5 and m.mrr == pytest.approx(0.625)


def test_energy_fallback_chain(spark):
    rows = [(1, 10, "train", 0, 10.0), (2, 20, "train", 5, 20.0), (3, 30, "train", 9, 60.0),
            (4, 10, "test", 1, 0.0), (5, 99, "test", 5, 0.0), (6, 98, "test", 7, 0.0)]
    df = spark.createDataFrame(rows, "session_id long, user_id long, split string, slot int, kwh double")
    out = {r.session_id: (r.estimate_kwh, r.source) for r in D.energy_estimate(df).collect()}
    assert out[4][1] == "user_mean" and out[5][1] == "slot_mean" and out[6][1] == "global_mean"
    assert out[6][0] == pytest.approx(30.0)


def test_progress_runs_restart_when_minutes_go_back(spark):
    rows = [(9, 1, 1, T(2025, 3, 3, 1), 0.1, 7.0, 0), (9, 2, 3, T(2025, 3, 3, 1, 2), 0.2, 7.0, 0),
            (9, 3, 1, T(2025, 3, 3, 1, 4), 0.3, 7.0, 0), (9, 3, 1, T(2025, 3, 3, 1, 4), 0.3, 7.0, 0)]
    df = spark.createDataFrame(rows, "order_id long, seq int, sim_minute int, reading_time timestamp_ntz, "
                                     "energy_kwh double, power_kw double, pile_fault int")
    out = progress_series(df).orderBy("run", "sim_minute").collect()
    assert [(r.run, r.sim_minute) for r in out] == [(1, 1), (1, 3), (2, 1)]
    assert out[-1].energy_kwh == pytest.approx(0.3)


def test_billing_stops_on_balance(spark):
    readings = spark.createDataFrame([(1, 1, 1, T(2025, 3, 3), 0.5, 7.0, 0), (1, 2, 2, T(2025, 3, 3), 0.5, 7.0, 0)],
                                     "order_id long, seq int, sim_minute int, reading_time timestamp_ntz, "
                                     "energy_kwh double, power_kw double, pile_fault int")
    orders = spark.createDataFrame([(1, 5, 0, None, 1.0)],
                                   "id long, user_id long, target_type int, target_value double, price_snapshot double")
    users = spark.createDataFrame([(5, 0.25)], "id long, balance double")
    r = rate_meter_readings(readings, orders, users).first()
    assert r.finish_type == "balance" and r.amount == 0.25 and r.energy_kwh == 0.25


def test_grouped_position_splits_a_hot_key(spark):
    from pyspark.sql import Window

    from gridlytics.operators.stats import grouped_position

    # One key holds most rows so that it spans several range partitions.
    rows = [(1, i, float(i % 97)) for i in range(3000)] + [(k, i, float(i)) for k in range(2, 40) for i in range(20)]
    df = spark.createDataFrame(rows, "k long, id long, v double").repartition(16)
    got = grouped_position(df, "k", [F.desc("v"), "id"])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy(F.desc("v"), "id")))
    diff = got.select("k", "id", "position").exceptAll(want.select("k", "id", F.col("position").cast("int")))
    assert diff.count() == 0
    assert got.count() == len(rows)


def test_grouped_running_max_matches_window(spark):
    from pyspark.sql import Window

    from gridlytics.operators.stats import grouped_running_max

    # One key holds most rows so that it spans several range partitions.
    rows = [(1, i, float((i * 37) % 101)) for i in range(2500)] + [(k, i, float(i)) for k in range(2, 30) for i in range(15)]
    df = spark.createDataFrame(rows, "k long, id long, v double").repartition(12)
    got = grouped_running_max(df, "k", ["id"], "v", "prev_max")
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev_max", F.max("v").over(w))
    assert got.select("k", "id", "prev_max").exceptAll(want.select("k", "id", "prev_max")).count() == 0


def test_readings_after_a_stop_change_nothing(spark):
    schema = ("order_id long, seq int, sim_minute int, reading_time timestamp_ntz, energy_kwh double, "
              "power_kw double, pile_fault int")
    base = [(1, 1, 1, T(2025, 3, 3), 1.0, 7.0, 0), (1, 2, 2, T(2025, 3, 3), 1.5, 7.0, 0)]
    late = base + [(1, 3, 3, T(2025, 3, 3), 4.0, 7.0, 0), (1, 4, 4, T(2025, 3, 3), 0.0, 0.0, 1)]
    orders = spark.createDataFrame([(1, 5, 1, 2.0, 1.0)],
                                   "id long, user_id long, target_type int, target_value double, price_snapshot double")
    users = spark.createDataFrame([(5, 100.0)], "id long, balance double")
    first = rate_meter_readings(spark.createDataFrame(base, schema), orders, users).first()
    again = rate_meter_readings(spark.createDataFrame(late, schema), orders, users).first()
    assert first.finish_type == "target" and first.energy_kwh == 2.0 and first.amount == 2.0
    assert (again.energy_kwh, again.amount, again.finish_type, again.last_seq) == (2.0, 2.0, "target", 2)
