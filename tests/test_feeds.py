"""The public session feeds: made-up files are read, cleaned, spread over hours and modelled."""

import datetime
import gzip
import json
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gridlytics.plans import feed_model_jobs as J
from gridlytics.plans import io_jobs
from gridlytics.sources import feeds as FD

START = datetime.datetime(2025, 1, 1)
HOUR = datetime.timedelta(hours=1)


def nanos(moment, extra=0):
    return int((moment - datetime.datetime(1970, 1, 1)).total_seconds()) * 10**9 + extra


def wave(hour):
    """Demand that rises and falls over ten days."""
    return 20 - 20 * math.cos(2 * math.pi * hour / 240)


@pytest.fixture(scope="module")
def order_feed(spark, tmp_path_factory):
    """Hourly orders of two stations over 40 days, and one row for every reason to leave one out."""
    rng = random.Random(4)
    rows = [(s, 7, nanos(START + k * HOUR), nanos(START + (k + 1) * HOUR), rng.uniform(1, 3) + (k % 24) * 2 + wave(k), 1.0, 60.0)
            for s in ("a", "b") for k in range(40 * 24)]
    t, e = nanos(START), nanos(START + HOUR)
    good = ("a", 1, t, e, 5.0, 1.0, 60.0)
    rows += [good, good, ("a", 1, t + 1, e, 5.0, 1.0, 60.0), (None, 1, t, e, 5.0, 1.0, 60.0), ("", 1, t, e, 5.0, 1.0, 60.0),
             ("a", 1, None, e, 5.0, 1.0, 60.0), ("a", 1, e, t, 5.0, 1.0, 60.0), ("a", 1, t, e, 0.0, 1.0, 60.0), ("a", 1, t, e, 6.0, 1.0, None)]
    path = str(tmp_path_factory.mktemp("orders") / "feed")
    spark.createDataFrame(rows, """station_id string, pile_id bigint, charge_start_time bigint, charge_end_time bigint,
                          total_elec_kwh double, total_fee double, rated_gun_power_kw double""").write.parquet(path)
    return path


@pytest.fixture(scope="module")
def session_feed(tmp_path_factory):
    """Two-hourly sessions of a named and an unnamed station over 50 days, and rows to leave out."""
    def line(i, name, start, end, energy, charging):
        text = lambda t: t if t is None or isinstance(t, str) else f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02}"
        return {"ObjectId2": i, "Station_Name": name, "Start_Date___Time": text(start), "End_Date___Time": text(end),
                "Energy__kWh_": energy, "Charging_Time__hh_mm_ss_": charging}

    rows = [line(1000 * s + k, name, START + 2 * k * HOUR, START + (2 * k + 2) * HOUR, 6.0 + k % 12 + wave(2 * k), "1:30:00")
            for s, name in enumerate((" Dock ", None), 1) for k in range(50 * 12)]
    rows += [line(1, "x", START, START + HOUR, 400.0, "0:30:00"), line(2, "x", START, START, 5.0, "0:30:00"), line(3, "x", "soon", START, 5.0, "0:30:00"),
             line(4, "x", START, START + HOUR, 5.0, "1:05:01"), line(5, "x", START, START + HOUR, 5.0, "later"), line(1000, "copy", START, START + HOUR, 5.0, "0:30:00")]
    path = tmp_path_factory.mktemp("sessions") / "feed.json.gz"
    path.write_bytes(gzip.compress("\n".join(map(json.dumps, rows)).encode()))
    return str(path)


def test_orders_are_reconciled(spark, order_feed):
    tagged = FD.clean_nanos_orders(FD.read_nanos_orders(spark, order_feed))
    assert tuple(FD.reconcile(tagged).first()) == (1929, 1, 6, 1922)  # a nanosecond apart is another order
    reasons = {r.reject_reason: r.n for r in tagged.where("reject_reason IS NOT NULL").groupBy("reject_reason").agg(F.count("*").alias("n")).collect()}
    assert reasons == {"equipment": 2, "timestamp": 1, "duration": 1, "energy": 1, "power": 1}
    early = spark.sql("SELECT -1L AS t, 1735689600000001999L AS u").select(FD._nanos_to_ts("t").cast("string"), FD._nanos_to_ts("u").cast("string"))
    assert tuple(early.first()) == ("1969-12-31 23:59:59.999999", "2025-01-01 00:00:00.000001")


def test_sessions_are_counted_by_outcome(spark, session_feed, tmp_path):
    outcomes = {r.outcome: r.rows for r in io_jobs.prepare_jsonl_feed(spark, session_feed, f"{tmp_path}/out").collect()}
    assert outcomes == {"clean": 1200, "energy": 1, "duration": 1, "timestamp": 1, "charging_time": 2}
    hourly = spark.read.parquet(f"{tmp_path}/out/station_hourly").where("station_id = 'Dock'").orderBy("event_hour").limit(2)
    assert [round(r.load_kwh, 6) for r in hourly.collect()] == [4.0, 2.0]  # 6 kWh over the first 90 minutes


def test_targets_cover_complete_windows(spark):
    loads = [(s, START + k * HOUR, float(k)) for s, hours in (("a", range(0, 900, 2)), (None, range(200))) for k in hours]
    frame = J.series_frame(spark.createDataFrame(loads, "station_id string, event_hour timestamp_ntz, load_kwh double"), monthly=True)
    found = {(r.series.station_id, r.event_hour, h, r.split): r[f"target_{h}"] for r in frame.collect() for h in (1, 6, 24) if r[f"target_{h}"] is not None}
    months = defaultdict(list)
    for s, last in (("a", 898), (None, 199)):
        for k in range(last + 1):
            months[s, (START + k * HOUR).month].append((START + k * HOUR, float(k) if s is None or k % 2 == 0 else 0.0))
    months["a", 1].pop()  # January's last load is at 22:00
    expected = {}
    for (s, _), hours in months.items():
        for i in range(168, len(hours)):
            split = "train" if hours[i][0].day <= 23 else "validation" if hours[i][0].day <= 27 else "test"
            expected |= {(s, hours[i][0], h, split): sum(v for _, v in hours[i : i + h]) for h in (1, 6, 24) if i + h <= len(hours)}
    assert found == expected


def test_models_of_both_feeds(spark, order_feed, session_feed, tmp_path):
    found = {(r.feed, r.horizon, r.split): r for r in J.train_feed_models(spark, order_feed, session_feed, f"{tmp_path}/out").collect()}
    assert len(found) == 12 and all(0 <= r.mae <= 1.5 * r.constant_mae for r in found.values()), found
    # Orders: January's days from 24 on; February has just nine days. Sessions: two series of 50 days, 14 of them and an hour for testing.
    assert [found["orders", 1, split].n for split in ("validation", "test")] == [2 * 4 * 24, 2 * 4 * 24]
    assert [found["sessions", 24, split].n for split in ("validation", "test")] == [2 * 14 * 24, 2 * (14 * 24 + 1 - 23)]
    assert found["orders", 24, "test"].mae < 0.6 * found["orders", 24, "test"].constant_mae
    hourly = spark.read.parquet(f"{tmp_path}/out/orders/hourly")
    assert hourly.where("forecast_1 < 0 OR forecast_24 < 0").count() == 0 and hourly.where("forecast_6 IS NOT NULL").count() > 0


def test_first_of_repeated_sessions_over_several_files(spark, tmp_path):
    for k, name in enumerate(["b", "a"]):  # made-up sessions; the later file is the larger one, which is read first
        lines = [f'{{"ObjectId2": {i}, "Energy__kWh_": {k + 1}.0}}' for i in ([1] if name == "a" else [1, 2, 3, 4, 5])]
        (tmp_path / f"{name}.json").write_text("\n".join(lines))
    tagged = FD.clean_jsonl_sessions(FD.read_jsonl_sessions(spark, str(tmp_path)))
    assert [r.energy_kwh for r in tagged.where("session_id = 1 and not duplicate").collect()] == [2.0]
