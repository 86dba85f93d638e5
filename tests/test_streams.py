"""Streams replayed from their checkpoint must equal their batch twins and never double count."""

import datetime as dt

from pyspark.sql import functions as F

from gridlytics.operators.ledger import rate_meter_readings
from gridlytics.sources.tables import Tables
from gridlytics.streaming.live_kpis import live_kpis, run_live_kpis, stream_live_kpis
from gridlytics.streaming.reservation_timers import _timers, stream_reservation_timers, with_timers
from gridlytics.streaming.snapshot_quality import (
                                                   stream_snapshot_quality)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_live_kpis_equal_batch_after_restart(spark, sf0001):
    streamed = stream_live_kpis(spark, sf0001)
    assert _same(streamed, live_kpis(Tables(spark, sf0001).orders))


def _split_table(spark, source, target, table, parts=3):
    """A table of ``source`` as a folder of several files, each with rows of all times."""
    rows = Tables(spark, source).table(table)
    rows.repartition(parts).write.parquet(f"{target}/{table}.parquet")


def test_live_kpis_of_a_table_in_several_files(spark, sf0001, tmp_path):
    _split_table(spark, sf0001, tmp_path, "charge_orders")
    cents = lambda kpis: kpis.withColumn("revenue", F.round("revenue", 2))  # the order of addition may differ
    assert _same(cents(stream_live_kpis(spark, str(tmp_path))), cents(live_kpis(Tables(spark, sf0001).orders)))


def _files(df, folder, parts):
    """Write the rows as several files, each a batch of its own, one after the other."""
    for part in parts:
        df.where(part).coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_kpis_write_only_what_changes(spark, sf0001, tmp_path):
    orders = Tables(spark, sf0001).orders
    folder = _files(orders, f"{tmp_path}/orders", ["end_time < '2025-04-01'", "end_time >= '2025-04-01' AND end_time < '2025-04-03'", "end_time >= '2025-04-03'"])
    found = run_live_kpis(spark, folder, "*.parquet", f"{tmp_path}/work", compact_every=2)
    assert _same(found, live_kpis(orders))
    second = spark.read.parquet(f"{tmp_path}/work/changes").where("batch_id = 1")
    assert {str(r.dt) for r in second.select("dt").distinct().collect()} == {"2025-04-01", "2025-04-02"}
    assert {r.batch_id for r in spark.read.parquet(f"{tmp_path}/work/whole").select("batch_id").distinct().collect()} == {1}


def test_timers_of_open_bookings_only(spark):
    class State:
        exists = False

        def getCurrentWatermarkMs(self):
            return 4_000_000_000_000

        def update(self, value):
            self.get = value

    at = lambda *time: dt.datetime(2025, 3, 3, *time)
    day = dt.date(2025, 3, 3)
    rows = [(1, 5, 1, 0, at(8), None, day, "10:00", "11:00"), (2, 5, 1, 2, at(8), None, day, "14:00", "15:00"),
            (3, 6, 0, 0, at(12), None, None, None, None), (4, 7, 0, 0, at(9), None, None, None, None),
            (5, 8, 0, 1, at(9), at(13), None, None, None)]
    bookings = spark.createDataFrame([(i, u, 1, *rest, 0) for i, u, *rest in rows],
                                     "id long, user_id long, pile_id long, type int, status int, create_time timestamp_ntz, "
                                     "assign_time timestamp_ntz, reserve_date date, reserve_start string, reserve_end string, remind_sent int")
    orders = spark.createDataFrame([(8, 1, at(13, 0, 10))], "user_id long, pile_id long, start_time timestamp_ntz")
    (events,) = _timers((1,), iter([with_timers(bookings, orders).toPandas()]), State())
    clock = lambda s: (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(s))).strftime("%H:%M:%S")
    assert [(r.reservation_id, r.event, clock(r.event_seconds)) for r in events.itertuples()] == [
        (1, "reminder", "09:50:00"), (1, "expired", "11:15:00"), (4, "promoted", "11:15:00"), (5, "fulfilled", "13:00:10")]


def test_timers_of_a_table_in_several_files(spark, sf0001, tmp_path):
    for table in ("reservations", "charge_orders"):
        _split_table(spark, sf0001, tmp_path, table)
    assert _same(stream_reservation_timers(spark, str(tmp_path)), stream_reservation_timers(spark, sf0001))


def test_timer_stream_ends_each_booking_once(spark, sf0001):
    ends = stream_reservation_timers(spark, sf0001).filter("event IN ('expired', 'fulfilled')")
    assert ends.groupBy("reservation_id").count().filter("count > 1").count() == 0
