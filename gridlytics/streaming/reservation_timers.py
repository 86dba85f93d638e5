"""Reservation timers as a stream: reminders before an appointment, expiry after it (or after a
queue assignment), fulfilment by the user's order on the pile, and promotion of the next waiting
queue entry when a booking on the pile expires.

Reservations arrive by creation time. State is kept per pile with an event-time timeout set to the
earliest pending timer, so timers fire only as the watermark passes them, and each fires once.
Reservations that are cancelled, expired or fulfilled already have no timers. Event time is the wall
clock read as UTC, so the session's time zone shifts nothing.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from gridlytics.functions import codes as C
from gridlytics.functions.timecols import epoch_seconds, from_epoch, hhmm_to_minutes
from gridlytics.session import fresh_dir
from gridlytics.sources.tables import Tables
from gridlytics.streaming.common import parquet_stream, read_batches, run_until_idle, table_files, write_batch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT = "pile_id long, reservation_id long, event string, event_seconds long"
STATE = "timers string, waiting string"
REMIND_BEFORE, APPOINTMENT_GRACE, ASSIGN_GRACE = 600, 900, 30


def _timers(key, batches, state):
    timers, waiting = (json.loads(state.get[0]), json.loads(state.get[1])) if state.exists else ([], [])
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            rid = int(r.id)
            if r.waits:
                waiting.append([int(r.created_s), rid])
            used = None if pd.isna(r.used_s) else int(r.used_s)
            if not pd.isna(r.remind_s) and (used is None or used > r.remind_s):
                timers.append([int(r.remind_s), rid, "reminder"])
            if used is not None:
                timers.append([used, rid, "fulfilled"])
            elif not pd.isna(r.until_s):
                timers.append([int(r.until_s), rid, "expired"])
    watermark = state.getCurrentWatermarkMs() // 1000
    timers.sort()
    waiting.sort()
    out = []
    while timers and timers[0][0] <= watermark:
        at, rid, kind = timers.pop(0)
        out.append((int(key[0]), rid, kind, at))
        if kind == "expired" and waiting and waiting[0][0] <= at:
            out.append((int(key[0]), waiting.pop(0)[1], "promoted", at))
    state.update((json.dumps(timers), json.dumps(waiting)))
    if timers:
        state.setTimeoutTimestamp(max(timers[0][0] * 1000, state.getCurrentWatermarkMs() + 1))
    if out:
        yield pd.DataFrame(out, columns=["pile_id", "reservation_id", "event", "event_seconds"])


def with_timers(reservations: DataFrame, orders: DataFrame) -> DataFrame:
    """When each open reservation is reminded of (``remind_s``), lapses (``until_s``) or was used by
    an order of its user on the pile (``used_s``), and whether it ``waits`` in the queue."""
    created, assigned = epoch_seconds("create_time"), epoch_seconds("assign_time")
    day = epoch_seconds(F.col("reserve_date").cast("timestamp_ntz"))
    start = day + 60 * hhmm_to_minutes("reserve_start")
    end = F.coalesce(day + 60 * hhmm_to_minutes("reserve_end"), start)
    is_open = F.col("status").isin(C.RES_ACTIVE, C.RES_ASSIGNED)
    appointment = is_open & (F.col("type") == C.RES_APPOINTMENT)
    queued = is_open & (F.col("type") == C.RES_QUEUE)
    since = F.when(appointment, created).when(queued, assigned)
    until = F.when(appointment, end + APPOINTMENT_GRACE).when(queued, assigned + ASSIGN_GRACE)
    # A user's orders on one pile and day are few, so they fit in an array.
    starts = orders.groupBy("user_id", "pile_id", F.to_date("start_time").alias("_day")).agg(
        F.collect_list(epoch_seconds("start_time")).alias("_starts"))
    rows = reservations.withColumn("_day", F.coalesce("reserve_date", F.to_date("assign_time"))).join(
        starts, ["user_id", "pile_id", "_day"], "left")
    rows = rows.withColumns({"_since": since, "until_s": until})
    used = F.array_min(F.filter("_starts", lambda s: s.between(F.col("_since"), F.col("until_s"))))
    remind = F.when(appointment & (F.col("remind_sent") == 0), F.greatest(start - REMIND_BEFORE, created))
    waits = queued & (F.col("status") == C.RES_ACTIVE) & F.col("assign_time").isNull() & F.col("create_time").isNotNull()
    return rows.select("id", "pile_id", "create_time", created.alias("created_s"), remind.alias("remind_s"), "until_s",
                       used.alias("used_s"), F.coalesce(waits, F.lit(False)).alias("waits"))


def timer_stream(reservations: DataFrame, orders: DataFrame, delay: str = "1 hour") -> DataFrame:
    rows = with_timers(reservations, orders).withColumn("_event_time", F.timestamp_seconds("created_s"))
    return rows.withWatermark("_event_time", delay).groupBy("pile_id").applyInPandasWithState(
        _timers, OUTPUT, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def run_reservation_timers(spark: SparkSession, folder: str, pattern: str, orders: DataFrame, work: str,
                           max_files: int | None = 1) -> DataFrame:
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/events", batch_id)

    stream = timer_stream(parquet_stream(spark, folder, pattern, max_files), orders)
    run_until_idle(stream.writeStream.outputMode("append").foreachBatch(publish), f"{work}/checkpoint")
    events = read_batches(spark, f"{work}/events", OUTPUT)
    return events.select("pile_id", "reservation_id", "event", from_epoch("event_seconds").alias("event_time"))


def stream_reservation_timers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    work = fresh_dir(spark, "reservation-timers")
    run = lambda: run_reservation_timers(spark, table_files(folder, "reservations"), "*", t.orders, work, max_files=None)
    run()
    return run()
