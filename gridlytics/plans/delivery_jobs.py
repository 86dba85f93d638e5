"""Deliveries of sessions merged into a written station-hour load layer, date by date.

Below the folder of a layer stand ``sessions`` (every delivery as it came), ``hourly`` (the load layer),
``changes`` (what each delivery changed) and ``log``. A delivery writes new files for the dates it changes
and leaves all others alone. One log record, written last, makes them count: for each date readers take the
newest files that the log names. A delivery that broke off isn't in the log, so it can simply be repeated.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators import panel as P
from gridlytics.plans.lake import Lake
from gridlytics.sources.layers import append_log, read_log, write_layer
from gridlytics.sources.tables import contract_columns

LOG = "content string, part string, dates array<date>, finished_at string"


def fingerprint(rows: DataFrame) -> str:
    """Identifies rows by their content, whatever their order and files."""
    hashed = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(hashed, F.lit(0))).first()
    return f"{n}:{total}"


def days_of(sessions: DataFrame) -> DataFrame:
    """Add ``event_dates``, the dates that a session overlaps; its end doesn't belong to it."""
    last = F.col("ended") - F.expr("INTERVAL 1 MICROSECOND")
    return sessions.withColumn("event_dates", F.sequence(F.to_date("created"), F.to_date(last)))


def read_load(spark: SparkSession, root: str) -> DataFrame:
    """The station-hour load layer as of the last finished delivery."""
    log = read_log(spark, f"{root}/log", LOG)
    newest = log.select(F.explode("dates").alias("dt"), "part", "finished_at").groupBy("dt").agg(F.max_by("part", "finished_at").alias("part"))
    return spark.read.parquet(f"{root}/hourly").join(newest, ["dt", "part"], "left_semi").drop("part")


def _per_date(load: DataFrame, dates: list, name: str) -> DataFrame:
    return load.where(F.col("dt").isin(dates)).groupBy("station_id", F.col("dt").alias("event_date")).agg(F.sum("load_kwh").alias(name))


def merge_sessions(spark: SparkSession, folder: str, delivery: DataFrame, root: str) -> DataFrame:
    """Merge delivered sessions into the layer below ``root``; returns what changed per station and date.

    Stations, weather and snapshots come from ``folder`` and must be the same for all deliveries of a layer.
    Rows are clean or not over everything delivered so far: a session that is sent again is withdrawn with
    all its copies. A delivery with the same rows as an earlier one changes nothing, and its earlier result is
    returned. Only the dates that a changed session overlaps are computed and written.
    """
    delivery = delivery.select(*contract_columns("session"))
    content = fingerprint(delivery)
    log = read_log(spark, f"{root}/log", LOG)
    done = log.where(F.col("content") == content).first()
    if done:
        return spark.read.parquet(f"{root}/changes/{done.part}")

    first = log.isEmpty()
    part = f"d-{uuid.uuid4().hex}"
    delivery.write.parquet(f"{root}/sessions/part={part}")
    delivered = spark.read.parquet(f"{root}/sessions")
    new = delivered.where(F.col("part") == part).drop("part")
    earlier = delivered.join(log.select("part"), "part", "left_semi").drop("part")
    lake = Lake(spark, folder, replaced={"session": earlier.unionByName(new)})

    # Only ids in this delivery can change: clean now and never sent before, or clean until now and sent again.
    ids = new.select("session_id").distinct()
    changed = lake.sessions.join(ids, "session_id", "left_semi").select("station_id", "created", "ended", F.lit(1).alias("change"))
    if not first:
        before = Lake(spark, folder, replaced={"session": earlier}).sessions
        changed = changed.unionByName(before.join(ids, "session_id", "left_semi").select("station_id", "created", "ended", F.lit(-1).alias("change")))
    overlaps = days_of(changed).select("station_id", F.explode("event_dates").alias("event_date"), "change", F.to_date("created").alias("day"))
    touched = overlaps.groupBy("station_id", "event_date").agg(
        F.sum(F.when(F.col("day") == F.col("event_date"), F.col("change")).otherwise(0)).alias("more_orders")).checkpoint()

    sessions, snapshots = lake.sessions, lake.snapshots
    dates = sorted(r.event_date for r in touched.select("event_date").distinct().collect())
    if not first:
        some = F.array(*map(F.lit, dates)).cast("array<date>")
        sessions = days_of(sessions).where(F.arrays_overlap("event_dates", some)).drop("event_dates")
        snapshots = snapshots.where(F.to_date("record_time").isin(dates))
    hourly = P.station_hourly_panel(sessions, snapshots, lake.stations, lake.weather)
    write_layer(hourly if first else hourly.where(F.col("dt").isin(dates)), f"{root}/hourly/part={part}", "dt")
    written = spark.read.schema(hourly.schema).parquet(f"{root}/hourly/part={part}")

    orders = sessions.groupBy("station_id", F.to_date("created").alias("event_date")).agg(F.count(F.lit(1)).alias("orders_after"))
    keys = ["station_id", "event_date"]
    result = touched.join(orders, keys, "left").join(_per_date(written, dates, "kwh_after"), keys, "left")
    if first:
        result = result.withColumn("kwh_before", F.lit(0.0))
    else:
        result = result.join(_per_date(read_load(spark, root), dates, "kwh_before"), keys, "left")
    after = F.coalesce("orders_after", F.lit(0))
    result.select(*keys, (after - F.col("more_orders")).alias("orders_before"), after.alias("orders_after"),
                  F.coalesce("kwh_before", F.lit(0.0)).alias("kwh_before"), F.coalesce("kwh_after", F.lit(0.0)).alias("kwh_after"),
                  ).write.parquet(f"{root}/changes/{part}")

    covered = sorted({*dates, *(r.dt for r in written.select("dt").distinct().collect())})
    append_log(spark, f"{root}/log", LOG, content, part, covered, datetime.now(timezone.utc).isoformat(timespec="microseconds"))
    return spark.read.parquet(f"{root}/changes/{part}")
