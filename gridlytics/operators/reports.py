"""Operational reports over the station-hour panel, clean sessions and clean snapshots.

The "data day" is the latest date of a clean snapshot. Reports take it as a one-row DataFrame and
join it in, so the whole report stays one distributed plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.functions.timecols import epoch_seconds, monday_weekday
from gridlytics.operators.stats import rank_rows


def on_data_day(panel: DataFrame, data_day: DataFrame) -> DataFrame:
    return panel.join(data_day, panel["dt"] == data_day["data_day"], "left_semi")


def operation_overview(panel: DataFrame, sessions: DataFrame, stations: DataFrame, data_day: DataFrame) -> DataFrame:
    day = on_data_day(panel, data_day).agg(
        F.sum("load_kwh").alias("energy_kwh"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.avg("utilization").alias("utilization"),
        F.avg("fault_rate").alias("fault_rate"),
    )
    users = sessions.agg(F.countDistinct("user_id").alias("total_users"))
    active = (
        sessions.join(data_day, F.to_date("created") == F.col("data_day"), "left_semi")
        .agg(F.countDistinct("user_id").alias("active_users"))
    )
    devices = stations.agg(F.sum("device_count").cast("bigint").alias("devices"))
    return (
        data_day.crossJoin(day).crossJoin(users).crossJoin(active).crossJoin(devices)
        .select("data_day", "energy_kwh", "revenue", "orders", "utilization", "fault_rate", "total_users",
                "active_users", "devices")
    )


def station_health_rank(panel: DataFrame, data_day: DataFrame) -> DataFrame:
    """health = max(0, 100 - 60 f - min(20, 2 q) - 100 max(0, u - 0.85)) on data-day means."""
    agg = on_data_day(panel, data_day).groupBy("station_id").agg(
        F.sum("load_kwh").alias("energy_kwh"),
        F.coalesce(F.avg("utilization"), F.lit(0.0)).alias("utilization"),
        F.coalesce(F.avg("fault_rate"), F.lit(0.0)).alias("fault_rate"),
        F.coalesce(F.avg("queue_mean"), F.lit(0.0)).alias("_q"),
        F.coalesce(F.max("queue_mean"), F.lit(0.0)).alias("peak_queue"),
    )
    health = F.greatest(
        F.lit(0.0),
        100 - 60 * F.col("fault_rate") - F.least(F.lit(20.0), 2 * F.col("_q"))
        - 100 * F.greatest(F.lit(0.0), F.col("utilization") - 0.85),
    )
    ranked = rank_rows(agg.withColumn("health", health), [F.desc("health"), F.col("station_id")])
    return ranked.select("station_id", "energy_kwh", "utilization", "fault_rate", "peak_queue", "health", "rank")


def district_map(rank: DataFrame, stations: DataFrame) -> DataFrame:
    dims = stations.select("station_id", "district", "device_count")
    return rank.join(dims, "station_id").groupBy("district").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("energy_kwh").alias("energy_kwh"),
        F.sum("device_count").cast("bigint").alias("capacity"),
        F.sum("peak_queue").alias("peak_queue"),
        F.avg("utilization").alias("utilization"),
        F.avg("fault_rate").alias("fault_rate"),
    )


def operation_trend(panel: DataFrame, data_day: DataFrame) -> DataFrame:
    return (
        panel.join(data_day, panel["dt"] <= data_day["data_day"], "left_semi")
        .groupBy("dt")
        .agg(F.sum("load_kwh").alias("energy_kwh"), F.sum("revenue").alias("revenue"),
             F.sum("orders").cast("bigint").alias("orders"))
    )


def load_factors(panel: DataFrame) -> DataFrame:
    """Mean hourly load per level of four factors, over complete hours with a weather row."""
    complete = panel.filter((F.col("missing_snapshots") == 0) & F.col("holiday").isNotNull())
    weekend = (monday_weekday("dt") >= 5).cast("int")
    levels = F.array(
        F.struct(F.lit("facility_type").alias("factor"), F.col("facility_type").cast("string").alias("level")),
        F.struct(F.lit("holiday").alias("factor"), F.col("holiday").cast("string").alias("level")),
        F.struct(F.lit("condition").alias("factor"), F.col("condition").cast("string").alias("level")),
        F.struct(F.lit("weekend").alias("factor"), weekend.cast("string").alias("level")),
    )
    return (
        complete.select(F.inline(levels), "load_kwh")
        .groupBy("factor", "level")
        .agg(F.count(F.lit(1)).alias("hours"), F.avg("load_kwh").alias("mean_load_kwh"))
    )


def holiday_uplift(factors: DataFrame) -> DataFrame:
    """Hour-weighted mean load on holidays over other days, minus one."""
    h = factors.filter(F.col("factor") == "holiday")

    def weighted_mean(level: str):
        is_level = F.col("level") == level
        return F.sum(F.when(is_level, F.col("mean_load_kwh") * F.col("hours"))) / F.sum(F.when(is_level, F.col("hours")))

    agg = h.agg(weighted_mean("1").alias("_hol"), weighted_mean("0").alias("_base"))
    return agg.select(F.when(F.col("_base") != 0, F.col("_hol") / F.col("_base") - 1).alias("uplift"))


def tariff_band_contribution(panel: DataFrame) -> DataFrame:
    h = F.hour("event_hour")
    band = F.when(h.between(0, 6), "valley").when(h.between(17, 21), "peak").otherwise("flat")
    per = panel.groupBy(band.alias("band")).agg(F.sum("load_kwh").alias("energy_kwh"), F.sum("revenue").alias("revenue"))
    total = F.sum("energy_kwh").over(Window.partitionBy())
    return per.withColumn("energy_share", F.when(total != 0, F.col("energy_kwh") / total))


def station_alerts(rank: DataFrame) -> DataFrame:
    alerts = rank.filter((F.col("peak_queue") > 0) | (F.col("fault_rate") > 0))
    return rank_rows(alerts, [F.desc("peak_queue"), F.col("station_id")], "alert_rank").select(
        "alert_rank", "station_id", "peak_queue", "fault_rate", "health"
    )


def user_visit_segments(sessions: DataFrame, high: int = 300, medium: int = 100) -> DataFrame:
    per_user = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(F.col("kwh_total").cast("double")).alias("mean_kwh"),
        F.datediff(F.max(F.to_date("created")), F.min(F.to_date("created"))).alias("_span"),
    ).withColumn("revisit_days", F.col("_span") / F.greatest(F.col("visits") - 1, F.lit(1)))
    segment = F.when(F.col("visits") >= high, "high").when(F.col("visits") >= medium, "medium").otherwise("low")
    return per_user.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("users"), F.avg("mean_kwh").alias("mean_kwh"),
        F.avg("revisit_days").alias("mean_revisit_days"),
    )


def load_discrepancy(panel: DataFrame) -> DataFrame:
    comparable = panel.filter(F.col("cum_positive"))
    agg = comparable.agg(
        F.count(F.lit(1)).alias("comparable_hours"),
        F.sum("telemetry_kwh").alias("telemetry_kwh"),
        F.sum("load_kwh").alias("settled_kwh"),
    )
    return agg.withColumn(
        "relative_gap",
        F.when(F.col("settled_kwh") != 0, (F.col("telemetry_kwh") - F.col("settled_kwh")) / F.col("settled_kwh")),
    )


def latest_device_status(snapshots: DataFrame) -> DataFrame:
    latest = snapshots.agg(F.max("record_time").alias("_t"))
    return snapshots.join(latest, snapshots["record_time"] == latest["_t"], "left_semi").select(
        "station_id", "record_time", F.col("in_use").alias("busy"), "idle", "fault",
        F.col("fault_raw").alias("alarms"), "queue_count",
    )


# --- session-day reports ------------------------------------------------------------------------


def valid_sessions(sessions: DataFrame, positive_energy: bool = False) -> DataFrame:
    """Sessions with created < ended and an id that occurs once (optionally energy > 0)."""
    cond = F.col("created") < F.col("ended")
    if positive_energy:
        cond = cond & (F.col("kwh_total") > 0)
    ok = sessions.filter(cond)
    once = ok.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).select("session_id")
    return ok.join(once, "session_id", "left_semi")


def top_site_types(sessions: DataFrame, stations: DataFrame, day=None, k: int = 10) -> DataFrame:
    """Top k facility types by energy of valid sessions created on ``day`` (default: the day
    before the latest created date)."""
    valid = valid_sessions(sessions, positive_energy=True)
    if day is None:
        day_df = valid.agg(F.date_sub(F.max(F.to_date("created")), 1).alias("_day"))
    else:
        day_df = valid.sparkSession.range(1).select(F.lit(day).cast("date").alias("_day"))
    on_day = valid.join(day_df, F.to_date("created") == F.col("_day"), "left_semi")
    typed = on_day.join(stations.select("station_id", F.col("facility_type").alias("_ft")), "station_id", "left")
    site = F.coalesce(F.col("_ft").cast("string"), F.lit("unknown"))
    per = typed.groupBy(site.alias("site_type")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.col("kwh_total").cast("double")).alias("energy_kwh")
    )
    w = Window.orderBy(F.desc("energy_kwh"), "site_type")
    return per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def duration_utilization(sessions: DataFrame, stations: DataFrame, snapshots: DataFrame) -> DataFrame:
    valid = valid_sessions(sessions)
    minutes = (epoch_seconds("ended") - epoch_seconds("created")) / 60.0
    per = valid.groupBy("station_id", F.to_date("created").alias("dt")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(minutes).alias("minutes")
    )
    faults = snapshots.groupBy("station_id", F.to_date("record_time").alias("dt")).agg(F.avg("fault").alias("_f"))
    devices = stations.select("station_id", "device_count")
    out = per.join(devices, "station_id", "left").join(faults, ["station_id", "dt"], "left")
    known = F.col("device_count") > 0
    util = F.when(known, F.least(F.lit(1.0), F.col("minutes") / (F.col("device_count") * 1440.0)))
    out = out.withColumn("utilization", util)
    busy = F.round(F.col("utilization") * F.col("device_count"), 0).cast("int")
    faulty = F.coalesce(F.round(F.col("_f"), 0), F.lit(0)).cast("int")
    out = out.withColumns({"busy": busy, "faulty": faulty})
    return out.select(
        "station_id", "dt", "sessions", "minutes", "utilization", "busy",
        F.when(known, F.greatest(F.col("device_count") - F.col("busy") - F.col("faulty"), F.lit(0)))
        .cast("int").alias("idle"),
        "faulty",
    )


def kpi_day_over_day(sessions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Latest-day KPIs with change against the day before."""
    valid = valid_sessions(sessions)
    daily = valid.groupBy(F.to_date("created").alias("dt")).agg(
        F.sum(F.col("charging_fees").cast("double")).alias("revenue"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.sum(F.col("kwh_total").cast("double")).alias("energy_kwh"),
    )
    snap_daily = snapshots.groupBy(F.to_date("record_time").alias("dt")).agg(
        F.try_divide(F.sum("in_use").cast("double"), F.sum("device_count")).alias("utilization"),
        F.try_divide(F.sum("fault").cast("double"), F.sum("device_count")).alias("fault_rate"),
    )
    latest = daily.join(snap_daily.select("dt"), "dt", "left_semi").agg(F.max("dt").alias("_d"))
    metrics = ["revenue", "orders", "energy_kwh", "utilization", "fault_rate"]
    both = daily.join(snap_daily, "dt", "full")
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(i).alias("_ord"), F.col(m).cast("double").alias("v"))
                     for i, m in enumerate(metrics)])
    long = both.select("dt", F.inline(rows))
    cur = long.join(latest, F.col("dt") == F.col("_d")).select("metric", "_ord", F.col("v").alias("value"), "_d")
    prev = long.select("metric", F.col("dt").alias("_pd"), F.col("v").alias("previous"))
    out = cur.join(prev, (cur["metric"] == prev["metric"]) & (prev["_pd"] == F.date_sub(cur["_d"], 1)), "left").select(
        cur["metric"], "_ord", "value", "previous"
    )
    keys = latest.crossJoin(
        long.sparkSession.createDataFrame([(m, i) for i, m in enumerate(metrics)], "metric string, _ord2 int")
    )
    out = keys.join(out, "metric", "left").select(
        "metric", "value", "previous",
        F.when(F.col("previous") != 0, 100.0 * (F.col("value") - F.col("previous")) / F.col("previous")).alias("change_pct"),
        "_ord2",
    )
    return out.orderBy("_ord2").drop("_ord2")


def station_day_status(snapshots: DataFrame) -> DataFrame:
    """Per station on the latest snapshot date: last reading, peaks with first times, health, level."""
    latest = snapshots.agg(F.max(F.to_date("record_time")).alias("_d"))
    day = snapshots.join(latest, F.to_date("record_time") == F.col("_d"), "left_semi")
    agg = day.groupBy("station_id").agg(
        F.max_by("in_use", "record_time").alias("last_in_use"),
        F.max("record_time").alias("last_time"),
        F.max("fault").alias("max_fault"),
        F.min_by("record_time", F.struct(-F.col("fault"), F.col("record_time"))).alias("max_fault_time"),
        F.max("queue_count").alias("max_queue"),
        F.min_by("record_time", F.struct(-F.col("queue_count"), F.col("record_time"))).alias("max_queue_time"),
        F.try_divide(F.sum("fault").cast("double"), F.sum("device_count")).alias("fault_rate"),
        F.try_divide(F.sum("in_use").cast("double"), F.sum("device_count")).alias("util"),
        F.first("device_count").alias("devices"),
    )
    raw = (
        100 - 200 * F.col("fault_rate") - 30 * F.col("max_fault") / F.col("devices")
        - F.least(2.5 * F.col("max_queue"), F.lit(15.0)) - 50 * F.greatest(F.lit(0.0), F.col("util") - 0.85)
    )
    health = F.least(F.lit(100), F.greatest(F.lit(0), F.round(raw, 0))).cast("int")
    level = (
        F.when(F.col("max_fault") > 0, "fault")
        .when((F.col("util") >= 0.7) | (F.col("max_queue") > 0), "busy")
        .otherwise("normal")
    )
    return agg.withColumns({"health": health, "level": level})


def incident_feed(status: DataFrame, top_fault: int = 3, top_queue: int = 4) -> DataFrame:
    wf = Window.orderBy(F.desc("max_fault"), "station_id")
    wq = Window.orderBy(F.desc("max_queue"), "station_id")
    faults = status.filter(F.col("max_fault") > 0).select(
        F.lit("fault").alias("kind"), F.row_number().over(wf).alias("position"), "station_id",
        F.col("max_fault").cast("int").alias("value"),
    ).filter(F.col("position") <= top_fault)
    queues = status.filter(F.col("max_queue") > 0).select(
        F.lit("queue").alias("kind"), F.row_number().over(wq).alias("position"), "station_id",
        F.col("max_queue").cast("int").alias("value"),
    ).filter(F.col("position") <= top_queue)
    return faults.unionByName(queues)


def fill_with_provenance(primary: DataFrame, fallback: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Merge two sources of the same fields: primary values win, then fallback, recording the origin."""
    p = primary.select(key, *[F.col(f).alias(f"_p_{f}") for f in fields])
    f = fallback.select(key, *[F.col(x).alias(f"_f_{x}") for x in fields])
    both = p.join(f, key, "full")
    cols = [key]
    for x in fields:
        pv, fv = F.col(f"_p_{x}"), F.col(f"_f_{x}")
        cols.append(F.coalesce(pv, fv).alias(x))
        cols.append(F.when(pv.isNotNull(), "primary").when(fv.isNotNull(), "fallback").otherwise("missing").alias(f"{x}_source"))
    return both.select(*cols)
