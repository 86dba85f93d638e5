"""Battery health from charging telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.functions.timecols import epoch_seconds


def session_battery(readings: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per session with readings: charge gained, energy taken in meanwhile, and signs of a faulty battery.

    The energy is the session's, in proportion to the time that its readings cover. Readings need unique
    times within a session.
    """
    before = F.lag("soc").over(Window.partitionBy("session_id").orderBy("record_time"))
    per = readings.withColumn("_falls", F.col("soc") < before).groupBy("session_id").agg(
        (F.max_by("soc", "record_time") - F.min_by("soc", "record_time")).alias("gain"),
        (epoch_seconds(F.max("record_time")) - epoch_seconds(F.min("record_time"))).alias("_covered"),
        F.coalesce(F.max("_falls"), F.lit(False)).alias("falls"),
        F.max(F.col("max_cell_voltage_v") - F.col("min_cell_voltage_v")).alias("cell_spread_v"),
        F.max("max_temperature_c").alias("temperature_c"))
    length = epoch_seconds("ended") - epoch_seconds("created")
    return sessions.select("session_id", "user_id", "kwh_total", length.alias("_length")).join(per, "session_id").select(
        "session_id", "user_id", "gain", (F.col("kwh_total").cast("double") * F.col("_covered") / F.col("_length")).alias("energy_kwh"),
        "falls", "cell_spread_v", "temperature_c")


def battery_health(per_session: DataFrame) -> DataFrame:
    """Per user: usable capacity (energy for a full charge), sessions in which the charge fell, and the
    widest cell spread and highest temperature seen.

    Capacity is a ratio of sums over sessions that gained charge, and NULL without any.
    """
    charged = F.col("gain") > 0
    return per_session.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        (100 * F.sum(F.when(charged, F.col("energy_kwh"))) / F.sum(F.when(charged, F.col("gain")))).alias("capacity_kwh"),
        F.count_if("falls").alias("soc_falls"), F.max("cell_spread_v").alias("max_cell_spread_v"),
        F.max("temperature_c").alias("max_temperature_c"))
