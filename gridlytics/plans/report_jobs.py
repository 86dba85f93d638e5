"""Operational report jobs of one folder (see :mod:`gridlytics.operators.reports`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators import reports as R
from gridlytics.plans.lake import Lake
from gridlytics.sources.tables import Tables


def operation_overview(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.operation_overview(lake.hourly, lake.sessions, lake.stations, lake.data_day)


def _rank(lake: Lake) -> DataFrame:
    return R.station_health_rank(lake.hourly, lake.data_day)


def station_health_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _rank(Lake(spark, folder))


def district_map(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.district_map(_rank(lake), lake.stations)


def operation_trend(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.operation_trend(lake.hourly, lake.data_day)


def load_factors(spark: SparkSession, folder: str) -> DataFrame:
    return R.load_factors(Lake(spark, folder).hourly)


def holiday_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return R.holiday_uplift(R.load_factors(Lake(spark, folder).hourly))


def tariff_band_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.tariff_band_contribution(Lake(spark, folder).hourly)


def station_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return R.station_alerts(_rank(Lake(spark, folder)))


def user_visit_segments(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_visit_segments(Lake(spark, folder).sessions)


def load_discrepancy(spark: SparkSession, folder: str) -> DataFrame:
    return R.load_discrepancy(Lake(spark, folder).hourly)


def latest_device_status(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_device_status(Lake(spark, folder).snapshots)


def top_site_types(spark: SparkSession, folder: str, day=None, k: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return R.top_site_types(t.sessions, t.stations, day, k)


def duration_utilization(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.duration_utilization(lake.tables.sessions, lake.tables.stations, lake.snapshots)


def kpi_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return R.kpi_day_over_day(lake.tables.sessions, lake.snapshots)


def _day_status(lake: Lake) -> DataFrame:
    return R.station_day_status(lake.snapshots)


def station_day_status(spark: SparkSession, folder: str) -> DataFrame:
    return _day_status(Lake(spark, folder)).select(
        "station_id", "last_time", "max_fault", "max_fault_time", "max_queue", "max_queue_time", "health", "level"
    )


def incident_feed(spark: SparkSession, folder: str) -> DataFrame:
    return R.incident_feed(_day_status(Lake(spark, folder)))


def fill_with_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Day-status metrics, filled from the duration-based estimate of the same day."""
    lake = Lake(spark, folder)
    status = _day_status(lake)
    primary = status.select("station_id", "fault_rate", F.col("util").alias("utilization"))
    day = lake.snapshots.agg(F.max(F.to_date("record_time")).alias("_d"))
    dur = R.duration_utilization(lake.tables.sessions, lake.tables.stations, lake.snapshots)
    stations = lake.tables.stations.select("station_id", "device_count")
    fallback = (
        dur.join(day, F.col("dt") == F.col("_d"), "left_semi").join(stations, "station_id", "left")
        .select("station_id", F.when(F.col("device_count") > 0, F.col("faulty") / F.col("device_count")).alias("fault_rate"),
                "utilization")
    )
    return R.fill_with_provenance(primary, fallback, "station_id", ["fault_rate", "utilization"])
