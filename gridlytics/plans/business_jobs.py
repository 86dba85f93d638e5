"""Business jobs over the app tables of one folder (see :mod:`gridlytics.operators.business`)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators import business as B
from gridlytics.operators import ledger as L
from gridlytics.operators import queues as Q
from gridlytics.operators.nearest import nearest
from gridlytics.plans.lake import Lake
from gridlytics.session import fresh_dir, shared_dir
from gridlytics.sources.tables import Tables


def sales_summary(spark: SparkSession, folder: str, as_of=B.AS_OF) -> DataFrame:
    return B.sales_summary(Tables(spark, folder).orders, as_of)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return B.daily_revenue(Tables(spark, folder).orders)


def station_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.station_revenue(t.orders, t.stations)


def pile_availability(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.pile_availability(t.stations, t.piles)


def pile_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.pile_usage(t.piles, t.orders)


def order_history(spark: SparkSession, folder: str, page_size: int = 20) -> DataFrame:
    t = Tables(spark, folder)
    return B.order_history(t.orders, t.piles, t.stations, page_size)


def platform_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.platform_summary(t.users, t.stations, t.orders)


def search_stations(spark: SparkSession, folder: str, text: str = "hub") -> DataFrame:
    t = Tables(spark, folder)
    return B.search_stations(t.stations, t.piles, text)


def search_piles(spark: SparkSession, folder: str, text: str = "11", status: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return B.search_piles(t.piles, t.stations, text, status)


def search_users(spark: SparkSession, folder: str, text: str = "ka") -> DataFrame:
    return B.search_users(Tables(spark, folder).users, text)


def nearest_stations(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k nearest stations that have piles, for every placed station as a query point."""
    t = Tables(spark, folder)
    placed = t.stations.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    points = placed.select(F.col("station_id").alias("point_id"), F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"))
    with_piles = placed.join(t.piles.select("station_id"), "station_id", "left_semi")
    targets = with_piles.select(F.col("station_id").alias("target_id"), F.col("latitude").alias("lat"),
                                F.col("longitude").alias("lon"))
    return nearest(points, targets, k).select(
        F.col("point_id").alias("point_station_id"), F.col("rank").cast("int").alias("rank"),
        F.col("target_id").alias("station_id"), "distance_km",
    )


def default_tariff_schedule(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.default_tariff_schedule(t.stations, t.price_rules)


def price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.price_lookup(t.orders, t.price_rules, t.stations)


def tariff_what_if(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(spark, folder)
    return B.tariff_what_if(lake.sessions, lake.tables.price_rules, lake.tables.stations)


def queue_positions(spark: SparkSession, folder: str) -> DataFrame:
    return B.queue_positions(Tables(spark, folder).reservations)


def assign_queue_heads(spark: SparkSession, folder: str, as_of=B.AS_OF, target: str | None = None) -> DataFrame:
    """Give every idle pile to the next in its queue; returns who got which pile.

    The bookings in their new state are written to the new folder ``target``; the old ones stay.
    """
    t = Tables(spark, folder)
    shared_dir(spark)
    heads = Q.queue_heads(t.piles, t.reservations, as_of).checkpoint()
    target = target or fresh_dir(spark, "bookings")
    Q.apply_heads(t.reservations, heads, as_of).write.parquet(f"{target}/reservations.parquet")
    return heads


def reservation_status(spark: SparkSession, folder: str, as_of=B.AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return B.reservation_status(t.reservations, t.orders, as_of)


def free_booking_slots(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.free_booking_slots(t.piles, t.reservations)


def pseudonymize_users(spark: SparkSession, folder: str, salt: str = "") -> DataFrame:
    return B.pseudonymize_users(Tables(spark, folder).users, salt)


def merge_duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.merge_duplicate_users(t.users, t.orders, t.reservations, t.wallet)


def normalize_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return B.normalize_vehicles(Tables(spark, folder).users)


def release_holds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.release_holds(t.users, t.orders)


def clean_station_directory(spark: SparkSession, folder: str) -> DataFrame:
    return B.clean_station_directory(Tables(spark, folder).stations)


def progress_series(spark: SparkSession, folder: str) -> DataFrame:
    return B.progress_series(Tables(spark, folder).readings)


def hourly_profile_forecast(spark: SparkSession, folder: str, as_of=B.AS_OF) -> DataFrame:
    return B.hourly_profile_forecast(Tables(spark, folder).orders, as_of)


def predicted_idle_rate(spark: SparkSession, folder: str, as_of=B.AS_OF) -> DataFrame:
    """Idle share per station for the hour after ``as_of``."""
    t = Tables(spark, folder)
    hour = (as_of + datetime.timedelta(hours=1)).hour
    return B.predicted_idle_rate(B.hourly_profile_forecast(t.orders, as_of), t.piles, hour)


def rate_meter_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.rate_meter_readings(t.readings, t.orders, t.users)


def wallet_ledger(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.wallet_ledger(t.wallet, t.users, t.orders)


def reconcile_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.reconcile_payments(t.orders, t.wallet)


def screen_start_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row screened as the start request that opened it."""
    t = Tables(spark, folder)
    return L.screen_start_requests(t.orders, t.users, t.piles)


def reservation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return L.reservation_conflicts(Tables(spark, folder).reservations)


def notification_inbox(spark: SparkSession, folder: str, keep: int = 100) -> DataFrame:
    return L.notification_inbox(L.order_events(Tables(spark, folder).orders), keep)
