"""The core tables: their contracts and a loader over one folder of Parquet files.

The five lake sources (station, weather, session, snapshot, bms) have a fixed contract of source
header, column name and type. The same contract drives the CSV reader, the ``required`` quality
rule and the archive writer, so there is one place to change it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEEKDAY_FLAGS = ["mon", "tues", "wed", "thurs", "fri", "sat", "sun"]

# Source header, column name and Spark type of each lake source, in file order.
CONTRACTS: dict[str, list[tuple[str, str, str]]] = {
    "station": [
        ("stationId", "station_id", "bigint"),
        ("locationId", "district", "string"),
        ("facilityType", "facility_type", "int"),
        ("station_name", "station_name", "string"),
        ("address", "address", "string"),
        ("device_count", "device_count", "int"),
        ("open_time", "open_time", "string"),
        ("update_time", "update_time", "date"),
    ],
    "weather": [
        ("date", "dt", "date"),
        ("weekday", "weekday", "int"),
        ("holiday", "holiday", "int"),
        ("temp_high", "temp_high", "double"),
        ("temp_low", "temp_low", "double"),
        ("condition", "condition", "int"),
        ("precipitation", "precipitation", "double"),
    ],
    "session": [
        ("sessionId", "session_id", "bigint"),
        ("kwhTotal", "kwh_total", "decimal(18,6)"),
        ("charging_fees", "charging_fees", "decimal(18,6)"),
        ("created", "created", "timestamp_ntz"),
        ("ended", "ended", "timestamp_ntz"),
        ("startTime", "start_hour", "int"),
        ("endTime", "end_hour", "int"),
        ("chargeTimeHrs", "charge_time_hrs", "double"),
        ("weekday", "weekday_text", "string"),
        ("platform", "platform", "string"),
        ("userId", "user_id", "bigint"),
        ("stationId", "station_id", "bigint"),
        ("locationId", "district", "string"),
        ("managerVehicle", "manager_vehicle", "int"),
        ("facilityType", "facility_type", "int"),
    ]
    + [(flag.capitalize(), flag, "int") for flag in WEEKDAY_FLAGS],
    "snapshot": [
        ("stationId", "station_id", "bigint"),
        ("record_time", "record_time", "timestamp_ntz"),
        ("in_use", "in_use", "int"),
        ("idle", "idle", "int"),
        ("fault", "fault", "int"),
        ("charging_power_kw", "charging_power_kw", "double"),
        ("queue_count", "queue_count", "int"),
        ("cum_kwh_day", "cum_kwh_day", "double"),
    ],
    "bms": [
        ("esd", "session_id", "bigint"),
        ("record_time", "record_time", "timestamp_ntz"),
        ("soc", "soc", "double"),
        ("pack_voltage (V)", "pack_voltage_v", "double"),
        ("charge_current (A)", "charge_current_a", "double"),
        ("max_cell_voltage (V)", "max_cell_voltage_v", "double"),
        ("min_cell_voltage (V)", "min_cell_voltage_v", "double"),
        ("max_temperature (℃)", "max_temperature_c", "double"),
        ("min_temperature (℃)", "min_temperature_c", "double"),
        ("available_energy (kw)", "available_energy_kw", "double"),
        ("available_capacity (Ah)", "available_capacity_ah", "double"),
    ],
}

# Natural key of each lake source.
KEYS: dict[str, list[str]] = {
    "station": ["station_id"],
    "weather": ["dt"],
    "session": ["session_id"],
    "snapshot": ["station_id", "record_time"],
    "bms": ["session_id", "record_time"],
}

# The column that dates a row of each lake source (used for date partitions).
DATE_COLUMN: dict[str, str] = {
    "station": "update_time",
    "weather": "dt",
    "session": "created",
    "snapshot": "record_time",
    "bms": "record_time",
}

# Parquet table holding each lake source.
LAKE_TABLES: dict[str, str] = {
    "station": "stations",
    "weather": "weather_days",
    "session": "charge_sessions",
    "snapshot": "station_snapshots",
    "bms": "bms_readings",
}

# File name of each lake source inside its archive.
ARCHIVE_MEMBERS: dict[str, str] = {name: f"{table}.csv" for name, table in LAKE_TABLES.items()}


def contract_columns(source: str) -> list[str]:
    return [name for _, name, _ in CONTRACTS[source]]


def contract_schema(source: str) -> T.StructType:
    """Spark schema of a lake source."""
    return T.StructType(
        [T.StructField(name, T._parse_datatype_string(kind), True) for _, name, kind in CONTRACTS[source]]
    )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder of Parquet files (``<folder>/<table>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


@dataclass
class Tables:
    """Lazy access to the tables of one folder; nothing is read until a plan runs."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def source(self, name: str) -> DataFrame:
        """A lake source projected to its contract columns (extra columns are ignored)."""
        return self.table(LAKE_TABLES[name]).select(*contract_columns(name))

    # Lake side.
    @property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @property
    def weather(self) -> DataFrame:
        return self.table("weather_days")

    @property
    def sessions(self) -> DataFrame:
        return self.table("charge_sessions")

    @property
    def snapshots(self) -> DataFrame:
        return self.table("station_snapshots")

    @property
    def bms(self) -> DataFrame:
        return self.table("bms_readings")

    # App side.
    @property
    def piles(self) -> DataFrame:
        return self.table("piles")

    @property
    def price_rules(self) -> DataFrame:
        return self.table("price_rules")

    @property
    def users(self) -> DataFrame:
        return self.table("app_users")

    @property
    def orders(self) -> DataFrame:
        return self.table("charge_orders")

    @property
    def readings(self) -> DataFrame:
        return self.table("meter_readings")

    @property
    def reservations(self) -> DataFrame:
        return self.table("reservations")

    @property
    def wallet(self) -> DataFrame:
        return self.table("wallet_events")
