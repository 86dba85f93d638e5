"""Public session feeds mapped to one session shape, with first-reason rejection and reconciliation.

Two feeds: Parquet orders with nanosecond times and no order id, and gzipped JSON lines with text
times and durations. Both produce ``station_id, start, end, energy_kwh, fee`` rows plus a reason for
every rejected row, so raw = clean + rejected (+ duplicates) can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlytics.functions.timecols import epoch_seconds
from gridlytics.operators.allocation import allocate_intervals

MAX_SECONDS = 72 * 3600


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check (a NULL check result counts as a failure), else NULL."""
    out = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _nanos_to_ts(col: str) -> Column:
    # Division of whole numbers: a double can't hold today's nanoseconds exactly.
    micros = F.expr(f"{col} div 1000") - (F.pmod(col, F.lit(1000)) != F.col(col) % 1000).cast("int")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def read_nanos_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the order feed. Times in int64 nanoseconds become timestamps, cut to microseconds, and stay
    beside them as ``<name>_nanos``.

    Files whose times carry the Parquet nanosecond timestamp type need
    ``spark.sql.legacy.parquet.nanosAsLong=true`` in the session so they load as int64.
    """
    df = spark.read.parquet(path)
    nanos = [c for c in ("charge_start_time", "charge_end_time") if isinstance(df.schema[c].dataType, T.LongType)]
    return df.withColumns({**{f"{c}_nanos": F.col(c) for c in nanos}, **{c: _nanos_to_ts(c) for c in nanos}})


SIX_COLUMNS = ["station_id", "pile_id", "charge_start_time", "charge_end_time", "total_elec_kwh", "total_fee"]


def clean_nanos_orders(orders: DataFrame, max_kwh: float = 1000.0, max_kw: float = 1000.0) -> DataFrame:
    """Surrogate key from the six identifying columns, duplicate flag, and first reject reason."""
    # As JSON that keeps nulls, a missing value and an empty one give different keys.
    exact = [f"{c}_nanos" if f"{c}_nanos" in orders.columns else c for c in SIX_COLUMNS]
    key = F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256)
    d = orders.withColumn("order_key", key)
    first = Window.partitionBy("order_key").orderBy(*SIX_COLUMNS)
    d = d.withColumn("duplicate", F.row_number().over(first) > 1)
    seconds = epoch_seconds("charge_end_time") - epoch_seconds("charge_start_time")
    checks = [
        ("equipment", F.col("station_id").isNotNull() & (F.trim(F.col("station_id").cast("string")) != "")
         & F.col("pile_id").isNotNull() & (F.trim(F.col("pile_id").cast("string")) != "")),
        ("timestamp", F.col("charge_start_time").isNotNull() & F.col("charge_end_time").isNotNull()),
        ("duration", (seconds > 0) & (seconds <= MAX_SECONDS)),
        ("energy", (F.col("total_elec_kwh") > 0) & (F.col("total_elec_kwh") <= max_kwh)),
        ("power", (F.col("rated_gun_power_kw") > 0) & (F.col("rated_gun_power_kw") <= max_kw)),
    ]
    return d.withColumns({"reject_reason": F.when(~F.col("duplicate"), first_reason(checks)),
                          "duration_seconds": seconds,
                          "period": F.date_format("charge_start_time", "yyyy-MM")})


def reconcile(tagged: DataFrame) -> DataFrame:
    """raw = clean + rejected + duplicates, as one row of counts."""
    return tagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("duplicate")).alias("duplicate_rows"),
        F.count_if(~F.col("duplicate") & F.col("reject_reason").isNotNull()).alias("rejected_rows"),
        F.count_if(~F.col("duplicate") & F.col("reject_reason").isNull()).alias("clean_rows"),
    )


def _hourly(shares: DataFrame) -> DataFrame:
    return shares.groupBy("station_id", "event_hour").agg(F.sum("_kwh").alias("load_kwh"))


def nanos_hourly(tagged: DataFrame) -> DataFrame:
    """Hourly load per station of the clean orders, spread evenly over their time."""
    clean = tagged.filter(~F.col("duplicate") & F.col("reject_reason").isNull())
    return _hourly(allocate_intervals(clean, {"_kwh": "total_elec_kwh"}, "charge_start_time", "charge_end_time", 3600, "event_hour"))


JSONL_SCHEMA = T.StructType([
    T.StructField("ObjectId2", T.LongType()),
    T.StructField("Station_Name", T.StringType()),
    T.StructField("Start_Date___Time", T.StringType()),
    T.StructField("End_Date___Time", T.StringType()),
    T.StructField("Energy__kWh_", T.DoubleType()),
    T.StructField("Charging_Time__hh_mm_ss_", T.StringType()),
])


def hms_seconds(text: Column) -> Column:
    """'h:mm:ss' to seconds; anything else gives NULL."""
    parts = F.split(F.trim(text), ":")
    ok = F.trim(text).rlike(r"^\d+:\d{1,2}:\d{1,2}$")
    h, m, s = (F.try_element_at(parts, F.lit(i)).try_cast("long") for i in (1, 2, 3))
    return F.when(ok, h * 3600 + m * 60 + s)


def read_jsonl_sessions(spark: SparkSession, path: str, time_format: str = "M/d/yyyy H:mm") -> DataFrame:
    """Gzipped JSON lines with an explicit schema, mapped to the session shape.

    ``_line`` keeps their order: by file name, then within the file. Each file is read by one task, so a large
    feed should have many.
    """
    raw = spark.read.schema(JSONL_SCHEMA).json(path).withColumn(
        "_line", F.struct(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("line")))
    return raw.select(
        "_line",
        F.col("ObjectId2").alias("session_id"),
        F.trim("Station_Name").alias("station_name"),
        F.try_to_timestamp(F.trim("Start_Date___Time"), F.lit(time_format)).cast("timestamp_ntz").alias("start"),
        F.try_to_timestamp(F.trim("End_Date___Time"), F.lit(time_format)).cast("timestamp_ntz").alias("end"),
        F.col("Energy__kWh_").alias("energy_kwh"),
        hms_seconds(F.col("Charging_Time__hh_mm_ss_")).alias("charging_seconds"),
    )


def clean_jsonl_sessions(sessions: DataFrame, max_kwh: float = 300.0, slack_seconds: int = 300) -> DataFrame:
    seconds = epoch_seconds("end") - epoch_seconds("start")
    checks = [
        ("timestamp", F.col("start").isNotNull() & F.col("end").isNotNull()),
        ("duration", (seconds > 0) & (seconds <= MAX_SECONDS)),
        ("energy", (F.col("energy_kwh") > 0) & (F.col("energy_kwh") <= max_kwh)),
        ("charging_time", F.col("charging_seconds").isNotNull() & (F.col("charging_seconds") > 0)
         & (F.col("charging_seconds") <= seconds + slack_seconds)),
    ]
    first = Window.partitionBy("session_id").orderBy("_line")
    d = sessions.withColumn("duplicate", F.row_number().over(first) > 1)
    return d.withColumns({"reject_reason": F.when(~F.col("duplicate"), first_reason(checks)),
                          "duration_seconds": seconds})


def jsonl_hourly(tagged: DataFrame) -> DataFrame:
    """Hourly load per station name of the clean sessions, spread over their active charging time."""
    clean = tagged.filter(~F.col("duplicate") & F.col("reject_reason").isNull()).withColumnRenamed("station_name", "station_id")
    active = F.least("charging_seconds", "duration_seconds").cast("double")
    return _hourly(allocate_intervals(clean, {"_kwh": "energy_kwh"}, "start", "end", 3600, "event_hour",
                                      end_seconds=epoch_seconds("start").cast("double") + active))
