"""Spreading interval facts (charging sessions) over fixed time buckets.

A session ``[start, end)`` covers the buckets from ``floor(start / step)`` to
``floor((end - 1 s) / step)``: an end exactly on a boundary adds no bucket. Each measure is split in
proportion to the overlap with each bucket, so per session the parts sum back to the total. The
explode runs inside the scan stage (no shuffle); only the later aggregation shuffles, and it
combines map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlytics.functions.timecols import EPOCH, epoch_seconds


def _to_ntz(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds.cast("long"), F.lit(EPOCH).cast("timestamp_ntz"))


def allocate_intervals(df: DataFrame, measures: dict[str, str], start: str = "created", end: str = "ended",
                       step: int = 900, bucket_col: str = "bucket_start",
                       end_seconds: Column | None = None) -> DataFrame:
    """One row per input row and overlapped bucket.

    ``measures`` maps output column -> input column (cast to double). ``end_seconds`` may replace
    the end with a computed (possibly fractional) epoch-second expression, e.g. the end of the active
    charging time. Rows whose interval is empty or reversed produce no rows.
    """
    s = epoch_seconds(start)
    e = end_seconds if end_seconds is not None else epoch_seconds(end)
    first = F.floor(s / step) * step
    last = F.ceil(e / step) * step - step
    exploded = (
        df.withColumns({"_s": s, "_e": e})
        .filter(F.col("_e") > F.col("_s"))
        .withColumn("_b", F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(step).cast("long"))))
    )
    overlap = F.least(F.col("_e"), F.col("_b") + step) - F.greatest(F.col("_s"), F.col("_b"))
    duration = F.col("_e") - F.col("_s")
    out = exploded.withColumn("overlap_seconds", overlap)
    out = out.withColumns({
        name: F.col(src).cast("double") * F.col("overlap_seconds") / duration for name, src in measures.items()
    })
    return out.withColumn(bucket_col, _to_ntz(F.col("_b"))).drop("_s", "_e", "_b")


def allocate_session_quarters(sessions: DataFrame) -> DataFrame:
    """Energy and fee of each valid session row split over its 15-minute buckets (repeats kept)."""
    valid = sessions.filter(
        (F.col("created") < F.col("ended")) & F.col("kwh_total").isNotNull() & F.col("charging_fees").isNotNull()
    )
    out = allocate_intervals(valid, {"allocated_kwh": "kwh_total", "allocated_fees": "charging_fees"})
    return out.select(
        "session_id", "station_id", "bucket_start",
        F.col("overlap_seconds").cast("bigint").alias("overlap_seconds"), "allocated_kwh", "allocated_fees",
    )


def conservation_check(allocated: DataFrame, sessions: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Largest per-session relative error between allocated and original energy, and both totals.

    Only ids that occur once among ``sessions`` take part, so a repeated id cannot mix two rows.
    """
    once = sessions.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.col("kwh_total").cast("double")).alias("original")
    ).filter(F.col("_n") == 1)
    per_session = allocated.groupBy("session_id").agg(F.sum("allocated_kwh").alias("allocated")).join(
        once, "session_id"
    )
    err = F.abs(F.col("allocated") - F.col("original")) / F.greatest(F.abs("original"), F.lit(1e-12))
    return per_session.agg(
        F.max(err).alias("max_relative_error"),
        F.sum("allocated").alias("allocated_kwh"),
        F.sum("original").alias("original_kwh"),
    ).withColumn("passed", F.coalesce(F.col("max_relative_error") < tolerance, F.lit(True)))


def active_seconds(hours_col: str = "charge_time_hrs", start: str = "created", end: str = "ended") -> Column:
    """Active charging time in seconds: min(stated hours, end - start), kept to microseconds."""
    stated = F.round(F.col(hours_col) * 3600.0, 6)
    return F.least(stated, (epoch_seconds(end) - epoch_seconds(start)).cast("double"))


def allocate_active_hours(sessions: DataFrame, energy: str = "kwh_total", hours_col: str = "charge_time_hrs",
                          key: str = "station_id") -> DataFrame:
    """Hourly load and distinct active sessions per station over the active charging time only."""
    valid = sessions.filter(
        F.col("created").isNotNull() & F.col("ended").isNotNull() & F.col(hours_col).isNotNull()
        & (F.col(hours_col) > 0) & (F.col("ended") > F.col("created")) & F.col(energy).isNotNull()
    )
    end_s = epoch_seconds("created").cast("double") + active_seconds(hours_col)
    alloc = allocate_intervals(valid, {"_kwh": energy}, step=3600, bucket_col="event_hour", end_seconds=end_s)
    return alloc.groupBy(key, "event_hour").agg(
        F.sum("_kwh").alias("load_kwh"), F.countDistinct("session_id").alias("active_sessions")
    )


def densify_hours(series: DataFrame, key: str = "station_id", ts: str = "event_hour", value: str = "load_kwh",
                  step: int = 3600, monthly: bool = True) -> DataFrame:
    """Zero-fill each key's series between its own first and last step within each calendar month.

    The fill never crosses a month, so a station idle for a whole month gets no rows for it; with
    ``monthly`` off, it spans the whole series. A NULL key is a series of its own.
    """
    period = F.trunc(F.to_date(ts), "month") if monthly else F.lit("all")
    bounds = series.groupBy(key, period.alias("_period")).agg(
        F.min(epoch_seconds(ts)).alias("_lo"), F.max(epoch_seconds(ts)).alias("_hi")
    )
    grid = bounds.select(key, F.explode(F.sequence("_lo", "_hi", F.lit(step).cast("long"))).alias("_t")).select(
        key, _to_ntz(F.col("_t")).alias(ts)
    )
    present = series.select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), value, F.lit(True).alias("_present"))
    return grid.join(present, F.col(key).eqNullSafe(F.col("_key")) & (F.col(ts) == F.col("_ts")), "left").select(
        key, ts, F.coalesce(F.col(value), F.lit(0.0)).alias(value), F.col("_present").isNull().alias("filled")
    )
