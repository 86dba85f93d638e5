"""Seasonal baselines, rolling backtests, champion selection, intervals and forecast post-processing.

Baselines within 24 steps have closed forms, so a forecast is an equi-join from
(station, origin, step) to the history at fixed hour offsets; no per-station loop and no collect.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.functions.timecols import EPOCH, epoch_seconds
from gridlytics.operators.stats import rank_rows

STEPS = 24
WEEKS = 8
BASELINES = ["hour", "day", "week", "week8"]
TEST_START = datetime.datetime(2025, 5, 19)
TEST_END = datetime.datetime(2025, 6, 1)
VALIDATION_START = datetime.datetime(2025, 5, 5)


def _hours(ts) -> Column:
    return (epoch_seconds(ts) / 3600).cast("long")


def _ts_from_hours(h: Column) -> Column:
    return F.timestamp_add("HOUR", h, F.lit(EPOCH).cast("timestamp_ntz"))


def priority_column(candidates: list[str], col: str = "candidate") -> Column:
    out = F.lit(len(candidates))
    for i, c in reversed(list(enumerate(candidates))):
        out = F.when(F.col(col) == c, F.lit(i)).otherwise(out)
    return out


def series_hours(series: DataFrame, key: str = "station_id", ts: str = "event_hour", value: str = "load_kwh") -> DataFrame:
    return series.select(key, _hours(ts).alias("_h"), F.col(value).alias("_y"))


def forecast_origins(series: DataFrame, start, end=None, need_future: bool = False, history: int = 168) -> DataFrame:
    """Midnights >= start (and + 24 h <= end) with ``history`` prior hours present, and, when
    ``need_future``, all 24 following hours present."""
    s = series_hours(series)
    w = Window.partitionBy("station_id").orderBy("_h")
    s = s.withColumns({
        "_past": F.count(F.lit(1)).over(w.rangeBetween(-history, -1)),
        "_next": F.count(F.lit(1)).over(w.rangeBetween(0, STEPS - 1)),
    })
    cond = (F.pmod(F.col("_h"), F.lit(24)) == 0) & (F.col("_past") == history)
    cond = cond & (F.col("_h") >= _hours(F.lit(start).cast("timestamp_ntz")))
    if end is not None:
        cond = cond & (F.col("_h") + STEPS <= _hours(F.lit(end).cast("timestamp_ntz")))
    if need_future:
        cond = cond & (F.col("_next") == STEPS)
    return s.filter(cond).select("station_id", F.col("_h").alias("_o"))


def baseline_forecast(series: DataFrame, origins: DataFrame, kinds=BASELINES) -> DataFrame:
    """24-step forecasts of each baseline kind from each origin, floored at 0 (NULL without history).

    Step s forecasts hour o+s-1 from history before o: hour = value at o-1; day = at o+s-1-24;
    week = at o+s-1-168; week8 = mean of the values at o+s-1-168k (k = 1..8) that exist.
    """
    steps = origins.select("station_id", "_o", F.explode(F.sequence(F.lit(1), F.lit(STEPS))).alias("step"))
    u = F.col("_o") + F.col("step") - 1
    lookups = []
    if "hour" in kinds:
        lookups.append(F.struct(F.lit("hour").alias("kind"), (F.col("_o") - 1).alias("_at")))
    if "day" in kinds:
        lookups.append(F.struct(F.lit("day").alias("kind"), (u - 24).alias("_at")))
    if "week" in kinds:
        lookups.append(F.struct(F.lit("week").alias("kind"), (u - 168).alias("_at")))
    if "week8" in kinds:
        lookups += [F.struct(F.lit("week8").alias("kind"), (u - 168 * k).alias("_at")) for k in range(1, WEEKS + 1)]
    asks = steps.select("station_id", "_o", "step", F.inline(F.array(*lookups)))
    hist = series_hours(series).select("station_id", F.col("_h").alias("_at"), "_y")
    got = asks.join(hist, ["station_id", "_at"], "left")
    agg = got.groupBy("station_id", "_o", "step", "kind").agg(F.avg("_y").alias("_f"))
    return agg.select(
        "station_id", _ts_from_hours(F.col("_o")).alias("origin"), F.col("step").cast("int").alias("step"), "kind",
        F.when(F.col("_f").isNotNull(), F.greatest(F.col("_f"), F.lit(0.0))).alias("forecast_kwh"),
    )


def with_actuals(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Join each forecast step to the actual load at origin + step - 1."""
    act = series_hours(series).select("station_id", F.col("_h").alias("_u"), F.col("_y").alias("actual"))
    f = forecasts.withColumn("_u", _hours("origin") + F.col("step") - 1)
    return f.join(act, ["station_id", "_u"], "left").drop("_u")


def rolling_backtest(series: DataFrame, start, end, kinds=BASELINES) -> DataFrame:
    """Baseline forecasts from every midnight in [start, end) with a full history and a complete
    actual day inside the window; residual = actual - forecast."""
    origins = forecast_origins(series, start, end, need_future=True)
    f = with_actuals(baseline_forecast(series, origins, kinds), series)
    return f.select(
        "station_id", F.col("kind").alias("candidate"), "origin", "step", "actual",
        F.col("forecast_kwh").alias("forecast"), (F.col("actual") - F.col("forecast_kwh")).alias("residual"),
    )


def regression_metrics(df: DataFrame, by: list[str], actual: str = "actual", pred: str = "forecast") -> DataFrame:
    """n, MAE, RMSE, WMAPE, sMAPE and R-squared per group, skipping rows with a NULL side."""
    a, p = F.col(actual), F.col(pred)
    d = df.filter(a.isNotNull() & p.isNotNull())
    e = a - p
    agg = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(F.abs(e)).alias("_abs"),
        F.sum(F.abs(a)).alias("_den"),
        F.avg(2 * F.abs(e) / F.greatest(F.abs(a) + F.abs(p), F.lit(1e-9))).alias("smape"),
        F.sum(e * e).alias("_sse"),
        F.sum(a * a).alias("_saa"),
        F.sum(a).alias("_sa"),
    )
    sst = F.col("_saa") - F.col("_sa") * F.col("_sa") / F.col("n")
    return agg.select(
        *by, "n", "mae", "rmse",
        F.when(F.col("_den") != 0, F.col("_abs") / F.col("_den")).alias("wmape"),
        "smape",
        F.when(sst > 1e-12 * F.greatest(F.col("_saa"), F.lit(1.0)), 1 - F.col("_sse") / sst).alias("r2"),
    )


def combine_metrics(metrics: DataFrame, by: list[str]) -> DataFrame:
    """n-weighted means of group metrics; RMSE combines through its square."""
    w = F.col("n").cast("double")
    has_wmape = F.col("wmape").isNotNull()
    return metrics.groupBy(*by).agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("n").cast("bigint").alias("n"),
        (F.sum(w * F.col("mae")) / F.sum(w)).alias("mae"),
        F.sqrt(F.sum(w * F.col("rmse") * F.col("rmse")) / F.sum(w)).alias("rmse"),
        (F.sum(F.when(has_wmape, w * F.col("wmape"))) / F.sum(F.when(has_wmape, w))).alias("wmape"),
    )


def select_champion(metrics: DataFrame, order=BASELINES, baselines=BASELINES, key: str = "station_id") -> DataFrame:
    """Lowest validation MAE per key; ties go to the earlier candidate in ``order``."""
    m = metrics.filter(F.col("mae").isNotNull()).withColumn("_p", priority_column(list(order)))
    rank = F.struct("mae", "_p")
    is_base = F.col("candidate").isin(*baselines)
    agg = m.groupBy(key).agg(
        F.min_by("candidate", rank).alias("champion"),
        F.min(rank).alias("_best"),
        F.min_by("candidate", F.when(is_base, rank)).alias("best_baseline"),
        F.min(F.when(is_base, rank)).alias("_base"),
    )
    champ_mae, base_mae = F.col("_best.mae"), F.col("_base.mae")
    return agg.select(
        key, "champion", champ_mae.alias("champion_mae"), "best_baseline",
        F.when(base_mae != 0, (base_mae - champ_mae) / base_mae).alias("improvement"),
        F.col("champion").isin(*baselines).alias("needs_optimization"),
    )


def champion_rows(backtest: DataFrame, champions: DataFrame, key: str = "station_id") -> DataFrame:
    c = champions.select(key, F.col("champion").alias("candidate"))
    return backtest.join(c, [key, "candidate"], "left_semi")


def prediction_intervals(points: DataFrame, residuals: DataFrame, keep: tuple[str, ...] = ("origin",)) -> DataFrame:
    """Per station and step P10/P90 of residuals (exact, interpolated), widened to hold the point.

    The columns ``keep`` of the points stay.
    """
    q = residuals.filter(F.col("residual").isNotNull()).groupBy("station_id", "step").agg(
        F.percentile("residual", [0.1, 0.9]).alias("_r")
    )
    p = F.col("forecast_kwh")
    return points.join(q, ["station_id", "step"], "left").select(
        "station_id", "step", "forecast_kwh",
        F.greatest(F.lit(0.0), F.least(p, p + F.coalesce(F.col("_r")[0], F.lit(0.0)))).alias("lower_kwh"),
        F.greatest(p, p + F.coalesce(F.col("_r")[1], F.lit(0.0))).alias("upper_kwh"),
        *keep,
    )


def interval_coverage(forecasts: DataFrame, residuals: DataFrame, slack: float = 1e-6) -> DataFrame:
    """How many actual hours of each station lie within the forecast bands drawn from ``residuals``, and how wide these are.

    ``residuals`` must come from earlier days than ``forecasts``, so that no day shapes its own band.
    """
    known = forecasts.where("actual IS NOT NULL AND forecast IS NOT NULL").withColumnRenamed("forecast", "forecast_kwh")
    bands = prediction_intervals(known, residuals, keep=("actual",))
    inside = F.col("actual").between(F.col("lower_kwh") - slack, F.col("upper_kwh") + slack)
    return bands.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(inside).alias("inside"),
        F.avg(inside.cast("double")).alias("coverage"), F.avg(F.col("upper_kwh") - F.col("lower_kwh")).alias("mean_width_kwh"))


def backtest_blocks(rows: DataFrame, blocks: int = 3) -> DataFrame:
    """Metrics for ``blocks`` consecutive blocks of origin days per station (earlier blocks larger)."""
    days = rows.select("station_id", "origin").distinct()
    days = days.withColumn("block", F.ntile(blocks).over(Window.partitionBy("station_id").orderBy("origin")))
    tagged = rows.join(days, ["station_id", "origin"])
    m = regression_metrics(tagged, ["station_id", "block"])
    d = days.groupBy("station_id", "block").agg(F.count(F.lit(1)).alias("days"))
    return d.join(m.select("station_id", "block", "n", "mae", "rmse"), ["station_id", "block"], "left").select(
        "station_id", F.col("block").cast("int").alias("block"), "days",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mae", "rmse",
    )


def occupancy_forecast(points: DataFrame, snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Busy, idle and queue estimates from forecast load and the median observed power per device."""
    first_origin = points.groupBy("station_id").agg(F.min("origin").alias("_origin"))
    obs = snapshots.filter((F.col("in_use") > 0) & (F.col("charging_power_kw") > 0)).join(first_origin, "station_id")
    power = obs.filter(F.col("record_time") < F.col("_origin")).groupBy("station_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY charging_power_kw / in_use)").alias("_kw")
    )
    devices = stations.select("station_id", F.col("device_count").alias("_dev"))
    x = points.join(power, "station_id", "left").join(devices, "station_id", "left")
    load, kw, dev = F.col("forecast_kwh"), F.col("_kw"), F.col("_dev")
    busy = F.ceil(load / kw).cast("int")
    known = kw.isNotNull()
    return x.select(
        "station_id", "step",
        F.when(known, busy).alias("busy"),
        F.when(known, F.greatest(dev - busy, F.lit(0))).cast("int").alias("idle"),
        F.when(known, F.greatest(busy - dev, F.lit(0))).cast("int").alias("queue"),
        F.when(known, (load > 0.85 * dev * kw) | (busy > dev)).alias("peak"),
    )


def reconcile_forecast(curve: DataFrame, totals: DataFrame, steps: int = STEPS) -> DataFrame:
    """Scale each station's curve and bounds to its total; flat total/steps when the curve sums to 0."""
    s = F.sum("forecast_kwh").over(Window.partitionBy("station_id"))
    c = curve.withColumn("_sum", s).join(totals.select("station_id", F.col("total_kwh").alias("_total")), "station_id", "left")
    factor = F.col("_total") / F.col("_sum")
    flat = F.col("_total") / steps
    zero = F.col("_sum") == 0
    return c.select(
        "station_id", "step",
        F.when(zero, flat).otherwise(F.col("forecast_kwh") * factor).alias("forecast_kwh"),
        F.when(zero, flat).otherwise(F.col("lower_kwh") * factor).alias("lower_kwh"),
        F.when(zero, flat).otherwise(F.col("upper_kwh") * factor).alias("upper_kwh"),
    )


def validate_forecast(points: DataFrame, stations: DataFrame, steps: int = STEPS) -> DataFrame:
    """Violations of a forecast grid, one row per violation kind and station (empty when valid)."""
    p = points.withColumn("_expected", F.timestamp_add("HOUR", F.col("step") - 1, F.col("origin")))
    bad_bounds = ~F.coalesce(
        (F.col("lower_kwh") <= F.col("forecast_kwh")) & (F.col("forecast_kwh") <= F.col("upper_kwh"))
        & (F.col("lower_kwh") >= 0), F.lit(False)
    )
    per_row = p.select(
        "station_id",
        F.when(~F.col("step").between(1, steps), "bad_step").alias("_a"),
        F.when(F.col("time") != F.col("_expected"), "bad_time").alias("_b"),
        F.when(bad_bounds, "bounds").alias("_c"),
    ).select("station_id", F.explode(F.array_compact(F.array("_a", "_b", "_c"))).alias("violation"))
    row_counts = per_row.groupBy("violation", "station_id").agg(F.count(F.lit(1)).alias("rows"))
    repeated = (
        points.groupBy("station_id", "step").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        .groupBy("station_id").agg(F.sum("_n").alias("rows")).select(F.lit("repeated").alias("violation"), "station_id", "rows")
    )
    per_station = points.groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    missing = (
        stations.select("station_id").join(per_station, "station_id", "left")
        .filter(F.coalesce(F.col("_n"), F.lit(0)) != steps)
        .select(F.lit("missing_station").alias("violation"), "station_id", F.coalesce("_n", F.lit(0)).alias("rows"))
    )
    return row_counts.unionByName(repeated).unionByName(missing).select(
        "violation", "station_id", F.col("rows").cast("bigint").alias("rows")
    )


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    f = forecasts
    return f.groupBy("station_id", "kind").agg(
        F.count(F.lit(1)).alias("steps"),
        F.min("forecast_kwh").alias("min_kwh"),
        F.max("forecast_kwh").alias("peak_kwh"),
        F.min_by("step", F.struct(-F.col("forecast_kwh"), F.col("step"))).alias("peak_step"),
        F.min_by("step", F.struct(F.col("forecast_kwh"), F.col("step"))).alias("valley_step"),
    ).withColumn("gap", F.col("peak_kwh") - F.col("min_kwh"))


def low_congestion_stations(occupancy: DataFrame, k: int = 4) -> DataFrame:
    per = occupancy.groupBy("station_id").agg(
        F.avg("idle").alias("_idle"), F.max("queue").alias("_queue"), F.count_if(F.col("peak")).alias("_peaks")
    )
    score = F.when(F.col("_idle").isNull(), F.lit(-99.0)).otherwise(
        F.col("_idle") - 3 * F.coalesce(F.col("_queue"), F.lit(0)) - 2 * F.col("_peaks")
    )
    w = Window.orderBy(F.desc("score"), "station_id")
    return per.withColumn("score", score.cast("double")).withColumn("rank", F.row_number().over(w)).filter(
        F.col("rank") <= k
    ).select(F.col("rank").cast("int").alias("rank"), "station_id", "score")


def forecast_health_rank(metrics: DataFrame, health: DataFrame) -> DataFrame:
    acc = F.when(F.col("wmape").isNotNull(), F.greatest(F.lit(0.0), 100 * (1 - F.col("wmape"))))
    m = metrics.select("station_id", acc.alias("accuracy"))
    h = health.select("station_id", F.col("utilization").alias("_u"), F.col("fault_rate").alias("_f"))
    x = m.join(h, "station_id", "left")
    blend = F.least(F.lit(100.0), F.greatest(F.lit(0.0), 0.65 * F.col("accuracy") + 25 * (1 - F.col("_u")) + 10 * (1 - F.col("_f"))))
    score = F.when(F.col("accuracy").isNull(), F.lit(None)).when(
        F.col("_u").isNull() | F.col("_f").isNull(), F.col("accuracy")
    ).otherwise(blend)
    scored = x.withColumn("score", score.cast("double")).select("station_id", "accuracy", "score")
    return rank_rows(scored, [F.desc_nulls_last("score"), F.col("station_id")])


def weekday_profile_forecast(snapshots: DataFrame, weeks: int = 8, mape_days: int = 14) -> DataFrame:
    """Next-day hourly power per station from the last ``weeks`` same weekdays, with an error band."""
    hourly = snapshots.groupBy("station_id", F.to_date("record_time").alias("dt"), F.hour("record_time").alias("hour")).agg(
        F.avg("charging_power_kw").alias("actual")
    )
    last = hourly.agg(F.max("dt").alias("_last"))
    targets = hourly.select("station_id", "hour").distinct().crossJoin(last).select(
        "station_id", F.date_add("_last", 1).alias("dt"), "hour", F.lit(None).cast("double").alias("actual")
    )
    rows = hourly.unionByName(targets).withColumn("_wd", F.weekday("dt"))
    w = Window.partitionBy("station_id", "hour", "_wd").orderBy("dt").rowsBetween(-weeks, -1)
    rows = rows.withColumn("forecast", F.avg("actual").over(w)).crossJoin(last)
    recent = rows.filter((F.col("dt") <= F.col("_last")) & (F.col("dt") > F.date_sub("_last", mape_days)))
    mape = recent.filter((F.col("actual") > 1) & F.col("forecast").isNotNull()).groupBy("station_id").agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")).alias("_mape")
    )
    band = F.least(F.lit(0.28), F.greatest(F.lit(0.10), 1.28 * F.coalesce(F.col("_mape"), F.lit(0.12))))
    nxt = rows.filter(F.col("dt") > F.col("_last")).join(mape, "station_id", "left")
    return nxt.select(
        "station_id", F.col("hour").cast("int").alias("hour"), F.col("forecast").alias("forecast_kw"),
        (F.col("forecast") * (1 - band)).alias("lower_kw"), (F.col("forecast") * (1 + band)).alias("upper_kw"),
    )


def gap_safe_baseline(series: DataFrame, horizons=(1, 6, 24), weeks: int = WEEKS) -> DataFrame:
    """Weekly mean matched on timestamps, else yesterday's value, else 0; summed over [t, t + h).

    The series is laid on a contiguous hourly grid per station (extended past its end so every
    window is whole), so offsets by rows are offsets by time and one window sort serves all lags.
    """
    s = series_hours(series)
    longest = max(horizons) - 1
    bounds = s.groupBy("station_id").agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    grid = bounds.select("station_id", "_hi", F.explode(F.sequence("_lo", F.col("_hi") + longest)).alias("_h"))
    g = grid.join(s, ["station_id", "_h"], "left")
    w = Window.partitionBy("station_id").orderBy("_h")
    weekly = [F.lag("_y", 168 * k).over(w) for k in range(1, weeks + 1)]
    present = sum(F.when(x.isNotNull(), 1).otherwise(0) for x in weekly)
    total = sum(F.coalesce(x, F.lit(0.0)) for x in weekly)
    value = F.coalesce(F.when(present > 0, total / present), F.lag("_y", 24).over(w), F.lit(0.0))
    g = g.withColumn("_v", value)
    sums = F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.sum("_v").over(w.rangeBetween(0, h - 1)).alias("baseline_kwh"))
        for h in horizons
    ])
    # Sum over the whole extended grid first; only then keep the hours that are in the series.
    out = g.select("station_id", "_h", sums.alias("_s")).join(s.select("station_id", "_h"), ["station_id", "_h"], "left_semi")
    return out.select("station_id", _ts_from_hours(F.col("_h")).alias("event_hour"), F.inline("_s")).select(
        "station_id", "event_hour", F.col("horizon").cast("int").alias("horizon"), "baseline_kwh"
    )
