"""Load models of the public session feeds: total load over the next 1, 6 and 24 hours per series.

The feeds have no stations, devices or weather of their own, so the models read the calendar and the
series' past alone. One model per feed and horizon covers all series of the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlytics.operators import features as FT
from gridlytics.operators import models as ML
from gridlytics.operators.allocation import densify_hours
from gridlytics.session import fresh_dir
from gridlytics.sources import feeds as FD

INPUTS = [c for c in FT.FEATURE_COLUMNS if c not in ("facility_type", "device_count") and not c.startswith("observed_")]
#: Loads are heavy-tailed, and a few long sessions shouldn't bend the model.
SETTINGS = ML.GBT_SETTINGS | {"lossType": "absolute"}


def split_by_day(event_hour: Column) -> Column:
    """The last days of every month are held out: 24 to 27 for validation, later ones for testing."""
    day = F.dayofmonth(event_hour)
    return F.when(day <= 23, "train").when(day <= 27, "validation").otherwise("test")


def split_by_end(event_hour: Column, last_hour: Column, days: int = 14) -> Column:
    """The last ``days`` of a series are for testing, as many before them for validation."""
    ago = F.timestamp_diff("HOUR", event_hour, last_hour)
    return F.when(ago > 2 * 24 * days, "train").when(ago > 24 * days, "validation").otherwise("test")


def series_frame(hourly: DataFrame, monthly: bool) -> DataFrame:
    """Dense series with features, split and the load of the next hours where all of them exist.

    With ``monthly``, every calendar month of a station is a series of its own.
    """
    dense = densify_hours(hourly, monthly=monthly)
    period = F.date_format("event_hour", "yyyy-MM") if monthly else F.lit("all")
    dense = dense.select(F.struct("station_id", period.alias("period")).alias("series"), "event_hour", "load_kwh")
    rows = FT.history_features(FT.calendar_features(dense), key="series", exog=[])
    of_series = Window.partitionBy("series")
    ahead = {h: of_series.orderBy("event_hour").rowsBetween(0, h - 1) for h in ML.HORIZONS}
    complete = lambda h: F.when((F.count(F.lit(1)).over(ahead[h]) == h) & (F.col("_row") > FT.WARMUP_HOURS), F.sum("load_kwh").over(ahead[h]))
    split = split_by_day(F.col("event_hour")) if monthly else split_by_end(F.col("event_hour"), F.max("event_hour").over(of_series))
    return rows.withColumns({"split": split, **{f"target_{h}": complete(h) for h in ML.HORIZONS}}).drop("_row")


def fit_series_models(frame: DataFrame, path: str) -> None:
    """Fit and save one model per horizon. Targets are divided by their mean, so that the steps of the
    absolute loss suit loads of any size; the mean is kept as the scale in the manifest."""
    data = ML.assemble(frame, INPUTS).filter(F.col("split") == "train")
    for h in ML.HORIZONS:
        rows = data.filter(F.col(f"target_{h}").isNotNull()).select("features", F.col(f"target_{h}").alias("target"))
        scale = rows.agg(F.avg("target")).first()[0] or 1.0
        model = ML.fit_gbt(rows.withColumn("label", F.col("target") / scale), "label", SETTINGS)
        ML.save_with_manifest(model, f"{path}/horizon={h}", INPUTS, SETTINGS, {"horizon": h, "scale": scale})


def with_forecasts(frame: DataFrame, path: str) -> DataFrame:
    """Add ``forecast_<h>`` of the saved models, never negative; null in the first week of a series."""
    spark, rows = frame.sparkSession, ML.assemble(frame, INPUTS)
    for h in ML.HORIZONS:
        manifest = spark.read.text(f"{path}/horizon={h}/manifest")
        scale = manifest.select(F.get_json_object("value", "$.scale").cast("double")).first()[0]
        known = F.when(F.col("lag_168").isNotNull(), F.greatest(F.lit(0.0), F.col("prediction") * scale))
        rows = ML.load_gbt(f"{path}/horizon={h}").transform(rows).withColumn(f"forecast_{h}", known).drop("prediction")
    return rows.drop("features")


def feed_errors(scored: DataFrame) -> DataFrame:
    """Errors on the held-out rows of each horizon, beside those of always forecasting the mean train target."""
    def errors(h: int) -> DataFrame:
        rows = scored.select("split", F.col(f"target_{h}").alias("target"), F.col(f"forecast_{h}").alias("forecast")).where("target IS NOT NULL")
        constant = rows.where("split = 'train'").agg(F.avg("target").alias("constant"))
        return rows.where("split <> 'train'").crossJoin(constant).groupBy(F.lit(h).alias("horizon"), "split").agg(
            F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("target") - F.col("constant"))).alias("constant_mae"),
            F.avg(F.abs(F.col("target") - F.col("forecast"))).alias("mae"))

    return reduce(DataFrame.unionByName, map(errors, ML.HORIZONS))


def train_feed_models(spark: SparkSession, orders: str, sessions: str, target: str | None = None) -> DataFrame:
    """Train on the order feed at ``orders`` and the session feed at ``sessions``; returns their held-out errors.

    Below the new folder ``target`` stand the models of each feed and its hourly series with split and forecasts.
    """
    target = target or fresh_dir(spark, "feed-models")
    hourly = {"orders": FD.nanos_hourly(FD.clean_nanos_orders(FD.read_nanos_orders(spark, orders))),
              "sessions": FD.jsonl_hourly(FD.clean_jsonl_sessions(FD.read_jsonl_sessions(spark, sessions)))}
    results = []
    for feed, loads in hourly.items():
        frame = series_frame(loads, monthly=feed == "orders").checkpoint()
        fit_series_models(frame, f"{target}/{feed}/models")
        columns = [f"{kind}_{h}" for kind in ("target", "forecast") for h in ML.HORIZONS]
        with_forecasts(frame, f"{target}/{feed}/models").select("series.*", "event_hour", "load_kwh", "split", *columns).write.parquet(
            f"{target}/{feed}/hourly")
        results.append(feed_errors(spark.read.parquet(f"{target}/{feed}/hourly")).select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, results)
