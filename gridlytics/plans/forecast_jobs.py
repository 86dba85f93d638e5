"""Forecasting jobs over the station-hour panel of one folder.

Splits: train before 5 May 2025, validation from 5 to 19 May, test from 19 May to 1 June.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators import features as FT
from gridlytics.operators import forecast as M
from gridlytics.operators import reports as R
from gridlytics.plans.lake import Lake
from gridlytics.session import shared_dir


class ForecastPlan:
    """Shared sub-plans of the forecasting jobs for one folder."""

    def __init__(self, spark: SparkSession, folder: str, materialize: bool = False):
        self.lake = Lake(spark, folder, materialize=materialize)
        self._series = None

    @property
    def series(self) -> DataFrame:
        """The station-hour load series, checkpointed on first use: it is small (three columns per
        station hour) and every forecasting plan reads it several times."""
        if self._series is None:
            shared_dir(self.lake.spark)
            self._series = self.lake.hourly.select("station_id", "event_hour", "load_kwh").checkpoint(eager=True)
        return self._series

    def origins(self) -> DataFrame:
        return M.forecast_origins(self.series, M.TEST_START)

    def last_origins(self) -> DataFrame:
        o = self.origins()
        return o.groupBy("station_id").agg(F.max("_o").alias("_o"))

    def baselines(self) -> DataFrame:
        return M.baseline_forecast(self.series, self.origins())

    def latest_baselines(self) -> DataFrame:
        return M.baseline_forecast(self.series, self.last_origins())

    def backtest(self, start, end) -> DataFrame:
        return M.rolling_backtest(self.series, start, end)

    def validation(self) -> DataFrame:
        return self.backtest(M.VALIDATION_START, M.TEST_START)

    def test(self) -> DataFrame:
        return self.backtest(M.TEST_START, M.TEST_END)

    def champions(self) -> DataFrame:
        metrics = M.regression_metrics(self.validation(), ["station_id", "candidate"])
        return M.select_champion(metrics)

    def champion_points(self) -> DataFrame:
        champ = self.champions().select("station_id", F.col("champion").alias("kind"))
        return self.latest_baselines().join(champ, ["station_id", "kind"], "left_semi")

    def intervals(self) -> DataFrame:
        residuals = M.champion_rows(self.validation(), self.champions())
        return M.prediction_intervals(self.champion_points(), residuals)

    def features(self) -> DataFrame:
        return FT.build_load_features(self.lake.hourly)

    def targets(self) -> DataFrame:
        return FT.horizon_targets(self.features())

    def day_metrics(self) -> DataFrame:
        day = self.baselines().filter(F.col("kind") == "day")
        rows = M.with_actuals(day, self.series)
        return M.regression_metrics(rows, ["station_id"], "actual", "forecast_kwh")

    def occupancy(self) -> DataFrame:
        points = self.latest_baselines().filter(F.col("kind") == "week8")
        return M.occupancy_forecast(points, self.lake.snapshots, self.lake.stations)


def baseline_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastPlan(spark, folder).baselines()


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastPlan(spark, folder).test()


def select_champion(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastPlan(spark, folder).champions()


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastPlan(spark, folder).day_metrics()


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastPlan(spark, folder).intervals().drop("origin")


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of test hours whose load lies in the champion's band from validation residuals; it should be near 80%."""
    plan = ForecastPlan(spark, folder)
    champions = plan.champions()
    return M.interval_coverage(M.champion_rows(plan.test(), champions), M.champion_rows(plan.validation(), champions))


def backtest_blocks(spark: SparkSession, folder: str) -> DataFrame:
    plan = ForecastPlan(spark, folder)
    return M.backtest_blocks(M.champion_rows(plan.test(), plan.champions()))


def gap_safe_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return M.gap_safe_baseline(ForecastPlan(spark, folder).series)


def build_load_features(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastPlan(spark, folder).features().select(
        "station_id", "event_hour", "load_kwh", "lag_1", "lag_24", "lag_168", "rolling_mean_24", "baseline_8week",
        "split",
    )


def horizon_targets(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastPlan(spark, folder).targets()


def sequence_samples(spark: SparkSession, folder: str) -> DataFrame:
    plan = ForecastPlan(spark, folder)
    return FT.sequence_samples(plan.lake.hourly, plan.targets())


def occupancy_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ForecastPlan(spark, folder).occupancy()


def reconcile_forecast(spark: SparkSession, folder: str) -> DataFrame:
    plan = ForecastPlan(spark, folder)
    curve = plan.intervals()
    gap = M.gap_safe_baseline(plan.series, horizons=(24,))
    totals = gap.join(curve.select("station_id", F.col("origin").alias("event_hour")).distinct(),
                      ["station_id", "event_hour"], "left_semi").select("station_id", F.col("baseline_kwh").alias("total_kwh"))
    return M.reconcile_forecast(curve, totals)


def validate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    plan = ForecastPlan(spark, folder)
    points = plan.intervals().withColumn("time", F.timestamp_add("HOUR", F.col("step") - 1, F.col("origin")))
    return M.validate_forecast(points, plan.lake.stations)


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.forecast_summary(ForecastPlan(spark, folder).latest_baselines())


def low_congestion_stations(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return M.low_congestion_stations(ForecastPlan(spark, folder).occupancy(), k)


def forecast_health_rank(spark: SparkSession, folder: str) -> DataFrame:
    plan = ForecastPlan(spark, folder)
    health = R.station_health_rank(plan.lake.hourly, plan.lake.data_day)
    return M.forecast_health_rank(plan.day_metrics(), health)


def weekday_profile_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return M.weekday_profile_forecast(Lake(spark, folder).snapshots)


def evaluate_load_models(spark: SparkSession, folder: str) -> DataFrame:
    """Test-split metrics per candidate over stations, plus the selected champions."""
    plan = ForecastPlan(spark, folder)
    per_station = M.regression_metrics(plan.test(), ["station_id", "candidate"])
    per_candidate = M.combine_metrics(per_station, ["candidate"])
    champ = plan.champions().select("station_id", F.col("champion").alias("candidate"))
    selected = M.combine_metrics(
        per_station.join(champ, ["station_id", "candidate"], "left_semi").withColumn("candidate", F.lit("selected")),
        ["candidate"],
    )
    return per_candidate.unionByName(selected)
