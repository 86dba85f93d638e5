"""Ingestion, sampling, catalog registration, report publication and run-health jobs."""

from __future__ import annotations

import datetime
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators import panel as P
from gridlytics.operators.allocation import densify_hours
from gridlytics.operators import reports as R
from gridlytics.plans import forecast_jobs, load_jobs, quality_jobs
from gridlytics.plans.demand_jobs import demand_summary
from gridlytics.plans.lake import Lake
from gridlytics.plans.model_jobs import forecast_direct_load
from gridlytics.session import fresh_dir
from gridlytics.sources import archives as AR
from gridlytics.sources import feeds as FD
from gridlytics.sources.audit import SUCCESS, RunAudit
from gridlytics.sources.layers import write_layer
from gridlytics.sources.tables import DATE_COLUMN, LAKE_TABLES, Tables

# --- ingestion -------------------------------------------------------------------------------------


def ingest_archives(spark: SparkSession, pattern: str, raw_dir: str, manifest_dir: str, run_date: str,
                    audit_dir: str | None = None) -> DataFrame:
    """Extract the lake sources from ZIP archives into ``raw_dir/run_date=<d>/source=<s>``.

    Fails, writing nothing, on a missing, repeated or unreadable member, or when a file name already
    in the manifest arrives with other bytes. Returns the manifest rows of this run.
    """
    manifest = AR.archive_manifest(spark, pattern).persist()
    problems = manifest.filter(F.col("error").isNotNull()).collect()
    if problems:
        raise AR.ArchiveError("; ".join(f"{r.file_name}: {r.error}" for r in problems))
    missing = set(LAKE_TABLES) - {r.source for r in manifest.select("source").distinct().collect()}
    if missing:
        raise AR.ArchiveError(f"missing archives for {sorted(missing)}")
    try:
        previous = spark.read.parquet(manifest_dir).select("file_name", F.col("sha256").alias("_prev"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # only a first run has no manifest yet
            raise
        previous = spark.createDataFrame([], "file_name string, _prev string")
    known = previous.groupBy("file_name").agg(F.collect_set("_prev").alias("_prev"))
    checked = manifest.join(known, "file_name", "left")
    changed = checked.filter(F.col("_prev").isNotNull() & ~F.array_contains("_prev", F.col("sha256"))).collect()
    if changed:
        raise AR.ArchiveError("changed bytes under a known name: " + ", ".join(r.file_name for r in changed))
    # Each ingestion writes a new folder; earlier raw files are never replaced.
    target = f"{raw_dir.rstrip('/')}/run_date={run_date}/run={uuid.uuid4().hex[:12]}"
    lines = AR.archive_lines(spark, pattern)
    lines.repartition("source", "file").sortWithinPartitions("source", "file", "line_no").select(
        "source", "file", "line").write.partitionBy("source", "file").text(target)
    counts = []
    for source in LAKE_TABLES:
        n = AR.contract_csv_scan(spark, f"{target}/source={source}", source).count()
        counts.append((source, n))
    rows = spark.createDataFrame(counts, "source string, row_count long")
    status = F.when(F.col("_prev").isNotNull(), "unchanged").otherwise("ingested")
    out = checked.join(rows, "source").select(
        "source", "file_name", "size_bytes", "sha256", "row_count", status.alias("status"),
        F.lit(run_date).alias("run_date"),
    )
    out = out.persist()
    out.write.mode("append").parquet(manifest_dir)
    if audit_dir:
        audit = spark.createDataFrame(
            [("ingest", run_date, "SUCCESS", datetime.datetime.now().isoformat(timespec="seconds"))],
            "stage string, run_date string, status string, finished_at string",
        )
        audit.write.mode("append").parquet(audit_dir)
    manifest.unpersist()
    return out.drop("run_date")


def prepare_nanos_feed(spark: SparkSession, path: str, work: str | None = None, busiest: int = 20) -> DataFrame:
    """Clean the nanosecond order feed; returns the reconciliation row (raw = clean + rejected +
    duplicates). When ``work`` is given, also writes rejected rows with reasons, counts per reason,
    the dense station-hour load of the clean rows, and the stations with the most load."""
    tagged = FD.clean_nanos_orders(FD.read_nanos_orders(spark, path))
    if work:
        tagged.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{work}/rejected")
        tagged.groupBy("reject_reason").count().write.parquet(f"{work}/reasons")
        densify_hours(FD.nanos_hourly(tagged), monthly=False).write.parquet(f"{work}/station_hourly")
        hourly = spark.read.parquet(f"{work}/station_hourly")
        loads = hourly.groupBy("station_id").agg(F.count(F.lit(1)).alias("hours"), F.sum("load_kwh").alias("load_kwh"))
        loads.orderBy(F.desc("load_kwh"), "station_id").limit(busiest).write.parquet(f"{work}/busiest_series")
    return FD.reconcile(tagged)


def prepare_jsonl_feed(spark: SparkSession, path: str, work: str | None = None) -> DataFrame:
    """Clean the JSON-lines session feed; returns one row per reject reason plus 'clean'. When
    ``work`` is given, writes clean sessions and their dense hourly load over active charging time."""
    tagged = FD.clean_jsonl_sessions(FD.read_jsonl_sessions(spark, path)).filter(~F.col("duplicate"))
    outcome = F.coalesce("reject_reason", F.lit("clean"))
    if work:
        tagged.filter(F.col("reject_reason").isNull()).write.parquet(f"{work}/sessions")
        densify_hours(FD.jsonl_hourly(tagged), monthly=False).write.parquet(f"{work}/station_hourly")
    return tagged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


# --- sampling and catalog ---------------------------------------------------------------------------


def referential_sample(spark: SparkSession, folder: str, station_ids: list[int] | None = None,
                       top: int = 5, out_dir: str | None = None) -> DataFrame:
    """A referentially complete cut: chosen stations, their sessions and snapshots, the battery rows
    of those sessions and all weather. Default choice: the ``top`` stations with most session rows."""
    t = Tables(spark, folder)
    if station_ids is None:
        per = t.sessions.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
        chosen = per.orderBy(F.desc("_n"), "station_id").limit(top).select("station_id")
    else:
        chosen = spark.createDataFrame([(int(s),) for s in station_ids], "station_id bigint")
    out = {
        "stations": t.stations.join(chosen, "station_id", "left_semi"),
        "charge_sessions": t.sessions.join(chosen, "station_id", "left_semi"),
        "station_snapshots": t.snapshots.join(chosen, "station_id", "left_semi"),
        "weather_days": t.weather,
    }
    out["bms_readings"] = t.bms.join(out["charge_sessions"].select("session_id"), "session_id", "left_semi")
    out_dir = out_dir or fresh_dir(spark, "sample")
    counts = []
    for name, df in out.items():
        df.write.parquet(f"{out_dir}/{name}.parquet")
        counts.append((name, spark.read.parquet(f"{out_dir}/{name}.parquet").count()))
    return spark.createDataFrame(counts, "table_name string, rows long")


class CatalogCountError(ValueError):
    """Raised when a registered table does not count the rows its files hold."""


def register_layers(spark: SparkSession, layers: dict[str, str], database: str | None = None) -> DataFrame:
    """External tables over date-partitioned layer folders; recovers partitions and checks counts."""
    rows = []
    for name, path in layers.items():
        table = f"{database}.{name}" if database else name
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
        catalog_rows = spark.table(table).count()
        file_rows = spark.read.parquet(path).count()
        if catalog_rows != file_rows:
            raise CatalogCountError(f"{table}: catalog counts {catalog_rows}, files hold {file_rows}")
        partitions = spark.table(table).select("dt").distinct().count()
        rows.append((name, partitions, catalog_rows))
    return spark.createDataFrame(rows, "table_name string, partitions long, rows long")


def write_lake_layers(spark: SparkSession, folder: str, root: str) -> dict[str, str]:
    """Write the clean layers and the load layers, each partitioned by date."""
    lake = Lake(spark, folder, materialize=True)
    layers = {}
    for source in lake.SOURCES:
        path = f"{root}/clean_{source}"
        write_layer(lake.clean(source).drop("quality_flags", "error_rules"), path, DATE_COLUMN[source])
        layers[f"clean_{source}"] = path
    hourly = lake.hourly
    load = {
        "station_quarter_load": P.station_quarter_load(P.allocate_clean_sessions(lake.sessions), lake.stations,
                                                        lake.snapshots, lake.weather),
        "station_hourly_load": hourly,
        "district_hourly_load": P.district_hourly(hourly),
        "station_daily_operation": P.station_daily(hourly),
    }
    for name, df in load.items():
        path = f"{root}/{name}"
        ts = "record_time" if name == "station_quarter_load" else ("dt" if name == "station_daily_operation" else "event_hour")
        write_layer(df.drop("dt") if ts != "dt" else df, path, ts)
        layers[name] = path
    return layers


def register_layer_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "layers")
    layers = write_lake_layers(spark, folder, root)
    register_layers(spark, layers)
    return register_layers(spark, layers)


# --- reports ----------------------------------------------------------------------------------------


def operation_reports(spark: SparkSession, folder: str, lake: Lake | None = None) -> dict[str, DataFrame]:
    lake = lake or Lake(spark, folder, materialize=True)
    hourly = lake.hourly
    rank = R.station_health_rank(hourly, lake.data_day)
    return {
        "operation_overview": R.operation_overview(hourly, lake.sessions, lake.stations, lake.data_day),
        "station_health_rank": rank,
        "district_map": R.district_map(rank, lake.stations),
        "operation_trend": R.operation_trend(hourly, lake.data_day),
        "load_factors": R.load_factors(hourly),
        "tariff_band_contribution": R.tariff_band_contribution(hourly),
        "station_alerts": R.station_alerts(rank),
        "user_visit_segments": R.user_visit_segments(lake.sessions),
        "load_discrepancy": R.load_discrepancy(hourly),
        "latest_device_status": R.latest_device_status(lake.snapshots),
        "quality_rollup": quality_jobs.Q.quality_rollup(lake.rule_report()),
    }


def build_operation_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the report tables and one JSON report document; return each report's row count."""
    out_dir = out_dir or fresh_dir(spark, "reports")
    counts = []
    for name, df in operation_reports(spark, folder).items():
        df.write.parquet(f"{out_dir}/{name}")
        counts.append((name, spark.read.parquet(f"{out_dir}/{name}").count()))
    doc = spark.createDataFrame(counts, "report string, rows long")
    doc.coalesce(1).write.json(f"{out_dir}/report_document")
    return doc


class PublishError(ValueError):
    """Raised when a bundle section is invalid; the latest pointer is left as it was."""


def publish_bundle(spark: SparkSession, sections: dict[str, DataFrame], checks: dict[str, bool], root: str,
                   run_id: str) -> DataFrame:
    """Write an immutable generation under ``root/generations/<run_id>`` in a common envelope, then
    append the pointer record that makes it the latest. Any invalid section fails before the pointer
    moves."""
    generated = datetime.datetime.now().isoformat(timespec="microseconds")
    gen = f"{root}/generations/{run_id}"
    rows = []
    for name, df in sections.items():
        enveloped = df.select(F.lit(run_id).alias("run_id"), F.lit(generated).alias("generated_at"),
                              F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("payload"))
        enveloped.write.json(f"{gen}/{name}")
        n = spark.read.json(f"{gen}/{name}").count()
        rows.append((name, n, bool(checks.get(name, True))))
    result = spark.createDataFrame(rows, "section string, rows long, valid boolean")
    if not all(v for _, _, v in rows):
        spark.createDataFrame([(run_id, generated, "FAILED")], "run_id string, generated_at string, status string") \
            .write.mode("append").json(f"{root}/attempts")
        raise PublishError(f"bundle {run_id} has invalid sections; the latest pointer was not moved")
    # The pointer is an append-only log; its newest record names the published generation, so
    # publishing never rewrites or removes an earlier pointer.
    pointer = spark.createDataFrame([(run_id, gen, generated)], "run_id string, path string, generated_at string")
    pointer.coalesce(1).write.mode("append").json(f"{root}/latest")
    return result


def latest_generation(spark: SparkSession, root: str) -> DataFrame:
    """The record of the most recently published generation under ``root``."""
    log = spark.read.json(f"{root}/latest")
    return log.orderBy(F.desc("generated_at"), F.desc("run_id")).limit(1)


#: Columns that tell the rows of each published section apart.
SECTION_KEYS = {
    "overview": ["data_day"], "stations": ["station_id"], "districts": ["district"], "trend": ["dt"],
    "quality": ["table_name", "severity"], "forecast": ["station_id", "step"],
    "demand": ["section", "weekday", "hour", "dt", "bin"],
}


def has_each_key_once(df: DataFrame, key: list[str]) -> bool:
    """Whether ``df`` has rows and no two of them share a key."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] == 1


def publish_report_bundle(spark: SparkSession, folder: str, root: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    run_id = run_id or datetime.datetime.now().strftime("%Y%m%d_%H%M%S_") + uuid.uuid4().hex[:6]
    root = root or fresh_dir(spark, "bundle")
    plan = forecast_jobs.ForecastPlan(spark, folder, materialize=True)
    reports = operation_reports(spark, folder, plan.lake)
    points = plan.intervals().withColumn("time", F.timestamp_add("HOUR", F.col("step") - 1, F.col("origin")))
    violations = forecast_jobs.M.validate_forecast(points, plan.lake.stations).count()
    sections = {
        "overview": reports["operation_overview"],
        "stations": reports["station_health_rank"],
        "districts": reports["district_map"],
        "trend": reports["operation_trend"],
        "quality": reports["quality_rollup"].checkpoint(),
        "forecast": points,
        "demand": demand_summary(spark, folder).checkpoint(),
    }
    checks = {name: has_each_key_once(df, SECTION_KEYS[name]) for name, df in sections.items()}
    checks["forecast"] &= violations == 0
    return publish_bundle(spark, sections, checks, root, run_id)


def summarise_run(stages: DataFrame, report: DataFrame, violations: int, winners: DataFrame) -> DataFrame:
    """One row on a run: SUCCESS, or DEGRADED if a stage failed, a forecast is invalid or a chosen model got worse.

    ``stages`` are its audit rows, ``report`` its rule report, and ``winners`` says which model forecasts each
    station and horizon. Falling back on a baseline is counted, but is no fault.
    """
    failed = lambda severity: F.coalesce(F.sum(F.when(F.col("severity") == severity, F.col("failed_rows"))), F.lit(0)).cast("bigint")
    parts = [
        stages.agg(F.count(F.lit(1)).alias("stages"), F.count_if(F.col("status") != SUCCESS).alias("failed_stages"),
                   F.coalesce(F.sum("rows"), F.lit(0)).alias("written_rows")),
        report.agg(failed("WARN").alias("warning_rows"), failed("ERROR").alias("error_rows")),
        winners.agg(F.count_if(F.col("winner") == "baseline").alias("fallback_models"), F.count_if("test_degraded").alias("degraded_models")),
    ]
    row = parts[0].crossJoin(parts[1]).crossJoin(parts[2]).withColumn("violations", F.lit(violations).cast("bigint"))
    degraded = (F.col("failed_stages") > 0) | (F.col("violations") > 0) | (F.col("degraded_models") > 0)
    return row.withColumn("status", F.when(degraded, "DEGRADED").otherwise("SUCCESS"))


def run_health_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the load stages and sum up how they went, from their audit rows, the rule report and the direct models."""
    target = target or fresh_dir(spark, "run")
    plan = forecast_jobs.ForecastPlan(spark, folder, materialize=True)
    try:
        load_jobs.write_station_load(plan.lake, target)
    except load_jobs.ConservationError:
        pass  # the audit has it, and the summary tells
    points = plan.intervals().withColumn("time", F.timestamp_add("HOUR", F.col("step") - 1, F.col("origin")))
    violations = forecast_jobs.M.validate_forecast(points, plan.lake.stations).count()
    return summarise_run(RunAudit(spark, target).rows(), plan.lake.rule_report(), violations, forecast_direct_load(plan))
