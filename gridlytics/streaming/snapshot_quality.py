"""Station snapshots tagged as they arrive: ERROR rows to quarantine, clean rows repaired.

Rules: required, snapshot_domain, foreign_key (against the station table) and duplicate. A station and
time that arrives more than once is a duplicate with all its copies. A copy may come when the first one
is already written as clean: the clean row is then withdrawn, and its raw row goes to quarantine too.

Written rows never change. A withdrawal is a row of its own, and readers leave withdrawn rows out.
Everything is written by date, so a batch reads earlier keys only of the dates that occur in it. A
replayed batch compares with strictly earlier batches and so decides as it did the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators import quality as Q
from gridlytics.session import fresh_dir
from gridlytics.sources.tables import Tables
from gridlytics.streaming.common import parquet_stream, read_batches, run_until_idle, table_files, write_batch

KEY = ["station_id", "record_time"]
KEYS_SCHEMA = "station_id bigint, record_time timestamp_ntz, dt date"
REPAIRED = ["in_use", "idle", "fault", "fault_raw", "idle_raw", "conflict"]


def classify_batch(batch: DataFrame, stations: DataFrame, seen: DataFrame) -> DataFrame:
    """Tag one micro-batch; ``seen`` holds the keys of earlier batches."""
    rows = Q.with_key_count(Q.look_up(batch, "station", stations, "station_id"), KEY, "_copies")
    rows = rows.join(seen.select(*KEY).distinct().withColumn("_seen", F.lit(True)), KEY, "left")
    rules = [r for r in Q.rules_for("snapshot") if r.rule_id in ("required", "snapshot_domain", "foreign_key")]
    rules.append(Q.Rule("duplicate", Q.ERROR, (F.col("_copies") > 1) | F.col("_seen").isNotNull()))
    return Q.tag_rules(rows, rules)


def run_snapshot_quality(spark: SparkSession, folder: str, pattern: str, stations: DataFrame, work: str,
                         max_files: int | None = 1) -> None:
    """Run the stream over the matching files of ``folder`` until idle; its sinks stand below ``work``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("dt", F.to_date("record_time")).persist()
        dates = [r.dt for r in batch.select("dt").distinct().collect()]
        earlier = F.col("dt").isin([d for d in dates if d is not None]) & (F.col("batch_id") < batch_id)
        known = lambda name, schema=KEYS_SCHEMA: read_batches(spark, f"{work}/{name}", schema, earlier)

        tagged = classify_batch(batch, stations, known("seen")).persist()
        good, bad = Q.split_quarantine(tagged)
        raw = F.to_json(F.struct(*[c for c in batch.columns if c != "dt"])).alias("raw_row")
        write = lambda rows, name: write_batch(rows, f"{work}/{name}", batch_id, by=("dt",))
        write(Q.repair_capacity(good.withColumn("raw_row", raw)).select(*KEY, "dt", *REPAIRED, "raw_row"), "clean")

        again = batch.select(*KEY).distinct()
        withdrawn = known("clean", f"{KEYS_SCHEMA}, raw_row string").join(again, KEY, "left_semi").join(
            known("withdrawn"), KEY, "left_anti").select(*KEY, "dt", "raw_row").persist()
        write(withdrawn.drop("raw_row"), "withdrawn")
        duplicate = F.array(F.lit("duplicate"))
        write(bad.select(*KEY, "dt", raw, "quality_flags", "error_rules").unionByName(
            withdrawn.withColumns({"quality_flags": duplicate, "error_rules": duplicate})), "quarantine")
        write(batch.select(*KEY, "dt").distinct(), "seen")
        for rows in (withdrawn, tagged, batch):
            rows.unpersist()

    run_until_idle(parquet_stream(spark, folder, pattern, max_files).writeStream.foreachBatch(handle), f"{work}/checkpoint")


def clean_snapshots(spark: SparkSession, work: str) -> DataFrame:
    """Repaired rows that no later copy has withdrawn."""
    schema = KEYS_SCHEMA + ", in_use int, idle int, fault int, fault_raw int, idle_raw int, conflict boolean"
    return read_batches(spark, f"{work}/clean", schema).join(read_batches(spark, f"{work}/withdrawn", KEYS_SCHEMA), KEY, "left_anti").select(
        *KEY, *REPAIRED)


def quarantined_snapshots(spark: SparkSession, work: str) -> DataFrame:
    """Raw rows with an ERROR, as JSON, and the rules they break."""
    schema = KEYS_SCHEMA + ", raw_row string, quality_flags array<string>, error_rules array<string>"
    return read_batches(spark, f"{work}/quarantine", schema).select(*KEY, "raw_row", "quality_flags", "error_rules")


def stream_snapshot_quality(spark: SparkSession, folder: str) -> DataFrame:
    work, stations = fresh_dir(spark, "snapshot-quality"), Tables(spark, folder).stations
    run = lambda: run_snapshot_quality(spark, table_files(folder, "station_snapshots"), "*", stations, work, max_files=None)
    run()
    # A second start on the same checkpoint finds nothing new and leaves the result unchanged.
    run()
    return clean_snapshots(spark, work).select(*KEY, "in_use", "idle", "fault")
