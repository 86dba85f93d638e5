"""Finished-order revenue by end date and station, kept current from the order stream.

The aggregation runs in update mode: a trigger writes only the days and stations that its orders
change. Readers take the newest figures of each. From time to time the current result is written as a
whole, so that they needn't read all earlier changes. The state is one row per date and station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.functions.codes import ORDER_FINISHED
from gridlytics.session import fresh_dir
from gridlytics.streaming.common import parquet_stream, read_batches, run_until_idle, table_files, write_batch

RESULT_SCHEMA = "dt date, station_id bigint, orders bigint, revenue double"
#: Batches between two writes of the whole result.
COMPACT_EVERY = 50


def live_kpis(orders: DataFrame) -> DataFrame:
    """The streaming aggregation (also valid on a batch frame)."""
    done = orders.filter((F.col("status") == ORDER_FINISHED) & F.col("end_time").isNotNull())
    return done.groupBy(F.to_date("end_time").alias("dt"), "station_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")
    )


def current_kpis(spark: SparkSession, work: str) -> DataFrame:
    """The result so far: the last whole one and the changes written since."""
    whole = read_batches(spark, f"{work}/whole", RESULT_SCHEMA)
    upto = whole.agg(F.max("batch_id")).first()[0]
    upto = -1 if upto is None else upto
    rows = read_batches(spark, f"{work}/changes", RESULT_SCHEMA, F.col("batch_id") > upto).unionByName(whole.where(F.col("batch_id") == upto))
    newest = rows.groupBy("dt", "station_id").agg(F.max_by(F.struct("orders", "revenue"), "batch_id").alias("newest"))
    return newest.select("dt", "station_id", "newest.*")


def run_live_kpis(spark: SparkSession, folder: str, pattern: str, work: str, compact_every: int = COMPACT_EVERY,
                  max_files: int | None = 1) -> DataFrame:
    """Run the stream over the matching files of ``folder`` until idle; results stand below ``work``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/changes", batch_id)
        if (batch_id + 1) % compact_every == 0:
            write_batch(current_kpis(spark, work), f"{work}/whole", batch_id)

    stream = live_kpis(parquet_stream(spark, folder, pattern, max_files))
    run_until_idle(stream.writeStream.outputMode("update").foreachBatch(publish), f"{work}/checkpoint")
    return current_kpis(spark, work)


def stream_live_kpis(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "live-kpis")
    run = lambda: run_live_kpis(spark, table_files(folder, "charge_orders"), "*", work, max_files=None)
    run()
    # A second start on the same checkpoint finds nothing new and leaves the result unchanged.
    return run()
