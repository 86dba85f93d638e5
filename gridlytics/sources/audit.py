"""Audit of a run: what each stage wrote and whether it passed its checks.

Counts are observed while a stage writes, so auditing reads nothing a second time.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from gridlytics.sources.layers import write_layer

SUCCESS, FAILED = "SUCCESS", "FAILED"
SCHEMA = "stage string, status string, rows bigint, facts string, finished_at string"


class RunAudit:
    """Append-only audit rows of one run, below its folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/audit"

    def add(self, stage: str, passed: bool = True, rows: int | None = None, **facts) -> None:
        row = (stage, SUCCESS if passed else FAILED, rows, json.dumps(facts, default=str), datetime.now(timezone.utc).isoformat())
        self.spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").json(self.path)

    def write(self, stage: str, df: DataFrame, path: str, date_col: str | None = None) -> DataFrame:
        """Write a layer, by date if it has one, and note how many rows went into it; returns the written layer."""
        seen = Observation(stage)
        write_layer(df.observe(seen, F.count(F.lit(1)).alias("rows")), path, date_col)
        self.add(stage, rows=seen.get["rows"])
        dated = [StructField("dt", DateType())] if date_col and "dt" not in df.columns else []
        return self.spark.read.schema(StructType(df.schema.fields + dated)).parquet(path)  # an empty layer has no files

    def rows(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).json(self.path)
