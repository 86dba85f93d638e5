"""Written load layers, their audit, and the health of a run."""

import pytest
from gridlytics.plans.io_jobs import run_health_summary, summarise_run


def test_health_follows_the_stages(spark):
    def status(stage="SUCCESS", violations=0, degraded=False):
        stages = spark.createDataFrame([("a", "SUCCESS", 5), ("b", stage, None)], "stage string, status string, rows bigint")
        report = spark.createDataFrame([("WARN", 3), ("ERROR", 2), ("INFO", 9)], "severity string, failed_rows bigint")
        winners = spark.createDataFrame([("baseline", False), ("gbt", degraded)], "winner string, test_degraded boolean")
        row = summarise_run(stages, report, violations, winners).first()
        assert (row.stages, row.written_rows, row.warning_rows, row.error_rows, row.fallback_models) == (2, 5, 3, 2, 1)
        return row.status

    assert status() == "SUCCESS"
    assert status(stage="FAILED") == status(violations=1) == status(degraded=True) == "DEGRADED"
