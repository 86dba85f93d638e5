"""Publishing: a valid bundle moves the latest pointer; an invalid one fails and leaves it alone."""

import pytest

from gridlytics.plans.io_jobs import PublishError, has_each_key_once, latest_generation, publish_bundle
from gridlytics.session import fresh_dir


def test_invalid_bundle_does_not_move_the_pointer(spark):
    root = fresh_dir(spark, "publish-test")
    ok = {"overview": spark.createDataFrame([(1, 2.0)], "a int, b double")}
    out = publish_bundle(spark, ok, {"overview": True}, root, "run-1").collect()
    assert out[0].valid and out[0].rows == 1
    assert latest_generation(spark, root).first().run_id == "run-1"
    bad = {"overview": spark.createDataFrame([(1, 2.0)], "a int, b double"),
           "forecast": spark.createDataFrame([(1, 1), (1, 1)], "station_id int, step int")}
    with pytest.raises(PublishError):
        publish_bundle(spark, bad, {"overview": True, "forecast": False}, root, "run-2")
    assert latest_generation(spark, root).first().run_id == "run-1"


def test_sections_need_rows_and_unique_keys(spark):
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "station_id int")
    assert has_each_key_once(rows(1, 2, None), ["station_id"])
    assert not has_each_key_once(rows(1, 1), ["station_id"])
    assert not has_each_key_once(rows(), ["station_id"])
