"""Late sessions merged into a written load layer."""

import datetime

from pyspark.sql import functions as F

from gridlytics.plans.delivery_jobs import merge_sessions, read_load
from gridlytics.plans.lake import Lake


def files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def by_station_and_date(lake):
    """Orders and load per station and date of the whole panel, computed anew."""
    load = lake.hourly.groupBy("station_id", "dt").agg(F.sum("load_kwh").alias("kwh"))
    orders = lake.sessions.groupBy("station_id", F.to_date("created").alias("dt")).agg(F.count("*").alias("orders"))
    return {(r.station_id, r.dt): (r.orders or 0, r.kwh or 0.0) for r in load.join(orders, ["station_id", "dt"], "full").collect()}


def test_late_sessions_change_only_their_dates(spark, sf0001, tmp_path):
    raw = Lake(spark, sf0001).raw("session")
    late = F.coalesce((F.to_date("created") >= F.lit("2025-05-31")) | (
        (F.to_date("created") == F.lit("2025-05-20")) & (F.col("session_id") % 3 == 0)), F.lit(False))
    first = raw.where(~late)
    again = first.where((F.to_date("created") == F.lit("2025-04-15")) & (F.col("session_id") % 3 == 0))
    second = raw.where(late).unionByName(again)
    assert again.count() and raw.where(late).count()

    root = f"{tmp_path}/layer"
    merge_sessions(spark, sf0001, first, root)
    written = files(tmp_path / "layer")
    before = Lake(spark, sf0001, replaced={"session": first})
    assert read_load(spark, root).count() == before.hourly.count()

    changes = merge_sessions(spark, sf0001, second, root).collect()
    now = files(tmp_path / "layer")
    assert written.items() <= now.items()
    dates = {f.rsplit("dt=", 1)[1][:10] for f in now.keys() - written.keys() if "dt=" in f}
    assert dates == {str(r.event_date) for r in changes} and {"2025-04-15", "2025-05-20", "2025-05-31"} <= dates and len(dates) < 8

    after = Lake(spark, sf0001, replaced={"session": first.unionByName(second)})
    layer, expected = read_load(spark, root), after.hourly
    rounded = lambda df: df.select("station_id", "event_hour", "dt", "orders", "users", "snapshots", F.round("load_kwh", 6), F.round("revenue", 6))
    assert rounded(layer).exceptAll(rounded(expected)).isEmpty() and rounded(expected).exceptAll(rounded(layer)).isEmpty()

    old, new = by_station_and_date(before), by_station_and_date(after)
    found = {(r.station_id, r.event_date): r for r in changes}
    assert len(found) == len(changes)
    for key in old.keys() | new.keys():
        (n0, kwh0), (n1, kwh1) = old.get(key, (0, 0.0)), new.get(key, (0, 0.0))
        if key in found:
            r = found[key]
            assert (r.orders_before, r.orders_after) == (n0, n1)
            assert abs(r.kwh_before - kwh0) < 1e-6 and abs(r.kwh_after - kwh1) < 1e-6
        else:
            assert n0 == n1 and abs(kwh0 - kwh1) < 1e-6

    repeated = merge_sessions(spark, sf0001, second.orderBy("session_id"), root).collect()
    assert sorted(repeated) == sorted(changes) and files(tmp_path / "layer") == now


def test_an_empty_delivery_changes_nothing(spark, sf0001, tmp_path):
    raw = Lake(spark, sf0001).raw("session").where(F.col("created") < F.lit(datetime.datetime(2025, 3, 10)).cast("timestamp_ntz"))
    merge_sessions(spark, sf0001, raw, f"{tmp_path}/layer")
    hours = read_load(spark, f"{tmp_path}/layer").count()
    assert merge_sessions(spark, sf0001, raw.limit(0), f"{tmp_path}/layer").isEmpty()
    assert read_load(spark, f"{tmp_path}/layer").count() == hours
