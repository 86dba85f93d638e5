"""Zero-filled hours of a series."""

import datetime as dt

from gridlytics.operators.allocation import densify_hours


def test_fill_spans_months_on_request_and_keeps_unknown_stations(spark):
    first, last = dt.datetime(2025, 3, 31, 22), dt.datetime(2025, 4, 1, 1)
    series = spark.createDataFrame([("a", first, 2.0), ("a", last, 3.0), (None, first, 4.0)],
                                   "station_id string, event_hour timestamp_ntz, load_kwh double")
    load = lambda df, key: [r.load_kwh for r in df.orderBy("event_hour").collect() if r.station_id == key]
    assert load(densify_hours(series), "a") == [2.0, 3.0]
    whole = densify_hours(series, monthly=False)
    assert load(whole, "a") == [2.0, 0.0, 0.0, 3.0]
    assert load(whole, None) == [4.0]
