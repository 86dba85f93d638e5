"""Billing by the price when energy is drawn."""

import datetime

import pytest

from gridlytics.operators.business import price_lookup, tariff_what_if

RULES = "id long, station_id long, period int, start_time string, end_time string, price double, service_fee double"


def day(d, h, m=0):
    return datetime.datetime(2025, 3, d, h, m)


def test_price_of_each_hour_counts(spark):
    rules = spark.createDataFrame([(1, 1, 1, "00:00", "12:00", 0.9, 0.1), (2, 1, 2, "12:00", "24:00", 2.9, 0.1),
                                   (3, 2, 1, "08:00", "09:00", None, 0.1)], RULES)
    stations = spark.createDataFrame([(1, 9.0), (2, 2.0)], "station_id long, price double")
    sessions = spark.createDataFrame([
        (1, 4.0, 0.0, day(3, 11), day(3, 13)),  # one hour before noon, one after
        (1, 48.0, 5.0, day(3, 12), day(5, 12)),  # two whole days
        (2, 3.0, 1.0, day(3, 23), day(4, 2)), (3, 7.0, None, day(3, 1), day(3, 2)),  # one price all day; no tariff at all
    ], "station_id long, kwh_total double, charging_fees double, created timestamp_ntz, ended timestamp_ntz")
    found = {r.station_id: tuple(r)[1:] for r in tariff_what_if(sessions, rules, stations).collect()}
    assert found[1] == pytest.approx((52.0, 5.0, 4 * 1.0 + 48 * 3.0, 4 * 2.0 + 48 * 2.0))
    assert found[2] == pytest.approx((3.0, 1.0, 6.0, 6.0))
    assert found[3] == (7.0, None, 7.0, 7.0)


def test_choice_of_the_band(spark):
    rules = spark.createDataFrame([
        (5, 1, 2, "00:00", "10:00", 1.0, 0.0), (6, 1, 1, "08:00", "09:00", 2.0, 0.0), (4, 1, 1, "08:00", "09:30", 3.0, 0.0),
        (7, 1, 3, "x", "y", 8.0, 0.0)], RULES)
    stations = spark.createDataFrame([(1, 9.0), (2, 4.0)], "station_id long, price double")
    orders = spark.createDataFrame([(1, 1, day(3, 7)), (2, 1, day(3, 8)), (3, 1, day(3, 20)), (4, 2, day(3, 8)), (5, 3, day(3, 8)), (6, 1, None)],
                                   "id long, station_id long, start_time timestamp_ntz")
    assert {r.order_id: r.unit_price for r in price_lookup(orders, rules, stations).collect()} == {1: 1.0, 2: 3.0, 3: 1.0, 4: 4.0, 5: 1.0}
