"""Money and booking rules on hand-made events."""

import datetime as dt

import pandas as pd

from gridlytics.operators.ledger import rate_meter_readings, reservation_conflicts, screen_start_requests, wallet_ledger

T = dt.datetime
READING = "order_id long, seq int, sim_minute int, reading_time timestamp_ntz, energy_kwh double, power_kw double, pile_fault int"
ORDER = "id long, user_id long, target_type int, target_value double, price_snapshot double"


def test_bills_stay_within_the_balance(spark):
    readings = spark.createDataFrame([(o, s, s, T(2025, 3, 3), 2.0, 7.0, 0) for o in (1, 2, 3) for s in (1, 2)], READING)
    orders = spark.createDataFrame([(1, 5, 1, 4.0, 1.0), (2, 6, 0, None, 1.0), (3, 7, 1, 3.0, 1.0)], ORDER)
    users = spark.createDataFrame([(5, 3.5), (6, -2.0), (7, 100.0)], "id long, balance double")
    bills = {r.order_id: (r.energy_kwh, r.amount, r.finish_type) for r in rate_meter_readings(readings, orders, users).collect()}
    assert bills == {1: (3.5, 3.5, "balance"), 2: (0.0, 0.0, "balance"), 3: (3.0, 3.0, "target")}


def test_repeated_topup_counts_once(spark):
    events = spark.createDataFrame([(1, 5, "topup", None, 10.0, T(2025, 3, 3)), (2, 5, "topup", None, 10.0, T(2025, 3, 3)),
                                    (3, 5, "debit", 8, 4.0, T(2025, 3, 4))],
                                   "id long, user_id long, kind string, order_id long, amount double, create_time timestamp_ntz")
    users = spark.createDataFrame([(5, 0, 6.0)], "id long, status int, balance double")
    orders = spark.createDataFrame([(8, 4.0)], "id long, amount double")
    ledger = {r.id: (r.accepted, r.reason, r.balance_after) for r in wallet_ledger(events, users, orders).collect()}
    assert ledger == {1: (True, None, 10.0), 2: (False, "duplicate", 10.0), 3: (True, None, 6.0)}


def test_users_of_one_task_have_wallets_of_their_own(spark):
    """Made-up events; the large order id needs all its digits, also beside events without an order."""
    large = 2**60 + 1
    events = spark.createDataFrame([(u * 10 + i, u, *e, T(2025, 3, 3 + i)) for u in (5, 6, 7) for i, e in enumerate(
        [("topup", None, 10.0 * u), ("debit", large, 55.0), ("refund", large, 4.0), ("refund", large, 4.0)])],
        "id long, user_id long, kind string, order_id long, amount double, create_time timestamp_ntz").coalesce(1)
    users = spark.createDataFrame([(5, 0, 0.0), (6, 0, 0.0)], "id long, status int, balance double")
    found = wallet_ledger(events, users, spark.createDataFrame([(large, 4.0)], "id long, amount double")).collect()
    assert {r.order_id for r in found} == {None, large}
    assert {r.id: r.reason for r in found if r.reason} == {51: "overdraw", 53: "refund_exceeds_order", 63: "refund_exceeds_order",
                                                           73: "refund_exceeds_order"}
    assert {r.id: r.balance_after for r in found if r.id % 10 == 3} == {53: 54.0, 63: 9.0, 73: 19.0}


def test_past_booking_does_not_block_its_user(spark):
    rows = [(1, 7, T(2025, 3, 3, 8), dt.date(2025, 3, 3), "10:00", "11:00"), (2, 7, T(2025, 3, 3, 9), dt.date(2025, 3, 3), "12:00", "13:00"),
            (3, 7, T(2025, 3, 4, 8), dt.date(2025, 3, 4), "10:00", "11:00")]
    bookings = spark.createDataFrame([(i, u, 1, 1, c, d, a, b) for i, u, c, d, a, b in rows],
                                     "id long, user_id long, pile_id long, type int, create_time timestamp_ntz, reserve_date date, "
                                     "reserve_start string, reserve_end string")
    assert {r.reservation_id: r.reason for r in reservation_conflicts(bookings).collect()} == {1: None, 2: "duplicate_booking", 3: None}


def test_refused_requests_hold_no_pile(spark):
    at = lambda hour, minute=0: T(2025, 3, 3, hour, minute)
    rows = [(1, 5, 1, at(8), at(10), 1), (2, 6, 1, at(8, 30), at(9, 30), 1), (3, 7, 1, at(9), at(9, 10), 1),
            (4, None, 2, at(8), at(12), 1), (5, 6, 2, at(9, 40), None, 3), (6, 7, 2, at(9, 50), at(10), 1)]
    requests = spark.createDataFrame([(*r, 0, None) for r in rows],
                                     "id long, user_id long, pile_id long, start_time timestamp_ntz, end_time timestamp_ntz, "
                                     "status int, target_type int, target_value double")
    users = spark.createDataFrame([(5, 1, 9.0), (6, 0, 9.0), (7, 0, 9.0)], "id long, status int, balance double")
    piles = spark.createDataFrame([(1, 0), (2, 0)], "id long, status int")
    reasons = {r.request_id: r.reason for r in screen_start_requests(requests, users, piles).collect()}
    assert reasons == {1: "frozen_user", 2: None, 3: "pile_busy", 4: "unknown_user", 5: None, 6: None}
