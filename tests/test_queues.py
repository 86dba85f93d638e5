"""Idle piles go to the next in line, and the bookings change accordingly."""

import datetime

from gridlytics.operators.queues import apply_heads, queue_heads

NOW = datetime.datetime(2025, 6, 1)
SCHEMA = """id bigint, user_id bigint, pile_id bigint, type int, status int, create_time timestamp_ntz, assign_time timestamp_ntz,
            expire_time timestamp_ntz, note string"""


def at(seconds):
    return NOW + datetime.timedelta(seconds=seconds)


def test_heads_and_new_state(spark):
    piles = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, 0), (5, 0), (6, 0), (7, None)], "id bigint, status int")
    rows = [
        (10, 1, 1, 0, 0, None, None, None, "undated entries come last"), (11, 2, 1, 0, 0, at(-50), None, None, "later id, same time"),
        (9, 3, 1, 0, 0, at(-50), None, None, "head"), (12, 4, 1, 0, 1, at(-90), at(-40), at(-10), "overdue"),
        (20, 5, 2, 0, 0, at(-50), None, None, "pile still held"), (21, 6, 2, 0, 1, at(-90), at(-10), at(1), "holder"),
        (30, 7, 3, 0, 0, at(-50), None, None, "pile in use"), (40, 8, 4, 1, 0, at(-50), None, None, "appointment"),
        (50, 3, 5, 0, 0, None, None, None, "head"), (51, 9, 5, 0, 1, at(-90), at(-30), at(0), "overdue"),
        (52, 9, 5, 1, 1, at(-90), at(-30), at(99), "appointments do not hold"), (53, 9, 5, 0, 1, at(-90), None, None, "no deadline"),
        (70, 1, 7, 0, 0, at(-5), None, None, "pile without a status"), (80, 1, 8, 0, 0, at(-5), None, None, "unknown pile"),
    ]
    reservations = spark.createDataFrame(rows, SCHEMA)
    heads = queue_heads(piles, reservations, NOW)
    assert {tuple(r) for r in heads.collect()} == {(1, 9, 3, at(30), 2), (5, 50, 3, at(30), 0)}
    after = apply_heads(reservations, heads, NOW)
    assert after.schema == reservations.schema
    expected = {r[0]: r for r in rows}
    for i in (9, 50):
        expected[i] = (*expected[i][:4], 1, expected[i][5], NOW, at(30), "head")
    for i in (12, 51):
        expected[i] = (*expected[i][:4], 3, *expected[i][5:])
    assert {r.id: tuple(r) for r in after.collect()} == expected
    # Nobody gets a pile twice: the new holders keep it until their deadline.
    assert {r.reservation_id for r in queue_heads(piles, after, at(29)).collect()} == {20}
    assert {r.reservation_id for r in queue_heads(piles, after, at(30)).collect()} == {20, 11}


def test_job_writes_the_new_bookings(spark, sf0001, tmp_path):
    from gridlytics.plans.business_jobs import assign_queue_heads
    from gridlytics.sources.tables import Tables

    heads = assign_queue_heads(spark, sf0001, target=f"{tmp_path}/new").collect()
    before, after = Tables(spark, sf0001).reservations, Tables(spark, f"{tmp_path}/new").reservations
    assert after.count() == before.count()
    assigned = {r.id for r in after.where("status = 1 AND type = 0").collect()}
    assert heads and {h.reservation_id for h in heads} <= assigned
    assert after.where(f"status = 1 AND type = 0 AND expire_time <= TIMESTAMP_NTZ '{NOW}'").count() == 0
