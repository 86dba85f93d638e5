"""Searches of piles and users."""

from gridlytics.operators.business import hourly_profile_forecast, search_piles, search_users


def test_search_piles(spark):
    stations = spark.createDataFrame([(1, "North 11%", None), (2, "South", "Lane 11%"), (3, "x", "y")],
                                     "station_id bigint, station_name string, address string")
    piles = spark.createDataFrame([(1, 1, "a", 0), (2, 2, "11%", 1), (3, 3, "P11%b", 0), (4, 3, "11", None), (5, 9, "11%", 0), (6, 3, None, 0)],
                                  "id bigint, station_id bigint, code string, status int")
    found = lambda *args: {(r.pile_id, r.matched) for r in search_piles(piles, stations, *args).collect()}
    assert found(" 11% ") == {(1, "station"), (2, "station"), (3, "code")}
    assert found("p11", 0) == {(3, "code")}
    assert found("") == {(i, "station") for i in (1, 2, 3, 4, 6)}


def test_search_users_by_mask_or_nickname(spark):
    """Made-up phone numbers."""
    users = spark.createDataFrame([(1, "13812345678", "138****5678", "Kaya", 1.0, 0), (2, "13900001234", None, None, None, 1)],
                                  "id bigint, phone string, phone_masked string, nickname string, balance double, status int")
    found = lambda text: [r.id for r in search_users(users, text).collect()]
    assert found("KA") == found("8****5") == [1] and found("1234") == [] and sorted(found("")) == [1, 2]
    assert "phone" not in search_users(users, "").columns


def test_older_orders_stand_in_for_idle_weeks(spark):
    orders = spark.sql("""SELECT 1 AS status, '2025-03-0' || d || ' 12:30:00' AS t, 30.0 AS energy FROM VALUES (3), (4) AS x(d)""")
    orders = orders.selectExpr("status", "CAST(t AS TIMESTAMP_NTZ) AS start_time", "energy")
    curve = {r.hour: r.energy_kwh for r in hourly_profile_forecast(orders).collect()}
    assert len(curve) == 24 and round(curve[12], 6) == round(30 * 1.15 / 3, 6) and curve[3] == 0
