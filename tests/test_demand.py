"""Energy estimates follow the slot that is asked for."""

import pytest
from pyspark.sql import functions as F

from gridlytics.operators.demand import (
    energy_candidates, fit_energy_model, fit_slot_model, leave_last_out, model_ranking_metrics, rank_slots, slot_rankings, slot_recommendations)
from gridlytics.session import shared_dir


def test_new_user_gets_the_energy_of_the_slot(spark):
    shared_dir(spark)
    train = spark.createDataFrame([(1, 5, 10.0), (1, 5, 10.0), (2, 7, 30.0)], "user_id long, slot int, kwh double")
    matrix = train.groupBy("user_id", "slot").agg(F.avg("kwh").alias("mean_kwh"))
    model, ids = fit_energy_model(matrix, dict(rank=1, maxIter=2, regParam=0.1, seed=1))
    asked = spark.createDataFrame([(9, 5), (9, 7)], "user_id long, slot int")
    got = {(r.slot, r.model): r.estimate for r in energy_candidates(asked, train, model, ids).collect()}
    highest = 29.6  # the 99th percentile of 10, 10 and 30
    assert len(got) == 8
    assert got[5, "als"] == got[5, "user_mean"] == 10.0
    assert got[7, "als"] == got[7, "slot_mean"] == pytest.approx(highest)


def test_each_user_has_all_slots_in_order(spark):
    splits = spark.createDataFrame([(1, 5, "train"), (1, 5, "train"), (1, 9, "train"), (2, 5, "test")], "user_id long, slot int, split string")
    matrix = spark.createDataFrame([(1, 9, 2.0), (1, 5, 1.0)], "user_id long, slot int, rating double")
    scores = spark.createDataFrame([(1, [(9, 0.25), (7, 0.5), (3, float("nan"))])], "user_id long, recommendations array<struct<slot: int, rating: float>>")
    rankings = slot_rankings(splits, matrix, scores, splits)
    # A user's slots stay together: as rows of their own, they would fill the memory of the task that ranks them.
    assert rankings.count() == 2 * 4
    best = {(r.user_id, r.model): [(s.slot, s.score) for s in r.ranked[:4]] for r in rankings.collect()}
    assert best[1, "popular"] == best[2, "popular"] == best[2, "als"] == [(5, 2.0), (9, 1.0), (0, 0.0), (1, 0.0)]
    assert best[1, "history"] == [(9, 2.0), (5, 1.0), (0, 0.0), (1, 0.0)]
    assert best[1, "als"] == [(5, 2.0), (7, 0.5), (9, 0.25), (0, 0.0)]
    assert [s for s, _ in best[2, "hybrid"]] == [5, 9, 0, 1]
    rows = rank_slots(rankings)
    assert rows.count() == 2 * 4 * 168
    assert [r["rank"] for r in rows.where("user_id = 1 and model = 'als' and slot = 9").collect()] == [3]
    metrics = model_ranking_metrics(rankings.select("user_id", "model", F.col("ranked.slot").alias("slots")), splits)
    assert {r.model: (r.users, r.mrr) for r in metrics.collect()} == dict.fromkeys(["popular", "als", "hybrid"], (1, 1.0)) | {"history": (1, 1 / 6)}


def test_scores_are_those_of_the_model_and_stay_in_one_row(spark):
    shared_dir(spark)
    matrix = spark.createDataFrame([(7, 5, 1.0), (7, 9, 2.0), (8, 9, 3.0), (6, 100, 1.5)], "user_id long, slot int, rating double")
    model, ids = fit_slot_model(matrix, dict(rank=2, maxIter=2, regParam=0.1, alpha=20.0, seed=1))
    found = slot_recommendations(model, ids)
    expected = model.transform(ids.crossJoin(matrix.select("slot").distinct())).select("user_id", "slot", "prediction")
    scores = {(r.user_id, s.slot): s.rating for r in found.collect() for s in r.recommendations}
    assert len(scores) == 9 and scores == pytest.approx({(r.user_id, r.slot): r.prediction for r in expected.collect()})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan


def test_latest_sessions_are_held_out_without_sorting(spark):
    sessions = spark.sql("""select session_id, user_id, 1 station_id, timestamp_ntz '2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, seconds) created, 1 kwh_total
        from values (1L, 1L, 0.000001), (-9L, 1L, 0.000002), (7L, 1L, 0.000002), (8L, 2L, 0), (9L, 3L, 5), (2L, 3L, 6), (3L, 3L, 4) t(session_id, user_id, seconds)""")
    splits = leave_last_out(sessions)
    assert {r.session_id: r.split for r in splits.collect()} == {
        7: "test", -9: "validation", 1: "train", 8: "test", 2: "test", 9: "validation", 3: "train"}
    assert "Sort" not in splits._jdf.queryExecution().executedPlan().toString()
