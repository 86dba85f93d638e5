"""User demand: leave-last-out splits, the user x weekly-slot matrix, slot rankings, energy estimates,
matrix factorisation and next-session forecasts.

A slot is ``weekday * 24 + hour`` (Monday = 0) of a session's start, so there are 168 slots.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.functions.timecols import EPOCH, epoch_seconds, monday_weekday
from gridlytics.operators.stats import clip, dense_ids, exact_quantiles

SLOTS = 168
AS_OF = datetime.datetime(2025, 5, 5)
RANKINGS = ["popular", "history", "als", "hybrid"]
ENERGY_MODELS = ["als", "hybrid", "user_mean", "slot_mean"]


def slot_of(ts: str = "created") -> Column:
    return (monday_weekday(F.to_date(ts)) * 24 + F.hour(ts)).cast("int")


def leave_last_out(sessions: DataFrame) -> DataFrame:
    """Each user's latest session (by created, ties to the larger id) is test, the one before is
    validation, the rest train. Found by two aggregations, so a very active user is combined
    map-side rather than sorted inside one task. Both parts of the order are in one number, and users
    are looked up by hash, so no task sorts its sessions."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("created"))
    key = micros.cast("decimal(19,0)") * F.lit(Decimal(2**64)) + F.col("session_id")
    s = sessions.select("session_id", "user_id", "station_id", "created", F.col("kwh_total").cast("double").alias("kwh"))
    top1 = s.groupBy("user_id").agg(F.max(key).alias("_t1"))
    s1 = s.join(top1.hint("shuffle_hash"), "user_id")
    top2 = s1.filter(key != F.col("_t1")).groupBy("user_id").agg(F.max(key).alias("_t2"))
    s2 = s1.join(top2.hint("shuffle_hash"), "user_id", "left")
    split = F.when(key == F.col("_t1"), "test").when(key == F.col("_t2"), "validation").otherwise("train")
    return s2.select("session_id", "user_id", "station_id", "created", "kwh", split.alias("split"), slot_of().alias("slot"))


def user_slot_matrix(train: DataFrame, as_of=AS_OF) -> DataFrame:
    """Visits, mean energy, last seen and the recency-weighted rating per user and slot."""
    now = F.lit(as_of).cast("timestamp_ntz")
    age_days = F.greatest(F.lit(0.0), (epoch_seconds(now) - epoch_seconds("created")) / 86400.0)
    recent = (F.col("created") >= now - F.expr("INTERVAL 30 DAYS")) & (F.col("created") < now)
    agg = train.groupBy("user_id", "slot").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("kwh").alias("mean_kwh"),
        F.max("created").alias("last_seen"),
        F.avg(F.exp(-age_days / 90.0)).alias("_decay"),
        F.count_if(recent).alias("_recent"),
    )
    rating = F.log1p("visits") + 1.5 * F.col("_decay") + 0.75 * F.log1p("_recent")
    return agg.select("user_id", "slot", "visits", "mean_kwh", "last_seen", rating.alias("rating"))


def popularity(train: DataFrame) -> DataFrame:
    """All 168 slots with their train visits, ranked by visits then slot."""
    spark = train.sparkSession
    slots = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
    visits = train.groupBy("slot").agg(F.count(F.lit(1)).alias("pop_visits"))
    w = Window.orderBy(F.desc("pop_visits"), "slot")
    return slots.join(visits, "slot", "left").fillna(0, ["pop_visits"]).withColumn("pop_rank", F.row_number().over(w))


def ranking_metrics(ranks: DataFrame, by: list[str] | None = None) -> DataFrame:
    """HitRate@1, HitRate@3, MRR and NDCG@3 from the rank ``r`` of each user's held-out slot."""
    r = F.col("r")
    aggs = [
        F.count(F.lit(1)).alias("users"),
        F.avg((r <= 1).cast("double")).alias("hit_at_1"),
        F.avg((r <= 3).cast("double")).alias("hit_at_3"),
        F.avg(1.0 / r).alias("mrr"),
        F.avg(F.when(r <= 3, 1.0 / F.log2(r + 1)).otherwise(0.0)).alias("ndcg_at_3"),
    ]
    return ranks.groupBy(*by).agg(*aggs) if by else ranks.agg(*aggs)


def popularity_ranks(split_rows: DataFrame, held_out: str = "test") -> DataFrame:
    train = split_rows.filter(F.col("split") == "train")
    pop = popularity(train).select("slot", F.col("pop_rank").alias("r"))
    held = split_rows.filter(F.col("split") == held_out).select("user_id", "slot")
    return held.join(F.broadcast(pop), "slot")


def held_out(split_rows: DataFrame) -> DataFrame:
    return split_rows.filter(F.col("split").isin("validation", "test"))


def _with_means(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add to ``rows`` (user_id, slot, ...) the mean train energy of the user, of the slot and of all
    sessions (``_u``, ``_s``, ``_g``), and the exact train P1 and P99 (``q0``, ``q1``)."""
    user_mean = train.groupBy("user_id").agg(F.avg("kwh").alias("_u"))
    slot_mean = train.groupBy("slot").agg(F.avg("kwh").alias("_s"))
    global_mean = train.agg(F.avg("kwh").alias("_g"))
    bounds = exact_quantiles(train, "kwh", [0.01, 0.99])
    return rows.join(user_mean, "user_id", "left").join(slot_mean, "slot", "left").crossJoin(global_mean).crossJoin(bounds)


def energy_estimate(split_rows: DataFrame) -> DataFrame:
    """Held-out sessions: user train mean, else slot train mean, else global train mean, clipped to
    the exact train P1..P99."""
    x = _with_means(held_out(split_rows), split_rows.filter(F.col("split") == "train"))
    raw = F.coalesce("_u", "_s", "_g")
    source = F.when(F.col("_u").isNotNull(), "user_mean").when(F.col("_s").isNotNull(), "slot_mean").otherwise("global_mean")
    return x.select("session_id", "split", clip(raw, F.col("q0"), F.col("q1")).alias("estimate_kwh"), source.alias("source"))


# --- factorisation ---------------------------------------------------------------------------------

ALS_SETTINGS = dict(rank=12, maxIter=10, regParam=0.1, alpha=20.0, seed=42)


def _als(implicit: bool, rating: str, settings: dict):
    from pyspark.ml.recommendation import ALS

    kwargs = dict(settings)
    if not implicit:
        kwargs.pop("alpha", None)
    return ALS(userCol="_uid", itemCol="slot", ratingCol=rating, implicitPrefs=implicit, nonnegative=True,
               coldStartStrategy="nan", **kwargs)


def fit_slot_model(matrix: DataFrame, settings: dict = ALS_SETTINGS):
    """Implicit non-negative ALS on the rating matrix; returns (model, user id map)."""
    ids = dense_ids(matrix, "user_id", "_uid")
    data = matrix.join(ids, "user_id").select("_uid", "slot", "rating")
    return _als(True, "rating", settings).fit(data), ids


def fit_energy_model(matrix: DataFrame, settings: dict = ALS_SETTINGS):
    ids = dense_ids(matrix, "user_id", "_uid")
    data = matrix.join(ids, "user_id").select("_uid", "slot", "mean_kwh")
    return _als(False, "mean_kwh", settings).fit(data), ids


def slot_recommendations(model, ids: DataFrame) -> DataFrame:
    """One row per known user: the scores of the slots in one array.

    The factors of the few slots go along with the tasks, so scores needn't be shuffled and sorted one by one.
    """
    items = model.itemFactors.orderBy("id").collect()
    slots = np.array([item.id for item in items], np.int32)
    factors = np.array([item.features for item in items], np.float32).T

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            users = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            ratings = np.zeros((len(users), len(slots)), np.float32)
            for of_users, of_slots in zip(users.T, factors):
                ratings += of_users[:, None] * of_slots
            scored = pa.StructArray.from_arrays([pa.array(np.tile(slots, len(users))), pa.array(ratings.ravel())], ["slot", "rating"])
            ends = pa.array(np.arange(len(users) + 1, dtype=np.int32) * len(slots), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, scored)], ["user_id", "recommendations"])

    known = model.userFactors.join(ids, F.col("id") == F.col("_uid")).select("user_id", "features")
    kind = ids.schema["user_id"].dataType.simpleString()
    return known.mapInArrow(score, f"user_id {kind}, recommendations array<struct<slot: int, rating: float>>")


def slot_scores(model, ids: DataFrame) -> DataFrame:
    """Every known user scored on all 168 slots (NaN scores become NULL)."""
    return slot_recommendations(model, ids).select("user_id", F.inline("recommendations")).select(
        "user_id", "slot", F.when(~F.isnan("rating"), F.col("rating")).alias("als_score")
    )


def slot_rankings(split_rows: DataFrame, matrix: DataFrame, recommendations: DataFrame, users: DataFrame) -> DataFrame:
    """All slots of every user in the order of each of the four rankings: (user_id, model, ranked).

    ``ranked`` holds (slot, score), best first, ties to the lower slot. ``users`` lists the users to rank. The
    slots of a user stay in one row, so none of them is shuffled or sorted as a row of its own.
    """
    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    train = split_rows.filter(F.col("split") == "train")
    pop = popularity(train).agg(F.array_sort(F.collect_list(F.struct("slot", F.col("pop_visits").cast("double").alias("visits")))).alias("_p"))
    hist = matrix.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", "rating"))).alias("_h"))
    scores = recommendations.select("user_id", F.map_from_entries("recommendations").alias("_a"))
    x = users.select("user_id").distinct().join(hist, "user_id", "left").join(scores, "user_id", "left").crossJoin(
        F.broadcast(pop.select(F.col("_p.visits").alias("_pop"))))

    def als(slot: Column) -> Column:
        score = F.col("_a")[slot].cast("double")
        return F.coalesce(F.when(~F.isnan(score), score), F.col("_pop")[slot])

    x = x.select("user_id", "_pop", F.transform(slots, lambda slot: F.coalesce(F.col("_h")[slot], F.lit(0.0))).alias("_hist"),
                 F.transform(slots, als).alias("_als"))
    x = x.select("*", *[f(c).alias(c + end) for c in ("_pop", "_hist", "_als") for f, end in ((F.array_min, "_lo"), (F.array_max, "_hi"))])

    def scaled(c: str, slot: Column) -> Column:
        lo, hi = F.col(c + "_lo"), F.col(c + "_hi")
        return F.when(hi > lo, (F.col(c)[slot] - lo) / (hi - lo)).otherwise(0.0)

    x = x.withColumn("_hybrid", F.transform(
        slots, lambda slot: 0.5 * scaled("_als", slot) + 0.35 * scaled("_hist", slot) + 0.15 * scaled("_pop", slot)))

    def ranked(c: str) -> Column:
        best_first = F.array_sort(F.transform(slots, lambda slot: F.struct((-F.col(c)[slot]).alias("below"), slot.alias("slot"))))
        return F.transform(best_first, lambda r: F.struct(r["slot"].alias("slot"), (-r["below"]).alias("score")))

    return x.select("user_id", F.inline(F.array(*[
        F.struct(F.lit(model).alias("model"), ranked(c).alias("ranked"))
        for model, c in zip(RANKINGS, ("_pop", "_hist", "_als", "_hybrid"))])))


def rank_slots(rankings: DataFrame) -> DataFrame:
    """Score and rank of every slot for every user under the four rankings, one row each."""
    rows = rankings.select("user_id", "model", F.posexplode("ranked").alias("_before", "_slot"))
    return rows.select("user_id", "_slot.slot", "model", "_slot.score", (F.col("_before") + 1).alias("rank"))


def model_ranking_metrics(ranked: DataFrame, split_rows: DataFrame) -> DataFrame:
    """Ranking metrics per model and held-out split; ``ranked`` has each user's ``slots``, best first."""
    held = split_rows.filter(F.col("split").isin("validation", "test")).select("user_id", "slot", "split")
    r = ranked.join(held, "user_id").select("model", "split", F.array_position("slots", F.col("slot")).alias("r")).where("r > 0")
    return ranking_metrics(r, ["model", "split"])


def energy_candidates(rows: DataFrame, train: DataFrame, energy_model, ids: DataFrame) -> DataFrame:
    """The four energy candidates for the user and slot of each of ``rows``, clipped to the train
    P1..P99: one row per candidate, with the columns of ``rows``, ``model`` and ``estimate``."""
    lo, hi = F.col("q0"), F.col("q1")
    x = _with_means(rows, train).withColumn("fallback", clip(F.coalesce("_u", "_s", "_g"), lo, hi))
    # The model knows no user -1, so those without train sessions are predicted as NaN.
    known = x.join(ids, "user_id", "left").withColumn("_uid", F.coalesce("_uid", F.lit(-1)))
    x = energy_model.transform(known)
    als = F.when(~F.isnan("prediction"), F.col("prediction").cast("double")).otherwise(F.col("fallback"))
    return x.select(*rows.columns, F.inline(F.array(
        F.struct(F.lit("als").alias("model"), clip(als, lo, hi).alias("estimate")),
        F.struct(F.lit("hybrid").alias("model"), clip(0.5 * als + 0.5 * F.col("fallback"), lo, hi).alias("estimate")),
        F.struct(F.lit("user_mean").alias("model"), F.col("fallback").alias("estimate")),
        F.struct(F.lit("slot_mean").alias("model"), clip(F.coalesce("_s", "fallback"), lo, hi).alias("estimate")),
    )))


def pick(metrics: DataFrame, metric: str, order: list[str], higher_is_better: bool) -> DataFrame:
    """One-row frame with the model that wins on validation (ties to the earlier model in ``order``)."""
    m = metrics.filter(F.col("split") == "validation")
    prio = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        prio = F.when(F.col("model") == name, F.lit(i)).otherwise(prio)
    value = -F.col(metric) if higher_is_better else F.col(metric)
    return m.agg(F.min_by("model", F.struct(value, prio)).alias("selected"))


def next_occurrence(slot: Column, after: Column) -> Column:
    """First start of the weekly slot strictly after ``after`` (an hour-aligned timestamp)."""
    day0 = F.to_date(after).cast("timestamp_ntz")
    now_slot = monday_weekday(F.to_date(after)) * 24 + F.hour(after)
    delta = F.pmod(slot - now_slot, F.lit(SLOTS))
    delta = F.when(delta == 0, F.lit(SLOTS)).otherwise(delta)
    return F.timestamp_add("HOUR", delta + F.hour(after), day0)


def energy_bin(value: Column, lo: Column, hi: Column, bins: int = 10) -> Column:
    """Equal-width bin 1..bins over [lo, hi]; the top edge belongs to the last bin."""
    width = (hi - lo) / bins
    b = F.when(hi > lo, F.floor((value - lo) / width) + 1).otherwise(F.lit(1))
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins)).cast("int")

