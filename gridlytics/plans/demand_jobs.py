"""User-demand jobs over the clean sessions of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.functions.timecols import floor_to
from gridlytics.operators import demand as D
from gridlytics.plans.lake import Lake
from gridlytics.session import shared_dir


class DemandPlan:
    def __init__(self, spark: SparkSession, folder: str, as_of=D.AS_OF):
        shared_dir(spark)
        self.lake = Lake(spark, folder)
        self.as_of = as_of
        self.splits = D.leave_last_out(self.lake.sessions).checkpoint(eager=True)

    @property
    def train(self) -> DataFrame:
        return self.splits.filter(F.col("split") == "train")

    def matrix(self) -> DataFrame:
        return D.user_slot_matrix(self.train, self.as_of)

    def users(self) -> DataFrame:
        return self.splits.select("user_id").distinct()

    def models(self):
        matrix = self.matrix()
        slot_model, ids = D.fit_slot_model(matrix)
        energy_model, eids = D.fit_energy_model(matrix)
        return matrix, slot_model, ids, energy_model, eids

    def ranked(self, matrix, slot_model, ids) -> DataFrame:
        return D.slot_rankings(self.splits, matrix, D.slot_recommendations(slot_model, ids), self.users())


def build_user_slot_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return DemandPlan(spark, folder).matrix()


def session_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Split assignment of each clean session (train, validation, test)."""
    return DemandPlan(spark, folder).splits.select("session_id", "user_id", "split", "slot")


def energy_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return D.energy_estimate(DemandPlan(spark, folder).splits)


def slot_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return D.ranking_metrics(D.popularity_ranks(DemandPlan(spark, folder).splits))


def als_slot_model(spark: SparkSession, folder: str) -> DataFrame:
    """Implicit ALS scores of every user on all 168 slots."""
    plan = DemandPlan(spark, folder)
    model, ids = D.fit_slot_model(plan.matrix())
    return D.slot_scores(model, ids)


def als_energy_model(spark: SparkSession, folder: str) -> DataFrame:
    """Explicit ALS estimate of session energy for each held-out session's user and slot."""
    plan = DemandPlan(spark, folder)
    model, ids = D.fit_energy_model(plan.matrix())
    held = plan.splits.filter(F.col("split").isin("validation", "test")).join(ids, "user_id", "left")
    pred = model.transform(held.filter(F.col("_uid").isNotNull()).select("session_id", "_uid", "slot"))
    pred = pred.select("session_id", F.when(~F.isnan("prediction"), F.col("prediction")).alias("predicted_kwh"))
    return held.join(pred, "session_id", "left").select("session_id", "user_id", "split", "slot", "kwh", "predicted_kwh")


def rank_slots(spark: SparkSession, folder: str) -> DataFrame:
    plan = DemandPlan(spark, folder)
    matrix = plan.matrix()
    model, ids = D.fit_slot_model(matrix)
    return D.rank_slots(plan.ranked(matrix, model, ids)).select("user_id", "model", "slot", "score", "rank")


def _evaluate(plan: DemandPlan):
    """Ranked slots, metrics of the rankings and of the energy candidates, and a function that
    estimates energy for any (user_id, slot) rows."""
    matrix, slot_model, ids, energy_model, eids = plan.models()
    ranked = plan.ranked(matrix, slot_model, ids).select("user_id", "model", F.col("ranked.slot").alias("slots")).checkpoint(eager=True)
    rank_metrics = D.model_ranking_metrics(ranked, plan.splits)

    def estimate(rows: DataFrame) -> DataFrame:
        return D.energy_candidates(rows, plan.train, energy_model, eids)

    energy_metrics = estimate(D.held_out(plan.splits)).groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("kwh") - F.col("estimate"))).alias("mae")
    )
    return ranked, rank_metrics, energy_metrics, estimate


def train_user_demand_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both factorisations, rank slots, estimate energy; one row per task, model and split."""
    plan = DemandPlan(spark, folder)
    _, rank_metrics, energy_metrics, _ = _evaluate(plan)
    r = rank_metrics.select(
        F.lit("slot").alias("task"), "model", "split", F.col("users").alias("n"),
        "hit_at_1", "hit_at_3", "mrr", "ndcg_at_3", F.lit(None).cast("double").alias("mae"),
    )
    e = energy_metrics.select(
        F.lit("energy").alias("task"), "model", "split", "n",
        *[F.lit(None).cast("double").alias(c) for c in ["hit_at_1", "hit_at_3", "mrr", "ndcg_at_3"]], "mae",
    )
    return r.unionByName(e)


def next_session_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's next expected session: best slot of the model chosen on validation HitRate@3,
    energy in that slot from the model chosen on validation MAE, and whether the user had no train
    history."""
    plan = DemandPlan(spark, folder)
    ranked, rank_metrics, energy_metrics, estimate = _evaluate(plan)
    best_rank_model = D.pick(rank_metrics, "hit_at_3", D.RANKINGS, higher_is_better=True)
    best_energy_model = D.pick(energy_metrics, "mae", D.ENERGY_MODELS, higher_is_better=False)
    top = ranked.join(best_rank_model, F.col("model") == F.col("selected")).select(
        "user_id", F.col("slots")[0].alias("slot"), F.col("model").alias("slot_model")
    )
    expected = estimate(top).join(best_energy_model, F.col("model") == F.col("selected"))
    origin = plan.lake.sessions.agg(floor_to(F.max("created"), 3600).alias("_origin"))
    train_users = plan.train.select("user_id").distinct().withColumn("_warm", F.lit(True))
    return (
        expected.join(train_users, "user_id", "left").crossJoin(origin)
        .select(
            "user_id", F.col("slot").alias("best_slot"),
            D.next_occurrence(F.col("slot"), F.col("_origin")).alias("next_time"), F.col("estimate").alias("energy_kwh"),
            F.col("_warm").isNull().alias("cold_start"), "slot_model", F.col("model").alias("energy_model"),
        )
    )


def demand_summary(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Dense 7 x 24 heat map of forecast users and energy, users per slot and date, and a 10-bin
    energy histogram, in one long table with a ``section`` column; no user-level rows."""
    nxt = next_session_forecast(spark, folder).checkpoint(eager=True)
    slots = spark.range(D.SLOTS).select(F.col("id").cast("int").alias("best_slot"))
    heat = slots.join(
        nxt.groupBy("best_slot").agg(F.count(F.lit(1)).alias("users"), F.sum("energy_kwh").alias("energy_kwh")),
        "best_slot", "left",
    ).fillna(0, ["users"]).fillna(0.0, ["energy_kwh"])
    heat = heat.select(
        F.lit("heatmap").alias("section"), (F.col("best_slot") / 24).cast("int").alias("weekday"),
        F.pmod("best_slot", F.lit(24)).alias("hour"), F.lit(None).cast("date").alias("dt"),
        F.lit(None).cast("int").alias("bin"), "users", "energy_kwh",
    )
    by_date = nxt.groupBy("best_slot", F.to_date("next_time").alias("dt")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("energy_kwh").alias("energy_kwh")
    ).select(
        F.lit("slot_date").alias("section"), (F.col("best_slot") / 24).cast("int").alias("weekday"),
        F.pmod("best_slot", F.lit(24)).alias("hour"), "dt", F.lit(None).cast("int").alias("bin"), "users", "energy_kwh",
    )
    rng = nxt.agg(F.min("energy_kwh").alias("_lo"), F.max("energy_kwh").alias("_hi"))
    hist = nxt.filter(F.col("energy_kwh").isNotNull()).crossJoin(rng).groupBy(
        D.energy_bin(F.col("energy_kwh"), F.col("_lo"), F.col("_hi"), bins).alias("bin")
    ).agg(F.count(F.lit(1)).alias("users"), F.sum("energy_kwh").alias("energy_kwh"))
    bins_df = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    hist = bins_df.join(hist, "bin", "left").fillna(0, ["users"]).fillna(0.0, ["energy_kwh"]).select(
        F.lit("energy_histogram").alias("section"), F.lit(None).cast("int").alias("weekday"),
        F.lit(None).cast("int").alias("hour"), F.lit(None).cast("date").alias("dt"), "bin", "users", "energy_kwh",
    )
    return heat.unionByName(by_date).unionByName(hist)
