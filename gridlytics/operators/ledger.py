"""Order-dependent rules: metered billing, wallet ledger, start screening, booking conflicts, inbox.

Billing and screening are expressed with running windows. The wallet and booking rules cannot be:
whether an event is accepted depends on which earlier events were accepted, so each key's events
are folded in order by one task. A pile's bookings are one ``applyInPandas`` group. Wallets are many and
short, so a task reads the events of all its users as one stream, user after user.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.functions import codes as C
from gridlytics.functions.timecols import epoch_seconds, hhmm_to_minutes
from gridlytics.operators.stats import grouped_running_max

# Functions of this module run in Python workers; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# --- metered billing -------------------------------------------------------------------------------

FINISH = {None: "user", "fault": "fault", "energy": "target", "amount": "target", "minutes": "target",
          "balance": "balance"}


def rate_meter_readings(readings: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Bill each order's readings in sequence until the first stop: pile fault, energy, amount or
    minute target reached, or the user's balance used up. Energy and amount are clamped to the
    target, then to the balance (a negative one counts as 0); energy is kept to 3 decimals and money
    to 2. Of repeated readings the earliest counts."""
    reading = F.struct("reading_time", "sim_minute", "energy_kwh", "pile_fault")
    r = readings.groupBy("order_id", "seq").agg(F.min(reading).alias("_r")).select("order_id", "seq", "_r.*")
    o = orders.select(F.col("id").alias("order_id"), "user_id", "target_type", "target_value",
                      F.col("price_snapshot").alias("price"))
    u = users.select(F.col("id").alias("user_id"), F.greatest("balance", F.lit(0.0)).alias("_balance"))
    x = r.join(o, "order_id").join(u, "user_id", "left")
    w = Window.partitionBy("order_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumns({"_e": F.sum("energy_kwh").over(w), "_n": F.count(F.lit(1)).over(w)})
    x = x.withColumn("_a", F.col("_e") * F.col("price"))
    tt, tv = F.col("target_type"), F.col("target_value")
    reason = (
        F.when(F.col("pile_fault") == 1, "fault")
        .when((tt == C.TARGET_ENERGY) & (F.col("_e") >= tv), "energy")
        .when((tt == C.TARGET_AMOUNT) & (F.col("_a") >= tv), "amount")
        .when((tt == C.TARGET_MINUTES) & (F.col("sim_minute") >= tv), "minutes")
        .when(F.col("_a") >= F.coalesce("_balance", F.lit(0.0)), "balance")
    )
    x = x.withColumn("_reason", reason)
    first_stop = x.filter(F.col("_reason").isNotNull()).groupBy("order_id").agg(
        F.min_by(F.struct("seq", "_reason", "_e", "_n", "energy_kwh"), "seq").alias("_stop"))
    last = x.groupBy("order_id").agg(
        F.max_by(F.struct("seq", "_e", "_n"), "seq").alias("_last"), F.first("price").alias("price"),
        F.first("target_type").alias("target_type"), F.first("target_value").alias("target_value"),
        F.first("_balance").alias("_balance"), F.first("user_id").alias("user_id"))
    y = last.join(first_stop, "order_id", "left")
    stop = F.col("_stop._reason")
    energy = (
        F.when(stop == "fault", F.col("_stop._e") - F.col("_stop.energy_kwh"))
        .when(stop == "energy", F.col("target_value"))
        .when(stop == "amount", F.col("target_value") / F.col("price"))
        .when(stop == "balance", F.coalesce("_balance", F.lit(0.0)) / F.col("price"))
        .when(stop == "minutes", F.col("_stop._e"))
        .otherwise(F.col("_last._e"))
    )
    funds = F.coalesce("_balance", F.lit(0.0))
    beyond = stop.isNotNull() & (energy * F.col("price") > funds)
    energy, stop = F.when(beyond, funds / F.col("price")).otherwise(energy), F.when(beyond, "balance").otherwise(stop)
    energy = F.round(F.greatest(energy, F.lit(0.0)), 3)
    amount = F.when(stop == "balance", F.round(funds, 2)).when(
        stop == "amount", F.round(F.col("target_value"), 2)).otherwise(F.round(energy * F.col("price"), 2))
    finish = F.when(stop.isin("energy", "amount", "minutes"), "target").otherwise(F.coalesce(stop, F.lit("user")))
    return y.select(
        "order_id", "user_id",
        F.coalesce(F.col("_stop._n"), F.col("_last._n")).cast("long").alias("readings_used"),
        F.coalesce(F.col("_stop.seq"), F.col("_last.seq")).alias("last_seq"),
        energy.alias("energy_kwh"), amount.alias("amount"), finish.alias("finish_type"),
    )


# --- wallet ------------------------------------------------------------------------------------------

MAX_TOPUP = 10000.0
REFUND_SLACK = 0.01
LEDGER_SCHEMA = ("id long, user_id long, kind string, order_id long, amount double, create_time timestamp_ntz, "
                 "accepted boolean, reason string, balance_after double")


def _fold_wallets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge events that come sorted by user and time; a user's events may span batches."""
    user, balance, refunded, seen = object(), 0.0, {}, set()
    for batch in batches:
        missing = {"opening": 0.0, "order_amount": 0.0, "amount": float("nan")}
        column = {c: batch[c].fill_null(missing[c]).to_pylist() if c in missing else batch[c].to_pylist()
                  for c in ("user_id", "kind", "order_id", "amount", "frozen", "opening", "order_amount")}
        times = batch["create_time"].cast(pa.int64()).to_pylist()
        accepted, reasons, after = [], [], []
        for user_id, kind, order, amount, frozen, opening, order_amount, time in zip(*column.values(), times):
            if user_id != user:
                user, balance, refunded, seen = user_id, opening, {}, set()
            sig = (kind, order, amount, time)
            reason = None
            if sig in seen:
                reason = "duplicate"
            elif kind == "topup":
                if frozen:
                    reason = "frozen"
                elif not (0 < amount <= MAX_TOPUP):
                    reason = "topup_range"
            elif kind == "debit":
                if not amount > 0:
                    reason = "debit_range"
                elif amount > balance + 1e-9:
                    reason = "overdraw"
            elif kind == "refund":
                if not amount > 0:
                    reason = "refund_range"
                elif refunded.get(order, 0.0) + amount > order_amount + REFUND_SLACK + 1e-9:
                    reason = "refund_exceeds_order"
            else:
                reason = "unknown_kind"
            seen.add(sig)
            if reason is None:
                balance = round(balance - amount if kind == "debit" else balance + amount, 2)
                if kind == "refund" and order is not None:
                    refunded[order] = refunded.get(order, 0.0) + amount
            accepted.append(reason is None)
            reasons.append(reason)
            after.append(balance)
        kept = ["id", "user_id", "kind", "order_id", "amount", "create_time"]
        yield pa.RecordBatch.from_arrays(
            [*[batch[c] for c in kept], pa.array(accepted, pa.bool_()), pa.array(reasons, pa.string()), pa.array(after, pa.float64())],
            [*kept, "accepted", "reason", "balance_after"])


def wallet_ledger(events: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Running balance per user from top-ups, debits and refunds, rejecting in order: repeated
    deliveries, top-ups outside (0, 10000] or on frozen accounts, overdrawing debits and refunds
    beyond the order amount + 0.01.

    The ledger opens at the balance the user table implies before these events: its balance minus
    the net of the recorded events, floored at 0.
    """
    signed = F.when(F.col("kind") == "debit", -F.col("amount")).otherwise(F.col("amount"))
    net = events.groupBy("user_id").agg(F.sum(signed).alias("_net"))
    frozen = users.select(F.col("id").alias("user_id"), (F.col("status") == C.USER_FROZEN).alias("frozen"),
                          F.col("balance").alias("_bal")).join(net, "user_id", "left").select(
        "user_id", "frozen", F.greatest(F.lit(0.0), F.col("_bal") - F.coalesce("_net", F.lit(0.0))).alias("opening"))
    amounts = orders.select(F.col("id").alias("order_id"), F.col("amount").alias("order_amount"))
    x = events.select("id", "user_id", "kind", "order_id", "amount", "create_time").join(
        frozen, "user_id", "left").join(amounts, "order_id", "left").fillna(False, ["frozen"])
    in_order = x.repartition("user_id").sortWithinPartitions("user_id", F.asc_nulls_last("create_time"), "id")
    return in_order.mapInArrow(_fold_wallets, LEDGER_SCHEMA)


def reconcile_payments(orders: DataFrame, events: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Orders whose bill or refund differs from what the wallet moved for them by ``tolerance`` or more.

    Every event counts, also one delivered twice, since double debits are what is looked for. Events of an
    order that doesn't exist show up with ``known`` false. Orders still charging have no final bill yet and
    are left out with their events. Orders and events are stacked and meet in one aggregation, which combines
    an order with very many events before the shuffle.
    """
    money = ["billed", "debited", "refund_due", "refunded"]
    bills = orders.select(F.col("id").alias("order_id"), F.col("amount").alias("billed"), F.col("refund_amount").alias("refund_due"),
                          F.lit(True).alias("known"), F.coalesce(F.col("status") == C.ORDER_CHARGING, F.lit(False)).alias("open"))
    moved = events.where(F.col("order_id").isNotNull()).select(
        "order_id", F.when(F.col("kind") == "debit", F.col("amount")).alias("debited"),
        F.when(F.col("kind") == "refund", F.col("amount")).alias("refunded"))
    books = bills.unionByName(moved, allowMissingColumns=True).groupBy("order_id").agg(
        F.coalesce(F.max("known"), F.lit(False)).alias("known"), F.coalesce(F.max("open"), F.lit(False)).alias("open"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in money])
    differs = (F.abs(F.col("billed") - F.col("debited")) >= tolerance) | (F.abs(F.col("refund_due") - F.col("refunded")) >= tolerance)
    return books.where(~F.col("open") & differs).select("order_id", "known", *money)


# --- start requests ----------------------------------------------------------------------------------

TARGET_LIMITS = {C.TARGET_ENERGY: 500.0, C.TARGET_AMOUNT: 100000.0, C.TARGET_MINUTES: 1440.0}


def screen_start_requests(requests: DataFrame, users: DataFrame, piles: DataFrame) -> DataFrame:
    """First failure of each start request (an order row), or NULL when it may start.

    A user may have one running session and so may a pile. A request refused for its own sake (its
    user, target or pile) holds neither, and nor does an order without an end that isn't charging.
    Running maxima of end times find earlier sessions that still run at this start (computed
    skew-safely, see :func:`grouped_running_max`) rather than pairing requests.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("status").alias("_ustatus"), F.col("balance").alias("_bal"))
    p = piles.select(F.col("id").alias("pile_id"), F.col("status").alias("_pstatus"))
    req = requests.select(F.col("id").alias("request_id"), "user_id", "pile_id", "start_time", "end_time", "status",
                          "target_type", "target_value").join(u, "user_id", "left").join(p, "pile_id", "left")
    tt, tv = F.col("target_type"), F.col("target_value")
    limit = F.when(tt == C.TARGET_ENERGY, TARGET_LIMITS[C.TARGET_ENERGY]).when(
        tt == C.TARGET_AMOUNT, TARGET_LIMITS[C.TARGET_AMOUNT]).when(tt == C.TARGET_MINUTES, TARGET_LIMITS[C.TARGET_MINUTES])
    bad_target = (tt != C.TARGET_NONE) & (tv.isNull() | (tv <= 0) | (tv > limit) | limit.isNull())
    own = (
        F.when(F.col("_ustatus").isNull(), "unknown_user")
        .when(F.col("_ustatus") == C.USER_FROZEN, "frozen_user")
        .when(F.coalesce(F.col("_bal"), F.lit(0.0)) <= 0.005, "no_balance")
        .when(F.coalesce(bad_target, F.lit(True)), "bad_target")
        .when(F.col("_pstatus").isNull(), "unknown_pile")
        .when(F.col("_pstatus") == C.PILE_FAULT, "faulty_pile")
    )
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    until = F.coalesce("end_time", F.when(F.col("status") == C.ORDER_CHARGING, far))
    req = req.withColumn("_own", own).withColumn("_until", F.when(F.col("_own").isNull(), until))
    req = grouped_running_max(req, "user_id", ["start_time", "request_id"], "_until", "_user_busy_until")
    req = grouped_running_max(req, "pile_id", ["start_time", "request_id"], "_until", "_pile_busy_until")
    reason = F.coalesce("_own", F.when(F.col("_user_busy_until") > F.col("start_time"), "open_order")
                        .when(F.col("_pile_busy_until") > F.col("start_time"), "pile_busy"))
    return req.select("request_id", "user_id", "pile_id", reason.alias("reason"), reason.isNull().alias("accepted"))


# --- booking conflicts -----------------------------------------------------------------------------

BOOKING_SCHEMA = "reservation_id long, pile_id long, user_id long, accepted boolean, reason string"
MIN_LEAD_SECONDS = 60


def _fold_bookings(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["create_time", "id"], kind="mergesort")
    busy_until, booked = {}, []
    out = []
    for row in pdf.itertuples(index=False):
        if row.lead is None or row.lead != row.lead or row.lead < MIN_LEAD_SECONDS:
            reason = "too_soon"
        elif busy_until.get(row.user_id, row.made) > row.made:
            reason = "duplicate_booking"
        elif any(d == row.reserve_date and row.s < e and row.e > s for d, s, e in booked):
            reason = "overlap"
        else:
            reason = None
            busy_until[row.user_id] = row.ends
            booked.append((row.reserve_date, row.s, row.e))
        out.append((row.id, row.pile_id, row.user_id, reason is None, reason))
    return pd.DataFrame(out, columns=["reservation_id", "pile_id", "user_id", "accepted", "reason"])


def reservation_conflicts(reservations: DataFrame) -> DataFrame:
    """Appointment requests checked in arrival order per pile: start within 60 s of the request (or
    before it), a second booking by the same user on the pile before the first has ended, or an overlap with an accepted
    booking on the same pile and date."""
    appts = reservations.filter(F.col("type") == C.RES_APPOINTMENT)
    start = F.timestamp_add("MINUTE", hhmm_to_minutes("reserve_start"), F.col("reserve_date").cast("timestamp_ntz"))
    x = appts.select(
        "id", "pile_id", "user_id", "create_time", F.col("reserve_date").cast("string").alias("reserve_date"),
        hhmm_to_minutes("reserve_start").alias("s"), hhmm_to_minutes("reserve_end").alias("e"),
        (epoch_seconds(start) - epoch_seconds("create_time")).cast("double").alias("lead"), epoch_seconds("create_time").alias("made"),
        (epoch_seconds(start) + 60 * (hhmm_to_minutes("reserve_end") - hhmm_to_minutes("reserve_start"))).alias("ends"),
    )
    return x.groupBy("pile_id").applyInPandas(_fold_bookings, BOOKING_SCHEMA)


# --- inbox ---------------------------------------------------------------------------------------------


def order_events(orders: DataFrame) -> DataFrame:
    """Notification events of orders: a start event and, once closed, one outcome event."""
    started = orders.filter(F.col("start_time").isNotNull()).select(
        "user_id", F.col("id").alias("order_id"), F.col("start_time").alias("event_time"), F.lit("started").alias("kind"))
    outcome = (
        F.when(F.col("status") == C.ORDER_FINISHED, "finished")
        .when(F.col("status") == C.ORDER_CANCELLED, "cancelled")
        .when(F.col("status") == C.ORDER_ABNORMAL, "abnormal")
    )
    closed = orders.filter(F.col("end_time").isNotNull() & outcome.isNotNull()).select(
        "user_id", F.col("id").alias("order_id"), F.col("end_time").alias("event_time"), outcome.alias("kind"))
    return started.unionByName(closed)


def notification_inbox(events: DataFrame, keep: int = 100) -> DataFrame:
    """Newest ``keep`` events per user; an event is unread when it is newer than the user's latest
    own start (the last time the user acted in the app). The per-user limit is planned as a
    group limit, so each partition keeps only its top rows before the shuffle."""
    w = Window.partitionBy("user_id").orderBy(F.desc("event_time"), F.desc("order_id"), "kind")
    kept = events.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= keep)
    seen = events.filter(F.col("kind") == "started").groupBy("user_id").agg(F.max("event_time").alias("_seen"))
    x = kept.join(seen, "user_id", "left").withColumn("unread", F.col("event_time") > F.coalesce("_seen", F.lit("1970-01-01").cast("timestamp_ntz")))
    return x.withColumn("unread_count", F.count_if("unread").over(Window.partitionBy("user_id"))).select(
        "user_id", "position", "event_time", "kind", "order_id", "unread", "unread_count")
