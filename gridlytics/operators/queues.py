"""Waiting queues of piles: giving idle piles to the next in line, as a new state of the bookings.

A pile's queue is reduced to its head, its length and whether someone still holds the pile in one
aggregation, which combines before the shuffle: a pile with very many waiting entries stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlytics.functions import codes as C
from gridlytics.operators.business import AS_OF

CONFIRM_SECONDS = 30


def _now(as_of):
    return F.lit(as_of).cast("timestamp_ntz")


def queue_heads(piles: DataFrame, reservations: DataFrame, as_of=AS_OF) -> DataFrame:
    """The entry that gets each idle pile at ``as_of``, with its deadline to confirm and the entries left waiting.

    The earliest entry goes first, ties to the lower id; entries without a creation time come last. A
    pile stays with an assigned entry until that entry's deadline. Bookings for a time slot take no part.
    """
    queue = F.col("type") == C.RES_QUEUE
    waiting = queue & (F.col("status") == C.RES_ACTIVE)
    holds = queue & (F.col("status") == C.RES_ASSIGNED) & (F.col("expire_time") > _now(as_of))
    place = F.struct(F.col("create_time").isNull().alias("undated"), "create_time", "id", "user_id")
    queues = reservations.groupBy("pile_id").agg(
        F.min(F.when(waiting, place)).alias("head"), F.count_if(waiting).alias("waiting"), F.count_if(holds).alias("holders"))
    idle = piles.where(F.col("status") == C.PILE_IDLE).select(F.col("id").alias("pile_id"))
    return idle.join(queues, "pile_id").where("head IS NOT NULL AND holders = 0").select(
        "pile_id", F.col("head.id").alias("reservation_id"), F.col("head.user_id").alias("user_id"),
        F.timestamp_add("SECOND", F.lit(CONFIRM_SECONDS), _now(as_of)).alias("expire_time"),
        (F.col("waiting") - 1).alias("still_waiting"))


def apply_heads(reservations: DataFrame, heads: DataFrame, as_of=AS_OF) -> DataFrame:
    """``reservations`` after ``as_of``: the ``heads`` are assigned until their deadline, and assigned
    entries whose deadline has passed are expired. All other rows and columns stay as they are."""
    chosen = heads.select(F.col("reservation_id").alias("id"), F.col("expire_time").alias("_deadline"))
    overdue = (F.col("type") == C.RES_QUEUE) & (F.col("status") == C.RES_ASSIGNED) & (F.col("expire_time") <= _now(as_of))
    is_head = F.col("_deadline").isNotNull()
    changed = {
        "status": F.when(is_head, C.RES_ASSIGNED).when(overdue, C.RES_EXPIRED).otherwise(F.col("status")),
        "assign_time": F.when(is_head, _now(as_of)).otherwise(F.col("assign_time")),
        "expire_time": F.coalesce("_deadline", "expire_time"),
    }
    return reservations.join(chosen, "id", "left").select(
        *[changed[c].cast(reservations.schema[c].dataType).alias(c) if c in changed else F.col(c) for c in reservations.columns])
