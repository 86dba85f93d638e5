"""Order, tariff, booking, user and station-directory rules, computed for whole tables at once.

An app answers these one request at a time; here each is one distributed plan over all rows, with an
explicit ``as_of`` instead of the wall clock.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.functions import codes as C
from gridlytics.functions.timecols import epoch_seconds, hhmm_to_minutes, minutes_to_hhmm
from gridlytics.operators.stats import grouped_position, rank_rows

AS_OF = datetime.datetime(2025, 6, 1)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


# --- orders and revenue -------------------------------------------------------------------------


def finished(orders: DataFrame) -> DataFrame:
    return orders.filter((F.col("status") == C.ORDER_FINISHED) & F.col("end_time").isNotNull())


def sales_summary(orders: DataFrame, as_of=AS_OF) -> DataFrame:
    """Finished revenue today (the day before as_of), over the 30 days before as_of, and in total."""
    f = finished(orders)
    end = F.col("end_time")
    today = F.to_date(_ts(as_of)) - F.expr("INTERVAL 1 DAY")
    month = (end >= _ts(as_of) - F.expr("INTERVAL 30 DAYS")) & (end < _ts(as_of))
    return f.agg(
        F.coalesce(F.sum(F.when(F.to_date(end) == F.to_date(today), F.col("amount"))), F.lit(0.0)).alias("today_revenue"),
        F.coalesce(F.sum(F.when(month, F.col("amount"))), F.lit(0.0)).alias("month_revenue"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_revenue"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    return finished(orders).groupBy(F.to_date("end_time").alias("dt")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"), F.sum("energy").alias("energy_kwh")
    )


def station_revenue(orders: DataFrame, stations: DataFrame) -> DataFrame:
    per = finished(orders).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")
    )
    names = stations.select("station_id", F.trim("station_name").alias("station_name"))
    joined = per.join(names, "station_id")
    return rank_rows(joined, [F.desc("revenue"), F.col("station_id")]).select(
        "station_id", "station_name", "orders", "revenue", "rank"
    )


def pile_availability(stations: DataFrame, piles: DataFrame) -> DataFrame:
    """Pile counts by status per station (all stations) plus a network row with station_id NULL."""
    counts = piles.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == C.PILE_IDLE).alias("idle"),
        F.count_if(F.col("status") == C.PILE_IN_USE).alias("busy"),
        F.count_if(F.col("status") == C.PILE_FAULT).alias("fault"),
    )
    per = stations.select("station_id").join(counts, "station_id", "left").fillna(0, ["total", "idle", "busy", "fault"])
    network = per.agg(*[F.sum(c).cast("bigint").alias(c) for c in ["total", "idle", "busy", "fault"]]).select(
        F.lit(None).cast("bigint").alias("station_id"), "total", "idle", "busy", "fault"
    )
    out = per.select("station_id", *[F.col(c).cast("bigint") for c in ["total", "idle", "busy", "fault"]]).unionByName(network)
    working = F.col("total") - F.col("fault")
    return out.withColumns({
        "online_rate": F.when(F.col("total") != 0, working / F.col("total")),
        "occupancy": F.when(working != 0, F.col("busy") / working),
    })


def pile_usage(piles: DataFrame, orders: DataFrame) -> DataFrame:
    settled = F.col("status").isin(C.ORDER_FINISHED, C.ORDER_ABNORMAL)
    per = orders.groupBy("pile_id").agg(
        F.count_if(settled).alias("sessions"),
        F.coalesce(F.sum(F.when(settled, F.col("sim_minutes"))), F.lit(0)).cast("bigint").alias("minutes"),
        F.count_if(F.col("status") == C.ORDER_CHARGING).alias("_active"),
    )
    joined = piles.select(F.col("id").alias("pile_id"), "status").join(per, "pile_id", "left")
    return joined.select(
        "pile_id",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes"),
        ((F.col("status") == C.PILE_IN_USE) & (F.coalesce("_active", F.lit(0)) == 0)).alias("stale_busy"),
    )


def order_history(orders: DataFrame, piles: DataFrame, stations: DataFrame, page_size: int = 20) -> DataFrame:
    """Each user's orders newest first with page numbers, totals and the latest open order.

    Positions come from :func:`grouped_position`, and totals and the latest open order from
    aggregates, so a user with a very large share of all orders never sits in one task.
    """
    p = piles.select(F.col("id").alias("pile_id"), F.trim("code").alias("pile_code"))
    s = stations.select("station_id", F.trim("station_name").alias("station_name"))
    is_open = F.coalesce(F.col("status").isin(C.ORDER_CHARGING, C.ORDER_WAITING), F.lit(False))
    o = orders.select("id", "user_id", "pile_id", "station_id", "start_time", "status", "energy")
    o = grouped_position(o, "user_id", [F.desc_nulls_last("start_time"), F.desc("id")])
    totals = o.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_orders"), F.sum("energy").alias("user_energy"),
        F.min(F.when(is_open, F.col("position"))).alias("_open_pos"),
    )
    return o.join(totals, "user_id").join(p, "pile_id", "left").join(s, "station_id", "left").select(
        F.col("id").alias("order_id"), "user_id", "pile_code", "station_name", "position",
        F.ceil(F.col("position") / page_size).cast("int").alias("page"), "user_orders",
        F.coalesce(F.col("position") == F.col("_open_pos"), F.lit(False)).alias("latest_open"),
    )


def platform_summary(users: DataFrame, stations: DataFrame, orders: DataFrame) -> DataFrame:
    u = users.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("status") == C.USER_FROZEN).alias("frozen_users"),
        F.sum("balance").alias("total_balance"),
    )
    s = stations.agg(F.avg("price").alias("mean_price"))
    o = orders.agg(
        F.count_if(F.col("status") == C.ORDER_CHARGING).alias("active_orders"),
        F.count_if(F.col("status") == C.ORDER_FINISHED).alias("finished_orders"),
        F.sum(F.when(F.col("status") == C.ORDER_FINISHED, F.col("energy"))).alias("finished_energy"),
    )
    return u.crossJoin(s).crossJoin(o)


def search_stations(stations: DataFrame, piles: DataFrame, text: str = "hub") -> DataFrame:
    """Case-insensitive substring match on name or address, stations with an idle pile only."""
    needle = text.lower()
    match = F.contains(F.lower("station_name"), F.lit(needle)) | F.contains(F.lower("address"), F.lit(needle))
    idle = piles.filter(F.col("status") == C.PILE_IDLE).groupBy("station_id").agg(F.count(F.lit(1)).alias("idle_piles"))
    found = stations.filter(F.coalesce(match, F.lit(False))).join(idle, "station_id")
    return rank_rows(found, [F.desc("idle_piles"), F.col("price"), F.col("station_id")]).select(
        "station_id", "idle_piles", "price", "rank"
    )


def _contains(column: str, text: str) -> Column:
    """Whether a column holds ``text`` anywhere, whatever the case; a missing value holds nothing."""
    return F.coalesce(F.contains(F.lower(column), F.lower(F.lit(text))), F.lit(False))


def search_piles(piles: DataFrame, stations: DataFrame, text: str, status: int | None = None) -> DataFrame:
    """Piles found by their station's name or address, or else by their own code, optionally of one status.

    ``matched`` says which of the two it was. An empty text finds every pile of a known station.
    """
    text = text.strip()
    places = stations.select("station_id", (_contains("station_name", text) | _contains("address", text) | F.lit(not text)).alias("_place"))
    wanted = piles if status is None else piles.where(F.col("status") == status)
    matched = F.when(F.col("_place"), "station").when(_contains("code", text), "code")
    return wanted.join(places, "station_id").select(
        F.col("id").alias("pile_id"), "station_id", "status", matched.alias("matched")).where("matched IS NOT NULL")


def search_users(users: DataFrame, text: str) -> DataFrame:
    """Users whose masked phone number or nickname holds ``text``; an empty text finds everyone.

    The full number is neither read nor returned, so hidden digits find nobody.
    """
    found = _contains("phone_masked", text) | _contains("nickname", text) | F.lit(not text)
    return users.where(found).select("id", "phone_masked", "nickname", "balance", "status")


# --- tariffs -------------------------------------------------------------------------------------

# Default time-of-use bands: (start, end, multiplier of the station's base price).
DEFAULT_BANDS = [
    ("00:00", "07:00", 0.8),
    ("07:00", "10:00", 1.0),
    ("10:00", "12:00", 1.3),
    ("12:00", "17:00", 1.0),
    ("17:00", "21:00", 1.3),
    ("21:00", "23:00", 1.0),
    ("23:00", "24:00", 0.8),
]
DEFAULT_SERVICE_FEE = 0.10


def default_tariff_schedule(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Seven default bands for each station that has no price rules."""
    spark = stations.sparkSession
    bands = spark.createDataFrame(
        [(i + 1, s, e, m) for i, (s, e, m) in enumerate(DEFAULT_BANDS)],
        "period int, start_time string, end_time string, _mult double",
    )
    bare = stations.join(rules.select("station_id"), "station_id", "left_anti")
    return bare.crossJoin(F.broadcast(bands)).select(
        "station_id", "period", "start_time", "end_time",
        F.round(F.col("price") * F.col("_mult"), 3).alias("price"),
        F.lit(DEFAULT_SERVICE_FEE).alias("service_fee"),
    )


def station_tariffs(rules: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: its price ``bands`` in order of preference, and the ``other`` price where no band fits.

    Bands with the smaller period come first, then the smaller id. Outside all bands the rule with the
    smallest start (then id) counts, else the station's base price. Of rules for the same minutes only
    the preferred one is kept, so a station's list is bounded by its bands, not by its rules.
    """
    priced = rules.select("station_id", "period", "id", (F.col("price") + F.col("service_fee")).alias("unit"),
                          hhmm_to_minutes("start_time").alias("from"), hhmm_to_minutes("end_time").alias("to"))
    spans = priced.groupBy("station_id", "from", "to").agg(
        F.min(F.struct("period", "id", "unit", "from", "to")).alias("band"), F.min(F.struct("id", "unit")).alias("lowest"))
    start = F.coalesce("from", F.lit(1 << 30))
    per = spans.groupBy("station_id").agg(
        F.sort_array(F.collect_list("band")).alias("bands"),
        F.min(F.struct(start.alias("from"), "lowest")).getField("lowest").getField("unit").alias("first_rule"))
    base = stations.select("station_id", F.col("price").alias("base"))
    return per.join(base, "station_id", "full").select("station_id", "bands", F.coalesce("first_rule", "base").alias("other"))


def unit_price(minute) -> Column:
    """Price at a minute of the day from the ``bands`` and ``other`` price of a row; 1.0 if it has neither."""
    fits = F.filter("bands", lambda band: (band["from"] <= minute) & (minute < band["to"]))
    return F.round(F.coalesce(F.get(fits, F.lit(0))["unit"], F.col("other"), F.lit(1.0)), 3)


def minute_of_day(ts) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def price_lookup(orders: DataFrame, rules: DataFrame, stations: DataFrame) -> DataFrame:
    """Unit price (price + service fee) fixed at each order's start from its station's tariff.

    Every order meets its station's whole tariff as one row, so orders aren't multiplied by bands.
    """
    started = orders.where(F.col("start_time").isNotNull()).select(F.col("id").alias("order_id"), "station_id", "start_time")
    return started.join(station_tariffs(rules, stations), "station_id", "left").select(
        "order_id", unit_price(minute_of_day("start_time")).alias("unit_price"))


def tariff_what_if(sessions: DataFrame, rules: DataFrame, stations: DataFrame) -> DataFrame:
    """Revenue per station as charged, at the price when charging starts, and at the price when energy is drawn.

    A session draws its energy evenly from ``created`` to ``ended``. A day falls into pieces of constant
    price; how long a session lies in a piece, over any number of days, follows from how much of that piece
    has passed at its end and at its start. So a session stays one row, however long it is. Rules with a
    missing value are ignored.
    """
    tariffs = station_tariffs(rules.dropna(), stations)
    edges = F.flatten(F.transform("bands", lambda band: F.array(band["from"], band["to"])))
    edges = F.array_sort(F.array_distinct(F.array_compact(F.concat(F.coalesce(edges, F.array().cast("array<int>")), F.array(F.lit(0), F.lit(1440))))))
    pieces = tariffs.withColumn("edges", edges).withColumn("pieces", F.transform(
        F.slice("edges", 1, F.size("edges") - 1),
        lambda start, i: F.struct((start * 60).alias("from"), (F.get("edges", i + 1) * 60).alias("to"), unit_price(start).alias("unit"))))

    def passed(seconds, piece):
        """Seconds of a daily piece that have passed at a time."""
        length = piece["to"] - piece["from"]
        today = F.pmod(seconds, F.lit(86400)) - piece["from"]
        return F.floor(seconds / 86400) * length + F.least(F.greatest(today, F.lit(0)), length)

    start, end = epoch_seconds("created"), epoch_seconds("ended")
    without = F.array(F.struct(F.lit(0).alias("from"), F.lit(86400).alias("to"), F.lit(1.0).alias("unit")))
    drawn = F.aggregate(F.coalesce("pieces", without), F.lit(0.0),
                        lambda cost, piece: cost + piece["unit"] * (passed(end, piece) - passed(start, piece)))
    kwh = F.col("kwh_total").cast("double")
    priced = sessions.join(pieces, "station_id", "left").select(
        "station_id", kwh.alias("kwh"), F.col("charging_fees").cast("double").alias("charged"),
        (kwh * unit_price(minute_of_day("created"))).alias("at_start"), (kwh * drawn / (end - start)).alias("by_use"))
    return priced.groupBy("station_id").agg(*[F.sum(c).alias(c) for c in ("kwh", "charged", "at_start", "by_use")])


# --- bookings ------------------------------------------------------------------------------------


def queue_positions(reservations: DataFrame, cap: int = 10) -> DataFrame:
    q = reservations.filter((F.col("type") == C.RES_QUEUE) & F.col("status").isin(C.RES_ACTIVE, C.RES_ASSIGNED))
    waiting = F.col("status") == C.RES_ACTIVE
    order = Window.partitionBy("pile_id", waiting).orderBy("create_time", "id")
    length = F.count_if(waiting).over(Window.partitionBy("pile_id"))
    return q.select(
        F.col("id").alias("reservation_id"), "pile_id",
        F.when(waiting, F.row_number().over(order)).otherwise(0).cast("int").alias("position"),
        length.alias("queue_length"), (length > cap).alias("over_cap"),
    )


def _slot_time(date_col: str, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, F.col(date_col).cast("timestamp_ntz"))


def reservation_status(reservations: DataFrame, orders: DataFrame, as_of=AS_OF) -> DataFrame:
    """State of each active or assigned reservation at ``as_of``."""
    r = reservations.filter(F.col("status").isin(C.RES_ACTIVE, C.RES_ASSIGNED)).select(
        "id", "user_id", "pile_id", "type", "status", "assign_time", "expire_time", "reserve_date", "remind_sent",
        _slot_time("reserve_date", hhmm_to_minutes("reserve_start")).alias("_start"),
        _slot_time("reserve_date", hhmm_to_minutes("reserve_end")).alias("_end"),
    )
    # Orders are reduced per user and pile before joining, so no reservation is paired with every
    # order of a heavy user: an appointment needs an order on its date, a queue entry an order
    # after its assignment (that is, a latest start after it).
    now = _ts(as_of)
    starts = orders.filter(F.col("start_time") <= now)
    days = starts.select("user_id", "pile_id", F.to_date("start_time").alias("reserve_date")).distinct().withColumn(
        "_on_day", F.lit(True))
    latest = starts.groupBy("user_id", "pile_id").agg(F.max("start_time").alias("_latest"))
    appointment, queued = F.col("type") == C.RES_APPOINTMENT, F.col("type") == C.RES_QUEUE
    r = r.join(days, ["user_id", "pile_id", "reserve_date"], "left").join(latest, ["user_id", "pile_id"], "left")
    hit = (appointment & F.col("_on_day").isNotNull()) | (queued & (F.col("_latest") > F.col("assign_time")))
    r = r.withColumn("_fulfilled", F.coalesce(hit, F.lit(False)))
    expired = (appointment & (now >= F.col("_end") + F.expr("INTERVAL 15 MINUTES"))) | (
        queued & (F.col("status") == C.RES_ASSIGNED) & (now >= F.col("expire_time")))
    remind = appointment & (F.col("remind_sent") == 0) & (now >= F.col("_start") - F.expr("INTERVAL 10 MINUTES")) & (now < F.col("_start"))
    state = (
        F.when(F.col("_fulfilled"), "fulfilled")
        .when(F.coalesce(expired, F.lit(False)), "expired")
        .when(F.coalesce(remind, F.lit(False)), "remind_due")
        .otherwise("active")
    )
    return r.select(F.col("id").alias("reservation_id"), state.alias("state"))


FIRST_SLOT, LAST_SLOT, SLOT_MINUTES = 8 * 60, 21 * 60 + 30, 30


def free_booking_slots(piles: DataFrame, reservations: DataFrame) -> DataFrame:
    """Half-hour starts 08:00-21:30 per pile and booking date, marked booked or free."""
    dates = reservations.filter(F.col("reserve_date").isNotNull()).select("reserve_date").distinct()
    slots = F.sequence(F.lit(FIRST_SLOT), F.lit(LAST_SLOT), F.lit(SLOT_MINUTES))
    grid = piles.select(F.col("id").alias("pile_id")).crossJoin(dates).select(
        "pile_id", "reserve_date", F.explode(slots).alias("_slot")
    )
    booked = (
        reservations.filter((F.col("type") == C.RES_APPOINTMENT) & F.col("status").isin(C.RES_ACTIVE, C.RES_ASSIGNED))
        .select("pile_id", "reserve_date", hhmm_to_minutes("reserve_start").alias("_s"),
                hhmm_to_minutes("reserve_end").alias("_e"))
        .select("pile_id", "reserve_date", F.explode(F.sequence(F.lit(FIRST_SLOT), F.lit(LAST_SLOT), F.lit(SLOT_MINUTES))).alias("_slot"), "_s", "_e")
        .filter((F.col("_s") <= F.col("_slot")) & (F.col("_slot") < F.col("_e")))
        .select("pile_id", "reserve_date", "_slot").distinct().withColumn("_booked", F.lit(True))
    )
    return grid.join(booked, ["pile_id", "reserve_date", "_slot"], "left").select(
        "pile_id", "reserve_date", minutes_to_hhmm(F.col("_slot")).alias("slot"),
        F.coalesce("_booked", F.lit(False)).alias("booked"),
    )


# --- users ---------------------------------------------------------------------------------------

PHONE_PATTERN = r"^1[0-9]{10}$"


def pseudonymize_users(users: DataFrame, salt: str = "") -> DataFrame:
    """Valid phones get a salted SHA-256 key and a mask of first 3, '****', last 4 digits."""
    phone = F.trim("phone")
    valid = F.coalesce(phone.rlike(PHONE_PATTERN), F.lit(False))
    return users.select(
        "id", valid.alias("valid"),
        F.when(valid, F.sha2(F.concat(F.lit(salt), phone), 256)).alias("phone_key"),
        F.when(valid, F.concat(F.substring(phone, 1, 3), F.lit("****"), F.substring(phone, -4, 4))).alias("phone_mask"),
    )


def phone_key(col: str = "phone") -> Column:
    """Merge key: the trimmed phone without a leading +86."""
    return F.trim(F.regexp_replace(F.trim(col), r"^\+86", ""))


def merge_duplicate_users(users: DataFrame, orders: DataFrame, reservations: DataFrame,
                          wallet: DataFrame) -> DataFrame:
    keyed = users.select("id", "balance", phone_key().alias("_key"))
    mapping = keyed.withColumn("survivor", F.min("id").over(Window.partitionBy("_key")))
    survivors = mapping.groupBy("survivor").agg(
        F.count(F.lit(1)).alias("merged_ids"), F.sum("balance").alias("balance")
    )
    ids = mapping.select(F.col("id").alias("user_id"), "survivor")

    def repointed(facts: DataFrame, name: str) -> DataFrame:
        per_user = facts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        return per_user.join(ids, "user_id").groupBy("survivor").agg(F.sum("_n").cast("bigint").alias(name))

    out = survivors
    for facts, name in [(orders, "orders"), (reservations, "reservations"), (wallet, "wallet_events")]:
        out = out.join(repointed(facts, name), "survivor", "left")
    return out.select(
        F.col("survivor").alias("id"), "merged_ids", "balance",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["orders", "reservations", "wallet_events"]],
    )


ENERGY_TYPES = ["BEV", "PHEV"]


def normalize_vehicles(users: DataFrame) -> DataFrame:
    """One row per vehicle entry: normalised plate, validity, de-duplication and the single default."""
    v = users.select("id", F.posexplode("vehicles").alias("_pos", "_v")).select(
        F.col("id").alias("user_id"), "_pos",
        F.upper(F.trim("_v.plate_number")).alias("plate"),
        F.upper(F.trim("_v.energy_type")).alias("_etype"),
        F.col("_v.battery_capacity").alias("_cap"),
        F.col("_v.is_default").alias("_default"),
        F.col("_v.create_time").alias("_created"),
    )
    valid = F.coalesce(
        F.length("plate").between(2, 10) & F.col("_etype").isin(*ENERGY_TYPES) & F.col("_cap").between(1, 300),
        F.lit(False),
    )
    v = v.withColumn("valid", valid)
    newest_first = [F.desc_nulls_last("_created"), F.desc("_pos")]
    same_plate = Window.partitionBy("user_id", "plate", "valid").orderBy(*newest_first)
    v = v.withColumn("kept", F.col("valid") & (F.row_number().over(same_plate) == 1))
    pick = Window.partitionBy("user_id", "kept").orderBy(F.desc(F.coalesce(F.col("_default") == 1, F.lit(False))), *newest_first)
    v = v.withColumn("is_default", F.col("kept") & (F.row_number().over(pick) == 1))
    return v.select("user_id", "plate", "valid", "kept", "is_default")


def release_holds(users: DataFrame, orders: DataFrame) -> DataFrame:
    open_orders = orders.filter(F.col("status").isin(C.ORDER_CHARGING, C.ORDER_WAITING))
    unused = F.greatest(F.coalesce("freeze_amount", F.lit(0.0)) - F.coalesce("amount", F.lit(0.0)), F.lit(0.0))
    per = open_orders.groupBy(F.col("user_id").alias("id")).agg(F.sum(unused).alias("returned"))
    return users.select("id", "balance").join(per, "id", "left").select(
        "id", F.coalesce("returned", F.lit(0.0)).alias("returned"),
        F.greatest(F.col("balance") + F.coalesce("returned", F.lit(0.0)), F.lit(0.0)).alias("new_balance"),
    )


# --- station directory ----------------------------------------------------------------------------


def clean_station_directory(places: DataFrame) -> DataFrame:
    """Drop unnamed or unplaced rows, de-duplicate by id then by base name, and check ranges."""
    named = F.coalesce(F.trim("station_name") != "", F.lit(False))
    placed = F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & ~(
        (F.col("longitude") == 0) & (F.col("latitude") == 0)
    )
    kept = places.filter(named & placed)
    by_id = kept.withColumn("_r", F.row_number().over(Window.partitionBy("station_id").orderBy("station_id"))).filter(
        F.col("_r") == 1
    )
    base = F.trim(F.substring_index("station_name", "(", 1))
    by_name = by_id.withColumn("base_name", base).withColumn(
        "_r", F.row_number().over(Window.partitionBy(F.lower("base_name")).orderBy("station_id"))
    ).filter(F.col("_r") == 1)
    valid = (
        F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
        & (F.col("price") > 0) & (F.col("price") <= 100)
    )
    return by_name.select("station_id", "base_name", F.coalesce(valid, F.lit(False)).alias("valid"))


# --- charging progress ------------------------------------------------------------------------------


def progress_series(readings: DataFrame) -> DataFrame:
    """Charging progress runs per order; a new run starts when minutes go backwards."""
    replay = Window.partitionBy("order_id", "seq").orderBy("reading_time", "energy_kwh", "sim_minute")
    r = readings.withColumn("_copy", F.row_number().over(replay)).filter(F.col("_copy") == 1).drop("_copy")
    order = Window.partitionBy("order_id").orderBy("seq", "reading_time")
    r = r.withColumn("_back", F.coalesce(F.col("sim_minute") < F.lag("sim_minute").over(order), F.lit(False)).cast("int"))
    r = r.withColumn("run", (F.sum("_back").over(order.rowsBetween(Window.unboundedPreceding, 0)) + 1).cast("int"))
    in_run = Window.partitionBy("order_id", "run").orderBy("seq", "reading_time").rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumn("_cum", F.sum("energy_kwh").over(in_run))
    last = Window.partitionBy("order_id", "run", "sim_minute").orderBy(F.desc("seq"), F.desc("reading_time"))
    return r.withColumn("_k", F.row_number().over(last)).filter(F.col("_k") == 1).select(
        "order_id", "run", "sim_minute", F.col("_cum").alias("energy_kwh")
    )


# --- network profile forecast -------------------------------------------------------------------------

#: Hours of the day that carry more or less load than the plain average suggests.
HOUR_FACTORS = {(7, 9): 1.10, (17, 20): 1.20, (0, 5): 0.50}
WEEKEND_FACTOR = 1.15


def hourly_profile_forecast(orders: DataFrame, as_of=AS_OF, days: int = 14) -> DataFrame:
    """Next-day network energy per clock hour from the last ``days`` days of finished orders.

    Without energy in those days, all earlier days with orders stand in for them.
    """
    start = _ts(as_of) - F.expr(f"INTERVAL {days} DAYS")
    past = orders.filter((F.col("status") == C.ORDER_FINISHED) & (F.col("start_time") < _ts(as_of)))
    daily = past.groupBy(F.to_date("start_time").alias("_day"), F.hour("start_time").alias("hour")).agg(
        F.sum(F.when(F.col("start_time") >= start, F.col("energy"))).alias("_recent"), F.sum("energy").alias("_any"))
    per_hour = daily.groupBy("hour").agg((F.sum("_recent") / days).alias("recent"), F.avg("_any").alias("earlier"))
    hours = orders.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    factor = F.lit(1.0)
    for (first, last), value in HOUR_FACTORS.items():
        factor = F.when(F.col("hour").between(first, last), value).otherwise(factor)
    factor = factor * (WEEKEND_FACTOR if as_of.weekday() >= 5 else 1.0)
    kinds = ["recent", "earlier"]
    base = hours.join(per_hour, "hour", "left").select("hour", *[(F.coalesce(c, F.lit(0.0)) * factor).alias(c) for c in kinds])
    ring = base.unionByName(base.filter(F.col("hour") == 0).withColumn("hour", F.lit(24)))
    around = Window.orderBy("hour").rowsBetween(-1, 1)
    smooth = ring.select("hour", *[F.avg(c).over(around).alias(c) for c in kinds]).filter(F.col("hour") < 24)
    usable = smooth.agg(F.max(F.col("recent") > 0.01).alias("_usable"))
    return smooth.crossJoin(usable).select("hour", F.when(F.col("_usable"), F.col("recent")).otherwise(F.col("earlier")).alias("energy_kwh"))


def predicted_idle_rate(forecast: DataFrame, piles: DataFrame, hour: int) -> DataFrame:
    """Idle share of each station's piles, from the network forecast of ``hour`` and current pile states.

    Faulty piles draw no power. A pile without a status works, but isn't known to be idle.
    """
    working = F.coalesce(F.col("status") != C.PILE_FAULT, F.lit(True))
    per = piles.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_piles"), F.count_if(working).alias("working_piles"),
        F.coalesce(F.sum(F.when(working, F.col("power"))), F.lit(0.0)).alias("_power"),
        F.count_if(F.col("status") == C.PILE_IDLE).alias("_idle"),
    )
    load = forecast.filter(F.col("hour") == hour).select(F.col("energy_kwh").alias("_net"))
    total = per.agg(F.sum("_power").alias("_total"))
    share = F.try_divide(F.col("_net") * F.col("_power"), F.col("_total"))
    busy = F.least(F.col("_piles").cast("double"), share / F.greatest(F.col("_power") / F.col("_piles"), F.lit(0.1)))
    rate = 0.6 * (F.col("_piles") - busy) / F.col("_piles") + 0.4 * F.col("_idle") / F.col("_piles")
    return per.crossJoin(load).crossJoin(total).select(
        "station_id", "working_piles",
        F.when(F.col("_power") == 0, 0.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), rate))).alias("idle_rate"))
