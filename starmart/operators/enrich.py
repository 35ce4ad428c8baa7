"""Row enrichment operators: weighted assignment, lifetimes, time factors,
usage rating, subscriber-month expansion, the recurring fee run, outage tagging
and the as-of tariff lookup.

Parameters (weights, rate card, fees, seasonal factors) are passed in as small
Python tables and compiled into literal maps or CASE expressions, so the
operators run entirely inside Spark's generated code.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.expressions import dec, non_blank
from starmart.operators.dimensions import require_unique
from starmart.operators.keys import bounded_broadcast
from starmart.session import materialize

# Service preference weights by segment, in category order DATA, VOICE, SMS.
SERVICE_WEIGHTS = {
    "Mass": [("DATA", 52), ("VOICE", 36), ("SMS", 12)],
    "Youth": [("DATA", 78), ("VOICE", 14), ("SMS", 8)],
    "Premium": [("DATA", 58), ("VOICE", 32), ("SMS", 10)],
    "Business": [("DATA", 42), ("VOICE", 48), ("SMS", 10)],
}

# Seasonal month weights, January to December.
MONTH_WEIGHTS = ["0.85", "0.90", "1.00", "0.95", "1.05", "1.10", "1.15", "1.20", "1.05", "1.10", "1.15", "1.35"]
# Year trend; any other year has trend 1.
YEAR_TREND = {2024: "0.85", 2025: "1.00", 2026: "1.20"}

# Rate card per tariff: (per MB, per minute, per SMS).
RATE_CARD = {
    "T01": ("0.0090", "0.650", "0.300"),
    "T02": ("0.0115", "1.000", "0.325"),
    "T03": ("0.0095", "0.775", "0.290"),
    "T04": ("0.0055", "0.575", "0.250"),
    "T05": ("0.0150", "1.300", "0.400"),
    "T06": ("0.0135", "1.450", "0.425"),
    "T07": ("0.0070", "0.500", "0.225"),
    "T08": ("0.0210", "1.800", "0.575"),
}
# Voice intensity by subscriber segment; other segments use 1.
SEGMENT_INTENSITY = {"Mass": "1.0", "Youth": "1.2", "Premium": "1.7", "Business": "2.0"}
# Data promotion: factor applied to DATA events in the given (year, month).
DATA_PROMOTIONS = {(2025, 4): "0.85"}

# Monthly fee per tariff and fee multiplier by segment (others use 1).
MONTHLY_FEES = {"T01": 425, "T02": 500, "T03": 650, "T04": 700, "T05": 1300, "T06": 1900, "T07": 385, "T08": 310}
SEGMENT_FEE_MULTIPLIER = {"Mass": "1.0", "Youth": "0.9", "Premium": "1.4", "Business": "1.7"}


def _literal_map(mapping: dict, key_type: str, value_type: T.DataType) -> Column:
    parts = []
    for k, v in mapping.items():
        parts += [F.lit(k).cast(key_type), F.lit(Decimal(str(v))).cast(value_type)]
    return F.create_map(*parts)


# ---------------------------------------------------------------- weighted assignment

def hash_uniform_int(seed: int, key: str | Column) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an integer in [0, 2^32)."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def weighted_choice(u_int: Column, by: Column, weights: dict[str, list[tuple[str, int]]]) -> Column:
    """The first category whose running weight exceeds u * total, per group ``by``.

    With u = u_int / 2^32 the test ``running > u * total`` is done exactly in
    integers as ``running * 2^32 > u_int * total``. An unlisted group gives NULL.
    """
    expr = None
    scale = F.lit(1 << 32).cast("decimal(38,0)")
    u = u_int.cast("decimal(38,0)")
    for group, items in weights.items():
        total = sum(w for _, w in items)
        running = 0
        choice = None
        for i, (cat, w) in enumerate(items):
            running += w
            cond = F.lit(running).cast("decimal(38,0)") * scale > u * F.lit(total).cast("decimal(38,0)")
            choice = F.when(cond, F.lit(cat)) if choice is None else choice.when(cond, F.lit(cat))
        branch = (by == F.lit(group))
        expr = F.when(branch, choice) if expr is None else expr.when(branch, choice)
    return expr


def weighted_assign(subscribers: DataFrame, seed: int = 42, weights=None) -> DataFrame:
    """A reproducible preferred service per subscriber from its segment's weights."""
    subs = subscribers.filter(non_blank("subscriber_id"))
    require_unique(subs, "subscriber_id", "subscribers")
    u = hash_uniform_int(seed, "subscriber_id")
    return subs.select("subscriber_id", "segment",
                       weighted_choice(u, F.col("segment"), weights or SERVICE_WEIGHTS).alias("service_code"))


# ---------------------------------------------------------------- lifetimes

def unique_subscribers(subscribers: DataFrame, *cols: str) -> DataFrame:
    """One row per non-blank subscriber_id, so lookups never multiply event rows.

    IDs are unique in a valid feed; should one repeat, its smallest record (by
    ``cols``, in their order, NULL first) is taken whole. The result is stored:
    adaptive execution splits a very busy account's events in a join only if the
    other side comes from a plain scan, not straight from an aggregation.
    """
    subs = subscribers.filter(non_blank("subscriber_id"))
    return materialize(subs.groupBy("subscriber_id").agg(F.min(F.struct(*cols)).alias("_one")).select("subscriber_id", "_one.*"))


def events_in_lifetime(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Flag each usage row by whether its date lies in its subscriber's lifetime.

    NULL when the subscriber is unknown or has no activation date; a reversed
    lifetime makes every date false.
    """
    subs = unique_subscribers(subscribers, "activation_date", "deactivation_date").withColumnRenamed(
        "subscriber_id", "_sid")
    j = usage.join(bounded_broadcast(subs), usage.subscriber_id == subs._sid, "left")
    d = F.col("event_ts").cast("date")
    flag = (F.when(F.col("_sid").isNull() | F.col("activation_date").isNull(), F.lit(None).cast("boolean"))
            .otherwise((F.col("activation_date") <= d)
                       & (F.col("deactivation_date").isNull() | (d <= F.col("deactivation_date")))))
    return j.select("event_id", "event_ts", "subscriber_id", flag.alias("in_lifetime"))


# ---------------------------------------------------------------- time factors

def month_weight(ts: Column) -> Column:
    return F.try_element_at(_literal_map({i + 1: w for i, w in enumerate(MONTH_WEIGHTS)}, "int",
                                     T.DecimalType(4, 2)), F.month(ts))


def year_trend(ts: Column) -> Column:
    return F.coalesce(F.try_element_at(_literal_map(YEAR_TREND, "int", T.DecimalType(4, 2)), F.year(ts)),
                      dec(1, 4, 2))


def time_factor(ts: Column) -> Column:
    """Month weight times year trend, exact (4 decimal places)."""
    return (month_weight(ts) * year_trend(ts)).cast("decimal(8,4)")


def daypart(ts: Column) -> Column:
    h = F.hour(ts)
    return F.when(h >= 18, "evening").when(h < 6, "night").otherwise("day")


def time_factors(usage: DataFrame) -> DataFrame:
    ts = F.col("event_ts")
    return usage.select("event_id", "event_ts", time_factor(ts).alias("time_factor"), daypart(ts).alias("daypart"))


# ---------------------------------------------------------------- rating

def rate_usage(usage: DataFrame, subscribers: DataFrame, rate_card=None, intensity=None,
               promotions=None) -> DataFrame:
    """Rate each usage event from the rate card; exact decimals, rounded once to 4 places.

    VOICE: seconds * per-minute rate * segment intensity * time factor / 60.
    SMS: units * per-SMS rate. DATA: MB * per-MB rate * promotion factor.
    Unknown tariffs or services, or a NULL measure, give a NULL amount.
    """
    card = rate_card or RATE_CARD
    ts = F.col("event_ts")
    per_mb = F.try_element_at(_literal_map({k: v[0] for k, v in card.items()}, "string", T.DecimalType(8, 4)),
                          F.col("tariff_code"))
    per_min = F.try_element_at(_literal_map({k: v[1] for k, v in card.items()}, "string", T.DecimalType(8, 4)),
                           F.col("tariff_code"))
    per_sms = F.try_element_at(_literal_map({k: v[2] for k, v in card.items()}, "string", T.DecimalType(8, 4)),
                           F.col("tariff_code"))
    subs = unique_subscribers(subscribers, "segment").withColumnRenamed("subscriber_id", "_sid")
    j = usage.join(bounded_broadcast(subs), usage.subscriber_id == subs._sid, "left")
    inten = F.coalesce(F.try_element_at(_literal_map(intensity or SEGMENT_INTENSITY, "string", T.DecimalType(3, 1)),
                                    F.col("segment")), dec(1, 3, 1))
    promo = F.lit(None).cast("decimal(4,2)")
    for (y, m), f in (promotions or DATA_PROMOTIONS).items():
        promo = F.when((F.year(ts) == y) & (F.month(ts) == m), dec(f, 4, 2)).otherwise(promo)
    promo = F.coalesce(promo, dec(1, 4, 2))
    secs = F.col("call_duration_sec").cast("decimal(10,0)")
    voice = F.round(secs * per_min * inten * time_factor(ts) / F.lit(60).cast("decimal(2,0)"), 4)
    sms = F.round(F.col("units") * per_sms, 4)
    data = F.round(F.col("traffic_mb") * per_mb * promo, 4)
    svc = F.col("service_code")
    amount = (F.when(svc == "VOICE", voice).when(svc == "SMS", sms).when(svc == "DATA", data)
              .cast("decimal(18,4)"))
    return j.select("event_id", "event_ts", "subscriber_id", "tariff_code", "service_code",
                    "revenue_amount", amount.alias("rated_amount"))


# ---------------------------------------------------------------- months and fees

def first_month_start_on_or_after(d: Column) -> Column:
    return F.when(F.dayofmonth(d) == 1, d).otherwise(F.add_months(F.trunc(d, "month"), 1))


def month_starts_between(lo: Column, hi: Column) -> Column:
    """Array of month starts m with lo <= m <= hi (empty when none)."""
    first = first_month_start_on_or_after(lo)
    last = F.trunc(hi, "month")
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))


def _lifetime(start: dt.date, end: dt.date) -> tuple[Column, Column]:
    """First and last day of a subscriber record's lifetime inside [start, end]."""
    return (F.greatest(F.col("activation_date"), F.lit(start)),
            F.least(F.coalesce(F.col("deactivation_date"), F.lit(end)), F.lit(end)))


def subscriber_months(subscribers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(subscriber_id, month_start) for month starts in [start, end] inside the lifetime."""
    subs = subscribers.filter(non_blank("subscriber_id") & F.col("activation_date").isNotNull())
    return (subs.select("subscriber_id", F.explode(month_starts_between(*_lifetime(start, end))).alias("month_start"))
            .distinct())


def monthly_fee_run(subscriptions: DataFrame, subscribers: DataFrame, start: dt.date, end: dt.date,
                    fees=None, multipliers=None) -> DataFrame:
    """The monthly fee of each subscription for each month it and its subscriber cover.

    amount = fee * segment multiplier * year trend, rounded to 4 places, with
    no proration. Tariffs without a fee give no rows. Each subscription meets its
    subscriber once, before it is expanded into months, so what a join holds
    doesn't grow with the number of months.
    """
    fee_map = _literal_map(fees or MONTHLY_FEES, "string", T.DecimalType(10, 4))
    mult = F.coalesce(F.try_element_at(_literal_map(multipliers or SEGMENT_FEE_MULTIPLIER, "string",
                                                T.DecimalType(3, 1)), F.col("segment")), dec(1, 3, 1))
    # Lifetimes in whole months: however often an ID repeats, few of them differ.
    born, gone = _lifetime(start, end)
    first, last = first_month_start_on_or_after(born), F.trunc(gone, "month")
    lifetime = F.when(F.col("activation_date").isNotNull() & (first <= last), F.struct(first.alias("first"), last.alias("last")))
    owners = (subscribers.filter(non_blank("subscriber_id")).groupBy("subscriber_id")
              .agg(F.min(F.struct("segment")).alias("_one"), F.collect_set(lifetime).alias("lifetimes"))
              .select("subscriber_id", "_one.segment", "lifetimes"))
    lo = F.greatest(F.col("valid_from"), F.lit(start))
    hi = F.least(F.coalesce(F.col("valid_to"), F.lit(end)), F.lit(end))
    months = (subscriptions
              .withColumn("fee", F.try_element_at(fee_map, F.col("tariff_code")))
              .filter(F.col("fee").isNotNull())
              .join(owners.hint("merge"), "subscriber_id")
              .select("subscription_id", "subscriber_id", "tariff_code", "fee", "segment", "lifetimes",
                      F.explode(month_starts_between(lo, hi)).alias("month_start"))
              .filter(F.exists("lifetimes", lambda x: F.col("month_start").between(x["first"], x["last"]))))
    amount = F.round(F.col("fee") * mult * year_trend(F.col("month_start")), 4).cast("decimal(18,4)")
    return months.select("subscription_id", "subscriber_id", "tariff_code", "month_start",
                         amount.alias("amount"), F.lit("monthly_fee").alias("charge_type"))


# ---------------------------------------------------------------- intervals

def _days_covered(start: Column, end: Column) -> Column:
    """Array of the calendar dates from start to end, both included (empty when reversed)."""
    lo, hi = start.cast("date"), end.cast("date")
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def _months_covered(start: Column, end: Column) -> Column:
    """Array of the month starts of the months from start to end, both included."""
    lo, hi = F.trunc(start.cast("date"), "month"), F.trunc(end.cast("date"), "month")
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))


# ---------------------------------------------------------------- outages

def outage_counts(points: DataFrame, windows: DataFrame, latest) -> DataFrame:
    """(cell_id, ts, n): how many windows of the cell contain each distinct (cell_id, ts).

    Windows are exploded into the days they cover (an open window up to
    ``latest``) and met by an equi-join on (cell, day); each point pairs only
    with the windows covering its own day, however many windows or readings a
    single cell has.
    """
    w = windows.filter(F.col("cell_id").isNotNull()).select(
        F.col("cell_id").alias("_cell"), "start_ts", "end_ts",
        F.explode(_days_covered(F.col("start_ts"), F.coalesce(F.col("end_ts"), F.lit(latest)))).alias("_day"))
    pts = points.select("cell_id", "ts", F.col("ts").cast("date").alias("_day"))
    hit = pts.join(w, (pts.cell_id == w._cell) & (pts._day == w._day)
                   & (w.start_ts <= pts.ts) & (w.end_ts.isNull() | (pts.ts <= w.end_ts)))
    return hit.groupBy("cell_id", "ts").agg(F.count(F.lit(1)).alias("n"))


def outage_tagging(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Flag readings inside an outage window of their own cell; never multiplies rows.

    Window counts are computed once per distinct (cell, reading time) and
    joined back on that unique key.
    """
    latest = readings.agg(F.max("kpi_ts")).first()[0]
    points = readings.filter(F.col("cell_id").isNotNull()).select("cell_id", F.col("kpi_ts").alias("ts")).distinct()
    counts = outage_counts(points, windows, latest).withColumnRenamed("cell_id", "_c").withColumnRenamed("ts", "_t")
    j = readings.join(counts, (readings.cell_id == counts._c) & (readings.kpi_ts == counts._t), "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.select("kpi_id", "kpi_ts", "cell_id", (n > 0).alias("in_outage"), n.alias("outage_count"))


# ---------------------------------------------------------------- as-of tariff

def _tariff_spans(subscriptions: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """(_sid, _start, _end, subscription_id, _tariff): the subscription in force from day to day.

    Spans of a subscriber don't overlap. Only days from ``first`` to ``last`` are covered.
    """
    lo = F.greatest(F.col("valid_from"), F.lit(first).cast("date"))
    hi = F.least(F.coalesce(F.col("valid_to"), F.lit(last).cast("date")), F.lit(last).cast("date"))
    subs = (subscriptions.filter(F.col("subscriber_id").isNotNull() & F.col("valid_from").isNotNull())
            .select(F.col("subscriber_id").alias("_sid"), "subscription_id", F.col("tariff_code").alias("_tariff"),
                    "valid_from", lo.alias("_lo"), hi.alias("_hi"))
            .filter((F.col("_lo") <= F.col("_hi")) & (F.col("valid_from") <= F.col("_hi"))))
    # The choice can only change where a subscription starts or has ended.
    days = subs.select("_sid", F.explode(F.array("_lo", F.date_add("_hi", 1))).alias("_start")).distinct()
    following = F.lead("_start").over(Window.partitionBy("_sid").orderBy("_start"))
    spans = days.withColumn("_end", F.date_sub(following, 1)).filter(F.col("_end").isNotNull())
    yearly = subs.withColumn("_year", F.explode(F.sequence(F.year("_lo"), F.year("_hi"))))
    latest = F.struct((-F.unix_date("valid_from")).alias("age"), "subscription_id", "_tariff")
    return (spans.withColumn("_year", F.year("_start")).join(yearly, ["_sid", "_year"])
            .filter(F.col("_start").between(F.col("_lo"), F.col("_hi")))
            .groupBy("_sid", "_start", "_end").agg(F.min(latest).alias("_best"))
            .select("_sid", "_start", "_end", "_best.subscription_id", "_best._tariff"))


def usage_tariff_asof(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """For each usage row, the subscription in force on its date (latest valid_from, then
    smallest subscription_id) and whether the recorded tariff agrees.

    The choice is made once for each span of days in which it stays the same, from the
    subscriptions alone. Spans are cut at month ends and met by an equi-join on
    (subscriber, month), which holds the spans and streams the events past them: a
    subscriber has at most 31 spans a month, so a busy account takes no more memory.
    """
    d = F.col("event_ts").cast("date")
    first, last = usage.agg(F.min(d), F.max(d)).first()
    spans = _tariff_spans(subscriptions, first, last)
    # Stored, so that the join can split the events of a very busy account.
    spans = materialize(spans.withColumn("_month", F.explode(_months_covered(F.col("_start"), F.col("_end")))))
    j = usage.join(spans.hint("shuffle_hash"), (usage.subscriber_id == spans._sid) & (F.trunc(d, "month") == spans._month)
                   & d.between(spans._start, spans._end), "left")
    tariff = F.col("_tariff")
    matches = F.when(F.col("tariff_code").isNotNull() & tariff.isNotNull(), F.col("tariff_code") == tariff)
    return j.select("event_id", "event_ts", "subscriber_id", "tariff_code", "subscription_id",
                    tariff.alias("subscribed_tariff"), matches.alias("tariff_matches"))
