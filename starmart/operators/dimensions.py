"""Dimension builders: calendar, time of day, geography and the keyed dimensions.

Every builder is a pure function of DataFrames. Business keys are matched
exactly (no trimming, case folding or NULL/'' merging); only the geography
treats a NULL region or city as equal to ''.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import date_key, hour_key, minute_key, non_blank, null_as_empty
from starmart.operators.keys import assign_dense_keys, bounded_broadcast, max_key

DEFAULT_BOUNDS = (dt.date(2024, 1, 1), dt.date(2026, 12, 31))


class DuplicateKeyError(RuntimeError):
    """A business key occurs more than once where it must be unique."""


def require_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when a non-blank business key repeats, naming the five smallest repeats.

    The ordered top five is taken per partition and merged, so the check is a
    single job whatever the number of partitions.
    """
    dup = (df.filter(non_blank(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .filter("n > 1").select(key).orderBy(key).limit(5).collect())
    if dup:
        raise DuplicateKeyError(f"{what}: repeated {key} {[r[0] for r in dup]}")


# ---------------------------------------------------------------- calendar

# Event feeds: their timestamp, and the clock time that their facts refer to.
EVENT_CLOCKS = {"usage_events": ("event_ts", minute_key), "billing": ("op_ts", minute_key), "payments": ("payment_ts", minute_key),
                "network_kpi": ("kpi_ts", hour_key)}


def clock_times(events: dict[str, DataFrame]) -> DataFrame:
    """(time_key, lo, hi): clock times that occur in some event feeds, and the first and last date each occurs on.

    One pass per feed serves both the calendar and the times of day.
    """
    parts = [df.groupBy(EVENT_CLOCKS[name][1](EVENT_CLOCKS[name][0]).alias("time_key"))
             .agg(F.min(F.col(EVENT_CLOCKS[name][0]).cast("date")).alias("lo"), F.max(F.col(EVENT_CLOCKS[name][0]).cast("date")).alias("hi"))
             for name, df in events.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("time_key").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def calendar_bounds(clock: DataFrame, subscribers: DataFrame | None = None, calendar: DataFrame | None = None) -> DataFrame:
    """(min_date, max_date) over clock times, subscriber lifetimes and an earlier calendar; default bounds if all are empty."""
    parts = [clock.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))]
    if subscribers is not None:
        parts.append(subscribers.agg(F.least(F.min("activation_date"), F.min("deactivation_date")).alias("lo"),
                                     F.greatest(F.max("activation_date"), F.max("deactivation_date")).alias("hi")))
    if calendar is not None:
        parts.append(calendar.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")))
    return reduce(DataFrame.unionByName, parts).agg(F.coalesce(F.min("lo"), F.lit(DEFAULT_BOUNDS[0])).alias("min_date"),
                                                    F.coalesce(F.max("hi"), F.lit(DEFAULT_BOUNDS[1])).alias("max_date"))


def date_bounds(usage: DataFrame, billing: DataFrame, payments: DataFrame, network_kpi: DataFrame,
                subscribers: DataFrame) -> DataFrame:
    """(min_date, max_date) over event dates and subscriber lifetimes."""
    events = {"usage_events": usage, "billing": billing, "payments": payments, "network_kpi": network_kpi}
    return calendar_bounds(clock_times(events), subscribers)


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per day from min_date to max_date inclusive, with parts and flags."""
    days = (bounds.filter(F.col("min_date") <= F.col("max_date"))
            .select(F.explode(F.sequence("min_date", "max_date")).alias("full_date")))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (F.last_day(d) == d).alias("is_month_end"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    )


def dim_time(usage: DataFrame, billing: DataFrame, payments: DataFrame, network_kpi: DataFrame) -> DataFrame:
    """Clock times that occur: minutes of usage, billing and payments, hours of readings."""
    return time_parts(clock_times({"usage_events": usage, "billing": billing, "payments": payments, "network_kpi": network_kpi}))


def time_parts(keys: DataFrame) -> DataFrame:
    """The time-of-day dimension of the distinct ``time_key`` values given."""
    keys = keys.filter(F.col("time_key").isNotNull())
    h = (F.col("time_key") / 10000).cast("int")
    m = ((F.col("time_key") % 10000) / 100).cast("int")
    return keys.select(
        "time_key",
        F.format_string("%02d:%02d:00", h, m).alias("full_time"),
        h.cast("smallint").alias("hour"),
        m.cast("smallint").alias("minute"),
        F.lit(0).cast("smallint").alias("second"),
    )


# ---------------------------------------------------------------- geography

_GEO_MATCH_COLS = ("_gc", "_gr", "_gt")


def _place_candidates(*frames: DataFrame) -> DataFrame:
    out = None
    for f in frames:
        p = f.select("country", "region", "city").filter(non_blank("country"))
        out = p if out is None else out.unionByName(p)
    return out


def _conform_places(cands: DataFrame) -> DataFrame:
    """One row per place under NULL = '' on region and city; NULL wins over ''."""
    return (cands
            .groupBy("country", null_as_empty("region").alias("_r"), null_as_empty("city").alias("_c"))
            .agg(F.max(F.col("region").isNull().cast("int")).alias("_rn"),
                 F.max(F.col("city").isNull().cast("int")).alias("_cn"))
            .select("country",
                    F.when((F.col("_r") == "") & (F.col("_rn") == 1), F.lit(None).cast("string"))
                    .otherwise(F.col("_r")).alias("region"),
                    F.when((F.col("_c") == "") & (F.col("_cn") == 1), F.lit(None).cast("string"))
                    .otherwise(F.col("_c")).alias("city")))


def dim_geo(subscribers: DataFrame, cell_sites: DataFrame) -> DataFrame:
    """Conformed places of subscribers and cell sites, with dense geo keys."""
    places = _conform_places(_place_candidates(subscribers, cell_sites))
    keyed = assign_dense_keys(
        places.withColumn("_r", null_as_empty("region")).withColumn("_c", null_as_empty("city")),
        ["country", "_r", "_c"], "geo_key")
    return keyed.select("geo_key", "country", "region", "city")


def _geo_match_key(df: DataFrame, country: str = "country", region: str = "region", city: str = "city"):
    return df.withColumns({"_gc": F.col(country), "_gr": null_as_empty(region), "_gt": null_as_empty(city)})


def resolve_geo(df: DataFrame, geo: DataFrame) -> DataFrame:
    """Add geo_key: country compared exactly, region and city with NULL equal to ''."""
    g = _geo_match_key(geo.select("geo_key", "country", "region", "city")).select("geo_key", *_GEO_MATCH_COLS)
    left = _geo_match_key(df)
    return left.join(bounded_broadcast(g), list(_GEO_MATCH_COLS), "left").drop(*_GEO_MATCH_COLS)


def dim_geo_incremental(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the places of ``batch`` that ``existing`` lacks; returns all places with is_new.

    New places are found with an anti join under the geography equality, so
    running the step twice adds nothing the second time. Stored places keep
    their keys; new ones are numbered after the largest stored key.
    """
    cands = _place_candidates(batch)
    stored = _geo_match_key(existing).select(*_GEO_MATCH_COLS)
    fresh = (_geo_match_key(cands).join(bounded_broadcast(stored), list(_GEO_MATCH_COLS), "left_anti")
             .select("country", "region", "city"))
    fresh = _conform_places(fresh)
    fresh = fresh.withColumn("_r", null_as_empty("region")).withColumn("_c", null_as_empty("city"))
    keyed = assign_dense_keys(fresh, ["country", "_r", "_c"], "geo_key", offset=max_key(existing, "geo_key"))
    return (existing.select("geo_key", "country", "region", "city", F.lit(False).alias("is_new"))
            .unionByName(keyed.select("geo_key", "country", "region", "city", F.lit(True).alias("is_new"))))


# ---------------------------------------------------------------- keyed dimensions

SUBSCRIBER_ATTRS = ["msisdn", "customer_type", "segment", "status", "activation_date", "deactivation_date"]


def dim_subscriber(subscribers: DataFrame, geo: DataFrame, check: bool = True) -> DataFrame:
    """Subscriber dimension: non-blank IDs, place resolved, dense keys in ID order."""
    src = subscribers.filter(non_blank("subscriber_id"))
    if check:
        require_unique(src, "subscriber_id", "subscribers")
    resolved = resolve_geo(src, geo)
    keyed = assign_dense_keys(resolved, ["subscriber_id"], "subscriber_key")
    return keyed.select("subscriber_key", "subscriber_id", *SUBSCRIBER_ATTRS, "geo_key")


def _catalogue(df: DataFrame, code: str, key: str, attrs: list[str], what: str, check: bool) -> DataFrame:
    src = df.filter(non_blank(code))
    if check:
        require_unique(src, code, what)
    return assign_dense_keys(src, [code], key).select(key, code, *attrs)


def dim_tariff(tariffs: DataFrame, check: bool = True) -> DataFrame:
    return _catalogue(tariffs, "tariff_code", "tariff_key",
                      ["tariff_name", "tariff_type", "is_active", "valid_from", "valid_to"], "tariffs", check)


def dim_service(services: DataFrame, check: bool = True) -> DataFrame:
    return _catalogue(services, "service_code", "service_key",
                      ["service_name", "service_group", "is_recurring"], "services", check)


def dim_channel(channels: DataFrame, check: bool = True) -> DataFrame:
    return _catalogue(channels, "channel_code", "channel_key", ["channel_name", "channel_type"], "channels", check)


def dim_cell_site(cell_sites: DataFrame, geo: DataFrame, check: bool = True) -> DataFrame:
    src = cell_sites.filter(non_blank("cell_id"))
    if check:
        require_unique(src, "cell_id", "cell_sites")
    resolved = resolve_geo(src, geo)
    return assign_dense_keys(resolved, ["cell_id"], "cell_key").select(
        "cell_key", "cell_id", "geo_key", "technology", "site_name")


def with_place(dim: DataFrame, geo: DataFrame) -> DataFrame:
    """Replace geo_key by the place's geo_country, geo_region and geo_city."""
    g = geo.select("geo_key", F.col("country").alias("geo_country"), F.col("region").alias("geo_region"),
                   F.col("city").alias("geo_city"))
    return dim.join(bounded_broadcast(g), "geo_key", "left").drop("geo_key")


# ---------------------------------------------------------------- type-1 upsert

def upsert_type1(existing: DataFrame, batch: DataFrame, business_key: str, surrogate_key: str,
                 attrs: list[str]) -> DataFrame:
    """Type-1 merge: batch rows overwrite every attribute (NULL included) of known keys.

    Known keys keep their surrogate key; new keys are numbered after the
    largest existing key. A presence flag picks the side, so an incoming
    NULL does overwrite. The batch must already be checked for repeated keys.
    """
    old = existing.select(business_key, surrogate_key, *attrs)
    new = batch.select(business_key, *attrs).withColumn("_in_batch", F.lit(True))
    merged = old.alias("o").join(new.alias("n"), business_key, "full_outer")
    take_new = F.col("n._in_batch").isNotNull()
    picked = merged.select(
        business_key,
        F.col(f"o.{surrogate_key}").alias(surrogate_key),
        *[F.when(take_new, F.col(f"n.{a}")).otherwise(F.col(f"o.{a}")).alias(a) for a in attrs])
    known = picked.filter(F.col(surrogate_key).isNotNull())
    fresh = picked.filter(F.col(surrogate_key).isNull()).drop(surrogate_key)
    fresh = assign_dense_keys(fresh, [business_key], surrogate_key, offset=max_key(existing, surrogate_key))
    return known.unionByName(fresh.select(*known.columns))
