"""Jobs over a feed folder: staging, dimensions, facts, checks, marts and reports.

Every job takes ``(spark, feed_dir)`` and returns a DataFrame. Jobs that read
the warehouse share one load per feed folder and session: the first such job
runs the full load into the session's shared folder, later ones reuse it.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import contracts, dimensions as dims, facts
from starmart.plans import marts
from starmart.plans.additions import add_delivery, fact_gains
from starmart.plans.warehouse import (Warehouse, build_candidate, fact_row_counts as _fact_row_counts, load_warehouse,
                                      publish_candidate, run_checks, table_totals)
from starmart.plans.stored_marts import mart_differences, refresh_marts
from starmart.schemas import FEEDS, LOAD_FEEDS
from starmart.session import file_system, materialize, shared_dir
from starmart.sources.feeds import Feeds, row_counts

_LOCK = threading.RLock()
_CANDIDATES: dict[tuple, tuple[Warehouse, dict[str, DataFrame]]] = {}
_PASSED: set[tuple] = set()
# What reports on a subject read: warehouse tables, and the feeds whose values end up there.
SUBJECTS = {
    "network": (("dim_date", "dim_time", "dim_geo", "dim_cell_site", "fact_network_kpi"), ("cell_sites", "network_kpi")),
    "subscribers": (("dim_date", "dim_geo", "dim_subscriber"), ("subscribers",)),
    "usage": (("dim_date", "dim_time", "dim_geo", "dim_subscriber", "dim_tariff", "dim_service", "dim_cell_site", "fact_usage"),
              ("subscribers", "tariffs", "services", "cell_sites", "usage_events")),
    "payments": (("dim_date", "dim_geo", "dim_subscriber", "dim_channel", "fact_payment"), ("subscribers", "channels", "payments")),
}
_WAREHOUSES: dict[tuple, Warehouse] = {}


def warehouse_target(spark: SparkSession, feed_dir: str) -> str:
    digest = hashlib.sha1(feed_dir.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/warehouse/{digest}"


def session_key(spark: SparkSession, feed_dir: str) -> tuple:
    """Identifies the feeds as they are now, so that changed ones are loaded again."""
    fs, folder = file_system(spark, feed_dir)
    state = []
    for found in fs.listStatus(folder) if fs.exists(folder) else ():
        name = found.getPath().getName()
        if name.split(".")[0] in LOAD_FEEDS:
            inside = fs.getContentSummary(found.getPath())
            state.append((name, found.getModificationTime(), inside.getLength(), inside.getFileCount()))
    return spark.sparkContext.applicationId, feed_dir, tuple(sorted(state))


def warehouse(spark: SparkSession, feed_dir: str) -> Warehouse:
    """The warehouse loaded from ``feed_dir`` in this session (loaded on first use)."""
    key = session_key(spark, feed_dir)
    with _LOCK:
        if key not in _WAREHOUSES:
            _WAREHOUSES[key] = publish_candidate(*candidate(spark, feed_dir))
        return _WAREHOUSES[key]


def candidate(spark: SparkSession, feed_dir: str) -> tuple[Warehouse, dict[str, DataFrame]]:
    """The warehouse built from ``feed_dir`` in this session before any check, and its feeds."""
    key = session_key(spark, feed_dir)
    with _LOCK:
        if key not in _CANDIDATES:
            _CANDIDATES[key] = build_candidate(spark, feed_dir, warehouse_target(spark, feed_dir))
        return _CANDIDATES[key]


def warehouse_for(spark: SparkSession, feed_dir: str, *subjects: str) -> Warehouse:
    """The warehouse for reports on ``subjects`` (see SUBJECTS): only the tables they read must pass the checks.

    A warehouse that is already published has passed them all.
    """
    key = session_key(spark, feed_dir)
    with _LOCK:
        if key in _WAREHOUSES:
            return _WAREHOUSES[key]
        built, staged = candidate(spark, feed_dir)
        if (key, subjects) not in _PASSED:
            tables, feeds = ({n for s in subjects for n in SUBJECTS[s][part]} for part in (0, 1))
            run_checks({n: built[n] for n in tables}, {n: staged[n] for n in feeds})
            _PASSED.add((key, subjects))
        return built


def warehouse_full_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run a fresh full load and return its audit (rows per fact)."""
    key = session_key(spark, feed_dir)
    built = build_candidate(spark, feed_dir, warehouse_target(spark, feed_dir))
    wh = publish_candidate(*built)
    with _LOCK:
        # Later reports and checks read what this load has built and published.
        _CANDIDATES[key], _WAREHOUSES[key] = built, wh
    return _fact_row_counts(wh)


def stage_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows per staged feed; a missing feed or mistyped column fails here."""
    feeds = Feeds(spark, feed_dir)
    return row_counts({n: feeds[n] for n in LOAD_FEEDS})


def december_delivery(spark: SparkSession, feed_dir: str, since: str = "2026-12-01") -> tuple[Warehouse, dict[str, DataFrame]]:
    """A published warehouse of the events before a date, and the delivery of all later ones and of the subscriber updates."""
    from starmart.session import new_run_dir
    feeds = Feeds(spark, feed_dir)
    early, late = {}, {"subscribers": feeds.subscriber_updates}
    for name, (ts, _) in dims.EVENT_CLOCKS.items():
        is_late = F.col(ts) >= F.lit(since).cast("timestamp_ntz")
        early[name], late[name] = feeds[name].filter(~is_late), feeds[name].filter(is_late)
    target = f"{new_run_dir(spark, 'incremental_load')}/warehouse"
    return load_warehouse(spark, feed_dir, target, feeds=feeds.with_overrides(**early), publish_views=False), late


def warehouse_incremental_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Add a month's delivery to a warehouse of the months before, and report what each fact gained."""
    before, delivery = december_delivery(spark, feed_dir)
    return fact_gains(before, add_delivery(before, delivery))


def mart_incremental_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the marts by month, refresh them after a month's delivery, and report the months that changed."""
    before, delivery = december_delivery(spark, feed_dir)
    old = refresh_marts(before)
    new = refresh_marts(add_delivery(before, delivery))
    new.publish_views()
    return mart_differences(old, new)


# ---------------------------------------------------------------- dimensions

def date_bounds(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return dims.date_bounds(f.usage, f.billing, f.payments, f.network_kpi, f.subscribers)


def dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dims.dim_date(date_bounds(spark, feed_dir))


def calendar_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.calendar_coverage(warehouse_for(spark, feed_dir, "network"))


def dim_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return dims.dim_time(f.usage, f.billing, f.payments, f.network_kpi)


def dim_geo(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return dims.dim_geo(f.subscribers, f.cell_sites)


def dim_geo_incremental(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    geo = materialize(dims.dim_geo(f.subscribers, f.cell_sites))
    return dims.dim_geo_incremental(geo, f.subscriber_updates)


def dim_subscriber(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    geo = materialize(dims.dim_geo(f.subscribers, f.cell_sites))
    return dims.with_place(dims.dim_subscriber(f.subscribers, geo), geo)


def dim_tariff(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dims.dim_tariff(Feeds(spark, feed_dir).tariffs)


def dim_service(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dims.dim_service(Feeds(spark, feed_dir).services)


def dim_channel(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dims.dim_channel(Feeds(spark, feed_dir).channels)


def dim_cell_site(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    geo = materialize(dims.dim_geo(f.subscribers, f.cell_sites))
    cells = dims.dim_cell_site(f.cell_sites, geo)
    return dims.with_place(cells, geo).select("cell_key", "cell_id", "technology", "site_name",
                                              "geo_country", "geo_region", "geo_city")


def subscriber_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type-1 upsert of subscriber_updates into the subscriber dimension built from subscribers.

    The new dimension version is written and published atomically; the
    result is read back from the published version.
    """
    from starmart.plans.subscriber_merge import publish_subscriber_batch
    from starmart.session import new_run_dir
    f = Feeds(spark, feed_dir)
    geo = materialize(dims.dim_geo(f.subscribers, f.cell_sites))
    current = materialize(dims.dim_subscriber(f.subscribers, geo))
    new_dim, new_geo = publish_subscriber_batch(spark, new_run_dir(spark, "subscriber_dimension"), current, geo,
                                                f.subscriber_updates)
    return dims.with_place(new_dim, new_geo)


# ---------------------------------------------------------------- facts

def fact_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse_for(spark, feed_dir, "usage")
    return facts.with_codes_usage(wh["fact_usage"], wh.dims())


def fact_billing(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse(spark, feed_dir)
    return facts.with_codes_billing(wh["fact_billing"], wh.dims())


def fact_payment(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse_for(spark, feed_dir, "payments")
    return facts.with_codes_payment(wh["fact_payment"], wh.dims())


def fact_network_kpi(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = warehouse_for(spark, feed_dir, "network")
    return facts.with_codes_network(wh["fact_network_kpi"], wh.dims())


def usage_lookup_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    return warehouse_for(spark, feed_dir, "usage").quarantine()


def fact_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _fact_row_counts(warehouse(spark, feed_dir))


# ---------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    return contracts.not_null_violations(candidate(spark, feed_dir)[0].tables())


def check_unique(spark: SparkSession, feed_dir: str) -> DataFrame:
    return contracts.unique_violations(candidate(spark, feed_dir)[0].tables())


def check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return contracts.foreign_key_violations(candidate(spark, feed_dir)[0].tables())


def check_type_bounds(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return contracts.type_bound_violations({n: f[n] for n in LOAD_FEEDS}, FEEDS)


# ---------------------------------------------------------------- marts

def kpi_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.kpi_monthly(warehouse_for(spark, feed_dir, "usage"))


def churn_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.churn_monthly(warehouse_for(spark, feed_dir, "subscribers"))


def network_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.network_daily(warehouse_for(spark, feed_dir, "network"))


def revenue_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.revenue_report(warehouse_for(spark, feed_dir, "usage"), 2024, 2026)


def churn_first_months(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.churn_first_months(warehouse_for(spark, feed_dir, "subscribers"), 12)


def network_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.network_latest(warehouse_for(spark, feed_dir, "network"), 20)


def mart_views(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.mart_view_counts(warehouse_for(spark, feed_dir, "usage", "network"))


def active_base_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Subscribers whose lifetime covers each calendar month start (months with any)."""
    f = Feeds(spark, feed_dir)
    days = dims.dim_date(date_bounds(spark, feed_dir))
    months = days.select(F.make_date("year", "month", F.lit(1)).alias("month_start")).distinct()
    subs = f.subscribers.filter(F.col("subscriber_id").isNotNull() & (F.col("subscriber_id") != ""))
    return (marts.active_base(subs, months).filter("active > 0")
            .select("month_start", F.col("active").alias("active_subscribers")))


def active_subscribers_by_period(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store each day's subscribers once, and count those of every day, month, quarter and year from there."""
    from starmart.plans import active_days
    from starmart.session import new_run_dir
    path = f"{new_run_dir(spark, 'active_days')}/days"
    active_days.store_active_days(warehouse_for(spark, feed_dir, "usage"), path)
    return active_days.active_subscribers_by_period(spark, path)


def arpu_by_region_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.arpu_by_region_monthly(warehouse_for(spark, feed_dir, "usage"))


def arpu_month_over_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.arpu_month_over_month(marts.kpi_monthly(warehouse_for(spark, feed_dir, "usage")))


def network_traffic_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.network_traffic_rollup(warehouse_for(spark, feed_dir, "network"))


def feed_csv_round_trip(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write all twelve feeds as CSV folders, read them back typed, and count differences."""
    from starmart.schemas import ALL_FEEDS
    from starmart.session import new_run_dir
    from starmart.sources.csv import csv_round_trip
    f = Feeds(spark, feed_dir)
    return csv_round_trip(spark, {n: f[n] for n in ALL_FEEDS}, ALL_FEEDS, new_run_dir(spark, "csv_round_trip"))


def warehouse_csv_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the nine feeds as CSV, load a warehouse of its own from those files alone, and report its tables."""
    from starmart.session import new_run_dir
    from starmart.sources.csv import write_csv_feed
    feeds, run = Feeds(spark, feed_dir), new_run_dir(spark, "csv_load")
    for name in LOAD_FEEDS:
        write_csv_feed(feeds[name], f"{run}/feeds/{name}.csv", FEEDS[name])
    return table_totals(load_warehouse(spark, f"{run}/feeds", f"{run}/warehouse", fmt="csv", publish_views=False))
