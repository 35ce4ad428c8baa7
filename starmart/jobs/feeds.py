"""Jobs over raw feeds: enrichment, reconciliation, analytics, quality and models.

Each takes ``(spark, feed_dir)`` and returns a DataFrame over the whole feeds.
Fixed business parameters (dates, horizons) are the defaults of the
underlying operators' arguments and are spelled out here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import analytics as an, approx, enrich, history, models, quality
from starmart.plans import ledger
from starmart.schemas import ALL_FEEDS
from starmart.session import materialize, new_run_dir
from starmart.sources.feeds import Feeds

FEE_RUN_FROM, FEE_RUN_TO = dt.date(2024, 1, 1), dt.date(2026, 12, 1)


# ---------------------------------------------------------------- history

def dim_subscriber_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every version of every subscriber record."""
    f = Feeds(spark, feed_dir)
    return history.subscriber_versions(f.subscribers, f["subscriber_changes"], f.subscriber_updates).select(
        "subscriber_id", "valid_from", "valid_to", "is_current", *history.ATTRIBUTES)


def receivables_aging(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unpaid charges by age at the end of 2026."""
    f = Feeds(spark, feed_dir)
    return history.receivables_aging(f.subscribers, f.billing, f.payments)


def monthly_statements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store the accounts by subscriber, and draw up their statements from there."""
    f = Feeds(spark, feed_dir)
    return ledger.monthly_statements(ledger.store_ledger(f.subscribers, f.billing, f.payments, f"{new_run_dir(spark, 'ledger')}/entries"))


def segment_revenue_as_was(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    versions = materialize(history.subscriber_versions(f.subscribers, f["subscriber_changes"], f.subscriber_updates))
    return history.segment_revenue_as_was(f.usage, f.services, f.subscribers, versions)


def revenue_as_known(spark: SparkSession, feed_dir: str) -> DataFrame:
    return history.revenue_as_known(Feeds(spark, feed_dir)["usage_arrivals"])


def region_movements(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return history.region_movements(f.usage, f.cell_sites)


def tariff_validity_lookup(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return history.tariff_validity(f.usage, f.tariffs)


def network_sla_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Service levels of all cells from 2024 to 2026."""
    f = Feeds(spark, feed_dir)
    return history.network_sla_monthly(f.cell_sites, f.outage_windows, f.network_kpi)


# ---------------------------------------------------------------- enrichment

def weighted_assign(spark: SparkSession, feed_dir: str) -> DataFrame:
    return enrich.weighted_assign(Feeds(spark, feed_dir).subscribers, seed=42)


def events_in_lifetime(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return enrich.events_in_lifetime(f.usage, f.subscribers)


def time_factors(spark: SparkSession, feed_dir: str) -> DataFrame:
    return enrich.time_factors(Feeds(spark, feed_dir).usage)


def rate_usage(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return enrich.rate_usage(f.usage, f.subscribers).drop("revenue_amount")


def subscriber_months(spark: SparkSession, feed_dir: str) -> DataFrame:
    return enrich.subscriber_months(Feeds(spark, feed_dir).subscribers, FEE_RUN_FROM, FEE_RUN_TO)


def monthly_fee_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return enrich.monthly_fee_run(f.subscriptions, f.subscribers, FEE_RUN_FROM, FEE_RUN_TO)


def outage_tagging(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return enrich.outage_tagging(f.network_kpi, f.outage_windows)


def usage_tariff_asof(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return enrich.usage_tariff_asof(f.usage, f.subscriptions)


def rating_variance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Recorded versus rate-card revenue by month, tariff and service."""
    f = Feeds(spark, feed_dir)
    r = enrich.rate_usage(f.usage, f.subscribers).filter(F.col("rated_amount").isNotNull())
    g = (r.groupBy(F.year("event_ts").alias("year"), F.month("event_ts").alias("month"), "tariff_code",
                   "service_code")
         .agg(F.count(F.lit(1)).alias("events"),
              F.coalesce(F.sum("revenue_amount"), F.lit(0)).cast("decimal(28,4)").alias("recorded_revenue"),
              F.sum("rated_amount").cast("decimal(28,4)").alias("rated_revenue"),
              F.count_if(F.col("revenue_amount").isNull()).alias("unrecorded_events")))
    return g.select("year", "month", "tariff_code", "service_code", "events", "recorded_revenue", "rated_revenue",
                    (F.col("recorded_revenue") - F.col("rated_revenue")).cast("decimal(29,4)").alias("variance"),
                    "unrecorded_events")


def billing_fee_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Billed monthly fees against the fee run, per subscriber and month."""
    f = Feeds(spark, feed_dir)
    billed = (f.billing.filter((F.col("charge_type") == "monthly_fee") & F.col("subscriber_id").isNotNull())
              .groupBy("subscriber_id", F.trunc(F.col("op_ts").cast("date"), "month").alias("month_start"))
              .agg(F.sum("amount").cast("decimal(28,4)").alias("billed_amount")))
    expected = (enrich.monthly_fee_run(f.subscriptions, f.subscribers, FEE_RUN_FROM, FEE_RUN_TO)
                .groupBy("subscriber_id", "month_start")
                .agg(F.sum("amount").cast("decimal(28,4)").alias("expected_amount")))
    j = billed.join(expected, ["subscriber_id", "month_start"], "full_outer")
    diff = (F.coalesce("billed_amount", F.lit(0)) - F.coalesce("expected_amount", F.lit(0))).cast("decimal(29,4)")
    return j.select("subscriber_id", "month_start", "billed_amount", "expected_amount", diff.alias("difference"))


# ---------------------------------------------------------------- analytics

def subscriber_balance(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return an.subscriber_balance(f.subscribers, f.billing, f.payments)


def subscriber_360(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return an.subscriber_360(f.subscribers, f.usage, f.billing, f.payments)


def cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.cohort_retention(Feeds(spark, feed_dir).subscribers, dt.date(2026, 12, 1))


def monthly_revenue_by_service(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.monthly_revenue_by_service(Feeds(spark, feed_dir).usage)


def top_subscribers_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.top_subscribers_monthly(Feeds(spark, feed_dir).usage, 10)


def payment_success_by_channel(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.payment_success_by_channel(Feeds(spark, feed_dir).payments)


def dormant_subscribers(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return an.dormant_subscribers(f.subscribers, f.usage, dt.date(2026, 10, 3), dt.date(2026, 12, 31))


def outage_usage_impact(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return an.outage_usage_impact(f.outage_windows, f.usage, f.network_kpi)


def cell_quality_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return an.cell_quality_ranking(f.network_kpi, f.cell_sites, 10, 100)


def hourly_load_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return an.hourly_load_profile(f.network_kpi, f.cell_sites)


def kpi_ratio_outliers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.kpi_ratio_outliers(Feeds(spark, feed_dir).network_kpi)


def cell_traffic_anomalies(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return an.cell_traffic_anomalies(f.network_kpi, f.cell_sites)


def payment_retry_success(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.payment_retry_success(Feeds(spark, feed_dir).payments, 24)


def tariff_migration_matrix(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.tariff_migration_matrix(Feeds(spark, feed_dir).subscriptions)


def subscription_intervals_merged(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.subscription_intervals_merged(Feeds(spark, feed_dir).subscriptions)


def data_sessions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.data_sessions(Feeds(spark, feed_dir).usage, 30)


def subscriber_rolling_revenue_30d(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.subscriber_rolling_revenue(Feeds(spark, feed_dir).usage, 30)


def daily_active_subscribers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return an.daily_active_subscribers(Feeds(spark, feed_dir).usage)


def approx_daily_active_subscribers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx.approx_daily_active_subscribers(Feeds(spark, feed_dir).usage)


def approx_call_duration_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx.approx_call_duration_quantiles(Feeds(spark, feed_dir).usage)


def approx_top_cells_by_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approx.approx_top_cells_by_events(Feeds(spark, feed_dir).usage, 10)


# ---------------------------------------------------------------- quality

PROFILED_FEEDS = ("subscribers", "subscriber_updates", "subscriptions", "tariffs", "services", "channels",
                  "cell_sites", "outage_windows", "usage_events", "billing", "payments", "network_kpi")


def feed_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return quality.feed_profile({n: f[n] for n in PROFILED_FEEDS})


def feed_orphan_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return quality.feed_orphan_report({n: f[n] for n in ALL_FEEDS if n != "subscriber_updates"})


def usage_duplicate_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.usage_duplicate_events(Feeds(spark, feed_dir).usage)


def subscriber_record_issues(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return quality.subscriber_record_issues({"subscribers": f.subscribers,
                                             "subscriber_updates": f.subscriber_updates})


def geo_spelling_variants(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return quality.geo_spelling_variants([f.subscribers, f.subscriber_updates, f.cell_sites])


# ---------------------------------------------------------------- models

def churn_prediction(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return models.churn_prediction(f.subscribers, f.usage, f.payments, f.billing, dt.date(2026, 6, 30), 60, 120)


def subscriber_segmentation(spark: SparkSession, feed_dir: str) -> DataFrame:
    f = Feeds(spark, feed_dir)
    return models.subscriber_segmentation(f.subscribers, f.usage, f.payments)


def revenue_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    return models.revenue_forecast(Feeds(spark, feed_dir).usage, 6)
