"""Plan shape: no row-at-a-time Python, no Cartesian products, pruning reaches the scan."""

from __future__ import annotations

import pytest

from starmart.jobs import feeds as feed_jobs, load as load_jobs
from starmart.schemas import ALL_FEEDS
from starmart.sources.csv import csv_round_trip
from starmart.sources.feeds import Feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["kpi_monthly", "churn_monthly", "network_daily", "revenue_report",
                                  "check_foreign_keys", "arpu_by_region_monthly"])
def test_warehouse_plans(spark, sf001, name):
    p = plan(getattr(load_jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in p and "CartesianProduct" not in p


@pytest.mark.parametrize("name", ["rate_usage", "usage_tariff_asof", "outage_tagging", "data_sessions",
                                  "payment_retry_success", "top_subscribers_monthly", "monthly_fee_run",
                                  "subscriber_rolling_revenue_30d", "events_in_lifetime"])
def test_feed_plans(spark, sf001, name):
    p = plan(getattr(feed_jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "CartesianProduct" not in p


def test_revenue_report_prunes_month_partitions(spark, sf001):
    p = plan(load_jobs.revenue_report(spark, sf001))
    assert "PartitionFilters: [isnotnull(month_key" in p and "202401" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(feed_jobs.daily_active_subscribers(spark, sf001))
    assert "ReadSchema: struct<event_ts:timestamp_ntz,subscriber_id:string>" in p


def test_statements_read_the_ledger_where_it_lies(spark, sf001, monkeypatch):
    """Accounts are stored in buckets of subscribers, so no step deals them out again."""
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "true")
    p = plan(feed_jobs.monthly_statements(spark, sf001))
    assert "Bucketed: true" in p and "Exchange" not in p


def test_tariff_lookup_sorts_no_events(spark, sf001):
    """Events stream past the stored spans, so a task's memory doesn't grow with them."""
    p = plan(feed_jobs.usage_tariff_asof(spark, sf001))
    assert "ShuffledHashJoin" in p and "Sort " not in p and "Window" not in p


def test_fee_run_expands_months_after_its_join(spark, sf001):
    """No join holds a row per subscriber and month."""
    above, _, below = plan(feed_jobs.monthly_fee_run(spark, sf001)).partition("Join")
    assert "Generate explode" in above and "Generate" not in below and "Join" not in below


def test_csv_comparison_reads_each_side_once(spark, sf001, scratch):
    feed = Feeds(spark, sf001)["tariffs"]
    p = plan(csv_round_trip(spark, {"tariffs": feed}, ALL_FEEDS, scratch))
    assert p.count("Scan parquet") == 1 and p.count("Scan csv") == 1
