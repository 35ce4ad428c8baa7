"""Warehouse load lifecycle: checks gate publishing, reruns agree, views point at the last good load."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from starmart.plans import marts
from starmart.plans.warehouse import CheckFailed, Warehouse, fact_row_counts, init_warehouse, load_warehouse
from starmart.sources.feeds import FeedError
from starmart.jobs import load as load_jobs


def _counts(wh):
    return {r.table_name: r.row_count for r in fact_row_counts(wh).collect()}


def test_full_load_twice_gives_identical_tables(spark, sf0001, scratch):
    a = load_warehouse(spark, sf0001, f"{scratch}/wh")
    b = load_warehouse(spark, sf0001, f"{scratch}/wh")
    assert a.root != b.root
    assert Warehouse.current(spark, f"{scratch}/wh").root == b.root
    # Publishing adds a record and overwrites none; both versions stay readable.
    records = [n for n in os.listdir(f"{scratch}/wh/_published") if not n.startswith(".")]
    assert len(records) == 2 and os.path.isdir(a.root)
    for name in ("dim_subscriber", "dim_geo", "dim_cell_site", "dim_date", "dim_time"):
        assert sorted(map(tuple, a[name].collect())) == sorted(map(tuple, b[name].collect()))
    drop_keys = lambda df: sorted(map(tuple, df.drop("usage_key").collect()))
    assert drop_keys(a["fact_usage"]) == drop_keys(b["fact_usage"])
    assert _counts(a) == _counts(b)


def test_counts_law_and_views(spark, sf001):
    wh = load_jobs.warehouse(spark, sf001)
    usage_rows = spark.read.parquet(os.path.join(sf001, "usage_events.parquet")).count()
    assert wh["fact_usage"].count() + wh.quarantine().count() == usage_rows
    marts.publish_marts(wh)
    for view, mart in marts.VIEW_NAMES.items():
        a = sorted(map(tuple, spark.sql(f"SELECT * FROM {view}").collect()), key=str)
        b = sorted(map(tuple, marts.MARTS[mart](wh).collect()), key=str)
        assert a == b
    # Mart revenue adds up to the fact's revenue.
    total = wh["fact_usage"].agg(F.sum("revenue_amount")).first()[0]
    assert marts.kpi_monthly(wh).agg(F.sum("total_revenue")).first()[0] == total


def test_failed_load_keeps_previous_version(spark, sf0001, scratch):
    target = f"{scratch}/wh"
    good = load_warehouse(spark, sf0001, target)
    bad_dir = f"{scratch}/feeds"
    os.makedirs(bad_dir)
    for name in os.listdir(sf0001):
        shutil.copy(os.path.join(sf0001, name), bad_dir)
    # A subscriber feed with a repeated ID must fail the load.
    subs = spark.read.parquet(os.path.join(sf0001, "subscribers.parquet"))
    os.remove(os.path.join(bad_dir, "subscribers.parquet"))
    subs.unionByName(subs.limit(1)).coalesce(1).write.parquet(os.path.join(bad_dir, "subscribers.parquet"))
    with pytest.raises(CheckFailed):
        load_warehouse(spark, bad_dir, target, publish_views=False)
    assert Warehouse.current(spark, target).root == good.root
    os.remove(os.path.join(bad_dir, "billing.parquet"))
    with pytest.raises(FeedError):
        load_warehouse(spark, bad_dir, target, publish_views=False)
    assert Warehouse.current(spark, target).root == good.root


def test_facts_are_month_partitioned(spark, sf0001):
    wh = load_jobs.warehouse(spark, sf0001)
    for name in ("fact_usage", "fact_billing", "fact_payment", "fact_network_kpi"):
        dirs = [p for p in os.listdir(os.path.join(wh.root, name)) if p.startswith("month_key=")]
        assert dirs, name


def test_init_creates_empty_tables_once(spark, scratch):
    wh = init_warehouse(spark, f"{scratch}/wh")
    assert all(df.count() == 0 for df in wh.tables().values())
    assert init_warehouse(spark, f"{scratch}/wh").root == wh.root
    assert wh["dim_tariff"].schema["is_active"].dataType.simpleString() == "boolean"


def test_subscriber_months_law(spark, sf001):
    from starmart.jobs import feeds as feed_jobs
    per_month = {r.month_start: r["count"] for r in
                 feed_jobs.subscriber_months(spark, sf001).groupBy("month_start").count().collect()}
    base = {r.month_start: r.active_subscribers for r in load_jobs.active_base_monthly(spark, sf001).collect()}
    assert per_month == {m: n for m, n in base.items() if m in per_month or (m.year in (2024, 2025, 2026))}


@pytest.mark.parametrize("broadcast", [True, False])
def test_one_pass_row_checks_equal_separate_checks(spark, sf0001, monkeypatch, broadcast):
    from starmart.operators import contracts
    from starmart.schemas import FOREIGN_KEYS
    if not broadcast:
        monkeypatch.setattr(contracts, "bounded_broadcast", lambda df: df)
    tables = dict(load_jobs.warehouse(spark, sf0001).tables())
    usage = tables["fact_usage"]
    # Odd rows: an orphan tariff key, a NULL subscriber key, and a repeated parent key.
    bad = usage.limit(2).withColumn("tariff_key", F.lit(10 ** 6)).unionByName(
        usage.limit(1).withColumn("subscriber_key", F.lit(None).cast("int")))
    tables["fact_usage"] = usage.unionByName(bad)
    tables["dim_tariff"] = tables["dim_tariff"].unionByName(tables["dim_tariff"].limit(1))
    fused = {(r.check, r.table_name, r.column_name, r.detail): r.violations
             for r in contracts.row_violations(tables).collect()}
    separate = {("not_null", r.table_name, r.column_name, None): r.null_count
                for r in contracts.not_null_violations(tables).collect()}
    separate.update({("foreign_key", r.child_table, r.column_name, r.parent_table): r.orphan_count
                     for r in contracts._anti_join_counts(tables, FOREIGN_KEYS).collect()})
    assert fused == separate
    orphans = {(r.child_table, r.column_name, r.parent_table): r.orphan_count
               for r in contracts.foreign_key_violations(tables).collect()}
    assert orphans == {k[1:]: v for k, v in separate.items() if k[0] == "foreign_key"}
    assert len(orphans) == len(FOREIGN_KEYS)
    assert fused[("foreign_key", "fact_usage", "tariff_key", "dim_tariff")] == 2
    assert fused[("not_null", "fact_usage", "subscriber_key", None)] == 1


def test_csv_load_gives_the_same_tables(spark, sf0001):
    from starmart.jobs import load
    from starmart.plans.warehouse import table_totals
    expected = table_totals(load.warehouse(spark, sf0001)).collect()
    assert len(expected) == 12 and sorted(load.warehouse_csv_load(spark, sf0001).collect()) == sorted(expected)


def test_checks_report_what_the_gate_refuses(spark, sf0001, scratch):
    import pytest
    from pyspark.sql import functions as F
    from starmart.jobs import load
    from starmart.plans.warehouse import CheckFailed, current_version
    from starmart.schemas import LOAD_FEEDS
    for name in LOAD_FEEDS:
        feed = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "subscribers":
            # A made-up fault: one subscriber is given twice, without a number.
            one = feed.filter("subscriber_id LIKE 'SUB%'").limit(1).withColumn("msisdn", F.lit(None).cast("string"))
            feed = feed.unionByName(one)
        feed.write.parquet(f"{scratch}/{name}.parquet")
    nulls = {(r.table_name, r.column_name): r.null_count for r in load.check_not_null(spark, scratch).collect()}
    assert nulls["dim_subscriber", "msisdn"] >= 1
    assert [r.occurrences for r in load.check_unique(spark, scratch).filter("column_name = 'subscriber_id'").collect()] == [2]
    assert load.network_daily(spark, scratch).count() == load.network_daily(spark, sf0001).count()
    with pytest.raises(CheckFailed):
        load.warehouse(spark, scratch)
    assert current_version(spark, load.warehouse_target(spark, scratch)) is None


def test_reports_run_when_only_other_tables_are_faulty(spark, sf0001, scratch):
    from starmart.schemas import LOAD_FEEDS
    for name in LOAD_FEEDS:
        feed = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "billing":
            # A made-up fault: a known subscriber's charge without an amount.
            feed = feed.unionByName(feed.filter("subscriber_id = 'SUB_0000000000'").limit(1).withColumn("amount", F.lit(None).cast("decimal(18,4)")))
        feed.write.parquet(f"{scratch}/{name}.parquet")
    for report in ("fact_usage", "fact_payment", "usage_lookup_quarantine", "arpu_by_region_monthly", "kpi_monthly", "revenue_report",
                   "arpu_month_over_month", "churn_monthly", "churn_first_months", "mart_views"):
        assert getattr(load_jobs, report)(spark, scratch).count() == getattr(load_jobs, report)(spark, sf0001).count()
    for report in ("fact_billing", "fact_row_counts"):
        with pytest.raises(CheckFailed):
            getattr(load_jobs, report)(spark, scratch)
    views = {r.view_name: r.row_count for r in load_jobs.mart_views(spark, sf0001).collect()}
    assert views == {view: marts.MARTS[mart](load_jobs.warehouse(spark, sf0001)).count() for view, mart in marts.VIEW_NAMES.items()}
