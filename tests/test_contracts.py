"""Type-bound checks count characters, not bytes, and catch decimals that do not fit (18,4)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import contracts
from starmart.schemas import FEEDS, LOAD_FEEDS
from starmart.sources.feeds import Feeds


def test_type_bounds_count_characters_and_decimal_overflow(spark, sf0001):
    f = Feeds(spark, sf0001)
    feeds = {n: f[n] for n in LOAD_FEEDS}
    subs = feeds["subscribers"]
    # Made-up rows: a 21-character msisdn breaks the bound of 20; 20 two-byte letters do not.
    odd = (subs.limit(1).withColumn("msisdn", F.lit("9" * 21))
           .unionByName(subs.limit(1).withColumn("msisdn", F.lit("é" * 20)))
           .unionByName(subs.limit(1).withColumn("msisdn", F.lit(None).cast("string"))))
    feeds["subscribers"] = subs.unionByName(odd)
    usage = feeds["usage_events"].withColumn("revenue_amount", F.col("revenue_amount").cast("decimal(22,4)"))
    big = usage.limit(2).withColumn("revenue_amount", F.lit(Decimal("123456789012345.0000")).cast("decimal(22,4)"))
    feeds["usage_events"] = usage.unionByName(big)
    before = {(r.feed_name, r.column_name): r.violations
              for r in contracts.type_bound_violations({n: f[n] for n in LOAD_FEEDS}, FEEDS).collect()}
    after = {(r.feed_name, r.column_name): r.violations
             for r in contracts.type_bound_violations(feeds, FEEDS).collect()}
    assert after.keys() == before.keys()
    assert after[("subscribers", "msisdn")] == before[("subscribers", "msisdn")] + 1
    assert after[("usage_events", "revenue_amount")] == before[("usage_events", "revenue_amount")] + 2
    changed = {k for k in after if after[k] != before[k]}
    assert changed == {("subscribers", "msisdn"), ("usage_events", "revenue_amount")}


def test_repeated_keys_are_found_without_dealing_out_all_keys(spark, sf0001, monkeypatch):
    from collections import Counter
    from starmart.jobs import load as load_jobs
    tables = dict(load_jobs.warehouse(spark, sf0001).tables())
    assert contracts.unique_violations(tables).count() == 0
    # Made-up repeats: rows given again, and two without a key.
    usage = tables["fact_usage"]
    lost = usage.limit(2).withColumn("usage_key", F.lit(None).cast("long"))
    tables["fact_usage"] = usage.unionByName(usage.limit(3)).unionByName(usage.limit(1)).unionByName(lost)
    tables["dim_date"] = tables["dim_date"].unionByName(tables["dim_date"].limit(1))
    tables["dim_tariff"] = tables["dim_tariff"].unionByName(tables["dim_tariff"].limit(1))
    found = contracts.unique_violations(tables)
    expected = set()
    for name, column in (("fact_usage", "usage_key"), ("dim_date", "date_key"), ("dim_tariff", "tariff_key"), ("dim_tariff", "tariff_code")):
        counts = Counter(r[0] for r in tables[name].select(column).collect())
        expected |= {(name, column, None if k is None else str(k), n) for k, n in counts.items() if n > 1}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) >= 5
    # The keys themselves are only dealt out for tables that have repeats.
    whole = contracts._crowded(tables, [("fact_billing", "billing_key")])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(billing_key" not in whole and "Exchange" in whole
