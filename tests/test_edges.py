"""Edge cases on small tables built here, including the cases that must fail."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart.jobs import load
from starmart.operators import analytics as an, approx, dimensions as dims, enrich, facts, quality
from starmart.plans import marts
from starmart.plans.subscriber_merge import apply_subscriber_batch
from starmart.schemas import ALL_FEEDS
from starmart.sources.feeds import FeedError, read_feed

d = dt.date
ts = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, ALL_FEEDS[name].schema)


def sub(sid, act=None, deact=None, segment="Mass", country="C", region="R", city="X", msisdn="1"):
    return (sid, msisdn, "B2C_prepaid", segment, "ACTIVE", act, deact, country, region, city)


class FakeWarehouse(dict):
    """Just the tables a mart reads, keyed by name."""

    def __getitem__(self, k):
        return dict.__getitem__(self, k)


def test_churn_example(spark):
    subs = frame(spark, "subscribers", [
        sub("a", d(2024, 1, 15)), sub("b", d(2024, 2, 1), d(2024, 3, 1)), sub("c", d(2024, 2, 10), d(2024, 2, 20)),
        sub("d", None, d(2024, 3, 5)), sub("e", d(2024, 1, 5), d(2024, 1, 20))])
    geo = dims.dim_geo(subs, frame(spark, "cell_sites", []))
    dim_sub = dims.dim_subscriber(subs, geo)
    bounds = spark.createDataFrame([(d(2024, 1, 1), d(2024, 3, 31))], "min_date date, max_date date")
    wh = FakeWarehouse(dim_subscriber=dim_sub, dim_date=dims.dim_date(bounds))
    rows = sorted(tuple(r) for r in marts.churn_monthly(wh).collect())
    assert rows == [(2024, 2, 2, 1, D("50.0000")), (2024, 3, 2, 2, D("100.0000"))]


def test_network_ratio_example(spark):
    readings = frame(spark, "network_kpi", [
        ("k1", ts(2024, 5, 1, 10, 0), "CELL1", D("1.0000"), 3, 2, 1),
        ("k2", ts(2024, 5, 1, 11, 0), "CELL1", D("1.0000"), 0, 0, 0),
        ("k3", ts(2024, 5, 1, 12, 0), "CELL1", D("1.0000"), 10, None, 1),
        ("k4", ts(2024, 5, 1, 13, 0), "CELL1", D("1.0000"), 800, 1, 1)])
    cells = frame(spark, "cell_sites", [("CELL1", "C", "R", "X", "4G", "site")])
    geo = dims.dim_geo(frame(spark, "subscribers", []), cells)
    dcell = dims.dim_cell_site(cells, geo)
    fk = facts.fact_network_kpi(readings, dcell)
    ratios = sorted((r.call_attempts, r.success_ratio, r.drop_ratio) for r in fk.collect())
    assert ratios == [(0, None, None), (3, D("66.67"), D("33.33")), (10, None, D("10.00")), (800, D("0.13"), D("0.13"))]
    bounds = spark.createDataFrame([(d(2024, 5, 1), d(2024, 5, 1))], "min_date date, max_date date")
    wh = FakeWarehouse(fact_network_kpi=fk, dim_cell_site=dcell, dim_geo=geo, dim_date=dims.dim_date(bounds))
    (row,) = marts.network_daily(wh).collect()
    assert (row.avg_success_ratio, row.avg_drop_ratio) == (D("33.4000"), D("14.4867"))


def test_ratio_overflow_fails(spark):
    readings = frame(spark, "network_kpi", [("k1", ts(2024, 5, 1, 10, 0), "CELL1", None, 1, 10, 0)])
    cells = frame(spark, "cell_sites", [("CELL1", "C", "R", "X", "4G", "site")])
    geo = dims.dim_geo(frame(spark, "subscribers", []), cells)
    with pytest.raises(Exception):
        facts.fact_network_kpi(readings, dims.dim_cell_site(cells, geo)).collect()


def test_mean_of_rounded_ratios(spark):
    rows = [("k0", ts(2024, 5, 1, 1, 0), "CELL1", None, 10000, 9999, 1)] + [
        (f"k{i}", ts(2024, 5, 1, 2, 0), "CELL1", None, 10000, 10000, 0) for i in range(1, 201)]
    readings = frame(spark, "network_kpi", rows)
    cells = frame(spark, "cell_sites", [("CELL1", "C", "R", "X", "4G", "site")])
    geo = dims.dim_geo(frame(spark, "subscribers", []), cells)
    dcell = dims.dim_cell_site(cells, geo)
    bounds = spark.createDataFrame([(d(2024, 5, 1), d(2024, 5, 1))], "min_date date, max_date date")
    wh = FakeWarehouse(fact_network_kpi=facts.fact_network_kpi(readings, dcell), dim_cell_site=dcell, dim_geo=geo,
                       dim_date=dims.dim_date(bounds))
    (row,) = marts.network_daily(wh).collect()
    assert row.avg_drop_ratio == D("0.0000")


def test_dim_time_only_observed_times(spark):
    usage = frame(spark, "usage_events", [("u1", ts(2024, 1, 1, 10, 17, 45), "s", "T01", "VOICE", "c", 1, None, None, None)])
    kpi = frame(spark, "network_kpi", [("k1", ts(2024, 1, 1, 10, 17, 45), "c", None, 1, 1, 0)])
    keys = {r.time_key for r in dims.dim_time(usage, frame(spark, "billing", []), frame(spark, "payments", []),
                                               kpi).collect()}
    assert keys == {101700, 100000}


def test_empty_feeds_give_default_calendar(spark):
    e = {n: frame(spark, n, []) for n in ("usage_events", "billing", "payments", "network_kpi", "subscribers")}
    b = dims.date_bounds(e["usage_events"], e["billing"], e["payments"], e["network_kpi"], e["subscribers"])
    cal = dims.dim_date(b)
    assert cal.count() == 1096
    flags = {r.full_date: (r.is_month_start, r.is_month_end, r.is_weekend) for r in cal.collect()}
    assert flags[d(2024, 2, 29)] == (False, True, False)
    assert flags[d(2024, 6, 1)] == (True, False, True)


def test_blank_keys_dropped_but_space_kept(spark):
    subs = frame(spark, "subscribers", [sub(None), sub(""), sub(" "), sub("A")])
    geo = dims.dim_geo(subs, frame(spark, "cell_sites", []))
    ids = sorted(r.subscriber_id for r in dims.dim_subscriber(subs, geo).collect())
    assert ids == [" ", "A"]


def test_repeated_business_key_fails(spark):
    subs = frame(spark, "subscribers", [sub("A"), sub("A", segment="Youth")])
    geo = dims.dim_geo(subs, frame(spark, "cell_sites", []))
    with pytest.raises(dims.DuplicateKeyError):
        dims.dim_subscriber(subs, geo)


def test_geo_null_and_empty_are_one_place(spark):
    subs = frame(spark, "subscribers", [sub("A", city=None), sub("B", city=""), sub("C", country=None)])
    geo = dims.dim_geo(subs, frame(spark, "cell_sites", []))
    rows = geo.collect()
    assert len(rows) == 1 and rows[0].city is None
    resolved = {r.subscriber_id: r.geo_key for r in dims.dim_subscriber(subs, geo).collect()}
    assert resolved["A"] == resolved["B"] == rows[0].geo_key and resolved["C"] is None
    # A later batch spelling the stored NULL city as '' adds no place; running twice adds nothing.
    batch = frame(spark, "subscriber_updates", [sub("D", city=""), sub("E", city="New")])
    once = dims.dim_geo_incremental(geo, batch)
    assert sorted((r.city or "", r.is_new) for r in once.collect()) == [("", False), ("New", True)]
    twice = dims.dim_geo_incremental(once.drop("is_new"), batch)
    assert [r for r in twice.collect() if r.is_new] == []


def test_upsert_keeps_keys_and_overwrites_with_null(spark):
    subs = frame(spark, "subscribers", [sub("A"), sub("B")])
    geo = dims.dim_geo(subs, frame(spark, "cell_sites", []))
    cur = dims.dim_subscriber(subs, geo)
    before = {r.subscriber_id: r.subscriber_key for r in cur.collect()}
    batch = frame(spark, "subscriber_updates", [sub("B", segment=None), sub("C"), sub("")])
    new, new_geo = apply_subscriber_batch(cur, geo, batch)
    after = {r.subscriber_id: r for r in new.collect()}
    assert set(after) == {"A", "B", "C"}
    assert after["A"].subscriber_key == before["A"] and after["B"].subscriber_key == before["B"]
    assert after["B"].segment is None
    assert after["C"].subscriber_key not in before.values()
    again, _ = apply_subscriber_batch(new, new_geo, batch)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in new.collect())
    with pytest.raises(dims.DuplicateKeyError):
        apply_subscriber_batch(cur, geo, frame(spark, "subscriber_updates", [sub("B"), sub("B")]))


def test_dense_keys_on_the_distributed_path(spark, monkeypatch):
    from starmart.operators import keys
    monkeypatch.setattr(keys, "SMALL_TABLE_BYTES", 0)
    df = spark.range(0, 5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k"))
    out = keys.assign_dense_keys(df, ["k"], "key", offset=10, partitions=7).collect()
    got = sorted((r.k, r.key) for r in out)
    assert [k for _, k in got] == list(range(11, 5011))


def test_usage_drops_unknown_and_keeps_repeats(spark):
    subs = frame(spark, "subscribers", [sub("S1"), sub("S2", segment=None)])
    geo = dims.dim_geo(subs, frame(spark, "cell_sites", []))
    dsub = dims.dim_subscriber(subs, geo)
    dsvc = dims.dim_service(frame(spark, "services", [("VOICE", "v", "voice", False), ("DATA", "d", "data", False)]))
    dtar = dims.dim_tariff(frame(spark, "tariffs", [("T01", "One", "x", True, d(2023, 1, 1), None)]))
    dcell = dims.dim_cell_site(frame(spark, "cell_sites", []), geo)
    row = ("u1", ts(2024, 3, 1, 8, 5, 9), "S1", "T01", "VOICE", "C9", 60, None, D("1"), D("0.0001"))
    usage = frame(spark, "usage_events", [
        row, row, ("u2", ts(2024, 3, 1, 8, 6), "S2", "T99", "DATA", None, None, D("2"), D("2"), D("0.0001")),
        ("u3", ts(2024, 3, 1, 8, 7), "SX", "T01", "VOICE", None, 1, None, None, None),
        ("u4", ts(2024, 3, 1, 8, 8), "S1", "T01", "voice", None, 1, None, None, None)])
    fu = facts.fact_usage(usage, dsub, dtar, dsvc, dcell)
    rows = fu.collect()
    assert len(rows) == 3
    assert sorted(r.tariff_key is None for r in rows) == [False, False, True]
    assert all(r.cell_key is None for r in rows)
    q = {r.event_id: r.reason for r in facts.usage_quarantine(usage, dsub, dsvc).collect()}
    assert q == {"u3": "subscriber", "u4": "service"}
    bounds = spark.createDataFrame([(d(2024, 3, 1), d(2024, 3, 1))], "min_date date, max_date date")
    wh = FakeWarehouse(fact_usage=fu, dim_tariff=dtar, dim_subscriber=dsub, dim_date=dims.dim_date(bounds))
    k = {(r.tariff_name, r.segment): (r.active_subscribers, r.total_revenue, r.arpu)
         for r in marts.kpi_monthly(wh).collect()}
    assert k[("One", "Mass")] == (1, D("0.0002"), D("0.0002"))
    assert k[("UNKNOWN", "UNKNOWN")] == (1, D("0.0001"), D("0.0001"))
    report = {(r.tariff_name, r.segment) for r in marts.revenue_report(wh).collect()}
    assert (None, None) in report


def test_arpu_rounds_half_away_from_zero(spark):
    q = spark.createDataFrame([(D("0.0001"), 2)], "r decimal(28,4), n long").select(
        marts.div_round(F.col("r"), marts.as_decimal_int("n"), 4).alias("a"))
    assert q.first().a == D("0.0001")


def test_missing_feed_fails(spark, scratch):
    with pytest.raises(FeedError):
        read_feed(spark, scratch, "usage_events")


def test_weighted_assign_matches_python(spark):
    import hashlib
    subs = frame(spark, "subscribers", [sub(f"S{i}", segment=s) for i, s in
                                        enumerate(["Mass", "Youth", "Premium", "Business", None, "MASS"] * 20)])
    got = {r.subscriber_id: r.service_code for r in enrich.weighted_assign(subs, seed=42).collect()}
    for r in subs.collect():
        w = enrich.SERVICE_WEIGHTS.get(r.segment)
        if w is None:
            assert got[r.subscriber_id] is None
            continue
        u = int(hashlib.md5(f"42:{r.subscriber_id}".encode()).hexdigest()[:8], 16) / 2 ** 32
        total, run = sum(x for _, x in w), 0
        for cat, x in w:
            run += x
            if run > u * total:
                break
        assert got[r.subscriber_id] == cat


def test_top_n_equals_direct_ranking(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), F.format_string("E%04d", "id").alias("e"),
                                     ((F.col("id") * 37) % 101).alias("v"))
    order = [F.col("v").desc(), F.col("e").asc()]
    got = {(r.g, r.rank, r.e) for r in an.top_n_per_group(df, ["g"], order, 10, "e", buckets=16).collect()}
    from pyspark.sql import Window
    direct = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter("rank <= 10")
    assert got == {(r.g, r.rank, r.e) for r in direct.collect()}


def test_sessions_across_bucket_edges_match_brute_force(spark):
    base = ts(2024, 1, 1, 23, 40)
    gaps = [0, 10, 25, 31, 5, 29, 30, 45, 1, 0, 60, 29, 29, 29, 31]
    times, t = [], base
    for g in gaps:
        t = t + dt.timedelta(minutes=g)
        times.append(t)
    rows = [(f"u{i}", x, "S1", "T01", "DATA", None, None, D("1.0000"), D("1.0000"), None) for i, x in enumerate(times)]
    rows += [("dup", times[3], "S1", "T01", "DATA", None, None, None, None, None)]
    got = sorted((r.session_start, r.session_end, r.events, r.traffic_mb)
                 for r in an.data_sessions(frame(spark, "usage_events", rows), 30).collect())
    expect, cur = [], None
    events = sorted([(x, D("1.0000")) for x in times] + [(times[3], None)], key=lambda e: e[0])
    for x, mb in events:
        if cur is None or x - cur[1] > dt.timedelta(minutes=30):
            cur = [x, x, 0, D("0")]
            expect.append(cur)
        cur[1], cur[2] = x, cur[2] + 1
        cur[3] += mb or 0
    assert got == sorted(tuple(e) for e in expect)


def test_payment_retry_across_midnight(spark):
    rows = [("p1", ts(2024, 1, 1, 23, 0), "S1", "CH", D("1"), "card", "FAILED"),
            ("p2", ts(2024, 1, 2, 22, 59, 30), "S1", "CH", D("1"), "card", "SUCCESS"),
            ("p3", ts(2024, 1, 3, 12, 0), "S1", "CH", D("1"), "card", "FAILED"),
            ("p4", ts(2024, 1, 3, 12, 0), "S1", "CH", D("1"), "card", "SUCCESS"),
            ("p5", ts(2024, 1, 4, 12, 0, 1), "S1", "CH", D("1"), "card", "SUCCESS"),
            ("p6", ts(2024, 1, 5, 0, 0), "S2", "CH", D("1"), "card", "FAILED")]
    got = {r.payment_id: (r.recovered, r.minutes_to_recover)
           for r in an.payment_retry_success(frame(spark, "payments", rows)).collect()}
    assert got == {"p1": (True, 1439), "p3": (False, None), "p6": (False, None)}


def test_outage_tagging_never_multiplies(spark):
    kpi = frame(spark, "network_kpi", [("k1", ts(2024, 1, 1, 10), "C1", None, 1, 1, 0)] * 2
                + [("k2", ts(2024, 1, 1, 10), None, None, 1, 1, 0)])
    windows = frame(spark, "outage_windows", [("o1", "C1", ts(2024, 1, 1, 9), ts(2024, 1, 1, 10), "x"),
                                              ("o2", "C1", ts(2024, 1, 1, 10), None, "y")])
    rows = sorted((r.kpi_id, r.in_outage, r.outage_count) for r in enrich.outage_tagging(kpi, windows).collect())
    assert rows == [("k1", True, 2), ("k1", True, 2), ("k2", False, 0)]


def test_usage_tariff_asof_picks_latest_then_smallest_id(spark):
    usage = frame(spark, "usage_events", [("u1", ts(2024, 2, 10, 9), "S1", "T02", "DATA", None, None, None, None, None),
                                          ("u2", ts(2023, 1, 1, 9), "S1", None, "DATA", None, None, None, None, None)])
    subs = frame(spark, "subscriptions", [("X1", "S1", "T01", d(2024, 1, 1), None),
                                          ("X3", "S1", "T02", d(2024, 2, 1), d(2024, 2, 28)),
                                          ("X2", "S1", "T03", d(2024, 2, 1), None)])
    got = {r.event_id: (r.subscription_id, r.subscribed_tariff, r.tariff_matches)
           for r in enrich.usage_tariff_asof(usage, subs).collect()}
    assert got == {"u1": ("X2", "T03", False), "u2": (None, None, None)}


def test_usage_tariff_asof_follows_overlapping_subscriptions_day_by_day(spark):
    """Every day of two months against a plain search, over subscriptions that nest, touch and end before they start."""
    terms = [("X1", "T01", d(2023, 12, 5), None), ("X2", "T02", d(2024, 1, 10), d(2024, 1, 20)), ("X3", "T03", d(2024, 1, 12), d(2024, 1, 14)),
             ("X4", "T04", d(2024, 1, 21), d(2024, 2, 3)), ("X5", "T05", d(2024, 1, 25), d(2024, 1, 24)), ("X6", "T06", d(2024, 1, 12), d(9999, 12, 31))]
    days = [d(2023, 12, 1) + dt.timedelta(n) for n in range(62)]
    usage = frame(spark, "usage_events", [(day.isoformat(), ts(day.year, day.month, day.day, 23), "S1", "T01", "DATA", None, None, None, None, None)
                                          for day in days])
    subs = frame(spark, "subscriptions", [(i, "S1", t, lo, hi) for i, t, lo, hi in terms])
    got = {r.event_id: r.subscription_id for r in enrich.usage_tariff_asof(usage, subs).collect()}
    for day in days:
        found = [(-lo.toordinal(), i) for i, _, lo, hi in terms if lo <= day and (hi is None or day <= hi)]
        assert got[day.isoformat()] == (min(found)[1] if found else None)


def test_fee_run_unites_the_lifetimes_of_a_repeated_subscriber(spark):
    subscribers = frame(spark, "subscribers", [sub("S1", d(2024, 1, 1), d(2024, 2, 15), "Youth"), sub("S1", d(2024, 2, 1), d(2024, 2, 20), "Mass"),
                                               sub("S1", d(2024, 4, 2), None, "Mass"), sub("S2", None, None), sub("", d(2024, 1, 1))])
    terms = frame(spark, "subscriptions", [("X1", "S1", "T01", d(2023, 1, 1), d(2024, 5, 31)), ("X2", "S2", "T01", d(2024, 1, 1), None),
                                           ("X3", "", "T01", d(2024, 1, 1), None), ("X4", "S1", "T99", d(2024, 1, 1), None)])
    rows = enrich.monthly_fee_run(terms, subscribers, d(2024, 1, 1), d(2024, 12, 1)).collect()
    assert sorted((r.subscription_id, r.month_start, r.amount) for r in rows) == [
        ("X1", d(2024, m, 1), D("361.2500")) for m in (1, 2, 5)]


def test_rating_is_exact(spark):
    usage = frame(spark, "usage_events", [
        ("v", ts(2025, 12, 31, 20), "S1", "T06", "VOICE", None, 61, None, D("1"), None),
        ("s", ts(2025, 4, 1, 1), "S1", "T01", "SMS", None, None, None, D("3"), None),
        ("d", ts(2025, 4, 30, 23), "S1", "T08", "DATA", None, None, D("10.5000"), D("10.5"), None),
        ("x", ts(2025, 4, 30, 23), "S1", "T09", "DATA", None, None, D("1"), D("1"), None)])
    subs = frame(spark, "subscribers", [sub("S1", segment="Premium")])
    got = {r.event_id: r.rated_amount for r in enrich.rate_usage(usage, subs).collect()}
    # 61 s at 1.450/min, intensity 1.7, December weight 1.35 x 2025 trend 1.00.
    assert got["v"] == (D(61) * D("1.450") * D("1.7") * D("1.35") / 60).quantize(D("0.0001"))
    assert got["s"] == D("0.9000")
    assert got["d"] == (D("10.5") * D("0.0210") * D("0.85")).quantize(D("0.0001"))
    assert got["x"] is None


def test_active_base_equals_interval_join(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        a = d(2023, 6, 1) + dt.timedelta(days=rnd.randrange(900)) if rnd.random() > 0.05 else None
        e = (a or d(2024, 1, 1)) + dt.timedelta(days=rnd.randrange(-30, 500)) if rnd.random() > 0.4 else None
        rows.append(sub(f"S{i}", a, e))
    subs = frame(spark, "subscribers", rows)
    months = spark.createDataFrame([(d(2023 + (m - 1) // 12, (m - 1) % 12 + 1, 1),) for m in range(1, 49)],
                                   "month_start date")
    got = {r.month_start: r.active for r in marts.active_base(subs, months).collect() if r.active}
    expect = {}
    for m in [r.month_start for r in months.collect()]:
        n = sum(1 for r in rows if r[5] is not None and r[5] <= m and (r[6] is None or r[6] >= m))
        if n:
            expect[m] = n
    assert got == expect


def test_csv_round_trip_keeps_values(spark, scratch):
    from starmart.sources.csv import csv_round_trip
    # Made-up text values chosen to stress quoting: quotes, commas, line breaks, spaces, '' versus NULL.
    rows = [("O1", "C1", ts(2024, 1, 1, 1, 2, 3, 456789), None, 'say "hi", then\nleave'),
            ("O2", "", ts(2024, 1, 1, 1, 2, 3), ts(2024, 1, 2), "  padded  "),
            ("O3", None, ts(2024, 1, 1), None, "Ünïcode ✓"),
            ("O3", None, ts(2024, 1, 1), None, "Ünïcode ✓")]
    df = frame(spark, "outage_windows", rows)
    cats = frame(spark, "tariffs", [("T1", "a,b", None, None, d(2024, 1, 1), None), ("T2", "", "", True, None, None)])
    out = {r.feed_name: (r.row_count, r.mismatched_rows)
           for r in csv_round_trip(spark, {"outage_windows": df, "tariffs": cats}, ALL_FEEDS, scratch).collect()}
    assert out == {"outage_windows": (4, 0), "tariffs": (2, 0)}


def test_cohort_retention_counts_zero_rows(spark):
    subs = frame(spark, "subscribers", [sub("A", d(2026, 10, 5), d(2026, 10, 20)), sub("B", d(2026, 10, 1))])
    got = sorted((r.months_since, r.cohort_size, r.retained, r.retention_pct)
                 for r in an.cohort_retention(subs, d(2026, 12, 1)).collect())
    assert got == [(1, 2, 1, D("50.00")), (2, 2, 1, D("50.00"))]


def test_subscription_intervals_merge_touching(spark):
    subs = frame(spark, "subscriptions", [("1", "S", "T1", d(2024, 1, 1), d(2024, 1, 31)),
                                          ("2", "S", "T2", d(2024, 2, 1), d(2024, 3, 1)),
                                          ("3", "S", "T2", d(2024, 3, 5), None),
                                          ("4", "S", "T3", d(2024, 5, 1), d(2024, 4, 1))])
    got = sorted(tuple(r) for r in an.subscription_intervals_merged(subs).collect())
    assert got == [("S", d(2024, 1, 1), d(2024, 3, 1), 2), ("S", d(2024, 3, 5), None, 1)]


def test_intervals_and_migrations_match_brute_force(spark):
    import random
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        s = "HOT" if i < 400 else f"S{i % 37}"
        start = d(2023, 1, 1) + dt.timedelta(days=rnd.randrange(1200))
        end = None if rnd.random() < 0.1 else start + dt.timedelta(days=rnd.randrange(-5, 90))
        rows.append((f"X{i:04d}", s, rnd.choice(["T01", "T02", None]), start, end))
    subs = frame(spark, "subscriptions", rows)
    # Brute force: merge covered days per subscriber.
    expect = []
    by_sub = {}
    for r in rows:
        if r[4] is None or r[4] >= r[3]:
            by_sub.setdefault(r[1], []).append(r)
    far = d(9999, 12, 31)
    for s, rs in by_sub.items():
        rs.sort(key=lambda r: (r[3], r[4] or far, r[0]))
        cur = None
        for r in rs:
            e = r[4] or far
            if cur is None or (cur[1] != far and r[3] > cur[1] + dt.timedelta(days=1)):
                cur = [r[3], e, 0]
                expect.append((s, cur))
            cur[1] = max(cur[1], e)
            cur[2] += 1
    want = sorted((s, c[0], None if c[1] == far else c[1], c[2]) for s, c in expect)
    got = sorted(tuple(r) for r in an.subscription_intervals_merged(subs).collect())
    assert got == want
    moves = {}
    for s in {r[1] for r in rows}:
        rs = sorted((r for r in rows if r[1] == s), key=lambda r: (r[3], r[0]))
        for a, b in zip(rs, rs[1:]):
            if a[2] != b[2]:
                k = (d(b[3].year, b[3].month, 1), a[2], b[2])
                moves[k] = moves.get(k, 0) + 1
    got = {(r.month_start, r.from_tariff, r.to_tariff): r.migrations
           for r in an.tariff_migration_matrix(subs).collect()}
    assert got == moves


def test_zone_free_under_a_daylight_saving_session(spark, scratch):
    from starmart.sources.csv import csv_round_trip
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2024-03-10 does not exist in New York; zone-free values must survive anyway.
        times = [ts(2024, 3, 10, 1, 50), ts(2024, 3, 10, 2, 15), ts(2024, 3, 10, 2, 40), ts(2024, 11, 3, 1, 30)]
        rows = [(f"u{i}", x, "S1", "T01", "DATA", None, None, D("1.0000"), D("1.0000"), None)
                for i, x in enumerate(times)]
        usage = frame(spark, "usage_events", rows)
        got = sorted((r.session_start, r.session_end, r.events) for r in an.data_sessions(usage, 30).collect())
        assert got == [(times[0], times[2], 3), (times[3], times[3], 1)]
        out = {r.feed_name: r.mismatched_rows
               for r in csv_round_trip(spark, {"usage_events": usage}, ALL_FEEDS, scratch).collect()}
        assert out == {"usage_events": 0}
        hours = {r.kpi_ts: r.in_outage for r in enrich.outage_tagging(
            frame(spark, "network_kpi", [("k", times[1], "C", None, 1, 1, 0)]),
            frame(spark, "outage_windows", [("o", "C", times[1], times[1], "x")])).collect()}
        assert hours == {times[1]: True}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_changed_feeds_are_loaded_again(spark, scratch):
    empty = load.session_key(spark, scratch)
    frame(spark, "tariffs", []).write.parquet(f"{scratch}/tariffs.parquet")
    first = load.session_key(spark, scratch)
    assert first != empty and first == load.session_key(spark, scratch)
    spark.range(1).write.parquet(f"{scratch}/other.parquet")
    assert first == load.session_key(spark, scratch)
    frame(spark, "tariffs", []).write.mode("append").parquet(f"{scratch}/tariffs.parquet")
    assert first != load.session_key(spark, scratch)


def test_busiest_cells_against_counts(spark):
    usage = [(None if i % 11 == 0 else f"C{i * i % 17:02d}", ts(2024, 1 + i % 2, 1 + i % 28)) for i in range(900)]
    counts = {}
    for cell, at in usage:
        if cell:
            month = counts.setdefault((at.year, at.month), {})
            month[cell] = month.get(cell, 0) + 1
    want = {(*month, rank, cell, n) for month, cells in counts.items()
            for rank, (cell, n) in enumerate(sorted(cells.items(), key=lambda x: (-x[1], x[0]))[:4], 1)}
    got = approx.approx_top_cells_by_events(spark.createDataFrame(usage, "cell_id string, event_ts timestamp_ntz"), 4)
    assert {tuple(r) for r in got.collect()} == want


def test_spellings_of_one_place(spark):
    """Made-up places: composed and decomposed accents, letter case, outer blanks, and NULL beside an empty name."""
    schema = "country string, region string, city string"
    one = spark.createDataFrame([("Peru", "Ancash", "Caf\u00e9"), ("Peru", "Ancash", "Cafe\u0301"), ("Peru", "Lima", None)], schema)
    two = spark.createDataFrame([("PERU ", "ancash", "CAF\u00c9"), ("Peru", "Lima", ""), ("Peru", "Lima", ""), ("Chile", "Maule", "Talca")], schema)
    got = {tuple(r) for r in quality.geo_spelling_variants([one, two]).collect()}
    assert got == {("peru", "ancash", "caf\u00e9", 3, 3), ("peru", "lima", "", 2, 3)}
