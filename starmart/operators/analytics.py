"""Analytical operators over the feeds.

Patterns used throughout, so every operator keeps working when one account
or cell holds a large share of all rows:

* aggregate before joining: per-subscriber or per-cell sums are computed with
  partial (map-side) aggregation, and only those sums meet the other tables;
* windows run over pre-aggregated rows (one per subscriber-day or cell-day),
  never over raw events of one subscriber;
* per-group rankings use a two-stage top-n: first within hash buckets of the
  ranked entity, then across the few surviving candidates;
* ordered scans over raw events (sessions, retries) are partitioned by entity
  and time bucket, and stitched across bucket edges with small per-bucket
  summaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import as_decimal_int, div_round, non_blank, pct
from starmart.operators.keys import bounded_broadcast

TOP_N_BUCKETS = 64


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], n: int,
                    entity_col: str, rank_col: str = "rank", buckets: int = TOP_N_BUCKETS) -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (a total order), gap-free.

    The first pass keeps the top n inside (group, hash(entity) % buckets), so
    no task ever holds all entities of a group; the second ranks the at most
    n * buckets survivors per group. The result equals a direct ranking.
    """
    bucket = F.pmod(F.xxhash64(entity_col), F.lit(buckets))
    w1 = Window.partitionBy(*group_cols, bucket).orderBy(*order_cols)
    first = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= n).drop("_r1")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return first.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= n)


def hour_bucket(ts: Column) -> Column:
    """Whole hours since 1970-01-01 of a zone-free timestamp, read from its clock parts."""
    days = F.datediff(ts.cast("date"), F.lit(dt.date(1970, 1, 1))).cast("long")
    return days * 24 + F.hour(ts)


def _ym(ts: str) -> list[Column]:
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def _sum0(c: str, dtype: str = "decimal(28,4)") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


# ---------------------------------------------------------------- per-subscriber totals

def subscriber_money(billing: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    billed = billing.groupBy("subscriber_id").agg(F.sum("amount").alias("billed"))
    paid = payments.groupBy("subscriber_id").agg(
        F.sum(F.when(F.col("status") == "SUCCESS", F.col("amount"))).alias("paid"),
        F.count_if(F.col("status") == "FAILED").alias("failed_payments"))
    return billed, paid


def subscriber_balance(subscribers: DataFrame, billing: DataFrame, payments: DataFrame) -> DataFrame:
    """Billed, successfully paid and outstanding balance per subscriber."""
    billed, paid = subscriber_money(billing, payments)
    subs = subscribers.filter(non_blank("subscriber_id")).select("subscriber_id")
    j = subs.join(billed, "subscriber_id", "left").join(paid, "subscriber_id", "left")
    b = F.coalesce("billed", F.lit(0)).cast("decimal(28,4)")
    p = F.coalesce("paid", F.lit(0)).cast("decimal(28,4)")
    return j.select("subscriber_id", b.alias("billed"), p.alias("paid"), (b - p).cast("decimal(29,4)").alias("balance"),
                    F.coalesce("failed_payments", F.lit(0)).cast("long").alias("failed_payments"))


def subscriber_360(subscribers: DataFrame, usage: DataFrame, billing: DataFrame, payments: DataFrame) -> DataFrame:
    """A wide per-subscriber profile: lifetime, usage by service, billed and paid."""
    svc = F.col("service_code")
    u = usage.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"),
        F.sum(F.when(svc == "VOICE", F.col("call_duration_sec"))).alias("voice_seconds"),
        F.sum(F.when(svc == "SMS", F.col("units"))).alias("sms_units"),
        F.sum(F.when(svc == "DATA", F.col("traffic_mb"))).alias("data_mb"),
        F.sum("revenue_amount").alias("usage_revenue"))
    billed, paid = subscriber_money(billing, payments)
    subs = subscribers.filter(non_blank("subscriber_id")).select(
        "subscriber_id", "segment", "activation_date", "deactivation_date")
    j = (subs.join(u, "subscriber_id", "left").join(billed, "subscriber_id", "left")
         .join(paid, "subscriber_id", "left"))
    z = lambda c, t="decimal(28,4)": F.coalesce(c, F.lit(0)).cast(t).alias(c)
    return j.select("subscriber_id", "segment", "activation_date", "deactivation_date",
                    z("events", "long"), "first_event_ts", "last_event_ts", z("voice_seconds", "long"),
                    z("sms_units"), z("data_mb"), z("usage_revenue"), z("billed"), z("paid"))


# ---------------------------------------------------------------- cohorts and activity

def cohort_retention(subscribers: DataFrame, last_month: dt.date) -> DataFrame:
    """Share of each activation-month cohort still active at each later month start.

    Each cohort is reduced to a histogram of deactivation months; the grid of
    (cohort, month) pairs has at most (months)^2 rows, and a running sum over
    each cohort's histogram gives how many left before each month start.
    """
    subs = subscribers.filter(non_blank("subscriber_id") & F.col("activation_date").isNotNull())
    subs = subs.select(F.trunc("activation_date", "month").alias("cohort"),
                       F.trunc("deactivation_date", "month").alias("left_month"))
    sizes = subs.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    # For a month start m, deactivation_date < m exactly when its month is before m, so a
    # deactivation in month L stops counting from add_months(L, 1) on.
    gone = (subs.filter(F.col("left_month").isNotNull())
            .groupBy("cohort", F.add_months("left_month", 1).alias("m")).agg(F.count(F.lit(1)).alias("n")))
    end = F.lit(last_month)
    first = F.add_months("cohort", 1)
    grid = sizes.select("cohort", F.explode(
        F.when(first <= end, F.sequence(first, end, F.expr("INTERVAL 1 MONTH")))
        .otherwise(F.array().cast("array<date>"))).alias("m"))
    # Histogram rows sort before grid rows of the same month, so the running sum at a
    # grid row counts every deactivation before that month start.
    timeline = (grid.select("cohort", "m", F.lit(0).cast("long").alias("n"), F.lit(1).alias("_grid"))
                .unionByName(gone.select("cohort", "m", "n", F.lit(0).alias("_grid"))))
    w = Window.partitionBy("cohort").orderBy("m", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    run = timeline.withColumn("_gone", F.sum("n").over(w)).filter(F.col("_grid") == 1)
    out = (run.join(sizes, "cohort")
           .select("cohort",
                   (F.year("m") * 12 + F.month("m") - F.year("cohort") * 12 - F.month("cohort")).cast("int")
                   .alias("months_since"),
                   "cohort_size",
                   (F.col("cohort_size") - F.col("_gone")).cast("long").alias("retained")))
    return out.withColumn("retention_pct", pct(F.col("retained"), F.col("cohort_size"), 2).cast("decimal(5,2)"))


def daily_active_subscribers(usage: DataFrame) -> DataFrame:
    """Exact distinct subscribers and events per day of usage."""
    sid = F.when(non_blank("subscriber_id"), F.col("subscriber_id"))
    return (usage.groupBy(F.col("event_ts").cast("date").alias("day"))
            .agg(F.count_distinct(sid).alias("active_subscribers"), F.count(F.lit(1)).alias("events")))


def monthly_revenue_by_service(usage: DataFrame) -> DataFrame:
    return (usage.groupBy(*_ym("event_ts"), "service_code")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("subscriber_id").alias("subscribers"),
                 _sum0("call_duration_sec", "long").alias("voice_seconds"), _sum0("units").alias("units"),
                 _sum0("traffic_mb").alias("traffic_mb"), _sum0("revenue_amount").alias("revenue")))


def top_subscribers_monthly(usage: DataFrame, n: int = 10) -> DataFrame:
    """The n subscribers with the highest usage revenue each month (ties by ID)."""
    per = (usage.filter(non_blank("subscriber_id"))
           .groupBy(*_ym("event_ts"), "subscriber_id").agg(_sum0("revenue_amount").alias("revenue")))
    ranked = top_n_per_group(per, ["year", "month"], [F.col("revenue").desc(), F.col("subscriber_id").asc()], n,
                             "subscriber_id")
    return ranked.select("year", "month", F.col("rank").cast("int"), "subscriber_id", "revenue")


def payment_success_by_channel(payments: DataFrame) -> DataFrame:
    ok = F.col("status") == "SUCCESS"
    g = (payments.groupBy(*_ym("payment_ts"), "channel_code")
         .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
              _sum0(F.when(ok, F.col("amount"))).alias("collected")))
    return g.select("year", "month", "channel_code", "attempts", "successes",
                    pct(F.col("successes"), F.col("attempts"), 2).cast("decimal(5,2)").alias("success_pct"),
                    "collected")


def dormant_subscribers(subscribers: DataFrame, usage: DataFrame, window_start: dt.date,
                        end_day: dt.date) -> DataFrame:
    """Open lifetimes with no usage in [window_start, end_day]; last event before the window."""
    cands = subscribers.filter(non_blank("subscriber_id") & (F.col("activation_date") <= F.lit(window_start))
                               & (F.col("deactivation_date").isNull() | (F.col("deactivation_date") > F.lit(end_day))))
    d = F.col("event_ts").cast("date")
    per = (usage.filter(F.col("subscriber_id").isNotNull())
           .groupBy("subscriber_id")
           .agg(F.count_if((d >= F.lit(window_start)) & (d <= F.lit(end_day))).alias("_in"),
                F.max(F.when(d < F.lit(window_start), F.col("event_ts"))).alias("last_event_ts")))
    j = cands.join(per, "subscriber_id", "left")
    return (j.filter(F.coalesce("_in", F.lit(0)) == 0)
            .select("subscriber_id", "segment", "activation_date", "last_event_ts"))


# ---------------------------------------------------------------- network

def cells_known(readings: DataFrame, cell_sites: DataFrame, *cols: str) -> DataFrame:
    cells = cell_sites.filter(non_blank("cell_id")).groupBy("cell_id").agg(*[F.min(c).alias(c) for c in cols]) \
        if cols else cell_sites.filter(non_blank("cell_id")).select("cell_id").distinct()
    return readings.join(bounded_broadcast(cells), "cell_id")


def cell_quality_ranking(network_kpi: DataFrame, cell_sites: DataFrame, n: int = 10,
                         min_attempts: int = 100) -> DataFrame:
    per = (cells_known(network_kpi, cell_sites)
           .groupBy(*_ym("kpi_ts"), "cell_id")
           .agg(_sum0("call_attempts", "long").alias("attempts"), _sum0("call_drops", "long").alias("drops"))
           .filter(F.col("attempts") >= min_attempts)
           .withColumn("drop_rate_pct", pct(F.col("drops"), F.col("attempts"), 4).cast("decimal(9,4)")))
    ranked = top_n_per_group(per, ["year", "month"],
                             [F.col("drop_rate_pct").desc(), F.col("attempts").desc(), F.col("cell_id").asc()],
                             n, "cell_id")
    tech = cell_sites.filter(non_blank("cell_id")).groupBy("cell_id").agg(F.min("technology").alias("technology"))
    return (ranked.join(bounded_broadcast(tech), "cell_id", "left")
            .select("year", "month", F.col("rank").cast("int"), "cell_id", "technology", "attempts", "drops",
                    "drop_rate_pct"))


def hourly_load_profile(network_kpi: DataFrame, cell_sites: DataFrame) -> DataFrame:
    j = cells_known(network_kpi, cell_sites, "technology")
    g = (j.groupBy("technology", F.hour("kpi_ts").alias("hour"))
         .agg(F.count(F.lit(1)).alias("readings"), _sum0("call_attempts", "long").alias("attempts")))
    return g.select("technology", "hour", "readings", "attempts",
                    div_round(as_decimal_int("attempts"), as_decimal_int("readings"), 4)
                    .cast("decimal(24,4)").alias("avg_attempts"))


def kpi_ratio_outliers(network_kpi: DataFrame) -> DataFrame:
    a, s, d = F.col("call_attempts"), F.col("call_successes"), F.col("call_drops")
    issues = F.array_compact(F.array(
        F.when(s > a, F.lit("successes_over_attempts")),
        F.when(d > a, F.lit("drops_over_attempts")),
        F.when((a < 0) | (s < 0) | (d < 0), F.lit("negative_count")),
        F.when((a == 0) & ((s > 0) | (d > 0)), F.lit("zero_attempts_with_calls"))))
    return (network_kpi.select("kpi_id", "kpi_ts", "cell_id", "call_attempts", "call_successes", "call_drops",
                               issues.alias("issues"))
            .filter(F.size("issues") > 0))


def cell_traffic_anomalies(network_kpi: DataFrame, cell_sites: DataFrame, lookback_days: int = 28,
                           min_days: int = 7, z: float = 3.0) -> DataFrame:
    """Cell-days whose traffic is more than z standard deviations from the trailing baseline."""
    daily = (cells_known(network_kpi, cell_sites)
             .groupBy("cell_id", F.col("kpi_ts").cast("date").alias("day"))
             .agg(_sum0("traffic_mb").alias("traffic_mb")))
    dnum = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("cell_id").orderBy(dnum).rangeBetween(-lookback_days, -1)
    x = F.col("traffic_mb").cast("double")
    b = daily.select("cell_id", "day", "traffic_mb",
                     F.count(x).over(w).cast("int").alias("baseline_days"),
                     F.avg(x).over(w).alias("baseline_mean"),
                     F.stddev_pop(x).over(w).alias("baseline_std"))
    b = b.filter((F.col("baseline_days") >= min_days) & (F.col("baseline_std") > 0))
    b = b.withColumn("z_score", (x - F.col("baseline_mean")) / F.col("baseline_std"))
    return b.filter(F.abs("z_score") > z)


def outage_usage_impact(windows: DataFrame, usage: DataFrame, network_kpi: DataFrame) -> DataFrame:
    """Usage and readings on each outage window's cell while it lasted.

    An open window runs to the latest reading. Windows are exploded into the
    days they span and met by an equi-join on (cell, day) plus the exact time
    range, so each event pairs only with the windows covering its own day.
    """
    from starmart.operators.enrich import _days_covered
    latest = network_kpi.agg(F.max("kpi_ts")).first()[0]
    until = F.coalesce(F.col("end_ts"), F.lit(latest).cast("timestamp_ntz"))
    w = windows.select("outage_id", F.col("cell_id").alias("_cell"), F.col("start_ts").alias("_from"),
                       until.alias("_until"), F.explode(_days_covered(F.col("start_ts"), until)).alias("_day"))
    u = usage.filter(F.col("cell_id").isNotNull())
    ue = (u.join(w, (u.cell_id == w._cell) & (u.event_ts.cast("date") == w._day)
                 & (u.event_ts >= w._from) & (u.event_ts <= w._until))
          .groupBy("outage_id").agg(F.count(F.lit(1)).alias("usage_events"),
                                    F.count_distinct("subscriber_id").alias("subscribers")))
    k = network_kpi.filter(F.col("cell_id").isNotNull())
    r = (k.join(w, (k.cell_id == w._cell) & (k.kpi_ts.cast("date") == w._day)
                & (k.kpi_ts >= w._from) & (k.kpi_ts <= w._until))
         .groupBy("outage_id").agg(F.count(F.lit(1)).alias("readings"),
                                   _sum0("call_drops", "long").alias("dropped_calls")))
    z = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (windows.select("outage_id", "cell_id", "start_ts", "end_ts")
            .join(ue, "outage_id", "left").join(r, "outage_id", "left")
            .select("outage_id", "cell_id", "start_ts", "end_ts", z("usage_events"), z("subscribers"),
                    z("readings"), z("dropped_calls")))


def network_traffic_rollup(fact_kpi_enriched: DataFrame) -> DataFrame:
    """Monthly traffic with subtotals by technology and region, month totals and a grand total.

    Input: (month_start, technology, region, traffic_mb, readings) already
    reduced per cell-day; ``rollup`` adds the three subtotal levels.
    """
    g = (fact_kpi_enriched.rollup("month_start", "technology", "region")
         .agg(F.sum("traffic_mb").cast("decimal(28,4)").alias("traffic_mb"),
              F.sum("readings").cast("long").alias("readings"),
              F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "technology")
             .when(F.col("_gid") == 3, "month").otherwise("total"))
    return g.select(level.alias("level"), "month_start", "technology", "region", "traffic_mb", "readings")


# ---------------------------------------------------------------- payments

def payment_retry_success(payments: DataFrame, within_hours: int = 24) -> DataFrame:
    """For each failed payment, whether the subscriber paid successfully within the next
    ``within_hours`` hours, and after how many whole minutes.

    Failures are bucketed by (subscriber, day); each success is placed in its
    own day's bucket and the previous day's, which covers every failure that
    it can recover within 24 hours. Inside a bucket, a window over time finds
    the next success after each failure.
    """
    assert within_hours <= 24
    p = payments.filter(F.col("subscriber_id").isNotNull())
    fails = p.filter(F.col("status") == "FAILED").select(
        "payment_id", "subscriber_id", "payment_ts", F.col("payment_ts").cast("date").alias("_b"),
        F.lit(1).alias("_kind"))
    succ = p.filter(F.col("status") == "SUCCESS").select(
        F.lit(None).cast("string").alias("payment_id"), "subscriber_id", "payment_ts",
        F.explode(F.array(F.col("payment_ts").cast("date"), F.date_sub(F.col("payment_ts").cast("date"), 1)))
        .alias("_b"), F.lit(0).alias("_kind"))
    both = fails.unionByName(succ)
    # Latest first, so that the minimum is carried along rather than sought anew for each row.
    w = (Window.partitionBy("subscriber_id", "_b").orderBy(F.desc("payment_ts"), F.desc("_kind"))
         .rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.min(F.when(F.col("_kind") == 0, F.col("payment_ts"))).over(w)
    out = both.withColumn("_next", nxt).filter(F.col("_kind") == 1)
    limit = F.col("payment_ts") + F.expr(f"INTERVAL {within_hours} HOURS")
    ok = F.col("_next").isNotNull() & (F.col("_next") > F.col("payment_ts")) & (F.col("_next") <= limit)
    minutes = F.timestamp_diff("MINUTE", F.col("payment_ts"), F.col("_next"))
    return out.select("payment_id", "subscriber_id", "payment_ts", ok.alias("recovered"),
                      F.when(ok, minutes).cast("long").alias("minutes_to_recover"))


# ---------------------------------------------------------------- subscriptions

def tariff_migration_matrix(subscriptions: DataFrame) -> DataFrame:
    """Monthly counts of tariff changes between consecutive subscriptions of a subscriber.

    Subscriptions are ordered by (valid_from, subscription_id) inside
    (subscriber, month of valid_from) partitions. The first one of a month
    takes its predecessor from a one-row-per-bucket summary (the last
    subscription of the subscriber's previous non-empty month), so no task
    holds all subscriptions of one subscriber.
    """
    s = subscriptions.select("subscriber_id", "subscription_id", "tariff_code", "valid_from",
                             F.trunc("valid_from", "month").alias("_b"))
    order = F.struct("valid_from", "subscription_id")
    last = (s.groupBy("subscriber_id", "_b")
            .agg(F.max_by(F.struct(F.col("tariff_code").alias("t")), order).alias("_last")))
    wb = Window.partitionBy("subscriber_id").orderBy("_b")
    last = last.withColumn("_before", F.lag("_last").over(wb)).select("subscriber_id", "_b", "_before")
    wi = Window.partitionBy("subscriber_id", "_b").orderBy("valid_from", "subscription_id")
    j = s.join(last, ["subscriber_id", "_b"])
    inner_prev = F.lag(F.struct(F.col("tariff_code").alias("t"))).over(wi)
    prev = F.coalesce(inner_prev, F.col("_before"))
    moves = (j.withColumn("_prev", prev).filter(F.col("_prev").isNotNull())
             .filter(~F.col("_prev.t").eqNullSafe(F.col("tariff_code"))))
    return (moves.groupBy(F.col("_b").alias("month_start"), F.col("_prev.t").alias("from_tariff"),
                          F.col("tariff_code").alias("to_tariff"))
            .agg(F.count(F.lit(1)).alias("migrations")))


def subscription_intervals_merged(subscriptions: DataFrame) -> DataFrame:
    """Merge each subscriber's subscriptions into maximal covered periods (gaps and islands).

    Periods that overlap or touch (next start on or before the day after the
    latest end so far) join. The latest end so far and the island number are
    both running values; each is computed inside (subscriber, month of
    valid_from) partitions and offset by a prefix over one-row-per-month
    summaries, so no task holds all subscriptions of one subscriber.
    """
    open_end = F.lit(dt.date(9999, 12, 31))
    s = subscriptions.filter(F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from")))
    s = s.select("subscriber_id", "subscription_id", "valid_from", F.coalesce("valid_to", open_end).alias("_to"),
                 F.trunc("valid_from", "month").alias("_b"))
    wb = Window.partitionBy("subscriber_id").orderBy("_b")
    wi = Window.partitionBy("subscriber_id", "_b").orderBy("valid_from", "_to", "subscription_id")
    ends = s.groupBy("subscriber_id", "_b").agg(F.max("_to").alias("_bmax"))
    ends = ends.withColumn("_end_before", F.max("_bmax").over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    s = s.join(ends.select("subscriber_id", "_b", "_end_before"), ["subscriber_id", "_b"])
    inner = F.max("_to").over(wi.rowsBetween(Window.unboundedPreceding, -1))
    prev_end = F.greatest(inner, F.col("_end_before"))
    s = s.withColumn("_start", (prev_end.isNull() | (F.col("valid_from") > F.date_add(prev_end, 1))).cast("int"))
    s = s.withColumn("_local", F.sum("_start").over(wi.rowsBetween(Window.unboundedPreceding, 0)))
    starts = s.groupBy("subscriber_id", "_b").agg(F.sum("_start").alias("_n"))
    starts = starts.withColumn("_off", F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0)))
    s = s.join(starts.select("subscriber_id", "_b", "_off"), ["subscriber_id", "_b"])
    g = (s.groupBy("subscriber_id", (F.col("_off") + F.col("_local")).alias("_island"))
         .agg(F.min("valid_from").alias("covered_from"), F.max("_to").alias("_end"),
              F.count(F.lit(1)).alias("subscriptions")))
    return g.select("subscriber_id", "covered_from",
                    F.when(F.col("_end") == open_end, F.lit(None).cast("date")).otherwise(F.col("_end"))
                    .alias("covered_to"), "subscriptions")


# ---------------------------------------------------------------- usage over time

def data_sessions(usage: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each subscriber's DATA events into sessions separated by more than ``gap_minutes``.

    Events are ordered inside (subscriber, time bucket) partitions, where every
    event but a bucket's first is classified from its predecessor. A
    one-row-per-bucket summary (first and last time, starts after the first)
    then decides, from the previous non-empty bucket's last time, whether the
    first event starts a session, and gives each bucket the number of starts
    before it. The summary is joined back to the events once.
    """
    e = (usage.filter((F.col("service_code") == "DATA") & non_blank("subscriber_id"))
         .select("subscriber_id", "event_ts", "traffic_mb", hour_bucket(F.col("event_ts")).alias("_b")))
    wi = Window.partitionBy("subscriber_id", "_b").orderBy("event_ts")
    prev = F.lag("event_ts").over(wi)
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    # 1 where an event after the bucket's first starts a session; 0 for the bucket's first event.
    e = e.withColumn("_start", (prev.isNotNull() & (F.col("event_ts") > prev + gap)).cast("int"))
    e = e.withColumn("_local", F.sum("_start").over(wi.rowsBetween(Window.unboundedPreceding, 0)))
    wb = Window.partitionBy("subscriber_id").orderBy("_b")
    per_bucket = (e.groupBy("subscriber_id", "_b")
                  .agg(F.min("event_ts").alias("_bmin"), F.max("event_ts").alias("_bmax"),
                       F.sum("_start").alias("_inner")))
    prev_max = F.lag("_bmax").over(wb)
    first_starts = (prev_max.isNull() | (F.col("_bmin") > prev_max + gap)).cast("int")
    per_bucket = per_bucket.withColumn("_first", first_starts)
    per_bucket = per_bucket.withColumn("_off", F.coalesce(
        F.sum(F.col("_first") + F.col("_inner")).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    e = e.join(per_bucket.select("subscriber_id", "_b", "_first", "_off"), ["subscriber_id", "_b"])
    e = e.withColumn("_session", F.col("_off") + F.col("_first") + F.col("_local"))
    return (e.groupBy("subscriber_id", "_session")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                 F.count(F.lit(1)).alias("events"), _sum0("traffic_mb").alias("traffic_mb"))
            .drop("_session"))


def subscriber_rolling_revenue(usage: DataFrame, days: int = 30) -> DataFrame:
    """Per subscriber and active day: the day's revenue and that of the ``days`` days ending on it."""
    daily = (usage.filter(non_blank("subscriber_id"))
             .groupBy("subscriber_id", F.col("event_ts").cast("date").alias("day"))
             .agg(_sum0("revenue_amount").alias("revenue_day")))
    dnum = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("subscriber_id").orderBy(dnum).rangeBetween(-(days - 1), 0)
    return daily.withColumn("revenue_30d", F.sum("revenue_day").over(w).cast("decimal(28,4)"))
