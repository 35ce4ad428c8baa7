"""Approximate aggregates stay inside their error bounds; the churn score ranks holdout churners higher."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.jobs import feeds as feed_jobs
from starmart.sources.feeds import Feeds


def test_approx_distinct_within_bounds(spark, sf001):
    est = {r.day: (r.active_subscribers_est, r.events) for r in feed_jobs.approx_daily_active_subscribers(spark, sf001).collect()}
    exact = {r.day: (r.active_subscribers, r.events) for r in feed_jobs.daily_active_subscribers(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for day, (e, n) in est.items():
        x, m = exact[day]
        assert n == m
        assert abs(e - x) <= (2 if x < 40 else 0.05 * x)


def test_approx_quantiles_within_rank_error(spark, sf001):
    usage = Feeds(spark, sf001).usage
    q = {(r.year, r.month): r for r in feed_jobs.approx_call_duration_quantiles(spark, sf001).collect()}
    calls = (usage.filter((F.col("service_code") == "VOICE") & F.col("call_duration_sec").isNotNull())
             .select(F.year("event_ts").alias("y"), F.month("event_ts").alias("m"), "call_duration_sec").collect())
    by_month = {}
    for r in calls:
        by_month.setdefault((r.y, r.m), []).append(r.call_duration_sec)
    for key, vals in by_month.items():
        n = len(vals)
        for frac, v in ((0.5, q[key].p50), (0.9, q[key].p90), (0.99, q[key].p99)):
            assert sum(x < v for x in vals) <= (frac + 0.01) * n
            assert sum(x <= v for x in vals) >= (frac - 0.01) * n


def test_churn_score_ranks_holdout(spark, data_dir):
    import os
    sf = os.path.join(data_dir, "sf0.1")
    rows = feed_jobs.churn_prediction(spark, sf).filter("holdout").collect()
    pos = [r.churn_score for r in rows if r.label == 1]
    neg = [r.churn_score for r in rows if r.label == 0]
    assert all(0 <= r.churn_score <= 1 for r in rows)
    if len(pos) >= 30 and len(neg) >= 30:
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert wins / (len(pos) * len(neg)) >= 0.65


def test_forecast_beats_flat_baseline_on_held_out_months(spark, sf001):
    import datetime as dt
    from starmart.operators import models
    usage = Feeds(spark, sf001).usage
    month = F.trunc(F.col("event_ts").cast("date"), "month")
    actual = {(r.service_code, r.m): float(r.rev) for r in
              usage.groupBy("service_code", month.alias("m")).agg(F.sum("revenue_amount").alias("rev")).collect()
              if r.rev is not None and r.service_code in ("VOICE", "SMS", "DATA")}
    months = sorted({m for _, m in actual})

    def shift(d, k):
        n = d.year * 12 + d.month - 1 + k
        return dt.date(n // 12, n % 12 + 1, 1)

    last = months[-1]
    cut = shift(last, -6)
    assert months[0] <= shift(cut, -11)
    fc = {(r.service_code, r.month_start): float(r.forecast_revenue)
          for r in models.revenue_forecast(usage, 6, cut).collect()}
    model_err, flat_err = [], []
    for svc in ("VOICE", "SMS", "DATA"):
        past = [v for (s, m), v in actual.items() if s == svc and shift(cut, -11) <= m <= cut]
        flat = sum(past) / len(past)
        for k in range(1, 7):
            target = shift(cut, k)
            a = actual[(svc, target)]
            model_err.append(abs(fc[(svc, target)] - a) / a)
            flat_err.append(abs(flat - a) / a)
    assert len(model_err) == 18
    assert sum(model_err) < 0.8 * sum(flat_err)


def test_segmentation_separates_subscribers(spark, sf001):
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    out = feed_jobs.subscriber_segmentation(spark, sf001)
    subs = Feeds(spark, sf001).subscribers.filter("subscriber_id IS NOT NULL AND subscriber_id <> ''")
    assert out.count() == subs.count() == out.select("subscriber_id").distinct().count()
    cols = ["data_share", "voice_share", "sms_share", "events", "revenue", "payments", "fail_rate"]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(out.fillna(0))
    vec = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    score = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(vec)
    assert out.select("cluster").distinct().count() >= 3 and score > 0.1


def test_forecast_covers_every_service(spark, sf0001):
    from starmart.operators import models
    usage = Feeds(spark, sf0001).usage
    nameless = usage.limit(3).withColumn("service_code", F.lit(None).cast("string"))
    usage = usage.unionByName(nameless)
    last = usage.agg(F.max(F.trunc(F.col("event_ts").cast("date"), "month"))).first()[0]
    rows = models.revenue_forecast(usage).collect()
    services = {r.service_code for r in usage.select("service_code").distinct().collect()}
    assert None in services and len(rows) == 6 * len(services)
    assert {(r.service_code, r.months_ahead) for r in rows} == {(s, k) for s in services for k in range(1, 7)}
    for r in rows:
        assert (r.month_start.year - last.year) * 12 + r.month_start.month - last.month == r.months_ahead
        assert r.forecast_revenue is not None and r.growth_per_month is not None and r.seasonal_index is not None
    assert models.revenue_forecast(usage.limit(0)).count() == 0
