"""Learned scores and forecasts with Spark ML and SQL aggregates.

Features are built with DataFrame aggregations per subscriber (partial
aggregation first, so hot accounts collapse map-side); training and scoring
use ``pyspark.ml`` estimators, which run distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import non_blank
from starmart.session import materialize

# A trend and a season need a year of revenue.
TREND_MONTHS = 12


def _usage_features(usage: DataFrame, cutoff: dt.date) -> DataFrame:
    d = F.col("event_ts").cast("date")
    age = F.datediff(F.lit(cutoff), d)
    u = usage.filter(d <= F.lit(cutoff))
    rev = F.coalesce(F.col("revenue_amount"), F.lit(0)).cast("double")
    return u.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("events_all"),
        F.count_if(age < 30).alias("events_30"),
        F.count_if((age >= 30) & (age < 90)).alias("events_30_90"),
        F.count_if((age >= 90) & (age < 180)).alias("events_90_180"),
        F.sum(F.when(age < 30, rev)).alias("revenue_30"),
        F.sum(F.when((age >= 30) & (age < 90), rev)).alias("revenue_30_90"),
        F.min(age).alias("days_since_last_event"),
        F.count_if(F.col("service_code") == "DATA").alias("data_events"),
        F.count_if(F.col("service_code") == "VOICE").alias("voice_events"))


def _payment_features(payments: DataFrame, billing: DataFrame, cutoff: dt.date) -> DataFrame:
    p = payments.filter(F.col("payment_ts").cast("date") <= F.lit(cutoff))
    pay = p.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("payments_all"),
        F.count_if(F.col("status") == "FAILED").alias("payments_failed"),
        F.sum(F.when(F.col("status") == "SUCCESS", F.col("amount"))).cast("double").alias("paid_all"),
        F.min(F.datediff(F.lit(cutoff), F.col("payment_ts").cast("date"))).alias("days_since_payment"))
    b = billing.filter(F.col("op_ts").cast("date") <= F.lit(cutoff))
    bill = b.groupBy("subscriber_id").agg(F.sum("amount").cast("double").alias("billed_all"))
    return pay.join(bill, "subscriber_id", "full_outer")


NUMERIC_FEATURES = ["tenure_days", "events_all", "events_30", "events_30_90", "events_90_180", "revenue_30",
                    "revenue_30_90", "days_since_last_event", "data_events", "voice_events", "payments_all",
                    "payments_failed", "paid_all", "billed_all", "days_since_payment", "trend_30"]


def churn_prediction(subscribers: DataFrame, usage: DataFrame, payments: DataFrame, billing: DataFrame,
                     cutoff: dt.date = dt.date(2026, 6, 30), horizon_days: int = 60,
                     min_tenure_days: int = 120) -> DataFrame:
    """Score subscribers active at ``cutoff`` by their risk of deactivating within ``horizon_days``.

    Features use only rows dated on or before the cutoff and attributes other
    than deactivation date and status. IDs ending in 0 or 1 are held out;
    a logistic regression is trained on the rest and scores everyone.
    """
    last_activation = cutoff - dt.timedelta(days=min_tenure_days)
    h_start, h_end = cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=horizon_days)
    deact = F.col("deactivation_date")
    subs = subscribers.filter(non_blank("subscriber_id") & (F.col("activation_date") <= F.lit(last_activation))
                              & (deact.isNull() | (deact > F.lit(cutoff))))
    base = subs.select(
        "subscriber_id",
        F.coalesce("segment", F.lit("?")).alias("segment"),
        F.coalesce("customer_type", F.lit("?")).alias("customer_type"),
        F.datediff(F.lit(cutoff), "activation_date").alias("tenure_days"),
        F.substring("subscriber_id", -1, 1).isin("0", "1").alias("holdout"),
        F.when(deact.between(F.lit(h_start), F.lit(h_end)), 1).otherwise(0).alias("label"))
    feats = (base.join(_usage_features(usage, cutoff), "subscriber_id", "left")
             .join(_payment_features(payments, billing, cutoff), "subscriber_id", "left"))
    feats = feats.withColumn("trend_30", F.col("events_30") * 3.0 / (F.col("events_30_90") + 1.0))
    feats = feats.fillna(0, subset=[c for c in NUMERIC_FEATURES if not c.startswith("days_since_")])
    feats = feats.fillna(9999, subset=["days_since_last_event", "days_since_payment"])
    # Stored, as every fitting stage and the scoring read it.
    feats = materialize(feats.withColumns({c: F.col(c).cast("double") for c in NUMERIC_FEATURES}))
    stages = [StringIndexer(inputCols=["segment", "customer_type"], outputCols=["seg_i", "ct_i"],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=["seg_i", "ct_i"], outputCols=["seg_v", "ct_v"], handleInvalid="keep"),
              VectorAssembler(inputCols=[*NUMERIC_FEATURES, "seg_v", "ct_v"], outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)]
    model = Pipeline(stages=stages).fit(feats.filter(~F.col("holdout")))
    scored = model.transform(feats)
    return scored.select("subscriber_id", "holdout", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("churn_score"))


def subscriber_segmentation(subscribers: DataFrame, usage: DataFrame, payments: DataFrame, k: int = 5,
                            seed: int = 7) -> DataFrame:
    """Cluster subscribers by usage mix, spend and payment habits with k-means on scaled features."""
    svc = F.col("service_code")
    rev = F.coalesce(F.col("revenue_amount"), F.lit(0)).cast("double")
    u = usage.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(svc == "DATA").alias("data_events"), F.count_if(svc == "VOICE").alias("voice_events"),
        F.count_if(svc == "SMS").alias("sms_events"), F.sum(rev).alias("revenue"),
        F.count_distinct(F.col("event_ts").cast("date")).alias("active_days"))
    p = payments.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.avg(F.col("amount").cast("double")).alias("avg_payment"))
    subs = subscribers.filter(non_blank("subscriber_id")).select("subscriber_id", "segment")
    f = subs.join(u, "subscriber_id", "left").join(p, "subscriber_id", "left").fillna(0)
    f = f.select("subscriber_id", "segment", *[F.col(c).cast("double").alias(c) for c in
                                               ["events", "data_events", "voice_events", "sms_events", "revenue",
                                                "active_days", "payments", "failed", "avg_payment"]])
    f = f.withColumns({
        "data_share": F.col("data_events") / F.greatest(F.col("events"), F.lit(1.0)),
        "voice_share": F.col("voice_events") / F.greatest(F.col("events"), F.lit(1.0)),
        "sms_share": F.col("sms_events") / F.greatest(F.col("events"), F.lit(1.0)),
        "log_revenue": F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))),
        "log_events": F.log1p(F.col("events")),
        "fail_rate": F.col("failed") / F.greatest(F.col("payments"), F.lit(1.0)),
    })
    f = materialize(f)
    cols = ["data_share", "voice_share", "sms_share", "log_revenue", "log_events", "active_days", "fail_rate",
            "avg_payment"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(f)
    out = model.transform(f)
    return out.select("subscriber_id", "segment", F.col("cluster").cast("int"), "events", "revenue",
                      "data_share", "voice_share", "sms_share", "payments", "fail_rate")


def revenue_forecast(usage: DataFrame, horizon: int = 6, history_until: dt.date | None = None) -> DataFrame:
    """Forecast monthly usage revenue per service for the ``horizon`` months after the latest month of all usage.

    Classical multiplicative decomposition per service over the monthly series
    (one row per service and month): an exponential trend on log revenue, a
    seasonal index per calendar month (mean ratio of revenue to that trend,
    averaging 1), and the trend refitted without the season. A service with
    revenue in fewer than TREND_MONTHS months gets its average month instead, and
    events without a service code are a service of their own. ``history_until``
    cuts the history at a month, to test the model on the months held out.
    """
    month = F.trunc(F.col("event_ts").cast("date"), "month")
    u = usage.filter(month.isNotNull() if history_until is None else month <= F.lit(history_until))
    m = materialize(u.groupBy("service_code", month.alias("month_start"))
                    .agg(F.coalesce(F.sum("revenue_amount"), F.lit(0)).cast("double").alias("revenue")))
    last = F.lit(m.agg(F.max("month_start")).first()[0]).cast("date")
    service = Window.partitionBy("service_code")
    positive = F.col("revenue") > 0
    m = m.withColumn("first", F.min("month_start").over(service))
    m = m.withColumns({"t": F.months_between("month_start", "first"), "log": F.when(positive, F.log("revenue"))})
    level = F.exp(F.regr_intercept("log", "t").over(service) + F.regr_slope("log", "t").over(service) * F.col("t"))
    m = m.withColumn("ratio", F.col("revenue") / level)
    m = m.withColumn("raw", F.avg("ratio").over(Window.partitionBy("service_code", F.month("month_start"))))
    m = m.withColumn("season", F.col("raw") / F.avg("raw").over(service))
    plain = F.when(positive & (F.col("season") > 0), F.log(F.col("revenue") / F.col("season")))
    fit = m.groupBy("service_code", "first").agg(
        F.regr_slope(plain, F.col("t")).alias("slope"), F.regr_intercept(plain, F.col("t")).alias("intercept"),
        F.count_if(positive).alias("months"), F.avg("revenue").alias("average"),
        F.collect_set(F.struct(F.month("month_start"), "season")).alias("seasons"))
    fut = (fit.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
           .withColumn("month_start", F.add_months(last, F.col("months_ahead"))))
    trend = F.col("months") >= TREND_MONTHS
    index = F.when(trend, F.try_element_at(F.map_from_entries("seasons"), F.month("month_start")))
    index = F.coalesce(index, F.lit(1.0))
    fitted = F.exp(F.col("intercept") + F.col("slope") * F.months_between("month_start", "first")) * index
    return fut.select("service_code", "month_start", "months_ahead",
                      F.round(F.when(trend, fitted).otherwise(F.col("average")), 4).cast("decimal(28,4)").alias("forecast_revenue"),
                      F.round(F.when(trend, F.exp("slope") - 1).otherwise(0.0), 6).alias("growth_per_month"),
                      F.round(index, 4).alias("seasonal_index"))
