"""Approximate aggregates: distinct counts with HyperLogLog++, quantiles with
Spark's percentile sketch, and per-month busiest cells.

All three are single-pass, mergeable aggregations that Spark computes
partially on each partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import non_blank
from starmart.operators.analytics import top_n_per_group


def approx_daily_active_subscribers(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subscribers per day (relative standard deviation ``rsd``) and exact events.

    HyperLogLog++ ignores repeated values, so repeated rows never inflate it.
    """
    sid = F.when(non_blank("subscriber_id"), F.col("subscriber_id"))
    return (usage.groupBy(F.col("event_ts").cast("date").alias("day"))
            .agg(F.approx_count_distinct(sid, rsd).cast("long").alias("active_subscribers_est"),
                 F.count(F.lit(1)).alias("events")))


def approx_call_duration_quantiles(usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of VOICE call durations per month.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / accuracy.
    """
    v = usage.filter((F.col("service_code") == "VOICE") & F.col("call_duration_sec").isNotNull())
    g = (v.groupBy(F.year("event_ts").alias("year"), F.month("event_ts").alias("month"))
         .agg(F.count(F.lit(1)).alias("calls"),
              F.percentile_approx("call_duration_sec", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return g.select("year", "month", "calls", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def approx_top_cells_by_events(usage: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest cells per month with their event counts.

    Counts per (month, cell) come from a partial aggregation, so they are
    exact at no more than the cost of the shuffle of distinct pairs; ranking
    uses the bucketed two-stage top-n, so no task holds every cell of a month.
    """
    per = (usage.filter(F.col("cell_id").isNotNull())
           .groupBy(F.year("event_ts").alias("year"), F.month("event_ts").alias("month"), "cell_id")
           .agg(F.count(F.lit(1)).alias("events_est")))
    ranked = top_n_per_group(per, ["year", "month"], [F.col("events_est").desc(), F.col("cell_id").asc()], n,
                             "cell_id")
    return ranked.select("year", "month", F.col("rank").cast("int"), "cell_id", "events_est")
