"""Fact builders.

Required lookups (subscriber and service for usage; subscriber for billing and
payments; cell for readings) drop rows that miss; optional lookups (tariff,
cell, channel) keep the row with a NULL key. Date and time keys are computed
from the timestamp itself: the calendar and clock dimensions are derived from
the same feeds, so a join against them could never drop a row and would only
cost a pass over the fact.

Small catalogues are broadcast behind a size check; the subscriber and cell
dimensions grow with the data and are joined by key, where adaptive execution
splits the partitions of very hot subscribers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import (date_key, hour_key, minute_key, month_key, non_blank,
                                            div_round, as_decimal_int, zero_fill)
from starmart.operators.keys import bounded_broadcast, row_keys
from starmart.schemas import MONEY, RATIO


def _lookup(dim: DataFrame, code: str, key: str) -> DataFrame:
    return dim.select(F.col(code).alias(f"_{code}"), key)


def _joined_usage(usage: DataFrame, subs: DataFrame, services: DataFrame) -> DataFrame:
    """Usage with subscriber_key and service_key attached (NULL when the lookup misses)."""
    s = _lookup(subs, "subscriber_id", "subscriber_key")
    v = _lookup(services, "service_code", "service_key")
    return (usage
            .join(s, usage.subscriber_id == s._subscriber_id, "left")
            .join(bounded_broadcast(v), usage.service_code == v._service_code, "left")
            .drop("_subscriber_id", "_service_code"))


def fact_usage(usage: DataFrame, dim_subscriber: DataFrame, dim_tariff: DataFrame, dim_service: DataFrame,
               dim_cell_site: DataFrame) -> DataFrame:
    """Usage fact at minute grain, keyed by surrogate keys, with a yyyymm month_key.

    One row per usage row (repeats included) whose subscriber and service
    resolve; measures are zero-filled.
    """
    t = _lookup(dim_tariff, "tariff_code", "tariff_key")
    c = _lookup(dim_cell_site, "cell_id", "cell_key")
    # Required lookups are inner joins, so rows that miss are dropped before the optional ones.
    s = _lookup(dim_subscriber, "subscriber_id", "subscriber_key")
    v = _lookup(dim_service, "service_code", "service_key")
    j = (usage
         .join(s, usage.subscriber_id == s._subscriber_id, "inner")
         .join(bounded_broadcast(v), usage.service_code == v._service_code, "inner")
         .join(bounded_broadcast(t), usage.tariff_code == t._tariff_code, "left")
         .join(bounded_broadcast(c), usage.cell_id == c._cell_id, "left"))
    out = j.select(
        date_key("event_ts").alias("date_key"),
        minute_key("event_ts").alias("time_key"),
        "tariff_key", "subscriber_key", "service_key", "cell_key",
        zero_fill("call_duration_sec", "int").alias("call_duration_sec"),
        zero_fill("traffic_mb", MONEY).alias("traffic_mb"),
        zero_fill("units", MONEY).alias("units"),
        zero_fill("revenue_amount", MONEY).alias("revenue_amount"),
        month_key("event_ts").alias("month_key"),
    )
    return row_keys(out, "usage_key")


def usage_quarantine_schema() -> str:
    return "event_id string, event_ts timestamp_ntz, subscriber_id string, service_code string, reason string"


def usage_quarantine(usage: DataFrame, dim_subscriber: DataFrame, dim_service: DataFrame) -> DataFrame:
    """Usage rows the usage fact drops, with reason 'subscriber' or else 'service'."""
    j = _joined_usage(usage, dim_subscriber, dim_service)
    return (j.filter(F.col("subscriber_key").isNull() | F.col("service_key").isNull())
            .select("event_id", "event_ts", "subscriber_id", "service_code",
                    F.when(F.col("subscriber_key").isNull(), F.lit("subscriber"))
                    .otherwise(F.lit("service")).alias("reason")))


def fact_billing(billing: DataFrame, dim_subscriber: DataFrame, dim_tariff: DataFrame) -> DataFrame:
    """Billing fact at day grain: signed charges of resolved subscribers."""
    s = _lookup(dim_subscriber, "subscriber_id", "subscriber_key")
    t = _lookup(dim_tariff, "tariff_code", "tariff_key")
    j = (billing.join(s, billing.subscriber_id == s._subscriber_id, "inner")
         .join(bounded_broadcast(t), billing.tariff_code == t._tariff_code, "left"))
    out = j.select(
        "tariff_key", date_key("op_ts").alias("date_key"), "subscriber_key",
        "amount", "charge_type", "description", month_key("op_ts").alias("month_key"))
    return row_keys(out, "billing_key")


def fact_payment(payments: DataFrame, dim_subscriber: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Payment fact at day grain; failed payments and refunds are kept."""
    s = _lookup(dim_subscriber, "subscriber_id", "subscriber_key")
    ch = _lookup(dim_channel, "channel_code", "channel_key")
    j = (payments.join(s, payments.subscriber_id == s._subscriber_id, "inner")
         .join(bounded_broadcast(ch), payments.channel_code == ch._channel_code, "left"))
    out = j.select(
        "subscriber_key", date_key("payment_ts").alias("date_key"), "channel_key",
        "amount", "payment_method", "status", month_key("payment_ts").alias("month_key"))
    return row_keys(out, "payment_key")


def kpi_ratio(part: str, attempts: str = "call_attempts") -> F.Column:
    """100 * part / attempts to 2 places; NULL when attempts is NULL or 0, or part is NULL."""
    return div_round(F.lit(100).cast("decimal(3,0)") * as_decimal_int(part), as_decimal_int(attempts), 2)


def fact_network_kpi(network_kpi: DataFrame, dim_cell_site: DataFrame) -> DataFrame:
    """Network KPI fact at hour grain with success and drop ratios of attempts.

    Ratios use the raw counters (a NULL success count gives a NULL ratio even
    though the stored count is 0). Casting to decimal(5,2) raises on a ratio
    above 999.99 because the session runs with ANSI arithmetic.
    """
    c = _lookup(dim_cell_site, "cell_id", "cell_key")
    j = network_kpi.join(bounded_broadcast(c), network_kpi.cell_id == c._cell_id, "inner")
    out = j.select(
        date_key("kpi_ts").alias("date_key"),
        hour_key("kpi_ts").alias("time_key"),
        "cell_key",
        zero_fill("traffic_mb", MONEY).alias("traffic_mb"),
        zero_fill("call_attempts", "bigint").alias("call_attempts"),
        zero_fill("call_successes", "bigint").alias("call_successes"),
        zero_fill("call_drops", "bigint").alias("call_drops"),
        kpi_ratio("call_successes").cast(RATIO).alias("success_ratio"),
        kpi_ratio("call_drops").cast(RATIO).alias("drop_ratio"),
        month_key("kpi_ts").alias("month_key"),
    )
    return row_keys(out, "kpi_key")


def with_codes_usage(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Present a stored usage fact with business codes instead of surrogate keys."""
    s = dims["dim_subscriber"].select("subscriber_key", "subscriber_id")
    t = dims["dim_tariff"].select("tariff_key", "tariff_code")
    v = dims["dim_service"].select("service_key", "service_code")
    c = dims["dim_cell_site"].select("cell_key", "cell_id")
    return (fact.join(s, "subscriber_key").join(bounded_broadcast(v), "service_key")
            .join(bounded_broadcast(t), "tariff_key", "left").join(bounded_broadcast(c), "cell_key", "left")
            .select("date_key", "time_key", "subscriber_id", "tariff_code", "service_code", "cell_id",
                    "call_duration_sec", "traffic_mb", "units", "revenue_amount"))


def with_codes_billing(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    s = dims["dim_subscriber"].select("subscriber_key", "subscriber_id")
    t = dims["dim_tariff"].select("tariff_key", "tariff_code")
    return (fact.join(s, "subscriber_key").join(bounded_broadcast(t), "tariff_key", "left")
            .select("date_key", "subscriber_id", "tariff_code", "amount", "charge_type", "description"))


def with_codes_payment(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    s = dims["dim_subscriber"].select("subscriber_key", "subscriber_id")
    ch = dims["dim_channel"].select("channel_key", "channel_code")
    return (fact.join(s, "subscriber_key").join(bounded_broadcast(ch), "channel_key", "left")
            .select("date_key", "subscriber_id", "channel_code", "amount", "payment_method", "status"))


def with_codes_network(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    c = dims["dim_cell_site"].select("cell_key", "cell_id")
    return (fact.join(bounded_broadcast(c), "cell_key")
            .select("date_key", "time_key", "cell_id", "traffic_mb", "call_attempts", "call_successes",
                    "call_drops", "success_ratio", "drop_ratio"))
