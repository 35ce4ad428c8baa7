"""Declared shapes of the raw feeds and of the warehouse tables.

One declaration per table drives reading (column types), the type-bound
checks (string lengths, decimal precision) and the warehouse contracts
(NOT NULL columns, primary and business keys, foreign keys).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RATIO = T.DecimalType(5, 2)


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    max_len: int | None = None


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Col, ...]
    not_null: tuple[str, ...] = ()
    primary_key: str | None = None
    business_key: str | None = None
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _s(name: str, n: int) -> Col:
    return Col(name, T.StringType(), n)


def _c(name: str, dtype: T.DataType) -> Col:
    return Col(name, dtype)


# Raw feeds, columns in file order (CSV binds by position).
FEEDS: dict[str, Table] = {
    t.name: t
    for t in [
        Table("subscribers", (
            _s("subscriber_id", 50), _s("msisdn", 20), _s("customer_type", 30), _s("segment", 50),
            _s("status", 30), _c("activation_date", T.DateType()), _c("deactivation_date", T.DateType()),
            _s("country", 100), _s("region", 100), _s("city", 100))),
        Table("tariffs", (
            _s("tariff_code", 50), _s("tariff_name", 200), _s("tariff_type", 50),
            _c("is_active", T.BooleanType()), _c("valid_from", T.DateType()), _c("valid_to", T.DateType()))),
        Table("services", (
            _s("service_code", 50), _s("service_name", 200), _s("service_group", 100),
            _c("is_recurring", T.BooleanType()))),
        Table("channels", (_s("channel_code", 50), _s("channel_name", 200), _s("channel_type", 50))),
        Table("cell_sites", (
            _s("cell_id", 50), _s("country", 100), _s("region", 100), _s("city", 100),
            _s("technology", 10), _s("site_name", 200))),
        Table("usage_events", (
            _s("event_id", 64), _c("event_ts", T.TimestampNTZType()), _s("subscriber_id", 50),
            _s("tariff_code", 50), _s("service_code", 50), _s("cell_id", 50),
            _c("call_duration_sec", T.IntegerType()), _c("traffic_mb", MONEY), _c("units", MONEY),
            _c("revenue_amount", MONEY))),
        Table("billing", (
            _s("billing_id", 64), _c("op_ts", T.TimestampNTZType()), _s("subscriber_id", 50),
            _s("tariff_code", 50), _c("amount", MONEY), _s("charge_type", 50), _s("description", 500))),
        Table("payments", (
            _s("payment_id", 64), _c("payment_ts", T.TimestampNTZType()), _s("subscriber_id", 50),
            _s("channel_code", 50), _c("amount", MONEY), _s("payment_method", 50), _s("status", 30))),
        Table("network_kpi", (
            _s("kpi_id", 64), _c("kpi_ts", T.TimestampNTZType()), _s("cell_id", 50), _c("traffic_mb", MONEY),
            _c("call_attempts", T.LongType()), _c("call_successes", T.LongType()),
            _c("call_drops", T.LongType()))),
    ]
}

# Side feeds: a later subscriber batch, subscription history and outage windows.
SIDE_FEEDS: dict[str, Table] = {
    "subscriber_updates": Table("subscriber_updates", FEEDS["subscribers"].columns),
    "subscriptions": Table("subscriptions", (
        _s("subscription_id", 64), _s("subscriber_id", 50), _s("tariff_code", 50),
        _c("valid_from", T.DateType()), _c("valid_to", T.DateType()))),
    "outage_windows": Table("outage_windows", (
        _s("outage_id", 64), _s("cell_id", 50), _c("start_ts", T.TimestampNTZType()),
        _c("end_ts", T.TimestampNTZType()), _s("cause", 200))),
}

ALL_FEEDS: dict[str, Table] = {**FEEDS, **SIDE_FEEDS}

# Feeds that record when something became known: dated subscriber records, and the day each usage row arrived.
LOG_FEEDS: dict[str, Table] = {
    "subscriber_changes": Table("subscriber_changes", (
        _s("change_id", 64), _c("changed_at", T.TimestampNTZType()), _c("arrived_at", T.TimestampNTZType()),
        *FEEDS["subscribers"].columns)),
    "usage_arrivals": Table("usage_arrivals", (
        _s("arrival_id", 64), _c("file_date", T.DateType()), _s("event_id", 64), _c("event_ts", T.TimestampNTZType()),
        _c("revenue_amount", MONEY))),
}

# The nine feeds a warehouse load reads.
LOAD_FEEDS = ("subscribers", "tariffs", "services", "channels", "cell_sites",
              "usage_events", "billing", "payments", "network_kpi")

# Warehouse tables. Fact tables additionally carry a yyyymm month_key used as
# the storage partition column; it is not part of the logical schema.
WAREHOUSE: dict[str, Table] = {
    t.name: t
    for t in [
        Table("dim_date", (
            _c("date_key", T.IntegerType()), _c("full_date", T.DateType()), _c("year", T.ShortType()),
            _c("quarter", T.ShortType()), _c("month", T.ShortType()), _c("day", T.ShortType()),
            _c("is_month_start", T.BooleanType()), _c("is_month_end", T.BooleanType()),
            _c("is_weekend", T.BooleanType())),
            not_null=("date_key", "full_date", "year", "quarter", "month", "day"),
            primary_key="date_key",
            defaults={"is_month_start": False, "is_month_end": False, "is_weekend": False}),
        Table("dim_time", (
            _c("time_key", T.IntegerType()), _c("full_time", T.StringType()), _c("hour", T.ShortType()),
            _c("minute", T.ShortType()), _c("second", T.ShortType())),
            not_null=("time_key", "full_time", "hour", "minute", "second"), primary_key="time_key"),
        Table("dim_geo", (
            _c("geo_key", T.IntegerType()), _s("country", 100), _s("region", 100), _s("city", 100)),
            not_null=("geo_key", "country"), primary_key="geo_key"),
        Table("dim_subscriber", (
            _c("subscriber_key", T.IntegerType()), _s("subscriber_id", 50), _s("msisdn", 20),
            _s("customer_type", 30), _s("segment", 50), _s("status", 30),
            _c("activation_date", T.DateType()), _c("deactivation_date", T.DateType()),
            _c("geo_key", T.IntegerType())),
            not_null=("subscriber_key", "subscriber_id", "msisdn"),
            primary_key="subscriber_key", business_key="subscriber_id"),
        Table("dim_tariff", (
            _c("tariff_key", T.IntegerType()), _s("tariff_code", 50), _s("tariff_name", 200),
            _s("tariff_type", 50), _c("is_active", T.BooleanType()), _c("valid_from", T.DateType()),
            _c("valid_to", T.DateType())),
            not_null=("tariff_key", "tariff_code", "tariff_name"),
            primary_key="tariff_key", business_key="tariff_code", defaults={"is_active": True}),
        Table("dim_service", (
            _c("service_key", T.IntegerType()), _s("service_code", 50), _s("service_name", 200),
            _s("service_group", 100), _c("is_recurring", T.BooleanType())),
            not_null=("service_key", "service_code", "service_name"),
            primary_key="service_key", business_key="service_code", defaults={"is_recurring": False}),
        Table("dim_cell_site", (
            _c("cell_key", T.IntegerType()), _s("cell_id", 50), _c("geo_key", T.IntegerType()),
            _s("technology", 10), _s("site_name", 200)),
            not_null=("cell_key", "cell_id"), primary_key="cell_key", business_key="cell_id"),
        Table("dim_channel", (
            _c("channel_key", T.IntegerType()), _s("channel_code", 50), _s("channel_name", 200),
            _s("channel_type", 50)),
            not_null=("channel_key", "channel_code", "channel_name"),
            primary_key="channel_key", business_key="channel_code"),
        Table("fact_usage", (
            _c("usage_key", T.LongType()), _c("date_key", T.IntegerType()), _c("time_key", T.IntegerType()),
            _c("tariff_key", T.IntegerType()), _c("subscriber_key", T.IntegerType()),
            _c("service_key", T.IntegerType()), _c("cell_key", T.IntegerType()),
            _c("call_duration_sec", T.IntegerType()), _c("traffic_mb", MONEY), _c("units", MONEY),
            _c("revenue_amount", MONEY)),
            not_null=("usage_key", "date_key", "time_key", "subscriber_key", "service_key"),
            primary_key="usage_key",
            defaults={"call_duration_sec": 0, "traffic_mb": 0, "units": 0, "revenue_amount": 0}),
        Table("fact_billing", (
            _c("billing_key", T.LongType()), _c("tariff_key", T.IntegerType()), _c("date_key", T.IntegerType()),
            _c("subscriber_key", T.IntegerType()), _c("amount", MONEY), _s("charge_type", 50),
            _s("description", 500)),
            not_null=("billing_key", "date_key", "subscriber_key", "amount"), primary_key="billing_key"),
        Table("fact_payment", (
            _c("payment_key", T.LongType()), _c("subscriber_key", T.IntegerType()),
            _c("date_key", T.IntegerType()), _c("channel_key", T.IntegerType()), _c("amount", MONEY),
            _s("payment_method", 50), _s("status", 30)),
            not_null=("payment_key", "date_key", "subscriber_key", "amount"), primary_key="payment_key"),
        Table("fact_network_kpi", (
            _c("kpi_key", T.LongType()), _c("date_key", T.IntegerType()), _c("time_key", T.IntegerType()),
            _c("cell_key", T.IntegerType()), _c("traffic_mb", MONEY), _c("call_attempts", T.LongType()),
            _c("call_successes", T.LongType()), _c("call_drops", T.LongType()),
            _c("success_ratio", RATIO), _c("drop_ratio", RATIO)),
            not_null=("kpi_key", "date_key", "time_key", "cell_key"), primary_key="kpi_key",
            defaults={"traffic_mb": 0, "call_attempts": 0, "call_successes": 0, "call_drops": 0}),
    ]
}

DIMENSIONS = ("dim_date", "dim_time", "dim_geo", "dim_subscriber", "dim_tariff", "dim_service",
              "dim_cell_site", "dim_channel")
FACTS = ("fact_usage", "fact_billing", "fact_payment", "fact_network_kpi")

# The seventeen declared references: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("dim_subscriber", "geo_key", "dim_geo", "geo_key"),
    ("dim_cell_site", "geo_key", "dim_geo", "geo_key"),
    ("fact_usage", "date_key", "dim_date", "date_key"),
    ("fact_usage", "time_key", "dim_time", "time_key"),
    ("fact_usage", "tariff_key", "dim_tariff", "tariff_key"),
    ("fact_usage", "subscriber_key", "dim_subscriber", "subscriber_key"),
    ("fact_usage", "service_key", "dim_service", "service_key"),
    ("fact_usage", "cell_key", "dim_cell_site", "cell_key"),
    ("fact_billing", "tariff_key", "dim_tariff", "tariff_key"),
    ("fact_billing", "date_key", "dim_date", "date_key"),
    ("fact_billing", "subscriber_key", "dim_subscriber", "subscriber_key"),
    ("fact_payment", "subscriber_key", "dim_subscriber", "subscriber_key"),
    ("fact_payment", "date_key", "dim_date", "date_key"),
    ("fact_payment", "channel_key", "dim_channel", "channel_key"),
    ("fact_network_kpi", "date_key", "dim_date", "date_key"),
    ("fact_network_kpi", "time_key", "dim_time", "time_key"),
    ("fact_network_kpi", "cell_key", "dim_cell_site", "cell_key"),
)
