"""Typed feed scans.

Feeds arrive as Parquet (``<dir>/<name>.parquet``, a file or folder) or as
CSV folders written by :mod:`starmart.sources.csv`. Either way the result has
exactly the declared column names and types; a missing feed or a column of the
wrong type raises :class:`FeedError` before any row is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import ALL_FEEDS, LOG_FEEDS, Table
from starmart.session import path_exists


class FeedError(RuntimeError):
    """A feed is missing or does not match its declaration."""


def feed_path(feed_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{feed_dir.rstrip('/')}/{name}.{fmt}"


def _check_schema(df: DataFrame, table: Table, path: str) -> DataFrame:
    got = {f.name: f.dataType for f in df.schema.fields}
    for c in table.columns:
        if c.name not in got:
            raise FeedError(f"{path}: column {c.name} is missing")
        if got[c.name] != c.dtype:
            raise FeedError(f"{path}: column {c.name} is {got[c.name].simpleString()}, "
                            f"declared {c.dtype.simpleString()}")
    return df.select(*table.names)


def read_feed(spark: SparkSession, feed_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed under its declared schema (lazy; only the footer is touched)."""
    table = ALL_FEEDS.get(name) or LOG_FEEDS[name]
    path = feed_path(feed_dir, name, fmt)
    if not path_exists(spark, path):
        raise FeedError(f"feed {name} is missing: {path}")
    if fmt == "parquet":
        return _check_schema(spark.read.parquet(path), table, path)
    if fmt == "csv":
        from starmart.sources.csv import read_csv_feed
        return read_csv_feed(spark, path, table)
    raise ValueError(f"unknown feed format {fmt}")


class Feeds:
    """Lazy, memoized access to the feeds of one folder."""

    def __init__(self, spark: SparkSession, feed_dir: str, fmt: str = "parquet", overrides: dict | None = None):
        self.spark = spark
        self.feed_dir = feed_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.feed_dir, name, self.fmt)
        return self._cache[name]

    def with_overrides(self, **frames: DataFrame) -> "Feeds":
        f = Feeds(self.spark, self.feed_dir, self.fmt, {**self._cache, **frames})
        return f

    usage = property(lambda self: self["usage_events"])
    billing = property(lambda self: self["billing"])
    payments = property(lambda self: self["payments"])
    network_kpi = property(lambda self: self["network_kpi"])
    subscribers = property(lambda self: self["subscribers"])
    tariffs = property(lambda self: self["tariffs"])
    services = property(lambda self: self["services"])
    channels = property(lambda self: self["channels"])
    cell_sites = property(lambda self: self["cell_sites"])
    subscriptions = property(lambda self: self["subscriptions"])
    subscriber_updates = property(lambda self: self["subscriber_updates"])
    outage_windows = property(lambda self: self["outage_windows"])


def row_counts(frames: dict[str, DataFrame], name_col: str = "feed_name") -> DataFrame:
    """One row per frame with its row count, as a single distributed job."""
    parts = [df.select(F.lit(name).alias(name_col)) for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(name_col).agg(F.count(F.lit(1)).alias("row_count"))
