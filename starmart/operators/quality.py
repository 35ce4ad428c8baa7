"""Data-quality reports on raw feeds: profiles, orphan codes, duplicate events,
suspicious subscriber records and place spelling variants."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.expressions import non_blank
from starmart.operators.keys import bounded_broadcast

# Code references between feeds: (table, column, parent table, parent column).
FEED_REFERENCES = (
    ("usage_events", "subscriber_id", "subscribers", "subscriber_id"),
    ("billing", "subscriber_id", "subscribers", "subscriber_id"),
    ("payments", "subscriber_id", "subscribers", "subscriber_id"),
    ("subscriptions", "subscriber_id", "subscribers", "subscriber_id"),
    ("usage_events", "tariff_code", "tariffs", "tariff_code"),
    ("billing", "tariff_code", "tariffs", "tariff_code"),
    ("subscriptions", "tariff_code", "tariffs", "tariff_code"),
    ("usage_events", "service_code", "services", "service_code"),
    ("payments", "channel_code", "channels", "channel_code"),
    ("usage_events", "cell_id", "cell_sites", "cell_id"),
    ("network_kpi", "cell_id", "cell_sites", "cell_id"),
    ("outage_windows", "cell_id", "cell_sites", "cell_id"),
)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blank strings and exact distinct values of every column of every feed."""
    parts = []
    for name, df in feeds.items():
        aggs, cols = [F.count(F.lit(1)).alias("_rows")], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            blank = (F.count_if(F.regexp_like(c, F.lit(r"^\s*$"))) if isinstance(f.dataType, T.StringType)
                     else F.lit(0).cast("long"))
            aggs += [F.count_if(c.isNull()).alias(f"n{i}"), blank.alias(f"b{i}"),
                     F.count_distinct(c).alias(f"d{i}")]
            cols.append(f.name)
        agg = df.agg(*aggs)
        stack = ", ".join(f"'{c}', n{i}, b{i}, d{i}" for i, c in enumerate(cols))
        parts.append(agg.selectExpr(
            f"'{name}' AS table_name", "_rows AS row_count",
            f"stack({len(cols)}, {stack}) AS (column_name, null_count, blank_count, distinct_count)"))
    out = _union(parts)
    return out.select("table_name", "column_name", "row_count", "null_count",
                      F.col("blank_count").cast("long"), "distinct_count")


def feed_orphan_report(feeds: dict[str, DataFrame], refs=FEED_REFERENCES) -> DataFrame:
    """NULL, blank ('') and unknown values of each code column that refers to another feed.

    The child column is reduced to (value, rows) before the anti join, so the
    join moves distinct codes, not feed rows.
    """
    parts = []
    for child, col, parent, pcol in refs:
        vals = feeds[child].groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        keys = feeds[parent].filter(non_blank(pcol)).select(F.col(pcol).alias("_k")).distinct()
        j = vals.join(bounded_broadcast(keys), vals._v == keys._k, "left")
        parts.append(j.agg(
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.coalesce(F.sum(F.when(F.col("_v") == "", F.col("_n"))), F.lit(0)).cast("long").alias("blank_rows"),
            F.coalesce(F.sum(F.when(non_blank("_v") & F.col("_k").isNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("unknown_rows"))
            .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                    F.lit(parent).alias("parent_table"), "null_rows", "blank_rows", "unknown_rows"))
    return _union(parts)


def usage_duplicate_events(usage: DataFrame) -> DataFrame:
    """Event IDs delivered more than once: copies, distinct versions and time span."""
    versions = usage.groupBy(*usage.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("event_id")
            .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("versions"),
                 F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
            .filter("copies > 1"))


ISSUES = ("blank_id", "padded_id", "repeated_id", "null_msisdn", "null_activation", "reversed_lifetime")


def subscriber_record_issues(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (subscriber record, issue) across the given subscriber tables."""
    parts = []
    for source, df in tables.items():
        counts = (df.filter(non_blank("subscriber_id")).groupBy("subscriber_id")
                  .agg(F.count(F.lit(1)).alias("_dup")).filter("_dup > 1"))
        j = df.join(counts, "subscriber_id", "left")
        sid = F.col("subscriber_id")
        ok_id = non_blank(sid)
        issues = F.array_compact(F.array(
            F.when(~ok_id, F.lit("blank_id")),
            F.when(sid.startswith(" ") | sid.endswith(" "), F.lit("padded_id")),
            F.when(F.col("_dup").isNotNull(), F.lit("repeated_id")),
            F.when(ok_id & F.col("msisdn").isNull(), F.lit("null_msisdn")),
            F.when(ok_id & F.col("activation_date").isNull(), F.lit("null_activation")),
            F.when(F.col("deactivation_date") < F.col("activation_date"), F.lit("reversed_lifetime"))))
        parts.append(j.select(F.lit(source).alias("source"), "subscriber_id", "msisdn", "activation_date",
                              "deactivation_date", F.explode(issues).alias("issue")))
    return _union(parts)


@F.pandas_udf(T.StringType())
def normal_text(s: pd.Series) -> pd.Series:
    """NULL -> '', surrounding white space removed, Unicode NFC, case-folded."""
    return s.fillna("").map(lambda v: unicodedata.normalize("NFC", v.strip()).casefold())


def geo_spelling_variants(frames: list[DataFrame]) -> DataFrame:
    """Normal forms of places shared by two or more exact spellings.

    Exact places are counted first (one row per distinct triple), so the
    Python normalisation runs over distinct places only.
    """
    rows = _union([f.select("country", "region", "city") for f in frames])
    places = rows.groupBy("country", "region", "city").agg(F.count(F.lit(1)).alias("_rows"))
    normed = places.select(normal_text("country").alias("norm_country"), normal_text("region").alias("norm_region"),
                           normal_text("city").alias("norm_city"), "_rows")
    return (normed.groupBy("norm_country", "norm_region", "norm_city")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").cast("long").alias("rows"))
            .filter("spellings >= 2"))
