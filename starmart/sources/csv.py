"""UTF-8 CSV feeds: one header line, columns bound by position, values kept exactly.

The text layer sees strings only: typed columns are rendered explicitly
(decimals with their 4 places, ``YYYY-MM-DD`` dates, ``YYYY-MM-DD HH:MM:SS``
timestamps with microseconds when present, ``True``/``False`` booleans) and
parsed back with strict casts, so an unparsable value fails the read.
NULL is written as an empty unquoted field and '' as a quoted empty field;
leading and trailing spaces, quotes, commas and line breaks survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.expressions import ntz_micros
from starmart.schemas import Table

# A value that never occurs in a feed, so only a truly empty unquoted field reads as NULL.
_NULL_SENTINEL = "\u0000<null>\u0000"

_WRITE_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}
_READ_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "nullValue": _NULL_SENTINEL,
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "true",
}


def _render(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, T.TimestampNTZType):
        # Built from clock parts so no session time zone is involved.
        micros = ntz_micros(c) % 1000000
        base = F.format_string("%s %02d:%02d:%02d", c.cast("date").cast("string"), F.hour(c), F.minute(c),
                               F.second(c))
        return (F.when(c.isNull(), F.lit(None).cast("string"))
                .when(micros != 0, F.concat(base, F.format_string(".%06d", micros))).otherwise(base))
    if isinstance(dtype, T.TimestampType):
        return F.when(F.date_format(c, "SSSSSS") != "000000", F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")).otherwise(
            F.date_format(c, "yyyy-MM-dd HH:mm:ss"))
    if isinstance(dtype, T.DateType):
        return c.cast("string")
    return c.cast("string")


def to_text(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*[_render(F.col(c.name), c.dtype).alias(c.name) for c in table.columns])


def write_csv_feed(df: DataFrame, path: str, table: Table) -> None:
    """Write ``df`` as a CSV folder with a header line (one file per partition)."""
    to_text(df, table).write.options(**_WRITE_OPTIONS).mode("error").csv(path)


def _parse(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return c.cast(T.TimestampNTZType())
    return c.cast(dtype)


def read_csv_feed(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV feed under its declared schema; columns bind by position."""
    text_schema = T.StructType([T.StructField(c.name, T.StringType(), True) for c in table.columns])
    raw = spark.read.options(**_READ_OPTIONS).schema(text_schema).csv(path)
    return raw.select(*[_parse(F.col(c.name), c.dtype).alias(c.name) for c in table.columns])


def csv_round_trip(spark: SparkSession, frames: dict[str, DataFrame], tables: dict[str, Table],
                   out_dir: str) -> DataFrame:
    """Write each frame as CSV, read it back, and count rows whose multiset counts differ."""
    parts = []
    for name, df in frames.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv_feed(df, path, tables[name])
        back = read_csv_feed(spark, path, tables[name])
        # Each distinct row is counted once for both sides, so either side is shuffled once.
        both = (df.select(*tables[name].names, F.lit(1).alias("_before"), F.lit(0).alias("_after"))
                .unionByName(back.select("*", F.lit(0).alias("_before"), F.lit(1).alias("_after"))))
        counts = both.groupBy(*tables[name].names).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
        parts.append(counts.agg(F.coalesce(F.sum("_before"), F.lit(0)).alias("row_count"),
                                F.coalesce(F.sum(F.abs(F.col("_before") - F.col("_after"))), F.lit(0)).alias("mismatched_rows"))
                     .select(F.lit(name).alias("feed_name"), "row_count", "mismatched_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
