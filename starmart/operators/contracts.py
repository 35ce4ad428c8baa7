"""Data contracts of the warehouse, as table checks that return violations.

Parquet enforces no constraints, so NOT NULL, uniqueness, referential
integrity and type bounds are checked with aggregations after a load. Each
check returns a small DataFrame; the load fails when any count is above 0.
Checks over facts pre-aggregate by key before any join, so the shuffles carry
distinct keys rather than fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.keys import bounded_broadcast
from starmart.schemas import FOREIGN_KEYS, LOAD_FEEDS, WAREHOUSE, Table
from starmart.session import materialize


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _declared(tables: dict[str, DataFrame]) -> list[tuple[str, Table]]:
    """The declarations of the tables given, which may be a part of the warehouse."""
    return [(name, decl) for name, decl in WAREHOUSE.items() if name in tables]


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_count) for every declared NOT NULL column."""
    parts = []
    for name, decl in _declared(tables):
        df = tables[name]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in decl.not_null])
        stack = ", ".join(f"'{c}', `{c}`" for c in decl.not_null)
        parts.append(agg.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(decl.not_null)}, {stack}) AS (column_name, null_count)"))
    return _union(parts)


def _crowded(tables: dict[str, DataFrame], keys: list[tuple[str, str]]) -> DataFrame:
    """(table_name, column_name, bucket): stretches of 32,768 numbers in which some key repeats.

    Each stretch is a bitmap with a bit for each key that occurs, and repeats if it holds more rows than bits.
    Facts number their rows file by file, so a task has few stretches, and 4 KB of each are shuffled instead of its keys.
    """
    parts = []
    for name, key in keys:
        parts.append(tables[name].groupBy(F.bitmap_bucket_number(key).alias("bucket"))
                     .agg(F.count("*").alias("n"), F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits"))
                     .filter(F.col("n") > F.bitmap_count("bits"))
                     .select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), "bucket"))
    return _union(parts)


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, key_value, occurrences) for every repeated key value.

    Numeric keys are grouped by value only where :func:`_crowded` finds a repeat.
    """
    keys = [(name, key) for name, decl in _declared(tables) for key in (decl.primary_key, decl.business_key) if key]
    numbers = [(name, key) for name, key in keys if isinstance(tables[name].schema[key].dataType, T.IntegralType)]
    crowded = materialize(_crowded(tables, numbers)) if numbers else None
    repeated = {tuple(r) for r in crowded.select("table_name", "column_name").distinct().collect()} if numbers else set()
    parts = []
    for name, key in keys:
        df = tables[name].select(key)
        if (name, key) in numbers:
            if (name, key) not in repeated:
                continue
            here = crowded.filter((F.col("table_name") == name) & (F.col("column_name") == key))
            df = df.join(here, F.bitmap_bucket_number(key).eqNullSafe(F.col("bucket")), "left_semi")
        parts.append(df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
                     .filter("occurrences > 1")
                     .select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                             F.col(key).cast("string").alias("key_value"), "occurrences"))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, key_value string, occurrences long")
    return _union(parts)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(child_table, column_name, parent_table, orphan_count) for the declared references.

    References whose parent keys fit a broadcast are probed together in one
    scan of the child (see :func:`row_violations`); a larger parent is
    checked after reducing the child to (key, rows), so the shuffle moves
    distinct keys, not child rows. A NULL key passes.
    """
    return (row_violations(tables).filter(F.col("check") == "foreign_key")
            .select(F.col("table_name").alias("child_table"), "column_name",
                    F.col("detail").alias("parent_table"), F.col("violations").alias("orphan_count")))


def _anti_join_counts(tables: dict[str, DataFrame], refs) -> DataFrame:
    """Orphan counts with one anti join per reference: a map-side anti join
    when the parent fits a broadcast, else the child reduced to (key, rows)
    first."""
    parts = []
    for child, col, parent, pcol in refs:
        par = tables[parent].select(F.col(pcol).alias("_k"))
        small = bounded_broadcast(par)
        keys = tables[child].filter(F.col(col).isNotNull())
        if small is not par:
            orphans = keys.select(F.col(col).alias("_k")).join(small, "_k", "left_anti")
            count = orphans.agg(F.count(F.lit(1)).alias("orphan_count"))
        else:
            grouped = keys.groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
            count = (grouped.join(par, "_k", "left_anti")
                     .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_count")))
        parts.append(count.select(F.lit(child).alias("child_table"), F.lit(col).alias("column_name"),
                                  F.lit(parent).alias("parent_table"),
                                  F.col("orphan_count").cast("long").alias("orphan_count")))
    return _union(parts)


def row_violations(tables: dict[str, DataFrame], children: set[str] | None = None) -> DataFrame:
    """NOT NULL and foreign-key violations with one scan per table, or per table named in ``children``.

    Returns (check, table_name, column_name, detail, violations) with a row
    for every declared NOT NULL column (check ``not_null``) and every
    declared reference (check ``foreign_key``, detail = parent table), zero
    counts included. The reference checks whose parent keys fit a broadcast
    are probed in the same pass as the NULL counts: the child is left-joined
    to each broadcast set of distinct parent keys, and a single aggregate
    counts NULLs and misses together, so a fact is read once, not once per
    column. References to a larger parent keep the shuffle-based check of
    :func:`foreign_key_violations`, which moves distinct keys only.
    """
    parts = []
    for name, decl in _declared(tables):
        if children is not None and name not in children:
            continue
        df = tables[name]
        refs = [(c, parent, pc) for child, c, parent, pc in FOREIGN_KEYS if child == name and parent in tables]
        wide, probed, big = df, [], []
        for c, parent, pc in refs:
            # Named by parent, so one broadcast of a parent serves every child that refers to it.
            par = (tables[parent].select(F.col(pc).alias(f"_k_{parent}")).distinct()
                   .withColumn(f"_hit_{parent}", F.lit(True)))
            small = bounded_broadcast(par)
            if small is par:
                big.append((name, c, parent, pc))
                continue
            wide = wide.join(small, F.col(c) == F.col(f"_k_{parent}"), "left")
            probed.append((c, parent))
        exprs = [F.count_if(F.col(c).isNull()).alias(f"_nn_{c}") for c in decl.not_null]
        exprs += [F.count_if(F.col(c).isNotNull() & F.col(f"_hit_{parent}").isNull()).alias(f"_fk_{c}")
                  for c, parent in probed]
        if exprs:
            cells = ([f"'not_null', '{c}', CAST(NULL AS STRING), `_nn_{c}`" for c in decl.not_null]
                     + [f"'foreign_key', '{c}', '{parent}', `_fk_{c}`" for c, parent in probed])
            parts.append(wide.agg(*exprs).selectExpr(
                f"stack({len(cells)}, {', '.join(cells)}) AS (check, column_name, detail, violations)",
                f"'{name}' AS table_name"))
        if big:
            parts.append(_anti_join_counts(tables, big).selectExpr(
                "'foreign_key' AS check", "column_name", "parent_table AS detail", "orphan_count AS violations",
                "child_table AS table_name"))
    return _union(parts).select("check", "table_name", "column_name", "detail",
                                F.col("violations").cast("long").alias("violations"))


def _bound_violation(c: str, dtype: T.DataType, max_len: int | None):
    if max_len is not None and isinstance(dtype, T.StringType):
        return F.count_if(F.char_length(F.col(c)) > max_len)
    if isinstance(dtype, T.DecimalType):
        return F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(T.DecimalType(18, 4)).isNull())
    return None


def type_bound_violations(feeds: dict[str, DataFrame], decls: dict[str, Table]) -> DataFrame:
    """(feed_name, column_name, violations) for every string length and decimal bound."""
    parts = []
    for name in filter(feeds.__contains__, LOAD_FEEDS):
        decl = decls[name]
        exprs, cols = [], []
        for c in decl.columns:
            e = _bound_violation(c.name, c.dtype, c.max_len)
            if e is not None:
                exprs.append(e.alias(c.name))
                cols.append(c.name)
        agg = feeds[name].agg(*exprs)
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(agg.selectExpr(f"'{name}' AS feed_name",
                                    f"stack({len(cols)}, {stack}) AS (column_name, violations)"))
    return _union(parts)


def apply_defaults(df: DataFrame, decl: Table) -> DataFrame:
    """Add declared defaults for columns the input lacks; present columns keep their NULLs."""
    missing = {c.name: F.lit(decl.defaults[c.name]).cast(c.dtype)
               for c in decl.columns if c.name not in df.columns and c.name in decl.defaults}
    return df.withColumns(missing) if missing else df


def catalogue_flags(tariffs: DataFrame, services: DataFrame) -> DataFrame:
    """(catalogue, code, flag) of every catalogue row, with declared defaults filling an absent flag.

    ``tariffs`` may lack ``is_active`` (default true) and ``services`` may lack
    ``is_recurring`` (default false); a present column keeps its values, NULLs included.
    """
    t = apply_defaults(tariffs, WAREHOUSE["dim_tariff"])
    s = apply_defaults(services, WAREHOUSE["dim_service"])
    return (t.select(F.lit("tariffs").alias("catalogue"), F.col("tariff_code").alias("code"),
                     F.col("is_active").alias("flag"))
            .unionByName(s.select(F.lit("services").alias("catalogue"), F.col("service_code").alias("code"),
                                  F.col("is_recurring").alias("flag"))))
