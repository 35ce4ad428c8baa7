"""The warehouse load: feeds → staged feeds → dimensions → facts → checks → publish.

Each load writes a brand-new version folder under the target and only then
adds a publish record naming it, so a failed or interrupted load leaves the
previous warehouse untouched, and a rerun simply starts a new version.
Dimensions are written before the facts that refer to them, and facts are
written partitioned by a yyyymm ``month_key``, range-clustered and sorted by
date within it so date filters prune folders and row groups.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import contracts, dimensions as dims, facts
from starmart.schemas import DIMENSIONS, FACTS, FEEDS, LOAD_FEEDS, WAREHOUSE
from starmart.session import file_system, materialize, path_exists
from starmart.sources.feeds import Feeds

# Folder of publish records: one small file per publish, named so that the
# latest sorts last; the newest record names the current version.
POINTER = "_published"


class CheckFailed(RuntimeError):
    """The new warehouse broke a data contract; nothing was published."""


class PublishConflict(RuntimeError):
    """Another version was published while this one was built on the version before."""


def publish_version(spark: SparkSession, root: str, version: str, after: str | None = None) -> None:
    """Make ``version`` the current version under ``root``, if ``after`` (when given) still is.

    A new record file is written under a temporary name and renamed to its
    final, never used name, so readers see the whole record or none of it.
    Nothing is overwritten or deleted; earlier records stay as history.
    """
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    records = f"{root.rstrip('/')}/{POINTER}"
    fs, final = file_system(spark, f"{records}/{name}")
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{records}/.{name}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    if after is not None and current_version(spark, root) != after:
        raise PublishConflict(f"{version} was built on {after}, which is no longer current under {root}")
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish {version} under {root}")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The version named by the newest publish record under ``root``, if any."""
    records = f"{root.rstrip('/')}/{POINTER}"
    if not path_exists(spark, records):
        return None
    fs, path = file_system(spark, records)
    names = sorted(st.getPath().getName() for st in fs.listStatus(path))
    names = [n for n in names if not n.startswith(".")]
    if not names:
        return None
    return "".join(r.value for r in spark.read.text(f"{records}/{names[-1]}").collect()).strip()


def stored_schema(name: str) -> T.StructType:
    schema = WAREHOUSE[name].schema
    return schema.add("month_key", T.IntegerType()) if name in FACTS else schema


@dataclass
class Snapshot:
    """What a version is made of, if not just of the tables in its own folder.

    tables: folders of whole tables. parts: rows added to a table, by name of the part. next_keys: the first free key
    of each fact. deliveries: names of those that are in. streams: the last batch of each stream that is in.
    """

    tables: dict[str, str] = field(default_factory=dict)
    parts: dict[str, list[str]] = field(default_factory=dict)
    next_keys: dict[str, int] = field(default_factory=dict)
    deliveries: list[str] = field(default_factory=list)
    streams: dict[str, int] = field(default_factory=dict)


# Folder of the parts that were added to tables, and the file that describes a version made of parts.
ADDED, SNAPSHOT = "_added", "snapshot.json"


class Warehouse:
    """A published warehouse version: eight dimensions and four facts as Parquet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    @cached_property
    def snapshot(self) -> Snapshot:
        path = f"{self.root}/{SNAPSHOT}"
        if not path_exists(self.spark, path):
            return Snapshot()
        return Snapshot(**json.loads("".join(r.value for r in self.spark.read.text(path).collect())))

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        """A table with all parts added to it, as two scans however many parts there are."""
        whole = self.spark.read.schema(schema).parquet(self.snapshot.tables.get(name, f"{self.root}/{name}"))
        parts = self.snapshot.parts.get(name)
        if not parts:
            return whole
        base = f"{self.root.rsplit('/', 1)[0]}/{ADDED}/{name}"
        with_part = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
        added = self.spark.read.schema(with_part).option("basePath", base).parquet(*(f"{base}/part={p}" for p in parts))
        return whole.unionByName(added.drop("part"))

    def table(self, name: str) -> DataFrame:
        """A stored table read under its declared schema (facts add their month_key partition)."""
        if name not in self._frames:
            self._frames[name] = self._read(name, stored_schema(name))
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in (*DIMENSIONS, *FACTS)}

    def dims(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in DIMENSIONS}

    def quarantine(self) -> DataFrame:
        return self._read("usage_quarantine", T._parse_datatype_string(facts.usage_quarantine_schema()))

    @staticmethod
    def current(spark: SparkSession, target: str) -> "Warehouse | None":
        version = current_version(spark, target)
        return Warehouse(spark, f"{target.rstrip('/')}/{version}") if version else None


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_fact(name: str, df: DataFrame, path: str, first_key: int = 1) -> DataFrame:
    """Month-partitioned, date-sorted fact files, with keys from ``first_key`` on.

    The rebalance hint groups rows by month_key so each writer task produces
    files for few months, while adaptive execution splits oversized months
    into evenly sized tasks and merges small ones; no sampling pass is needed.
    Rows are numbered by the task that writes them, so each file has a range of keys to itself.
    """
    key = WAREHOUSE[name].primary_key
    entity = "cell_key" if name == "fact_network_kpi" else "subscriber_key"
    placed = df.hint("rebalance", "month_key").sortWithinPartitions("month_key", "date_key", entity)
    (placed.withColumn(key, F.monotonically_increasing_id() + first_key)
     .write.mode("error").partitionBy("month_key").parquet(path))
    # A fact without rows has no file to take the schema from.
    return df.sparkSession.read.schema(stored_schema(name)).parquet(path)


def run_concurrently(tasks: dict[str, callable]) -> dict:
    """Run independent Spark actions as concurrent jobs of one session.

    Each task is a zero-argument callable that submits its own jobs; Spark
    schedules their stages side by side, which keeps executors busy when one
    job alone cannot fill them. Any exception is raised after all finish.
    """
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def stage_feeds(feeds: Feeds, stage_dir: str | None = None) -> dict[str, DataFrame]:
    """Read the nine feeds under their declared types.

    Text feeds are parsed once and materialized as Parquet in ``stage_dir``;
    Parquet feeds are already typed and columnar, so their schema check is
    the staging and later steps read them in place.
    """
    staged = {}
    for name in LOAD_FEEDS:
        df = feeds[name]
        if feeds.fmt != "parquet" and stage_dir:
            df = _write(df, f"{stage_dir}/{name}")
        staged[name] = df
    return staged


def build_dimensions(staged: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write the eight dimensions. Repeated business keys are caught by the
    uniqueness check that gates publishing, so they are not checked twice here."""
    clock = materialize(dims.clock_times({name: staged[name] for name in dims.EVENT_CLOCKS}))
    bounds = dims.calendar_bounds(clock, staged["subscribers"])
    first = run_concurrently({
        "dim_date": lambda: _write(dims.dim_date(bounds), f"{out}/dim_date"),
        "dim_time": lambda: _write(dims.time_parts(clock), f"{out}/dim_time"),
        "dim_geo": lambda: _write(dims.dim_geo(staged["subscribers"], staged["cell_sites"]), f"{out}/dim_geo"),
        "dim_tariff": lambda: _write(dims.dim_tariff(staged["tariffs"], check=False), f"{out}/dim_tariff"),
        "dim_service": lambda: _write(dims.dim_service(staged["services"], check=False), f"{out}/dim_service"),
        "dim_channel": lambda: _write(dims.dim_channel(staged["channels"], check=False), f"{out}/dim_channel"),
    })
    geo = first["dim_geo"]
    # Subscribers and cells resolve their places against the geography just written.
    second = run_concurrently({
        "dim_subscriber": lambda: _write(dims.dim_subscriber(staged["subscribers"], geo, check=False),
                                         f"{out}/dim_subscriber"),
        "dim_cell_site": lambda: _write(dims.dim_cell_site(staged["cell_sites"], geo, check=False),
                                        f"{out}/dim_cell_site"),
    })
    return {**first, **second}


def build_facts(staged: dict[str, DataFrame], d: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write the four facts and the usage quarantine, each from the written dimensions."""
    def quarantine():
        q = facts.usage_quarantine(staged["usage_events"], d["dim_subscriber"], d["dim_service"])
        q.write.mode("error").parquet(f"{out}/usage_quarantine")

    written = run_concurrently({
        "fact_usage": lambda: write_fact(
            "fact_usage", facts.fact_usage(staged["usage_events"], d["dim_subscriber"], d["dim_tariff"], d["dim_service"],
                                           d["dim_cell_site"]), f"{out}/fact_usage"),
        "fact_billing": lambda: write_fact(
            "fact_billing", facts.fact_billing(staged["billing"], d["dim_subscriber"], d["dim_tariff"]), f"{out}/fact_billing"),
        "fact_payment": lambda: write_fact(
            "fact_payment", facts.fact_payment(staged["payments"], d["dim_subscriber"], d["dim_channel"]), f"{out}/fact_payment"),
        "fact_network_kpi": lambda: write_fact(
            "fact_network_kpi", facts.fact_network_kpi(staged["network_kpi"], d["dim_cell_site"]), f"{out}/fact_network_kpi"),
        "usage_quarantine": quarantine,
    })
    written.pop("usage_quarantine")
    return written


def violation_checks(tables: dict[str, DataFrame], staged: dict[str, DataFrame],
                     fresh: set[str] | None = None) -> dict[str, DataFrame]:
    """Each contract check as rows of (check, table_name, column_name, detail, violations).

    NOT NULL and reference checks share one scan per table
    (:func:`contracts.row_violations`); uniqueness needs its own shuffle by key.
    """
    return {
        "type_bounds": contracts.type_bound_violations(staged, FEEDS).filter("violations > 0").selectExpr(
            "'type_bounds' AS check", "feed_name AS table_name", "column_name", "CAST(NULL AS STRING) AS detail",
            "violations"),
        "rows": contracts.row_violations(tables, fresh).filter("violations > 0"),
        "unique": contracts.unique_violations({n: df for n, df in tables.items() if fresh is None or n in fresh}).selectExpr(
            "'unique' AS check", "table_name", "column_name", "key_value AS detail", "occurrences AS violations"),
    }


def run_checks(tables: dict[str, DataFrame], staged: dict[str, DataFrame], fresh: set[str] | None = None) -> None:
    """Fail with :class:`CheckFailed` when any contract is broken. With ``fresh``, only those tables are in question.

    Each check is summarised to at most one row per declared column or key
    (repeated keys become a count with the smallest example), so every summary
    is collected whole in a single job; the three jobs run concurrently.
    """
    checks = violation_checks(tables, staged, fresh)
    checks["unique"] = (checks["unique"].groupBy("check", "table_name", "column_name")
                        .agg(F.min("detail").alias("detail"), F.count(F.lit(1)).alias("violations")))
    found = run_concurrently({k: (lambda df=df: df.collect()) for k, df in checks.items()})
    rows = [r for k in ("type_bounds", "rows", "unique") for r in found[k]]
    if rows:
        raise CheckFailed("; ".join(
            f"{r.check} {r.table_name}.{r.column_name}"
            + (f" ({'e.g. ' if r.check == 'unique' else ''}{r.detail})" if r.detail is not None else "")
            + f": {r.violations}" for r in rows))


def init_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """Create the twelve warehouse tables, empty and with their declared schemas, if no
    version is published yet; otherwise return the current version unchanged."""
    current = Warehouse.current(spark, target)
    if current is not None:
        return current
    version = f"v-{uuid.uuid4().hex}"
    for name in WAREHOUSE:
        schema = stored_schema(name)
        writer = spark.createDataFrame([], schema).write.mode("error")
        if name in FACTS:
            writer = writer.partitionBy("month_key")
        writer.parquet(f"{target.rstrip('/')}/{version}/{name}")
    spark.createDataFrame([], facts.usage_quarantine_schema()).write.mode("error").parquet(
        f"{target.rstrip('/')}/{version}/usage_quarantine")
    publish_version(spark, target, version)
    return Warehouse(spark, f"{target.rstrip('/')}/{version}")


def load_warehouse(spark: SparkSession, feed_dir: str, target: str, fmt: str = "parquet",
                   feeds: Feeds | None = None, publish_views: bool = True) -> Warehouse:
    """Full refresh of the warehouse at ``target`` from the feeds in ``feed_dir``.

    Returns the newly published version. On any error the pointer still names
    the previous version, which stays readable.
    """
    return publish_candidate(*build_candidate(spark, feed_dir, target, fmt, feeds), publish_views)


def build_candidate(spark: SparkSession, feed_dir: str, target: str, fmt: str = "parquet",
                    feeds: Feeds | None = None) -> tuple[Warehouse, dict[str, DataFrame]]:
    """Write a new version under ``target`` that is neither checked nor published yet; also returns its staged feeds."""
    out = f"{target.rstrip('/')}/v-{uuid.uuid4().hex}"
    staged = stage_feeds(feeds or Feeds(spark, feed_dir, fmt), f"{out}/_staged")
    build_facts(staged, build_dimensions(staged, out), out)
    return Warehouse(spark, out), staged


def publish_candidate(wh: Warehouse, staged: dict[str, DataFrame], publish_views: bool = True) -> Warehouse:
    """Publish a version once it has passed every check."""
    run_checks(wh.tables(), staged)
    target, version = wh.root.rsplit("/", 1)
    publish_version(wh.spark, target, version)
    if publish_views:
        from starmart.plans.marts import publish_marts
        publish_marts(wh)
    return wh


def table_totals(wh: Warehouse) -> DataFrame:
    """Rows of each of the twelve tables, and the exact total of each fact's main measure."""
    measures = {"fact_usage": "revenue_amount", "fact_billing": "amount", "fact_payment": "amount", "fact_network_kpi": "traffic_mb"}
    parts = []
    for name, table in wh.tables().items():
        total = F.coalesce(F.sum(measures[name]), F.lit(0)) if name in measures else F.lit(None)
        parts.append(table.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(28,4)").alias("measure_total"))
                     .select(F.lit(name).alias("table_name"), "row_count", "measure_total"))
    return reduce(DataFrame.unionByName, parts)


def fact_row_counts(wh: Warehouse) -> DataFrame:
    """The load audit: one row per fact with its row count."""
    parts = [wh[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in FACTS]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u
