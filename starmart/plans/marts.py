"""The BI marts over a published warehouse, plus the reports built on them.

Revenue means usage revenue. The usage marts first reduce the fact to one row
per (month, tariff name, subscriber) — a map-side partial aggregation that
collapses even the hottest account to a few rows — and only then join the
subscriber dimension, so the join moves aggregated rows, not usage rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import as_decimal_int, div_round, month_key, pct
from starmart.operators.keys import bounded_broadcast
from starmart.plans.warehouse import Warehouse

VIEW_NAMES = {"v_kpi_monthly": "kpi_monthly", "v_churn_monthly": "churn_monthly",
              "v_network_daily": "network_daily"}


def _of_months(fact: DataFrame, months: list[int] | None) -> DataFrame:
    """The fact's rows of some months (yyyymm), or all. month_key is the storage partition, so whole folders are skipped."""
    return fact if months is None else fact.filter(F.col("month_key").isin(months))


def _subscriber_month_revenue(wh: Warehouse, year_range: tuple[int, int] | None = None,
                              unknown_label: str | None = None, months: list[int] | None = None) -> DataFrame:
    """(year, month, tariff_name, segment, subscriber_key, revenue): one row per subscriber,
    month and tariff name, so counting rows per group later is the distinct subscriber count."""
    fu = _of_months(wh["fact_usage"], months)
    if year_range:
        # month_key is the storage partition column, so this prunes whole folders.
        fu = fu.filter(F.col("month_key").between(year_range[0] * 100 + 1, year_range[1] * 100 + 12))
    t = wh["dim_tariff"].select("tariff_key", "tariff_name")
    d = wh["dim_date"].select("date_key", "year", "month")
    name = F.col("tariff_name")
    if unknown_label is not None:
        name = F.coalesce(name, F.lit(unknown_label))
    per_sub = (fu.select("date_key", "tariff_key", "subscriber_key", "revenue_amount")
               .join(bounded_broadcast(d), "date_key")
               .join(bounded_broadcast(t), "tariff_key", "left")
               .groupBy("year", "month", name.alias("tariff_name"), "subscriber_key")
               .agg(F.sum("revenue_amount").alias("revenue")))
    seg = F.col("segment")
    if unknown_label is not None:
        seg = F.coalesce(seg, F.lit(unknown_label))
    s = wh["dim_subscriber"].select("subscriber_key", seg.alias("segment"))
    return per_sub.join(s, "subscriber_key")


def kpi_monthly(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    """Monthly usage revenue, distinct active subscribers and ARPU by tariff name and segment.

    Unknown tariffs, NULL names and NULL segments are labelled 'UNKNOWN'; codes
    sharing a name form one group, and a subscriber on two tariff names in a
    month counts in both.
    """
    agg = (_subscriber_month_revenue(wh, unknown_label="UNKNOWN", months=months)
           .groupBy("year", "month", "tariff_name", "segment")
           .agg(F.count(F.lit(1)).alias("active_subscribers"),
                F.sum("revenue").cast("decimal(28,4)").alias("total_revenue")))
    return agg.select(
        "year", "month", "tariff_name", "segment", "active_subscribers", "total_revenue",
        div_round(F.col("total_revenue"), as_decimal_int("active_subscribers"), 4)
        .cast("decimal(28,4)").alias("arpu"))


def revenue_report(wh: Warehouse, from_year: int = 2024, to_year: int = 2026) -> DataFrame:
    """The main revenue report for a year range; NULL labels stay NULL, ARPU to 2 places, sorted."""
    agg = (_subscriber_month_revenue(wh, (from_year, to_year))
           .filter(F.col("year").between(from_year, to_year))
           .groupBy("year", "month", "tariff_name", "segment")
           .agg(F.sum("revenue").cast("decimal(28,4)").alias("revenue_total"),
                F.count(F.lit(1)).alias("active_subscribers")))
    return (agg.select("year", "month", "tariff_name", "segment", "revenue_total", "active_subscribers",
                       div_round(F.col("revenue_total"), as_decimal_int("active_subscribers"), 2)
                       .cast("decimal(28,2)").alias("arpu"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(),
                     F.col("tariff_name").asc_nulls_last(), F.col("segment").asc_nulls_last()))


def calendar_months(wh: Warehouse) -> DataFrame:
    """The distinct month starts of the calendar's days."""
    return wh["dim_date"].select(F.make_date("year", "month", F.lit(1)).alias("month_start")).distinct()


def active_base(subscribers: DataFrame, months: DataFrame) -> DataFrame:
    """(month_start, active) for each month start in ``months`` covered by some lifetime.

    Instead of joining every month to every lifetime, each lifetime emits +1 at
    the first month start on or after activation and -1 at the first month
    start after deactivation; a running total over the (small) month list is
    the number of lifetimes covering each month start.
    """
    act, deact = F.col("activation_date"), F.col("deactivation_date")
    first = F.when(F.dayofmonth(act) == 1, act).otherwise(F.add_months(F.trunc(act, "month"), 1))
    after = F.add_months(F.trunc(deact, "month"), 1)
    valid = act.isNotNull() & (deact.isNull() | (deact >= act))
    lives = subscribers.filter(valid).select(first.alias("first"), F.when(deact.isNotNull(), after).alias("after"))
    lives = lives.filter(F.col("after").isNull() | (F.col("first") < F.col("after")))
    deltas = (lives.select(F.col("first").alias("month_start"), F.lit(1).alias("d"))
              .unionByName(lives.filter(F.col("after").isNotNull())
                           .select(F.col("after").alias("month_start"), F.lit(-1).alias("d")))
              .groupBy("month_start").agg(F.sum("d").alias("d")))
    # Every delta falls on a month start no earlier than the first calendar month and the
    # calendar has no gaps, so a left join keeps every delta that can affect a month.
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    running = (months.join(deltas, "month_start", "left")
               .withColumn("active", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long")))
    return running.select("month_start", "active")


def churn_monthly(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    """Monthly churn: base on the 1st, deactivations in the month, rate in percent.

    Only months with a positive base have a row; churn is not a subset of the
    base, so the rate may exceed 100.
    """
    subs = wh["dim_subscriber"]
    base = active_base(subs, calendar_months(wh)).filter("active > 0")
    churned = (subs.filter(F.col("deactivation_date").isNotNull())
               .groupBy(F.trunc("deactivation_date", "month").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("churned")))
    j = base.join(churned, "month_start", "left")
    if months is not None:
        j = j.filter(month_key("month_start").isin(months))
    return j.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        F.col("active").alias("base_subscribers"),
        F.coalesce("churned", F.lit(0)).cast("long").alias("churned_subscribers"),
        pct(F.coalesce("churned", F.lit(0)), F.col("active"), 4).cast("decimal(38,4)").alias("churn_rate_pct"),
    )


def network_daily(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    """Daily traffic and unweighted mean of the stored ratios by technology and region.

    Readings are first reduced to (date, cell) sums and counts, so the cell
    join moves cell-days rather than readings. The mean is sum / count of the
    already rounded ratios, rounded once to 4 places.
    """
    fk = _of_months(wh["fact_network_kpi"], months)
    per_cell_day = fk.groupBy("date_key", "cell_key").agg(
        F.sum("traffic_mb").alias("traffic_mb"),
        F.sum("success_ratio").alias("s_sum"), F.count("success_ratio").alias("s_n"),
        F.sum("drop_ratio").alias("d_sum"), F.count("drop_ratio").alias("d_n"))
    cells = wh["dim_cell_site"].select("cell_key", "technology", "geo_key")
    geo = wh["dim_geo"].select("geo_key", "region")
    d = wh["dim_date"].select("date_key", F.col("full_date").alias("date"))
    g = (per_cell_day.join(bounded_broadcast(d), "date_key")
         .join(bounded_broadcast(cells), "cell_key")
         .join(bounded_broadcast(geo), "geo_key", "left")
         .groupBy("date", "technology", "region")
         .agg(F.sum("traffic_mb").cast("decimal(28,4)").alias("traffic_mb"),
              F.sum("s_sum").alias("s_sum"), F.sum("s_n").alias("s_n"),
              F.sum("d_sum").alias("d_sum"), F.sum("d_n").alias("d_n")))
    return g.select(
        "date", "technology", "region", "traffic_mb",
        div_round(F.col("s_sum"), as_decimal_int("s_n"), 4).cast("decimal(9,4)").alias("avg_success_ratio"),
        div_round(F.col("d_sum"), as_decimal_int("d_n"), 4).cast("decimal(9,4)").alias("avg_drop_ratio"))


def churn_first_months(wh: Warehouse, n: int = 12) -> DataFrame:
    return churn_monthly(wh).orderBy("year", "month").limit(n)


def network_latest(wh: Warehouse, n: int = 20) -> DataFrame:
    return network_daily(wh).orderBy(F.col("date").desc(), F.col("technology").asc_nulls_last(),
                                     F.col("region").asc_nulls_last()).limit(n)


def calendar_coverage(wh: Warehouse) -> DataFrame:
    return wh["dim_date"].agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"),
                              F.count(F.lit(1)).alias("days"))


MARTS = {"kpi_monthly": kpi_monthly, "churn_monthly": churn_monthly, "network_daily": network_daily}


def publish_marts(wh: Warehouse) -> None:
    """Register v_kpi_monthly, v_churn_monthly and v_network_daily over this warehouse."""
    for view, mart in VIEW_NAMES.items():
        MARTS[mart](wh).createOrReplaceTempView(view)


def mart_view_counts(wh: Warehouse) -> DataFrame:
    publish_marts(wh)
    spark = wh.spark
    parts = [spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"),
                                                                             "row_count")
             for v in VIEW_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def arpu_by_region_monthly(wh: Warehouse) -> DataFrame:
    """Monthly usage revenue, distinct subscribers and ARPU by the subscriber's country and region."""
    fu = wh["fact_usage"]
    d = wh["dim_date"].select("date_key", "year", "month")
    per_sub = (fu.select("date_key", "subscriber_key", "revenue_amount")
               .join(bounded_broadcast(d), "date_key")
               .groupBy("year", "month", "subscriber_key").agg(F.sum("revenue_amount").alias("revenue")))
    geo = wh["dim_geo"].select("geo_key", "country", "region")
    subs = wh["dim_subscriber"].select("subscriber_key", "geo_key").join(bounded_broadcast(geo), "geo_key", "left")
    g = (per_sub.join(subs, "subscriber_key")
         .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                  "country", "region")
         .agg(F.count(F.lit(1)).alias("active_subscribers"),
              F.sum("revenue").cast("decimal(28,4)").alias("revenue")))
    return g.withColumn("arpu", div_round(F.col("revenue"), as_decimal_int("active_subscribers"), 4)
                        .cast("decimal(28,4)"))


def arpu_month_over_month(kpi: DataFrame) -> DataFrame:
    """ARPU change from the previous calendar month per tariff name and segment of the KPI mart."""
    prev = kpi.select(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).cast("smallint").alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).cast("smallint").alias("month"),
        "tariff_name", "segment", F.col("arpu").alias("prev_arpu"))
    j = kpi.select("year", "month", "tariff_name", "segment", "arpu").join(
        prev, ["year", "month", "tariff_name", "segment"], "left")
    # Narrow decimal operands keep 14 fraction digits in the quotient, so the single
    # rounding to 2 places is exact.
    delta = (F.col("arpu") - F.col("prev_arpu")).cast("decimal(20,4)")
    change = F.when(F.col("prev_arpu").isNotNull() & (F.col("prev_arpu") != 0),
                    F.round(F.lit(100).cast("decimal(3,0)") * delta / F.col("prev_arpu").cast("decimal(20,4)"), 2))
    return j.withColumn("change_pct", change.cast("decimal(38,2)"))


def network_traffic_rollup(wh: Warehouse) -> DataFrame:
    """Monthly traffic by technology and region with technology, month and grand subtotals."""
    from starmart.operators.analytics import network_traffic_rollup as rollup
    fk = wh["fact_network_kpi"]
    per_cell = (fk.groupBy("month_key", "cell_key")
                .agg(F.sum("traffic_mb").alias("traffic_mb"), F.count(F.lit(1)).alias("readings")))
    cells = wh["dim_cell_site"].select("cell_key", "technology", "geo_key")
    geo = wh["dim_geo"].select("geo_key", "region")
    enriched = (per_cell.join(bounded_broadcast(cells), "cell_key")
                .join(bounded_broadcast(geo), "geo_key", "left")
                .select(F.make_date((F.col("month_key") / 100).cast("int"), F.col("month_key") % 100, F.lit(1))
                        .alias("month_start"), "technology", "region", "traffic_mb", "readings"))
    return rollup(enriched)
