"""What held when: versions of subscriber records, the tariff row valid on a date, debt by age, and outages by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import non_blank, ntz_micros, null_as_empty, pct
from starmart.operators.dimensions import require_unique
from starmart.operators.keys import assign_dense_keys, bounded_broadcast

ATTRIBUTES = ("msisdn", "customer_type", "segment", "status", "activation_date", "deactivation_date", "country", "region", "city")


def subscriber_versions(subscribers: DataFrame, changes: DataFrame, updates: DataFrame, known_since: dt.date = dt.date(1900, 1, 1),
                        updated_on: dt.date = dt.date(2027, 1, 1)) -> DataFrame:
    """One row per version of a subscriber's attributes, with its own version_key and the dates between which it held.

    Records of ``subscribers`` hold from ``known_since`` on, those of ``updates`` from ``updated_on`` on, and ``changes``
    from the date of changed_at on. Of several on one date, that of ``updates`` counts, else the latest. A record that changes
    nothing starts no version; a NULL region or city equals ''. Rows without an ID are dropped, and an ID that occurs twice
    in ``subscribers`` or ``updates`` fails the job.
    """
    for df, what in ((subscribers, "subscribers"), (updates, "subscriber updates")):
        require_unique(df, "subscriber_id", what)

    def records(df: DataFrame, valid_from, batch: int, at=F.lit(None).cast("timestamp_ntz"), change=F.lit(None).cast("string")) -> DataFrame:
        return df.filter(non_blank("subscriber_id")).select(
            "subscriber_id", valid_from.alias("valid_from"), F.struct(F.lit(batch).alias("batch"), at.alias("at"), change.alias("change")).alias("rank"),
            F.struct(*ATTRIBUTES).alias("record"))

    rows = (records(subscribers, F.lit(known_since), 0)
            .unionByName(records(changes, F.col("changed_at").cast("date"), 1, F.col("changed_at"), F.col("change_id")))
            .unionByName(records(updates, F.lit(updated_on), 2)))
    counting = rows.groupBy("subscriber_id", "valid_from").agg(F.max_by("record", "rank").alias("record"))
    by_date = Window.partitionBy("subscriber_id").orderBy("valid_from")
    compared = F.struct(*(null_as_empty(f"record.{a}").alias(a) if a in ("region", "city") else F.col(f"record.{a}") for a in ATTRIBUTES))
    versions = (counting.withColumn("now", compared).withColumn("before", F.lag("now").over(by_date))
                .filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("now"))))
    following = F.lead("valid_from").over(by_date)
    dated = versions.select("subscriber_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"), "record.*")
    return assign_dense_keys(dated, ["subscriber_id", "valid_from"], "version_key")


def receivables_aging(subscribers: DataFrame, billing: DataFrame, payments: DataFrame, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Each debtor's unpaid charges by the days they have been due; credits settle the oldest charges first.

    Charges and credits are summed by subscriber and day before they are put in order, so an account of any size has
    at most one row a day.
    """
    nothing = F.lit(0).cast("decimal(18,4)")

    def signed(df: DataFrame, ts: str, charged) -> DataFrame:
        """``charged``: the amount owed by a row, negative for a credit."""
        return df.select("subscriber_id", F.col(ts).cast("date").alias("day"), F.greatest(charged, nothing).alias("charge"),
                         F.greatest(-charged, nothing).alias("credit"))

    rows = (signed(billing.filter("amount IS NOT NULL"), "op_ts", F.col("amount"))
            .unionByName(signed(payments.filter("status = 'SUCCESS' AND amount IS NOT NULL"), "payment_ts", -F.col("amount")))
            .filter((F.col("day") <= F.lit(as_of)) & non_blank("subscriber_id")))
    days = rows.groupBy("subscriber_id", "day").agg(F.sum("charge").alias("charge"), F.sum("credit").alias("credit"))
    account = Window.partitionBy("subscriber_id")
    so_far = F.sum("charge").over(account.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    unpaid = F.greatest(F.least(F.col("charge"), so_far - F.sum("credit").over(account)), nothing)
    aged = days.withColumn("unpaid", unpaid).filter("unpaid > 0").withColumn("age", F.datediff(F.lit(as_of), "day"))

    def due(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("unpaid")).otherwise(nothing)).cast("decimal(28,4)")

    age = F.col("age")
    debts = aged.groupBy("subscriber_id").agg(
        F.sum("unpaid").cast("decimal(28,4)").alias("balance"), due(age <= 30).alias("due_0_30"), due(age.between(31, 60)).alias("due_31_60"),
        due(age.between(61, 90)).alias("due_61_90"), due(age > 90).alias("due_over_90"), F.min("day").alias("oldest_due_date"))
    return debts.join(subscribers.select("subscriber_id"), "subscriber_id", "left_semi")


def tariff_validity(usage: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each usage event with its tariff by code alone, and by code and date."""
    known = tariffs.filter(non_blank("tariff_code")).select(F.col("tariff_code").alias("code_tariff"), "tariff_name", "valid_from", "valid_to")
    day = F.col("event_ts").cast("date")
    valid = F.coalesce((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))), F.lit(False))
    return usage.join(bounded_broadcast(known), usage.tariff_code == known.code_tariff, "left").select(
        "event_id", "event_ts", "tariff_code", "code_tariff", F.when(valid, F.col("code_tariff")).alias("valid_tariff"),
        F.when(valid, F.col("tariff_name")).alias("valid_tariff_name"), (F.col("code_tariff").isNotNull() & ~valid).alias("outside_validity"))


def network_sla_monthly(cell_sites: DataFrame, outages: DataFrame, readings: DataFrame, first: dt.date = dt.date(2024, 1, 1),
                        last: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """Downtime, availability and call success of each cell in each month from ``first`` to ``last``.

    Of each outage only the part after all earlier ones of its cell counts, so overlaps count once. An open outage lasts to the end.
    """
    end = F.add_months(F.lit(last), 1).cast("timestamp_ntz")
    clipped = outages.select("cell_id", F.greatest("start_ts", F.lit(first).cast("timestamp_ntz")).alias("start"),
                             F.least(F.coalesce("end_ts", end), end).alias("stop")).filter("start < stop")
    before = Window.partitionBy("cell_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    apart = clipped.withColumn("start", F.greatest("start", F.max("stop").over(before))).filter("start < stop")
    months = F.sequence(F.trunc(F.col("start").cast("date"), "month"), F.trunc(F.col("stop").cast("date"), "month"), F.expr("interval 1 month"))
    month_end = F.add_months("month_start", 1).cast("timestamp_ntz")
    down = apart.select("*", F.explode(months).alias("month_start")).select(
        "cell_id", "month_start", (ntz_micros(F.least(F.col("stop"), month_end))
                                   - ntz_micros(F.greatest(F.col("start"), F.col("month_start").cast("timestamp_ntz")))).alias("micros"))
    down = down.groupBy("cell_id", "month_start").agg(F.expr("sum(micros) div 1000000").alias("down"))
    calls = readings.groupBy("cell_id", F.trunc(F.col("kpi_ts").cast("date"), "month").alias("month_start")).agg(
        F.sum("call_attempts").alias("attempts"), F.sum("call_successes").alias("successes"))
    every = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    cells = cell_sites.filter(non_blank("cell_id")).select("cell_id", F.explode(every).alias("month_start"))
    seconds = F.datediff(F.add_months("month_start", 1), "month_start") * 86400
    downtime = F.coalesce("down", F.lit(0)).cast("long")
    attempts, successes = (F.coalesce(c, F.lit(0)).cast("long") for c in ("attempts", "successes"))
    return (cells.join(down, ["cell_id", "month_start"], "left").join(calls, ["cell_id", "month_start"], "left")
            .select("cell_id", "month_start", downtime.alias("downtime_seconds"),
                    pct(seconds - downtime, seconds, 4).cast("decimal(7,4)").alias("availability_pct"), attempts.alias("call_attempts"),
                    successes.alias("call_successes"), pct(successes, attempts, 4).cast("decimal(28,4)").alias("success_pct")))


def segment_revenue_as_was(usage: DataFrame, services: DataFrame, subscribers: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly usage revenue and subscribers by the segment held when the usage happened, and by the current one.

    Usage is summed by subscriber and day first, so the join with ``versions`` (see :func:`subscriber_versions`) has few
    rows even for the busiest account.
    """
    codes = services.filter(non_blank("service_code")).select("service_code").distinct()
    known = subscribers.filter(non_blank("subscriber_id")).select("subscriber_id").distinct()
    days = (usage.join(bounded_broadcast(codes), "service_code", "left_semi")
            .groupBy("subscriber_id", F.col("event_ts").cast("date").alias("day")).agg(F.coalesce(F.sum("revenue_amount"), F.lit(0)).alias("revenue"))
            .join(known, "subscriber_id", "left_semi"))
    segment = F.coalesce("segment", F.lit("UNKNOWN"))
    current = versions.filter("is_current").select("subscriber_id", segment.alias("now"))
    then = versions.select("subscriber_id", "valid_from", F.coalesce("valid_to", F.lit(dt.date(9999, 12, 31))).alias("valid_to"), segment.alias("then"))
    rows = (days.join(then, "subscriber_id").filter(F.col("day").between(F.col("valid_from"), F.col("valid_to"))).join(current, "subscriber_id")
            .select("subscriber_id", F.trunc("day", "month").alias("month_start"), "revenue",
                    F.explode(F.array(F.struct(F.col("then").alias("segment"), F.lit(True).alias("was")),
                                      F.struct(F.col("now").alias("segment"), F.lit(False).alias("was")))).alias("s")))
    each = rows.groupBy("month_start", "s.segment", "s.was", "subscriber_id").agg(F.sum("revenue").alias("revenue"))

    def total(was: bool) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("was") == was, F.col("revenue"))), F.lit(0)).cast("decimal(28,4)")

    return each.groupBy("month_start", "segment").agg(
        total(True).alias("revenue_then"), total(False).alias("revenue_now"),
        F.count_if("was").alias("subscribers_then"), F.count_if(~F.col("was")).alias("subscribers_now"))


def revenue_as_known(arrivals: DataFrame) -> DataFrame:
    """Monthly usage revenue as known at the end of each month in which files arrived.

    A row counts from the end of the month it arrived in until a later one of its event replaces it. Each event thus adds to the
    month where it becomes known and takes from the one where it is replaced, and running sums over the few report dates do the rest.
    """
    newest = F.max_by(F.struct("event_ts", "revenue_amount"), F.struct("file_date", "arrival_id"))
    reported = arrivals.groupBy("event_id", F.last_day("file_date").alias("known_on")).agg(newest.alias("row"))
    until = F.lead("known_on").over(Window.partitionBy("event_id").orderBy("known_on"))
    amount = F.coalesce("row.revenue_amount", F.lit(0).cast("decimal(18,4)"))
    spans = reported.select("known_on", until.alias("until"), F.trunc(F.col("row.event_ts").cast("date"), "month").alias("month_start"), amount.alias("amount"))
    steps = (spans.select("known_on", "month_start", F.lit(1).alias("n"), "amount")
             .unionByName(spans.filter("until IS NOT NULL").select(F.col("until").alias("known_on"), "month_start", F.lit(-1).alias("n"), (-F.col("amount")).alias("amount")))
             .groupBy("known_on", "month_start").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    first, last = F.min(F.trunc("file_date", "month")), F.max(F.trunc("file_date", "month"))
    dates = arrivals.agg(first.alias("a"), last.alias("b")).filter("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("m")).select(F.last_day("m").alias("known_on"))
    # Report dates and months are few, whatever the number of rows.
    grid = dates.join(F.broadcast(steps.select("month_start").distinct()))
    so_far = Window.partitionBy("month_start").orderBy("known_on")
    sums = grid.join(steps, ["known_on", "month_start"], "left").select(
        "known_on", "month_start", F.sum(F.coalesce("n", F.lit(0))).over(so_far).cast("long").alias("events"),
        F.sum(F.coalesce("amount", F.lit(0).cast("decimal(28,4)"))).over(so_far).cast("decimal(28,4)").alias("revenue"))
    before = F.coalesce(F.lag("revenue").over(so_far), F.lit(0).cast("decimal(28,4)"))
    return sums.withColumn("change", (F.col("revenue") - before).cast("decimal(29,4)")).filter("events > 0")


def region_movements(usage: DataFrame, cell_sites: DataFrame) -> DataFrame:
    """Monthly numbers of subscribers' moves between regions, from the cells that carried their successive usage.

    Rows are put in order within each subscriber's day; days are then joined up by their first and last places. So the busiest
    account spreads over as many tasks as it has days.
    """
    place = F.struct("country", "region")
    cells = cell_sites.filter(non_blank("cell_id") & non_blank("country") & non_blank("region")).select("cell_id", place.alias("place"))
    rows = usage.filter(non_blank("subscriber_id")).select("subscriber_id", F.col("event_ts").cast("date").alias("day"), "event_ts", "event_id", "cell_id")
    rows = rows.join(bounded_broadcast(cells), "cell_id")
    order = F.struct("event_ts", "event_id", "cell_id")
    today = Window.partitionBy("subscriber_id", "day").orderBy(order)
    inside = rows.withColumn("before", F.lag("place").over(today)).filter(F.col("before") != F.col("place"))
    days = rows.groupBy("subscriber_id", "day").agg(F.min_by("place", order).alias("place"), F.max_by("place", order).alias("last"))
    between = days.withColumn("before", F.lag("last").over(Window.partitionBy("subscriber_id").orderBy("day"))).filter(F.col("before") != F.col("place"))
    columns = ("subscriber_id", "day", "before", "place")
    moves = inside.select(*columns).unionByName(between.select(*columns))
    each = moves.groupBy(F.trunc("day", "month").alias("month_start"), "before", "place", "subscriber_id").agg(F.count("*").alias("n"))
    return each.groupBy("month_start", "before", "place").agg(F.sum("n").alias("movements"), F.count("*").alias("subscribers")).select(
        "month_start", F.col("before.country").alias("from_country"), F.col("before.region").alias("from_region"),
        F.col("place.country").alias("to_country"), F.col("place.region").alias("to_region"), "movements", "subscribers")
