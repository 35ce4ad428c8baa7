"""Accounts stored by subscriber: every charge, credit, payment and refund, in buckets of subscribers.

Reports per account read the buckets as they lie, so neither grouping nor running sums shuffle the ledger. Usage is not
stored this way: a single account can own a tenth of it, which would all lie in one bucket.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import non_blank

ENTRY = ("charges", "credits", "payments", "refunds")


def store_ledger(subscribers: DataFrame, billing: DataFrame, payments: DataFrame, path: str, buckets: int | None = None) -> DataFrame:
    """Write the entries of known subscribers to ``path``, and return them as a bucketed table.

    Entries are billing rows with an amount and payments with status SUCCESS. The table is registered under a name made from its path.
    """
    spark = subscribers.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    billed = billing.filter("amount IS NOT NULL").select("subscriber_id", F.col("op_ts").cast("date").alias("day"), "amount", F.lit(True).alias("billed"))
    paid = payments.filter("status = 'SUCCESS' AND amount IS NOT NULL").select(
        "subscriber_id", F.col("payment_ts").cast("date").alias("day"), "amount", F.lit(False).alias("billed"))
    known = subscribers.filter(non_blank("subscriber_id")).select("subscriber_id").distinct()
    name = "ledger_" + hashlib.sha1(path.encode()).hexdigest()
    # Dealt out as the buckets are, so that each becomes one file.
    (billed.unionByName(paid).join(known, "subscriber_id", "left_semi").repartition(buckets, "subscriber_id")
     .write.mode("error").bucketBy(buckets, "subscriber_id").sortBy("subscriber_id").option("path", path).saveAsTable(name))
    return spark.table(name)


def monthly_statements(ledger: DataFrame, last: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """Opening balance, entries and closing balance of each account for every month from its first entry to ``last``."""
    amount, billed, nothing = F.col("amount"), F.col("billed"), F.lit(0).cast("decimal(28,4)")
    sides = (billed & (amount > 0), billed & (amount < 0), ~billed & (amount > 0), ~billed & (amount < 0))
    sums = [F.coalesce(F.sum(F.when(side, F.abs(amount))), nothing).cast("decimal(28,4)").alias(name) for side, name in zip(sides, ENTRY, strict=True)]
    months = ledger.filter(F.col("day") < F.add_months(F.lit(last), 1)).groupBy("subscriber_id", F.trunc("day", "month").alias("month")).agg(*sums)
    account = Window.partitionBy("subscriber_id").orderBy("month")
    net = F.col("charges") - F.col("credits") - F.col("payments") + F.col("refunds")
    until = F.coalesce(F.add_months(F.lead("month").over(account), -1), F.lit(last))
    rows = months.withColumns({"closing": F.sum(net).over(account), "until": until, "net": net})
    # Months without entries repeat the balance of the one before.
    every = rows.select("*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month_start"))
    own = F.col("month_start") == F.col("month")
    return every.select(
        "subscriber_id", "month_start", F.when(own, F.col("closing") - F.col("net")).otherwise(F.col("closing")).cast("decimal(29,4)").alias("opening_balance"),
        *[F.when(own, F.col(c)).otherwise(nothing).cast("decimal(28,4)").alias(c) for c in ENTRY],
        F.col("closing").cast("decimal(29,4)").alias("closing_balance"))
