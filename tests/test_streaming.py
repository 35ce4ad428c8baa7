"""Streaming jobs: final results equal the batch computation, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from starmart.jobs import feeds as feed_jobs
from starmart.operators import dimensions as dims


def _split_into_files(spark, src: str, dest: str, parts: int) -> None:
    """Write a table as several files in a folder, to arrive as several micro-batches."""
    df = spark.read.parquet(src)
    df.repartition(parts).write.parquet(dest)


def test_rows_are_numbered_over_many_partitions(spark):
    from starmart.operators.keys import _numbered
    # Partition numbers and row ids as Spark gives them to 5,000 partitions of two rows.
    placed = spark.range(10_000).selectExpr("int(id div 2) _pid", "(id div 2) * 8589934592 + id % 2 _mid")
    keys = _numbered(placed, "k", 7).agg(F.min("k"), F.max("k"), F.count_distinct("k")).first()
    assert tuple(keys) == (8, 10_007, 10_000)


def test_paths_belong_to_the_default_file_system(spark, sf0001, scratch):
    from starmart.plans.warehouse import current_version, publish_version
    from starmart.session import path_exists
    os.makedirs(f"{scratch}/wh")
    other = spark.newSession()
    other.conf.set("fs.viewfs.mounttable.far.link./in", f"file://{scratch}")
    other.conf.set("fs.defaultFS", "viewfs://far/")
    assert path_exists(other, "/in/wh") and not path_exists(other, scratch)
    publish_version(other, "/in/wh", "v-1")
    assert current_version(other, "/in/wh") == "v-1" == current_version(spark, f"{scratch}/wh")
