"""Connected components of a table of links, and fixed-size filters for joins with long texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

# Bits of a membership filter: 4 MB, whatever the input.
FILTER_BITS = 25
# Links that a task handles, about. Few links in many tasks would take more disk for their files than for themselves.
LINKS_A_TASK = 1 << 18


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to the smallest one around it, then its smaller ones. Only minima are
    aggregated, so a node with any number of links needs no more memory than others.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    # No step makes more links than there were.
    tasks = links.count() // LINKS_A_TASK + 1
    links = links.coalesce(tasks)
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.withColumnRenamed("least", "b")).where("a != b").coalesce(tasks).distinct())
        links = materialize(small.coalesce(tasks))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def member_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> tuple:
    """A filter of fixed size for the longs in a column: it passes all of them, and few others while they are few.

    It keeps texts that a join would drop out of the shuffle.
    """
    place = F.shiftrightunsigned(F.col(column), 64 - bits)
    maps = (keys.select(place.alias("place"))
            .groupBy(F.expr("place div 32768").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.expr("place % 32768")).alias("bits")))
    # At most 2**bits bits in all.
    return tuple((r.bucket, bytes(r.bits)) for r in maps.collect())


def filter_bits(found: tuple, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter as one array of bits, in bytes."""
    out = np.zeros(1 << bits - 3, np.uint8)
    for bucket, part in found:
        out[bucket * len(part):(bucket + 1) * len(part)] = np.frombuffer(part, np.uint8)
    return out


def are_members(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (as unsigned 64-bit numbers) pass the filter."""
    place = keys >> np.uint64(64 - len(bits).bit_length() - 2)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def passes(found: tuple, key: Column, spark) -> Column:
    """Whether a long column passes a :func:`member_filter`."""
    shared = spark.sparkContext.broadcast(filter_bits(found))

    @F.arrow_udf("boolean")
    def member(keys: pa.Array) -> pa.Array:
        return pa.array(are_members(shared.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return member(key)
