"""Mix sources to target weights, by words.

Each source gets a budget of words. Its documents stand in the order of a hash of
their id; the mix takes whole passes over the source while the budget lasts, then
documents from the front, and cuts where the budget is used up. The position of a
document, in words, comes from sums over ranges of the hash and a running sum
within each range, so a source of any size spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"
# Ranges of the hash that each source is divided into.
HASH_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Per source (source, source_size): its target, so that all targets add up to ``share`` times all sizes.

    Sources in code point order, null last, take the weights in turn. No target is
    above ``most_repeats`` times the source's size; what is above goes to the other
    sources by weight. With sources in order of size over weight, those at their
    limit come first, and the level of the rest follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ordered = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = (ordered.rowsBetween(Window.unboundedPreceding, -1),
                    ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    return (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("level", (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
            # The first source that stays below its limit sets the level for itself and all after it.
            .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                                              F.struct(F.col("most") / F.col("weight"), F.col("level")))).over(everything))
            .select("source", "source_size", F.least("most", F.coalesce(F.col("level.level") * F.col("weight"), "most"))
                    .alias("target")))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2.0,
                seed: int = 17) -> DataFrame:
    """What the mix takes of each document: doc_id, source, size, source_size, target, taken.

    size is in words (0 for null and empty texts) and taken counts repeated words
    again; a source's taken add up to its target, rounded down. One document at the
    cut is taken in part, from its first word. Null is a source of its own. Rows that
    are alike in all columns stand one after the other. The same documents and seed
    give the same mix, however they are partitioned.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_column))
    sized = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                             word_count(F.col(text_column)).alias("size"), key.alias("key"))
    sized = sized.withColumn("range", F.shiftrightunsigned("key", 64 - (HASH_RANGES - 1).bit_length()).cast("int"))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .withColumnsRenamed({"source": "of", "range": "in"})
              .join(targets.withColumnRenamed("source", "named"), F.col("of").eqNullSafe(F.col("named"))))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))))
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - F.col("offset") - F.col("before")
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long").alias("taken"))
