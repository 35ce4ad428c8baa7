"""From raw documents to a training mix: toxicity, repeated lines, near duplicates, benchmark leaks, mixing.

Each stage takes (spark, docs, folder) and returns the documents that are left. The
last one keeps what the mix takes and says how much of each document that is. :func:`run` writes every stage's
result to the shared folder and reads it again, so a lost executor costs at most a part
of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, jaccard, lines, mixing, toxicity
from starmart.llm.graph import member_filter, passes
from starmart.llm.jobs import TOXIC_FROM
from starmart.llm.textbytes import row_key
from starmart.session import materialize, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted to the labelled ones doesn't find toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels), F.col("text"), spark)
    return docs.where(score < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    kept = lines.drop_lines(docs, lines.keep_bitmaps(docs), into="__kept")
    text = F.when(F.col("text").isNotNull(), F.col("__kept.text"))
    return kept.withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    groups = jaccard.ngram_groups(docs)
    others = materialize(groups.where("doc_id != component_id").select("doc_id").distinct())
    # Most documents have no smaller one in their group. They pass by the join, so their texts aren't shuffled.
    key = F.xxhash64("doc_id")
    docs = docs.withColumn("__other", passes(member_filter(others.select(key.alias("key")), "key"), key, spark))
    left = docs.where("__other").join(others, "doc_id", "left_anti")
    return docs.where("not __other").unionByName(left).drop("__other")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.benchmark_matches(docs, benchmark, into="__matches").where(F.size("__matches") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes words of, with size, target and taken (see :func:`mixing.mix_sources`).

    A document stands for taken words: its whole text ``taken div size`` times, then its first
    ``taken % size`` words. Only the document at the cut of its source has such a rest.
    """
    taken = mixing.mix_sources(docs.withColumn("__row", row_key("doc_id", "text")), id_column="__row")
    taken = taken.where("taken > 0").select(F.col("doc_id").alias("__row"), "size", "target", "taken").dropDuplicates(["__row"])
    return docs.withColumn("__row", row_key("doc_id", "text")).join(taken, "__row").drop("__row")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
