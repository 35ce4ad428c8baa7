"""Jobs over the corpus tables. Each takes ``(spark, folder)`` and returns a DataFrame over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, html, jaccard, licenses, lines, mixing, packing, repeats, roles, spelling, topk, toxicity, tries

# Share of documents (one in so many, by checksum of the id) that toxicity models never learn from.
FOLDS, HELD_OUT = 3, 1
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def chat_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired and rendered turns of all conversations."""
    return roles.format_chats(_table(spark, folder, "conversations"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources by weights 5, 2, 1 takes of each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates: documents that share 75 % of their five-word shingles."""
    return jaccard.ngram_groups(_table(spark, folder, "documents"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return html.main_texts(_table(spark, folder, "pages"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    kept = lines.drop_lines(documents, lines.keep_bitmaps(documents))
    return kept.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2("kept.text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model that learns from the documents not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out())
    score = toxicity.toxicity_score(toxicity.fit_toxicity(documents, labels), F.col("text"), spark)
    return documents.withColumn("score", score).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur more than once."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    kept = repeats.remove_repeats(documents, repeats.repeated_passages(documents))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the benchmark items it contains, up to a few edits, and whether there are any."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    matches = decontamination.benchmark_matches(documents, _table(spark, folder, "benchmark"))
    return matches.select("doc_id", (F.size("matches") > 0).alias("contaminated"), F.size("matches").alias("n_items"), "matches")


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of each vector whose id is divisible by 50."""
    vectors = _table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents, each with the more frequent word it may be a misspelling of."""
    return spelling.spelling_variants(_table(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Beginnings that conversations have in common."""
    return tries.prefix_trie(_table(spark, folder, "conversations"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Places of all documents in training sequences of 4,096 tokens.

    ``tokenizer``: path of the tokenizer file, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack(_table(spark, folder, "documents"), file.read())
