"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and the beginnings of words (so that inflected insults share a
term), hashed into a fixed number of places. Each term has a weight and a short
vector; the score adds the weights of the terms present and the products of all
pairs of their vectors, so two terms can mean more together than apart.

Fitting takes a bounded, hash-chosen sample of labelled documents. Spark counts
in how many toxic and other documents of the sample each term occurs; the terms
that tell most are kept, and the model is fitted to them. Scoring reads each
whole text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.session import materialize

# Labelled documents that a model is fitted to, at most.
SAMPLE_ROWS = 20_000
TERM_BITS = 20
# Bytes from the start of a word that make a term, beside the whole word.
PREFIX_BYTES = (4, 5, 6)
KEPT_TERMS = 2_000
# Standard errors by which a term's shares in toxic and other documents must differ.
LEAST_DIFFERENCE = 5
FACTORS = 4
# Terms of documents that the fit handles at a time, about.
BLOCK = 1 << 17


def terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct term numbers."""
    for first, last, data, offsets in tb.blocks(pc.utf8_lower(texts.cast(pa.large_string()))):
        starts, ends, first_word = tb.words(data, offsets, tb.NOT_ALPHANUMERIC)
        kinds = [ends, *(np.minimum(starts + n, ends) for n in PREFIX_BYTES)]
        found = np.stack([tb.word_hashes(data, starts, end) >> np.uint64(64 - TERM_BITS) for end in kinds], 1)
        for row in range(last - first):
            yield np.unique(found[first_word[row]:first_word[row + 1]])


@dataclass(frozen=True)
class ToxicityModel:
    """terms: sorted numbers of the terms kept; weights and factors: one row for each, in that order."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def present(self, found: np.ndarray) -> np.ndarray:
        """Places of the kept terms among ``found``."""
        at = np.searchsorted(self.terms, found)
        at[at == len(self.terms)] = 0
        return at[self.terms[at] == found] if len(self.terms) else at[:0]

    def score(self, texts: pa.Array) -> np.ndarray:
        out = []
        for found in terms(texts):
            at = self.present(found)
            v = self.factors[at]
            pairs = 0.5 * float((v.sum(0) ** 2 - (v ** 2).sum(0)).sum())
            out.append(self.bias + float(self.weights[at].sum()) + pairs)
        return 1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30)))


def _fit(kept: np.ndarray, rows: list[np.ndarray], toxic: np.ndarray, rounds: int = 300, rate: float = 0.05,
         shrink: float = 2e-4) -> ToxicityModel:
    """Full-batch Adam on log loss; ``rows`` hold places in ``kept``.

    A round goes through the rows in blocks, so beside the rows themselves it needs no more memory for longer texts.
    """
    n, m = len(rows), len(kept)
    ends = np.cumsum([0, *map(len, rows)])
    cuts = np.unique([0, *np.searchsorted(ends, range(0, int(ends[-1]), BLOCK)), n])
    blocks = [(first, last, np.repeat(np.arange(last - first), np.diff(ends[first:last + 1])).astype(np.int32),
               np.concatenate(rows[first:last]).astype(np.int32)) for first, last in zip(cuts[:-1], cuts[1:], strict=True)]
    random = np.random.default_rng(7)
    # One array: row 0 has the weights, the others the factors. The last column's weight is the bias.
    model = np.concatenate([np.zeros((m + 1, 1)), random.normal(0, 0.01, (m + 1, FACTORS))], 1).T.copy()
    model[0, m] = np.log((toxic.sum() + 1) / (n - toxic.sum() + 1))
    mean, square = np.zeros_like(model), np.zeros_like(model)

    for step in range(1, rounds + 1):
        gradient, error = np.zeros_like(model), np.zeros(n)
        squares = (model[1:] ** 2).sum(0)
        for first, last, of_row, at in blocks:
            sums = np.stack([np.bincount(of_row, values[at], last - first) for values in model])
            pairs = (sums[1:] ** 2).sum(0) - np.bincount(of_row, squares[at], last - first)
            margin = model[0, m] + sums[0] + 0.5 * pairs
            error[first:last] = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[first:last]) / n
            slope = error[first:last][of_row]
            np.add.at(gradient[0], at, slope)
            for k in range(1, FACTORS + 1):
                np.add.at(gradient[k], at, (sums[k][of_row] - model[k][at]) * slope)
        gradient += shrink * model / 10
        gradient[:, m] = 0
        gradient[0, m] = error.sum()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        model = model - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(kept, float(model[0, m]), model[0, :m].copy(), model[1:, :m].T.copy())


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit to documents whose label is 0 or 1; others and null ids are left out.

    Of more than ``sample_rows`` labelled documents, those with the smallest hash
    of the id are taken. Without labels of both kinds, the model gives every text
    the same score: the share of toxic documents.
    """
    labelled = (labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("id"))
                .agg(F.max(label_column).cast("int").alias("toxic")).where("id is not null")
                .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # At most sample_rows pairs of an id and a label.
    labelled = F.broadcast(labelled)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([x.astype(np.int32) for x in terms(batch["text"])], pa.list_(pa.int32()))],
                ["toxic", "terms"])

    sample = texts.join(labelled, "id").select("toxic", "text").mapInArrow(found, "toxic int, terms array<int>")
    sample = materialize(sample)
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    toxic, other = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    share = F.count("*") / F.lit(max(n, 1))
    error = F.sqrt(share * (1 - share) * (1 / max(n_toxic, 1) + 1 / max(n - n_toxic, 1))) + 1e-9
    kept = (sample.select("toxic", F.explode("terms").alias("term")).groupBy("term")
            .agg((F.abs(toxic / max(n_toxic, 1) - other / max(n - n_toxic, 1)) / error).alias("tells"), F.count("*").alias("n"))
            .where((F.col("n") >= 3) & (F.col("tells") >= LEAST_DIFFERENCE))
            .orderBy(F.desc("tells"), "term").limit(KEPT_TERMS).select("term").collect())
    kept = np.array(sorted(r.term for r in kept), np.uint64)
    blank = ToxicityModel(kept, 0.0, np.zeros(len(kept)), np.zeros((len(kept), FACTORS)))

    def places(found: pa.Array) -> pa.Array:
        return pa.array([blank.present(np.asarray(x.values).astype(np.uint64)).astype(np.int32).tobytes() for x in found], pa.binary())

    # At most sample_rows rows, each with 4 bytes for every kept term that it has.
    rows = sample.select("toxic", F.arrow_udf(places, "binary")("terms").alias("at")).collect()
    return _fit(kept, [np.frombuffer(r.at, np.int32) for r in rows], np.array([r.toxic for r in rows], float))


def toxicity_score(model: ToxicityModel, text: Column, spark) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score of a text without known terms."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return score(text)
