"""Exact top-k search by inner product, through histograms of the scores.

Every query is scored against every vector, a batch of vectors and a block of
queries at a time, as one matrix product. A first pass gathers a coarse histogram
of each query's highest scores, a second one a histogram inside the bin that holds
the kth score, and so on until the bin is one score wide. The last pass keeps what
reaches the kth score. A task never passes on more than k rows or k bins a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries scored in one pass, those of them multiplied at a time, and bins of a histogram.
BLOCK_QUERIES = 4_096
PART_QUERIES = 256
BINS = 1_024
# Stands for a query's score with its own row.
OWN = np.iinfo(np.int64).min


def quantised(vectors: pa.Array, scale: int = 256) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """floor(scale * x) of each vector. Per length: the places of the vectors of that length, and them as a matrix.

    Null vectors, and those with a null or non-finite component, are left out.
    """
    lengths = np.array([-1 if v is None else v for v in pa.compute.list_value_length(vectors).to_pylist()])
    out = {}
    for n in np.unique(lengths[lengths >= 0]).tolist():
        places = np.flatnonzero(lengths == n)
        values = pa.compute.list_flatten(vectors.take(pa.array(places))).cast(pa.float64())
        matrix = values.to_numpy(zero_copy_only=False).reshape(len(places), n)
        fine = np.isfinite(matrix).all(1)
        out[n] = places[fine], np.floor(scale * matrix[fine])
    return out


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles hold them exactly below 2**53."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if most < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _scored(batches: Iterator[pa.RecordBatch], queries: dict) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """(vector length, part of the queries, vector ids, scores by query and vector); a query's own row has the lowest score."""
    for batch in batches:
        ids = batch["id"].to_numpy(zero_copy_only=False)
        for n, (places, matrix) in quantised(batch["vector"]).items():
            if n in queries and len(places):
                query_ids, vectors = queries[n]
                for at in range(0, len(query_ids), PART_QUERIES):
                    part = slice(at, at + PART_QUERIES)
                    scores = products(vectors[part], matrix)
                    scores[query_ids[part, None] == ids[places][None, :]] = OWN
                    yield n, part, ids[places], scores


def _histogram(batches, queries: dict, bounds: dict, k: int) -> Iterator[pa.RecordBatch]:
    """Counts by query and bin of the scores inside each query's bounds; of a task's bins, those with its k highest."""
    counts = {n: np.zeros((len(ids), BINS), np.int64) for n, (ids, _) in queries.items()}
    limits = {n: np.array([bounds[i] for i in ids.tolist()], np.int64).T[:, :, None] for n, (ids, _) in queries.items()}
    for n, part, _, scores in _scored(batches, queries):
        low, end, width = limits[n][:, part]
        row, column = np.nonzero((scores >= low) & (scores < end) & (scores != OWN))
        bins = (scores[row, column] - low[row, 0]) // width[row, 0]
        counts[n][part] += np.bincount(row * BINS + bins, minlength=counts[n][part].size).reshape(-1, BINS)
    for n, found in counts.items():
        above = found[:, ::-1].cumsum(1)[:, ::-1] - found
        row, column = np.nonzero((found > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([queries[n][0][row], column.astype(np.int32), found[row, column]],
                                         ["query", "bin", "n"])


def _best(batches, queries: dict, least: dict, k: int) -> Iterator[pa.RecordBatch]:
    """A task's k best vectors of each query among those that reach the query's kth score."""
    best: dict[tuple[int, int], list[np.ndarray]] = {}
    floors = {n: np.array([least[i] for i in ids.tolist()])[:, None] for n, (ids, _) in queries.items()}
    for n, part, ids, scores in _scored(batches, queries):
        row, column = np.nonzero((scores >= floors[n][part]) & (scores != OWN))
        kept = queries[n][0][part][row], ids[column], scores[row, column]
        if (n, part.start) in best:
            kept = [np.concatenate(x) for x in zip(best[n, part.start], kept, strict=True)]
        order = np.lexsort((kept[1], -kept[2], kept[0]))
        kept = [x[order] for x in kept]
        rank = np.arange(len(order)) - np.searchsorted(kept[0], kept[0])
        best[n, part.start] = [x[rank < k] for x in kept]
    for kept in best.values():
        yield pa.RecordBatch.from_arrays(kept, ["query_id", "vec_id", "score"])


def _block(rows: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per vector length: query ids and their matrix."""
    ids = np.array([r.id for r in rows], np.int64)
    found = quantised(pa.array([r.vector for r in rows], pa.list_(pa.float64())))
    return {n: (ids[places], matrix) for n, (places, matrix) in found.items() if len(places)}


def _kth_scores(vectors: DataFrame, queries, ids: list[int], reach: int, k: int) -> dict[int, int]:
    """Each query's kth highest score (the lowest possible one if it has fewer), by ever finer histograms."""
    width = -(-(2 * reach + 1) // BINS)
    bounds, wanted = {i: (-reach, reach + 1, width) for i in ids}, dict.fromkeys(ids, k)
    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        now = vectors.sparkSession.sparkContext.broadcast(bounds)
        counts = vectors.mapInArrow(lambda b, now=now: _histogram(b, queries.value, now.value, k),
                                    "query long, bin int, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        # Tasks differ in how far down they report, but each reports all it has down to the kth score.
        rows = counts.withColumn("upto", F.sum("n").over(down)).where(F.col("upto") - F.col("n") < k).collect()
        found: dict[int, list] = {}
        for r in sorted(rows, key=lambda r: -r.bin):
            found.setdefault(r.query, []).append(r)
        for i, (low, end, _) in bounds.items():
            hit = next((r for r in found.get(i, []) if r.upto >= wanted[i]), None)
            if hit is None:
                bounds[i] = low, low, 1
            else:
                wanted[i] -= hit.upto - hit.n
                start = low + hit.bin * width
                bounds[i] = start, min(end, start + width), max(1, -(-width // BINS))
        if width == 1:
            return {i: low for i, (low, _, _) in bounds.items()}
        width = -(-width // BINS)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
          block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """Each query's k vectors with the highest inner product: query_id, rank, vec_id, score.

    Vectors are compared as floor(256 * x). A query doesn't find rows of its own id;
    ties go to the smaller id. Vectors that are null, hold a null or non-finite
    component, or have no id take no part, and vectors of different lengths don't
    match. A query with fewer than k others gets them all. Queries are a stated set;
    blocks of them pass over all vectors in turn.
    """
    def pick(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
            "id is not null and vector is not null")

    everything = pick(vectors)
    parts, block = [], []

    def search(rows: list) -> None:
        matrices = _block(rows)
        if not matrices:
            return
        largest = max((int(np.abs(m).max(initial=0)) * max(1, n) for n, (_, m) in matrices.items()), default=1)
        size = F.aggregate("vector", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(F.coalesce(x.cast("double"), F.lit(0.0)))))
        other = everything.select(size.alias("size")).where("size < double('infinity')").agg(F.max("size")).first()[0]
        reach = min(largest * (int(256 * (other or 0)) + 1), 2 ** 62 - 1)
        shared = everything.sparkSession.sparkContext.broadcast(matrices)
        ids = [i for q, _ in matrices.values() for i in q.tolist()]
        least = everything.sparkSession.sparkContext.broadcast(_kth_scores(everything, shared, ids, reach, k))
        parts.append(everything.mapInArrow(lambda b: _best(b, shared.value, least.value, k),
                                           "query_id long, vec_id long, score long"))

    for row in pick(queries).dropDuplicates(["id"]).orderBy("id").toLocalIterator():
        block.append(row)
        if len(block) == block_queries:
            search(block)
            block = []
    search(block)
    found = everything.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for part in parts:
        found = found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
