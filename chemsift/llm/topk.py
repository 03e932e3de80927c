"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are integers.  Neighbouring rows form blocks that keep the largest and
smallest value of every term beside a forward index of their vectors.  For a
query, the sum of its terms times those extremes bounds every score in a block.
Blocks are scored from the highest bound on, until no bound reaches the k-th
best score found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemsift.llm.texts import read_table
from chemsift.runtime import materialize, ship_package

BLOCK_ROWS = 64
# Vectors that a task searches at once.
ROWS_AT_ONCE = 1 << 16
# Queries of one round: what is broadcast never grows with the table.
QUERIES_AT_ONCE = 1 << 14
# Sums of products below this are exact in double precision.
EXACT = 2.0**53


class Blocks:
    """A forward index of integer vectors, cut into blocks with their extremes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Vectors whose strongest term is the same lie together, which tightens the bounds.
        strongest = np.abs(vectors).argmax(axis=1)
        order = np.lexsort((ids, vectors[np.arange(len(ids)), strongest] > 0, strongest))
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.most = np.maximum.reduceat(self.vectors, starts).astype(np.float64)
        self.least = np.minimum.reduceat(self.vectors, starts).astype(np.float64)
        self.largest = float(max(self.most.max(), -self.least.min(), 1))
        self.doubles = self.vectors.astype(np.float64)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bounds of scores, queries by blocks; rounding is allowed for."""
        q = queries.astype(np.float64)
        high = np.maximum(q, 0) @ self.most.T + np.minimum(q, 0) @ self.least.T
        return high + 1e-12 * self.largest * np.abs(q).sum(axis=1, keepdims=True)

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors for a query, ties to smaller ids; its own row is left out."""
        order = np.argsort(-bounds)
        exact = self.largest * float(np.abs(query.astype(np.float64)).sum()) < EXACT
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        at, step = 0, 8
        while at < len(order) and (len(ids) < k or bounds[order[at]] >= scores[-1]):
            rows = (order[at:at + step, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).ravel()
            rows = rows[rows < len(self.ids)]
            if exact:
                found = (self.doubles[rows] @ query.astype(np.float64)).astype(np.int64)
            else:
                found = self.vectors[rows] @ query
            if len(ids) == k:
                rows, found = rows[found >= scores[-1]], found[found >= scores[-1]]
            other = self.ids[rows] != own
            ids = np.concatenate([ids, self.ids[rows[other]]])
            scores = np.concatenate([scores, found[other]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            at, step = at + step, step * 2
        return ids, scores


def quantize(vectors: DataFrame, scale: int = 64, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, codes): floor(scale * x) of every component.

    Rows without an id, and vectors that are null, empty or hold a null, NaN or
    infinite component, are left out.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("x"))
    bad = F.exists("x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("x") > 0) & ~bad)
    return rows.select("vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("codes"))


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    codes = batch.column("codes")
    return batch.column("vec_id").to_numpy(), codes.flatten().to_numpy().reshape(len(codes), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the largest inner product for each query.

    Both frames hold (vec_id, codes) with integer codes; short vectors count as
    ending in zeros.  A query does not find rows with its own id, and a repeated
    query is asked once; a repeated row of ``vectors`` is found as often as it
    occurs.  Ties go to the smaller id, and queries with fewer than k candidates
    return all of them.  Scores are exact as long
    as they fit into 64 bits.  Queries are broadcast in rounds of bounded size,
    and each task returns its k best for them, so no vector is shuffled.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = materialize(vectors), queries.dropDuplicates(["vec_id"])
    width = vectors.agg(F.max(F.size("codes"))).first()[0] or 0
    even = F.concat("codes", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("codes"))).alias("codes")
    vectors, queries = vectors.select("vec_id", even), materialize(queries.select("vec_id", even))
    total = queries.count()
    rounds = max(1, -(-total // QUERIES_AT_ONCE))
    numbered = queries.withColumn("round", F.pmod(F.xxhash64("vec_id"), F.lit(rounds)))
    found = None
    for i in range(rounds):
        asked = numbered.where(F.col("round") == i).select("vec_id", "codes").toArrow().combine_chunks()
        if not asked.num_rows:
            continue
        shared = spark.sparkContext.broadcast(_matrix(asked.to_batches()[0]))
        best = vectors.mapInArrow(_searcher(shared, k), "query_id long, vec_id long, score long")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _searcher(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        # The k best of what came before prune what comes later in the same task.
        for part in _gathered(batches):
            blocks = Blocks(*part)
            for at in range(0, len(queries), 1024):
                some = queries[at:at + 1024]
                bounds = blocks.bounds(some)
                out = [blocks.search(int(i), q, b, k) for i, q, b in zip(query_ids[at:at + 1024], some, bounds)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(query_ids[at:at + 1024], [len(x[0]) for x in out])),
                    pa.array(np.concatenate([x[0] for x in out])), pa.array(np.concatenate([x[1] for x in out])),
                ], names=["query_id", "vec_id", "score"])
    return run


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids: list[np.ndarray] = []
    codes: list[np.ndarray] = []
    for batch in batches:
        if batch.num_rows:
            i, c = _matrix(batch)
            ids.append(i)
            codes.append(c)
        if sum(map(len, ids)) >= ROWS_AT_ONCE:
            yield np.concatenate(ids), np.concatenate(codes)
            ids, codes = [], []
    if ids:
        yield np.concatenate(ids), np.concatenate(codes)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    codes = quantize(read_table(spark, tables_dir, "embeddings"))
    return top_k(codes, codes.where("vec_id % 20 = 0"))
