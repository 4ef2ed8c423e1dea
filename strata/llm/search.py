"""Exact search for the vectors with the largest inner products, with a pivot-distance index.

Vectors get one more component that brings them all to the same length. The largest inner
product with a query is then the smallest distance from it. Every vector is keyed by its
nearest pivot and its distance from that pivot, and the index is range-partitioned and
sorted by this key, so a stretch of it is a ring around a pivot.

A query first searches the rings of its nearest pivot. Its k-th best result there bounds how
far a better vector can be. By the triangle inequality such a vector's distance from any
pivot differs from the query's own by no more than this bound, so only those parts of the
sorted rings are compared, and the search ends where the bound does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import shuffle_partitions

#: Pivots, chosen among about so many random vectors.
PIVOTS, SAMPLE = 64, 4096
#: Queries compared in one pass over the index.
QUERY_BLOCK = 8192
#: Neighbouring vectors of the index whose distances are bounded together.
STRETCH = 512


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def spread_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Vectors far from each other: each next one has the largest distance from those chosen."""
    chosen, gap = [0], ((vectors - vectors[0]) ** 2).sum(axis=1)
    while len(chosen) < min(n, len(vectors)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def lengthened(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with one more component, so that each has the squared length square."""
    return np.hstack([vectors, np.sqrt(np.maximum(square - (vectors**2).sum(axis=1), 0))[:, None]])


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v, square): components as floor(scale * x); rows that are null, not finite or of an unusual dimension are left out."""
    x = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), x.cast("array<double>").alias("v"))
    odd = F.exists("v", lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0)).filter(~odd)
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("v") == (sizes["n"] if sizes else 0))
    rows = rows.withColumn("v", F.transform("v", lambda e: F.floor(e * scale).cast("double")))
    return rows.withColumn("square", F.aggregate("v", F.lit(0.0), lambda total, e: total + e * e))


def _indexed(rows: DataFrame, pivots: np.ndarray, square: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = distances(lengthened(_matrix(batch.column("v")), square), pivots)
            nearest = gaps.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("v"), pa.array(nearest.astype(np.int32)), pa.array(gaps[np.arange(len(gaps)), nearest])], ["id", "v", "pivot", "gap"]
            )

    keyed = rows.select("id", "v").mapInArrow(run, "id long, v array<double>, pivot int, gap double")
    return keyed.repartitionByRange(shuffle_partitions(rows.sparkSession), "pivot", "gap", "id").sortWithinPartitions("pivot", "gap", "id")


class Queries:
    """A block of queries with their distances from the pivots and the scores that they must reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, square: float) -> None:
        self.ids, self.vectors = ids, vectors
        flat = np.hstack([vectors, np.zeros((len(vectors), 1))])
        self.gaps = distances(flat, pivots)
        self.nearest = self.gaps.argmin(axis=1)
        self.reach = square + (vectors**2).sum(axis=1)  # squared distance of a vector with inner product 0
        self.least = np.full(len(ids), -np.inf)

    def wanted(self, pivot: int, low: float, high: float, first: bool) -> np.ndarray:
        """Queries to compare with a ring; at first those nearest to its pivot, then all whose bound reaches it."""
        if first:
            return np.flatnonzero(self.nearest == pivot)
        far = np.sqrt(np.maximum(self.reach - 2 * self.least, 0)) * (1 + 1e-9) + 1e-6
        gap = self.gaps[:, pivot]
        return np.flatnonzero((gap - far <= high) & (gap + far >= low))


def _searching(shared: Broadcast, k: int, first: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        for batch in batches:
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("v"))
            pivot, gap = batch.column("pivot").to_numpy(), batch.column("gap").to_numpy()
            found = [np.empty((3, 0), np.int64)]
            cuts = np.unique(np.concatenate([[0, len(ids)], np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(ids), STRETCH)]))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                who = queries.wanted(int(pivot[a]), gap[a:b].min(), gap[a:b].max(), first)
                if len(who):
                    scores = queries.vectors[who] @ vectors[a:b].T
                    row, column = np.nonzero((scores >= queries.least[who][:, None]) & (ids[a:b] != queries.ids[who][:, None]))
                    found.append(np.stack([who[row], ids[a:b][column], scores[row, column].astype(np.int64)]))
            query, vec, score = np.concatenate(found, axis=1)
            order = np.lexsort((vec, -score, query))
            query, vec, score = query[order], vec[order], score[order]
            nth = np.arange(len(query)) - np.searchsorted(query, query)
            best = nth < k
            yield pa.RecordBatch.from_arrays([pa.array(queries.ids[query[best]]), pa.array(vec[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query, the k vectors with the largest integer inner products, ties to the smaller id.

    Components x count as floor(scale * x). queries has the same columns as vectors; rows
    with a query's own id are no candidates for it. Queries go through the index in blocks,
    so their number isn't limited. Scores are exact below 2**53.

    Returns query_id, rank (from 1), vec_id and score; fewer than k rows for a query if there
    are fewer candidates. Vectors that are null, have no id, hold null or infinite values or
    NaN, or have another dimension than most take no part. Repeated rows are candidates each.
    """
    spark, schema = vectors.sparkSession, "query_id long, vec_id long, score long"
    rows = stored(whole_numbers(vectors, id_col, vector_col, scale))
    total = rows.agg(F.count("*").alias("n"), F.max("square").alias("square")).first()
    if not total["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    square = float(total["square"])
    share = min(1.0, SAMPLE / total["n"])
    some = rows.filter(F.pmod(F.xxhash64("id", F.lit("pivots")), F.lit(1 << 30)) < share * (1 << 30)).select("v").toPandas()["v"]
    some = np.array([*some] or [rows.first()["v"]], np.float64)
    pivots = spread_pivots(lengthened(some, square), PIVOTS)
    index = stored(_indexed(rows, pivots, square))
    asked = stored(whole_numbers(queries, id_col, vector_col, scale).dropDuplicates(["id"]).select("id", "v"))
    n_blocks = -(-asked.count() // QUERY_BLOCK)
    results = []
    for i in range(n_blocks):
        block = asked.filter(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == i).toPandas()
        if not len(block):
            continue
        known = Queries(block["id"].to_numpy(np.int64), np.array([*block["v"]], np.float64), pivots, square)
        near = _best(index.mapInArrow(_searching(spark.sparkContext.broadcast(known), k, True), schema), k).filter(F.col("rank") == k)
        bounds = {row["query_id"]: row["score"] for row in near.select("query_id", "score").collect()}
        known.least = np.array([bounds.get(int(x), -np.inf) for x in known.ids])
        results.append(stored(_best(index.mapInArrow(_searching(spark.sparkContext.broadcast(known), k, False), schema), k)))
    out = results[0] if results else spark.createDataFrame([], f"{schema}, rank int")
    for more in results[1:]:
        out = out.union(more)
    return out.select("query_id", "rank", "vec_id", "score")
