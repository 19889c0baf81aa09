"""Approximate nearest neighbours over learned partitions.

A bounded sample of vectors gives a graph of near neighbours, the graph is cut
into parts of equal size with few edges between them, and a small neural
network learns to tell the parts in which a vector's neighbours lie.  The
network then assigns every vector to its most probable part and sends each
query to as many parts as together hold most of the probability, where all
vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import written
from tripflow.llm.vectors import matrix, usable

#: Vectors that the parts are learnt from at most.
SAMPLE_VECTORS = 8192
PARTS = 16
GRAPH_NEIGHBOURS = 10
HIDDEN_UNITS = 128
#: A query visits the most probable parts until they hold this share of the probability, and enough vectors.
VISITED_PROBABILITY = 0.95
#: Candidates that one task compares with the queries of their part.
BLOCK_VECTORS = 4096


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k nearest vectors, in no order."""
    squares = (vectors**2).sum(axis=1)
    k = min(k, len(vectors))
    return np.concatenate([np.argpartition(squares - 2 * (part @ vectors.T), k - 1, axis=1)[:, :k]
                           for part in np.array_split(queries, max(1, len(queries) // 128))])


def balanced_parts(vectors: np.ndarray, neighbours: np.ndarray, parts: int, sweeps: int = 10) -> np.ndarray:
    """Part of each vertex of a neighbour graph: equal sizes, few edges between parts.

    Starts from halving along the direction of most variance and then moves
    vertices to the part of most of their neighbours while there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    for _ in range(int(np.log2(parts))):
        halves = np.zeros_like(part)
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            centred = vectors[own] - vectors[own].mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            halves[own[np.argsort(centred @ axis, kind="stable")[len(own) // 2:]]] = 1
        part = part * 2 + halves
    room = int(np.ceil(1.05 * len(vectors) / parts))
    sizes = np.bincount(part, minlength=parts)
    sources, targets = np.repeat(np.arange(len(vectors)), neighbours.shape[1]), neighbours.reshape(-1)
    for _ in range(sweeps):
        votes = np.bincount(np.concatenate([sources * parts + part[targets], targets * parts + part[sources]]), minlength=len(vectors) * parts).reshape(-1, parts)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), part]
        moved = 0
        for v in np.argsort(-gain, kind="stable")[:(gain > 0).sum()]:
            best = int(votes[v].argmax())
            if sizes[best] < room:
                sizes[part[v]] -= 1
                sizes[best] += 1
                part[v] = best
                moved += 1
        if not moved:
            break
    return part


class Router(NamedTuple):
    """Network with one hidden layer that gives the probability of each part."""

    mean: np.ndarray
    scale: float
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        hidden = np.maximum((vectors - self.mean) * self.scale @ self.first + self.first_bias, 0)
        scores = hidden @ self.second + self.second_bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def train_router(vectors: np.ndarray, parts: int = PARTS, epochs: int = 30, seed: int = 3) -> Router:
    """Cut the sample's neighbour graph and learn where neighbours lie."""
    rng = np.random.default_rng(seed)
    mean = vectors.mean(axis=0)
    scale = 1 / max(float(vectors.std()), 1e-12)
    scaled = (vectors - mean) * scale
    neighbours = nearest(scaled, scaled, GRAPH_NEIGHBOURS + 1)
    part = balanced_parts(scaled, neighbours, parts)
    target = np.stack([np.bincount(p, minlength=parts) for p in part[neighbours]]) / neighbours.shape[1]
    width = vectors.shape[1]
    net = [rng.normal(0, np.sqrt(2 / width), (width, HIDDEN_UNITS)), np.zeros(HIDDEN_UNITS), rng.normal(0, np.sqrt(1 / HIDDEN_UNITS), (HIDDEN_UNITS, parts)), np.zeros(parts)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in net]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
            step += 1
            hidden = np.maximum(scaled[rows] @ net[0] + net[1], 0)
            scores = hidden @ net[2] + net[3]
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ net[2].T) * (hidden > 0)
            slopes = [scaled[rows].T @ back + 1e-4 * net[0], back.sum(axis=0), hidden.T @ error + 1e-4 * net[2], error.sum(axis=0)]
            for p, g, (m, v) in zip(net, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.002 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Router(mean, scale, *net)


def _closest(queries: np.ndarray, vectors: np.ndarray, ids: list[list[int]], k: int) -> Iterator[tuple[int, int, float]]:
    """(query, id, distance) of the k nearest ids for each query; ties go to smaller ids."""
    squares = (vectors**2).sum(axis=1)
    rough = squares - 2 * (queries @ vectors.T)
    last = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(vectors) > k else np.full(len(queries), np.inf)
    slack = 1e-9 * (1 + squares.max() + (queries**2).sum(axis=1))
    for i, near in enumerate(rough <= (last + slack)[:, None]):
        near = np.flatnonzero(near)
        exact = np.sqrt(((vectors[near] - queries[i])**2).sum(axis=1))
        found = sorted((d, v) for d, j in zip(exact.tolist(), near.tolist()) for v in ids[j])
        for distance, v in found[:k]:
            yield i, v, distance


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, parts: int = PARTS, visited: float = VISITED_PROBABILITY) -> DataFrame:
    """The k nearest other vectors of every query, as (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding, and ``is_query`` is a condition on
    its rows.  The score is the Euclidean distance in double precision, ties
    go to smaller ids, and a query with fewer candidates gets them all.
    Vectors that are null, zero or not finite take no part, and other columns
    are left out.  Of equal vectors only the k + 1 with the smallest ids can be
    among the nearest, so large groups of copies shrink before they are
    compared.  Every vector is in the index; what is approximate is that a
    query visits only its most probable parts, as many as hold k + 1 vectors at least.
    """
    spark = vectors.sparkSession
    held = vectors.where(usable()).where("vec_id IS NOT NULL").select("vec_id", "embedding").distinct()
    first = Window.partitionBy("embedding").orderBy("vec_id")
    few = held.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    distinct = written(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "indexed-vectors")
    width = distinct.agg(F.max(F.size("embedding"))).first()[0]
    schema = "query_id long, rank int, vec_id long, score double"
    if not width:
        return spark.createDataFrame([], schema)
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(SAMPLE_VECTORS).toArrow()
    router = spark.sparkContext.broadcast(train_router(matrix(sample.column("embedding"), width), parts))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home = router.value.probabilities(matrix(batch.column("embedding"), width)).argmax(axis=1)
                yield batch.append_column("part", pa.array(home, pa.int32()))

    kind = distinct.schema["embedding"].dataType.simpleString()
    indexed = written(distinct.mapInArrow(assign, f"embedding {kind}, ids array<long>, part int"), "vector-parts")
    asked = vectors.where(usable()).where("vec_id IS NOT NULL").where(is_query).select("vec_id", "embedding").distinct()
    queries = written(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")), "query-vectors")

    # Blocks of bounded size on both sides; each block of a part meets each block of queries that visit it.
    counts = indexed.groupBy("part").agg(F.count("*").alias("rows"), F.sum(F.size("ids")).alias("vectors")).collect()
    blocks = [(r["part"], -(-r["rows"] // BLOCK_VECTORS)) for r in counts]
    query_blocks = max(1, -(-queries.count() // BLOCK_VECTORS))
    block_counts = F.create_map(*(F.lit(x) for pair in blocks for x in pair))
    spread = lambda n: F.pmod(F.xxhash64("embedding"), n).cast("int")
    candidates = (indexed.withColumn("block", spread(block_counts[F.col("part")]))
                  .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    sizes = np.zeros(parts, np.int64)
    for r in counts:
        sizes[r["part"]] = r["vectors"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                odds = router.value.probabilities(matrix(batch.column("embedding"), width))
                order = np.argsort(-odds, axis=1, kind="stable")
                before = np.cumsum(np.take_along_axis(odds, order, axis=1), axis=1) - np.take_along_axis(odds, order, axis=1)
                held = np.cumsum(sizes[order], axis=1) - sizes[order]
                query, place = np.nonzero((before < visited) | (held <= k))
                yield batch.take(pa.array(query)).append_column("part", pa.array(order[query, place], pa.int32()))

    visits = (queries.mapInArrow(route, f"embedding {kind}, query long, part int").where(F.col("part").isin([p for p, _ in blocks]))
              .withColumn("query_block", spread(F.lit(query_blocks)))
              .withColumn("block", F.explode(F.sequence(F.lit(0), block_counts[F.col("part")] - 1))))

    def compare(own: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query", "vec_id", "score"]
        if not own.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        found = list(_closest(matrix(asked.column("embedding"), width), matrix(own.column("embedding"), width), own.column("ids").to_pylist(), k + 1))
        query = asked.column("query").take(pa.array([f[0] for f in found], pa.int64()))
        return pa.table([query, pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.float64())], names=names)

    keys = ["part", "block", "query_block"]
    found = candidates.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(compare, "query long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = written(found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
                    .join(queries, "query").select("embedding", "near"), "neighbour-lists")
    near = F.expr(f"slice(filter(near, n -> n.vec_id != query_id), 1, {k})")
    return (asked.withColumnRenamed("vec_id", "query_id").join(lists, "embedding")
            .select("query_id", F.posexplode(near).alias("place", "found"))
            .selectExpr("query_id", "place + 1 AS rank", "found.vec_id", "found.score"))
