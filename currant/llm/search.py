"""Nearest neighbours by largest inner product, with learned partitions.

A sample's neighbour graph is cut into partitions of equal size, so that
neighbours mostly share one.  A small network learns, from a vector's
direction, in which partitions its neighbours lie.  It deals every row to its
most probable partition, with a correction that keeps partitions alike in size,
and sends each query to several, whose rows are ranked by exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from currant.llm.tables import map_groups, stored
from currant.llm.training import Adam, softmax
from currant.llm.vectors import directions, matrix, with_vectors

#: Rows that the partitions are learned from, however large the table is.
SAMPLE = 8192
#: Rows, and queries, of a partition that one block holds.
ROWS, QUERIES = 4096, 1024


@dataclass
class Router:
    """The network, and how many partitions a query visits."""

    weights: list[np.ndarray]
    visits: int

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        inner, bias, outer, base = self.weights
        return softmax(np.tanh(directions(vectors) @ inner + bias) @ outer + base)


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """For every row the ``count`` others with the largest inner product."""
    found = []
    for start in range(0, len(vectors), 128):
        scores = vectors[start:start + 128] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count].copy())  # not the whole block
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, random: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of 2) equal parts with few edges between them.

    Each cut halves a part at the median of a slowly changing function on its
    graph, found by averaging over neighbours again and again."""
    part = np.zeros(len(graph), np.int64)
    while part.max() + 1 < parts:
        value = random.normal(size=len(graph))
        size = np.bincount(part)
        inside = part[graph] == part[:, None]
        for _ in range(60):
            spread = value + (value[graph] * inside).sum(1)
            np.add.at(spread, graph.ravel(), (inside * value[:, None]).ravel())
            spread /= 1 + inside.sum(1) + np.bincount(graph.ravel(), inside.ravel(), len(graph))
            spread -= (np.bincount(part, spread) / size)[part]
            value = spread / np.sqrt(np.bincount(part, spread * spread) / size + 1e-30)[part]
        order = np.lexsort([value, part])
        start = np.cumsum(size) - size
        rank = np.empty(len(graph), np.int64)
        rank[order] = np.arange(len(graph)) - start[part[order]]
        part = 2 * part + (rank >= size[part] // 2)
    return part


def fit(vectors: np.ndarray, parts: int, recall: float, near: int, seed: int = 0) -> Router:
    """Learn partitions from a sample.  Queries visit as many as hold, on
    average, ``recall`` of the nearest for rows that weren't learned from."""
    random = np.random.default_rng(seed)
    near = min(near, len(vectors) - 1)
    if parts < 2 or near < 1:
        width = vectors.shape[1] if len(vectors) else 1
        return Router([np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1)
    graph = neighbour_graph(vectors, near)
    part = balanced_parts(graph, parts, random)
    aims = np.zeros((len(vectors), parts))
    np.add.at(aims, (np.repeat(np.arange(len(vectors)), near), part[graph].ravel()), 1 / near)
    aims = 0.5 * aims + 0.5 * np.eye(parts)[part]
    held_out = random.random(len(vectors)) < 0.125
    held_out[0] = True
    inputs, learned = directions(vectors), np.flatnonzero(~held_out)
    weights = [random.normal(size=(vectors.shape[1], 128)) * 0.5, np.zeros(128), random.normal(size=(128, parts)) * 0.05, np.zeros(parts)]
    inner, bias, outer, base = weights
    adam = Adam(weights, 0.003)
    for _ in range(30):
        for rows in np.array_split(random.permutation(learned), max(1, len(learned) // 128)):
            x = inputs[rows]
            hidden = np.tanh(x @ inner + bias)
            error = (softmax(hidden @ outer + base) - aims[rows]) / max(len(rows), 1)
            back = error @ outer.T * (1 - hidden * hidden)
            adam.step([x.T @ back, back.sum(0), hidden.T @ error + 1e-5 * outer, error.sum(0)])
    router = Router(weights, parts)
    for _ in range(100):  # the more rows a partition draws beyond its share, the less probable it becomes
        load = np.bincount(router.probabilities(vectors).argmax(1), minlength=parts) * parts / len(vectors)
        base -= 0.2 * np.log(np.maximum(load, 0.1))
    likely = router.probabilities(vectors)
    own, tested = likely.argmax(1), np.flatnonzero(held_out)
    place = (-likely[tested]).argsort(1).argsort(1)  # place[i, p]: how many partitions the i-th query visits before p
    needed = np.take_along_axis(place, own[graph[tested]], 1)
    router.visits = next(n for n in range(1, parts + 1) if (needed < n).mean() >= min(recall, 1))
    return router


def nearest(rows: DataFrame, queries: DataFrame, count: int = 20, recall: float = 0.95, key: str = "vec_id", vector: str = "embedding", seed: int = 0) -> DataFrame:
    """The ``count`` rows with the largest inner product that are found for each
    query: ``query_id``, ``rank`` (from 1), ``key`` and ``score``.

    Scores are exact, in double precision; equal ones rank by key.  A row isn't a
    neighbour of a query with its own key.  Vectors that are null, zero or hold
    null, NaN or infinite numbers take no part; of several queries with one key,
    the smallest vector counts.  Queries with fewer rows to find have fewer
    results.  ``recall`` is the share of neighbours that the visited partitions
    hold in a sample of ``SAMPLE`` rows.  Other columns aren't read.
    """
    usable = with_vectors(rows, key, vector)
    kind = usable.schema["key"].dataType.simpleString()
    total = usable.count()
    some = usable.orderBy(F.xxhash64(F.lit(seed), "key"), "key", "vector").limit(SAMPLE).toPandas()
    sample = np.array(some["vector"].tolist(), np.float64).reshape(len(some), -1 if len(some) else 0)
    # Partitions grow in number and in size with the table.
    parts = 2 ** int(np.clip(np.log2(max(total, 1)) / 2 - 2, 0, 9))
    shared = rows.sparkSession.sparkContext.broadcast((fit(sample, parts, recall, count, seed), sample, some["key"].to_numpy()))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = matrix(batch.column("vector"))
                part = shared.value[0].probabilities(vectors).argmax(1)
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(part.astype(np.int32)), pa.array([v.tobytes() for v in vectors])], ["key", "part", "data"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router, known, known_keys = shared.value
        place = router.probabilities(known).argmax(1) if len(known) else np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                piece = batch.slice(start, 1024)
                vectors = matrix(piece.column("vector"))
                order = (-router.probabilities(vectors)).argsort(1)
                others = np.tile(sizes.value, (len(piece), 1))
                for i, own in enumerate(piece.column("own").to_pylist()):
                    for held in own or []:
                        others[i, held["part"]] -= held["rows"]
                # The most probable partitions, and more until they hold enough rows besides those with the query's key.
                enough = (np.cumsum(np.take_along_axis(others, order, 1), 1) < count).sum(1) + 1
                visits = np.clip(enough, router.visits, order.shape[1])
                visited = np.arange(order.shape[1]) < visits[:, None]
                # ``count`` rows of the sample reach this in the visited partitions, all those with the query's key apart.
                least = np.full(len(vectors), -np.inf)
                if len(known) >= count:
                    open_parts = np.zeros((len(vectors), len(router.weights[3])), bool)
                    np.put_along_axis(open_parts, order, visited, 1)
                    scores = np.where(open_parts[:, place], vectors @ known.T, -np.inf)
                    scores[piece.column("key").to_pandas().to_numpy()[:, None] == known_keys[None, :]] = -np.inf
                    least = np.partition(scores, len(known) - count, axis=1)[:, len(known) - count]
                yield pa.RecordBatch.from_arrays([
                    piece.column("key"), pa.ListArray.from_arrays(pa.array(np.cumsum([0, *visits]).astype(np.int32)), pa.array(order[visited].astype(np.int32))),
                    pa.array([v.tobytes() for v in vectors]), pa.array(least)], ["key", "parts", "data", "least"])

    index = stored(usable.mapInArrow(dealt, f"key {kind}, part int, data binary"), "vector-index")
    # One number for each partition.
    held = {r.part: r.n for r in index.groupBy("part").agg(F.count("*").alias("n")).collect()}
    sizes = rows.sparkSession.sparkContext.broadcast(np.array([held.get(p, 0) for p in range(parts)], np.int64))
    asked = with_vectors(queries, key, vector).groupBy("key").agg(F.min("vector").alias("vector"))
    own = (index.join(asked.select("key"), "key", "left_semi").groupBy("key", "part").agg(F.count("*").alias("rows"))
           .groupBy("key").agg(F.collect_list(F.struct("part", "rows")).alias("own")))
    asked = asked.join(own, "key", "left")
    visits = stored(asked.mapInArrow(sent, f"key {kind}, parts array<int>, data binary, least double").withColumn("part", F.explode("parts")).drop("parts"), "query-visits")
    # One row for each partition, at most 512.
    blocks = F.broadcast(index.groupBy("part").agg(F.ceil(F.count("*") / ROWS).alias("row_blocks"))
                         .join(visits.groupBy("part").agg(F.ceil(F.count("*") / QUERIES).alias("query_blocks")), "part"))
    a, b = F.pmod(F.xxhash64(F.lit(1), "key"), "row_blocks"), F.pmod(F.xxhash64(F.lit(1), "key"), "query_blocks")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    sides = (index.join(blocks, "part").withColumn("a", a).withColumn("b", each("query_blocks")).select("part", "a", "b", "key", "data", F.lit(None).cast("double").alias("least"))
             .unionByName(visits.join(blocks, "part").withColumn("b", b).withColumn("a", each("row_blocks")).select("part", "a", "b", "key", "data", "least")))
    cells = sides.select(F.xxhash64("part", "a", "b").alias("cell"), "key", "data", "least")

    def ranked(batch: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        keys, least = batch["key"].to_numpy(), batch["least"].to_numpy()
        vectors = np.frombuffer(b"".join(batch["data"]), np.float64).reshape(len(batch), -1)
        found = []
        for start, stop in zip(starts, starts[1:]):
            own = np.arange(start, stop)
            asking, there = own[~np.isnan(least[own])], own[np.isnan(least[own])]
            if not len(asking) or not len(there):
                continue
            scores = vectors[asking] @ vectors[there].T
            scores[keys[asking][:, None] == keys[there][None, :]] = -np.inf
            bound = least[asking]
            if len(there) > count:
                bound = np.maximum(bound, np.partition(scores, len(there) - count, axis=1)[:, len(there) - count])
            slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(bound), bound, 0)))
            q, r = np.nonzero((scores >= (bound - slack)[:, None]) & (scores > -np.inf))
            exact = np.zeros(len(q))
            for i in range(vectors.shape[1]):  # added in the order of the dimensions: equal vectors score alike
                exact += vectors[asking[q], i] * vectors[there[r], i]
            order = np.lexsort([keys[there[r]], -exact, q])
            first = np.searchsorted(q[order], q[order])
            order = order[np.arange(len(order)) - first < count]
            found.append(pd.DataFrame({"query_id": keys[asking[q[order]]], "key": keys[there[r[order]]], "score": exact[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": keys[:0], "key": keys[:0], "score": np.zeros(0)})

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "key")
    return (map_groups(cells, "cell", ranked, f"query_id {kind}, key {kind}, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("key").alias(key), "score"))
