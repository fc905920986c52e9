"""Near-duplicate vectors by lattice hashing.

Random projections to eight dimensions are decoded to points of the E8 lattice,
in several tables.  A vector is posted in its own lattice cell and in the
neighbouring cells nearest to it; vectors that meet in a cell are compared by
cosine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from currant.llm import lattice
from currant.llm.components import components
from currant.llm.tables import in_cells, links_in, map_groups, stored
from currant.llm.vectors import directions, matrix, usable, with_vectors

#: With these, a pair at cosine 0.9 meets with a probability above 0.999, and closer ones more surely.
TABLES, NEIGHBOURS, SCALE = 4, 8, 0.8
#: Vectors of a cell, or of a group, that one block holds.
BLOCK = 512


def _units(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _posted(rows: DataFrame, tables: int, neighbours: int, scale: float, seed: int) -> DataFrame:
    """``key``, ``node`` (a digest of the direction), ``unit`` and the lattice ``cells`` of every vector."""
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        mixers = random.integers(1, 1 << 62, (tables, 8)) | 1
        projections = None
        for batch in batches:
            if not len(batch):
                continue
            units = directions(matrix(batch.column("vector"))) + 0.0
            if projections is None:
                projections = random.normal(size=(tables, units.shape[1], 8)) * scale
            cells = []
            for projection, mixer in zip(projections, mixers):
                points = units @ projection
                own = lattice.nearest(points)
                near = np.concatenate([own[:, None, :], lattice.neighbours(points, own, neighbours)], axis=1)
                cells.append((near * mixer).sum(2))
            cells = np.concatenate(cells, axis=1)
            held = [u.tobytes() for u in units]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([hashlib.blake2b(u, digest_size=16).digest() for u in held]), pa.array(held),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)), pa.array(cells.ravel()))],
                ["key", "node", "unit", "cells"])

    return rows.mapInArrow(run, f"key {kind}, node binary, unit binary, cells array<long>")


def _links(classes: DataFrame, cosine: float) -> DataFrame:
    """Links between vectors that meet in a cell and are close enough, as many as connect all such vectors."""
    posts = classes.select("node", F.explode("cells").alias("post"))
    meeting = posts.groupBy("post").agg(F.count("*").alias("together")).where("together > 1")
    cells = in_cells(posts.join(meeting, "post").join(classes.select("node", "unit"), "node"), "post", F.ceil(F.col("together") / BLOCK), "node")

    def compare(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        nodes, side, units = rows["node"].to_numpy(), rows["side"].to_numpy(), _units(rows["unit"])
        found = [(nodes[:0], nodes[:0])]
        for a, b in zip(starts, starts[1:]):
            close = units[a:b] @ units[a:b].T >= cosine
            if close.sum() > b - a:
                found.append(links_in(nodes[a:b], side[a:b], close))
        return pd.DataFrame({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})

    return map_groups(cells.select("cell", "side", "node", "unit"), "cell", compare, "a binary, b binary")


def _link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """``node`` and ``n_links`` for ``members``: rows of ``node``, ``root``, ``copies`` and ``unit``.

    All links of a vector lie in its group.  If its angle to the group's root
    and the widest such angle together stay within the limit, it is linked with
    the whole group; only the other vectors are compared with their group."""
    angle = F.pandas_udf(lambda a, b: pd.Series(np.arccos(np.clip((_units(a) * _units(b)).sum(1), -1, 1))), "double")
    roots = members.where("node = root").select("root", F.col("unit").alias("centre"))
    angles = members.join(roots, "root").withColumn("angle", angle("unit", "centre"))
    widest = angles.groupBy("root").agg(F.max("angle").alias("widest"), F.sum("copies").alias("all_copies"), F.count("*").alias("together"))
    near = F.col("angle") + F.col("widest") < float(np.arccos(cosine)) - 1e-6
    placed = stored(angles.join(widest, "root").withColumn("near", near).drop("centre", "angle", "widest"), "vector-groups")
    mixed = placed.where("not near").select("root").distinct()
    cells = in_cells(placed.join(mixed, "root", "left_semi"), "root", F.ceil(F.col("together") / BLOCK), "node")

    def count(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        side, copies, units, near = rows["side"].to_numpy(), rows["copies"].to_numpy(), _units(rows["unit"]), rows["near"].to_numpy()
        links = np.zeros(len(rows), np.int64)
        for a, b in zip(starts, starts[1:]):
            close = units[a:b] @ units[a:b].T >= cosine
            if side[a] != 2:
                close &= side[a:b, None] != side[None, a:b]
            else:
                np.fill_diagonal(close, True)
            links[a:b] = close @ copies[a:b]
        return pd.DataFrame({"node": rows["node"], "links": links})[~near]

    counted = map_groups(cells.select("cell", "side", "node", "copies", "unit", "near"), "cell", count, "node binary, links long")
    return (placed.where("near").select("node", (F.col("all_copies") - 1).alias("n_links"))
            .unionByName(counted.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))))


def near_vectors(rows: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding",
                 tables: int = TABLES, neighbours: int = NEIGHBOURS, scale: float = SCALE, seed: int = 0) -> DataFrame:
    """Groups of near-duplicate vectors: ``key``, ``n_links`` (other vectors at
    that cosine or closer), ``component_id`` (the smallest key that links reach)
    and ``kept`` (whether that is the row's own).

    Vectors that are null, zero or hold null, NaN or infinite numbers are linked
    with nothing.  Each input row counts, also those with equal keys or vectors.
    Other columns aren't read.  More ``tables`` and ``neighbours`` find more of
    the pairs near the limit; a larger ``scale`` has smaller cells, for larger
    tables, and needs more of both.
    """
    posted = stored(_posted(with_vectors(rows, key, vector), tables, neighbours, scale, seed), "lattice-posts")
    classes = stored(posted.groupBy("node").agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.min("unit").alias("unit"), F.min("cells").alias("cells")), "distinct-vectors")
    roots = components(_links(classes, cosine))
    members = stored(classes.select("node", "copies", "unit", "key").join(roots, "node"), "linked-vectors")
    groups = members.groupBy("root").agg(F.min("key").alias("component_id"))
    linked = members.select("node", "root").join(groups, "root").join(_link_counts(members, cosine), "node").select("node", "component_id", "n_links")
    alone = classes.join(roots, "node", "left_anti").select("node", F.col("key").alias("component_id"), (F.col("copies") - 1).alias("n_links"))
    judged = posted.select("key", "node").join(linked.unionByName(alone), "node").select("key", "n_links", "component_id")
    unusable = rows.where(~usable(F.col(vector))).select(F.col(key).alias("key"), F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"))
    return judged.unionByName(unusable).select(F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
