"""Graph operators on edge DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Reachable nodes are kept as bits, in blocks of so many 64-bit numbers.
WORDS = 8
#: After so many rounds the state is written, so that plans stay short however deep the graph is.
ROUNDS = 8


def transitive_closure(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """All pairs (src, dst), src != dst, with dst reachable from src, and the
    length of the shortest path as ``steps``.

    Breadth-first and semi-naive: each round passes on what nodes reached in
    the previous round over one edge and keeps what is new to the receiver, so
    the first time a pair appears is its shortest path and cycles end when a
    round finds nothing new.  What a node reaches is a bit for each node with
    an edge to it.  The bits are dealt by blocks of such nodes, and a block
    stays where it is in all rounds.  Each round's new bits are written to the
    shared checkpoint folder; they become rows only when the result is read.
    """
    from currant.session import scratch_path
    spark = edges.sparkSession
    folder = scratch_path(spark, "closure")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    e = stored(edges.select("src", "dst").distinct(), "edges")
    ways = e.where(F.col("src") != F.col("dst"))
    targets, parts = _numbered(ways.select("dst").distinct())
    targets = stored(targets, "targets")
    # A node's way to itself brings along what it has reached already.
    ways = stored(ways.unionByName(ways.select("src", F.col("src").alias("dst")).distinct()), "ways")
    new, old = [f"new{i}" for i in range(WORDS)], [f"old{i}" for i in range(WORDS)]
    place = F.col("number") % (64 * WORDS)
    own = [F.when(F.floor(place / 64) == i, F.expr("shiftleft(1L, cast(number % 64 as int))")).otherwise(F.lit(0).cast("long")) for i in range(WORDS)]
    state = (targets.select(F.floor(F.col("number") / (64 * WORDS)).alias("block"), F.col("dst").alias("node"),
                            *[bit.alias(c) for bit, c in zip(own + own, new + old)]).repartition(parts, "block"))
    step, held = 0, None
    while max_rounds is None or step < max(max_rounds, 1):
        step += 1
        itself, none = F.col("src") == F.col("dst"), F.lit(0).cast("long")
        passed = (state.join(ways, F.col("node") == F.col("dst")).where(itself | _any(new)).groupBy("block", "src")
                  .agg(*[F.bit_or(F.when(itself, none).otherwise(F.col(c))).alias(c) for c in new],
                       *[F.bit_or(F.when(itself, F.col(c)).otherwise(none)).alias(c) for c in old]))
        state = passed.select("block", F.col("src").alias("node"), *[F.col(n).bitwiseAND(F.bitwise_not(o)).alias(n) for n, o in zip(new, old)],
                              *[F.col(n).bitwiseOR(F.col(o)).alias(o) for n, o in zip(new, old)]).persist()
        found = stored(state.where(_any(new)).select("block", "node", *new), f"found/steps={step}")
        if held is not None:
            held.unpersist()
        held = state
        if found.isEmpty():
            break
        if step % ROUNDS == 0:
            state = stored(state, f"state-{step}").repartition(parts, "block")
    held.unpersist()
    kind = e.schema["src"].dataType.simpleString()
    pairs = (spark.read.schema(T.StructType([*found.schema.fields, T.StructField("steps", T.IntegerType())])).parquet(f"{folder}/found")
             .mapInArrow(_pairs, f"src {kind}, number long, steps int").join(targets, "number").select("src", "dst", "steps"))
    # Edges without two different ends lead nowhere and stand for themselves.
    return pairs.unionByName(e.where(~F.coalesce(F.col("src") != F.col("dst"), F.lit(False))).withColumn("steps", F.lit(1)))


def _any(words: list[str]) -> Column:
    return reduce(Column.bitwiseOR, map(F.col, words)) != 0


def _numbered(nodes: DataFrame) -> tuple[DataFrame, int]:
    """The nodes with a ``number`` each, nearly without gaps, and over how many partitions their blocks are dealt."""
    size = 64 * WORDS
    count = nodes.count()
    groups = max(1, count // (8 * size))
    group = F.pmod(F.xxhash64("dst"), F.lit(groups))
    row = F.row_number().over(Window.partitionBy("group").orderBy("dst")) - 1
    return (nodes.withColumn("group", group).withColumn("row", row)
            .select("dst", ((F.floor(F.col("row") / size) * groups + F.col("group")) * size + F.col("row") % size).alias("number"))), 2 * count // size + 1


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every bit that is set."""
    for batch in batches:
        for at in range(0, len(batch), 512):
            some = batch.slice(at, 512)
            words = np.stack([some.column(f"new{i}").to_numpy() for i in range(WORDS)], 1).astype("<i8")
            rows, places = np.nonzero(np.unpackbits(words.view(np.uint8), axis=1, bitorder="little"))
            numbers = some.column("block").to_numpy()[rows] * (64 * WORDS) + places
            yield pa.RecordBatch.from_arrays([some.column("node").take(pa.array(rows)), pa.array(numbers), some.column("steps").take(pa.array(rows))], ["src", "number", "steps"])
