"""Small helpers that the operators share: written intermediate tables, free
column names and grouped batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from currant.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, so that
    several readers share one computation and lost executors cost no rerun."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def map_groups(df: DataFrame, key: str, function: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """Apply a function to batches of whole groups, a group being the rows with the same ``key`` (a long).

    Like ``groupBy(key).applyInPandas``, but many small groups cross to Python
    together: the function gets their rows, and where each group starts and the
    last one ends.  Groups must be of bounded size.
    """

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if held is None or not len(held):
                continue
            keys = held[key].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            if batch is not None:  # the last group may go on in the next batch
                starts = starts[:-1]
            if len(starts) > 1:
                yield function(held.iloc[:starts[-1]], starts)
                held = held.iloc[starts[-1]:]

    return df.repartition(key).sortWithinPartitions(key).mapInPandas(whole, schema)


def in_cells(df: DataFrame, group: str, blocks: Column, row: str) -> DataFrame:
    """Deal the rows of every group into cells so that each two rows of a group meet in exactly one.

    A group is cut into ``blocks`` blocks by a hash of ``row``, with a cell for
    each pair of blocks.  ``cell`` is its key, and ``side`` is 0 or 1 for the
    two blocks, or 2 for all rows of a cell that compares one block with itself.
    No cell grows with its group.
    """
    own, other = F.col("_own"), F.col("_other")
    return (df.withColumn("_blocks", F.greatest(blocks, F.lit(1)).cast("int"))
            .withColumn("_own", F.pmod(F.xxhash64(F.lit(7), F.col(row)), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("cell", F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)))
            .withColumn("side", F.when(own == other, 2).otherwise((own > other).cast("int")))
            .drop("_blocks", "_own", "_other"))


def links_in(nodes: np.ndarray, side: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links that connect what all links of a cell connect: every row with the first row that it reaches.

    ``linked`` tells for each two rows whether they are linked."""
    if side[0] != 2:
        linked = linked & (side[:, None] != side[None, :])
    count = len(nodes)
    if count == 2:
        return (nodes[:1], nodes[1:]) if linked[0, 1] else (nodes[:0], nodes[:0])
    first = np.arange(count)
    while True:
        lower = np.minimum(first, np.where(linked, first, count).min(1))
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    others = np.flatnonzero(first != np.arange(count))
    return nodes[first[others]], nodes[others]
