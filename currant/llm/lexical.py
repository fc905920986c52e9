"""Ranked lexical search turned around: the documents pass by the questions.

The texts to be answered, called items, are few against the documents.  Their
inverted index (for each term, the items that hold it) is broadcast, in blocks
of bounded size.  Each task streams the term counts of its documents through the
index and keeps a heap of the best documents for every item; the tasks' heaps
are merged at the end.  No document is shuffled.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from currant.llm.tables import stored

#: Pairs of an item and a term that one broadcast index holds, about.
POSTINGS = 400_000
#: Scores that a task holds at once: documents times items.
SCORES = 2_000_000
#: A-Z in lower case; ASCII signs, blanks and control characters as blanks; the rest as it is.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A or 0x30 <= b <= 0x39 else 0x20 for b in range(256))


def terms(text: pa.Scalar, size: int = 1_000_000) -> Iterator[list[bytes]]:
    """The terms of a string, whole, in lists that hold about ``size`` bytes of it each."""
    data = text.as_buffer() if text.is_valid else pa.py_buffer(b"")
    rest = b""
    for start in range(0, data.size, size):
        rest += data.slice(start, min(size, data.size - start)).to_pybytes().translate(TERM_BYTES)
        cut = rest.rfind(b" ") + 1
        yield rest[:cut].split()
        rest = rest[cut:]
    yield rest.split()


@dataclass
class Index:
    """Items by term: term t is in the items ``items[starts[t]:starts[t + 1]]``."""

    keys: pa.Array
    number: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray


def _index(postings: DataFrame) -> Index:
    table = postings.toArrow().combine_chunks()
    number, place = {}, {}
    term = np.array([number.setdefault(t, len(number)) for t in table["term"].to_pylist()], np.int64)
    keys = table["item"].to_pylist()
    item = np.array([place.setdefault(k, len(place)) for k in keys], np.int64)
    order = np.argsort(term, kind="stable")
    return Index(pa.array(list(place), table.schema.field("item").type), number, np.searchsorted(term[order], np.arange(len(number) + 1)), item[order])


def _counted(texts: pa.Array, number: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of every text, and the triples (text, indexed term, occurrences), ordered by text."""
    size, found = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        for some in terms(text):
            size[i] += len(some)
            known = np.fromiter(map(number.get, some, itertools.repeat(-1)), np.int64, len(some))
            found.append(known[known >= 0] + i * len(number))
    pair, times = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
    return size, pair // max(len(number), 1), pair % max(len(number), 1), times


class Heaps:
    """The ``count`` best documents of every item so far: highest score first, equal ones by key."""

    def __init__(self, items: int, count: int, kind: pa.DataType):
        self.schema = pa.schema([("item", pa.int64()), ("score", pa.int64()), ("key", kind)])
        self.count, self.least, self.waiting = count, np.ones(items, np.int64), 0
        self.tables = [self.schema.empty_table()]

    def offer(self, scores: np.ndarray, keys: pa.Array) -> None:
        """Take in the scores of some documents (rows) for all items (columns); only those above 0 count."""
        row, item = np.nonzero(scores >= self.least)
        self.tables.append(pa.Table.from_arrays([pa.array(item), pa.array(scores[row, item]), keys.take(pa.array(row))], schema=self.schema))
        self.waiting += len(row)
        if self.waiting > 2 * self.count * len(self.least):
            self.best()

    def best(self) -> pa.Table:
        table = pa.concat_tables(self.tables)
        table = table.take(pc.sort_indices(table, [("item", "ascending"), ("score", "descending"), ("key", "ascending")])).combine_chunks()
        item = table["item"].to_numpy()
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        table = table.filter(pa.array(rank < self.count))
        last = rank[rank < self.count] == self.count - 1
        self.least[table["item"].to_numpy()[last]] = table["score"].to_numpy()[last]
        self.tables, self.waiting = [table], 0
        return table


def best_documents(docs: DataFrame, items: DataFrame, count: int = 10, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", postings_at_once: int = POSTINGS) -> DataFrame:
    """The ``count`` documents that answer each item best: ``item_key``, ``rank`` (from 1), ``key`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  A term's weight falls with the documents that hold it; its
    occurrences count less and less, and sooner so in long documents.  All but
    the weights' logarithm is integer arithmetic, so scores are reproducible.

    Only scores above 0 rank; equal ones rank by key, null keys last.  Repeated
    document rows rank each on their own.  Item rows with one key (or none) are
    one item with the terms of all their texts.  Null texts have no terms; items
    without a match have no rows.  Other columns aren't read.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    asked = items.select(F.col(item_key).alias("item"), F.col(item_text).cast("string").alias("text"))
    item_kind = asked.schema["item"].dataType.simpleString()

    def termed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, value in zip(batch.column("item"), batch.column("text")):
                for some in terms(value):
                    some = sorted(set(some))
                    yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(some), batch.column("item").type), pa.array(some, pa.binary())], ["item", "term"])

    postings = stored(asked.mapInArrow(termed, f"item {item_kind}, term binary").distinct(), "item-terms")
    blocks = -(-postings.count() // postings_at_once)
    results = []
    for block in range(max(blocks, 1)):
        index = _index(postings.where(F.pmod(F.xxhash64("item"), F.lit(max(blocks, 1))) == block))
        shared = spark.sparkContext.broadcast(index)
        results.append(stored(_ranked(source, shared, count, kind, item_kind), "ranked-documents"))
        shared.unpersist()
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")


def _ranked(source: DataFrame, shared, count: int, kind: str, item_kind: str) -> DataFrame:
    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents of a task hold each term; -1 and -2 stand for those with any term and for all terms."""
        number = shared.value.number
        held, totals = np.zeros(len(number), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                size, _, term, _ = _counted(batch.column("text").slice(at, 256), number)
                held += np.bincount(term, minlength=len(number))
                totals += (size > 0).sum(), size.sum()
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-1, -2], some])), pa.array(np.concatenate([totals, held[some]]))], ["term", "n"])

    # A row for each indexed term.
    counts = {r.term: r.n for r in source.mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, length = counts.get(-1, 0), counts.get(-2, 0)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(shared.value.number))], np.int64)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, heaps = shared.value, None
        step = int(np.clip(SCORES // max(len(index.keys), 1), 1, 256))
        for batch in batches:
            heaps = heaps or Heaps(len(index.keys), count, batch.column("key").type)
            for at in range(0, len(batch), step):
                size, doc, term, times = _counted(batch.column("text").slice(at, step), index.number)
                damping = np.array([10 + 90 * n * documents // max(length, 1) for n in size.tolist()], np.int64)
                gain = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc]))
                holders = index.starts[term + 1] - index.starts[term]
                ends = np.cumsum(holders)
                place = np.arange(holders.sum()) + np.repeat(index.starts[term] - ends + holders, holders)
                scores = np.zeros(len(size) * len(index.keys), np.int64)
                np.add.at(scores, np.repeat(doc, holders) * len(index.keys) + index.items[place], np.repeat(gain, holders))
                heaps.offer(scores.reshape(len(size), -1), batch.column("key").slice(at, step))
        if heaps:
            table = heaps.best()
            yield from pa.table([index.keys.take(table["item"]), table["key"], table["score"]], ["item", "key", "score"]).combine_chunks().to_batches()

    best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("key").asc_nulls_last())
    return source.mapInArrow(scored, f"item {item_kind}, key {kind}, score long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
