"""Near-duplicate documents by word shingles.

Every document gets a MinHash signature.  Documents are posted under their
signature's coordinate-value pairs; the rarest pairs of each are a prefix in
which any two documents with enough equal coordinates must meet, and values
that only one document has are skipped.  Where documents meet, their equal
coordinates are counted, and groups of likely duplicates are then compared by
their full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from currant.llm.components import components
from currant.llm.encoding import parts
from currant.llm.shingles import scattered, shingle_sets
from currant.llm.tables import in_cells, links_in, map_groups, stored, unused

COORDINATES = 64
#: Documents, and shingles, of a group that one block holds.
BLOCK, BLOCK_SHINGLES = 256, 1 << 18


def least_matches(similarity: float) -> int:
    """Equal coordinates that pairs of this similarity have but for four standard deviations."""
    return max(1, math.floor(COORDINATES * similarity - 4 * math.sqrt(COORDINATES * similarity * (1 - similarity))))


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def signatures(rows: DataFrame) -> DataFrame:
    """``row``, ``key``, ``n_shingles``, ``node`` (a digest of the shingle set, null for an empty one) and ``signature`` of every document."""
    kind = rows.schema["key"].dataType.simpleString()
    seeds = scattered(np.arange(1, COORDINATES + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in parts(batch.column("text")):
                sets = shingle_sets(texts)
                sizes = np.array([len(s) for s in sets])
                held = np.flatnonzero(sizes)
                lists = np.zeros((len(texts), COORDINATES), np.uint32)
                if len(held):
                    joined, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[held]
                    with np.errstate(over="ignore"):
                        for i, seed in enumerate(seeds):
                            lists[held, i] = np.minimum.reduceat(((joined ^ seed) * (seed | np.uint64(1))) >> np.uint64(32), starts)
                places = pa.array(np.arange(0, lists.size + 1, COORDINATES, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(at, len(texts)), batch.column("key").slice(at, len(texts)), pa.array(sizes.astype(np.int64)), pa.array(list(map(_digest, sets)), pa.binary()),
                     pa.ListArray.from_arrays(places, pa.array(lists.ravel().view(np.int32)))], ["row", "key", "n_shingles", "node", "signature"])

    return rows.mapInArrow(run, f"row long, key {kind}, n_shingles long, node binary, signature array<int>")


def _likely_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links between sets with enough equal coordinates, as many as connect all such sets."""
    least = least_matches(similarity)
    posts = sets.select("node", F.posexplode("signature").alias("at", "value")).select("node", F.expr("shiftleft(cast(at as long), 32) | (cast(value as long) & 4294967295L)").alias("post"))
    often = posts.groupBy("post").agg(F.count("*").alias("often")).where("often > 1")
    shared = posts.join(often, "post").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("often", "post"))).alias("posts")).where(F.size("posts") >= least)
    prefix = stored(shared.select("node", F.explode(F.slice("posts", F.lit(1), F.size("posts") - least + 1)).alias("p")).select("node", "p.post"), "prefix-posts")
    meeting = prefix.groupBy("post").agg(F.count("*").alias("together")).where("together > 1")
    brief = sets.select("node", F.transform("signature", lambda v: (v.bitwiseAND(255) - 128).cast("tinyint")).alias("brief"))
    cells = in_cells(prefix.join(meeting, "post").join(brief, "node"), "post", F.ceil(F.col("together") / BLOCK), "node")

    def matches(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        nodes, side, all_values = rows["node"].to_numpy(), rows["side"].to_numpy(), np.stack(rows["brief"].to_numpy())
        found = [(nodes[:0], nodes[:0])]
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                values = all_values[a:b]
                equal = np.stack([(values == v).sum(1) for v in values])
                if (equal >= least).sum() > b - a:
                    found.append(links_in(nodes[a:b], side[a:b], equal >= least))
        return pd.DataFrame({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})

    return map_groups(cells.select("cell", "side", "node", "brief"), "cell", matches, "a binary, b binary")


def common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of elements that each two of the sets share."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    some = count[column] > 1
    rows, column = rows[some], (np.cumsum(count > 1) - 1)[column[some]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.diag([float(len(s)) for s in sets])
    np.fill_diagonal(shared, 0)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        present = np.zeros((len(sets), 4096), np.float32)
        present[rows[a:b], column[a:b] - start] = 1
        shared += present @ present.T
    return shared


def _links(rows: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between sets whose Jaccard similarity is high enough, as many as connect all such sets."""
    likely = components(_likely_links(sets, similarity))
    members = likely.join(sets.select("node", "first.row", "n_shingles"), "node")
    sizes = members.groupBy("root").agg(F.count("*").alias("together"), F.sum("n_shingles").alias("shingles"))
    members = stored(members.join(sizes, "root").select("row", "node", "root", "together", "shingles"), "likely-duplicates")
    # A merge join at every size: what small tables would broadcast grows with the corpus.
    texts = rows.select("row", "text").join(members.hint("merge"), "row")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, some in parts(batch.column("text")):
                sets = pa.array([s.tobytes() for s in shingle_sets(some)], pa.binary())
                yield batch.slice(at, len(some)).drop_columns(["row", "text"]).append_column("shingles_held", sets)

    held = texts.mapInArrow(full, "node binary, root binary, together long, shingles long, shingles_held binary")
    blocks = F.ceil(F.greatest(F.col("together") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    cells = in_cells(held, "root", blocks, "node").select("cell", "side", "node", F.col("shingles_held").alias("shingles"))

    def compare(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        nodes, side = rows["node"].to_numpy(), rows["side"].to_numpy()
        found = [(nodes[:0], nodes[:0])]
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].iloc[a:b]]
                sizes = np.array([len(s) for s in sets])
                both = common(sets)
                found.append(links_in(nodes[a:b], side[a:b], both / (sizes[:, None] + sizes - both) >= similarity))
        return pd.DataFrame({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})

    return map_groups(cells, "cell", compare, "a binary, b binary")


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number for each row in the column ``name``, written once so that all readers see the same."""
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")


def _grouped(rows: DataFrame, similarity: float) -> DataFrame:
    """``row``, ``key``, ``n_shingles``, ``component_id`` and ``kept`` for a table of ``row`` (unique), ``key`` and ``text``."""
    signed = stored(signatures(rows), "signatures")
    # Of several rows the one with the smallest key stands for all, those without a key last.
    first = F.min(F.struct(F.col("key").isNull().alias("without"), "key", "row")).alias("first")
    sets = stored(signed.where("node is not null").groupBy("node").agg(first, F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature")), "shingle-sets")
    roots = components(_links(rows, sets, similarity))
    rooted = stored(sets.select("node", "first").join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")), "rooted-sets")
    named = rooted.select("node", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root").select("node", "first")
    return (signed.drop("signature").join(named, "node", "left")
            .select("row", "key", "n_shingles", F.coalesce("first.key", "key").alias("component_id"), (F.col("row") == F.coalesce("first.row", "row")).alias("kept")))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of near-duplicates: ``key``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``similarity``; ``component_id`` is the smallest key
    that links reach, and ``kept`` marks one document of each group, one with
    that key.  A text with fewer words is one shingle; null texts and texts
    without words are linked with nothing, and kept.  One row per input row: rows
    with equal keys, or without one, count as documents of their own.  Other
    columns aren't read.
    """
    rows = _numbered(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")), "row")
    return _grouped(rows, similarity).select(F.col("key").alias(key), "n_shingles", "component_id", "kept")


def deduplicated(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one of each group, with the same columns."""
    name = unused(docs, "row")
    numbered = _numbered(docs, name)
    rows = numbered.select(F.col(name).alias("row"), F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kept = _grouped(rows, similarity).where("kept").select(F.col("row").alias(name))
    return numbered.join(kept, name, "left_semi").select(*[numbered[f"`{c}`"] for c in docs.columns])
