"""Hard negatives: rows that score close to an anchor's true neighbours but bear another label.

Scores are inner products of integer vectors, computed with Kronecker packing.
The components of several candidates, made non-negative by a bias, lie in
separate fields of one wide integer.  One multiplication with an anchor's
component serves them all, and since no field overflows into the next, the
exact scores are read off the sum's fields.  The wide integers stay below 2^53,
where double precision is exact, so the sums run as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from currant.llm.tables import map_groups, stored
from currant.llm.vectors import matrix

#: Rows, and anchors, of one cell at most.
ROWS, ANCHORS = 65536, 8192
EXACT_BITS = 53


class Packed:
    """Candidates' integer vectors, packed for products with anchors whose components lie within ``limit``."""

    def __init__(self, vectors: np.ndarray, limit: int):
        self.count, self.limit, self.bias = len(vectors), limit, -int(vectors.min(initial=0))
        positive = vectors + self.bias
        self.added = limit * positive.sum(1)
        self.width = max(1, (2 * limit * int(positive.max(initial=0)) * vectors.shape[1]).bit_length())
        if self.width > EXACT_BITS:
            raise ValueError(f"inner products need {self.width} bits; choose a smaller scale")
        self.fields = EXACT_BITS // self.width
        each = -(-self.count // self.fields)
        padded = np.zeros((each * self.fields, vectors.shape[1]), np.int64)
        padded[:self.count] = positive
        self.wide = sum(padded[f * each:(f + 1) * each] << (self.width * f) for f in range(self.fields)).T.astype(np.float64)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products of anchors (rows) and candidates (columns)."""
        sums = ((anchors + self.limit).astype(np.float64) @ self.wide).astype(np.int64)
        fields = np.concatenate([sums >> (self.width * f) & ((1 << self.width) - 1) for f in range(self.fields)], axis=1)[:, :self.count]
        return fields - self.added - self.bias * anchors.sum(1)[:, None]


def firsts(group: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Places of each group's ``count`` highest scores, highest first; of equal ones, the earliest."""
    order = np.lexsort([-score, group])
    return order[np.arange(len(order)) - np.searchsorted(group[order], group[order]) < count]


def _complete(key: Column, label: Column, vector: Column) -> Column:
    numbers = F.transform(vector, lambda x: x.cast("double"))
    return key.isNotNull() & label.isNotNull() & F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives within a margin.

    An anchor's ``positives`` are the rows of its label with the highest scores,
    itself apart.  A positive's ``negatives`` are the best rows of other labels
    that score from ``lowest`` to ``highest`` percent of it: nearer ones may be
    unlabelled positives.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of the vectors with each component x taken as
    floor(``scale`` * x); equal scores rank by key.  Rows without a key or label,
    or whose vector is null or holds null, NaN or infinite numbers, take no part.
    Rows with an anchor's key are not its positives or negatives.  Other repeated
    rows count each; of several anchors with one key, the smallest counts.
    Positives without negatives have no rows.  Other columns aren't read.
    """
    kinds = rows.select(F.col(key).alias("key"), F.col(label).alias("label"))
    kind, label_kind = (f.dataType.simpleString() for f in kinds.schema)

    def integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = np.floor(scale * matrix(batch.column("vector")))
                if np.abs(values).max(initial=0) >= 1 << 31:
                    raise ValueError("a component is too large for this scale")
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array([v.tobytes() for v in values.astype(np.int32)], pa.binary())], ["key", "label", "data"])

    def packed(df: DataFrame) -> DataFrame:
        used = df.where(_complete(F.col(key), F.col(label), F.col(vector)))
        return used.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")).mapInArrow(integers, f"key {kind}, label {label_kind}, data binary")

    index = stored(packed(rows), "labelled-vectors")
    asked = stored(packed(anchors).groupBy("key").agg(F.min(F.struct("label", "data")).alias("row")).select("key", "row.*"), "anchors")
    # Larger tables have larger cells, so that fewer copies of each row are sent.
    blocks = [max(1, -(-n // int(np.clip(n / 8, 1024, most)))) for n, most in ((index.count(), ROWS), (asked.count(), ANCHORS))]

    def cells(questions: DataFrame) -> DataFrame:
        """Every anchor meets every row in one cell; ``goals`` is null for rows."""
        own = lambda b: F.pmod(F.xxhash64(F.lit(3), "key"), F.lit(blocks[b]))
        each = lambda b: F.explode(F.sequence(F.lit(0), F.lit(blocks[b] - 1)))
        sides = (index.withColumn("a", own(0)).withColumn("b", each(1)).withColumn("goals", F.lit(None).cast("array<long>"))
                 .unionByName(questions.withColumn("b", own(1)).withColumn("a", each(0))))
        return sides.select(F.xxhash64("a", "b").alias("cell"), "key", "label", "data", "goals")

    def compared(choose):
        """Calls ``choose`` for some anchors of a cell at a time: with their scores, whether labels agree, and their goals."""
        def run(batch: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
            found = [batch.iloc[:0][["key"]].assign(other=batch["key"].iloc[:0], place=0, score=0)]
            for start, stop in zip(starts, starts[1:]):
                cell = batch.iloc[start:stop].sort_values("key")
                asking = cell["goals"].notna().to_numpy()
                if asking.all() or not asking.any():
                    continue
                keys, labels = cell["key"].to_numpy(), pd.factorize(cell["label"])[0]
                vectors = np.frombuffer(b"".join(cell["data"]), np.int32).reshape(len(cell), -1).astype(np.int64)
                candidates = Packed(vectors[~asking], int(np.abs(vectors[asking]).max(initial=0)))
                goals = cell["goals"].to_numpy()
                for some in np.array_split(np.flatnonzero(asking), -(-int(asking.sum()) * candidates.count // 4_000_000)):
                    scores = candidates.scores(vectors[some])
                    other = keys[some][:, None] != keys[~asking][None, :]
                    anchor, place, row = choose(scores, labels[some][:, None] == labels[~asking][None, :], other, goals[some])
                    found.append(pd.DataFrame({"key": keys[some[anchor]], "other": keys[~asking][row], "place": place, "score": scores[anchor, row]}))
            return pd.concat(found, ignore_index=True)
        return run

    def nearest(scores, same, other, goals):
        fit = np.where(same & other, scores, np.iinfo(np.int64).min)
        if fit.shape[1] > positives:
            least = np.partition(fit, fit.shape[1] - positives, axis=1)[:, -positives, None]
            fit[fit < least] = np.iinfo(np.int64).min
        anchor, row = np.nonzero(fit > np.iinfo(np.int64).min)
        best = firsts(anchor, scores[anchor, row], positives)
        return anchor[best], np.zeros(len(best), np.int64), row[best]

    def within_margin(scores, same, other, goals):
        many = np.array([len(g) for g in goals])
        goal, of = np.concatenate(goals).astype(np.int64), np.repeat(np.arange(len(goals)), many)
        place = np.arange(len(goal)) - np.repeat(np.cumsum(many) - many, many)
        low, high = -(-lowest * goal // 100), highest * goal // 100
        least = np.full(len(goals), np.iinfo(np.int64).max)
        np.minimum.at(least, of, low)
        anchor, row = np.nonzero((scores >= least[:, None]) & ~same & other)
        score = scores[anchor, row]
        order = np.lexsort([-score, anchor])
        anchor, row, score = anchor[order], row[order], score[order]
        # Anchors ascend and scores descend, so a single number orders both.
        top, span = int(scores.max(initial=0)), int(np.ptp(scores)) + 1 if scores.size else 1
        first = np.searchsorted(anchor * span + (top - score), of * span + np.clip(top - high, 0, span))
        at = first[:, None] + np.arange(negatives)
        inside = at < len(anchor)
        at[~inside] = 0
        if len(anchor):
            inside &= (anchor[at] == of[:, None]) & (score[at] >= low[:, None]) & (score[at] <= high[:, None])
        goal, at = np.nonzero(inside)[0], at[inside]
        return anchor[at], place[goal], row[at]

    found = f"key {kind}, other {kind}, place long, score long"
    best = lambda *by: Window.partitionBy(*by).orderBy(F.col("score").desc(), "other")
    chosen = stored(map_groups(cells(asked.withColumn("goals", F.expr("cast(array() as array<long>)"))), "cell", compared(nearest), found)
                    .withColumn("place", F.row_number().over(best("key")).cast("long") - 1).where(F.col("place") < positives), "positives")
    goals = chosen.groupBy("key").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p["score"]).alias("goals"))
    mined = (map_groups(cells(asked.join(goals, "key")), "cell", compared(within_margin), found)
             .withColumn("rank", F.row_number().over(best("key", "place"))).where(F.col("rank") <= negatives))
    named = chosen.select("key", "place", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return mined.join(named, ["key", "place"]).select(F.col("key").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
                                                      "positive_score", F.col("score").alias("negative_score"))
