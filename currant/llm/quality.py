"""A quality classifier that learns from document labels which passages matter.

Attention-based multiple-instance learning: every passage of a text is encoded,
a gated attention layer weighs the passages, and the weighted sum of their
encodings gives the score.  So one bad passage can decide over a long text,
although labels are for whole documents only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from currant.llm.encoding import parts
from currant.llm.shingles import word_hashes
from currant.llm.tables import unused
from currant.llm.training import Adam

#: Labelled documents that the model learns from at most, those with the lowest hashes.
SAMPLE = 4096
#: A passage is a line, or so many characters of a longer one.
PASSAGE = 1000
ENCODED, GATES = 24, 16

# Classes of bytes: each ASCII sign is one of its own; then letters, digits, white space, control characters and the rest.
KINDS = np.full(256, 36, np.uint8)
KINDS[:32] = 35
KINDS[[ord(c) for c in " \t\n\r"]] = 34
KINDS[[ord(c) for c in "0123456789"]] = 33
KINDS[ord("a"):ord("z") + 1] = 32
SIGNS = [code for code in range(33, 127) if not chr(code).isalnum()]
KINDS[SIGNS] = np.arange(len(SIGNS))
UPPER = 37
KINDS[ord("A"):ord("Z") + 1] = UPPER
FEATURES = UPPER + 4


def passages(text: str) -> list[str]:
    """The lines of a text, long ones in pieces; an empty text is one empty passage."""
    return [line[i:i + PASSAGE] for line in text.split("\n") for i in range(0, len(line), PASSAGE)] or [""]


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages begin (and the last ones end).

    They are the shares of the byte classes, the share of words that repeat the
    one before, and the length of words and passage; none depends on a language's words."""
    split = [passages(t) for t in texts]
    flat = [p for some in split for p in some]
    encoded = [p.encode("utf-8", "replace") for p in flat]
    sizes = np.array([len(e) for e in encoded])
    row = np.repeat(np.arange(len(flat)), sizes)
    kinds = KINDS[np.frombuffer(b"".join(encoded), np.uint8)]
    counts = np.bincount(row * (UPPER + 1) + kinds, minlength=len(flat) * (UPPER + 1)).reshape(len(flat), -1)
    hashes, begin = word_hashes(flat)
    words = np.diff(begin)
    same = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])  # same[i]: repeats among the first i words
    repeats = np.where(words > 1, same[begin[1:]] - same[np.minimum(begin[:-1] + 1, begin[1:])], 0)
    values = np.sqrt(np.column_stack([
        counts / np.maximum(sizes, 1)[:, None], repeats / np.maximum(words, 1), np.minimum(sizes / np.maximum(words, 1) / 20, 4),
        np.log1p(sizes) / 7]))
    return values.astype(np.float32), np.concatenate([[0], np.cumsum([len(p) for p in split])])


class Model:
    """Weights of the encoder, the attention's two gated layers and the output."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        shapes = [(FEATURES, ENCODED), (ENCODED,), (ENCODED, GATES), (ENCODED, GATES), (GATES,), (ENCODED,), (1,)]
        self.weights = [(random.normal(size=s) / np.sqrt(s[0]) * (len(s) > 1 or s == (GATES,))).astype(np.float32) for s in shapes]

    def _forward(self, x: np.ndarray, begin: np.ndarray) -> tuple:
        encode, bias, tanh_side, gate_side, attend, output, base = self.weights
        row, starts = np.repeat(np.arange(len(begin) - 1), np.diff(begin)), begin[:-1]
        h = np.tanh(x @ encode + bias)
        t, g = np.tanh(h @ tanh_side), 1 / (1 + np.exp(-(h @ gate_side)))
        attention = (t * g) @ attend
        attention = np.exp(attention - np.maximum.reduceat(attention, starts)[row])
        attention /= np.add.reduceat(attention, starts)[row]
        whole = np.add.reduceat(attention[:, None] * h, starts)
        return row, starts, h, t, g, attention, whole, 1 / (1 + np.exp(-np.clip(whole @ output + base, -30, 30)))

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 for every text."""
        return self._forward(*features(texts))[-1].astype(np.float64)

    def gradients(self, x: np.ndarray, begin: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss."""
        _, _, tanh_side, gate_side, attend, output, _ = self.weights
        row, starts, h, t, g, attention, whole, score = self._forward(x, begin)
        error = ((score - labels) / len(labels)).astype(np.float32)
        to_passage = (error[:, None] * output)[row]
        weight = (to_passage * h).sum(1)
        weight = attention * (weight - np.add.reduceat(attention * weight, starts)[row])
        to_t, to_g = weight[:, None] * attend * g * (1 - t * t), weight[:, None] * attend * t * g * (1 - g)
        to_h = (attention[:, None] * to_passage + to_t @ tanh_side.T + to_g @ gate_side.T) * (1 - h * h)
        return [x.T @ to_h, to_h.sum(0), h.T @ to_t, h.T @ to_g, (t * g).T @ weight, whole.T @ error, error.sum(keepdims=True)]


def train(texts: list[str], labels: np.ndarray, epochs: int = 12, seed: int = 0) -> Model:
    """Fit a model.  Without texts it scores everything 0.5."""
    model, random = Model(seed), np.random.default_rng(seed)
    if not texts:
        return model
    some = [features(texts[i:i + 64]) for i in range(0, len(texts), 64)]  # in pieces, to bound the memory
    x = np.concatenate([values for values, _ in some])
    begin = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(ends) for _, ends in some]))])
    adam = Adam(model.weights, 0.01)
    for epoch in range(epochs):
        adam.rate = 0.01 * (1 - epoch / epochs)
        for docs in np.array_split(random.permutation(len(texts)), max(1, len(texts) // 64)):
            sizes = begin[docs + 1] - begin[docs]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            rows = np.repeat(begin[docs] - ends[:-1], sizes) + np.arange(ends[-1])
            adam.step(model.gradients(x[rows], ends, labels[docs]))
    return model


def held_out(key: Column) -> Column:
    """A fixed fifth of the documents, by a hash of the key; they aren't learned from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> Model:
    """Learn from up to ``SAMPLE`` labelled documents outside the held-out part; null labels don't count."""
    known = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & ~held_out(F.col(key)))
             .groupBy(F.col(key).alias("key")).agg(F.min(label).alias("label")).orderBy(F.xxhash64("key"), "key").limit(SAMPLE))
    chosen = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(known), "key")
    rows = chosen.orderBy(F.xxhash64("key"), "key", "text").limit(SAMPLE).select("text", "label").toPandas()
    return train([t or "" for t in rows["text"]], rows["label"].to_numpy(np.float32))


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every whole text; null counts as empty.  Only the two columns are read."""
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in parts(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(at, len(texts)), pa.array(model.scores(texts))], ["key", "score"])

    return source.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def good_documents(docs: DataFrame, model: Model, least: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with the same columns."""
    name = unused(docs, "score")

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [model.scores(texts) for _, texts in parts(batch)]
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0))

    scored = F.arrow_udf(run, "double")
    return docs.withColumn(name, scored(F.col(text).cast("string"))).where(F.col(name) >= least).drop(name)
