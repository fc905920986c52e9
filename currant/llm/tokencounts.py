"""Token counts of documents under a byte-level BPE vocabulary, without their ids.

Documents are reduced to how often each pre-token occurs in them.  Every
distinct pre-token is encoded once, for its number of pieces, and these numbers
go back to the documents by a join.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from currant.llm import pretokens
from currant.llm.encoding import CHARS_AT_ONCE, Places, parts
from currant.llm.tables import stored

#: Tasks for whose documents a pre-token is encoded together; so no row grows with the corpus.
TASKS = 64


def _packed(values: np.ndarray) -> bytes:
    """Small non-negative integers as compressed bytes, after their number."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=4 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _read_vocabulary(path: str) -> tuple[str, list[str]]:
    """The vocabulary file's text and its special strings, longest first."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    content = json.loads(text)
    split = content.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or content.get("normalizer"):
        raise ValueError("only vocabularies that split texts at the byte level, without a normalizer, can be counted by pre-tokens")
    added = content.get("added_tokens") or []
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
        raise ValueError("special tokens that take in their neighbours aren't supported")
    return text, sorted((token["content"] for token in added), key=len, reverse=True)


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``vocabulary`` is a ``.json`` file of the tokenizers library with byte-level
    pre-tokens; a special string inside a text is one token, as by the library's
    default.  One row per input row, repeated keys included; a null text counts
    as empty, with 0 tokens.  Other columns aren't read.
    """
    content, special = _read_vocabulary(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((content, pretokens.class_table()))
    marks = re.compile("|".join(map(re.escape, special)) or r"(?!)")
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block for each batch of documents: its distinct words, and the (document, word) pairs with their numbers."""
        task, number, classes = TaskContext.get().partitionId(), itertools.count(), shared.value[1]
        for batch in batches:
            places, found, marked, sizes = Places(), [], [], []
            for at, texts in parts(batch.column("text")):
                between = [marks.split(t) for t in texts]
                pieces = [(i, piece) for i, some in enumerate(between, at) for t in some for piece in pretokens.pieces(t, CHARS_AT_ONCE)]
                for some in [pieces] if len(texts) > 1 else [[piece] for piece in pieces]:  # a long text comes alone
                    of, flat = zip(*some)
                    cut = pretokens.split(list(flat), classes)
                    bounds, data = cut.starts.tolist(), cut.data
                    words = np.fromiter(map(places.__getitem__, (data[a:b] for a, b in zip(bounds, bounds[1:]))), np.int64, len(bounds) - 1)
                    found.append(np.unique(np.repeat(of, np.diff(cut.first)) << 32 | words, return_counts=True))
                marked += [len(some) - 1 for some in between]
                sizes += [len(t.encode()) for t in texts]
            if not marked:
                continue
            pairs, times = map(np.concatenate, zip(*found))
            order = np.argsort(pairs, kind="stable")
            pairs, times = (pairs[order] >> 32) * max(len(places), 1) + (pairs[order] & 0xFFFFFFFF), times[order]
            one = pa.array([0, len(batch)], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array([task << 32 | next(number)]), pa.ListArray.from_arrays(one, batch.column("key")),
                pa.ListArray.from_arrays(one, pa.array(sizes, pa.int64())), pa.ListArray.from_arrays(one, pa.array(marked, pa.int64())),
                pa.ListArray.from_arrays([0, len(places)], pa.array(list(places), pa.binary()).cast(pa.string())),
                pa.array([_packed(np.diff(pairs, prepend=0))]), pa.array([_packed(times)])],
                ["block", "keys", "sizes", "marked", "words", "pairs", "times"])

    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(shared.value[0])
        for batch in batches:
            yield pd.Series([len(e.ids) for e in tokenizer.encode_batch(batch.tolist(), add_special_tokens=False)], dtype="int32")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, sizes, marked, numbers = (batch.column(c)[row].values for c in ("keys", "sizes", "marked", "numbers"))
                count = np.zeros(0 if numbers is None else len(numbers), np.int64)
                if len(count):
                    count[numbers.field("at").to_numpy()] = numbers.field("pieces").to_numpy()
                pairs = np.cumsum(_unpacked(batch.column("pairs")[row].as_py()))
                times = _unpacked(batch.column("times")[row].as_py())
                width = max(len(count), 1)
                totals = np.bincount(pairs // width, count[pairs % width] * times, len(keys)) if len(pairs) else np.zeros(len(keys))
                yield pa.RecordBatch.from_arrays([keys, sizes, pa.array(totals.astype(np.int64) + marked.to_numpy())], ["key", "n_bytes", "n_tokens"])

    blocks = stored(source.mapInArrow(frequencies, f"block long, keys array<{kind}>, sizes array<long>, marked array<long>, words array<string>, pairs binary, times binary"), "word-frequencies")
    # The places of a frequent word are spread over several rows, each for the blocks of TASKS tasks.
    some = F.floor(F.shiftright("block", 32) / TASKS)
    places = (blocks.select("block", F.posexplode("words").alias("at", "word"))
              .groupBy("word", some.alias("tasks")).agg(F.collect_list(F.struct("block", "at")).alias("places")))
    counted = places.select("places", F.pandas_udf(pieces, "int")("word").alias("pieces"))
    numbers = (counted.select(F.explode("places").alias("place"), "pieces")
               .groupBy(F.col("place.block").alias("block")).agg(F.collect_list(F.struct("place.at", "pieces")).alias("numbers")))
    joined = blocks.drop("words").join(numbers, "block", "left").select("keys", "sizes", "marked", "numbers", "pairs", "times")
    return joined.mapInArrow(summed, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
