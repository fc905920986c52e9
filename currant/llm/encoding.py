"""Byte-level BPE: texts to token ids and back.

Texts are cut into pre-tokens by ``pretokens.split``; each distinct pre-token's
pairs are merged once and kept in a cache, and the ids of a batch are gathered
from it.  Decoding gathers every id's bytes through an offset table.
"""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from currant.llm import pretokens

CHARS_AT_ONCE = 1_000_000
CACHED_WORDS = 400_000
LONG_WORD = 200
NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: base64 of a token's bytes, a blank and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """The merge rules of a vocabulary: any two tokens whose bytes together make a token, which is its own rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = sorted((left << 32 | right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                       if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None)
        self.pairs, self.results = np.array([*pairs, (NEVER, NEVER)], np.int64).T.copy()
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def together(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.results[at], NEVER)

    def merged(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of every word, all words a merge further in each step: the
        two neighbours with the lowest rank, the leftmost of equals."""
        out: list = [None] * len(words)
        short = []
        for i, word in enumerate(words):
            if (rank := self.ranks.get(word)) is not None:
                out[i] = np.array([rank])
            elif len(word) > LONG_WORD:
                out[i] = np.array(merged_long(word, self.ranks))
            else:
                short.append(i)
        if not short:
            return out
        lengths = np.array([len(words[i]) for i in short])
        word = np.repeat(np.arange(len(short)), lengths)
        token = self.of_byte[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        rank = self.together(token, np.append(token[1:], 0))  # of a part and the next one of its word
        rank[np.append(word[1:] != word[:-1], True)] = NEVER
        while len(word):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(word)))
            for k in np.flatnonzero(lowest == NEVER).tolist():
                out[short[word[starts[k]]]] = token[starts[k]:starts[k] + sizes[k]]
            at = np.flatnonzero((rank == np.repeat(lowest, sizes)) & (rank < NEVER))
            at = at[np.concatenate([[True], word[at[1:]] != word[at[:-1]]])] if len(at) else at
            token[at] = rank[at]
            keep = np.repeat(lowest < NEVER, sizes)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            at = place[at]
            word, token, rank = word[keep], token[keep], rank[keep]
            for i in (at, at[at > 0] - 1):
                last = np.append(word, -1)[i + 1] != word[i]
                rank[i] = np.where(last, NEVER, self.together(token[i], np.append(token, 0)[i + 1]))
        return out


def merged_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for one long run of letters or signs, with a heap: its time doesn't grow with the length's square."""
    end = list(range(1, len(word) + 1))  # end[i]: where the part that starts at i ends; 0 once merged away
    before = list(range(-1, len(word) - 1))
    pairs = [(rank, i, i + 2) for i in range(len(word) - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, i, stop = heapq.heappop(pairs)
        middle = end[i]
        if not middle or middle == len(word) or end[middle] != stop:
            continue  # one of the two parts has changed
        end[i], end[middle] = stop, 0
        if stop < len(word):
            before[stop] = i
            if (rank := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(pairs, (rank, i, end[stop]))
        if (left := before[i]) >= 0 and (rank := ranks.get(word[left:stop])) is not None:
            heapq.heappush(pairs, (rank, left, stop))
    return [ranks[word[i:stop]] for i, stop in enumerate(end) if stop]


class Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        k = self[word] = len(self)
        return k


class Encoder:
    """Encodes batches of texts; keeps the ids of about ``CACHED_WORDS`` pre-tokens between batches."""

    def __init__(self, ranks: dict[bytes, int], classes: np.ndarray):
        self.merges, self.classes = Merges(ranks), classes
        self.forget()

    def forget(self) -> None:
        self.place = Places()
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)  # ends[k + 1]: where the ids of word k end

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin (and the last ones end)."""
        if max(map(len, texts), default=0) <= 2 * CHARS_AT_ONCE:
            return self._encode(texts)
        ids = [np.concatenate([self._encode([piece])[0] for piece in pretokens.pieces(text, CHARS_AT_ONCE)]) for text in texts]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.place) > CACHED_WORDS:
            self.forget()
        cut = pretokens.split(texts, self.classes)
        bounds, data, known = cut.starts.tolist(), cut.data, len(self.place)
        which = np.fromiter(map(self.place.__getitem__, (data[a:b] for a, b in zip(bounds, bounds[1:]))), np.int64, len(bounds) - 1)
        if len(self.place) > known:
            new = self.merges.merged(list(itertools.islice(self.place, known, None)))
            self.ids = np.concatenate([self.ids, *new]).astype(np.int32)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in new])])
        ids, ends = gathered(self.ids, self.ends, which)
        return ids, ends[cut.first]


def gathered(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[ends[k]:ends[k + 1]]`` for all k in ``which``, joined, and where each begins."""
    lengths = ends[which + 1] - ends[which]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    joined = np.empty(starts[-1], values.dtype)
    for a in range(0, len(which), CHARS_AT_ONCE):
        b = min(a + CHARS_AT_ONCE, len(which))
        joined[starts[a]:starts[b]] = values[np.repeat(ends[which[a:b]] - starts[a:b], lengths[a:b]) + np.arange(starts[a], starts[b])]
    return joined, starts


def parts(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """A text column in runs of whole texts of about ``CHARS_AT_ONCE`` bytes, null as empty, each with its offset."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHARS_AT_ONCE, "right")))
        yield start, [t or "" for t in column.slice(start, stop - start).to_pylist()]
        start = stop


class Decoder:
    """The bytes of every id, one after the other, with an offset table."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all texts, where each text begins (and the last one ends), and each token's offset in its text."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.ends) - 1):
            raise ValueError("an id is outside the vocabulary")
        data, offsets = gathered(self.data, self.ends, ids.astype(np.int64))
        places = offsets[starts]
        return data, places, offsets[:-1] - np.repeat(places[:-1], np.diff(starts))


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.astype(np.int32)))


def _texts(places: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)])


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: columns ``key``, ``ids`` and ``offsets``.

    ``offsets`` holds the byte at which each token begins in the UTF-8 text, so
    a run of ids can be traced to its passage.  With ``decoded``, the binary
    column of that name holds what the ids decode to, for a check of the round
    trip.  One row per input row, repeated keys included; a null text counts as
    empty and has no ids.  Columns other than the two named aren't read.  No text
    is taken for a special token.
    """
    shared = docs.sparkSession.sparkContext.broadcast((read_ranks(ranks_path), pretokens.class_table()))
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, classes = shared.value
        encoder, decoder = Encoder(ranks, classes), Decoder(ranks)
        for batch in batches:
            for at, texts in parts(batch.column("text")):
                ids, starts = encoder.encode(texts)
                data, places, offsets = decoder.decode(ids, starts)
                columns = {"key": batch.column("key").slice(at, len(texts)), "ids": _lists(starts, ids), "offsets": _lists(starts, offsets)}
                yield pa.RecordBatch.from_pydict(columns | ({"decoded": _texts(places, data)} if decoded else {}))

    schema = f"key {kind}, ids array<int>, offsets array<int>" + ", decoded binary" * decoded
    return source.mapInArrow(run, schema).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and the binary column ``decoded``: what each row's ids stand for.

    Null ids count as none.  An id outside the vocabulary raises an error."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    source = encoded.select(F.col(key).alias("key"), F.coalesce(F.col(ids), F.expr("cast(array() as array<int>)")).alias("ids"))
    kind = source.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                lists = some.column("ids")
                starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                data, places, _ = decoder.decode(lists.flatten().to_numpy(), starts)
                yield pa.RecordBatch.from_pydict({"key": some.column("key"), "decoded": _texts(places, data)})

    return source.mapInArrow(run, f"key {kind}, decoded binary").withColumnRenamed("key", key)
