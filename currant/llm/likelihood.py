"""Scores documents by a masked pseudo-likelihood.

Every word is predicted from the words on both sides of it by a small window
network, and the log-probabilities are summed.  The words are the leaves of a
Huffman tree, and the network predicts the branch taken at every node on the way
to the word, so that each word costs a few small choices and probabilities still
sum to one.  It learns from all documents: tasks train copies of it side by
side, and what they changed is averaged after each round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from currant.llm.encoding import parts
from currant.llm.shingles import AT_ONCE, pieces, word_hashes
from currant.llm.tables import map_groups, stored
from currant.llm.training import Adam

#: Words with a number of their own: at least so many, and more with the square root of the corpus' length.
WORDS, GROWTH = 1 << 15, 8
#: Length of the vectors, neighbours on each side, and branches of a node.
WIDTH, SIDE, BRANCHES = 32, 2, 32
#: Each document is learned from in one round.  The first ones are short, so that the copies start alike; sixteenths of the documents.
ROUNDS = ((0, 1), (1, 4), (4, 16))
#: A copy learns from about so many words, and so many for each one of the vocabulary: what the copies write stays in proportion to the corpus.
SHARE, SHARE_EACH = 1 << 20, 64
#: Words of one training step at most, and weights that are averaged together.
STEP, CHUNK = 1 << 14, 1 << 15
#: Steps that are scored together: with more words at each node, fewer vectors are read for each word.
SCORED = 4
#: Rows that are multiplied at once: so few that BLAS starts no threads for them, as each task has one core.
BLOCK = 256
#: Heights of blocks for nodes with fewer rows.
HEIGHTS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, BLOCK])
#: Rows and nodes that are treated together: about as many as a core's cache holds.
PART, NODES = 8 * BLOCK, 64
#: Positions of the window but for the word itself.
NEIGHBOURS = [i for i in range(2 * SIDE + 1) if i != SIDE]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (a hash) and ``times`` for every word of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [some[2 * SIDE if more else 0:] for _, texts in parts(batch.column(0)) for some, _, more, _ in _hashed(texts)]
            found, times = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))], ["word", "times"])

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _hashed(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, bool, bool]]:
    """The texts' hashed words, where each text begins, and whether words come before and after these.

    A long text comes alone and in pieces; each begins with the last ``2 * SIDE`` words of the one before."""
    if len(texts) > 1 or len(texts[0]) <= AT_ONCE:
        # Few texts at a time, so that what is hashed stays in a core's cache.
        found = [word_hashes(texts[i:i + 64]) for i in range(0, len(texts), 64)]
        before = np.cumsum([0, *(len(hashes) for hashes, _ in found)])
        begin = [first[:-1] + words for (_, first), words in zip(found, before)]
        yield np.concatenate([hashes for hashes, _ in found]), np.concatenate([*begin, before[-1:]]), False, False
        return
    before, last = False, None
    for piece in pieces(texts[0], AT_ONCE):
        if last is not None:
            yield *word_hashes([last]), before, True
            before = True
        last = piece
    yield *word_hashes([last or ""]), before, False


@dataclass
class Vocabulary:
    """Numbers of words and their ways through the tree.  Frequent words have a leaf each; the others share the rest by hash."""

    words: np.ndarray
    numbers: np.ndarray
    others: int
    nodes: np.ndarray
    branches: np.ndarray
    shares: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, times: np.ndarray, other_words: np.ndarray, other_times: np.ndarray) -> Vocabulary:
        """From the frequent words, and how many others share each further leaf and occur under it."""
        nodes, branches, shares = _tree(np.concatenate([times, np.maximum(other_times, 1)]).astype(np.float64))
        # Numbered from left to right, so that the words below each node follow each other.
        across = np.lexsort(branches[::-1])
        numbers = np.argsort(across)
        order = np.argsort(words)
        part = -np.log(np.concatenate([np.ones(len(times)), np.maximum(other_words, 1)]))
        return cls(words[order], np.concatenate([numbers[:len(words)][order], numbers[len(words):]]).astype(np.int32), len(other_times),
                   nodes[:, across], branches[:, across], shares, part[across])

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hashed word."""
        other = len(self.words) + (hashes & np.uint64(self.others - 1)).astype(np.int64)
        if len(self.words):
            # Searching in ascending order is several times as fast.
            order, at = np.argsort(hashes), np.empty(len(hashes), np.int64)
            at[order] = np.minimum(np.searchsorted(self.words, hashes[order]), len(self.words) - 1)
            other = np.where(self.words[at] == hashes, at, other)
        return self.numbers[other]

    def streams(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The texts' words by number, and where each text begins and the last one ends.

        ``SIDE`` places before and after every text are only context, as are the
        words that a piece of a long text repeats: these hold ``~number``."""
        for hashes, begin, before, after in _hashed(texts):
            stream = np.full(len(hashes) + 2 * SIDE * (len(begin) - 1), ~len(self.parts), np.int32)
            stream[np.arange(len(hashes)) + np.repeat(np.arange(len(begin) - 1) * 2 * SIDE + SIDE, np.diff(begin))] = self.number(hashes)
            if before:
                stream = _edged(stream[SIDE:], True, False)
            if after:
                stream = _edged(stream[:-SIDE], False, True)
            yield stream, begin + 2 * SIDE * np.arange(len(begin)) if len(begin) > 2 else np.array([0, len(stream)])


def _tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Huffman tree of the counts: node and branch of every leaf at each level (node -1 below the leaf), and the log-share of each branch."""
    size = len(counts)
    first = (size - 2) % (BRANCHES - 1) + 2 if size > 1 else 1
    root = size + (size - first) // (BRANCHES - 1)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].tolist() + [0.0] * (root + 1 - size)
    parent, branch, leaf, node = [root] * (root + 1), [0] * (root + 1), 0, size
    for new in range(size, root + 1):
        for i in range(first if new == size else BRANCHES):
            if leaf < size and (node == new or weights[leaf] <= weights[node]):
                child, leaf = leaf, leaf + 1
            else:
                child, node = node, node + 1
            parent[child], branch[child] = new, i
            weights[new] += weights[child]
    depth = [0] * (root + 1)
    for child in range(root - 1, -1, -1):
        depth[child] = depth[parent[child]] + 1
    parent, branch, depth, weights = map(np.array, (parent, branch, depth, weights))
    shares = np.full((root + 1 - size, BRANCHES), -1e9, np.float32)
    shares[parent[:root] - size, branch[:root]] = np.log(weights[:root] / weights[parent[:root]])
    nodes, branches = np.full((depth[:size].max(), size), -1, np.int32), np.zeros((depth[:size].max(), size), np.int32)
    leaves, at = order, np.arange(size)
    while len(at):
        nodes[depth[at] - 1, leaves], branches[depth[at] - 1, leaves] = parent[at] - size, branch[at]
        below = parent[at] != root
        leaves, at = leaves[below], parent[at][below]
    return nodes, branches, shares


def _edged(stream: np.ndarray, left: bool, right: bool) -> np.ndarray:
    """A copy in which the first or last ``SIDE`` places are only context."""
    stream = stream.copy()
    for edge in [stream[:SIDE]] * left + [stream[-SIDE:]] * right:
        edge[edge >= 0] = ~edge[edge >= 0]
    return stream


def _run(stream: np.ndarray, at: int, size: int) -> np.ndarray:
    """``size`` places of a stream with their context, filled up to whole blocks."""
    some = _edged(stream[at - SIDE:at + size + SIDE], True, True)
    return np.concatenate([some, np.full(-len(some) % BLOCK, ~0, np.int32)])


def _blocks(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, BLOCK, rows.shape[1])


class Network:
    """Embeddings of the neighbours, weighted by position, a hidden layer, and a vector for each branch of the tree.

    Before it has learned anything, words have their shares of the corpus."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = [(random.normal(size=(len(vocabulary.parts) + 1, WIDTH)) * 0.1).astype(np.float32),
                        np.zeros((len(vocabulary.shares), BRANCHES, WIDTH), np.float32),
                        np.ones((2 * SIDE + 1, WIDTH), np.float32), (random.normal(size=(WIDTH, WIDTH)) / np.sqrt(WIDTH)).astype(np.float32), np.zeros(WIDTH, np.float32)]
        self.weights[2][SIDE] = 0  # a word doesn't see itself

    def copy(self) -> Network:
        """One that can be trained apart from this."""
        other = Network.__new__(Network)
        other.weights = [w.copy() for w in self.weights]
        return other

    def hidden(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is seen at every place and ``SIDE`` more on both ends, its weighted sum around each place, and the hidden layer there."""
        embedding, _, position, inner, bias = self.weights
        seen = np.zeros((len(numbers) + 2 * SIDE, WIDTH), np.float32)
        seen[SIDE:-SIDE] = embedding.take(numbers, 0)
        summed, hidden = np.empty((2, len(numbers), WIDTH), np.float32)
        for at in range(0, len(numbers), PART):
            some = summed[at:at + PART]
            np.multiply(seen[at:at + len(some)], position[0], out=some)
            for i in NEIGHBOURS[1:]:
                some += seen[at + i:at + i + len(some)] * position[i]
            inside = (_blocks(some) @ inner).reshape(-1, WIDTH)
            inside += bias
            np.tanh(inside, out=hidden[at:at + PART])
        return seen, summed, hidden

    def log_probabilities(self, stream: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """Of each word of a stream between its neighbours; 0 where a place is only context."""
        found = np.zeros(len(stream))
        for at in range(SIDE, len(stream) - SIDE, SCORED * STEP):
            run = _run(stream, at, SCORED * STEP)
            hidden = self.hidden(np.maximum(run, ~run))[2]
            rows = np.argsort(run)[np.count_nonzero(run < 0):]
            some = vocabulary.parts[run[rows]]
            for choice in choices(vocabulary, self.weights[1], run[rows], hidden.take(rows, 0)):
                some[choice.rows] += choice.scores - np.log(choice.sums)
            found[at - SIDE + rows] = some
        return found


@dataclass
class Choice:
    """The branches that some words take at one level.

    Each node has a block of rows, or one node has all blocks, and more may
    follow unless this is the ``last`` choice there.  What is left of a block
    repeats the node's last row; ``spare`` tells where."""

    rows: np.ndarray
    spare: np.ndarray
    branches: np.ndarray
    nodes: np.ndarray
    hidden: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray
    powers: np.ndarray
    sums: np.ndarray
    last: bool


def choices(vocabulary: Vocabulary, vectors: np.ndarray, numbers: np.ndarray, hidden: np.ndarray) -> Iterator[Choice]:
    """The choices at every level for words in ascending order; all those at one node come together."""
    for level_nodes, level_branches in zip(vocabulary.nodes, vocabulary.branches):
        nodes = level_nodes.take(numbers)
        firsts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]])[:len(nodes)])
        sizes = np.diff(firsts, append=len(nodes))[nodes[firsts] >= 0]
        firsts = firsts[nodes[firsts] >= 0]
        if not len(firsts):
            return
        level = level_branches.take(numbers)
        for some, height, at, last in _alike(sizes):
            first, size = firsts[some, None], sizes[some, None]
            rows = (first + np.minimum(at, size - 1)).reshape(-1, height)
            of_block = nodes[first[:, 0]]
            held, own, branches = hidden.take(rows, 0), vectors[of_block], level.take(rows)
            scores = held @ own.transpose(0, 2, 1)
            # Within these limits no power overflows, and no sum of powers vanishes.
            np.clip(scores, -40, 40, out=scores)
            scores += vocabulary.shares[of_block][:, None]
            chosen = scores.reshape(-1).take(np.arange(0, scores.size, BRANCHES).reshape(rows.shape) + branches)
            powers = np.exp(scores, out=scores)
            yield Choice(rows, (at >= size).reshape(rows.shape), branches, of_block, held, own, chosen, powers, powers @ np.ones(BRANCHES, np.float32), last)


def _alike(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, bool]]:
    """Nodes with about equally many rows, the height of their blocks, which of each one's rows to take, and whether these are the last."""
    kinds = np.searchsorted(HEIGHTS, sizes)
    order = np.argsort(kinds, kind="stable")
    ends = np.searchsorted(kinds[order], np.arange(len(HEIGHTS)), "right").tolist()
    for height, start, end in zip(HEIGHTS.tolist(), [0, *ends], ends):
        together = min(NODES, PART // height)
        for at in range(start, end, together):
            yield order[at:min(at + together, end)], height, np.arange(height), True
    for node in order[ends[-1]:]:
        size = int(sizes[node])
        height = -(-size // -(-size // BLOCK))
        for at in range(0, size, PART // BLOCK * height):
            stop = min(at + PART // BLOCK * height, -(-size // height) * height)
            yield np.array([node]), height, np.arange(at, stop), stop >= size


def _sums(rows: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sum of every run of rows.  Most runs are short; ``np.add.reduceat`` is slow for these."""
    sizes = np.diff(firsts, append=len(rows))
    found = rows[firsts]
    for i in range(1, 8):
        some = np.flatnonzero((sizes > i) & (sizes <= 8))
        found[some] += rows[firsts[some] + i]
    for k in np.flatnonzero(sizes > 8).tolist():
        found[k] = rows[firsts[k]:firsts[k] + sizes[k]].sum(0)
    return found


class Learner:
    """Trains a network in place, on one stream after the other."""

    def __init__(self, network: Network, vocabulary: Vocabulary):
        self.network, self.vocabulary, self.learned = network, vocabulary, 0
        self.adam = Adam(network.weights[2:], 0.003)
        self.squares = np.full(len(network.weights[0]), 1e-6, np.float32)
        self.branch_squares = np.full(network.weights[1].shape[:2], 0.1, np.float32)

    def learn(self, stream: np.ndarray) -> None:
        """One pass over the words, at first in small steps."""
        at = SIDE
        while at < len(stream) - SIDE:
            size = min(STEP, 256 + self.learned // 16)
            self._step(_run(stream, at, size))
            at += size
            self.learned += size

    def gradients(self, run: np.ndarray, use: Callable[[tuple[np.ndarray, np.ndarray]], None] | None = None) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, list[np.ndarray]]:
        """Of the summed negative log-probability: nodes with the steps of their vectors, every place's embedding, and the other weights.

        ``use`` takes the nodes' steps one by one instead; no node comes twice, or is read again."""
        embedding, vectors, position, inner, _ = self.network.weights
        seen, summed, hidden = self.network.hidden(np.maximum(run, ~run))
        rows = np.argsort(run)[np.count_nonzero(run < 0):]
        to_rows, of_nodes, held = np.zeros((len(rows), WIDTH), np.float32), [], 0
        for choice in choices(self.vocabulary, vectors, run[rows], hidden.take(rows, 0)):
            error = choice.powers
            error *= (1 / choice.sums)[:, :, None]
            error.reshape(-1)[np.arange(0, error.size, BRANCHES) + choice.branches.ravel()] -= 1
            to_rows[choice.rows] += error @ choice.vectors
            error[choice.spare] = 0
            change = error.transpose(0, 2, 1) @ choice.hidden
            if len(change) > len(choice.nodes):
                change = change.sum(0, keepdims=True)
            change += held
            held = 0 if choice.last else change
            if choice.last:
                (use or of_nodes.append)((choice.nodes, change))
        back = np.zeros_like(hidden)
        back[rows] = to_rows
        to_seen, to_position, to_inner = np.zeros_like(seen), np.zeros_like(position), np.zeros_like(inner)
        for at in range(0, len(run), PART):
            some, here = back[at:at + PART], hidden[at:at + PART]
            some *= 1 - here * here
            to_inner += (_blocks(summed[at:at + PART]).transpose(0, 2, 1) @ _blocks(some)).sum(0)
            to_sum = (_blocks(some) @ inner.T).reshape(-1, WIDTH)
            for i in NEIGHBOURS:
                there = slice(at + i, at + i + len(some))
                to_seen[there] += to_sum * position[i]
                to_position[i] += np.einsum("nw,nw->w", to_sum, seen[there])
        return of_nodes, to_seen[SIDE:-SIDE], [to_position, to_inner, back.sum(0)]

    def _move(self, step: tuple[np.ndarray, np.ndarray]) -> None:
        """Change the vectors of some nodes."""
        nodes, change = step
        squares = self.branch_squares[nodes] + change * change @ np.full(WIDTH, 1 / WIDTH, np.float32)
        self.branch_squares[nodes] = squares
        change *= (0.1 / np.sqrt(squares))[:, :, None]
        self.network.weights[1][nodes] -= change

    def _step(self, run: np.ndarray) -> None:
        if (run < 0).all():
            return
        _, to_seen, rest = self.gradients(run, self._move)
        # The steps of every neighbour, added up.
        near = np.maximum(run, ~run)
        order = np.argsort(near)
        firsts = np.flatnonzero(np.diff(near[order], prepend=-1))
        words, change = near[order][firsts], _sums(to_seen.take(order, 0), firsts)
        self.squares[words] += np.einsum("nw,nw->n", change, change) / WIDTH
        change *= (0.05 / np.sqrt(self.squares[words]))[:, None]
        self.network.weights[0][words] -= change
        self.adam.step([step / np.float32(np.count_nonzero(run >= 0)) for step in rest])


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The vocabulary, and the number of words in the corpus."""
    often = counts.groupBy("times").agg(F.count("*").alias("words")).toPandas().sort_values("times", ascending=False)
    total = int((often["times"] * often["words"]).sum())
    size = max(WORDS, int(GROWTH * total ** 0.5))
    full = often["words"].cumsum() <= size
    # All words of the highest frequencies, and of the next one those with the lowest hashes that fit.
    edge = int(often["times"][~full].max()) if not full.all() else 0
    next_ones = counts.where(F.col("times") == edge).orderBy("word").limit(size - int(often["words"][full].sum())).toPandas() if edge else counts.limit(0).toPandas()
    last = int(next_ones["word"].max()) if len(next_ones) else -1 << 63
    top = pd.concat([counts.where(F.col("times") > edge).toPandas().sort_values(["times", "word"], ascending=[False, True]), next_ones])
    others = 1 << (size // 4).bit_length() - 1 if edge else 1
    rare = (counts.where((F.col("times") < edge) | (F.col("times") == edge) & (F.col("word") > last)).groupBy(F.col("word").bitwiseAND(others - 1).alias("place"))
            .agg(F.count("*").alias("words"), F.sum("times").alias("times")).toPandas())
    shared = np.zeros((2, others), np.int64)
    shared[:, rare["place"].to_numpy(np.int64)] = rare["words"], rare["times"]
    return Vocabulary.of(top["word"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy(np.int64), *shared), total


def _averaged(changes: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """The mean change of every weight over the copies that changed it."""
    found = []
    for start, stop in zip(starts, starts[1:]):
        total, copies = np.float32(0), np.float32(0)
        for change in changes["change"].iloc[start:stop]:
            some = np.frombuffer(change, np.float16).astype(np.float32)
            total, copies = total + some, copies + (some != 0)
        found.append((total / np.maximum(copies, 1)).astype(np.float16).tobytes())
    return pd.DataFrame({"place": changes["place"].iloc[starts[:-1]].to_numpy(), "change": found})


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 0) -> tuple[Vocabulary, Network]:
    """Count the words of all documents, and train the network on all of them.

    Which copy of the network learns from a document follows from its key and
    text, and how many copies there are from the number of words: neither the
    cores nor the files matter, except for rows that repeat."""
    vocabulary, total = _vocabulary(stored(count_words(docs, text), "word-counts"))
    network = Network(vocabulary, seed)
    body = F.col(text).cast("string")
    context = docs.sparkSession.sparkContext
    place = F.xxhash64(F.lit(seed), F.col(key).cast("string"), body)
    for first, end in ROUNDS:
        shared = context.broadcast((vocabulary, network))
        copies = max(1, round(total * (end - first) / 16 / max(SHARE, SHARE_EACH * len(vocabulary.parts))))

        def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = shared.value[0]
            for batch in batches:
                places = pd.Series(batch.column("place").to_numpy())
                # Rows that repeat are spread over the copies.
                places = (places // 16 + places.groupby(places).cumcount()).to_numpy()
                for at, texts in parts(batch.column("text")):
                    for stream, begin in vocabulary.streams(texts):
                        some = places[at:at + len(texts)]
                        words = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(4 * begin.astype(np.int64)), pa.py_buffer(stream)])
                        yield pa.RecordBatch.from_arrays([pa.array(some % copies), pa.array(some), words.cast(pa.binary())], ["copy", "place", "words"])

        def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, start = shared.value
            copy, learner = None, None
            for batch in batches:
                of_rows, words = batch.column("copy").to_numpy(), batch.column("words")
                firsts = np.flatnonzero(np.diff(of_rows, prepend=-1)).tolist()
                for i, j in zip(firsts, [*firsts[1:], len(of_rows)]):
                    if of_rows[i] != copy:
                        if learner:
                            yield from _changes(learner.network, start)
                        copy, learner = of_rows[i], Learner(start.copy(), vocabulary)
                    learner.learn(np.frombuffer(b"".join(words.slice(i, j - i).to_pylist()), np.int32))
            if learner:
                yield from _changes(learner.network, start)

        some = (docs.select(place.alias("place"), body.alias("text")).where(F.col("text").isNotNull() & F.pmod("place", F.lit(16)).between(first, end - 1))
                .mapInArrow(numbered, "copy long, place long, words binary").repartitionById(copies, F.col("copy").cast("int")).sortWithinPartitions("copy", "place"))
        changes = stored(map_groups(some.mapInArrow(trained, "place long, change binary"), "place", _averaged, "place long, change binary"), "weight-changes")
        for row in changes.toLocalIterator():
            change, at = np.frombuffer(row.change, np.float16), row.place & (1 << 40) - 1
            network.weights[row.place >> 40].reshape(-1)[at:at + len(change)] += change
        shared.unpersist()
    return vocabulary, network


def _changes(new: Network, old: Network) -> Iterator[pa.RecordBatch]:
    """What a copy has changed, in pieces with a place each."""
    for i, (after, before) in enumerate(zip(new.weights, old.weights)):
        for at in range(0, after.size, CHUNK):
            change = (after.ravel()[at:at + CHUNK] - before.ravel()[at:at + CHUNK]).astype(np.float16)
            if change.any():
                yield pa.RecordBatch.from_arrays([pa.array([i << 40 | at]), pa.array([change.tobytes()])], ["place", "change"])


def score(docs: DataFrame, model: tuple[Vocabulary, Network], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``log_likelihood`` (the sum over all words of the
    whole text) and ``per_word`` (its mean).

    Null texts and those without words have 0 words, a sum of 0 and no mean.
    One row per input row, repeated ones too; only the two columns are read.
    Very long texts are read in pieces, with the same result."""
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = shared.value
        for batch in batches:
            for at, texts in parts(batch.column("text")):
                words, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                for stream, begin in vocabulary.streams(texts):
                    words += np.diff(np.concatenate([[0], np.cumsum(stream >= 0)])[begin])
                    sums += np.add.reduceat(network.log_probabilities(stream, vocabulary), begin[:-1])
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(at, len(texts)), pa.array(words), pa.array(sums)], ["key", "n_words", "log_likelihood"])

    scored = source.mapInArrow(run, f"key {kind}, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words")).withColumnRenamed("key", key)
