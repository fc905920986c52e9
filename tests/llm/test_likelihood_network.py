"""The window network against plain loops, over small texts made up for the tests."""

import random

import numpy as np
import pytest

from currant.llm import likelihood
from currant.llm.shingles import word_hashes

NAMES = [f"w{i}" for i in range(300)]


@pytest.fixture(scope="module")
def model():
    """A network with weights drawn at random; 290 words have a leaf each, ten more share four leaves."""
    hashes, times = word_hashes([" ".join(NAMES)])[0], np.arange(300, 0, -1) ** 2
    rare = (hashes[290:] & np.uint64(3)).astype(int)
    vocabulary = likelihood.Vocabulary.of(hashes[:290], times[:290], np.bincount(rare, minlength=4), np.bincount(rare, times[290:], 4).astype(int))
    network, draw = likelihood.Network(vocabulary), np.random.default_rng(1)
    for weights in network.weights:
        weights += draw.normal(size=weights.shape).astype(np.float32) * 0.2
    return vocabulary, network


def plain(vocabulary, network, words):
    """Log-probabilities of a text's words, one by one."""
    embedding, vectors, position, inner, bias = (w.astype(float) for w in network.weights)
    numbers = [int(vocabulary.number(word_hashes([w])[0])[0]) for w in words]
    found = []
    for i, number in enumerate(numbers):
        seen = sum(embedding[numbers[j] if 0 <= j < len(words) else -1] * position[j - i + 2] for j in range(i - 2, i + 3) if j != i)
        hidden = np.tanh(seen @ inner + bias)
        total = vocabulary.parts[number]
        for node, branch in zip(vocabulary.nodes[:, number], vocabulary.branches[:, number]):
            if node >= 0:
                scores = vectors[node] @ hidden + vocabulary.shares[node]
                total += scores[branch] - np.log(np.exp(scores).sum())
        found.append(total)
    return found


def scored(vocabulary, network, texts):
    sums = np.zeros(len(texts))
    for stream, begin in vocabulary.streams(texts):
        sums += np.add.reduceat(network.log_probabilities(stream, vocabulary), begin[:-1])
    return sums


def test_sums_equal_a_plain_loop(model, monkeypatch):
    draw = random.Random(2)
    texts = [draw.choices(NAMES, k=k) for k in (0, 1, 2, 3, 50, 0, 400)]
    expected = [sum(plain(*model, words)) for words in texts]
    joined = [" ".join(words) for words in texts]
    assert np.allclose(scored(*model, joined), expected, rtol=1e-4)
    # In short steps, and with long texts in pieces.
    monkeypatch.setattr(likelihood, "STEP", 7)
    monkeypatch.setattr(likelihood, "AT_ONCE", 60)
    assert np.allclose([scored(*model, [text])[0] for text in joined], expected, rtol=1e-4)


def test_probabilities_of_all_words_sum_to_one(model):
    shares = [np.exp(plain(*model, ["w3", "w5", word, "w8"])[2]) for word in NAMES]
    assert sum(shares) == pytest.approx(1, abs=1e-3)


def test_words_differ_in_their_ways(model):
    vocabulary = model[0]
    ways = {tuple(zip(nodes, branches)) for nodes, branches in zip(vocabulary.nodes.T.tolist(), vocabulary.branches.T.tolist())}
    assert len(ways) == len(vocabulary.parts) == 294
    # Frequent words are near the root.
    depth = (vocabulary.nodes >= 0).sum(0)
    first, last = vocabulary.number(word_hashes(["w0 w289"])[0])
    assert depth[first] < depth[last]


def test_gradients_equal_small_differences(model):
    vocabulary, network = model
    learner = likelihood.Learner(network.copy(), vocabulary)
    stream, _ = next(vocabulary.streams([" ".join(random.Random(3).choices(NAMES, k=40))]))
    run = likelihood._run(stream, likelihood.SIDE, len(stream))
    of_nodes, to_seen, rest = learner.gradients(run)
    near = np.maximum(run, ~run)
    embedding, vectors = np.zeros_like(network.weights[0]), np.zeros_like(network.weights[1])
    np.add.at(embedding, near, to_seen)
    for nodes, change in of_nodes:
        vectors[nodes] += change
    for i, gradient in enumerate([embedding, vectors, *rest]):
        for at in np.argsort(-np.abs(gradient.ravel()))[[0, 3, 9]]:
            sums = []
            for step in (0.01, -0.01):
                moved = network.copy()
                moved.weights[i].reshape(-1)[at] += step
                sums.append(-moved.log_probabilities(stream, vocabulary).sum())
            if i != 2 or at // likelihood.WIDTH != likelihood.SIDE:
                assert gradient.ravel()[at] == pytest.approx((sums[0] - sums[1]) / 0.02, rel=0.03, abs=0.02)


def test_few_rows_are_added_to_fill_blocks_up(model):
    """However unequal the nodes are: most words here stand at one, the others at many."""
    vocabulary, network = model
    numbers = np.sort(np.concatenate([np.full(5000, vocabulary.number(word_hashes(["w280"])[0])[0]), np.arange(294)]))
    hidden = np.zeros((len(numbers), likelihood.WIDTH), np.float32)
    blocks = sum(np.prod(choice.hidden.shape[:2]) for choice in likelihood.choices(vocabulary, network.weights[1], numbers, hidden))
    assert blocks < 1.1 * np.count_nonzero(vocabulary.nodes[:, numbers] >= 0)


def test_gradients_of_a_node_with_many_words_are_whole(model):
    """One step over so many words that the root's come in several parts."""
    vocabulary, network = model
    stream, _ = next(vocabulary.streams([" ".join(random.Random(4).choices(NAMES, k=5000))]))
    run = likelihood._run(stream, likelihood.SIDE, len(stream))
    of_nodes, _, _ = likelihood.Learner(network.copy(), vocabulary).gradients(run)
    touched = np.concatenate([nodes for nodes, _ in of_nodes])
    assert len(np.unique(touched)) == len(touched)
    root = vocabulary.nodes[0, 0]
    change = next(change[list(nodes).index(root)] for nodes, change in of_nodes if root in nodes)
    hidden = network.hidden(np.maximum(run, ~run))[2][run >= 0]
    scores = hidden @ network.weights[1][root].T + vocabulary.shares[root]
    error = np.exp(scores) / np.exp(scores).sum(1, keepdims=True)
    error[np.arange(len(error)), vocabulary.branches[0, run[run >= 0]]] -= 1
    assert np.allclose(change, error.T @ hidden, atol=0.01)
