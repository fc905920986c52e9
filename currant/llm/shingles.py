"""Word shingles of texts as sets of 64-bit hashes, computed for a batch of texts at once."""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np

SIZE = 5
#: Longer texts, in bytes, are read in pieces; longer words are hashed by their digest.
AT_ONCE = 4_000_000
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20)
BYTES = _random.integers(0, 1 << 64, 256, np.uint64)
ORDER = _random.integers(0, 1 << 63, SIZE, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x5851F42D4C957F2D


def scattered(x: np.ndarray) -> np.ndarray:
    """A fixed random-looking permutation of the 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2^64."""
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                     for b in (BASE, pow(BASE, -1, 1 << 64)))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (A-Z in lower case, split at blanks and control
    characters 9 to 13), and where each text's words begin and the last ones end."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer((b"\n" + b"\n".join(encoded) + b"\n").translate(LOWER), np.uint8)
    white = WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    power, inverse = _powers(1 << int(len(data)).bit_length())
    with np.errstate(over="ignore"):
        sums = np.cumsum(BYTES[data] * power[:len(data)], dtype=np.uint64)
        hashes = scattered((sums[stops - 1] - sums[starts - 1]) * inverse[starts])
    begin = np.cumsum([1, *(len(t) + 1 for t in encoded)])
    return hashes, np.searchsorted(starts, begin)


def pieces(text: str, size: int) -> Iterator[str]:
    """A long text in pieces of about ``size`` bytes.  Each begins with the last
    four words of the one before, so that together they have the text's shingles."""
    data = text.encode("utf-8", "replace")
    held, new, start = [], 0, 0
    while start < len(data):
        end = re.compile(rb"[\x20\x09-\x0D]").search(data, start + size)
        stop = end.start() if end else len(data)
        words = data[start:stop].split()
        start = stop
        held += [hashlib.sha256(w.translate(LOWER)).hexdigest().encode() if len(w) > size else w for w in words]
        new += len(words)
        if new and (len(held) >= SIZE or start == len(data)):
            yield b" ".join(held).decode("utf-8", "replace")
            held, new = held[1 - SIZE:], 0


def shingle_sets(texts: list[str], at_once: int = AT_ONCE) -> list[np.ndarray]:
    """The sorted distinct shingles of every text: hashes of five words in a
    row, or of all words if there are fewer; empty without words."""
    if 4 * max(map(len, texts), default=0) > at_once:  # a character has at most four bytes
        return [np.unique(np.concatenate([np.zeros(0, np.uint64), *(_sets([p])[0] for p in pieces(t, at_once))])) for t in texts]
    return _sets(texts)


def _sets(texts: list[str]) -> list[np.ndarray]:
    words, begin = word_hashes(texts)
    count = max(0, len(words) - SIZE + 1)
    with np.errstate(over="ignore"):
        rows = np.zeros(count, np.uint64)
        for i in range(SIZE):
            rows += words[i:i + count] * ORDER[i]
        rows = scattered(rows)
        sets = []
        for start, stop in zip(begin.tolist(), begin[1:].tolist()):
            if stop - start >= SIZE:
                sets.append(np.unique(rows[start:stop - SIZE + 1]))
            elif stop > start:
                some = words[start:stop]
                sets.append(scattered(np.atleast_1d((some * ORDER[:len(some)]).sum(dtype=np.uint64) + np.uint64(len(some)))))
            else:
                sets.append(words[:0])
    return sets
