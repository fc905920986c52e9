"""Splits texts into the pre-tokens of byte-level BPE vocabularies, a batch at a time.

The split is the one of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found without a regular expression.  Every code point gets a class from a
table; a six-state automaton over the classes knows where an apostrophe opens a
contraction.  The automaton's transition functions compose associatively, so
the states of a whole batch come from a blocked prefix scan over function
numbers instead of a loop over characters.
"""

from __future__ import annotations

import functools
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Character classes.  Letters that may end a contraction have classes of their own.
LETTER, SINGLE, R_OR_V, ELL, E, NUMBER, OTHER, APOSTROPHE, BLANK, SPACE, BREAK = range(11)
# States: an apostrophe would open a token / would join the token before it /
# stands open / open with r or v / open with l / a contraction has just ended.
OPEN, BOUND, QUOTE, QUOTE_RV, QUOTE_L, ENDED = range(6)


@functools.cache
def class_table() -> np.ndarray:
    """Class of every code point, as the tokenizer library has it: versions of
    Unicode differ in their letters, so Python's own tables don't serve."""
    import tiktoken
    codes = np.array([*range(0xD800), *range(0xE000, sys.maxunicode + 1)], np.uint32)
    every = codes.tobytes().decode("utf-32-le")
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        matching = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(matching.encode_ordinary(every)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    table[ord(" ")] = BLANK
    table[ord("'")] = APOSTROPHE
    table[[ord(c) for c in "stmd"]] = SINGLE
    table[[ord("r"), ord("v")]] = R_OR_V
    table[ord("l")] = ELL
    table[ord("e")] = E
    return table


def _step(state: int, kind: int) -> int:
    """The automaton: the state after a character of this class."""
    if state == QUOTE and kind == SINGLE or state == QUOTE_RV and kind == E or state == QUOTE_L and kind == ELL:
        return ENDED
    if state == QUOTE and kind == R_OR_V:
        return QUOTE_RV
    if state == QUOTE and kind == ELL:
        return QUOTE_L
    if kind == APOSTROPHE:
        return BOUND if state in (BOUND, QUOTE) else QUOTE
    return BOUND if kind in (OTHER, BLANK) else OPEN


@functools.cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that characters can compose to: the function of each
    class, the number of "first a, then b", and each function's values."""
    values = [tuple(range(6))]
    number = {values[0]: 0}

    def numbered(f: tuple[int, ...]) -> int:
        if f not in number:
            number[f] = len(values)
            values.append(f)
        return number[f]

    of_class = [numbered(tuple(OPEN if kind == BREAK else _step(s, kind) for s in range(6))) for kind in range(BREAK + 1)]
    done = 0
    while done < len(values):  # close under one more character
        for c in of_class:
            numbered(tuple(values[c][s] for s in values[done]))
        done += 1
    then = np.array([[number[tuple(b[s] for s in a)] for b in values] for a in values], np.uint16)
    return np.array(of_class, np.uint16), then, np.array(values, np.uint8)


def states(kinds: np.ndarray, block: int = 512) -> np.ndarray:
    """The automaton's state after every character, started in OPEN."""
    of_class, then, values = _functions()
    n = len(kinds)
    width = -(-n // block)
    padded = np.full(width * block, BREAK, np.uint8)
    padded[:n] = kinds
    # Row i holds the i-th character of every block, so a step over a row moves all blocks on.
    functions = np.ascontiguousarray(of_class[padded].reshape(width, block).T)
    flat, size = then.ravel(), len(then)
    for i in range(1, block):
        np.take(flat, functions[i - 1].astype(np.int32) * size + functions[i], out=functions[i])
    entry = np.empty(width, np.uint8)
    state = OPEN
    for b, f in enumerate(functions[-1].tolist()):
        entry[b] = state
        state = values[f, state]
    return values[functions, entry].T.reshape(-1)[:n]


@dataclass
class Pretokens:
    """A batch split into pre-tokens: token k is ``data[starts[k]:starts[k + 1]]``,
    and text i has the tokens ``first[i]`` up to ``first[i + 1]``."""

    data: bytes
    starts: np.ndarray
    first: np.ndarray


#: Where a pre-token surely begins: at a blank between two words, or at a sign after a word.
SURE = re.compile(r"(?<=[^\W_])(?= [^\W_])|(?<=[^\W_])(?=[,.;:!?\u3001\u3002\uff0c])")


def pieces(text: str, size: int) -> Iterator[str]:
    """A long text in pieces of about ``size`` characters that can be split one by one."""
    start = 0
    while len(text) - start > size:
        found = SURE.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:] if start else text


def split(texts: list[str], classes: np.ndarray) -> Pretokens:
    """Split every text on its own; an empty text has no tokens.  ``classes`` is the ``class_table``."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = "".join(texts)
    if not joined:
        return Pretokens(b"", np.zeros(1, np.int64), np.zeros(len(texts) + 1, np.int64))
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum(lengths)
    # A BREAK after every text resets the automaton.
    kinds = np.full(len(codes) + len(texts), BREAK, np.uint8)
    at = np.ones(len(kinds), bool)
    at[ends + np.arange(len(texts))] = False
    kinds[at] = classes[codes]
    after = states(kinds)

    coarse = np.array([0, 0, 0, 0, 0, 1, 2, 2, 3, 3, 4], np.uint8)[kinds]  # letter, number, other, white, break
    before = np.empty_like(coarse)
    before[0], before[1:] = 4, coarse[:-1]
    following = np.empty_like(coarse)
    following[-1], following[:-1] = 4, coarse[1:]
    start = coarse != before
    blank = kinds == BLANK
    start[1:] &= ~(blank[:-1] & (coarse[1:] < 3))  # one blank belongs to the word that follows it
    start |= (coarse == 3) & (following < 3)  # the last white character before a word stands apart from the others
    ended = np.flatnonzero(after == ENDED)
    if len(ended):
        short = ended[kinds[ended - 1] == APOSTROPHE]
        long = ended[kinds[ended - 1] != APOSTROPHE]
        start[short] = False
        start[long - 1] = False
        start[long] = False
        start[ended + 1] = True
    start = start[at]

    data = joined.encode()
    if len(data) == len(codes):
        starts = np.flatnonzero(start)
    else:
        width = 1 + (codes > 0x7F).astype(np.int8) + (codes > 0x7FF) + (codes > 0xFFFF)
        starts = (np.cumsum(width, dtype=np.int64) - width)[start]
    counts = np.concatenate([[0], np.cumsum(start)])
    first = counts[np.concatenate([[0], ends])]
    return Pretokens(data, np.append(starts, len(data)), first)
