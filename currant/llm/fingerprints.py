"""Fingerprints of documents by one-permutation MinHash.

Every word shingle of a text is hashed once.  The leading bits of the hash
choose a bin, and each bin keeps its smallest hash.  An empty bin takes the
value of a full one, found in an order of its own that all texts share, so that
like texts fill it alike.  Of each bin only a few low-order bits are stored;
the likeness of two fingerprints corrects for bits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from currant.llm.encoding import parts
from currant.llm.shingles import scattered, shingle_sets

#: Bins of a fingerprint, and the bits kept of each: one hexadecimal digit.
BINS, BITS = 256, 4
_LOWEST = np.arange(BINS, dtype=np.uint64) << np.uint64(56)
_random = np.random.default_rng(12)
#: ``_ORDER[t, i]``: the bin that the empty bin i asks in its t-th attempt.
_ORDER = np.argsort(_random.random((BINS, BINS)), axis=0)
_SALT = _random.integers(0, 1 << 63, BINS, np.uint64)
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def minima(shingles: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of every bin, for each sorted set of hashes, and which bins hold one."""
    least = np.zeros((len(shingles), BINS), np.uint64)
    full = np.zeros((len(shingles), BINS), bool)
    for i, hashes in enumerate(shingles):
        if len(hashes):
            at = np.searchsorted(hashes, _LOWEST)
            least[i] = hashes[np.minimum(at, len(hashes) - 1)]
            full[i] = np.diff(at, append=len(hashes)) > 0
    return least, full


def densified(least: np.ndarray, full: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first full one in its order; rows without a full bin stay as they are."""
    filled = least.copy()
    row, empty = np.nonzero(~full & full.any(1, keepdims=True))
    for asked in _ORDER:
        if not len(row):
            break
        source = asked[empty]
        found = full[row, source]
        filled[row[found], empty[found]] = least[row[found], source[found]]
        row, empty = row[~found], empty[~found]
    return filled


def printed(texts: list[str]) -> list[str]:
    """The fingerprint of every text: a hexadecimal digit for each bin, or nothing for a text without words."""
    least, full = minima(shingle_sets(texts))
    # A bin's number goes into its bits: else two texts of one shingle each would agree in all bins or in none.
    bits = scattered(densified(least, full) ^ _SALT) & np.uint64((1 << BITS) - 1)
    return [row.tobytes().decode() if some else "" for row, some in zip(_DIGITS[bits], full.any(1).tolist())]


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint of each of several text columns in place of the texts.

    ``texts`` names the new column for each text column.  The whole text counts,
    in five-word shingles; texts with equal words have equal fingerprints.  A
    null text, or one without words, has the empty fingerprint.  Rows are kept
    as they are, repeated ones too, with all other columns; a new column takes
    the place of one with its name.  Long texts are read a piece at a time.
    """
    names = {new.lower() for new in texts.values()} | {old.lower() for old in texts}
    others = [c for c in docs.columns if c.lower() not in names]
    source = docs.select(F.struct(*others).alias("others") if others else F.lit(None).cast("struct<none:int>").alias("others"),
                         *(F.col(old).cast("string").alias(f"text{i}") for i, old in enumerate(texts)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array([p for _, some in parts(batch.column(f"text{i}")) for p in printed(some)], pa.string()) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([batch.column("others"), *columns], ["others", *(f"print{i}" for i in range(len(texts)))])

    schema = f"others {source.schema['others'].dataType.simpleString()}, " + ", ".join(f"print{i} string" for i in range(len(texts)))
    return source.mapInArrow(run, schema).select(*(F.col("others")[c].alias(c) for c in others), *(F.col(f"print{i}").alias(new) for i, new in enumerate(texts.values())))


def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated share of shingles that two texts have in common, from 0 to 1, for each pair of fingerprints."""
    both = ((left.str.len() == BINS) & (right.str.len() == BINS)).to_numpy(bool)
    bins = [np.frombuffer("".join(side[both]).encode(), np.uint8).reshape(-1, BINS) for side in (left, right)]
    share = (left == right).to_numpy(float)  # two texts without words are alike
    chance = 0.5 ** BITS
    share[both] = np.clip(((bins[0] == bins[1]).mean(1) - chance) / (1 - chance), 0, 1)
    return pd.Series(share)


def likeness(left: str, right: str) -> Column:
    """The agreement of two fingerprint columns; a null one counts as empty."""
    compared = F.pandas_udf(lambda a, b: agreement(a, b), "double")
    return compared(F.coalesce(F.col(left), F.lit("")), F.coalesce(F.col(right), F.lit("")))
