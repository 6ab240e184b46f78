"""Compact document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once; the hash picks one of 256 bins and
competes there to be the smallest. An empty bin borrows from a full bin that a
hash of its own number picks ("optimal densification"), so two texts borrow
from the same places. Only the lowest four bits of each bin are stored. Unlike
bins agree on them by chance in one of sixteen cases, which the similarity
estimate corrects for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from bizlens.llm.words import BASE, Words, mixed, shingles_of, words_of

BINS = 256
BITS = 4

_EMPTY = np.uint64(2**64 - 1)


def _lenders(attempt: int) -> np.ndarray:
    """The bin from which each bin tries to borrow at this attempt."""
    return (mixed(np.arange(BINS, dtype=np.uint64) + np.uint64((attempt + 1) * BASE % 2**64)) % np.uint64(BINS)).astype(np.int64)


def packed_minhashes(shingles: Words) -> np.ndarray:
    """One row of ``BINS * BITS / 8`` bytes for each text; rows without shingles are zero."""
    n = len(shingles.bounds) - 1
    counts = np.diff(shingles.bounds)
    owner = np.repeat(np.arange(n), counts)
    bins = np.full(n * BINS, _EMPTY)
    hashed = mixed(shingles.hashes ^ np.uint64(BASE))
    np.minimum.at(bins, owner * BINS + (hashed >> np.uint64(56)).astype(np.int64), hashed << np.uint64(8) >> np.uint64(8))
    bins = bins.reshape(n, BINS)
    full = bins != _EMPTY
    out, attempt = bins.copy(), 0
    row, empty = np.nonzero(~full & (counts > 0)[:, None])
    while len(row):  # only bins still empty are looked at: a text of one shingle takes about a thousand attempts
        lender = _lenders(attempt)[empty]
        found = full[row, lender]
        out[row[found], empty[found]] = bins[row[found], lender[found]]
        row, empty = row[~found], empty[~found]
        attempt += 1
    low = (out & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    low[counts == 0] = 0
    return low[:, 0::2] << BITS | low[:, 1::2]


@F.arrow_udf(StringType())
def _fingerprint(text: pa.Array) -> pa.Array:
    out = []
    for words in words_of(text):
        shingles = shingles_of(words)
        rows = packed_minhashes(shingles)
        out += [row.tobytes().hex() if n else "" for row, n in zip(rows, np.diff(shingles.bounds))]
    return pa.array(out, pa.string())


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    out = (a == b).to_numpy(dtype=float)
    both = ((a != "") & (b != "")).to_numpy()
    if both.any():
        x, y = (np.frombuffer(bytes.fromhex("".join(s[both])), dtype=np.uint8).reshape(both.sum(), -1) for s in (a, b))
        differ = x ^ y
        equal = ((differ & 15 == 0).sum(axis=1) + (differ >> 4 == 0).sum(axis=1)) / BINS
        chance = 2.0**-BITS
        out[both] = np.clip((equal - chance) / (1 - chance), 0, 1)
    return pd.Series(out)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text as hexadecimal digits; empty for null texts and texts without words.

    Equal texts have equal fingerprints. A text with fewer than five words is one shingle.
    """
    return _fingerprint(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share (0 to 1) of shingles that the texts behind two fingerprints have in common.

    The standard error is at most 0.034. Two empty fingerprints are alike (1), an
    empty and another one aren't (0). Null fingerprints count as empty.
    """
    return _likeness(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the column ``fingerprint`` of each row's ``text``, replacing any column of that name."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text").cast("string")))
