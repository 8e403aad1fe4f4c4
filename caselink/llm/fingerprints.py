"""Document fingerprints from content-defined chunks.

A rolling gear hash over the last 32 bytes decides where a text is cut, so
the cuts depend on the content around them and not on the position: after an
insertion they fall into step again.  Cuts are normalised, with a strict
condition up to the usual chunk size and a loose one after it, which keeps
sizes close together.

A fingerprint is the set of chunk digests with chunk lengths.  The share of a
text's length whose chunks also occur in another text measures containment.

Defined results: null and empty texts have the empty fingerprint, which is
contained in itself (1) and unlike every other (0); repeated chunks count once.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLEST, USUAL, LARGEST = 12, 28, 160
STRICT, LOOSE = np.uint32(0x3F << 26), np.uint32(0x0F << 26)
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
STRETCH = 1 << 20


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash at each byte: the sum of table values, doubled for each byte since.

    Doubling the covered stretch five times covers the 32 bytes that fit.
    """
    hashes = GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        hashes[reach:] += hashes[:-reach] << np.uint32(reach)
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    """End positions of the chunks of a byte array."""
    loose, strict = [], []
    for start in range(0, len(data), STRETCH):  # long texts in stretches that overlap by the hash's reach
        lead = min(start, 31)
        hashes = gear_hashes(data[start - lead : start + STRETCH])[lead:]
        found = np.flatnonzero((hashes & LOOSE) == 0)
        loose += (found + (start + 1)).tolist()
        strict += ((hashes[found] & STRICT) == 0).tolist()
    ends, begin, size = [], 0, len(data)
    for at, is_strict in zip(loose, strict):
        while at - begin > LARGEST:
            begin += LARGEST
            ends.append(begin)
        length = at - begin
        if length >= USUAL or (is_strict and length >= SMALLEST):
            ends.append(at)
            begin = at
    while size - begin > LARGEST:
        begin += LARGEST
        ends.append(begin)
    if begin < size:
        ends.append(size)
    return ends


def chunk_set(text: str) -> np.ndarray:
    """Sorted distinct chunks as integers: a 56-bit digest, then the length in 8 bits."""
    data = text.encode("utf-8", "replace")
    ends = chunk_ends(np.frombuffer(data, np.uint8))
    digest = xxhash.xxh3_64_intdigest
    chunks = {digest(data[a:b]) & ~0xFF | (b - a) for a, b in pairwise([0, *ends])}
    return np.sort(np.fromiter(chunks, np.uint64, len(chunks)))


def containment_of(one: np.ndarray, other: np.ndarray) -> float:
    """Share of the length of ``one`` whose chunks occur in ``other``."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    lengths = (one & np.uint64(0xFF)).astype(np.int64)
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    return float(lengths[other[at] == one].sum() / lengths.sum())


def chunk_fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column: the chunk set in base64."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([b64encode(chunk_set(t or "").astype("<u8").tobytes()).decode() for t in texts.to_pylist()], pa.string())

    return fingerprint(text)


def containment(one: Column | str, other: Column | str) -> Column:
    """How much of the text behind one fingerprint the text behind another contains, 0 to 1."""

    @F.arrow_udf("double")
    def share(ones: pa.Array, others: pa.Array) -> pa.Array:
        sets = ([np.frombuffer(b64decode(p or ""), "<u8") for p in side.to_pylist()] for side in (ones, others))
        return pa.array([containment_of(a, b) for a, b in zip(*sets)], pa.float64())

    return share(one, other)
