"""Encode texts by their distinct segments.

Tokens never cross certain byte borders, for instance from a letter to a space.
Texts are cut there, and each distinct segment is encoded once and remembered,
so the cost follows the vocabulary of the texts and not their length.  Cutting,
finding the distinct segments and spreading their tokens work on whole Arrow
columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_BYTES = 48 << 20
ENTRY_BYTES = 300
TEXT_BYTES_AT_ONCE = 24 << 20
BORDER_BYTES_AT_ONCE = 1 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int32)
    places = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[places[0] : places[-1]], places - places[0]


def whole_texts(places: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``size`` bytes at most, with one row at least; ``places`` are the offsets of the rows."""
    first = 0
    while first < len(places) - 1:
        last = max(int(np.searchsorted(places, int(places[first]) + size, side="right")) - 1, first + 1)
        yield first, last
        first = last


def joined(values: pa.BinaryArray, rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the values that ``rows`` names, one after another, and the places where they begin and end."""
    found = values.take(rows)
    _, offsets, data = found.buffers()
    places = np.frombuffer(offsets, np.int32)[: len(found) + 1] if len(found) else np.zeros(1, np.int32)
    return np.frombuffer(data, np.uint8)[: places[-1]] if places[-1] else np.zeros(0, np.uint8), places


class SegmentEncoder:
    """Encode string columns with ``encode``, which turns segments into packed 32-bit ids.

    ``borders`` marks the bytes before which a text may be cut.  Known segments
    take up to about ``memo_bytes`` of memory in each Python worker.
    """

    def __init__(
        self, borders: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[str]], list[bytes]], memo_bytes: int = MEMO_BYTES
    ) -> None:
        self.borders, self.encode, self.most_bytes = borders, encode, memo_bytes
        self.forget()

    def forget(self) -> None:
        """Drop all known segments."""
        self.memo: dict[str, bytes] = {}
        self.memo_bytes = 0

    def _packed(self, segments: list[str]) -> list[bytes]:
        if self.memo_bytes > self.most_bytes:
            # The older half stays: frequent segments come early.
            self.memo = dict(islice(self.memo.items(), len(self.memo) // 2))
            self.memo_bytes //= 2
        missing = [s for s in segments if s not in self.memo]
        packed = self.encode(missing)
        self.memo.update(zip(missing, packed))
        self.memo_bytes += sum(map(len, missing)) + sum(map(len, packed)) + ENTRY_BYTES * len(missing)
        return [self.memo[s] for s in segments]

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offsets of each text's ids."""
        data, places = text_bytes(texts)
        ids, offsets = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)]
        for first, last in whole_texts(places, TEXT_BYTES_AT_ONCE):
            found, ends = self._some_tokens(data[places[first] : places[last]], places[first : last + 1] - places[first])
            ids.append(found)
            offsets.append(offsets[-1][-1] + ends[1:])
        return np.concatenate(ids), np.concatenate(offsets)

    def _some_tokens(self, data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(places), np.int64)
        cut = np.zeros(len(data), bool)
        for first, last in whole_texts(places, BORDER_BYTES_AT_ONCE):
            part = slice(places[first], places[last])
            cut[part] = self.borders(data[part])
        cut[places[places < len(data)]] = True
        starts = np.flatnonzero(cut).astype(np.int32)
        limits = np.append(starts, np.int32(len(data)))
        segments = pa.StringArray.from_buffers(len(starts), pa.py_buffer(limits), pa.py_buffer(data)).dictionary_encode()
        packed = pa.array(self._packed(segments.dictionary.to_pylist()), pa.binary())
        ids, ends = joined(packed, segments.indices)
        return ids.view("<u4"), ends[np.searchsorted(limits, places)].astype(np.int64) // 4
