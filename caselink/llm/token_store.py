"""Token ids of a document collection in compressed, searchable shard files.

Documents are encoded in ascending id order and their ids packed into shards,
one file each.  A shard holds a wavelet matrix: one bit-plane per binary digit
of the shard's own alphabet, each plane ordering the tokens by the digit above.
Counting bits (rank) and finding the n-th one (select) answer what token is at
a position, how often a token occurs and where, straight from the planes.

Defined results: null and empty texts give the end id only; repeated rows each
keep their tokens; rows without an id come first.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caselink.llm.segments import SegmentEncoder

SHARD_TOKENS = 1 << 22
BLOCK_BITS = 512
MEMO_BYTES = 160 << 20
SHARD_SCHEMA = (
    "shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<int>, alphabet binary, planes array<binary>"
)


def _border_pairs() -> np.ndarray:
    """Pairs of neighbouring bytes between which byte-level pre-tokenization always cuts.

    A run of letters ends at any other ASCII character, and every run ends at a
    white space.  White space looks ahead and an apostrophe may start a
    contraction, so neither is cut from what follows.
    """
    codes = np.arange(256)
    letter = np.isin(codes, np.frombuffer(string.ascii_letters.encode(), np.uint8))
    space = codes <= 32
    mark = (codes > 32) & (codes < 127) & ~letter
    pairs = np.outer(letter | mark, space) | np.outer(letter, mark) | np.outer(mark & (codes != ord("'")), letter)
    return pairs.ravel()


BORDER_PAIRS = _border_pairs()


def word_borders(data: np.ndarray) -> np.ndarray:
    """Bytes of UTF-8 text before which a byte-level tokenizer may be started anew."""
    cut = np.zeros(len(data), bool)
    cut[1:] = BORDER_PAIRS[data[:-1].astype(np.uint16) << 8 | data[1:]]
    cut[2:] |= (data[:-2] == 0xC3) & (data[2:] == 32)  # accented Latin letter, space
    return cut


class WaveletMatrix:
    """A token sequence as bit-planes with rank and select."""

    def __init__(self, alphabet: np.ndarray, planes: list[np.ndarray], size: int) -> None:
        self.alphabet, self.planes, self.size = alphabet, planes, size

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        present = np.zeros(int(tokens.max(initial=0)) + 1, bool)
        present[tokens] = True
        alphabet = np.flatnonzero(present).astype("<u4")
        place = np.zeros(len(present), np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
        place[alphabet] = np.arange(len(alphabet))
        codes = place[tokens]
        planes = []
        for digit in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (codes & codes.dtype.type(1 << digit)) != 0
            planes.append(np.packbits(bits, bitorder="little"))
            codes = np.concatenate([codes[~bits], codes[bits]])
        return cls(alphabet, planes, len(tokens))

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)

    @cached_property
    def _ranks(self) -> list[np.ndarray]:
        """Per plane, the number of ones before each block."""
        counts = [np.add.reduceat(np.bitwise_count(p).astype(np.int64), np.arange(0, len(p), BLOCK_BITS // 8)) for p in self.planes]
        return [np.concatenate([[0], np.cumsum(c)]) for c in counts]

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block, plane = end // BLOCK_BITS, self.planes[level]
        start = block * BLOCK_BITS // 8
        part = np.unpackbits(plane[start : -(-end // 8)], bitorder="little")[: end - block * BLOCK_BITS]
        return int(self._ranks[level][block]) + int(part.sum())

    def access(self, at: int) -> int:
        """The token at a position."""
        code = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, at)
            bit = self._ones(level, at + 1) - ones
            at = self.size - self._ones(level, self.size) + ones if bit else at - ones
            code = code << 1 | bit
        return int(self.alphabet[code])

    def _range(self, token: int, start: int, end: int) -> tuple[int, int, int]:
        code = int(np.searchsorted(self.alphabet, token))
        if code == len(self.alphabet) or self.alphabet[code] != token:
            return 0, 0, 0
        for level in range(len(self.planes)):
            zeros = self.size - self._ones(level, self.size)
            ones = self._ones(level, start), self._ones(level, end)
            bit = code >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + ones[0], zeros + ones[1]) if bit else (start - ones[0], end - ones[1])
        return code, start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token from ``start`` up to ``end``."""
        _, low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def positions(self, token: int) -> np.ndarray:
        """All positions of a token, ascending."""
        code, low, high = self._range(token, 0, self.size)
        at = np.arange(low, high)
        for level in reversed(range(len(self.planes))):
            bits = self._bits(level)
            if code >> (len(self.planes) - 1 - level) & 1:
                at = np.flatnonzero(bits)[at - (self.size - self._ones(level, self.size))]
            else:
                at = np.flatnonzero(~bits)[at]
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, put back in order plane by plane."""
        codes = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, level in enumerate(reversed(range(len(self.planes)))):
            bits = self._bits(level)
            zeros = self.size - int(np.count_nonzero(bits))
            before = np.empty_like(codes)
            before[~bits] = codes[:zeros]
            before[bits] = codes[zeros:] | codes.dtype.type(1 << digit)
            codes = before
        return self.alphabet[codes] if self.size else np.zeros(0, "<u4")


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_json: str) -> SegmentEncoder:
    """Encoder for a byte-level tokenizer; special tokens in a text keep their own ids, as in the library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = tokenizer.get_added_tokens_decoder().values()
    special = [token.content.encode() for token in added]
    # A token that takes in the white space around it, or looks at it, forbids cuts anywhere.
    cuts_allowed = not any(token.lstrip or token.rstrip or token.single_word for token in added)

    def borders(data: np.ndarray) -> np.ndarray:
        cut = word_borders(data) if cuts_allowed else np.zeros(len(data), bool)
        text = data.tobytes()
        for token in special:
            at = text.find(token)
            while at >= 0:
                cut[at + 1 : at + len(token)] = False
                at = text.find(token, at + 1)
        return cut

    def encode(segments: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(segments, add_special_tokens=False)]

    return SegmentEncoder(borders, encode, MEMO_BYTES)


def _shard_row(shard: int, ids: list[int | None], packed: list[bytes]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(packed), "<u4"))
    row = {
        "shard": shard,
        "n_tokens": matrix.size,
        "doc_ids": ids,
        "lengths": [len(p) // 4 for p in packed],
        "alphabet": matrix.alphabet.tobytes(),
        "planes": [p.tobytes() for p in matrix.planes],
    }
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode documents in ascending id order into shard files below ``path``.

    A shard closes at the document that fills it, so documents stay whole and a
    task holds one shard.  Shard numbers follow the id order.
    """
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_json)
        shard = TaskContext.get().partitionId() << 32
        ids: list[int | None] = []
        packed: list[bytes] = []
        size = 0
        for batch in batches:
            tokens, places = encoder.tokens(batch.column(1))
            for doc_id, first, last in zip(batch.column(0).to_pylist(), places[:-1], places[1:]):
                ids.append(doc_id)
                packed.append(tokens[first:last].tobytes() + end)
                size += int(last - first) + 1
                if size >= shard_tokens:
                    yield _shard_row(shard, ids, packed)
                    shard, ids, packed, size = shard + 1, [], [], 0
        if ids:
            yield _shard_row(shard, ids, packed)

    plain = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    ordered = plain.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).parquet(path)


def _matrix(row: dict) -> WaveletMatrix:
    planes = [np.frombuffer(p, np.uint8) for p in row["planes"]]
    return WaveletMatrix(np.frombuffer(row["alphabet"], "<u4"), planes, row["n_tokens"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents of shard files back.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids``, packed as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                tokens = _matrix(row).tokens()
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                for i in range(0, len(ends), 1000):
                    part = slice(i, i + 1000)
                    packed = [tokens[a:b].tobytes() for a, b in zip(starts[part], ends[part])]
                    columns = [
                        pa.array([row["shard"]] * len(packed), pa.int64()),
                        pa.array(row["doc_ids"][part], pa.int64()),
                        pa.array(starts[part]),
                        pa.array(ends[part] - starts[part]),
                        pa.array(packed, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "own_start", "n_tokens", "ids"])

    stored = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row per shard
    bases = stored.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    own = stored.mapInArrow(documents, "shard bigint, doc_id bigint, own_start bigint, n_tokens bigint, ids binary")
    # 16 bytes for every few million tokens: small beside any shard, so the ids need no shuffle.
    return own.join(F.broadcast(bases), "shard").select("doc_id", (F.col("base") + F.col("own_start")).alias("start"), "n_tokens", "ids")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """All occurrences of a token in shard files: ``doc_id`` and ``position`` in the document."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                found = _matrix(row).positions(token)
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                document = np.searchsorted(ends, found, side="right")
                ids = [row["doc_ids"][d] for d in document]
                inside = found - (ends - row["lengths"])[document]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(inside, pa.int64())], ["doc_id", "position"])

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(occurrences, "doc_id bigint, position bigint")
