"""SentencePiece encoding and decoding of whole texts.

The encoder reproduces byte-pair merging without replaying the merges of a
text.  A valid token sequence is one in which every two neighbours stay apart
when their joined characters are merged again, and each prefix of a text has
exactly one such sequence.  So the encoder walks the text with the longest
piece at each position (found by an Aho-Corasick automaton), checks it against
the token before it, and backtracks when no piece fits, remembering failed
positions in a bitfield.

No merge joins two bytes that never stand side by side in a piece, for instance
a letter and the space after it.  Texts are cut there and each distinct segment
is encoded once, which makes the cost follow the vocabulary of the texts.

Defined results: a null text counts as empty and gives no tokens.
"""

from __future__ import annotations

import codecs
from functools import lru_cache
from typing import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from caselink.llm.segments import SegmentEncoder, joined

SPACE = "\u2581"
KNOWN_PAIRS = 250_000
DECODED_AT_ONCE = 1_000


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _each_byte)


class PieceCodec:
    """Encoder and decoder for one byte-pair SentencePiece model with byte fallback."""

    def __init__(self, model: bytes) -> None:
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = source.get_piece_size()
        special = [source.is_control(i) or source.is_unknown(i) or source.is_unused(i) for i in range(count)]
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        output: list[bytes] = []
        for i in range(count):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                output.append(bytes([int(piece[1:-1], 16)]))
            elif special[i]:
                output.append(b" \xe2\x81\x87 " if source.is_unknown(i) else b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = source.get_score(i)
                output.append(piece.replace(SPACE, " ").encode())
        if len(self.byte_ids) != 256:
            raise ValueError("the model needs a piece for every byte")
        spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.is_spaced = np.array([i in spaced for i in range(count)])
        self.output = pa.array(output, pa.binary())
        self.border_pairs = self._border_pairs()
        self.segments = SegmentEncoder(self._borders, lambda segments: [self._segment_ids(s.replace(" ", SPACE)) for s in segments])
        self.pieces_backwards = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces_backwards.add_word(piece[::-1], piece)
        self.pieces_backwards.make_automaton()
        # For each piece the next shorter one it starts with; every piece ends at its bare character.
        self.shorter = {
            piece: next(piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids) for piece in self.ids if len(piece) > 1
        }
        self.packed = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.apart: dict[tuple[str, str], bool] = {}

    def _border_pairs(self) -> np.ndarray:
        """Pairs of bytes that no piece holds side by side, so that no merge joins them."""
        pairs = np.ones((256, 256), bool)
        pairs[:, 0x80:0xC0] = False  # inside a character
        for piece in self.ids:
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            pairs[data[:-1], data[1:]] = False
        return pairs.ravel()

    def _borders(self, data: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), bool)
        cut[1:] = self.border_pairs[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return cut

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging by definition: join the best-scored neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are when their characters are merged again."""
        if len(self.apart) >= KNOWN_PAIRS:
            self.apart.clear()
        known = self.apart[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def tokenize(self, text: str) -> list[str]:
        """Split ``text`` into pieces (or single characters outside the vocabulary)."""
        size, apart, shorter = len(text), self.apart, self.shorter
        # The longest piece that starts at each position, or the bare character.
        longest, seen = list(text), -1
        for end, piece in self.pieces_backwards.iter(text[::-1]):
            if end != seen:  # the longest match comes first
                longest[size - 1 - end] = piece
                seen = end
        failed = bytearray(size // 8 + 1)
        tokens: list[str] = []
        last, at, piece = "", 0, longest[0] if text else ""
        while at < size:
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = apart.get((last, piece))
                    if fits is None:
                        fits = self._stay_apart(last, piece)
                    if fits:
                        break
                piece = shorter.get(piece)
            if piece:
                tokens.append(piece)
                last, at = piece, end
                piece = longest[at] if at < size else ""
            else:
                failed[at >> 3] |= 1 << (at & 7)
                tokens.pop()
                at -= len(last)
                piece = shorter.get(last)
                last = tokens[-1] if tokens else ""
        return tokens

    def _packed_bytes(self, character: str) -> bytes:
        return b"".join(self.byte_ids[b].to_bytes(4, "little") for b in character.encode())

    def _segment_ids(self, segment: str) -> bytes:
        return b"".join([self.packed.get(token) or self._packed_bytes(token) for token in self.tokenize(segment)])

    def forget(self) -> None:
        """Free what was remembered of the texts; a worker keeps the codec while it runs other tasks."""
        self.segments.forget()
        self.apart.clear()
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        spaced = pc.binary_join_element_wise("", pc.replace_substring(texts, SPACE, " "), " ")
        tokens, places = self.segments.tokens(pc.if_else(pc.equal(texts, ""), "", spaced))
        return pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(tokens.view("<i4")))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """Text of each token sequence; bytes that form no character become U+FFFD."""
        parts = [self._decode(tokens.slice(i, DECODED_AT_ONCE)) for i in range(0, len(tokens), DECODED_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def _decode(self, tokens: pa.ListArray) -> pa.Array:
        ids = tokens.flatten()
        lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
        rows = np.concatenate([[0], np.cumsum(lengths)])
        data, ends = joined(self.output, ids)
        ids, places = ids.to_numpy(), ends[rows]
        # The encoder put a space before each text.
        shown = np.append(np.flatnonzero(np.diff(ends)), len(ids))
        first = shown[np.searchsorted(shown, rows[:-1])]
        dropped = np.append(self.is_spaced[ids], False)[first] & (first < rows[1:])
        kept = np.ones(len(data), bool)
        kept[places[:-1][dropped]] = False
        places = places - np.concatenate([[0], np.cumsum(dropped)])
        buffers = [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data[kept])]
        found = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([row.decode("utf-8", "replace-each-byte") for row in found.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """Bytes of a SentencePiece model file, to ship with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(text: Column | str, model: bytes) -> Column:
    """Token ids (array<int>) of a text column, without begin and end ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        try:
            for texts in batches:
                yield codec.encode(texts)
        finally:
            codec.forget()

    return encode(text)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """Text of a column of token id arrays; a null array gives the empty text."""

    @F.arrow_udf("string")
    def decode(tokens: pa.Array) -> pa.Array:
        return _codec(model).decode(tokens)

    return decode(ids)


def encode_and_decode_pieces(text: Column | str, model: bytes) -> Column:
    """Struct of ``ids``, as ``encode_pieces`` gives them, and ``decoded``, their text.

    One pass over each batch serves both, so no text is encoded twice.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def recode(texts: pa.Array) -> pa.Array:
        ids = _codec(model).encode(texts)
        decoded = _codec(model).decode(ids)
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return recode(text)
