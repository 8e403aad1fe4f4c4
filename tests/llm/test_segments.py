"""Cost of encoding and decoding large batches of texts, all made up for the tests."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from caselink.llm import pieces
from caselink.llm.pieces import PieceCodec, encode_pieces, read_model
from caselink.llm.segments import SegmentEncoder


def test_decoding_a_batch_takes_little_more_memory_than_its_texts():
    codec = PieceCodec(read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    texts = pa.array(["river stone cloud lamp " * 40] * 8000)
    ids = codec.encode(texts)
    tracemalloc.start()
    try:
        decoded = codec.decode(ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded.equals(texts)
    assert peak < 3 * texts.nbytes


def test_a_segment_is_encoded_once_in_a_batch():
    asked: list[str] = []

    def encode(segments: list[str]) -> list[bytes]:
        asked.extend(segments)
        return [len(s).to_bytes(4, "little") for s in segments]

    # Nothing is remembered from one call to the next.
    encoder = SegmentEncoder(lambda data: data == 32, encode, memo_bytes=-1)
    texts = pa.array([None, "", *(f"one word{i % 7}" for i in range(9000))])
    ids, places = encoder.tokens(texts)
    assert sorted(asked) == sorted({"one", *(f" word{i}" for i in range(7))})
    assert ids.tolist() == [3, 6] * 9000
    assert np.diff(places).tolist() == [0, 0] + [2] * 9000


def test_a_worker_keeps_no_segments_after_encoding(spark):
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = spark.createDataFrame([("river stone cloud lamp",)] * 8, "text string")
    assert {tuple(r.ids) for r in texts.select(encode_pieces("text", model).alias("ids")).collect()} == {
        tuple(PieceCodec(model).encode(pa.array(["river stone cloud lamp"])).to_pylist()[0])}

    @F.arrow_udf("int")
    def remembered(column: pa.Array) -> pa.Array:
        codec = pieces._codec(model)
        return pa.array([len(codec.segments.memo) + len(codec.apart)] * len(column), pa.int32())

    assert {r.n for r in texts.select(remembered("text").alias("n")).collect()} == {0}
