"""Batch text encoding into vectors.

``embed_column`` runs an encoder inside an iterator pandas UDF: the encoder is
built once per task from a factory and then fed whole Arrow batches, so a
sentence-embedding model (or any callable ``list[str] -> 2-D array``) can be
plugged in without per-row Python calls.  ``hashed_ngram_encoder`` is a
dependency-free encoder: signed feature hashing of character trigrams,
L2-normalized, stable across machines.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Encoder = Callable[[list[str]], np.ndarray]


def hashed_ngram_encoder(dim: int = 64, n: int = 3) -> Encoder:
    import zlib

    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float64)
        for i, t in enumerate(texts):
            if not (t or "").strip():
                continue  # no text: the all-zero vector, which scores 0 against everything
            s = f"  {t.lower()}  "
            for j in range(len(s) - n + 1):
                h = zlib.crc32(s[j:j + n].encode("utf-8"))
                out[i, h % dim] += 1.0 if (h >> 16) & 1 else -1.0
        norms = np.sqrt((out * out).sum(axis=1, keepdims=True))
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)

    return encode


def embed_column(df: DataFrame, in_col: str, out_col: str, encoder_factory: Callable[[], Encoder]) -> DataFrame:
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for texts in batches:
            vecs = encoder(texts.fillna("").tolist())
            yield pd.Series([v.astype(np.float32) for v in vecs])

    return df.withColumn(out_col, encode(F.col(in_col)))
