"""Corpus jobs over a folder of tables, each a function ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselink.llm.language import learn_languages, predict_language
from caselink.llm.mixing import damped_weights, mix_sources
from caselink.llm.near_duplicates import near_duplicate_groups
from caselink.llm.neighbours import nearest_neighbours
from caselink.llm.pieces import encode_and_decode_pieces, read_model
from caselink.llm.secret_scan import BASE_RULES, find_secrets, spans_text
from caselink.llm.segments import joined
from caselink.llm.token_store import read_token_shards, write_token_shards
from caselink.llm.toxicity import learn_toxicity, toxicity_score
from caselink.sources.tables import new_output_path, read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept out of training: one in five, by a checksum of its id.

    Rows without an id are kept out as well.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(True))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _token_digests(tokens: Column) -> Column:
    """Token count and digests of a struct of ``ids`` and ``decoded``.

    It runs in the worker that made the tokens, so these never travel to Spark's own memory.
    """
    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digests(rows: pa.Array) -> pa.Array:
        found = []
        top = pc.max(rows.field("ids").flatten()).as_py() or 0
        decimals = pa.array([b"%d," % i for i in range(top + 1)], pa.binary())
        for start in range(0, len(rows), 1000):
            ids, decoded = (rows.slice(start, 1000).field(name) for name in ("ids", "decoded"))
            listed, ends = joined(decimals, ids.flatten())
            places = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
            for first, last, text in zip(places[:-1], places[1:], decoded):
                numbers = listed[ends[first] : max(ends[last] - 1, ends[first])]  # without the last comma
                found.append((int(last - first), sha256(numbers).hexdigest(), sha256(text.as_buffer()).hexdigest()))
        return pa.array([dict(zip(kind.names, row)) for row in found], kind)

    return digests(tokens)


def document_piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded to pieces and decoded again."""
    model = read_model(tokenizer_file(PIECE_MODEL))
    digests = _token_digests(encode_and_decode_pieces("text", model)).alias("d")
    return read_table(spark, tables_dir, "documents").select("doc_id", digests).select("doc_id", "d.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four in five."""
    documents = read_table(spark, tables_dir, "documents")
    found = predict_language("text", learn_languages(documents.where(~held_out())))
    return documents.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score")
    )


def stored_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's tokens to shard files and read their places and checksums back."""
    with open(tokenizer_file(BYTE_TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_output_path(spark, "token-shards")
    write_token_shards(read_table(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one, by Euclidean distance."""
    found = nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0, neighbours=10)
    return found.withColumnRenamed("id", "vec_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix where sources weigh as the square root of their size."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix_sources(documents, damped_weights(documents))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four in five."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    score = toxicity_score("text", learn_toxicity(documents, labels))
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda secret: secret["kind"] == kind


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, spans and a digest of the base spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    counts = [F.size(F.filter("secrets", _is_kind(k))).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"))
