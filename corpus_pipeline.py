"""Prepare a document table for training: five stages, each a filter or a rewrite.

Every stage takes the session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame.  All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselink.llm.mixing import damped_weights, in_mixed_order, mix_sources
from caselink.llm.near_duplicates import drop_near_duplicates
from caselink.llm.pieces import encode_pieces, read_model
from caselink.llm.queries import PIECE_MODEL, tokenizer_file
from caselink.llm.secret_scan import find_secrets, mask_secrets
from caselink.llm.toxicity import learn_toxicity, toxicity_score
from caselink.sources.tables import materialize, read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model scores 0.5 or higher."""
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score("text", model) < 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask; all documents stay."""
    found = find_secrets(docs).withColumn("text", mask_secrets(F.col("text"), F.col("secrets")))
    return found.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out so that sources alternate in damped proportions."""
    return in_mixed_order(mix_sources(docs, damped_weights(docs))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document.

    The mixed order is that of the written files and their rows.  Readers take
    files in another order, so ``mix_file`` and ``mix_row`` keep each row's place.
    """
    model = read_model(tokenizer_file(PIECE_MODEL))
    place = [F.col("_metadata.file_name").alias("mix_file"), F.col("_metadata.row_index").alias("mix_row")]
    ids = docs.select("doc_id", "source", "lang", *place, encode_pieces("text", model).alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_found_secrets),
    ("mixing", mix_by_weight),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
