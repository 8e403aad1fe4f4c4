"""Streams equal their batch jobs, and a restart from the checkpoint picks up
only the files that arrived since, without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os

from collections import Counter

import pytest
from pyspark.sql import functions as F

from caselink.operators import linking as L
from caselink.streaming import streams as S

from .conftest import tables_dir

T0 = dt.datetime(2025, 5, 1)


def source_copy(spark, folder, n_parts):
    """Cases of the smallest tables, split into part files under ``folder``."""
    cases = spark.read.parquet(os.path.join(tables_dir(), "cases.parquet"))
    parts = cases.withColumn("_part", F.pmod(F.xxhash64("Id", "LastModifiedDate"), F.lit(n_parts)))
    return cases, parts


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_classify_stream_restart_equals_batch(spark, scratch_dir):
    cases, parts = source_copy(spark, scratch_dir, 3)
    table = os.path.join(scratch_dir, "cases.parquet")
    parts.where("_part = 0").drop("_part").write.parquet(table)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    S.run_to_files(S.classify_stream(S.case_stream(spark, scratch_dir)), sink, ckpt)
    first = spark.read.parquet(sink).count()
    assert first == parts.where("_part = 0").count()
    # New files land in the table; the restarted query reads only those.
    parts.where("_part > 0").drop("_part").write.mode("append").parquet(table)
    S.run_to_files(S.classify_stream(S.case_stream(spark, scratch_dir)), sink, ckpt)
    streamed = spark.read.parquet(sink)
    batch = S.classify_stream(cases)
    assert rows(streamed) == rows(batch)


def test_exact_account_stream_equals_batch(spark, scratch_dir):
    cases = spark.read.parquet(os.path.join(tables_dir(), "cases.parquet"))
    accounts = spark.read.parquet(os.path.join(tables_dir(), "accounts.parquet"))
    cases.write.parquet(os.path.join(scratch_dir, "cases.parquet"))
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    S.run_to_files(S.exact_account_stream(S.case_stream(spark, scratch_dir), accounts), sink, ckpt)
    streamed = spark.read.parquet(sink).dropDuplicates(["Id", "LastModifiedDate"])
    batch = L.exact_account_link(cases, accounts)
    assert rows(streamed) == rows(batch.select(*streamed.columns))


def test_linking_stream_keeps_every_row_however_files_arrive(spark, scratch_dir):
    cases = spark.read.parquet(os.path.join(tables_dir(), "cases.parquet"))
    accounts = spark.read.parquet(os.path.join(tables_dir(), "accounts.parquet"))
    contacts = spark.read.parquet(os.path.join(tables_dir(), "contacts.parquet"))
    cases.repartition(3).write.parquet(os.path.join(scratch_dir, "cases.parquet"))
    batch = L.fill_blank_ids(cases, accounts, contacts)
    want = rows(cases.select("Id", "LastModifiedDate").join(batch, ["Id", "LastModifiedDate"]))
    for files_per_batch in (None, 1):
        sink, ckpt = (os.path.join(scratch_dir, f"{name}-{files_per_batch}") for name in ("sink", "ckpt"))
        for _ in range(2):  # the second run finds nothing new
            S.run_to_files(S.linked_stream(S.case_stream(spark, scratch_dir, files_per_batch), accounts, contacts), sink, ckpt)
        assert rows(spark.read.parquet(sink).select(*batch.columns)) == want


def test_only_a_missing_sink_reads_as_empty(spark, scratch_dir):
    assert S.read_sink(spark, os.path.join(scratch_dir, "none"), spark.range(0).schema).count() == 0
    with pytest.raises(Exception):
        S.read_sink(spark, "nostore://host/sink", spark.range(0).schema)
