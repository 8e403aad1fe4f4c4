"""Golden and brute-force checks of purge, merge, labelling and join helpers
on small tables built here, with nulls, blanks, copies and repeated keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from caselink.operators import prep as P
from caselink.operators.joins import collect_bounded, global_rank, lookup_join

T0 = dt.datetime(2025, 3, 1)
T1 = dt.datetime(2025, 4, 1)

CASE_SCHEMA = (
    "Id string, Subject string, SuppliedName string, SuppliedEmail string, CreatedDate timestamp, "
    "LastModifiedDate timestamp, Status string, Type string, Sub_Type__c string, Category__c string, "
    "Assign_To__c string, AccountId string, ContactId string"
)

# Rule rows are made up for the test; the sender and ids are not real.
RULES = [
    ("main", 1, "select", "Subject", "like", "Automatic Reply%"),
    ("main", 2, "select", "Subject", "like", "%undeliverable%"),
    ("main", 3, "select", "SuppliedEmail", "equals", "Robot@Example.test"),
    ("main", 4, "select", "Subject", "like", "%déjà vu"),
    ("main", 5, "spare", "Subject", "like", "RE:%"),
    ("main", 6, "spare", "Subject", "like", "FW:%"),
    ("main", 7, "spare", "Id", "equals", "KEEP00000000001"),
    ("second", 1, "select", "SuppliedName", "equals", "queue bot"),
]


def case(i, subject, name=None, email=None, created=T0, modified=T0):
    return (i, subject, name, email, created, modified, "New", None, None, None, None, None, None)


@pytest.fixture()
def purge_tables(spark):
    cases = spark.createDataFrame([
        case("A", "automatic reply: out of office"),
        case("B", "RE: Automatic Reply"),                # reply: spared
        case("C", "Your mail was UNDELIVERABLE today"),
        case("D", None, email="robot@example.test"),     # null subject, blocked sender
        case("E", "hello", email="human@example.test"),
        case("F", "Fwd: Re: mail undeliverable"),        # inner Re: and Fwd: are not spared
        case("KEEP00000000001", "Automatic reply"),      # protected id
        case("G", "a DÉJÀ VU"),
        case("H", "status", name="Queue Bot", created=T1),
        case("A", "automatic reply: out of office"),     # copy
    ], CASE_SCHEMA)
    rules = spark.createDataFrame(RULES, "rule_set string, rule_ord int, effect string, column_name string, "
                                         "op string, pattern string")
    return cases, rules


KEYWORD_RULES = [
    ("type", "Billing", 1, "invoice"),
    ("type", "Billing", 1, "invoice"),      # repeated keyword counts twice
    ("type", "Access", 2, "login"),
    ("type", "Access", 2, "can't"),         # never matches normalized text
    ("category", "Reports", 1, "report"),
    ("category", "Data", 2, "cr"),          # substring: hits "create"
]


def test_lookup_join_splits_hot_keys_without_changing_rows(spark):
    probe = spark.range(0, 3000).select(
        F.col("id").cast("string").alias("Id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"))
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(50)], "key string, v string")
    plain = {(r.Id, r.v) for r in probe.join(lookup, "key", "left").collect()}
    salted = lookup_join(probe, lookup, "key", F.xxhash64("Id"), hot_rows=100).collect()
    assert len(salted) == 3000
    assert {(r.Id, r.v) for r in salted} == plain


def test_lookup_join_spreads_null_keys(spark):
    probe = spark.range(1000).select("id", F.when(F.col("id") < 100, F.lit("k")).alias("key"))
    lookup = spark.createDataFrame([("k", "V"), (None, "never")], "key string, v string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for hot_rows in (10, 1000):
            joined = lookup_join(probe, lookup, "key", F.xxhash64("id"), hot_rows=hot_rows)
            found = joined.select("v", "key", F.spark_partition_id().alias("task")).collect()
            assert len(found) == 1000 and sum(r.v == "V" for r in found) == 100
            assert all(r.v is None for r in found if r.key is None)
            assert len({r.task for r in found if r.key is None}) > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_collect_bounded_refuses_large_tables(spark):
    with pytest.raises(ValueError):
        collect_bounded(spark.range(11), 10, "rules")
    assert len(collect_bounded(spark.range(10), 10, "rules")) == 10


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(7)
    ranks = sorted((r.k, r.pos) for r in global_rank(df, "k", "pos").collect())
    assert ranks == [(k, k + 1) for k in range(500)]


def test_dedupe_and_union(spark):
    a = spark.createDataFrame([("1", "x", None), ("1", "x", None), ("2", "", None)], "Id string, Name string, E string")
    assert P.dedupe_rows(a).count() == 2
    b = spark.createDataFrame([("3", "y")], "Id string, Name string")
    u = P.union_exports({"a": a, "b": b}, ["Id", "Name", "E"])
    assert u.count() >= 3


def test_batch_encoding_equals_direct_encoding(spark):
    import numpy as np

    from caselink.operators.embed import embed_column, hashed_ngram_encoder

    texts = ["Acme billing question", "", None, "acme BILLING question", "Zeta onboarding " * 200]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").repartition(3)
    got = {r.i: np.array(r.v) for r in embed_column(df, "t", "v", hashed_ngram_encoder).collect()}
    direct = hashed_ngram_encoder()([t or "" for t in texts])
    for i in range(len(texts)):
        assert np.allclose(got[i], direct[i], atol=1e-6)
    norms = [float(np.linalg.norm(got[i])) for i in range(len(texts))]
    assert norms[1] == 0.0 and norms[2] == 0.0
    assert all(abs(n - 1.0) < 1e-5 for k, n in enumerate(norms) if k not in (1, 2))
    assert float(got[0] @ got[3]) > float(got[0] @ got[4])   # letter case is folded
