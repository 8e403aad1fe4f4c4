"""Tiled best-candidate search equals a brute-force scan over all pairs.

Each test builds small account and case tables (with namesakes, blanks, nulls
and repeated case rows), runs the Spark join, and compares every row with a
plain Python loop over every (probe, candidate) pair using the reference
dynamic programs.  Tiny tiles force many tiles on both sides, so the result
must not depend on how the work is cut.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caselink.functions import similarity as S
from caselink.functions import text as T
from caselink.operators import fuzzy as Z
from caselink.operators import matching as M

# Companies and case texts are made up for the test.
ACCOUNTS = [
    ("A1", "Acme Holdings Inc", 0),
    ("A2", "ACME HOLDINGS", 1),          # namesake of A1, later
    ("A3", "Blue River Partners", 2),
    ("A4", "Partners Blue River", 3),    # same sorted words as A3
    ("A5", "Zeta Analytics LLC", 4),
    ("A6", "", 5),
    ("A7", None, 6),
    ("A8", "Company Inc", 7),            # key is empty
    ("A9", "North Star Logistics", 8),
]

T0 = dt.datetime(2025, 1, 1)
CASES = [
    ("C1", None, "Acme Holding", "the acme team wrote in"),
    ("C1", None, "Acme Holding", "the acme team wrote in"),   # exact copy
    ("C2", "", "river blue partner", "blue river question"),
    ("C3", "  ", "Zeta Analytic", "zetas analytics"),
    ("C4", None, "north star", "nothing shared"),
    ("C5", None, "qqq", "xylophone quartet"),
    ("C6", "A1", "Acme", "stored id wins"),
    ("C7", None, None, None),
    ("C8", None, "Holdings, Acme", "ACME holdings"),
]


@pytest.fixture()
def tables(spark):
    accounts = spark.createDataFrame(ACCOUNTS, "Id string, Name string, row_ord long")
    cases = spark.createDataFrame(
        [(i, a, n, d, T0) for i, a, n, d in CASES],
        "Id string, AccountId string, Account_Name__c string, Description string, LastModifiedDate timestamp",
    ).withColumn("Email_Summary__c", F.lit(None).cast("string")).withColumn("Subject", F.lit("")).withColumn(
        "Contact_Name__c", F.lit(None).cast("string"))
    return cases, accounts


def keyed(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def candidates(spark, key_fn):
    keys = keyed(spark, key_fn, [a[1] for a in ACCOUNTS])
    first: dict[str, tuple[int, str]] = {}
    for (aid, _, ord_), k in zip(ACCOUNTS, keys):
        if k and (k not in first or ord_ < first[k][0]):
            first[k] = (ord_, aid)
    return sorted(((o, k, aid) for k, (o, aid) in first.items()))


def brute_best(probe, cands, score):
    best = None
    for ord_, key, aid in cands:
        s = score(probe, key)
        if best is None or s > best[0]:
            best = (s, key, aid)
    return best


def test_token_sort_link_equals_brute_force(spark, tables):
    cases, accounts = tables
    got = {r["Id"]: r for r in Z.token_sort_account_link(cases, accounts, threshold=85.0).collect()}
    cands = candidates(spark, T.plain_company_key)
    probes = keyed(spark, T.plain_company_key, [c[2] for c in CASES])
    want = {}
    for (cid, stored, _, _), p in zip(CASES, probes):
        if (stored or "").strip() or not p:
            continue
        s, key, aid = brute_best(p, cands, lambda a, b: S.ratio_reference(
            S.token_sort_string(a), S.token_sort_string(b)))
        want[cid] = (key, round(s, 6), aid if s >= 85.0 else None)
    assert {k: (r["best_key"], round(r["score"], 6), r["account_id"]) for k, r in got.items()} == want


def test_partial_token_link_equals_brute_force(spark, tables):
    cases, accounts = tables
    got = {r["Id"]: r for r in Z.partial_token_account_link(cases, accounts, threshold=90.0).collect()}
    cands = candidates(spark, T.company_key)
    want = {}
    for cid, stored, name, _ in CASES:
        if (stored or "").strip() or not (name or "").strip():
            continue
        s, key, aid = brute_best(name, cands, S.partial_token_set_score)
        want[cid] = (key, round(s, 6), aid if s >= 90.0 else None)
    assert {k: (r["best_key"], round(r["score"], 6), r["account_id"]) for k, r in got.items()} == want


def test_mention_link_equals_brute_force(spark, tables):
    cases, accounts = tables
    got = {r["Id"]: r for r in Z.mention_account_link(cases, accounts).collect()}
    cands = candidates(spark, T.company_key)
    texts = keyed(spark, lambda c: T.normalize_text(T.combine_text(F.lit(None), F.lit(""), c)),
                  [c[3] for c in CASES])
    want = {}
    for (cid, stored, _, _), text in zip(CASES, texts):
        if (stored or "").strip() or not text:
            continue
        s, key, aid = brute_best(text, cands, S.partial_token_set_score)
        want[cid] = (key, round(s, 6), aid if s >= 85.0 else None)
    assert {k: (r["best_key"], round(r["score"], 6), r["account_id"]) for k, r in got.items()} == want


@pytest.mark.parametrize("probe_tile,cand_tile", [(1, 1), (2, 3), (1000, 1000)])
def test_tiles_do_not_change_the_answer(spark, probe_tile, cand_tile):
    rng = np.random.default_rng(3)
    words = ["acme", "blue", "river", "zeta", "north", "star", "co", "group", "data"]
    names = [" ".join(rng.choice(words, size=rng.integers(1, 4))) for _ in range(40)]
    probes = spark.createDataFrame([(n,) for n in sorted(set(names[:25]))], "pkey string")
    cands = spark.createDataFrame([(n, i) for i, n in enumerate(names[10:])], "ckey string, ord long")
    cands = cands.groupBy("ckey").agg(F.min("ord").alias("ord"))
    got = M.tiled_best(probes, cands, "pkey", "ckey", Z.token_sort_scorer,
                       probe_tile=probe_tile, cand_tile=cand_tile).toPandas()
    pc = cands.toPandas()
    whole = Z.token_sort_scorer(probes.toPandas(), pc)
    merged = got.merge(whole, on="pkey", suffixes=("", "_all"))
    assert len(merged) == len(whole) == probes.count()
    assert (merged["best_key"] == merged["best_key_all"]).all()
    assert np.allclose(merged["score"], merged["score_all"])


def test_scorer_handles_empty_sides():
    empty = pd.DataFrame({"pkey": pd.Series([], dtype=str)})
    cands = pd.DataFrame({"ckey": ["a"], "ord": [0]})
    assert Z.token_sort_scorer(empty, cands).empty
    assert Z.partial_token_scorer(pd.DataFrame({"pkey": ["   "]}), cands).empty


def test_review_queue_equals_brute_force(spark, tables):
    cases, accounts = tables
    got = {r.account_name: (r.best_match, round(r.score, 6)) for r in Z.review_queue(cases, accounts, "account").collect()}
    cands = candidates(spark, T.plain_company_key)
    first_name = {}
    for aid, name, ord_ in sorted(ACCOUNTS, key=lambda a: a[2]):
        first_name.setdefault(aid, name)
    names = sorted({c[2] for c in CASES if not (c[1] or "").strip() and c[2] is not None})
    keys = keyed(spark, T.plain_company_key, names)
    want = {}
    for raw, key in zip(names, keys):
        if not key:
            continue
        s, best_key, aid = brute_best(key, cands, lambda a, b: S.ratio_reference(
            S.token_sort_string(a), S.token_sort_string(b)))
        if s < 85.0:
            want[raw] = (first_name[aid], round(s, 6))
    assert got == want
