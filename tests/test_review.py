"""Duplicate accounts, rule and update audits and threshold reports against plain Python.

Names and rules that the tests add are made up.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caselink.functions import similarity as S
from caselink.functions import text as T
from caselink.operators import duplicates
from caselink.operators.similar_names import similar_strings
from caselink.plans import review
from caselink.sources.tables import read_table

from .conftest import tables_dir

FOLDERS = ["sf0.001", "odd"]


def blank(value: str | None) -> bool:
    return not (value or "").strip()


def company_keys(spark, folder):
    keyed = read_table(spark, tables_dir(folder), "accounts").select("Id", "row_ord", T.plain_company_key("Name").alias("key"))
    return {r.Id: (r.row_ord, S.token_sort_string(r.key)) for r in keyed.collect()}


@pytest.mark.parametrize("threshold", [70, 85, 96])
def test_segments_find_every_similar_pair(spark, threshold):
    rng = random.Random(threshold)
    names = set()
    for size in [*range(1, 30)] * 3 + [58, 60, 61, 62, 75, 130]:
        name = "".join(rng.choices("abc d", k=size)).strip() or "a"
        for _ in range(3):
            edited = list(name)
            for _ in range(rng.randint(0, 1 + size // 6)):
                edited.insert(rng.randrange(len(edited) + 1), rng.choice("abcé"))
                edited.pop(rng.randrange(len(edited)))
            names |= {name, "".join(edited) or "a"}
    table = spark.createDataFrame([(n,) for n in names], "name string")
    found = {(r.a, r.b): r.score for r in similar_strings(table, table, threshold).collect()}
    wanted = {(a, b): S.ratio_reference(a, b) for a in names for b in names}
    assert found == {pair: score for pair, score in wanted.items() if score >= threshold}


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_groups_equal_brute_force(spark, folder):
    keys = {i: v for i, v in company_keys(spark, folder).items() if v[1]}
    group = {i: i for i in keys}
    for a in keys:
        for b in keys:
            if a < b and group[a] != group[b] and S.ratio_reference(keys[a][1], keys[b][1]) >= 85:
                old, new = group[b], group[a]
                group = {i: new if g == old else g for i, g in group.items()}
    members = defaultdict(list)
    for i, g in group.items():
        members[g].append((keys[i][0], i))
    wanted = {i: (min(m)[1], len(m)) for m in members.values() if len(m) > 1 for _, i in m}
    found = review.group_duplicate_accounts(spark, tables_dir(folder)).collect()
    assert {r.Id: (r.group_id, r.group_size) for r in found} == wanted
    assert len(found) == len(wanted)


def test_a_long_chain_is_one_group(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    tops = duplicates.linked_groups(links).collect()
    assert {r.top for r in tops} == {0} and len(tops) == 301


def test_merging_moves_references_and_leaves_nothing_to_merge(spark, scratch_dir):
    folder = tables_dir("odd")
    merged = {r.Id: r for r in review.merge_duplicate_accounts(spark, folder).collect()}
    groups = {r.Id: r.group_id for r in review.group_duplicate_accounts(spark, folder).collect() if r.Id != r.group_id}
    assert {i: r.merged_into for i, r in merged.items()} == groups
    for name in ("contacts", "cases"):
        stored = Counter(r.AccountId for r in read_table(spark, folder, name).select("AccountId").collect())
        assert {i: r[f"{name}_moved"] for i, r in merged.items()} == {i: stored[i] for i in merged}


@pytest.mark.parametrize("folder", FOLDERS)
def test_update_check_names_every_fault(spark, folder):
    tables = {t: read_table(spark, tables_dir(folder), t).collect() for t in ("case_updates", "accounts", "contacts", "label_vocab")}
    ids = Counter(r.Id for r in tables["case_updates"])
    known = {t: {r.Id for r in tables[t]} for t in ("accounts", "contacts")}
    labels = defaultdict(set)
    for r in tables["label_vocab"]:
        labels[r.dimension].add(r.label)
    wanted = Counter()
    for r in tables["case_updates"]:
        faults = {
            "duplicate_id": ids[r.Id] > 1,
            "unknown_account": not blank(r.AccountId) and r.AccountId not in known["accounts"],
            "unknown_contact": not blank(r.ContactId) and r.ContactId not in known["contacts"],
            "unknown_type": bool(r.Type) and r.Type not in labels["type"],
            "unknown_sub_type": bool(r.Sub_Type__c) and r.Sub_Type__c not in labels["sub_type"],
            "unknown_category": bool(r.Category__c) and r.Category__c not in labels["category"],
        }
        wanted[r.Id, r.updated_at, tuple(f for f, holds in faults.items() if holds)] += 1
    found = review.check_case_updates(spark, tables_dir(folder)).collect()
    assert Counter((r.Id, r.updated_at, tuple(r.reasons)) for r in found) == wanted


@pytest.mark.parametrize("folder", FOLDERS)
def test_threshold_report_equals_brute_force(spark, folder):
    keys = company_keys(spark, folder)
    plain = {r.Id: r.key for r in read_table(spark, tables_dir(folder), "accounts").select("Id", T.plain_company_key("Name").alias("key")).collect()}
    first = {}
    for i, key in plain.items():
        if key:
            first[key] = min(first.get(key, 1 << 60), keys[i][0])
    cases = read_table(spark, tables_dir(folder), "cases").select("Id", "LastModifiedDate", "AccountId", T.plain_company_key("Account_Name__c").alias("typed"))
    versions = {(r.Id, r.LastModifiedDate): (r.AccountId, r.typed) for r in cases.collect()}
    considered = [(a, typed) for a, typed in versions.values() if a in keys and typed]
    best = {
        typed: max((S.ratio_reference(S.token_sort_string(typed), S.token_sort_string(k)), -o, k) for k, o in first.items()) for typed in {t for _, t in considered}
    }
    for row in review.account_threshold_report(spark, tables_dir(folder)).collect():
        linked = [(a, typed) for a, typed in considered if best[typed][0] >= row.threshold]
        correct = sum(best[typed][2] == plain[a] for a, typed in linked)
        assert (row.cases, row.linked, row.correct) == (len(considered), len(linked), correct)
        assert row.precision == (correct / len(linked) if linked else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_known_names_equal_brute_force(spark, folder):
    places = {r.Id: r.row_ord for r in read_table(spark, tables_dir(folder), "accounts").collect()}
    rows = read_table(spark, tables_dir(folder), "cases").select("Id", "LastModifiedDate", "AccountId", T.company_key("Account_Name__c").alias("key")).collect()
    evidence = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r.key and r.AccountId in places:
            evidence[r.key][r.AccountId].add(r.Id)
    wanted = set()
    for r in rows:
        if blank(r.AccountId) and r.key in evidence:
            found = evidence[r.key]
            best = min(found, key=lambda a: (-len(found[a]), places[a], a))
            wanted.add((r.Id, r.LastModifiedDate, best, len(found[best]), len(set().union(*found.values()))))
    got = review.link_cases_by_known_names(spark, tables_dir(folder)).collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted
