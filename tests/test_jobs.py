"""End-to-end golden cases of the name-linking job on tables built here.

Each case exercises one tier: the account of an exactly named contact, the
namesake account that has contacts, a fuzzy account name, a stored id, no
match at all, and the account backfilled from a fuzzily matched contact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caselink.plans import jobs

T0 = dt.datetime(2025, 6, 1)

# Companies, people and ids are made up for the test.
ACCOUNTS = [("A1", "Acme Holdings", 0), ("A2", "Acme Holdings", 1), ("A3", "Zeta Analytics", 2),
            ("A4", "Blue River", 3)]
CONTACTS = [("K1", "John Smith", "A2", 0), ("K2", "Mary Jones", "", 1), ("K3", "Smith, John", "A3", 2),
            ("K4", "Ann Lee", "A4", 3)]
CASES = [
    ("C1", None, None, "Acme Holdings", "John Smith"),
    ("C2", None, None, "Zeta Analytic", None),
    ("C3", None, None, "Acme Holdings", "Mary Jones"),
    ("C4", "STORED1", None, "Acme Holdings", "Ann Lee"),
    ("C5", None, None, "Qqq Zzz", "Nobody Here"),
    ("C6", " ", None, None, "Ann Leee"),
]


def test_link_cases_by_names_goldens(spark):
    accounts = spark.createDataFrame(ACCOUNTS, "Id string, Name string, row_ord long")
    contacts = spark.createDataFrame(CONTACTS, "Id string, FullName string, AccountId string, row_ord long")
    cases = spark.createDataFrame(
        [(i, a, c, an, cn, T0) for i, a, c, an, cn in CASES],
        "Id string, AccountId string, ContactId string, Account_Name__c string, Contact_Name__c string, "
        "LastModifiedDate timestamp")
    got = {r.Id: (r.AccountId, r.ContactId, r.account_method, r.contact_method)
           for r in jobs.link_by_names(cases, accounts, contacts).collect()}
    assert got == {
        "C1": ("A2", "K1", "contact->account", "exact_with_account_pref"),
        "C2": ("A3", "", "fuzzy:96.30", "no_contact_name"),
        "C3": ("A2", "K2", "exact_with_contact_preference", "exact"),
        "C4": ("STORED1", "K4", "stored", "exact"),
        "C5": ("", "", "no_match", "no_match"),
        "C6": ("A4", "K4", "backfill", "fuzzy:93.33"),
    }


def test_hybrid_links_a_name_whose_parts_changed_places_by_its_vector(spark):
    # Made-up company, typed as one word in another order.
    from caselink.operators.resolve import resolve_hybrid

    accounts = spark.createDataFrame([("A1", "Businessmachinesinternational", 1), ("A2", "Blue Harbor", 2)], "Id string, Name string, row_ord long")
    contacts = spark.createDataFrame([], "Id string, FullName string, AccountId string, row_ord long")
    texts = ", ".join(f"null as {c}" for c in ("AccountId", "ContactId", "Contact_Name__c", "Email_Summary__c", "Subject", "Description"))
    case = spark.sql(f"select 'C1' as Id, timestamp'2024-01-01' as LastModifiedDate, 'InternationalBusinessMachines Inc' as Account_Name__c, {texts}")
    case = case.select(*(F.col(c).cast("string") if t == "void" else F.col(c) for c, t in case.dtypes))
    row = resolve_hybrid(case, accounts, contacts, None).first()
    assert (row.account_id, row.account_method, row.contact_id, row.contact_method) == ("A1", "name_vector", None, "no_match")


def test_link_method_counts_cover_every_version(spark):
    from .conftest import tables_dir

    counts = jobs.link_method_counts(spark, tables_dir()).collect()
    versions = spark.read.parquet(f"{tables_dir()}/cases.parquet").select("Id", "LastModifiedDate").distinct().count()
    for target in ("account", "contact"):
        assert sum(r.cases for r in counts if r.target == target) == versions
    assert {r.method for r in counts} <= {"stored", "exact", "partial_token", "name_vector", "mention", "semantic", "no_match",
                                           "contact->account"}


def test_free_text_job_keeps_stored_values(spark):
    from .conftest import tables_dir

    cases = spark.read.parquet(f"{tables_dir()}/cases.parquet")
    source = {(r.Id, r.LastModifiedDate): r for r in cases.collect()}
    out = jobs.link_cases_from_text(spark, tables_dir()).collect()
    assert len(out) == len(source) == len({(r.Id, r.LastModifiedDate) for r in out})
    for r in out:
        s = source[(r.Id, r.LastModifiedDate)]
        for col in ("AccountId", "ContactId", "Type"):
            if (s[col] or "").strip():
                assert r[col] == s[col]


def test_enrichment_keeps_stored_ids_and_gates_labels_on_text(spark):
    from .conftest import tables_dir

    cases = spark.read.parquet(f"{tables_dir()}/cases.parquet")
    source = {(r.Id, r.LastModifiedDate): r for r in cases.collect()}
    out = jobs.enrich_cases_hybrid(spark, tables_dir()).collect()
    assert len(out) == len({(r.Id, r.LastModifiedDate) for r in out}) == len(source)
    for r in out:
        s = source[(r.Id, r.LastModifiedDate)]
        for col in ("AccountId", "ContactId"):
            if (s[col] or "").strip():
                assert r[col] == s[col]
        if not any((s[c] or "").strip() for c in ("Email_Summary__c", "Subject", "Description")):
            assert (r.Type, r.Sub_Type__c, r.Category__c) == (s.Type, s.Sub_Type__c, s.Category__c)
