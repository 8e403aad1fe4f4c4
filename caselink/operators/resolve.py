"""Tiered resolution of case accounts and contacts.

Each tier is tried only on the case versions the earlier tiers left without
an id (a ``left_anti`` join hands the rest down), so the costly fuzzy and
vector tiers see the smallest possible input.  Every result carries the
method that produced it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.operators import fuzzy as Z
from caselink.operators import linking as L
from caselink.operators import semantic as S
from caselink.operators.index import first_by_key, keyed_accounts, keyed_contacts
from caselink.operators.name_vectors import name_vector_link
from caselink.operators.prep import case_versions
from caselink.sources.tables import materialize

KEY = ["Id", "LastModifiedDate"]


def _tiered(pending: DataFrame, tiers, out: str) -> DataFrame:
    """Run ``tiers`` in order; each is ``fn(remaining_versions) -> (Id, LMD, out, method)``."""
    found = []
    remaining = materialize(pending, "tier-input")
    for n, tier in enumerate(tiers):
        hit = materialize(tier(remaining).where(F.col(out).isNotNull()).select(*KEY, out, "method"), f"tier-{n}")
        found.append(hit)
        remaining = materialize(remaining.join(hit.select(*KEY), KEY, "left_anti"), f"tier-{n}-rest")
    unresolved = remaining.select(*KEY, F.lit(None).cast("string").alias(out), F.lit("no_match").alias("method"))
    return reduce(DataFrame.unionByName, found + [unresolved])


def _fuzzy_method(df: DataFrame, out: str) -> DataFrame:
    return df.select(*KEY, out, F.concat(F.lit("fuzzy:"), F.format_number("score", 2)).alias("method"))


def resolve_accounts(cases: DataFrame, accounts: DataFrame, contacts: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Name-linking account tiers: contact's account, contact-preferred exact, exact, token sort."""
    v = case_versions(cases, "AccountId", "Account_Name__c", "Contact_Name__c")
    stored = v.where(~T.is_blank("AccountId")).select(*KEY, F.col("AccountId").alias("account_id"),
                                                        F.lit("stored").alias("method"))
    pending = v.where(T.is_blank("AccountId"))

    def via_contact(r):
        return L.account_via_contact(r, contacts).select(*KEY, "account_id", F.lit("contact->account").alias("method"))

    def with_contacts(r):
        return L.prefer_account_with_contacts(r, accounts, contacts).select(*KEY, "account_id", "method")

    def exact(r):
        keyed = keyed_accounts(accounts, T.plain_company_key)
        lookup = first_by_key(keyed, "name_key").select("name_key", F.col("match_id").alias("account_id"))
        return r.withColumn("name_key", T.plain_company_key("Account_Name__c")).join(lookup, "name_key").select(
            *KEY, "account_id", F.lit("exact").alias("method"))

    def fuzzy(r):
        return _fuzzy_method(Z.token_sort_account_link(r, accounts, threshold, links_only=True), "account_id")

    return stored.unionByName(_tiered(pending, [via_contact, with_contacts, exact, fuzzy], "account_id"))


def resolve_contacts(cases: DataFrame, contacts: DataFrame, hints: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Name-linking contact tiers given each version's resolved account (``hints``)."""
    v = case_versions(cases, "ContactId", "Contact_Name__c")
    stored = v.where(~T.is_blank("ContactId")).select(*KEY, F.col("ContactId").alias("contact_id"),
                                                        F.lit("stored").alias("method"))
    pending = v.where(T.is_blank("ContactId"))
    no_name = pending.where(T.names_person_key("Contact_Name__c") == F.lit("")).select(
        *KEY, F.lit(None).cast("string").alias("contact_id"), F.lit("no_contact_name").alias("method"))
    named = pending.where(T.names_person_key("Contact_Name__c") != F.lit(""))

    def exact(r):
        return L.prefer_contact_in_account(r, contacts, hints).select(*KEY, "contact_id", "method")

    def fuzzy(r):
        return _fuzzy_method(Z.token_sort_contact_link(r, contacts, threshold, links_only=True), "contact_id")

    return stored.unionByName(no_name).unionByName(_tiered(named, [exact, fuzzy], "contact_id"))


def resolve_hybrid(cases: DataFrame, accounts: DataFrame, contacts: DataFrame, text_vectors: DataFrame | None,
                   name_threshold: float = 90.0, mention_threshold: float = 85.0,
                   vector_threshold: float = 0.80) -> DataFrame:
    """Enrichment tiers, accounts and contacts independently.

    Name: exact key, then partial token set on the raw name, then the name's
    trigram vector.  Text: mention in the normalized text, then the case text vector.
    Returns ``Id, LastModifiedDate, account_id, account_method, contact_id, contact_method``.
    """
    v = case_versions(cases, "AccountId", "ContactId", "Account_Name__c", "Contact_Name__c",
                      "Email_Summary__c", "Subject", "Description")

    def exact_acc(r):
        return L.exact_account_link(r, accounts).where(F.col("method") == "exact")

    def partial_acc(r):
        return Z.partial_token_account_link(r, accounts, name_threshold, links_only=True).select(
            *KEY, "account_id", F.lit("partial_token").alias("method"))

    def name_vector(r, lookup, kind):
        found = name_vector_link(r, lookup, kind, vector_threshold)
        return found.select(*KEY, F.col("linked_id").alias(f"{kind}_id"), F.lit("name_vector").alias("method"))

    def mention_acc(r):
        return Z.mention_account_link(r, accounts, mention_threshold, links_only=True).select(
            *KEY, "account_id", F.lit("mention").alias("method"))

    def vector_acc(r):
        if text_vectors is None:
            return r.select(*KEY, F.lit(None).cast("string").alias("account_id"), F.lit("semantic").alias("method"))
        tv = text_vectors.join(r.select(F.col("Id").alias("vec_key")).distinct(), "vec_key", "left_semi").unionByName(
            text_vectors.where(F.col("kind") != "case"))
        link = S.semantic_link(tv, accounts, "account", vector_threshold, "account")
        return r.select(*KEY).join(link.select("Id", "account_id"), "Id").select(
            *KEY, "account_id", F.lit("semantic").alias("method"))

    def exact_con(r):
        return L.exact_contact_link(r, contacts).where(F.col("method") == "exact")

    def partial_con(r):
        return _contact_partial(r, contacts, name_threshold, mention=False)

    def mention_con(r):
        return _contact_partial(r, contacts, mention_threshold, mention=True)

    def vector_con(r):
        if text_vectors is None:
            return r.select(*KEY, F.lit(None).cast("string").alias("contact_id"), F.lit("semantic").alias("method"))
        tv = text_vectors.join(r.select(F.col("Id").alias("vec_key")).distinct(), "vec_key", "left_semi").unionByName(
            text_vectors.where(F.col("kind") != "case"))
        link = S.semantic_link(tv, contacts, "contact", vector_threshold, "contact")
        return r.select(*KEY).join(link.select("Id", "contact_id"), "Id").select(
            *KEY, "contact_id", F.lit("semantic").alias("method"))

    acc_stored = v.where(~T.is_blank("AccountId")).select(*KEY, F.col("AccountId").alias("account_id"),
                                                            F.lit("stored").alias("method"))
    con_stored = v.where(~T.is_blank("ContactId")).select(*KEY, F.col("ContactId").alias("contact_id"),
                                                            F.lit("stored").alias("method"))
    acc = acc_stored.unionByName(_tiered(v.where(T.is_blank("AccountId")),
                                         [exact_acc, partial_acc, lambda r: name_vector(r, accounts, "account"), mention_acc, vector_acc], "account_id"))
    con = con_stored.unionByName(_tiered(v.where(T.is_blank("ContactId")),
                                         [exact_con, partial_con, lambda r: name_vector(r, contacts, "contact"), mention_con, vector_con], "contact_id"))
    return acc.withColumnRenamed("method", "account_method").join(
        con.withColumnRenamed("method", "contact_method"), KEY)


def _contact_partial(r: DataFrame, contacts: DataFrame, threshold: float, mention: bool) -> DataFrame:
    """Partial-token-set contact tier on the raw name or on the free text."""
    cands = Z.contact_key_candidates(contacts, T.person_key)
    if mention:
        probe = T.normalize_text(T.combine_text("Email_Summary__c", "Subject", "Description"))
        base = r.withColumn("_probe", probe).where(F.col("_probe") != F.lit(""))
    else:
        base = r.where(~T.is_blank("Contact_Name__c")).withColumn("_probe", F.col("Contact_Name__c"))
    base = base.select(*KEY, "_probe")
    best = Z.partial_token_best(base.select(F.col("_probe").alias("pkey")).distinct(), cands.select("ckey", "ord"), threshold)
    linked = Z._link(base, "_probe", cands, best, threshold, "contact_id")
    return linked.select(*KEY, "contact_id", F.lit("mention" if mention else "partial_token").alias("method"))


def hybrid_backfill(resolved: DataFrame, contacts: DataFrame) -> DataFrame:
    """Fill a still-empty account from a contact linked in this run."""
    acc = contacts.select(F.col("Id").alias("contact_id"),
                          F.when(~T.is_blank("AccountId"), F.col("AccountId")).alias("_contact_account"))
    j = resolved.join(acc, "contact_id", "left")
    fill = F.col("account_id").isNull() & (F.col("contact_method") != F.lit("stored")) & F.col("contact_id").isNotNull()
    return j.select(
        *KEY,
        F.when(fill, F.col("_contact_account")).otherwise(F.col("account_id")).alias("account_id"),
        F.when(fill & F.col("_contact_account").isNotNull(), F.lit("contact->account"))
        .otherwise(F.col("account_method")).alias("account_method"),
        "contact_id", "contact_method",
    )
