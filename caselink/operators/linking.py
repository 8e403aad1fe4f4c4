"""Exact linking tiers: cases to accounts and contacts by normalized name.

Each tier is a left join of distinct case versions to a one-row-per-key lookup
(``first_by_key``), so the result has exactly one row per case version.  Hot
names (one account typed on a large share of cases) are salted by
``lookup_join``.  Stored ids always win; unmatched ids are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.operators.index import first_by_key, keyed_accounts, keyed_contacts
from caselink.operators.joins import lookup_join
from caselink.operators.prep import case_versions


def _salt() -> F.Column:
    return F.xxhash64("Id", "LastModifiedDate")


def exact_account_link(cases: DataFrame, accounts: DataFrame, key_fn=T.company_key) -> DataFrame:
    """account_id and method (stored, exact, no_match) per case version."""
    v = case_versions(cases, "AccountId", "Account_Name__c")
    v = v.withColumn("_stored", ~T.is_blank("AccountId")).withColumn(
        "name_key", F.when(~F.col("_stored"), key_fn(F.col("Account_Name__c")))
    ).withColumn("name_key", F.when(F.col("name_key") != F.lit(""), F.col("name_key")))
    lookup = first_by_key(keyed_accounts(accounts, key_fn), "name_key").drop("first_ord")
    j = lookup_join(v, lookup, "name_key", _salt())
    return j.select(
        "Id", "LastModifiedDate",
        F.when(F.col("_stored"), F.col("AccountId")).otherwise(F.col("match_id")).alias("account_id"),
        F.when(F.col("_stored"), F.lit("stored"))
        .when(F.col("match_id").isNotNull(), F.lit("exact"))
        .otherwise(F.lit("no_match")).alias("method"),
    )


def exact_contact_link(cases: DataFrame, contacts: DataFrame, key_fn=T.person_key) -> DataFrame:
    """contact_id and method (stored, exact, no_match) per case version."""
    v = case_versions(cases, "ContactId", "Contact_Name__c")
    v = v.withColumn("_stored", ~T.is_blank("ContactId")).withColumn(
        "person_key", F.when(~F.col("_stored"), key_fn(F.col("Contact_Name__c")))
    ).withColumn("person_key", F.when(F.col("person_key") != F.lit(""), F.col("person_key")))
    lookup = first_by_key(keyed_contacts(contacts, key_fn), "person_key").drop("first_ord")
    j = lookup_join(v, lookup, "person_key", _salt())
    return j.select(
        "Id", "LastModifiedDate",
        F.when(F.col("_stored"), F.col("ContactId")).otherwise(F.col("match_id")).alias("contact_id"),
        F.when(F.col("_stored"), F.lit("stored"))
        .when(F.col("match_id").isNotNull(), F.lit("exact"))
        .otherwise(F.lit("no_match")).alias("method"),
    )


def fill_blank_ids(cases: DataFrame, accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Stored ids kept as they are; blank ones take the exact match or ""."""
    acc = exact_account_link(cases, accounts)
    con = exact_contact_link(cases, contacts)
    return acc.join(con, ["Id", "LastModifiedDate"]).select(
        "Id", "LastModifiedDate",
        F.coalesce("account_id", F.lit("")).alias("AccountId"),
        F.coalesce("contact_id", F.lit("")).alias("ContactId"),
    )


def unresolved(cases: DataFrame) -> DataFrame:
    """Case versions lacking an account id or a contact id."""
    v = case_versions(cases, "AccountId", "ContactId")
    return v.select(
        "Id", "LastModifiedDate",
        T.is_blank("AccountId").alias("needs_account"),
        T.is_blank("ContactId").alias("needs_contact"),
    ).where(F.col("needs_account") | F.col("needs_contact"))


def account_via_contact(cases: DataFrame, contacts: DataFrame) -> DataFrame:
    """Account of the first same-named contact that has a non-blank AccountId."""
    v = case_versions(cases, "Contact_Name__c").withColumn(
        "person_key", T.names_person_key("Contact_Name__c")
    ).where(F.col("person_key") != F.lit(""))
    keyed = keyed_contacts(contacts, T.names_person_key)
    has_acc = ~T.is_blank("AccountId")
    lookup = keyed.groupBy("person_key").agg(
        F.min_by(F.when(has_acc, F.col("AccountId")), F.when(has_acc, F.col("row_ord"))).alias("account_id")
    )
    return v.join(lookup, "person_key", "inner").select("Id", "LastModifiedDate", "account_id")


def prefer_account_with_contacts(cases: DataFrame, accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Among namesake accounts, the first one that any contact points to."""
    v = case_versions(cases, "Account_Name__c", "Contact_Name__c").where(
        ~T.is_blank("Contact_Name__c")
    ).withColumn("name_key", T.plain_company_key("Account_Name__c")).where(F.col("name_key") != F.lit(""))
    with_contacts = contacts.select(F.col("AccountId").alias("Id")).where(F.col("Id").isNotNull()).distinct()
    keyed = keyed_accounts(accounts, T.plain_company_key).join(
        with_contacts.withColumn("_has", F.lit(True)), "Id", "left"
    )
    has = F.col("_has").isNotNull()
    lookup = keyed.groupBy("name_key").agg(
        F.min_by(F.when(has, F.col("Id")), F.when(has, F.col("row_ord"))).alias("account_id")
    )
    return v.join(lookup, "name_key", "inner").select(
        "Id", "LastModifiedDate", "account_id",
        F.when(F.col("account_id").isNotNull(), F.lit("exact_with_contact_preference")).alias("method"),
    )


def prefer_contact_in_account(cases: DataFrame, contacts: DataFrame, hints: DataFrame) -> DataFrame:
    """First namesake contact inside the hinted account, else the first namesake.

    ``hints`` has ``Id, LastModifiedDate, account_id`` per case version.
    """
    v = case_versions(cases, "Contact_Name__c").withColumn(
        "person_key", T.names_person_key("Contact_Name__c")
    ).where(F.col("person_key") != F.lit("")).join(hints, ["Id", "LastModifiedDate"], "left")
    keyed = keyed_contacts(contacts, T.names_person_key)
    any_first = keyed.groupBy("person_key").agg(F.min_by("Id", "row_ord").alias("_first"))
    in_account = (
        keyed.where(F.col("AccountId").isNotNull())
        .groupBy("person_key", F.col("AccountId").alias("account_id"))
        .agg(F.min_by("Id", "row_ord").alias("_pref"))
    )
    j = v.join(any_first, "person_key", "inner").join(in_account, ["person_key", "account_id"], "left")
    return j.select(
        "Id", "LastModifiedDate",
        F.coalesce("_pref", "_first").alias("contact_id"),
        F.when(F.col("_pref").isNotNull(), F.lit("exact_with_account_pref")).otherwise(F.lit("exact")).alias("method"),
    )


def backfill_account(cases: DataFrame, accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Fill a still-empty account from the account of the contact just linked."""
    acc = exact_account_link(cases, accounts)
    con = exact_contact_link(cases, contacts)
    contact_acc = contacts.select(
        F.col("Id").alias("contact_id"),
        F.when(~T.is_blank("AccountId"), F.col("AccountId")).alias("_contact_account"),
    )
    j = acc.join(con.withColumnRenamed("method", "_cmethod"), ["Id", "LastModifiedDate"])
    j = lookup_join(j, contact_acc, "contact_id", _salt())
    fill = (F.col("_cmethod") == F.lit("exact")) & F.col("account_id").isNull()
    return j.select(
        "Id", "LastModifiedDate",
        F.when(fill, F.col("_contact_account")).otherwise(F.col("account_id")).alias("account_id"),
        "contact_id",
    )


def link_by_known_names(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts for unlinked cases by what their typed name stands for in linked ones.

    ``support`` counts the cases that link this name to this account and ``known`` those
    that link it to any.  The best supported account wins, ties to the smallest ``row_ord``.
    """
    keyed = cases.select("Id", "LastModifiedDate", "AccountId", T.company_key("Account_Name__c").alias("name_key")).where("name_key != ''")
    linked = keyed.where(~T.is_blank("AccountId")).select("Id", "AccountId", "name_key").distinct()
    places = accounts.select(F.col("Id").alias("AccountId"), "row_ord")
    evidence = lookup_join(linked, places, "AccountId", F.xxhash64("Id")).where("row_ord is not null")
    support = evidence.groupBy("name_key", "AccountId", "row_ord").agg(F.count(F.lit(1)).alias("support"))
    best = support.groupBy("name_key").agg(F.min(F.struct((-F.col("support")).alias("down"), "row_ord", "AccountId")).alias("best"))
    known = evidence.select("name_key", "Id").distinct().groupBy("name_key").agg(F.count(F.lit(1)).alias("known"))
    found = best.join(known, "name_key").select(
        "name_key", F.col("best.AccountId").alias("account_id"), (-F.col("best.down")).alias("support"), "known")
    versions = keyed.where(T.is_blank("AccountId")).dropDuplicates(["Id", "LastModifiedDate"]).drop("AccountId")
    return lookup_join(versions, found, "name_key", _salt()).where("account_id is not null").drop("name_key")
