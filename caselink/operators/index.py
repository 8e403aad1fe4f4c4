"""Name indexes over the account and contact exports.

An index maps a normalized name (the match key) to its namesakes in export
order.  Linking joins use the one-row-per-key ``first_by_key`` form, built with
``min_by``/``max_by`` so that the aggregation combines map-side before the
shuffle; the array form keeps every namesake for inspection and export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.operators.joins import global_rank


def keyed_accounts(accounts: DataFrame, key_fn=T.company_key) -> DataFrame:
    """Accounts with a ``name_key`` column; blank keys are dropped."""
    return (
        accounts.select("Id", "Name", "row_ord", key_fn(F.col("Name")).alias("name_key"))
        .where(F.col("name_key") != F.lit(""))
    )


def keyed_contacts(contacts: DataFrame, key_fn=T.person_key) -> DataFrame:
    """Contacts with a ``person_key`` from FullName; blank keys are dropped.

    An export without a FullName column gets it from FirstName and LastName.
    """
    if "FullName" not in contacts.columns:
        contacts = contacts.withColumn("FullName", F.trim(F.concat_ws(" ", "FirstName", "LastName")))
    return (
        contacts.select(
            "Id", "FullName", "AccountId", "row_ord", key_fn(F.col("FullName")).alias("person_key")
        ).where(F.col("person_key") != F.lit(""))
    )


def account_name_index(accounts: DataFrame) -> DataFrame:
    """One row per company key: every namesake ``(Id, Name)`` in row order."""
    keyed = keyed_accounts(accounts)
    return keyed.groupBy("name_key").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("row_ord", "Id", "Name"))),
            lambda s: F.struct(s["Id"].alias("Id"), s["Name"].alias("Name")),
        ).alias("candidates"),
        F.min("row_ord").alias("first_ord"),
    )


def contact_name_index(contacts: DataFrame) -> DataFrame:
    """One row per person key: every namesake ``(Id, AccountId)`` in row order."""
    keyed = keyed_contacts(contacts)
    return keyed.groupBy("person_key").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("row_ord", "Id", "AccountId"))),
            lambda s: F.struct(s["Id"].alias("Id"), s["AccountId"].alias("AccountId")),
        ).alias("candidates"),
        F.min("row_ord").alias("first_ord"),
    )


def first_by_key(keyed: DataFrame, key: str, value: str = "Id", out: str = "match_id") -> DataFrame:
    """Lookup form of an index: the first namesake's value per key, and its position."""
    return keyed.groupBy(key).agg(
        F.min_by(value, "row_ord").alias(out),
        F.min("row_ord").alias("first_ord"),
    )


def distinct_keys(keyed: DataFrame, key: str = "name_key") -> DataFrame:
    """Distinct keys with the position of their first namesake and a 1-based rank."""
    firsts = keyed.groupBy(key).agg(F.min("row_ord").alias("first_ord"))
    return global_rank(firsts, "first_ord", "key_rank").select(key, "first_ord", "key_rank")


def last_wins_index(accounts: DataFrame) -> DataFrame:
    """Free-text profile index: the last namesake's id, at the first one's position."""
    keyed = keyed_accounts(accounts, T.plain_company_key)
    return keyed.groupBy("name_key").agg(
        F.max_by("Id", "row_ord").alias("Id"),
        F.min("row_ord").alias("first_ord"),
    )


def usable_keys(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Lookup rows whose name yields a non-empty match key, tagged by kind."""
    acc = keyed_accounts(accounts).select(F.lit("account").alias("kind"), "Id", F.col("name_key").alias("match_key"))
    con = keyed_contacts(contacts).select(F.lit("contact").alias("kind"), "Id", F.col("person_key").alias("match_key"))
    return acc.unionByName(con)
