"""Duplicate accounts: group records that name the same company, and merge them.

Two accounts are alike when the word-sorted match keys of their names are similar
enough.  A group holds everything that alike pairs connect, so its ends may be
quite unlike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.operators.index import keyed_accounts
from caselink.operators.joins import lookup_join
from caselink.operators.similar_names import similarity_links, word_sorted
from caselink.sources.tables import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``top``.

    ``links`` has two columns of one type.  In each round every node takes the
    smallest top among its neighbours, then the top of that top, so the distance
    covered about doubles from round to round.
    """
    a, b = links.columns
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other")).unionByName(links.select(F.col(b).alias("node"), F.col(a).alias("other")))
    both = materialize(both.where("node != other").distinct(), "links")
    tops = materialize(both.groupBy("node").agg(F.min("other").alias("top")).select("node", F.least("node", "top").alias("top")), "tops")
    while True:
        offered = both.join(tops.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("top").alias("offer"))
        nearer = tops.join(offered, "node").select("node", F.least("top", "offer").alias("via"), F.col("top").alias("before"))
        above = tops.select(F.col("node").alias("via"), F.col("top").alias("above"))
        moved = materialize(nearer.join(above, "via", "left").select("node", F.least("via", "above").alias("top"), "before"), "tops")
        tops = moved.select("node", "top")
        if moved.where("top != before").isEmpty():
            return tops


def duplicate_accounts(accounts: DataFrame, threshold: int = 85) -> DataFrame:
    """Accounts in groups of two or more: Id, group_id (the first one's Id) and group_size."""
    keyed = keyed_accounts(accounts, T.plain_company_key).select("Id", "row_ord", word_sorted("name_key").alias("name"))
    keyed = materialize(keyed, "account-names")
    names = keyed.select("name").distinct()
    tops = linked_groups(similarity_links(names, threshold))
    grouped = lookup_join(keyed, tops.withColumnRenamed("node", "name"), "name", F.xxhash64("Id"))
    grouped = materialize(grouped.select("Id", "row_ord", F.coalesce("top", "name").alias("top")), "account-groups")
    sizes = grouped.groupBy("top").agg(F.min(F.struct("row_ord", "Id"))["Id"].alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return lookup_join(grouped, sizes.where("group_size > 1"), "top", F.xxhash64("Id")).where("group_id is not null").select("Id", "group_id", "group_size")


def moved_references(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the AccountId of merged accounts replaced; ``_from`` keeps the old id where it changed."""
    salt = F.xxhash64(*[c for c in rows.columns if c != "AccountId"])
    moves = merged.select(F.col("Id").alias("AccountId"), "merged_into")
    found = lookup_join(rows, moves, "AccountId", salt)
    changed = F.when(F.col("merged_into").isNotNull(), F.col("AccountId")).alias("_from")
    kept = [F.coalesce("merged_into", "AccountId").alias(c) if c == "AccountId" else F.col(f"`{c}`") for c in rows.columns]
    return found.select(*kept, changed)
