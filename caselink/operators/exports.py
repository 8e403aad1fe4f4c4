"""Linking cases to plain exports: exact match keys first, then similar names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.operators.joins import global_rank, lookup_join
from caselink.operators.similar_names import most_similar_names
from caselink.sources.tables import VERSION_KEY, materialize


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name, each trimmed, joined by a space; a missing one leaves no space."""
    return T.strip_ws(F.concat_ws(" ", T.strip_ws(first), T.strip_ws(last)))


def link_by_name(versions: DataFrame, records: DataFrame, stored: str, key: Column, threshold: int = 85) -> DataFrame:
    """The record id and the method for every case version.

    ``records`` has ``Id``, ``key`` and ``row_ord``.  A ``stored`` id that is not blank stays.
    Else the first record with the same key is taken (``exact``), else the first one with
    the most similar key at or above ``threshold`` (``fuzzy``), else "" (``no_match``).
    """
    known = records.where("key != ''").groupBy(F.col("key").alias("ckey")).agg(
        F.min("row_ord").alias("ord"), F.min_by("Id", "row_ord").alias("found"))
    known = materialize(known, "export-keys")
    open_key = F.when(T.is_blank(stored) & (key != ""), key)
    asked = materialize(versions.select(*VERSION_KEY, stored, open_key.alias("pkey")), "export-probes")
    keys = asked.select("pkey").where("pkey is not null").distinct()
    exact = keys.join(known, keys.pkey == known.ckey).select("pkey", "found", F.lit("exact").alias("how"))
    others = keys.join(known, keys.pkey == known.ckey, "left_anti")
    # Rows of text files are ordered by file and position; the search takes one number.
    ranked = global_rank(known.select("ckey", "ord"), "ord", "place").select("ckey", F.col("place").alias("ord"))
    similar = most_similar_names(others, ranked, threshold)
    fuzzy = similar.join(known, similar.best_key == known.ckey).select("pkey", "found", F.lit("fuzzy").alias("how"))
    matches = materialize(exact.unionByName(fuzzy), "export-matches")
    linked = lookup_join(asked, matches, "pkey", F.xxhash64(*VERSION_KEY))
    kept = ~T.is_blank(stored)
    return linked.select(
        *VERSION_KEY,
        F.when(kept, F.col(stored)).otherwise(F.coalesce("found", F.lit(""))).alias(stored),
        F.when(kept, "stored").otherwise(F.coalesce("how", F.lit("no_match"))).alias("method"),
    )
