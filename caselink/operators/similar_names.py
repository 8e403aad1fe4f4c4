"""Similarity search and similarity join of names.

Names are compared by ``200 * LCS / (la + lb)`` of their word-sorted strings.
Equal strings meet in an equi-join.  The others are dealt into blocks, and each
block of candidates is searched in memory: lengths and character counts rule out
nearly all candidates before any is compared character by character.  No pair
of unlike names is ever a row, so disk and memory follow the number of names.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselink.functions.names import NameBlock, bits_of
from caselink.functions.similarity import token_sort_string
from caselink.operators.matching import scored_tiles, tiled_best
from caselink.sources.tables import materialize

#: Names of one task: large blocks cost little memory and are searched with fewer steps a name.
PROBE_TILE, CANDIDATE_TILE = 32_768, 262_144


def word_sorted(key: Column | str) -> Column:
    """The words of a match key in code point order, joined by one space."""
    return F.array_join(F.array_sort(F.filter(F.split(key, " "), lambda w: w != F.lit(""))), " ")


def token_sort_scorer(p: pd.DataFrame, c: pd.DataFrame, threshold: float = 0.0) -> pd.DataFrame:
    """Best candidate key per probe by token-sort ratio, ties to the smallest ``ord``.

    Probes without a candidate at or above ``threshold`` yield no row.
    """
    c = c.sort_values(["ord", "ckey"], kind="stable")
    keys, ords = c["ckey"].tolist(), c["ord"].tolist()
    block = NameBlock([token_sort_string(k) for k in keys])
    probes = p["pkey"].tolist()
    names = [token_sort_string(k) for k in probes]
    found, scores = block.best_of(names, bits_of(names), threshold)
    rows = [(probe, keys[best], ords[best], score) for probe, best, score in zip(probes, found.tolist(), scores.tolist()) if best >= 0]
    return pd.DataFrame(rows, columns=["pkey", "best_key", "best_ord", "score"])


def similar_strings(probes: DataFrame, names: DataFrame, threshold: float) -> DataFrame:
    """All pairs of distinct non-empty strings ``a`` (of ``probes``) and ``b`` (of ``names``) at or above ``threshold``.

    Returns a, b and score.  Both inputs have one string column.
    """

    def pairs(p: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        known, asked = c["b"].tolist(), p["a"].tolist()
        block, bits = NameBlock(known), bits_of(asked)
        rows = []
        for i, name in enumerate(asked):
            found, scores = block.alike(name, bits[:, i], threshold)
            rows += [(name, known[j], score) for j, score in zip(found.tolist(), scores.tolist())]
        return pd.DataFrame(rows, columns=["a", "b", "score"])

    a = probes.select(F.col(probes.columns[0]).alias("a"))
    b = names.select(F.col(names.columns[0]).alias("b"))
    return scored_tiles(a, b, "a", "b", pairs, "a string, b string, score double", PROBE_TILE, CANDIDATE_TILE)


def similarity_links(names: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct strings exactly as all pairs at or above ``threshold`` would.

    A pair whose ends a block has connected already is left out, so a block of
    names that are all alike gives one link per name instead of all pairs.
    """

    def links(p: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        known, asked = c["b"].tolist(), p["a"].tolist()
        block, bits = NameBlock(known), bits_of(asked)
        above = list(range(len(known) + len(asked)))

        def top(node: int) -> int:
            while above[node] != node:
                above[node] = node = above[above[node]]
            return node

        rows = []
        # Of two alike names the shorter one finds the other.
        for i, (name, found) in enumerate(zip(asked, block.no_shorter_alike(asked, bits, threshold)), len(known)):
            for j in found.tolist():
                if (one := top(i)) != (other := top(j)):
                    above[one] = other
                    rows.append((name, known[j]))
        return pd.DataFrame(rows, columns=["a", "b"])

    name = F.col(names.columns[0])
    found = scored_tiles(names.select(name.alias("a")), names.select(name.alias("b")), "a", "b", links,
                         "a string, b string", PROBE_TILE, CANDIDATE_TILE)
    return found.where("a != b")


def most_similar_names(probes: DataFrame, candidates: DataFrame, threshold: float = 0.0) -> DataFrame:
    """The best candidate of each probe that has one at or above ``threshold``, ties to the smallest ``ord``.

    ``probes`` has ``pkey``, ``candidates`` has ``ckey`` and ``ord``.  Returns pkey, best_key, best_ord and score.
    """
    known = candidates.where("ckey != ''").groupBy(word_sorted("ckey").alias("b")).agg(F.min(F.struct("ord", "ckey")).alias("first"))
    known = materialize(known, "sorted-names")
    asked = probes.select("pkey", word_sorted("pkey").alias("a")).where("a != ''")
    if threshold > 0:
        # Longer or shorter strings than these are unlike every name; whole texts are mostly longer.
        span = known.agg(F.min(F.length("b")).alias("shortest"), F.max(F.length("b")).alias("longest")).first()
        shortest, longest = (span["shortest"] or 0) * threshold, (span["longest"] or 0) * (200 - threshold)
        asked = asked.where((F.length("a") * (200 - threshold) >= shortest) & (F.length("a") * threshold <= longest))
    asked = materialize(asked, "sorted-probes")
    # Equal strings score 100 and need no search.
    equal = asked.join(known, F.col("a") == F.col("b")).select(
        "pkey", F.col("first.ckey").alias("best_key"), F.col("first.ord").alias("best_ord"), F.lit(100.0).alias("score"))
    others = asked.join(known.select("b"), F.col("a") == F.col("b"), "left_anti")
    # Names with the same words in another order share one search.
    names = others.select(F.col("a").alias("pkey")).distinct()
    found = tiled_best(names, known.select("first.ckey", "first.ord"), "pkey", "ckey",
                       lambda p, c: token_sort_scorer(p, c, threshold), probe_tile=PROBE_TILE, cand_tile=CANDIDATE_TILE)
    near = others.join(found.withColumnRenamed("pkey", "a"), "a")
    return equal.unionByName(near.select("pkey", "best_key", "best_ord", "score"))
