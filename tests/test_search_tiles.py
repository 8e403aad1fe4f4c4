"""How searches deal probes and candidates out to tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from caselink.operators import fuzzy
from caselink.operators.matching import scored_tiles


def candidates_seen(p: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
    """Tells the number of candidates that each probe meets at once."""
    return pd.DataFrame({"pkey": p["pkey"], "best_key": str(len(c)), "best_ord": 0, "score": 1.0})


def test_texts_meet_thousands_of_names_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "partial_token_scorer", lambda p, c: candidates_seen(p, c))
    probes = spark.range(100).select(F.col("id").cast("string").alias("pkey"))
    cands = spark.range(9000).select(F.col("id").cast("string").alias("ckey"), F.col("id").alias("ord"))
    assert {r.best_key for r in fuzzy.partial_token_best(probes, cands).collect()} == {"9000"}


def test_many_groups_are_not_cut_into_small_tiles(spark):
    rows = spark.range(40 * 640).select(F.col("id").cast("string").alias("pkey"), (F.col("id") % 40).alias("bucket"))
    cands = spark.range(40).select(F.col("id").cast("string").alias("ckey"), F.col("id").alias("bucket"))

    def size(p: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(p)]})

    tiles = scored_tiles(rows, cands, "pkey", "ckey", size, "n long, bucket long", group="bucket").collect()
    assert [r.n for r in tiles] == [640] * 40
