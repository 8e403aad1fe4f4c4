"""Best-candidate search by tiles: exact top-1 without a cross join.

Probes and candidates are grouped (by a blocking key, or all in one group) and
each group is cut into tiles of bounded size on both sides.  A tile pair
``(group, probe tile, candidate tile)`` is one co-grouped task that scores its
probes against its candidates with vectorized numpy and emits only the best
candidate per probe; a final ``max_by`` keeps the best over candidate tiles.
Nothing ever emits all pairs, no group grows with the data, and the number of
tiles follows the measured sizes, so a hot group is split instead of landing
in one task.

Ties go to the smallest candidate ``ord``; scores are compared as doubles
computed from exact integers, so equal ratios compare equal.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROBE_TILE = 2048
CAND_TILE = 4096

_PANDAS_TYPES = {
    T.LongType: "int64",
    T.IntegerType: "int32",
    T.DoubleType: "float64",
    T.FloatType: "float32",
}

BEST_FIELDS = [
    T.StructField("best_key", T.StringType()),
    T.StructField("best_ord", T.LongType()),
    T.StructField("score", T.DoubleType()),
]


def scored_tiles(
    probes: DataFrame,
    cands: DataFrame,
    probe_key: str,
    cand_key: str,
    scorer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str | T.StructType,
    probe_tile: int = PROBE_TILE,
    cand_tile: int = CAND_TILE,
    group: str | None = None,
) -> DataFrame:
    """The rows of ``scorer(probe_pdf, cand_pdf)`` over all pairs of tiles.

    ``schema`` names the scorer's columns, and ``group`` too if it is given.
    """
    g = group or "_group"
    # Fresh column identities: both sides may come from the same table.
    probes = probes.select(*[F.col(f"`{c}`").alias(c) for c in probes.columns])
    cands = cands.select(*[F.col(f"`{c}`").alias(c) for c in cands.columns])
    if group is None:
        probes = probes.withColumn(g, F.lit(0))
        cands = cands.withColumn(g, F.lit(0))
    p_tiles = probes.groupBy(g).agg(F.count(F.lit(1)).alias("_np"))
    c_tiles = cands.groupBy(g).agg(F.count(F.lit(1)).alias("_nc"))
    # One row per group: bounded by the number of blocking keys.
    # At least four probe tiles per core over all groups while tiles keep 64 probes or more:
    # probe costs vary with text length, and small tiles even out the tasks.
    cores = probes.sparkSession.sparkContext.defaultParallelism
    share = F.ceil(F.lit(4 * cores) * F.col("_np") / F.sum("_np").over(Window.partitionBy(F.lit(0))))
    tiles = p_tiles.join(c_tiles, g).select(
        g,
        F.greatest(F.ceil(F.col("_np") / F.lit(probe_tile)),
                   F.least(share, F.ceil(F.col("_np") / F.lit(64)))).cast("int").alias("_P"),
        F.ceil(F.col("_nc") / F.lit(cand_tile)).cast("int").alias("_C"),
    )
    tiles = F.broadcast(tiles)
    tp = (
        probes.join(tiles, g)
        .withColumn("_pt", F.pmod(F.xxhash64(probe_key), F.col("_P")).cast("int"))
        .withColumn("_ct", F.explode(F.sequence(F.lit(0), F.col("_C") - 1)))
        .drop("_P", "_C")
    )
    tc = (
        cands.join(tiles, g)
        .withColumn("_ct", F.pmod(F.xxhash64(cand_key), F.col("_C")).cast("int"))
        .withColumn("_pt", F.explode(F.sequence(F.lit(0), F.col("_P") - 1)))
        .drop("_P", "_C")
    )
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dtypes = {f.name: _PANDAS_TYPES.get(type(f.dataType), object) for f in schema.fields}

    def run(p: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        # A tile pair may have one empty side, and a scorer may find nothing:
        # typed empty frames keep the Arrow conversion well defined.
        if p.empty or c.empty:
            return pd.DataFrame({name: pd.Series([], dtype=t) for name, t in dtypes.items()})
        out = scorer(p, c)
        if out.empty:
            return pd.DataFrame({name: pd.Series([], dtype=t) for name, t in dtypes.items()})
        if group is not None:
            out[g] = p[g].iloc[0]
        return out[list(dtypes)].astype(dtypes)

    # Scoring cost follows string lengths, not shuffled bytes: a fixed-count
    # repartition keeps adaptive execution from packing all tiles of a small
    # shuffle into one task, and it already satisfies the cogroup's clustering.
    spark = probes.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * cores)
    tp = tp.repartition(n, g, "_pt", "_ct")
    tc = tc.repartition(n, g, "_pt", "_ct")
    return tp.groupBy(g, "_pt", "_ct").cogroup(tc.groupBy(g, "_pt", "_ct")).applyInPandas(run, schema)


def tiled_best(
    probes: DataFrame,
    cands: DataFrame,
    probe_key: str,
    cand_key: str,
    scorer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    group: str | None = None,
    probe_tile: int = PROBE_TILE,
    cand_tile: int = CAND_TILE,
    extra_fields: list[T.StructField] | None = None,
) -> DataFrame:
    """Best candidate per ``(probe_key[, group])``.

    ``probes`` holds distinct ``probe_key`` values (per group) plus the columns
    the scorer needs; ``cands`` holds ``cand_key``, ``ord`` and the scorer's
    columns.  ``scorer(probe_pdf, cand_pdf)`` returns one row per probe with
    ``probe_key, best_key, best_ord, score`` (and ``extra_fields``), or no row
    when nothing scores.
    """
    keys = [probe_key] if group is None else [group, probe_key]
    schema = T.StructType([probes.schema[k] for k in keys] + BEST_FIELDS + (extra_fields or []))
    scored = scored_tiles(probes, cands, probe_key, cand_key, scorer, schema, probe_tile, cand_tile, group)
    extra = [f.name for f in (extra_fields or [])]
    best = F.max_by(
        F.struct("best_key", "best_ord", "score", *extra),
        F.struct(F.col("score"), -F.col("best_ord")),
    )
    reduced = scored.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, "_b.best_key", "_b.best_ord", "_b.score", *[f"_b.{e}" for e in extra]
    )
    return reduced
