"""Mix document sources in the proportions of target weights.

Every source is cut into blocks of equal size, and blocks take turns in
numbered slots.  The n-th block of a source with share w may run from slot
floor((n - 1) / w) on and must run before slot ceil(n / w); among the blocks
that may run, the one with the earliest deadline goes first.  At every slot
each source is then less than one block away from its exact share, however long
the mix is: the schedule covers the whole input, in exact fractions, and does not
repeat.

A schedule holds at most about ``MOST_BLOCKS`` blocks, so blocks grow with very
large inputs.  No row is dropped or repeated: when a source runs out its slots
stay empty, and the others keep their proportions to each other.

Defined results: null sources and sources without a weight share the stream and
weight named None; repeated rows each keep a place; extra columns of any name are
kept, but ``mix_slot`` and ``mix_place`` are replaced.
"""

from __future__ import annotations

from fractions import Fraction
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_BLOCKS = 1_000_000
NAMED_SOURCES = 1_000
SHARD_ROWS = 100_000


def pfair_schedule(weights: list[float], blocks: list[int]) -> list[tuple[int, int, int]]:
    """Slot, source and number (from 0) of every block, in the order they run."""
    exact = [Fraction(w) for w in weights]
    total = sum(exact)
    if total <= 0 or min(exact) < 0:
        raise ValueError("weights must not be negative, and one at least must be positive")
    # A share is whole / part; whole numbers keep every release and deadline exact.
    shares = [(share.numerator, share.denominator) for share in (w / total for w in exact)]
    waiting = [(0, source, 0) for source, count in enumerate(blocks) if count and shares[source][0]]
    heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    order, slot = [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])  # slots of sources that have run out stay empty
        while waiting and waiting[0][0] <= slot:
            _, source, block = heappop(waiting)
            whole, part = shares[source]
            heappush(ready, (-(-(block + 1) * part // whole), source, block))
        _, source, block = heappop(ready)
        order.append((slot, source, block))
        slot += 1
        if block + 1 < blocks[source]:
            whole, part = shares[source]
            heappush(waiting, ((block + 1) * part // whole, source, block + 1))
    return order


def damped_weights(documents: DataFrame, source_column: str = "source", power: float = 0.5) -> dict[str | None, float]:
    """Weights that follow source sizes to a power below 1, so large sources weigh less.

    The ``NAMED_SOURCES`` largest sources get weights of their own.  All others
    share a stream, under None, that weighs as much as they would one by one.
    """
    counts = documents.groupBy(F.col(source_column).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    weighed = counts.withColumn("weight", F.pow("rows", F.lit(power)))
    total = weighed.agg(F.sum("weight"), F.count(F.lit(1))).first()
    named = weighed.where("source is not null").orderBy(F.desc("rows"), "source").limit(NAMED_SOURCES).collect()
    weights: dict[str | None, float] = {r["source"]: r["weight"] for r in named}
    return weights | ({None: max(total[0] - sum(weights.values()), 1.0)} if total[1] > len(named) else {})


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of each ``stream`` from 0 without bringing a stream together.

    Rows are spread over shards by a hash.  Each shard numbers its own rows,
    and a table of shard sizes tells how many rows come before it.
    """
    shards = max(16, rows.count() // SHARD_ROWS)
    spread = rows.withColumn("shard", F.pmod(F.xxhash64(*order), F.lit(shards)).cast("int"))
    sizes = spread.groupBy("stream", "shard").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("stream").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("stream", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("stream", "shard").orderBy(*order)) - 1
    return spread.withColumn("own", own).join(starts, ["stream", "shard"]).select("row", "stream", (F.col("start") + F.col("own")).alias("number"))


def mix_sources(
    documents: DataFrame,
    weights: dict[str | None, float],
    source_column: str = "source",
    id_column: str = "doc_id",
    block_rows: int = 16,
) -> DataFrame:
    """Add ``mix_slot`` and ``mix_place``, whose order is the mixed order.

    ``mix_slot`` (bigint) is the slot of the row's block and ``mix_place`` (int)
    the row's place in the block.
    """
    named = [s for s in weights if s is not None]
    values = [weights.get(s, 0.0) for s in [*named, None]]
    positive = [v for v in values if v > 0] or [1.0]
    # Rows of unlisted or weightless sources still need a place, the rarest ones.
    values = [v if v > 0 else min(positive) / 1000 for v in values]
    spark = documents.sparkSession
    streams = spark.createDataFrame([(s, i) for i, s in enumerate(named)], "name string, known int")
    plain = documents.drop("mix_slot", "mix_place")
    hashable = [F.col(f"`{c}`") for c, kind in plain.dtypes if "map<" not in kind]
    rows = plain.select(F.struct("*").alias("row"), F.col(source_column).cast("string").alias("name"), F.col(id_column).alias("id"), F.xxhash64(*hashable).alias("content"))
    known = rows.join(F.broadcast(streams), "name", "left").withColumn("stream", F.coalesce("known", F.lit(len(named))))
    sizes = {r["stream"]: r["count"] for r in known.groupBy("stream").count().collect()}
    block_rows = max(block_rows, -(-sum(sizes.values()) // MOST_BLOCKS))
    blocks = [-(-sizes.get(i, 0) // block_rows) for i in range(len(values))]
    slots, sources, numbers = zip(*pfair_schedule(values, blocks)) if sizes else ((), (), ())
    turns = pa.table({"mix_slot": pa.array(slots, pa.int64()), "stream": pa.array(sources, pa.int32()), "block": pa.array(numbers, pa.int64())})
    placed = _numbered(known, [F.col("id"), F.col("content")]).withColumn("block", F.floor(F.col("number") / F.lit(block_rows)))
    return placed.join(spark.createDataFrame(turns), ["stream", "block"]).select(
        "row.*", "mix_slot", (F.col("number") % block_rows).cast("int").alias("mix_place")
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """Lay rows out so that files and the rows in them follow the mixed order."""
    return mixed.repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", "mix_place")
