"""Join and ranking helpers that stay safe under skew and at any size.

* ``lookup_join`` left-joins a large probe table to a lookup that is unique on
  its key.  Keys that hold more than ``hot_rows`` probe rows are split over
  several salted tasks (the lookup row is copied once per salt), so a single
  account named by a third of all cases never lands in one task.  Catalyst and
  adaptive execution still pick broadcast or sort-merge for the salted join.
  The hot-key table is bounded by rows / ``hot_rows`` and checked before it
  is collected.
* ``collect_bounded`` brings a small rule or vocabulary table to the driver
  only after proving it has at most ``limit`` rows.
* ``global_rank`` numbers rows in a total order without moving all rows into
  one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from caselink.sources.tables import materialize

HOT_ROWS_CONF = "caselink.hotKeyRows"
DEFAULT_HOT_ROWS = 2_000_000


def hot_rows_setting(df: DataFrame) -> int:
    """Rows per key above which a join key counts as hot (session setting)."""
    value = df.sparkSession.conf.get(HOT_ROWS_CONF, None)
    return int(value) if value else DEFAULT_HOT_ROWS


MAX_HOT_KEYS = 100_000


def lookup_join(
    probe: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_source: Column,
    hot_rows: int | None = None,
) -> DataFrame:
    """Left join ``probe`` to ``lookup`` (unique on ``key``), splitting hot keys.

    The hot keys are found with one map-side-combined count over the probe
    and brought to the driver once (at most rows / ``hot_rows`` of them), so
    the probe side and the lookup side salt from the same small table without
    re-running the probe's plan.  Without hot keys this is a plain left join.

    ``salt_source`` is a deterministic per-row value (for instance a hash of
    the row's id) so a re-run task after an executor loss assigns the same
    salt.  Null keys never match; the salt alone spreads them over all tasks.
    """
    hot_rows = hot_rows or hot_rows_setting(probe)
    counted = (
        probe.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_rows)
        .select(key, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts"))
    )
    found = counted.limit(MAX_HOT_KEYS + 1).collect()
    no_key = F.col(key).isNull()
    if not found:
        # An expression, not a constant, which Catalyst would fold out of the join keys.
        home = F.when(no_key, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        spread = probe.withColumn("_salt", F.when(no_key, salt_source).otherwise(home))
        return spread.join(lookup.withColumn("_salt", home), [key, "_salt"], "left").drop("_salt")
    spark = probe.sparkSession
    if len(found) <= MAX_HOT_KEYS:
        hot = F.broadcast(spark.createDataFrame(found, counted.schema))
    else:
        hot = materialize(counted, "hot-keys")
    salted_probe = (
        probe.join(hot, key, "left")
        .withColumn(
            "_salt",
            F.when(no_key, salt_source).when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(salt_source, F.col("_salts"))
            ),
        )
        .drop("_salts")
    )
    salted_lookup = (
        lookup.join(hot, key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    return salted_probe.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def collect_bounded(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a small configuration table, refusing one larger than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it must stay a small rule table")
    return rows


def global_rank(df: DataFrame, order_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a smaller ``order_col``; ties share it.

    The rows are range-partitioned and written once with their partition
    number, since planning the partitioning again would draw other borders.
    Each partition's offset then comes from a tiny table of partition sizes,
    so no single task sees all rows.
    """
    placed = df.repartitionByRange(order_col).withColumn("_pid", F.spark_partition_id())
    ordered = materialize(placed, "ranges")
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total is over a handful of rows.
    before = F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_pid", F.coalesce(before, F.lit(0)).alias("_off"))
    within = F.rank().over(Window.partitionBy("_pid").orderBy(order_col))
    return (
        ordered.withColumn("_pos", within)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_pid", "_pos", "_off")
    )
