"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselink.sources.tables import materialize


def _toward_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Relink every node's neighbours to the smallest node among them and itself.

    With ``only_smaller`` a node passes on only neighbours below it (the small
    star), otherwise only neighbours above it (the large star).
    """
    both = links if only_smaller else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(smallest, "a")
    if only_smaller:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(smallest.withColumnRenamed("m", "b"))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node it can reach.

    ``links`` has two columns of one integer type; self links and nulls are
    ignored, repeated and mirrored links count once.  Returns ``node`` and
    ``component`` for every node that has a link to another one.

    Large and small stars alternate until nothing moves, which takes a number
    of passes logarithmic in the length of the longest chain.  Each pass is
    written to shared storage, so a lost executor repeats one pass at most.
    """
    a, b = links.columns
    current = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        current = materialize(_toward_smallest(_toward_smallest(current, False), True), "links")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
