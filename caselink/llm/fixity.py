"""Fixity audit of archive replicas with Merkle trees.

The records of an archive file are hashed and grouped by ordered ranges of
byte offsets.  Each range has a hash over its records, and each level above
hashes a fixed number of neighbouring ranges, up to one root per archive.  An
audit compares roots and goes down only where hashes differ, so equal archives
cost one comparison and a damaged record is found in a few steps.

Groups are bounded: a range holds the records that start in it, a node above
holds ``FANOUT`` children at most.

Defined results: repeated records count with their number; a null archive is
an archive of its own; rows without an offset lie at offset -1; a null record
counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselink.sources.tables import materialize

FANOUT = 16
RANGE_BYTES = 1 << 18


def record_digests(records: DataFrame, archive: str = "archive", offset: str = "offset", record: str = "record") -> DataFrame:
    """One row per distinct record place and content: archive, offset, digest and copies."""
    digest = F.sha2(F.coalesce(F.col(record).cast("binary"), F.lit(b"")), 256)
    plain = records.select(
        F.coalesce(F.col(archive).cast("string"), F.lit("")).alias("archive"),
        F.coalesce(F.col(offset).cast("bigint"), F.lit(-1)).alias("offset"),
        digest.alias("digest"),
    )
    counted = plain.groupBy("archive", "offset", "digest").agg(F.count(F.lit(1)).alias("copies"))
    return materialize(counted, "record-digests")


def _joined_hash(*parts: str) -> Column:
    texts = F.transform(F.sort_array(F.collect_list(F.struct(*parts))), lambda p: F.concat_ws(":", *(p[x] for x in parts)))
    return F.sha2(F.array_join(texts, "\n"), 256).alias("hash")


def merkle_levels(digests: DataFrame, depth: int, range_bytes: int = RANGE_BYTES) -> list[DataFrame]:
    """Tree levels from the offset ranges (first) to the roots (last): archive, node, hash."""
    place = F.floor(F.greatest("offset", F.lit(0)) / F.lit(range_bytes))
    leaves = digests.withColumn("node", place).groupBy("archive", "node").agg(_joined_hash("offset", "digest", "copies"))
    levels = [materialize(leaves, "ranges")]
    for _ in range(depth):
        above = levels[-1].withColumn("child", F.col("node")).withColumn("node", F.floor(F.col("node") / F.lit(FANOUT)))
        levels.append(materialize(above.groupBy("archive", "node").agg(_joined_hash("child", "hash")), "nodes"))
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    other = right.withColumnRenamed("hash", "other")
    return left.join(other, ["archive", "node"], "full").where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "node")


def audit_replicas(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Locate records that differ between two replicas, given as record digests.

    Returns archive, offset, ``status`` (``changed``, ``missing`` or ``extra``
    in the replica) and the digests of both sides, comma-joined if several
    records share an offset.
    """
    last = original.unionByName(replica).agg(F.max("offset")).first()[0] or 0
    depth, top = 0, max(last, 0) // range_bytes
    while top:
        depth, top = depth + 1, top // FANOUT
    ours, theirs = (merkle_levels(d, depth, range_bytes) for d in (original, replica))
    suspects = _differing(ours[-1], theirs[-1])
    for level in reversed(range(depth)):
        parents = suspects.withColumnRenamed("node", "parent")
        below = [
            side[level].withColumn("parent", F.floor(F.col("node") / F.lit(FANOUT))).join(parents, ["archive", "parent"], "left_semi")
            for side in (ours, theirs)
        ]
        suspects = materialize(_differing(*(b.select("archive", "node", "hash") for b in below)), "suspects")
    place = F.floor(F.greatest("offset", F.lit(0)) / F.lit(range_bytes))
    sides = []
    for digests, name in ((original, "expected"), (replica, "found")):
        inside = digests.withColumn("node", place).join(suspects, ["archive", "node"], "left_semi")
        text = F.array_join(F.sort_array(F.collect_list(F.concat_ws("*", "digest", "copies"))), ",")
        sides.append(inside.groupBy("archive", "offset").agg(text.alias(name)))
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed")
    both = sides[0].join(sides[1], ["archive", "offset"], "full").where(~F.col("expected").eqNullSafe(F.col("found")))
    return both.select("archive", "offset", status.alias("status"), "expected", "found")
