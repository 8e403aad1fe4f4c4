"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Each document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in at most ``radius`` bits are linked, without exception: the bit
masks below are built so that any ``radius`` positions are left out together
by at least one mask, so two fingerprints within the radius agree completely
under that mask and meet in its table.

Equal fingerprints collapse before any search, so a text copied a million
times costs one row there.  A table bucket yields at most one link per member,
never all its pairs.

Defined results: null, empty and blank texts have fingerprint 0 and are linked
like any other; fewer words than a shingle form one shingle; repeated rows and
ids keep one row each; a null id never names a component unless all ids of the
component are null.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselink.llm.components import connected_components
from caselink.sources.tables import materialize

BITS = 64
SEED = 42
GATHERED = 65_536


def simhash(text: str, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) white-space words of a text, unsigned."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t or "", shingle_words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprint(text)


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bit positions are all zero in at least one.

    Position i carries a non-zero vector over GF(2) with radius + 1 digits, and
    a mask keeps the positions whose vector has odd overlap with the mask's own
    vector.  Any ``radius`` vectors leave some non-zero vector orthogonal.
    """
    vectors = 2 ** (radius + 1) - 1
    position = [i % vectors + 1 for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (position[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bucket_links(radius: int) -> Column:
    """Links that connect the members of a bucket exactly as all close pairs would."""

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def link(buckets: pa.Array) -> pa.Array:
        result = []
        for bucket in buckets:
            rest = bucket.values.to_numpy().view(np.uint64)
            links: list[dict[str, int]] = []
            queue: list[np.uint64] = []
            while rest.size:
                if not queue:
                    queue.append(rest[0])
                    rest = rest[1:]
                near = queue.pop()
                close = np.bitwise_count(rest ^ near) <= radius
                if close.any():
                    found = rest[close]
                    rest = rest[~close]
                    queue.extend(found)
                    a = _signed(int(near))
                    links.extend({"a": a, "b": b} for b in found.view(np.int64).tolist())
            result.append(links)
        return pa.array(result, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return link


def _meeting_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links inside buckets too large to gather, with work linear in their size.

    Two fingerprints within the radius share a meeting point that lies within
    half the radius (rounded down) of one and within the remaining half of the
    other.  All members that reach a point link to one that is in its inner half.
    """
    inner = radius // 2
    steps = []
    for mask in masks:
        free = [i for i in range(BITS) if not mask >> i & 1]
        flips = [(sum(1 << i for i in c), n <= inner) for n in range(radius - inner + 1) for c in combinations(free, n)]
        steps.append(F.array(*(F.struct(F.lit(_signed(f)).alias("flip"), F.lit(near).alias("near")) for f, near in flips)))
    points = members.select("table", "key", "print", F.explode(F.element_at(F.array(*steps), F.col("table") + 1)).alias("s")).select(
        "table", "key", "print", F.col("print").bitwiseXOR(F.col("s.flip")).alias("point"), F.col("s.near").alias("near")
    )
    hub = F.min(F.when(F.col("near"), F.col("print"))).over(Window.partitionBy("table", "key", "point"))
    return points.select(hub.alias("a"), F.col("print").alias("b")).where("a != b").distinct()


def fingerprint_links(prints: DataFrame, radius: int, gathered: int = GATHERED) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints within ``radius`` bits.

    ``prints`` has one column ``print`` without repeats.  Buckets of up to
    ``gathered`` fingerprints (8 bytes each) are searched in one place, larger
    ones through meeting points; both are exact.
    """
    masks = covering_masks(radius)
    tables = F.array(
        *(F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks))
    )
    keyed = prints.select("print", F.explode(tables).alias("t")).select("t.table", "t.key", "print")
    size = F.count(F.lit(1)).over(Window.partitionBy("table", "key"))
    crowded = materialize(keyed.withColumn("size", size).where("size > 1"), "buckets")
    small = (
        crowded.where(F.col("size") <= gathered)
        .groupBy("table", "key")
        .agg(F.collect_list("print").alias("prints"))
        .select(F.explode(_bucket_links(radius)("prints")).alias("l"))
        .select("l.a", "l.b")
    )
    large = crowded.where(F.col("size") > gathered)
    return small if large.isEmpty() else small.unionByName(_meeting_links(large, masks, radius))


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    gathered: int = GATHERED,
) -> DataFrame:
    """Group documents whose fingerprints are linked directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id of its group.
    """
    prints = materialize(
        documents.select(F.col(id_column).alias("id"), simhash_fingerprint(F.col(text_column), shingle_words).alias("print")),
        "fingerprints",
    )
    distinct = materialize(prints.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("print"), radius, gathered))
    rooted = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("component", "print")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("print", "root").join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print", "left").select(
        F.col("id").alias(id_column), F.col("print").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Documents without an id stay, since no group can be named after them.
    Repeated rows of one id keep one row.
    """
    groups = near_duplicate_groups(documents, id_column, text_column, **options)
    dropped = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    named = documents.where(F.col(id_column).isNotNull()).join(dropped, id_column, "left_anti")
    order = Window.partitionBy(id_column).orderBy(F.xxhash64(text_column))
    copies = named.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), F.row_number().over(order).alias("copy"))
    return copies.where("copy = 1").select("row.*").unionByName(documents.where(F.col(id_column).isNull()))
