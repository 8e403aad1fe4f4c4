"""Hard negatives for contrastive training, by score slots.

Every anchor has a few positives, its best-scored rows of the same label.  A hard
negative of a positive has another label and a score between two percentages of
the positive's score.  These windows overlap, but their upper limits cut all
scores into disjoint slots, so one pass serves all positives: each task keeps the
best rows of each slot, the slots are merged, and a positive takes the first rows
from its own upper limit down.

Anchors meet all rows in blocks of bounded size.  Only the best few rows of a
block leave it.

Defined results: scores are exact whole numbers (a hundred times one must fit 64 bits), ties go
to the smaller id; rows without id, label or vector, or with a null component,
take no part; repeated ids keep one row, the smallest by label and vector; of
vectors of different lengths the common components count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselink.sources.tables import materialize

ANCHOR_BLOCK = 2_048
ROW_BLOCK = 8_192
ANCHORS_AT_ONCE = 128
NONE = np.iinfo(np.int64).min


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    values, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width and np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * width < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _first(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` best allowed scores of each row, ties to smaller ids."""
    scores = np.where(allowed, scores, NONE)
    least = np.partition(scores, -count, axis=1)[:, -count] if scores.shape[1] > count else np.full(len(scores), NONE)
    row, column = np.nonzero(allowed & (scores >= least[:, None]))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < count], column[place < count]


def _in_blocks(anchors: DataFrame, rows: DataFrame, best, fields: str) -> DataFrame:
    """Apply ``best`` to every block of anchors with every block of rows."""
    spark = rows.sparkSession
    blocks = [max(1, -(-t.count() // size)) for t, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK))]
    keys = ["anchor_block", "row_block"]

    def dealt(table: DataFrame, own: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int").alias(keys[own])
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1))).alias(keys[1 - own])
        # Scoring costs far more than its bytes suggest, so blocks keep tasks of their own.
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(blocks[0] * blocks[1], 10_000))
        own_columns = [F.col(c).alias(c) for c in table.columns]  # both sides may come from one table
        return table.select(*own_columns, block, every).repartition(tasks, *keys).groupBy(*keys)

    def score(one: pa.Table, other: pa.Table) -> pa.Table:
        found = []
        if len(one) and len(other):
            vectors, ids, labels = _matrix(other["vector"]), other["id"].to_numpy(), other["label"].to_numpy()
            for start in range(0, len(one), ANCHORS_AT_ONCE):
                part = one.slice(start, ANCHORS_AT_ONCE)
                scores = _products(_matrix(part["vector"]), vectors)
                same = part["label"].to_numpy()[:, None] == labels
                anchor = part["id"].to_numpy()
                for slot, row, column in best(part, anchor, ids, scores, same):
                    found.append((anchor[row], np.full(len(row), slot), ids[column], scores[row, column]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["anchor_id", "slot", "id", "score"])

    return dealt(anchors, 0).cogroup(dealt(rows, 1)).applyInArrow(score, fields)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of each anchor and slot; Spark drops the others before the shuffle too."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    lower_percent: int = 30,
    upper_percent: int = 90,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives of the rows that ``is_anchor`` (over column ``id``) selects; vectors hold whole numbers.

    Returns anchor_id, positive_id, rank (from 1 for each positive), negative_id, positive_score and negative_score.
    """
    plain = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"), F.col(vector_column).cast("array<bigint>").alias("vector")
    )
    usable = plain.where("id is not null and label is not null and vector is not null").where(F.forall("vector", lambda x: x.isNotNull()))
    rows = materialize(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    anchors = rows.where(is_anchor)
    fields = "anchor_id bigint, slot bigint, id bigint, score bigint"

    def best_positives(part, anchor, ids, scores, same):
        yield 0, *_first(scores, same & (anchor[:, None] != ids), ids, positives)

    top = materialize(_ranked(_in_blocks(anchors, rows, best_positives, fields), positives), "positives")
    chosen = top.groupBy(F.col("anchor_id").alias("id")).agg(F.reverse(F.array_sort(F.collect_list("score"))).alias("positive_scores"))

    def best_negatives(part, anchor, ids, scores, same):
        known = _matrix(part["positive_scores"])
        given = np.arange(known.shape[1]) < part["positive_scores"].combine_chunks().value_lengths().to_numpy()[:, None]
        upper = np.where(given, upper_percent * known // 100, NONE)
        lower = np.where(given, -(-lower_percent * known // 100), 0)
        below = np.append(upper[:, 1:], np.full((len(upper), 1), NONE), axis=1)
        for slot in range(known.shape[1]):
            # Positives that reach this slot from above need no score under the slot's own lower limit.
            high, low, least = (limit[:, slot, None] for limit in (upper, below, lower))
            yield slot, *_first(scores, ~same & (scores <= high) & (scores > low) & (scores >= least), ids, negatives)

    slots = materialize(_ranked(_in_blocks(anchors.join(chosen, "id"), rows, best_negatives, fields), negatives), "negatives")
    # At most ``positives`` times ``negatives`` rows an anchor, the highest scores first.
    merged = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "id"))).alias("merged"))
    pairs = top.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(merged, "anchor_id")
    score = F.col("positive_score")
    fitting = F.filter("merged", lambda n: (-100 * n["down"] <= upper_percent * score) & (-100 * n["down"] >= lower_percent * score))
    taken = pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(fitting, 1, negatives)).alias("at", "n"))
    return taken.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("negative_id"), "positive_score", (-F.col("n.down")).alias("negative_score")
    )
