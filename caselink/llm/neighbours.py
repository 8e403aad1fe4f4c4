"""Approximate nearest neighbours by NN-descent and greedy graph search.

A graph links every distinct vector to near ones.  It starts from blocks of
vectors that lie around the same reference points.  Then neighbours of a vector
meet at that vector and learn of each other, round after round: near vectors
tend to share neighbours, so the links close in on the true ones.  A query
walks the graph from its start towards ever nearer vectors and stops when no
step leads to a nearer one.

Equal vectors are one node, so any number of copies adds no work and no links;
results name the copies by ascending id.

Defined results: vectors that are null, zero, or hold null or non-finite
components take no part; repeated ids keep one row per distinct vector; an
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselink.sources.tables import materialize

LINKS = 32
MEETING = 16
SHARED = 8
PIVOTS = 128
BLOCK = 512
STARTS = 3
CHANGED = 0.05
BEAM = 400
FIRST_STEPS = 3
POOL = "array<struct<distance:double,node:bigint,open:boolean>>"
NEAR = "array<struct<distance:float,node:bigint>>"


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows that can be compared, as ``id`` and ``vector`` (array<float>)."""
    plain = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return plain.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().astype(np.float32).reshape(len(flat), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def _nearest_rows(nodes: np.ndarray, matrix: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the positions and distances of its ``keep`` nearest others."""
    distances = _distances(matrix, matrix)
    np.fill_diagonal(distances, np.inf)
    keep = min(keep, len(nodes) - 1)
    at = np.argpartition(distances, keep - 1, axis=1)[:, :keep]
    return at, np.take_along_axis(distances, at, axis=1)


def _near_lists(nodes: np.ndarray, at: np.ndarray, distances: np.ndarray) -> pa.Array:
    width = at.shape[1]
    pairs = pa.StructArray.from_arrays(
        [pa.array(distances.ravel().astype(np.float32)), pa.array(nodes[at.ravel()])], ["distance", "node"]
    )
    return pa.ListArray.from_arrays(pa.array(np.arange(0, at.size + 1, width, dtype=np.int32)), pairs)


def _starting_links(nodes: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Link vectors inside blocks of vectors with the same nearest pivots."""

    @F.arrow_udf("int")
    def place(vectors: pa.Array) -> pa.Array:
        nearest = np.argsort(_distances(_matrix(vectors), pivots), axis=1)[:, :2]
        return pa.array((nearest[:, 0] * len(pivots) + nearest[:, -1]).astype(np.int32))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            while len(rest) >= 2 * BLOCK:
                yield from link(rest.slice(0, BLOCK))
                rest = rest.slice(BLOCK)
        if rest is not None:
            yield from link(rest)

    def link(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table) > 1:
            ids = table["node"].to_numpy()
            at, distances = _nearest_rows(ids, _matrix(table["vector"]), LINKS)
            yield pa.RecordBatch.from_arrays([pa.array(ids), _near_lists(ids, at, distances)], ["node", "near"])

    placed = nodes.withColumn("place", place("vector"))
    ordered = placed.repartitionByRange("place", "node").sortWithinPartitions("place", "node").select("node", "vector")
    return ordered.mapInArrow(blocks, f"node bigint, near {NEAR}")


def _merged(found: DataFrame) -> DataFrame:
    """Keep the ``LINKS`` nearest distinct neighbours found for each node."""
    nearest = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, LINKS)
    return found.groupBy("node").agg(nearest.alias("near"))


def _introduced(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Let the neighbours of every node, in both directions, learn of each other."""

    @F.arrow_udf(f"array<struct<node:bigint,near:{NEAR}>>")
    def meet(groups: pa.Array) -> pa.Array:
        rows = []
        for group in groups:
            members = group.values
            ids = members.field("node").to_numpy()
            if len(ids) < 2:
                rows.append([])
                continue
            at, distances = _nearest_rows(ids, _matrix(members.field("vector")), SHARED)
            near = [[{"distance": d, "node": n} for d, n in zip(*r)] for r in zip(distances.tolist(), ids[at].tolist())]
            rows.append([{"node": i, "near": n} for i, n in zip(ids.tolist(), near)])
        near_kind = pa.list_(pa.struct([("distance", pa.float32()), ("node", pa.int64())]))
        return pa.array(rows, pa.list_(pa.struct([("node", pa.int64()), ("near", near_kind)])))

    nearest = F.slice("near", 1, MEETING)
    links = graph.select("node", F.explode(nearest).alias("n")).select("node", F.col("n.node").alias("other"), F.col("n.distance").alias("distance"))
    # The way back is bounded as well: a node hears of the nearest nodes that name it.
    rank = F.row_number().over(Window.partitionBy("other").orderBy("distance", "node"))
    back = links.withColumn("rank", rank).where(F.col("rank") <= MEETING).select(F.col("other").alias("node"), F.col("node").alias("other"))
    both = links.select("node", "other").unionByName(back).distinct()
    vectors = nodes.select(F.col("node").alias("other"), "vector")
    gathered = both.join(vectors, "other").groupBy("node").agg(F.collect_list(F.struct(F.col("other").alias("node"), "vector")).alias("group"))
    return gathered.select(F.explode(meet("group")).alias("m")).select("m.node", "m.near")


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """NN-descent graph over ``node`` and ``vector``: ``node`` and its ``near`` list."""
    count = nodes.count()
    share = min(1.0, 4 * STARTS * PIVOTS / max(count, 1))
    # Reference points are a bounded sample; every vector is indexed.
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < round(share * 1_000_000) + 1).select("vector")
    points = sample.limit(8 * STARTS * PIVOTS).toArrow()["vector"]
    if not len(points):
        return nodes.select("node", F.array().cast(NEAR).alias("near"))
    pivots = np.array_split(np.random.default_rng(5).permutation(_matrix(points))[: STARTS * PIVOTS], min(STARTS, len(points)))
    found = [_starting_links(nodes, p) for p in pivots]
    graph = materialize(_merged(found[0].unionByName(found[1]).unionByName(found[2]) if len(found) == 3 else found[0]), "graph")
    changed = 1.0
    while changed > CHANGED:
        better = materialize(_merged(graph.unionByName(_introduced(graph, nodes))), "graph")
        new = F.size(F.array_except(better["near.node"], graph["near.node"]))
        # Links only ever get shorter, so the share of new ones falls to nothing.
        changed = better.join(graph, "node").agg(F.sum(new) / F.greatest(F.sum(F.size(better["near"])), F.lit(1))).first()[0] or 0.0
        graph = better
    return graph


def _walk(queries: DataFrame, nodes: DataFrame, graph: DataFrame, wanted: int) -> DataFrame:
    """Greedy search: per query node, the nearest nodes met on the way.

    Each query keeps the ``BEAM`` nearest nodes.  In every step it visits the
    neighbours of those it has not looked at yet, and it stops when a step
    brings none of its ``wanted`` nearest.
    """

    @F.arrow_udf("double")
    def distance(ones: pa.Array, others: pa.Array) -> pa.Array:
        a, b = (x.flatten().to_numpy().astype(np.float64).reshape(len(x), -1) for x in (ones, others))
        return pa.array(np.sqrt(((a - b) ** 2).sum(axis=1)))

    @F.arrow_udf(POOL)
    def merge(pools: pa.Array, arrivals: pa.Array, steps: pa.Array) -> pa.Array:
        merged = []
        for pool, new, step in zip(pools, arrivals, steps.to_pylist()):
            old = [pool.values.field(n).to_numpy(zero_copy_only=False) for n in ("distance", "node")]
            if new.is_valid:
                found = [new.values.field(n).to_numpy() for n in ("distance", "node")]
                fresh = ~np.isin(found[1], old[1])
            else:
                found, fresh = [np.zeros(0), np.zeros(0, np.int64)], np.zeros(0, bool)
            distances, ids = (np.concatenate([o, f[fresh]]) for o, f in zip(old, found))
            best = np.lexsort((ids, distances))[:BEAM]
            is_open = best >= len(old[0])
            going = step < FIRST_STEPS or is_open[:wanted].any()
            merged.append(
                [{"distance": d, "node": n, "open": o} for d, n, o in zip(distances[best].tolist(), ids[best].tolist(), (is_open & going).tolist())]
            )
        return pa.array(merged, pa.list_(pa.struct([("distance", pa.float64()), ("node", pa.int64()), ("open", pa.bool_())])))

    asked = queries.select(F.col("node").alias("query"), F.col("vector").alias("here"))
    start = F.struct(F.lit(0.0).alias("distance"), F.col("node").alias("node"), F.lit(True).alias("open"))
    pool = materialize(queries.select(F.col("node").alias("query"), F.array(start).alias("pool")), "search")
    reach = graph.select(F.col("node").alias("via"), F.transform("near", lambda n: n["node"]).alias("next"))
    places = nodes.select(F.col("node").alias("next"), F.col("vector").alias("there"))
    step = 0
    while not pool.where(F.exists("pool", lambda p: p["open"])).isEmpty():
        open_nodes = F.transform(F.filter("pool", lambda p: p["open"]), lambda p: p["node"])
        met = pool.select("query", F.explode(open_nodes).alias("via")).join(reach, "via").select("query", F.explode("next").alias("next"))
        # Beyond the farthest node of a full pool nothing can enter it.
        farthest = F.when(F.size("pool") >= BEAM, F.element_at("pool", -1)["distance"])
        limits = asked.join(pool.select("query", farthest.alias("farthest")), "query")
        visited = met.distinct().join(places, "next").join(limits, "query")
        measured = visited.select("query", "farthest", F.col("next").alias("node"), distance("here", "there").alias("distance"))
        near_enough = measured.where(F.col("farthest").isNull() | (F.col("distance") < F.col("farthest")))
        arrived = near_enough.groupBy("query").agg(F.collect_list(F.struct("distance", "node")).alias("new"))
        pool = materialize(
            pool.join(arrived, "query", "left").select("query", merge("pool", "new", F.lit(step)).alias("pool")), "search"
        )
        step += 1
    return pool.select(F.col("query").alias("node"), F.explode("pool").alias("p")).select(
        "node", F.col("p.node").alias("near"), F.col("p.distance").alias("score")
    )


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Nearest other rows of the rows that ``is_query`` (over column ``id``) selects.

    Returns query_id, rank from 1, id and score, the Euclidean distance in
    double precision; ties go to the smaller id.
    """
    usable = usable_vectors(vectors, id_column, vector_column)
    copies = Window.partitionBy("vector").orderBy("id")
    # A query needs no more copies of a vector than it returns rows, itself aside.
    first = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1)
    heads = first.where("copy = 1").select(F.col("id").alias("node"), "vector")
    nodes = materialize(heads, "nodes")
    members = materialize(first.join(nodes, "vector").select("node", "id").distinct(), "members")
    asked = materialize(usable.where(is_query).join(nodes, "vector").select(F.col("id").alias("query_id"), "node").distinct(), "queries")
    starts = nodes.join(asked.select("node").distinct(), "node", "left_semi")
    near = _walk(starts, nodes, neighbour_graph(nodes), neighbours + 1)
    # Copies of a query share its search; every one takes its own row out.
    listed = near.join(members.withColumnRenamed("node", "near"), "near").select("node", "score", "id")
    best = Window.partitionBy("node").orderBy("score", "id")
    top = listed.withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours + 1)
    others = asked.join(top, "node").where("id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return others.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= neighbours)
