"""Nearest neighbours by inner product, from robust-pruned directed graphs.

Vectors are dealt to shards of bounded size, and each shard gets a graph. To place a
vector, a greedy search from fixed entry points proposes neighbours; of these, relaxed
distance pruning keeps edges that lead in different directions. A query walks every
shard's graph with a beam of its best vectors so far, and the shards' results are merged.

An extra coordinate gives all vectors of a shard the same length, which turns the largest
inner product into the smallest distance. Equal vectors enter a graph once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.text import stored

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
DEGREE, BEAM, EXPAND, RELAXATION, BATCH = 32, 96, 4, 1.2, 256
PAIR = "query_id long, vec_id long, score double"


def beam_search(vectors: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nodes (-1: none) and products of the best vectors that its walk met, best first."""
    rows = np.arange(len(queries))[:, None]
    nodes = np.broadcast_to(entries, (len(queries), len(entries))).copy()
    score = queries @ vectors[entries].T
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, entries] = seen[:, -1] = True
    done = np.zeros(nodes.shape, bool)
    while True:
        waiting = np.where(done | (nodes < 0), -np.inf, score)
        best = np.argsort(-waiting, axis=1, kind="stable")[:, :EXPAND]
        active = np.isfinite(waiting[rows, best])
        if not active.any():
            order = np.argsort(-score, axis=1, kind="stable")
            return nodes[rows, order], score[rows, order]
        done[rows, best] = True
        found = np.where(active[:, :, None], graph[nodes[rows, best]], -1).reshape(len(queries), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows, found]] = -1
        seen[rows, found] = True
        new = np.where(found < 0, -np.inf, np.einsum("qd,qnd->qn", queries, vectors[found], optimize=True))
        nodes, score = np.hstack([nodes, found]), np.hstack([score, new])
        done = np.hstack([done, found < 0])
        keep = np.argpartition(-score, beam - 1, axis=1)[:, :beam] if score.shape[1] > beam else np.arange(score.shape[1])[None]
        nodes, score, done = nodes[rows, keep], score[rows, keep], done[rows, keep]


def robust_prune(vectors: np.ndarray, points: np.ndarray, nodes: np.ndarray, relaxation: float) -> np.ndarray:
    """At most ``DEGREE`` neighbours of each point out of ``nodes`` (-1: none): the nearest one
    stays and removes all others that are closer to it, by the relaxation, than to the point."""
    rows = np.arange(len(points))
    length = float(vectors[points[0]] @ vectors[points[0]])
    near = vectors[nodes]
    between = 2 * (length - near @ near.transpose(0, 2, 1))
    distance = 2 * (length - np.einsum("pd,pnd->pn", vectors[points], near, optimize=True))
    distance[(nodes < 0) | (nodes == points[:, None])] = np.inf
    kept = np.full((len(points), DEGREE), -1, np.int32)
    for i in range(DEGREE):
        first = distance.argmin(axis=1)
        open_ = np.isfinite(distance[rows, first])
        if not open_.any():
            break
        kept[open_, i] = nodes[rows, first][open_]
        distance[relaxation * between[rows, first] <= distance] = np.inf
        distance[rows, first] = np.inf
    return kept


def entry_points(count: int) -> np.ndarray:
    return np.unique(np.linspace(0, count - 1, BEAM).astype(np.int64))


def build_graph(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """Neighbours of each vector, -1 where there are fewer; all vectors have the same length."""
    random, count = np.random.default_rng(seed), len(vectors)
    graph = random.integers(0, count, (count, DEGREE)).astype(np.int32)
    entries = entry_points(count)
    for relaxation in (1.0, RELAXATION):
        order = random.permutation(count)
        for start in range(0, count, BATCH):
            points = order[start:start + BATCH]
            nodes, _ = beam_search(vectors, graph, entries, vectors[points])
            graph[points] = robust_prune(vectors, points, np.hstack([nodes, graph[points]]), relaxation)
            # Each neighbour gets an edge back, and is pruned anew together with its old edges.
            at, to = np.repeat(points, DEGREE), graph[points].ravel()
            by = np.argsort(to, kind="stable")
            at, to = at[by][to[by] >= 0], to[by][to[by] >= 0]
            targets, first, size = np.unique(to, return_index=True, return_counts=True)
            width = min(int(size.max(initial=0)), 2 * DEGREE)
            for low in range(0, len(targets), BATCH):
                part, begin, have = (x[low:low + BATCH] for x in (targets, first, size))
                slot = np.arange(width)
                back = np.where(slot < have[:, None], at[np.minimum(begin[:, None] + slot, len(at) - 1)], -1)
                both = np.hstack([graph[part], back])
                both[:, DEGREE:][(both[:, DEGREE:, None] == both[:, None, :DEGREE]).any(axis=2)] = -1
                graph[part] = robust_prune(vectors, part, both, relaxation)
    return graph


def same_length(vectors: np.ndarray) -> np.ndarray:
    """Unit-scaled vectors with one more coordinate that lifts all of them to the longest one's length."""
    vectors = vectors / np.linalg.norm(vectors, axis=1).max()
    lift = np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1)))
    return np.hstack([vectors, lift[:, None]]).astype(np.float32)


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector as doubles) without vectors that are null, zero or hold null or non-finite components."""
    value = F.col(vector_column).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("vec_id"), value.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))


def build_index(vectors: DataFrame, copies: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per shard: size of its vectors, vectors, graph, and up to ``copies`` ids (the
    smallest) of each distinct vector. Vectors of different sizes go to different shards."""
    one = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(usable(vectors, id_column, vector_column).withColumn("turn", F.row_number().over(one))
                      .filter(F.col("turn") <= copies).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                      .withColumn("size", F.size("vector")), "distinct_vectors")
    shards = F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("shards")
    dealt = distinct.join(distinct.groupBy("size").agg(shards), "size").select(
        "size", F.pmod(F.xxhash64("vector"), "shards").alias("shard"), "vector", "ids")
    # A shard is little data but much work, so each gets a task of its own.
    tasks = 2 * (distinct.count() // SHARD_VECTORS + 1)
    dealt = dealt.repartitionByRange(tasks, "size", "shard")

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("first", "ascending")])
        vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        ids, graph = rows["ids"].combine_chunks(), build_graph(same_length(vectors))
        return pa.table({
            "size": pa.array([key[0].as_py()], pa.int32()), "vectors": [vectors.tobytes()], "graph": [graph.tobytes()],
            "ids": [ids.flatten().to_numpy().tobytes()], "counts": [ids.value_lengths().to_numpy().tobytes()]})

    return stored(dealt.withColumn("first", F.col("ids")[0]).groupBy("size", "shard").applyInArrow(
        build, "size int, vectors binary, graph binary, ids binary, counts binary"), "vector_graphs")


def search_index(index: DataFrame, queries: DataFrame, neighbours: int, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest vectors found for each row of ``queries``,
    by largest inner product in double precision, ties to the smaller id, without the row itself.

    Queries go to every shard in blocks.
    """
    own = usable(queries, id_column, vector_column).withColumn("size", F.size("vector"))
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK), F.lit(1)).cast("int").alias("blocks")
    sizes = stored(own.groupBy("size").agg(blocks), "query_blocks")
    asked = own.join(sizes, "size").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    asked = asked.groupBy("size", "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    pairs = index.join(sizes, "size").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.join(asked, ["size", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch["size"][row].as_py()
                vectors = np.frombuffer(batch["vectors"][row].as_buffer()).reshape(-1, size)
                graph = np.frombuffer(batch["graph"][row].as_buffer(), np.int32).reshape(-1, DEGREE)
                ids = np.frombuffer(batch["ids"][row].as_buffer(), np.int64)
                ends = np.cumsum(np.frombuffer(batch["counts"][row].as_buffer(), np.int32))
                asked = batch["queries"][row].values
                query_ids = asked.field("vec_id").to_numpy()
                wanted = asked.field("vector").flatten().to_numpy().reshape(-1, size)
                scaled = np.hstack([wanted / np.linalg.norm(wanted, axis=1)[:, None], np.zeros((len(wanted), 1))])
                flat, entries = same_length(vectors), entry_points(len(vectors))
                for low in range(0, len(wanted), BATCH):
                    nodes, _ = beam_search(flat, graph, entries, scaled[low:low + BATCH].astype(np.float32))
                    out = []
                    for query, q, found in zip(query_ids[low:], wanted[low:], nodes):
                        found = found[found >= 0]
                        score = (vectors[found] * q).sum(axis=1)
                        pairs = [(-s, i) for s, node in zip(score.tolist(), found)
                                 for i in ids[ends[node - 1] if node else 0:ends[node]].tolist() if i != query]
                        out += [(query, i, -s) for s, i in sorted(pairs)[:neighbours]]
                    columns = list(zip(*out)) or [(), (), ()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = pairs.select("size", "vectors", "graph", "ids", "counts", "queries").mapInArrow(search, PAIR)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
