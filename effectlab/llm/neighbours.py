"""Nearest neighbours by inner product through learned partitions.

From a bounded sample of vectors a graph of nearest neighbours is made and cut into parts of equal size with few links between
them. A softmax classifier then learns which part a vector belongs to. It puts every vector in its most
probable partition, and sends a query to the most probable ones, where it is compared with everything. How many of
them a query needs is measured on the sample: few if the vectors form groups, most of them if they are spread evenly.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.storage import stored

#: The graph is made from so many vectors at most, or fewer if they are long.
SAMPLE, SAMPLE_VALUES = 8192, 1 << 22
#: Rows and queries that are compared at once.
BLOCK = 1 << 14


class Router(NamedTuple):
    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The partitions of each vector, the most probable first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    out = np.empty((len(queries), k), np.int64)
    for a in range(0, len(queries), 1024):
        out[a:a + 1024] = np.argpartition(-(queries[a:a + 1024] @ vectors.T), k - 1, axis=1)[:, :k]
    return out


def _halves(graph: np.ndarray, nodes: np.ndarray, depth: int, rng) -> np.ndarray:
    """Cut the graph in two equal halves with few links between them, and each of these again.

    The cut follows the second eigenvector of the graph's random walk, found by repeated averaging over neighbours.
    """
    if not depth or len(nodes) < 2:
        return np.zeros(len(nodes), np.int64)
    local = np.full(len(graph), -1)
    local[nodes] = np.arange(len(nodes))
    links = local[graph[nodes]]
    there, own = links >= 0, np.repeat(np.arange(len(nodes)), links.shape[1])[(links >= 0).ravel()]
    other = links[there]
    degree = np.bincount(own, minlength=len(nodes)) + np.bincount(other, minlength=len(nodes)) + 1
    x = rng.standard_normal(len(nodes))
    for _ in range(60):
        x -= (x * degree).sum() / degree.sum()
        x = (x + np.bincount(own, x[other], len(nodes)) + np.bincount(other, x[own], len(nodes))) / degree
        x /= np.abs(x).max() or 1
    upper = np.zeros(len(nodes), np.int64)
    upper[np.argsort(x, kind="stable")[len(nodes) // 2:]] = 1
    out = upper << (depth - 1)
    for half in (0, 1):
        out[upper == half] += _halves(graph, nodes[upper == half], depth - 1, rng)
    return out


def fit(vectors: np.ndarray, partitions: int, k: int, recall: float) -> Router:
    """Learn the partitions of a sample, and how many a query must see to find ``recall`` of its neighbours."""
    rng, n = np.random.default_rng(0), len(vectors)
    depth = max(0, min(int(np.log2(max(1, partitions))), int(np.log2(max(1, n // 64)))))
    if not depth:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)
    graph = _nearest(vectors, vectors, 11)
    part = _halves(graph, np.arange(n), depth, rng)
    number = 1 << depth
    weights, bias, target = np.zeros((vectors.shape[1], number)), np.zeros(number), np.eye(number)[part]
    scale = 1 / (np.sqrt((vectors**2).sum(axis=1).mean()) or 1)
    x, speed = vectors * scale, [np.zeros_like(weights), np.zeros_like(bias)]
    for _ in range(200):  # gradient descent with momentum
        p = np.exp((z := x @ weights + bias) - z.max(axis=1, keepdims=True))
        error = p / p.sum(axis=1, keepdims=True) - target
        speed = [0.9 * speed[0] + x.T @ error / n, 0.9 * speed[1] + error.mean(axis=0)]
        weights, bias = weights - 4 * speed[0], bias - 4 * speed[1]
    router = Router(weights * scale, bias, number)
    order = router.order(vectors)
    asked = rng.permutation(n)[:1000]
    near = _nearest(vectors[asked], vectors, min(k + 1, n))
    rank = np.argsort(order[asked], axis=1)  # the place of each partition in a query's order
    place = np.take_along_axis(rank, order[near, 0], axis=1)
    seen = [(place < probes).mean() for probes in range(1, number + 1)]
    return router._replace(probes=1 + next((i for i, s in enumerate(seen) if s >= recall), number - 1))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _route(batches, router, number: int):
    """Add the ``number`` most probable partitions of each vector."""
    for batch in batches:
        if batch.num_rows:
            order = router.value.order(_matrix(batch["embedding"]))[:, :number].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, order.size + 1, order.shape[1], dtype=np.int32)), pa.array(order.ravel()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], lists], ["vec_id", "embedding", "partitions"])


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of each query within one block; ties go to the smaller vec_id."""
    found = []
    if queries.num_rows and rows.num_rows:
        q, x = _matrix(queries["embedding"]), _matrix(rows["embedding"])
        query_ids, ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        for a in range(0, len(q), 256):
            score = q[a:a + 256] @ x.T
            score[query_ids[a:a + 256, None] == ids] = -np.inf
            least = np.partition(score, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(score), -np.inf)
            # matrix products may round equal vectors differently, so near ties are summed anew, all in the same way
            margin = 1e-12 * np.abs(q[a:a + 256]).max() * np.abs(x).max() * x.shape[1]
            i, j = np.nonzero((score >= least[:, None] - margin) & (score > -np.inf))
            exact = (q[a + i] * x[j]).sum(axis=1)
            order = np.lexsort((ids[j], -exact, i))
            i, j, exact = i[order], j[order], exact[order]
            top = np.arange(len(i)) - np.searchsorted(i, i) < k
            found.append((query_ids[a + i[top]], ids[j[top]], exact[top]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def search(embeddings: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, partition_rows: int = 50_000) -> DataFrame:
    """Each query's ``k`` nearest rows of ``embeddings (vec_id, embedding)``: ``query_id, rank, vec_id, score``.

    ``queries`` has the same columns. Nearness is the largest inner product in double precision; ties go to the smaller vec_id, and rows with the
    query's own vec_id are no candidates. ``recall`` is the share of neighbours to be found on the sample; the whole table, being
    denser, has nearer ones. Vectors that are null, zero or hold null or infinite components take no part, nor do those of a
    length other than the most frequent one, nor null ids. Rows that repeat an id count once for each query.
    """
    spark = embeddings.sparkSession
    sound = F.expr("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    rows, asked = (d.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(sound) for d in (embeddings, queries))
    lengths = rows.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length, total = lengths[0]
    rows, asked = (d.filter(F.size("embedding") == length) for d in (rows, asked))
    # only so many copies of one vector can be among a query's nearest
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct_ids = rows.distinct().withColumn("_n", F.row_number().over(copies)).filter(F.col("_n") <= k + 1).drop("_n")

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(SAMPLE, max(64, SAMPLE_VALUES // length))).toArrow()
    sample = np.unique(_matrix(sample["embedding"]), axis=0)
    router = fit(sample, min(max(16, total // partition_rows), 256), k, recall)
    shared = spark.sparkContext.broadcast(router)
    kind = f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, partitions array<int>"
    routed = lambda df, number: df.mapInArrow(partial(_route, router=shared, number=number), kind).select("vec_id", "embedding", F.explode("partitions").alias("part"))
    placed = stored(routed(distinct_ids, 1), "vectors")
    asked = stored(routed(asked.distinct(), router.probes), "queries")

    # partitions of any size are compared block by block: each row block with each query block
    def blocks(df):
        return {r["part"]: -(-r["n"] // BLOCK) for r in df.groupBy("part").agg(F.count("*").alias("n")).collect()}  # a row for each partition

    def spread(df, own: dict, others: dict, name: str, other: str):
        number = lambda of: F.element_at(F.create_map(*(F.lit(x) for p in {**own, **others} for x in (p, of.get(p, 1)))), F.col("part"))
        return df.withColumn(name, F.pmod(F.xxhash64("vec_id"), number(own))).withColumn(other, F.explode(F.sequence(F.lit(0), number(others) - 1).cast("array<long>")))

    row_blocks, query_blocks = blocks(placed), blocks(asked)
    if not query_blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    left = spread(asked, query_blocks, row_blocks, "queries", "rows").groupBy("part", "queries", "rows")
    right = spread(placed, row_blocks, query_blocks, "rows", "queries").groupBy("part", "queries", "rows")
    found = left.cogroup(right).applyInArrow(partial(_best, k=k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
