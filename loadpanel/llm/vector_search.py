"""Exact top-k search by inner product over whole tables of vectors.

Method: dual-tree search over cover trees.  The queries of a block and the
vectors of each batch are indexed alike: a node covers its vectors with a
radius around a centre, and its children lie far apart.  Node pairs are visited
the most promising first.  A pair is pruned when its bound, from both centres
and both radii, is below the worst k-th score in the query group.

Each task keeps k results for each query, so memory depends on neither the
number of vectors nor their order.  Queries are taken in blocks of about
``BLOCK_QUERIES``.

Defined results: vectors that are null or hold null or non-finite components
take no part.  Only vectors of the same length are compared.  A query never
finds its own id.  Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEAF = 128
CHILDREN = 12
BLOCK_QUERIES = 20_000
SCALE = 256


@dataclass
class Node:
    """Vectors ``rows`` of a table, all within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Centres are picked farthest first, so those of one level are at least its covering radius apart."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    near = np.sqrt(((own - own[0]) ** 2).sum(1))
    node = Node(rows, own[0], float(near.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest = np.zeros(len(rows), np.int64)
    for child in range(1, CHILDREN):
        far = int(near.argmax())
        if near[far] == 0:
            break
        distance = np.sqrt(((own - own[far]) ** 2).sum(1))
        closer = distance < near
        nearest[closer], near[closer] = child, distance[closer]
    node.children = [cover_tree(vectors, rows[nearest == c]) for c in np.unique(nearest)]
    return node


class TopK:
    """The k best vectors so far for each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.tree = cover_tree(vectors)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._visit(self.tree, cover_tree(vectors), ids, vectors)

    @staticmethod
    def _bound(a: Node, b: Node) -> float:
        norm = lambda v: float(np.sqrt(v @ v))
        bound = float(a.centre @ b.centre) + norm(a.centre) * b.radius + norm(b.centre) * a.radius + a.radius * b.radius
        return bound + 1e-9 * abs(bound)  # scores are whole numbers, radii are rounded

    def _visit(self, queries: Node, data: Node, ids: np.ndarray, vectors: np.ndarray) -> None:
        if self._bound(queries, data) < self.scores[queries.rows, -1].min():
            return
        if not queries.children and not data.children:
            self._compare(queries.rows, ids[data.rows], vectors[data.rows])
        elif not data.children or queries.children and queries.radius > data.radius:
            for child in queries.children:
                self._visit(child, data, ids, vectors)
        else:
            for child in sorted(data.children, key=lambda c: -self._bound(queries, c)):
                self._visit(queries, child, ids, vectors)

    def _compare(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.vectors[queries] @ vectors.T
        scores[self.ids[queries][:, None] == ids] = -np.inf
        for i in np.flatnonzero(scores.max(1) >= self.scores[queries, -1]):
            q = queries[i]
            some = scores[i] >= max(self.scores[q, -1], np.finfo(float).min)
            all_scores, all_ids = np.append(self.scores[q], scores[i][some]), np.append(self.found[q], ids[some])
            best = np.lexsort((all_ids, -all_scores))[: self.k]
            self.scores[q], self.found[q] = all_scores[best], all_ids[best]


def by_length(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length."""
    lengths = vectors.value_lengths().to_numpy()
    ids, flat, first = ids.to_numpy(), vectors.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths)])
    rows = {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths) if n}
    return {n: (ids[r], flat[first[r][:, None] + np.arange(n)]) for n, r in rows.items()}


def _search_vectors(queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: TopK(*q, k) for n, q in queries.items()}
        for batch in batches:
            for n, (ids, vectors) in by_length(batch["vec_id"], batch["vector"]).items():
                if n in best:
                    best[n].search(ids, vectors)
        for top in best.values():
            q, at = np.nonzero(np.isfinite(top.scores))
            yield pa.record_batch([pa.array(top.ids[q]), pa.array(top.found[q, at]), pa.array(top.scores[q, at].astype(np.int64))], names=["query_id", "vec_id", "score"])

    return search


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries``: ``query_id, rank, vec_id, score``.

    Both tables need ``vec_id`` and ``embedding``, whose components count as
    whole 256ths.
    """

    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
        usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where(F.col("vec_id").isNotNull() & usable).select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector"))

    vectors, queries = whole(vectors), whole(queries)
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        grouped = by_length(own["vec_id"].combine_chunks(), own["vector"].combine_chunks()) if len(own) else {}
        part = vectors.mapInArrow(_search_vectors(grouped, k), "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
