"""Exact top-k search by inner product: cover trees over queries and vectors, searched together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.llm.tables import key_runs, prepare

LEAF = 128
# Vectors and queries that one task searches at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 4_000


class Node:
    """A ball around one of its rows; inner nodes have children, leaves have rows."""

    __slots__ = ("center", "norm", "radius", "rows", "children", "worst")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, center: int, reach: np.ndarray) -> None:
        self.center, self.rows, self.children = vectors[center], rows, []
        self.norm = float(np.linalg.norm(self.center))
        self.radius = float(reach.max())
        self.worst = -np.inf


def cover_tree(vectors: np.ndarray) -> Node:
    """A tree in which the centres of siblings lie further apart than half their parent's radius,
    and every row lies within that distance of the centre that covers it."""

    def build(rows: np.ndarray, center: int, reach: np.ndarray) -> Node:
        node = Node(vectors, rows, center, reach)
        if len(rows) <= LEAF or node.radius == 0:
            return node
        # The farthest row becomes the next centre until all are covered.
        nearest, owner, centers = reach.copy(), np.zeros(len(rows), dtype=np.int64), [center]
        while nearest.max() > node.radius / 2 and len(centers) < len(rows):
            new = int(rows[int(nearest.argmax())])
            away = np.linalg.norm(vectors[rows] - vectors[new], axis=1)
            closer = away < nearest
            owner[closer], nearest[closer] = len(centers), away[closer]
            centers.append(new)
            if len(centers) * LEAF > 4 * len(rows):  # rows spread too evenly for balls; many small ones help no search
                break
        for k, c in enumerate(centers):
            if (own := owner == k).any():
                node.children.append(Node(vectors, rows[own], c, nearest[own]) if own.all() else build(rows[own], c, nearest[own]))
        return node

    rows = np.arange(len(vectors))
    return build(rows, 0, np.linalg.norm(vectors - vectors[0], axis=1))


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores of each query and the ids they belong to, ties to the smaller id; no query finds its own id.

    Node pairs are left out when the bound from their centres and covering radii is below
    the worst kth score within the query node. Missing places have the score -inf.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, v: Node) -> float:
        return float(q.center @ v.center) + q.norm * v.radius + v.norm * q.radius + q.radius * v.radius + 1e-6

    def visit(q: Node, v: Node, most: float) -> None:
        if most < q.worst:
            return
        if v.children:
            for most, _, child in sorted(((bound(q, c), n, c) for n, c in enumerate(v.children)), reverse=True):
                visit(q, child, most)
        elif q.children:
            for child in q.children:
                visit(child, v, bound(child, v))
            q.worst = min(c.worst for c in q.children)
        else:
            products = queries[q.rows] @ vectors[v.rows].T
            products[query_ids[q.rows][:, None] == ids[v.rows]] = -np.inf
            for n in np.flatnonzero(products.max(axis=1) >= scores[q.rows, -1]).tolist():
                row = q.rows[n]
                better = np.flatnonzero((products[n] >= scores[row, -1]) & (products[n] > -np.inf))
                both = np.concatenate([scores[row], products[n][better]]), np.concatenate([found[row], ids[v.rows[better]]])
                best = np.lexsort((both[1], -both[0]))[:k]
                scores[row], found[row] = both[0][best], both[1][best]
            q.worst = float(scores[q.rows, -1].min())

    top, root = cover_tree(queries), cover_tree(vectors)
    visit(top, root, np.inf)
    return scores, found


def _search_cells(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (ids, asks, rows) in key_runs(batches, "cell", ["id", "asks", "vector"]):
            asks, ids, rows = np.array(asks), np.array(ids, dtype=np.int64), np.array(rows, dtype=np.float64)
            if asks.all() or not asks.any():
                continue
            queries, first = np.unique(ids[asks], return_index=True)  # a repeated row asks once
            scores, found = search_block(rows[asks][first], queries, rows[~asks], ids[~asks], k)
            there = scores > -np.inf
            owners = np.repeat(queries, there.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(found[there]), pa.array(scores[there])], names=["query_id", "id", "score"])

    return search


def nearest(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """For each row where `is_query` holds, the k other rows with the highest inner products.

    Returns query_id, rank (from 1), the id column and score; ties go to the smaller id.
    Fewer than k other rows give fewer results. Rows whose id is null, or whose vector is
    null or empty or has null or non-finite components, take no part. Vectors have one length.
    Ids are integers, each of one vector; rows that repeat count once. Sums are exact for whole
    numbers.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where("id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    # Of equal vectors, only the k + 1 smallest ids can be in a result.
    equal = Window.partitionBy("vector").orderBy("id")
    candidates = rows.select("id", "vector", F.dense_rank().over(equal).alias("n"), F.lag("id").over(equal).alias("before"))
    candidates = candidates.where((F.col("n") <= k + 1) & ~F.col("id").eqNullSafe(F.col("before")))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = (max(1, -(-n // most)) for n, most in zip(counts, (block_vectors, block_queries)))
    # Every group of queries meets every block of vectors in one cell.
    block, group = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (blocks, groups))
    cells = candidates.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), block.alias("block"), "id", F.lit(False).alias("asks"), "vector",
    ).union(rows.where("asks").select(group, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "id", "asks", "vector"))
    cells = cells.select((F.col("group") * blocks + F.col("block")).alias("cell"), "id", "asks", "vector")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_search_cells(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
