"""Exact top-k inner products by an impact-ordered index, one score segment at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS = 2048  # vectors in one index block
QUERIES = 1024  # queries that run over a block together
SHARE = 0.02  # of the pairs may be left for exact scores when reading of segments ends


class ImpactIndex:
    """The vectors of a block, cut into segments by the size of their components.

    Segment k holds all components whose absolute value lies in
    [bounds[k], bounds[k - 1]); segments are read from the largest impact down.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        size = np.abs(self.vectors.astype(np.float64))
        self.bounds, self.size = [], size
        top = size.max(initial=0)
        while top >= 1:
            top = top // 2
            self.bounds.append(top)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query, vector, score) of each query's k best; a tie goes to the smaller vector id.

        After each segment, a vector's score is known up to what its unread
        components can still add. Reading ends once that proves all but a few
        pairs to be out of the best k; the rest are scored exactly.
        """
        q = queries.astype(np.float64)
        partial = np.zeros((len(q), len(self.ids)))
        own = query_ids[:, None] == self.ids[None, :]
        others = len(self.ids) - own.sum(axis=1)
        possible, above = ~own, np.inf
        for bound in [*self.bounds, -1.0]:
            segment = np.where((self.size > bound) & (self.size <= above), self.vectors, 0)
            partial += q @ segment.T.astype(np.float64)
            above = bound
            rest = np.abs(q) @ np.minimum(self.size.max(axis=0, initial=0), max(bound, 0))
            rest = (rest + 1e-9 * (1 + np.abs(partial).max(axis=1, initial=0)))[:, None]
            least = np.where(own, -np.inf, partial - rest)
            kth = np.partition(least, -k, axis=1)[:, -k] if len(self.ids) > k else np.full(len(q), -np.inf)
            kth[others <= k] = -np.inf
            possible = ~own & (partial + rest >= kth[:, None])
            if possible.sum() <= max(SHARE * possible.size, 2 * k * len(q)):
                break
        rows, columns = np.nonzero(possible)
        scores = np.einsum("ij,ij->i", queries[rows], self.vectors[columns])
        order = np.lexsort((self.ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = rank < k
        return list(zip(query_ids[rows[best]].tolist(), self.ids[columns[best]].tolist(), scores[best].tolist(), strict=True))


def whole_components(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """`vec_id` and `vector`: every component x as floor(scale * x).

    Leaves out vectors that are null or hold a null, NaN or infinite component,
    and all but one of equal rows.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.col("vec_id").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.filter(usable).select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("vector")).distinct()


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """Each query's k highest inner products with all other vectors: `query_id`, `rank`, `vec_id`, `score`.

    `vectors` has `vec_id` and whole-number `vector`; `is_query` is a condition
    on them. Vectors of another length count as if filled up with zeros. Queries
    meet the index block by block; each pair of blocks gives at most k rows per
    query, and the best of those remain.
    """
    counts = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, groups = -(-counts[0] // ROWS) or 1, -(-counts[1] // QUERIES) or 1
    place = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = vectors.select("vec_id", "vector", F.lit(False).alias("asks"), F.pmod(place, F.lit(blocks)).alias("block"),
                           every(groups).alias("group"))
    queries = vectors.filter(is_query).select("vec_id", "vector", F.lit(True).alias("asks"), every(blocks).alias("block"),
                                              F.pmod(place, F.lit(groups)).alias("group"))

    def search(table: pa.Table) -> pa.Table:
        rows = table.column("vector").to_pylist()
        matrix = np.zeros((len(rows), max(map(len, rows))), np.int64)
        for k_, row in enumerate(rows):
            matrix[k_, : len(row)] = row
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy()
        found = ImpactIndex(ids[~asks], matrix[~asks]).search(ids[asks], matrix[asks], k) if 0 < asks.sum() < len(asks) else []
        return pa.table({name: pa.array([x[i] for x in found], pa.int64()) for i, name in enumerate(("query_id", "vec_id", "score"))})

    best = index.union(queries).groupBy("group", "block").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
