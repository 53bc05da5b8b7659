"""Approximate nearest neighbours by collision counting.

Every vector is projected on random directions, and each direction keeps its
values sorted. Around a query's own value a window opens on each direction and
widens step by step. A vector that lies in enough windows is close with high
probability, and only such vectors are measured exactly (Huang and others,
"Query-aware locality-sensitive hashing", 2015).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 64
# Share of the windows that a vector must lie in. At the radius of a window's
# half width, 68 % are expected of a true neighbour.
COLLISIONS = 0.55
GROWTH = 1.25
BLOCK_ROWS = 16_384
SEED = 7


def usable(vector: Column) -> Column:
    """Whether a vector is there, with finite components of which one is not zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


class SortedProjections:
    """The index of one block of vectors."""

    def __init__(self, vectors: np.ndarray, directions: int = DIRECTIONS):
        self.vectors = vectors
        self.axes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], directions))
        values = (vectors @ self.axes).T
        self.order = np.argsort(values, axis=1)
        self.sorted = np.take_along_axis(values, self.order, axis=1)

    def distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the ``k`` nearest, and their distances."""
        n, directions = len(self.vectors), len(self.sorted)
        centre = query @ self.axes
        hits, seen = np.zeros(n, np.int16), np.zeros(n, bool)
        at = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, centre)])
        low, high = at.copy(), at.copy()
        rows, found = np.zeros(0, np.int64), np.zeros(0)
        # Begin at half the distance of the nearest among a few evenly spaced rows.
        some = self.distances(query, np.arange(0, n, max(1, n // 64)))
        radius = max(float(some.min()) / 2, float(some.max()) / 64, 1e-9)
        while len(rows) < n and (len(rows) < k or np.partition(found, k - 1)[k - 1] > radius / GROWTH):
            for d in range(directions):
                a = np.searchsorted(self.sorted[d], centre[d] - radius)
                b = np.searchsorted(self.sorted[d], centre[d] + radius, "right")
                hits[self.order[d, a : low[d]]] += 1
                hits[self.order[d, high[d] : b]] += 1
                low[d], high[d] = min(a, low[d]), max(b, high[d])
            new = np.flatnonzero((hits >= COLLISIONS * directions) & ~seen)
            seen[new] = True
            rows, found = np.r_[rows, new], np.r_[found, self.distances(query, new)]
            radius *= GROWTH
        return rows, found


def nearest(vectors: DataFrame, queries: DataFrame, k: int, block: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query, other than itself, by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``. Rows without an id and
    vectors that are null, zero or hold null or non-finite components take no
    part; vectors of different lengths never meet. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal distances go by ``vec_id``.

    Both tables are dealt into blocks of about ``block`` rows, and each pair of
    blocks is searched by one task, so no task or broadcast grows with the data.
    """

    def dealt(df: DataFrame) -> tuple[DataFrame, int]:
        rows = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        return rows.withColumn("size", F.size("embedding")), df.count() // block + 1

    (base, base_blocks), (asked, query_blocks) = dealt(vectors), dealt(queries)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    base = base.withColumn("b", own(base_blocks)).withColumn("q", every(query_blocks))
    asked = asked.withColumn("q", own(query_blocks)).withColumn("b", every(base_blocks))

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            ids = vectors["vec_id"].to_numpy()
            index = SortedProjections(np.stack(vectors["embedding"].to_numpy()))
            for query_id, query in zip(queries["vec_id"], queries["embedding"]):
                # One more, as the query may find itself.
                rows, found = index.search(np.asarray(query), min(k + 1, len(ids)))
                rows, found = rows[ids[rows] != query_id], found[ids[rows] != query_id]
                best = np.lexsort((ids[rows], found))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": found[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "q", "b"]
    found = asked.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
