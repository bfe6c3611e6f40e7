"""The nearest vectors by cosine for a set of queries, found in vantage-point trees.

All vectors are dealt to shards of bounded size, and queries to blocks; each
pair of a shard and a block is one piece of work. A shard's tree halves its
vectors by their distance to a vantage point, again and again. A query looks
into its own leaf first and then skips every half that, by the triangle
inequality, holds nothing nearer than what it has.

Vectors of many dimensions are all at similar distances, so the strict rule
skips little. `factor` scales the gap between a query and a half before it is
compared: 1 searches exactly, larger factors skip more and may miss neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import matrix, usable_vectors

# A tree splits until a leaf has at most so many vectors.
LEAF = 128
# Cosines that differ by less than this may be equal; such vectors are kept until their scores are computed exactly.
_CLOSE = 1e-12


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors times a power of two each, which changes no cosine and keeps squares in range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0.0))[1])


class VantageTree:
    """A balanced tree over unit vectors. Node k has the children 2k + 1 (the nearer half) and 2k + 2."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF) -> None:
        self.levels = max(0, int(np.ceil(np.log2(max(1, len(points)) / leaf))))
        inner = (1 << self.levels) - 1
        self.order = np.arange(len(points))
        self.bounds = [(0, len(points))] + [(0, 0)] * (2 * inner)
        self.vantage = np.zeros((inner, points.shape[1]))
        self.nearer_up_to, self.farther_from = np.zeros(inner), np.zeros(inner)
        for node in range(inner):
            start, end = self.bounds[node]
            middle = (start + end) // 2
            own = self.order[start:end]
            # Of a few points, the one that the others are spread around most widely tells the halves apart best.
            tried = points[own[:: max(1, len(own) // 8)]]
            distances = _distance(points[own] @ tried.T)
            best = int(np.argmax(distances.std(axis=0)))
            self.vantage[node] = tried[best]
            by_distance = np.argsort(distances[:, best], kind="stable")
            self.order[start:end] = own[by_distance]
            away = distances[by_distance, best]
            self.nearer_up_to[node], self.farther_from[node] = away[middle - start - 1], away[middle - start]
            self.bounds[2 * node + 1], self.bounds[2 * node + 2] = (start, middle), (middle, end)
        self.points = points[self.order]

    def nearest(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a point, among them the `k` nearest found for each query and all that tie with the last."""
        best = np.full((len(queries), k), -np.inf)
        pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def look(node: int, some: np.ndarray) -> None:
            start, end = self.bounds[node]
            cosines = queries[some] @ self.points[start:end].T
            best[some] = -np.partition(-np.hstack([best[some], cosines]), k - 1, axis=1)[:, :k]
            query, point = np.nonzero(cosines >= best[some].min(axis=1, keepdims=True) - _CLOSE)
            pairs.append((some[query], self.order[start + point], cosines[query, point]))

        vantages = _distance(queries @ self.vantage.T)
        everyone = np.arange(len(queries))
        own = np.zeros(len(queries), np.int64)
        for _ in range(self.levels):
            away = vantages[everyone, own]
            own = 2 * own + 1 + (away - self.nearer_up_to[own] > self.farther_from[own] - away)
        for node in np.unique(own):
            look(int(node), everyone[own == node])

        waiting = [(0, everyone)]
        while waiting:
            node, some = waiting.pop()
            if node >= len(self.vantage):
                if len(some := some[own[some] != node]):
                    look(node, some)
                continue
            reach = _distance(best[some].min(axis=1)) + _CLOSE
            away = vantages[some, node]
            for child, gap in ((2 * node + 1, away - self.nearer_up_to[node]), (2 * node + 2, self.farther_from[node] - away)):
                if len(left := some[gap * factor <= reach]):
                    waiting.append((child, left))
        query, point, cosine = (np.concatenate(x) for x in zip(*pairs, strict=True))
        kept = cosine >= best[query].min(axis=1) - _CLOSE
        return query[kept], point[kept]


def _distance(cosine: np.ndarray) -> np.ndarray:
    """Between unit vectors of that cosine. Without a cosine (minus infinity) it is infinite."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _nearest_in_shard(rows: pd.DataFrame, queries: pd.DataFrame, k: int, factor: float) -> pd.DataFrame:
    """Up to `k` nearest rows of the shard for each query, by falling cosine, then rising id."""
    rows = rows.sort_values("_id", kind="stable")
    points, wanted = _scaled(matrix(rows["_vector"])), _scaled(matrix(queries["_vector"]))
    ids, query_ids = rows["_id"].to_numpy(), queries["_id"].to_numpy()
    distinct, member = np.unique(points, axis=0, return_inverse=True)
    member = member.ravel()
    sizes = np.bincount(member)
    by_member = np.argsort(member, kind="stable")
    first = np.cumsum(sizes) - sizes
    # One place more than asked for: the query's own row is no neighbour.
    query, point = VantageTree(_unit(distinct)).nearest(_unit(wanted), k + 1, factor)
    # Of equal vectors the smallest ids win every tie, so k + 1 of them stand for all.
    copies = np.minimum(sizes[point], k + 1)
    query = np.repeat(query, copies)
    at = np.arange(len(query)) - np.repeat(np.cumsum(copies) - copies, copies)
    row = by_member[np.repeat(first[point], copies) + at]
    other = ids[row] != query_ids[query]
    query, row = query[other], row[other]
    a, b = wanted[query], points[row]
    score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    found = pd.DataFrame({"query": query, "query_id": query_ids[query], "vec_id": ids[row], "score": score})
    found = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True]).groupby("query").head(k)
    return found[["query_id", "vec_id", "score"]]


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = 5.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 8192,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` vectors with the largest cosine found for each query, nearest first.

    Every vector is a candidate for every query but the one with its own id.
    Equal cosines are ordered by id; with fewer than `k` candidates all are
    given. Rows whose vector is missing, empty, zero or not finite take no
    part on either side. No queries or no vectors give no rows.

    A task holds about `shard_rows` vectors and as many queries at a time.
    """
    whole = lambda df: usable_vectors(df, id_column, vector_column).where(F.exists("_vector", lambda c: c != 0))
    rows, asked = whole(vectors), whole(queries)
    shards, blocks = (-(-max(1, df.count()) // shard_rows) for df in (rows, asked))
    dealt = lambda parts: F.pmod(F.xxhash64("_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    rows = rows.withColumn("_shard", dealt(shards)).withColumn("_block", every(blocks))
    asked = asked.withColumn("_block", dealt(blocks)).withColumn("_shard", every(shards))

    def search(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if not len(mine) or not len(theirs):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _nearest_in_shard(mine, theirs, k, factor)

    kind = rows.schema["_id"].dataType.simpleString()
    found = rows.groupBy("_shard", "_block").cogroup(asked.groupBy("_shard", "_block"))
    found = found.applyInPandas(search, f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
