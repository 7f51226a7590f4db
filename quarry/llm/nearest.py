"""Exact top-k search by inner product with a pivot table.

Vectors get one more component that makes their lengths equal, so the largest
inner products belong to the smallest distances. Each vector's distances to a
set of pivots are computed once. By the triangle inequality, the largest
difference between a candidate's and the query's pivot distances is a lower
bound of their distance. Candidates are measured in the order of that bound,
until no other can be among the best.

Rows and queries meet in blocks of bounded size, and each block gives at most k
rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
PIVOT_SAMPLE = 1000  # rows that pivots are chosen from
ROW_BLOCK = 8192
QUERY_BLOCK = 2048
AT_ONCE = 256  # candidates measured between two looks at the bound


def scaled_components(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, as doubles; null if the vector or a
    component is null or a component isn't finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(finite, scaled)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _lengthened(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with the component that brings their squared length to ``longest``."""
    rest = np.sqrt(np.maximum(0, longest - (rows ** 2).sum(1)))
    return np.column_stack((rows, rest))


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Rows far from each other: each is the farthest from those before it."""
    chosen, apart = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(apart.argmax()))
    return sample[chosen]


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(0, squares))


def best_in_block(query: np.ndarray, query_id: int, to_pivots: np.ndarray, rows: np.ndarray,
                  ids: np.ndarray, table: np.ndarray, longest: float, k: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows for a query, ties to smaller ids."""
    bound = np.abs(table - to_pivots).max(1)
    # No score can exceed this; the margin covers rounding.
    highest = (query @ query + longest - bound ** 2) / 2 + 1e-6 * (longest + 1) + 1
    order = np.argsort(-highest, kind="stable")
    order = order[ids[order] != query_id]
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for first in range(0, len(order), AT_ONCE):
        if len(best) == k and highest[order[first]] < best[-1]:
            break
        some = order[first:first + AT_ONCE]
        best_ids = np.concatenate((best_ids, ids[some]))
        best = np.concatenate((best, rows[some] @ query))
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
    return best_ids, best


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, n_pivots: int = PIVOTS) -> DataFrame:
    """The k rows with the highest inner product for each query.

    ``vectors`` has vec_id and vector (array<double>); rows where either is null
    take no part, and shorter vectors count as ending in zeros. ``is_query``
    tells the rows that are queries. A query's own id is no candidate. Columns:
    query_id, rank (from 1), vec_id, score (long); ties go to the smaller vec_id,
    and fewer than k rows come back if there are no more. Scores are exact below
    2**53.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query")) \
        .where("vec_id is not null and vector is not null")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, n_queries, width, longest = rows.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector")), F.max(square)).first()
    result = "query_id long, vec_id long, score long"
    if not n_queries:
        return rows.sparkSession.createDataFrame([], result + ", rank int") \
            .select("query_id", "rank", "vec_id", "score")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toArrow()
    pivots = choose_pivots(_lengthened(_matrix(sample["vector"], width), longest), n_pivots)

    @F.arrow_udf("array<double>")
    def pivot_distances(some: pa.Array) -> pa.Array:
        table = _distances(_lengthened(_matrix(some, width), longest), pivots)
        return pa.FixedSizeListArray.from_arrays(table.ravel(), len(pivots)).cast(pa.list_(pa.float64()))

    row_blocks, query_blocks = math.ceil(n / ROW_BLOCK), math.ceil(n_queries / QUERY_BLOCK)
    deal = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = rows.select("vec_id", "vector", pivot_distances("vector").alias("to_pivots"),
                             deal(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    queries = rows.where("is_query").select("vec_id", "vector", every(row_blocks).alias("row_block"),
                                            deal(query_blocks).alias("query_block"))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and block.num_rows:
            data, ids = _matrix(block["vector"], width), block["vec_id"].to_numpy()
            table = _matrix(block["to_pivots"], len(pivots))
            wanted = _matrix(asked["vector"], width)
            ends = _distances(np.column_stack((wanted, np.zeros(len(wanted)))), pivots)
            for number, query, to_pivots in zip(asked["vec_id"].to_pylist(), wanted, ends):
                best_ids, best = best_in_block(query, number, to_pivots, data, ids, table, longest, k)
                found["query_id"] += [number] * len(best)
                found["vec_id"] += best_ids.tolist()
                found["score"] += best.astype(np.int64).tolist()
        return pa.table(found, schema=pa.schema({name: pa.int64() for name in found}))

    by_block = queries.groupBy("row_block", "query_block").cogroup(
        candidates.groupBy("row_block", "query_block")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return by_block.withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
