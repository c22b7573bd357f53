"""Find the nearest vectors by cosine with collision-counting hashing.

Vectors are dealt into shards of about :data:`SHARD_ROWS`. A shard projects its vectors onto :data:`PROJECTIONS` random
lines and keeps each projection as a sorted array. A query's own projections are the centres of windows, which widen by
virtual rehashing: each round multiplies their width and reads only what they newly cover. A vector that lies in at least
:data:`COLLISIONS` windows is verified with its exact cosine. The windows stop when a vector as near as the worst of the
best found would have been verified with near certainty. The best of all shards are then ranked.

* Vectors that are null, zero, or hold null or non-finite components take no part. Only vectors of equal length compare.
* Ties go to the smaller id. A query with fewer candidates than asked for gets all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

SHARD_ROWS = 16_384
QUERY_ROWS = 1024
PROJECTIONS = 96
#: Windows that a vector must lie in; one at the distance of the windows' half width does with a probability of 0.95, nearer
#: ones more surely. Of vectors at a right angle to the query, one in eight does when the best found have a cosine of 0.45.
COLLISIONS = 58
#: Half width of the first windows on lines that unit vectors spread over by about 1, and how much each round adds.
FIRST_HALF, WIDENING = 0.3, 1.5


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    flat = pa.concat_arrays([x.flatten() for x in column.chunks]).to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _search(k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(candidates) and len(queries):
            ids, vectors, asked = candidates["id"].to_numpy(), matrix(candidates["vector"]), matrix(queries["vector"])
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            lines = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
            projected = (vectors / norms[:, None]) @ lines
            order = np.argsort(projected, axis=0).T.copy()
            arrays = np.take_along_axis(projected.T, order, axis=1)
            for query, vector in zip(queries["id"].to_pylist(), asked):
                norm = np.sqrt((vector * vector).sum())
                centres = (vector / norm) @ lines
                low = high = np.array([np.searchsorted(a, c) for a, c in zip(arrays, centres)])
                hits, scores, half, needed = np.zeros(len(ids), np.int32), np.full(len(ids), -np.inf), FIRST_HALF, math.inf
                scores[ids == query] = np.nan
                while True:
                    wider = [np.searchsorted(a, (c - half, c + half)) for a, c in zip(arrays, centres)]
                    new_low, new_high = np.minimum(np.array(wider)[:, 0], low), np.maximum(np.array(wider)[:, 1], high)
                    parts = [o[x] for o, a, b, c, d in zip(order, new_low, low, high, new_high) for x in (slice(a, b), slice(c, d))]
                    hits += np.bincount(np.concatenate(parts), minlength=len(ids)).astype(np.int32)
                    low, high = new_low, new_high
                    new = np.flatnonzero((hits >= COLLISIONS) & (scores == -np.inf))
                    scores[new] = (vectors[new] * vector).sum(axis=1) / (norms[new] * norm)
                    known = np.flatnonzero(scores > -np.inf)
                    if len(known) >= k:
                        worst = np.partition(scores[known], len(known) - k)[len(known) - k]
                        needed = math.sqrt(max(0.0, 2 - 2 * worst))
                        if half >= needed:
                            break
                    if (high - low).min() == len(ids):
                        break
                    # Windows wider than needed would let in most of the shard.
                    half = min(half * WIDENING, needed)
                best = known[np.lexsort((ids[known], -scores[known]))[:k]]
                found += [(query, int(ids[x]), float(scores[x])) for x in best]
        query_ids, vec_ids, scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()), "score": pa.array(scores, pa.float64())})

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``is_query`` picks: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    own = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    own = own.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("size"), is_query.alias("asked"))
    rows, asked = own.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = max(1, math.ceil(rows / SHARD_ROWS)), max(1, math.ceil(asked / QUERY_ROWS))

    def dealt(frame: DataFrame, own_part: str, parts: int, other: str, others: int) -> DataFrame:
        frame = frame.withColumn(own_part, F.pmod(F.xxhash64("id"), F.lit(parts)))
        return frame.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn(other, F.col(other).cast("long"))

    candidates = dealt(own, "shard", shards, "block", blocks).groupBy("size", "shard", "block")
    queries = dealt(own.where("asked"), "block", blocks, "shard", shards).groupBy("size", "shard", "block")
    found = candidates.cogroup(queries).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
