"""Group near-duplicate embeddings by comparing all vectors of a label in matrix blocks.

Vectors with the same label are dealt into shards of about :data:`SHARD_ROWS`. Every two shards of a label, and every shard
with itself, are one group of work: a matrix product gives the cosines of :data:`BLOCK_ROWS` vectors at a time with all of
the other shard, in double precision, so no link is missed.

Links are counted at both ends and reduced to a spanning forest, whose components over all shards are joined. Equal vectors
of a label are compared as one.

* Vectors without a label, null or zero ones, and those with null or non-finite components link with nothing.
* A row without an id stays alone. Vectors of different lengths do not link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm.components import connected
from lobbylens.llm.neighbours import matrix, usable
from lobbylens.sources.store import checkpointed

SHARD_ROWS = 8192
#: Vectors compared at a time, which bounds the cosines held in memory.
BLOCK_ROWS = 512


def _links(threshold: float):
    def link(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[-2].as_py(), key[-1].as_py()
        shard, ids, copies = (table[x].to_numpy() for x in ("shard", "id", "copies"))
        vectors = matrix(table["vector"])
        vectors /= np.sqrt((vectors * vectors).sum(axis=1))[:, None]
        own, others = np.flatnonzero(shard == low), np.flatnonzero(shard == high)
        compared = vectors[others].T
        counts, group, forest = np.zeros(len(ids)), np.arange(len(ids)), []
        for first in range(0, len(own), BLOCK_ROWS):
            rows = own[first : first + BLOCK_ROWS]
            # Within a shard every pair is compared once, so both its ends count the link alike.
            skipped = first if low == high else 0
            near = vectors[rows] @ compared[:, skipped:] >= threshold
            a, b = np.nonzero(np.triu(near, 1) if low == high else near)
            a, b = rows[a], others[skipped + b]
            counts += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            starts = np.flatnonzero(np.diff(a, prepend=-1))
            for node, found in zip(a[starts], np.split(b, starts[1:])):
                while len(found := found[group[found] != group[node]]):
                    forest.append((ids[node], ids[found[0]]))
                    group[group == group[found[0]]] = group[node]
        pairs = np.array(forest, np.int64).reshape(-1, 2)
        counted = np.flatnonzero(counts)
        return pa.table({
            "a": np.concatenate([ids[counted], pairs[:, 0]]), "b": np.concatenate([ids[counted], pairs[:, 1]]),
            "links": np.concatenate([counts[counted].astype(np.int64), np.zeros(len(pairs), np.int64)]),
        })

    return link


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Per vector ``n_links``, ``component_id`` (the smallest id its links reach) and ``kept`` (whether that is its own)."""
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    whole = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    distinct = own.where(whole).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = checkpointed(distinct.withColumn("size", F.size("vector")))
    sizes = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = distinct.join(sizes, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    dealt = dealt.select("label", "size", F.least("shard", "other").alias("low"), F.greatest("shard", "other").alias("high"), "shard", "id", "copies", "vector")
    found = checkpointed(dealt.groupBy("label", "size", "low", "high").applyInArrow(_links(threshold), "a long, b long, links long"))
    groups = connected(found.where("a != b").select("a", "b"))
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    known = distinct.select("label", "vector", F.col("id").alias("first"), "copies")
    known = known.join(counts, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    known = known.select(F.col("label").alias("own_label"), F.col("vector").alias("own_vector"), "first", "copies", "links", "component")
    out = own.withColumn("own", F.when(whole, F.col("label"))).join(known, F.expr("own = own_label AND vector = own_vector"), "left")
    out = out.select("id", F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"), F.coalesce("component", "first", "id").alias("component_id"))
    return out.select(F.col("id").alias(id_col), "n_links", "component_id", F.expr("id <=> component_id").alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its links to near-duplicates of the same label, and their group."""
    return near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
