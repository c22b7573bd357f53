"""Mix the documents of several sources to target weights.

The documents of a source stand in a keyed random order, end to end, as one stream of words that starts again when it ends.
The mix takes the stream's first words up to the source's target, cut into blocks of :data:`BLOCK_WORDS`. A splitting tree
deals the blocks to output shards: at every node a multivariate hypergeometric draw splits the exact number of blocks of
each source between the two halves of the shards. A keyed permutation then says which blocks of the source a shard gets,
so shards are disjoint, and each shard shuffles its own blocks.

* Sources come in code point order, null last, and weigh 5, 2, 1, repeating. A source gives at most :data:`EPOCHS` times its
  size; what is over goes to the others by weight.
* A null or blank text has size 0 and is never taken. The same rows and key give the same mix.
* The driver holds one number for each source and shard, which the data's size does not change.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens.llm.permutation import permuted
from lobbylens.sources.store import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
EPOCHS = 3
BLOCK_WORDS = 1024
SHARDS = 64
#: Documents whose running sizes one task adds up.
BUCKET_ROWS = 5_000


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = EPOCHS) -> list[float]:
    """Shares of all sizes by weight, none above ``most`` times its own; the excess goes to the others by weight."""
    out, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[k] for k in free)
        full = {k for k in free if unit * weights[k] >= most * sizes[k]}
        for k in full or free:
            out[k] = most * sizes[k] if full else unit * weights[k]
            left -= out[k]
        free -= full or free
    return out


def drawn(good: int, bad: int, take: int, rng: np.random.Generator) -> int:
    """How many of ``take`` things drawn at random from ``good`` and ``bad`` ones are good, for counts of any size.

    The chances around the likeliest number follow from their ratios; those left out add up to less than a double can tell.
    """
    low, high, total = max(0, take - bad), min(take, good), good + bad
    if low == high:
        return low
    likeliest = (take + 1) * (good + 1) // (total + 2)
    reach = 50 + int(12 * math.sqrt(take * good * bad * (total - take) / total**2 / (total - 1)))
    first, last = max(low, likeliest - reach), min(high, likeliest + reach)
    k = np.arange(last - first, dtype=np.float64)
    ratios = (good - first - k) / (first + 1 + k) * ((take - first - k) / (bad - take + first + 1 + k))
    logs = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    upto = np.cumsum(np.exp(logs - logs.max()))
    return first + min(int(np.searchsorted(upto, rng.random() * upto[-1], "right")), last - first)


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source each shard gets: rows are shards, whose totals differ by one at most."""
    if shards == 1:
        return blocks[None, :]
    half = shards // 2
    total = int(blocks.sum())
    take = total * half // shards
    left, rest = np.zeros_like(blocks), total
    for k, own in enumerate(blocks.tolist()):
        rest -= own
        left[k] = drawn(own, rest, take, rng)
        take -= int(left[k])
    return np.concatenate([split_quotas(left, half, rng), split_quotas(blocks - left, shards - half, rng)])


def mix(docs: DataFrame, key: int = 1, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as runs of words: ``shard``, ``place`` (the order in it), ``epoch``, ``first_word`` and ``n_words`` of a document.

    Each row also has the document's ``row`` number (ids may repeat), its ``size``,
    its ``source_size`` and the source's ``target``. A document of which nothing is taken has one row, without a shard and
    with no words.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).withColumns({"draw": F.xxhash64(F.lit(key), "doc_id"), "row": F.monotonically_increasing_id()})
    sized = checkpointed(sized)
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in found]
    wanted = targets(sizes, [WEIGHTS[k % len(WEIGHTS)] for k in range(len(found))])
    words = [min(EPOCHS * size, round(x)) for size, x in zip(sizes, wanted)]
    blocks = np.array([-(-x // BLOCK_WORDS) for x in words], np.int64)
    quotas = split_quotas(blocks, shards, np.random.default_rng(key)) if len(found) else np.zeros((shards, 0), np.int64)
    ends = docs.sparkSession.sparkContext.broadcast((blocks, np.cumsum(quotas, axis=0)))
    table = [(k, r.source, size, float(x), n) for k, (r, size, x, n) in enumerate(zip(found, sizes, wanted, words))]
    sources = docs.sparkSession.createDataFrame(table, "source_no int, own_source string, source_size long, target double, words long")

    buckets = max(1, sum(r["rows"] for r in found) // BUCKET_ROWS)
    placed = sized.join(sources, F.expr("source <=> own_source")).drop("source", "own_source")
    placed = placed.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    totals = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_no", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("upto", F.sum("size").over(within)).join(totals, ["source_no", "bucket"])
    placed = placed.withColumn("start", F.expr("base + upto - size"))

    # A run is what one block takes of a document in one epoch.
    runs = placed.withColumn("epoch", F.explode(F.expr(f"sequence(0, {EPOCHS - 1})")))
    runs = runs.withColumn("at", F.expr("epoch * source_size + start")).withColumn("end", F.expr("least(at + size, words)"))
    runs = runs.where("epoch = 0 OR end > at")
    runs = runs.withColumn("block", F.explode_outer(F.expr(f"CASE WHEN end > at THEN sequence(at div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS}) END")))
    runs = runs.withColumn("from", F.expr(f"greatest(at, block * {BLOCK_WORDS})"))
    runs = runs.select(
        "row", "doc_id", "size", "source_size", "target", "epoch", "source_no", "block", F.expr("from - at").alias("first_word"),
        F.expr(f"CASE WHEN block IS NULL THEN 0 ELSE least(end, (block + 1) * {BLOCK_WORDS}) - from END").alias("n_words"),
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, upto = ends.value
        for batch in batches:
            source = batch["source_no"].to_numpy()
            taken = batch["block"].is_valid().to_numpy(zero_copy_only=False)
            block, shard = batch["block"].fill_null(0).to_numpy(), np.zeros(len(source), np.int64)
            for k in np.unique(source[taken]):
                own = taken & (source == k)
                shard[own] = np.searchsorted(upto[:, k], permuted(block[own], int(counts[k]), key + int(k)), "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, mask=~taken)], [*batch.schema.names, "shard"])

    dealt = runs.mapInArrow(deal, runs.select("*").schema.add("shard", "long"))
    return dealt.withColumn("place", F.when(F.col("shard").isNotNull(), F.xxhash64(F.lit(key), "source_no", "block")))


def mixed_documents(docs: DataFrame, key: int = 1) -> DataFrame:
    """``docs`` as the mix has them, by output shard and in its order: each epoch that takes at least half of a document has it.

    A source with a target always has a document: if no epoch takes half of one, the one taken most is there. A document
    stands where the block that takes most of it does. Rows with equal ids are repeated alike. A document without an id is
    kept once.
    """
    where = F.max_by(F.struct("shard", "place"), "n_words").alias("where")
    taken = mix(docs, key).where("n_words > 0").groupBy("source_no", "row", "doc_id", "size", "epoch").agg(F.sum("n_words").alias("n_words"), where)
    taken = checkpointed(taken.withColumn("most", F.expr("2 * n_words >= size")))
    order = F.struct(F.expr("n_words / size"), -F.col("row"), -F.col("epoch"))
    alone = taken.groupBy("source_no").agg(F.max("most").alias("any"), F.max_by(F.struct("row", "epoch"), order).alias("only")).where("NOT any")
    chosen = taken.where("most").unionByName(taken.join(alone, "source_no").where("row = only.row AND epoch = only.epoch").select(*taken.columns))
    places = chosen.groupBy("row", "doc_id").agg(F.collect_list("where").alias("places"))
    places = places.groupBy(F.col("doc_id").alias("_taken_id")).agg(F.max_by("places", F.struct(F.size("places"), "row")).alias("_places"))
    out = docs.join(places, F.col("doc_id") == F.col("_taken_id"), "left").where("_places IS NOT NULL OR doc_id IS NULL")
    out = out.withColumn("_at", F.explode_outer("_places"))
    return out.repartition(F.col("_at.shard")).sortWithinPartitions("_at.shard", "_at.place").select(*docs.columns)


def taken_words(docs: DataFrame, key: int = 1) -> DataFrame:
    """One row per document: how many of its words the mix takes, next to its source's size and target."""
    keys = ["row", "doc_id", "size", "source_size", "target"]
    return mix(docs, key).groupBy(*keys).agg(F.sum("n_words").alias("taken")).drop("row")


def mixed_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return taken_words(spark.read.parquet(f"{source_dir}/documents.parquet"))
