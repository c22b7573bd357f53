"""Group near-duplicate documents with b-bit MinHash signatures and a multi-index Hamming join.

A signature has :data:`CHUNKS` chunks of ``CHUNK_SYMBOLS`` 16-bit symbols, one for each of as many minimum hashes. If two
signatures differ in fewer than twice as many symbols as there are chunks, some chunk differs in one symbol at most (the
pigeonhole principle). Each chunk therefore has one key for each symbol that it leaves out, and every pair within that
distance shares a key. At a similarity of 0.8 a pair shares none about once in a million.

Pairs that share a key are neither listed nor all compared. The documents of a key are searched from one to the next like a
graph: each is compared only with those not reached yet, and only the links that connect them leave the task. Signatures
that agree enough connect documents into clusters; within a cluster the same search runs on the full shingle sets. Groups
too large for one task are dealt into blocks of which every two meet, so no link is lost.

Documents with the same shingle set are one row throughout. Sets are compared by 48-bit hashes.

* A null or empty text has no shingles and is linked with nothing; with fewer words than a shingle, the whole text is one.
* A row without an id stays alone and is kept. Rows with equal ids have one component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm.components import connected
from lobbylens.llm.textbytes import mixed, segments, text_buffer, words
from lobbylens.sources.store import checkpointed

CHUNKS, CHUNK_SYMBOLS = 10, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Equal symbols that a pair needs before its texts are compared; at a similarity of 0.8 it has 40 of 50 on average.
LEAST_EQUAL = 26
#: Documents of one key, and of one cluster, that a task takes at a time.
KEY_ROWS, CLUSTER_ROWS = 4096, 512
_DOC_BITS = np.uint64(16)
_ODD = mixed(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def _slices(batch: pa.RecordBatch, *columns: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded number of rows and bytes of text."""
    sizes = sum(np.diff(text_buffer(batch[c])[1]) for c in columns)
    for first, last in segments(np.concatenate([[0], np.cumsum(sizes + 64)])):
        yield batch.slice(first, last - first)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to 65,536 texts, each with its text number in the top bits, and how many each text has."""
    found = words(texts, lower=True)
    rows = found.rows().astype(np.uint64)
    keys, valid = found.sequences(length)
    parts = [(rows[valid] << np.uint64(48)) | (keys[valid] >> _DOC_BITS)]
    for n in range(1, length):
        if len(short := found.bounds[:-1][found.counts == n]):
            parts.append((rows[short] << np.uint64(48)) | (found.sequences(n)[0][short] >> _DOC_BITS))
    keys = np.unique(np.concatenate(parts))
    return keys, np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(texts))


def _signatures(length: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in _slices(batch, "text")):
            keys, counts = shingle_sets(part["text"], length)
            keys = mixed(keys & np.uint64((1 << 48) - 1))
            full = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[full]
            symbols = np.zeros((len(counts), SYMBOLS), np.uint16)
            sums = np.zeros((2, len(counts)), np.uint64)
            if len(full):
                for k in range(SYMBOLS):
                    least = np.minimum.reduceat((keys * _ODD[2 * k] + _ODD[2 * k + 1]) >> np.uint64(24), starts)
                    symbols[full, k] = mixed(least).astype(np.uint16)
                sums[0, full], sums[1, full] = np.add.reduceat(keys, starts), np.add.reduceat(mixed(keys), starts)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(counts), *(pa.array(x.view(np.int64)) for x in sums), pa.array([x.tobytes() for x in symbols], pa.binary())],
                ["id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return sign


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS).astype(np.uint64)
        ids = batch["id"]
        for chunk in range(CHUNKS):
            own = symbols[:, chunk * CHUNK_SYMBOLS : (chunk + 1) * CHUNK_SYMBOLS]
            for out in range(CHUNK_SYMBOLS):
                key = np.full(len(own), chunk * CHUNK_SYMBOLS + out, np.uint64)
                for k in set(range(CHUNK_SYMBOLS)) - {out}:
                    key = mixed(key + own[:, k] * _ODD[k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), ids], ["key", "id"])


def _equal_symbols(symbols: np.ndarray, of: int, rows: np.ndarray) -> np.ndarray:
    return (symbols[rows] == symbols[of]).sum(axis=1)


def _forest(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Links that connect rows 0 to ``count`` as ``near`` does; it gives a row's neighbours among those not reached yet."""
    left, links = np.arange(count), []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            row = todo.pop()
            found = near(row, left)
            links += [(row, x) for x in found]
            todo += found.tolist()
            left = np.setdiff1d(left, found, assume_unique=True)
    return np.array(links, np.int64).reshape(-1, 2)


def _symbols(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, SYMBOLS)


def _links_of(table: pa.Table, links: np.ndarray) -> pa.Table:
    ids = table["id"].to_numpy()
    return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})


def _alike(table: pa.Table) -> pa.Table:
    """Connect the documents of a key whose signatures agree in enough symbols."""
    symbols = _symbols(table)
    return _links_of(table, _forest(len(table), lambda row, left: left[_equal_symbols(symbols, row, left) >= LEAST_EQUAL]))


def _linked(length: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        symbols = _symbols(table)
        parts = [shingle_sets(table["text"].slice(k, 1), length)[0] for k in range(len(table))]
        sizes = np.array([len(x) for x in parts])

        def near(row: int, left: np.ndarray) -> np.ndarray:
            left = left[_equal_symbols(symbols, row, left) >= LEAST_EQUAL]
            both = np.array([np.isin(parts[x], parts[row], assume_unique=True).sum() for x in left])
            return left[100 * both >= percent * (sizes[left] + sizes[row] - both)] if len(left) else left

        return _links_of(table, _forest(len(table), near))

    return link


def _paired(rows: DataFrame, count: str, most: int) -> DataFrame:
    """``rows`` with ``low`` and ``high``: groups of more than ``most`` rows are dealt into blocks, and every two of them meet."""
    blocks = rows.withColumn("blocks", F.ceil(F.col(count) / most)).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    others = F.expr("filter(sequence(0L, blocks - 1), x -> x != own OR blocks = 1)")
    met = blocks.withColumn("other", F.explode(others))
    return met.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "own", "other")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the smallest id its links reach) and ``kept`` (whether that is its own).

    Texts are linked if their sets of ``shingle_words``-word shingles, with A-Z in lower case, have a Jaccard similarity
    of ``percent`` hundredths or more.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = checkpointed(texts.mapInArrow(
        _signatures(shingle_words), "id long, n_shingles long, set_a long, set_b long, signature binary"
    ))
    sets = signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature")
    )
    sets = checkpointed(sets)
    keys = sets.select("id", "signature").mapInArrow(_index_keys, "key long, id long")
    counts = keys.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    shared = _paired(keys.join(counts, "key"), "rows", KEY_ROWS).join(sets.select("id", "signature"), "id")
    alike = shared.select("key", "low", "high", "id", "signature").groupBy("key", "low", "high").applyInArrow(_alike, "a long, b long")

    clusters = connected(alike).withColumnsRenamed({"node": "id", "component": "cluster"})
    counts = clusters.groupBy("cluster").agg(F.count("*").alias("rows"))
    members = _paired(clusters.join(counts, "cluster"), "rows", CLUSTER_ROWS).join(sets.select("id", "signature"), "id")
    members = members.join(texts, "id")
    members = members.select("cluster", "low", "high", "id", "signature", "text")
    groups = connected(members.groupBy("cluster", "low", "high").applyInArrow(_linked(shingle_words, percent), "a long, b long"))

    of_set = sets.select("set_a", "set_b", F.col("id").alias("node")).join(groups, "node", "left")
    of_set = of_set.select("set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    whole = F.expr("n_shingles > 0 AND id IS NOT NULL")
    out = signed.withColumn("own_a", F.when(whole, F.col("set_a"))).drop("signature").alias("s")
    out = out.join(of_set.alias("o"), F.expr("s.own_a = o.set_a AND s.set_b = o.set_b"), "left")
    out = out.select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.expr("id <=> component_id").alias("kept"))


def near_duplicate_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates by two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=2)
