"""Remove passages that repeat an earlier document word for word.

A passage of :data:`WINDOW` words always holds a whole block of ``BLOCK`` words that starts at a multiple of ``BLOCK``
in its document. Such blocks are the anchors: they are indexed, every rolling window of ``BLOCK`` words probes them, and
the windows of ``WINDOW`` words around each hit are compared, which extends the hit to the maximal exact repeat.

Documents are hashed into chunks of about :data:`CHUNK_BYTES` of text. A chunk sends each distinct hash once, packed by
hash range, and gets one bit back, so a passage that a third of all documents share costs one entry a chunk. Both
exchanges and the last step see the same chunks; nothing grows with the number of copies.

* Words are compared unchanged; a word sequence is known by a 64-bit hash.
* A null or empty text has no words and comes back as an empty text.
* Rows with equal ids count as one document: they do not repeat each other. A row without an id is later than all others.
* Other columns pass through; columns named like the results are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm.textbytes import words

WINDOW = 13
CHUNK_BYTES = 6 << 20
#: Word positions whose hashes one task compares at a time.
RANGE_KEYS = 2_000_000
_NO_ID = np.iinfo(np.int64).max
_PACKED = "range long, chunk long, keys binary, ids binary"


class _Chunk:
    """Word-sequence hashes of the documents of one chunk."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, window: int):
        self.words = words(table[text_col])
        ids = table[id_col].cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        self.ids = np.repeat(ids, self.words.counts)
        self.window, self.block = window, (window + 1) // 2

    def _grouped(self, length: int, at: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Positions of equal sequences side by side, where each group starts, its hash, and its smallest and largest id."""
        keys, valid = self.words.sequences(length)
        at = np.flatnonzero(valid if at is None else valid & at)
        keys = keys[at]
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
        if not len(starts):
            return at, starts, keys, keys.astype(np.int64), keys.astype(np.int64)
        ids = self.ids[at]
        return at, starts, keys[starts], np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)

    def blocks(self) -> tuple[np.ndarray, ...]:
        """Every rolling window of block length, with a flag where one is an anchor."""
        at, starts, keys, least, most = self._grouped(self.block)
        in_text = np.arange(len(self.ids)) - np.repeat(self.words.bounds[:-1], self.words.counts)
        anchor = in_text[at] % self.block == 0
        flags = np.logical_or.reduceat(anchor, starts) if len(starts) else np.zeros(0, bool)
        return at, starts, keys, flags, flags & (least != most)

    def extended(self, replies: pa.Table) -> tuple[np.ndarray, ...]:
        """The full windows that contain a block found in another document too."""
        at, starts, keys, _, here = self.blocks()
        shared = np.zeros(len(self.ids) + self.window, bool)
        shared[at] = np.repeat(here | _bits(replies, len(keys)), np.diff(np.append(starts, len(at))))
        seen = np.concatenate([[0], np.cumsum(shared)])
        near = seen[self.window - self.block + 1 : len(self.ids) + self.window - self.block + 1] > seen[: len(self.ids)]
        return self._grouped(self.window, near)

    def repeated(self, blocks: pa.Table, windows: pa.Table) -> np.ndarray:
        """Whether each word is covered by a window that starts in an earlier document."""
        at, starts, keys, least, _ = self.extended(blocks)
        sizes = np.diff(np.append(starts, len(at)))
        hit = np.repeat(_bits(windows, len(keys)), sizes) | (self.ids[at] > np.repeat(least, sizes))
        steps = np.zeros(len(self.ids) + self.window + 1, np.int64)
        steps[at[hit]] += 1
        steps[at[hit] + self.window] -= 1
        return np.cumsum(steps)[: len(self.ids)] > 0


def _ranges(keys: np.ndarray, count: int) -> np.ndarray:
    """The hash range, of ``count`` equal ones, of each hash; sorted hashes give sorted ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def _packed(chunk: int, keys: np.ndarray, count: int, sent: np.ndarray, ids: np.ndarray | None = None) -> pa.Table:
    """One row for each hash range that the sorted ``keys`` touch."""
    own = _ranges(keys, count)
    found, starts = np.unique(own, return_index=True)
    ends = np.append(starts[1:], len(keys))
    return pa.table({
        "range": pa.array(found.astype(np.int64)),
        "chunk": pa.array(np.full(len(found), chunk, np.int64)),
        "keys": pa.array([sent[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        "ids": pa.array([None if ids is None else ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
    })


def _bits(replies: pa.Table, size: int) -> np.ndarray:
    """The answers to a chunk's hashes, in the order in which it sent them."""
    if not len(replies):
        return np.zeros(size, bool)
    rows = sorted(zip(replies["range"].to_pylist(), replies["size"].to_pylist(), replies["bits"].to_pylist()))
    parts = [np.unpackbits(np.frombuffer(bits, np.uint8), count=n) for _, n, bits in rows]
    return np.concatenate(parts).astype(bool)


def _answers(table: pa.Table, hits: np.ndarray, bounds: np.ndarray, step: int) -> pa.Table:
    return pa.table({
        "chunk": table["chunk"], "range": table["range"],
        "step": pa.array(np.full(len(table), step, np.int32)),
        "size": pa.array(np.diff(bounds)),
        "bits": pa.array([np.packbits(hits[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
    })


_ANSWER = "chunk long, range long, step int, size long, bits binary"


def _shared_blocks(table: pa.Table) -> pa.Table:
    """Which block hashes occur in several chunks and are an anchor in one of them. The lowest bit marks anchors."""
    parts = [np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
    keys = np.concatenate(parts)
    order = np.argsort(keys >> np.uint32(1), kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] >> np.uint32(1) != keys[:-1] >> np.uint32(1)]))
    sizes = np.diff(np.append(starts, len(keys)))
    hits = np.zeros(len(keys), bool)
    hits[order] = np.repeat((sizes > 1) & (np.bitwise_or.reduceat(keys, starts) & np.uint32(1) == 1), sizes)
    return _answers(table, hits, bounds, 1)


def _earlier_windows(table: pa.Table) -> pa.Table:
    """Which window hashes occur in a document before the first one of the chunk that asks."""
    parts = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
    keys, ids = np.concatenate(parts), np.concatenate([np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    first = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.append(starts, len(keys))))
    hits = np.zeros(len(keys), bool)
    hits[order] = first < ids[order]
    return _answers(table, hits, bounds, 2)


def _step(replies: pa.Table, step: int) -> pa.Table:
    return replies.filter(pc.equal(replies["step"], step)) if len(replies) else replies


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with each text's kept words joined by one space, and the columns ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` consecutive words that covers it also starts in a document with a smaller id.
    """
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    chunks = max(1, math.ceil(size / CHUNK_BYTES))
    ranges = max(1, math.ceil(size / 6 / RANGE_KEYS))
    dealt = docs.withColumn("_chunk", F.pmod(F.xxhash64(F.col(id_col)), F.lit(chunks)))

    def send_blocks(table: pa.Table) -> pa.Table:
        _, _, keys, anchors, _ = _Chunk(table, id_col, text_col, window).blocks()
        sent = (keys.astype(np.uint32) & np.uint32(0xFFFFFFFE)) | anchors.astype(np.uint32)
        return _packed(table["_chunk"][0].as_py(), keys, ranges, sent)

    def send_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(table):
            return _packed(0, np.zeros(0, np.uint64), ranges, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        _, _, keys, least, _ = _Chunk(table, id_col, text_col, window).extended(replies)
        return _packed(table["_chunk"][0].as_py(), keys, ranges, keys, least)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = _Chunk(table, id_col, text_col, window)
        gone = chunk.repeated(_step(replies, 1), _step(replies, 2))
        bounds = chunk.words.bounds
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
        return pa.table({
            **{name: table[name] for name in names if name != text_col},
            text_col: pa.array(_kept_texts(table[text_col], gone, bounds, removed), pa.string()),
            "n_words": pa.array(chunk.words.counts), "n_removed": pa.array(removed),
        }).select([*names, "n_words", "n_removed"])

    by_chunk = dealt.groupBy("_chunk")
    blocks = by_chunk.applyInArrow(send_blocks, _PACKED).groupBy("range").applyInArrow(_shared_blocks, _ANSWER)
    windows = (
        by_chunk.cogroup(blocks.groupBy("chunk")).applyInArrow(send_windows, _PACKED)
        .groupBy("range").applyInArrow(_earlier_windows, _ANSWER)
    )
    schema = docs.select("*").schema.add("n_words", "long").add("n_removed", "long")
    return by_chunk.cogroup(blocks.unionAll(windows).groupBy("chunk")).applyInArrow(cut, schema)


def _kept_texts(texts: pa.ChunkedArray, gone: np.ndarray, bounds: np.ndarray, removed: np.ndarray) -> Iterator[str]:
    for k, text in enumerate(x.as_py() for x in texts):
        kept = (text or "").encode().split()
        if removed[k]:
            kept = [word for word, cut in zip(kept, gone[bounds[k] : bounds[k + 1]].tolist()) if not cut]
        yield b" ".join(kept).decode()


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier document, and the SHA-256 of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
