"""Put token sequences into training order and write them as binary shards.

Documents' ids, each with an end id after them, are laid end to end and cut into sequences of a fixed length. A keyed Feistel permutation gives
each of the N sequences its own slot from 0 to N - 1, without sorting or storing an order. One shuffle brings the
sequences of a shard together in a partition, which writes them by slot. A shard is a file of records of equal size, so the sequence of slot s is the record
``s % rows`` of shard ``s // rows``: training reads shards from front to back and can resume at any slot.

* Records are little-endian 16-bit ids. Only the last sequence of each task that reads documents is filled up, with the end id.
* A sequence lists the documents in it: their ids, how many tokens of each, and the place of the first of these in the document.
  That is 0 unless the document began in another sequence.
* A null or empty text is an end id alone. Rows with equal ids are separate documents, and an id may be null.
* The order depends on the key, the rows and how the input's files are split.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from lobbylens.llm.permutation import permuted
from lobbylens.llm.pieces import shared_encoder
from lobbylens.sources.store import checkpointed, shared_dir

SEQUENCE = 512
#: Sequences in a shard, which is then a file of 64 MB.
SHARD_ROWS = 65_536
END_ID = 2
#: What a shard's index adds to the name of its file.
INDEX = ".index"
#: Documents cut at a time, which bounds what is held of short ones.
ROWS = 4096


class _Packer:
    """Cuts a stream of documents into records. Between calls it keeps the tokens of an unfinished record and whose they are."""

    def __init__(self, length: int):
        self.length = length
        self.tokens, self.ids = np.zeros(0, "<u2"), pa.array([], pa.int64())
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        """The columns of all records that are full once these documents have joined."""
        sizes = np.diff(bounds) + 1
        tokens = np.full(sizes.sum(), END_ID, "<u2")
        tokens[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes - 1)] = ids
        self.tokens = np.concatenate([self.tokens, tokens])
        self.ids = pa.concat_arrays([self.ids, doc_ids])
        self.begins = np.concatenate([self.begins, np.zeros(len(sizes), np.int64)])
        self.sizes = np.concatenate([self.sizes, sizes])
        return self._cut(len(self.tokens) // self.length)

    def rest(self) -> list[pa.Array]:
        """The columns of the last record, filled up, or of none."""
        missing = -len(self.tokens) % self.length
        self.tokens = np.concatenate([self.tokens, np.full(missing, END_ID, "<u2")])
        return self._cut(len(self.tokens) // self.length)

    def _cut(self, records: int) -> list[pa.Array]:
        ends = np.cumsum(self.sizes)
        starts = ends - self.sizes
        first = starts // self.length
        parts = (ends - 1) // self.length - first + 1
        doc = np.repeat(np.arange(len(parts)), parts)
        record = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts - first, parts)
        start = np.maximum(starts[doc], record * self.length)
        size = np.minimum(ends[doc], (record + 1) * self.length) - start
        begin = self.begins[doc] + start - starts[doc]
        bounds = np.searchsorted(record, np.arange(records + 1)).astype(np.int32)
        done, data = bounds[-1], self.tokens[: records * self.length]
        lists = [self.ids.take(pa.array(doc[:done])), pa.array(begin[:done]), pa.array(size[:done], pa.int32())]
        places = pa.array(np.arange(records + 1, dtype=np.int32) * np.int32(2 * self.length))
        columns = [pa.ListArray.from_arrays(pa.array(bounds), x) for x in lists]
        columns.append(pa.Array.from_buffers(pa.binary(), records, [None, places.buffers()[1], pa.py_buffer(data.tobytes())]))
        self.tokens, self.ids = self.tokens[len(data) :].copy(), self.ids.take(pa.array(doc[done:]))
        self.begins, self.sizes = begin[done:], size[done:]
        return columns


def token_sequences(docs: DataFrame, length: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """Every sequence's ``record``, the documents in it, and its task and number there.

    The documents are three arrays: ``doc_ids``, ``first_tokens`` (places in the document) and ``n_tokens``, end ids included.
    """
    encoder = shared_encoder(docs.sparkSession, model)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, count, packer = encoder(), TaskContext.get().partitionId(), 0, _Packer(length)

        def numbered(columns: list[pa.Array]) -> pa.RecordBatch:
            size = len(columns[0])
            numbers = [pa.array(np.full(size, task, np.int32)), pa.array(np.arange(count, count + size))]
            return pa.RecordBatch.from_arrays([*columns, *numbers], ["doc_ids", "first_tokens", "n_tokens", "record", "task", "number"])

        for rows in (batch.slice(k, ROWS) for batch in batches for k in range(0, batch.num_rows, ROWS)):
            for first, last, ids, bounds in own.encode(rows["text"]):
                out = numbered(packer.add(rows["doc_id"].slice(first, last - first), ids, bounds))
                count += out.num_rows
                yield out
        yield numbered(packer.rest())

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, "doc_ids array<long>, first_tokens array<long>, n_tokens array<int>, record binary, task int, number long")


def in_training_order(sequences: DataFrame, key: int = 1, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``sequences`` with a ``slot`` each, its ``shard`` and ``offset`` in bytes there, sorted by slot, a shard in each partition.

    The sequences are stored in the shared checkpoint folder first, so that each has one lasting number.
    """
    spark = sequences.sparkSession
    path = f"{shared_dir(spark)}/sequences-{uuid.uuid4().hex}"
    sequences.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(sequences.schema).parquet(path)
    counts = {r["task"]: r["count"] for r in stored.groupBy("task").count().collect()}
    tasks = sorted(counts)
    firsts = np.zeros(max(tasks, default=0) + 1, np.int64)
    firsts[tasks] = np.cumsum([0, *(counts[k] for k in tasks)])[:-1]
    total, names = sum(counts.values()), [x for x in stored.columns if x not in ("task", "number")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permuted(firsts[batch["task"].to_numpy()] + batch["number"].to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), pa.array(slots)], [*names, "slot"])

    placed = stored.mapInArrow(place, stored.select(*names).schema.add("slot", "long"))
    placed = placed.withColumn("shard", F.expr(f"slot div {shard_rows}"))
    placed = placed.withColumn("offset", F.expr(f"(slot % {shard_rows}) * octet_length(record)"))
    shards = max(1, -(-total // shard_rows))
    return placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write every shard of ``ordered`` to ``folder``; return each one's ``file``, ``first_slot`` and number of ``records``.

    Next to a shard's records lies an index, a compressed Arrow stream of the other columns. A file appears under its name once
    it is complete, so a task that runs again does no harm.
    """
    names = [x for x in ordered.columns if x != "record"]
    schema = to_arrow_schema(ordered.select(*names).schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (x for x in batches if x.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        files, root = pafs.FileSystem.from_uri(folder)
        shard, first, count = batch["shard"][0].as_py(), batch["slot"][0].as_py(), 0
        files.create_dir(root)
        part, name = f"{root}/.{uuid.uuid4().hex}", f"{shard:08d}.bin"
        with files.open_output_stream(part) as out, files.open_output_stream(part + INDEX) as about:
            with pa.ipc.new_stream(about, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as index:
                while batch is not None:
                    out.write(b"".join(batch["record"].to_pylist()))
                    index.write_batch(pa.RecordBatch.from_arrays([batch[x].cast(schema.field(x).type) for x in names], schema=schema))
                    count += batch.num_rows
                    batch = next(batches, None)
        files.move(part + INDEX, f"{root}/{name}{INDEX}")
        files.move(part, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": f"{folder}/{name}", "first_slot": first, "records": count}])

    return ordered.mapInArrow(write, "shard long, file string, first_slot long, records long")


def read_shards(written: DataFrame, schema: StructType, length: int = SEQUENCE) -> DataFrame:
    """All sequences of the shards in ``written``, in their order, with ``file`` and ``record``. ``schema`` is that of the index."""
    size = 2 * length

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch["file"].to_pylist()):
            files, path = pafs.FileSystem.from_uri(name)
            with files.open_input_stream(path) as data, files.open_input_stream(path + INDEX) as about, pa.ipc.open_stream(about) as index:
                for batch in index:
                    rows = batch.num_rows
                    records = pa.Array.from_buffers(pa.binary(size), rows, [None, pa.py_buffer(data.read(size * rows))]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([name] * rows), records], [*batch.schema.names, "file", "record"])

    return written.mapInArrow(read, StructType([*schema.fields, StructField("file", StringType()), StructField("record", BinaryType())]))


def training_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the token sequences of all documents as shards in training order; return each with its record, file and offset."""
    folder = f"{shared_dir(spark)}/training-{uuid.uuid4().hex}"
    ordered = in_training_order(token_sequences(spark.read.parquet(f"{source_dir}/documents.parquet")))
    return read_shards(checkpointed(write_shards(ordered, folder)), ordered.drop("record").schema)
