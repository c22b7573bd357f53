"""Versioned Parquet table store in the cluster's shared folder.

Each replace of a table writes a fresh version folder; Spark's job commit
writes ``_SUCCESS`` last, and readers only see the newest version that has it.
A job that dies half way therefore never exposes a partial table, and a rerun
simply commits a newer version. Appends work the same way, one committed batch
folder per run. Versions written earlier by the same process are removed once
a newer one has committed; older versions from other runs are left to the
storage's retention policy.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_DIR_CONF = "lobbylens.store.dir"
SUCCESS_MARKER = "_SUCCESS"


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder if it is not set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    For derived tables that several later jobs read (a model input scanned by
    a scalar, a sampler and a final pass): they are computed once, and a lost
    executor re-reads the checkpoint instead of recomputing from raw logs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _FileSystem(spark, path).exists(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    return _FileSystem(spark, path).read_text(path)


class _FileSystem:
    """Hadoop file system calls for the store's own folders."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        p = self._Path(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


class TableStore:
    """Named tables under one root folder, replaced or appended atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)
        self._made_here: dict[str, list[str]] = {}

    @classmethod
    def for_session(cls, spark: SparkSession, namespace: str = "tables") -> TableStore:
        """The store configured by ``lobbylens.store.dir``, else a folder under the shared checkpoint folder."""
        root = spark.conf.get(STORE_DIR_CONF, None) or f"{shared_dir(spark)}/lobbylens/{namespace}"
        return cls(spark, root)

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> TableStore:
        """The session's store for tables derived from one source folder.

        Each source folder gets its own namespace, so incremental loads and
        upserts over one source never mix with those of another.
        """
        tail = "-".join(p for p in source_dir.rstrip("/").split("/")[-2:] if p)
        slug = re.sub(r"[^A-Za-z0-9_.-]", "_", tail) + "-" + hashlib.sha1(source_dir.encode()).hexdigest()[:8]
        return cls.for_session(spark, namespace=slug)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def _new_version(tag: str = "") -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (f"-{tag}" if tag else "")

    def new_folder(self, name: str) -> str:
        """A path for a new version of something that is no table, such as a trained model."""
        return f"{self.table_dir(name)}/{self._new_version()}"

    def folders(self, name: str) -> list[str]:
        """The folders of all versions of such a thing, oldest first."""
        return [f"{self.table_dir(name)}/{v}" for v in self._fs.children(self.table_dir(name))]

    def versions(self, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        base = self.table_dir(name)
        return [
            f"{base}/{v}"
            for v in self._fs.children(base)
            if not v.startswith(("_", ".")) and self._fs.exists(f"{base}/{v}/{SUCCESS_MARKER}")
        ]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, schema=None) -> DataFrame | None:
        """The newest committed version of a table, or None if it was never written.

        A partitioned table that may have no rows needs its ``schema``.
        """
        versions = self.versions(name)
        if not versions:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(versions[-1])

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's new version, schema included, and return it as stored."""
        path = f"{self.table_dir(name)}/{self._new_version()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._forget_older(name, path)
        # A partitioned table without rows has no file to take the schema from.
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def _forget_older(self, name: str, keep: str) -> None:
        made = self._made_here.setdefault(name, [])
        for old in made:
            self._fs.delete(old)
        made[:] = [keep]

    # Append-only tables: one committed batch folder per run.
    def batches(self, name: str) -> list[str]:
        return self.versions(name)

    def read_batches(self, name: str, schema=None) -> DataFrame | None:
        """All committed batches as one table; batch folders partitioned by column keep those columns."""
        paths = self.batches(name)
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def append(self, df: DataFrame, name: str, tag: str = "", partition_by: list[str] | None = None) -> str:
        """Commit ``df`` as a new batch of an append-only table; returns the batch folder.

        ``tag`` ends the folder name, so metadata such as a high-water mark can be
        read back from committed batch names without scanning data.
        """
        path = f"{self.table_dir(name)}/{self._new_version(tag)}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    # Small text state next to the tables, such as a high-water mark.
    def write_note(self, name: str, text: str) -> None:
        self._fs.write_text(f"{self.table_dir(name)}/_{name}.note", text)

    def read_note(self, name: str) -> str | None:
        return self._fs.read_text(f"{self.table_dir(name)}/_{name}.note")
