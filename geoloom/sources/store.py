"""Versioned tables on the shared file system.

A published table is a folder of numbered versions plus one small pointer
file per version.  A job writes a whole new version first and creates its
pointer last, so readers never see a half-written table and a job that stops
midway leaves the old version current.  Pointers are written through Hadoop's
FileSystem API, so the same code works on a local folder, HDFS or an object
store.
"""

from __future__ import annotations

import functools
import hashlib
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet: a sibling first, then renamed into place.

    Nothing is ever overwritten or removed, so a reader sees either no file
    or the whole file.
    """
    fs, p = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{id(text)}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise RuntimeError(f"could not publish {path}")


@functools.cache
def _library() -> str:
    """A digest of this library's own code, which decides what derived tables hold."""
    digest = hashlib.sha256()
    for name in ("functions", "operators", "plans", "sources"):
        for item in sorted(files(__package__.split(".")[0]).joinpath(name).iterdir(), key=lambda f: f.name):
            if item.name.endswith(".py"):
                digest.update(item.read_bytes())
    return digest.hexdigest()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of path, size, number of files and time of change of each table, and of the library's code."""
    parts = [_library()]
    for path in paths:
        fs, p = _fs(spark, path)
        size = fs.getContentSummary(p)
        parts.append(f"{path} {size.getLength()} {size.getFileCount()} {fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:24]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


class VersionedTable:
    """A parquet table kept as numbered versions with one pointer file per version.

    Version ``epoch`` is written to ``v-<epoch>``; then the pointer
    ``_versions/<epoch>`` naming it is created.  The current version is the
    one with the highest pointer.  ``epoch`` is the number of the batch or
    day that produced the version, so a replayed batch can be recognised and
    skipped.  Nothing is overwritten in place or deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> tuple[int, str] | None:
        epochs = [int(n) for n in list_names(self.spark, f"{self.path}/_versions") if n.isdigit()]
        if not epochs:
            return None
        epoch = max(epochs)
        return epoch, read_text(self.spark, f"{self.path}/_versions/{epoch:09d}").strip()

    def read(self) -> DataFrame | None:
        cur = self.current()
        return None if cur is None else self.spark.read.parquet(cur[1])

    def target(self, epoch: int) -> str:
        """Folder of version ``epoch``."""
        return f"{self.path}/v-{epoch:09d}"

    def point(self, epoch: int) -> None:
        """Make version ``epoch`` (already written) the current one."""
        if self.current() is not None and self.current()[0] >= epoch:
            return
        write_new_text(self.spark, f"{self.path}/_versions/{epoch:09d}", self.target(epoch))

    def commit(self, epoch: int, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as version ``epoch``, make it current and return it read back."""
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.target(epoch))
        self.point(epoch)
        return self.spark.read.parquet(self.target(epoch))
