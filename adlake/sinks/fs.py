"""Hadoop file-system helpers for paths a job owns."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_table(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a committed Spark table (a `_SUCCESS` marker or data files)."""
    if not exists(spark, path):
        return False
    p, fs = _fs(spark, path)
    return len(fs.listStatus(p)) > 0


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    p, fs = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small file's text."""
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that must not exist yet."""
    p, fs = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def remove_owned(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, modification time in ms) of the data files under `path`, recursively."""
    p, fs = _fs(spark, path)
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), int(st.getModificationTime())))
    return out


def size_of(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and number of all files under `path`, recursively."""
    p, fs = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return int(summary.getLength()), int(summary.getFileCount())


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (ms since the epoch)."""
    p, fs = _fs(spark, path)
    fs.setTimes(p, int(millis), -1)
