"""Small file-system calls through Hadoop's FileSystem, so any URI Spark can
read (local, HDFS, object stores) works the same way."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def matches_nothing(spark: SparkSession, pattern: str) -> bool:
    """Whether ``pattern`` has wildcards and no file or folder fits it."""
    fs, jpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(jpath)
    # A plain path that does not exist gives None.
    return found is not None and len(found) == 0


def size(spark: SparkSession, path: str) -> int:
    """Bytes of the files in ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return fs.getContentSummary(jpath).getLength()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing any earlier one."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers see whole or not at all (written aside, then renamed)."""
    fs, jpath = _fs_and_path(spark, path)
    folder, _, name = path.rpartition("/")
    aside = f"{folder}/.{name}.pending-{uuid.uuid4().hex[:8]}"
    write_text(spark, aside, text)
    if fs.exists(jpath) or not fs.rename(_fs_and_path(spark, aside)[1], jpath):
        raise FileExistsError(f"{path} was written by someone else")


def set_time(spark: SparkSession, path: str, written_ms: int) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.setTimes(jpath, written_ms, -1)


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Move a file or folder this library wrote."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.rename(jpath, _fs_and_path(spark, to)[1]):
        raise OSError(f"{path} can't be moved to {to}")


def leaf_dirs(spark: SparkSession, path: str, depth: int) -> list[str]:
    """Folders ``depth`` levels below ``path``, relative to it."""
    fs, jpath = _fs_and_path(spark, path + "/*" * depth)
    found = fs.globStatus(jpath)
    return sorted("/".join(str(s.getPath()).split("/")[-depth:]) for s in found or [] if s.isDirectory())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
