"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    fs, hadoop_path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths in ``folder`` (empty if it is missing), fetched in bulk without opening any entry."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray(
        paths
    ).mkString("\0")
    return sorted(filter(None, joined_paths.split("\0")))


def get_dir_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _locate(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash that changes whenever a file at or under ``path`` is added, removed or rewritten.

    Only file paths, sizes and modification times are read.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "lower(hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)))"
    ).first()[0]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file, failing if it already exists, and return its fully qualified URI."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system, failing if the destination exists."""
    (fs, src_path), (_, dst_path) = _locate(spark, path), _locate(spark, new_path)
    if fs.exists(dst_path):
        raise FileExistsError(new_path)
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not rename {path} to {new_path}")


def create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted when the application exits, failing if it already exists."""
    fs, hadoop_path = _locate(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


class OwnedDirectory:
    """A directory that did not exist before this run claimed it, and that this run can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _locate(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)

    def remove(self, subdir: str | None = None) -> None:
        """Recursively delete the directory, or only ``subdir`` if given."""
        self._system.delete(
            self._location.suffix(f"/{subdir}") if subdir else self._location, True
        )
