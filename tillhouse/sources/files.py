"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def _hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in ``location``, since Spark's readers treat every path as a glob pattern."""
    return _GLOB_METACHARACTERS.sub(r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in a folder that match a glob pattern. Returns an empty list if the folder doesn't exist."""
    fs, path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(path) or ()]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_entries(spark: SparkSession, location: str) -> list[str]:
    """List the paths of all entries, including hidden ones, in the folders matching the path or glob ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    statuses = fs.globStatus(path)
    if not statuses:
        return []
    # Join the paths in the JVM to fetch them in one Py4J call, regardless of the number of entries.
    wrap_array = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray
    joined_paths = wrap_array(to_paths(fs.listStatus(to_paths(statuses)))).mkString(
        "\0"
    )
    return [entry for entry in joined_paths.split("\0") if entry]


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, location: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` bytes of a file, decompressing it if its extension matches a compression codec."""
    fs, path = _get_filesystem_and_path(spark, location)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(path)
    stream = fs.open(path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    temp_path = _hadoop_path(spark, f"{location}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is deleted on application exit. Raises ``FileExistsError`` if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def delete_temporary_folder(spark: SparkSession, location: str) -> None:
    """Delete a temporary folder now. No-op unless ``make_temporary_folder`` created it in this application."""
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)
