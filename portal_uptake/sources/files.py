"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import codecs
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve(spark, path)
    return file_system.exists(target) and file_system.getFileStatus(target).isFile()


def glob_exists(spark: SparkSession, path_or_glob: str) -> bool:
    file_system, pattern = _resolve(spark, path_or_glob)
    return bool(file_system.globStatus(pattern))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, target = _resolve(spark, folder)
    if not file_system.exists(target):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(target)
    )


def all_names_match(spark: SparkSession, folder: str, name_pattern: str) -> bool:
    """Return True if all of a folder's direct children match a glob pattern, or if the folder does not exist."""
    file_system, target = _resolve(spark, folder)
    if not file_system.exists(target):
        return True
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(name_pattern)
    return len(file_system.listStatus(target, glob_filter)) == len(
        file_system.listStatus(target)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, target = _resolve(spark, path)
    return file_system.getContentSummary(target).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, target = _resolve(spark, path)
    if not file_system.exists(target):
        return None
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_lines(spark: SparkSession, path: str, max_length: int) -> Iterator[str]:
    """Lazily yield the lines of a UTF-8 file, decompressing it if needed.

    Raises ``OverflowError`` if a buffered partial line exceeds ``max_length``. The limit is approximate because
    it is checked once per chunk.
    """
    file_system, target = _resolve(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(target)
    stream = (
        codec.createInputStream(file_system.open(target))
        if codec
        else file_system.open(target)
    )
    try:
        partial_line = ""
        for chunk in codecs.iterdecode(
            iter(lambda: bytes(stream.readNBytes(16_384)), b""), "utf-8-sig", "replace"
        ):
            *lines, partial_line = (partial_line + chunk).split("\n")
            yield from (f"{line}\n" for line in lines)
            if len(partial_line) > max_length:
                raise OverflowError(
                    f"{path} has a line of over {max_length} characters."
                )
        if partial_line:
            yield f"{partial_line}\n"
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, target = _resolve(spark, path)
    stream = file_system.create(target, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder. The destination must not already exist."""
    file_system, target = _resolve(spark, destination)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _resolve(spark, source)[1], target
    ):
        raise OSError(f"Could not move {source} to {destination}.")


def remove_folder(spark: SparkSession, path: str) -> None:
    file_system, target = _resolve(spark, path)
    file_system.delete(target, True)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    target = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        target,
    )
