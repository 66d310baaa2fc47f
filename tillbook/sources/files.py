"""File and directory utilities for any Hadoop-compatible file system. These never process row data."""

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def list_data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the relative paths of Parquet files in `folder` and its partition directories."""
    for name in list_names(spark, folder):
        if name.endswith(".parquet"):
            yield name
        elif "=" in name:
            yield from (
                f"{name}/{subpath}"
                for subpath in list_data_files(spark, f"{folder}/{name}")
            )


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains any Parquet files."""
    return any(list_data_files(spark, folder))


def fingerprint_files(spark: SparkSession, uris: Iterable[str]) -> str:
    """Hash file paths, sizes and modification times into a digest that changes when a file is replaced."""
    digest = hashlib.sha256()
    for uri in sorted(uris):
        file_system, jvm_path = hadoop_path(spark, unquote(uri))
        status = file_system.getFileStatus(jvm_path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written file or directory to `target`, which must not already exist."""
    file_system, destination = hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(hadoop_path(spark, source)[1], destination):
        raise OSError(f"could not move {source} to {target}")


def move_all(
    spark: SparkSession, names: Iterable[str], source: str, target: str
) -> None:
    """Move the named files from `source` to `target`, skipping any that already exist there."""
    for name in names:
        with suppress(FileExistsError):
            move(spark, f"{source}/{name}", f"{target}/{name}")


def write_text_atomic(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, temp_path)
    stream = file_system.create(jvm_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text_atomic`."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
