"""Small-file I/O and listing on any Hadoop-compatible file system. No helper deletes files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of all entries matching a path or glob."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` equals or is under ``folder``, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = get_fs_and_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(folder))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a small file, creating parent folders as needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new small file by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was published by another run")
